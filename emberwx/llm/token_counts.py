"""Counts tokens without keeping them.

Tokens never span a space, so a text is split at its spaces and each different piece is
encoded once; its length is remembered while a task lasts. Pieces go to the tokenizer in
batches of about equal size in bytes, whatever the lengths of the texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters given to the tokenizer at once, and pieces remembered by a task.
BATCH_CHARS, REMEMBERED = 1_000_000, 500_000


class PieceLengths(dict):
    """Token counts of pieces, encoded in batches as they first occur."""

    def __init__(self, encode_batch):
        self.encode_batch = encode_batch

    def add(self, pieces: set[str]) -> None:
        batch, chars = [], 0
        for piece in pieces:
            batch.append(piece)
            chars += len(piece)
            if chars >= BATCH_CHARS:
                self._encode(batch)
                batch, chars = [], 0
        self._encode(batch)

    def _encode(self, batch: list[str]) -> None:
        self.update(zip(batch, self.encode_batch(batch), strict=True))


def batch_lengths(path: str):
    """A function from texts to their token counts, for a tokenizers .json or a sentencepiece .model file."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def count_tokens(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", split_at_spaces: bool = True) -> DataFrame:
    """One row for each document: the id, n_bytes of its UTF-8 text and n_tokens.

    tokenizer is the path of a tokenizers .json or sentencepiece .model file that every
    executor can read. Splitting at spaces is exact for tokenizers that drop white space;
    pass split_at_spaces=False for others. No begin, end or padding tokens are counted, and
    nothing is cut. NULL and empty texts have no bytes and no tokens. Repeated rows are
    counted one by one. Other columns of docs are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PieceLengths(batch_lengths(tokenizer))
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            parts = [t.replace("\n", " ").split(" ") if split_at_spaces else [t] for t in texts]
            if len(known) > REMEMBERED:
                known.clear()
            known.add(set().union(*parts) - known.keys())
            counts = pa.array([sum(map(known.__getitem__, p)) for p in parts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), counts], names=[id, "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long")
    key = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id), F.col(text), n_bytes.alias("n_bytes")).mapInArrow(count, f"`{id}` {key}, n_bytes long, n_tokens long")


def token_summary(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """count_tokens with over_limit, whether a document has more tokens than a model's context holds."""
    return count_tokens(docs, tokenizer).withColumn("over_limit", F.col("n_tokens") > limit)
