"""Packs documents into training sequences of one length with little padding.

Documents are encoded and cut where they lie. Full pieces are sequences of their own. The last
pieces of all documents are dealt at random into groups of about equal size; each group is
packed alone, by first-fit decreasing, with the free space of its sequences in a tournament tree.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwx.llm.tables import saved

#: Last pieces that are packed together.
GROUP = 10_000
#: Words whose ids a Python worker remembers, from one task to the next.
REMEMBERED = 750_000
_TAIL = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordIds(dict):
    """Each word's token ids as 32-bit numbers, for tokenizers that drop white space and split letters from signs.

    A word that ends in signs is put together from its letters and the signs, which occur with
    other words too.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(_TAIL)
        if letters != word and letters and letters[-1].isalpha() and "<|" not in word:
            ids = self[letters] + self[word[len(letters) :]]
        elif word.isascii() and word.isalpha():  # nothing to normalize but the case, and one piece for the merges
            small = word.lower()
            ids = array("I", [t.id for t in self.merge(small)]).tobytes() if small == word else self[small]
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids


_known: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The worker's memory of words for a tokenizer file."""
    if path not in _known or len(_known[path]) > REMEMBERED:
        _known[path] = WordIds(path)
    return _known[path]


class FreeSpace:
    """Sequences being filled, as leaves of a tree whose inner nodes hold the greatest free space below them."""

    def __init__(self, sequences: int, length: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.most = [length] * (2 * self.leaves)

    def put(self, size: int) -> tuple[int, int]:
        """The first sequence with room for size tokens, and its free space before they were put there."""
        most, at = self.most, 1
        while at < self.leaves:
            at *= 2
            if most[at] < size:
                at += 1
        leaf, free = at, most[at]
        most[at] = free - size
        while at > 1:
            at //= 2
            most[at] = max(most[2 * at], most[2 * at + 1])
        return leaf - self.leaves, free


def cut_documents(docs: DataFrame, tokenizer: str, id: str, text: str, length: int, end_id: int) -> DataFrame:
    """Pieces of at most length tokens: the id, start, length, ids_crc32, doc_tokens and ids (32-bit numbers in bytes)."""
    names = [id, "start", "length", "ids_crc32", "doc_tokens", "ids"]
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = word_ids(tokenizer)
            of, rows = [], []
            for k, value in enumerate(batch.column(1).to_pylist()):
                words = (value or "").replace("\n", " ").split(" ")
                ids = b"".join([known[w] for w in words]) + end
                tokens = len(ids) // 4
                for start in range(0, tokens, length):
                    piece = ids[4 * start : 4 * (start + length)]
                    of.append(k)
                    rows.append((start, len(piece) // 4, zlib.crc32(piece), tokens, piece))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of, pa.int64())), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]], names=names)

    key = docs.schema[id].dataType.simpleString()
    return docs.select(id, text).mapInArrow(cut, f"`{id}` {key}, start long, length long, ids_crc32 long, doc_tokens long, ids binary")


def place_pieces(pieces: DataFrame, length: int, group: int = GROUP) -> DataFrame:
    """pieces (with a unique number in row) with the sequence that each lies in, and its offset there.

    A sequence has the row number of its first piece.
    """
    full, rest = pieces.where(F.col("length") == length), pieces.where(F.col("length") < length)
    groups = rest.count() // group + 1

    def fill(some: pd.DataFrame) -> pd.DataFrame:
        some = some.sort_values(["length", "row"], ascending=[False, True], ignore_index=True)
        space, first, placed = FreeSpace(len(some), length), {}, []
        for row, size in zip(some["row"].tolist(), some["length"].tolist(), strict=True):
            sequence, free = space.put(size)
            placed.append((first.setdefault(sequence, row), length - free))
        return pd.DataFrame({"row": some["row"], "sequence_id": [p[0] for p in placed], "offset": [p[1] for p in placed]})

    dealt = F.pmod(F.xxhash64("row"), F.lit(groups))
    placed = rest.select("row", "length").groupBy(dealt).applyInPandas(fill, "row long, sequence_id long, offset long")
    return full.withColumns({"sequence_id": F.col("row"), "offset": F.lit(0).cast("long")}).unionByName(rest.join(placed, "row"))


def pack_documents(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", length: int = 2048, end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """One row for each piece of a document, with its place in a training sequence of at most length tokens.

    A document is its text's token ids and end_id. Pieces have start (the document's tokens
    before it), length, ids_crc32, doc_tokens, ids (32-bit numbers in bytes, unless
    with_ids is off), sequence_id and offset. Each token lies in exactly one piece, and a sequence's
    pieces follow each other without gaps. tokenizer is the path of a tokenizers .json file that
    every executor can read and that drops white space. NULL and empty texts have end_id only.
    Repeated rows are packed one by one. Other columns of docs are ignored.
    """
    pieces = cut_documents(docs, tokenizer, id, text, length, end_id)
    if not with_ids:
        pieces = pieces.drop("ids")
    # The numbers are in a written table, so a piece keeps its own if a task runs again.
    return place_pieces(saved(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces"), length).drop("row")


def training_sequences(packed: DataFrame) -> DataFrame:
    """sequence_id, ids and doc_ends (where its pieces end) of every packed sequence, ready to be padded."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", F.hex("ids").alias("ids"))))
    rows = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return rows.select("sequence_id", F.unhex(F.array_join("parts.ids", "")).alias("ids"), F.transform("parts", lambda p: p["offset"] + p["length"]).alias("doc_ends"))


def packing_summary(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where each piece of each document lies, without its ids."""
    return pack_documents(docs, tokenizer, with_ids=False)
