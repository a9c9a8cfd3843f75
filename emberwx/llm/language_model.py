"""Scores documents with a language model over word pieces, summed over all ways to cut a text.

The pieces are those of an existing vocabulary. Their probabilities come from the training
documents: each different word is encoded once and weighted by its count. A word's
probability is the sum over all of its segmentations, by a forward recursion in log space.
It depends on the word alone, so it is computed once for each different word of the corpus.

Frequent words are a short list that every task gets. All other words of a document meet
the table of words by hash range and send their sums back.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwx.llm.columns import whole_text
from emberwx.llm.merge_pieces import Encoder, MergeVocabulary
from emberwx.llm.packing import PACKED, hash_range, pack, unpack
from emberwx.llm.tables import saved
from emberwx.llm.word_hashes import portions, word_hashes

#: A word is frequent if it makes up at least one in this many tokens, so there are no more frequent words than that.
FREQUENT = 10_000
#: What each piece counts for besides its occurrences.
SMOOTHING = 0.1


def count_words(docs: DataFrame, parts: int) -> DataFrame:
    """part, word (its hash), spelling and n (its count in training documents) of every word of docs (text, train)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            train = batch["train"].to_numpy()
            for first, texts in portions(batch["text"]):
                hashes, text, starts, ends = word_hashes(texts)
                words, at, which = np.unique(hashes, return_index=True, return_inverse=True)
                data = b"\n".join([*texts, b""])
                spelling = [data[a:b].decode("utf-8", "replace") for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
                n = np.bincount(which, train[first + text].astype(float), len(words)).astype(np.int64)
                found.append(pd.DataFrame({"part": hash_range(words, parts), "word": words.view(np.int64), "spelling": spelling, "n": n}))
            if found:
                yield pd.concat(found).groupby(["part", "word"], as_index=False).agg({"spelling": "first", "n": "sum"})

    rows = docs.select("text", "train").mapInPandas(count, "part int, word long, spelling string, n long")
    return rows.groupBy("part", "word", "spelling").agg(F.sum("n").alias("n"))


def piece_scores(words: DataFrame, model: str, n_texts: int) -> tuple[np.ndarray, float]:
    """log10 of the probability of each piece of the vocabulary, and of a text's end."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(model)
        total = np.zeros(encoder.vocabulary.size)
        for batch in batches:
            pieces = list(encoder.encode(batch["spelling"].tolist(), [0] * len(batch)))
            if pieces:
                total += np.bincount(np.concatenate(pieces), np.repeat(batch["n"].to_numpy(float), [len(p) for p in pieces]), len(total))
        yield pd.DataFrame({"piece": np.flatnonzero(total), "n": total[total > 0]})

    counted = words.where("n > 0").select("spelling", "n").mapInPandas(count, "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n"))
    counts = np.full(MergeVocabulary(model).size, SMOOTHING)
    for row in counted.collect():  # at most one row for each piece of the vocabulary
        counts[row["piece"]] += row["n"]
    total = counts.sum() + n_texts + SMOOTHING
    return np.log10(counts / total), math.log10((n_texts + SMOOTHING) / total)


class Lattice:
    """All segmentations of words into pieces with given log10 probabilities."""

    def __init__(self, vocabulary: MergeVocabulary, scores: np.ndarray):
        self.vocabulary, self.scores = vocabulary, scores * math.log(10)
        self.longest = max(map(len, vocabulary.usual))
        keys = sorted((self._key(piece), self.scores[i]) for piece, i in vocabulary.usual.items())
        self.keys, self.values = np.array([k for k, _ in keys], np.uint64), np.array([v for _, v in keys])

    @staticmethod
    def _key(piece: str) -> int:
        key = 0
        for c in piece:
            key = (key * 0x9E3779B97F4A7C15 + ord(c) + 1) % 2**64
        return key

    def _as_bytes(self, code: int) -> float:
        return sum(self.scores[self.vocabulary.bytes[b]] for b in chr(code).encode("utf-8", "replace"))

    def log10(self, words: list[str]) -> np.ndarray:
        """log10 of each word's probability, with a space before it."""
        lengths = np.array([len(w) + 1 for w in words])
        order, out = np.argsort(lengths, kind="stable"), np.zeros(len(words))
        for some in np.array_split(order, len(words) // 20_000 + 1):
            for length in np.unique(lengths[some]):
                part = some[lengths[some] == length]
                codes = np.frombuffer("".join("▁" + words[i] for i in part).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(part), length)
                out[part] = self._forward(codes.astype(np.uint64)) / math.log(10)
        return out

    def _forward(self, codes: np.ndarray) -> np.ndarray:
        n, length = codes.shape
        keys, arcs = np.zeros((n, length + 1), np.uint64), []
        for size in range(1, min(length, self.longest) + 1):
            keys = keys[:, : length - size + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[:, size - 1 :] + np.uint64(1)
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            arcs.append(np.where(self.keys[at] == keys, self.values[at], -np.inf))
        # A character without a piece is written as bytes.
        lacking = np.isinf(arcs[0])
        if lacking.any():
            unknown, which = np.unique(codes[lacking], return_inverse=True)
            arcs[0][lacking] = np.array([self._as_bytes(int(c)) for c in unknown])[which]
        alpha = np.zeros((n, length + 1))
        for end in range(1, length + 1):
            ways = np.stack([alpha[:, end - size] + arcs[size - 1][:, end - size] for size in range(1, min(end, self.longest) + 1)])
            best = ways.max(axis=0)
            alpha[:, end] = best + np.log(np.exp(ways - best).sum(axis=0))
        return alpha[:, length]


def score_words(words: DataFrame, model: str, scores: np.ndarray) -> DataFrame:
    """part, word, n and score (log10 of its probability) of each word."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(MergeVocabulary(model), scores)
        for batch in batches:
            yield batch[["part", "word", "n"]].assign(score=lattice.log10(batch["spelling"].tolist()))

    return words.mapInPandas(score, "part int, word long, n long, score double")


def text_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word and count of each different word of each text."""
    hashes, text, _, _ = word_hashes(texts)
    order = np.lexsort([hashes, text])
    hashes, text = hashes[order], text[order]
    new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])) if len(hashes) else np.zeros(0, int)
    return text[new], hashes[new], np.diff(np.append(new, len(hashes)))


def _sums(text: np.ndarray, times: np.ndarray, n: np.ndarray, score: np.ndarray, size: int) -> dict[str, np.ndarray]:
    return {
        "n_known": np.bincount(text, times * (n > 0), size).astype(np.int64),
        "base": np.bincount(text, times * np.log10(n + 1.0), size),
        "score": np.bincount(text, times * score, size),
    }


def in_training(id: str, folds: int = 7, held_out: int = 2) -> Column:
    """Whether a document is learned from, by a checksum of its id; one in folds isn't."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % folds != held_out, F.lit(True))


def score_texts(docs: DataFrame, model: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: the id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Letters A-Z count as lower case. Tokens are the words and one end for each text. score
    is log10 of the text's probability by the piece model, base_score that of a model of
    whole words with one added to each count. Both learn from the documents that aren't
    held out. model is the path of a sentencepiece merge model that every executor can read.
    NULL and empty texts have only their end. Repeated rows get equal scores and each
    count in training. Other columns of docs are ignored.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id), whole_text(F.col(text)).alias("text"), in_training(id).alias("train"))
    rows = rows.withColumn("key", F.xxhash64(F.col(id), "text"))
    spelled = saved(count_words(rows, parts), "words")
    n_texts = rows.where("train").count()
    totals = spelled.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.when(F.col("n") > 0, 1)).alias("v")).first()
    train_tokens, different = totals["n"] + n_texts, totals["v"] + (n_texts > 0)
    pieces, end = piece_scores(spelled, model, n_texts)
    words = saved(score_words(spelled, model, pieces), "word-scores")
    frequent = words.where(F.col("n") * FREQUENT >= train_tokens).where("n > 0").orderBy("word").toPandas()
    common = frequent["word"].to_numpy(np.int64)

    def find(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(common, hashes.view(np.int64)), max(0, len(common) - 1))
        return at, (common[at] == hashes.view(np.int64)) if len(common) else np.zeros(len(hashes), bool)

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, score = frequent["n"].to_numpy(float), frequent["score"].to_numpy(float)
        for batch in batches:
            for first, texts in portions(batch["text"]):
                number, hashes, times = text_words(texts)
                at, known = find(hashes)
                part = batch.iloc[first : first + len(texts)]
                sums = _sums(number[known], times[known], n[at[known]], score[at[known]], len(texts))
                yield pd.DataFrame({id: part[id].to_numpy(), "key": part["key"].to_numpy(), "train": part["train"].to_numpy(), "n_words": np.bincount(number, times, len(texts)).astype(np.int64), **sums})

    def far(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            for first, texts in portions(batch["text"]):
                number, hashes, times = text_words(texts)
                rare = ~find(hashes)[1]
                number, hashes, times = number[rare], hashes[rare], times[rare]
                runs, counts = np.unique(number * parts + hash_range(hashes, parts), return_counts=True)
                yield pack(keys[first + runs // parts], counts, counts, hashes, runs % parts, times)

    def meet(own: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        if not len(own):
            return pd.DataFrame({"to": [], "keys": [], "sums": []})
        table = table.sort_values("word")
        keys, counts = unpack(own["sets"], np.int64), unpack(own["counts"], np.int32)
        at = np.searchsorted(table["word"].to_numpy(), unpack(own["grams"], np.int64))
        different, first, which = np.unique(keys, return_index=True, return_inverse=True)
        once = np.repeat(first[which] == np.arange(len(keys)), counts)  # repeated rows send the same words
        text, times = np.repeat(which, counts)[once], unpack(own["shared_by"], np.uint32)[once]
        sums = np.column_stack(list(_sums(text, times, table["n"].to_numpy(float)[at[once]], table["score"].to_numpy()[at[once]], len(different)).values()))
        # The sums of many documents travel as one row to each part that adds them up.
        to = (different.view(np.uint64) % np.uint64(parts)).astype(np.int64)
        groups = [(t, np.flatnonzero(to == t)) for t in np.unique(to).tolist()]
        return pd.DataFrame([(t, different[g].tobytes(), sums[g].tobytes()) for t, g in groups], columns=["to", "keys", "sums"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        keys, which = np.unique(unpack(rows["keys"], np.int64), return_inverse=True)
        sums = [np.bincount(which, column, len(keys)) for column in unpack(rows["sums"], np.float64).reshape(-1, 3).T]
        return pd.DataFrame({"key": keys, "other_n_known": sums[0].astype(np.int64), "other_base": sums[1], "other_score": sums[2]})

    sums = "n_known long, base double, score double"
    key = docs.schema[id].dataType.simpleString()
    local = rows.mapInPandas(near, f"`{id}` {key}, key long, train boolean, n_words long, {sums}")
    remote = rows.select("key", "text").mapInPandas(far, PACKED).groupBy("part").cogroup(words.groupBy("part")).applyInPandas(meet, "to int, keys binary, sums binary")
    remote = remote.groupBy("to").applyInPandas(add, "key long, other_n_known long, other_base double, other_score double")
    both = local.join(remote, "key", "left")

    def total(name: str) -> Column:
        return F.col(name) + F.coalesce(f"other_{name}", F.lit(0))

    n_tokens = F.col("n_words") + 1
    return both.select(
        id, (~F.col("train")).alias("held_out"), n_tokens.alias("n_tokens"),
        (total("n_known") + int(n_texts > 0)).alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        (total("base") + math.log10(n_texts + 1) - n_tokens * math.log10(train_tokens + different + 1)).alias("base_score"),
        (total("score") + end).alias("score"))
