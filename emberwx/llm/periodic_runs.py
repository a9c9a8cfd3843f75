"""Finds stretches of a text that repeat with a period, and drops all but their first period.

1. Periods below 8 words are found by comparing each word with the one so many places before.
2. For periods from 2t to 4t, with t = 4, 8, 16, ..., windows of t words are hashed. A place is
   selected if the smallest hash of the t + 1 windows from it on is that of the first or the last,
   so selection depends on the 2t words that follow and agrees wherever they recur. Windows within
   stretches of a period up to t / 3, which are known already, are never selected.
3. Selected places with equal following words propose their distance as a period. Each proposal
   is extended both ways as far as the words agree.

All texts of a batch are searched together in numpy, with a word of its own after each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwx.llm.word_hashes import mix, word_hashes

#: The shortest run in words and in periods.
LEAST, PERIODS = 24, 3
#: Periods that are found by direct comparison, and bytes of text that are searched together.
DIRECT, PORTION = 8, 4_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(2**64 - 1)


class Fingerprints:
    """Hashes of any stretch of words, from running sums."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]), dtype=np.uint64)
        self.back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, np.uint64(pow(int(_BASE), -1, 2**64)))]), dtype=np.uint64)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers[:-1], dtype=np.uint64)])

    def of(self, at: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return (self.sums[at + length] - self.sums[at]) * self.back[at]

    def windows(self, length: int) -> np.ndarray:
        """The hash of every length consecutive words."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.back[: len(self.sums) - length])

    def agreement(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many words agree from places a < b on, forward (step 1) or before them, backward (step -1)."""
        agreed, last = np.zeros(len(a), np.int64), len(self.sums) - 1
        for size in (1 << k for k in reversed(range(last.bit_length()))):
            inside = b + agreed + size <= last if step > 0 else a - agreed - size >= 0
            of = np.flatnonzero(inside)
            x, y = (p[of] + agreed[of] if step > 0 else p[of] - agreed[of] - size for p in (a, b))
            agreed[of[self.of(x, size) == self.of(y, size)]] += size
        return agreed


def small_periods(words: np.ndarray) -> np.ndarray:
    """Start, length and period of every stretch with a period below DIRECT that holds three periods or more."""
    found = []
    for period in range(1, min(DIRECT, len(words))):
        same = np.flatnonzero(words[period:] == words[:-period])
        if len(same):
            new = np.flatnonzero(np.diff(same, prepend=-2) > 1)
            lengths = np.diff(np.append(new, len(same))) + period
            found.append(np.stack([same[new], lengths, np.full(len(new), period)], axis=1)[lengths >= PERIODS * period])
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def synchronising(windows: np.ndarray, reach: int) -> np.ndarray:
    """Places where the smallest hash of the windows up to reach places on is that of the first or last one."""
    low, wide = windows, 1
    while 2 * wide <= reach + 1:
        low, wide = np.minimum(low[:-wide], low[wide:]), 2 * wide
    if wide <= reach:
        low = np.minimum(low[: len(low) - (reach + 1 - wide)], low[reach + 1 - wide :])
    return np.flatnonzero((low != _NONE) & ((low == windows[: len(low)]) | (low == windows[reach:])))


def propose(words: np.ndarray, prints: Fingerprints, scale: int, periodic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances, from 2 to 4 times scale, of selected places with the same words after them."""
    windows = prints.windows(scale)
    known = periodic[(periodic[:, 2] <= scale // 3) & (periodic[:, 1] >= scale)]
    if len(known):
        edges = np.bincount(known[:, 0], minlength=len(windows) + 1) - np.bincount(known[:, 0] + known[:, 1] - scale + 1, minlength=len(windows) + 1)
        windows = np.where(np.cumsum(edges)[: len(windows)] > 0, _NONE, windows)
    at = synchronising(windows, scale)
    at = at[at + 2 * scale <= len(words)]
    after = prints.of(at, 2 * scale)
    order = np.argsort(after, kind="stable")
    at, after = at[order], after[order]
    places, distances = [at[:0]], [at[:0]]
    for ahead in range(1, len(at)):  # few rounds: equal windows without a small period stand apart
        gap = at[ahead:] - at[:-ahead]
        near = (after[ahead:] == after[:-ahead]) & (gap < 4 * scale)
        if not near.any():
            break
        near &= gap >= 2 * scale
        places.append(at[:-ahead][near])
        distances.append(gap[near])
    return np.concatenate(places), np.concatenate(distances)


def periodic_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of all runs in sequences of word hashes with the given sizes, in order.

    The sequences stand in words one after another, and starts count from there.
    """
    ends = np.cumsum(sizes)
    of = np.repeat(np.arange(len(sizes)), sizes)
    joined = mix(np.arange(len(words) + len(sizes), dtype=np.uint64) + np.uint64(2**63))  # no two texts share the word after them
    joined[np.arange(len(words)) + of] = words
    sizes_there, place = sizes, np.arange(len(joined)) - np.repeat(np.arange(len(sizes)), sizes + 1)
    small = small_periods(joined)
    found = [np.stack([place[small[:, 0]], small[:, 1], small[:, 2]], axis=1)[small[:, 1] >= LEAST]]
    scale, periodic = DIRECT // 2, small
    while len(sizes_there) and 2 * PERIODS * scale <= sizes_there.max():
        # Texts that are too short for this scale are left out from here on.
        long = sizes_there >= 2 * PERIODS * scale
        stays = np.repeat(long, sizes_there + 1)
        moved = np.cumsum(stays) - 1
        periodic = periodic[stays[periodic[:, 0]]]
        periodic = np.concatenate([moved[periodic[:, :1]], periodic[:, 1:]], axis=1)
        joined, place, sizes_there = joined[stays], place[stays], sizes_there[long]
        prints = Fingerprints(joined)
        a, period = propose(joined, prints, scale, periodic)
        before = prints.agreement(a, a + period, -1)
        runs = np.stack([a - before, before + prints.agreement(a, a + period, 1) + period, period], axis=1)
        runs = np.unique(runs[runs[:, 1] >= np.maximum(LEAST, PERIODS * period)], axis=0)
        periodic = np.concatenate([periodic, runs])
        found.append(np.concatenate([place[runs[:, :1]], runs[:, 1:]], axis=1))
        scale *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    # A run also has the multiples of its period; the smallest one counts.
    runs = runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def find_runs(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: the id, n_words, runs and collapsed, the text without repetitions.

    A run is a longest stretch of words in which words a period apart are equal, of at least 24
    words and three periods, with its smallest period; start counts words from 0. runs are
    sorted by start and period. collapsed has the words that no run holds after its first period,
    joined by single spaces. Words are separated by ASCII white space. NULL and empty texts
    have no words and no runs. Repeated rows are searched one by one. Other columns of docs are
    ignored.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, first = [t or b"" for t in batch.column(1).to_pylist()], 0
            while first < len(texts):
                last, size = first, 0
                while last < len(texts) and size < PORTION:
                    size += len(texts[last])
                    last += 1
                yield collapse(batch.column(0)[first:last], texts[first:last])
                first = last

    def collapse(ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        hashes, of, _, _ = word_hashes(texts)
        sizes = np.bincount(of, minlength=len(texts))
        ends = np.cumsum(sizes)
        runs = periodic_runs(hashes, sizes)
        owner = np.searchsorted(ends, runs[:, 0], "right")
        starts = ends - sizes
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        kept = []
        for k, value in enumerate(texts):
            words = value.split()
            if bounds[k] < bounds[k + 1]:
                stays = np.ones(len(words), bool)
                for start, length, period in (runs[bounds[k] : bounds[k + 1]] - [starts[k], 0, 0]).tolist():
                    stays[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(stays)]
            kept.append(b" ".join(words))
        fields = [pa.array(c) for c in (runs[:, 0] - starts[owner], runs[:, 1], runs[:, 2])]
        listed = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(run)))
        return pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), listed, pa.array(kept, pa.binary())], names=[id, "n_words", "runs", "collapsed"])

    key = docs.schema[id].dataType.simpleString()
    found = docs.select(F.col(id), F.col(text).cast("binary")).mapInArrow(
        search, f"`{id}` {key}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_summary(docs: DataFrame) -> DataFrame:
    """find_runs as one flat row for each document: its number of runs, the one with the most periods, and checksums."""
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("exponent"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return find_runs(docs).withColumn("best", F.array_min(ranked)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
