"""Finds passages of a benchmark in documents, also with small edits.

By the q-gram lemma, a region within k edits of an item of m bytes shares at least
m - q + 1 - k*q of its q-grams, on diagonals no further than k apart. Shared q-grams are
counted in overlapping bands of diagonals; only bands that reach the bound are aligned.
Documents are scanned where they lie; the benchmark goes to them in blocks of limited size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8
#: Bytes of benchmark text sent to the documents at once.
BLOCK_BYTES = 8_000_000
#: Documents scanned in one pass of numpy.
SCAN_ROWS = 500
_BITS, _MIX = 22, np.uint64(0x9E3779B97F4A7C15)


def normalized(text: str | None) -> bytes:
    """The text in lower case with each run of white space as one space, as UTF-8."""
    return " ".join((text or "").lower().split()).encode()


def _grams(data: np.ndarray) -> np.ndarray:
    """Every Q bytes of data as one number."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray((len(data) - Q + 1,), "<u8", np.ascontiguousarray(data), strides=(1,)).copy()


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * _MIX) >> np.uint64(64 - _BITS)


class BenchmarkIndex:
    """The q-grams of a block of items, sorted, with the edits that each item allows."""

    def __init__(self, ids: list, texts: list[bytes], edit_share: float):
        self.ids, self.items = ids, [np.frombuffer(t, np.uint8) for t in texts]
        self.lengths = np.array([len(t) for t in texts])
        # The lemma needs a positive bound, so short items allow fewer edits.
        self.edits = np.maximum(0, np.minimum((edit_share * self.lengths).astype(int), (self.lengths - Q) // Q))
        self.needed = self.lengths - Q + 1 - self.edits * Q
        grams = [_grams(i) for i in self.items]
        every = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(every, kind="stable")
        self.grams = every[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.offset = np.concatenate([np.zeros(0, int), *[np.arange(len(g)) for g in grams]])[order].astype(int)
        self.filled = np.zeros(1 << _BITS, bool)
        self.filled[_slots(self.grams)] = True

    def hits(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place, item and diagonal of each q-gram that data shares with an item."""
        grams = _grams(data)
        at = np.flatnonzero(self.filled[_slots(grams)])
        first, last = np.searchsorted(self.grams, grams[at], "left"), np.searchsorted(self.grams, grams[at], "right")
        n = last - first
        entry = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        place = np.repeat(at, n)
        return place, self.item[entry], place - self.offset[entry]

    def regions(self, data: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int]]:
        """Document, item and first diagonal of each band that holds enough shared q-grams.

        data holds the documents one after another, each beginning at its entry of starts.
        """
        place, item, diagonal = self.hits(data)
        doc = np.searchsorted(starts, place, "right") - 1
        pair = doc * len(self.items) + item
        enough = np.bincount(pair)[pair] >= self.needed[item] if len(pair) else np.zeros(0, bool)
        pair, item, diagonal = pair[enough], item[enough], diagonal[enough]
        width, longest = 2 * (self.edits[item] + 1), int(self.lengths.max(initial=0))
        found = []
        for half in (0, 1):  # bands overlap by half, so that one of them holds all diagonals of a match
            band = (diagonal + longest + half * width // 2) // width
            order = np.lexsort([band, pair])
            new = np.flatnonzero(np.diff(pair[order], prepend=-1) | np.diff(band[order], prepend=-1))
            counts, at = np.diff(np.append(new, len(order))), order[new]
            at = at[counts >= self.needed[item[at]]]
            found += zip(pair[at] // len(self.items), item[at], band[at] * width[at] - half * width[at] // 2 - longest, strict=True)
        return sorted({(int(d), int(i), int(f)) for d, i, f in found})


    def best_matches(self, texts: list[bytes]) -> dict[tuple[int, int], tuple[int, int]]:
        """Edits and end of the closest match for each pair of text and item within the item's edits."""
        gap = b"\0" * Q
        starts = np.cumsum([0, *[len(t) + Q for t in texts]])
        data, best = np.frombuffer(gap.join([*texts, b""]), np.uint8), {}
        regions = np.array(self.regions(data, starts[:-1]), dtype=int).reshape(-1, 3)
        for some in np.array_split(regions, len(regions) // 500 + 1):
            doc, i, first = some.T
            costs, ends = align([self.items[k] for k in i], data, first, starts[doc], starts[doc + 1] - Q, int(self.edits[i].max(initial=0)))
            for d, k, *match in zip(doc.tolist(), i.tolist(), costs.tolist(), (ends - starts[doc]).tolist(), strict=True):
                if match[0] <= self.edits[k]:
                    best[d, k] = min(best.get((d, k), match), match)
        return best


def align(items: list[np.ndarray], data: np.ndarray, first: np.ndarray, begin: np.ndarray, end: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """For each item: the fewest edits that turn it into a part of data near diagonal first, and where that part ends.

    The part lies between begin and end. Diagonals from first - edits to first + 3 * edits + 1
    are looked at, which hold every match within edits; all items advance together.
    """
    width, longest = 4 * edits + 2, max(map(len, items), default=0)
    low = first - edits
    at = low[:, None] + np.arange(longest + width)
    text = np.where((at >= begin[:, None]) & (at < end[:, None]), data[np.clip(at, 0, len(data) - 1)], -1).astype(np.int16)
    letters = np.full((longest, len(items)), -2, np.int16)
    for k, item in enumerate(items):
        letters[: len(item), k] = item
    lengths = np.array([len(i) for i in items])
    step = np.arange(width, dtype=np.int16)
    cost = np.zeros((len(items), width), np.int16)
    costs, ends = np.zeros(len(items), int), np.zeros(len(items), int)
    for i in range(longest):
        new = cost + (text[:, i : i + width] != letters[i][:, None])
        new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(new - step, axis=1) + step
        done = lengths == i + 1
        if done.any():
            costs[done], ends[done] = cost[done].min(axis=1), cost[done].argmin(axis=1) + low[done] + i + 1
    return costs, ends


def find_passages(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", edit_share: float = 0.1) -> DataFrame:
    """One row for each benchmark item found in a document: the id, item_id, edits and end.

    An item is found if a part of the document's text equals it up to edit_share edits for
    each byte; letter case and the amount of white space don't matter. end is the byte after
    the passage in the normalized text, for the place with the fewest edits. An item of m bytes
    allows at most (m - Q) / Q edits, which is less than edit_share for short items. Items and
    documents that are NULL, empty or shorter than Q bytes match nothing. Repeated items and
    documents each give their own rows. Other columns are ignored.
    """
    items = benchmark.select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    key, item_key = docs.schema[id].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()

    def scan(rows: list) -> DataFrame:
        usable = [(i, t) for i, t in ((r[0], normalized(r[1])) for r in rows) if len(t) >= Q]
        schema = f"`{id}` {key}, item_id {item_key}, edits int, end int"
        if not usable:
            return docs.sparkSession.createDataFrame([], schema)

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = BenchmarkIndex([i for i, _ in usable], [t for _, t in usable], edit_share)
            for batch in batches:
                for first in range(0, len(batch), SCAN_ROWS):
                    docs_now = batch.iloc[first : first + SCAN_ROWS]
                    texts = [normalized(t) for t in docs_now.iloc[:, 1]]
                    best = index.best_matches(texts)
                    keys = docs_now.iloc[:, 0].tolist()
                    found = [(keys[d], index.ids[i], *match) for (d, i), match in best.items()]
                    if found:  # an empty list has no type that Spark could take for a text id
                        yield pd.DataFrame(found, columns=[id, "item_id", "edits", "end"])

        return docs.select(id, text).mapInPandas(search, schema)

    return reduce(DataFrame.unionAll, [scan(items.where(block == b).collect()) for b in range(blocks)])


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs without the documents that hold a benchmark item, with all their columns."""
    found = find_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
