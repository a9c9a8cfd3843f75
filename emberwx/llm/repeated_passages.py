"""Removes passages of `length` bytes or more that stand in the corpus more than once, exactly.

1. Every window of `length` bytes is named by the smallest hash of the short strings in it.
   Equal windows have equal names, and neighbouring windows mostly share one, so a text is
   a short list of runs of windows with one name. Only names that occur again can hold a
   repeated passage; the other runs end here.
2. The text of the remaining runs meets by name. Equal run texts count as one with a number
   of copies, so a group of copies, however large, is a single text.
3. Run texts are laid out in shards. A shard's suffix array is refined by doubling, as
   Larsson and Sadakane do: only suffixes that aren't told apart yet are sorted again. It
   stops at `length` bytes. Shards are merged by binary search for their windows' hashes.
4. A name that very much text shares, such as that of a short notice in a third of all
   documents, isn't compared in one task. Its windows are counted one by one, by hash.
5. The repeated windows go back to their documents, which lose every byte in one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwx.llm.columns import whole_text
from emberwx.llm.tables import saved
from emberwx.llm.word_hashes import window_hashes
from emberwx.operators.joins import join_small_side

#: Bytes of the strings whose smallest hash names a window.
SEED = 64
#: Windows of a text that are looked at together, and suffixes in a shard (a power of two of at least twice that).
PIECE, SHARD_BITS = 400_000, 20
#: Bytes of text that one task compares, and that names may share before their windows are spread over all tasks.
TASK_BYTES = 64_000_000


def window_names(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of length bytes: its name, and where the string with that hash begins first."""
    n = length - SEED + 1
    hashes = window_hashes(data, SEED)
    # The place in the low bits makes the first of equal hashes the smallest.
    low, reach = (hashes & ~np.uint64((1 << SHARD_BITS) - 1)) | np.arange(len(hashes), dtype=np.uint64), 1
    while reach * 2 <= n:
        low, reach = np.minimum(low[:-reach], low[reach:]), reach * 2
    if reach < n:
        low = np.minimum(low[: len(low) - (n - reach)], low[n - reach :])
    first = (low & np.uint64((1 << SHARD_BITS) - 1)).astype(np.int64)
    return hashes[first].view(np.int64), first


def runs(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Name, first window, number of windows, and whether the name's string stands in the run twice, for all runs of a text."""
    for begin in range(0, len(text) - length + 1, PIECE):
        names, first = window_names(np.frombuffer(text[begin : begin + PIECE + length - 1], np.uint8), length)
        starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
        ends = np.append(starts[1:], len(names))
        yield names[starts], starts + begin, ends - starts, first[starts] != first[ends - 1]


def refine(rank: np.ndarray, ahead: int, active: np.ndarray) -> np.ndarray:
    """Order the active suffixes of equal rank by the rank of what follows ahead bytes later; returns those still equal.

    A rank is the place in the suffix array at which its group begins, so it is changed in place.
    """
    bits = np.int64(SHARD_BITS)
    keys = np.sort((rank[active] << (2 * bits)) | (rank[active + ahead] << bits) | active)
    at, pairs = keys & ((1 << SHARD_BITS) - 1), keys >> bits
    places = np.arange(len(keys))
    new_pair = np.concatenate([[True], pairs[1:] != pairs[:-1]])
    groups = pairs >> bits
    new_group = np.concatenate([[True], groups[1:] != groups[:-1]])
    pair_start = np.maximum.accumulate(np.where(new_pair, places, 0))
    rank[at] = groups + pair_start - np.maximum.accumulate(np.where(new_group, places, 0))
    alone = new_pair & np.append(new_pair[1:], True)
    return np.sort(at[~alone])


def equal_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Ranks of all suffixes of data by their first length bytes; equal ranks are equal strings."""
    n, depth = len(data), 5
    padded = np.concatenate([data, np.zeros(length + depth, np.uint8)]).astype(np.int64)
    first = sum(padded[k : k + n] << (8 * (depth - 1 - k)) for k in range(depth))
    keys = np.sort((first << SHARD_BITS) | np.arange(n))
    at, groups = keys & ((1 << SHARD_BITS) - 1), keys >> SHARD_BITS
    new = np.concatenate([[True], groups[1:] != groups[:-1]])
    rank = np.zeros(n + length, np.int64)
    rank[at] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    active = np.sort(at[~(new & np.append(new[1:], True))])
    while depth < length and len(active):
        ahead = min(depth, length - depth)
        active = refine(rank, ahead, active)
        depth += ahead
    return rank[:n]


def repeated_windows(texts: list[bytes], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text, which of its windows of length bytes stand elsewhere too, in it, in another text or in a copy."""
    shards, size = [[]], 0
    for k, text in enumerate(texts):
        if size + len(text) >= 1 << SHARD_BITS:
            shards.append([])
            size = 0
        shards[-1].append(k)
        size += len(text)
    found: list[np.ndarray] = [np.zeros(0, bool)] * len(texts)
    names = []
    for shard in shards:
        data = np.frombuffer(b"".join(texts[k] for k in shard), np.uint8)
        sizes = np.array([len(texts[k]) for k in shard])
        starts = np.concatenate([[0], np.cumsum(sizes)]).astype(int)
        whole = np.repeat(starts[1:], sizes) - np.arange(len(data)) >= length  # windows that end within their text
        rank = equal_windows(data, length)
        times = np.bincount(rank[whole], minlength=len(data))
        repeated = whole & (times[rank] > 1)
        for i, k in enumerate(shard):
            found[k] = repeated[starts[i] : starts[i + 1] - length + 1] | (copies[k] > 1)
        if len(shards) > 1:
            hashes = window_hashes(data, length)
            own = [hashes[a : b - length + 1] for a, b in zip(starts[:-1], starts[1:], strict=True)]
            names.append((shard, own, np.unique(np.concatenate(own))))
    if names:
        every = np.sort(np.concatenate([n[2] for n in names]))
        for shard, own, _ in names:
            for k, hashes in zip(shard, own, strict=True):
                found[k] = found[k] | (np.searchsorted(every, hashes, "right") - np.searchsorted(every, hashes, "left") > 1)
    return found


def spans(windows: np.ndarray, length: int) -> np.ndarray:
    """First byte and end of each stretch that the marked windows cover, as rows."""
    at = np.flatnonzero(windows)
    if not len(at):
        return np.zeros((0, 2), np.int64)
    new = np.concatenate([[True], np.diff(at) > length])
    return np.stack([at[new], at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)] + length], axis=1)


def merged(parts: np.ndarray) -> np.ndarray:
    """Spans that touch or overlap as one, in order."""
    parts = parts[np.argsort(parts[:, 0], kind="stable")]
    ends = np.maximum.accumulate(parts[:, 1])
    new = np.flatnonzero(np.concatenate([[True], parts[1:, 0] > ends[:-1]])) if len(parts) else np.zeros(0, int)
    return np.stack([parts[new, 0], ends[np.append(new[1:] - 1, len(parts) - 1)]], axis=1) if len(parts) else parts


def _bytes(text: str | None) -> bytes:
    return (text or "").encode()


def widespread_repeats(texts: DataFrame, length: int) -> DataFrame:
    """name, same and found (starts and ends of repeated stretches) of texts (name, same, part, copies), however many share a name.

    Counts of equal windows are added up before the shuffle, so a window of a million texts is a few rows there.
    """
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                some = batch.iloc[first : first + 200]
                hashes = [window_hashes(np.frombuffer(part, np.uint8), length).view(np.int64) for part in some["part"]]
                counts = [len(h) for h in hashes]
                own = {c: np.repeat(some[c].to_numpy(), counts) for c in ("name", "same", "copies")}
                yield pd.DataFrame({**own, "at": np.concatenate([np.arange(n) for n in counts]), "window": np.concatenate(hashes)})

    def cover(at: pd.Series) -> pd.Series:
        return at.map(lambda a: spans(np.bincount(a) > 0, length).ravel().tolist())

    every = texts.mapInPandas(windows, "name long, same long, at int, window long, copies long")
    again = every.groupBy("window").agg(F.sum("copies").alias("times")).where("times > 1").select("window")
    marked = every.join(again, "window").groupBy("name", "same").agg(F.collect_list("at").alias("at"))
    return marked.select("name", "same", F.pandas_udf(cover, "array<int>")("at").alias("found"))


def repeated_spans(docs: DataFrame, length: int, task_bytes: int = TASK_BYTES) -> DataFrame:
    """key and spans (an array of start and end in bytes) of the rows (key, text) of docs that hold repeated passages."""
    def name_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 2000):
                some = batch.iloc[first : first + 2000]
                found = [(key, *run) for key, text in zip(some["key"], some["text"], strict=True) for run in runs(_bytes(text), length)]
                names, starts, counts, twice = (np.concatenate(c) for c in list(zip(*found, strict=True))[1:])
                keys = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
                yield pd.DataFrame({"key": keys, "name": names, "start": starts, "windows": counts, "times": twice + 1})

    named = saved(docs.mapInPandas(name_runs, "key long, name long, start long, windows int, times int"), "runs")
    again = named.groupBy("name").agg(F.sum("times").alias("times")).where("times > 1").select("name")
    wanted = named.join(again, "name").groupBy("key").agg(F.collect_set(F.struct("name", "start", "windows")).alias("runs"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                rows = []
                for key, text, own in batch.iloc[first : first + 200][["key", "text", "runs"]].itertuples(index=False):
                    data = _bytes(text)
                    for run in own:
                        part = data[run["start"] : run["start"] + run["windows"] + length - 1]
                        same = int.from_bytes(hashlib.blake2b(part, digest_size=8).digest(), "little", signed=True)
                        rows.append((key, run["name"], run["start"], same, len(part), part))
                yield pd.DataFrame(rows, columns=["key", "name", "start", "same", "size", "part"])

    texts = saved(docs.join(wanted, "key").mapInPandas(cut, "key long, name long, start long, same long, size long, part binary"), "passages")
    different = texts.groupBy("name", "same").agg(F.first("part").alias("part"), F.count("*").alias("copies"))
    sizes = texts.select("name", "same", "size").distinct().groupBy("name").agg(F.sum("size").alias("size"))
    widespread = saved(sizes.where(F.col("size") > task_bytes).select("name"), "widespread")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // task_bytes + 1)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        marked = repeated_windows(list(rows["part"]), rows["copies"].to_numpy(), length)
        found = [spans(m, length).ravel().tolist() for m in marked]
        return pd.DataFrame({"name": rows["name"], "same": rows["same"], "found": found})[[len(f) > 0 for f in found]]

    # Names are few beside their texts: at most one for each task_bytes of them.
    usual = join_small_side(different, widespread, ["name"], "left_anti")
    repeated = usual.groupBy(F.pmod("name", F.lit(parts))).applyInPandas(compare, "name long, same long, found array<int>")
    if not widespread.isEmpty():
        repeated = repeated.unionByName(widespread_repeats(join_small_side(different, widespread, ["name"], "left_semi"), length))
    placed = texts.select("key", "name", "start", "same").join(repeated, ["name", "same"])
    return placed.groupBy("key").agg(F.collect_set(F.struct("start", "found")).alias("spans"))


def remove_repeated(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 400, task_bytes: int = TASK_BYTES) -> DataFrame:
    """One row for each document: the id, n_bytes, removed (spans of start and end in bytes) and kept (the bytes that stay).

    Texts are taken as UTF-8. A byte is removed if it lies in a string of length bytes that
    also starts anywhere else in the corpus, be it in the same document; the first place is
    removed like the others. NULL and empty texts, and those shorter than length, keep all
    they have. Repeated rows are copies of each other. Other columns of docs are ignored.
    task_bytes bounds the text that one task compares; the result doesn't depend on it.
    """
    keyed = docs.select(F.col(id).alias("id"), whole_text(F.col(text)).alias("text")).withColumn("key", F.xxhash64("id", "text"))
    found = repeated_spans(keyed.select("key", "text").where(F.octet_length("text") >= length), length, task_bytes)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, value, own in batch.itertuples(index=False):
                data = _bytes(value)
                parts = [np.array(s["found"]).reshape(-1, 2) + s["start"] for s in own] if own is not None else []
                gone = merged(np.concatenate([np.zeros((0, 2), np.int64), *parts]))
                kept = b"".join(data[a:b] for a, b in zip([0, *gone[:, 1].tolist()], [*gone[:, 0].tolist(), len(data)], strict=True))
                rows.append((key, len(data), [{"start": a, "end": b} for a, b in gone.tolist()], kept))
            yield pd.DataFrame(rows, columns=[id, "n_bytes", "removed", "kept"])

    key = docs.schema[id].dataType.simpleString()
    return keyed.join(found, "key", "left").select("id", "text", "spans").mapInPandas(
        cut, f"`{id}` {key}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def repetition_summary(docs: DataFrame, length: int = 400) -> DataFrame:
    """remove_repeated as counts and a checksum of what stays, one flat row for each document."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeated(docs, length=length).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
