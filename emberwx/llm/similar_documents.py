"""Groups documents by the Jaccard similarity of their word n-grams, exactly.

1. Equal sets of n-grams are one set, named by a hash of its members.
2. n-grams meet by hash range to learn in how many sets each occurs. That gives the global
   order, rarest first. An n-gram that only one set holds can't be shared, and a set with
   too many of those can't be similar to any other; most documents end here.
3. Similar sets share an n-gram among the rarest of each (the prefix), so sets are divided
   into families that are connected by such n-grams.
4. Within a family, sets lie in a trie, in blocks of limited size. All queries walk the
   trie together, so the overlap with a shared beginning is counted once, and a query
   leaves a subtree once what remains can't reach the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwx.llm.packing import PACKED, hash_range, pack, unpack
from emberwx.llm.tables import saved
from emberwx.llm.word_hashes import mix, portions, word_hashes
from emberwx.operators.components import connected_components

#: n-grams in one block of a family; a pair of blocks is one unit of work.
BLOCK = 250_000
#: Bytes of text whose n-grams share a hash range, which one task compares.
RANGE_BYTES = 64_000_000


def ngram_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """Each text's set of n-gram hashes, sorted. A text with fewer than n words has all of them as one; without words, none."""
    words, text, _, _ = word_hashes(texts)
    last = np.searchsorted(text, np.arange(len(texts)), "right")
    first = np.concatenate([[0], last[:-1]]).astype(int)
    grams = np.zeros(len(words), np.uint64)
    for k in range(n):
        grams = mix(grams + np.concatenate([words[k:], np.zeros(k, np.uint64)])) if len(words) >= k else grams
    sets = []
    for a, b in zip(first.tolist(), last.tolist(), strict=True):
        if b - a >= n:
            sets.append(np.unique(grams[a : b - n + 1]))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for k in range(a, b):
                whole = mix(whole + words[k])
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def set_name(grams: np.ndarray) -> int:
    """A hash of the whole set; 0 for the empty set."""
    if not len(grams):
        return 0
    return int(mix(np.array([mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))])).view(np.int64)[0]) or 1


def name_sets(docs: DataFrame, id: str, text: str, n: int) -> DataFrame:
    """The id, n_shingles (the set's size) and set (its name) of each document."""
    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, part in portions(batch.iloc[:, 1]):
                sets = ngram_sets(part, n)
                yield pd.DataFrame({id: batch.iloc[first : first + len(part), 0].to_numpy(), "n_shingles": [len(s) for s in sets], "set": [set_name(s) for s in sets]})

    key = docs.schema[id].dataType.simpleString()
    return docs.select(id, text).mapInPandas(name, f"`{id}` {key}, n_shingles long, set long")


def shared_ngrams(docs: DataFrame, text: str, n: int, threshold: float, parts: int) -> DataFrame:
    """The sets that may be similar to another one: set, size, and their n-grams that other sets hold too, rarest first.

    grams and shared_by (in how many sets each occurs) are arrays of bytes.
    """
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            different = {}  # many copies of one text travel as one set
            for _, part in portions(batch.iloc[:, 0]):
                different.update((set_name(s), s) for s in ngram_sets(part, n) if len(s))
            names = np.array(list(different), np.int64)
            sizes = np.array([len(s) for s in different.values()], np.int64)
            if len(names):
                grams = np.concatenate(list(different.values()))
                # An entry's part is its hash range; the sets' n-grams are sorted, so each range is one run.
                run = np.repeat(np.arange(len(names)), sizes) * parts + hash_range(grams, parts)
                runs, counts = np.unique(run, return_counts=True)
                yield pack(names[runs // parts], sizes[runs // parts], counts, grams, runs % parts)

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        counts, grams = unpack(rows["counts"], np.int32), unpack(rows["grams"], np.uint64)
        sets, sizes = (np.repeat(unpack(rows[c], kind), counts) for c, kind in (("sets", np.int64), ("sizes", np.int32)))
        order = np.lexsort([sets, grams])
        sets, sizes, grams = sets[order], sizes[order], grams[order]
        new = np.concatenate([[True], (grams[1:] != grams[:-1]) | (sets[1:] != sets[:-1])])  # copies from different batches
        sets, sizes, grams = sets[new], sizes[new], grams[new]
        at = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        times = np.diff(np.append(at, len(grams)))
        shared_by = np.repeat(times, times)
        keep = np.flatnonzero(shared_by > 1)
        keep = keep[np.argsort(sets[keep], kind="stable")]
        names, at, counts = np.unique(sets[keep], return_index=True, return_counts=True)
        return pack(names, sizes[keep][at], counts, grams[keep], (names.view(np.uint64) % np.uint64(parts)).astype(np.int64), shared_by[keep])

    def gather(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        counts, grams, shared_by = unpack(rows["counts"], np.int32), unpack(rows["grams"], np.uint64), unpack(rows["shared_by"], np.uint32)
        sets, sizes = (np.repeat(unpack(rows[c], kind), counts) for c, kind in (("sets", np.int64), ("sizes", np.int32)))
        order = np.lexsort([grams, shared_by, sets])
        sets, sizes, grams, shared_by = sets[order], sizes[order], grams[order], shared_by[order]
        names, at, counts = np.unique(sets, return_index=True, return_counts=True)
        needed = np.ceil(threshold * sizes[at] - 1e-9)
        found = [(int(names[i]), int(sizes[at[i]]), grams[at[i] : at[i] + counts[i]].tobytes(), shared_by[at[i] : at[i] + counts[i]].tobytes())
                 for i in np.flatnonzero(counts >= needed)]
        return pd.DataFrame(found, columns=["set", "size", "grams", "shared_by"])

    entries = docs.select(text).mapInPandas(spread, PACKED)
    counted = entries.groupBy("part").applyInPandas(count, PACKED)
    return counted.groupBy("part").applyInPandas(gather, "set long, size int, grams binary, shared_by binary")


def families(shared: DataFrame, threshold: float) -> DataFrame:
    """node (a set) and component (its family) of all sets that share a prefix n-gram with another one."""
    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets, grams = [], []
            for name, size, own in zip(batch["set"], batch["size"], batch["grams"], strict=True):
                own = np.frombuffer(own, np.int64)
                # n-grams of this set alone come first in its order and take up part of the prefix.
                length = len(own) - math.ceil(threshold * size - 1e-9) + 1
                grams.append(own[:length])
                sets.append(np.full(length, name))
            if sets:
                yield pd.DataFrame({"set": np.concatenate(sets), "gram": np.concatenate(grams)})

    entries = shared.mapInPandas(prefixes, "set long, gram long")
    first = entries.groupBy("gram").agg(F.min("set").alias("b"), F.max("set").alias("last")).where("b != last").select("gram", "b")
    return connected_components(entries.join(first, "gram").select(F.col("set").alias("a"), "b").where("a != b"))


class Trie:
    """Sets in a global order, sorted so that each subtree is a run of them."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        self.order, self.sets = np.array(order, int), [sets[i] for i in order]
        self.sizes, self.lengths = sizes[self.order], np.array([len(sets[i]) for i in order])

    def overlaps(self, holds: np.ndarray, sizes: np.ndarray, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
        """For each stored set with partners: its number, and the queries at least threshold similar to it.

        holds tells which query holds which n-gram; sizes are the queries' sizes.
        """
        share = threshold / (1 + threshold)
        todo = [(0, len(self.sets), 0, np.arange(len(sizes)), np.zeros(len(sizes), np.int32))]
        while todo:
            low, high, depth, queries, overlap = todo.pop()
            first, last = self.sets[low], self.sets[high - 1]
            n = min(len(first), len(last))
            differ = np.flatnonzero(first[depth:n] != last[depth:n])
            end = depth + int(differ[0]) if len(differ) else n
            if end > depth:
                overlap = overlap + holds[np.ix_(first[depth:end], queries)].sum(axis=0, dtype=np.int32)
            # Subtrees are left by queries that the longest set in them can't bring to the threshold.
            least = np.ceil(share * (sizes[queries] + self.sizes[low:high].min()) - 1e-9)
            alive = overlap + (self.lengths[low:high].max() - end) >= least
            queries, overlap = queries[alive], overlap[alive]
            if not len(queries):
                continue
            while low < high and len(self.sets[low]) == end:
                similar = overlap >= share * (sizes[queries] + self.sizes[low]) - 1e-9
                if similar.any():
                    yield int(self.order[low]), queries[similar]
                low += 1
            if low < high:
                branches = np.array([self.sets[i][end] for i in range(low, high)])
                cuts = [0, *(np.flatnonzero(np.diff(branches)) + 1).tolist(), high - low]
                todo += [(low + a, low + b, end, queries, overlap) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def similar_pairs(left: list[tuple], right: list[tuple], threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """Numbers of sets on the right, each with the numbers of the similar ones on the left.

    A set is its size, its n-grams and in how many sets each occurs. Common n-grams come
    first in the trie, so that similar sets share long beginnings.
    """
    grams, at = np.unique(np.concatenate([s[1] for s in right]), return_index=True)
    shared_by = np.concatenate([s[2] for s in right])[at]
    place = np.empty(len(grams), np.int64)
    place[np.lexsort([grams, -shared_by.astype(np.int64)])] = np.arange(len(grams))
    trie = Trie([np.sort(place[np.searchsorted(grams, s[1])]) for s in right], np.array([s[0] for s in right]))
    portion = max(1, 40_000_000 // max(1, len(grams)))
    for first in range(0, len(left), portion):
        queries = left[first : first + portion]
        holds = np.zeros((len(grams), len(queries)), np.uint8)
        for q, (_, own, _) in enumerate(queries):
            i = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            holds[place[i[grams[i] == own]], q] = 1
        for stored, found in trie.overlaps(holds, np.array([s[0] for s in queries]), threshold):
            yield stored, found + first


def link_families(shared: DataFrame, members: DataFrame, threshold: float, parts: int) -> DataFrame:
    """set, linked (a set that it is connected with) and n_similar (how many sets are similar to it), from each unit of work."""
    rows = shared.join(members.withColumnRenamed("node", "set"), "set")
    weight = F.octet_length("grams") / 8
    blocks = members.withColumnRenamed("node", "set").join(shared.select("set", weight.alias("weight")), "set") \
        .groupBy("component").agg(F.ceil(F.sum("weight") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    # A family of one block shares its task with others; each pair of a larger family's blocks has a task of its own.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = rows.join(blocks, "component").withColumn("own", own).withColumn("other", other).select(
        "set", "size", "grams", "shared_by", "component", "own",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(parts))).otherwise(F.col("component")).alias("task"),
        F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def join(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, family in rows.groupby("component"):
            names = family["set"].to_numpy()
            sets = [(size, np.frombuffer(g, np.uint64), np.frombuffer(s, np.uint32)) for size, g, s in zip(family["size"], family["grams"], family["shared_by"], strict=True)]
            left, right = (np.flatnonzero(family["own"] == b) for b in key[1:])
            root, degree = np.arange(len(names)), np.zeros(len(names), np.int64)
            if not len(left) or not len(right):
                continue
            for stored, found in similar_pairs([sets[i] for i in left], [sets[i] for i in right], threshold):
                a, b = right[stored], left[found]
                b = b[b != a]
                degree[a] += len(b)
                if key[1] != key[2]:
                    degree[b] += 1
                for i in {_root(root, k) for k in b.tolist()}:
                    root[i] = _root(root, a)
            linked = np.flatnonzero(degree)
            out.append(pd.DataFrame({"set": names[linked], "linked": names[[_root(root, i) for i in linked]], "n_similar": degree[linked]}))
        return pd.concat(out) if out else pd.DataFrame({"set": [], "linked": [], "n_similar": []})

    return dealt.groupBy("task", "i", "j").applyInPandas(join, "set long, linked long, n_similar long")


def _root(root: np.ndarray, i: int) -> int:
    while root[i] != i:
        root[i] = root[root[i]]
        i = root[i]
    return int(i)


def group_similar(docs: DataFrame, id: str = "doc_id", text: str = "text", n: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row for each document: the id, n_shingles, component_id and n_similar.

    Two documents are linked if their sets of word n-grams have a Jaccard similarity of at
    least threshold; component_id is the smallest id that a document is connected with by
    links, and n_similar counts the different other sets that are similar to its own. A
    text with fewer than n words counts as one n-gram. NULL and empty texts have an empty
    set, are linked with nothing, and are their own component. Equal texts are linked, so
    repeated rows share a component. Other columns of docs are ignored.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES + 1)
    shared = saved(shared_ngrams(docs, text, n, threshold, parts), "ngrams")
    found = saved(link_families(shared, saved(families(shared, threshold), "families"), threshold, parts), "similar")
    classes = connected_components(found.select(F.col("set").alias("a"), F.col("linked").alias("b"))).withColumnRenamed("node", "set")
    known = found.groupBy("set").agg(F.sum("n_similar").alias("n_similar")).join(classes, "set", "left")
    named = saved(name_sets(docs, id, text, n), "sets").join(known, "set", "left").withColumn("component", F.coalesce("component", "set"))
    first = named.groupBy("component").agg(F.min(id).alias("first"))
    return named.join(first, "component").select(
        id, "n_shingles", F.when(F.col("n_shingles") == 0, F.col(id)).otherwise(F.col("first")).alias("component_id"),
        F.coalesce("n_similar", F.lit(0)).alias("n_similar"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """docs with the first row of each group of similar ones, with all their columns.

    The first row is one with the smallest doc_id; rows without a doc_id come last. Repeated
    rows are copies like any others. Rows with a NULL or empty text all stay.
    """
    # The numbers are in a written table, so a row that is read again keeps its own.
    row = "_".join(["row", *docs.columns])  # longer than any column's name, so it can't be taken
    rows = saved(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    groups = saved(group_similar(rows, id=row).select(row, "component_id"), "groups")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(F.min(place)[row].alias(row))
    return rows.join(groups.join(first, row, "left_anti"), row, "left_anti").select(docs.columns)
