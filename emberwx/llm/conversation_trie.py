"""The tree of all conversation beginnings, with totals for each subtree.

Conversations are sequences of turns; those with the same beginning share the nodes of it.
The tree is built by cutting sequences at half of the greatest depth, again and again:

1. Each beginning that ends at a cut gets a name, which is the root of what follows it. Upper
   and lower halves are then treated alike and at the same time, so a sequence of n turns
   takes log n steps. Names depend on the turns alone, so every task gives the same ones.
2. Down at single turns, one grouping by name makes all nodes. A node belongs to its smallest
   conversation; what a conversation owns is the end of its sequence.
3. On the way up, totals of lower halves are grafted on to the upper ones. Each sequence adds up
   what it owns, and a second grouping adds the sequences together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwx.llm.columns import WORD, whole_text
from emberwx.llm.tables import saved
from emberwx.llm.word_hashes import mix

#: Conversation ids that are joined into one text before hashing; ids of one stretch of this width.
STRETCH = 1 << 20
_LEFT = np.uint64(0x9E3779B97F4A7C15)


def slots(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places 0 to size of all sequences, one after another, and each slot's sequence."""
    sequence = np.repeat(np.arange(len(sizes)), sizes + 1)
    first = np.cumsum(sizes + 1) - sizes - 1
    return np.arange(len(sequence)) - first[sequence], sequence


def name_beginnings(turns: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The name of what stands before each slot, from the digests of the turns in the slots.

    A slot below a cut takes the name of the beginning up to the cut as its root, halves what
    is left, and so on. The stretches between cuts have names of their own, made bottom-up.
    """
    stretches, width = [turns], 1
    while 2 * width <= place.max(initial=0):
        half = stretches[-1]
        stretches.append(mix(half * _LEFT + np.concatenate([half[width:], np.zeros(min(width, len(half)), np.uint64)])))
        width *= 2
    names, at = np.zeros(len(turns), np.uint64), np.arange(len(turns))
    for level in reversed(range(len(stretches))):
        below = np.flatnonzero(place >> level & 1)
        cut = at[below] - (place[below] & ((2 << level) - 1))
        names[below] = mix(names[below] * _LEFT + stretches[level][cut] + np.uint64(level + 1))
    return names


def graft(values: np.ndarray, place: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each slot, the sum of values from there to the end of its sequence, which has that slot's entry of sizes turns.

    Totals of lower halves are added to the upper ones, from single slots up.
    """
    totals, at, width = values.copy(), np.arange(len(values)), 1
    while width <= place.max(initial=0):
        lower = (place & -(2 * width)) + width  # where the lower half begins
        upper = np.flatnonzero((place & width == 0) & (lower <= sizes))
        totals[upper] += totals[at[upper] - place[upper] + lower[upper]]
        width *= 2
    return totals


def _flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def sequences(turns: DataFrame, conversations: DataFrame | None, id: str, turn: str, role: str, text: str) -> DataFrame:
    """conv_id, and for its beginnings of 0, 1, ... turns their names (a and b together) and the words of their last text."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    digests = turns.where(F.col(id).isNotNull()).select(
        F.col(id).alias("conv_id"),
        F.struct(F.col(turn).isNotNull().alias("numbered"), F.col(turn).alias("turn"), F.xxhash64(F.lit(1), *parts).alias("a"),
                 F.xxhash64(F.lit(2), *parts).alias("b"), F.regexp_count(whole_text(F.col(text)), F.lit(WORD)).cast("long").alias("words")).alias("turn"))
    rows = digests.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        rows = conversations.select(F.col(id).alias("conv_id")).where("conv_id is not null").distinct().join(rows, "conv_id", "left")
    column = {c: F.coalesce(F.col("turns")[c], F.array().cast("array<long>")) for c in ("a", "b", "words")}

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            place, _ = slots(sizes)
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes + 1)]), pa.int32())
            filled, out = place < np.repeat(sizes, sizes + 1), [batch.column(0)]
            for column in (1, 2):
                digests = np.zeros(len(place), np.uint64)
                digests[filled] = _flat(batch.column(column)).view(np.uint64)
                out.append(pa.ListArray.from_arrays(offsets, pa.array(name_beginnings(digests, place).view(np.int64))))
            words = np.zeros(len(place), np.int64)
            words[place > 0] = _flat(batch.column(3))
            out.append(pa.ListArray.from_arrays(offsets, pa.array(words)))
            yield pa.RecordBatch.from_arrays(out, names=["conv_id", "a", "b", "words"])

    return rows.select("conv_id", *[c.alias(n) for n, c in column.items()]).mapInArrow(name, "conv_id long, a array<long>, b array<long>, words array<long>")


def subtree_sums(owned: DataFrame) -> DataFrame:
    """One row for each conversation and node on its way down, with what the conversation adds to the node.

    owned has a conversation's names and words, the depth of the first node that it owns, how many
    conversations each of its own nodes has, and whether its last node is a leaf.
    """
    names = ["a", "b", "conv_id", "depth", "parent_id", "parent_a", "parent_b", "n_convs", "n_children", "n_leaves", "saved_tokens"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first, leaf = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 4, 6))
            sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) - 1
            a, b, words = (_flat(batch.column(c)) for c in (1, 2, 3))
            place, of = slots(sizes)
            own, top = place >= first[of], place == first[of]
            members = np.ones(len(place), np.int64)
            members[own] = _flat(batch.column(5))
            saved_tokens = graft(np.where(own, (members - 1) * words, 0), place, sizes[of])
            above = np.maximum(np.arange(len(place)) - 1, 0)
            hangs = top & (place > 0)
            columns = [(a, None), (b, None), (ids[of], own), (place, own), (ids[of], own & ~top), (a[above], hangs), (b[above], hangs), (members, own),
                       (((place < sizes[of]) & (place >= first[of] - 1)).astype(np.int64), None), (leaf[of].astype(np.int64), None), (saved_tokens, None)]
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64(), mask=None if known is None else ~known) for v, known in columns], names=names)

    return owned.select("conv_id", "a", "b", "words", "first", "members", "leaf").mapInArrow(add_up, ", ".join(f"{n} long" for n in names))


def checksums(ends: DataFrame, stretch: int) -> DataFrame:
    """a, b and the SHA-256 of the comma-joined conv_ids, in order, for each node at which conversations end.

    Ids are joined in stretches before they meet, and a node's stretches pass by one after
    another, so copies of one conversation, however many, are never held together.
    """
    texts = ends.groupBy("a", "b", F.floor(F.col("conv_id") / stretch).alias("stretch")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True):
                if (a, b) == node:
                    running.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, running.hexdigest()))
                node, running = (a, b), hashlib.sha256(ids.encode())
            yield _digests(done)
        if node is not None:
            yield _digests([(*node, running.hexdigest())])

    def _digests(rows: list) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], names=["a", "b", "ends_sha256"])

    ordered = texts.repartition("a", "b").sortWithinPartitions("a", "b", "stretch").select("a", "b", "ids")
    return ordered.mapInArrow(digest, "a long, b long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, id: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text", stretch: int = STRETCH) -> DataFrame:
    """One row for each distinct beginning of a conversation: conv_id, depth and the totals of its subtree.

    A beginning of d turns is a node of depth d; it is named by its smallest conv_id and depth.
    parent_conv_id is the parent's conv_id. n_convs counts the conversations that begin so,
    n_children the nodes right below, n_leaves the childless nodes in the subtree, itself
    included. saved_tokens is how many words needn't be processed again if each node's last text
    is processed once for all its conversations, summed over the subtree. ends_sha256 is
    the checksum of the comma-joined conv_ids that end here.

    Turns are ordered by number, those without one first; equal numbers are ordered by a hash of
    role and text, so the order of rows never matters. A NULL role or text counts as empty, and
    repeated turns count each. Turns without a conv_id are left out. conversations lists
    conv_ids that may have no turns; they end at the root. Without conversations there is no
    root. The digests of one conversation's turns, 40 bytes each, must fit into a row.
    """
    paths = saved(sequences(turns, conversations, id, turn, role, text), "conversations")
    node = F.posexplode(F.arrays_zip("a", "b"))
    steps = paths.select("conv_id", F.size("a").alias("size"), node.alias("depth", "name")).select("conv_id", "size", "depth", "name.a", "name.b")
    nodes = steps.groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("members"), F.max("size").alias("longest"))
    own = nodes.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("depth", "members"))).alias("own"), F.max("depth").alias("last"), F.max_by("longest", "depth").alias("longest"))
    owned = paths.join(own.select("conv_id", F.col("own.depth")[0].cast("long").alias("first"), F.col("own.members").alias("members"),
                                  (F.col("longest") == F.col("last") + 1).alias("leaf")), "conv_id")
    sums = subtree_sums(owned).groupBy("a", "b").agg(
        *[F.max(c).alias(c) for c in ("conv_id", "depth", "parent_id", "parent_a", "parent_b", "n_convs")],
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    ends = checksums(paths.select(F.element_at("a", -1).alias("a"), F.element_at("b", -1).alias("b"), "conv_id"), stretch)
    totals = saved(sums.join(ends, ["a", "b"], "left"), "nodes")

    def finished(rows: DataFrame, parent: str) -> DataFrame:
        return rows.select("conv_id", "depth", F.expr(parent).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
                           F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

    # Most parents are known: the node above has the same smallest conversation, or is the root.
    root = totals.where("depth = 0").select("conv_id").first()
    smallest = "null" if root is None else str(root[0])
    deeper = totals.where("depth > 1 and parent_id is null")
    parents = totals.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("above"))
    return finished(totals.where("depth < 2 or parent_id is not null"), f"case when depth > 0 then coalesce(parent_id, {smallest}) end").unionAll(
        finished(deeper.join(parents, ["parent_a", "parent_b"]), "above"))
