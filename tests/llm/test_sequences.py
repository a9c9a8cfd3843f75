"""Conversation trie, packing and periodic runs against plain Python. All texts and chat turns are made up for the tests."""

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from emberwx.llm import conversation_trie, periodic_runs, sequence_packing
from emberwx.llm.word_hashes import mix

TURNS = "conv_id long, turn long, role string, text string, depth int, a string"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _trie(conversations):
    """Every node of the tree, from whole conversations as tuples of turns."""
    members = collections.defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[conversations[c][:d]].append(c)
    inner, rows = {n[:-1] for n in members if n}, set()
    for node, own in members.items():
        under = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in under if n)
        ends = ",".join(str(c) for c in own if conversations[c] == node)
        rows.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own), sum(len(n) == len(node) + 1 for n in under), sum(n not in inner for n in under), saved, _sha(ends)))
    return rows


def test_conversation_trie(spark):
    pick = random.Random(2)
    turn = [("user", "hello there"), ("bot", "hello there"), ("user", ""), ("", "a b  c")]
    conversations = {c: tuple(pick.choice(turn) for _ in range(pick.choice([0, 1, 2, 3, 5, 8, 9, 33]))) for c in range(-3, 60)}
    conversations |= {c: conversations[7] for c in range(100, 160)} | {200: conversations[9] * 3}
    rows = [(c, d, t[0] or None, t[1] or None, 1, "x") for c, own in conversations.items() for d, t in enumerate(own)]
    pick.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1, "x")], TURNS).repartition(3)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    # Checksums pass over stretches of ten ids.
    found = conversation_trie.conversation_trie(turns, ids, stretch=10).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _trie(conversations)
    assert set(map(tuple, conversation_trie.conversation_trie(turns).collect())) == _trie({c: own for c, own in conversations.items() if own})


def test_turns_without_a_number_come_first(spark):
    rows = [(1, 2, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 1, "user", "b"), (3, 5, "user", "a"), (3, 5, "user", "a")]
    found = conversation_trie.conversation_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {(r["conv_id"], r["depth"], r["n_convs"]) for r in found.collect()} == {(1, 0, 3), (1, 1, 3), (1, 2, 2), (3, 2, 1)}


def test_no_conversations(spark):
    assert conversation_trie.conversation_trie(spark.createDataFrame([], TURNS)).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _odd_texts():
    pick = random.Random(4)
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(1, 9))) for _ in range(200)]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 900))) for _ in range(60)]
    return [*texts, None, "", " \n\t", "one", "one", " ".join(pick.choices(words, k=9000)), "It's <|endoftext|> x<|endoftext|>. Don't! ÉTÉ*** İx. été.̸ a b €*** 日本語, 😀!! 12,5 (a)b) ΑΣ."]


def test_packing_keeps_every_token_once(spark, tokenizer):
    from tokenizers import Tokenizer

    usual, texts = Tokenizer.from_file(tokenizer), dict(enumerate(_odd_texts()))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, row int, ids string").repartition(3)
    packed = sequence_packing.pack_documents(docs, tokenizer, length=256)
    rows = packed.collect()
    for i, text in texts.items():
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.array([*usual.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(r["ids"] for r in own) == ids, text
        assert all(r["ids_crc32"] == zlib.crc32(r["ids"]) and r["doc_tokens"] == len(ids) // 4 and r["length"] == len(r["ids"]) // 4 for r in own)
        assert [r["start"] for r in own] == [sum(r["length"] for r in own[:k]) for k in range(len(own))]
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    sizes = [sum(n for _, n in own) for own in sequences.values()]
    assert all([a for a, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:k]) for k in range(len(own))] for own in sequences.values())
    assert max(sizes) <= 256 and len(sizes) <= sum(sizes) / 256 * 1.05 + 1
    whole = {r["sequence_id"]: r for r in sequence_packing.training_sequences(packed).collect()}
    assert {s: len(r["ids"]) // 4 for s, r in whole.items()} == dict(zip(sequences, sizes, strict=True))
    assert all(r["doc_ends"][-1] == len(r["ids"]) // 4 for r in whole.values())


def test_pieces_of_many_groups_are_each_placed_once(spark):
    pick = random.Random(6)
    pieces = spark.createDataFrame([(i, pick.randint(1, 100)) for i in range(500)], "row long, length long")
    placed = sequence_packing.place_pieces(pieces, 100, group=60)
    assert placed.select("row").distinct().count() == placed.count() == 500
    assert placed.groupBy("sequence_id").sum("length").where("`sum(length)` > 100").count() == 0


def test_first_fit_decreasing():
    pick = random.Random(8)
    sizes = sorted((pick.randint(1, 50) for _ in range(300)), reverse=True)
    space, free = sequence_packing.FreeSpace(len(sizes), 50), [50] * len(sizes)
    for size in sizes:
        first = next(i for i, f in enumerate(free) if f >= size)
        assert space.put(size) == (first, free[first])
        free[first] -= size


def test_packing_nothing(spark, tokenizer):
    assert sequence_packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0


def _runs(words):
    """All runs by comparing words for every period, the smallest period for each stretch."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        same = [i for i in range(len(words) - q) if words[i] == words[i + q]]
        for k, i in enumerate(same):
            if k == 0 or same[k - 1] != i - 1:
                start = i
            if k + 1 == len(same) or same[k + 1] != i + 1:
                if i + 1 - start + q >= max(24, 3 * q):
                    found.setdefault((start, i + 1 - start + q), q)
    return sorted((s, n, q) for (s, n), q in found.items())


def _periodic(pick):
    """Words from a small alphabet with periodic stretches, some of them made of smaller ones."""
    words = []
    for _ in range(pick.randint(1, 5)):
        block = [pick.randint(0, pick.choice([1, 3, 50])) for _ in range(pick.randint(1, 60))]
        if pick.random() < 0.5:
            block = block[:4] * pick.randint(1, 8) + block[:7]
        words += (block * pick.randint(1, 6))[: pick.randint(1, 300)]
    return words


def test_runs_equal_those_of_all_periods():
    pick, total = random.Random(1), 0
    for _ in range(60):
        texts = [_periodic(pick) for _ in range(8)]
        sizes = np.array([len(t) for t in texts])
        starts = np.cumsum(sizes) - sizes
        hashes = mix(np.array(sum(texts, []), np.uint64) + np.uint64(1))
        want = [(s + a, n, q) for a, t in zip(starts.tolist(), texts, strict=True) for s, n, q in _runs(t)]
        assert list(map(tuple, periodic_runs.periodic_runs(hashes, sizes).tolist())) == want
        total += len(want)
    assert total > 500


def test_repetitions_are_dropped(spark):
    rows = [(1, "start " + "round and\n" * 20 + "end"), (1, "start " + "round and\n" * 20 + "end"), (2, None), (3, ""), (4, " \t"), (5, "no no " * 5), (6, "x " * 30000 + "é")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id int, text string, runs string, n_words int")
    found = [(r["doc_id"], r["n_words"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in periodic_runs.find_runs(docs).collect()]
    once = (1, 42, [(1, 40, 2)], "start round and end")
    assert sorted(found) == [once, once, (2, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""), (5, 5, [], " ".join(["no no"] * 5)), (6, 30001, [(0, 30000, 1)], "x é")]
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


def test_inputs_with_nothing_to_compare(spark):
    """Texts that share no n-gram, and benchmarks without a usable item."""
    from emberwx.llm import decontamination, similar_documents

    docs = spark.createDataFrame([(i, f"only {i} holds {i * 7} words like {i}{i} these") for i in range(6)], "doc_id long, text string")
    assert {(r["doc_id"], r["component_id"]) for r in similar_documents.group_similar(docs).collect()} == {(i, i) for i in range(6)}
    for items in ([], [(1, None)], [(1, ""), (2, "short")]):
        benchmark = spark.createDataFrame(items, "item_id int, text string")
        assert decontamination.find_passages(docs, benchmark).count() == 0
        assert decontamination.without_passages(docs, benchmark).count() == 6
