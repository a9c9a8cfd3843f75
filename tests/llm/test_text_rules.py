"""Licence, secret, quality and language-model results on the documents table, against plain Python."""

import collections
import hashlib
import math
import re
import zlib

import pytest

from emberwx.llm import queries

WORD = re.compile("[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts(spark, sf_small):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()}


def _rows(frame):
    rows = {r["doc_id"]: r for r in frame.collect()}
    assert len(rows) == frame.count()
    return rows


def test_licence_phrases(spark, sf_small, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    rows = _rows(queries.license_scan_query(spark, sf_small))
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(UPPER))
        found = [(k, label) for p, label in phrases.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        starts, labels = [k for k, _ in found], sorted({label for _, label in found})
        row = rows[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(found), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(labels) and set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_known_secret_formats(spark, sf_small, texts):
    assign = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
    rows = _rows(queries.secret_scan_query(spark, sf_small))
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        kinds = collections.Counter(s[2] for s in spans)
        base = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        assert (rows[i].n_assign, rows[i].n_access, rows[i].n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert rows[i].base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(rows[i].spans.split(",")) | {""}


def test_quality_measurements(spark, sf_small, texts):
    rows = _rows(queries.quality_rules_query(spark, sf_small))
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        again = {j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(k, k + 5)}
        row = rows[i]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(again))
        assert row.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words)) and not (row.base_failed and row.kept)


def test_word_model(spark, sf_small, texts):
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    tokens = {i: [*WORD.findall(t.translate(UPPER)), None] for i, t in texts.items()}
    counts = collections.Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    total = sum(counts.values())
    size = math.log10(total + len(counts) + 1)
    rows = _rows(queries.language_model_query(spark, sf_small))
    assert rows.keys() == texts.keys()
    for i, ws in tokens.items():
        row = rows[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[i], len(ws), sum(counts[w] > 0 for w in ws), total)
        assert row.base_score == pytest.approx(sum(math.log10(counts[w] + 1) - size for w in ws), rel=1e-9)
        assert math.isfinite(row.score) and row.score < 0
