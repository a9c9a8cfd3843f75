"""Finds licence notices in documents, by exact phrase and by set similarity to templates.

A template's distinct words are ordered by how many documents hold them, rarest first. A
block of text that holds the share `threshold` of those words must hold one of the first
`size - needed + 1` of them (the prefix), so only blocks around such a word are compared.
Everything is a column expression: the templates are a fixed small list, each document is
judged in its own row, and no row is shuffled.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwx.llm.columns import let, whole_text

#: What stands between words, which are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that name a licence outright, with the licence's label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening words of well-known licence grants and notices, with the licence's label.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     "associated documentation files, to deal in the Software without restriction"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the "
     "License at apache org licenses LICENSE 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
     "provided that the following conditions are met"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
     "General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
     "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution International License"),
]


BLOCKS = "array<struct<start:int,end:int,label:string,share:double>>"


def template_words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def terms(text: Column) -> Column:
    """The text's words, with A-Z in lower case and all other characters as they are."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.array_remove(F.split(F.translate(whole_text(text), upper, upper.lower()), BETWEEN), "")


def word_frequencies(docs: DataFrame, text: str, words: list[str]) -> dict[str, int]:
    """In how many documents each of the given words occurs; only these counts reach the driver."""
    # An inner explode would add a filter that takes every text apart once more.
    found = docs.select(F.explode_outer(F.array_intersect(F.array(*map(F.lit, words)), terms(F.col(text)))).alias("word"))
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect() if r["word"] is not None}


def _places(words: Column, present: Column, phrase: str) -> Column:
    """Where the phrase's words stand one after another, counted in words from 0."""
    parts = phrase.split()
    starts = F.sequence(F.lit(0), F.size(words) - len(parts))
    here = F.filter(starts, lambda i: reduce(lambda a, b: a & b, [F.get(words, i + k) == p for k, p in enumerate(parts)]))
    possible = (F.size(words) >= len(parts)) & reduce(lambda a, b: a & b, [F.array_contains(present, p) for p in parts])
    return F.when(possible, here).otherwise(F.array().cast("array<int>"))


def _blocks(words: Column, present: Column, label: str, template: list[str], frequency: dict[str, int], threshold: float) -> Column:
    """Every block of the text with enough of the template's words: its start and end in words, the label and the share."""
    ordered = sorted(set(template), key=lambda w: (frequency.get(w, 0), w))
    needed, span = math.ceil(threshold * len(ordered)), len(template)
    tokens = F.array(*map(F.lit, ordered))
    prefix = F.array(*map(F.lit, ordered[: len(ordered) - needed + 1]))

    def from_(i: Column) -> Column:
        return F.greatest(i + 1 - span, F.lit(0))

    def to(i: Column) -> Column:
        return F.least(i + span, F.size(words))

    # A block with fewer words than needed can't hold enough of them.
    anchors = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: (to(i) - from_(i) >= needed) & F.array_contains(prefix, F.get(words, i)))
    shared = F.transform(anchors, lambda i: F.struct(i.alias("at"), F.size(F.array_intersect(tokens, F.slice(words, from_(i) + 1, 2 * span - 1))).alias("n")))

    def edges(near: Column) -> Column:
        """The block around a word: from the first to the last of the template's words nearby."""
        held = F.filter(F.sequence(from_(near["at"]), to(near["at"]) - 1), lambda k: F.array_contains(tokens, F.get(words, k)))
        return let(held, lambda h: F.struct(h[0].alias("start"), (F.element_at(h, -1) + 1).alias("end"), F.lit(label).alias("label"), (near["n"] / F.lit(float(len(ordered)))).alias("share")))

    def add(done: Column, block: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        both = F.struct(F.least(last["start"], block["start"]).alias("start"), F.greatest(last["end"], block["end"]).alias("end"), block["label"].alias("label"), F.greatest(last["share"], block["share"]).alias("share"))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(both))
        return F.when(F.coalesce(block["start"] < last["end"], F.lit(False)), joined).otherwise(F.concat(done, F.array(block))).cast(BLOCKS)

    none = F.array().cast(BLOCKS)
    found = F.aggregate(F.transform(F.filter(shared, lambda s: s["n"] >= needed), edges), none, add)
    return F.when(F.size(F.array_intersect(tokens, present)) >= needed, found).otherwise(none)


def find_licenses(docs: DataFrame, id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row for each document: the licence phrases and templates that its text holds.

    Columns: the id, n_words, phrases (array of start and label, in words from 0, by start),
    similar (array of start, end, label and share for each block of text that holds enough of a
    template's words; blocks of one label that overlap are one), score (1.0 with a phrase, else
    the largest share, else 0.0).
    NULL and empty texts have no words and nothing found. Repeated rows are judged one by
    one. Other columns of docs are ignored, whatever their names.
    """
    templates = [(label, template_words(t)) for label, t in TEMPLATES]
    vocabulary = sorted({w for _, t in templates for w in t} | {w for phrase in PHRASES for w in phrase.split()})
    frequency = word_frequencies(docs, text, vocabulary)
    words, present = F.col("_words"), F.col("_present")

    def labelled(starts: Column, label: str) -> Column:
        return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))

    phrases = [labelled(_places(words, present, phrase), label) for phrase, label in PHRASES.items()]
    similar = [_blocks(words, present, label, t, frequency, threshold) for label, t in templates]
    # Few documents hold most words of a phrase or template, and which words one holds is a short list.
    taken_apart = docs.select(F.col(id), terms(F.col(text)).alias("_words"))
    known = taken_apart.select(id, "_words", F.array_intersect(F.array(*map(F.lit, vocabulary)), words).alias("_present"))
    found = known.select(
        id,
        F.size(words).cast("long").alias("n_words"),
        F.array_sort(F.concat(*phrases)).alias("phrases"),
        F.array_sort(F.concat(*similar)).alias("similar"),
    )
    best = F.coalesce(F.array_max(F.col("similar.share")), F.lit(0.0))
    return found.withColumn("score", F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(best))


def license_summary(docs: DataFrame) -> DataFrame:
    """find_licenses as counts and joined labels, one flat row for each document."""
    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return find_licenses(docs).select(
        "doc_id", "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"),
        F.array_max("phrases.start").cast("long").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "similar.label")).alias("labels"),
        "score",
    )
