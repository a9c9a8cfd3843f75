"""Scores toxicity by clause with a weighted finite-state grammar, fitted from labelled documents.

Five small transducers read a clause's words together: insults and threats give a weight,
and a target, a negation or reported speech nearby changes it. Which word beginnings are
insults, and how strongly, is learned from labelled documents, as is the step from clause
weights to a probability. Scoring needs no shuffle: a document is judged in its own row.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwx.llm.columns import let

CLAUSE = re.compile(r"[.!?;:\n|]+")
WORD = re.compile(r"[^\W\d_]+")

#: Words that always have a part in the grammar, in English, French, German and Spanish.
THREATS = "kill hurt destroy crush punish tuer frapper töten schlagen matar golpear".split()
ROLES = {
    "target": "you your yourself he she they him her them tu toi vous du dich ihr euch usted ustedes ti".split(),
    "negation": "not never no isn't don't pas jamais nicht nie kein keine nunca".split(),
    "report": "said says wrote called quoted dit écrit sagte schrieb dijo escribió".split(),
}

#: How each role changes the weight of an insult or threat, and over how many following words.
MODIFIERS = {"target": (1.5, 12), "negation": (0.5, 3), "report": (0.5, 12)}

#: How much more common an insult must be in toxic documents than in clean ones.
LIFT = 6

#: Lengths of the word beginnings that may be learned as insults.
STEM_LENGTHS = range(4, 8)


@dataclass
class Grammar:
    """Learned insults with their weights, and the coefficients of the probability."""

    insults: dict[str, float]
    coefficients: list[float] = field(default_factory=lambda: [-4.0, 1.0, 1.0])
    known: dict[str, tuple[str, float]] = field(default_factory=dict, repr=False)

    def classify(self, word: str) -> tuple[str, float]:
        """The word's role and weight; ("", 0) for most words. Remembered, as few words make up most of a text."""
        found = self.known.get(word)
        if found is None:
            stems = [self.insults[word[:k]] for k in STEM_LENGTHS if word[:k] in self.insults and len(word) >= k]
            role = next((r for r, words in ROLES.items() if word in words), "")
            found = ("insult", max(stems)) if stems else ("threat", 1.0) if word in THREATS else (role, 0.0)
            if len(self.known) > 500_000:
                self.known.clear()
            self.known[word] = found
        return found

    def clause_weight(self, words: list[tuple[str, float]]) -> float:
        """What the composed transducers put out for one clause; the state is how far each modifier still reaches."""
        reach, total = dict.fromkeys(MODIFIERS, 0), 0.0
        for role, weight in words:
            if weight:
                total += weight * math.prod(MODIFIERS[m][0] for m, left in reach.items() if left)
            reach = {m: max(0, left - 1) for m, left in reach.items()}
            if role in MODIFIERS:
                reach[role] = MODIFIERS[role][1]
        return total

    def features(self, text: str | None) -> tuple[float, float]:
        """The weight of the strongest clause and of all clauses together, each on a log scale."""
        weights = [0.0]
        for clause in CLAUSE.split((text or "").lower()):
            words = [self.classify(w) for w in WORD.findall(clause)]
            if any(weight for _, weight in words):
                weights.append(self.clause_weight(words))
        return math.log1p(max(weights)), math.log1p(sum(weights))

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.coefficients[0] + features @ np.array(self.coefficients[1:]))))


def _stem_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and other documents each word beginning occurs; near copies mostly count once."""
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            words = set(WORD.findall((text or "").lower()))
            counts[int(toxic)].update({w[:k] for w in words for k in STEM_LENGTHS if len(w) >= k})
    terms = list(counts[0].keys() | counts[1].keys())
    if terms:  # an empty list has no type that Spark could take for text
        yield pd.DataFrame({"stem": terms, "clean": [counts[0][t] for t in terms], "toxic": [counts[1][t] for t in terms]})


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """text and toxic of at most size labelled documents, the same ones on every run."""
    usable = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # the limit bounds what is broadcast


def copies_name(text: Column, words: int = 3, hashes: int = 4) -> Column:
    """The smallest few hashes of a text's word n-grams: mostly the same for near copies, different for other texts."""
    def smallest(own: Column) -> Column:
        grams = F.transform(own, lambda _, i: F.xxhash64(F.slice(own, i + 1, words)))
        return F.slice(F.array_sort(F.array_distinct(grams)), 1, hashes)

    return let(F.split(F.lower(text), r"\s+"), smallest)


def fit_grammar(docs: DataFrame, labels: DataFrame, sample_size: int = 20_000, least_share: float = 0.02) -> Grammar:
    """Learn the insults and the probability from at most sample_size labelled documents.

    labels has doc_id and toxic (0 or 1); rows with a NULL in either are left out. A word
    beginning is an insult if it occurs in at least least_share of the toxic documents (and
    in 4), and in a share LIFT times as large as that of the clean ones. With no toxic or no clean
    document the grammar keeps its threats and its default coefficients.
    """
    sample = labelled_sample(docs, labels, sample_size)
    # Copies of one text would make all of its rare words look like insults, so near copies mostly count once.
    several = sample.withColumn("family", copies_name(F.col("text"))).dropDuplicates(["family", "toxic"])
    totals = {r["toxic"]: r["count"] for r in several.groupBy("toxic").count().collect()}
    least = max(4, least_share * totals.get(1, 0))
    stems = (several.select("text", "toxic").mapInPandas(_stem_counts, "stem string, clean long, toxic long")
             .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where((F.col("toxic") >= least) & (F.col("toxic") * totals.get(0, 0) >= LIFT * totals.get(1, 0) * F.col("clean"))))
    # Each stem covers least_share of the toxic documents, so their number has a bound that doesn't grow with the input.
    odds = (totals.get(0, 0) + 1) / (totals.get(1, 0) + 1)
    found = {r["stem"]: math.log(odds * (r["toxic"] + 0.5) / (r["clean"] + 0.5)) for r in stems.collect()}
    grammar = Grammar({s: w for s, w in found.items() if not any(s[:k] in found for k in STEM_LENGTHS if k < len(s))})
    rows = score_features(sample, grammar, "toxic").toPandas()
    if len(set(rows["toxic"])) == 2:
        grammar.coefficients = _logistic(rows[["strongest", "total"]].to_numpy(), rows["toxic"].to_numpy())
    return grammar


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> list[float]:
    """Coefficients of a ridge logistic regression, the intercept first, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    ridge, w = penalty * np.diag([0.01, *[1.0] * (x.shape[1] - 1)]), np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if abs(step).max() < 1e-6:
            break
    return w.tolist()


def score_features(docs: DataFrame, grammar: Grammar, id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document: the id, the grammar's two clause features, and the probability that it is toxic."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = np.array([grammar.features(t) for t in batch.iloc[:, 1]], dtype=float).reshape(-1, 2)
            yield pd.DataFrame({id: batch.iloc[:, 0], "strongest": features[:, 0], "total": features[:, 1], "score": grammar.probability(features)})

    key = docs.schema[id].dataType.simpleString()
    return docs.select(id, text).mapInPandas(score, f"`{id}` {key}, strongest double, total double, score double")


def held_out() -> Column:
    """Documents that are never learned from: a quarter of them, by a checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """One row for each document: doc_id, held_out, score (0 to 1) and predicted (1 from threshold on).

    The grammar is fitted on labelled documents that aren't held out. NULL and empty texts
    have no clauses and get the score of a document in which nothing matches. Repeated rows
    are scored one by one. Other columns of docs and labels are ignored.
    """
    grammar = fit_grammar(docs, labels.where(~held_out()))
    scores = score_features(docs, grammar)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """docs without the documents whose score reaches threshold, with all their columns."""
    grammar = fit_grammar(docs, labels.where(~held_out()))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([grammar.features(t) for t in batch.column("text").to_pylist()], dtype=float).reshape(-1, 2)
            yield batch.filter(pa.array(grammar.probability(features) < threshold))

    return docs.mapInArrow(keep, docs.schema)
