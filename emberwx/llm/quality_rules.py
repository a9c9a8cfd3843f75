"""Quality rules for documents, kept as a ledger of failure bits and measurements.

Each rule is evaluated once. The ledger holds what was measured and one bit for each rule
that failed, so a new policy, or the effect of leaving out a rule, is computed from the
bits without reading a text again. Everything is a column expression in the document's row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwx.llm.columns import WORD, count_chars, let, whole_text

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\f\r"
WINDOW = 5

#: Rule name and when it fails, from the measurements. A rule's bit is its place in this list; add new rules at the end.
RULES = {
    "few_words": lambda m: m["n_words"] < 10,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["word_chars"],
    "repeated_lines": lambda m: 10 * m["n_dup_lines"] > 3 * m["n_lines"],
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
    "few_letters": lambda m: 2 * m["n_letters"] < m["word_chars"],
}

#: The rules that each policy version applies.
POLICIES = {
    "basic": ["few_words", "repeated_words"],
    "prose-1": list(RULES),
}


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of WINDOW words that the text holds twice or more."""
    def of_windows(hashes: Column) -> Column:
        # Equal windows are neighbours once sorted; a window that equals either neighbour is repeated.
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

        def starts(p: Column) -> Column:
            same = F.filter(F.transform(p, lambda x, i: F.when(
                (F.get(p, i - 1)["hash"] == x["hash"]) | (F.get(p, i + 1)["hash"] == x["hash"]), x["at"])), lambda at: at.isNotNull())
            return F.array_sort(same)

        covered = F.aggregate(
            let(pairs, starts), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda done, at: F.struct((at + WINDOW).alias("end"), (done["n"] + at + WINDOW - F.greatest(at, done["end"])).alias("n")),
            lambda done: done["n"])
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(F.lit(0))

    def windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, let(let(hashes, windows), of_windows)).otherwise(F.lit(0))


def measure(text: Column) -> Column:
    """A struct of what the rules need to know of a text; a NULL text counts as empty."""
    def of(t: Column) -> Column:
        words = F.regexp_extract_all(t, F.lit(WORD), F.lit(0))
        lines = F.filter(F.split(t, "\n", -1), lambda line: line.rlike(WORD))
        return let(lines, lambda ls: let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            (F.length(t) - count_chars(t, BLANKS)).cast("long").alias("word_chars"),
            count_chars(t, SYMBOLS).cast("long").alias("n_symbols"),
            F.size(ls).cast("long").alias("n_lines"),
            (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            F.length(F.regexp_replace(t, r"\P{L}+", "")).cast("long").alias("n_letters"),
        )))
    return let(whole_text(text), of)


def rule_ledger(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: the id, the measurements, and failed, a bitmask of the failed RULES.

    NULL and empty texts have no words and fail few_words. Repeated rows are judged one by
    one. Other columns of docs are ignored.
    """
    measured = docs.select(F.col(id), measure(F.col(text)).alias("m"))
    bits = [F.when(fails(F.col("m")), F.lit(1 << k).cast("long")).otherwise(F.lit(0).cast("long")) for k, fails in enumerate(RULES.values())]
    return measured.select(id, "m.*", sum(bits[1:], bits[0]).alias("failed"))


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    return sum(1 << list(RULES).index(name) for name in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(policy_mask(policy)) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many would be kept without it."""
    applied = F.col("failed").bitwiseAND(policy_mask(policy))
    by_pattern = ledger.groupBy(applied.alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << k).cast("long").alias("bit")) for k, name in enumerate(RULES) if name in POLICIES[policy]]))
    each = by_pattern.select("bits", "count", rules.alias("r"))
    return each.groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"))


def quality_summary(docs: DataFrame, policy: str = "prose-1") -> DataFrame:
    """The ledger with two verdicts: base_failed by the basic policy, kept if the given policy passes too."""
    return rule_ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("basic")).alias("base_failed"), (passes("basic") & passes(policy)).alias("kept"), "failed")
