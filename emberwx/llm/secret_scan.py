"""Finds credentials in documents: known forms by pattern, others by how random they look.

Known forms are assignments to names such as password, access key ids and long hexadecimal
strings. Other long words are tested for randomness in the encoding they seem to use, and
against ordinary text. Spans count code points from 0, with the end exclusive.
Everything is a column expression, so each document is judged in its own row and no row is
shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwx.llm.columns import WORD, before_each, let, whole_text

#: Kind, pattern, and the pattern that a match must also meet, in the order in which spans of one start are listed.
FORMS = [
    ("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$"""),
    ("access", r"AKIA[A-Z0-9]{16,}", ""),
    ("hex", r"[0-9a-f]{24,}", ""),
]
RANDOM = "random"

#: Words that are tested for randomness.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

HEX, BASE32 = "0123456789abcdef", string.ascii_uppercase + "234567"
BASE36 = string.ascii_lowercase + string.digits
BASE64 = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"

#: How often letters occur in English, French, German and Spanish text, in about percent.
VOWELS = {"a": 7.5, "e": 14, "i": 7.2, "o": 6, "u": 4.6, "y": 1}
CONSONANTS = {"b": 1.5, "c": 2.9, "d": 4.3, "f": 1.5, "g": 1.8, "h": 3.6, "j": 0.4, "k": 0.7, "l": 4.3, "m": 2.7,
              "n": 7.8, "p": 2.4, "q": 0.5, "r": 6.5, "s": 6.8, "t": 7.2, "v": 1.3, "w": 1.1, "x": 0.2, "z": 0.6}
#: What follows a small letter, a capital, a digit and a sign in long words of text, such as compounds, identifiers and paths; in the same order.
FOLLOWS = [(0.9, 0.04, 0.01, 0.05), (0.4, 0.52, 0.02, 0.06), (0.08, 0.04, 0.76, 0.12), (0.6, 0.12, 0.16, 0.12)]
#: The share of vowels among letters after a vowel, a consonant and anything else.
VOWEL_AFTER = (0.22, 0.58, 0.4)

#: Beyond the end of any text.
END = 2**31 - 1

SPANS = "array<struct<start:int,rank:int,end:int,kind:string,found:string>>"


def spans_of(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Every match of pattern, leftmost first and without overlaps, with its place in the text."""
    empty = F.array().cast(SPANS)

    def placed(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
        parts = F.zip_with(gaps, matches, lambda g, m: F.struct(F.length(g).alias("gap"), F.length(m).alias("size"), m.alias("found")))
        return let(parts, listed)

    def listed(parts: Column) -> Column:
        done = before_each(F.transform(parts, lambda p: p["gap"] + p["size"]), 0, lambda a, b: a + b)
        return F.zip_with(parts, done, lambda p, d: F.struct(
            (d + p["gap"]).alias("start"), F.lit(rank).alias("rank"), (d + p["gap"] + p["size"]).alias("end"), F.lit(kind).alias("kind"), p["found"].alias("found"))).cast(SPANS)

    return F.when(text.rlike(pattern), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)).otherwise(empty)


def _tail(z: Column) -> Column:
    """About the chance of a standard normal value beyond z."""
    return 1 / (1 + F.exp(1.702 * z))


def _looks_uniform(word: Column, alphabet: str, level: float) -> Column:
    """Whether three tests let the word pass as random characters of alphabet.

    Chi-squared over four equal parts of the alphabet, the number of runs below and above
    its middle, and the correlation of neighbours' places in it; each at level / 3.
    """
    size, quarter = len(alphabet), len(alphabet) // 4
    n = F.length(word).cast("double")
    parts = F.translate(word, alphabet, "".join("0123"[i // quarter] for i in range(size)))
    counts = [F.length(parts) - F.length(F.replace(parts, F.lit(p), F.lit(""))) for p in "0123"]
    chi = sum((c - n / 4) * (c - n / 4) for c in counts) / (n / 4)
    chi_z = (F.pow(chi / 3, F.lit(1 / 3)) - (1 - 2 / 27)) / (2 / 27) ** 0.5
    halves = F.translate(parts, "0123", "0011")
    changes = F.regexp_count(halves, F.lit("0+|1+")) - 1
    runs_z = F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    places = F.transform(F.split(word, ""), lambda c: (F.instr(F.lit(alphabet), c) - (size + 1) / 2) / size)
    products = let(places, lambda p: F.aggregate(
        F.zip_with(F.slice(p, 1, F.size(p) - 1), F.slice(p, 2, F.size(p) - 1), lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x))
    serial_z = F.abs(products) * 12 / F.sqrt(n - 1)
    return (_tail(chi_z) > level / 3) & (2 * _tail(runs_z) > level / 3) & (2 * _tail(serial_z) > level / 3)


def _text_model() -> tuple[str, str, list[float], list[float]]:
    """Characters, the kind of each, how rare each is within its kind, and how rare it is that one kind follows another.

    Kinds are small vowels and consonants, capital ones, digits and signs, as 0 to 5. Rarity
    is the negative logarithm of the chance.
    """
    groups = [VOWELS, CONSONANTS, {c.upper(): n for c, n in VOWELS.items()}, {c.upper(): n for c, n in CONSONANTS.items()},
              dict.fromkeys(string.digits, 1), dict.fromkeys("+/_-=", 1)]
    kinds = "".join(str(k) * len(g) for k, g in enumerate(groups))
    rarity = [-math.log(n / sum(g.values())) for g in groups for n in g.values()]

    def chance(before: int, kind: int) -> float:
        vowels = VOWEL_AFTER[before % 2 if before < 4 else 2]
        among = 1 if kind > 3 else vowels if kind % 2 == 0 else 1 - vowels
        return among * FOLLOWS[(0, 0, 1, 1, 2, 3)[before]][(0, 0, 1, 1, 2, 3)[kind]]

    return "".join(c for g in groups for c in g), kinds, rarity, [-math.log(chance(a, b)) for a in range(6) for b in range(6)]


CHARACTERS, KINDS, RARITY, TURNS = _text_model()


def _chance_in_text(word: Column, size: Column) -> Column:
    """A bound on the chance that ordinary text looks as random as word, for an encoding of size characters.

    Weighs how frequent the characters are, how kinds of characters change and how vowels and
    consonants alternate. What random characters make k times as likely as text does comes
    up in text with a chance of at most 1 / k.
    """
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, x: s + x)

    rarity = total(F.transform(F.split(word, ""), lambda c: F.lit(RARITY)[F.instr(F.lit(CHARACTERS), c) - 1]))
    kinds = F.split(F.translate(word, CHARACTERS, KINDS), "").cast("array<int>")
    turns = let(kinds, lambda k: total(F.zip_with(F.slice(k, 1, F.size(k) - 1), F.slice(k, 2, F.size(k) - 1), lambda a, b: F.lit(TURNS)[a * 6 + b])))
    return F.least(F.lit(1.0), F.exp(F.length(word) * F.log(size) - rarity - turns))


def _in_encoding(word: Column, judge: Callable[[Column, str], Column]) -> Column:
    """judge(word, alphabet) for the encoding that word seems to use: the smallest that has all its characters."""
    return (F.when(word.rlike("^([0-9a-f]+|[0-9A-F]+)$"), judge(F.lower(word), HEX))
            .when(word.rlike("^([A-Z2-7]+|[a-z2-7]+)=*$"), judge(F.upper(F.rtrim(F.translate(word, "=", " "))), BASE32))
            .when(word.rlike("^([a-z0-9]+|[A-Z0-9]+)$"), judge(F.lower(word), BASE36))
            .otherwise(judge(F.rtrim(F.translate(word, "-_=", "+/ ")), BASE64)))


def random_spans(text: Column, rank: int, discovery_rate: float = 0.01, level: float = 0.01) -> Column:
    """Spans of words that look like random keys, with at most discovery_rate of them expected to be text.

    The Benjamini-Hochberg rule picks them; every word of the document counts as a test.
    """
    def chance(w: Column) -> Column:
        return _chance_in_text(w, _in_encoding(w, lambda _, alphabet: F.lit(len(alphabet))))

    def uniform(w: Column) -> Column:
        return _in_encoding(w, lambda own, alphabet: _looks_uniform(own, alphabet, level))

    def pick(spans: Column) -> Column:
        scored = F.filter(F.transform(spans, lambda s: F.struct(chance(s["found"]).alias("p"), s.alias("span"))),
                          lambda s: (s["p"] <= discovery_rate) & uniform(s["span"]["found"]))

        def chosen(ranked: Column) -> Column:
            return let(F.regexp_count(text, F.lit(WORD)), lambda tests: passing(ranked, tests))

        def passing(ranked: Column, tests: Column) -> Column:
            passed = F.transform(ranked, lambda s, i: F.when(s["p"] <= discovery_rate * (i + 1) / tests, i + 1).otherwise(0))
            return F.transform(F.slice(ranked, 1, F.coalesce(F.array_max(passed), F.lit(0))), lambda s: s["span"])

        return let(F.array_sort(scored), chosen)

    found = spans_of(text, CANDIDATE, RANDOM, rank)
    return F.when(text.rlike(CANDIDATE), let(found, pick)).otherwise(F.array().cast(SPANS))


def without_overlaps(spans: Column) -> Column:
    """The sorted spans without random-looking ones that overlap a known one."""
    known_ends = F.transform(spans, lambda s: F.when(s["rank"] < len(FORMS), s["end"]).otherwise(0))
    known_starts = F.reverse(F.transform(spans, lambda s: F.when(s["rank"] < len(FORMS), s["start"]).otherwise(END)))
    before, after = before_each(known_ends, 0, F.greatest), F.reverse(before_each(known_starts, END, F.least))
    around = F.zip_with(before, after, lambda b, a: F.struct(b.alias("before"), a.alias("after")))
    judged = F.zip_with(spans, around, lambda s, n: F.struct(s.alias("span"), ((s["rank"] < len(FORMS)) | ((n["before"] <= s["start"]) & (n["after"] >= s["end"]))).alias("stays")))
    return F.transform(F.filter(judged, lambda j: j["stays"]), lambda j: j["span"])


def secrets(text: Column) -> Column:
    """The struct of find_secrets' two span arrays for one text."""
    def matching(spans: Column, also: str) -> Column:
        return F.filter(spans, lambda s: s["found"].rlike(also)) if also else spans

    def known(value: Column) -> Column:
        return F.array_sort(F.concat(*[matching(spans_of(value, pattern, kind, rank), also) for rank, (kind, pattern, also) in enumerate(FORMS)]))

    def both(value: Column) -> Column:
        def join(found: Column) -> Column:
            every = F.when(F.size(found["more"]) == 0, found["known"]).otherwise(let(F.array_sort(F.concat(found["known"], found["more"])), without_overlaps))
            return F.struct(found["known"].alias("known"), every.alias("spans"))
        return let(F.struct(known(value).alias("known"), random_spans(value, len(FORMS)).alias("more")), join)

    return let(whole_text(text), both)


def find_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: the id, known (spans by form) and spans (those and the random-looking ones).

    A span has start, end, kind and found, and both arrays are sorted by start and kind. A
    random-looking word that overlaps a known span isn't listed again. NULL and empty texts
    have no spans. Repeated rows are judged one by one. Other columns of docs are ignored.
    """
    return docs.select(F.col(id), secrets(F.col(text)).alias("found")).select(id, "found.known", "found.spans")


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """docs with each secret in text replaced by mask.

    All rows, columns and other characters stay. A NULL text stays NULL.
    """
    def masked(whole: Column) -> Column:
        def add(done: Column, span: Column) -> Column:
            gap = F.substring(whole, done["at"] + 1, span["start"] - done["at"])
            new = F.struct(span["end"].alias("at"), F.concat(done["text"], gap, F.lit(mask)).alias("text"))
            inside = F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["text"].alias("text"))
            return F.when(span["start"] >= done["at"], new).otherwise(inside)

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
        return let(secrets(whole)["spans"], lambda spans: F.when(F.size(spans) == 0, whole).otherwise(
            F.aggregate(spans, start, add, lambda done: F.concat(done["text"], F.substring(whole, done["at"] + 1, F.length(whole))))))

    return docs.withColumn(text, F.when(F.col(text).isNotNull(), let(F.col(text), masked)))


def secret_summary(docs: DataFrame) -> DataFrame:
    """find_secrets as counts by form and joined spans, one flat row for each document."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind, _, _ in FORMS]
    return find_secrets(docs).select("doc_id", *counts, F.sha2(joined(F.col("known")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
