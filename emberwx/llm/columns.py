"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value computed once per row.

    Catalyst may copy an expression into a lambda that uses it, and would then compute it
    again for each element. A lambda variable is a plain value, so binding it avoids that.
    """
    return F.transform(F.array(value), body)[0]


def whole_text(text: Column) -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(text.cast("string"), F.lit(""))


def count_chars(text: Column, chars: str) -> Column:
    """How many code points of text are among chars."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def in_blocks(values: Column) -> Column:
    """The array cut into about as many blocks as each has values."""
    n = F.size(values)
    wide = F.ceil(F.sqrt(n)).cast("int")
    return F.when(n == 0, F.array(values)).otherwise(F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1)), F.greatest(wide, F.lit(1))), lambda i: F.slice(values, i, wide)))


def before_each(numbers: Column, zero: int, merge: Callable[[Column, Column], Column]) -> Column:
    """For each of an array's whole numbers, zero merged with all numbers before it.

    merge must be associative, such as a sum or maximum. Growing one array value by value would copy
    it each time, so blocks are worked out first and then what comes before each block.
    """
    def grown(some: Column) -> Column:
        """What comes before each value, and last the merged total."""
        return F.aggregate(some, F.array(F.lit(zero)), lambda done, n: F.concat(done, F.array(merge(F.element_at(done, -1), n))))

    def joined(blocks: Column) -> Column:
        totals = grown(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return F.flatten(F.zip_with(F.slice(totals, 1, F.size(blocks)), blocks, lambda done, b: F.transform(F.slice(b, 1, F.size(b) - 1), lambda n: merge(done, n))))

    return let(F.transform(in_blocks(numbers), grown), joined)
