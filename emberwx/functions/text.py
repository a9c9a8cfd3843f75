"""Text cleaning for landed CSV lines and message bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that the feeds use for a missing value; each becomes NULL in every column.
MISSING_MARKERS = ("9999.9", "999.9", "99.99", "999", "9999")

# One CSV cell: a quoted cell ("" is an escaped quote; text after the closing quote up to
# the next comma is kept literally) or an unquoted cell that does not start with a quote.
# The quoted body is matched possessively, so a line that never closes its quote fails
# at once instead of backtracking.
_QUOTED = r'"(?:[^"]|"")*+"[^,]*'
_PLAIN = r'(?:[^",][^,]*)?'
_CELL = f"(?:{_QUOTED}|{_PLAIN})"
# A line every cell of which is complete; a line ending inside a quote fails this. The
# repetition is possessive, so a line of any number of cells needs no deeper stack.
CSV_LINE = f"^{_CELL}(?:,{_CELL})*+$"
# A complete line whose quoted cells all end at their closing quote. Spark's CSV parser
# reads such lines exactly as the rules above; other lines take the regular-expression path.
_SIMPLE_CELL = r'(?:"(?:[^"]|"")*+"|(?:[^",][^,]*)?)'
CSV_LINE_SIMPLE = f"^{_SIMPLE_CELL}(?:,{_SIMPLE_CELL})*+$"
# Finds each cell in turn in the line with a comma put in front; group 1 is the raw cell.
# Every match starts at its delimiter, so an empty first cell is found like any other.
CSV_CELL = f",({_QUOTED}|[^,]*)"
_UNQUOTE = r'^"((?:[^"]|"")*+)"(.*)$'
# A cell that is exactly one quoted value, with nothing after the closing quote.
_WHOLE_QUOTED = r'^"(?:[^"]|"")*+"$'
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
# The same number with white space allowed around it.
PADDED_NUMBER = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"


# White space trimmed from cells: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and carriage returns included."""
    return F.trim(c, F.lit(WHITE_SPACE))


def csv_cells(line: Column) -> Column:
    """Split one CSV line into its raw cells (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_CELL), 1)


def unquote_cell(cell: Column) -> Column:
    """The value of a raw cell: a quoted cell loses its quotes and "" becomes "."""
    plain_quoted = F.substring(cell, F.lit(2), F.length(cell) - 2)
    inner = F.regexp_extract(cell, _UNQUOTE, 1)
    tail = F.regexp_extract(cell, _UNQUOTE, 2)
    return (
        F.when(~cell.startswith('"'), cell)
        .when(cell.rlike(_WHOLE_QUOTED), F.replace(plain_quoted, F.lit('""'), F.lit('"')))
        .otherwise(F.concat(F.replace(inner, F.lit('""'), F.lit('"')), tail))
    )


def header_name(cell: Column) -> Column:
    """A header name: trimmed, then every double quote removed."""
    return F.replace(strip_space(cell), F.lit('"'), F.lit(""))


def clean_cell(value: Column, markers: tuple[str, ...] = MISSING_MARKERS) -> Column:
    """Trimmed cell text, NULL when empty or a missing-value marker."""
    t = strip_space(value)
    keep = t != ""
    if markers:
        keep = keep & ~t.isin(*markers)
    return F.when(keep, t)


def parse_number(text: Column, to: str = "float") -> Column:
    """A decimal number in ``text`` as ``to``; NULL when the text is not a number."""
    return F.when(text.rlike(NUMBER), text.try_cast("double").cast(to))


def utf8_text(b: Column) -> Column:
    """Bytes decoded as UTF-8; invalid sequences become U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(b.cast("string"))
