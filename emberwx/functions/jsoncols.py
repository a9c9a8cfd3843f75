"""JSON encoding and decoding of feed records inside message values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_unreadable"


def decode_record(value_text: Column, record: T.StructType) -> Column:
    """Parse a JSON object text into ``record``.

    Field names match case-sensitively, unknown fields are ignored and a missing field
    is NULL. A number field given a string is NULL. A text field given a JSON number
    keeps Java's shortest double spelling (``1342.0``, ``1.0000299999E10``). A value that
    is not a complete JSON object gives NULL in every field. The returned struct also
    carries a flag column ``_unreadable`` set when the parser had to give up on any part.
    """
    schema = T.StructType(list(record.fields) + [T.StructField(CORRUPT, T.StringType(), True)])
    return F.from_json(value_text, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def encode_record(fields: list[str]) -> Column:
    """One JSON object holding ``fields``; NULLs are written explicitly."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


def is_json_object(value_text: Column) -> Column:
    """True when the text is one complete JSON object (an independent, stricter check)."""
    return F.json_object_keys(value_text).isNotNull()
