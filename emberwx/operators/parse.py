"""Decode message-log envelopes into typed, validated feed rows.

The same functions run over a batch read of the log and over a streaming read, so the
backfill and the live stream produce identical tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberwx.feeds import FIRE, WEATHER, Feed
from emberwx.functions.jsoncols import CORRUPT, decode_record, is_json_object
from emberwx.functions.text import utf8_text
from emberwx.functions.timecols import (
    epoch_seconds_to_timestamp,
    midnight_utc,
    strict_date,
    strict_timestamp_utc,
    utc_date,
)


def topic_text(messages: DataFrame) -> DataFrame:
    """Every message with its key and value as readable UTF-8 text, for inspection."""
    return messages.select(
        "topic", "partition", "offset", "timestamp",
        utf8_text(F.col("key")).alias("key_text"),
        utf8_text(F.col("value")).alias("value_text"),
    )


def _decoded(messages: DataFrame, record: T.StructType, keep: list[str]) -> DataFrame:
    # Decode once and expand the struct with a generator, so a later filter on a record
    # field does not make Catalyst repeat the JSON parse for each predicate.
    parsed = decode_record(utf8_text(F.col("value")), record)
    return messages.select(
        *[F.col(c) for c in keep],
        F.inline(F.array(parsed)),
    )


def decode_messages(messages: DataFrame, feed: Feed, extra: T.StructType | None = None) -> DataFrame:
    """One row per message: partition, offset, the typed record and ``kafka_timestamp``.

    An unreadable value (NULL, truncated, not an object) gives NULL in every record field.
    ``extra`` names further JSON fields to decode after the record's own.
    """
    record = _with_extra(feed.record, extra)
    names = [f.name for f in record.fields]
    d = _decoded(messages, record, ["partition", "offset", "timestamp"])
    return d.select("partition", "offset", *names, F.col("timestamp").alias("kafka_timestamp"))


def _with_extra(record: T.StructType, extra: T.StructType | None) -> T.StructType:
    if extra is None:
        return record
    have = {f.name for f in record.fields}
    return T.StructType(list(record.fields) + [f for f in extra.fields if f.name not in have])


def parse_fire(messages: DataFrame, extra: T.StructType | None = None, envelope: Sequence[str] = ()) -> DataFrame:
    """Validated fire detections with event date, ingest time and date partitions.

    Keeps a message when its value is a JSON object with non-NULL latitude and longitude
    and an ``acq_date`` that is a real date written ``yyyy-MM-dd``. Coordinates are not
    range-checked; re-sends stay as repeated rows. ``envelope`` names columns of the
    message itself (such as ``partition`` and ``offset``) to keep at the end.
    """
    record = _with_extra(FIRE.record, extra)
    names = [f.name for f in record.fields]
    d = _decoded(messages, record, ["timestamp", *envelope])
    acq = strict_date(F.col("acq_date"))
    out = d.select(
        *[c for c in names if c not in ("acq_date", "ingested_at")],
        acq.alias("_acq_day"),
        epoch_seconds_to_timestamp(F.col("ingested_at")).alias("ingested_at"),
        F.col("timestamp").alias("kafka_timestamp"),
        *envelope,
    ).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("_acq_day").isNotNull()
    )
    cols = []
    for c in FIRE.parsed_columns:
        if c == "acq_date":
            cols.append(midnight_utc(F.col("_acq_day")).alias("acq_date"))
        elif c == "year":
            cols.append(F.year("_acq_day").alias("year"))
        elif c == "month":
            cols.append(F.month("_acq_day").alias("month"))
        elif c == "day":
            cols.append(F.dayofmonth("_acq_day").alias("day"))
        else:
            cols.append(F.col(c))
    extras = [c for c in names if c not in FIRE.parsed_columns]
    return out.select(*cols, *extras, *envelope)


def parse_weather(messages: DataFrame, extra: T.StructType | None = None, envelope: Sequence[str] = ()) -> DataFrame:
    """Validated daily observations with parsed date, ingest time and year-month partitions.

    Keeps a message when its value is a JSON object with a non-NULL ``STATION``. A date
    that is not ``yyyy-MM-dd`` (optionally ``'T'HH:mm:ss``) leaves ``DATE_TS`` NULL and
    the row is kept. ``envelope`` names columns of the message itself to keep at the end.
    """
    record = _with_extra(WEATHER.record, extra)
    names = [f.name for f in record.fields]
    d = _decoded(messages, record, ["timestamp", *envelope]).where(F.col("STATION").isNotNull())
    ts = strict_timestamp_utc(F.col("DATE"))
    out = d.select(
        *[c for c in names if c != "ingested_at"],
        epoch_seconds_to_timestamp(F.col("ingested_at")).alias("ingested_at"),
        F.col("timestamp").alias("kafka_timestamp"),
        ts.alias("DATE_TS"),
        *envelope,
    )
    day = utc_date(F.col("DATE_TS"))
    out = out.withColumns({"year": F.year(day), "month": F.month(day)})
    extras = [c for c in names if c not in WEATHER.parsed_columns]
    return out.select(*WEATHER.parsed_columns, *extras, *envelope)


def parse_feed(
    messages: DataFrame, feed: Feed, extra: T.StructType | None = None, envelope: Sequence[str] = ()
) -> DataFrame:
    return (parse_fire if feed is FIRE else parse_weather)(messages, extra, envelope)


def _unreadable(value_text: Column, flagged: Column) -> Column:
    # The parser flags both truncated values and values with one mistyped field; only
    # the first kind is unreadable, so flagged rows get a second, stricter check.
    return value_text.isNull() | (flagged & ~is_json_object(value_text))


def fire_rejects(messages: DataFrame) -> DataFrame:
    """Fire messages that parsing drops, each with the first reason that applies."""
    d = _decoded(messages.withColumn("_text", utf8_text(F.col("value"))), FIRE.record,
                 ["partition", "offset", "_text"])
    reason = (
        F.when(_unreadable(F.col("_text"), F.col(CORRUPT).isNotNull()), "unreadable")
        .when(F.col("latitude").isNull(), "no_latitude")
        .when(F.col("longitude").isNull(), "no_longitude")
        .when(strict_date(F.col("acq_date")).isNull(), "bad_date")
    )
    return (
        d.select("partition", "offset", reason.alias("reason"), F.col("_text").alias("value_text"))
        .where(F.col("reason").isNotNull())
    )


def weather_rejects(messages: DataFrame) -> DataFrame:
    """Weather messages that parsing drops: unreadable values or a missing station."""
    d = _decoded(messages.withColumn("_text", utf8_text(F.col("value"))), WEATHER.record,
                 ["partition", "offset", "_text"])
    reason = (
        F.when(_unreadable(F.col("_text"), F.col(CORRUPT).isNotNull()), "unreadable")
        .when(F.col("STATION").isNull(), "no_station")
    )
    return (
        d.select("partition", "offset", reason.alias("reason"), F.col("_text").alias("value_text"))
        .where(F.col("reason").isNotNull())
    )
