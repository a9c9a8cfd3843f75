"""Stream a feed's topic into its date-partitioned silver table.

Parsing, validation and features are the batch functions, applied to the streaming
read; the job is a stateless append, so each micro-batch is independent and a late
message lands in the partition of its own event date. The checkpoint stores the
offsets (or files) read, so a restart resumes after the last committed batch and never
writes a committed batch again.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from emberwx.feeds import FIRE, Feed
from emberwx.operators.fire_features import add_fire_features
from emberwx.operators.parse import parse_feed
from emberwx.operators.weather_features import add_weather_features
from emberwx.sources.tables import for_partitioned_write
from emberwx.sources.topic import Topic, feed_pace, stream_topic

log = logging.getLogger(__name__)

AVAILABLE_NOW = {"availableNow": True}


def silver_rows(
    messages: DataFrame, feed: Feed, extra: T.StructType | None = None, envelope: Sequence[str] = ()
) -> DataFrame:
    """Parsed, validated and feature-enriched rows of a feed, batch or stream.

    ``extra`` names further JSON fields to keep, ``envelope`` columns of the message itself.
    """
    features = add_fire_features if feed is FIRE else add_weather_features
    return parse_feed(messages, feed, extra, envelope).transform(features)


def start_silver_stream(
    spark: SparkSession,
    feed: Feed,
    topic: Topic,
    silver_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
    max_per_trigger: int | None = None,
    query_name: str | None = None,
    extra: T.StructType | None = None,
) -> StreamingQuery:
    """Start the topic-to-silver stream.

    By default it triggers every ``feed.trigger_interval`` and takes at most
    ``feed.max_per_trigger`` messages per trigger; pass ``trigger=AVAILABLE_NOW`` to
    process what is present, in batches of that size, and stop. A topic folder without
    ``rows_per_file`` has no such cap of its own.

    When the feed gains fields, stop the stream and start it with the same checkpoint and
    the new fields in ``extra``: rows written from then on carry them, earlier rows read as NULL.
    """
    rows = silver_rows(stream_topic(spark, topic, max_per_trigger or feed_pace(topic, feed.max_per_trigger)), feed, extra)
    writer = (
        for_partitioned_write(rows, feed.partition_by).writeStream.format(fmt)
        .outputMode("append")
        .partitionBy(*feed.partition_by)
        .option("checkpointLocation", checkpoint)
    )
    if fmt != "parquet":
        writer = writer.option("mergeSchema", "true")
    writer = writer.trigger(**(trigger or {"processingTime": feed.trigger_interval}))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(silver_path)


def await_all(
    queries: Sequence[StreamingQuery],
    poll_seconds: float = 2.0,
    report: Callable[[str], None] = log.info,
    timeout_seconds: float | None = None,
) -> None:
    """Report every query's status while it runs; return once all have ended.

    A query that failed raises its error here.
    """
    start = time.monotonic()
    while any(q.isActive for q in queries):
        for q in queries:
            if q.isActive:
                report(f"{q.name or q.id}: {q.status.get('message')}")
        if timeout_seconds is not None and time.monotonic() - start > timeout_seconds:
            raise TimeoutError("streams did not finish in time")
        for q in queries:
            if q.isActive:
                q.awaitTermination(poll_seconds)
                break
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def await_any(
    queries: Sequence[StreamingQuery],
    poll_seconds: float = 2.0,
    report: Callable[[str], None] = log.info,
) -> StreamingQuery:
    """Report statuses until the first query ends; return that query."""
    while True:
        for q in queries:
            if not q.isActive:
                if q.exception() is not None:
                    raise q.exception()
                return q
        for q in queries:
            report(f"{q.name or q.id}: {q.status.get('message')}")
        queries[0].awaitTermination(poll_seconds)


def run_feeds(
    spark: SparkSession,
    topics: Mapping[Feed, Topic],
    silver_path: Callable[[Feed], str],
    checkpoint: Callable[[str], str],
    fmt: str = "parquet",
    trigger: dict | None = None,
    report: Callable[[str], None] = log.info,
) -> dict[str, StreamingQuery]:
    """Run several feeds' silver streams side by side in one session.

    Each stream has its own checkpoint and table. Statuses are reported while they run;
    the call returns when either stream ends, after a finite (``availableNow``) run has
    let the other one finish too. A failed stream raises its error.
    """
    queries = {
        feed.name: start_silver_stream(
            spark, feed, topic, silver_path(feed), checkpoint(f"{feed.name}_silver"), fmt,
            trigger=trigger,
        )
        for feed, topic in topics.items()
    }
    first = await_any(list(queries.values()), report=report)
    report(f"{first.id} ended")
    if trigger and trigger.get("availableNow"):
        await_all(list(queries.values()), report=report)
    else:
        for q in queries.values():
            if q.isActive:
                q.stop()
    return queries
