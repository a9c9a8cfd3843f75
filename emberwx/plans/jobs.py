"""Batch jobs: backfill, gold rebuild, landed-CSV-to-gold and model training."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberwx.feeds import FIRE, WEATHER, Feed, silver_schema
from emberwx.functions.jsoncols import encode_record
from emberwx.operators.fire_features import add_confidence_letters, add_fire_features
from emberwx.operators.model import (
    assign_split,
    fit_forest,
    fit_season_indexer,
    labelled,
    rmse,
    score,
)
from emberwx.operators.series import SEGMENT_DAYS, add_series, series_digest
from emberwx.operators.weather_features import add_weather_features
from emberwx.plans.layout import Layout
from emberwx.sources.tables import added_fields, is_missing_table, overwrite_table, read_first_existing, read_table, replace_partitions
from emberwx.sources.topic import Topic, publish, read_topic
from emberwx.streaming.silver import silver_rows

log = logging.getLogger(__name__)


def features_of(feed: Feed):
    return add_fire_features if feed is FIRE else add_weather_features


def read_silver(spark: SparkSession, layout: Layout, feed: Feed, extra: T.StructType | None = None) -> DataFrame:
    """The silver table with its columns in silver order, then the added fields in ``extra``."""
    schema = silver_schema(feed, extra)
    return read_table(spark, layout.silver(feed), layout.fmt, schema=schema).select(*schema.fieldNames())


def backfill(spark: SparkSession, feed: Feed, topic: Topic, layout: Layout) -> DataFrame:
    """Rebuild the silver table in one batch from every message now in the topic."""
    rows = silver_rows(read_topic(spark, topic), feed)
    overwrite_table(rows, layout.silver(feed), layout.fmt, feed.partition_by)
    return read_silver(spark, layout, feed)


def gold_rows(spark: SparkSession, feed: Feed, layout: Layout) -> DataFrame:
    """Every silver row with its features recomputed, and with the fields added to silver over time."""
    extra = added_fields(spark, layout.silver(feed), feed.silver_columns, layout.fmt)
    parsed = read_silver(spark, layout, feed, extra).select(*feed.parsed_columns, *extra.fieldNames())
    return parsed.transform(features_of(feed)).select(*feed.silver_columns, *extra.fieldNames())


def rebuild_gold(
    spark: SparkSession, feed: Feed, layout: Layout, with_series: bool = False, segment_days: int = SEGMENT_DAYS
) -> DataFrame:
    """Replace the gold table with a snapshot of silver whose features are recomputed.

    With ``with_series`` (weather) the per-station lag and rolling columns are added over
    the whole silver table; ``segment_days`` only divides that work.
    """
    gold = gold_rows(spark, feed, layout)
    if with_series:
        gold = add_series(gold, segment_days)
    overwrite_table(gold, layout.gold(feed), layout.fmt)
    return read_table(spark, layout.gold(feed), layout.fmt)


def refresh_gold(spark: SparkSession, feed: Feed, layout: Layout) -> int:
    """Replace those partitions of gold whose silver rows changed since the last refresh; returns how many.

    Gold is partitioned like silver here. A partition has changed if its silver files aren't those of
    the last refresh; other partitions keep their gold files. What was refreshed is recorded only
    when gold is written, so a run that broke off can simply be repeated. The first refresh
    builds all of gold. Both lists of partitions are bounded by the calendar.
    """
    keys, known = list(feed.partition_by), layout.table(f"{feed.name}_gold_state")
    files = read_table(spark, layout.silver(feed), layout.fmt, schema=silver_schema(feed)).select(*keys, "_metadata.file_path", "_metadata.file_size").distinct()
    now = files.groupBy(*keys).agg(F.count("*").alias("files"), F.sum(F.xxhash64("file_path", "file_size").cast("decimal(20,0)")).alias("digest")).collect()
    try:
        before = set(map(tuple, read_table(spark, known, layout.fmt).collect()))
    except AnalysisException as e:
        if not is_missing_table(e):
            raise
        before = set()
    changed = [row for row in now if tuple(row) not in before]
    if not changed:
        return 0

    def name(columns: Sequence[Column]) -> Column:
        return F.concat_ws("/", *[F.coalesce(c.cast("string"), F.lit("none")) for c in columns])

    names = ["/".join("none" if row[k] is None else str(row[k]) for k in keys) for row in changed]
    rows = read_silver(spark, layout, feed).where(name([F.col(k) for k in keys]).isin(names))
    gold = rows.select(*feed.parsed_columns).transform(features_of(feed)).select(*feed.silver_columns)
    replace_partitions(gold, layout.gold(feed), layout.fmt, feed.partition_by)
    schema = T.StructType([*[T.StructField(k, T.IntegerType()) for k in keys], T.StructField("files", T.LongType()), T.StructField("digest", T.DecimalType(30, 0))])
    overwrite_table(spark.createDataFrame(now, schema), known, layout.fmt)
    return len(changed)


def check_segment_widths(spark: SparkSession, layout: Layout, widths: Sequence[int]) -> None:
    """Raise ValueError unless the weather series columns are the same at all segment widths.

    Each width gives one row of totals, so nothing that grows with the table is compared here.
    """
    rows = gold_rows(spark, WEATHER, layout)
    digests = {days: series_digest(add_series(rows, days)) for days in widths}
    first = digests[widths[0]]
    for days, digest in digests.items():
        if digest[:2] != first[:2] or not all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) for a, b in zip(digest[2:], first[2:], strict=True)):
            raise ValueError(f"series columns differ between segments of {widths[0]} and {days} days")


def to_messages(records: DataFrame, feed: Feed, key_field: str | None = None) -> DataFrame:
    """``key, value`` messages: the key field's text and the record as JSON, as UTF-8.

    The key defaults to the feed's own (acquisition date for fire, station for weather).
    A broker puts all messages of one key in one log partition, so a feed with a hot key
    (one large fire day) can be keyed by another field instead.
    """
    names = [f.name for f in feed.record.fields]
    return records.select(
        F.col(key_field or feed.key_field).cast("binary").alias("key"),
        encode_record(names).cast("binary").alias("value"),
    )


def landed_to_gold(spark: SparkSession, feed: Feed, records: DataFrame, topic: Topic, layout: Layout) -> DataFrame:
    """Publish landed CSV records, read them back from the topic, and build silver and gold."""
    publish(to_messages(records, feed), topic)
    rows = silver_rows(read_topic(spark, topic), feed)
    overwrite_table(rows, layout.silver(feed), layout.fmt, feed.partition_by)
    return rebuild_gold(spark, feed, layout)


def first_records(records: DataFrame, cap: int, order: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """At most the first ``cap`` records by ``order``: a feed's per-poll publishing cap.

    Planned as a distributed top-k: each task keeps its own first ``cap`` rows and one
    task merges them, holding at most ``cap`` rows at a time.
    """
    return records.orderBy(*order).limit(cap)


@dataclass
class TrainingResult:
    model: PipelineModel
    rmse: float | None
    test_rows: int
    predictions: DataFrame


def training_rows(spark: SparkSession, feed: Feed, layout: Layout) -> DataFrame:
    """The training input: silver, or gold when no silver table exists, in silver order."""
    df = read_first_existing(spark, [layout.silver(feed), layout.gold(feed)], layout.fmt, silver_schema(feed))
    df = df.select(*feed.silver_columns)
    if feed is FIRE:
        df = add_confidence_letters(df)
    return df


def train_model(
    spark: SparkSession,
    feed: Feed,
    layout: Layout,
    features: tuple[str, ...] | None = None,
    variant: str = "forest",
    write_predictions: bool = True,
    seed: int = 42,
) -> TrainingResult:
    """Train, save, score the test split, write predictions and report the test RMSE."""
    features = tuple(features or feed.model_features)
    rows = training_rows(spark, feed, layout)
    keep = list(rows.columns)
    if feed is WEATHER:
        indexer = fit_season_indexer(rows)
        rows = indexer.transform(rows)
        keep.append("season_idx")
    data = assign_split(labelled(rows, feed.label), seed=seed, columns=feed.silver_columns)
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    model = fit_forest(train, features, seed=seed)
    model.write().overwrite().save(layout.model(feed, variant))
    preds = score(model, test, keep)
    target = layout.predictions(feed) if write_predictions else layout.table(f"{feed.name}_{variant}_predictions")
    overwrite_table(preds, target, layout.fmt)
    written = read_table(spark, target, layout.fmt)
    stats = rmse(written, feed.label).first()
    log.info("%s %s test RMSE %s over %s rows", feed.name, variant, stats["rmse"], stats["rows"])
    return TrainingResult(model, stats["rmse"], stats["rows"], written)


def score_saved_model(spark: SparkSession, feed: Feed, layout: Layout, variant: str = "forest") -> DataFrame:
    """Load the saved model and predict for every silver row, missing labels included."""
    model = PipelineModel.load(layout.model(feed, variant))
    rows = read_silver(spark, layout, feed)
    if feed is FIRE:
        rows = add_confidence_letters(rows)
    return score(model, rows, list(rows.columns))
