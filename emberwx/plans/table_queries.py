"""Query entry points over a folder of feed tables.

Each function takes a ``SparkSession`` and the folder that holds the feed tables
(``fire_messages``, ``weather_messages``, ``fire_csv_lines``, ``weather_csv_lines``, one
Parquet file each) and returns a DataFrame. The message tables are snapshots of the two
topics; a job that streams reads the snapshot file as its topic folder. Jobs that write
tables keep them in a fresh folder below the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwx.feeds import FIRE, WEATHER, WEATHER_MODEL_FEATURES_NO_LEAK, WEATHER_SERIES, Feed
from emberwx.operators import fire_features as ff
from emberwx.operators import parse as P
from emberwx.operators import series as S
from emberwx.operators.observations import latest_reports, monthly_climate
from emberwx.operators import weather_features as wf
from emberwx.operators.model import assign_split, feature_vectors, labelled, rmse, season_index as _season_index
from emberwx.plans import jobs
from emberwx.plans.layout import Layout, new_layout
from emberwx.sources.csvfiles import records_from_lines
from emberwx.sources.tables import (
    date_partition_filter,
    month_partition_filter,
    overwrite_table,
    read_first_existing,
    read_table,
)
from emberwx.sources.topic import Topic, publish, read_topic
from emberwx.streaming.observations import current_observations, start_observations_stream
from emberwx.streaming.silver import AVAILABLE_NOW, await_all, run_feeds, silver_rows, start_silver_stream

PUBLISH_CAP = 10_000

# Longer than any date range: every dated row lies in one of two stretches, before and after 1970.
WHOLE_HISTORY_DAYS = 10_000_000


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def snapshot_topic(sf_dir: str, feed: Feed) -> Topic:
    """The topic snapshot table of ``feed`` in ``sf_dir``, be it one file or a folder of part files."""
    return Topic(feed.topic, path=f"{sf_dir.rstrip('/')}/{feed.name}_messages.parquet*")


def _messages(spark: SparkSession, sf_dir: str, feed: Feed) -> DataFrame:
    return read_topic(spark, snapshot_topic(sf_dir, feed))


def _parsed(spark, sf_dir, feed):
    return P.parse_feed(_messages(spark, sf_dir, feed), feed)


def _silver_rows(spark, sf_dir, feed):
    return silver_rows(_messages(spark, sf_dir, feed), feed)


def stream_silver(spark: SparkSession, sf_dir: str, feed: Feed, layout: Layout) -> DataFrame:
    """Run the feed's topic-to-silver stream over every message present; read the table."""
    q = start_silver_stream(
        spark, feed, snapshot_topic(sf_dir, feed), layout.silver(feed),
        layout.checkpoint(f"{feed.name}_silver"), layout.fmt, trigger=AVAILABLE_NOW,
    )
    await_all([q])
    return jobs.read_silver(spark, layout, feed)


# Message log inspection and decoding -----------------------------------------------

def fire_topic_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every fire message's key and value as UTF-8 text."""
    return P.topic_text(_messages(spark, sf_dir, FIRE))


def weather_topic_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every weather message's key and value as UTF-8 text."""
    return P.topic_text(_messages(spark, sf_dir, WEATHER))


def fire_decode_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every fire message decoded into the typed fire record; unreadable ones all NULL."""
    return P.decode_messages(_messages(spark, sf_dir, FIRE), FIRE)


def weather_decode_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every weather message decoded into the typed weather record."""
    return P.decode_messages(_messages(spark, sf_dir, WEATHER), WEATHER)


def fire_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validated, typed fire detections with event date, ingest time and partitions."""
    return _parsed(spark, sf_dir, FIRE)


def weather_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validated, typed weather observations with parsed date and partitions."""
    return _parsed(spark, sf_dir, WEATHER)


def _quarantine(spark, sf_dir, feed, rejects):
    layout = new_layout(spark, f"{feed.name}_rejects")
    overwrite_table(rejects(_messages(spark, sf_dir, feed)), layout.quarantine(feed), layout.fmt)
    return read_table(spark, layout.quarantine(feed), layout.fmt)


def fire_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fire messages that parsing drops, with the reason, kept in a quarantine table."""
    return _quarantine(spark, sf_dir, FIRE, P.fire_rejects)


def weather_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weather messages that parsing drops, with the reason, kept in a quarantine table."""
    return _quarantine(spark, sf_dir, WEATHER, P.weather_rejects)


# Fire features ----------------------------------------------------------------------

def fire_event_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Event hour (acq_time mod 24), timestamp, month and weekday of each detection."""
    return _parsed(spark, sf_dir, FIRE).transform(ff.add_event_time)


def fire_event_time_hhmm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Event time reading acq_time as hours and minutes (HHMM)."""
    return _parsed(spark, sf_dir, FIRE).transform(ff.add_event_time_hhmm)


def fire_night_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag detections made at night (daynight exactly 'N')."""
    return _parsed(spark, sf_dir, FIRE).transform(ff.add_night_flag)


def fire_intensity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Intensity score and inclusive high-brightness and high-power flags."""
    return _parsed(spark, sf_dir, FIRE).transform(ff.add_intensity)


def fire_confidence_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Confidence words low/nominal/high as 0/1/2, else -1."""
    return _parsed(spark, sf_dir, FIRE).transform(ff.add_confidence)


def fire_confidence_letters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Confidence letters l/n/h as 0/1/2, else -1 (the training scale)."""
    return _parsed(spark, sf_dir, FIRE).transform(ff.add_confidence_letters)


def fire_geo_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-degree grid cell of each detection, truncated toward zero."""
    return _parsed(spark, sf_dir, FIRE).transform(ff.add_geo_buckets)


def fire_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All 13 fire features over the parsed detections."""
    return _parsed(spark, sf_dir, FIRE).transform(ff.add_fire_features)


# Weather features -------------------------------------------------------------------

def weather_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Day, weekday, ISO week and quarter of each observation's date."""
    return _parsed(spark, sf_dir, WEATHER).transform(wf.add_calendar)


def weather_season(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Meteorological season of each observation by month."""
    return _parsed(spark, sf_dir, WEATHER).transform(wf.add_season)


def weather_derived(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Temperature range, pressure difference and gust-to-wind ratio."""
    return _parsed(spark, sf_dir, WEATHER).transform(wf.add_derived)


def weather_extremes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Heat, heavy-rain and high-wind flags of each observation."""
    return _parsed(spark, sf_dir, WEATHER).transform(wf.add_extremes)


def weather_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All 11 weather features over the parsed observations."""
    return _parsed(spark, sf_dir, WEATHER).transform(wf.add_weather_features)


def _series_input(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The weather rows, parsed once into a table, because the series columns read their input several times."""
    path = new_layout(spark, "weather_series").table("weather_rows")
    overwrite_table(_silver_rows(spark, sf_dir, WEATHER), path)
    return read_table(spark, path)


def weather_lags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each station's lagged temperature and precipitation values."""
    return S.add_lags(_series_input(spark, sf_dir))


def weather_rolling_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each station's rolling mean temperature over 8 rows."""
    return S.add_rolling_mean(_series_input(spark, sf_dir))


def weather_rolling_stddev(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each station's rolling sample deviation of temperature over 8 rows."""
    return S.add_rolling_stddev(_series_input(spark, sf_dir))


def weather_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-station lags and rolling temperature statistics over the silver rows."""
    return S.add_series(_series_input(spark, sf_dir))


def weather_current_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last published report of each station and day, kept current by a stream over the topic."""
    layout = new_layout(spark, "weather_current_observations")
    table = layout.table("observations")
    q = start_observations_stream(
        spark, snapshot_topic(sf_dir, WEATHER), table, layout.checkpoint("observations"), trigger=AVAILABLE_NOW
    )
    await_all([q])
    return current_observations(spark, table)


def weather_monthly_climate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each station's months, from one report a day, beside its usual temperature for the calendar month."""
    rows = P.parse_weather(_messages(spark, sf_dir, WEATHER), envelope=("partition", "offset"))
    needed = rows.select("STATION", "DATE_TS", "TEMP", "MAX", "MIN", "PRCP", "kafka_timestamp", "partition", "offset")
    return monthly_climate(latest_reports(needed))


# Landed CSV files --------------------------------------------------------------------

def fire_csv_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed fire records from every landed fire CSV file."""
    return records_from_lines(_table(spark, sf_dir, "fire_csv_lines"), FIRE)


def weather_csv_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed weather records from every landed daily-summary CSV file."""
    return records_from_lines(_table(spark, sf_dir, "weather_csv_lines"), WEATHER)


def _publish_records(spark, feed, records, layout):
    topic = Topic(feed.topic, path=layout.topic(feed))
    publish(jobs.to_messages(records, feed), topic)
    return read_topic(spark, topic)


def fire_csv_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the fire CSV records as date-keyed JSON messages; return what was written."""
    layout = new_layout(spark, "fire_csv_publish")
    return _publish_records(spark, FIRE, fire_csv_read(spark, sf_dir), layout).select("key", "value")


def weather_csv_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the weather CSV records as station-keyed JSON messages."""
    layout = new_layout(spark, "weather_csv_publish")
    return _publish_records(spark, WEATHER, weather_csv_read(spark, sf_dir), layout).select("key", "value")


def fire_publish_capped(spark: SparkSession, sf_dir: str, cap: int = PUBLISH_CAP) -> DataFrame:
    """Publish at most the first ``cap`` fire CSV records (by file, then line) of a run."""
    layout = new_layout(spark, "fire_publish_capped")
    kept = jobs.first_records(fire_csv_read(spark, sf_dir), cap)
    overwrite_table(kept, layout.table("fire_capped"), layout.fmt)
    kept = read_table(spark, layout.table("fire_capped"), layout.fmt)
    _publish_records(spark, FIRE, kept, layout)
    return kept


def weather_publish_capped(spark: SparkSession, sf_dir: str, cap: int = PUBLISH_CAP) -> DataFrame:
    """Publish at most the first ``cap`` daily-summary CSV records (by file, then line)."""
    layout = new_layout(spark, "weather_publish_capped")
    kept = jobs.first_records(weather_csv_read(spark, sf_dir), cap)
    overwrite_table(kept, layout.table("weather_capped"), layout.fmt)
    kept = read_table(spark, layout.table("weather_capped"), layout.fmt)
    _publish_records(spark, WEATHER, kept, layout)
    return kept


def _end_to_end(spark, sf_dir, feed, records):
    layout = new_layout(spark, f"{feed.name}_end_to_end")
    topic = Topic(feed.topic, path=layout.topic(feed))
    gold = jobs.landed_to_gold(spark, feed, records, topic, layout)
    return gold.select(*feed.silver_columns)


def fire_end_to_end_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed fire CSV to topic to silver to a fresh gold table, in one run."""
    return _end_to_end(spark, sf_dir, FIRE, fire_csv_read(spark, sf_dir))


def weather_end_to_end_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed daily-summary CSV to topic to silver to a fresh gold table, in one run."""
    return _end_to_end(spark, sf_dir, WEATHER, weather_csv_read(spark, sf_dir))


# Silver and gold tables -----------------------------------------------------------------

def fire_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild fire silver in one bounded batch from every message in the topic."""
    layout = new_layout(spark, "fire_backfill")
    return jobs.backfill(spark, FIRE, snapshot_topic(sf_dir, FIRE), layout)


def weather_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild weather silver in one bounded batch from every message in the topic."""
    layout = new_layout(spark, "weather_backfill")
    return jobs.backfill(spark, WEATHER, snapshot_topic(sf_dir, WEATHER), layout)


def fire_stream_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the fire topic into date-partitioned silver; return the finished table."""
    return stream_silver(spark, sf_dir, FIRE, new_layout(spark, "fire_stream_silver"))


def weather_stream_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the weather topic into year-month-partitioned silver; return the table."""
    return stream_silver(spark, sf_dir, WEATHER, new_layout(spark, "weather_stream_silver"))


def climate_streams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run both feeds' streams side by side; report the rows each wrote to its table."""
    layout = new_layout(spark, "climate_streams")
    topics = {feed: snapshot_topic(sf_dir, feed) for feed in (FIRE, WEATHER)}
    run_feeds(spark, topics, layout.silver, layout.checkpoint, layout.fmt, trigger=AVAILABLE_NOW)
    counts = [
        read_table(spark, layout.silver(feed), layout.fmt)
        .agg(F.count(F.lit(1)).alias("rows_written"))
        .select(F.lit(feed.name).alias("feed"), "rows_written")
        for feed in (FIRE, WEATHER)
    ]
    return counts[0].unionByName(counts[1])


def fire_gold_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build fire silver by stream, then replace gold with silver's recomputed features."""
    layout = new_layout(spark, "fire_gold_rebuild")
    stream_silver(spark, sf_dir, FIRE, layout)
    return jobs.rebuild_gold(spark, FIRE, layout).select(*FIRE.silver_columns)


def weather_gold_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build weather silver by stream, then replace gold with recomputed features."""
    layout = new_layout(spark, "weather_gold_rebuild")
    stream_silver(spark, sf_dir, WEATHER, layout)
    return jobs.rebuild_gold(spark, WEATHER, layout).select(*WEATHER.silver_columns)


def weather_gold_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weather gold with each station's lag and rolling statistics over all of silver."""
    layout = new_layout(spark, "weather_gold_series")
    stream_silver(spark, sf_dir, WEATHER, layout)
    gold = jobs.rebuild_gold(spark, WEATHER, layout, with_series=True)
    return gold.select(*WEATHER.silver_columns, *WEATHER_SERIES)


def weather_gold_series_segments(spark: SparkSession, sf_dir: str, segment_days: int = 7) -> DataFrame:
    """Weather gold with the station series, worked out in stretches of ``segment_days`` days.

    The width never shows in the result: one day, the given width and one stretch for the
    whole history are compared first, and a difference raises an error.
    """
    layout = new_layout(spark, "weather_gold_series_segments")
    stream_silver(spark, sf_dir, WEATHER, layout)
    jobs.check_segment_widths(spark, layout, [segment_days, 1, WHOLE_HISTORY_DAYS])
    gold = jobs.rebuild_gold(spark, WEATHER, layout, with_series=True, segment_days=segment_days)
    return gold.select(*WEATHER.silver_columns, *WEATHER_SERIES)


def fire_silver_date_range(
    spark: SparkSession, sf_dir: str, first: str = "2024-08-01", last: str = "2024-08-31"
) -> DataFrame:
    """Fire silver rows acquired between ``first`` and ``last``, reading only their partitions."""
    layout = new_layout(spark, "fire_silver_date_range")
    stream_silver(spark, sf_dir, FIRE, layout)
    return read_fire_dates(spark, layout, first, last)


def read_fire_dates(spark: SparkSession, layout: Layout, first: str, last: str) -> DataFrame:
    """Rows of the fire silver table with ``first <= acq_date <= last`` (partition-pruned)."""
    rows = read_table(spark, layout.silver(FIRE), layout.fmt).where(date_partition_filter(first, last))
    # Instant literals (midnight UTC) keep the exact filter pushable to the Parquet reader.
    start = dt.datetime.fromisoformat(first).replace(tzinfo=dt.timezone.utc)
    end = dt.datetime.fromisoformat(last).replace(tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    in_range = (F.col("acq_date") >= F.lit(start)) & (F.col("acq_date") < F.lit(end))
    return rows.where(in_range).select(*FIRE.silver_columns)


def weather_silver_month_range(
    spark: SparkSession, sf_dir: str, first: tuple[int, int] = (2024, 6), last: tuple[int, int] = (2024, 8)
) -> DataFrame:
    """Weather silver rows of the months ``first`` to ``last``, reading only their partitions."""
    layout = new_layout(spark, "weather_silver_month_range")
    stream_silver(spark, sf_dir, WEATHER, layout)
    rows = read_table(spark, layout.silver(WEATHER), layout.fmt).where(month_partition_filter(first, last))
    return rows.select(*WEATHER.silver_columns)


def training_input_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fire training input: silver when it exists, else gold."""
    layout = new_layout(spark, "training_input_fallback")
    stream_silver(spark, sf_dir, FIRE, layout)
    jobs.rebuild_gold(spark, FIRE, layout)
    return read_first_existing(spark, [layout.silver(FIRE), layout.gold(FIRE)], layout.fmt).select(
        *FIRE.silver_columns
    )


# Models -------------------------------------------------------------------------------

def _training_silver(spark, sf_dir, feed):
    rows = _silver_rows(spark, sf_dir, feed)
    return ff.add_confidence_letters(rows) if feed is FIRE else rows


def fire_feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight-number feature arrays and the radiative-power label of each fire training row."""
    return feature_vectors(_training_silver(spark, sf_dir, FIRE), FIRE.label, FIRE.model_features)


def weather_feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Twenty-number feature arrays and the maximum-temperature label of each weather row."""
    return feature_vectors(_training_silver(spark, sf_dir, WEATHER), WEATHER.label, WEATHER.model_features)


def _split(spark, sf_dir, feed):
    rows = labelled(_training_silver(spark, sf_dir, feed), feed.label).drop("label")
    return assign_split(rows, columns=feed.silver_columns)


def fire_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The reproducible 80/20 train/test assignment of the fire training rows."""
    return _split(spark, sf_dir, FIRE)


def weather_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The reproducible 80/20 train/test assignment of the weather training rows."""
    return _split(spark, sf_dir, WEATHER)


def season_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weather seasons numbered by frequency, most frequent first."""
    return _season_index(_silver_rows(spark, sf_dir, WEATHER))


def _trained(spark, sf_dir, feed, features=None, variant="forest", write_predictions=True):
    layout = new_layout(spark, f"{feed.name}_{variant}")
    jobs.backfill(spark, feed, snapshot_topic(sf_dir, feed), layout)
    return layout, jobs.train_model(spark, feed, layout, features, variant, write_predictions)


def fire_model_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the fire radiative-power forest; return its test-split predictions."""
    _, result = _trained(spark, sf_dir, FIRE)
    return result.predictions


def weather_model_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the daily maximum temperature forest; return its test-split predictions."""
    _, result = _trained(spark, sf_dir, WEATHER)
    return result.predictions


def weather_model_train_no_leak(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The maximum temperature forest without the two inputs computed from the label."""
    _, result = _trained(
        spark, sf_dir, WEATHER, WEATHER_MODEL_FEATURES_NO_LEAK, variant="forest_no_leak", write_predictions=False
    )
    return result.predictions



def fire_model_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the saved fire model and predict for every fire silver row."""
    layout, _ = _trained(spark, sf_dir, FIRE)
    return jobs.score_saved_model(spark, FIRE, layout)


def weather_model_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the saved weather model and predict for every weather silver row."""
    layout, _ = _trained(spark, sf_dir, WEATHER)
    return jobs.score_saved_model(spark, WEATHER, layout)


def fire_prediction_rmse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test RMSE of the fire predictions table."""
    layout, _ = _trained(spark, sf_dir, FIRE)
    return rmse(read_table(spark, layout.predictions(FIRE), layout.fmt), FIRE.label)


def weather_prediction_rmse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test RMSE of the weather predictions table."""
    layout, _ = _trained(spark, sf_dir, WEATHER)
    return rmse(read_table(spark, layout.predictions(WEATHER), layout.fmt), WEATHER.label)
