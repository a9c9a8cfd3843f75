from pyspark.sql import functions as F

from emberwx.feeds import FIRE, WEATHER
from emberwx.functions.jsoncols import decode_record
from emberwx.plans import jobs
from emberwx.plans import table_queries as q
from emberwx.plans.layout import new_layout
from emberwx.sources.topic import Topic, publish, read_topic


def _decoded(messages, feed):
    names = [f.name for f in feed.record.fields]
    return messages.select(
        "key", decode_record(F.col("value").cast("string"), feed.record).alias("r")
    ).select("key", *[F.col(f"r.{n}").alias(n) for n in names])


def test_publish_round_trip_gives_back_the_records(spark, sf_small):
    for feed, read in ((FIRE, q.fire_csv_read), (WEATHER, q.weather_csv_read)):
        records = read(spark, sf_small).cache()
        layout = new_layout(spark, "test_publish")
        topic = Topic(feed.topic, path=layout.topic(feed))
        publish(jobs.to_messages(records, feed), topic)
        back = _decoded(read_topic(spark, topic), feed)
        names = [f.name for f in feed.record.fields]
        want = records.select(*names)
        assert back.drop("key").exceptAll(want).count() == 0
        assert want.exceptAll(back.drop("key")).count() == 0
        keys = back.select(F.col("key").cast("string").alias("k"), F.col(feed.key_field).alias("f"))
        assert keys.where(~F.col("k").eqNullSafe(F.col("f"))).count() == 0
        records.unpersist()


def test_capped_publish_keeps_an_ordered_prefix(spark, sf_small):
    full = q.fire_csv_read(spark, sf_small).select("file_name", "line_no")
    n = full.count()
    kept = q.fire_publish_capped(spark, sf_small, cap=100).select("file_name", "line_no")
    want = full.orderBy("file_name", "line_no").limit(100)
    assert kept.count() == min(100, n)
    assert kept.exceptAll(want).count() == 0
    again = q.fire_publish_capped(spark, sf_small, cap=100).select("file_name", "line_no")
    assert again.exceptAll(kept).count() == 0


def test_end_to_end_keeps_valid_csv_rows(spark, sf_small):
    gold = q.fire_end_to_end_batch(spark, sf_small)
    records = q.fire_csv_read(spark, sf_small)
    valid = records.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("acq_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        & F.try_to_date("acq_date", "yyyy-MM-dd").isNotNull()
    )
    assert gold.count() == valid.count()
    assert gold.columns == list(FIRE.silver_columns)


def test_both_streams_report_their_own_rows(spark, sf_small):
    got = {r.feed: r.rows_written for r in q.climate_streams(spark, sf_small).collect()}
    assert got == {"fire": q.fire_parse(spark, sf_small).count(), "weather": q.weather_parse(spark, sf_small).count()}


def test_weather_end_to_end_keeps_text_fields(spark, sf_small):
    gold = q.weather_end_to_end_batch(spark, sf_small)
    records = q.weather_csv_read(spark, sf_small).where(F.col("STATION").isNotNull())
    assert gold.count() == records.count()
    assert gold.columns == list(WEATHER.silver_columns)
    want = records.select("STATION", "DATE", "FRSHTT")
    got = gold.select("STATION", "DATE", "FRSHTT")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert gold.where(F.col("FRSHTT").startswith("0")).count() > 0


def test_capped_weather_publish_keeps_the_first_records(spark, sf_small):
    order = ["file_name", "line_no"]
    first = q.weather_csv_read(spark, sf_small).select(*order).orderBy(*order).limit(50).collect()
    kept = q.weather_publish_capped(spark, sf_small, cap=50).select(*order).orderBy(*order).collect()
    assert kept == first and len(kept) == 50
