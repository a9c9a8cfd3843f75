from pyspark.sql import functions as F

from emberwx.feeds import FIRE, WEATHER
from emberwx.plans import jobs
from emberwx.plans import table_queries as q
from emberwx.plans.layout import new_layout, shared_dir
from emberwx.sources.topic import PUBLISH_FILE_ROWS, Topic, publish
from emberwx.streaming.silver import AVAILABLE_NOW, await_all, start_silver_stream


def test_small_triggers_give_the_same_table(spark, sf_mid):
    for feed in (FIRE, WEATHER):
        layout = new_layout(spark, "test_small_triggers")
        topic = Topic(feed.topic, path=layout.topic(feed))
        # The test lays the message table out as a topic folder of small files.
        messages = spark.read.parquet(f"{sf_mid}/{feed.name}_messages.parquet")
        messages.repartition(4).write.option("maxRecordsPerFile", 400).parquet(topic.path)
        query = start_silver_stream(
            spark, feed, topic, layout.silver(feed), layout.checkpoint("s"), trigger=AVAILABLE_NOW,
            max_per_trigger=PUBLISH_FILE_ROWS,
        )
        await_all([query])
        batches = [p for p in query.recentProgress if p["numInputRows"] > 0]
        assert len(batches) > 1
        assert all(p["numInputRows"] <= PUBLISH_FILE_ROWS for p in batches)
        streamed = jobs.read_silver(spark, layout, feed)
        once = jobs.backfill(spark, feed, q.snapshot_topic(sf_mid, feed), new_layout(spark, "once"))
        assert streamed.exceptAll(once).count() == 0 and once.exceptAll(streamed).count() == 0


def test_late_rows_land_in_their_event_partition(spark, sf_small):
    layout = new_layout(spark, "test_late")
    q.stream_silver(spark, sf_small, FIRE, layout)
    silver = jobs.read_silver(spark, layout, FIRE)
    late = silver.where(F.col("kafka_timestamp") > F.col("acq_date") + F.expr("INTERVAL 2 DAYS"))
    assert late.count() > 0
    assert late.where(
        (F.col("year") != F.year("acq_date")) | (F.col("month") != F.month("acq_date")) | (F.col("day") != F.dayofmonth("acq_date"))
    ).count() == 0


def test_shared_dir_comes_from_the_session(spark):
    assert shared_dir(spark)
    assert new_layout(spark, "x").root.startswith(shared_dir(spark))


def test_weather_triggers_keep_to_the_feeds_own_cap(spark, sf_mid):
    layout = new_layout(spark, "test_weather_cap")
    topic = Topic(WEATHER.topic, path=layout.topic(WEATHER), rows_per_file=PUBLISH_FILE_ROWS)
    publish(spark.read.parquet(f"{sf_mid}/weather_messages.parquet").select("key", "value"), topic)
    query = start_silver_stream(spark, WEATHER, topic, layout.silver(WEATHER), layout.checkpoint("s"), trigger=AVAILABLE_NOW)
    await_all([query])
    taken = [p["numInputRows"] for p in query.recentProgress if p["numInputRows"] > 0]
    assert len(taken) > 1 and max(taken) <= WEATHER.max_per_trigger == 500


def test_files_of_unknown_size_go_together(spark, sf_small):
    layout = new_layout(spark, "test_together")
    topic = Topic(FIRE.topic, path=layout.topic(FIRE))
    spark.read.parquet(f"{sf_small}/fire_messages.parquet").repartition(6).write.parquet(topic.path)
    query = start_silver_stream(spark, FIRE, topic, layout.silver(FIRE), layout.checkpoint("s"), trigger=AVAILABLE_NOW)
    await_all([query])
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 1
