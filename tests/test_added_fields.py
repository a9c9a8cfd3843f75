from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberwx.feeds import FIRE, WEATHER
from emberwx.plans import jobs
from emberwx.plans.layout import new_layout
from emberwx.sources.topic import Topic, publish, read_topic
from emberwx.streaming.silver import AVAILABLE_NOW, await_all, start_silver_stream
from tests.helpers import envelope, fire, weather


def test_a_field_added_to_the_running_stream_reaches_gold(spark):
    layout = new_layout(spark, "test_added_fields")
    topic = Topic(FIRE.topic, path=layout.topic(FIRE))
    gained = T.StructType([T.StructField("scan", T.FloatType())])
    for extra, latitude in ((None, 1.0), (gained, 2.0)):
        envelope(spark, [fire(latitude=latitude, scan=0.5)]).write.mode("append").parquet(topic.path)
        await_all([start_silver_stream(
            spark, FIRE, topic, layout.silver(FIRE), layout.checkpoint("s"), trigger=AVAILABLE_NOW, extra=extra)])
    gold = jobs.rebuild_gold(spark, FIRE, layout)
    assert gold.columns == [*FIRE.silver_columns, "scan"]
    assert {r.latitude: r.scan for r in gold.collect()} == {1.0: None, 2.0: 0.5}


def test_silver_without_rows_is_an_empty_table(spark):
    for feed, junk in ((FIRE, fire(acq_date="junk")), (WEATHER, weather(STATION=None))):
        layout = new_layout(spark, "test_empty_silver")
        topic = Topic(feed.topic, path=layout.topic(feed))
        envelope(spark, [junk]).write.parquet(topic.path)
        assert jobs.backfill(spark, feed, topic, layout).count() == 0
        assert jobs.rebuild_gold(spark, feed, layout).count() == 0
        # An empty silver table is still the training input; gold only stands in for a missing one.
        envelope(spark, [fire() if feed is FIRE else weather()]).write.mode("append").parquet(topic.path)
        jobs.overwrite_table(jobs.silver_rows(read_topic(spark, topic), feed), layout.gold(feed))
        assert jobs.training_rows(spark, feed, layout).count() == 0


def test_offsets_go_on_over_several_publishes(spark):
    topic = Topic("t", path=new_layout(spark, "test_offsets").topic(FIRE))
    for _ in range(3):
        publish(spark.range(20).select(F.lit(None).cast("binary").alias("key"), F.col("id").cast("string").cast("binary").alias("value")), topic)
    assert read_topic(spark, topic).select("partition", "offset").distinct().count() == 60
