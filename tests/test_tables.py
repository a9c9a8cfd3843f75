import re

import pytest
from pyspark.sql import functions as F

from emberwx.feeds import FIRE, WEATHER
from emberwx.plans import jobs
from emberwx.plans import table_queries as q
from emberwx.plans.layout import new_layout
from emberwx.sources.tables import read_first_existing, read_table


@pytest.fixture(scope="module")
def built(spark, sf_small):
    layout = new_layout(spark, "test_tables")
    q.stream_silver(spark, sf_small, FIRE, layout)
    q.stream_silver(spark, sf_small, WEATHER, layout)
    return layout


def test_stream_equals_backfill(spark, sf_small, built):
    for feed in (FIRE, WEATHER):
        streamed = jobs.read_silver(spark, built, feed)
        batch = jobs.backfill(spark, feed, q.snapshot_topic(sf_small, feed), new_layout(spark, "bf"))
        assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_gold_equals_silver_and_replaces(spark, built):
    for feed in (FIRE, WEATHER):
        silver = jobs.read_silver(spark, built, feed)
        first = jobs.rebuild_gold(spark, feed, built).count()
        gold = jobs.rebuild_gold(spark, feed, built).select(*feed.silver_columns)
        assert first == gold.count() == silver.count()
        assert silver.exceptAll(gold).count() == 0 and gold.exceptAll(silver).count() == 0


def test_date_range_prunes_partitions(spark, built):
    rows = q.read_fire_dates(spark, built, "2024-08-01", "2024-08-31")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*year", plan)
    full = jobs.read_silver(spark, built, FIRE).where(
        (F.col("acq_date") >= F.lit("2024-08-01").cast("timestamp")) & (F.col("acq_date") < F.lit("2024-09-01").cast("timestamp"))
    )
    assert rows.exceptAll(full).count() == 0 and full.exceptAll(rows).count() == 0


def test_fallback_reads_gold_only_when_silver_is_missing(spark, built, tmp_path):
    jobs.rebuild_gold(spark, FIRE, built)
    gold = read_table(spark, built.gold(FIRE))
    got = read_first_existing(spark, [str(tmp_path / "no_silver_here"), built.gold(FIRE)])
    assert got.count() == gold.count()
    bad = tmp_path / "not_parquet"
    bad.mkdir()
    (bad / "part-0.parquet").write_text("this is not parquet")
    with pytest.raises(Exception):
        read_first_existing(spark, [str(bad), built.gold(FIRE)]).count()


def test_command_line_runs_a_query(spark, sf_small, tmp_path):
    from emberwx.__main__ import main, query_names

    assert "fire_features" in query_names() and "stream_silver" not in query_names()
    out = tmp_path / "out"
    assert main(["run", "fire_parse", sf_small, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == q.fire_parse(spark, sf_small).count()


def test_command_line_drains_topic_folders_once(spark, sf_small, tmp_path):
    from emberwx.__main__ import main

    topics = tmp_path / "topics"
    for feed in (FIRE, WEATHER):
        # The test copies the message tables into one topic folder per feed.
        spark.read.parquet(f"{sf_small}/{feed.name}_messages.parquet").write.parquet(str(topics / feed.name))
    args = ["stream", "fire", "weather", "--topic-dir", str(topics), "--once",
            "--silver-root", str(tmp_path / "silver"), "--checkpoint-root", str(tmp_path / "chk")]
    assert main(args) == 0
    for feed in (FIRE, WEATHER):
        got = spark.read.parquet(str(tmp_path / "silver" / feed.name)).count()
        assert got == q._parsed(spark, sf_small, feed).count()


def test_month_range_reads_only_its_months(spark, built):
    from emberwx.sources.tables import month_partition_filter

    rows = jobs.read_silver(spark, built, WEATHER).where(month_partition_filter((2024, 6), (2024, 8)))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*year", plan)
    months = {(r.year, r.month) for r in rows.select("year", "month").distinct().collect()}
    assert months <= {(2024, 6), (2024, 7), (2024, 8)}
    assert rows.where(F.col("DATE_TS").isNull()).count() == 0
