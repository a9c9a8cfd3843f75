import datetime as dt

from pyspark.sql import functions as F

from emberwx.operators import fire_features as ff
from emberwx.operators import weather_features as wf
from emberwx.operators.parse import parse_fire, parse_weather
from tests.helpers import envelope, fire, weather


def _fire_rows(spark, values):
    return parse_fire(envelope(spark, values))


def test_event_time_takes_the_hour_mod_24(spark):
    df = _fire_rows(spark, [fire(acq_time=1342.0), fire(acq_time=24.0), fire(acq_time=None),
                            fire(acq_time="13:42"), fire(acq_time=-25.5)])
    rows = df.transform(ff.add_event_time).orderBy("kafka_timestamp").collect()
    assert [r.clean_hour for r in rows] == [22, 0, None, None, -2]
    assert [r.event_hour for r in rows] == [22, 0, None, None, 22]
    assert [r.event_day_of_week for r in rows] == [1, 1, None, None, 7]
    assert rows[0].event_timestamp == dt.datetime(2024, 1, 7, 22)
    assert rows[2].base_date == dt.datetime(2024, 1, 7)
    assert rows[4].event_timestamp == dt.datetime(2024, 1, 6, 22)


def test_event_time_hhmm(spark):
    df = _fire_rows(spark, [fire(acq_time=1342.0), fire(acq_time=42.0), fire(acq_time=2460.0),
                            fire(acq_time="0734"), fire(acq_time=-5.0)])
    rows = df.transform(ff.add_event_time_hhmm).orderBy("kafka_timestamp").collect()
    assert [(r.clean_hour, r.clean_minute) for r in rows] == [(13, 42), (0, 42), (None, None), (7, 34), (None, None)]
    assert rows[0].event_timestamp == dt.datetime(2024, 1, 7, 13, 42)
    assert rows[2].event_timestamp is None


def test_night_intensity_confidence_buckets(spark):
    df = _fire_rows(spark, [
        fire(daynight="N", brightness=350.0, frp=50.0, confidence="high", latitude=-0.7, longitude=0.7),
        fire(daynight="n", brightness=349.75, frp=None, confidence="h", latitude=-12.7, longitude=float("nan")),
        fire(daynight=None, confidence=None),
        fire(daynight=" N", confidence="High"),
    ])
    rows = df.transform(ff.add_fire_features).orderBy("kafka_timestamp").collect()
    assert [r.is_night for r in rows] == [1, 0, 0, 0]
    assert (rows[0].fire_intensity_score, rows[0].high_brightness, rows[0].high_frp) == (17500.0, 1, 1)
    assert (rows[1].fire_intensity_score, rows[1].high_brightness, rows[1].high_frp) == (None, 0, 0)
    assert [r.confidence_numeric for r in rows] == [2, -1, -1, -1]
    assert (rows[0].lat_bucket, rows[0].lon_bucket) == (0, 0)
    assert (rows[1].lat_bucket, rows[1].lon_bucket) == (-12, None)
    letters = df.transform(ff.add_confidence_letters).orderBy("kafka_timestamp").collect()
    assert [r.confidence_numeric for r in letters] == [-1, 2, -1, -1]


def test_fire_features_idempotent_and_row_preserving(spark, sf_small):
    from emberwx.plans.table_queries import fire_parse
    parsed = fire_parse(spark, sf_small)
    once = parsed.transform(ff.add_fire_features)
    twice = once.transform(ff.add_fire_features)
    assert once.columns == twice.columns
    assert once.count() == parsed.count()
    assert once.exceptAll(twice).count() == 0


def test_weather_features_edges(spark):
    df = parse_weather(envelope(spark, [
        weather(DATE="2021-01-01", GUST=30.0, WDSP=12.0, MAX=35.0, PRCP=20.0, MXSPD=40.0),
        weather(DATE="junk", WDSP=0.0, MAX=None, PRCP=None, MXSPD=None),
        weather(DATE="2021-07-04", WDSP=-1.0, MAX=float("nan")),
    ]))
    rows = df.transform(wf.add_weather_features).orderBy("kafka_timestamp").collect()
    r = rows[0]
    assert (r.day, r.day_of_week, r.week_of_year, r.quarter, r.season) == (1, 6, 53, 1, "winter")
    assert r.wind_gust_ratio == 2.5 and (r.is_heatwave, r.is_heavy_rain, r.is_high_wind) == (1, 1, 1)
    assert r.temp_range == 15.0 and r.pressure_delta == 20.0
    r = rows[1]
    assert (r.day, r.day_of_week, r.week_of_year, r.quarter) == (None, None, None, None)
    assert r.season == "autumn" and r.wind_gust_ratio is None
    assert (r.is_heatwave, r.is_heavy_rain, r.is_high_wind) == (0, 0, 0)
    r = rows[2]
    assert r.season == "summer" and r.wind_gust_ratio is None and r.is_heatwave == 1


def test_feature_plans_stay_in_the_jvm_without_shuffles(spark, sf_small):
    from emberwx.plans.table_queries import fire_features, weather_features
    for df in (fire_features(spark, sf_small), weather_features(spark, sf_small)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_full_feature_set_with_hhmm_time(spark):
    df = _fire_rows(spark, [fire(acq_time=1342.0)])
    r = df.transform(ff.add_fire_features, "hhmm").first()
    assert (r.clean_hour, r.clean_minute, r.event_hour) == (13, 42, 13)


def test_results_do_not_depend_on_ansi_mode_or_partitioning(spark, sf_small):
    from emberwx.plans.table_queries import _messages
    from emberwx.feeds import FIRE, WEATHER
    from emberwx.streaming.silver import silver_rows

    for feed in (FIRE, WEATHER):
        msgs = _messages(spark, sf_small, feed)
        base = silver_rows(msgs, feed).collect()
        spread = silver_rows(msgs.repartition(5), feed).collect()
        before = spark.conf.get("spark.sql.ansi.enabled")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        try:
            lenient = silver_rows(msgs, feed).collect()
        finally:
            spark.conf.set("spark.sql.ansi.enabled", before)
        key = lambda r: tuple(str(v) for v in r)
        assert sorted(base, key=key) == sorted(spread, key=key) == sorted(lenient, key=key)


def test_weather_features_idempotent_and_row_preserving(spark, sf_small):
    from emberwx.plans.table_queries import weather_parse
    parsed = weather_parse(spark, sf_small)
    once = parsed.transform(wf.add_weather_features)
    twice = once.transform(wf.add_weather_features)
    assert once.columns == twice.columns
    assert once.count() == parsed.count()
    assert once.exceptAll(twice).count() == 0


def test_calendar_columns_do_not_depend_on_the_session_time_zone(spark, sf_small):
    from emberwx.feeds import FIRE, WEATHER
    from emberwx.plans.table_queries import _messages
    from emberwx.streaming.silver import silver_rows

    ints = {
        FIRE: ["year", "month", "day", "clean_hour", "event_hour", "event_month", "event_day_of_week"],
        WEATHER: ["year", "month", "day", "day_of_week", "week_of_year", "quarter"],
    }
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for feed, cols in ints.items():
            def snapshot():
                rows = silver_rows(_messages(spark, sf_small, feed), feed)
                micros = [F.unix_micros(c).alias(c) for c in ("ingested_at", "kafka_timestamp")]
                return sorted(tuple(str(v) for v in r) for r in rows.select(*cols, *micros).collect())
            spark.conf.set("spark.sql.session.timeZone", "UTC")
            utc = snapshot()
            spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
            assert snapshot() == utc
            spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
            assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
