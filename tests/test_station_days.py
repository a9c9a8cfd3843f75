"""Spells, drought, recovery, forecasts and known weather. All reports are made up for the tests."""

import datetime as dt
import math
import random

import pytest

from emberwx.feeds import WEATHER
from emberwx.operators.nearest import add_known_weather
from emberwx.operators.recovery import missing_reports
from emberwx.operators.spells import drought_index, heat_spells
from emberwx.plans import jobs
from emberwx.plans.table_queries import weather_csv_read
from emberwx.operators.parse import parse_weather
from emberwx.streaming.silver import silver_rows
from tests.helpers import envelope, weather
from tests.test_nearest_and_incidents import _km

DAY = dt.date(2023, 12, 28)


def _day(k):
    return DAY + dt.timedelta(days=k)


def test_heat_spells(spark):
    days = [(k, m) for k, m in enumerate([40.0, 41.0, 41.0, None, 36.0, 20.0, 35.0])] + [(9, 50.0)]
    rows = [("A", _day(k), m, None if k == 9 else float(k), int(m is not None and m >= 35)) for k, m in days] + [("B", _day(1), 40.0, 1.0, 1)]
    found = heat_spells(spark.createDataFrame(rows, "STATION string, obs_date date, MAX float, TEMP float, is_heatwave int"))
    assert set(map(tuple, found.collect())) == {
        ("A", _day(0), _day(2), 3, 41.0, _day(1), 1.0), ("A", _day(4), _day(4), 1, 36.0, _day(4), 4.0), ("A", _day(6), _day(6), 1, 35.0, _day(6), 6.0),
        ("A", _day(9), _day(9), 1, 50.0, _day(9), None), ("B", _day(1), _day(1), 1, 40.0, _day(1), 1.0)}


def test_drought_index(spark):
    rows = [("A", _day(0), None, 95.0), ("A", _day(1), 0.0, 95.0), ("A", _day(2), 0.15, None), ("A", _day(3), 0.15, None), ("A", _day(5), 0.25, None), ("A", _day(6), 90.0, None), ("B", _day(0), None, None)]
    found = {(r["STATION"], r["obs_date"]): r["drought_index"] for r in drought_index(spark.createDataFrame(rows, "STATION string, obs_date date, PRCP float, MAX float")).collect()}
    dry = 1000 * (1 + 10.88 * math.exp(-0.0441 * 365 * (0.15 + 0.15 + 0.25 + 90) / 5))
    heat = 0.968 * math.exp(0.0486 * 95) - 8.3
    first = 800 * heat / dry
    second = first + (800 - first) * heat / dry
    # Only a tenth of an inch of the first two days' rain counts, and the missing day starts a new run.
    want = [first, second, second, second - 10, second - 15, 0.0]
    assert [found["A", _day(k)] for k in (0, 1, 2, 3, 5, 6)] == pytest.approx(want, abs=1e-4) and found["B", _day(0)] == 0


def test_recovery_finds_nothing_the_second_time(spark, sf_small):
    landed = weather_csv_read(spark, sf_small)
    published = parse_weather(envelope(spark, [weather(STATION="10000299999"), weather(STATION=10000299999.0, DATE="2023-05-06T00:00:00")]))
    rows = landed.limit(0).unionByName(spark.createDataFrame(
        [("b", 2, "10000299999", "2021-01-01", 1.0), ("b", 3, "10000299999", "2023-05-06", 1.0), ("b", 3, "X", "2023-05-06", 1.0), ("a", 7, "X", "2023-05-06", None), ("c", 7, "X", "2023-05-06", 3.0),
         ("a", 2, None, "2023-05-06", 1.0), ("a", 2, "Y", "20230506", 1.0)], "file_name string, line_no int, STATION string, DATE string, TEMP float"), allowMissingColumns=True)
    found = missing_reports(rows, published)
    assert [(r["file_name"], r["line_no"], r["STATION"], r["obs_date"], r["TEMP"]) for r in found.collect()] == [("a", 7, "X", dt.date(2023, 5, 6), None)]
    every = missing_reports(landed, published)
    sent = jobs.to_messages(every, WEATHER).selectExpr("key", "value", "'t' topic", "0 partition", "0L offset", "now() timestamp", "0 timestampType")
    assert every.count() > 0 and missing_reports(landed, parse_weather(sent).unionByName(published)).count() == 0


def test_known_weather_never_looks_ahead(spark):
    pick = random.Random(7)
    zero = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    reports = [(f"S{pick.randint(0, 25)}", _day(pick.randint(0, 20)), float(pick.randint(-60, 60)), float(pick.randint(-180, 180)), zero + dt.timedelta(hours=pick.randint(0, 300)), 0, k, float(k)) for k in range(300)]
    fires = [(k, zero - dt.timedelta(days=4 - pick.randint(0, 22)), float(pick.randint(-60, 60)), float(pick.randint(-180, 180)), zero + dt.timedelta(hours=pick.randint(0, 300))) for k in range(150)]
    found = add_known_weather(
        spark.createDataFrame(fires, "id int, acq_date timestamp, latitude float, longitude float, kafka_timestamp timestamp"),
        spark.createDataFrame(reports, "STATION string, obs_date date, LATITUDE float, LONGITUDE float, kafka_timestamp timestamp, partition int, offset long, TEMP float"), ["TEMP"], side=0.25).collect()
    assert len(found) == len(fires) and 0 < sum(r["STATION"] is None for r in found) < 100
    for row in found:
        _, day, lat, lon, at = fires[row["id"]]
        newest = {}
        for r in sorted(reports, key=lambda r: (r[1], r[4], r[5], r[6])):
            if r[4] < at and 0 <= (day.date() - r[1]).days <= 7:
                newest[r[0]] = r
        best = min(((round(_km((lat, lon), r[2:4]), 6), s) for s, r in newest.items()), default=None)
        if best is None:
            assert row["STATION"] is None
        else:
            assert row["distance_km"] == pytest.approx(best[0], abs=1e-3)
            assert (row["TEMP"], row["report_date"]) == (newest[row["STATION"]][7], newest[row["STATION"]][1])


def _next(highest, day):
    return ("A", day + dt.timedelta(days=1)) in highest
