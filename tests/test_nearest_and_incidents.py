"""Nearest stations and fire incidents against plain Python. All places and days are made up for the tests."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from emberwx.operators.nearest import add_known_weather, add_nearest_weather, newest_known, search_outward

DAY = dt.date(2024, 3, 1)


def _at(day):
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def _km(a, b):
    (p, q), (r, s) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


@pytest.mark.parametrize("side", [None, 2.0**-5])
def test_nearest_station(spark, side):
    pick = random.Random(3)

    def place():
        return pick.choice([(pick.randint(-90, 90), pick.randint(-180, 180)), (pick.choice([-90, 89, 90]), pick.randint(-180, 180)), (pick.randint(-3, 3), pick.choice([-180, -179, 179, 180]))])

    stations = [(DAY + dt.timedelta(days=k % 3), f"S{k}", *map(float, place()), float(k)) for k in range(240)]
    stations += [(DAY, "TWIN", *stations[0][2:4], 1.0), (DAY, "NOWHERE", None, 5.0, 1.0)]
    fires = [(k, _at(DAY + dt.timedelta(days=k % 4)), *map(float, place()), 7) for k in range(300)] + [(300, _at(DAY), 91.0, 0.0, 7), (301, _at(DAY), stations[0][2], stations[0][3], 7)]
    fires.append(fires[0])  # a re-send
    found = add_nearest_weather(
        spark.createDataFrame(fires, "id int, acq_date timestamp, latitude float, longitude float, day int"),
        spark.createDataFrame(stations, "obs_date date, STATION string, LATITUDE float, LONGITUDE float, TEMP float"), ["TEMP"], side).collect()
    assert len(found) == len(fires)
    by_day = {d: [s for s in stations if s[0] == d and s[2] is not None] for d in (DAY + dt.timedelta(days=k) for k in range(4))}
    for row in found:
        own = by_day[DAY + dt.timedelta(days=row["id"] % 4)] if row["id"] < 300 else by_day[DAY] if row["id"] == 301 else []
        if not own:
            assert (row["STATION"], row["distance_km"], row["TEMP"]) == (None, None, None)
            continue
        far = {s[1]: _km((row["latitude"], row["longitude"]), s[2:4]) for s in own}
        assert row["distance_km"] == pytest.approx(min(far.values()), abs=1e-3)
        assert far[row["STATION"]] == pytest.approx(min(far.values()), abs=1e-3)
    assert {r["STATION"] for r in found if r["id"] == 301} == {min("S0", "TWIN")}


def test_reports_are_never_broadcast(spark):
    """A day's stations and all detections grow with the feeds, so no join may pass them through the driver."""
    fires = spark.createDataFrame([(_at(DAY), 1.0, 2.0)], "acq_date timestamp, latitude float, longitude float")
    stations = spark.createDataFrame([(DAY, "S", 1.0, 2.0, 3.0)], "obs_date date, STATION string, LATITUDE float, LONGITUDE float, TEMP float")
    found = add_nearest_weather(fires, stations, ["TEMP"])
    assert [r["TEMP"] for r in found.collect()] == [3.0]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_newest_known_report(spark):
    """At any time each station has one newest report at most, the one that a search through all reports finds."""
    pick = random.Random(7)
    start = _at(DAY)
    reports = [("S", DAY + dt.timedelta(days=pick.randint(0, 5)), start + dt.timedelta(hours=pick.randint(0, 200)), 0, k) for k in range(30)]
    spans = newest_known(spark.createDataFrame(reports, "STATION string, obs_date date, kafka_timestamp timestamp, partition int, offset long"), 3)
    spans = spans.selectExpr("_day", "offset", "unix_seconds(kafka_timestamp) since", "unix_seconds(until) until").collect()
    for day in (DAY + dt.timedelta(days=k) for k in range(10)):
        for hour in range(0, 220, 5):
            at = start + dt.timedelta(hours=hour)
            known = [r[1:] for r in reports if 0 <= (day - r[1]).days <= 3 and r[2] < at]
            found = [s["offset"] for s in spans if s["_day"] == day and s["since"] < at.timestamp() and (s["until"] is None or at.timestamp() <= s["until"])]
            assert found == ([max(known)[-1]] if known else [])


def test_known_weather_of_early_and_late_detections(spark):
    """Whenever a detection is published, it gets the nearest of the stations' newest reports known by then."""
    pick = random.Random(11)
    start = _at(DAY)
    places = [(float(pick.randint(-80, 80)), float(pick.randint(-180, 179))) for _ in range(40)]
    reports = [(f"S{k % 40}", DAY + dt.timedelta(days=pick.randint(0, 9)), start + dt.timedelta(hours=pick.randint(0, 400)), 0, k, *places[k % 40], float(k)) for k in range(200)]
    fires = [(k, _at(DAY + dt.timedelta(days=pick.randint(0, 9))), float(pick.randint(-80, 80)), float(pick.randint(-180, 179)), start + dt.timedelta(hours=pick.randint(0, 900))) for k in range(200)]
    fires += [(200, start, 0.0, 0.0, None), (201, start, 91.0, 0.0, start)]
    found = add_known_weather(
        spark.createDataFrame(fires, "id int, acq_date timestamp, latitude float, longitude float, kafka_timestamp timestamp"),
        spark.createDataFrame(reports, "STATION string, obs_date date, kafka_timestamp timestamp, partition int, offset long, LATITUDE float, LONGITUDE float, TEMP float"), ["TEMP"], side=2.0**-4).collect()
    assert sorted(r["id"] for r in found) == list(range(202))
    for row in found:
        _, day, *place, at = fires[row["id"]]
        known = {}
        for r in reports:
            if at is not None and place[0] <= 90 and r[2] < at and 0 <= (day.date() - r[1]).days <= 7:
                known[r[0]] = max(known.get(r[0], r[1:]), r[1:])
        far = {r[-1]: _km(place, r[4:6]) for r in known.values()}
        assert (row["TEMP"] is None) == (not far)
        if far:
            assert row["distance_km"] == pytest.approx(min(far.values()), abs=1e-3) and far[row["TEMP"]] == pytest.approx(min(far.values()), abs=1e-3)


def test_the_next_cubes_are_only_twice_as_wide(spark):
    """Many places have no station in the first cubes; four times as wide would give each of them 16 times the stations."""
    sides = []

    def nothing(places, side):
        sides.append(side)
        return places.select("_day", "_cube", F.array(F.struct(F.lit(None).cast("double").alias("distance_km"))).alias("_near")).limit(0)

    places = spark.createDataFrame([(DAY, 1.0, 2.0)], "_day date, _lat double, _lon double")
    assert search_outward(places, nothing, F.col("_near")[0], 2.0**-5).count() == 1
    assert sides[:2] == [2.0**-5, 2.0**-4] and sides[-1] == 2.0 and len(sides) <= 5
