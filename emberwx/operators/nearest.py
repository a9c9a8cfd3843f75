"""The nearest reporting station of each place and day, on a sphere.

Places and stations are points in space, and the nearest in a straight line is also the nearest
over ground, so poles and the 180 degree line need no special care. Space is cut into cubes.
A place looks at stations in its own cube and those around it; if the best of them is nearer
than a cube's side, no other can be nearer. Places without such a station look again in
wider cubes, at first twice as wide, and at last among all stations of the day.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberwx.functions.timecols import utc_date
from emberwx.operators.observations import PUBLISHED
from emberwx.plans.layout import stored

EARTH_KM = 6371.0
#: The widest cube: nothing on a sphere of radius 1 is further apart.
WHOLE = 2.0
_CUBES = 1 << 20  # more than there are along one axis


def on_earth(latitude: Column, longitude: Column) -> Column:
    """Whether both coordinates are there and within 90 and 180 degrees."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def one_longitude(longitude: Column) -> Column:
    """The longitude, with 180 degrees as -180."""
    return F.when(longitude == 180, F.lit(-180).cast("float")).otherwise(longitude)


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """The great-circle distance of two places in degrees."""
    a, b, c, d = (F.radians(x.cast("double")) for x in (lat1, lon1, lat2, lon2))
    half = F.pow(F.sin((c - a) / 2), 2) + F.cos(a) * F.cos(c) * F.pow(F.sin((d - b) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cube(latitude: Column, longitude: Column, side: float, shift: tuple[int, int, int] = (0, 0, 0)) -> Column:
    """The number of the cube that holds a place, or of one shifted from it."""
    a, b = F.radians(latitude.cast("double")), F.radians(longitude.cast("double"))
    axes = (F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a))
    x, y, z = (F.floor((axis + 1) / side) + by for axis, by in zip(axes, shift, strict=True))
    return (x * _CUBES + y) * _CUBES + z


def usual_side(reports: DataFrame) -> float:
    """A cube side within which most places have a few stations a day, or WHOLE if a day has only a few."""
    row = reports.agg(F.count("*").alias("n"), F.count_distinct("obs_date").alias("days")).first()
    a_day = row["n"] / max(1, row["days"])
    return WHOLE if a_day < 50 else max(2.0**-16, math.sqrt(4 * math.pi / a_day))


def around(latitude: Column, longitude: Column, side: float) -> Column:
    """The cubes in which places nearer than ``side`` can lie: the place's own and those around it."""
    if side >= WHOLE:
        return F.array(F.lit(0).cast("long"))
    steps = (-1, 0, 1)
    return F.array(*[_cube(latitude, longitude, side, (x, y, z)) for x in steps for y in steps for z in steps])


def search_outward(places: DataFrame, in_reach: Callable[[DataFrame, float], DataFrame], nearest: Column, side: float, when: tuple[str, ...] = ("_day",)) -> DataFrame:
    """``places`` with ``_best``, the nearest match of each, looked for in ever wider cubes.

    ``places`` has ``_day``, ``_lat`` and ``_lon``; those without a day have no match. ``in_reach`` takes places with their
    ``_cube`` and the cubes' side, and gives one row for each ``_cube`` and time (the columns ``when``) with ``_near``, an
    array of all that is in reach from there; at WHOLE everything is. ``nearest`` picks the best of it, a struct with ``distance_km``.
    Places with a match that none outside can beat don't go on.
    """
    done, wider = [], 2
    while True:
        cube = F.lit(0).cast("long") if side >= WHOLE else _cube(F.col("_lat"), F.col("_lon"), side)
        looking = places.withColumn("_cube", cube)
        # Files are far smaller than their rows in memory, so the planner must not choose to broadcast by their size.
        best = looking.join(in_reach(looking, side).hint("merge"), [*when, "_cube"], "left").withColumn("_best", nearest).drop("_cube", "_near")
        if side >= WHOLE:  # few places come this far unless stations are few
            return reduce(DataFrame.unionByName, done, best)
        looked = stored(best, "nearest")
        sure = 2 * EARTH_KM * math.asin(side / 2) * (1 - 1e-9)
        goes_on = F.col("_day").isNotNull() & F.coalesce(F.col("_best.distance_km") >= sure, F.lit(True))
        done.append(looked.where(~goes_on))
        places = looked.where(goes_on).drop("_best")
        # Most find a station in the next cubes, so these stay small; the few others soon look everywhere.
        side, wider = min(WHOLE, side * wider), wider * 2


def _placed(detections: DataFrame) -> DataFrame:
    """``detections`` with ``_day``, ``_lat`` and ``_lon`` to look up; ``_day`` is NULL where the coordinates are missing or out of bounds."""
    known = on_earth(F.col("latitude"), F.col("longitude"))
    return detections.withColumns({"_day": F.when(known, utc_date(F.col("acq_date"))), "_lat": F.col("latitude"), "_lon": one_longitude(F.col("longitude"))})


def _away(station: Column) -> Column:
    return distance_km(F.col("_lat"), F.col("_lon"), station["LATITUDE"], station["LONGITUDE"]).alias("distance_km")


def nearest_stations(places: DataFrame, reports: DataFrame, side: float | None = None) -> DataFrame:
    """``places`` with ``_best``, the ``distance_km`` and ``STATION`` of the nearest station with a report that day.

    ``places`` has ``_day``, ``_lat`` and ``_lon``; ``reports`` one row for each ``obs_date`` and ``STATION``,
    with ``LATITUDE`` and ``LONGITUDE``. Of stations at equal distance the smaller name counts.
    ``side`` is that of the first cubes, by default one that suits the number of stations.
    """

    def in_reach(_: DataFrame, side: float) -> DataFrame:
        cubes = F.explode(around(F.col("LATITUDE"), F.col("LONGITUDE"), side)).alias("_cube")
        stations = reports.select(F.col("obs_date").alias("_day"), F.struct("STATION", "LATITUDE", "LONGITUDE").alias("station"), cubes)
        return stations.groupBy("_day", "_cube").agg(F.collect_list("station").alias("_near"))

    nearest = F.array_min(F.transform("_near", lambda s: F.struct(_away(s), s["STATION"].alias("STATION"))))
    return search_outward(places, in_reach, nearest, side or usual_side(reports))


def add_nearest_weather(detections: DataFrame, reports: DataFrame, measures: list[str], side: float | None = None) -> DataFrame:
    """``detections`` with ``STATION``, ``distance_km`` and ``measures`` of the nearest station's report of that day.

    ``reports`` holds one row for each ``obs_date`` and ``STATION``. The new columns are NULL where no
    station reported that day or the detection's coordinates are missing or out of bounds.
    """
    usable = reports.where(on_earth(F.col("LATITUDE"), F.col("LONGITUDE"))).withColumn("LONGITUDE", one_longitude(F.col("LONGITUDE")))
    weather = stored(usable.select("obs_date", "STATION", "LATITUDE", "LONGITUDE", *measures), "reports")
    found = nearest_stations(_placed(detections), weather, side).select(*detections.columns, "_day", "_best.*")
    values = weather.select(F.col("obs_date").alias("_day"), "STATION", *measures).hint("merge")
    return found.join(values, ["_day", "STATION"], "left").select(*detections.columns, "STATION", "distance_km", *measures)


def newest_known(reports: DataFrame, days: int) -> DataFrame:
    """For each station and ``_day``, which report is the newest known at what time.

    ``reports`` has ``STATION``, ``obs_date``, ``kafka_timestamp``, ``partition`` and ``offset``. A report counts for its own day and
    the ``days`` after it. It is the newest from after its publishing up to ``until``, when a newer one is published; ``until`` is NULL if none is.
    """
    each_day = reports.withColumn("_day", F.explode(F.sequence("obs_date", F.date_add("obs_date", days))))
    newer = Window.partitionBy("STATION", "_day").orderBy(*[F.desc(c) for c in ("obs_date", *PUBLISHED)]).rowsBetween(Window.unboundedPreceding, -1)
    spans = each_day.withColumn("until", F.min("kafka_timestamp").over(newer))
    return spans.where(F.col("until").isNull() | (F.col("kafka_timestamp") < F.col("until")))


def add_known_weather(detections: DataFrame, reports: DataFrame, measures: list[str], days: int = 7, side: float | None = None) -> DataFrame:
    """``detections`` with the nearest weather that was known when they were published.

    A detection knows the reports published before it (``kafka_timestamp``) for its own day or one of
    the ``days`` before. Of each station only the newest of them counts: latest ``obs_date``, then last
    published. Adds ``STATION``, ``report_date``, ``distance_km`` and ``measures``, NULL where nothing
    is known or the detection's coordinates are missing or out of bounds. ``reports`` may hold
    several rows for a station and day, with ``partition`` and ``offset``.
    """
    # Places are matched by the date of publishing too: within a day a station has few newest reports, over months many.
    when = ("_day", "_published")
    at = F.col("kafka_timestamp")
    places = stored(_placed(detections).withColumns({"_at": at, "_published": F.coalesce(utc_date(at), F.col("_day"))}), "places")
    usable = reports.where(on_earth(F.col("LATITUDE"), F.col("LONGITUDE"))).withColumn("LONGITUDE", one_longitude(F.col("LONGITUDE")))
    report = ["STATION", "obs_date", *PUBLISHED]
    weather = stored(usable.select(*report, "LATITUDE", "LONGITUDE", *measures).dropDuplicates(report), "reports")
    known = stored(newest_known(weather.select(*report, "LATITUDE", "LONGITUDE"), days), "known_reports")

    def in_reach(some: DataFrame, side: float) -> DataFrame:
        asked = some.where("_day is not null").groupBy(*when, "_cube").agg(F.min("_at").alias("first"), F.max("_at").alias("last"))
        if side >= WHOLE:
            reached = known.join(F.broadcast(asked), "_day")  # bounded by the calendar
        else:
            # A station counts wherever it ever stood, so that its newest report is always seen.
            stood = weather.select("STATION", "LATITUDE", "LONGITUDE").distinct().select("STATION", F.explode(around(F.col("LATITUDE"), F.col("LONGITUDE"), side)).alias("_cube")).distinct()
            reached = asked.join(stood.hint("merge"), "_cube").join(known.hint("merge"), ["STATION", "_day"])
        in_time = (F.col("kafka_timestamp") < F.col("last")) & F.coalesce(F.col("until") >= F.col("first"), F.lit(True))
        return reached.where(in_time).groupBy(*when, "_cube").agg(F.collect_list(F.struct(*report, "LATITUDE", "LONGITUDE", "until")).alias("_near"))

    def is_newest(r: Column) -> Column:
        return (r["kafka_timestamp"] < F.col("_at")) & (r["until"].isNull() | (r["until"] >= F.col("_at")))

    nearest = F.array_min(F.transform(F.filter("_near", is_newest), lambda r: F.struct(_away(r), *[r[c].alias(c) for c in report])))
    found = search_outward(places, in_reach, nearest, side or usual_side(weather), when)
    found = found.select(*detections.columns, "_best.distance_km", *[F.col(f"_best.{c}").alias(f"_{c}") for c in report])
    values = weather.select(*[F.col(c).alias(f"_{c}") for c in report], *measures).hint("merge")
    return found.join(values, [f"_{c}" for c in report], "left").select(
        *detections.columns, F.col("_STATION").alias("STATION"), F.col("_obs_date").alias("report_date"), "distance_km", *measures)
