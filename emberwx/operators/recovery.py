"""Landed weather reports that never reached the topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwx.functions.timecols import strict_timestamp_utc, utc_date


def station_key(station: Column) -> Column:
    """A station's number in one spelling, or its text: 10000299999 and 1.0000299999E10 are one station."""
    return F.coalesce(station.try_cast("decimal(38,9)").cast("string"), station)


def missing_reports(landed: DataFrame, published: DataFrame) -> DataFrame:
    """One landed report for each station and day that no message of ``published`` has, with its ``obs_date``.

    ``landed`` has ``file_name`` and ``line_no``. Corrections stand at the end of a file, so the highest
    line counts, then the smaller file name. Rows without a station or a readable date are left out.
    """
    keys = {"_station": station_key(F.col("STATION")), "obs_date": utc_date(F.col("DATE_TS"))}
    there = published.where("DATE_TS is not null").select(*[c.alias(n) for n, c in keys.items()]).distinct()
    dated = landed.withColumn("DATE_TS", strict_timestamp_utc(F.col("DATE"))).where("STATION is not null and DATE_TS is not null").withColumns(keys).drop("DATE_TS")
    last = F.min_by(F.struct(*landed.columns), F.struct(-F.col("line_no"), "file_name")).alias("last")
    return dated.join(there, list(keys), "left_anti").groupBy(*keys).agg(last).select("last.*", "obs_date")
