"""Heat spells and drought: what a station's days add up to, one after another.

``observations`` holds one row for each ``STATION`` and ``obs_date``, so a station has no more rows than days.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def heat_spells(observations: DataFrame) -> DataFrame:
    """Each longest run of a station's hot days (``is_heatwave`` 1) on consecutive calendar days.

    A day without a report ends a spell. ``peak_date`` is the first day with the highest ``MAX``.
    """
    days = Window.partitionBy("STATION").orderBy("obs_date")
    hot = observations.where("is_heatwave = 1").withColumn("run", F.date_sub("obs_date", F.row_number().over(days)))
    return hot.groupBy("STATION", "run").agg(
        F.min("obs_date").alias("start_date"), F.max("obs_date").alias("end_date"), F.count("*").alias("days"), F.max("MAX").alias("highest_max"),
        F.min(F.struct(-F.col("MAX"), "obs_date"))["obs_date"].alias("peak_date"), F.avg(F.col("TEMP").cast("double")).alias("mean_temp")).drop("run")


def drought_index(observations: DataFrame) -> DataFrame:
    """The Keetch-Byram drought index after each day, from 0 (wet) to 800.

    A station starts at 0. Rain on consecutive days lowers the index by 100 for each inch beyond the
    first 0.2 inches; then the day's ``MAX`` dries the ground, the less the more rain a year has.
    A NULL ``PRCP`` is no rain and a NULL ``MAX`` no drying. Days without a report change nothing, but
    end a run of rainy days.
    """
    def follow(station: pd.DataFrame) -> pd.DataFrame:
        station = station.sort_values("obs_date")
        rain_a_year = station["PRCP"].mean() * 365 if station["PRCP"].notna().any() else 0.0
        slowness = 1000 * (1 + 10.88 * math.exp(-0.0441 * rain_a_year))
        index, fallen, before, indices = 0.0, 0.0, None, []
        for day, rain, warmest in zip(station["obs_date"], station["PRCP"], station["MAX"], strict=True):
            if not rain > 0:
                fallen = 0.0
            else:
                already = fallen if before is not None and (day - before).days == 1 else 0.0
                fallen = already + rain
                index = max(0.0, index - 100 * (max(0.0, fallen - 0.2) - max(0.0, already - 0.2)))
            if not math.isnan(warmest):
                drying = (800 - index) * (0.968 * math.exp(0.0486 * warmest) - 8.3) / slowness
                index = min(800.0, index + max(0.0, drying))
            before = day
            indices.append(index)
        return pd.DataFrame({"STATION": station["STATION"], "obs_date": station["obs_date"], "drought_index": indices})

    needed = observations.select("STATION", "obs_date", F.col("PRCP").cast("double"), F.col("MAX").cast("double"))
    return needed.groupBy("STATION").applyInPandas(follow, "STATION string, obs_date date, drought_index double")
