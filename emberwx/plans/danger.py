"""Forecasts for each one-degree cell the chance of a fire on the next day."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberwx.functions.timecols import midnight_utc, utc_date
from emberwx.operators.model import SEED, fit_forest, score
from emberwx.operators.nearest import add_nearest_weather
from emberwx.plans.forecast import TEST_SHARE
from emberwx.plans.layout import Layout, stored
from emberwx.sources.tables import overwrite_table, read_table

log = logging.getLogger(__name__)

CELL = ["lat_bucket", "lon_bucket"]
FIRES = ["fires_today", "frp_today", "fires_7_days", "fires_30_days", "fire_days", "days_since_fire"]


def cell_days(activity: DataFrame) -> DataFrame:
    """Every day with fires anywhere, but the last, for every cell that burned by then.

    ``activity`` has one row for each ``acq_date`` and cell with fires. Adds what the cell's fires up to that day
    say (FIRES) and ``fire_next_day``, 1 if the cell burns on the following calendar day. A cell has no more
    rows than the calendar has days, so the windows stay small however many fires there are.
    """
    fires = activity.select(utc_date(F.col("acq_date")).alias("day"), *CELL, "detections", F.coalesce("total_frp", F.lit(0.0)).alias("frp"))
    last = fires.agg(F.max("day")).first()[0]
    cells = fires.groupBy(*CELL).agg(F.min("day").alias("first"))
    days = fires.select("day").distinct().where(F.col("day") < F.lit(last))
    pairs = cells.select(*CELL, F.explode(F.sequence("first", F.lit(last))).alias("day")).join(F.broadcast(days), "day", "left_semi")
    tomorrow = fires.select(F.date_sub("day", 1).alias("day"), *CELL, F.lit(1).alias("fire_next_day"))
    # Burned cells are many, though their files are small: a broadcast, chosen by file size, would pass them all through the driver.
    rows = pairs.join(fires.hint("merge"), ["day", *CELL], "left").join(tomorrow.hint("merge"), ["day", *CELL], "left")
    past = Window.partitionBy(*CELL).orderBy(F.unix_date("day"))
    burned = F.col("detections").isNotNull()
    return rows.withColumns({
        "fires_today": F.coalesce("detections", F.lit(0)), "frp_today": F.coalesce("frp", F.lit(0.0)),
        "fires_7_days": F.coalesce(F.sum("detections").over(past.rangeBetween(-6, 0)), F.lit(0)),
        "fires_30_days": F.coalesce(F.sum("detections").over(past.rangeBetween(-29, 0)), F.lit(0)),
        "fire_days": F.count("detections").over(past),
        "days_since_fire": F.date_diff("day", F.last(F.when(burned, F.col("day")), ignorenulls=True).over(past)),
        "month": F.month("day"), "fire_next_day": F.coalesce("fire_next_day", F.lit(0)), "acq_date": midnight_utc(F.col("day")),
    }).select("acq_date", *CELL, "month", *FIRES, "fire_next_day")


def forecast_danger(activity: DataFrame, reports: DataFrame, measures: list[str], layout: Layout, seed: int = SEED) -> DataFrame:
    """Train on earlier days, and forecast the latest fifth of them: the chance that a cell burns on the next day.

    ``reports`` has one row for each station and ``obs_date``; each cell takes that day's ``measures`` of the nearest
    one. The forest predicts the mean of ``fire_next_day``, so ``probability`` lies between 0 and 1.
    The model is saved, with a report of its test error beside that of the training share. Without training
    days there are no rows.
    """
    keep = ["acq_date", *CELL, "fire_next_day"]
    placed = cell_days(activity).withColumns({"latitude": F.col("lat_bucket").cast("float"), "longitude": F.col("lon_bucket").cast("float")})
    rows = stored(add_nearest_weather(placed, reports, measures).withColumn("label", F.col("fire_next_day").cast("double")), "danger_examples")
    # There are no more dates than days in the calendar.
    dates = [r[0] for r in rows.select(utc_date(F.col("acq_date")).alias("day")).distinct().orderBy("day").collect()]
    tested = dates[len(dates) - -(-len(dates) // TEST_SHARE):]
    if len(tested) == len(dates):
        return rows.select(*keep, F.col("label").alias("probability")).limit(0)
    later = utc_date(F.col("acq_date")) >= F.lit(tested[0])
    train, test = rows.where(~later), rows.where(later)
    model = fit_forest(train, [*CELL, "month", *FIRES, "distance_km", *measures], seed=seed)
    model.write().overwrite().save(layout.model_path("fire_danger"))
    overwrite_table(score(model, test, keep).withColumnRenamed("prediction", "probability"), layout.table("danger_forecast"), layout.fmt)
    written = read_table(rows.sparkSession, layout.table("danger_forecast"), layout.fmt)
    share = train.agg(F.avg("label")).first()[0]
    report = written.agg(F.avg(F.pow(F.col("probability") - F.col("fire_next_day"), 2)).alias("model_error"), F.avg(F.pow(share - F.col("fire_next_day"), 2)).alias("share_error"))
    overwrite_table(report, layout.table("danger_report"), layout.fmt)
    log.info("fire danger, mean squared error: %s", read_table(rows.sparkSession, layout.table("danger_report"), layout.fmt).first())
    return written
