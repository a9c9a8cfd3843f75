"""Forecasts a station's maximum temperature of the next day."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwx.feeds import WEATHER_MODEL_FEATURES, WEATHER_SERIES
from emberwx.operators.model import SEED, fit_forest, labelled, rmse, score
from emberwx.operators.series import add_series
from emberwx.plans.layout import Layout, stored
from emberwx.sources.tables import overwrite_table, read_table

log = logging.getLogger(__name__)

#: The day's own values and what the station's rows up to then add; nothing of a later day.
FEATURES = [*WEATHER_MODEL_FEATURES, "MAX", "MIN", *WEATHER_SERIES]
#: One in so many dates tests, the latest ones.
TEST_SHARE = 5


def next_day_examples(observations: DataFrame) -> DataFrame:
    """``observations`` with the station's series columns and ``next_max``, its MAX of the following calendar day.

    ``observations`` holds one row for each ``STATION`` and ``obs_date``. ``next_max`` is NULL where that day is missing.
    """
    following = observations.select("STATION", F.date_sub("obs_date", 1).alias("obs_date"), F.col("MAX").alias("next_max"))
    return add_series(observations).join(following, ["STATION", "obs_date"], "left")


def forecast_next_day(observations: DataFrame, layout: Layout, seed: int = SEED) -> DataFrame:
    """Train on earlier dates, forecast the latest fifth of them, and save the model and its report.

    The report has the test error of the model and of taking today's MAX for tomorrow's. The
    result has ``STATION``, ``obs_date``, ``next_max`` and ``prediction`` for every test row, and no rows if
    all dates are test dates.
    """
    rows = stored(labelled(next_day_examples(observations), "next_max"), "next_day_examples")
    # There are no more dates than days in the calendar.
    dates = [r[0] for r in rows.select("obs_date").distinct().orderBy("obs_date").collect()]
    tested = dates[len(dates) - -(-len(dates) // TEST_SHARE):]
    keep = ["STATION", "obs_date", "next_max"]
    if len(tested) == len(dates):
        return rows.select(*keep, F.col("label").alias("prediction")).limit(0)
    first = F.lit(tested[0])
    model = fit_forest(rows.where(F.col("obs_date") < first), FEATURES, seed=seed)
    model.write().overwrite().save(layout.model_path("next_day"))
    predictions = score(model, rows.where(F.col("obs_date") >= first), [*keep, "MAX"])
    overwrite_table(predictions, layout.table("next_day_predictions"), layout.fmt)
    written = read_table(observations.sparkSession, layout.table("next_day_predictions"), layout.fmt)
    report = rmse(written, "next_max").withColumn("forecast", F.lit("model")).unionByName(
        rmse(written, "next_max", "MAX").withColumn("forecast", F.lit("today's MAX")))
    overwrite_table(report, layout.table("next_day_report"), layout.fmt)
    for row in read_table(observations.sparkSession, layout.table("next_day_report"), layout.fmt).collect():
        log.info("next day's MAX by %s: RMSE %s over %s rows", row["forecast"], row["rmse"], row["rows"])
    return written.select(*keep, "prediction")
