"""The fire danger forecast. All fires and reports are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from emberwx.plans.danger import FIRES, cell_days, forecast_danger
from emberwx.plans.layout import new_layout, stored

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _activity(spark, burned):
    rows = [(DAY + dt.timedelta(days=d), c, 5, n, None if n == 1 else float(n)) for (d, c), n in burned.items()]
    return spark.createDataFrame(rows, "acq_date timestamp, lat_bucket int, lon_bucket int, detections long, total_frp double")


def test_cell_days_and_forecast(spark):
    pick = random.Random(4)
    burned = {(pick.choice([d for d in range(60) if d % 7]), pick.randint(0, 5)): pick.randint(1, 4) for _ in range(120)}
    days = sorted({d for d, _ in burned})
    want = {}
    for day in days[:-1]:
        for c in {c for d, c in burned if d <= day}:
            def total(last, day=day, c=c):
                return sum(n for (d, k), n in burned.items() if k == c and day - last < d <= day)
            fires = [d for d, k in burned if k == c and d <= day]
            want[day, c] = (total(1), total(7), total(30), len(fires), day - max(fires), int((day + 1, c) in burned))
    activity = _activity(spark, burned)
    day = ((F.unix_seconds("acq_date") - int(DAY.timestamp())) / 86400).cast("int").alias("day")
    found = {(r["day"], r["lat_bucket"]): tuple(r)[2:] for r in cell_days(activity).select(
        day, "lat_bucket", "fires_today", "fires_7_days", "fires_30_days", "fire_days", "days_since_fire", "fire_next_day").collect()}
    assert found == want

    early = F.col("acq_date") < F.lit(DAY + dt.timedelta(days=30))
    changed = cell_days(activity.withColumn("detections", F.when(early, F.col("detections")).otherwise(9)))
    before, after = (c.where(early).select("acq_date", "lat_bucket", *FIRES) for c in (cell_days(activity), changed))
    assert before.exceptAll(after).count() == 0

    reports = spark.createDataFrame([((DAY + dt.timedelta(days=d)).date(), "S", 1.0, 1.0, float(d)) for d in range(0, 60, 2)],
                                    "obs_date date, STATION string, LATITUDE float, LONGITUDE float, TEMP float")
    layout = new_layout(spark, "test_danger")
    rows = forecast_danger(activity, reports, ["TEMP"], layout).select(day, "lat_bucket", "fire_next_day", "probability").collect()
    tested = days[:-1][-(-(len(days) - 1) // 5) * -1:]
    assert {(r["day"], r["lat_bucket"]): r["fire_next_day"] for r in rows} == {k: v[-1] for k, v in want.items() if k[0] in tested}
    assert all(0 <= r["probability"] <= 1 for r in rows)
    assert spark.read.parquet(layout.table("danger_report")).count() == 1


def test_only_the_calendar_is_broadcast(spark):
    activity = stored(_activity(spark, {(0, 1): 1, (1, 1): 2, (1, 2): 1, (2, 1): 1}), "test_activity")
    plan = cell_days(activity)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 1 and plan.count("SortMergeJoin") == 2
