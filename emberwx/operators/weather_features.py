"""Weather observation features: calendar, season, derived measures and extreme flags.

Stateless projections over parsed rows: no shuffle, idempotent, row count unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwx.functions.timecols import utc_date

# Northern-hemisphere meteorological seasons by month; any other month value is autumn.
SEASON_MONTHS = {"winter": (12, 1, 2), "spring": (3, 4, 5), "summer": (6, 7, 8)}
OTHER_SEASON = "autumn"

HEAT_MAX = 35.0
HEAVY_RAIN_PRCP = 20.0
HIGH_WIND_MXSPD = 40.0


def add_calendar(df: DataFrame) -> DataFrame:
    """Day of month, weekday (Sunday 1), ISO week and quarter of ``DATE_TS`` in UTC."""
    day = utc_date(F.col("DATE_TS"))
    return df.withColumns({
        "day": F.dayofmonth(day),
        "day_of_week": F.dayofweek(day),
        "week_of_year": F.weekofyear(day),
        "quarter": F.quarter(day),
    })


def add_season(df: DataFrame) -> DataFrame:
    """Season from ``month``; a NULL month falls to autumn."""
    expr = None
    for season, months in SEASON_MONTHS.items():
        cond = F.col("month").isin(*months)
        expr = F.when(cond, season) if expr is None else expr.when(cond, season)
    return df.withColumn("season", expr.otherwise(OTHER_SEASON))


def add_derived(df: DataFrame) -> DataFrame:
    """Temperature range, pressure difference and gust-to-wind ratio (positive wind only)."""
    return df.withColumns({
        "temp_range": (F.col("MAX") - F.col("MIN")).cast("float"),
        "pressure_delta": (F.col("SLP") - F.col("STP")).cast("float"),
        "wind_gust_ratio": F.when(
            F.col("WDSP") > 0, F.col("GUST").cast("double") / F.col("WDSP").cast("double")
        ),
    })


def add_extremes(
    df: DataFrame,
    heat_max: float = HEAT_MAX,
    heavy_rain: float = HEAVY_RAIN_PRCP,
    high_wind: float = HIGH_WIND_MXSPD,
) -> DataFrame:
    """Per-row heat, heavy-rain and high-wind flags; thresholds inclusive, NULL gives 0."""
    return df.withColumns({
        "is_heatwave": F.when(F.col("MAX") >= heat_max, 1).otherwise(0),
        "is_heavy_rain": F.when(F.col("PRCP") >= heavy_rain, 1).otherwise(0),
        "is_high_wind": F.when(F.col("MXSPD") >= high_wind, 1).otherwise(0),
    })


def add_weather_features(df: DataFrame) -> DataFrame:
    """All 11 weather features in silver order; no time-series columns."""
    return (
        df.transform(add_calendar)
        .transform(add_season)
        .transform(add_derived)
        .transform(add_extremes)
    )
