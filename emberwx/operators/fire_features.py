"""Fire detection features: event time, night flag, intensity, confidence and grid cell.

Each step adds or replaces its own columns, so applying a step twice gives the same
table and the row count never changes. All steps are projections: no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwx.functions.text import PADDED_NUMBER
from emberwx.functions.timecols import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date

# Confidence vocabularies: the word scale of the feature stage, the letter scale of training.
CONFIDENCE_WORDS = {"low": 0, "nominal": 1, "high": 2}
CONFIDENCE_LETTERS = {"l": 0, "n": 1, "h": 2}

BRIGHTNESS_THRESHOLD = 350.0  # kelvin
FRP_THRESHOLD = 50.0  # megawatts


def _number(text: Column) -> Column:
    """A decimal number in the text (white space around it allowed), else NULL."""
    return F.when(text.rlike(PADDED_NUMBER), text.try_cast("double"))


def _event_parts(base_day: Column, offset_micros: Column) -> dict[str, Column]:
    """Event instant and its UTC hour, month and weekday from a date and an offset."""
    micros = F.unix_date(base_day).cast("long") * F.lit(MICROS_PER_DAY) + offset_micros
    ts = F.timestamp_micros(micros)
    day = utc_date(ts)
    return {
        "event_timestamp": ts,
        "event_hour": F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int"),
        "event_month": F.month(day),
        "event_day_of_week": F.dayofweek(day),
    }


def add_event_time(df: DataFrame) -> DataFrame:
    """``clean_hour = floor(acq_time mod 24)`` and the event time built from it.

    The remainder keeps the sign of ``acq_time``. A value that is not a number leaves
    every derived column but ``base_date`` NULL.
    """
    h = _number(F.col("acq_time"))
    clean_hour = F.floor(h % F.lit(24.0))
    df = df.withColumns({"base_date": F.col("acq_date"), "clean_hour": clean_hour})
    base_day = utc_date(F.col("base_date"))
    parts = _event_parts(base_day, F.col("clean_hour") * F.lit(MICROS_PER_HOUR))
    return df.withColumns(parts)


def add_event_time_hhmm(df: DataFrame) -> DataFrame:
    """Event time reading ``acq_time`` as hours and minutes (``1342.0`` is 13:42).

    ``clean_hour`` and ``clean_minute`` are NULL unless ``0 <= acq_time``, the hour is at
    most 23 and the minute at most 59.
    """
    h = _number(F.col("acq_time"))
    hour = F.floor(h / F.lit(100.0))
    minute = F.floor(h % F.lit(100.0))
    ok = (h >= 0) & (hour <= 23) & (minute <= 59)
    df = df.withColumns({
        "base_date": F.col("acq_date"),
        "clean_hour": F.when(ok, hour),
        "clean_minute": F.when(ok, minute).cast("int"),
    })
    base_day = utc_date(F.col("base_date"))
    offset = F.col("clean_hour") * F.lit(MICROS_PER_HOUR) + F.col("clean_minute").cast("long") * F.lit(60_000_000)
    return df.withColumns(_event_parts(base_day, offset))


def add_night_flag(df: DataFrame) -> DataFrame:
    """``is_night`` is 1 when ``daynight`` is exactly ``N``, else 0 (NULL included)."""
    return df.withColumn("is_night", F.when(F.col("daynight") == "N", 1).otherwise(0))


def add_intensity(
    df: DataFrame,
    brightness_threshold: float = BRIGHTNESS_THRESHOLD,
    frp_threshold: float = FRP_THRESHOLD,
) -> DataFrame:
    """Intensity score ``brightness * frp`` and inclusive high-brightness and high-power flags."""
    return df.withColumns({
        "fire_intensity_score": (F.col("brightness") * F.col("frp")).cast("float"),
        "high_brightness": F.when(F.col("brightness") >= brightness_threshold, 1).otherwise(0),
        "high_frp": F.when(F.col("frp") >= frp_threshold, 1).otherwise(0),
    })


def add_confidence(df: DataFrame, mapping: Mapping[str, int] = CONFIDENCE_WORDS) -> DataFrame:
    """``confidence_numeric`` from an exact, case-sensitive mapping; anything else is -1."""
    expr = None
    for text, number in mapping.items():
        cond = F.col("confidence") == text
        expr = F.when(cond, number) if expr is None else expr.when(cond, number)
    return df.withColumn("confidence_numeric", expr.otherwise(-1).cast("int"))


def add_confidence_letters(df: DataFrame) -> DataFrame:
    """The training stage's recoding: ``l`` 0, ``n`` 1, ``h`` 2, anything else -1."""
    return add_confidence(df, CONFIDENCE_LETTERS)


def add_geo_buckets(df: DataFrame, rounding: str = "truncate") -> DataFrame:
    """One-degree cells: degrees truncated toward zero (or floored); NaN gives NULL."""
    def bucket(c: Column) -> Column:
        if rounding == "floor":
            return F.when(~F.isnan(c), F.floor(c)).try_cast("int")
        return c.try_cast("int")
    return df.withColumns({
        "lat_bucket": bucket(F.col("latitude")),
        "lon_bucket": bucket(F.col("longitude")),
    })


def add_fire_features(
    df: DataFrame,
    time_encoding: str = "mod24",
    confidence: Mapping[str, int] = CONFIDENCE_WORDS,
    rounding: str = "truncate",
) -> DataFrame:
    """All fire features in silver order: event time, night, intensity, confidence, cell.

    ``time_encoding="hhmm"`` reads ``acq_time`` as hours and minutes and adds
    ``clean_minute``; the default keeps the feed's ``acq_time mod 24`` hour.
    """
    event_time = add_event_time_hhmm if time_encoding == "hhmm" else add_event_time
    return (
        df.transform(event_time)
        .transform(add_night_flag)
        .transform(add_intensity)
        .transform(add_confidence, confidence)
        .transform(add_geo_buckets, rounding)
    )
