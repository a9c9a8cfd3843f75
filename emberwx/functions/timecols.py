"""Time expressions that read and build UTC instants without the session time zone.

Spark's ``hour``, ``month`` and ``to_timestamp`` follow ``spark.sql.session.timeZone``.
The feeds define their calendar in UTC, so these helpers work on epoch arithmetic and
dates instead; results are the same whatever zone the session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Epoch seconds outside this range cannot become a timestamp; they read as NULL.
MAX_EPOCH_SECONDS = 253_402_300_799  # 9999-12-31 23:59:59 UTC
MIN_EPOCH_SECONDS = -62_135_596_800  # 0001-01-01 00:00:00 UTC


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def midnight_utc(d: Column) -> Column:
    """The instant of midnight UTC that starts date ``d``."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY))


def strict_date(text: Column) -> Column:
    """A real calendar date written exactly ``yyyy-MM-dd``, else NULL."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def strict_timestamp_utc(text: Column) -> Column:
    """``yyyy-MM-dd`` optionally followed by ``'T'HH:mm:ss``, as a UTC instant, else NULL."""
    pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9]))?$"
    d0 = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    clock = [F.coalesce(F.regexp_extract(text, pattern, i).try_cast("long"), F.lit(0)) for i in (2, 3, 4)]
    seconds = clock[0] * 3600 + clock[1] * 60 + clock[2]
    micros = F.unix_date(d0).cast("long") * F.lit(MICROS_PER_DAY) + seconds * F.lit(1_000_000)
    return F.when(text.rlike(pattern) & d0.isNotNull(), F.timestamp_micros(micros))


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """The instant of the whole epoch seconds in ``seconds`` (fraction dropped), or NULL."""
    ok = seconds.isNotNull() & ~F.isnan(seconds) & seconds.between(
        MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS
    )
    return F.when(ok, F.timestamp_seconds(seconds.cast("long")))


def run_clock_epoch_seconds() -> Column:
    """The query's clock in fractional epoch seconds; one value for every row of a run."""
    return F.unix_micros(F.current_timestamp()) / F.lit(1_000_000.0)
