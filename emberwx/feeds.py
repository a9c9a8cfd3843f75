"""Record schemas and the two feed definitions.

A feed is data: its record schema, the fields a record must carry, the message key,
the silver partition columns and its topic settings. One ingestion path and one
training path serve both feeds by reading these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

FLOAT = T.FloatType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
TIMESTAMP = T.TimestampType()
INT = T.IntegerType()
LONG = T.LongType()


def _struct(pairs: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


# The message-log envelope, as a streaming message source hands it over.
ENVELOPE = _struct([
    ("key", T.BinaryType()),
    ("value", T.BinaryType()),
    ("topic", STRING),
    ("partition", INT),
    ("offset", LONG),
    ("timestamp", TIMESTAMP),
    ("timestampType", INT),
])

# One fire detection as it travels in a message value.
FIRE_RECORD = _struct([
    ("latitude", FLOAT),
    ("longitude", FLOAT),
    ("brightness", FLOAT),
    ("frp", FLOAT),
    ("confidence", STRING),
    ("acq_date", STRING),
    ("acq_time", STRING),
    ("satellite", STRING),
    ("instrument", STRING),
    ("daynight", STRING),
    ("ingested_at", DOUBLE),
])

# One daily station summary as it travels in a message value.
WEATHER_RECORD = _struct([
    ("STATION", STRING),
    ("DATE", STRING),
    ("DEWP", FLOAT),
    ("FRSHTT", STRING),
    ("GUST", FLOAT),
    ("MAX", FLOAT),
    ("MIN", FLOAT),
    ("MXSPD", FLOAT),
    ("PRCP", FLOAT),
    ("SLP", FLOAT),
    ("SNDP", FLOAT),
    ("STP", FLOAT),
    ("TEMP", FLOAT),
    ("VISIB", FLOAT),
    ("WDSP", FLOAT),
    ("ingested_at", DOUBLE),
])

# Columns the parse step appends, in order.
FIRE_PARSED_EXTRA = ["kafka_timestamp", "year", "month", "day"]
WEATHER_PARSED_EXTRA = ["kafka_timestamp", "DATE_TS", "year", "month"]

FIRE_FEATURES = [
    "base_date", "clean_hour", "event_timestamp", "event_hour", "event_month",
    "event_day_of_week", "is_night", "fire_intensity_score", "high_brightness",
    "high_frp", "confidence_numeric", "lat_bucket", "lon_bucket",
]
WEATHER_FEATURES = [
    "day", "day_of_week", "week_of_year", "quarter", "season", "temp_range",
    "pressure_delta", "wind_gust_ratio", "is_heatwave", "is_heavy_rain", "is_high_wind",
]
WEATHER_SERIES = [
    "temp_lag_1", "temp_lag_7", "prcp_lag_3", "rolling_avg_temp_7", "rolling_std_temp_7",
]

FIRE_PARSED = [f.name for f in FIRE_RECORD.fields] + FIRE_PARSED_EXTRA
WEATHER_PARSED = [f.name for f in WEATHER_RECORD.fields] + WEATHER_PARSED_EXTRA
FIRE_SILVER = FIRE_PARSED + FIRE_FEATURES
WEATHER_SILVER = WEATHER_PARSED + WEATHER_FEATURES

# Model inputs, in vector order.
FIRE_MODEL_FEATURES = [
    "brightness", "confidence_numeric", "latitude", "longitude", "is_night", "month",
    "year", "event_hour",
]
WEATHER_MODEL_FEATURES = [
    "TEMP", "DEWP", "SLP", "STP", "VISIB", "WDSP", "MXSPD", "PRCP", "SNDP", "temp_range",
    "pressure_delta", "wind_gust_ratio", "month", "day", "day_of_week", "week_of_year",
    "quarter", "is_heatwave", "is_heavy_rain", "is_high_wind",
]
# The weather inputs without the two that are computed from the label MAX itself.
WEATHER_MODEL_FEATURES_NO_LEAK = [
    c for c in WEATHER_MODEL_FEATURES if c not in ("temp_range", "is_heatwave")
]


@dataclass(frozen=True)
class Feed:
    """Everything the generic jobs need to know about one feed."""

    name: str
    record: T.StructType
    topic: str
    key_field: str
    partition_by: tuple[str, ...]
    parsed_columns: tuple[str, ...]
    silver_columns: tuple[str, ...]
    label: str
    model_features: tuple[str, ...]
    max_per_trigger: int
    trigger_interval: str

    @property
    def csv_fields(self) -> tuple[str, ...]:
        """Record fields that a landed CSV file carries (all but the ingest clock)."""
        return tuple(f.name for f in self.record.fields if f.name != "ingested_at")


FIRE = Feed(
    name="fire",
    record=FIRE_RECORD,
    topic="fire-detections",
    key_field="acq_date",
    partition_by=("year", "month", "day"),
    parsed_columns=tuple(FIRE_PARSED),
    silver_columns=tuple(FIRE_SILVER),
    label="frp",
    model_features=tuple(FIRE_MODEL_FEATURES),
    max_per_trigger=1000,
    trigger_interval="30 seconds",
)

WEATHER = Feed(
    name="weather",
    record=WEATHER_RECORD,
    topic="weather-daily",
    key_field="STATION",
    partition_by=("year", "month"),
    parsed_columns=tuple(WEATHER_PARSED),
    silver_columns=tuple(WEATHER_SILVER),
    label="MAX",
    model_features=tuple(WEATHER_MODEL_FEATURES),
    max_per_trigger=500,
    trigger_interval="60 seconds",
)

def silver_schema(feed: Feed, extra: T.StructType | None = None) -> T.StructType:
    """The full silver schema of a feed, used to read its table as a stream."""
    types = {f.name: f.dataType for f in feed.record.fields}
    types.update({
        "acq_date": TIMESTAMP if feed is FIRE else STRING,
        "ingested_at": TIMESTAMP,
        "kafka_timestamp": TIMESTAMP,
        "DATE_TS": TIMESTAMP,
        "year": INT, "month": INT, "day": INT,
        "base_date": TIMESTAMP, "clean_hour": LONG, "event_timestamp": TIMESTAMP,
        "event_hour": INT, "event_month": INT, "event_day_of_week": INT, "is_night": INT,
        "fire_intensity_score": FLOAT, "high_brightness": INT, "high_frp": INT,
        "confidence_numeric": INT, "lat_bucket": INT, "lon_bucket": INT,
        "day_of_week": INT, "week_of_year": INT, "quarter": INT, "season": STRING,
        "temp_range": FLOAT, "pressure_delta": FLOAT, "wind_gust_ratio": DOUBLE,
        "is_heatwave": INT, "is_heavy_rain": INT, "is_high_wind": INT,
    })
    fields = [T.StructField(c, types[c], True) for c in feed.silver_columns]
    if extra is not None:
        fields += list(extra.fields)
    return T.StructType(fields)
