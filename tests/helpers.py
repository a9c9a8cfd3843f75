"""Small builders for test inputs.

All detections, observations and messages built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from emberwx.feeds import ENVELOPE

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 10, 12, 0, 0)


def envelope(spark: SparkSession, values: list, topic: str = "t") -> DataFrame:
    """Messages with the given values (dicts are JSON-encoded, str kept as text, None kept)."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            b = json.dumps(v).encode()
        elif isinstance(v, str):
            b = v.encode()
        else:
            b = v
        rows.append((None, b, topic, 0, i, T0 + dt.timedelta(minutes=i), 0))
    return spark.createDataFrame(rows, ENVELOPE)


def fire(**kw) -> dict:
    base = {
        "latitude": 10.5, "longitude": -20.25, "brightness": 320.0, "frp": 5.0,
        "confidence": "nominal", "acq_date": "2024-01-07", "acq_time": 1342.0,
        "satellite": "N", "instrument": "VIIRS", "daynight": "D", "ingested_at": 1700000000.9,
    }
    base.update(kw)
    return base


def weather(**kw) -> dict:
    base = {
        "STATION": "10000048909", "DATE": "2021-01-01", "DEWP": 20.0, "FRSHTT": "010000",
        "GUST": 30.0, "MAX": 40.0, "MIN": 20.0, "MXSPD": 12.0, "PRCP": 0.5, "SLP": 1010.0,
        "SNDP": None, "STP": 990.0, "TEMP": 30.0, "VISIB": 10.0, "WDSP": 12.0,
        "ingested_at": 1700000000.5,
    }
    base.update(kw)
    return base
