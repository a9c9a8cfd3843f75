import datetime as dt
import math
import random

import pytest
from pyspark.sql import types as T
from emberwx.plans import table_queries as q

SCHEMA = T.StructType([
    T.StructField("STATION", T.StringType()),
    T.StructField("DATE_TS", T.TimestampType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("TEMP", T.FloatType()),
    T.StructField("PRCP", T.FloatType()),
    T.StructField("rid", T.IntegerType()),
])


def _expected(rows):
    """Brute force: sort each station's rows and compute every value directly."""
    out = {}
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    key = lambda r: (r[1] is not None, r[1] or dt.datetime.min, r[2], r[3], r[4] if r[4] is not None else -1e9, r[5] if r[5] is not None else -1e9)
    for st, rs in by.items():
        rs.sort(key=key)
        for i, r in enumerate(rs):
            frame = [x[4] for x in rs[max(0, i - 7): i + 1] if x[4] is not None]
            mean = sum(frame) / len(frame) if frame else None
            std = None
            if len(frame) >= 2:
                m = sum(frame) / len(frame)
                std = math.sqrt(sum((v - m) ** 2 for v in frame) / (len(frame) - 1))
            out[r[6]] = (
                rs[i - 1][4] if i >= 1 else None,
                rs[i - 7][4] if i >= 7 else None,
                rs[i - 3][5] if i >= 3 else None,
                mean, std,
            )
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) < 1e-6


def test_no_row_is_parsed_more_than_once_for_the_series(spark, sf_small):
    plan = q.weather_series(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan.lower() and "jsontostructs" not in plan.lower()
