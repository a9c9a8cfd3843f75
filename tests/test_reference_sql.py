import datetime as dt
import math

import duckdb
import pandas as pd
import pytest

from emberwx.plans import table_queries as q
from emberwx.plans.reference_sql import BY_QUERY

TABLES = ["fire_messages", "weather_messages", "fire_csv_lines", "weather_csv_lines"]


def _cell(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return "∅" if v is None or v is pd.NaT else "nan"
    if isinstance(v, float):
        return f"{v:.6g}"
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if hasattr(v, "item"):
        return _cell(v.item())
    return str(v)


def _rows(pdf: pd.DataFrame):
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return sorted(tuple(_cell(v) for v in r) for r in pdf.itertuples(index=False, name=None))


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/sf0.01/{t}.parquet'")
    return con


CHEAP = [name for name in BY_QUERY if hasattr(q, name) and name not in {
    "fire_gold_rebuild", "weather_gold_rebuild", "training_input_fallback", "fire_stream_silver",
}]


@pytest.mark.parametrize("name", CHEAP)
def test_query_matches_reference_sql(spark, duck, sf_mid, name):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = getattr(q, name)(spark, sf_mid)
    want = duck.sql(BY_QUERY[name]).df()
    assert list(want.columns) == got.columns
    g = _rows(got.toPandas())
    w = _rows(want)
    assert len(g) == len(w)
    bad = [(a, b) for a, b in zip(g, w) if a != b]
    assert not bad, bad[:3]
