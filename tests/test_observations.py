import collections
import statistics

import pytest

from emberwx.feeds import WEATHER
from emberwx.plans import table_queries as q
from emberwx.streaming.silver import  silver_rows


@pytest.fixture(scope="module")
def reports(spark, sf_small):
    rows = silver_rows(q._messages(spark, sf_small, WEATHER), WEATHER, envelope=("partition", "offset"))
    return rows.cache()


@pytest.fixture(scope="module")
def latest(reports):
    """The last report of each station and day, found in plain Python."""
    last = {}
    for r in reports.where("DATE_TS is not null").collect():
        key = (r.STATION, r.DATE_TS.date())
        if key not in last or (r.kafka_timestamp, r.partition, r.offset) > (last[key].kafka_timestamp, last[key].partition, last[key].offset):
            last[key] = r
    return last


def test_monthly_climate(spark, sf_small, latest):
    months, normals = collections.defaultdict(list), collections.defaultdict(list)
    for (station, day), r in latest.items():
        months[station, day.year, day.month].append(r)
        if r.TEMP is not None:
            normals[station, day.month].append(r.TEMP)
    rows = q.weather_monthly_climate(spark, sf_small).collect()
    assert {(r.STATION, r.year, r.month): r.days for r in rows} == {k: len(v) for k, v in months.items()}
    for r in rows:
        of_month = months[r.STATION, r.year, r.month]
        temps = [x.TEMP for x in of_month if x.TEMP is not None]
        assert r.mean_temp == (pytest.approx(statistics.fmean(temps)) if temps else None)
        assert r.highest_max == max((x.MAX for x in of_month if x.MAX is not None), default=None)
        known = normals[r.STATION, r.month]
        assert r.normal_temp == (pytest.approx(statistics.fmean(known)) if known else None)
