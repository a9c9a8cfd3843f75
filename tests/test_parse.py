import datetime as dt

from pyspark.sql import functions as F

from emberwx.feeds import FIRE, WEATHER
from emberwx.operators import parse as P
from emberwx.plans import table_queries as q
from tests.helpers import envelope, fire, weather


def test_decode_keeps_every_message_and_reads_json_rules(spark):
    # Made-up messages, some deliberately truncated or mistyped.
    values = [
        fire(satellite=1.0, acq_time=1342.0),
        '{"Latitude": 3.5, "longitude": 1.0, "acq_date": "2024-01-07"}',
        '{"latitude": 1.5, "longitude": 2',  # truncated
        None,
        fire(frp="12.5", latitude=None),
        '{"latitude": 1.0, "extra_field": "x", "satellite": 10000299999.0}',
    ]
    rows = P.decode_messages(envelope(spark, values), FIRE).orderBy("offset").collect()
    assert len(rows) == 6
    assert rows[0].satellite == "1.0" and rows[0].acq_time == "1342.0"
    assert rows[1].latitude is None and rows[1].longitude == 1.0
    assert all(rows[2][c] is None for c in FIRE.record.fieldNames())
    assert all(rows[3][c] is None for c in FIRE.record.fieldNames())
    assert rows[4].frp is None and rows[4].latitude is None and rows[4].brightness == 320.0
    assert rows[5].satellite == "1.0000299999E10"


def test_fire_parse_validates_and_types(spark):
    # Made-up detections with deliberately broken dates, coordinates and JSON.
    values = [
        fire(),
        fire(acq_date="2020-02-30"),
        fire(acq_date="2024/08/17"),
        fire(acq_date="2024-8-17"),
        fire(latitude=None),
        fire(longitude=None),
        fire(latitude=123.0),
        "{oops",
        None,
    ]
    rows = P.parse_fire(envelope(spark, values)).collect()
    assert len(rows) == 2
    r = [x for x in rows if x.latitude == 10.5][0]
    assert r.acq_date == dt.datetime(2024, 1, 7)
    assert r.ingested_at == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert (r.year, r.month, r.day) == (2024, 1, 7)
    assert P.parse_fire(envelope(spark, values)).columns == list(FIRE.parsed_columns)


def test_weather_parse_keeps_junk_dates(spark):
    values = [
        weather(DATE="2020-03-01"),
        weather(DATE="2020-03-01T06:30:00"),
        weather(DATE="junk"),
        weather(DATE="2024-13-01"),
        weather(STATION=None),
        weather(STATION=10000299999.0, FRSHTT=10000.0),
        "{oops",
    ]
    rows = P.parse_weather(envelope(spark, values)).orderBy("kafka_timestamp").collect()
    assert len(rows) == 5
    assert rows[0].DATE_TS == dt.datetime(2020, 3, 1)
    assert rows[1].DATE_TS == dt.datetime(2020, 3, 1, 6, 30)
    assert rows[2].DATE_TS is None and rows[2].year is None
    assert rows[3].DATE_TS is None
    assert rows[4].STATION == "1.0000299999E10" and rows[4].FRSHTT == "10000.0"


def test_rejects_reasons(spark):
    # Made-up messages, each broken in one way.
    values = [
        fire(),
        "{oops",
        None,
        fire(latitude=None),
        '{"Latitude": 1.0, "longitude": 1.0, "acq_date": "2024-01-01"}',
        fire(longitude=None),
        fire(acq_date="2024-02-30"),
        fire(acq_date=None),
        fire(frp="abc", latitude=None),
    ]
    rows = {r.offset: r for r in P.fire_rejects(envelope(spark, values)).collect()}
    assert 0 not in rows
    assert rows[1].reason == "unreadable" and rows[1].value_text == "{oops"
    assert rows[2].reason == "unreadable" and rows[2].value_text is None
    assert rows[3].reason == "no_latitude"
    assert rows[4].reason == "no_latitude"
    assert rows[5].reason == "no_longitude"
    assert rows[6].reason == "bad_date"
    assert rows[7].reason == "bad_date"
    assert rows[8].reason == "no_latitude"


def test_parse_and_rejects_account_for_every_message(spark, sf_small):
    for feed, rejects in ((FIRE, P.fire_rejects), (WEATHER, P.weather_rejects)):
        msgs = q._messages(spark, sf_small, feed)
        total = msgs.count()
        kept = P.parse_feed(msgs, feed).count()
        dropped = rejects(msgs).count()
        assert kept + dropped == total
        keys = rejects(msgs).select("partition", "offset")
        assert keys.distinct().count() == dropped


def test_topic_text_is_lossless_for_valid_utf8(spark, sf_small):
    msgs = q._messages(spark, sf_small, FIRE)
    txt = P.topic_text(msgs)
    back = txt.select(F.col("value_text").cast("binary").alias("value"), "partition", "offset")
    diff = msgs.select("value", "partition", "offset").exceptAll(back)
    assert diff.count() == 0
    bad = envelope(spark, [b"\xff\xfeok"])  # made-up invalid UTF-8
    assert P.topic_text(bad).first().value_text == "��ok"
