"""Reference SQL, in DuckDB's dialect, for the queries whose result SQL can state exactly.

Each constant is named for what it computes and reads the feed tables as views named
``fire_messages``, ``weather_messages``, ``fire_csv_lines`` and ``weather_csv_lines``.
The tests run these statements in DuckDB and compare them with the Spark queries. The
constants are assembled from small per-column templates so that each decoding rule is
written once.
"""

from __future__ import annotations

from emberwx.feeds import FIRE, WEATHER, Feed

_NUMBER_TYPES = "('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')"


def _java_double_text(v: str) -> str:
    """A double as Java's Double.toString spells it (plain below 10^7, d.dddE<n> above)."""
    s = f"CAST(abs({v}) AS VARCHAR)"
    whole = f"split_part({s}, '.', 1)"
    digits = f"rtrim({whole} || split_part({s}, '.', 2), '0')"
    sci = (
        f"(CASE WHEN {v} < 0 THEN '-' ELSE '' END) || left({digits}, 1) || '.' || "
        f"coalesce(nullif(substr({digits}, 2), ''), '0') || 'E' || CAST(length({whole}) - 1 AS VARCHAR)"
    )
    return f"(CASE WHEN abs({v}) >= 1e7 THEN {sci} ELSE CAST({v} AS VARCHAR) END)"


def _number_field(name: str, sql_type: str) -> str:
    path = f"'$.\"{name}\"'"
    return (
        f"CASE WHEN json_type(tj, {path}) IN {_NUMBER_TYPES} "
        f"THEN CAST(CAST(json_extract(tj, {path}) AS DOUBLE) AS {sql_type}) END AS \"{name}\""
    )


def _text_field(name: str) -> str:
    path = f"'$.\"{name}\"'"
    num = f"CAST(json_extract(tj, {path}) AS DOUBLE)"
    return (
        f"CASE json_type(tj, {path}) WHEN 'VARCHAR' THEN json_extract_string(tj, {path}) "
        f"WHEN 'NULL' THEN NULL WHEN 'DOUBLE' THEN {_java_double_text(num)} "
        f"ELSE CAST(json_extract(tj, {path}) AS VARCHAR) END AS \"{name}\""
    )


def _decoded(feed: Feed, table: str, extra: tuple[tuple[str, str], ...] = ()) -> str:
    cols = [_number_field(name, sql_type) for name, sql_type in extra]
    for f in feed.record.fields:
        t = f.dataType.simpleString()
        if t == "string":
            cols.append(_text_field(f.name))
        else:
            cols.append(_number_field(f.name, "FLOAT" if t == "float" else "DOUBLE"))
    return f"""
    SELECT "partition", "offset", value, {', '.join(cols)},
           timezone('UTC', "timestamp") AS kafka_timestamp
    FROM (
      SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                     THEN txt END AS tj
      FROM (SELECT *, CASE WHEN value IS NOT NULL THEN decode(value) END AS txt FROM {table})
    )"""


def _names(feed: Feed) -> str:
    return ", ".join(f'"{f.name}"' for f in feed.record.fields)


def _epoch(col: str) -> str:
    return f"make_timestamp(CAST(trunc({col}) AS BIGINT) * 1000000)"


_FIRE_DAY = "try_strptime(acq_date, '%Y-%m-%d')"
_FIRE_DAY_OK = f"regexp_full_match(acq_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {_FIRE_DAY} IS NOT NULL"

_WEATHER_TS = (
    "CASE WHEN regexp_full_match(\"DATE\", '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2})?') "
    "THEN CASE WHEN length(\"DATE\") = 10 THEN try_strptime(\"DATE\", '%Y-%m-%d') "
    "ELSE try_strptime(\"DATE\", '%Y-%m-%dT%H:%M:%S') END END"
)

FIRE_MESSAGES_AS_TEXT = """
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       CASE WHEN key IS NOT NULL THEN decode(key) END AS key_text,
       CASE WHEN value IS NOT NULL THEN decode(value) END AS value_text
FROM fire_messages
"""

WEATHER_MESSAGES_AS_TEXT = FIRE_MESSAGES_AS_TEXT.replace("fire_messages", "weather_messages")

DECODED_FIRE_RECORDS = f"""
SELECT "partition", "offset", {_names(FIRE)}, kafka_timestamp FROM ({_decoded(FIRE, 'fire_messages')})
"""

DECODED_WEATHER_RECORDS = f"""
SELECT "partition", "offset", {_names(WEATHER)}, kafka_timestamp FROM ({_decoded(WEATHER, 'weather_messages')})
"""

VALID_FIRE_DETECTIONS = f"""
SELECT latitude, longitude, brightness, frp, confidence, {_FIRE_DAY} AS acq_date, acq_time,
       satellite, instrument, daynight, {_epoch('ingested_at')} AS ingested_at, kafka_timestamp,
       CAST(year({_FIRE_DAY}) AS INTEGER) AS "year", CAST(month({_FIRE_DAY}) AS INTEGER) AS "month",
       CAST(day({_FIRE_DAY}) AS INTEGER) AS "day"
FROM ({_decoded(FIRE, 'fire_messages')})
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND {_FIRE_DAY_OK}
"""

VALID_WEATHER_OBSERVATIONS = f"""
SELECT {_names(WEATHER).replace('"ingested_at"', _epoch('ingested_at') + ' AS ingested_at')},
       kafka_timestamp, {_WEATHER_TS} AS DATE_TS,
       CAST(year({_WEATHER_TS}) AS INTEGER) AS "year", CAST(month({_WEATHER_TS}) AS INTEGER) AS "month"
FROM ({_decoded(WEATHER, 'weather_messages')})
WHERE "STATION" IS NOT NULL
"""

REJECTED_FIRE_MESSAGES = f"""
SELECT "partition", "offset", reason, value_text FROM (
  SELECT "partition", "offset",
    CASE WHEN tj IS NULL THEN 'unreadable'
         WHEN latitude IS NULL THEN 'no_latitude'
         WHEN longitude IS NULL THEN 'no_longitude'
         WHEN NOT ({_FIRE_DAY_OK}) OR acq_date IS NULL THEN 'bad_date' END AS reason,
    txt AS value_text
  FROM (SELECT *, tj, txt FROM ({_decoded(FIRE, 'fire_messages').replace('SELECT "partition", "offset", value,', 'SELECT "partition", "offset", value, tj, txt,', 1)}))
) WHERE reason IS NOT NULL
"""

REJECTED_WEATHER_MESSAGES = f"""
SELECT "partition", "offset", reason, value_text FROM (
  SELECT "partition", "offset",
    CASE WHEN tj IS NULL THEN 'unreadable' WHEN "STATION" IS NULL THEN 'no_station' END AS reason,
    txt AS value_text
  FROM ({_decoded(WEATHER, 'weather_messages').replace('SELECT "partition", "offset", value,', 'SELECT "partition", "offset", value, tj, txt,', 1)})
) WHERE reason IS NOT NULL
"""

# Fire feature columns over the validated detections (alias p).
_H = (
    "(CASE WHEN regexp_full_match(acq_time, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
    "THEN TRY_CAST(trim(acq_time) AS DOUBLE) END)"
)
_CLEAN_HOUR = f"CAST(floor({_H} - 24 * trunc({_H} / 24)) AS BIGINT)"
_EVENT_TS = f"acq_date + {_CLEAN_HOUR} * INTERVAL 1 HOUR"
_EVENT_TIME = [
    "acq_date AS base_date",
    f"{_CLEAN_HOUR} AS clean_hour",
    f"{_EVENT_TS} AS event_timestamp",
    f"CAST(hour({_EVENT_TS}) AS INTEGER) AS event_hour",
    f"CAST(month({_EVENT_TS}) AS INTEGER) AS event_month",
    f"CAST(dayofweek({_EVENT_TS}) + 1 AS INTEGER) AS event_day_of_week",
]
_HH = f"CAST(floor({_H} / 100) AS BIGINT)"
_MM = f"CAST(floor({_H} - 100 * trunc({_H} / 100)) AS BIGINT)"
_HHMM_OK = f"({_H} >= 0 AND {_HH} <= 23 AND {_MM} <= 59)"
_HHMM_TS = f"acq_date + (CASE WHEN {_HHMM_OK} THEN {_HH} END) * INTERVAL 1 HOUR + (CASE WHEN {_HHMM_OK} THEN {_MM} END) * INTERVAL 1 MINUTE"
_EVENT_TIME_HHMM = [
    "acq_date AS base_date",
    f"CASE WHEN {_HHMM_OK} THEN {_HH} END AS clean_hour",
    f"CAST(CASE WHEN {_HHMM_OK} THEN {_MM} END AS INTEGER) AS clean_minute",
    f"{_HHMM_TS} AS event_timestamp",
    f"CAST(hour({_HHMM_TS}) AS INTEGER) AS event_hour",
    f"CAST(month({_HHMM_TS}) AS INTEGER) AS event_month",
    f"CAST(dayofweek({_HHMM_TS}) + 1 AS INTEGER) AS event_day_of_week",
]
_NIGHT = ["CASE WHEN daynight = 'N' THEN 1 ELSE 0 END AS is_night"]
_INTENSITY = [
    "CAST(brightness * frp AS FLOAT) AS fire_intensity_score",
    "CASE WHEN brightness >= 350 THEN 1 ELSE 0 END AS high_brightness",
    "CASE WHEN frp >= 50 THEN 1 ELSE 0 END AS high_frp",
]
_WORDS = ["CASE confidence WHEN 'low' THEN 0 WHEN 'nominal' THEN 1 WHEN 'high' THEN 2 ELSE -1 END AS confidence_numeric"]
_LETTERS = ["CASE confidence WHEN 'l' THEN 0 WHEN 'n' THEN 1 WHEN 'h' THEN 2 ELSE -1 END AS confidence_numeric"]
_BUCKETS = [
    "CASE WHEN NOT isnan(latitude) THEN TRY_CAST(trunc(latitude) AS INTEGER) END AS lat_bucket",
    "CASE WHEN NOT isnan(longitude) THEN TRY_CAST(trunc(longitude) AS INTEGER) END AS lon_bucket",
]
_FIRE_FEATURES = _EVENT_TIME + _NIGHT + _INTENSITY + _WORDS + _BUCKETS


def _over(base: str, cols: list[str]) -> str:
    return f"SELECT *, {', '.join(cols)} FROM ({base})"


FIRE_EVENT_TIME = _over(VALID_FIRE_DETECTIONS, _EVENT_TIME)
FIRE_EVENT_TIME_HHMM = _over(VALID_FIRE_DETECTIONS, _EVENT_TIME_HHMM)
FIRE_NIGHT_FLAG = _over(VALID_FIRE_DETECTIONS, _NIGHT)
FIRE_INTENSITY = _over(VALID_FIRE_DETECTIONS, _INTENSITY)
FIRE_CONFIDENCE_FROM_WORDS = _over(VALID_FIRE_DETECTIONS, _WORDS)
FIRE_CONFIDENCE_FROM_LETTERS = _over(VALID_FIRE_DETECTIONS, _LETTERS)
FIRE_GRID_CELLS = _over(VALID_FIRE_DETECTIONS, _BUCKETS)
FIRE_DETECTION_FEATURES = _over(VALID_FIRE_DETECTIONS, _FIRE_FEATURES)

_CALENDAR = [
    'CAST(day(DATE_TS) AS INTEGER) AS "day"',
    "CAST(dayofweek(DATE_TS) + 1 AS INTEGER) AS day_of_week",
    "CAST(week(DATE_TS) AS INTEGER) AS week_of_year",
    "CAST(quarter(DATE_TS) AS INTEGER) AS quarter",
]
_SEASON = [
    "CASE WHEN \"month\" IN (12, 1, 2) THEN 'winter' WHEN \"month\" IN (3, 4, 5) THEN 'spring' "
    "WHEN \"month\" IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season"
]
_DERIVED = [
    'CAST("MAX" - "MIN" AS FLOAT) AS temp_range',
    'CAST("SLP" - "STP" AS FLOAT) AS pressure_delta',
    'CASE WHEN "WDSP" > 0 THEN CAST("GUST" AS DOUBLE) / CAST("WDSP" AS DOUBLE) END AS wind_gust_ratio',
]
_EXTREMES = [
    'CASE WHEN "MAX" >= 35 THEN 1 ELSE 0 END AS is_heatwave',
    'CASE WHEN "PRCP" >= 20 THEN 1 ELSE 0 END AS is_heavy_rain',
    'CASE WHEN "MXSPD" >= 40 THEN 1 ELSE 0 END AS is_high_wind',
]

WEATHER_CALENDAR_PARTS = _over(VALID_WEATHER_OBSERVATIONS, _CALENDAR)
WEATHER_SEASONS = _over(VALID_WEATHER_OBSERVATIONS, _SEASON)
WEATHER_DERIVED_MEASURES = _over(VALID_WEATHER_OBSERVATIONS, _DERIVED)
WEATHER_EXTREME_FLAGS = _over(VALID_WEATHER_OBSERVATIONS, _EXTREMES)
WEATHER_OBSERVATION_FEATURES = _over(VALID_WEATHER_OBSERVATIONS, _CALENDAR + _SEASON + _DERIVED + _EXTREMES)

_SERIES_WINDOW = (
    'PARTITION BY "STATION" ORDER BY DATE_TS ASC NULLS FIRST, kafka_timestamp ASC NULLS FIRST, '
    'ingested_at ASC NULLS FIRST, "TEMP" ASC NULLS FIRST, "PRCP" ASC NULLS FIRST'
)
_LAGS = [
    f'lag("TEMP", 1) OVER ({_SERIES_WINDOW}) AS temp_lag_1',
    f'lag("TEMP", 7) OVER ({_SERIES_WINDOW}) AS temp_lag_7',
    f'lag("PRCP", 3) OVER ({_SERIES_WINDOW}) AS prcp_lag_3',
]
_FRAME = f"({_SERIES_WINDOW} ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)"
_ROLL_MEAN = [f'avg("TEMP") OVER {_FRAME} AS rolling_avg_temp_7']
_ROLL_STD = [f'stddev_samp("TEMP") OVER {_FRAME} AS rolling_std_temp_7']

WEATHER_STATION_LAGS = _over(WEATHER_OBSERVATION_FEATURES, _LAGS)
WEATHER_ROLLING_MEAN_TEMP = _over(WEATHER_OBSERVATION_FEATURES, _ROLL_MEAN)
WEATHER_ROLLING_STDDEV_TEMP = _over(WEATHER_OBSERVATION_FEATURES, _ROLL_STD)
WEATHER_STATION_SERIES = _over(WEATHER_OBSERVATION_FEATURES, _LAGS + _ROLL_MEAN + _ROLL_STD)

SEASON_FREQUENCY_INDEX = f"""
SELECT season, CAST(row_number() OVER (ORDER BY n DESC, season ASC) - 1 AS DOUBLE) AS season_idx, n
FROM (SELECT season, count(*) AS n FROM ({WEATHER_OBSERVATION_FEATURES}) GROUP BY season)
"""

FIRE_SILVER_AUGUST_2024 = f"""
SELECT * FROM ({FIRE_DETECTION_FEATURES})
WHERE acq_date >= TIMESTAMP '2024-08-01' AND acq_date < TIMESTAMP '2024-09-01'
"""

WEATHER_SILVER_SUMMER_2024 = f"""
SELECT * FROM ({WEATHER_OBSERVATION_FEATURES})
WHERE "year" * 100 + "month" BETWEEN 202406 AND 202408
"""

ROWS_WRITTEN_PER_FEED = f"""
SELECT 'fire' AS feed, count(*) AS rows_written FROM ({VALID_FIRE_DETECTIONS})
UNION ALL
SELECT 'weather' AS feed, count(*) AS rows_written FROM ({VALID_WEATHER_OBSERVATIONS})
"""

_LATE = "kafka_timestamp >= TIMESTAMP '2024-07-01 00:00:00'"

FIRE_SILVER_WITH_SCAN_AND_TRACK = f"""
SELECT * EXCLUDE (scan_json, track_json),
       CASE WHEN {_LATE} THEN scan_json END AS scan,
       CASE WHEN {_LATE} THEN track_json END AS track
FROM ({_over(VALID_FIRE_DETECTIONS.replace(
    "FROM (" + _decoded(FIRE, 'fire_messages') + ")",
    "FROM (" + _decoded(FIRE, 'fire_messages', (('scan', 'FLOAT'), ('track', 'FLOAT'))) + ")",
).replace('"day"\nFROM', '"day", scan AS scan_json, track AS track_json\nFROM'), _FIRE_FEATURES)})
"""

WEATHER_SILVER_WITH_COORDINATES = f"""
SELECT * EXCLUDE (lat_json, lon_json),
       CASE WHEN {_LATE} THEN lat_json END AS "LATITUDE",
       CASE WHEN {_LATE} THEN lon_json END AS "LONGITUDE"
FROM ({_over(VALID_WEATHER_OBSERVATIONS.replace(
    "FROM (" + _decoded(WEATHER, 'weather_messages') + ")",
    "FROM (" + _decoded(WEATHER, 'weather_messages', (('LATITUDE', 'DOUBLE'), ('LONGITUDE', 'DOUBLE'))) + ")",
).replace('AS "month"\nFROM', 'AS "month", "LATITUDE" AS lat_json, "LONGITUDE" AS lon_json\nFROM'), _CALENDAR + _SEASON + _DERIVED + _EXTREMES)})
"""

# Query name -> the reference SQL that states its result.
BY_QUERY = {
    "fire_topic_decode": FIRE_MESSAGES_AS_TEXT,
    "weather_topic_decode": WEATHER_MESSAGES_AS_TEXT,
    "fire_decode_json": DECODED_FIRE_RECORDS,
    "weather_decode_json": DECODED_WEATHER_RECORDS,
    "fire_parse": VALID_FIRE_DETECTIONS,
    "weather_parse": VALID_WEATHER_OBSERVATIONS,
    "fire_rejects": REJECTED_FIRE_MESSAGES,
    "weather_rejects": REJECTED_WEATHER_MESSAGES,
    "fire_event_time": FIRE_EVENT_TIME,
    "fire_event_time_hhmm": FIRE_EVENT_TIME_HHMM,
    "fire_night_flag": FIRE_NIGHT_FLAG,
    "fire_intensity": FIRE_INTENSITY,
    "fire_confidence_words": FIRE_CONFIDENCE_FROM_WORDS,
    "fire_confidence_letters": FIRE_CONFIDENCE_FROM_LETTERS,
    "fire_geo_buckets": FIRE_GRID_CELLS,
    "fire_features": FIRE_DETECTION_FEATURES,
    "weather_calendar": WEATHER_CALENDAR_PARTS,
    "weather_season": WEATHER_SEASONS,
    "weather_derived": WEATHER_DERIVED_MEASURES,
    "weather_extremes": WEATHER_EXTREME_FLAGS,
    "weather_features": WEATHER_OBSERVATION_FEATURES,
    "weather_lags": WEATHER_STATION_LAGS,
    "weather_rolling_mean": WEATHER_ROLLING_MEAN_TEMP,
    "weather_rolling_stddev": WEATHER_ROLLING_STDDEV_TEMP,
    "weather_series": WEATHER_STATION_SERIES,
    "season_index": SEASON_FREQUENCY_INDEX,
    "fire_backfill": FIRE_DETECTION_FEATURES,
    "weather_backfill": WEATHER_OBSERVATION_FEATURES,
    "fire_stream_silver": FIRE_DETECTION_FEATURES,
    "weather_stream_silver": WEATHER_OBSERVATION_FEATURES,
    "fire_gold_rebuild": FIRE_DETECTION_FEATURES,
    "weather_gold_rebuild": WEATHER_OBSERVATION_FEATURES,
    "weather_gold_series": WEATHER_STATION_SERIES,
    "fire_stream_restart": FIRE_DETECTION_FEATURES,
    "weather_stream_restart": WEATHER_OBSERVATION_FEATURES,
    "training_input_fallback": FIRE_DETECTION_FEATURES,
    "fire_silver_date_range": FIRE_SILVER_AUGUST_2024,
    "weather_silver_month_range": WEATHER_SILVER_SUMMER_2024,
    "climate_streams": ROWS_WRITTEN_PER_FEED,
    "fire_schema_evolution": FIRE_SILVER_WITH_SCAN_AND_TRACK,
    "weather_schema_evolution": WEATHER_SILVER_WITH_COORDINATES,
}
