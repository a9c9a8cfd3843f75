import csv
import io

import pytest
from pyspark.sql import functions as F

from emberwx.feeds import FIRE, WEATHER
from emberwx.functions.text import MISSING_MARKERS
from emberwx.sources.csvfiles import read_landed_files, records_from_files, records_from_lines

LINES = "file_name string, line_no int, line string"


def _python_csv_records(lines, feed):
    """Brute force with Python's csv module, one line at a time."""
    files = {}
    for f, n, line in lines:
        files.setdefault(f, {})[n] = line
    out = []
    for f, content in files.items():
        header = next(csv.reader([content[1]]))
        names = [h.strip().replace('"', "") for h in header]
        for n, line in sorted(content.items()):
            if n == 1 or line.strip() == "":
                continue
            try:
                cells = next(csv.reader(io.StringIO(line), strict=True))
            except csv.Error:
                continue
            row = {}
            for field in feed.csv_fields:
                v = None
                if field in names and names.index(field) < len(cells):
                    t = cells[names.index(field)].strip()
                    v = None if t == "" or t in MISSING_MARKERS else t
                typ = feed.record[field].dataType.simpleString()
                if v is not None and typ != "string":
                    try:
                        v = float(v)
                    except ValueError:
                        v = None
                row[field] = v
            out.append((f, n, row))
    return out


def _approx(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-5 * max(1.0, abs(b))
    return a == b


# Made-up landed lines with deliberately broken quoting, padding and markers.
ODD_FIRE = [
    ("a.csv", 1, ' "latitude" ,longitude,frp,acq_date,confidence,daynight,brightness,extra\r'),
    ("a.csv", 2, "1.5,2.5,9999.9,2024-01-01,h,N,300,x\r"),
    ("a.csv", 3, " 3.5 ,\t4.5\t,99.99,2024-01-02,\"l, quoted\",D,abc"),
    ("a.csv", 4, "5.5,6.5"),
    ("a.csv", 5, ""),
    ("a.csv", 6, "7.5,8.5,12,2024-01-03,\"never closed,N"),
    ("a.csv", 7, "5.5,6.5"),
    ("b.csv", 1, "acq_date,latitude,longitude,acq_time"),
    ("b.csv", 2, "2024-02-30,0999,1e2,0734"),
    ("b.csv", 3, "   "),
    ("b.csv", 4, '2024-03-01,"1.0","2""0",999'),
]


def test_odd_lines_match_python_csv(spark):
    df = spark.createDataFrame(ODD_FIRE, LINES)
    got = {(r.file_name, r.line_no): r for r in records_from_lines(df, FIRE).collect()}
    want = _python_csv_records(ODD_FIRE, FIRE)
    assert set(got) == {(f, n) for f, n, _ in want}
    for f, n, row in want:
        for k, v in row.items():
            assert _approx(got[(f, n)][k], v), (f, n, k, got[(f, n)][k], v)
    assert got[("a.csv", 3)].confidence == "l, quoted"
    assert got[("a.csv", 4)].frp is None and got[("a.csv", 4)].latitude == 5.5
    assert got[("b.csv", 2)].acq_time == "0734" and got[("b.csv", 2)].latitude == 999.0


@pytest.mark.parametrize("feed,table", [(FIRE, "fire_csv_lines"), (WEATHER, "weather_csv_lines")])
def test_landed_tables_match_python_csv(spark, sf_small, data_dir, feed, table):
    for folder in (sf_small, f"{data_dir}/odd"):
        lines_df = spark.read.parquet(f"{folder}/{table}.parquet")
        lines = [(r.file_name, r.line_no, r.line) for r in lines_df.collect()]
        got = {(r.file_name, r.line_no): r for r in records_from_lines(lines_df, feed).collect()}
        want = _python_csv_records(lines, feed)
        assert len(got) == len(want)
        for f, n, row in want:
            for k, v in row.items():
                assert _approx(got[(f, n)][k], v), (f, n, k)


def test_whole_files_give_the_same_records_as_lines(spark):
    df = spark.createDataFrame(ODD_FIRE, LINES)
    files = df.groupBy("file_name").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda s: s["line"]), "\n").alias("value")
    ).select(F.concat(F.lit("file:/land/"), F.col("file_name")).alias("path"), "value")
    a = records_from_lines(df, FIRE).drop("ingested_at")
    b = records_from_files(files, FIRE, "/land").drop("ingested_at")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_run_clock_is_one_value_per_run(spark, sf_small):
    df = records_from_lines(spark.read.parquet(f"{sf_small}/fire_csv_lines.parquet"), FIRE)
    assert df.select("ingested_at").distinct().count() == 1


def test_per_column_markers(spark):
    # Made-up lines: a real radiative power of 99.99 is kept when only its own markers apply.
    lines = [("c.csv", 1, "latitude,longitude,frp"), ("c.csv", 2, "1.0,999,99.99")]
    df = spark.createDataFrame(lines, LINES)
    row = records_from_lines(df, FIRE, markers={"frp": ("9999.9",)}).first()
    assert row.frp == pytest.approx(99.99) and row.longitude is None


def test_batch_read_of_landed_files(spark, tmp_path):
    from emberwx.sources.csvfiles import read_landed_files

    root = tmp_path / "land"
    (root / "landing" / "fires").mkdir(parents=True)
    # Made-up landed file.
    (root / "landing" / "fires" / "a b.csv").write_text("latitude,longitude\r\n1.5,2.5\r\n")
    rows = records_from_files(read_landed_files(spark, str(root)), FIRE, str(root)).collect()
    assert [(r.file_name, r.line_no, r.latitude) for r in rows] == [("landing/fires/a b.csv", 2, 1.5)]


def test_shuffled_header_join_gives_the_same_records(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/fire_csv_lines.parquet")
    broadcast = records_from_lines(lines, FIRE).drop("ingested_at")
    shuffled = records_from_lines(lines, FIRE, broadcast_max_files=0).drop("ingested_at")
    assert "strategy=broadcast" in broadcast._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" not in shuffled._jdf.queryExecution().optimizedPlan().toString()
    assert broadcast.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(broadcast).count() == 0


def test_too_large_landed_file_is_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x" * 100)
    assert read_landed_files(spark, str(tmp_path), max_bytes=100).count() == 1
    with pytest.raises(ValueError, match="a.csv has 100 bytes"):
        read_landed_files(spark, str(tmp_path), max_bytes=99)
