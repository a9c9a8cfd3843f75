"""Tables kept as folders of part files, long landed files, odd lines, and repeatable training."""

import pytest
from pyspark.sql import functions as F

from emberwx.feeds import FIRE
from emberwx.plans import table_queries as q
from emberwx.sources.csvfiles import read_landed_files, records_from_files, records_from_lines

HEADER = "latitude,longitude,acq_date,frp"


@pytest.mark.parametrize("name,query", [("fire", q.fire_parse), ("weather", q.weather_parse)])
def test_folder_of_part_files_gives_the_rows_of_one_file(spark, sf_small, tmp_path, name, query):
    spark.read.parquet(f"{sf_small}/{name}_messages.parquet").repartition(4).write.parquet(f"{tmp_path}/{name}_messages.parquet")
    whole, parts = query(spark, sf_small), query(spark, str(tmp_path))
    assert whole.count() > 0
    assert whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()


def test_missing_message_table_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        q.fire_parse(spark, str(tmp_path)).count()


def test_long_landed_file(spark, tmp_path):
    with open(tmp_path / "long.csv", "w") as file:
        file.write(HEADER + "\n" + "1.5,2.5,2024-01-01,3.0\n" * 100_000)
    rows = records_from_files(read_landed_files(spark, str(tmp_path)), FIRE, str(tmp_path))
    assert rows.agg(F.count("*"), F.sum("frp")).first()[:] == (100_000, 300_000.0)


def test_line_with_very_many_commas(spark):
    lines = spark.createDataFrame([("a.csv", 1, HEADER), ("a.csv", 2, "1.5,2.5,2024-01-01,3.0" + "," * 100_000)], "file_name string, line_no int, line string")
    assert [r["frp"] for r in records_from_lines(lines, FIRE).collect()] == [3.0]
