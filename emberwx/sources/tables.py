"""Table reads and writes: snapshots, appends with schema evolution, pruned range reads."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_FORMAT = "parquet"

# Error conditions that mean "nothing is stored at this location".
_MISSING_TABLE = {
    "PATH_NOT_FOUND",
    "DELTA_TABLE_NOT_FOUND",
    "DELTA_MISSING_DELTA_TABLE",
    "DELTA_PATH_DOES_NOT_EXIST",
}


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = DEFAULT_FORMAT,
    merge_schema: bool = False,
    schema: T.StructType | None = None,
) -> DataFrame:
    """A batch snapshot of the table at ``path``.

    Parquet files carry the schema, so a table without rows may have none: give ``schema``
    to read it as an empty table. Columns that older files lack are NULL there. Formats
    that keep the schema with the table ignore the argument.
    """
    reader = spark.read.format(fmt)
    if fmt == "parquet":
        if merge_schema:
            reader = reader.option("mergeSchema", "true")
        if schema is not None:
            reader = reader.schema(schema)
    return reader.load(path)


def for_partitioned_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    Without it every task writes a file into every partition it touches (tasks times
    partitions small files). The rebalance hint shuffles by the partition columns, and
    adaptive execution splits an oversized partition (one hot day) into several tasks and
    files while merging small ones.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


@contextmanager
def _write_settings(spark: SparkSession, partition_by: Sequence[str]):
    """Settings for one partitioned write, restored afterwards.

    The rebalance already sends all rows of an output partition to one task (or, when
    oversized, splits them), so merging shuffle partitions cannot lower the file count;
    it only lowers the number of tasks that write. Partition merging is therefore off
    while the write runs; skew splitting stays on.
    """
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    if not partition_by:
        yield
        return
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def overwrite_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` with ``df``; a second run replaces the first."""
    writer = for_partitioned_write(df, partition_by).write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _write_settings(df.sparkSession, partition_by):
        writer.save(path)


def replace_partitions(df: DataFrame, path: str, fmt: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions of the table at ``path`` that ``df`` has rows for; others keep their files."""
    writer = for_partitioned_write(df, partition_by).write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with _write_settings(df.sparkSession, partition_by):
        writer.partitionBy(*partition_by).save(path)


def append_table(
    df: DataFrame,
    path: str,
    fmt: str = DEFAULT_FORMAT,
    partition_by: Sequence[str] = (),
    merge_schema: bool = True,
) -> None:
    """Append ``df``; new columns are accepted and earlier files are left untouched.

    Parquet keeps each file's own schema and merges at read time (``read_table(...,
    merge_schema=True)``); Delta merges in the log when ``mergeSchema`` is set.
    """
    writer = for_partitioned_write(df, partition_by).write.format(fmt).mode("append")
    if merge_schema and fmt != "parquet":
        writer = writer.option("mergeSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _write_settings(df.sparkSession, partition_by):
        writer.save(path)


def error_condition(e: AnalysisException) -> str | None:
    return (getattr(e, "getCondition", None) or getattr(e, "getErrorClass"))()


def is_missing_table(e: AnalysisException) -> bool:
    """Whether the error says that nothing is stored at the location."""
    return error_condition(e) in _MISSING_TABLE


def added_fields(spark: SparkSession, path: str, known: Sequence[str], fmt: str = DEFAULT_FORMAT) -> T.StructType:
    """The table's fields beyond the ``known`` ones, from the schemas of all its files."""
    try:
        found = read_table(spark, path, fmt, merge_schema=True).schema
    except AnalysisException as e:
        if error_condition(e) != "UNABLE_TO_INFER_SCHEMA":  # a table without files has no added fields
            raise
        return T.StructType()
    return T.StructType([f for f in found.fields if f.name not in known])


def read_first_existing(
    spark: SparkSession, paths: Sequence[str], fmt: str = DEFAULT_FORMAT, schema: T.StructType | None = None
) -> DataFrame:
    """Read the first of ``paths`` that holds a table, be it an empty one.

    Only "no table here" moves on to the next path; any other failure is raised.
    """
    last: AnalysisException | None = None
    for p in paths:
        try:
            df = read_table(spark, p, fmt, schema=schema)
            df.schema  # resolve now, so a missing table is seen here
            return df
        except AnalysisException as e:
            if not is_missing_table(e):
                raise
            last = e
    assert last is not None
    raise last


def date_partition_filter(first: str, last: str) -> Column:
    """Rows of a ``year, month, day`` partitioned table whose date lies in [first, last].

    The predicate reads only partition columns, so Spark prunes the directories before
    listing files.
    """
    d = F.make_date(F.col("year"), F.col("month"), F.col("day"))
    return d.between(F.to_date(F.lit(first)), F.to_date(F.lit(last)))


def month_partition_filter(first: tuple[int, int], last: tuple[int, int]) -> Column:
    """Rows of a ``year, month`` partitioned table whose month lies in [first, last]."""
    ym = F.col("year") * 100 + F.col("month")
    return ym.between(first[0] * 100 + first[1], last[0] * 100 + last[1])
