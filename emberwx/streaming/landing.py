"""Stream landed CSV files into typed records, each file read exactly once."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberwx.feeds import Feed
from emberwx.sources.csvfiles import records_from_files, stream_landed_files


def start_landing_stream(
    spark: SparkSession,
    feed: Feed,
    landing_root: str,
    sink_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Read files landing below ``landing_root`` and append their records to ``sink_path``.

    The checkpoint records which files were read; after a stop the query resumes with
    the files that landed since, and no file is read twice.
    """
    files = stream_landed_files(spark, landing_root, max_files_per_trigger)
    records = records_from_files(files, feed, landing_root)
    return (
        records.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": feed.trigger_interval}))
        .start(sink_path)
    )
