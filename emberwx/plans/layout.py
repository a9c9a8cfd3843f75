"""Where a run keeps its tables, checkpoints, topic folders and models."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from emberwx.feeds import Feed
from emberwx.sources.topic import spark_context


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). Jobs keep
    every table and streaming checkpoint below it, so all executors see them and a lost
    executor's work can be recomputed or resumed.
    """
    try:
        conf = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        conf = None
    context = spark_context(spark)
    if not conf and context is not None:
        conf = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not conf:
        if context is None or not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: set it to a folder every executor can reach"
            )
        # A single-machine session without the setting gets a folder of its own.
        conf = tempfile.mkdtemp(prefix="emberwx-")
        context.setCheckpointDir(conf)
    return conf.rstrip("/")


@dataclass(frozen=True)
class Layout:
    """Folder names of one run's tables below ``root``."""

    root: str
    fmt: str = "parquet"

    def silver(self, feed: Feed) -> str:
        return f"{self.root}/silver/{feed.name}"

    def gold(self, feed: Feed) -> str:
        return f"{self.root}/gold/{feed.name}"

    def predictions(self, feed: Feed) -> str:
        return f"{self.root}/predictions/{feed.name}"

    def quarantine(self, feed: Feed) -> str:
        return f"{self.root}/quarantine/{feed.name}"

    def model(self, feed: Feed, variant: str = "forest") -> str:
        return self.model_path(f"{feed.name}_{variant}")

    def model_path(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def topic(self, feed: Feed) -> str:
        return f"{self.root}/topics/{feed.name}"

    def landing(self, feed: Feed) -> str:
        return f"{self.root}/landing/{feed.name}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


def new_layout(spark: SparkSession, job: str, fmt: str = "parquet") -> Layout:
    """A fresh folder tree for one run of ``job`` below the shared folder."""
    return Layout(f"{shared_dir(spark)}/emberwx/{job}-{uuid.uuid4().hex[:12]}", fmt)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written once to the shared folder and read from there.

    Later steps then neither repeat the work that made them nor depend on any executor.
    """
    path = new_layout(rows.sparkSession, name).table(name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
