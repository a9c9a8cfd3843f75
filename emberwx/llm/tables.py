"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from emberwx.plans.layout import shared_dir


def saved(rows: DataFrame, name: str) -> DataFrame:
    """rows, written once to the cluster's shared folder and read from there.

    Later steps start from the written table: they don't repeat the work that made it, and
    no executor needs to stay alive for it.
    """
    path = f"{shared_dir(rows.sparkSession)}/emberwx/{name}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
