"""Small helpers that the operators of this package share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from recsmith.workdir import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder under the cluster's shared checkpoint
    folder and read it back, so that later steps neither recompute it nor lose
    it with an executor."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
