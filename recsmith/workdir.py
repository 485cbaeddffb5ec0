"""Shared working folders for jobs that cut lineage or keep state.

Jobs that materialise intermediate tables, keep streaming checkpoints or save
model versions need a folder every executor can reach.  On a cluster that is
the folder named by ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
directory); only a session on a single machine may do without that setting.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Raises on a cluster where none is configured; only a local-mode session
    (one machine) gets a private folder of its own.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # single-machine session: a private folder is shared by construction
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="recsmith-ckpt-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a folder all executors can reach"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/recsmith-{name}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint.

    Used where a plan would otherwise be recomputed (ids numbered per
    partition, iterative fits) or where executor loss must not force a
    recomputation from the raw tables.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh scratch folder and read it back: later steps
    neither recompute it nor lose it with an executor."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None when nothing has been written at ``path``."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
