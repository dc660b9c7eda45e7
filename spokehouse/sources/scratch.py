"""Intermediate data. It lives in the shared folder named by ``spark.checkpoint.dir`` and so outlives any executor."""

from __future__ import annotations

import tempfile
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from spokehouse.sources.folder import Folder
from spokehouse.sources.parquet import write_with_metrics


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Falls back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = Folder(spark, tempfile.gettempdir()).make_temporary(
            "spokehouse"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted on application exit."""
    return Folder(spark, get_shared_folder(spark)).make_temporary("spokehouse")


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, **metric_exprs: str) -> tuple[DataFrame, dict[str, Any]]:
    """Truncate the lineage of ``df`` by writing it to Parquet and reading it back.

    Returns the new DataFrame and the metrics from ``write_with_metrics``.

    Prefer this to checkpointing in iterative jobs. A checkpoint keeps its plan's size estimate, which multiplies with
    every join, whereas Parquet files give Spark the actual size.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    metrics = write_with_metrics(df, path, metric_exprs)
    return df.sparkSession.read.schema(df.schema).parquet(path), metrics
