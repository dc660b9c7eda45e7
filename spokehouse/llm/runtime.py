"""Spark utilities for the corpus operators: Python worker setup, intermediate tables and sampling."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from spokehouse.sources.folder import Folder
from spokehouse.sources.parquet import write_with_metrics
from spokehouse.sources.scratch import create_scratch_folder, get_shared_folder

# Keep batches small: a task uses a few dozen bytes of array memory per byte of input text.
BATCH_BYTES = 4 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size for Python workers and, in local mode, ship this package to them.

    On a cluster, the package must be installed on the executors or passed with ``--py-files``.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    is_shipped = any(Path(file).name == package_dir.name for file in sc.listFiles)
    if (
        sc.master.partition("[")[0] == "local"
        and package_dir.is_dir()
        and not is_shipped
    ):
        sc.addFile(str(package_dir), recursive=True)


class Workspace:
    """A folder of intermediate tables under ``spark.checkpoint.dir``, which outlive any executor."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def measure(
        self, df: DataFrame, **metric_exprs: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``df`` and return it with metrics: the row count (``rows``) and each named SQL aggregate.

        Upstream shuffle files are not needed after the write, so shuffle cleanup is enabled to free disk immediately.
        """
        path = f"{self._folder}/{uuid.uuid4().hex}"
        conf = self._spark.conf
        previous_setting = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            metrics = write_with_metrics(df, path, metric_exprs)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        return self._spark.read.schema(df.schema).parquet(path), metrics

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` by writing it to Parquet and reading it back."""
        return self.measure(df)[0]


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Create a workspace that is deleted when the context exits."""
    shared_folder = Folder(spark, get_shared_folder(spark))
    with shared_folder.staging() as name:
        yield Workspace(spark, f"{shared_folder.path}/{name}")


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in a scratch table that lasts until the application ends."""
    return Workspace(df.sparkSession, create_scratch_folder(df.sparkSession)).store(df)


def hash_to_unit_interval(key: str) -> Column:
    """Hash the ``key`` column to a deterministic pseudorandom value between 0 and 1."""
    return xxhash64(key) / 2.0**64 + 0.5


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by the hash of ``key``, so the result is independent of input partitioning."""
    key_hash = hash_to_unit_interval(key)
    return (
        df.filter(key_hash * df.count() <= 2 * max_rows)
        .orderBy(key_hash)
        .limit(max_rows)
    )
