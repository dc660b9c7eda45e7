"""Readers for the landing area, where source systems drop their files.

The landing area is a folder of text files or, if its path ends in ``.parquet``, an archive of such a folder with one
row per line. Both are read as numbered lines: ``file_path``, ``upload_id``, ``line_no``, ``arrived_at``, ``line``.

Source systems may overwrite files, so an upload is identified by its path, arrival time and version. The version is
the file size or, in an archive, the optional ``version`` column.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    substr,
)

from spokehouse import schemas
from spokehouse.session import configure_session
from spokehouse.sources.folder import Folder

FILES_PER_LOAD = 10_000

_MIN_SPLITS = "spark.sql.files.minPartitionNum"
_UPLOAD_ID = (
    "md5(concat_ws('|', file_path, unix_micros(arrived_at), version)) AS upload_id"
)


class Landing(ABC):
    """Base class for landing area readers. Files that do not end in one of ``suffixes`` may be skipped."""

    def __init__(self, spark: SparkSession, path: str, suffixes: Sequence[str]):
        self.spark = configure_session(spark)
        self.path = path.rstrip("/")
        self.endings = tuple(suffixes)

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return all landed lines, each exactly once."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return a stream that emits a micro-batch whenever there may be new uploads, starting with existing ones."""

    @abstractmethod
    def new_lines(
        self, loaded: DataFrame, batch: DataFrame | None = None
    ) -> Iterator[DataFrame]:
        """Yield the lines whose ``upload_id`` is not in ``loaded``, never splitting an upload across DataFrames.

        Streaming callers pass their micro-batch as ``batch``, which may reduce the data scanned.
        """

    def unreadable_files(self) -> list[str]:
        """Return the files that should be loaded but that Spark skips."""
        return []


class LandingArchive(Landing):
    """Reader for a Parquet archive of landed lines, which may contain exact duplicates of a file."""

    def lines(self) -> DataFrame:
        return self._once(
            self.spark.read.schema(schemas.ARCHIVED_LINES).parquet(
                self.path, recursiveFileLookup=True
            )
        )

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(schemas.ARCHIVED_LINES).parquet(
            self.path, recursiveFileLookup=True
        )

    def new_lines(
        self, loaded: DataFrame, batch: DataFrame | None = None
    ) -> Iterator[DataFrame]:
        yield (self.lines() if batch is None else self._once(batch)).join(
            loaded, "upload_id", "left_anti"
        )

    @staticmethod
    def _once(lines_df: DataFrame) -> DataFrame:
        return lines_df.distinct().selectExpr("* EXCEPT (version)", _UPLOAD_ID)


class LandingFolder(Landing):
    """Recursive reader for a folder of UTF-8 text files. A file's modification time is its arrival time."""

    def lines(self) -> DataFrame:
        return self._numbered(self._load("text", self._roots()))

    def stream(self) -> DataFrame:
        """Return a rate stream that emits one row per trigger.

        Spark's file source tracks files by path only, so it would miss overwritten files.
        """
        return self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )

    def new_lines(
        self, loaded: DataFrame, batch: DataFrame | None = None
    ) -> Iterator[DataFrame]:
        """Detect new uploads from file metadata and load them oldest first, up to ``FILES_PER_LOAD`` at a time."""
        files_df = self._with_origin(
            self._load("binaryFile", self._roots()), col("path")
        )
        new_files_df = (
            files_df.join(loaded, "upload_id", "left_anti")
            .orderBy("arrived_at", "path")
            .select("path")
        )
        for files in batched(new_files_df.toLocalIterator(), FILES_PER_LOAD):
            yield self._numbered(self._load("text", [file.path for file in files]))

    def unreadable_files(self) -> list[str]:
        hidden_paths = filter(_is_hidden, Folder(self.spark, self.path).walk())
        return [name for name in hidden_paths if name.endswith(self.endings)]

    def _roots(self) -> list[str]:
        """Return the landing folder and its hidden subfolders, which Spark reads only when passed explicitly."""
        subfolders = {
            name.rpartition("/")[0] for name in Folder(self.spark, self.path).walk()
        }
        return [
            self.path,
            *(f"{self.path}/{name}" for name in sorted(subfolders) if _is_hidden(name)),
        ]

    def _load(self, kind: str, paths: Sequence[str]) -> DataFrame:
        escaped_paths = [re.sub(r"([*?\[\]{}\\])", r"\\\1", path) for path in paths]
        glob_filter = f"*{{{','.join(self.endings)}}}"
        return self.spark.read.load(
            escaped_paths, kind, pathGlobFilter=glob_filter, recursiveFileLookup=True
        )

    def _numbered(self, text: DataFrame) -> DataFrame:
        """Assign line numbers without shuffling a whole file into one partition.

        A large file is read as multiple blocks, and the lines within a block get consecutive IDs, so a running total
        of line counts gives each block's offset. The IDs are deterministic because every scan of the same file
        listing produces the same splits.
        """
        _pin_file_splits(self.spark)
        lines_df = self._with_origin(
            text, col("_metadata.file_block_start").alias("block"), col("value")
        )
        lines_df = lines_df.withColumn("serial", monotonically_increasing_id())
        preceding_window = (
            Window.partitionBy("file_path")
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        preceding_line_count = coalesce(F.sum("lines").over(preceding_window), lit(0))
        block_offsets_df = (
            lines_df.groupBy("file_path", "block")
            .agg(F.min("serial").alias("first_serial"), count("*").alias("lines"))
            .select(
                "file_path",
                "block",
                (preceding_line_count + 1 - col("first_serial")).alias("shift"),
            )
        )
        return lines_df.join(block_offsets_df, ["file_path", "block"]).selectExpr(
            "file_path",
            "upload_id",
            "serial + shift AS line_no",
            "arrived_at",
            "value AS line",
        )

    def _with_origin(self, rows: DataFrame, *columns: Column) -> DataFrame:
        # _metadata.file_path is a URI, where "+" is literal. Escape it so url_decode does not turn it into a space.
        path = expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
        return rows.select(
            substr(
                path, lit(len(Folder(self.spark, self.path).qualified_path) + 2)
            ).alias("file_path"),
            col("_metadata.file_modification_time").alias("arrived_at"),
            col("_metadata.file_size").alias("version"),
            *columns,
        ).selectExpr("*", _UPLOAD_ID)


def _pin_file_splits(spark: SparkSession) -> None:
    """Pin the minimum number of scan partitions to keep file splits deterministic.

    The default depends on the cores currently available, so losing an executor would change the splits between scans.
    """
    if spark.conf.get(_MIN_SPLITS) is None:
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.conf.set(
            _MIN_SPLITS, max(spark.sparkContext.defaultParallelism, shuffle_partitions)
        )


def _is_hidden(path: str) -> bool:
    """Return whether Spark's file listing treats the last path component as hidden."""
    name = path.rpartition("/")[2]
    is_summary = name.startswith(("_metadata", "_common_metadata"))
    return (
        name.startswith(".")
        or name.startswith("_")
        and "=" not in name
        and not is_summary
    )


def open_landing(
    spark: SparkSession, path: str, suffixes: Sequence[str] = ("",)
) -> Landing:
    reader_cls = (
        LandingArchive if path.rstrip("/").endswith(".parquet") else LandingFolder
    )
    return reader_cls(spark, path, suffixes)
