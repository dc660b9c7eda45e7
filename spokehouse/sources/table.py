"""Parquet tables with atomic writes.

Overwriting a folder in place loses data if the job fails midway. Instead, each write goes to a hidden staging folder
and is committed by a single rename to ``commit=<number>-<kind>-<label>``. Readers never see a partial write, and a
DataFrame keeps reading the snapshot it was created from, even if lost partitions are recomputed after later writes.
"""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from spokehouse.sources.folder import Folder
from spokehouse.sources.parquet import write_with_metrics

APPEND = "append"
UPSERT = "upsert"
OVERWRITE = "overwrite"
REPLACE = "replace"


class Commit(NamedTuple):
    number: int
    kind: str
    label: str

    @classmethod
    def of(cls, folder: str) -> Commit:
        """Parse the commit from a folder path relative to the table root."""
        number, kind, label = (
            folder.partition("/")[0].removeprefix("commit=").split("-", 2)
        )
        return cls(int(number), kind, label)

    @property
    def position(self) -> tuple[str, int] | None:
        """The source and its high-water mark if the label is ``<source>@<number>``, otherwise None."""
        source, separator, number = self.label.rpartition("@")
        return (source, int(number)) if separator else None

    @property
    def folder_name(self) -> str:
        return f"commit={self.number:010d}-{self.kind}-{self.label}"


class ConcurrentWrite(RuntimeError):
    """Raised when a table has changed since the commit that a write was based on."""


class Table:
    """A Parquet table with an explicit schema. ``existing`` is an optional path to initial data, read in place."""

    partition_by: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        existing: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.existing = existing
        self._publishing = threading.Lock()

    @property
    def name(self) -> str:
        """The table name as it appears in the audit log: ``LAYER.TABLE``."""
        return ".".join(self.path.split("/")[-2:]).upper()

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def commits(self) -> list[Commit]:
        return [Commit.of(name) for name in self.folder.glob("commit=*")]

    def live_commits(self) -> list[Commit]:
        """Return the latest ``REPLACE`` commit and all later commits, or every commit if there is no ``REPLACE``."""
        commits = self.commits()
        base = [commit for commit in commits if commit.kind == REPLACE][-1:]
        return base + [
            commit for commit in commits if not base or commit.number > base[0].number
        ]

    def head(self) -> int:
        """Return the latest commit number, or 0 if the table has no commits."""
        return max((commit.number for commit in self.commits()), default=0)

    def position_label(self) -> str:
        """Return a label for a downstream commit that records this table's current head as its high-water mark."""
        return f"{self.name}@{self.head()}"

    def covers(self, source: str) -> int | None:
        """Return the latest high-water mark recorded for ``source``, if any.

        It is stored in the commit label, so data and progress are committed atomically.
        """
        return dict(
            commit.position for commit in self.commits() if commit.position
        ).get(source)

    def read(self, after: int | None = None, until: float = math.inf) -> DataFrame:
        """Read the table, optionally limited to commit numbers in the range ``(after, until]``."""
        folders = [
            folder
            for folder in self._live_folders()
            if (after or 0) < Commit.of(folder).number <= until
        ]
        if self.existing is None or after is not None:
            return self._rows(folders)
        existing_df = self.spark.read.schema(self.schema).parquet(self.existing)
        return existing_df.unionByName(self._rows(folders)) if folders else existing_df

    def stream(self) -> DataFrame:
        """Read an append-only table as a stream of whole commits, adding each row's commit number as ``_commit``."""
        if self.existing:
            raise ValueError(
                f"{self.name} starts from existing data, which a stream of its commits would leave out"
            )
        self.folder.make()
        df = self.spark.readStream.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )
        return df.selectExpr(
            "*",
            r"bigint(regexp_extract(_metadata.file_path, r'.*/commit=(\d+)')) AS _commit",
        )

    def append(
        self, rows: DataFrame, label: str | None = None, **metric_exprs: str
    ) -> dict[str, int]:
        """Append rows and return the row count (``rows``) and the value of each SQL aggregate in ``metric_exprs``."""
        return self._write(
            rows,
            metric_exprs,
            label,
            kind_of=lambda metrics: APPEND if metrics["rows"] else None,
        )

    def replace(self, rows: DataFrame, label: str | None = None) -> dict[str, int]:
        """Replace the entire contents of the table with ``rows``."""
        if self.existing:
            raise ValueError(
                f"{self.name} starts from existing data, which cannot be replaced"
            )
        return self._write(rows, {}, label, kind_of=lambda _: REPLACE)

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> int:
        """Compact all current commits into one and return its row count.

        The compacted commit reuses the number of the last commit read. Concurrent writes therefore still apply on
        top of it, and incremental readers that have reached that commit see no new data.
        """
        head = self.head()
        with self.folder.staging() as staging_dir:
            metrics = self._stage(
                transform(self.read(after=0, until=head)),
                staging_dir,
                {},
                self.schema.names,
            )
            self.folder.rename(
                staging_dir, Commit(head, REPLACE, uuid.uuid4().hex[:12]).folder_name
            )
        return metrics["rows"]

    @contextmanager
    def set_aside(
        self, rows: DataFrame, **metric_exprs: str
    ) -> Iterator[tuple[DataFrame, dict[str, int]]]:
        """Materialize ``rows`` in a staging folder for reuse during a write to this table.

        Yields the staged DataFrame and the same metrics as ``append``. The staged data is not committed and is
        deleted when the context exits.
        """
        with self.folder.staging() as staging_dir:
            metrics = write_with_metrics(
                rows, f"{self.path}/{staging_dir}/rows", metric_exprs
            )
            yield self.spark.read.schema(rows.schema).parquet(
                f"{self.path}/{staging_dir}/rows"
            ), metrics

    def superseded_folders(self) -> list[str]:
        """Return the folders a retention policy can expire: those not needed for new reads or progress tracking."""
        commits = self.commits()
        live = self.live_commits()
        latest_by_source = {
            commit.position[0]: commit for commit in commits if commit.position
        }
        # Retain these even when empty: a REPLACE commit supersedes earlier commits, and the last commit is the head.
        marker_commits = [commit for commit in live if commit.kind == REPLACE] + live[
            -1:
        ]
        retained_commits = {
            *map(Commit.of, self._live_folders()),
            *latest_by_source.values(),
            *marker_commits,
        }
        return [
            f"{self.path}/{commit.folder_name}"
            for commit in commits
            if commit not in retained_commits
        ]

    def _live_folders(self) -> list[str]:
        return [commit.folder_name for commit in self.live_commits()]

    def _rows(self, folders: Sequence[str]) -> DataFrame:
        return self._scan(folders).selectExpr(*self.schema.names)

    def _scan(self, folders: Sequence[str], *hidden: StructField) -> DataFrame:
        schema = StructType(
            [*self.schema, *hidden, StructField("commit", StringType())]
        )
        if not folders:
            # Unlike a scan of zero files, LIMIT 0 is a known empty relation, so Catalyst can eliminate joins with it.
            null_columns = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in schema
            ]
            return self.spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _write(
        self,
        rows: DataFrame,
        metric_exprs: Mapping[str, str],
        label: str | None,
        kind_of: Callable[[dict[str, int]], str | None],
        hidden: Sequence[str] = (),
        based_on: int | None = None,
    ) -> dict[str, int]:
        """Stage and commit ``rows``, using ``kind_of`` to choose the commit kind from the write metrics.

        If it returns None, the rows are discarded and the label, if any, is recorded in an empty commit.
        """
        with self.folder.staging() as staging_dir:
            metrics = self._stage(
                rows, staging_dir, metric_exprs, [*self.schema.names, *hidden]
            )
            if kind := kind_of(metrics):
                self._publish(staging_dir, kind, label, based_on)
            elif label:
                self.folder.make(f"{staging_dir}/nothing")
                self._publish(f"{staging_dir}/nothing", APPEND, label, based_on)
        return metrics

    def _stage(
        self,
        rows: DataFrame,
        staging_dir: str,
        metric_exprs: Mapping[str, str],
        columns: Sequence[str],
    ) -> dict:
        return write_with_metrics(
            rows, f"{self.path}/{staging_dir}", metric_exprs, columns, self.partition_by
        )

    def _publish(
        self, staging_dir: str, kind: str, label: str | None, based_on: int | None
    ) -> None:
        with self._publishing:
            head = self.head()
            if based_on not in (None, head):
                raise ConcurrentWrite(
                    f"{self.name} went from commit {based_on} to {head} during this write"
                )
            self.folder.rename(
                staging_dir,
                Commit(head + 1, kind, label or uuid.uuid4().hex[:12]).folder_name,
            )
