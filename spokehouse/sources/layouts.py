"""Table layouts for write patterns beyond appends: upserts, partition overwrites, history tables and daily logs."""

from __future__ import annotations

import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructField, StructType

from spokehouse.functions.times import date_key, utc_now
from spokehouse.sources.table import APPEND, OVERWRITE, UPSERT, Commit, Table

# Flags the rows in an upsert that replace an existing row.
IS_UPDATE = "_is_update"


class KeyedTable(Table):
    """A merge-on-read table with one row per ``key``. Writes store only changed rows; reads drop superseded ones."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        super().__init__(spark, path, schema)
        self.key = key

    def upsert(self, rows: DataFrame, **metric_exprs: str) -> dict[str, int]:
        """Upsert ``rows``. Those flagged with ``IS_UPDATE`` replace the existing row with the same key.

        Key matching is null-safe. Returns the same metrics as ``append``, plus the ``updated`` row count.
        """

        def get_commit_kind(metrics: dict[str, int]) -> str | None:
            return UPSERT if metrics["updated"] else APPEND if metrics["rows"] else None

        return self._write(
            rows,
            {"updated": f"count_if({IS_UPDATE})", **metric_exprs},
            None,
            get_commit_kind,
            hidden=[IS_UPDATE],
        )

    def _rows(self, folders: Sequence[str]) -> DataFrame:
        df = self._scan(folders)
        commit_number_expr = "bigint(substring_index(commit, '-', 1))"
        if upsert_folders := [
            folder for folder in folders[1:] if Commit.of(folder).kind == UPSERT
        ]:
            updates_df = self._scan(
                upsert_folders, StructField(IS_UPDATE, BooleanType())
            ).where(IS_UPDATE)
            updates_df = updates_df.selectExpr(
                f"{self.key} AS _key", f"{commit_number_expr} AS _number"
            )
            df = df.join(
                updates_df,
                expr(f"{self.key} <=> _key AND {commit_number_expr} < _number"),
                "left_anti",
            )
        return df.selectExpr(*self.schema.names)


class PartitionedTable(Table):
    """A copy-on-write table partitioned by ``column``. Updates rewrite whole partitions, so reads need no join."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, column: str):
        super().__init__(spark, path, schema)
        self.column = column
        self.partition_by = [column]

    def overwrite(
        self,
        rows: DataFrame,
        partition_values: Iterable[object],
        based_on: int | None = None,
    ) -> int:
        """Overwrite the partitions in ``partition_values`` with ``rows``, emptying any that receive no rows.

        If ``rows`` was read from this table, pass that commit number as ``based_on`` to fail on a concurrent write.
        """
        with self.folder.staging() as staging_dir:
            metrics = self._stage(rows, staging_dir, {}, self.schema.names)
            for value in partition_values:
                self.folder.make(f"{staging_dir}/{self.column}={value}")
            self._publish(staging_dir, OVERWRITE, None, based_on)
        return metrics["rows"]

    def latest(self) -> DataFrame:
        """Read the partition whose name sorts last, without opening files in other partitions."""
        live_folders, _ = self._partitions()
        latest_partition = max(map(_partition_name, live_folders), default=None)
        return self._rows(
            [
                folder
                for folder in live_folders
                if _partition_name(folder) == latest_partition
            ]
        )

    def last_insert(self) -> int:
        """Return a commit number to read from (inclusive) to find the last inserted rows, or 0 for an empty table."""
        commits = sorted(map(Commit.of, self._live_folders()))
        return max(
            (
                commit.number
                for commit in commits
                if commit.kind != OVERWRITE or commit == commits[0]
            ),
            default=0,
        )

    def superseded_folders(self) -> list[str]:
        commit_dirs = set(super().superseded_folders())
        partition_dirs = [f"{self.path}/{folder}" for folder in self._partitions()[1]]
        return sorted(
            commit_dirs
            | {
                path
                for path in partition_dirs
                if path.rpartition("/")[0] not in commit_dirs
            }
        )

    def _live_folders(self) -> list[str]:
        """Return the folders to read.

        A commit with no overwritten partitions is returned as a single folder, because fewer paths are faster to list.
        """
        live, overwritten = self._partitions()
        partial_commits = set(map(Commit.of, overwritten))
        return sorted(
            {
                (
                    path
                    if Commit.of(path) in partial_commits
                    else Commit.of(path).folder_name
                )
                for path in live
            }
        )

    def _partitions(self) -> tuple[list[str], list[str]]:
        """Return the partition folders of the live commits as ``(live, overwritten)``."""
        commits = set(self.live_commits())
        folders = [
            folder
            for folder in self.folder.glob(f"commit=*/{self.column}=*")
            if Commit.of(folder) in commits
        ]
        last_overwrites = self._last_overwrites(commits, folders)
        live = [
            path
            for path in folders
            if Commit.of(path).number >= last_overwrites.get(_partition_name(path), 0)
        ]
        return live, sorted(set(folders) - set(live))

    def _last_overwrites(
        self, commits: Iterable[Commit], folders: Sequence[str]
    ) -> dict[str, int]:
        return {
            _partition_name(name): commit.number
            for name in folders
            if (commit := Commit.of(name)).kind == OVERWRITE
        }


class HistoryTable(PartitionedTable):
    """A history table whose boolean ``column`` flags open (current) rows. Closed rows are immutable.

    Open rows have their own partition, so the cost of reading them does not grow with the history.
    """

    def advance(
        self,
        rows: DataFrame,
        based_on: int,
        label: str | None = None,
        change_filter: str = "true",
        **metric_exprs: str,
    ) -> dict[str, int]:
        """Write ``rows``, which must contain all currently open rows and those closed since commit ``based_on``.

        Returns the same metrics as ``append``, plus ``changes``, the number of rows matching ``change_filter``.
        If none match, the table's data is left unchanged.
        """
        metric_exprs = {"changes": f"count_if({change_filter})", **metric_exprs}
        return self._write(
            rows,
            metric_exprs,
            label,
            lambda m: OVERWRITE if m["changes"] else None,
            (),
            based_on,
        )

    def _last_overwrites(
        self, commits: Iterable[Commit], folders: Sequence[str]
    ) -> dict[str, int]:
        return {
            f"{self.column}=true": commit.number
            for commit in sorted(commits)
            if commit.kind == OVERWRITE
        }


class DailyLog(Table):
    """A log partitioned by day, with one small file per entry until ``gather`` compacts past days into a commit."""

    def add(
        self, entry: Mapping[str, object], name: str, first_tried: date | None = None
    ) -> None:
        """Write an entry, unless one with the same ``name`` was written on or after ``first_tried``.

        Runs on the driver without listing any folders, so it succeeds even when no executors are available.
        """
        today = utc_now().date()
        days = [
            today - timedelta(days_ago)
            for days_ago in range(max((today - (first_tried or today)).days, 0) + 1)
        ]
        candidate_paths = [f"day={date_key(day)}/{name}.parquet" for day in days]
        if any(map(self.folder.exists, candidate_paths)):
            return
        buffer = io.BytesIO()
        pq.write_table(
            pa.Table.from_pylist([entry], to_arrow_schema(self.schema)), buffer
        )
        with self.folder.staging() as staging_file:
            self.folder.write(staging_file, buffer.getvalue())
            self.folder.make(f"day={date_key(today)}")
            self.folder.rename(staging_file, candidate_paths[0])

    def read(self) -> DataFrame:
        days, compacted_df = self._ungathered_days(), super().read()
        return compacted_df.unionByName(self._entries(days)) if days else compacted_df

    def gather(self, before: date) -> int:
        """Compact the entries from days earlier than ``before`` into one commit and return the entry count."""
        days = [day for day in self._ungathered_days() if day < date_key(before)]
        return (
            self.append(self._entries(days).hint("rebalance"), f"days@{days[-1]}")[
                "rows"
            ]
            if days
            else 0
        )

    def superseded_folders(self) -> list[str]:
        compacted_days = sorted(set(self._days()) - set(self._ungathered_days()))
        return super().superseded_folders() + [
            f"{self.path}/day={day}" for day in compacted_days
        ]

    def _days(self) -> list[int]:
        return [
            int(folder.removeprefix("day=")) for folder in self.folder.glob("day=*")
        ]

    def _ungathered_days(self) -> list[int]:
        last_compacted_day = self.covers("days") or 0
        return [day for day in self._days() if day > last_compacted_day]

    def _entries(self, days: Sequence[int]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/day={day}" for day in days]
        )


def _partition_name(folder: str) -> str:
    return folder.rpartition("/")[2]
