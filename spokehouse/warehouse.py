"""Warehouse table definitions, grouped by layer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from spokehouse import schemas
from spokehouse.domains import DIMENSIONS, DOMAINS, RENTALS
from spokehouse.session import configure_session
from spokehouse.sources.layouts import (
    DailyLog,
    HistoryTable,
    KeyedTable,
    PartitionedTable,
)
from spokehouse.sources.scratch import create_scratch_folder
from spokehouse.sources.table import Table


class Warehouse:
    """The raw, validated, curated and analytics tables under ``root``. All state is stored in that directory.

    ``existing`` registers external Parquet data as the initial rows of append-only tables, without copying
    it. Its keys are table paths such as ``raw/rentals``, ``raw/load_ledger`` or ``analytics/audit_log``.
    """

    def __init__(
        self, spark: SparkSession, root: str, existing: Mapping[str, str] | None = None
    ):
        self.spark = configure_session(spark)
        self.root = root.rstrip("/")
        self.tables: dict[str, Table] = {}
        existing = dict(existing or {})

        def add_table[T: Table](
            table_cls: type[T], name: str, schema: StructType, *layout_columns: str
        ) -> T:
            table_args = layout_columns or [existing.pop(name, None)]
            self.tables[name] = table = table_cls(
                spark, f"{self.root}/{name}", schema, *table_args
            )
            return table

        self.raw = {
            domain: add_table(Table, f"raw/{domain.name}", schemas.raw(domain))
            for domain in DOMAINS
        }
        self.loaded_files = add_table(Table, "raw/loaded_files", schemas.LOADED_FILES)
        self.rejects = add_table(Table, "raw/rejects", schemas.REJECTS)
        self.ledger = add_table(Table, "raw/load_ledger", schemas.LOAD_LEDGER)

        self.validated = {
            domain: add_table(
                KeyedTable,
                f"validated/{domain.name}",
                schemas.validated(domain),
                domain.id,
            )
            for domain in DOMAINS
        }

        self.dimensions = {
            domain: add_table(
                HistoryTable,
                f"curated/{dimension.name}",
                schemas.versions(dimension),
                "is_current",
            )
            for domain, dimension in DIMENSIONS.items()
        }
        self.facts = add_table(
            PartitionedTable, "curated/fact_rental", schemas.FACT_RENTAL, "start_month"
        )
        self.curated = {**self.dimensions, RENTALS: self.facts}
        self.rental_totals = add_table(
            Table, "curated/rental_totals", schemas.RENTAL_TOTALS
        )
        self.calendar = add_table(Table, "curated/dim_date", schemas.DIM_DATE)

        self.snapshots = {
            name: add_table(
                PartitionedTable, f"analytics/{name}", schema, "snapshot_date"
            )
            for name, schema in schemas.SNAPSHOTS.items()
        }
        self.outages = add_table(
            HistoryTable, "analytics/station_outages", schemas.OUTAGES, "is_open"
        )
        self.audit_log = add_table(DailyLog, "analytics/audit_log", schemas.AUDIT_LOG)

        if existing:
            raise ValueError(
                f"not append-only tables of the warehouse: {', '.join(existing)}"
            )

    @classmethod
    def scratch(
        cls, spark: SparkSession, existing: Mapping[str, str] | None = None
    ) -> Warehouse:
        """Create a temporary warehouse in the shared checkpoint directory. It lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark), existing)

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/progress/{stream_name}"
