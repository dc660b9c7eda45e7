"""Reader for a folder of Parquet tables exported from a live deployment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokehouse import schemas
from spokehouse.domains import DOMAINS, Domain
from spokehouse.operators.batch import Batch
from spokehouse.session import configure_session
from spokehouse.warehouse import Warehouse


class Extract:
    """Read-only access to an extract's raw tables, landed lines and other tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = folder.rstrip("/")

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    @property
    def landing(self) -> str:
        return self.path("landing_lines")

    def raw(self, domain: Domain) -> DataFrame:
        return self._read(f"raw_{domain.name}", schemas.raw(domain))

    def batch(self, domain: Domain) -> Batch:
        """Return the domain's entire raw table as a single batch."""
        return Batch(domain, self.raw(domain))

    def landed_lines(self) -> DataFrame:
        return self._read("landing_lines", schemas.LANDED_LINES)

    def load_ledger(self) -> DataFrame:
        return self._read("load_ledger", schemas.LOAD_LEDGER)

    def audit_log(self) -> DataFrame:
        return self._read("audit_log", schemas.AUDIT_LOG)

    def holidays(self) -> DataFrame:
        return self._read("holidays", schemas.HOLIDAYS)

    def dock_readings(self) -> DataFrame:
        return self._read("dock_readings", schemas.DOCK_READINGS)

    def legacy_star(self) -> dict[Domain, DataFrame]:
        """Read the legacy dimension and fact tables, keyed by domain."""
        table_names = {domain: schemas.curated_table_name(domain) for domain in DOMAINS}
        return {
            domain: self._read(f"legacy_{name}", schemas.LEGACY[name])
            for domain, name in table_names.items()
        }

    def warehouse(self, with_ledger: bool = False) -> Warehouse:
        """Create a scratch warehouse that uses this extract as its raw layer.

        Without the load ledger, all raw rows are treated as pending.
        """
        existing_paths = {
            f"raw/{domain.name}": self.path(f"raw_{domain.name}") for domain in DOMAINS
        }
        if with_ledger:
            existing_paths["raw/load_ledger"] = self.path("load_ledger")
        return Warehouse.scratch(self.spark, existing_paths)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))
