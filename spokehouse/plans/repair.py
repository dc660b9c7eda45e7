"""Migrate and repair an inconsistent legacy star schema. The source tables are never modified."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from spokehouse import schemas
from spokehouse.analytics.star import StoredStarSchema
from spokehouse.domains import DIMENSIONS, FOREIGN_KEYS, RENTALS, Domain
from spokehouse.operators.repair import (
    with_quarantine_reason,
    with_mended_keys,
    with_survivor_key,
    with_unbroken_history,
)
from spokehouse.plans.audit import StepCounts, Step, any_failed, audited
from spokehouse.session import run_concurrently
from spokehouse.sources.scratch import materialize
from spokehouse.sources.table import Table
from spokehouse.warehouse import Warehouse


class StarRepair:
    """Writes repaired ``legacy`` tables to the warehouse's ``repaired/`` and unrepairable rows to ``quarantine/``."""

    def __init__(self, warehouse: Warehouse, legacy: Mapping[Domain, DataFrame]):
        def build_tables(layer: str, *extra_fields: StructField) -> dict[Domain, Table]:
            paths = {
                domain: f"{warehouse.root}/{layer}/{schemas.curated_table_name(domain)}"
                for domain in legacy
            }
            return {
                d: Table(
                    warehouse.spark,
                    paths[d],
                    StructType([*legacy[d].schema, *extra_fields]),
                )
                for d in legacy
            }

        self.repaired = build_tables("repaired")
        self.quarantined = build_tables(
            "quarantine", StructField("reason", schemas.STRING)
        )
        self._warehouse = warehouse
        self._legacy = legacy
        self._survivors: dict[Domain, DataFrame] = {}

    def run(self) -> list[Step]:
        """Repair the dimensions, then the facts unless a dimension failed. A rerun overwrites the results.

        Versions and rentals are deduplicated, keeping the smallest surrogate key, and SCD2 histories are made
        contiguous. Foreign keys are remapped to the surviving version, or set to null if it is quarantined or
        missing. Date keys missing from the calendar are also set to null.
        """
        steps = run_concurrently(
            self._warehouse.spark,
            [partial(self._repair_dimension, domain) for domain in DIMENSIONS],
        )
        if any_failed(steps):
            return steps
        key_mappings = {
            fk.surrogate_key: self._survivors[fk.domain] for fk in FOREIGN_KEYS
        }
        key_mappings["date_sk"] = (
            StoredStarSchema(self._warehouse)
            .calendar()
            .selectExpr("date_sk AS key", "date_sk AS survivor")
        )
        return [
            *steps,
            self._repair(
                RENTALS,
                "rental_sk",
                [RENTALS.id],
                partial(with_mended_keys, survivors=key_mappings),
            ),
        ]

    def _repair_dimension(self, domain: Domain) -> Step:
        dimension = DIMENSIONS[domain]
        repair_fn = partial(with_unbroken_history, dimension=dimension)
        return self._repair(
            domain, dimension.surrogate_key, [dimension.id, "effective_from"], repair_fn
        )

    def _repair(
        self,
        domain: Domain,
        surrogate_key: str,
        natural_key: Sequence[str],
        repair_fn: Callable[..., DataFrame],
    ) -> Step:
        with audited(self._warehouse, self.repaired[domain], domain, "REPAIR") as step:
            df, _ = materialize(
                with_quarantine_reason(self._legacy[domain], surrogate_key, natural_key)
            )
            valid_df = with_survivor_key(
                df.filter("reason IS NULL"), surrogate_key, natural_key
            )
            self._survivors[domain] = valid_df.selectExpr(
                f"{surrogate_key} AS key", "survivor"
            )
            quarantined = self.quarantined[domain].replace(
                df.filter("reason IS NOT NULL")
            )["rows"]
            inserted = self.repaired[domain].replace(
                repair_fn(valid_df.filter(f"{surrogate_key} = survivor"))
            )["rows"]
            total = self._legacy[domain].count()
            step.report(
                StepCounts(
                    total,
                    inserted,
                    rows_skipped=total - inserted - quarantined,
                    dq_failures=quarantined,
                )
            )
        return step
