"""Star schema interface for snapshots, reports and models, backed by warehouse tables or replayed from raw rows."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spokehouse.domains import RENTALS, Dimension, Domain, ForeignKey
from spokehouse.functions.times import timestamp_literal_sql
from spokehouse.operators.batch import Batch, BatchProfile, measure
from spokehouse.operators.calendar import build_calendar
from spokehouse.operators.days import load_days
from spokehouse.operators.facts import build_facts, roll_up_totals, aggregate_totals
from spokehouse.operators.frames import union_all
from spokehouse.operators.joins import join_as_of
from spokehouse.operators.keys import generate_surrogate_key
from spokehouse.operators.scd2 import build_versions
from spokehouse.operators.validation import get_first_valid_updates, get_valid_updates
from spokehouse.sources.table import APPEND, Table
from spokehouse.warehouse import Warehouse

# Fact columns that the warehouse's all-time totals are grouped by.
TOTALS_GROUP_COLUMNS = ("channel", "plan_type", "is_flagged", "anomaly_rules_hit")


class StarSchema(ABC):
    """Three SCD2 dimensions, a calendar dimension and the rental facts."""

    spark: SparkSession

    @abstractmethod
    def versions(self, dimension: Dimension) -> DataFrame:
        """Return all versions of a dimension, current and closed."""

    @abstractmethod
    def facts(self, *columns: str) -> DataFrame:
        """Return all facts with at least the given columns."""

    @abstractmethod
    def tied_at(self, foreign_key: ForeignKey) -> str:
        """Return the name of the fact column holding a timestamp at which the referenced version was current.

        A fact references an id's current version if and only if that timestamp is at or after its ``effective_from``.
        """

    @abstractmethod
    def profile(self, foreign_keys: Iterable[ForeignKey]) -> BatchProfile:
        """Return the hot key statistics needed to join the facts on these foreign keys."""

    def current(self, dimension: Dimension) -> DataFrame:
        return self.versions(dimension).filter("is_current")

    def calendar(self) -> DataFrame:
        return build_calendar(self.spark)

    def totals(self, *group_by: str) -> DataFrame:
        """Return all-time rental counts and revenue, grouped by a subset of ``TOTALS_GROUP_COLUMNS``."""
        return aggregate_totals(self.facts("price", *group_by), group_by)

    def facts_as_of(
        self,
        time_column: str,
        columns: Sequence[str],
        attributes: Mapping[ForeignKey, Sequence[str]],
    ) -> DataFrame:
        """Return the given fact columns, followed by dimension ``attributes`` as of each fact's ``time_column``."""
        facts = self.facts(
            RENTALS.id, time_column, *columns, *[fk.id for fk in attributes]
        )
        versions = {
            fk.id: self.versions(fk.dimension).selectExpr(
                f"{fk.dimension.id} AS {fk.id}",
                "effective_from",
                "effective_to",
                *attribute_exprs,
            )
            for fk, attribute_exprs in attributes.items()
        }
        joined = join_as_of(facts, versions, time_column, self.profile(attributes))
        return joined.selectExpr(*columns, *joined.columns[len(facts.columns) :])


class StoredStarSchema(StarSchema):
    """Star schema backed by a warehouse's curated tables."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.warehouse = warehouse

    def versions(self, dimension: Dimension) -> DataFrame:
        return self.warehouse.curated[dimension.domain].read()

    def facts(self, *columns: str) -> DataFrame:
        return self.warehouse.facts.read()

    def tied_at(self, foreign_key: ForeignKey) -> str:
        return foreign_key.version_start

    def profile(self, foreign_keys: Iterable[ForeignKey]) -> BatchProfile:
        return measure(
            self.warehouse.facts.read(),
            [fk.id for fk in foreign_keys],
            load_time="_curated_at",
        )

    def calendar(self) -> DataFrame:
        return (
            self.warehouse.calendar.read()
            if self.warehouse.calendar.head()
            else super().calendar()
        )


class LiveStarSchema(StoredStarSchema):
    """Current, unfiltered and unmasked view of the curated tables, so stored totals can replace a full fact scan."""

    def totals(self, *group_by: str) -> DataFrame:
        """Add newly appended facts to the stored totals, falling back to a full scan if older facts were changed."""
        facts = self.warehouse.facts
        stored_totals = self.warehouse.rental_totals
        watermark = stored_totals.covers(facts.name)
        if watermark is None or any(
            commit.kind != APPEND
            for commit in facts.live_commits()
            if commit.number > watermark
        ):
            return super().totals(*group_by)
        return roll_up_totals(
            union_all(
                [
                    stored_totals.read(),
                    aggregate_totals(facts.read(after=watermark), group_by),
                ]
            ),
            group_by,
        )


class PointInTimeStarSchema(StoredStarSchema):
    """View of the curated tables that excludes versions and facts added at or after ``cutoff``."""

    def __init__(self, warehouse: Warehouse, cutoff: datetime):
        super().__init__(warehouse)
        self._cutoff = timestamp_literal_sql(cutoff)

    def versions(self, dimension: Dimension) -> DataFrame:
        effective_to = expr(f"if(effective_to < {self._cutoff}, effective_to, NULL)")
        visible_versions = (
            super().versions(dimension).filter(f"effective_from < {self._cutoff}")
        )
        return visible_versions.withColumns(
            {"effective_to": effective_to, "is_current": effective_to.isNull()}
        )

    def facts(self, *columns: str) -> DataFrame:
        return super().facts(*columns).filter(f"_curated_at < {self._cutoff}")


class ReplayedStarSchema(StarSchema):
    """Star schema derived on demand from raw batches, equivalent to curating them one load at a time.

    Facts have no surrogate keys. Dimension surrogate keys are only valid within a single result, unless the
    dimension is provided in ``stored_tables``.
    """

    def __init__(
        self,
        spark: SparkSession,
        batches: Iterable[Batch],
        stored_tables: Mapping[Domain, Table] | None = None,
    ):
        self.spark = spark
        self.stored = stored_tables or {}
        self.batches = {batch.domain: batch for batch in batches}

    def versions(self, dimension: Dimension) -> DataFrame:
        if dimension.domain in self.stored:
            return self.stored[dimension.domain].read()
        versions = build_versions(
            get_valid_updates(self.batches[dimension.domain]), dimension
        )
        return versions.withColumn(
            dimension.surrogate_key, generate_surrogate_key(dimension.surrogate_key)
        )

    def facts(self, *columns: str) -> DataFrame:
        return build_facts(get_first_valid_updates(self.batches[RENTALS], columns))

    def tied_at(self, foreign_key: ForeignKey) -> str:
        return "_curated_at"

    def profile(self, foreign_keys: Iterable[ForeignKey]) -> BatchProfile:
        return measure(self.batches[RENTALS].rows, [fk.id for fk in foreign_keys])

    def load_days(self) -> list[date]:
        """Return the distinct load dates across all batches."""
        return load_days(batch.rows for batch in self.batches.values())

    def last_load_day(self) -> date | None:
        profiles = [batch.profile for batch in self.batches.values()]
        return max(
            (profile.last_load.date() for profile in profiles if profile.rows),
            default=None,
        )
