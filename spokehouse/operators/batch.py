"""Batches and their profiles, which let jobs skip empty batches, prune scans and handle hot keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from spokehouse.domains import Domain, ForeignKey, get_foreign_keys
from spokehouse.operators.frames import union_all

# A key is hot if it accounts for this fraction of a batch or this many rows, whichever is smaller.
HOT_KEY_FRACTION = 0.01
HOT_KEY_MIN_ROWS = 1_000_000
MAX_HOT_IDS = 1000
# In a join, a hot key gets one salt bucket per ``HOT_KEY_MIN_ROWS`` rows, and at least this many buckets.
MIN_SALT_BUCKETS = 32

# Hot keys are detected from a sample. They affect only how work is partitioned, never the results.
SAMPLE_FRACTION = 0.01
MIN_SAMPLE_COUNT = 5

_EPOCH = datetime.fromtimestamp(0, UTC)


@dataclass(frozen=True)
class BatchProfile:
    """A batch's row count, load time range and, per id column, the salt bucket count for each hot key's hash.

    ``has_unlisted_hot_ids`` is true if there were more than ``MAX_HOT_IDS`` hot keys.
    """

    rows: int = 0
    first_load: datetime = _EPOCH
    last_load: datetime = _EPOCH
    hot_ids: Mapping[str, Mapping[int, int]] = field(default_factory=dict)
    has_unlisted_hot_ids: bool = False

    def is_hot_sql(self, column: str) -> str | None:
        """Return a SQL predicate matching the listed hot keys in ``column``, or ``None`` if it has none."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.hot_ids.get(column, ()))
        return f"xxhash64({column}) IN ({hashes})" if hashes else None

    def lanes_sql(self, column: str) -> str:
        """Return a SQL expression for the salt bucket count of the key in ``column``.

        If the hot key list was truncated, every unlisted key gets the smallest listed bucket count.
        """
        bucket_counts = [
            buckets
            for buckets_by_hash in self.hot_ids.values()
            for buckets in buckets_by_hash.values()
        ]
        default = str(
            min(bucket_counts, default=MIN_SALT_BUCKETS)
            if self.has_unlisted_hot_ids
            else 1
        )
        pairs = ", ".join(
            f"{key_hash}L, {buckets}"
            for key_hash, buckets in self.hot_ids.get(column, {}).items()
        )
        return (
            f"if({self.is_hot_sql(column)}, map({pairs})[xxhash64({column})], {default})"
            if pairs
            else default
        )


def measure(
    rows: DataFrame, id_columns: Sequence[str], load_time: str = "_loaded_at"
) -> BatchProfile:
    """Profile ``rows`` in a single job that reads only the given columns. Null is treated as a regular key."""
    hashes = ", ".join(f"'{column}', xxhash64({column})" for column in id_columns)
    sample_df = rows.select(*id_columns).sample(fraction=SAMPLE_FRACTION, seed=0)
    sample_df = sample_df.selectExpr(
        f"stack({len(id_columns)}, {hashes}) AS (id_column, id_hash)"
    )
    # The unsampled rows form one extra group with the batch totals. It is the largest, so it sorts first.
    groups = (
        union_all([sample_df, rows.selectExpr(f"unix_micros({load_time}) AS loaded")])
        .groupBy("id_column", "id_hash")
        .agg(
            expr("count(*) AS size"),
            expr("min(loaded) AS first"),
            expr("max(loaded) AS last"),
        )
        .filter(f"id_column IS NULL OR size >= {MIN_SAMPLE_COUNT}")
        .orderBy(desc("size"), "id_column")
        .take(MAX_HOT_IDS + 2)
    )
    if not groups:
        return BatchProfile()
    totals, *key_groups = groups
    hot_keys = [
        group
        for group in key_groups
        if group.size / SAMPLE_FRACTION
        >= min(HOT_KEY_FRACTION * totals.size, HOT_KEY_MIN_ROWS)
    ]
    salt_buckets: dict[str, dict[int, int]] = {column: {} for column in id_columns}
    for group in hot_keys[:MAX_HOT_IDS]:
        salt_buckets[group.id_column][group.id_hash] = max(
            MIN_SALT_BUCKETS, math.ceil(group.size / SAMPLE_FRACTION / HOT_KEY_MIN_ROWS)
        )
    return BatchProfile(
        rows=totals.size,
        first_load=_EPOCH + timedelta(microseconds=totals.first),
        last_load=_EPOCH + timedelta(microseconds=totals.last),
        hot_ids=salt_buckets,
        has_unlisted_hot_ids=len(hot_keys) > MAX_HOT_IDS,
    )


class Batch:
    """Rows of one domain that are processed together. ``links`` are the foreign keys they will be joined on."""

    def __init__(
        self,
        domain: Domain,
        rows: DataFrame,
        links: Sequence[ForeignKey] = (),
        profile: BatchProfile | None = None,
    ):
        self.domain = domain
        self.rows = rows
        self.links = links
        # The latest row per id and load, cast and validated. Set while several jobs share it.
        self.judged: DataFrame | None = None
        self._profile = profile

    @classmethod
    def with_links(cls, domain: Domain, rows: DataFrame) -> Batch:
        """Create a batch that will be joined to every dimension its domain references."""
        return cls(domain, rows, get_foreign_keys(domain))

    @property
    def profile(self) -> BatchProfile:
        return self.measured()._profile

    def measured(self) -> Batch:
        """Compute the profile eagerly instead of on first access, and return this batch."""
        if self._profile is None:
            self._profile = measure(
                self.rows,
                [self.domain.id, *[foreign_key.id for foreign_key in self.links]],
            )
        return self

    def ids(self, foreign_key: ForeignKey | None = None) -> DataFrame:
        """Select the batch's ids, or ``foreign_key`` aliased to the dimension's id column. May contain duplicates."""
        return self.rows.selectExpr(
            f"{foreign_key.id} AS {foreign_key.dimension.id}"
            if foreign_key
            else self.domain.id
        )
