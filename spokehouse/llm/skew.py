"""Salted joins between a DataFrame with skewed keys and its per-key aggregates.

Adaptive query execution cannot split such a join, because the aggregated side keeps its aggregation's partitioning.
The aggregation already counts every key, so hot keys can be identified exactly and salted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    isnull,
    pmod,
    when,
    xxhash64,
)

# Keep salt buckets smaller than a partition, so that a few hashing to the same partition do not cause skew.
_SALT_BUCKETS_PER_PARTITION = 8


class HotKeys:
    """Join keys too frequent for a single task, identified from a materialized table of row counts per ``key``.

    Each key gets salt buckets in proportion to its share of all rows. There are therefore fewer hot keys than eight
    times the shuffle partition count, regardless of table size, so they can be broadcast.
    """

    def __init__(self, counts: DataFrame, key: str, count_col: str):
        num_buckets = _SALT_BUCKETS_PER_PARTITION * int(
            counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        bucket_size = (counts.agg(F.sum(count_col)).first()[0] or 0) // num_buckets + 1
        hot_keys = counts.filter(col(count_col) > bucket_size)
        self._hot = broadcast(
            hot_keys.select(
                col(key).alias("_hot"),
                ceil(col(count_col) / bucket_size).alias("_lanes"),
            )
        )

    def join(
        self, left: DataFrame, right: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join on ``key``, salting hot keys in ``left`` and replicating their ``right`` rows per salt."""

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            with_bucket_counts = df.join(
                self._hot, col(key).eqNullSafe(col("_hot")), "left"
            )
            return with_bucket_counts.withColumn("_lane", salt).drop("_hot", "_lanes")

        row_salt = when(isnull("_lanes"), 0).otherwise(
            pmod(xxhash64(*left.columns), "_lanes")
        )
        all_salts = expr("explode(sequence(0L, coalesce(_lanes, 1) - 1))")
        return (
            add_salt(left, row_salt)
            .join(add_salt(right, all_salts), [key, "_lane"], how)
            .drop("_lane")
        )
