"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., "Maglev", 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards take turns claiming their
first free slot. Shards are therefore balanced to within one slot, and few slots are reassigned when a shard is added
or removed. The table has a fixed size, so it can be broadcast, and assigning a row takes one hash and one lookup.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1 << 22


def build_lookup_table(
    shards: int | Mapping[int, float], table_size: int = TABLE_SIZE
) -> list[int]:
    """Build the slot-to-shard lookup table. ``shards`` is a shard count or a mapping from shard id to weight.

    Keep ``table_size`` constant when shards change. Use about 100 times the shard count to keep imbalance within 1%.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not weights or min(weights.values()) <= 0:
        raise ValueError(
            "there must be at least one shard, and weights must be positive"
        )
    if not len(weights) <= table_size <= MAX_TABLE_SIZE or not _is_prime(table_size):
        raise ValueError(
            f"table_size must be a prime from the number of shards up to {MAX_TABLE_SIZE}"
        )

    # The table size is prime, so every stride visits every slot.
    next_slot = {
        shard: xxhash.xxh64_intdigest(str(shard).encode(), 0) % table_size
        for shard in weights
    }
    stride = {
        shard: xxhash.xxh64_intdigest(str(shard).encode(), 1) % (table_size - 1) + 1
        for shard in weights
    }
    shard_heap = sorted((1 / weight, shard, 1) for shard, weight in weights.items())
    table: list = [None] * table_size
    for _ in range(table_size):
        _, shard, turn = shard_heap[0]
        while table[next_slot[shard]] is not None:
            next_slot[shard] = (next_slot[shard] + stride[shard]) % table_size
        table[next_slot[shard]] = shard
        heapq.heapreplace(shard_heap, ((turn + 1) / weights[shard], shard, turn + 1))
    return table


def assign_shards(
    df: DataFrame,
    shards: int | Mapping[int, float],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns without a shuffle.

    The assignment depends only on ``key`` cast to a string. Rows with the same key, including null, share a shard.
    """
    table = build_lookup_table(shards, table_size)
    lookup = pa.table(
        {
            "slot": pa.array(range(table_size), pa.int32()),
            "shard": pa.array(table, pa.int32()),
        }
    )
    lookup = broadcast(df.sparkSession.createDataFrame(lookup))
    hashed_df = df.withColumn(
        "slot", pmod(xxhash64(col(key).cast("string")), lit(table_size)).cast("int")
    )
    return (
        hashed_df.drop("shard")
        .join(lookup, hashed_df["slot"] == lookup["slot"])
        .drop(lookup["slot"])
    )


def write_shards(
    df: DataFrame,
    path: str,
    shards: int | Mapping[int, float],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new ``path`` and return the ``rows`` and ``files`` counts for each
    non-empty shard. Large shards are split across multiple tasks and files."""
    sharded_df = assign_shards(df, shards, key, table_size)
    sharded_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", key
    ).write.partitionBy("shard").parquet(path)
    written_df = df.sparkSession.read.schema("slot int, shard int").parquet(path)
    rows_per_file = written_df.groupBy("shard", col("_metadata.file_path")).count()
    return rows_per_file.groupBy("shard").agg(
        F.sum("count").alias("rows"), count("*").alias("files")
    )


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
