"""Approximate nearest neighbour search by inner product, over learned partitions.

A router is fitted on a bounded sample and assigns each vector to one partition. Oversized partitions are split by
child routers, so the partition count grows with the table. A query probes its most probable partitions, whose vectors
are then scored exactly. The probe count is calibrated by running a brute-force search for a sample of the queries
and choosing the smallest count that reaches the target recall.

Input tables have an integer ``vec_id`` and an ``embedding``. Vectors are ignored if they are null or all zero, contain
null or non-finite values, or do not have the most common length. Rows with a null id are dropped, and the rest are
deduplicated by id, keeping the greatest vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, pmod, sequence

from spokehouse.llm.documents import deduplicate_by_key
from spokehouse.llm.router import Router, fit_router
from spokehouse.llm.runtime import (
    bounded_sample,
    prepare_workers,
    stored,
    hash_to_unit_interval,
)

SAMPLE_SIZE = 16_384
SAMPLE_PER_PARTITION = 128
PARTITION_SIZE = 50_000
RECALL = 0.96
RECALL_QUERIES = 256
CELL_VALUES = 4_000_000

_BLOCK_SCORES = 1 << 20
_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "partition": pa.int32(),
    }
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double, partition int"


@dataclass(frozen=True)
class VectorIndex:
    """Holds the valid vectors with their assigned ``partition``, the fitted router and the partition sizes."""

    vectors: DataFrame
    router: Router
    sizes: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.router.dimensions


def build_index(
    vectors: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    partition_size: int = PARTITION_SIZE,
) -> VectorIndex:
    """Build a partitioned index, fitting each router on at most ``sample_size`` vectors.

    A router has one partition per ``SAMPLE_PER_PARTITION`` distinct vectors in its sample. Top-level partitions with
    more than ``partition_size`` vectors are split once more, targeting that size.
    """
    prepare_workers(vectors.sparkSession)
    vectors = _filter_valid_vectors(vectors)
    dimensions = vectors.selectExpr("mode(size(embedding), true)").first()[0] or 1
    vectors = vectors.filter(F.size("embedding") == dimensions)
    index = _assign_partitions(
        vectors,
        _fit_router_on_sample(
            bounded_sample(vectors, "vec_id", sample_size).toArrow(), dimensions
        ),
    )
    if index.sizes.max() <= partition_size:
        return index
    return _assign_partitions(
        index.vectors,
        replace(
            index.router,
            children=_fit_child_routers(index, sample_size, partition_size),
        ),
    )


def recall_by_probes(
    index: VectorIndex, queries: DataFrame, k: int, recall_queries: int = RECALL_QUERIES
) -> np.ndarray:
    """Measure recall@k on at most ``recall_queries`` queries. Element n - 1 is the recall with n probes."""
    return _recall_by_probes(
        index, _filter_valid_queries(index, queries), k, recall_queries
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = RECALL,
    recall_queries: int = RECALL_QUERIES,
    cell_values: int = CELL_VALUES,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A query never matches its own id. Scores are double-precision inner products, with ties broken by the smaller id.
    ``cell_values`` bounds the task size and does not affect the result.
    """
    queries = stored(_filter_valid_queries(index, queries))
    num_probes = (
        int(
            np.searchsorted(
                _recall_by_probes(index, queries, k, recall_queries), recall
            )
        )
        + 1
    )
    routed = stored(
        queries.withColumn("probed", _select_probe_partitions(index, num_probes, k + 1))
    )
    query_probes = routed.select(
        "vec_id", "embedding", explode("probed").alias("partition")
    )
    query_groups, vector_groups = (
        df.groupBy("partition", "lane", "query_lane")
        for df in replicate_to_cells(index, query_probes, cell_values)
    )
    cells = query_groups.cogroup(vector_groups)
    find_nearest = partial(_find_nearest_neighbours, k=k, dimensions=index.dimensions)
    matches = cells.applyInArrow(
        lambda left, right: pa.Table.from_batches(
            find_nearest(left, right), _RESULT_ARROW_SCHEMA
        ),
        _RESULT_SCHEMA,
    )
    return _rank_top_k(matches, k).select("query_id", "rank", "vec_id", "score")


def replicate_to_cells(
    index: VectorIndex, query_probes: DataFrame, cell_values: int
) -> tuple[DataFrame, DataFrame]:
    """Salt and replicate queries and vectors so that each query-vector pair in a partition shares exactly one cell.

    Both sides are hashed into buckets of about ``cell_values`` values, and a cell pairs a vector bucket (``lane``)
    with a query bucket (``query_lane``). This spreads a skewed partition over many tasks. Each vector is replicated
    once per query bucket in its partition, so vectors in unprobed partitions are dropped.
    """

    def num_buckets(sizes: np.ndarray) -> Column:
        return lit(np.ceil(sizes * index.dimensions / cell_values).astype(np.int32))[
            col("partition")
        ]

    bucket_counts = {
        "lane": num_buckets(index.sizes),
        "query_lane": num_buckets(_partition_sizes(query_probes, len(index.sizes))),
    }

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        df = df.filter(bucket_counts[replica_col] > 0).withColumn(
            salt_col, pmod(F.hash("vec_id"), bucket_counts[salt_col])
        )
        return df.withColumn(
            replica_col, explode(sequence(lit(0), bucket_counts[replica_col] - 1))
        )

    return salt_and_replicate(query_probes, "query_lane", "lane"), salt_and_replicate(
        index.vectors, "lane", "query_lane"
    )


def _fit_router_on_sample(
    sample: pa.Table, dimensions: int, max_levels: float = math.inf
) -> Router:
    unique_vectors = np.unique(_to_matrix(sample["embedding"], dimensions), axis=0)
    return fit_router(
        unique_vectors,
        min(
            max_levels,
            round(math.log2(max(1, len(unique_vectors) / SAMPLE_PER_PARTITION))),
        ),
    )


def _assign_partitions(vectors: DataFrame, router: Router) -> VectorIndex:
    def predict_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(router.partition(_to_matrix(embeddings, router.dimensions)))

    vectors = stored(
        vectors.withColumn(
            "partition", arrow_udf(predict_partition, "int")("embedding")
        )
    )
    return VectorIndex(vectors, router, _partition_sizes(vectors, router.partitions))


def _fit_child_routers(
    index: VectorIndex, sample_size: int, partition_size: int
) -> dict[int, Router]:
    """Fit a child router for each oversized partition in parallel tasks, each on a sample of that partition."""
    sizes, dimensions = index.sizes, index.dimensions

    def fit_child(sample: pa.Table) -> pa.Table:
        partition_id = sample["partition"][0].as_py()
        levels = math.ceil(math.log2(sizes[partition_id] / partition_size))
        child = _fit_router_on_sample(
            sample.sort_by("draw").slice(0, sample_size), dimensions, levels
        )
        return pa.table(
            {
                "part": [partition_id],
                "weights": [child.weights.tobytes()],
                "bias": [child.bias.tobytes()],
            }
        )

    size = lit(sizes)[col("partition")]
    with_sample_key = index.vectors.withColumn("draw", hash_to_unit_interval("vec_id"))
    samples = with_sample_key.filter(
        (size > partition_size) & (col("draw") * size <= sample_size)
    ).groupBy("partition")
    return {
        partition_id: Router(
            np.frombuffer(weights).reshape(dimensions, -1), np.frombuffer(bias)
        )
        for partition_id, weights, bias in samples.applyInArrow(
            fit_child, "part long, weights binary, bias binary"
        ).collect()
    }


def _partition_sizes(df: DataFrame, num_partitions: int) -> np.ndarray:
    sizes = dict(df.groupBy("partition").count().collect())
    return np.array(
        [sizes.get(partition_id, 0) for partition_id in range(num_partitions)]
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = (
        "forall(embedding, value -> value IS NOT NULL AND abs(value) < double('inf'))"
    )
    vectors = deduplicate_by_key(
        vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding"),
        "vec_id",
        "embedding",
    )
    return vectors.filter(f"{all_finite} AND exists(embedding, value -> value != 0)")


def _filter_valid_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    return _filter_valid_vectors(queries).filter(
        F.size("embedding") == index.dimensions
    )


def _recall_by_probes(
    index: VectorIndex, queries: DataFrame, k: int, recall_queries: int
) -> np.ndarray:
    sample = bounded_sample(queries, "vec_id", recall_queries).toArrow()
    find_nearest = partial(
        _find_nearest_neighbours, sample, k=k, dimensions=index.dimensions
    )
    matches = index.vectors.mapInArrow(
        lambda batches: (result for batch in batches for result in find_nearest(batch)),
        _RESULT_SCHEMA,
    )
    ground_truth = _rank_top_k(matches, k).toArrow()
    if not len(ground_truth):
        return np.ones(len(index.sizes))
    partition_ranks = np.argsort(
        index.router.ranking(_to_matrix(sample["embedding"], index.dimensions)), axis=1
    )
    probe_ranks = partition_ranks[
        pc.index_in(ground_truth["query_id"], sample["vec_id"]).to_numpy(),
        ground_truth["partition"].to_numpy(),
    ]
    return np.cumsum(np.bincount(probe_ranks, minlength=len(index.sizes))) / len(
        ground_truth
    )


def _select_probe_partitions(
    index: VectorIndex, num_probes: int, min_vectors: int
) -> Column:
    """Select each query's top ``num_probes`` partitions, adding more until they contain at least ``min_vectors``."""
    router = index.router
    sizes = index.sizes
    dimensions = index.dimensions

    def route(embeddings: pa.Array) -> pa.Array:
        query_matrix = _to_matrix(embeddings, dimensions)
        batch_size = max(1, _BLOCK_SCORES // len(sizes))
        probe_lists = []
        for start in range(0, len(query_matrix), batch_size):
            rankings = router.ranking(query_matrix[start : start + batch_size])
            probe_counts = np.maximum(
                num_probes,
                (np.cumsum(sizes[rankings], axis=1) < min_vectors).sum(axis=1) + 1,
            )
            probe_lists += [
                ranking[:count].copy()
                for ranking, count in zip(rankings, probe_counts, strict=True)
            ]
        return pa.array(probe_lists, pa.list_(pa.int32()))

    return arrow_udf(route, "array<int>")("embedding")


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return matches.selectExpr("*", rank).filter(col("rank") <= k)


def _find_nearest_neighbours(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int, dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` candidates for each query.

    Matrix multiplication can round scores of identical vectors differently, so it only selects a shortlist, with a
    tolerance for that error. The shortlist is rescored term by term, so identical vectors score equally in every task.
    """
    if not len(candidates):
        return
    query_matrix = _to_matrix(queries["embedding"], dimensions)
    candidate_matrix = _to_matrix(candidates["embedding"], dimensions)
    query_ids, candidate_ids, partitions = map(
        np.asarray, (queries["vec_id"], candidates["vec_id"], candidates["partition"])
    )
    tolerance = (
        1e-12
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(candidate_matrix, axis=1).max()
    )
    batch_size = max(1, _BLOCK_SCORES // len(candidate_matrix))
    shortlist_size = min(k + 1, len(candidate_matrix))
    for start in range(0, len(query_matrix), batch_size):
        approx_scores = query_matrix[start : start + batch_size] @ candidate_matrix.T
        cutoff = (
            np.partition(approx_scores, -shortlist_size, axis=1)[:, -shortlist_size]
            - tolerance[start : start + batch_size]
        )
        query_idx, candidate_idx = np.nonzero(
            (approx_scores >= cutoff[:, None])
            & (query_ids[start : start + batch_size, None] != candidate_ids)
        )
        query_idx += start
        scores = sum(
            query_matrix[query_idx, dim] * candidate_matrix[candidate_idx, dim]
            for dim in range(dimensions)
        )
        order = np.lexsort((candidate_ids[candidate_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        columns = [
            query_ids[query_idx[top_k]],
            candidate_ids[candidate_idx[top_k]],
            scores[top_k],
            partitions[candidate_idx[top_k]],
        ]
        yield pa.record_batch(columns, schema=_RESULT_ARROW_SCHEMA)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(embeddings), np.float64).reshape(-1, dimensions)
