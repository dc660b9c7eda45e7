import numpy as np
import pytest

from spokehouse.llm.neighbours import (
    build_index,
    replicate_to_cells,
    recall_by_probes,
    search,
)
from spokehouse.llm.router import partition_graph, build_neighbour_graph
from tests.builders import make_df, values


def make_embeddings(spark, rows):
    return make_df(spark, "vec_id long, embedding array<double>", rows)


def clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(40, 16))[rng.integers(40, size=count)] + 0.4 * rng.normal(
        size=(count, 16)
    )


def test_graph_partitions_are_balanced_and_colocate_most_neighbours():
    vectors = clustered_vectors(2001)
    neighbours = build_neighbour_graph(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    )
    partition_ids = partition_graph(neighbours, 3, np.random.default_rng(0))
    assert set(np.bincount(partition_ids)) == {250, 251}
    assert (partition_ids[neighbours] == partition_ids[:, None]).mean() > 0.85


def test_few_probes_reach_high_recall_on_clustered_vectors(spark):
    vectors_df = make_embeddings(spark, enumerate(clustered_vectors(4000).tolist()))
    index = build_index(vectors_df, sample_size=2048)
    assert (len(index.sizes), index.sizes.sum()) == (16, 4000)
    assert recall_by_probes(index, vectors_df, k=10)[3] > 0.9


def test_splitting_large_partitions_preserves_recall(spark):
    matrix = clustered_vectors(6000)
    vectors_df = make_embeddings(spark, enumerate(matrix.tolist()))
    index = build_index(vectors_df, sample_size=1024, partition_size=200)
    assert len(index.router.children) == 8 and len(index.sizes) >= 32
    assert index.sizes.sum() == 6000 and index.sizes.max() < 400

    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert recall_by_probes(index, queries_df, k=10)[len(index.sizes) // 5] > 0.9
    scores = matrix[::20] @ matrix.T
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    ground_truth = {
        (20 * row, vec_id)
        for row, nearest_ids in enumerate(np.argsort(-scores)[:, :10])
        for vec_id in nearest_ids
    }
    assert len(
        ground_truth
        & set(values(search(index, queries_df, k=10), "query_id", "vec_id"))
    ) >= 0.9 * len(ground_truth)


def test_large_partition_of_identical_vectors_is_not_split(spark):
    index = build_index(
        make_embeddings(spark, enumerate([[1.0, 2.0]] * 500)), partition_size=100
    )
    assert index.sizes.tolist() == [500]


def test_search_maintains_recall_with_varying_norms_and_duplicate_skew(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.3, (3000, 1))
    matrix[::3] = 2 * matrix[0]
    vectors_df = make_embeddings(spark, enumerate(matrix.tolist()))
    index = build_index(vectors_df, sample_size=1500)
    results_df = search(
        index,
        vectors_df.filter("vec_id % 10 = 0"),
        k=10,
        recall_queries=100,
        cell_values=5000,
    )
    rows = values(results_df, "query_id", "rank", "vec_id", "score")

    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in range(0, 3000, 10) for rank in range(1, 11)
    ]
    assert [row[3] for row in rows] == pytest.approx(
        [matrix[row[0]] @ matrix[row[2]] for row in rows], rel=1e-12
    )
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    ground_truth = set()
    for query_id in range(0, 3000, 10):
        nearest_ids = np.argsort(
            -(matrix * matrix[query_id]).sum(axis=1), kind="stable"
        )
        ground_truth |= {
            (query_id, vec_id) for vec_id in nearest_ids[nearest_ids != query_id][:10]
        }
    assert len(ground_truth & {(row[0], row[2]) for row in rows}) >= 0.9 * len(
        ground_truth
    )


def test_vectors_are_replicated_only_for_queries_in_same_partition(spark):
    vectors_df = make_embeddings(spark, enumerate(clustered_vectors(1000).tolist()))
    index = build_index(vectors_df)
    _, replicated_df = replicate_to_cells(
        index,
        vectors_df.selectExpr("*", "int(vec_id < 50) AS partition"),
        cell_values=100 * 16,
    )
    assert dict(replicated_df.groupBy("partition").count().collect()) == {
        0: 10 * index.sizes[0],
        1: index.sizes[1],
    }


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (1, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = make_embeddings(
        spark, rows + list(enumerate(invalid_vectors, start=10))
    ).selectExpr("*", "'own' AS partition")
    results_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id >= 10"), k=5
    )
    assert sorted(results_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_results_without_other_vectors(spark, rows):
    vectors_df = make_embeddings(spark, rows)
    assert search(build_index(vectors_df), vectors_df, k=3).collect() == []
