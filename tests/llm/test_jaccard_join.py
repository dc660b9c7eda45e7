import random
from fractions import Fraction

import pytest

from spokehouse.llm import jaccard_join
from spokehouse.llm.documents import split_by_id_bitmap
from spokehouse.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tests.builders import make_df, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    mutate_text,
    prose,
    split_words,
)


def classes_by_brute_force(
    texts: dict[int, str | None], shingle_words: int, threshold: str
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words, 0) + 1)
        } - {()}

    def is_similar(left: set, right: set) -> bool:
        return bool(left) and len(left & right) >= Fraction(threshold) * (
            len(left) + len(right) - len(left & right)
        )

    neighbours = {
        src: [
            dst
            for dst in shingles
            if dst != src and is_similar(shingles[src], shingles[dst])
        ]
        for src in shingles
    }
    component_ids = {}
    for root_id in sorted(shingles):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += neighbours[doc_id]
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], len(neighbours[doc_id]))
        for doc_id in sorted(shingles)
    ]


def near_duplicate_texts() -> dict[int, str | None]:
    """Generate exact duplicates, variants near the threshold, a chain of small edits and short low-vocabulary texts."""
    rng = random.Random(1)
    base_text = prose(rng, 150)
    long_text = prose(rng, 20_000)
    edit_chain = [prose(rng, 200)]
    for _ in range(40):
        edit_chain.append(mutate_text(rng, edit_chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        long_text,
        mutate_text(rng, long_text, 100),
        *edit_chain,
    ]
    texts += [base_text] * 10 + [
        mutate_text(rng, base_text, rng.randint(1, 6)) for _ in range(80)
    ]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 60))) for _ in range(150)]
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("length", "threshold", "sizes"),
    [(3, "0.9", {"counters": 64, "lane_shingles": 1500}), (5, "0.8", {})],
)
def test_clusters_and_link_counts_match_brute_force_across_tile_and_counter_sizes(
    spark, length, threshold, sizes
):
    texts = near_duplicate_texts()
    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts), length, float(threshold), **sizes
    )
    assert sorted(clusters_df.collect()) == classes_by_brute_force(
        texts, length, threshold
    )


def test_clusters_match_brute_force_when_large_buckets_skip_intra_cluster_pairs(spark):
    texts = near_duplicate_texts()
    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts),
        3,
        0.9,
        counters=64,
        lane_shingles=300,
        count_links=False,
    )
    assert sorted(clusters_df.collect()) == [
        row[:3] for row in classes_by_brute_force(texts, 3, "0.9")
    ]


def test_dense_cluster_is_connected_with_two_edges_per_document(spark, monkeypatch):
    rng = random.Random(2)
    edge_counts = []
    original_connected_components = jaccard_join.connected_components
    base_text = prose(rng, 100)
    docs_df = make_documents(
        spark, {doc_id: f"{base_text} ending{doc_id}" for doc_id in range(600)}
    )

    def spy_connected_components(nodes, edges):
        edge_counts.append(edges.count())
        return original_connected_components(nodes, edges)

    monkeypatch.setattr(jaccard_join, "connected_components", spy_connected_components)
    clusters_df = cluster_near_duplicates(
        docs_df, lane_shingles=2000, count_links=False
    )
    assert values(clusters_df, "component_id") == [0] * 600
    assert max(edge_counts) == 2 * 600


def test_group_members_are_verified_individually_and_threshold_is_inclusive(spark):
    rare_words = "r1 r2 r3 r4 r5 r6 r7"
    common_words = "a b c d e"
    texts = {
        1: f"{rare_words} a b",
        2: f"{rare_words} a c",
        3: f"{rare_words} d e",
    } | dict.fromkeys(range(4, 10), common_words)
    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts), shingle_words=1, threshold=0.8
    ).filter("doc_id <= 4")
    assert values(clusters_df, "doc_id", "component_id", "n_links") == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 0),
        (4, 4, 5),
    ]


def test_deduplication_keeps_lowest_id_per_cluster_and_preserves_columns(spark):
    rows = [
        (2, "a b", 9),
        (1, "A  b", 8),
        (1, "A  b", 8),
        (3, None, None),
        (4, None, 1),
        (None, "c", 0),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, "doc_id long, text string, component_id int", rows)
    )
    assert sorted(deduplicated_df.collect()) == [
        (1, "A  b", 8),
        (3, None, None),
        (4, None, 1),
    ]


def test_empty_input_has_no_clusters_and_zero_threshold_is_rejected(spark):
    assert cluster_near_duplicates(make_documents(spark, {})).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(make_documents(spark, {}), threshold=0)


@pytest.mark.parametrize(("words", "most_suspects"), [(1 << 19, 105), (1, 1000)])
def test_bitmap_prefilter_prunes_join_input_without_false_negatives(
    spark, words, most_suspects
):
    docs_df = spark.range(-500, 500).selectExpr("int(id) AS doc_id", "'text' AS text")
    candidates, non_candidates = split_by_id_bitmap(
        docs_df, spark.range(-500, 500, 10), words
    )
    assert candidates.columns == non_candidates.columns == docs_df.columns
    candidates = values(candidates, "doc_id")
    non_candidates = values(non_candidates, "doc_id")
    assert (
        set(range(-500, 500, 10)) <= set(candidates)
        and len(candidates) <= most_suspects
    )
    assert sorted(candidates + non_candidates) == list(range(-500, 500))
