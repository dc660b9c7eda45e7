import random

import pytest

from spokehouse.llm import substring_dedup
from spokehouse.llm.substring_dedup import (
    deduplicate_substrings,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from tests.builders import make_df, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    mutate_text,
    prose,
    split_words,
)


def covered_by_brute_force(
    texts: dict[int, str | None], window: int
) -> set[tuple[int, int]]:
    covered, seen_ngrams = set(), set()
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        starts = [start for start, ngram in enumerate(ngrams) if ngram in seen_ngrams]
        covered |= {
            (doc_id, start + offset) for start in starts for offset in range(window)
        }
        seen_ngrams.update(ngrams)
    return covered


def overlapping_texts() -> dict[int, str | None]:
    """Return duplicates, near-duplicates and small-vocabulary texts where seeds match far more often than windows."""
    rng = random.Random(0)
    base_text = prose(rng, 120)
    long_text = prose(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        mutate_text(rng, long_text, 40),
        "la " * 500,
        "la " * 14,
        "la di " * 300,
        "di la " * 7,
    ]
    texts += [base_text] * 20 + [mutate_text(rng, base_text, 5) for _ in range(40)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(10, 90))) for _ in range(80)]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("window", "seed_words", "block_words"), [(13, 6, 3000), (5, 5, 10**6)]
)
def test_duplicate_spans_match_their_source_and_brute_force_coverage(
    spark, window, seed_words, block_words
):
    texts = overlapping_texts()
    words = {doc_id: split_words(text) for doc_id, text in texts.items()}
    spans = find_duplicate_spans(
        make_documents(spark, texts), window, seed_words, block_words
    ).collect()

    for doc_id, start, length, source_id, source_start in spans:
        assert source_id < doc_id and length >= window
        assert (
            words[doc_id][start : start + length]
            == words[source_id][source_start : source_start + length]
        )
    covered = {
        (span.doc_id, span.start + offset)
        for span in spans
        for offset in range(span.length)
    }
    assert covered == covered_by_brute_force(texts, window)


def test_removes_duplicates_across_span_boundaries_and_preserves_other_whitespace(
    spark,
):
    texts = {
        1: "a b c d",
        2: "c d e",
        3: " keep\tme a b c d e\n\nand  me ",
        4: "x y z x y z",
        5: "a b c",
        6: None,
    }
    deduplicated_df = remove_duplicate_spans(make_documents(spark, texts), min_words=3)
    assert values(deduplicated_df, "doc_id", "n_words", "n_removed", "text") == [
        (1, 4, 0, "a b c d"),
        (2, 3, 0, "c d e"),
        (3, 9, 5, " keep\tme and  me "),
        (4, 6, 0, "x y z x y z"),
        (5, 3, 3, ""),
        (6, 0, 0, None),
    ]


def test_deduplicates_doc_ids_and_preserves_extra_columns(spark):
    rows = [(1, "a b", 3, "own", 7)] * 2 + [
        (2, "a b c", 5, None, None),
        (2, "a", 1, "x", 0),
        (None, "a b", 3, "y", 0),
    ]
    docs = make_df(
        spark,
        "doc_id long, text string, n_chars long, spans string, `a.start` int",
        rows,
    )
    deduplicated_df = deduplicate_substrings(docs, min_words=2)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(deduplicated_df.collect()) == [
        (1, "a b", 3, "own", 7),
        (2, "c", 1, None, None),
    ]


def test_large_duplicate_group_does_not_skew_seeds_or_sources(spark):
    duplicate_docs = make_documents(
        spark, dict.fromkeys(range(300), prose(random.Random(0), 13))
    )
    (batch,) = (
        duplicate_docs.selectExpr("doc_id", "0 AS start", "text")
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    assert (
        len(substring_dedup._DedupPass(13, 6, 0)._seeds(batch)["seed"].unique()) == 300
    )
    source_ids = values(
        find_duplicate_spans(duplicate_docs, block_words=100), "source_doc_id"
    )
    assert len(source_ids) == 299 and max(map(source_ids.count, source_ids)) < 30


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(make_documents(spark, {})).collect() == []
