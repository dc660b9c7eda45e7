import random

import pytest
import xxhash
from pyspark.sql.functions import lit

from spokehouse.llm import fingerprints
from spokehouse.llm.fingerprints import (
    containment,
    containment_in_corpus,
    merge_sketches_by,
    resemblance,
    sketch_documents,
)
from tests.builders import make_df, values
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose, split_words


def reference_sketch(text: str | None, fraction: float) -> list[int]:
    words = split_words(text and text.lower())
    hashes = set()
    for start in range(max(len(words) - 4, bool(words))):
        shingle_hash = 42
        for word in words[start : start + 5]:
            shingle_hash = xxhash.xxh64_intdigest(word.encode(), shingle_hash)
        hashes.add(shingle_hash >> 1)
    return sorted(
        shingle_hash for shingle_hash in hashes if shingle_hash < fraction * 2**63
    )


@pytest.mark.parametrize("fraction", [1 / 8, 1])
def test_sketch_contains_all_shingle_hashes_below_threshold(spark, capsys, fraction):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "A b C d e",
        "la " * 99,
        prose(rng, 300),
        prose(rng, 50_000),
    ] * 2
    docs_df = make_df(
        spark,
        "doc_id long, text string, sketch string",
        [(None, text, "old") for text in texts],
    )
    sketches_df = sketch_documents(docs_df, fraction=fraction)
    assert [row.sketch for row in sketches_df.collect()] == [
        reference_sketch(text, fraction) for text in texts
    ]
    sketches_df.explain(extended=True)
    assert "Python" not in capsys.readouterr().out


def test_containment_detects_excerpt_despite_low_resemblance(spark):
    rng = random.Random(1)
    chapter = prose(rng, 2000)
    overlapping_text = f"{chapter} {prose(rng, 2000)}"
    book = f"{prose(rng, 99_000)} {chapter}"
    texts_df = make_df(spark, "part string, book string", [(overlapping_text, book)])
    sketches_df = texts_df.select(
        fingerprints.sketch("part").alias("part"),
        fingerprints.sketch("book").alias("book"),
    )
    merged_sketch = fingerprints.merge_sketches("part", "book")
    estimates = sketches_df.select(
        containment("part", "book"),
        resemblance("part", "book"),
        containment("part", merged_sketch),
    ).first()
    assert estimates == pytest.approx((1 / 2, 2 / 103, 1), rel=0.2)


def test_empty_sketches_have_full_resemblance_and_null_containment(spark):
    empty = fingerprints.sketch(lit(""))
    non_empty = lit([1, 255])
    metrics = (
        resemblance(empty, empty),
        resemblance(empty, non_empty),
        containment(empty, non_empty),
    )
    row = (
        spark.range(1)
        .select(
            *metrics,
            fingerprints.sketch_to_hex(empty),
            fingerprints.sketch_to_hex(non_empty),
        )
        .first()
    )
    assert row == (1.0, 0.0, None, "", "0" * 15 + "1" + "0" * 14 + "FF")


def test_fingerprints_distinguish_short_texts_and_downsample_to_sketches(spark):
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, *(prose(rng, 6) for _ in range(20)), prose(rng, 3000)]
    fingerprints_df = make_df(spark, "text string", zip(texts)).select(
        fingerprints.fingerprint("text").alias("hashes")
    )
    rows = fingerprints_df.select(
        "hashes",
        fingerprints.downsample_hashes("hashes"),
        fingerprints.downsample_hashes("hashes", 1 / 64),
    ).collect()
    for text, (hashes, sketch, coarse_sketch) in zip(texts, rows, strict=True):
        assert (sketch, coarse_sketch) == (
            reference_sketch(text, 1 / 8),
            reference_sketch(text, 1 / 64),
        )
        assert hashes == (sketch or reference_sketch(text, 1)[:1])
    assert len({tuple(row.hashes) for row in rows if row.hashes}) == sum(
        bool(split_words(text)) for text in texts
    )


def test_merged_sketches_estimate_containment_in_corpus(spark):
    rng = random.Random(2)
    first_text, second_text, unseen_text = (prose(rng, 1500) for _ in range(3))
    corpus_df = sketch_documents(
        make_documents(spark, {1: first_text, 2: second_text, 3: first_text, 4: None})
    )
    assert values(merge_sketches_by(corpus_df), "hash") == sorted(
        reference_sketch(first_text, 1 / 8) + reference_sketch(second_text, 1 / 8)
    )

    queries_df = sketch_documents(
        make_documents(
            spark,
            {7: f"{first_text} {second_text} {unseen_text}", 8: unseen_text, 9: ""},
        )
    )
    containment_by_id = dict(
        values(containment_in_corpus(queries_df, corpus_df), "doc_id", "containment")
    )
    assert containment_by_id == {7: pytest.approx(2 / 3, abs=0.06), 8: 0, 9: None}
    assert containment_in_corpus(queries_df.limit(0), corpus_df).collect() == []
