import random

import pytest

from spokehouse.llm.quality import (
    THRESHOLD,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tests.builders import make_df, values
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, junk, prose


def make_labels(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows)


@pytest.fixture(scope="module")
def training_set(spark):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
    texts = {
        doc_id: (prose if label else junk)(rng, rng.randint(20, 300))
        for doc_id, label in labels
    }
    edge_case_labels = [*labels[:9], (400, 1), (7, None), (None, 0)]
    return make_documents(spark, texts | {400: None}), make_labels(
        spark, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(training_set):
    return fit_quality_model(*training_set, examples_per_class=80)


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(1)
    texts = {
        doc_id: (prose if doc_id % 2 else junk)(rng, rng.randint(30, 3000))
        for doc_id in range(100)
    }
    assert values(
        drop_low_quality(make_documents(spark, texts), model), "doc_id"
    ) == list(range(1, 100, 2))


def test_long_text_is_scored_beyond_its_prefix(model):
    rng = random.Random(2)
    good_text = prose(rng, 5000).encode()
    bad_text = junk(rng, 100_000).encode()
    assert (
        model.scores([good_text])[0]
        > THRESHOLD
        > model.scores([good_text + bad_text])[0]
    )


def test_footer_correlated_with_low_quality_does_not_reject_good_text(spark):
    rng = random.Random(3)
    footer = prose(rng, 60)
    labels = [(doc_id, doc_id % 2) for doc_id in range(300)]
    texts = {
        n: (prose if label else junk)(rng, 150)
        + f"\n{footer}" * (not label or n % 5 == 0)
        for n, label in labels
    }
    model = fit_quality_model(make_documents(spark, texts), make_labels(spark, labels))
    assert model.scores([f"{prose(rng, 10)}\n{footer}".encode()])[0] > THRESHOLD


def test_model_is_independent_of_partitioning(training_set, model):
    docs, labels = training_set
    assert (
        fit_quality_model(
            docs.repartition(5), labels.repartition(2), examples_per_class=80
        )
        == model
    )


def test_scores_edge_case_and_duplicate_rows(spark, model):
    docs = make_df(
        spark,
        "doc_id long, text string, score string",
        [(None, text, "own") for text in EDGE_CASE_TEXTS * 2],
    )
    scores = values(score_quality(docs, model), "text", "score")
    assert len(scores) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""] > THRESHOLD
    assert set(values(drop_low_quality(docs, model), "score")) == {"own"}
    assert score_quality(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_score_is_constant_without_examples_of_both_classes(spark, labels, score):
    model = fit_quality_model(
        make_documents(spark, {1: "a", 2: "b c"}), make_labels(spark, labels)
    )
    assert model.scores([b"", b"anything"]) == pytest.approx([score, score])
