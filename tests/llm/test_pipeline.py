"""Test the corpus pipeline with known cases for each stage. The credential and all texts are synthetic."""

import random

import pytest

import corpus_pipeline
from spokehouse.llm.runtime import stored
from tests.builders import make_df
from tests.llm.corpus import junk, mutate_text, prose

SCHEMA = "doc_id long, text string, source string, n_chars long, score string, spans string, component_id string"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(0)
    texts = {doc_id: (prose if doc_id % 4 else junk)(rng, 200) for doc_id in range(200)}
    return texts | {
        200: texts[1],
        201: mutate_text(rng, texts[2], 2),
        202: f"{prose(rng, 150)}\n{' '.join(texts[3].split()[40:100])}\nthe end",
        203: f"{prose(rng, 150)} password=made-up-4-tests",
        204: None,
        205: "",
    }


def write_corpus(spark, folder, texts) -> str:
    rows = [
        (doc_id, text, None, text and len(text) or 0, "own", "own", "own")
        for doc_id, text in texts.items()
    ]
    make_df(spark, SCHEMA, rows + rows[5:7]).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in texts if doc_id < 150]
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_handles_its_cases_and_preserves_clean_documents(
    spark, tmp_path, texts, tokenizer
):
    folder = write_corpus(spark, tmp_path, texts)
    docs = original_docs = spark.read.parquet(f"{folder}/documents.parquet")
    after_quality = {
        doc_id: text for doc_id, text in texts.items() if doc_id % 4 or doc_id >= 200
    }
    after_doc_dedup = {
        doc_id: text
        for doc_id, text in after_quality.items()
        if doc_id not in (200, 201)
    }
    after_span_dedup = after_doc_dedup | {202: texts[202].split("\n")[0] + "\nthe end"}
    after_redaction = after_span_dedup | {
        203: texts[203].replace("made-up-4-tests", "[REDACTED]")
    }

    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), expected_texts in zip(
        filters,
        [after_quality, after_doc_dedup, after_span_dedup, after_redaction],
        strict=True,
    ):
        docs = stored(stage(spark, docs, folder))
        expected = {
            (doc_id, text, None, len(text or ""), "own", "own", "own")
            for doc_id, text in expected_texts.items()
        }
        assert (docs.dtypes, set(docs.collect())) == (
            original_docs.dtypes,
            expected,
        ), name

    decoded = dict(
        pack(spark, docs, folder)
        .select("doc_id", tokenizer.decode("token_ids"))
        .collect()
    )
    assert decoded == {
        doc_id: f"{text or ''}!" for doc_id, text in after_redaction.items()
    }


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).collect() == []
