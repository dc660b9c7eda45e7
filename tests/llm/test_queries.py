"""Check the built-in queries on a sample corpus against equivalent SQL, brute-force results or held-out labels."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from spokehouse.llm import queries
from tests.builders import values


@pytest.fixture(scope="module")
def folder(sample_data) -> str:
    return str(sample_data / "sf0.01")


def column_by_id(folder: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return column_by_id(folder, "documents", "text")


@pytest.fixture(scope="module")
def token_ids(texts, library_tokenizer) -> dict[int, np.ndarray]:
    encodings = library_tokenizer.encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return {
        doc_id: np.array(encoding.ids, "<u4")
        for doc_id, encoding in zip(texts, encodings, strict=True)
    }


def sha256(content) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    "query", [queries.removed_repeats, queries.near_duplicate_classes]
)
def test_query_matches_equivalent_sql(spark, folder, query):
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.equivalent_sql(query.__name__))
    actual = query(spark, folder)
    assert actual.columns == list(expected.columns)
    assert sorted(actual.collect()) == sorted(expected.fetchall())


def test_every_document_is_assigned_a_shard(spark, folder, texts):
    sharded_rows = queries.sharded_documents(spark, folder).collect()
    assert {row.doc_id: row.text for row in sharded_rows} == texts
    assert len({row.shard for row in sharded_rows}) > 0.9 * queries.SHARDS


def test_quality_predictions_meet_recall_targets_on_held_out_labels(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    labels = column_by_id(folder, "labels", "quality")
    rows = queries.quality_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    for label, min_recall in [(1, 0.98), (0, 0.95)]:
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > min_recall * len(predictions)


def test_packed_pieces_have_correct_checksums_and_fill_sequences(
    spark, folder, token_ids
):
    pieces = queries.packed_pieces(spark, folder).collect()
    for piece in pieces:
        ids = np.pad(token_ids[piece.doc_id], (0, 1))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
    total_tokens = sum(len(ids) + 1 for ids in token_ids.values())
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) <= total_tokens // 2048 + 2


def test_nearest_embeddings_meet_recall_target(spark, folder):
    vectors = column_by_id(folder, "embeddings", "embedding")
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    expected = set()
    for query_id in ids[ids % 20 == 0]:
        ranked_ids = ids[np.argsort(-matrix @ vectors[query_id])]
        expected |= {
            (query_id, neighbor_id)
            for neighbor_id in ranked_ids[ranked_ids != query_id][:20]
        }
    actual = values(queries.nearest_embeddings(spark, folder), "query_id", "vec_id")
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_token_round_trip_digests_match_library_ids_and_original_text(
    spark, folder, texts, token_ids
):
    expected = [
        (doc_id, len(ids), sha256(ids), sha256(texts[doc_id].encode()))
        for doc_id, ids in token_ids.items()
    ]
    assert sorted(queries.token_round_trip(spark, folder).collect()) == sorted(expected)
