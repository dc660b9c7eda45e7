import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_sequences,
)
from tests.builders import row_multiset, values
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose


def decode_token_ids(encoded: bytes) -> list[int]:
    return np.frombuffer(encoded, "<u4").tolist()


@settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_packs_every_piece_once_within_capacity(counts):
    patterns = plan_sequences(counts, capacity=40)
    packed_counts = Counter()
    for lengths, copies in patterns:
        assert copies > 0 and sum(lengths) <= 40
        for length in lengths:
            packed_counts[length] += copies
    assert packed_counts == counts
    assert sum(copies for lengths, copies in patterns if sum(lengths) <= 20) <= 1


@pytest.mark.parametrize(
    "sequences",
    [
        [(60, 40), (70, 30)],
        [(50, 30, 20), (45, 28, 27)],
        [(40, 21, 20, 19), (38, 24, 23, 15)],
    ],
)
def test_plan_finds_exact_fits_of_two_to_four_pieces(sequences):
    patterns = plan_sequences(
        Counter(length for lengths in sequences for length in lengths), capacity=100
    )
    assert [(sum(lengths), copies) for lengths, copies in patterns] == [
        (100, 1),
        (100, 1),
    ]


def test_plan_is_near_optimal_for_realistic_lengths():
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 0.8, 200_000).astype(int) % 2048 + 1
    )
    num_sequences = sum(
        pattern.copies for pattern in plan_sequences(Counter(lengths.tolist()))
    )
    assert num_sequences <= 1.001 * lengths.sum() / 2048


@pytest.mark.parametrize("length", [0, 9, None])
def test_plan_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_sequences({length: 1}, capacity=8)


def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer, library_tokenizer
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        prose(rng, 20_000),
        *["same"] * 200,
    ]
    texts = dict(
        enumerate(texts + [prose(rng, rng.randint(1, 40)) for _ in range(200)])
    )
    docs = make_documents(
        spark, [*texts.items(), (3, texts[3]), (None, "lost")]
    ).selectExpr("*", "1 AS ids", "2 AS length")
    packed_df = pack_pieces(
        split_into_pieces(docs, tokenizer, end_id=7, capacity=64), capacity=64
    )
    sequences = {
        row.sequence_id: decode_token_ids(row.token_ids)
        for row in assemble_sequences(packed_df).collect()
    }

    reconstructed = {doc_id: [] for doc_id in texts}
    for piece in sorted(packed_df.collect()):
        assert piece.start == len(reconstructed[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 64
        )
        reconstructed[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    assert reconstructed == {
        doc_id: [*library_tokenizer.encode(text or "").ids, 7]
        for doc_id, text in texts.items()
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 64
    )
    assert sum(map(len, sequences.values())) == sum(map(len, reconstructed.values()))


def test_packing_is_independent_of_partitioning_and_extra_columns(spark):
    pieces = spark.range(900).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 5, id % 16 + 1) AS length"
    )
    packed_df = pack_pieces(
        pieces.repartition(5).selectExpr("*", "'own' AS number", "'old' AS offset"),
        capacity=16,
    )
    assert set(values(packed_df, "number")) == {"own"}
    assert row_multiset(packed_df.drop("number")) == row_multiset(
        pack_pieces(pieces, capacity=16)
    )


def test_empty_input_returns_no_sequences(spark, tokenizer):
    assert (
        assemble_sequences(
            pack_pieces(
                split_into_pieces(make_documents(spark, {}), tokenizer, end_id=0)
            )
        ).collect()
        == []
    )
