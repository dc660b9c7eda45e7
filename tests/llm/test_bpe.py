import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from spokehouse.llm.bpe import Vocabulary, encode_documents
from tests.builders import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, prose


@pytest.fixture(scope="module")
def vocabulary(vocabulary_path) -> Vocabulary:
    return Vocabulary(json.loads(Path(vocabulary_path).read_bytes()))


def tricky_texts() -> list[str]:
    rng = random.Random(0)
    fragments = [
        *"asdmt1é!😀''  \n\t\x1c\x85 　",
        "re",
        "ve",
        "ll",
        "<|endoftext|>",
        "<|",
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(20_000)
    ]


def long_words() -> list[str]:
    rng = random.Random(1)
    tree_boundary_words = [
        prose(rng, 200).replace(" ", "")[:length] for length in range(1, 300)
    ]
    return [
        *tree_boundary_words,
        "a" * 30_001,
        "=" * 257,
        " " * 5000 + "x",
        prose(rng, 5000).replace(" ", ""),
    ]


def all_planes() -> list[str]:
    code_points = [
        code_point
        for code_point in range(0, 0x110000, 23)
        if not 0xD800 <= code_point < 0xE000
    ]
    return [
        f"a{chr(code_point)}1{chr(code_point)}'s {chr(code_point)}"
        for code_point in code_points
    ]


@pytest.mark.parametrize("make_texts", [tricky_texts, long_words, all_planes])
def test_encode_matches_library_tokenizer_and_round_trips(
    vocabulary, library_tokenizer, make_texts
):
    texts = make_texts()
    encoded = vocabulary.encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in library_tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_pylist()
    ] == expected
    assert vocabulary.decode(encoded).to_pylist() == texts


def test_decode_matches_library_tokenizer_for_arbitrary_ids(
    vocabulary, library_tokenizer
):
    rng = random.Random(2)
    id_sequences = [
        rng.choices([*range(400), 50_256, 50_257, 2**32 - 1], k=rng.randint(0, 8))
        for _ in range(5000)
    ]
    decoded = vocabulary.decode(
        pa.array([np.array(ids, "<u4").tobytes() for ids in id_sequences])
    )
    assert decoded.to_pylist() == library_tokenizer.decode_batch(
        id_sequences, skip_special_tokens=False
    )


def test_encode_documents_round_trips_every_row(spark, tokenizer, library_tokenizer):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(random.Random(3), 100_000)]
    docs_df = make_df(
        spark,
        "doc_id long, text string, n_tokens string",
        [(None, text, "old") for text in texts],
    )
    rows = (
        encode_documents(docs_df, tokenizer)
        .select("n_tokens", tokenizer.decode("token_ids"))
        .collect()
    )
    assert rows == [
        (len(library_tokenizer.encode(text or "")), text or "") for text in texts
    ]
    assert encode_documents(docs_df.limit(0), tokenizer).collect() == []


def test_rejects_non_byte_level_tokenizer(vocabulary_path):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(
            json.loads(
                Path(vocabulary_path).with_name("word_bpe_49k.json").read_bytes()
            )
        )
