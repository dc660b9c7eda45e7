"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

A batch of texts is pre-tokenized into words, and each distinct word is encoded once. The merge ranks of a word's
adjacent pairs are the leaves of a min segment tree. The root identifies the leftmost pair with the lowest rank, and a
merge updates three leaves, so a word of n bytes takes O(n log n) steps in the worst case.

Token ids are stored as ``binary``: little-endian unsigned 32-bit integers, the format that training programs read.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from tokenizers.pre_tokenizers import ByteLevel

from spokehouse.llm.runtime import prepare_workers
from spokehouse.llm.words import unflatten_strings, flatten_strings

ID_TYPE = np.dtype("<u4")

_LETTER, _NUMBER, _SPACE, _OTHER = range(4)
# English contraction suffixes, each of which forms one word with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Maximum word length in bytes for vectorized merging, and maximum number of segment tree leaves per batch.
_LOCKSTEP_BYTES, _FOREST_LEAVES = 256, 1 << 17


class Tokenizer:
    """Encode and decode columns using a broadcast vocabulary loaded from a ``tokenizer.json``."""

    def __init__(self, spark: SparkSession, path: str):
        prepare_workers(spark)
        self._vocabulary = spark.sparkContext.broadcast(
            Vocabulary(json.loads(Path(path).read_bytes()))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids without adding special tokens, truncating or padding. Null text yields no ids."""
        vocabulary = self._vocabulary

        def encode(texts: pa.Array) -> pa.Array:
            return vocabulary.value.encode(texts)

        return arrow_udf(encode, "binary")(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids, keeping special tokens. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        vocabulary = self._vocabulary

        # Use an iterator UDF: with the same UDF type as ``encode``, Spark would fuse the two and re-encode each text.
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(vocabulary.value.decode, batches)

        return arrow_udf(decode, "string")(token_ids)


def encode_documents(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace the ``token_ids`` and ``n_tokens`` columns, keeping every row including duplicates."""
    encoded_df = docs_df.withColumn("token_ids", tokenizer.encode("text"))
    return encoded_df.withColumn(
        "n_tokens", expr(f"length(token_ids) DIV {ID_TYPE.itemsize}")
    )


class Vocabulary:
    """The tokens and merges of a plain byte-level BPE model, applied to one batch at a time."""

    def __init__(self, config: dict):
        _check_supported(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {id_: text.encode() for text, id_ in self._special.items()}
        id_to_bytes |= {
            id_: bytes(map(alphabet.get, token))
            for token, id_ in vocab.items()
            if id_ not in id_to_bytes
        }

        # Sentinels: one past the last id means "no token", and one past the last rank means "no merge".
        self._nothing = max(id_to_bytes) + 1
        self._no_merge = len(merges)
        self._tokens = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(self._nothing + 1)],
            pa.large_binary(),
        )
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(alphabet, key=alphabet.get)]
        )
        self._pairs = pd.Index(
            [self._pair(vocab[left], vocab[right]) for left, right in merges], np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a sequence of token ids."""
        data, offsets = flatten_strings(texts)
        starts = np.flatnonzero(data & 0xC0 != 0x80)[
            _find_word_starts(texts.fill_null("").to_pylist(), self._special)
        ]
        words = unflatten_strings(
            data, np.append(starts, len(data))
        ).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        id_offsets = encoded.offsets.to_numpy()[np.searchsorted(starts, offsets)]
        return unflatten_strings(
            encoded.values.to_numpy().astype(ID_TYPE, copy=False),
            id_offsets * ID_TYPE.itemsize,
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each sequence of token ids to text."""
        data, offsets = flatten_strings(encoded)
        data, token_offsets = flatten_strings(
            self._tokens.take(np.minimum(data.view(ID_TYPE), self._nothing))
        )
        texts = unflatten_strings(data, token_offsets[offsets // ID_TYPE.itemsize])
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode each word. While merging, a token's first byte position holds its id and the rest hold sentinels."""
        data, offsets = flatten_strings(words)
        symbols = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        for text, id_ in self._special.items():
            if (word_idx := pc.index(words, text.encode()).as_py()) >= 0:
                symbols[offsets[word_idx] : offsets[word_idx + 1]] = [id_] + [
                    self._nothing
                ] * (lengths[word_idx] - 1)
                lengths[word_idx] = 1
        for batch, width in _batch_by_tree_width(lengths):
            in_word = np.arange(width) < lengths[batch, None]
            positions = (starts[batch, None] + np.arange(width))[in_word]
            padded = np.full(in_word.shape, self._nothing)
            padded[in_word] = symbols[positions]
            symbols[positions] = self._merge_side_by_side(padded)[in_word]
        for word_idx in np.flatnonzero(lengths > _LOCKSTEP_BYTES):
            word_slice = slice(offsets[word_idx], offsets[word_idx + 1])
            symbols[word_slice] = self._merge_long_word(symbols[word_slice])
        token_pos = np.flatnonzero(symbols != self._nothing)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_pos, offsets), symbols[token_pos].astype(np.uint32)
        )

    def _pair(
        self, left: int | np.ndarray, right: int | np.ndarray
    ) -> int | np.ndarray:
        return left * (self._nothing + 1) + right

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(self._pair(left, right).ravel()).reshape(
            left.shape
        )
        return np.where(ranks < 0, self._no_merge, ranks)

    def _trees(self, symbols: np.ndarray) -> np.ndarray:
        """Build a segment tree per column of ``symbols``, whose last row is padding. A leaf is ``rank * width + pos``."""
        width = len(symbols) - 1
        tree = np.empty((2 * width, symbols.shape[1]), np.int64)
        tree[width:] = (
            self._ranks(symbols[:-1], symbols[1:]) * width + np.arange(width)[:, None]
        )
        while (width := width // 2) > 0:
            tree[width : 2 * width] = np.minimum(
                tree[2 * width : 4 * width : 2], tree[2 * width + 1 : 4 * width : 2]
            )
        return tree

    def _merge_long_word(self, word: np.ndarray) -> list[int]:
        """Merge the lowest-rank pair (the tree root) and update the affected leaves until no merges remain."""
        width = 1 << (len(word) - 1).bit_length()
        symbols = np.pad(
            word, (0, width + 1 - len(word)), constant_values=self._nothing
        )
        tree, symbols = self._trees(symbols[:, None]).ravel().tolist(), symbols.tolist()
        prev_pos = list(range(-1, width))
        next_pos = list(range(1, width + 2))

        def update_leaf(pos: int) -> None:
            pair = self._pair(symbols[pos], symbols[next_pos[pos]])
            min_key = (
                self._pairs.get_loc(pair) if pair in self._pairs else self._no_merge
            ) * width + pos
            node = width + pos
            while node and tree[node] != min_key:
                tree[node] = min_key
                min_key = min(min_key, tree[node ^ 1])
                node = node // 2

        while tree[1] < self._no_merge * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._merged[rank]), self._nothing
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (right, left, max(prev_pos[left], 0)):
                update_leaf(pos)
        return symbols[: len(word)]

    def _merge_side_by_side(self, words: np.ndarray) -> np.ndarray:
        """Apply vectorized merges to short words, one per word per step. Arrays are flat, in position-major order."""
        count, width = words.shape
        symbols = np.vstack([words.T, np.full(count, self._nothing)])
        tree = self._trees(symbols).ravel()
        symbols = symbols.ravel()
        prev_pos = np.repeat(np.arange(-1, width).clip(0), count)
        next_pos = np.repeat(np.arange(1, width + 2), count)

        def update_leaves(pos: np.ndarray, rank: np.ndarray | int) -> None:
            node, min_key = width + pos, rank * width + pos
            for _ in range(width.bit_length() - 1):
                tree[node * count + active] = min_key
                min_key = np.minimum(min_key, tree[(node ^ 1) * count + active])
                node = node >> 1
            tree[count + active] = min_key

        active = np.arange(count)
        while len(active := active[tree[count + active] < self._no_merge * width]):
            rank, left = np.divmod(tree[count + active], width)
            previous = prev_pos[left * count + active]
            right = next_pos[left * count + active]
            merged = self._merged[rank]
            following = next_pos[right * count + active]
            symbols[left * count + active], symbols[right * count + active] = (
                merged,
                self._nothing,
            )
            next_pos[left * count + active], prev_pos[following * count + active] = (
                following,
                left,
            )
            update_leaves(right, self._no_merge)
            # A word's first token is its own predecessor, so ``left`` must be updated last.
            update_leaves(
                previous, self._ranks(symbols[previous * count + active], merged)
            )
            update_leaves(
                left, self._ranks(merged, symbols[following * count + active])
            )
        return symbols.reshape(width + 1, count)[:-1].T


def _batch_by_tree_width(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield ``(word_indices, width)`` batches of short words that share the same segment tree width."""
    for width in (1 << level for level in range(1, _LOCKSTEP_BYTES.bit_length())):
        word_indices = np.flatnonzero((lengths > width // 2) & (lengths <= width))
        for start in range(0, len(word_indices), _FOREST_LEAVES // width):
            yield word_indices[start : start + _FOREST_LEAVES // width], width


def _find_word_starts(texts: list[str], special_tokens: dict[str, int]) -> np.ndarray:
    """Return the code point offset of each word in the concatenated texts.

    A word is a special token, a contraction, a run of whitespace, or a run of letters, digits or other characters
    with at most one leading space. The last character of a whitespace run is split off if a word follows it.
    """
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    offsets = np.cumsum([0, *map(len, texts)])
    pattern = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or "(?!)"
    )
    special_spans = [
        np.add(m.span(), offsets[row])
        for row, text in enumerate(texts)
        for m in pattern.finditer(text)
    ]
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[np.concatenate([offsets, *special_spans])] = True

    categories = _classify_code_points(code_points)
    is_start = is_boundary.copy()
    is_start[1:-1] |= categories[1:] != categories[:-1]
    is_last_space = (categories[:-1] == _SPACE) & is_start[1:-1] & ~is_boundary[1:-1]
    is_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
    is_start[:-2] |= is_last_space

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, char in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + step]]
            matches = matches[code_points[matches + step] == ord(char)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    return np.flatnonzero(is_start[:-1])


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    unique_code_points = [
        *range(128),
        *pd.unique(code_points[code_points >= 128]).tolist(),
    ]
    lookup = np.zeros(max(unique_code_points) + 1, np.uint8)
    lookup[unique_code_points] = [
        _classify_code_point(code_point) for code_point in unique_code_points
    ]
    return lookup[code_points]


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify a code point using the ``tokenizers`` Unicode tables, which differ from Python's for new characters."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {_LETTER: "a", _NUMBER: "1", _SPACE: "\t"}
    return next(
        (
            category
            for category, char in examples.items()
            if len(split(char + chr(code_point))) == 1
        ),
        _OTHER,
    )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes keep their code point; the rest are numbered from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + idx): byte for idx, byte in enumerate(non_printable)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )
