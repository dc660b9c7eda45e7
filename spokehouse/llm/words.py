"""NumPy views of Arrow text batches, for vectorized processing within a task."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd multipliers with good bit mixing: the golden ratio and the first SplitMix64 constant.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)


def flatten_strings(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets (each string's start, then the end). Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``flatten_strings``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash in which every input bit affects every output bit."""
    mixed = values.view(np.uint64) * _GOLDEN
    mixed ^= mixed >> np.uint64(32)
    mixed *= _SPREAD
    return (mixed ^ (mixed >> np.uint64(29))).view(np.int64)


def find_run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - 1


class WordBatch:
    """A batch of texts tokenized on ASCII whitespace, with words indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        self.data, self.text_offsets = flatten_strings(padded_texts)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        word_bounds = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = word_bounds[0::2]
        self.ends = word_bounds[1::2]
        text_bounds = np.searchsorted(self.starts, self.text_offsets)
        self.first = text_bounds[:-1]
        self.counts = np.diff(text_bounds)

    @cached_property
    def row(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.first + self.counts, self.counts) - np.arange(
            len(self.starts)
        )

    @cached_property
    def ids(self) -> np.ndarray:
        """The dictionary-encoded id of each word, comparable only within this batch."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        return unflatten_strings(self.data[self._in_word], offsets).dictionary_encode()

    def gram_hashes(self, ngram_size: int, salt: int = 0) -> np.ndarray:
        """Return a 64-bit hash of the n-gram starting at each word. N-grams are truncated at the end of their text."""
        vocabulary = self._encoded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.array(
            [xxhash.xxh3_64_intdigest(word, salt) for word in vocabulary], np.uint64
        )[self.ids]
        ngram_hashes = word_hashes.copy()
        for step in range(1, ngram_size):
            word_hashes *= _GOLDEN
            np.add(
                ngram_hashes[:-step],
                word_hashes[step:],
                out=ngram_hashes[:-step],
                where=self.remaining[:-step] > step,
            )
        return mix64(ngram_hashes)

    def excerpts(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Return the text between each pair of ``first`` and ``last`` word indices, inclusive."""
        data = self.data.tobytes()
        bounds = zip(self.starts[first].tolist(), self.ends[last].tolist(), strict=True)
        return pa.array([data[start:end] for start, end in bounds], pa.string())
