"""Pack tokenized documents into as few training sequences as possible, without splitting documents that fit.

Pieces of equal length are interchangeable, so the plan is built from a length histogram whose size is bounded by the
sequence capacity, regardless of corpus size. Each sequence starts with the longest remaining piece, and an index of
the sums of one, two and three available lengths finds pieces that fill the remaining space exactly. Each pattern is
repeated as often as the counts allow, and leftover pieces are packed with best-fit decreasing. Spark then assigns row
numbers within each length and maps each row number to a sequence and offset.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, concat, expr, lit

from spokehouse.llm.bpe import ID_TYPE, Tokenizer
from spokehouse.llm.documents import deduplicate_by_key
from spokehouse.llm.runtime import stored

CAPACITY = 2048

# Minimum salt bucket count and target pieces per bucket, used to number the pieces of each length in parallel.
_LANES, _LANE_PIECES = 64, 1_000_000
_SLOT_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "repeats",
    "first_sequence",
    "first_offset",
)


class PackingPattern(NamedTuple):
    """A combination of piece ``lengths`` shared by ``copies`` sequences."""

    lengths: tuple[int, ...]
    copies: int


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids``. Only documents longer than ``capacity`` are
    split, and only the first piece can be shorter than ``capacity``. Null or empty text yields just ``end_id``. Rows
    with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum text.
    """
    id_bytes = ID_TYPE.itemsize
    ids = concat(tokenizer.encode("text"), lit(np.array(end_id, ID_TYPE).tobytes()))
    ends = f"sequence((length(ids) DIV {id_bytes} - 1) % {capacity} + 1, length(ids) DIV {id_bytes}, {capacity})"
    start = f"greatest(stop - {capacity}, 0)"
    length = f"least(stop, {capacity})"
    piece_ids = (
        f"substring(ids, int({start} * {id_bytes} + 1), int({length} * {id_bytes}))"
    )
    piece = (
        f"struct(piece, {start} AS start, {length} AS length, {piece_ids} AS token_ids)"
    )
    # The outer lambda binds the ids once; reading them from the row would copy them for each piece.
    pieces = (
        f"transform(array(ids), ids -> transform({ends}, (stop, piece) -> {piece}))[0]"
    )
    return (
        deduplicate_by_key(docs)
        .select("doc_id", ids.alias("ids"))
        .selectExpr("doc_id", f"inline({pieces})")
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, replacing any such existing columns.

    ``doc_id`` and ``piece`` must form a unique key, and ``length`` must be between 1 and ``capacity``. Sequences are
    numbered from 0 and have no gaps. The result is independent of input partitioning.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    counts = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    slots = np.array(
        list(_iter_slots(plan_sequences(counts, capacity))), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    slots = pieces.sparkSession.createDataFrame(pa.table(list(slots.T), _SLOT_COLUMNS))

    num_buckets = max(_LANES, max(counts.values(), default=0) // _LANE_PIECES)
    salted = pieces.selectExpr(
        "length",
        f"pmod(xxhash64(doc_id, piece), {num_buckets}) AS lane",
        "struct(*) AS row",
    )
    bucket_offset = (
        "sum(count) OVER (PARTITION BY length ORDER BY lane) - count AS before"
    )
    index_in_bucket = "row_number() OVER (PARTITION BY length, lane ORDER BY row.doc_id, row.piece) - 1"
    return (
        salted.join(
            salted.groupBy("length", "lane")
            .count()
            .selectExpr("length", "lane", bucket_offset),
            ["length", "lane"],
        )
        .selectExpr("length", f"before + {index_in_bucket} AS number", "row")
        .join(broadcast(slots), "length")
        .filter("number >= first_number AND number < end_number")
        .selectExpr(
            "row.*",
            "first_sequence + (number - first_number) DIV repeats AS sequence_id",
            "first_offset + (number - first_number) % repeats * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``token_ids`` and ordered ``doc_ids`` and ``offsets``."""
    pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, token_ids))) AS pieces"
    )
    token_ids = "aggregate(pieces.token_ids, binary(''), (joined, ids) -> concat(joined, ids)) AS token_ids"
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.selectExpr(
        "sequence_id", token_ids, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def plan_sequences(
    counts: Mapping[int, int], capacity: int = CAPACITY
) -> list[PackingPattern]:
    """Compute packing patterns for the length histogram ``counts``. The pattern count is bounded by the capacity
    alone, because each pattern leaves too few pieces of some length to be used again.
    """
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    inventory = _PieceInventory(counts, capacity)
    exact_patterns = []
    residual_counts = {}
    for longest in sorted(counts, reverse=True):
        while inventory.counts[longest] and (lengths := inventory.fill(longest)):
            exact_patterns.append(PackingPattern(lengths, inventory.take(lengths)))
        if inventory.counts[longest]:
            residual_counts[longest] = inventory.take((longest,))
    return exact_patterns + _best_fit_decreasing(residual_counts, capacity)


class _PieceInventory:
    """Counts of unpacked pieces, with an index of how many ways zero to three lengths add up to each sum."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self._ways = [np.eye(1, capacity + 1, dtype=np.int64)[0]]
        for _ in range(3):
            self._ways.append(
                np.convolve(self._ways[-1], self.counts > 0)[: capacity + 1]
            )

    def fill(self, first_length: int) -> tuple[int, ...] | None:
        """Return lengths that fill a sequence exactly, starting with ``first_length``, or None if none are found.

        Greedily adds the longest piece that fits until at most three pieces can fill the remaining gap.
        """
        selected = [first_length]
        remaining = self.counts.copy()
        remaining[first_length] -= 1
        while True:
            gap = self.capacity - sum(selected)
            for num_pieces in range(len(self._ways)):
                if (
                    complement := self._complement(gap, num_pieces, remaining)
                ) is not None:
                    return (*selected, *complement)
            candidates = np.flatnonzero(remaining[: gap + 1])
            if not len(candidates):
                return None
            repeats = min(remaining[candidates[-1]], max(1, gap // candidates[-1] - 2))
            selected += [int(candidates[-1])] * repeats
            remaining[candidates[-1]] -= repeats

    def take(self, lengths: tuple[int, ...]) -> int:
        """Consume pieces for as many copies of a pattern as possible and return the number of copies."""
        required = Counter(lengths)
        copies = int(
            min(self.counts[length] // repeats for length, repeats in required.items())
        )
        for length, repeats in required.items():
            self.counts[length] -= copies * repeats
            if not self.counts[length]:
                self._unindex(length)
        return copies

    def _complement(
        self, gap: int, num_pieces: int, remaining: np.ndarray
    ) -> tuple[int, ...] | None:
        """Find ``num_pieces`` lengths that sum to ``gap``, preferring long pieces to save short ones for small gaps."""
        if not self._ways[num_pieces][gap]:
            return None
        if num_pieces == 0:
            return ()
        candidates = np.arange(gap // num_pieces, 0, -1)
        for length in candidates[
            (remaining[candidates] > 0)
            & (self._ways[num_pieces - 1][gap - candidates] > 0)
        ].tolist():
            remaining[length] -= 1
            rest = self._complement(gap - length, num_pieces - 1, remaining)
            remaining[length] += 1
            if rest is not None:
                return (*rest, length)
        return None

    def _unindex(self, length: int) -> None:
        """Remove sums that use ``length`` from the index.

        The tables hold the powers of a polynomial, so removing one term is a binomial expansion.
        """
        identity, single, pair, triple = self._ways

        def shift(coefficients: np.ndarray, multiple: int) -> np.ndarray:
            return np.concatenate(
                [np.zeros(length * multiple, np.int64), coefficients]
            )[: len(coefficients)]

        triple += 3 * shift(single, 2) - 3 * shift(pair, 1) - shift(identity, 3)
        pair += shift(identity, 2) - 2 * shift(single, 1)
        single[length] = 0


def _best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place pieces, longest first, where they leave the least free space. Identical sequences are updated in bulk."""
    bins = [(capacity, PackingPattern((), sum(counts.values())))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, (lengths, copies) = bins.pop(bisect_left(bins, (length,)))
            repeats = min(free_space // length, remaining)
            used_copies = min(copies, remaining // repeats)
            remaining -= used_copies * repeats
            insort(
                bins,
                (
                    free_space - repeats * length,
                    PackingPattern(lengths + (length,) * repeats, used_copies),
                ),
            )
            if used_copies < copies:
                insort(
                    bins, (free_space, PackingPattern(lengths, copies - used_copies))
                )
    return [pattern for _, pattern in bins if pattern.lengths]


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_COLUMNS`` row per pattern and length, with its row number range and starting position."""
    assigned, sequence_id = Counter(), 0
    for lengths, copies in patterns:
        offset = 0
        for length, repeats in Counter(lengths).items():
            yield length, assigned[length], assigned[
                length
            ] + copies * repeats, repeats, sequence_id, offset
            assigned[length] += copies * repeats
            offset += length * repeats
        sequence_id += copies
