"""Exact cross-document substring deduplication using relative Lempel-Ziv parsing.

A *window* is ``min_words`` consecutive words of one document. Documents are hash-partitioned into reference blocks.
Each block is indexed in one task, and later documents are greedily parsed into *matches* (LZ factors): word sequences
that appear verbatim in the block. A match at least one window long is a duplicate span.

Parsing every document against every block would be quadratic and would rarely find a long match. Instead, each window
gets a *seed* (minimizer), the shorter n-gram inside it with the lowest hash. Equal windows have equal seeds, so a
window whose seed appears in no other document is unique. The rest are routed to the block of an earlier document with
the same seed: the nearest one rather than the first, so that a large duplicate cluster does not skew a single block.

A shared seed does not guarantee a shared window. Windows left unmatched by a pass, including first occurrences, are
retried with the whole window as the seed. Passes repeat with a new hash salt until every candidate finds a match,
which takes two passes unless hashes collide. The result is exactly that of parsing against all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from spokehouse.llm.documents import apply_span_edits, deduplicate_by_key
from spokehouse.llm.runtime import prepare_workers, stored, temporary_workspace
from spokehouse.llm.words import WordBatch, find_run_bounds, mix64
from spokehouse.operators.frames import union_all

MIN_WORDS = 13
SEED_WORDS = 6
BLOCK_WORDS = 400_000

# The role of an excerpt within its block: text to index, text to parse, or a first occurrence to pass through.
_REFERENCE, _TARGET, _ORIGINAL = range(3)
_SEED_SCHEMA = "seed long, doc_id long, start int, first int, windows int, partner long"
_EXCERPT_SCHEMA = "block long, role byte, doc_id long, start int, text string"
_PARSED_SCHEMA = "doc_id long, start int, length int, source_doc_id long, source_start int, text string, missed boolean"


def find_duplicate_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    seed_words: int = SEED_WORDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return duplicate spans as ``doc_id``, ``start``, ``length``, ``source_doc_id`` and ``source_start``.

    Offsets and lengths are in words. Spans may overlap, and together cover exactly the windows that also appear in a
    document with a smaller id. Repeats within one document are ignored. Null and short texts have no windows. Rows
    with a null id are dropped, and duplicate ids keep the row with the greatest text. ``seed_words`` and
    ``block_words`` affect performance and the choice of sources, but not which words are covered.
    """
    return _compute_duplicate_spans(
        deduplicate_by_key(docs), min_words, seed_words, block_words
    )


def remove_duplicate_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove duplicate spans and return ``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text``.

    Whitespace between the remaining words is preserved, and a null text stays null.
    """
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    joined = docs.join(_collect_spans_by_document(docs, min_words), "doc_id", "left")
    return joined.select("doc_id", _remove_spans("text", "spans").alias("kept")).select(
        "doc_id", "kept.*"
    )


def deduplicate_substrings(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove duplicate spans from ``docs``, preserving its columns. A fully duplicated document gets an empty text."""
    docs = deduplicate_by_key(docs)
    return apply_span_edits(
        docs,
        _collect_spans_by_document(docs, min_words),
        lambda text, spans: _remove_spans(text, spans)["text"],
    )


def _collect_spans_by_document(docs: DataFrame, min_words: int) -> DataFrame:
    spans = _compute_duplicate_spans(docs, min_words, SEED_WORDS, BLOCK_WORDS)
    return spans.groupBy("doc_id").agg(
        expr("sort_array(collect_list(array(start, start + length))) AS spans")
    )


def _compute_duplicate_spans(
    docs: DataFrame, min_words: int, seed_words: int, block_words: int
) -> DataFrame:
    if min(min_words, seed_words, block_words) < 1:
        raise ValueError("min_words, seed_words and block_words must be positive")
    prepare_workers(docs.sparkSession)
    passages = docs.selectExpr("bigint(doc_id) AS doc_id", "0 AS start", "text")
    span_dfs = []
    with temporary_workspace(docs.sparkSession) as workspace:
        for salt in count():
            dedup_pass = _DedupPass(
                min_words, min_words if salt else min(seed_words, min_words), salt
            )
            requests, totals = workspace.measure(
                dedup_pass.requests(passages), words="coalesce(sum(words), 0)"
            )
            parsed = dedup_pass.parse(
                passages.join(requests, ["doc_id", "start"]),
                totals["words"] // block_words + 1,
            )
            parsed, metrics = workspace.measure(parsed, missed="count_if(missed)")
            span_dfs.append(parsed.filter("text IS NULL").drop("text", "missed"))
            if not metrics["missed"]:
                return stored(union_all(span_dfs))
            passages = parsed.filter("text IS NOT NULL").select(
                "doc_id", "start", "text"
            )


@dataclass(frozen=True)
class _DedupPass:
    """One deduplication pass over *passages*: texts that begin at word offset ``start`` of document ``doc_id``."""

    min_words: int
    seed_words: int
    salt: int

    def requests(self, passages: DataFrame) -> DataFrame:
        """Return, per passage, the runs of windows that share a seed with another document.

        Each run includes the id of an earlier document with that seed, if there is one.
        """
        seed_window_sql = (
            "PARTITION BY seed ORDER BY doc_id RANGE BETWEEN UNBOUNDED PRECEDING AND"
        )
        return (
            passages.mapInArrow(partial(map, self._seeds), _SEED_SCHEMA)
            .selectExpr(
                "*",
                f"if(partner < doc_id, partner, max(doc_id) OVER ({seed_window_sql} 1 PRECEDING)) AS earlier",
                f"max(coalesce(partner, doc_id)) OVER ({seed_window_sql} UNBOUNDED FOLLOWING) AS latest",
            )
            .filter("earlier IS NOT NULL OR latest > doc_id")
            .groupBy("doc_id", "start")
            .agg(
                expr(
                    "sort_array(collect_list(struct(first, windows, earlier))) AS shared"
                ),
                expr(f"sum(windows + {self.min_words - 1}) AS words"),
            )
        )

    def parse(self, candidates: DataFrame, blocks: int) -> DataFrame:
        """Return the matches for the candidate windows, plus the runs of unmatched windows as passages."""
        extract = partial(self._excerpts, blocks=blocks)
        excerpts = candidates.mapInArrow(
            lambda batches: (part for batch in batches for part in extract(batch)),
            _EXCERPT_SCHEMA,
        )
        return excerpts.groupBy("block").applyInArrow(
            lambda block: self._parse_block(block), _PARSED_SCHEMA
        )

    def _seeds(self, passages: pa.RecordBatch) -> pa.RecordBatch:
        """Return one row per run of consecutive windows with the same seed.

        A row with an earlier ``partner`` in this batch is already resolved, so its seed is salted with its document
        id. This limits skew: only one document per batch reaches a seed's task, however common the seed is.
        """
        words = WordBatch(passages["text"])
        hashes = words.gram_hashes(self.seed_words, self.salt)
        minimizers = hashes.copy()
        for step in range(1, self.min_words - self.seed_words + 1):
            np.minimum(minimizers[:-step], hashes[step:], out=minimizers[:-step])
        windows = np.flatnonzero(words.remaining >= self.min_words)
        first, last = (
            windows[bound]
            for bound in find_run_bounds(minimizers[windows], words.row[windows])
        )
        row, seed = words.row[first], minimizers[first]
        doc_id = passages["doc_id"].to_numpy()[row]
        candidate_id = _find_candidate_sources(seed, doc_id)
        columns = {
            "seed": np.where(candidate_id < doc_id, mix64(seed ^ mix64(doc_id)), seed),
            "doc_id": doc_id,
            "start": passages["start"].take(row),
            "first": (first - words.first[row]).astype(np.int32),
            "windows": (last - first + 1).astype(np.int32),
            "partner": pa.array(candidate_id, mask=candidate_id == doc_id),
        }
        return pa.record_batch(columns)

    def _excerpts(
        self, passages: pa.RecordBatch, blocks: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each passage's candidate text twice: to index in its own block and to parse in its source's block."""
        words = WordBatch(passages["text"])
        shared_runs = passages["shared"].flatten()
        row = pc.list_parent_indices(passages["shared"]).to_numpy()
        doc_id = passages["doc_id"].to_numpy()[row]
        window_counts = shared_runs.field("windows").to_numpy()
        offset = shared_runs.field("first").to_numpy()
        first = words.first[row] + offset
        skipped_words = first - (np.cumsum(window_counts) - window_counts)
        source_id = pc.coalesce(
            shared_runs.field("earlier"), pa.array(doc_id)
        ).to_numpy()
        reference_routing = doc_id, np.full(len(row), _REFERENCE)
        target_routing = source_id, np.where(source_id < doc_id, _TARGET, _ORIGINAL)
        for partition_key, role in (reference_routing, target_routing):
            block = mix64(partition_key) % blocks
            run_start, run_end = find_run_bounds(row, skipped_words, block, role)
            columns = {
                "block": block[run_start],
                "role": role[run_start].astype(np.int8),
                "doc_id": doc_id[run_start],
                "start": passages["start"].to_numpy()[row[run_start]]
                + offset[run_start],
                "text": words.excerpts(
                    first[run_start],
                    first[run_end] + window_counts[run_end] + self.min_words - 2,
                ),
            }
            yield pa.record_batch(columns)

    def _parse_block(self, block: pa.Table) -> pa.Table:
        """Index the first occurrence of each reference window and match the targets against that index."""
        block = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        words = WordBatch(block["text"])
        doc_id, role = (
            block[name].to_numpy()[words.row] for name in ("doc_id", "role")
        )
        doc_offset = (
            np.arange(len(words.row))
            + (block["start"].to_numpy() - words.first)[words.row]
        ).astype(np.int32)
        keys = words.gram_hashes(self.min_words, self.salt)
        is_window = words.remaining >= self.min_words

        references, targets = (
            np.flatnonzero(is_window & (role == role_id))
            for role_id in (_REFERENCE, _TARGET)
        )
        hits = (
            pc.index_in(pa.array(keys[targets]), pa.array(keys[references]))
            .fill_null(-1)
            .to_numpy()
        )
        targets = targets[hits >= 0]
        sources = references[hits[hits >= 0]]
        is_earlier = doc_id[sources] < doc_id[targets]
        matches = list(
            _iter_greedy_matches(
                words, targets[is_earlier], sources[is_earlier], self.min_words
            )
        )

        is_unmatched = is_window & (role != _REFERENCE)
        for target, _, length in matches:
            is_unmatched[target : target + length - self.min_words + 1] = False
        unmatched = np.flatnonzero(is_unmatched)
        first, last = (
            unmatched[bound]
            for bound in find_run_bounds(
                unmatched - np.arange(len(unmatched)), words.row[unmatched]
            )
        )

        target, source, length = np.array(matches, np.int32).reshape(-1, 3).T
        matched_cols = {
            "length": length,
            "source_doc_id": doc_id[source],
            "source_start": doc_offset[source],
        }
        unmatched_cols = {
            "text": words.excerpts(first, last + self.min_words - 1),
            "missed": role[first] == _TARGET,
        }
        parts = [
            {"doc_id": doc_id[idx], "start": doc_offset[idx], **cols}
            for idx, cols in ((target, matched_cols), (first, unmatched_cols))
        ]
        return pa.concat_tables(map(pa.table, parts), promote_options="default")


def _find_candidate_sources(seed: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Return each row's nearest earlier document with the same seed, falling back to the latest (possibly its own)."""
    order = np.lexsort((doc_id, seed))
    seed, doc_id = seed[order], doc_id[order]
    (seed_start, seed_end), (doc_start, doc_end) = find_run_bounds(
        seed
    ), find_run_bounds(seed, doc_id)
    doc_first = np.repeat(doc_start, doc_end - doc_start + 1)
    seed_first, seed_last = (
        np.repeat(bound, seed_end - seed_start + 1) for bound in (seed_start, seed_end)
    )
    candidate_id = np.empty_like(doc_id)
    candidate_id[order] = doc_id[
        np.where(doc_first > seed_first, doc_first - 1, seed_last)
    ]
    return candidate_id


def _iter_greedy_matches(
    words: WordBatch, targets: np.ndarray, sources: np.ndarray, min_words: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (target, source, length) from left to right, extending each index hit as far as the words match.

    A standard greedy parse resumes at the end of a match and so misses duplicates that start inside it. This one
    resumes at the first window that crosses the end of the match.
    """
    hit_idx = 0
    while hit_idx < len(targets):
        target = int(targets[hit_idx])
        source = int(sources[hit_idx])
        limit = min(words.remaining[target], words.remaining[source])
        length = _common_prefix_length(
            words.ids[target : target + limit], words.ids[source : source + limit]
        )
        if length >= min_words:
            yield target, source, length
        hit_idx = targets.searchsorted(target + max(1, length - min_words + 1))


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length, in time proportional to the prefix rather than to the arrays."""
    prefix_length = 0
    while prefix_length < len(left):
        end = 2 * prefix_length + 256
        mismatches = np.flatnonzero(left[prefix_length:end] != right[prefix_length:end])
        if len(mismatches):
            return prefix_length + int(mismatches[0])
        prefix_length = end
    return len(left)


def _remove_spans(text: Column | str, spans: Column | str) -> Column:
    return arrow_udf(_remove_spans_batch, "n_words long, n_removed long, text string")(
        text, spans
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove sorted word spans from texts, including each removed word's trailing whitespace."""
    words = WordBatch(texts)
    has_spans = spans.is_valid()
    data = words.data.tobytes()
    removed_counts = np.zeros(len(texts), np.int64)
    cleaned_texts = []
    for row, row_spans in zip(
        np.flatnonzero(has_spans), spans.drop_null().to_pylist(), strict=True
    ):
        first = words.first[row]
        text_end = words.text_offsets[row + 1] - 1
        parts = []
        cursor = words.text_offsets[row]
        prev_end = 0
        for start, end in row_spans:
            if end > prev_end:
                start, prev_end = max(start, prev_end), end
                removed_counts[row] += end - start
                parts.append(data[cursor : words.starts[first + start]])
                cursor = (
                    words.starts[first + end] if end < words.counts[row] else text_end
                )
        cleaned_texts.append(b"".join([*parts, data[cursor:text_end]]))
    texts = pc.replace_with_mask(texts, has_spans, pa.array(cleaned_texts, texts.type))
    return pa.StructArray.from_arrays(
        [words.counts, removed_counts, texts], ["n_words", "n_removed", "text"]
    )
