"""Score text quality by comparing compressed sizes under two zstandard dictionaries.

One dictionary is trained on texts labelled good and the other on texts labelled bad. A text's *margin* is the number
of bytes the good dictionary saves over the bad one, per byte of text. A logistic curve fitted on held-out texts
converts the margin into the probability that the text is good.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr

from spokehouse.llm.runtime import bounded_sample, prepare_workers

THRESHOLD = 0.7
EXAMPLES_PER_CLASS = 3000
EXAMPLE_CHARACTERS = 8192

_DICTIONARY_BYTES = 32 << 10
_COMPRESSION_LEVEL = 3
_TRAINING_SAMPLES = 16
# Maximum chunk size. Without chunking, a long text would mostly compress against itself instead of the dictionary.
_CHUNK_BYTES = 1024
# Smooth each margin with a prior worth this many bytes of typical text, so that a few bytes cannot dominate a score.
_PRIOR_BYTES = 64


@dataclass(frozen=True)
class QualityModel:
    """The good and bad compression dictionaries, and the calibration parameters that map a margin to a score."""

    good: bytes
    bad: bytes
    typical_margin: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def savings(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's total compressed size with the bad dictionary minus its size with the good one."""
        compress_good, compress_bad = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            ).compress
            for content in (self.good, self.bad)
        )
        return np.array(
            [
                sum(
                    len(compress_bad(chunk)) - len(compress_good(chunk))
                    for chunk in _split_into_chunks(text)
                )
                for text in texts
            ],
            float,
        )

    def margins(self, texts: Sequence[bytes]) -> np.ndarray:
        sizes = np.array([len(text) for text in texts])
        return (self.savings(texts) + _PRIOR_BYTES * self.typical_margin) / (
            sizes + _PRIOR_BYTES
        )

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        return _logistic(self.slope * self.margins(texts) + self.intercept)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    example_characters: int = EXAMPLE_CHARACTERS,
) -> QualityModel:
    """Fit a model on the ``docs`` whose ``doc_id`` has a ``quality`` of 1 (good) or 0 (bad) in ``labels``.

    Samples at most ``examples_per_class`` documents per label. Long documents contribute an excerpt of
    ``example_characters`` at a hash-based offset. Half of the sample trains the dictionaries, and the other half
    calibrates the scores, weighted by the class priors. Other labels and null texts are ignored. If either class has
    no examples, every text gets the same score.
    """
    labels = (
        labels.select("doc_id", "quality")
        .filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .distinct()
    )
    label_counts = dict(labels.groupBy("quality").count().collect())
    bad, good = (
        bounded_sample(
            labels.filter(f"quality = {label}"), "doc_id", examples_per_class
        )
        for label in (0, 1)
    )
    excerpt_start = f"int(pmod(xxhash64(text), greatest(length(text) - {example_characters}, 0) + 1)) + 1"
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(good.union(bad)), "doc_id")
        .filter("text IS NOT NULL")
        .groupBy("doc_id", "quality")
        .agg(
            expr(
                f"binary(max(substr(text, {excerpt_start}, {example_characters}))) AS text"
            )
        )
        .selectExpr("xxhash64(text) AS draw", "quality", "text")
    )
    # Sort by text hash to keep duplicates on the same side of the training/calibration split.
    sample = sorted(sample.collect())
    bad, good = (
        [bytes(text) for _, quality, text in sample if quality == label]
        for label in (0, 1)
    )
    return _fit_model(
        good,
        bad,
        good_share=(label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace a ``score`` column with values from 0 to 1. Duplicate rows are preserved.

    The score depends only on the text, which is not truncated. Null or empty text is scored at the typical margin.
    """
    return docs.withColumn("score", _score(docs, model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows that score at least ``threshold``, preserving the input schema."""
    return docs.filter(_score(docs, model) >= threshold)


def _score(docs: DataFrame, model: QualityModel) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.scores(texts.cast(pa.binary()).fill_null(b"").to_pylist())
        )

    prepare_workers(docs.sparkSession)
    return arrow_udf(score, "double")(docs["text"])


def _fit_model(
    good: Sequence[bytes], bad: Sequence[bytes], good_share: float
) -> QualityModel:
    train_good = good[: len(good) // 2]
    train_bad = bad[: len(bad) // 2]
    model = QualityModel(
        _train_dictionary(train_good, train_bad),
        _train_dictionary(train_bad, train_good),
    )
    return _calibrate_model(
        model, good[len(train_good) :], bad[len(train_bad) :], good_share
    )


def _split_into_chunks(text: bytes, at_least: int = 0) -> Iterator[bytes]:
    """Split ``text`` evenly into the fewest chunks that fit ``_CHUNK_BYTES``, but no fewer than ``at_least``."""
    num_chunks = max(math.ceil(len(text) / _CHUNK_BYTES), at_least)
    return (
        text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    )


def _train_dictionary(texts: Sequence[bytes], other_texts: Sequence[bytes]) -> bytes:
    """Train a zstandard dictionary for one class, falling back to raw content if there is too little data.

    Training favours repeated content, which tends to be boilerplate with no quality signal. Lines are therefore
    deduplicated, and lines that also appear in the other class are dropped.
    """
    other_lines = {line for text in other_texts for line in text.splitlines()}
    content = b"\n".join(
        dict.fromkeys(
            line
            for text in texts
            for line in text.splitlines()
            if line not in other_lines
        )
    )
    try:
        samples = list(_split_into_chunks(content, at_least=_TRAINING_SAMPLES))
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return content[:_DICTIONARY_BYTES]


def _calibrate_model(
    model: QualityModel, good: Sequence[bytes], bad: Sequence[bytes], good_share: float
) -> QualityModel:
    """Fit Platt scaling with Newton's method. Label smoothing keeps the slope finite on separable classes."""
    if not good or not bad:
        return replace(model, intercept=math.log(good_share / (1 - good_share)))
    texts = [*good, *bad]
    class_sizes = [len(good), len(bad)]
    weights = np.repeat(
        [good_share / len(good), (1 - good_share) / len(bad)], class_sizes
    )
    targets = np.repeat(
        [(len(good) + 1) / (len(good) + 2), 1 / (len(bad) + 2)], class_sizes
    )
    median_margin = np.quantile(
        model.margins(texts), 0.5, weights=weights, method="inverted_cdf"
    )
    model = replace(model, typical_margin=float(median_margin))

    features, coefficients = np.column_stack(
        [model.margins(texts), np.ones(len(texts))]
    ), np.zeros(2)

    def log_loss(candidate: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ candidate) - targets * (features @ candidate)
        )

    for _ in range(30):
        probabilities = _logistic(features @ coefficients)
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features
        step = np.linalg.lstsq(
            hessian, features.T @ (weights * (targets - probabilities))
        )[0]
        coefficients = min(
            (coefficients + step / 2**halvings for halvings in range(8)), key=log_loss
        )
    return replace(
        model, slope=float(coefficients[0]), intercept=float(coefficients[1])
    )


def _logistic(value: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(value / 2)) / 2
