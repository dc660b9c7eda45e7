"""Utilities for document tables with an integer ``doc_id``, a ``text`` column and any additional columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
)

# Maximum bitmap size in 64-bit words, regardless of the number of ids.
BITMAP_WORDS = 1 << 19


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_by`` value for each key.

    The duplicate check reads only the keys, so full rows are not shuffled when the keys are already unique.
    """
    df = df.filter(col(key).isNotNull())
    if (
        df.groupBy(key).agg(count("*").alias("copies")).filter("copies > 1").count()
        == 0
    ):
        return df
    row_struct = struct("*")
    with_sort_key = df.select(
        key,
        row_struct.alias("row"),
        struct(order_by, row_struct.cast("string")).alias("order"),
    )
    return (
        with_sort_key.groupBy(key)
        .agg(max_by("row", "order").alias("row"))
        .select("row.*")
    )


def split_by_id_bitmap(
    docs: DataFrame, ids: DataFrame, num_words: int = BITMAP_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into possible matches and definite non-matches for the single-column DataFrame ``ids``.

    A hashed bitmap of the ids is broadcast, so only the possible matches need to be shuffled for an exact join. The
    false positive rate grows as the bitmap fills up.
    """

    def bitmap_position(key: str) -> tuple[Column, Column]:
        key = f"xxhash64(bigint(`{key}`))"
        return expr(f"pmod(shiftright({key}, 6), {num_words})"), expr(
            f"shiftleft(1L, int({key} & 63))"
        )

    word_col, bits_col = (
        name + "_" * max(map(len, docs.columns)) for name in ("word", "bits")
    )
    (id_word, id_mask), (doc_word, doc_mask) = bitmap_position(
        *ids.columns
    ), bitmap_position("doc_id")
    bitmap = ids.groupBy(id_word.alias(word_col)).agg(bit_or(id_mask).alias(bits_col))
    joined = docs.join(broadcast(bitmap), doc_word == col(word_col), "left")
    is_hit = coalesce(bits_col, lit(0)).bitwiseAND(doc_mask) != 0
    return joined.filter(is_hit).drop(word_col, bits_col), joined.filter(~is_hit).drop(
        word_col, bits_col
    )


def apply_span_edits(
    docs: DataFrame, edits: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace each document's text with ``edit_fn(text, spans)``, preserving the columns of ``docs``.

    ``edits`` maps ``doc_id`` to ``spans``; unmatched documents get null spans. ``n_chars`` is updated if present.
    """
    spans_col = "spans" + "_" * max(map(len, docs.columns))
    joined = docs.join(
        edits.select("doc_id", col("spans").alias(spans_col)), "doc_id", "left"
    )
    joined = joined.withColumn("text", edit_fn(col("text"), col(spans_col)))
    if "n_chars" in docs.columns:
        joined = joined.withColumn(
            "n_chars", expr(f"if({spans_col} IS NULL, n_chars, length(text))")
        )
    return joined.select(
        *["`" + name.replace("`", "``") + "`" for name in docs.columns]
    )
