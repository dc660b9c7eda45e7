"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range. No Python runs in tasks.

Whether a shingle is kept depends on the shingle alone (Irber et al., "FracMinHash", 2022). So a sketch grows with its
text, the sketch of several texts is the union of theirs, and the share of one sketch found in another estimates how
much of a paragraph lies in a book, where sketches of a fixed size would share nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    count,
    explode_outer,
    expr,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from spokehouse.llm.runtime import stored
from spokehouse.llm.skew import HotKeys

SHINGLE_WORDS = 5
SAMPLE_FRACTION = 1 / 8


def sketch(
    text: Column | str,
    shingle_words: int = SHINGLE_WORDS,
    fraction: float = SAMPLE_FRACTION,
) -> Column:
    """The distinct 63-bit shingle hashes of a whole text that lie in the lowest ``fraction`` of their range, ascending.

    Words are split at ASCII white space and compared in lower case. A text shorter than a shingle is one shingle.
    The sketch of a null or blank text is empty, and that of a text with few shingles may be.
    """
    return sort_array(
        array_distinct(
            downsample_hashes(_shingle_hashes(text, shingle_words), fraction)
        )
    )


def fingerprint(
    text: Column | str,
    shingle_words: int = SHINGLE_WORDS,
    fraction: float = SAMPLE_FRACTION,
) -> Column:
    """The ``sketch`` of a text or, if that is empty, its least hash, so that short texts do not all look alike.

    Only a null or blank text has an empty fingerprint. Compare fingerprints by ``resemblance``; for containment and
    merging, ``thinned`` gives back the sketch.
    """

    def kept(hashes: Column) -> Column:
        return array_union(
            downsample_hashes(hashes, fraction), array_compact(array(array_min(hashes)))
        )

    return sort_array(_bind_once(_shingle_hashes(text, shingle_words), kept))


def downsample_hashes(
    hashes: Column | str, fraction: float = SAMPLE_FRACTION
) -> Column:
    """The hashes in the lowest ``fraction`` of their range. It also makes a finer sketch comparable with a coarser."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    return F.filter(hashes, lambda value: value <= int(fraction * 2**63) - 1)


def sketch_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    fraction: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Every row, repeated or not, with the ``sketch`` of its text, which replaces a column of that name."""
    return docs.withColumn("sketch", sketch("text", shingle_words, fraction))


def sketch_to_hex(hashes: Column | str) -> Column:
    """A sketch as a string, with 16 hexadecimal digits per hash."""
    return array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")


def merge_sketches(one: Column | str, other: Column | str) -> Column:
    """The sketch of the shingles of both texts."""
    return sort_array(array_union(one, other))


def containment(part: Column | str, whole: Column | str) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has too. Null if the part's sketch is empty."""
    return try_divide(size(array_intersect(part, whole)), size(part))


def resemblance(one: Column | str, other: Column | str) -> Column:
    """The estimated Jaccard similarity of two texts. Equal sketches give 1, even empty ones."""
    shared = size(array_intersect(one, other))
    either = size(array_union(one, other))
    return coalesce(try_divide(shared, either), lit(1.0))


def merge_sketches_by(sketched: DataFrame, *keys: str) -> DataFrame:
    """The merged ``sketch`` of each group, or of all rows, with one row per ``hash``, since a group may be huge."""
    return (
        sketched.select(*keys, explode_outer("sketch").alias("hash"))
        .dropna(subset="hash")
        .distinct()
    )


def containment_in_corpus(sketched: DataFrame, corpus: DataFrame) -> DataFrame:
    """Each ``doc_id`` with its ``n_hashes`` and its ``containment`` in all rows of ``corpus`` together.

    Both tables have a ``sketch``. Rows that share an id are merged. The containment of an empty sketch is null.
    """
    hashes = stored(
        sketched.select("doc_id", explode_outer("sketch").alias("hash")).distinct()
    )
    asked = stored(
        hashes.groupBy("hash")
        .count()
        .join(merge_sketches_by(corpus).withColumn("found", lit(1)), "hash", "left")
    )
    looked_up = HotKeys(asked, "hash", "count").join(
        hashes, asked.filter("found = 1"), "hash", "left"
    )
    share = expr("try_divide(count(found), count(hash)) AS containment")
    return looked_up.groupBy("doc_id").agg(count("hash").alias("n_hashes"), share)


def _shingle_hashes(text: Column | str, shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def hashes(words: Column) -> Column:
        def shingle(start: Column) -> Column:
            return shiftrightunsigned(
                xxhash64(*(get(words, start + step) for step in range(shingle_words))),
                1,
            )

        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        return when(size(words) > 0, transform(starts, shingle)).otherwise(array())

    return _bind_once(regexp_extract_all(lower(text), lit(r"\S+"), 0), hashes)


def _bind_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function(value)``, with the value computed once however often the function names it."""
    return transform(array(value), function)[0]
