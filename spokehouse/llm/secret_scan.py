"""Detect credentials in text and classify them by how widely they occur, without Python UDFs.

Example keys from documentation appear across many repositories and owners, while a leaked key is usually confined to
one owner. Each candidate is hashed and given a verdict based on its corpus-wide distinct repository and owner counts:

``example``  widely copied
``live``     looks random and has at most one owner
``unclear``  anything else
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    inline,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from spokehouse.llm.documents import apply_span_edits, deduplicate_by_key
from spokehouse.llm.runtime import stored
from spokehouse.llm.skew import HotKeys


@dataclass(frozen=True)
class SecretPattern:
    """A regex that matches ASCII text. Capture group ``secret_group`` holds the secret and must end the match."""

    name: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1


ASSIGNMENT_REGEX = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Patterns reported regardless of verdict: assignments to credential-like names, access key ids and long hex strings.
BASE_PATTERNS = (
    SecretPattern("assign", ASSIGNMENT_REGEX, secret_group=2, min_length=8),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
# A long mixed-case alphanumeric string is weak evidence by itself, so it is reported only when classified as live.
BARE_TOKEN = SecretPattern(
    "token",
    r"(?<![\w+/-])(?=[\w+/-]{20})(?=[\w+/-]*\d)(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])[\w+/-]+",
)
PLACEHOLDER_WORDS = (
    "example",
    "sample",
    "changeme",
    "placeholder",
    "dummy",
    "your",
    "xxxx",
    "12345678",
)
MIN_DISTINCT_CHARACTERS = 6


@dataclass(frozen=True)
class Ownership:
    """SQL expressions for a document's owner and repository, and the count thresholds for the ``example`` verdict.

    Null owners and repositories are treated as unknown and are not counted.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


def find_secrets(docs: DataFrame, ownership: Ownership = Ownership()) -> DataFrame:
    """Return one row per finding: ``doc_id``, ``kind``, ``start``, ``secret_start``, ``end``, ``secret_sha256``,
    ``repositories``, ``owners`` and ``verdict``. The plaintext secret is neither returned nor shuffled.

    Matches of the same kind are found left to right and do not overlap. Offsets are in code points, zero-based and
    end-exclusive. Null and empty texts have no findings. Rows with a null id are dropped, and duplicate ids are
    deduplicated by keeping the maximum text.
    """
    return _compute_findings(deduplicate_by_key(docs), ownership).drop("byte_end")


def secret_spans(docs: DataFrame, ownership: Ownership = Ownership()) -> DataFrame:
    """Return each ``doc_id`` with its ``spans`` (``kind``, ``start``, ``end``, ``verdict``), sorted by start and kind.

    Each base pattern match produces a span. Each secret classified as live also produces a span of kind ``live``.
    """
    docs = deduplicate_by_key(docs)
    findings = _compute_findings(docs, ownership)
    base_spans = findings.filter(col("kind") != BARE_TOKEN.name).select(
        "doc_id", "kind", "start", "end", "verdict"
    )
    live_spans = findings.filter("verdict = 'live'").selectExpr(
        "doc_id", "verdict", "secret_start", "end", "verdict"
    )
    kind_order = array_position(
        lit([*(kind.name for kind in BASE_PATTERNS), "live"]), col("kind")
    )
    spans = sort_array(
        collect_set(
            struct("start", kind_order.alias("order"), "end", "kind", "verdict")
        )
    )
    spans = transform(spans, lambda span: span.dropFields("order"))
    spans_by_doc = (
        base_spans.union(live_spans).groupBy("doc_id").agg(spans.alias("spans"))
    )
    all_docs = docs.select("doc_id").join(spans_by_doc, "doc_id", "left")
    return all_docs.selectExpr("doc_id", "coalesce(spans, array()) AS spans")


def redact_secrets(
    docs: DataFrame,
    ownership: Ownership = Ownership(),
    keep_examples: bool = False,
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret detected by ``find_secrets`` with ``replacement``, preserving the input columns.

    Overlapping secrets are merged into one redaction. With ``keep_examples``, secrets classified as examples are not
    redacted. Null text stays null.
    """
    docs = deduplicate_by_key(docs)
    findings = _compute_findings(docs, ownership).filter(
        ~(lit(keep_examples) & (col("verdict") == "example"))
    )
    window = "OVER (PARTITION BY doc_id ORDER BY byte_start, byte_end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    gap_spans = (
        "sort_array(collect_list(if(coalesce(reached < byte_start, true), kept, NULL)))"
    )
    trailing_span = "struct(max(byte_end) AS start, bigint(NULL) AS end)"
    retained_spans = (
        findings.selectExpr(
            "doc_id", "byte_end - (end - secret_start) AS byte_start", "byte_end"
        )
        .selectExpr("*", f"max(byte_end) {window} AS reached")
        .selectExpr(
            "*", "struct(coalesce(reached, 0) AS start, byte_start AS end) AS kept"
        )
        .groupBy("doc_id")
        .agg(expr(f"array_append({gap_spans}, {trailing_span}) AS spans"))
    )
    return apply_span_edits(
        docs,
        retained_spans,
        lambda text, spans: coalesce(
            array_join(_slice_byte_ranges(text, spans), replacement), text
        ),
    )


def _slice_byte_ranges(text: Column, spans: Column) -> Column:
    """Extract the substring of ``text`` for each byte range in ``spans``.

    The text is cast to binary for constant-time offset lookup, and bound once to avoid copying it for each span.
    """

    def slice_spans(text_bytes: Column) -> Column:
        def slice_span(span: Column) -> Column:
            length = coalesce(span["end"], F.length(text_bytes)) - span["start"]
            return substring(
                text_bytes, (span["start"] + 1).cast("int"), length.cast("int")
            ).cast("string")

        return transform(spans, slice_span)

    return transform(array(text.cast("binary")), slice_spans)[0]


def _compute_findings(docs: DataFrame, ownership: Ownership) -> DataFrame:
    candidates = stored(_candidates(docs, ownership))
    secret_counts = stored(
        candidates.groupBy("secret_sha256").agg(
            expr("count(*) AS occurrences"),
            expr(
                "count(DISTINCT if(repository IS NULL, NULL, struct(owner, repository))) AS repositories"
            ),
            expr("count(DISTINCT owner) AS owners"),
        )
    )
    hot_keys = HotKeys(secret_counts, "secret_sha256", "occurrences")
    is_example = f"owners >= {ownership.example_owners} AND repositories >= {ownership.example_repositories}"
    verdict = f"CASE WHEN {is_example} THEN 'example' WHEN looks_random AND owners <= 1 THEN 'live' ELSE 'unclear' END"
    return (
        hot_keys.join(candidates, secret_counts.drop("occurrences"), "secret_sha256")
        .withColumn("verdict", expr(verdict))
        .filter(f"kind != '{BARE_TOKEN.name}' OR verdict = 'live'")
        .drop("owner", "repository", "looks_random")
    )


def _candidates(docs: DataFrame, ownership: Ownership) -> DataFrame:
    """Extract candidate secrets, computing offsets as a running sum of match lengths and preceding gap lengths."""
    placeholder_regex = "|".join(PLACEHOLDER_WORDS)
    looks_random = (
        f"size(array_distinct(split(secret, ''))) >= {MIN_DISTINCT_CHARACTERS} "
        f"AND secret NOT RLIKE '(?i){placeholder_regex}' AND (kind = 'access' OR secret NOT RLIKE '^([a-z_.-]*|[A-Z_.-]*)$')"
    )
    window = "OVER (PARTITION BY doc_id, kind ORDER BY number)"
    return (
        docs.selectExpr(
            "doc_id",
            f"{ownership.owner} AS owner",
            f"{ownership.repository} AS repository",
            "text",
        )
        .select(
            "*", inline(concat(*map(_extract_matches, (*BASE_PATTERNS, BARE_TOKEN))))
        )
        .selectExpr(
            "* EXCEPT (text, secret)",
            "length(secret) AS secret_length",
            "sha2(secret, 256) AS secret_sha256",
            f"{looks_random} AS looks_random",
        )
        .selectExpr(
            "*",
            f"sum(gap + length) {window} AS end",
            f"sum(gap_bytes + length) {window} AS byte_end",
        )
        .filter("secret_length >= min_length")
        .selectExpr(
            *(
                "doc_id",
                "owner",
                "repository",
                "kind",
                "end - length AS start",
                "end - secret_length AS secret_start",
            ),
            *("end", "byte_end", "secret_sha256", "looks_random"),
        )
    )


def _extract_matches(kind: SecretPattern) -> Column:
    """Extract all matches of one pattern from ``text``. Most texts have no match and are scanned only once."""

    def build_match_struct(pair: Column, index: Column) -> Column:
        return struct(
            lit(kind.name).alias("kind"),
            lit(kind.min_length).alias("min_length"),
            index.alias("number"),
            F.length(pair["gap"]).alias("gap"),
            octet_length(pair["gap"]).alias("gap_bytes"),
            F.length(pair["match"]).alias("length"),
            regexp_extract(pair["match"], kind.pattern, kind.secret_group).alias(
                "secret"
            ),
        )

    matches = regexp_extract_all("text", lit(kind.pattern), 0)
    gaps = split("text", kind.pattern)
    pairs = F.filter(
        arrays_zip(matches.alias("match"), gaps.alias("gap")),
        lambda pair: pair["match"].isNotNull(),
    )
    return when(
        col("text").rlike(kind.pattern), transform(pairs, build_match_struct)
    ).otherwise(array())
