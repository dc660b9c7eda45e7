"""Predefined corpus queries. Each takes a Spark session and a folder of Parquet tables and returns a DataFrame.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality) and ``embeddings`` (vec_id,
embedding). Queries return digests in place of long texts or token ids.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, expr, lit, regexp_replace, sha2, trim

from spokehouse.llm import (
    bpe,
    jaccard_join,
    neighbours,
    packing,
    quality,
    secret_scan,
    sharding,
    substring_dedup,
)

VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
SHARDS = 256

# Hold out a quarter of the labels from training to measure accuracy.
_IS_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Tokenizer:
    """Load the byte-level BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
    )


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels that are not held out."""
    return read_table(spark, folder, "labels").filter(f"NOT {_IS_HELD_OUT}")


def equivalent_sql(query_name: str) -> str:
    """Return the DuckDB SQL equivalent of the named query."""
    return (Path(__file__).with_name("sql") / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 13-word spans duplicated from an earlier document, and hash the remaining text."""
    deduplicated = substring_dedup.remove_duplicate_spans(
        read_table(spark, folder, "documents"), min_words=13
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count, using three-word shingles and a Jaccard threshold of 0.9."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=3, threshold=0.9
    )


def secrets_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, counts by kind, and counts of live and example secrets."""

    def format_spans(spans_expr: str) -> Column:
        return expr(
            f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    def count_spans(field: str, value: str) -> Column:
        return expr(
            f"bigint(size(filter(spans, span -> span.{field} = '{value}'))) AS n_{value}"
        )

    return secret_scan.secret_spans(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_spans("kind", kind.name) for kind in secret_scan.BASE_PATTERNS),
        _sha256(format_spans("filter(spans, span -> span.kind != 'live')")).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
        count_spans("kind", "live"),
        count_spans("verdict", "example"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its lookup table slot and shard."""
    return sharding.assign_shards(read_table(spark, folder, "documents"), SHARDS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs = read_table(spark, folder, "documents")
    scored = quality.score_quality(
        docs, quality.fit_quality_model(docs, training_labels(spark, folder))
    )
    predicted = f"int(score >= {quality.THRESHOLD}D) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "score", predicted
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = packing.split_into_pieces(
        read_table(spark, folder, "documents"),
        default_tokenizer(spark),
        END_OF_DOCUMENT,
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    tokenizer = default_tokenizer(spark)
    return bpe.encode_documents(
        read_table(spark, folder, "documents"), tokenizer
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        _sha256(tokenizer.decode("token_ids")).alias("decoded_sha256"),
    )


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)
