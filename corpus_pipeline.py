"""Five-stage pipeline that turns raw documents into packed training tokens.

Each stage takes a Spark session, the previous stage's output, and the corpus directory, whose ``labels`` table is
used to train the quality model. All stages except the last preserve their input columns, regardless of name. Null
and empty texts pass through, and empty input produces empty output. From the second stage on, rows with a null
``doc_id`` are dropped and the rest are deduplicated by ``doc_id``, keeping the row with the maximum text value.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from spokehouse.llm import jaccard_join, packing, quality, secret_scan, substring_dedup
from spokehouse.llm.queries import (
    END_OF_DOCUMENT,
    default_tokenizer,
    read_table,
    training_labels,
)
from spokehouse.llm.runtime import stored
from spokehouse.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a compression classifier trained on the corpus's labelled documents."""
    model = quality.fit_quality_model(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return quality.drop_low_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 13 or more words that also appear in an earlier document."""
    return substring_dedup.deduplicate_substrings(docs, min_words=13)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that match known patterns and high-entropy tokens that appear in only one source."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and its position in a training sequence."""
    chunks = packing.split_into_pieces(docs, default_tokenizer(spark), END_OF_DOCUMENT)
    return packing.pack_pieces(chunks.withColumn("ids_crc32", crc32("token_ids")))


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.corpus)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
