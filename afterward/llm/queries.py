"""Queries that run each operator on a data directory with production settings and return easily compared results.

The directory contains ``documents.parquet`` and, where needed, ``labels.parquet`` (``doc_id``, ``quality``) and
``benchmark.parquet`` (``item_id``, ``text``). Tokenizer files are loaded from ``tokenizer_dir``, which defaults to
the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.llm import (
    bpe,
    language_id,
    language_model,
    quality,
    simhash,
    token_files,
)
from afterward.llm.decontamination import find_contamination
from afterward.llm.exact_dedup import find_exact_duplicates
from afterward.llm.line_dedup import deduplicate_lines
from afterward.llm.substring_dedup import remove_repeated_passages
from afterward.runtime import create_scratch_dir
from afterward.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids match no fold."""
    return F.expr(f"crc32(string(doc_id)) % {n_folds} <=> {fold}")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def fit_quality(documents: DataFrame, data_dir: str) -> quality.QualityClassifier:
    """Fit a quality classifier on the documents using the labels in ``data_dir``, with one third held out."""
    labels = read(documents.sparkSession, data_dir, "labels").filter(~in_fold(1, 3))
    return quality.fit_quality_classifier(
        documents, labels.selectExpr("doc_id", "quality AS label")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines from each document, except short runs with no letters or digits."""
    return deduplicate_lines(read(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 80% of the corpus."""
    return language_model.score_documents(read(spark, data_dir), held_out=in_fold(1, 5))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on the ``lang`` labels of 80% of the corpus."""
    documents = read(spark, data_dir)
    held_out = in_fold(0, 5)
    labels = documents.filter(~held_out).selectExpr("doc_id", "lang AS label")
    predictions = language_id.identify_languages(
        documents, language_id.fit_language_classifier(documents, labels)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label at a 0.5 threshold."""
    documents = read(spark, data_dir)
    scored = quality.score_quality(documents, fit_quality(documents, data_dir))
    return scored.select(
        "doc_id",
        in_fold(1, 3).alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    groups = simhash.find_near_duplicates(read(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and the row retained from that group."""
    return find_exact_duplicates(read(spark, data_dir))


def packed_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as bit-packed token files, read them back, and return each document's offset and checksum."""
    output_dir = create_scratch_dir(spark, "token-files")
    tokenizer_file = tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    token_files.write_token_files(
        read(spark, data_dir), tokenizer_file, output_dir, end_id=0
    )
    stored_tokens = token_files.read_token_files(spark, output_dir, as_bytes=True)
    return stored_tokens.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents and return word counts and a digest of each remaining text."""
    normalized_text = (
        r"trim(regexp_replace(text, '[ \\x09-\\x0D]{2,}|[\\x09-\\x0D]', ' '))"
    )
    deduplicated = remove_repeated_passages(read(spark, data_dir))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a digest of the matched item ids, and a contamination flag."""
    return find_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.from_rank_file(tokenizer_path(RANK_FILE, tokenizer_dir))
    return bpe.encode_documents(
        read(spark, data_dir), vocabulary, as_bytes=True, decode=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
