"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the previous stage's output documents and the input table directory.
All but the last preserve their input columns, whatever their names. See each stage's operator for how it
handles null and empty texts, null ids, duplicate rows and empty tables.

    python corpus_pipeline.py --input <folder of tables> --output <store>
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.llm import (
    bpe,
    decontamination,
    job,
    line_dedup,
    quality,
    queries,
    simhash,
)
from afterward.runtime import get_session, materialize_as_parquet
from afterward.sources.store import Store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``. No-op without labels."""
    return quality.drop_low_quality(docs, queries.fit_quality(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences (keeping the first), drop documents emptied by this, and recompute ``n_chars``."""
    deduplicated_df = line_dedup.drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster connected by a SimHash Hamming distance of at most 3."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE token ids and whether they round-trip to its text. Null text is treated as empty."""
    vocabulary = bpe.Vocabulary.from_rank_file(
        queries.tokenizer_path(queries.RANK_FILE)
    )
    return bpe.encode_documents(docs, vocabulary, decode=True).selectExpr(
        "doc_id",
        "n_tokens",
        "token_ids",
        "decoded = binary(coalesce(text, '')) AS decodes_to_text",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate Parquet to shared scratch space."""
    docs = queries.read(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Keep every stage's result in a store, resume if an earlier run stopped, and print what each stage left."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="folder with the documents, labels and benchmark tables",
    )
    parser.add_argument("--output", required=True, help="folder of the store")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("afterward").setLevel(logging.INFO)
    store = Store(get_session(args.master), args.output)
    job.run_stages(store, STAGES, args.input, side_tables=("labels", "benchmark")).show(
        truncate=False
    )
    for name, _ in STAGES:
        print(name, *store.folders(name))


if __name__ == "__main__":
    main()
