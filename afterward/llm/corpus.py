"""Shared helpers for document tables: document keys, column preservation and training samples."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.functions.sql import lookup
from afterward.operators.joins import join_large
from afterward.operators.ordering import deduplicate_by_key
from afterward.runtime import collect_at_most, materialize_as_parquet

# Composite key (id, then text hash) that identifies and orders documents even when ids are null or duplicated.
DOCUMENT_KEY_COLUMNS = ("doc", "version")
DOC_ORDER = f"coalesce(bigint(doc_id), {2**63 - 1})"
DOCUMENT_KEY_EXPRS = (f"{DOC_ORDER} AS doc", "xxhash64(coalesce(text, '')) AS version")


def apply_preserving_columns(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters documents or rewrites ``text``, and return exactly the input columns.

    Passthrough columns are packed into one struct, so their names cannot collide with those the transform uses.
    """
    passthrough_columns = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in documents.columns
        if name != "text"
    ]
    result = transform(
        documents.select(
            "doc_id", "text", F.struct(*passthrough_columns).alias("carried")
        )
    )
    return result.select(
        *(
            name if name == "text" else F.col("carried")[name].alias(name)
            for name in documents.columns
        )
    )


def sample_training_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, balanced: bool = False
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by hash, returning ``doc_id``, the full ``text`` and ``label``.

    ``labels`` has columns ``doc_id`` and ``label``; rows with a null in either are excluded. The sample is
    uniform or, if ``balanced``, stratified to about the same size for every label with enough rows. Only ids are
    shuffled for sampling, and the join that fetches the texts broadcasts at most ``max_rows`` rows.
    """
    labelled = join_large(
        labels.select("doc_id", "label").dropna(),
        documents.select("doc_id"),
        "doc_id",
        "left_semi",
    )
    labelled = labelled.distinct().withColumn(
        "stratum", F.col("label") if balanced else F.lit(0)
    )
    stratum_sizes = dict(
        collect_at_most(
            labelled.groupBy("stratum").count(), max_rows, "distinct labels"
        )
    )
    expected_rank_expr = (
        f"(xxhash64(doc_id) / {2.0**64}D + 0.5) * {lookup('stratum', stratum_sizes, 0)}"
    )
    # Pre-filter with a safety margin to prune nearly all rows before the final top-k.
    candidates = labelled.withColumn("place", F.expr(expected_rank_expr)).filter(
        f"place < {1.1 * max_rows + 100}"
    )
    sampled = (
        candidates.orderBy("place", "doc_id", "label")
        .limit(max_rows)
        .select("doc_id", "label")
    )
    examples = documents.selectExpr("doc_id", "coalesce(text, '') AS text").join(
        F.broadcast(sampled), "doc_id"
    )
    return materialize_as_parquet(
        deduplicate_by_key(examples, "doc_id", "label", latest_by=["text"]),
        "training-sample",
    )
