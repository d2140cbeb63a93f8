"""Exact deduplication with skew handling for very frequent texts. Uses DataFrame operations only.

Texts are duplicates if they are identical after lower-casing A to Z, and null text is treated as empty. The
row with the largest id in each group is kept. Null ids rank last, and exactly one row is kept in a tie.
Empty input returns no rows.

A Misra-Gries sketch finds candidate heavy-hitter digests, and an exact count verifies them and picks the id to
keep for each. The result is broadcast, so their duplicates are resolved map-side. Only the remaining rows are
shuffled, and among those no text accounts for more than ``heavy_share`` of the corpus.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from afterward.functions.sql import exprs
from afterward.llm.corpus import apply_preserving_columns
from afterward.operators.ordering import deduplicate_by_key
from afterward.runtime import materialize_as_parquet, shuffle_partitions

HEAVY_HITTER_SHARE = 1e-3

# For pure ASCII, lower() is equivalent to translate() and much faster.
_NORMALISED_TEXT = f"""IF(octet_length(text) = length(text), lower(text),
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'))"""
_DIGEST = f"sha2({_NORMALISED_TEXT}, 256) AS text_sha256"
_IS_HEAVY_HITTER_DUPLICATE = "heavy_size IS NOT NULL AND NOT doc_id <=> winner_id"


def find_exact_duplicates(
    documents: DataFrame, heavy_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``text_sha256`` for each row.

    The texts are read once, and only digests are shuffled. Other columns are ignored.
    """
    digests = _compute_digests(documents)
    annotated = digests.join(
        _find_heavy_hitters(digests, heavy_share), "text_sha256", "left"
    )
    heavy_hitter_duplicates = annotated.filter(_IS_HEAVY_HITTER_DUPLICATE).selectExpr(
        "doc_id",
        "winner_id AS keep_id",
        "heavy_size AS group_size",
        "false AS kept",
        "text_sha256",
    )
    rank_window = Window.partitionBy("text_sha256").orderBy(F.desc_nulls_last("doc_id"))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_rows = annotated.filter(f"NOT ({_IS_HEAVY_HITTER_DUPLICATE})").select(
        "doc_id",
        F.max("doc_id").over(group_window).alias("keep_id"),
        F.coalesce("heavy_size", F.count("*").over(group_window)).alias("group_size"),
        (F.row_number().over(rank_window) == 1).alias("kept"),
        "text_sha256",
    )
    return heavy_hitter_duplicates.unionByName(remaining_rows)


def drop_exact_duplicates(
    documents: DataFrame, heavy_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Drop exact duplicates, preserving all columns. Heavy-hitter duplicates are filtered out before the shuffle."""

    def deduplicate(df: DataFrame) -> DataFrame:
        annotated = df.selectExpr("*", _DIGEST).join(
            _find_heavy_hitters(_compute_digests(df), heavy_share),
            "text_sha256",
            "left",
        )
        return deduplicate_by_key(
            annotated.filter(f"NOT ({_IS_HEAVY_HITTER_DUPLICATE})"),
            "text_sha256",
            latest_by=["doc_id", "text"],
        )

    return apply_preserving_columns(documents, deduplicate)


def _compute_digests(documents: DataFrame) -> DataFrame:
    return materialize_as_parquet(documents.selectExpr("doc_id", _DIGEST), "digests")


def _find_heavy_hitters(digests: DataFrame, support: float) -> DataFrame:
    """Return the id to keep and size of each group above ``support``, for broadcast (at most ``1 / support`` rows)."""
    # The final step merges one sketch per partition, so the partition count must not grow with the corpus.
    sketch = digests.coalesce(shuffle_partitions(digests.sparkSession)).freqItems(
        ["text_sha256"], support
    )
    candidates = sketch.select(F.explode(sketch.columns[0]).alias("text_sha256"))
    heavy_hitters = (
        digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(*exprs("max(doc_id) AS winner_id", "count(*) AS heavy_size"))
        .filter(F.col("heavy_size") > max(support * digests.count(), 1))
    )
    return F.broadcast(materialize_as_parquet(heavy_hitters, "heavy-digests"))
