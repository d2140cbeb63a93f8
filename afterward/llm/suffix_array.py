"""Distributed suffix array and longest common prefix (LCP) construction using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from afterward.llm.groups import (
    join_group_summary,
    store_with_partition_id,
    aggregate_groups,
)
from afterward.operators.ordering import with_previous_row
from afterward.runtime import materialize_as_parquet


def build_suffix_array(symbols: DataFrame, sequence_cols: Sequence[str]) -> DataFrame:
    """Sort the suffixes of all sequences and compute each suffix's LCP with its predecessor.

    ``symbols`` has one row per element: the non-null ``sequence_cols``, the sequence's ``length``, the
    element's zero-based position ``start``, and its non-negative ``symbol``. The result adds ``slot`` and ``lcp``.
    Ordered by ``symbol`` and ``slot``, the rows form the suffix array, and ``lcp`` is the number of leading
    symbols that a suffix shares with its predecessor.
    """
    ranked_df = _rank_by_doubling(symbols, sequence_cols).withColumn(
        "order", F.struct("ranks", *sequence_cols, "start")
    )
    adjacent_df = with_previous_row(
        ranked_df, "symbol", "order", [*sequence_cols, "start", "length", "ranks"]
    )
    lcp_df = _with_lcp(
        adjacent_df.withColumnRenamed("position", "slot"),
        sequence_cols,
        [*symbols.columns, "slot"],
    )
    return lcp_df.select(*symbols.columns, "slot", "lcp")


def rank_groups(summary_df: DataFrame, keys: Sequence[str], rank_col: str) -> DataFrame:
    """Add a rank column that increases with ``keys``. Ranks may have gaps, so no row count is needed."""
    sorted_df = summary_df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return materialize_as_parquet(
        sorted_df.withColumn(rank_col, F.monotonically_increasing_id()), "ranks"
    )


def _rank_by_doubling(symbols: DataFrame, sequence_cols: Sequence[str]) -> DataFrame:
    """Add ``ranks``, the ranks of each suffix's prefixes of length 1, 2, 4, ... These arrays sort in suffix order.

    Each prefix-doubling round ranks the distinct pairs of a prefix's rank and the next prefix's rank. A sequence
    is excluded once the prefix length reaches its own, so later rounds process only the few long sequences.
    """
    sequence_window = Window.partitionBy(*sequence_cols).orderBy("start")
    pair_cols = ["head", "tail"]

    def materialize_rank_pairs(suffixes_df: DataFrame, prefix_length: int) -> DataFrame:
        return store_with_partition_id(
            suffixes_df.withColumn(
                "tail", F.lead("head", prefix_length, -1).over(sequence_window)
            ),
            "suffixes",
        )

    active_df = materialize_rank_pairs(
        symbols.selectExpr("*", "array(symbol) AS ranks", "symbol AS head"), 1
    )
    max_length = active_df.agg(F.max("length")).first()[0] or 0
    finished_dfs, prefix_length = [], 1
    while prefix_length < max_length:
        finished_dfs.append(active_df.filter(f"length <= {prefix_length}"))
        active_df = active_df.filter(f"length > {prefix_length}")
        ranked_df = join_group_summary(
            active_df,
            rank_groups(aggregate_groups(active_df, pair_cols), pair_cols, "rank"),
            pair_cols,
        )
        prefix_length *= 2
        active_df = materialize_rank_pairs(
            ranked_df.selectExpr(
                *symbols.columns, "array_append(ranks, rank) AS ranks", "rank AS head"
            ),
            prefix_length,
        )
    return reduce(DataFrame.unionByName, finished_dfs, active_df).select(
        *symbols.columns, "ranks"
    )


def _with_lcp(
    adjacent_df: DataFrame, sequence_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the exact LCP length of each suffix and the ``previous`` one.

    Matching ranks bound the LCP within a factor of two. If a pair continues the pair one symbol to its left,
    both matches end at the same position. Only the remaining, irreducible pairs compare symbols between their
    bounds, which takes O(n log n) comparisons in total (Kärkkäinen, Manzini and Puglisi).
    """
    suffix_keys = [*sequence_cols, "start"]
    sequence_window = Window.partitionBy(*sequence_cols).orderBy("start")
    matching_levels_sql = "coalesce(array_size(filter(zip_with(ranks, previous.ranks, (a, b) -> a = b), same -> same)), 0)"
    suffix_lengths_sql = "length - start, previous.length - previous.start"
    alignment = F.struct(
        *(f"previous.{name}" for name in sequence_cols),
        F.expr("previous.start - start AS shift"),
    )
    is_reducible = F.col("previous").isNotNull() & alignment.eqNullSafe(
        F.lag(alignment).over(sequence_window)
    )
    bounds_df = adjacent_df.select(
        *columns,
        F.struct(*(f"previous.{name}" for name in suffix_keys)).alias("other"),
        F.expr(
            f"least(shiftleft(1L, {matching_levels_sql}) DIV 2, {suffix_lengths_sql}) AS at_least"
        ),
        F.expr(
            f"least(shiftleft(1L, {matching_levels_sql}) - 1, {suffix_lengths_sql}) AS at_most"
        ),
        is_reducible.alias("continues"),
    )
    pairs_df = materialize_as_parquet(bounds_df, "neighbours")

    probes_df = pairs_df.filter("NOT continues AND at_least < at_most").selectExpr(
        f"struct({', '.join(suffix_keys)}) AS own",
        "other",
        "explode(sequence(int(at_least), int(at_most) - 1)) AS depth",
    )
    for side in ("own", "other"):
        symbol_lookup_df = pairs_df.selectExpr(
            *suffix_keys, f"symbol AS {side}_symbol"
        ).hint("merge")
        keyed_probes_df = probes_df.selectExpr(
            "*",
            *(f"{side}.{name}" for name in sequence_cols),
            f"{side}.start + depth AS start",
        )
        probes_df = keyed_probes_df.join(symbol_lookup_df, suffix_keys).drop(
            *suffix_keys
        )
    mismatches_df = probes_df.filter("own_symbol != other_symbol").select(
        "own.*", "depth"
    )
    first_mismatches_df = mismatches_df.groupBy(*suffix_keys).agg(
        F.min("depth").alias("mismatch")
    )

    match_end = F.last(
        F.expr("IF(continues, NULL, start + coalesce(mismatch, at_most))"),
        ignorenulls=True,
    )
    joined_df = pairs_df.join(first_mismatches_df.hint("merge"), suffix_keys, "left")
    return joined_df.withColumn("lcp", match_end.over(sequence_window) - F.col("start"))
