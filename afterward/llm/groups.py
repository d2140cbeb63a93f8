"""Skew-resistant joins of group aggregates back to their rows.

Each row is salted with ``home``, derived from its source partition id. Groups are pre-aggregated map-side along
with their set of salts, and each summary is then replicated once per salt. The rows of a hot key therefore stay
spread over as many tasks as they came from, and a single-row key is never replicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from afterward.functions.sql import exprs
from afterward.runtime import materialize_as_parquet, shuffle_partitions


def store_with_partition_id(df: DataFrame, purpose: str) -> DataFrame:
    """Add the ``home`` salt column and materialize the rows, so that all readers and retries see the same salts."""
    salt_expr = f"spark_partition_id() % {shuffle_partitions(df.sparkSession)} AS home"
    return materialize_as_parquet(df.drop("home").selectExpr("*", salt_expr), purpose)


def aggregate_groups(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Return one row per group, with the aggregates and the group's distinct salts in ``homes``."""
    return df.groupBy(*keys).agg(*exprs(*aggregates, "collect_set(home) AS homes"))


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each group's summary to its rows on the group keys and the ``home`` salt."""
    salted_summary = summary.selectExpr("*", "explode(homes) AS home").drop("homes")
    return df.join(salted_summary.hint("merge"), [*keys, "home"], how)
