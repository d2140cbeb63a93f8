"""Skew-resistant ordering and window operations for groups of any size.

A window sends a whole group to one task, which fails for a model with billions of scores or a patient
number shared by all unidentified patients. These operators range-partition rows into contiguous, evenly
sized slices. Each slice is processed independently, then adjusted using a small summary of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from afterward.functions.sql import exprs, sums
from afterward.operators.joins import join_null_safe, join_summary
from afterward.runtime import materialize, shuffle_partitions, compute_num_partitions

SLICE = "_slice"
# Sorting this many encounters takes about 200 MB. Spark sizes tasks by compressed bytes, a poor proxy for sort memory.
ROWS_PER_TASK = 250_000

SortOrder = Sequence[str | Column]


def deduplicate_by_key(
    rows: DataFrame, *key: str, latest_by: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per key: the latest by ``latest_by`` (nulls count as oldest), or an arbitrary row if omitted.

    Spark applies the per-key limit on the map side, so a hot key is never shuffled in full.
    """
    key_columns = ", ".join(key)
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in latest_by) or key_columns
    rank_expr = f"row_number() OVER (PARTITION BY {key_columns} ORDER BY {order_by})"
    return (
        rows.selectExpr("*", f"{rank_expr} AS _rank").filter("_rank = 1").drop("_rank")
    )


def top_n_rows(rows: DataFrame, order: SortOrder, count: int) -> DataFrame:
    """Return the first ``count`` rows with their 1-based ``position``. ``order`` must be a total order."""
    return (
        rows.orderBy(*order)
        .limit(count)
        .select(F.row_number().over(Window.orderBy(*order)).alias("position"), "*")
    )


def num_partitions_args(df: DataFrame, rows: int) -> list[int]:
    """Return ``[numPartitions]`` for repartitioning this many rows, or ``[]`` to defer to Spark if they fit one task."""
    return (
        [compute_num_partitions(df.sparkSession, rows, 1, ROWS_PER_TASK)]
        if rows > ROWS_PER_TASK
        else []
    )


def cluster_by_key(rows: DataFrame, *key: str, count: int = 0) -> DataFrame:
    """Range-partition and sort rows for writing, so each file covers a narrow key range for data skipping.

    If the row ``count`` is given, partitions are limited to roughly ``ROWS_PER_TASK`` rows.
    """
    return rows.repartitionByRange(
        *num_partitions_args(rows, count), *key
    ).sortWithinPartitions(*key)


def deduplicate_and_cluster(
    rows: DataFrame, key: str, latest_by: Sequence[str] = ()
) -> DataFrame:
    """Combine ``deduplicate_by_key`` and ``cluster_by_key`` in one shuffle, with bounded rows per task.

    Rows are counted per key first. If a single key could fill a task, map-side deduplication runs before clustering.
    """
    num_rows, num_keys, max_key_rows = (
        rows.groupBy(key)
        .count()
        .selectExpr("sum(count)", "count(*)", "max(count)")
        .first()
    )
    if num_keys and max_key_rows > min(
        max(num_rows // shuffle_partitions(rows.sparkSession), 100), ROWS_PER_TASK
    ):
        return cluster_by_key(
            deduplicate_by_key(rows, key, latest_by=latest_by), key, count=num_keys
        )
    partitioned = rows.repartitionByRange(
        *num_partitions_args(rows, num_rows or 0), key
    )
    return deduplicate_by_key(
        partitioned, key, latest_by=latest_by
    ).sortWithinPartitions(key)


def slice_by_range(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition rows and add the partition id as ``SLICE``, which is non-decreasing in sort order.

    Range boundaries are sampled, so the result is materialised to give all consumers the same slices.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn(SLICE, F.spark_partition_id())
    )


def preceding_slices_window(groups: Sequence[str]) -> WindowSpec:
    """Return a window over a group's preceding slices. Expects one summary row per group and slice."""
    return (
        Window.partitionBy(*groups)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_row_number(
    rows: DataFrame, groups: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``."""
    sort_keys = [*groups, *order]
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sliced = materialize(
        sorted_rows.selectExpr(
            "*",
            f"spark_partition_id() AS {SLICE}",
            "monotonically_increasing_id() AS _row",
        )
    )
    slice_stats = sliced.groupBy(*groups, SLICE).agg(
        *exprs("min(_row) AS _first", "count(*) AS _rows")
    )
    offsets = slice_stats.select(
        *groups,
        SLICE,
        "_first",
        F.sum("_rows").over(preceding_slices_window(groups)).alias("_before"),
        F.sum("_rows").over(Window.partitionBy(*groups)).alias("group_size"),
    )
    return (
        join_summary(sliced, offsets, [*groups, SLICE])
        .selectExpr("*", "coalesce(_before, 0) + _row - _first + 1 AS position")
        .drop(SLICE, "_row", "_first", "_before")
    )


def with_running_totals(
    rows: DataFrame, groups: Sequence[str], order: SortOrder, sum_columns: Sequence[str]
) -> DataFrame:
    """Add an inclusive cumulative sum ``running_<name>`` and a group total ``total_<name>`` for each of ``sum_columns``.

    Only groups that span slices need an offset, so the broadcast holds at most two rows per slice.
    """
    sliced = slice_by_range(rows, [*groups, *order])
    keys = [*groups, SLICE]
    preceding_window = preceding_slices_window(groups)
    group_window = Window.partitionBy(*groups)
    offsets = (
        sliced.groupBy(*keys)
        .agg(*sums(*sum_columns))
        .select(
            *keys,
            F.count("*").over(group_window).alias("_slices"),
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in sum_columns
            ),
            *(
                F.sum(name).over(group_window).alias(f"_total_{name}")
                for name in sum_columns
            ),
        )
        .filter("_slices > 1")
    )
    slice_window = Window.partitionBy(*keys).orderBy(*order)
    frame_ends = {"so_far": Window.currentRow, "piece": Window.unboundedFollowing}
    windowed = _repartition_by_slice(sliced).withColumns(
        {
            f"_{prefix}_{name}": F.sum(name).over(
                slice_window.rowsBetween(Window.unboundedPreceding, end)
            )
            for prefix, end in frame_ends.items()
            for name in sum_columns
        }
    )
    return join_null_safe(windowed, F.broadcast(offsets), keys).selectExpr(
        *rows.columns,
        *(
            f"coalesce(_before_{name}, 0) + _so_far_{name} AS running_{name}"
            for name in sum_columns
        ),
        *(
            f"coalesce(_total_{name}, _piece_{name}) AS total_{name}"
            for name in sum_columns
        ),
    )


def forward_fill(rows: DataFrame, order: str, column: str) -> DataFrame:
    """Fill nulls in a column with the last preceding non-null value. The broadcast holds one row per slice."""
    sliced = slice_by_range(rows, [order])
    last_values = sliced.groupBy(SLICE).agg(
        *exprs(
            f"max_by({column}, {order}) FILTER (WHERE {column} IS NOT NULL) AS _last"
        )
    )
    preceding_values = last_values.select(
        SLICE,
        F.last("_last", ignorenulls=True)
        .over(preceding_slices_window([]))
        .alias("_carried"),
    )
    last_non_null = F.last(column, ignorenulls=True).over(
        Window.partitionBy(SLICE).orderBy(order)
    )
    windowed = (
        _repartition_by_slice(sliced)
        .withColumn(column, last_non_null)
        .join(F.broadcast(preceding_values), SLICE)
    )
    return windowed.withColumn(column, F.coalesce(column, "_carried")).select(
        *rows.columns, SLICE
    )


def with_previous_row(
    rows: DataFrame, group_key: str, order: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``position``, ``group_size`` and a ``previous`` struct holding ``columns`` lagged by one row.

    Designed for a high-cardinality, non-null group key with a few very large groups. A group can span slices
    only if it is the first group in one, so the two broadcasts hold at most one and two rows per slice, respectively.
    """
    sliced = slice_by_range(rows, [group_key, order])
    row_struct = F.struct(*columns)
    boundary_groups = (
        sliced.groupBy(SLICE).agg(F.min(group_key).alias(group_key)).select(group_key)
    )
    slice_stats = (
        sliced.join(F.broadcast(boundary_groups), group_key, "left_semi")
        .groupBy(group_key, SLICE)
        .agg(F.count("*").alias("_rows"), F.max_by(row_struct, order).alias("_last"))
    )
    boundary_state = slice_stats.select(
        group_key,
        SLICE,
        F.sum("_rows").over(preceding_slices_window([group_key])).alias("_before"),
        F.sum("_rows").over(Window.partitionBy(group_key)).alias("_total"),
        F.last("_last").over(preceding_slices_window([group_key])).alias("_carried"),
    )
    slice_window = Window.partitionBy(group_key, SLICE)
    ordered_window = slice_window.orderBy(order)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windowed = _repartition_by_slice(sliced).withColumns(
        {
            "_position": F.row_number().over(ordered_window),
            "_rows": F.count("*").over(unbounded_window),
            "_previous": F.lag(row_struct).over(ordered_window),
        }
    )
    return windowed.join(
        F.broadcast(boundary_state), [group_key, SLICE], "left"
    ).selectExpr(
        *rows.columns,
        "coalesce(_before, 0) + _position AS position",
        "coalesce(_total, _rows) AS group_size",
        "coalesce(_previous, _carried) AS previous",
    )


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Assign each slice its own partition for windowing; hash partitioning so few keys would cause collisions."""
    return sliced.repartitionById(shuffle_partitions(sliced.sparkSession), SLICE)
