"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterward.functions.sql import any_of, exprs, literal, lookup, is_in
from afterward.runtime import materialize, shuffle_partitions

MAX_BROADCAST_ROWS = 200_000
# Keys with fewer rows are not worth salting, regardless of the partition count.
_MIN_HOT_KEY_ROWS = 100
# Salt buckets are this many times smaller than an average partition, since several may hash to the same task.
_SALTS_PER_TASK = 8
_KEY_RANGES = 32
# Words and keys per Bloom filter block, sized for a false positive rate of about 1 in 1,000.
_BLOOM_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOOM_BLOCK = 32
_MAX_BLOOM_BLOCKS = 200_000


def broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Materialise a narrow DataFrame and hint a broadcast join if it is small, otherwise a sort-merge join."""
    summary = materialize(summary)
    return F.broadcast(summary) if _is_broadcastable(summary) else summary.hint("merge")


def broadcast_blocks(rows: DataFrame, rows_per_block: int) -> list[Column]:
    """Split a lookup table into evenly sized blocks, each a scalar subquery returning an array of structs.

    A query loads only the blocks it references, so processing them sequentially never holds the whole table.
    An empty table yields one empty block.
    """
    num_blocks = max(math.ceil(rows.count() / rows_per_block), 1)
    partitioned = rows.repartition(num_blocks).selectExpr(
        "spark_partition_id() AS block", "struct(*) AS entry"
    )
    blocks = materialize(
        partitioned.groupBy("block").agg(F.collect_list("entry").alias("entries"))
    )
    subqueries = (
        blocks.filter(f"block = {block_id}").select("entries").scalar()
        for block_id in range(num_blocks)
    )
    return [F.coalesce(entries, F.array()) for entries in subqueries]


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, "left").drop(
        *aliases.values()
    )


def join_summary(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a per-group summary back to the rows of each group."""
    return join_null_safe(rows, broadcast_if_small(summary), keys)


def join_large(
    left: DataFrame, right: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Sort-merge join two large tables on an evenly distributed key.

    Encounter files compress so well that Spark would underestimate their size and broadcast millions of rows.
    A sort-merge join also reuses the partitioning and sort order from deduplication.
    """
    return left.join(right.hint("merge"), key, how)


def compute_hot_key_salts(facts: DataFrame, key: str) -> dict[int | str | None, int]:
    """Return the salt count for each hot key, i.e. one with more than half an average shuffle partition's rows.

    Counts are exact, so there are at most two hot keys per partition, and the total salt count is a small
    multiple of the partition count. Null is treated as a key, since a shuffle sends all nulls to one task.
    """
    num_partitions = shuffle_partitions(facts.sparkSession)
    key_counts = facts.groupBy(key).agg(F.count("*").alias("key_rows"))
    key_loads = key_counts.withColumn(
        "tasks",
        F.col("key_rows") * num_partitions / key_counts.agg(F.sum("key_rows")).scalar(),
    )
    hot_keys = (
        key_loads.filter(f"tasks > 0.5 AND key_rows >= {_MIN_HOT_KEY_ROWS}")
        .select(key, "tasks")
        .collect()
    )
    return {value: math.ceil(tasks * _SALTS_PER_TASK) for value, tasks in hot_keys}


def join_skewed(
    facts: DataFrame, dimension: DataFrame, key: str, salt_by: str, how: str = "left"
) -> DataFrame:
    """Join facts to a large dimension table with one row per key, salting only the hot keys.

    Fact rows with a hot key are salted by hashing the ``salt_by`` columns, and only their dimension rows
    are replicated. Null keys never match, so they are salted without replication.
    """
    salt_counts = compute_hot_key_salts(facts, key)
    if not salt_counts:
        return join_large(facts, dimension, key, how)
    null_salt_count = salt_counts.pop(None, 1)
    salt_count_expr = (
        f"IF({is_in(key, salt_counts)}, {lookup(key, salt_counts)}, 1)"
        if salt_counts
        else "1"
    )
    salted = facts.selectExpr(
        "*",
        f"int(pmod(xxhash64({salt_by}), nvl2({key}, {salt_count_expr}, {null_salt_count}))) AS _salt",
    )
    replicated = dimension.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS _salt"
    )
    return salted.join(replicated.hint("merge"), [key, "_salt"], how).drop("_salt")


class KeyBloomFilter:
    """A Bloom filter over ``count`` keys, broadcast as a bounded-size table to filter rows without a shuffle.

    ``possible`` returns every row with a matching key plus a few false positives; ``ruled_out`` returns the rest.
    """

    def __init__(self, keys: DataFrame, count: int) -> None:
        key_columns = ", ".join(
            f"try_cast({name} AS {dtype})" for name, dtype in keys.dtypes
        )
        block_index = f"pmod(xxhash64(0, {key_columns}), {min(count // _KEYS_PER_BLOOM_BLOCK + 1, _MAX_BLOOM_BLOCKS)})"
        bit_masks = {
            f"_word_{word}": f"shiftleft(1L, int(shiftright(xxhash64({key_columns}), {6 * word}) & 63))"
            for word in range(_BLOOM_WORDS_PER_BLOCK)
        }
        word_exprs = exprs(
            *(f"bit_or({mask}) AS {word}" for word, mask in bit_masks.items())
        )
        self._table = F.broadcast(
            keys.groupBy(F.expr(block_index).alias("_sieve_row")).agg(*word_exprs)
        )
        self._match = " AND ".join(
            [
                f"_sieve_row = {block_index}",
                *(f"({word} & {mask}) != 0" for word, mask in bit_masks.items()),
            ]
        )

    def possible(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._table, F.expr(self._match), "left_semi")

    def ruled_out(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._table, F.expr(self._match), "left_anti")


class KeySet:
    """The distinct values of a key column, materialised once and used to filter other DataFrames.

    Small sets are broadcast. Large sets use a salted shuffle join, preceded by a Bloom filter for semi joins.
    """

    def __init__(self, df: DataFrame, key: str) -> None:
        self.key = key
        self.values = materialize(df.select(key).distinct())
        self._count = self.values.count()
        self.is_small = self._count <= MAX_BROADCAST_ROWS

    def keep(self, rows: DataFrame) -> DataFrame:
        return self._filter(
            rows if self.is_small else self.prefilter(rows), "left_semi"
        )

    def drop(self, rows: DataFrame) -> DataFrame:
        return self._filter(rows, "left_anti")

    def prefilter(self, rows: DataFrame) -> DataFrame:
        """Return the matching rows without shuffling them. The result may include a few false positives."""
        return (
            self.keep(rows)
            if self.is_small
            else KeyBloomFilter(self.values, self._count).possible(rows)
        )

    def fetch(self, table: DataFrame) -> DataFrame:
        """Apply ``keep`` to a table clustered by key, pushing down range predicates for data skipping."""
        return self.keep(table.filter(self.in_ranges))

    @cached_property
    def in_ranges(self) -> str:
        """A pushdown range predicate that covers all the integer keys and excludes large gaps between them."""
        key, values = self.key, self.values.dropna()
        min_key, max_key = map(
            literal, values.selectExpr(f"min({key})", f"max({key})").first()
        )
        bucket = F.expr(f"width_bucket({key}, {min_key}, {max_key}, {_KEY_RANGES})")
        key_ranges = values.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        return any_of(
            f"{key} >= {lower} AND {key} <= {upper}" for _, lower, upper in key_ranges
        )

    def _filter(self, rows: DataFrame, how: str) -> DataFrame:
        if self.is_small:
            return rows.join(F.broadcast(self.values), self.key, how).selectExpr(
                *rows.columns
            )
        return join_skewed(rows, self.values, self.key, "*", how).selectExpr(
            *rows.columns
        )


def filter_new_or_updated(
    incoming: DataFrame,
    stored: DataFrame,
    key: str,
    version_columns: Sequence[str] = (),
) -> DataFrame:
    """Return incoming rows whose key is new or whose ``version_columns`` are newer than the stored row's.

    Null version values sort first. Ids increase over time, so a batch covers a few narrow id ranges
    and Parquet data skipping prunes most of the stored table; a small batch never shuffles the rest.
    """
    keys = KeySet(incoming, key)
    existing = keys.prefilter(stored.filter(keys.in_ranges))
    existing = existing.selectExpr(
        *(f"{name} AS _stored_{name}" for name in (key, *version_columns))
    )
    stale_condition = f"{key} = _stored_{key}"
    if version_columns:
        stored_version = ", ".join(
            f"_stored_{name} AS {name}" for name in version_columns
        )
        stale_condition += (
            f" AND struct({', '.join(version_columns)}) <= struct({stored_version})"
        )
    return incoming.join(existing.hint("merge"), F.expr(stale_condition), "left_anti")


def _is_broadcastable(materialized: DataFrame) -> bool:
    return materialized.offset(MAX_BROADCAST_ROWS).isEmpty()
