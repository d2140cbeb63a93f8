"""Tests that the skew-resistant operators match standard windows and joins and spread hot keys across partitions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from afterward.operators import joins, ordering
from afterward.queries import inference, population
from afterward.queries.sql import load_statements
from afterward.runtime import create_local_df
from tests.comparison import assert_same_rows, collect_rows

NUM_ROWS = 900
ORDERED_WINDOW = "OVER (PARTITION BY team ORDER BY id)"


@pytest.fixture
def rows(sliced_spark):
    """Return a skewed DataFrame in which team 20 accounts for two thirds of the rows."""
    return sliced_spark.range(0, NUM_ROWS, 1, 3).selectExpr(
        "id",
        "IF(id % 3 = 0, id % 41, 20) AS team",
        "id % 5 AS points",
        "IF(id % 400 = 7, id, NULL) AS mark",
    )


def test_row_numbers_match_window_including_null_group(rows):
    rows = rows.withColumn("team", F.expr("nullif(team, 20)"))
    expected_df = rows.selectExpr(
        "id", f"row_number() {ORDERED_WINDOW}", "count(*) OVER (PARTITION BY team)"
    )
    numbered_df = ordering.with_row_number(rows, ["team"], ["id"]).select(
        "id", "position", "group_size"
    )
    assert_same_rows(collect_rows(numbered_df), collect_rows(expected_df))


def test_running_totals_match_window(rows):
    rows = rows.withColumn("team", F.expr("nullif(team, 20)"))
    expected_df = rows.selectExpr(
        "*",
        "sum(points) OVER (PARTITION BY team ORDER BY id DESC)",
        "sum(points) OVER (PARTITION BY team)",
    )
    assert_same_rows(
        collect_rows(
            ordering.with_running_totals(rows, ["team"], [F.desc("id")], ["points"])
        ),
        collect_rows(expected_df),
    )


def test_previous_rows_match_window_lag(rows):
    expected_df = rows.selectExpr(
        "*",
        f"row_number() {ORDERED_WINDOW}",
        "count(*) OVER (PARTITION BY team)",
        f"lag(struct(id, mark)) {ORDERED_WINDOW}",
    )
    assert_same_rows(
        ordering.with_previous_row(rows, "team", "id", ["id", "mark"]).collect(),
        expected_df.collect(),
    )


def test_forward_fill_spans_all_null_slices(rows):
    expected = [
        (key, None if key < 7 else key - (key - 7) % 400) for key in range(NUM_ROWS)
    ]
    assert_same_rows(
        collect_rows(ordering.forward_fill(rows, "id", "mark").select("id", "mark")),
        expected,
    )


def test_skewed_group_is_split_into_balanced_slices(rows):
    slice_sizes_df = (
        ordering.slice_by_range(rows, ["team", "id"]).groupBy(ordering.SLICE).count()
    )
    assert max(size for _, size in slice_sizes_df.collect()) < NUM_ROWS / 3


def test_skewed_join_matches_left_join_and_distributes_hot_key(rows):
    teams_df = rows.sparkSession.range(30).selectExpr("id AS team", "id * 2 AS budget")
    joined_df = joins.join_skewed(rows, teams_df, "team", "id")
    assert_same_rows(
        collect_rows(joined_df), collect_rows(rows.join(teams_df, "team", "left"))
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < NUM_ROWS / 2
    )


def test_only_hot_keys_are_salted_with_thousands_of_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "shuffle_partitions", lambda session: 2_000)
    facts_df = spark.range(150_000).selectExpr("IF(id < 100000, id, -1) AS key")
    assert joins.compute_hot_key_salts(facts_df, "key") == {-1: 5_334}


@pytest.mark.parametrize(
    ("limit", "strategy"), [(1000, "BroadcastHashJoin"), (3, "SortMergeJoin")]
)
def test_key_filters_broadcast_only_small_key_sets(
    rows, monkeypatch, capsys, limit, strategy
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    team_keys = joins.KeySet(
        rows.filter("team >= 20").selectExpr("nullif(team, 40) AS team"), "team"
    )
    matched_df = team_keys.keep(rows)
    unmatched_df = team_keys.drop(rows)
    matched_df.explain()
    assert strategy in capsys.readouterr().out
    assert_same_rows(
        collect_rows(matched_df), collect_rows(rows.filter("team BETWEEN 20 AND 39"))
    )
    assert_same_rows(
        collect_rows(unmatched_df),
        collect_rows(rows.filter("team NOT BETWEEN 20 AND 39")),
    )


def test_row_numbers_are_unchanged_when_summary_exceeds_broadcast_limit(
    rows, monkeypatch
):
    expected = collect_rows(ordering.with_row_number(rows, ["team"], ["id"]))
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
    assert_same_rows(
        collect_rows(ordering.with_row_number(rows, ["team"], ["id"])), expected
    )


@pytest.mark.parametrize(("n_rows", "n_blocks"), [(0, 1), (10, 1), (35, 4)])
def test_broadcast_blocks_are_bounded_and_contain_each_row_once(
    spark, n_rows, n_blocks
):
    df = spark.range(0, n_rows, 1, 1).selectExpr("nullif(id % 3, 0) AS value")
    blocks = [
        spark.range(1).select(block).first()[0]
        for block in joins.broadcast_blocks(df, 10)
    ]
    assert len(blocks) == n_blocks and max(map(len, blocks)) <= 10
    assert_same_rows(
        [tuple(entry) for block in blocks for entry in block], collect_rows(df)
    )


@pytest.mark.parametrize("limit", [0, 1000])
def test_filter_new_or_updated_keeps_only_new_keys_and_later_versions(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    max_id = 2**63 - 1
    schema = "id bigint, version int"
    stored_df = create_local_df(
        spark, [(-max_id, 1), (1, None), (2, 5), (3, 5), (4, None), (max_id, 1)], schema
    )
    incoming_df = create_local_df(
        spark,
        [(-max_id, 1), (1, 0), (2, None), (3, 6), (4, None), (9, 0), (max_id, 0)],
        schema,
    )
    assert sorted(
        joins.filter_new_or_updated(incoming_df, stored_df, "id", ["version"]).collect()
    ) == [(1, 0), (3, 6), (9, 0)]
    assert joins.filter_new_or_updated(incoming_df, stored_df, "id").collect() == [
        (9, 0)
    ]
    assert (
        joins.filter_new_or_updated(incoming_df.limit(0), stored_df, "id").collect()
        == []
    )


def test_cohort_prunes_columns_and_deduplicates_before_shuffle(
    spark, small_dir, capsys
):
    inference.base_rate_wilson(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "struct<encounter_id:bigint,gender:string,discharge_disposition_id:int,readmitted:string>"
        in plan
    )
    assert "Not(EqualTo(gender,Unknown/Invalid))" in plan
    assert "row_number(), 1, Partial" in plan


def test_top_n_limit_is_applied_per_partition(spark, small_dir, capsys):
    population.department_benchmark(spark, small_dir).explain()
    assert "TakeOrderedAndProject(limit=8" in capsys.readouterr().out


@pytest.mark.parametrize("other_keys", ["id", "IF(id % 3 = 1, 7, id)"])
@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_null_join_keys_are_spread_across_partitions_and_never_match(
    sliced_spark, how, other_keys
):
    facts_df = sliced_spark.range(3_000).selectExpr(
        "id", f"IF(id % 3 = 0, NULL, {other_keys}) AS key"
    )
    lookup_df = sliced_spark.range(1_000).selectExpr(
        "nullif(id, 0) AS key", "-id AS detail"
    )
    joined_df = joins.join_skewed(facts_df, lookup_df, "key", "id", how)
    actual = joined_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert Counter(row[:-1] for row in actual) == Counter(
        map(tuple, facts_df.join(lookup_df, "key", how).collect())
    )
    assert max(Counter(row.task for row in actual if row.key is None).values()) < 500


def test_key_set_above_broadcast_limit_prefilters_rows_before_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    keys = joins.KeySet(spark.range(0, 50_000, 50).selectExpr("int(id) AS id"), "id")
    candidate_ids = {row.id for row in keys.prefilter(spark.range(50_000)).collect()}
    assert candidate_ids >= set(range(0, 50_000, 50)) and len(candidate_ids) < 1_200
