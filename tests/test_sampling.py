from __future__ import annotations

import pytest

from afterward.operators import sampling
from afterward.queries import audits, model_inputs
from tests.comparison import assert_same_rows, collect_rows, sql_to_pandas


def make_labelled_df(spark, num_rows, num_partitions=3):
    ids_df = spark.range(0, num_rows, 1, num_partitions)
    return ids_df.selectExpr(
        "id * 1024 - 5000 AS encounter_id", "int(id % 9 = 0) AS label"
    )


@pytest.mark.parametrize("size", [0, 1, 3, 13, 40_000])
def test_split_holds_out_lowest_20_percent_of_hashes_per_label(spark, size):
    split_df = sampling.stratified_split(make_labelled_df(spark, size))
    split_df = split_df.selectExpr(
        "*", f"{sampling.sampling_hash_expr()} AS key"
    ).toPandas()
    train_pdf = split_df[split_df.split == "train"]
    assert len(split_df) == size
    for label, group in split_df.sort_values("key").groupby("label"):
        holdout_count = round(len(group) / 5)
        assert list(group.split) == ["holdout"] * holdout_count + ["train"] * (
            len(group) - holdout_count
        )
        assert set(group.class_weight) == {
            len(train_pdf) / (2 * (train_pdf.label == label).sum())
        }


def test_split_is_independent_of_partitioning_and_uniform_across_id_ranges(spark):
    split_df = sampling.stratified_split(make_labelled_df(spark, 20_000))
    assert_same_rows(
        collect_rows(
            sampling.stratified_split(make_labelled_df(spark, 20_000, 1).repartition(7))
        ),
        collect_rows(split_df),
    )
    id_ranges_df = split_df.selectExpr(
        "encounter_id DIV 5120000 AS part", "int(split = 'holdout') AS held"
    )
    holdout_rates_df = id_ranges_df.groupBy("part").avg("held")
    assert [rate for _, rate in holdout_rates_df.collect()] == pytest.approx(
        [0.2] * 4, abs=0.02
    )


@pytest.mark.parametrize("size", [3, 20_003])
def test_folds_differ_by_at_most_one_row_per_label(spark, size):
    folds_pdf = sampling.stratified_folds(make_labelled_df(spark, size)).toPandas()
    for _, group in folds_pdf.groupby("label"):
        fold_sizes = [(group.fold == fold).sum() for fold in range(5)]
        assert sum(fold_sizes) == len(group) and max(fold_sizes) - min(fold_sizes) <= 1


def test_uniform_sample_has_exact_size_and_is_deterministic_per_seed(spark):
    df = make_labelled_df(spark, 60_000)
    sample, repeat_sample, other_sample = (
        set(collect_rows(sampling.uniform_sample(df, 20_000, seed)))
        for seed in (1, 1, 2)
    )
    assert len(sample) == len(other_sample) == 20_000 and sample == repeat_sample
    assert len(sample & other_sample) == pytest.approx(20_000 / 3, rel=0.05)
    assert sum(label for _, label in sample) / 20_000 == pytest.approx(1 / 9, abs=0.01)


def test_sample_and_split_contain_each_cohort_encounter_once(spark, awkward_dir):
    cohort = sorted(
        sql_to_pandas("SELECT encounter_id, label FROM cohort", awkward_dir).itertuples(
            index=False
        )
    )
    for query in (audits.audit_sample, model_inputs.stratified_split):
        assert (
            sorted(query(spark, awkward_dir).select("encounter_id", "label").collect())
            == cohort
        )
