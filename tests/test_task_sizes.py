"""Tests that wide rows are shuffled only when necessary and that partition sizes stay bounded."""

from __future__ import annotations

import pytest

from afterward.ml import features
from afterward.operators import cleaning, entities, ordering
from tests.samples import make_input_df, make_encounter


@pytest.fixture
def records(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 20)
    encounters = [
        make_encounter(i, patient_nbr=i % 90) for i in (*range(400), *range(20))
    ]
    make_input_df(spark, "raw_encounters", encounters).coalesce(2).write.parquet(
        str(tmp_path / "records")
    )
    return spark.read.parquet(str(tmp_path / "records"))


@pytest.fixture
def shuffles(capsys):
    def get_exchanges(df) -> list[str]:
        df.explain()
        return [
            line
            for line in capsys.readouterr().out.splitlines()
            if "- Exchange " in line
        ]

    return get_exchanges


def collect_ids_by_partition(df) -> list[list[int]]:
    return df.select("encounter_id").rdd.map(sum).glom().collect()


def test_cleaning_shuffles_records_once(records, shuffles):
    cleaned_df = cleaning.clean_records(records)
    assert len(shuffles(cleaned_df)) == 1
    ids_by_partition = collect_ids_by_partition(cleaned_df)
    assert (
        sum(ids_by_partition, []) == list(range(400))
        and max(map(len, ids_by_partition)) <= 30
    )


def test_hot_key_is_deduplicated_before_shuffle(spark, capsys):
    df = ordering.deduplicate_and_cluster(
        spark.range(3_000).selectExpr("least(id, 999) AS key", "id"), "key", ["id"]
    )
    df.explain()
    assert "WindowGroupLimit" in capsys.readouterr().out.rpartition("Exchange")[2]
    assert [row.id for row in df.collect()] == [*range(999), 2_999]


def test_train_serve_skew_does_not_reshuffle_serving_features(records, shuffles):
    encounters_df = records.filter("encounter_id >= 20")
    serving_df = features.serving_features(entities.normalise(encounters_df))
    skew_df = features.train_serve_skew(
        features.model_features(encounters_df), serving_df
    )
    hash_shuffle_counts = [
        sum("hashpartitioning" in line for line in shuffles(df))
        for df in (serving_df, skew_df)
    ]
    assert hash_shuffle_counts[1] == hash_shuffle_counts[0] + 1
    assert {(row.encounters, row.mismatches) for row in skew_df.collect()} == {(380, 0)}
