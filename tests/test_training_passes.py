"""Tests that the training jobs compute each expensive input once and persist it only in a compact form."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from afterward.ml.boosting import BoostedTrees
from afterward.ml.features import model_features
from afterward.plans import training
from afterward.queries import inputs
from tests.comparison import assert_same_rows, collect_rows


def spy_on(monkeypatch, target, name: str, replacement=None) -> list[tuple]:
    """Patch a callable on the target and return a list that records the positional arguments of each call."""
    calls = []
    function = replacement or getattr(target, name)

    def record_call(*args, **kwargs):
        calls.append(args)
        return function(*args, **kwargs)

    monkeypatch.setattr(target, name, record_call)
    return calls


def track_computed_rows(df):
    """Return an equivalent DataFrame and an accumulator that counts its rows as they are computed."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def stop(*_) -> None:
    raise InterruptedError


def test_serving_model_trains_from_single_unencoded_feature_table(
    spark, store, awkward_dir, monkeypatch
):
    cohort_df = inputs.load_cohort(spark, awkward_dir)
    write_calls = spy_on(monkeypatch, DataFrameWriter, "parquet")
    monkeypatch.setattr(BoostedTrees, "_grow", stop)
    with pytest.raises(InterruptedError):
        training.train_serving_model(store, cohort_df)
    ((_, path),) = write_calls
    assert spark.read.parquet(path).columns == model_features(cohort_df).columns
    assert_same_rows(
        collect_rows(spark.read.parquet(path)), collect_rows(model_features(cohort_df))
    )
