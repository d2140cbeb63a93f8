from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector

from afterward.ml import binning, boosting, classifiers
from afterward.runtime import create_local_df


def test_boosting_scores_match_spark_ml_gbt(spark, monkeypatch):
    rng = np.random.default_rng(5)
    one_hot = np.eye(5)[rng.integers(0, 5, 3_000)]
    x = np.column_stack(
        [
            rng.integers(-40, 60, 3_000) / 7,
            rng.integers(0, 20, (3_000, 2)),
            one_hot,
            np.ones(3_000),
        ]
    )
    labels = (x[:, 0] * x[:, 3] + x[:, 1] / 5 + rng.normal(0, 3, 3_000) > 4).astype(
        float
    )
    records = zip(
        range(3_000),
        x.tolist(),
        labels,
        np.where(labels, 1.618034, 0.707107),
        strict=True,
    )
    df = create_local_df(
        spark,
        records,
        "id long, features array<double>, label double, class_weight double",
    )
    df = df.coalesce(2).withColumn("features", array_to_vector("features"))
    monkeypatch.setattr(classifiers, "BOOSTING_ROUNDS", 5)
    monkeypatch.setattr(binning, "_BLOCK_ROWS", 1_000)
    monkeypatch.setattr(boosting, "_ROUNDS_PER_CHECKPOINT", 2)
    spark_gbt = GBTClassifier(
        weightCol="class_weight",
        maxIter=5,
        maxDepth=6,
        stepSize=0.08,
        minInstancesPerNode=20,
    )
    actual, expected = (
        [
            row.risk_score
            for row in classifiers.predict(model, df).orderBy("id").collect()
        ]
        for model in (classifiers.fit_classifier("boosted", df), spark_gbt.fit(df))
    )
    assert actual == pytest.approx(expected, abs=1e-9)


def test_bundling_packs_one_hot_features_into_one_byte_and_preserves_splits():
    bins = np.eye(200, dtype=np.uint8)[np.arange(1_000) % 200]
    bundled = boosting._bundle_features(
        [1] * 200, binning.BinnedBlock(0, bins, np.ones(1_000, bool), np.ones(1_000))
    )
    (codes,), (goes_left,) = bundled.codes, bundled.goes_left
    assert codes.nbytes == 1_000 and np.array_equal(goes_left[:, codes].T, bins == 0)


def test_boosting_without_splits_predicts_constant_score(spark, few_rounds):
    df = spark.range(0, 30, 1, 1).selectExpr(
        "array(0D, 1D) AS features", "id % 2 AS label", "1 AS class_weight"
    )
    df = df.withColumn("features", array_to_vector("features"))
    scores_df = classifiers.predict(classifiers.fit_classifier("boosted", df), df)
    assert {row.risk_score for row in scores_df.collect()} == {0.5}


@pytest.mark.parametrize("spread", [0, 1])
def test_single_label_block_histograms_match_row_sums_for_any_weights(
    monkeypatch, spread
):
    rng = np.random.default_rng(8)
    bins = rng.integers(0, 20, (2_000, 3), np.uint8)
    labels = rng.random(2_000) < 0.3
    weights = 0.7 + labels + spread * rng.random(2_000)
    monkeypatch.setattr(boosting, "_BLOCK_CELLS", 1_500)
    blocks = (
        binning.BinnedBlock(0, bins[start::5], labels[start::5], weights[start::5])
        for start in range(5)
    )
    bundled_blocks = [
        boosting._bundle_features([19] * 3, block)
        for block in boosting._group_by_label(blocks)
    ]
    assert len(bundled_blocks) > 2 and all(
        (block.factors is not None) == bool(spread) for block in bundled_blocks
    )

    is_left = np.column_stack(
        [
            *(column <= split for column in bins.T for split in range(19)),
            np.ones(2_000, bool),
        ]
    )
    row_stats = np.array([np.ones(2_000), weights, np.where(labels, weights, -weights)])
    node_masks = is_left[:, 9] & ~is_left[:, 23], ~is_left[:, 9] & is_left[:, 50]
    actual = sum(
        boosting._compute_histograms({1: 9, 2: 23, 3: 50}, [5, 6], block)
        for block in bundled_blocks
    )
    assert actual == pytest.approx(
        np.array([row_stats[:, mask] @ is_left[mask] for mask in node_masks])
    )
