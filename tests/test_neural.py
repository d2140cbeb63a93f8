from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector

from afterward.ml import classifiers
from afterward.runtime import create_local_df


@pytest.mark.parametrize("rarity", [0, 4])
def test_network_fitted_without_vectors_matches_spark_ml_weights(
    spark, tmp_path, rarity
):
    rng = np.random.default_rng(9)
    x = np.column_stack(
        [rng.normal(size=(2_100, 3)), np.eye(6)[rng.integers(0, 5, 2_100)]]
    )
    labels = (x[:, 0] * x[:, 3] + x[:, 1] + rng.normal(0, 3, 2_100) > rarity).astype(
        float
    )
    df = create_local_df(
        spark,
        zip(x.tolist(), labels, strict=True),
        "values array<double>, label double",
    ).coalesce(2)
    spark_mlp = MultilayerPerceptronClassifier(
        layers=[9, 64, 32, 2], maxIter=30, seed=42
    )
    expected = spark_mlp.fit(df.withColumn("features", array_to_vector("values")))

    model_kind = classifiers.MODEL_KINDS["neural"]
    encoded_df = df.selectExpr(
        "*", "sequence(0, 8) AS slots", "1 + label AS class_weight"
    )
    model_kind.fit(encoded_df, 9).save(str(tmp_path / "network"))
    actual = model_kind.fitted_class.load(str(tmp_path / "network"))
    assert actual.weights.toArray() == pytest.approx(
        expected.weights.toArray(), abs=1e-6
    )
    assert (actual.getLayers(), actual.getMaxIter(), actual.getSeed()) == (
        [9, 64, 32, 2],
        30,
        42,
    )
