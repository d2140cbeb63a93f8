from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector

from afterward.ml import binning, classifiers
from afterward.ml.forest import ForestModel
from afterward.runtime import create_local_df


def predict_scores(model, df) -> np.ndarray:
    return np.array(
        [
            row.risk_score
            for row in classifiers.predict(model, df).orderBy("id").collect()
        ]
    )


def test_forest_scores_are_close_to_loaded_spark_ml_model(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(6)
    x = rng.integers(-1, 3, (4_000, 4)).astype(float)
    labels = (x[:, 0] * x[:, 1] - x[:, 2] + rng.normal(0, 2, 4_000) > 1).astype(float)
    records = zip(range(4_000), x.tolist(), labels, 1 + 2 * labels, strict=True)
    df = create_local_df(
        spark,
        records,
        "id long, features array<double>, label double, class_weight double",
    )
    df = df.coalesce(2).withColumn("features", array_to_vector("features"))
    monkeypatch.setattr(binning, "_BLOCK_ROWS", 2_000)
    forest = classifiers.fit_classifier("forest", df)
    spark_forest = RandomForestClassifier(
        weightCol="class_weight", numTrees=150, maxDepth=12, seed=1
    )
    spark_forest.fit(df).save(str(tmp_path / "stock"))
    assert forest.risks.shape == (150, 2**12)
    assert (
        np.abs(
            predict_scores(forest, df)
            - predict_scores(ForestModel.load(str(tmp_path / "stock")), df)
        ).mean()
        < 0.02
    )


def test_forest_trained_on_single_row_predicts_its_label(spark):
    df = spark.range(0, 1, 1, 1).selectExpr(
        "id", "array(0D, 1D) AS features", "1 AS label", "1 AS class_weight"
    )
    df = df.withColumn("features", array_to_vector("features"))
    assert 0.5 < predict_scores(classifiers.fit_classifier("forest", df), df)[0] <= 1
