from __future__ import annotations

import json
import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import SparseVector
from afterward.ml.classifiers import RiskModel
from afterward.ml.encoding import Encoding
from afterward.ml.features import BINARY, CATEGORICAL, NUMERIC, model_features
from afterward.operators.sampling import with_class_weight
from afterward.plans import training
from afterward.queries import inputs, model_inputs
from tests.comparison import roc_auc, sql_to_pandas
from tests.samples import make_input_df, make_encounter


@pytest.fixture(scope="module")
def features(awkward_dir) -> pd.DataFrame:
    return (
        sql_to_pandas("SELECT * FROM features", awkward_dir)
        .set_index("encounter_id")
        .sort_index()
    )


def encode(pdf: pd.DataFrame, train_pdf: pd.DataFrame) -> np.ndarray:
    numeric = pdf[list(NUMERIC)].astype(float)
    train_numeric = train_pdf[list(NUMERIC)].astype(float)
    columns = [
        (
            (numeric - train_numeric.mean()) / train_numeric.std(ddof=0).replace(0, 1)
        ).fillna(0)
    ]
    for name in CATEGORICAL:
        columns += [
            pdf[name] == level for level in sorted(train_pdf[name].dropna().unique())
        ]
        columns += [pdf[name].isna()] * bool(train_pdf[name].isna().any())
    return np.column_stack([*columns, pdf[list(BINARY)]]).astype(float)


def reference_irls_scores(pdf: pd.DataFrame, train_pdf: pd.DataFrame) -> np.ndarray:
    """Score rows with a penalised, class-balanced logistic model fitted by iteratively reweighted least squares."""
    x_train, x_test = (
        np.column_stack([encode(data, train_pdf), np.ones(len(data))])
        for data in (train_pdf, pdf)
    )
    weight = (
        0.1
        * len(train_pdf)
        / (2 * train_pdf.groupby("label").label.transform("size").to_numpy())
    )
    logit = np.zeros(len(train_pdf))
    for _ in range(25):
        risk = 1 / (1 + np.exp(-logit))
        weighted_xt = x_train.T * (weight * risk * (1 - risk))
        rhs = weighted_xt @ logit + x_train.T @ (weight * (train_pdf.label - risk))
        coefficients = np.linalg.solve(
            weighted_xt @ x_train + np.diag([1] * (x_train.shape[1] - 1) + [0]), rhs
        )
        logit = x_train @ coefficients
    return 1 / (1 + np.exp(-x_test @ coefficients))


def to_pandas_by_encounter(df) -> pd.DataFrame:
    return df.toPandas().set_index("encounter_id").sort_index()


def test_high_cardinality_category_uses_sparse_vectors_and_matches_irls(
    spark, awkward_dir, features
):
    df = model_inputs.model_features(spark, awkward_dir).drop("payer_code_clean")
    df = with_class_weight(
        df.selectExpr("*", "string(encounter_id) AS payer_code_clean").checkpoint()
    )
    model = RiskModel.fit("logistic", df)
    vector = model.encoding.vectorize(df).first().features
    assert (
        isinstance(vector, SparseVector)
        and len(vector) > 700
        and len(vector.indices) <= 32
    )
    pdf = features.assign(payer_code_clean=features.index.astype(str))
    assert list(to_pandas_by_encounter(model.score(df)).risk_score) == pytest.approx(
        reference_irls_scores(pdf, pdf), abs=1e-6
    )
    with pytest.raises(ValueError, match="at most 100 category levels"):
        Encoding.fit(df, max_levels=100)


def test_max_train_rows_samples_only_from_train_split(spark, awkward_dir):
    sample_df = training.train_rows(
        training.build_feature_split(inputs.load_cohort(spark, awkward_dir)),
        max_train_rows=50,
    )
    assert sample_df.groupBy("split").count().collect() == [("train", 50)]


def test_training_handles_single_class_and_rejects_empty_input(spark):
    df = with_class_weight(
        model_features(
            make_input_df(spark, "raw_encounters", [make_encounter(1, readmitted="NO")])
        )
    )
    assert RiskModel.fit("logistic", df).score(df).first().risk_score == pytest.approx(
        0, abs=1e-6
    )
    with pytest.raises(ValueError, match="no encounters"):
        RiskModel.fit("boosted", df.limit(0))
