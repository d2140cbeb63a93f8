"""The four readmission classifiers, and a risk model that pairs a fitted classifier with its feature encoding."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import classification as mllib
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.ml.batches import BatchScorer, build_tree_scorer
from afterward.ml.boosting import BoostedTrees
from afterward.ml.encoding import Encoding
from afterward.ml.forest import ForestModel, RandomForest
from afterward.ml.logistic import LinearModel, RidgeLogistic
from afterward.ml.neural import NeuralNetwork, build_network_scorer
from afterward.operators.sampling import SEED

Classifier = LinearModel | ForestModel | mllib.ProbabilisticClassificationModel

# Inverse L2 regularisation strength: the weight of the summed log loss relative to half the squared coefficients.
LOGISTIC_LOSS_WEIGHT = 0.1
BOOSTING_ROUNDS = 120
HIDDEN_LAYERS = (64, 32)

_SPARSE_COLUMNS = ("slots", "values")
_NO_ROWS_MESSAGE = "There are no encounters to train on."


def _fit_logistic(rows: DataFrame, width: int) -> Classifier:
    return RidgeLogistic(LOGISTIC_LOSS_WEIGHT, width).fit(rows)


def _fit_forest(rows: DataFrame, width: int) -> Classifier:
    return RandomForest(trees=150, depth=12, seed=SEED).fit(rows, width)


def _fit_boosted(rows: DataFrame, width: int) -> Classifier:
    estimator = BoostedTrees(
        rounds=BOOSTING_ROUNDS, depth=6, step=0.08, min_leaf_rows=20, seed=SEED
    )
    return estimator.fit(rows, width)


def _fit_neural(rows: DataFrame, width: int) -> Classifier:
    return NeuralNetwork(HIDDEN_LAYERS, iterations=30, seed=SEED).fit(rows, width)


class ModelKind(NamedTuple):
    fit: Callable[[DataFrame, int], Classifier]
    fitted_class: type[Classifier]


MODEL_KINDS = {
    "logistic": ModelKind(_fit_logistic, LinearModel),
    "forest": ModelKind(_fit_forest, ForestModel),
    "boosted": ModelKind(_fit_boosted, mllib.GBTClassificationModel),
    "neural": ModelKind(_fit_neural, mllib.MultilayerPerceptronClassificationModel),
}


def fit_classifier(kind: str, train_df: DataFrame) -> Classifier:
    """Fit one of ``MODEL_KINDS`` to rows of ``encounter_id, features, label, class_weight``.

    Existing ``slots`` and ``values`` columns are used directly, which avoids building the feature vector.
    """
    first_row = train_df.select("features").first()
    vector = F.unwrap_udt("features")
    if first_row is None:
        raise ValueError(_NO_ROWS_MESSAGE)
    num_features = len(first_row.features)
    if not _has_sparse_columns(train_df):
        slots = F.coalesce(
            vector["indices"], F.expr(f"sequence(0, {num_features - 1})")
        )
        train_df = train_df.withColumns({"slots": slots, "values": vector["values"]})
    return _fit(kind, train_df, num_features)


def _has_sparse_columns(df: DataFrame) -> bool:
    return set(_SPARSE_COLUMNS) <= set(df.columns)


def _fit(kind: str, rows: DataFrame, width: int) -> Classifier:
    train_df = rows.selectExpr(
        *_SPARSE_COLUMNS,
        "double(label) AS label",
        "double(class_weight) AS class_weight",
    )
    return MODEL_KINDS[kind].fit(train_df, width)


def predict(classifier: Classifier, df: DataFrame) -> DataFrame:
    """Replace ``features`` with ``risk_score``, the predicted probability of readmission."""
    if isinstance(classifier, LinearModel | ForestModel):
        return classifier.score_vectors(df).drop("features")
    if _has_sparse_columns(df) and (
        scorer := _build_batch_scorer(df.sparkSession, classifier)
    ):
        return scorer.score(df, _SPARSE_COLUMNS).drop("features")
    scored_df = classifier.transform(df).withColumn(
        "risk_score", vector_to_array(F.col("probability"))[1]
    )
    return scored_df.drop("features", "rawPrediction", "probability", "prediction")


def _build_batch_scorer(
    spark: SparkSession, classifier: Classifier
) -> BatchScorer | None:
    if isinstance(classifier, mllib.MultilayerPerceptronClassificationModel):
        return build_network_scorer(classifier)
    return (
        build_tree_scorer(spark, classifier)
        if isinstance(classifier, mllib.GBTClassificationModel)
        else None
    )


@dataclass(frozen=True)
class RiskModel:
    kind: str
    encoding: Encoding
    classifier: Classifier

    @classmethod
    def fit(
        cls, kind: str, train_df: DataFrame, encoding: Encoding | None = None
    ) -> RiskModel:
        """Fit a model to weighted feature rows. If no encoding is provided, fit one to the same rows."""
        encoding = encoding or Encoding.fit(train_df)
        if train_df.isEmpty():
            raise ValueError(_NO_ROWS_MESSAGE)
        encoded_df = train_df.selectExpr("label", "class_weight", *encoding.entries())
        return cls(kind, encoding, _fit(kind, encoded_df, len(encoding.slots)))

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``risk_score`` without refitting. Supports batch and streaming DataFrames."""
        if isinstance(self.classifier, LinearModel):
            weighted_sum = self.encoding.weighted_sum(self.classifier.coefficients)
            return features.selectExpr("*", self.classifier.risk_score(weighted_sum))
        if scorer := _build_batch_scorer(features.sparkSession, self.classifier):
            return scorer.score(features, self.encoding.entries())
        encoded_df = self.encoding.encode(features).drop("unseen_levels")
        if isinstance(self.classifier, ForestModel):
            return self.classifier.score_arrays(encoded_df).drop("features")
        # Use dense vectors: trees read hundreds of slots per row, and each sparse lookup would require a search.
        return predict(
            self.classifier,
            encoded_df.withColumn("features", array_to_vector(F.col("features"))),
        )
