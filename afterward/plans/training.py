"""Training: split the cohort, fit and compare classifiers, tune thresholds and save the serving model.

Boosting makes about 720 passes over the training data. If that is too expensive, set ``max_train_rows`` to fit on a
uniform sample of that size. Sampling is off by default and does not affect which rows are scored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.functions.risk import DEFAULT_THRESHOLD
from afterward.functions.sql import exprs
from afterward.ml.classifiers import MODEL_KINDS, RiskModel
from afterward.ml.encoding import Encoding
from afterward.ml.features import FEATURES, model_features
from afterward.ml.registry import save_model
from afterward.operators import evaluation
from afterward.operators.sampling import (
    HOLDOUT,
    SEED,
    TRAIN,
    split_summary,
    stratified_split,
    uniform_sample,
)
from afterward.runtime import materialize, run_concurrently, materialize_as_parquet
from afterward.sources.store import Store

SERVING_MODEL = "serving_model"
SERVING_KIND = "boosted"
THRESHOLD_CONFIG = "threshold_config"
HOLDOUT_SCORES = "holdout_scores"
SPLIT_REPORT = "split_report"
EVALUATION_REPORT = "evaluation_report"
# Training sample used as the background dataset for explaining the serving model's scores.
EXPLANATION_BACKGROUND = "explanation_background"
BACKGROUND_ROWS = 200

IS_TRAIN = f"split = '{TRAIN}'"
IS_HOLDOUT = f"split = '{HOLDOUT}'"


def build_feature_split(
    encounters: DataFrame, *extra_fields: str, by_column: bool = False
) -> DataFrame:
    """Materialize the feature table for repeated passes and add ``split`` and ``class_weight``.

    ``by_column`` stores it as Parquet, which is much smaller but is read back with different partitioning. Boosting
    is unaffected, but random forest sampling and neural network batches depend on the partitioning.
    """
    features = model_features(encounters, *extra_fields)
    return stratified_split(
        materialize_as_parquet(features, "features")
        if by_column
        else materialize(features)
    )


def train_rows(split_df: DataFrame, max_train_rows: int | None = None) -> DataFrame:
    """Return the training rows, optionally sampled. A separate seed keeps the sample independent of the split."""
    train = split_df.filter(IS_TRAIN)
    return (
        train
        if max_train_rows is None
        else materialize(uniform_sample(train, max_train_rows, SEED + 1))
    )


def write_split_report(store: Store, split_df: DataFrame) -> dict[str, int]:
    """Save the row count and base rate of the train and holdout sets, and return the row counts."""
    summary_rows = store.save_report(SPLIT_REPORT, split_summary(split_df)).collect()
    return {TRAIN: 0, HOLDOUT: 0} | {row.split: row.encounters for row in summary_rows}


def train_model(
    store: Store, encounters: DataFrame, kind: str, max_train_rows: int | None = None
) -> DataFrame:
    """Fit one kind of model on the training set, save it as ``<kind>_model``, and score every encounter."""
    split_df = build_feature_split(encounters)
    model = RiskModel.fit(kind, train_rows(split_df, max_train_rows))
    save_model(store, f"{kind}_model", model)
    return model.score(split_df).select("encounter_id", "label", "split", "risk_score")


def train_serving_model(
    store: Store, encounters: DataFrame, max_train_rows: int | None = None
) -> None:
    """Fit only the boosted model and publish it with its scoring and explanation artifacts."""
    fit_serving_model(
        store, build_feature_split(encounters, by_column=True), max_train_rows
    )


def fit_serving_model(
    store: Store, split_df: DataFrame, max_train_rows: int | None = None
) -> None:
    """Like ``train_serving_model``, but take the output of ``build_feature_split`` so the caller can reuse it."""
    _fit_and_publish(store, split_df, [SERVING_KIND], SERVING_KIND, max_train_rows)


def ensure_serving_model(store: Store, encounters: DataFrame) -> None:
    if store.note(SERVING_MODEL) is None:
        train_serving_model(store, encounters)


def train_and_compare(
    store: Store,
    encounters: DataFrame,
    kinds: Sequence[str] = tuple(MODEL_KINDS),
    selected_kind: str = SERVING_KIND,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Fit several models on the same split, publish ``selected_kind``, and compare them all on the holdout set.

    The saved report also includes each model's full threshold curve.
    """
    split_df = build_feature_split(encounters)
    with store.transaction():
        row_counts = write_split_report(store, split_df)
        sweep = _fit_and_publish(store, split_df, kinds, selected_kind, max_train_rows)
        curve_fields = ", ".join(name for name in sweep.columns if name != "model_name")
        curve = F.expr(
            f"sort_array(collect_list(struct({curve_fields}))) AS threshold_curve"
        )
        thresholds = _select_tuned_thresholds(sweep)
        metrics = evaluation.compute_model_metrics(store.read(HOLDOUT_SCORES))
        report = metrics.join(thresholds, "model_name").join(
            sweep.groupBy("model_name").agg(curve), "model_name"
        )
        report = report.selectExpr(
            "model_name",
            f"{row_counts[TRAIN]}L AS train_rows",
            f"{row_counts[HOLDOUT]}L AS holdout_rows",
            "roc_auc",
            "average_precision",
            "brier_score",
            *thresholds.columns[1:],
            f"model_name = '{selected_kind}' AS selected",
            "threshold_curve",
        )
        return store.save_report(
            EVALUATION_REPORT, report, order_by=["model_name"]
        ).drop("threshold_curve")


def union_scores(scores_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-model scores into the single table expected by the evaluation operators."""
    columns = ("encounter_id", "label", "risk_score")
    score_dfs = (
        df.selectExpr(f"'{name}' AS model_name", *columns)
        for name, df in scores_by_model.items()
    )
    return reduce(DataFrame.unionByName, score_dfs)


def _fit_and_publish(
    store: Store,
    split_df: DataFrame,
    kinds: Sequence[str],
    selected_kind: str,
    max_train_rows: int | None,
) -> DataFrame:
    """Fit all models, publish the selected one, and return their threshold sweep on the unseen holdout set."""
    if selected_kind not in kinds:
        raise ValueError(
            f"The selected model '{selected_kind}' is not among those to train: {', '.join(kinds)}."
        )
    train = train_rows(split_df, max_train_rows)
    holdout = split_df.filter(IS_HOLDOUT)
    encoding = Encoding.fit(train)
    fitted = run_concurrently(
        store.spark, [partial(RiskModel.fit, kind, train, encoding) for kind in kinds]
    )
    models = dict(zip(kinds, fitted, strict=True))

    def tune_thresholds() -> DataFrame:
        scores = union_scores(
            {kind: model.score(holdout) for kind, model in models.items()}
        )
        scores = store.replace(HOLDOUT_SCORES, scores)
        sweep = materialize(evaluation.threshold_sweep(scores))
        config = _select_tuned_thresholds(
            sweep.filter(f"model_name = '{selected_kind}'")
        )
        store.save_report(
            THRESHOLD_CONFIG,
            config.selectExpr("*", f"{DEFAULT_THRESHOLD}D AS default_threshold"),
        )
        return sweep

    def save_background() -> None:
        store.replace(
            EXPLANATION_BACKGROUND,
            uniform_sample(train, BACKGROUND_ROWS, SEED + 2)
            .selectExpr(*FEATURES)
            .repartition(1),
        )

    with store.transaction():
        steps = [
            tune_thresholds,
            save_background,
            lambda: save_model(store, SERVING_MODEL, models[selected_kind]),
        ]
        return run_concurrently(store.spark, steps)[0]


def _select_tuned_thresholds(sweep: DataFrame) -> DataFrame:
    """Return each model's best-F1 and clinical thresholds, with unrounded metrics at the clinical threshold."""
    aggs = (
        f"max(IF(rule_name = '{rule}', threshold, NULL)) AS {rule}_threshold"
        for rule in ("best_f1", "clinical")
    )
    thresholds = (
        evaluation.select_operating_thresholds(sweep)
        .groupBy("model_name")
        .agg(*exprs(*aggs))
    )
    clinical_metrics = thresholds.join(sweep, "model_name").filter(
        "threshold = clinical_threshold"
    )
    return clinical_metrics.select(
        *thresholds.columns, "sensitivity", "specificity", "ppv"
    )
