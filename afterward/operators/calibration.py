"""Isotonic calibration of every model's scores at once.

The pool adjacent violators algorithm (PAVA) gives the same result regardless of merge order. Each score range
is therefore pooled in its own partition, and only the few remaining steps are pooled again per model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.operators.evaluation import score_counts
from afterward.operators.joins import broadcast_if_small
from afterward.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_ISOTONIC_STEP_SCHEMA = (
    "model_name string, score_from double, encounters bigint, readmissions bigint"
)


def fit_isotonic(scored: DataFrame) -> DataFrame:
    """Fit a least-squares non-decreasing step function for each model, returning one row per step.

    Each step maps the scores from ``score_from`` up to the next step to its ``calibrated_score``.
    """
    points = score_counts(scored).selectExpr(
        "model_name",
        "risk_score AS score_from",
        "positives + negatives AS encounters",
        "positives AS readmissions",
    )
    order = ("model_name", "score_from")
    by_range = (
        points.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInPandas(_pool_violators_in_batches, _ISOTONIC_STEP_SCHEMA)
    )
    steps = (
        by_range.repartition("model_name")
        .sortWithinPartitions(*order)
        .mapInPandas(_pool_violators_in_batches, _ISOTONIC_STEP_SCHEMA)
    )
    return steps.selectExpr("*", "readmissions / encounters AS calibrated_score")


def apply_calibration(
    scores: DataFrame, steps: DataFrame, num_bins: int = 1024
) -> DataFrame:
    """Add ``calibrated_score`` to any scores in [0, 1]; it is null for a model without steps.

    The unit interval is split into ``num_bins`` bins so that the range lookup runs as an equi-join.
    """
    window = "OVER (PARTITION BY model_name ORDER BY score_from)"
    ranges = steps.selectExpr(
        "model_name AS _model",
        f"IF(lag(score_from) {window} IS NULL, 0D, score_from) AS _from",
        f"lead(score_from) {window} AS _until",
        "calibrated_score",
    ).selectExpr(
        "*",
        f"explode(sequence(floor(_from * {num_bins}), floor(coalesce(_until, 1) * {num_bins}))) AS _cell",
    )
    join_condition = F.expr(
        f"model_name = _model AND floor(risk_score * {num_bins}) = _cell"
        " AND risk_score >= _from AND (_until IS NULL OR risk_score < _until)"
    )
    return scores.join(broadcast_if_small(ranges), join_condition, "left").drop(
        "_model", "_from", "_until", "_cell"
    )


def _pool_violators_in_batches(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Run PAVA over a sorted partition, keeping only the pooled steps in memory between batches."""
    steps = None
    for batch in batches:
        steps = _pool_adjacent_violators(pd.concat([steps, batch], ignore_index=True))
    if steps is not None:
        yield steps


def _pool_adjacent_violators(steps: pd.DataFrame) -> pd.DataFrame:
    """Merge each model's adjacent steps until their readmission rates are strictly increasing."""
    model_codes = pd.factorize(steps["model_name"])[0]
    counts = steps[["encounters", "readmissions"]].to_numpy()
    starts = np.arange(len(steps))
    while True:
        is_boundary = (np.diff(counts[:, 1] / counts[:, 0]) > 0) | (
            np.diff(model_codes[starts]) != 0
        )
        if is_boundary.all():
            return steps.iloc[starts].assign(
                encounters=counts[:, 0], readmissions=counts[:, 1]
            )
        boundaries = np.flatnonzero(np.append(True, is_boundary))
        counts = np.add.reduceat(counts, boundaries)
        starts = starts[boundaries]
