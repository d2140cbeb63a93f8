from __future__ import annotations

import json

import numpy as np
import pytest
from afterward.queries import inference
from afterward.queries.sql import load_statements
from afterward.runtime import create_local_df
from tests.comparison import sql_to_pandas


def make_visit_counts_df(spark, rows):
    return create_local_df(
        spark, rows, "number_inpatient int, encounters bigint, readmissions bigint"
    )


def test_logit_fit_maximises_likelihood(spark, awkward_dir):
    fit = inference.logit_odds_ratio(spark, awkward_dir).first()
    cohort_pdf = sql_to_pandas(
        "SELECT 1 AS one, number_inpatient, label FROM cohort", awkward_dir
    ).dropna()
    x = cohort_pdf[["one", "number_inpatient"]].to_numpy(float)
    risk = 1 / (1 + np.exp(-x @ [fit.intercept, fit.slope]))
    std_err = np.sqrt(np.linalg.inv(x.T * (risk * (1 - risk)) @ x)[1, 1])
    assert fit.n_used == len(cohort_pdf)
    assert x.T @ (cohort_pdf.label - risk) == pytest.approx([0, 0], abs=1e-8)
    assert fit[3:] == pytest.approx(
        [std_err, *np.exp(fit.slope + np.array([0, -1.959964, 1.959964]) * std_err)],
        rel=1e-9,
    )


def test_report_handles_undefined_test_statistics(spark, empty_dir):
    report = inference.statistical_report(spark, empty_dir).first()
    assert report == (0, 0, *[None] * 9, 0.0, *[None] * 5, False, False, False)
