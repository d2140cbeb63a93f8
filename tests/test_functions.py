from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest

from afterward.functions import icd9
from afterward.functions.arithmetic import rounded_ratio
from afterward.functions.sql import array_of, sum_of
from afterward.runtime import create_local_df


def evaluate_expr(spark, expression, schema, rows):
    return [
        row[0]
        for row in create_local_df(spark, rows, schema).selectExpr(expression).collect()
    ]


def test_string_literals_preserve_special_characters(spark):
    texts = [
        "",
        "it's",
        "back\\slash\\",
        "\\%_",
        "${env:HOME}",
        "line\nbreak",
        '"',
        "\\u0041",
        "😀",
        "--",
        "\0",
    ]
    assert evaluate_expr(spark, array_of(texts), "unused int", [(0,)]) == [texts]


def test_long_sums_do_not_overflow_stack(spark):
    assert evaluate_expr(spark, sum_of(["x"] * 3000), "x int", [(2,)]) == [6000]


def test_rounded_ratio_is_exact_and_rounds_half_away_from_zero(spark):
    pairs = [
        (201, 200),
        (-201, 200),
        (107, 40),
        (1, 3),
        (-1, 1000),
        (0, 5),
        (2**63 - 1, 2**62),
    ]
    expected = [
        float((Decimal(n) / d).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for n, d in pairs
    ]
    actual = evaluate_expr(
        spark,
        rounded_ratio("n", "d", 2),
        "n bigint, d bigint",
        [*pairs, (1, 0), (None, 0)],
    )
    assert actual == [*expected, None, None]


def test_icd9_codes_map_to_clinical_categories(spark):
    expected = {
        "250.02": "Diabetes",
        "410.1": "Circulatory",
        "428": "Circulatory",
        "486": "Respiratory",
        "585.3": "Genitourinary",
        "V58.67": "Other",
        "0428": "Circulatory",
        "4280": "Other",
        " ?": "Other",
        "?": "Missing_or_Other",
        "\u00a0": "Missing_or_Other",
        None: "Missing_or_Other",
    }
    assert evaluate_expr(
        spark, icd9.category("code"), "code string", zip(expected)
    ) == list(expected.values())
