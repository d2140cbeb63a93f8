"""Helpers for comparing Spark results with DuckDB and pandas reference results."""

from __future__ import annotations

import math
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from afterward.queries.sql import with_common_ctes
from afterward.schemas import INPUT_TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(actual_df: DataFrame, statement: str, data_dir: str) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(statement)
        assert actual_df.dtypes == list(
            zip(expected.columns, map(_spark_type, expected.types), strict=True)
        )
        assert_same_rows(collect_rows(actual_df), expected.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert got == wanted or _values_match(got, wanted), f"{got} instead of {wanted}"


def _spark_type(duckdb_type: object) -> str:
    name = str(duckdb_type).lower().replace('"', "")
    if name.endswith("[]"):
        return f"array<{_spark_type(name[:-2])}>"
    if name.startswith("struct("):
        fields = (field.split() for field in name[7:-1].split(", "))
        return f"struct<{','.join(f'{field}:{_spark_type(dtype)}' for field, dtype in fields)}>"
    return {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}.get(
        name, name
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | list | dict)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        # Tiny p-values must meet the relative tolerance; the absolute one only covers rounding error near zero.
        abs_tol = 1e-15 if max(abs(got), abs(wanted)) > 1e-20 else 0.0
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=abs_tol)
    if isinstance(got, dict) and isinstance(wanted, dict):
        return list(got) == list(wanted) and _values_match(
            list(got.values()), list(wanted.values())
        )
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return got == wanted


def sql_to_pandas(statement: str, data_dir: str) -> pd.DataFrame:
    """Run a DuckDB query, which may reference the shared CTEs, and return a pandas DataFrame."""
    with connect(data_dir) as connection:
        result = connection.sql(with_common_ctes(statement))
        return pd.DataFrame(result.fetchall(), columns=result.columns)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def roc_auc(scores: pd.DataFrame) -> float:
    n_positives = scores.label.sum()
    rank_sum = scores.risk_score.rank()[scores.label == 1].sum()
    return (rank_sum - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(scores) - n_positives)
    )
