"""Batch and streaming readers that apply the declared schemas to the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from afterward.runtime import configure_for_wide_rows
from afterward.schemas import INPUT_TABLES, OPTIONAL_EXTRACT_COLUMNS, to_ddl
from afterward.sources.files import Folder

EXTRACT = "raw_encounters"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def extract_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the encounter extract: CSV if present, otherwise Parquet."""
    folder = Folder(spark, data_dir)
    return (
        folder.child(f"{EXTRACT}.csv")
        if folder.has(f"{EXTRACT}.csv")
        else table_path(data_dir, EXTRACT)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, raising a ``ValueError`` that lists any missing required columns."""
    path = (
        extract_path(spark, data_dir) if name == EXTRACT else table_path(data_dir, name)
    )
    if path.endswith(".csv"):
        return read_extract(spark, path)
    _check_parquet_columns(spark, path, name)
    return (
        configure_for_wide_rows(spark)
        .read.schema(to_ddl(INPUT_TABLES[name]))
        .parquet(path)
    )


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract (Parquet, or CSV with a header) and cast it to the declared schema.

    Column names are matched case-insensitively, treating '-' as '_'. Missing required columns raise
    ``ValueError``. A value of the wrong type fails the job, so files that may contain malformed lines
    should go through ``plans.preparation.ingest_lines`` first.
    """
    reader = configure_for_wide_rows(spark).read
    is_csv = path.endswith(".csv")
    raw_df = (
        reader.csv(path, header=True, escape='"', mode="FAILFAST")
        if is_csv
        else reader.parquet(path)
    )
    source_exprs = dict.fromkeys(OPTIONAL_EXTRACT_COLUMNS, "NULL")
    source_exprs |= {
        name.lower().replace("-", "_"): f"`{name}`" for name in raw_df.columns
    }
    _require_columns(EXTRACT, path, source_exprs)
    casts = (
        f"CAST({source_exprs[name]} AS {dtype}) AS {name}"
        for name, dtype in INPUT_TABLES[EXTRACT].items()
    )
    return raw_df.selectExpr(*casts)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    path = table_path(data_dir, name)
    _check_parquet_columns(spark, path, name)
    if not Folder(spark, path).is_folder():
        # The file source accepts only directories and globs, so match a single file with a glob.
        path = table_path(data_dir, f"{{{name}}}")
    reader = configure_for_wide_rows(spark).readStream.schema(
        to_ddl(INPUT_TABLES[name])
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _check_parquet_columns(spark: SparkSession, path: str, name: str) -> None:
    """Check for missing columns, which an explicit schema would silently fill with nulls. Empty directories pass."""
    try:
        actual_columns = spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    else:
        _require_columns(name, path, map(str.lower, actual_columns))


def _require_columns(name: str, path: str, actual_columns: Iterable[str]) -> None:
    available = {*actual_columns, *OPTIONAL_EXTRACT_COLUMNS}
    if missing := [column for column in INPUT_TABLES[name] if column not in available]:
        raise ValueError(
            f"The table {name} at {path} lacks the required columns: {', '.join(missing)}"
        )
