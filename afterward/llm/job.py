"""A resumable corpus job that checkpoints each stage's output and reports document counts per stage."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from afterward.llm.queries import read
from afterward.plans.resuming import run_unfinished
from afterward.runtime import releasing_shuffles
from afterward.sources.files import fingerprint
from afterward.sources.store import Store
from afterward.sources.tables import table_path

# Takes the session, the previous stage's output documents, and the directory of input tables.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

INPUT_TABLE = "documents"
PROGRESS_NAME = "corpus_progress"
FUNNEL_TABLE = "corpus_funnel"

_SIZE_COLUMNS = ("n_chars", "n_tokens")


def run_stages(
    store: Store,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    side_tables: Sequence[str] = (),
) -> DataFrame:
    """Run the stages on the documents in ``data_dir``, writing each result to a table named after its stage.

    Completed stages are skipped unless the list of stage names, the document files or the ``side_tables`` files have
    changed. Changes within a stage, such as a different tokenizer, are not detected and require a new store.

    Returns the saved funnel report: ``n_documents`` and the sums of ``n_chars`` and ``n_tokens`` for the input
    (``position`` 0) and after each ``stage``. A sum is null if there is no such integer column. It reads no text.
    """
    spark = store.spark
    table_names = [INPUT_TABLE, *(name for name, _ in stages)]
    if len({*table_names, FUNNEL_TABLE}) <= len(table_names):
        raise ValueError(
            f"Stages need distinct names other than '{INPUT_TABLE}' and '{FUNNEL_TABLE}'."
        )

    def read_stage_table(position: int) -> DataFrame:
        return (
            store.read(table_names[position])
            if position
            else read(spark, data_dir, INPUT_TABLE)
        )

    def run_stage(position: int, stage: Stage) -> None:
        result = stage(spark, read_stage_table(position - 1), data_dir)
        with releasing_shuffles(spark):
            store.replace(table_names[position], result)

    def save_funnel() -> None:
        stage_totals = (
            _compute_stage_totals(position, name, read_stage_table(position))
            for position, name in enumerate(table_names)
        )
        store.save_report(
            FUNNEL_TABLE,
            reduce(DataFrame.unionByName, stage_totals),
            order_by=["position"],
        )

    fingerprints = (
        fingerprint(spark, table_path(data_dir, table))
        for table in (INPUT_TABLE, *side_tables)
    )
    steps = {
        name: partial(run_stage, position, stage)
        for position, (name, stage) in enumerate(stages, 1)
    }
    run_unfinished(
        store,
        PROGRESS_NAME,
        " ".join([*fingerprints, *table_names]),
        {**steps, FUNNEL_TABLE: save_funnel},
    )
    return store.read(FUNNEL_TABLE)


def _compute_stage_totals(position: int, stage_name: str, df: DataFrame) -> DataFrame:
    integer_columns = {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }
    totals = {
        column: (
            F.zeroifnull(F.sum(column)) if column in integer_columns else F.lit(None)
        )
        for column in _SIZE_COLUMNS
    }
    return df.select(
        F.lit(position).alias("position"),
        F.lit(stage_name).alias("stage"),
        F.count("*").alias("n_documents"),
        *(total.cast("long").alias(column) for column, total in totals.items()),
    )
