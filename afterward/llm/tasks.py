"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from afterward.runtime import set_conf_defaults

Columns = Mapping[str, np.ndarray | pa.Array | list]

# SQL expression for the document text passed to tasks: valid UTF-8 bytes, never null.
TEXT_BYTES = "binary(make_valid_utf8(coalesce(text, '')))"


def add_columns(
    df: DataFrame,
    func: Callable[[Iterator[pa.Array]], Iterable[Columns]],
    schema: str,
    source: str = TEXT_BYTES,
) -> DataFrame:
    """Add columns computed from the ``source`` expression, one result per row. Other columns stay in the JVM."""
    arrow_schema = _parse_arrow_schema(df.sparkSession, schema)

    def compute_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _to_record_batch(columns, arrow_schema).to_struct_array()
            for columns in func(arrays)
        )

    result = F.arrow_udf(compute_batches, schema)(F.expr(source))
    return df.withColumns({name: result[name] for name in arrow_schema.names})


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing any number of rows."""
    arrow_schema = _parse_arrow_schema(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group, producing any number of rows. The caller must ensure each group fits in memory."""
    arrow_schema = _parse_arrow_schema(df.sparkSession, schema)

    def compute_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                _to_record_batch(
                    func(pa.concat_batches(group.to_batches())), arrow_schema
                )
            ]
        )

    return df.groupBy(key).applyInArrow(compute_group, schema)


def _parse_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    # Spark's default limit assumes narrow rows; tasks hold several copies of each document batch in memory.
    set_conf_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in arrow_schema.names}).cast(
        arrow_schema
    )
