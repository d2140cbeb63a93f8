"""Spark session setup, shared scratch storage, and helpers for materializing and collecting data."""

from __future__ import annotations

import math
import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import RDD, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from afterward.sources.files import Folder

T = TypeVar("T")

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording Python call sites costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# An encounter takes about 25 bytes in Parquet but 800 in memory, so the default input partitions are too large.
_SCAN_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The library also works with any existing session."""
    builder = SparkSession.builder.appName("afterward").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_conf_defaults(spark, _SCAN_SETTINGS)
    return configure_for_wide_rows(spark)


def configure_for_wide_rows(spark: SparkSession) -> SparkSession:
    """Cap codegen method size at the JVM's JIT compilation limit, unless the session already sets a limit.

    Stages over encounter records can exceed that size and would then be interpreted, which is many times slower.
    """
    set_conf_defaults(spark, {"spark.sql.codegen.hugeMethodLimit": "8000"})
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; on a cluster it must name shared storage.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path.rstrip("/") not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="afterward-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the shared checkpoint directory. It is cleaned up when the application ends."""
    return Folder(spark, get_checkpoint_dir(spark)).new_temporary(purpose)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame, purpose: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet in shared storage and read it back.

    Unlike a checkpoint, Parquet provides columnar compression, partial reads and accurate size statistics
    for the optimizer, which keeps the query plans of iterative jobs simple.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, purpose)}/rows"
    with releasing_shuffles(spark):
        df.write.options(**{"compression": "zstd", **(options or {})}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each action in this context finishes, instead of waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    if spark.conf.get(conf_key, None) is not None:
        yield
        return
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.unset(conf_key)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_partitions(
    spark: SparkSession, num_rows: int, min_rows: int, max_rows: int
) -> int:
    """Return a partition count that targets ``min_rows`` to ``max_rows`` rows per partition.

    Uses as many cores as ``min_rows`` allows. If ``max_rows`` requires more partitions than there are cores,
    the count is rounded up to a multiple of the core count.
    """
    cores = spark.sparkContext.defaultParallelism
    required = math.ceil(num_rows / max_rows)
    return (
        cores * math.ceil(required / cores)
        if required > cores
        else max(min(num_rows // min_rows, cores), required, 1)
    )


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver. Raise ``ValueError`` rather than truncate if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"Expected at most {max_rows} {description}, but there are more."
        )
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Iterable[Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame of constants or fitted parameters, embedded in the query plan so it needs no Python task."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        return [
            future.result()
            for future in [pool.submit(wrap_target(action)) for action in actions]
        ]


def tree_reduce(
    rdd: RDD[T], merge: Callable[[T, T], T], partition_threshold: int = 128
) -> T:
    """Merge partial results. Above ``partition_threshold`` partitions, merge on the executors first."""
    return (
        rdd.reduce(merge)
        if rdd.getNumPartitions() <= partition_threshold
        else rdd.treeReduce(merge)
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's task functions by value so that executors do not need this package installed.

    These functions may use third-party libraries and registered modules, but no other module of this package.
    Registering a subpackage covers all its modules.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def set_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for conf_key, value in settings.items():
        if spark.conf.get(conf_key, None) is None:
            spark.conf.set(conf_key, value)
