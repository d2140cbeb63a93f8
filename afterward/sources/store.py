"""Table store for job outputs: plain Parquet and JSON with atomic commits.

Every write goes to a new subdirectory (a part), and a versioned manifest lists the parts of each
table. A failed job therefore leaves the previous state intact, and related tables commit together.
An upsert writes only the changed rows and the keys they supersede (delete keys). Files are never deleted
here; ``superseded_folders`` lists the directories that a retention job may purge.
"""

from __future__ import annotations

import copy
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from afterward.operators import joins
from afterward.operators.ordering import cluster_by_key
from afterward.runtime import (
    configure_for_wide_rows,
    run_concurrently,
    create_scratch_dir,
)
from afterward.sources.files import Folder

# Write sequence number column. A delete key applies only to rows with a lower sequence number.
_WRITE = "_write"


class Store:
    """Named tables and metadata under one root, as of the latest manifest when the store was opened.

    Supports a single writer: a commit fails if another job has committed a manifest in the meantime.
    Every ``max_parts`` incremental writes to a table are merged into one part. This minor compaction leaves
    older parts untouched; only ``compact`` rewrites a whole table.
    """

    def __init__(self, spark: SparkSession, root: str, max_parts: int = 256) -> None:
        self.spark = configure_for_wide_rows(spark)
        self.root = str(root).rstrip("/")
        self._max_parts = max_parts
        self._manifests = Folder(spark, f"{self.root}/_manifests")
        self._version = self._latest_version()
        self._state = (
            self._manifest(self._version)
            if self._version
            else {"tables": {}, "notes": {}}
        )
        self._in_transaction = False
        self._key_counts: dict[str, tuple[tuple[str, ...], int]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Store:
        """Create an empty store in the shared checkpoint directory."""
        return cls(spark, create_scratch_dir(spark, prefix))

    @property
    def tables(self) -> list[str]:
        return sorted(self._state["tables"])

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        if name not in self:
            raise LookupError(
                f"{self.root} holds no table '{name}'; run the job that writes it first."
            )
        table = self._state["tables"][name]
        if not table["superseding"]:
            return self._load(table, table["parts"]).drop(_WRITE)
        df = self._load(table, table["parts"]).alias("old")
        delete_keys_df = self._load(table, table["superseding"]).alias("new")
        key_condition = " AND ".join(
            f"old.{column} = new.{column}" for column in table["key"]
        )
        is_superseded = F.expr(
            f"{key_condition} AND coalesce(old.{_WRITE}, 0) < new.{_WRITE}"
        )
        key_count = self._superseding_keys(table)
        if key_count <= joins.MAX_BROADCAST_ROWS:
            return df.join(
                F.broadcast(delete_keys_df), is_superseded, "left_anti"
            ).drop(_WRITE)
        # Force a sort-merge join: keys compress so well that Spark would broadcast millions of them on every read.
        bloom_filter = joins.KeyBloomFilter(
            delete_keys_df.select(*table["key"]), key_count
        )
        retained_df = bloom_filter.possible(df).join(
            delete_keys_df.hint("merge"), is_superseded, "left_anti"
        )
        return bloom_filter.ruled_out(df).union(retained_df).drop(_WRITE)

    def row_counts(self, *names: str) -> DataFrame:
        count_dfs = (
            self.read(name).selectExpr(
                f"'{name}' AS table_name", "count(*) AS row_count"
            )
            for name in names
        )
        return reduce(DataFrame.unionByName, count_dfs)

    def create_views(self, *names: str) -> None:
        """Register snapshots of the given tables (all by default) as temporary views."""
        for name in names or self.tables:
            self.read(name).createOrReplaceTempView(f"`{name}`")

    def replace(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return it as read back from storage."""
        table = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "key": [],
            "superseding": [],
        }
        with self.transaction():
            self._state["tables"][name] = {
                **table,
                "parts": [self._write(name, df, file_format)],
            }
        return self.read(name)

    def save_report(
        self, name: str, summary_df: DataFrame, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write an aggregated result as a single JSON Lines file and return it as read back from storage."""
        report_df = summary_df.repartition(1)
        return self.replace(
            name,
            report_df.sortWithinPartitions(*order_by) if order_by else report_df,
            "json",
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        with self.transaction():
            if name in self:
                self._add_part(name, df)
            else:
                self.replace(name, df)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        touched: DataFrame | None = None,
    ) -> None:
        """Insert ``df``, replacing existing rows with the same non-null key.

        ``touched`` may be a superset of the keys in ``df``; rows matching the extra keys are deleted.
        """
        with self.transaction():
            if name not in self:
                self.replace(name, df)
                return
            table = self._add_part(name, df)
            if touched is None:
                self._supersede(name, key, table["parts"][-1])
            else:
                self._supersede(
                    name,
                    key,
                    self._write(
                        name, touched.selectExpr(*key, f"{table['writes']} AS {_WRITE}")
                    ),
                )

    def delete(self, name: str, keys_df: DataFrame) -> None:
        """Logically delete the rows matching ``keys_df``. ``compact`` omits them from the rewritten files."""
        with self.transaction():
            self._supersede(name, keys_df.columns, self._next_write(name, keys_df))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        self._for_all(self.replace, tables)

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        self._for_all(self.append, tables)

    def upsert_all(
        self, tables: Mapping[str, DataFrame], key: Sequence[str], touched: DataFrame
    ) -> None:
        self._for_all(partial(self.upsert, key=key, touched=touched), tables)

    def compact(self, name: str) -> None:
        """Rewrite an incrementally updated table as a single part, dropping superseded rows."""
        table = self._state["tables"][name]
        if len(table["parts"]) > 1 or table["superseding"]:
            self.replace(name, _cluster_rows(table, self.read(name)))

    def note(self, name: str, default: Any = None) -> Any:
        """Return a small JSON metadata value that was committed with the tables."""
        return self._state["notes"].get(name, default)

    def set_note(self, name: str, value: Any) -> None:
        with self.transaction():
            self._state["notes"][name] = value

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes in the block atomically. Threads within it may write to different tables."""
        if self._in_transaction:
            yield
            return
        previous_state, self._in_transaction = copy.deepcopy(self._state), True
        try:
            yield
            if self._state != previous_state:
                self._manifests.create_json(
                    _manifest_name(self._version + 1), self._state
                )
                self._version += 1
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._in_transaction = False

    def new_part(self, name: str) -> str:
        """Generate a unique part path, relative to the root."""
        return f"{name}/{self._version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def path(self, part: str) -> str:
        return f"{self.root}/{part}"

    def folders(self, name: str) -> list[str]:
        """Return the table's data directories. After ``compact`` there is only one, readable by any tool."""
        return [self.path(part) for part in self._state["tables"][name]["parts"]]

    def superseded_folders(self) -> list[str]:
        """Return the table directories referenced by earlier manifests but not by the current one."""
        previous_parts = {
            part
            for version in range(1, self._version)
            for part in _referenced_parts(self._manifest(version))
        }
        return [
            self.path(part)
            for part in sorted(previous_parts - _referenced_parts(self._state))
        ]

    def _for_all(
        self,
        write_fn: Callable[[str, DataFrame], object],
        tables: Mapping[str, DataFrame],
    ) -> None:
        with self.transaction():
            run_concurrently(
                self.spark, [partial(write_fn, name, df) for name, df in tables.items()]
            )

    def _load(self, table: dict[str, Any], parts: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(table["schema"]).add(_WRITE, "integer")
        return (
            self.spark.read.format(table["format"])
            .schema(schema)
            .load([self.path(part) for part in parts])
        )

    def _superseding_keys(self, table: dict[str, Any]) -> int:
        """Count the table's delete keys. Parts are immutable, so the count is cached per list of parts."""
        parts = tuple(table["superseding"])
        cached = self._key_counts.get(parts[0], ((), 0))
        if cached[0] != parts:
            cached = self._key_counts[parts[0]] = (
                parts,
                self._load(table, parts).count(),
            )
        return cached[1]

    def _add_part(self, name: str, df: DataFrame) -> dict[str, Any]:
        table = self._state["tables"][name]
        table_schema = StructType.fromJson(table["schema"])
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in table_schema
        }:
            raise ValueError(
                f"Table '{name}' holds {table_schema.simpleString()}, not {df.schema.simpleString()}."
            )
        part = self._next_write(name, df)
        table["parts"].append(part)
        return table

    def _supersede(self, name: str, key: Sequence[str], part: str) -> None:
        table = self._state["tables"][name]
        if table["key"] not in ([], list(key)):
            raise ValueError(
                f"Table '{name}' has been changed by another key than {list(key)}."
            )
        table.update(key=list(key), superseding=[*table["superseding"], part])

    def _next_write(self, name: str, df: DataFrame) -> str:
        """Write rows or delete keys with the next sequence number, first compacting recent parts if due."""
        table = self._state["tables"][name]
        write_count = table.get("writes", len(table["parts"]) - 1)
        if write_count and write_count % self._max_parts == 0:
            self._merge_recent(name, table)
        table["writes"] = write_count + 1
        return self._write(name, df.selectExpr("*", f"{table['writes']} AS {_WRITE}"))

    def _merge_recent(self, name: str, table: dict[str, Any]) -> None:
        """Compact recent parts, preserving sequence numbers so that delete keys still apply to the same rows."""
        compacted_counts = table.setdefault("settled", {"parts": 1, "superseding": 0})
        for part_type, count in compacted_counts.items():
            if recent_parts := table[part_type][count:]:
                table[part_type][count:] = [
                    self._write(
                        name, _cluster_rows(table, self._load(table, recent_parts))
                    )
                ]
                compacted_counts[part_type] += 1

    def _write(self, name: str, df: DataFrame, file_format: str = "parquet") -> str:
        part = self.new_part(name)
        df.write.format(file_format).save(self.path(part))
        return part

    def _manifest(self, version: int) -> dict[str, Any]:
        return self._manifests.read_json(_manifest_name(version))

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self._manifests.has(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _cluster_rows(table: dict[str, Any], df: DataFrame) -> DataFrame:
    """Cluster rows by the table's key, falling back to the first two columns, which hold its ids."""
    return cluster_by_key(df, *(table["key"] or df.columns[:2]))


def _manifest_name(version: int) -> str:
    return f"{version:08d}.json"


def _referenced_parts(state: dict[str, Any]) -> set[str]:
    return {
        part
        for table in state["tables"].values()
        for part in (*table["parts"], *table["superseding"])
    }
