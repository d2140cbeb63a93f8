"""Feature encoding: standardised numeric features, one-hot encoded categories and binary flags.

Spark ML's scaler uses the sample standard deviation, and its indexer has no level for null. This module instead
keeps its fitted state as a few constants, applied as plain SQL and saved as readable JSON.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Any, NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.functions.sql import exprs, flag, literal, lookup, sum_of, unpivot
from afterward.ml.features import BINARY, CATEGORICAL, NUMERIC
from afterward.runtime import collect_at_most, create_local_df, run_concurrently

# Every level becomes a model coefficient. Higher cardinality indicates that a free-text column was passed.
MAX_LEVELS = 50_000


class Scale(NamedTuple):
    """A numeric feature's mean and population standard deviation. Both are null if the feature has no values."""

    mean: float | None
    deviation: float | None

    def standardize(self, column: str) -> str:
        """Return SQL to standardise a column. Nulls become 0 (the mean), and constant features are only centred."""
        return f"coalesce(({column} - {literal(self.mean)}) / {literal(self.deviation or 1.0)}, 0D)"


class Slot(NamedTuple):
    position: int
    feature_name: str
    kind: str
    source_feature: str
    level: str | None


def fit_scales(df: DataFrame, columns: Sequence[str] = NUMERIC) -> dict[str, Scale]:
    moments = df.selectExpr(
        *(f"array(avg({name}), stddev_pop({name}))" for name in columns)
    ).first()
    return {name: Scale(*pair) for name, pair in zip(columns, moments, strict=True)}


def fit_levels(
    df: DataFrame, columns: Sequence[str] = CATEGORICAL, max_levels: int = MAX_LEVELS
) -> dict[str, list[str | None]]:
    """Return each column's distinct values in code point order, null last. Raise if over ``max_levels`` in total."""
    levels_df = df.selectExpr(
        unpivot({name: name for name in columns}, "feature", "level")
    ).distinct()
    level_rows = collect_at_most(levels_df, max_levels, "category levels")
    level_rows.sort(key=lambda row: (row.level is None, row.level or ""))
    return {
        name: [row.level for row in level_rows if row.feature == name]
        for name in columns
    }


def standardize(df: DataFrame, scales: dict[str, Scale]) -> DataFrame:
    return df.withColumns(
        {name: F.expr(scale.standardize(name)) for name, scale in scales.items()}
    )


def assemble(df: DataFrame, vector_sizes: Mapping[str, int]) -> DataFrame:
    """Concatenate the given vector columns into ``features``, using a sparse vector where that is smaller."""
    inputs = {
        f"_{name}_vector": (name, {"ml_attr": {"num_attrs": size}})
        for name, size in vector_sizes.items()
    }
    input_df = df.select(
        "*",
        *(
            F.col(name).alias(alias, metadata=meta)
            for alias, (name, meta) in inputs.items()
        ),
    )
    return (
        VectorAssembler(inputCols=list(inputs), outputCol="features")
        .transform(input_df.drop("features"))
        .drop(*inputs)
    )


@dataclass(frozen=True)
class Encoding:
    scales: dict[str, Scale]
    levels: dict[str, list[str | None]]
    flags: tuple[str, ...] = BINARY

    @classmethod
    def fit(cls, df: DataFrame, max_levels: int = MAX_LEVELS) -> Encoding:
        """Fit scales and category levels. Levels are never dropped; increase ``max_levels`` to allow more."""
        fit_tasks = [
            lambda: fit_scales(df),
            lambda: fit_levels(df, max_levels=max_levels),
        ]
        return cls(*run_concurrently(df.sparkSession, fit_tasks))

    @classmethod
    def from_json(cls, document: dict[str, Any]) -> Encoding:
        scales = {name: Scale(**scale) for name, scale in document["scales"].items()}
        return cls(scales, document["levels"], tuple(document["flags"]))

    def to_json(self) -> dict[str, Any]:
        scales = {name: scale._asdict() for name, scale in self.scales.items()}
        return {"scales": scales, "levels": self.levels, "flags": list(self.flags)}

    @property
    def slots(self) -> list[Slot]:
        slot_specs = [(name, "numeric", name, None) for name in self.scales]
        for name, levels in self.levels.items():
            for level in levels:
                slot_specs.append(
                    (
                        f"{name}_{'nan' if level is None else level}",
                        "categorical",
                        name,
                        level,
                    )
                )
        slot_specs += [(name, "binary", name, None) for name in self.flags]
        return [Slot(position, *spec) for position, spec in enumerate(slot_specs)]

    @property
    def feature_names(self) -> list[str]:
        return [slot.feature_name for slot in self.slots]

    def slot_table(self, spark: SparkSession) -> DataFrame:
        schema = "position int, feature_name string, kind string, source_feature string, level string"
        return create_local_df(spark, self.slots, schema)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` array and the ``unseen_levels`` count. Unseen levels are encoded as all zeros."""
        index_columns, one_hot_exprs = {}, []
        for name, levels in self.levels.items():
            index_columns[f"_{name}"] = F.expr(
                _lookup_by_level(name, levels, range(len(levels)), unseen=len(levels))
            )
            one_hot_exprs.append(_one_hot(f"_{name}", len(levels)))
        numeric_expr = f"array({', '.join(scale.standardize(name) for name, scale in self.scales.items())})"
        flags_expr = f"array({', '.join(f'double({name})' for name in self.flags)})"
        unseen_levels = sum_of(
            flag(f"_{name} = {len(levels)}") for name, levels in self.levels.items()
        )
        return (
            df.withColumns(index_columns)
            .withColumn(
                "features", F.concat(*exprs(numeric_expr, *one_hot_exprs, flags_expr))
            )
            .withColumn("unseen_levels", F.expr(unseen_levels))
            .drop(*index_columns)
        )

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Add ``features`` as a sparse vector for Spark ML."""
        dense_df = (
            self.encode(df)
            .drop("unseen_levels")
            .withColumn("features", array_to_vector(F.col("features")))
        )
        return assemble(dense_df, {"features": len(self.slots)})

    def entries(self) -> list[str]:
        """Return SQL for the sparse ``slots`` and ``values`` arrays without building the full vector.

        Each feature has one entry. An unseen level is encoded as a 0 in its feature's first slot.
        """
        slots = list(map(str, range(len(self.scales))))
        values = [scale.standardize(name) for name, scale in self.scales.items()]
        offset = len(slots)
        for name, levels in self.levels.items():
            if levels:
                index_expr = _lookup_by_level(
                    name, levels, range(offset, offset + len(levels)), unseen=-1
                )
                slots.append(f"greatest({index_expr}, {offset})")
                values.append(f"double({index_expr} >= 0)")
            offset += len(levels)
        slots += map(str, range(offset, offset + len(self.flags)))
        values += [f"double({name})" for name in self.flags]
        return [
            f"array({', '.join(slots)}) AS slots",
            f"array({', '.join(values)}) AS values",
        ]

    def weighted_sum(self, weights: Sequence[float]) -> str:
        """Return SQL for the dot product of the encoded vector and per-slot weights, without building the vector."""
        weight_iter = iter(weights)
        terms = [
            f"{scale.standardize(name)} * {literal(next(weight_iter))}"
            for name, scale in self.scales.items()
        ]
        for name, levels in self.levels.items():
            terms.append(
                _lookup_by_level(
                    name, levels, islice(weight_iter, len(levels)), unseen=0.0
                )
            )
        terms += [
            f"{name} * {literal(weight)}"
            for name, weight in zip(self.flags, weight_iter, strict=True)
        ]
        return sum_of(terms)


def _lookup_by_level(
    column: str, levels: Sequence[str | None], values: Iterable[float], unseen: float
) -> str:
    value_by_level = dict(zip(levels, values, strict=True))
    null_value = value_by_level.pop(None, unseen)
    return f"IF({column} IS NULL, {literal(null_value)}, {lookup(column, value_by_level, unseen)})"


def _one_hot(index_expr: str, size: int) -> str:
    """Return SQL for a one-hot array, sliced from a constant array. An index equal to ``size`` yields all zeros."""
    constant = f"array_insert(array_repeat(0D, {2 * size}), {size + 1}, 1D)"
    return f"slice({constant}, {size + 1} - {index_expr}, {size})"
