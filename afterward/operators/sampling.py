"""Deterministic, exact-size samples, splits and folds.

Encounters are ordered by a seeded hash of their id, which is unique for every 64-bit id and
independent of row order, file layout and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from afterward.functions.sql import any_of, exprs, case_when, lookup

SEED = 42
TRAIN = "train"
HOLDOUT = "holdout"

_MIN_HASH_VALUE = -(2**63)
# Number of low-order hash bits still unresolved after each refinement pass.
_PASS_BIT_SHIFTS = (54, 44, 34, 24, 14, 4, 0)


@dataclass
class _HashCutoff:
    """Search state for the hash cutoff that has a target number of a label's rows below it."""

    label: int
    missing_rows: int
    position: int = _MIN_HASH_VALUE


def sampling_hash_expr(seed: int = SEED) -> str:
    return f"xxhash64({seed}, encounter_id)"


def uniform_sample(encounters: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` encounters uniformly, or return all of them if there are fewer."""
    _, cutoffs = _find_hash_cutoffs(
        encounters.selectExpr("encounter_id", "0 AS label"),
        lambda count: [min(size, count)],
        seed,
    )
    return encounters.filter(
        any_of(f"{sampling_hash_expr(seed)} < {cutoff.position}" for cutoff in cutoffs)
    )


def stratified_split(
    labelled: DataFrame, holdout_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add a train/holdout ``split`` stratified by label, and a ``class_weight`` balanced on the training rows."""

    def holdout_size(count: int) -> int:
        return math.floor(count * holdout_fraction + 0.5)

    label_counts, cutoffs = _find_hash_cutoffs(
        labelled, lambda count: [holdout_size(count)], seed
    )
    weight_expr = _class_weight_expr(
        {label: count - holdout_size(count) for label, count in label_counts.items()}
    )
    split_expr = case_when(
        ((_below_cutoff_expr(cutoff, seed), HOLDOUT) for cutoff in cutoffs), TRAIN
    )
    return labelled.selectExpr(
        "*", f"{split_expr} AS split", f"{weight_expr} AS class_weight"
    )


def stratified_folds(
    labelled: DataFrame, num_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a 0-based ``fold`` index. Within each label, fold sizes differ by at most one."""
    _, cutoffs = _find_hash_cutoffs(
        labelled,
        lambda count: [count * fold // num_folds for fold in range(1, num_folds)],
        seed,
    )
    fold_expr = case_when(
        (
            (_below_cutoff_expr(cutoff, seed), i % (num_folds - 1))
            for i, cutoff in enumerate(cutoffs)
        ),
        num_folds - 1,
    )
    return labelled.selectExpr("*", f"{fold_expr} AS fold")


def with_class_weight(labelled: DataFrame) -> DataFrame:
    """Add a ``class_weight`` that balances the labels across all input rows."""
    label_counts = dict(labelled.groupBy("label").count().collect())
    return labelled.selectExpr(
        "*", f"{_class_weight_expr(label_counts)} AS class_weight"
    )


def split_summary(split_df: DataFrame) -> DataFrame:
    return split_df.groupBy("split").agg(
        *exprs("count(*) AS encounters", "avg(label) AS base_rate")
    )


def _class_weight_expr(label_counts: dict[int, int]) -> str:
    """Build a SQL expression that weights rows by ``label`` so both classes have the same total weight."""
    total = sum(label_counts.values())
    weights = {
        label: total / (2 * count) for label, count in label_counts.items() if count
    }
    return f"double({lookup('label', weights)})"


def _below_cutoff_expr(cutoff: _HashCutoff, seed: int) -> str:
    return f"label = {cutoff.label} AND {sampling_hash_expr(seed)} < {cutoff.position}"


def _find_hash_cutoffs(
    labelled: DataFrame, get_ranks: Callable[[int], Sequence[int]], seed: int
) -> tuple[dict[int, int], list[_HashCutoff]]:
    """Return each label's row count and the hash cutoffs with exactly ``get_ranks(count)`` of its rows below them.

    Uses radix selection to avoid sorting the data. Each pass counts rows in 1,024 hash buckets and narrows every
    cutoff to one bucket, so a million rows take two or three passes and a trillion about five.
    """
    label_counts: dict[int, int] = {}
    cutoffs: list[_HashCutoff] = []
    candidate_filter = "TRUE"
    for shift in _PASS_BIT_SHIFTS:
        bucket_counts = (
            labelled.filter(candidate_filter)
            .groupBy(
                *exprs("label", f"shiftright({sampling_hash_expr(seed)}, {shift})")
            )
            .count()
        )
        histogram = sorted(
            (label, prefix << shift, count)
            for label, prefix, count in bucket_counts.collect()
        )
        if shift == _PASS_BIT_SHIFTS[0]:
            for label, _, count in histogram:
                label_counts[label] = label_counts.get(label, 0) + count
            cutoffs = [
                _HashCutoff(label, rank)
                for label, count in label_counts.items()
                for rank in get_ranks(count)
            ]
        for cutoff in cutoffs:
            _refine_cutoff(
                cutoff,
                [
                    (start, count)
                    for label, start, count in histogram
                    if label == cutoff.label
                ],
                shift,
            )
        unresolved_prefixes = {
            cutoff.position >> shift for cutoff in cutoffs if cutoff.missing_rows
        }
        if not unresolved_prefixes:
            break
        candidate_filter = any_of(
            f"shiftright({sampling_hash_expr(seed)}, {shift}) = {prefix}"
            for prefix in unresolved_prefixes
        )
    return label_counts, cutoffs


def _refine_cutoff(
    cutoff: _HashCutoff, buckets: list[tuple[int, int]], shift: int
) -> None:
    """Advance a cutoff in place past buckets entirely below its target rank, stopping at the bucket containing it."""
    for start, count in buckets:
        if start < cutoff.position or not cutoff.missing_rows:
            continue
        if count > cutoff.missing_rows:
            cutoff.position = start
            return
        cutoff.position, cutoff.missing_rows = (
            start + (1 << shift),
            cutoff.missing_rows - count,
        )
