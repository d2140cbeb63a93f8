"""Low-level SQL string helpers used by the other expression builders."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from itertools import batched

from pyspark.sql import Column
from pyspark.sql import functions as F

Constant = str | int | float | bool | None

# Regex character classes for Unicode whitespace and word characters (letter, digit or underscore).
WHITESPACE = r"\p{IsWhite_Space}"
WORD_CHARACTER = r"[\p{L}\p{N}_]"

# Escape dollar signs to prevent Spark's "${...}" variable substitution.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def literal(value: Constant) -> str:
    """Convert a Python constant to a SQL literal. Strings are escaped, so values from input data are safe."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"{value}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def array_of(values: Iterable[Constant]) -> str:
    return f"array({', '.join(map(literal, values))})"


def is_in(expression: str, values: Iterable[Constant]) -> str:
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "FALSE"


def any_of(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(conditions) or 'FALSE'})"


def sum_of(terms: Iterable[str]) -> str:
    """Sum any number of terms, grouping them in parentheses to limit expression tree depth."""
    groups = [f"({' + '.join(group)})" for group in batched(terms, 16)] or ["0"]
    return groups[0] if len(groups) == 1 else sum_of(groups)


def flag(condition: str) -> str:
    """Build an indicator that is 1 if the condition is true and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def case_when(
    branches: Iterable[tuple[str, Constant]], default: Constant = None
) -> str:
    """Build a CASE expression that returns the value of the first matching branch, or ``default``."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(value)}" for condition, value in branches
    )
    return (
        f"CASE {when_clauses} ELSE {literal(default)} END"
        if when_clauses
        else literal(default)
    )


def lookup(
    expression: str, mapping: Mapping[Constant, Constant], default: Constant = None
) -> str:
    """Look up the expression's value in a map literal, falling back to ``default``."""
    if not mapping:
        return literal(default)
    pairs = ", ".join(
        f"{literal(key)}, {literal(value)}" for key, value in mapping.items()
    )
    return f"coalesce(try_element_at(map({pairs}), {expression}), {literal(default)})"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, {literal(f'^{WHITESPACE}++|(?<!{WHITESPACE}){WHITESPACE}++$')}, '')"


def unpivot(values: Mapping[Constant, str], name_column: str, value_column: str) -> str:
    """Build a ``stack`` expression that emits one (name, value) row per entry, including null values."""
    pairs = ", ".join(f"{literal(name)}, {value}" for name, value in values.items())
    return f"stack({len(values)}, {pairs}) AS ({name_column}, {value_column})"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for DataFrame methods that do not accept SQL strings."""
    return [F.expr(expression) for expression in expressions]


def sums(*columns: str) -> list[Column]:
    """Build a sum aggregate for each column, aliased to the original column name."""
    return exprs(*(f"sum({column}) AS {column}" for column in columns))
