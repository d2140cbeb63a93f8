"""Division expressions with zero-denominator handling and deterministic rounding."""

from __future__ import annotations

from afterward.functions.sql import literal


def safe_divide(numerator: str, denominator: str, default: float | None = None) -> str:
    """Return the quotient as a double, or ``default`` if the denominator is 0."""
    return f"IF(({denominator}) = 0, {literal(default)}, double({numerator}) / ({denominator}))"


def rounded_ratio(numerator: str, count: str, decimals: int) -> str:
    """Divide an integer sum by a count, rounding half away from zero. Return null if the count is 0.

    Rounding uses integer arithmetic, so 201/200 gives 1.01 even though the nearest double
    to 1.005 is slightly smaller.
    """
    scale = 10**decimals
    scaled_numerator = f"CAST({numerator} AS DECIMAL(24)) * {2 * scale}"
    rounding_offset = f"IF(({numerator}) < 0, -1, 1) * ({count})"
    return f"((({scaled_numerator} + {rounding_offset}) DIV nullif(2BD * ({count}), 0)) / {scale}D)"


def rounded_percent(numerator: str, count: str, decimals: int) -> str:
    return rounded_ratio(f"100 * ({numerator})", count, decimals)
