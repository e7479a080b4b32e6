"""Ratio expressions with exact rounding."""

from __future__ import annotations

MEGABYTE = 1024**2
GIGABYTE = 1024**3


def ratio(numerator: str, denominator: str | int, decimal_places: int) -> str:
    """Divide and round half away from zero; null unless the denominator is positive.

    Uses integer division to avoid double rounding: decimal division already rounds its result, and
    rounding again can change the last digit.
    """
    scale_factor = 10**decimal_places
    adjusted_numerator = f"abs({numerator}) * {2 * scale_factor}BD + ({denominator})"
    magnitude = f"({adjusted_numerator}) DIV (({denominator}) * 2BD)"
    signed = f"CAST(IF(({numerator}) < 0, -1, 1) * ({magnitude}) AS DECIMAL(19, 0))"
    rounded = f"CAST({signed} / {scale_factor} AS DECIMAL(18, {decimal_places}))"
    return f"CASE WHEN ({denominator}) > 0 THEN {rounded} END"


def percent(numerator: str, denominator: str) -> str:
    """Compute a percentage to one decimal place; null unless the denominator is positive."""
    return ratio(f"({numerator}) * 100BD", denominator, 1)


def megabytes(size_bytes: str) -> str:
    """Convert bytes to megabytes, rounded to two decimal places."""
    return ratio(size_bytes, MEGABYTE, 2)
