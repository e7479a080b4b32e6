"""Extract sizes and settings from free-text run log messages."""

from __future__ import annotations

from collections.abc import Callable

from ebbtide.functions.expressions import text

# Matches a size: digits with an optional fractional part. "?" and ".85" are not valid sizes.
NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]*)?"
SIZE_NUMERIC_TYPES = ("DECIMAL(28, 16)", "DECIMAL(28, 4)", "DOUBLE")


def _first_match(message: str, pattern: str) -> str:
    return f"regexp_extract({message}, {text(pattern)}, 1)"


def _extract_number(message: str, prefix: str, kind: str) -> str:
    return f"try_cast({_first_match(message, f'{prefix}({NUMBER_PATTERN})')} AS {kind})"


def with_best_precision(build_expr: Callable[[str], str]) -> str:
    """Build an expression using the most precise of ``SIZE_NUMERIC_TYPES`` that fits all its sizes."""
    return f"coalesce({', '.join(map(build_expr, SIZE_NUMERIC_TYPES))})"


def extract_size(message: str, name: str, kind: str = "DOUBLE") -> str:
    """Extract ``a`` from the first ``name=a``."""
    return _extract_number(message, f"{name}=", kind)


def extract_size_before(message: str, name: str, kind: str = "DOUBLE") -> str:
    """Extract ``a`` from the first ``name a``."""
    return _extract_number(message, f"{name} ", kind)


def size_after(message: str, name: str, kind: str = "DOUBLE") -> str:
    """Extract ``b`` from the first ``name a->b``."""
    return _extract_number(message, f"{name} {NUMBER_PATTERN}->", kind)


def size_saved(message: str, name: str, kind: str = "DOUBLE") -> str:
    """Compute ``a - b`` from the first ``name a->b``, ignoring any earlier standalone ``name a``."""
    change = _first_match(message, f"({name} {NUMBER_PATTERN}->{NUMBER_PATTERN})")
    return f"({extract_size_before(change, name, kind)} - {size_after(change, name, kind)})"


def extract_setting(message: str, name: str) -> str:
    """Extract the token after the first ``name=``, minus one trailing comma; null if absent or empty."""
    token = _first_match(message, name + r"=(\S*?),?(?:\s|\z)")
    return f"nullif({token}, '')"


def extract_count_setting(message: str, name: str) -> str:
    """Extract the integer ``n`` from the first ``name=n``."""
    return f"try_cast({_first_match(message, name + '=([0-9]+)')} AS BIGINT)"


def extract_date_setting(message: str, name: str) -> str:
    """Parse a setting as a date; null unless it is a valid YYYY-MM-DD."""
    date_string = _first_match(
        extract_setting(message, name), r"\A(?!0000)(\d{4}-\d{2}-\d{2})\z"
    )
    return f"try_cast({date_string} AS DATE)"
