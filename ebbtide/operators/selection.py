"""Select the first n rows of a large table without a full sort or shuffle.

Sampling picks a pivot row that sorts after the nth with high probability, and only the rows up to
it are kept as candidates (Floyd and Rivest, 1975). A count verifies that enough remain. Each step
is a filter pushed down to the file scan; for small n, it reduces the excess rows by a factor of a
few hundred. Leading rows that need no rank are pruned in the same way and only counted.

A *bound* is a single-row DataFrame whose ``bound`` column holds a row of the table as a struct.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.expressions import quoted
from ebbtide.operators.skew import with_row_number

SAMPLE_ROWS = 4_000
# Up to this many narrow rows, a single-task sort is faster than a distributed one.
ONE_TASK_ROWS = 100_000

_BEFORE, _AFTER = -1, 1


class _RowRange(NamedTuple):
    """A range of ``size`` consecutive ``rows`` at offset ``passed``, after the bound ``start``."""

    rows: DataFrame
    size: int
    passed: int = 0
    start: DataFrame | None = None


def filter_up_to_bound(rows: DataFrame, bound: DataFrame) -> DataFrame:
    """Return the rows that sort at or before ``bound``, or no rows if it is null."""
    sort_columns = list(map(quoted, rows.columns))
    # The first-column predicate is redundant, but the struct comparison cannot be pushed down.
    first_column = F.col(sort_columns[0])
    first_bound = bound.selectExpr(f"bound.{sort_columns[0]}").scalar()
    prefiltered_df = rows.filter(first_column.isNull() | (first_column <= first_bound))
    return prefiltered_df.filter(F.struct(*sort_columns) <= bound.scalar())


def _filter_after_bound(rows: DataFrame, bound: DataFrame) -> DataFrame:
    sort_columns = list(map(quoted, rows.columns))
    first_bound_df = bound.selectExpr(f"bound.{sort_columns[0]} AS value")
    if first_bound_df.filter("value IS NULL").isEmpty():
        rows = rows.filter(F.col(sort_columns[0]) >= first_bound_df.scalar())
    return rows.filter(F.struct(*sort_columns) > bound.scalar())


def _estimate_bound(row_range: _RowRange, rank: int, side: int, seed: int) -> DataFrame:
    """Sample a bound four standard deviations to one ``side`` of ``rank`` within ``row_range``."""
    rows = row_range.rows
    fraction = SAMPLE_ROWS / row_range.size
    sort_columns = list(map(quoted, rows.columns))
    margin = 4 * math.sqrt(rank * fraction) + 8
    sample_df = rows.filter(
        F.pmod(F.xxhash64(F.lit(seed), *sort_columns), 2**62) < int(fraction * 2**62)
    )
    leading_df = sample_df.orderBy(*sort_columns).limit(
        max(math.ceil(rank * fraction + side * margin), 1)
    )
    bound_df = leading_df.select(F.max(F.struct(*sort_columns)).alias("bound"))
    return rows.sparkSession.createDataFrame(bound_df.toArrow(), bound_df.schema)


def _candidates(rows: DataFrame, count: int, offset: int, n: int) -> _RowRange:
    """Narrow the rows to a range that contains ranks ``offset + 1`` through ``n``.

    The range holds at most ``2 * (n - offset) + SAMPLE_ROWS`` rows.
    """
    row_range, seed = _RowRange(rows, count), 0
    while row_range.size > 2 * (n - offset) + SAMPLE_ROWS:
        lower_rank = offset - row_range.passed
        upper_rank = n - row_range.passed
        if lower_rank > row_range.size - upper_rank:
            bound = _estimate_bound(row_range, lower_rank, _BEFORE, seed)
            pruned_count = (
                row_range.size
                - (filtered_df := _filter_after_bound(row_range.rows, bound)).count()
            )
            if pruned_count <= lower_rank:
                row_range = _RowRange(
                    filtered_df,
                    row_range.size - pruned_count,
                    row_range.passed + pruned_count,
                    bound,
                )
        else:
            filtered_df = filter_up_to_bound(
                row_range.rows, _estimate_bound(row_range, upper_rank, _AFTER, seed)
            )
            if (remaining_count := filtered_df.count()) >= upper_rank:
                row_range = row_range._replace(rows=filtered_df, size=remaining_count)
        seed += 1
    return row_range


def first_rows(
    rows: DataFrame,
    name: str,
    n: int | None,
    count: int | None = None,
    unranked: int = 0,
) -> DataFrame:
    """Return the first ``n`` rows (all if None), using all columns as the sort key.

    Column ``name`` holds the 1-based rank. The first ``unranked`` rows get rank 0 instead and do
    not need to be sorted.

    Nulls sort first, and rows must be unique. The input is scanned several times, so materialize
    it with ``pin`` unless it is read directly from files. Passing ``count`` saves one scan.
    """
    count = rows.count() if count is None else count
    n = count if n is None else min(n, count)
    row_range = _candidates(rows, count, min(unranked, n), n)
    sort_columns = list(map(quoted, rows.columns))
    if row_range.size > ONE_TASK_ROWS:
        numbered_df = with_row_number(row_range.rows, name, sort_columns)
    else:
        numbered_df = row_range.rows.withColumn(
            name, F.row_number().over(Window.orderBy(*sort_columns))
        )
    rank = F.col(name).cast("long") + row_range.passed
    output_rank = F.when(rank > unranked, rank).otherwise(0)
    selected_df = numbered_df.filter(rank <= n).withColumn(name, output_rank)
    if not row_range.passed:
        return selected_df
    return selected_df.union(
        filter_up_to_bound(rows, row_range.start).withColumn(name, F.lit(0))
    )
