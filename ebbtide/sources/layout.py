"""Partitioning schemes for stored tables, so that a job can rewrite only some partitions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.expressions import quoted, text
from ebbtide.functions.times import month_label, week_start

NULL_PARTITION = "none"


class PartitionStrategy(StrEnum):
    MONTH = "month"
    WEEK = "week"
    RANGE = "range"  # Fixed-width ranges of ``size`` consecutive integers.
    BOUNDS = (
        "bounds"  # Integer ranges from each of the ascending ``bounds`` up to the next.
    )
    HASH = "hash"  # ``size`` hash buckets.


@dataclass(frozen=True)
class TableLayout:
    by: PartitionStrategy
    column: str
    size: int = 0
    bounds: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "bounds", tuple(self.bounds))

    def _bounds_reached(self, column: str) -> str:
        """Build SQL that counts the bounds at or below ``column`` using a binary search.

        The expression tree stays small regardless of the number of bounds.
        """
        bounds_sql = f"CAST(split({text(','.join(map(str, self.bounds)))}, ',') AS ARRAY<BIGINT>)"
        strides = [
            str(2**power) for power in range(len(self.bounds).bit_length(), -1, -1)
        ]
        step_sql = (
            f"IF(try_element_at({bounds_sql}, _at + _by) <= {column}, _at + _by, _at)"
        )
        initial_sql = f"IF({column} IS NULL, NULL, 0)"
        return f"aggregate(array({', '.join(strides)}), {initial_sql}, (_at, _by) -> {step_sql})"

    @property
    def part(self) -> str:
        """The SQL expression for a row's partition value."""
        column = quoted(self.column)
        value_sql = {
            PartitionStrategy.MONTH: month_label(column),
            PartitionStrategy.WEEK: week_start(column),
            PartitionStrategy.RANGE: f"{column} DIV {self.size}",
            PartitionStrategy.BOUNDS: self._bounds_reached(column),
            PartitionStrategy.HASH: f"pmod(xxhash64({column}), {self.size})",
        }[self.by]
        return f"coalesce(CAST({value_sql} AS STRING), {text(NULL_PARTITION)})"

    def parts_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``df``, at most one per table folder."""
        return {
            partition for (partition,) in df.selectExpr(self.part).distinct().collect()
        }

    def parts_before(self, partitions: Iterable[str], day: date) -> set[str]:
        """Return the monthly or weekly ``partitions`` that end before ``day``."""
        month = day.isoformat()[:7]
        monday = (day - timedelta(days=day.weekday())).isoformat()
        cutoff = {PartitionStrategy.MONTH: month, PartitionStrategy.WEEK: monday}.get(
            self.by, ""
        )
        # Only values with an unsigned four-digit year sort chronologically.
        return {
            value
            for value in partitions
            if len(value) == len(cutoff) and value < cutoff
        }

    def arrange(self, df: DataFrame, num_files: int | None = None) -> DataFrame:
        """Range-partition ``df`` into ``num_files`` evenly sized write tasks.

        The input partition ID breaks ties between equal values, so even a skewed value that makes
        up a third of the table is spread over many tasks. A table that would fit in one file is
        just repartitioned by partition value, so that its partitions are written in parallel.
        """
        if num_files == 1:
            parallelism = df.sparkSession.sparkContext.defaultParallelism
            return df.repartition(parallelism, F.expr(self.part))
        num_partitions_args = [num_files] if num_files else []
        bucket_exprs = [F.expr(self.part)] if self.by == PartitionStrategy.HASH else []
        return (
            df.withColumn("_origin", F.spark_partition_id())
            .repartitionByRange(
                *num_partitions_args, *bucket_exprs, quoted(self.column), "_origin"
            )
            .drop("_origin")
        )
