"""Inspect a DataFrame's query plan and statistics without running a Spark job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from ebbtide.functions.expressions import quoted

# Spark estimates from compressed file size, but keys are this many times larger in a hash table.
HASH_TABLE_SIZE_FACTOR = 16
# Files of this size produce a hash table small enough for any driver to hold many at once.
SAFE_BROADCAST_BYTES = 2**19


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate: based on compressed file size, and very large if unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_size_and_broadcast_threshold(rows: DataFrame) -> tuple[int, int]:
    return estimated_bytes(rows), rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    size_bytes, threshold = _get_size_and_broadcast_threshold(rows)
    return size_bytes <= threshold


def is_light(rows: DataFrame) -> bool:
    """Return whether the rows are small enough in memory for many jobs to broadcast at once."""
    size_bytes, threshold = _get_size_and_broadcast_threshold(rows)
    return size_bytes <= min(
        threshold, max(threshold // HASH_TABLE_SIZE_FACTOR, SAFE_BROADCAST_BYTES)
    )


def is_simple_file_scan(rows: DataFrame) -> bool:
    """Return whether the plan only scans files, filters and projects, so is cheap to recompute."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def is_bucketed_by(rows: DataFrame, key_columns: Sequence[str]) -> bool:
    """Return whether the rows are hash-partitioned by the key, so a join need not shuffle them."""
    physical_plan = (
        rows.selectExpr(*map(quoted, key_columns))._jdf.queryExecution().sparkPlan()
    )
    return physical_plan.outputPartitioning().toString().startswith("hashpartitioning")


def with_row_index(rows: DataFrame, column_name: str) -> DataFrame | None:
    """Add each row's index within its source Parquet file, or return None if unavailable."""
    try:
        return rows.withColumn(column_name, rows.metadataColumn("_metadata").row_index)
    except AnalysisException:
        return None


def has_positions(rows: DataFrame) -> bool:
    """Return whether this is a direct Parquet scan whose rows ``_metadata`` uniquely identifies."""
    if not is_simple_file_scan(rows) or with_row_index(rows, "_index") is None:
        return False
    # Spark renames the metadata column if the files have their own column named _metadata.
    return rows.select(rows.metadataColumn("_metadata")).columns == ["_metadata"]
