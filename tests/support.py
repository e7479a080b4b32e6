"""Test helpers for comparing DataFrames with each other and with SQL results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession


def _normalize_row(row: Sequence) -> tuple:
    return tuple(
        bytes(value) if isinstance(value, bytearray) else value for value in row
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(
        map(_normalize_row, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert to_multiset(actual) == to_multiset(expected)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over an extract's Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(_normalize_row, rows),
        key=lambda row: [(value is None, value) for value in row],
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted


def assert_rows_approx_equal(
    actual: Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert equal values and types in any row order, with a tolerance for float summation order."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert len(actual) == len(expected)
    assert [
        pair for pair in zip(actual, expected) if not all(map(_values_match, *pair))
    ][:3] == []


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert actual.columns == columns
    assert_rows_approx_equal(actual.collect(), expected)


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _iter_executed_plan_nodes(df: DataFrame) -> Iterator:
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            yield node
        stack += [node.children().apply(i) for i in range(node.children().size())]


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and return the total number of shuffle records written across its plan."""
    node_metrics = (node.metrics() for node in _iter_executed_plan_nodes(df))
    metric_name = "shuffleRecordsWritten"
    return sum(
        metrics.apply(metric_name).value()
        for metrics in node_metrics
        if metrics.contains(metric_name)
    )


def measure_broadcast_bytes(df: DataFrame) -> int:
    """Run a query and return the total driver memory used by its broadcasts, in bytes."""
    broadcast_nodes = (
        node
        for node in _iter_executed_plan_nodes(df)
        if node.nodeName() == "BroadcastExchange"
    )
    return sum(node.metrics().apply("dataSize").value() for node in broadcast_nodes)


def list_data_files(directory: object) -> set[Path]:
    return {path for path in Path(str(directory)).rglob("*.parquet") if path.is_file()}
