"""Row counts and file statistics for tables, computed without reading any column data."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from ebbtide.operators.frames import sum_by_table

# Spark's default size estimate for a relation whose files it has not listed.
_UNKNOWN_SIZE = 2**63 - 1


class DataFileStats(NamedTuple):
    files: int
    size_bytes: int


class TableStats(NamedTuple):
    """Row count and file statistics. The file statistics are 0 if the table is not file-based."""

    row_count: int
    files: int
    file_bytes: int


def count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of several tables in a single job."""
    ones_by_table = {name: df.selectExpr("1L AS n") for name, df in tables.items()}
    return dict(sum_by_table(ones_by_table).collect()) if tables else {}


def footprints(tables: Mapping[str, DataFrame]) -> dict[str, TableStats]:
    counts = count_table_rows(tables)
    return {
        name: TableStats(counts[name], *get_data_file_stats(df))
        for name, df in tables.items()
    }


def _get_scan_size_bytes(scan: Any) -> int:
    """Return a scan's size, preferring the relation's since the optimizer may use table stats."""
    size_source = (
        scan.relation() if scan.nodeName() == "LogicalRelation" else scan.computeStats()
    )
    return int(size_source.sizeInBytes())


def get_data_file_stats(df: DataFrame) -> DataFileStats:
    """Return a table's file count and total size, using the file listing from load time."""
    file_count = len(df._jdf.inputFiles())
    if not file_count:
        return DataFileStats(0, 0)
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    scan_sizes = [_get_scan_size_bytes(scans.apply(i)) for i in range(scans.size())]
    if max(scan_sizes) < _UNKNOWN_SIZE:
        return DataFileStats(file_count, sum(scan_sizes))
    files_df = df.sparkSession.read.load(df.inputFiles(), "binaryFile")
    return DataFileStats(file_count, files_df.selectExpr("sum(length)").first()[0])
