"""Permanently delete purged rows, and verify the erasure against the remaining files."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

from ebbtide.concurrency import run_concurrently
from ebbtide.operators.frames import create_local_df
from ebbtide.sources.footprint import count_table_rows
from ebbtide.sources.warehouse import Warehouse, cold_name, quarantine_name

REPORT_SCHEMA = (
    "table_name string, row_count long, stored_rows long, file_bytes_erased long, "
    "cold_rows long, quarantined_rows long, is_erased boolean"
)


def vacuum_superseded_versions(
    warehouse: Warehouse, table_names: Iterable[str]
) -> DataFrame:
    """Delete versions written by this warehouse instance that published versions have superseded.

    Returns a row for each requested table in the store: the current version's ``row_count``, the
    ``stored_rows`` across all remaining files, the ``file_bytes_erased``, and the row counts across
    all of its cold storage and quarantine files.

    Only ``is_erased`` guarantees that the store holds nothing but the table's current rows. Others
    may remain in cold storage, in quarantine or in files left by other processes; see
    ``Warehouse.leftovers``.
    """
    spark = warehouse.spark
    store = warehouse.store
    erased_bytes = Counter()
    for folder in warehouse.remove_superseded():
        erased_bytes[folder.table] += folder.size_bytes
    current_dfs = warehouse.read(name for name in table_names if name in store)
    locations = {
        name: (name, cold_name(name), quarantine_name(name)) for name in current_dfs
    }
    stored_dfs = {
        location: spark.read.schema(current_dfs[name].schema).parquet(
            (store.root / location).uri,
            recursiveFileLookup=True,
            pathGlobFilter="*.parquet",
        )
        for name in current_dfs
        for location in locations[name]
        if (store.root / location).exists()
    }
    current_counts, stored_counts = run_concurrently(
        spark,
        lambda: count_table_rows(current_dfs),
        lambda: count_table_rows(stored_dfs),
    )
    report_rows = []
    for name in current_dfs:
        stored_count, *moved_counts = (
            stored_counts.get(location, 0) for location in locations[name]
        )
        is_erased = stored_count + sum(moved_counts) == current_counts[name]
        report_rows.append(
            (
                name,
                current_counts[name],
                stored_count,
                erased_bytes[name],
                *moved_counts,
                is_erased,
            )
        )
    return create_local_df(spark, report_rows, REPORT_SCHEMA)
