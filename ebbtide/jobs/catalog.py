"""Prepare catalog tables for purging by creating access paths and optimizer statistics."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType

from ebbtide.concurrency import try_map_concurrently, map_concurrently
from ebbtide.functions.expressions import quoted
from ebbtide.functions.values import PAYLOAD_TYPES
from ebbtide.jobs.moves import require_same_rows
from ebbtide.jobs.purge import PurgeResult, run_purge
from ebbtide.jobs.reclaim import target_file_count
from ebbtide.operators.access_paths import repartition_for_buckets, access_path_name
from ebbtide.operators.frames import create_local_df
from ebbtide.plans.policy import DATE_TYPES, Policy
from ebbtide.plans.settings import PurgeSettings
from ebbtide.session import held_settings
from ebbtide.sources.catalog import (
    SORTED_BY,
    CatalogWarehouse,
    describe_table,
    index_name,
)
from ebbtide.sources.footprint import get_data_file_stats
from ebbtide.sources.layout import TableLayout, PartitionStrategy
from ebbtide.sources.store import TableVersion
from ebbtide.sources.tables import CatalogTables

logger = logging.getLogger(__name__)

MIN_BUCKETS, MAX_BUCKETS = 4, 2**16
COST_BASED_SETTINGS = {
    "spark.sql.cbo.enabled": "true",
    "spark.sql.cbo.joinReorder.enabled": "true",
}
# Gives a 2.3% standard error in distinct counts, half of what Spark's default allows.
ANALYSIS_SETTINGS = {"spark.sql.statistics.ndv.maxError": "0.03"}
ANALYSED_TYPES = (NumericType, BooleanType, *DATE_TYPES, *PAYLOAD_TYPES)
STATISTICS_SCHEMA = (
    "table_name string, column_name string, row_count long, null_count long, "
    "approx_distinct long, min_value string, max_value string"
)


def access_path_keys(policy: Policy, table_name: str) -> list[Sequence[str]]:
    """Return the keys a purge uses to select a table's rows: its date column or each join key."""
    join_keys = (tuple(link.target_columns) for link in policy.links_into(table_name))
    return list(
        dict.fromkeys(
            filter(all, [(policy.table(table_name).date_column,), *join_keys])
        )
    )


def create_access_paths(
    warehouse: CatalogWarehouse, policy: Policy, target_file_bytes: int | None = None
) -> DataFrame:
    """Create an access path for each of the ``access_path_keys`` to avoid full table scans.

    A root table is sorted by its date column, so that file statistics enable data skipping. Any
    other table is bucketed by its first key, unless already bucketed, and gets an index for each
    remaining key. Warehouse purges use and maintain these access paths.

    Each key is reported as ``CREATED``, ``SKIPPED`` (path already exists) or ``MISSING`` (table not
    found). The columns of a composite key share one path and are reported comma-separated.
    """
    store, (tables, base_versions) = warehouse.store, warehouse.open_settled(
        policy.names
    )
    policy = policy.fitted(tables)
    policy.only(tables).check(tables)

    def ensure_path(name: str, key: Sequence[str]) -> str:
        if name not in tables:
            return "MISSING"
        if access_path_name(key) in store.access_paths(name):
            return "SKIPPED"
        definition = store.definition(name)
        is_date = key == (policy.table(name).date_column,)
        if definition.buckets and not is_date:
            index = store.build_index(name, warehouse.source[name], definition, key)
            index.assign(
                warehouse.spark, warehouse.source.qualified(index_name(name, key))
            )
        else:
            _create_access_path(
                warehouse, base_versions[name], key, is_date, target_file_bytes
            )
        return "CREATED"

    def ensure_table_paths(name: str) -> list[tuple[str, str, str]]:
        return [
            (name, ",".join(key), ensure_path(name, key))
            for key in access_path_keys(policy, name)
        ]

    report_rows = sum(
        map_concurrently(warehouse.spark, ensure_table_paths, policy.names).values(), []
    )
    for row in report_rows:
        logger.info("access path on %s.%s: %s", *row)
    schema = "table_name string, column_name string, outcome string"
    return create_local_df(warehouse.spark, report_rows, schema)


def _create_access_path(
    warehouse: CatalogWarehouse,
    base: TableVersion,
    key: Sequence[str],
    is_date: bool,
    target_file_bytes: int | None,
) -> None:
    store = warehouse.store
    df = warehouse.source[base.table]
    definition = store.definition(base.table)
    num_files = target_file_count(
        warehouse.spark, get_data_file_stats(df).size_bytes, target_file_bytes
    )
    if is_date:
        (column,) = key
        definition = replace(
            definition, properties={**definition.properties, SORTED_BY: column}
        )
        clustered_df = TableLayout(PartitionStrategy.MONTH, column).arrange(
            df, max(num_files, 2)
        )
    else:
        num_buckets = min(
            max(2 ** (num_files - 1).bit_length(), MIN_BUCKETS), MAX_BUCKETS
        )
        definition = replace(
            definition, bucketed_by=key, bucket_order=key, buckets=num_buckets
        )
        clustered_df = repartition_for_buckets(df, key, num_buckets)
    staged = store.stage(store.draft(base, definition), clustered_df)
    require_same_rows({base.table: df}, {base.table: [store.read(staged)]})
    store.publish(store.with_indexes(staged))


def _analysed_columns(
    catalog: CatalogTables, policy: Policy, table_name: str
) -> list[str]:
    df = catalog[table_name]
    non_payload_schema = df.drop(*policy.payload_columns(table_name, df)).schema
    return [
        field.name
        for field in non_payload_schema
        if isinstance(field.dataType, ANALYSED_TYPES)
    ]


def _has_fresh_statistics(
    catalog: CatalogTables, table_name: str, columns: Iterable[str]
) -> bool:
    """Check that the table's statistics are current and cover ``columns``.

    Spark drops statistics when it modifies a table. External changes are detected by file size.
    """
    stats = describe_table(catalog.spark, catalog.qualified(table_name)).get(
        "statistics", {}
    )
    return (
        stats.get("num_rows") is not None
        and stats["size_in_bytes"]
        == get_data_file_stats(catalog[table_name]).size_bytes
        and {
            column for _, column, *_ in _read_stored_statistics(catalog, table_name)
        }.issuperset(columns)
    )


def refresh_statistics(catalog: CatalogTables, policy: Policy) -> dict[str, str]:
    """Run ``ANALYZE TABLE`` on the policy's tables whose statistics are missing or stale.

    The statistics exclude payload columns, and benefit any query on these tables that uses the
    cost-based optimizer. Each table is reported as ``ANALYSED``, ``CURRENT`` or ``FAILED``. A
    failure is logged as a warning and does not block the other tables.
    """
    spark = catalog.spark

    def analyze_if_stale(name: str) -> str:
        spark.catalog.refreshTable(qualified_name := catalog.qualified(name))
        columns = _analysed_columns(catalog, policy, name)
        if _has_fresh_statistics(catalog, name, columns):
            return "CURRENT"
        columns_clause = (
            f"FOR COLUMNS {', '.join(map(quoted, columns))}" if columns else ""
        )
        spark.sql(f"ANALYZE TABLE {qualified_name} COMPUTE STATISTICS {columns_clause}")
        return "ANALYSED"

    with held_settings(spark, ANALYSIS_SETTINGS):
        futures = try_map_concurrently(
            spark, analyze_if_stale, [name for name in policy.names if name in catalog]
        )
    for name, future in futures.items():
        if error := future.exception():
            logger.warning("could not gather the statistics of %s: %r", name, error)
    return {
        name: "FAILED" if future.exception() else future.result()
        for name, future in futures.items()
    }


def _read_stored_statistics(catalog: CatalogTables, table_name: str) -> list[tuple]:
    qualified_name = catalog.qualified(table_name)
    stats_rows = []
    row_count = (
        describe_table(catalog.spark, qualified_name)
        .get("statistics", {})
        .get("num_rows")
    )
    for column in catalog[table_name].columns:
        metadata = catalog.spark.sql(
            f"DESCRIBE EXTENDED {qualified_name} {quoted(column)}"
        ).collect()
        stats = {key: value for key, value in metadata if value != "NULL"}
        if "num_nulls" in stats:
            counts = row_count, int(stats["num_nulls"]), int(stats["distinct_count"])
            stats_rows.append(
                (table_name, column, *counts, stats.get("min"), stats.get("max"))
            )
    return stats_rows


def catalog_statistics(catalog: CatalogTables, table_names: Iterable[str]) -> DataFrame:
    """Return the column statistics currently stored in the catalog, without scanning the tables."""
    stats = map_concurrently(
        catalog.spark, lambda name: _read_stored_statistics(catalog, name), table_names
    )
    return create_local_df(catalog.spark, sum(stats.values(), []), STATISTICS_SCHEMA)


def purge_with_statistics(
    warehouse: CatalogWarehouse,
    policy: Policy,
    settings: PurgeSettings,
    dictionary_df: DataFrame | None = None,
) -> PurgeResult:
    """Purge with the cost-based optimizer enabled, refreshing stale statistics before and after."""
    selected_policy = policy.only(settings.selected(policy))
    refresh_statistics(warehouse.source, selected_policy)
    with held_settings(warehouse.spark, COST_BASED_SETTINGS):
        result = run_purge(warehouse, policy, settings, dictionary_df)
    refresh_statistics(warehouse.source, selected_policy)
    return result
