"""Queries for table compaction, data layout, archiving and erasure."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ebbtide.concurrency import map_concurrently
from ebbtide.functions.expressions import aliased_columns, text
from ebbtide.functions.numbers import percent
from ebbtide.functions.times import month_start, week_start
from ebbtide.jobs.erasure import vacuum_superseded_versions
from ebbtide.jobs.layout import cluster_for_purge, purge_column
from ebbtide.jobs.maintenance import run_maintenance
from ebbtide.jobs.purge import run_purge
from ebbtide.jobs.reclaim import reclaim
from ebbtide.jobs.restore import restore_rows
from ebbtide.operators.file_map import file_layout, folder_layout, layout_summary
from ebbtide.operators.frames import union_tables, sum_by_table, with_metadata
from ebbtide.operators.sizing import table_sizes
from ebbtide.plans.presets import CORE_POLICY
from ebbtide.queries import sql_fragments as sql
from ebbtide.queries.extract import (
    AUDITED_TABLES,
    CUTOFF,
    SETTINGS,
    create_warehouse,
    read_tables,
)
from ebbtide.sources.footprint import get_data_file_stats
from ebbtide.sources.layout import NULL_PARTITION, PartitionStrategy
from ebbtide.sources.store import part_name
from ebbtide.sources.warehouse import cold_name


def reclaim_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and verify every table, and compare its file statistics before and after."""
    return reclaim(create_warehouse(spark, data_dir), CORE_POLICY).tables


# File counts and sizes are storage-dependent, so the SQL in this module omits them.
RECLAIMED_CONTENTS_SQL = f"""
WITH {sql.SIZES_CTE}
SELECT table_name, row_count, size_bytes AS logical_bytes FROM sizes WHERE module <> 'OTHER'"""


def purge_and_reclaim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run full maintenance and report each table's size before and after, with a total row."""
    result = run_maintenance(create_warehouse(spark, data_dir), CORE_POLICY, SETTINGS)
    result.purge.require_success()
    freed_pct_expr = percent("sum(size_bytes) - sum(logical_bytes)", "sum(size_bytes)")
    return (
        table_sizes(read_tables(spark, data_dir), CORE_POLICY)
        .select("table_name", "size_bytes")
        .join(result.reclaim.tables, "table_name")
        .rollup("table_name")
        .agg(
            *aliased_columns(
                bytes_before="sum(size_bytes)",
                rows_after="sum(row_count)",
                bytes_after="sum(logical_bytes)",
                freed_pct=f"coalesce({freed_pct_expr}, 0)",
                files_after="sum(files_after)",
                file_bytes_after="sum(file_bytes_after)",
            )
        )
        .fillna({"table_name": "TOTAL"})
    )


FREED_BYTES_SQL = f"""
WITH {sql.EXPIRY_CTES}
SELECT coalesce(table_name, 'TOTAL') AS table_name, {sql.total("total_bytes")} AS bytes_before,
       {sql.total("retained_rows")} AS rows_after,
       {sql.total("total_bytes - expired_bytes")} AS bytes_after,
       coalesce({sql.rounded_quotient("100 * sum(expired_bytes)", "sum(total_bytes)", 1)}, 0) AS freed_pct
FROM expiry GROUP BY ROLLUP (expiry.table_name)"""


def remove_superseded_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the tables into a store, purge them twice, and vacuum the superseded versions.

    The first purge applies 90-day retention to all tables; the second applies 30-day retention to
    all except bank statements. Returns each table's current row count, the row count across all
    its remaining files, and the rows and bytes erased.
    """
    warehouse = create_warehouse(spark, data_dir)
    map_concurrently(spark, warehouse.adopt, CORE_POLICY.names)
    first_purge = run_purge(
        warehouse, CORE_POLICY, replace(SETTINGS, retention_days=90)
    )
    first_purge.require_success()
    run_purge(
        warehouse, CORE_POLICY, replace(SETTINGS, depth="PAYMENTS,LOGS")
    ).require_success()
    return (
        vacuum_superseded_versions(warehouse, CORE_POLICY.names)
        .join(first_purge.tables(), "table_name")
        .selectExpr(
            "table_name",
            "row_count",
            "stored_rows",
            "rows_before - stored_rows AS rows_erased",
            "file_bytes_erased",
        )
    )


_BOTH_CUTOFFS = (
    "SELECT unnest([TIMESTAMP '2025-04-02', TIMESTAMP '2025-06-01']) AS cutoff"
)

ERASED_VERSIONS_SQL = f"""
WITH {sql.expiry_ctes(_BOTH_CUTOFFS)}
SELECT table_name, retained_rows AS row_count, retained_rows AS stored_rows,
       expired_rows AS rows_erased
FROM expiry WHERE (module = 'BANK_STATEMENTS') = (month(cutoff) = 4)"""


def archive_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive to cold storage with 30-day retention, then restore rows within 90-day retention."""
    warehouse = create_warehouse(spark, data_dir)
    names = CORE_POLICY.names
    purge_result = run_purge(
        warehouse, CORE_POLICY, replace(SETTINGS, archive=True)
    ).require_success()
    restored_df = restore_rows(
        warehouse, CORE_POLICY, replace(SETTINGS, retention_days=90)
    )
    tables = warehouse.read([*names, *map(cold_name, names)])

    def flag_storage_tier(name: str) -> DataFrame:
        live_df = tables[name].selectExpr("1L AS live_rows", "0L AS cold_rows")
        return live_df.union(tables[cold_name(name)].selectExpr("0L", "1L"))

    archived_df = purge_result.tables().selectExpr(
        "table_name", "rows_deleted AS rows_archived"
    )
    tier_counts_df = sum_by_table({name: flag_storage_tier(name) for name in names})
    return archived_df.join(restored_df, "table_name").join(
        tier_counts_df, "table_name"
    )


ARCHIVE_AND_RESTORE_SQL = f"""
WITH {sql.expiry_ctes(_BOTH_CUTOFFS)}
SELECT table_name, short.expired_rows AS rows_archived,
       short.expired_rows - long.expired_rows AS rows_restored,
       long.retained_rows AS live_rows, long.expired_rows AS cold_rows
FROM expiry short JOIN expiry long USING (table_name) WHERE long.cutoff < short.cutoff"""


def layout_for_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster every table by month or key, and report the row skew across those groups."""
    warehouse = create_warehouse(spark, data_dir)
    layout_df = cluster_for_purge(warehouse, CORE_POLICY)
    tables = warehouse.read(CORE_POLICY.names)

    def build_group_expr(name: str) -> str:
        column = purge_column(CORE_POLICY, name)
        date_column = CORE_POLICY.table(name).date_column
        return f"BIGINT({f'unix_date({month_start(column)})' if date_column else column}) AS value"

    group_stats_df = (
        union_tables(
            {name: df.selectExpr(build_group_expr(name)) for name, df in tables.items()}
        )
        .groupBy("table_name", "value")
        .count()
        .groupBy("table_name")
        .agg(
            *aliased_columns(
                row_count="sum(count)",
                value_groups="count(*)",
                largest_group_rows="max(count)",
            )
        )
    )
    file_counts = [(name, get_data_file_stats(df).files) for name, df in tables.items()]
    report_df = (
        layout_df.drop("outcome").join(group_stats_df, "table_name", "left").fillna(0)
    )
    return with_metadata(report_df, file_counts, "table_name string, files long")


_LAYOUT_COLUMNS = {
    "bulk_payment": "value_date",
    "payment": "bulk_payment_id",
    "payment_audit": "bulk_payment_id",
    "file_integration": "integration_date",
    "audit_trail": "audit_timestamp",
    "audit_archive": "audit_archive_id",
    "spec_trt_log": "dtlog",
    "file_dispatching": "date_reception",
    "directory_dispatching": "file_dispatching_id",
}

LAYOUT_GROUPS_SQL = sql.union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS layout_column, {sql.total("n")} AS row_count,
               count(*) AS value_groups, coalesce(max(n), 0) AS largest_group_rows
        FROM (SELECT count(*) AS n FROM {table}
              GROUP BY {column if column.endswith("_id") else f"date_trunc('month', {column})"})"""
    for table, column in _LAYOUT_COLUMNS.items()
)


def purge_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition two tables by month and purge them; list partitions dropped, rewritten and kept."""
    policy = CORE_POLICY.for_units("TECH_LOGS", "FILE_INTEGRATION")
    warehouse = create_warehouse(spark, data_dir)
    tables_before = warehouse.read(policy.names)
    cluster_for_purge(warehouse, policy)
    old_versions = {name: warehouse.visible(name) for name in policy.names}
    run_purge(warehouse, policy, replace(SETTINGS, retention_days=90)).require_success()
    warehouse.remove_superseded()
    tables_after, new_versions = warehouse.open(policy.names)

    actions, flagged_tables = [], {}
    for name in policy.names:
        for folder in old_versions[name].folders:
            current_folders = new_versions[name].folders_of([part_name(folder)])
            action = (
                "KEEP"
                if folder in current_folders
                else "REWRITE" if current_folders else "DROP"
            )
            actions.append((name, part_name(folder), action))
        partition_expr = f"{old_versions[name].layout.part} AS part"
        before_df = tables_before[name].selectExpr(partition_expr, "true AS was")
        flagged_tables[name] = before_df.union(
            tables_after[name].selectExpr(partition_expr, "false")
        )
    counts_df = (
        union_tables(flagged_tables)
        .groupBy("table_name", "part")
        .agg(
            *aliased_columns(
                rows_before="count_if(was)", rows_after="count_if(NOT was)"
            )
        )
    )
    month_expr = f"nullif(part, {text(NULL_PARTITION)}) AS month"
    return with_metadata(
        counts_df, actions, "table_name string, part string, action string"
    ).selectExpr("table_name", month_expr, "action", "rows_before", "rows_after")


PURGE_BY_PARTITION_SQL = """
WITH dated(table_name, dated) AS (
    SELECT 'spec_trt_log', dtlog FROM spec_trt_log
    UNION ALL SELECT 'file_integration', integration_date FROM file_integration),
months AS (
    SELECT table_name, strftime(dated, '%Y-%m') AS month, count(*) AS rows_before,
           rows_before - count(*) FILTER (dated < TIMESTAMP '2025-04-02') AS rows_after
    FROM dated GROUP BY table_name, month)
SELECT table_name, month,
       CASE rows_after WHEN 0 THEN 'DROP' WHEN rows_before THEN 'KEEP' ELSE 'REWRITE' END AS action,
       rows_before, rows_after
FROM months"""


def file_layout_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition two log tables by week, and rank the partitions by reclaimable bytes."""
    policy = CORE_POLICY.only(["audit_trail", "spec_trt_log"])
    warehouse = create_warehouse(spark, data_dir)
    cluster_for_purge(warehouse, policy, dated_by=PartitionStrategy.WEEK)
    return folder_layout(
        file_layout(warehouse.read(policy.names), policy, CUTOFF)
    ).selectExpr(
        "table_name",
        f"{week_start('oldest')} AS week_start",
        "row_count",
        "oldest",
        "newest",
        "expired_share",
        "reclaimable_bytes",
        "reclaim_rank",
        "files",
        "file_bytes",
    )


RECLAIMABLE_WEEKS_SQL = f"""
WITH dated(table_name, dated, bytes) AS (
    SELECT 'audit_trail', audit_timestamp, {sql.row_bytes("audit_trail")} FROM audit_trail
    UNION ALL SELECT 'spec_trt_log', dtlog, {sql.row_bytes("spec_trt_log")} FROM spec_trt_log),
weeks AS (
    SELECT table_name, date_trunc('week', dated)::DATE AS week_start, count(*) AS row_count,
           min(dated) AS oldest, max(dated) AS newest,
           count(*) FILTER (dated < TIMESTAMP '2025-06-01') / count(*) AS expired_share,
           {sql.total("bytes", "dated < TIMESTAMP '2025-06-01'")} AS reclaimable_bytes
    FROM dated GROUP BY table_name, week_start)
SELECT *, (row_number() OVER (PARTITION BY table_name
              ORDER BY reclaimable_bytes DESC, week_start NULLS LAST))::INT AS reclaim_rank
FROM weeks"""


def file_storage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the extract's files and reclaimable bytes by owner, module and coverage."""
    tables = read_tables(spark, data_dir, AUDITED_TABLES)
    return layout_summary(file_layout(tables, CORE_POLICY, CUTOFF), CORE_POLICY)


RECLAIMABLE_GROUPS_SQL = f"""
WITH {sql.EXPIRY_CTES}, {sql.SIZES_CTE}
SELECT dimension, label, count(*) AS table_count, {sql.total("row_count")} AS row_count,
       {sql.total("expired_bytes")} AS reclaimable_bytes
FROM (SELECT *, unnest(['OWNER', 'MODULE', 'COVERAGE']) AS dimension,
             unnest([if(table_name = 'spec_trt_log', 'OP', 'PAYAPP'), module,
                     if(module = 'OTHER', 'UNCOVERED', 'COVERED')]) AS label
      FROM sizes LEFT JOIN expiry USING (table_name, module) WHERE row_count > 0)
GROUP BY dimension, label"""


def purge_laid_out_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all tables, purge with one-year retention, and count untouched and written files."""
    warehouse = create_warehouse(spark, data_dir)
    cluster_for_purge(warehouse, CORE_POLICY)
    old_versions = {name: warehouse.visible(name) for name in CORE_POLICY.names}
    result = run_purge(warehouse, CORE_POLICY, replace(SETTINGS, retention_days=365))

    def count_files(name: str) -> tuple[str, int, int]:
        current = warehouse.visible(name)
        reused = replace(
            current,
            folders=tuple(set(current.folders) & set(old_versions[name].folders)),
        )
        untouched, total = (
            get_data_file_stats(warehouse.store.read(v)).files
            for v in (reused, current)
        )
        return name, untouched, total - untouched

    report_df = (
        result.require_success()
        .tables()
        .select("table_name", "rows_deleted", "rows_after")
    )
    schema = "table_name string, files_untouched long, files_written long"
    return with_metadata(report_df, map(count_files, CORE_POLICY.names), schema)


YEAR_OLD_ROWS_SQL = f"""
WITH {sql.expiry_ctes("SELECT TIMESTAMP '2024-07-01' AS cutoff")}
SELECT table_name, expired_rows AS rows_deleted, retained_rows AS rows_after FROM expiry"""
