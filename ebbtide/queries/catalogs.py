"""Queries that purge tables registered in the Spark session catalog."""

from __future__ import annotations

from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ebbtide.concurrency import map_concurrently
from ebbtide.functions.expressions import aliased_columns, text
from ebbtide.jobs.catalog import (
    catalog_statistics,
    create_access_paths,
    purge_with_statistics,
    refresh_statistics,
)
from ebbtide.jobs.purge import run_purge
from ebbtide.operators.frames import union_by_name, union_tables, with_metadata
from ebbtide.plans.presets import CORE_POLICY
from ebbtide.queries import sql_fragments as sql
from ebbtide.queries.extract import SETTINGS, read_tables
from ebbtide.sources.catalog import CatalogWarehouse
from ebbtide.sources.footprint import count_table_rows
from ebbtide.sources.scratch import pin, create_scratch_folder


def _create_catalog_warehouse(spark: SparkSession, data_dir: str) -> CatalogWarehouse:
    """Create a warehouse with the nine core tables registered in a new database."""
    root = create_scratch_folder(spark, "warehouse")
    database = f"payments_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION {text((root / 'database').uri)}")
    warehouse = CatalogWarehouse(spark, root.uri, database)
    tables = read_tables(spark, data_dir)
    map_concurrently(spark, lambda name: warehouse.register(name, tables[name]), tables)
    return warehouse


def purge_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge catalog tables with 90-day and then 30-day retention, keeping access paths in sync.

    Return one row per run and access path, with the table's deleted and remaining row counts and
    the path's row and distinct value counts.
    """
    warehouse = _create_catalog_warehouse(spark, data_dir)

    def summarize_access_paths(name: str) -> DataFrame:
        return union_by_name(
            path_df.selectExpr(
                f"{text(column)} AS column_name",
                "count(*) AS path_rows",
                f"count(DISTINCT {column}) AS path_values",
            )
            for column, path_df in warehouse.store.access_paths(name).items()
        )

    def purge_and_report(run_number: int, retention_days: int) -> DataFrame:
        create_access_paths(warehouse, CORE_POLICY)
        result = run_purge(
            warehouse, CORE_POLICY, replace(SETTINGS, retention_days=retention_days)
        )
        row_counts = count_table_rows(
            {name: warehouse.source[name] for name in CORE_POLICY.names}
        )
        reports = result.require_success().reports
        metrics = [
            (report.table_name, report.rows_deleted, row_counts[report.table_name])
            for report in reports
        ]
        path_counts_df = pin(
            union_tables(
                map_concurrently(spark, summarize_access_paths, CORE_POLICY.names)
            )
        )
        schema = "table_name string, rows_deleted long, rows_after long"
        return with_metadata(path_counts_df, metrics, schema).select(
            *aliased_columns(run_number=str(run_number)),
            "table_name",
            "column_name",
            "rows_deleted",
            "rows_after",
            "path_rows",
            "path_values",
        )

    return purge_and_report(1, retention_days=90).union(
        purge_and_report(2, retention_days=30)
    )


_PATHS = """bulk_payment.value_date file_integration.integration_date audit_trail.audit_timestamp
    spec_trt_log.dtlog file_dispatching.date_reception payment.bulk_payment_id
    payment_audit.bulk_payment_id payment_audit.payment_id
    directory_dispatching.file_dispatching_id audit_archive.audit_archive_id"""
_RUNS = """FROM (VALUES (1, TIMESTAMP '2025-04-02'), (2, TIMESTAMP '2025-06-01'))
    runs(run_number, cutoff)"""
_PATH_CONTENTS = sql.union_all(
    f"""SELECT cutoff, '{table}' AS table_name, '{column}' AS column_name,
               count({column}) AS path_rows, count(DISTINCT {column}) AS path_values
        FROM cutoffs LEFT JOIN (FROM judged_{table} WHERE NOT expired) USING (cutoff)
        GROUP BY cutoff"""
    for table, column in (path.split(".") for path in _PATHS.split())
)

PURGE_CATALOG_TABLES_SQL = f"""
WITH {sql.expiry_ctes(_RUNS)}
SELECT run_number, table_name, column_name,
       expired_rows - lag(expired_rows, 1, 0) OVER runs AS rows_deleted,
       retained_rows AS rows_after, path_rows, path_values
FROM expiry JOIN ({_PATH_CONTENTS}) USING (cutoff, table_name)
WINDOW runs AS (PARTITION BY table_name, column_name ORDER BY run_number)"""


def refresh_optimizer_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's column statistics before and after purging the PAYMENTS unit."""
    warehouse = _create_catalog_warehouse(spark, data_dir)

    def read_statistics(phase: str) -> DataFrame:
        id_bound_expr = (
            "IF(endswith(column_name, '_id'), BIGINT({0}_value), NULL) AS {0}_id".format
        )
        return catalog_statistics(warehouse.source, CORE_POLICY.names).selectExpr(
            f"{text(phase)} AS phase",
            "table_name",
            "column_name",
            "row_count",
            "null_count",
            id_bound_expr("min"),
            id_bound_expr("max"),
            "approx_distinct",
        )

    refresh_statistics(warehouse.source, CORE_POLICY)
    before_df = read_statistics("BEFORE")
    purge_with_statistics(
        warehouse, CORE_POLICY.for_units("PAYMENTS"), SETTINGS
    ).require_success()
    return before_df.union(read_statistics("AFTER"))


# Uses exact distinct counts instead of the catalog's approximate counts.
EXACT_STATISTICS_SQL = f"WITH {sql.EXPIRY_CTES}\n" + sql.union_all(
    f"""SELECT '{phase}' AS phase, '{table}' AS table_name, '{column}' AS column_name,
               count(*) AS row_count, count(*) - count({column}) AS null_count,
               min({column if column.endswith("_id") else "NULL::BIGINT"}) AS min_id,
               max({column if column.endswith("_id") else "NULL::BIGINT"}) AS max_id,
               count(DISTINCT {column}) AS approx_distinct
        FROM judged_{table} WHERE NOT (expired AND '{phase} {unit}' = 'AFTER PAYMENTS')"""
    for phase in ("BEFORE", "AFTER")
    for table, (_, unit) in sql.TABLE_MODULE_UNITS.items()
    for column in sql.non_payload_columns(table)
)
