"""Exact and approximate statistics for the business tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbtide.functions.expressions import text
from ebbtide.jobs.statistics import gather_statistics
from ebbtide.operators import statistics
from ebbtide.plans.presets import CORE_POLICY
from ebbtide.queries import sql_fragments as sql
from ebbtide.queries.extract import (
    AS_OF,
    PAYLOAD_TABLES,
    create_warehouse,
    read_table,
    read_tables,
)


def gather_table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each key and date column twice; the second run overwrites the stored statistics."""
    warehouse = create_warehouse(spark, data_dir)
    for _ in range(2):
        gather_statistics(warehouse, CORE_POLICY.names, AS_OF)
    return warehouse.statistics.read()


GATHER_TABLE_STATISTICS_SQL = sql.union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
               min(id) AS min_id, max(id) AS max_id, min(t) AS min_time, max(t) AS max_time,
               TIMESTAMP '2025-07-01' AS profiled_at
        FROM (SELECT {column} AS v, {column if column.endswith("_id") else "NULL"}::BIGINT AS id,
                     {"NULL" if column.endswith("_id") else column}::TIMESTAMP AS t FROM {table})"""
    for table, column in sql.KEY_AND_DATE_COLUMNS
)


def stale_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank application tables whose statistics are missing or over 30 days old, largest first."""
    dictionary_df = read_table(spark, data_dir, "data_dictionary")
    return statistics.find_stale_profiles(
        dictionary_df.filter(f"owner = {text(CORE_POLICY.owner)}"), AS_OF
    )


_AGE_MICROS = "date_diff('microsecond', last_analyzed, TIMESTAMP '2025-07-01')"

STALE_STATISTICS_SQL = f"""
SELECT qualified_name, num_rows, last_analyzed,
       {sql.rounded_quotient(_AGE_MICROS, "86400000000", 0)}::BIGINT AS days_stale,
       row_number() OVER (ORDER BY num_rows DESC NULLS LAST, qualified_name) AS priority
FROM data_dictionary
WHERE owner = 'PAYAPP' AND (last_analyzed >= TIMESTAMP '2025-06-01') IS NOT TRUE"""


def approx_table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts for each non-payload column."""
    return statistics.sketch_columns(read_tables(spark, data_dir), CORE_POLICY)


def approx_payload_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate size percentiles for each payload column."""
    return statistics.payload_percentiles(
        read_tables(spark, data_dir, PAYLOAD_TABLES), CORE_POLICY
    )


def approx_heavy_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed parent keys (1% or more of referencing rows) that would oversize a batch."""
    child_tables = read_tables(
        spark, data_dir, {link.child for link in CORE_POLICY.links}
    )
    heavy_hitters_df = statistics.find_heavy_hitter_parents(child_tables, CORE_POLICY)
    return heavy_hitters_df.withColumnRenamed("parent_rows", "approx_rows")


APPROX_HEAVY_PARENTS_SQL = sql.union_all(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, {column} AS parent_id,
               (sum(count(*)) OVER ())::BIGINT AS referencing_rows, count(*) AS approx_rows
        FROM {child} WHERE {column} IS NOT NULL GROUP BY {column}
        QUALIFY 100 * approx_rows >= referencing_rows"""
    for child, column, _ in sql.FOREIGN_KEYS
)
