"""Queries for current table sizes and the size snapshots taken before and after past runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.expressions import aliased_columns
from ebbtide.jobs.maintenance import retake_after_snapshot
from ebbtide.operators import sizing, snapshots
from ebbtide.plans.presets import CORE_POLICY
from ebbtide.plans.settings import SizeMeasure
from ebbtide.queries import sql_fragments as sql
from ebbtide.queries.extract import (
    AS_OF,
    AUDITED_TABLES,
    CUTOFF,
    PAYLOAD_TABLES,
    create_warehouse,
    read_log,
    read_table,
    read_tables,
)
from ebbtide.sources.run_log import new_run_id
from ebbtide.sources.snapshot_history import AFTER, BEFORE, SizeSnapshot

_MB = "1048576"


def _audited_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sizing.table_sizes(read_tables(spark, data_dir, AUDITED_TABLES), CORE_POLICY)


def module_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data size by module, grouping tables outside the policy as OTHER."""
    return sizing.module_sizes(_audited_table_sizes(spark, data_dir))


MODULE_SIZES_SQL = f"""
WITH {sql.SIZES_CTE},
modules AS (
    SELECT module, {sql.total("size_bytes")} AS size_bytes,
           {sql.total("payload_bytes")} AS payload_bytes
    FROM sizes GROUP BY module)
SELECT module, size_bytes,
       {sql.rounded_quotient("100 * size_bytes", "SELECT sum(size_bytes) FROM sizes", 1)} AS size_pct,
       payload_bytes, {sql.rounded_quotient("100 * payload_bytes", "size_bytes", 1)} AS payload_pct
FROM modules"""


def payload_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the policy's tables that contain large objects by payload size, largest first."""
    tables = read_tables(spark, data_dir, PAYLOAD_TABLES)
    return sizing.payload_sizes(sizing.table_sizes(tables, CORE_POLICY))


_PAYLOAD_COLUMNS_CTE = f"""payloads AS (
    SELECT table_name, string_agg(name, ', ' ORDER BY name) AS payload_columns
    FROM (VALUES {", ".join(map(str, sql.PAYLOAD_COLUMNS))}) p(table_name, name) GROUP BY table_name)"""

PAYLOAD_SIZES_SQL = f"""
WITH {sql.SIZES_CTE}, {_PAYLOAD_COLUMNS_CTE}
SELECT table_name, module, payload_columns, payload_bytes,
       (row_number() OVER (ORDER BY payload_bytes DESC, table_name))::INT AS size_rank
FROM sizes JOIN payloads USING (table_name) WHERE payload_bytes > 0"""


def table_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's size, row count and payload share, regardless of policy coverage."""
    return sizing.size_audit(_audited_table_sizes(spark, data_dir))


TABLE_SIZE_AUDIT_SQL = f"""
WITH {sql.SIZES_CTE}, {_PAYLOAD_COLUMNS_CTE}
SELECT table_name, module <> 'OTHER' AS covered, row_count,
       {sql.rounded_quotient("size_bytes", _MB, 2)} AS size_mb, payload_columns,
       {sql.rounded_quotient("payload_bytes", _MB, 2)} AS payload_mb,
       {sql.rounded_quotient("100 * payload_bytes", "size_bytes", 1)} AS payload_pct
FROM sizes LEFT JOIN payloads USING (table_name) WHERE size_bytes >= 5243"""


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of policy coverage and payload size as shares of all data."""
    return sizing.coverage_summary(_audited_table_sizes(spark, data_dir))


COVERAGE_SUMMARY_SQL = f"""
WITH {sql.SIZES_CTE}
SELECT covered_bytes, total_bytes - covered_bytes AS uncovered_bytes, total_bytes,
       {sql.rounded_quotient("100 * covered_bytes", "total_bytes", 1)} AS coverage_pct, payload_bytes,
       {sql.rounded_quotient("100 * payload_bytes", "total_bytes", 1)} AS payload_pct
FROM (SELECT {sql.total("size_bytes", "module <> 'OTHER'")} AS covered_bytes,
             {sql.total("size_bytes")} AS total_bytes, {sql.total("payload_bytes")} AS payload_bytes
      FROM sizes WHERE size_bytes >= 5243)"""


def estimate_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a quick estimate of the megabytes that each purge mode would free."""
    return sizing.estimate_savings(read_tables(spark, data_dir), CORE_POLICY, CUTOFF)


ESTIMATE_SAVINGS_SQL = f"""
WITH {sql.SIZES_CTE},
roots(module, dated) AS (
    SELECT 'PAYMENTS', value_date FROM bulk_payment
    UNION ALL SELECT 'LOGS', audit_timestamp FROM audit_trail
    UNION ALL SELECT 'BANK_STATEMENTS', date_reception FROM file_dispatching),
ages AS (
    SELECT module, count(*) AS all_rows, count(*) FILTER (dated < TIMESTAMP '2025-06-01') AS old
    FROM roots GROUP BY module),
modules AS (
    SELECT module, sum(size_bytes) AS bytes, sum(payload_bytes) AS payload
    FROM sizes WHERE module <> 'OTHER' GROUP BY module),
estimates AS (
    SELECT module, coalesce({sql.rounded_quotient("bytes * old", f"all_rows * {_MB}", 2)}, 0) AS full_mb,
           {sql.rounded_quotient("payload", _MB, 2)} AS clob_only_mb,
           {sql.rounded_quotient("payload + if(module = 'LOGS', bytes, 0)", _MB, 2)} AS clob_n_logs_mb
    FROM modules LEFT JOIN ages USING (module))
FROM estimates
UNION ALL SELECT 'TOTAL', sum(COLUMNS('_mb$'))::DECIMAL(18, 2) FROM estimates"""


def capture_space_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every table's component sizes as a new run's snapshot and read it back."""
    warehouse = create_warehouse(spark, data_dir)
    sizes = sizing.component_sizes(warehouse.read(CORE_POLICY.names), CORE_POLICY)
    snapshot = SizeSnapshot(BEFORE, sizes, measure=SizeMeasure.LOGICAL_BYTES)
    warehouse.snapshots.record(new_run_id(), CORE_POLICY, snapshot)
    return warehouse.snapshots.read().selectExpr(
        "parent_table AS table_name",
        "substring_index(segment_name, '.', -1) AS component",
        "module",
        "snapshot_phase",
        "size_bytes",
        "CAST(size_mb AS DECIMAL(18, 2)) AS size_mb",
    )


_PAYLOAD_COMPONENTS = sql.union_all(
    f"SELECT '{table}', '{column}', {sql.total(sql.byte_length(column))} FROM {table}"
    for table, column in sql.PAYLOAD_COLUMNS
)

CAPTURE_SPACE_SNAPSHOT_SQL = f"""
WITH {sql.TABLES_CTE}, {sql.SIZES_CTE},
components(table_name, component, size_bytes) AS (
    SELECT table_name, 'ROW_DATA', size_bytes - payload_bytes FROM sizes
    UNION ALL {_PAYLOAD_COMPONENTS})
SELECT table_name, component, module, 'BEFORE' AS snapshot_phase, size_bytes,
       {sql.rounded_quotient("size_bytes", _MB, 2)} AS size_mb
FROM components JOIN tables USING (table_name)"""


def refresh_after_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the latest completed purge's AFTER snapshot and return totals per run and phase."""
    warehouse = create_warehouse(spark, data_dir)
    warehouse.snapshots.migrate(warehouse.source["space_snapshot"], CORE_POLICY)
    log = read_log(spark, data_dir)
    refresh = retake_after_snapshot(
        warehouse, CORE_POLICY, log, SizeMeasure.LOGICAL_BYTES
    )
    is_target = F.col("run_id").eqNullSafe(refresh and refresh.run_id)
    return (
        warehouse.snapshots.read()
        .groupBy("run_id", "snapshot_phase")
        .agg(*aliased_columns(segment_rows="count(*)", total_bytes="sum(size_bytes)"))
        .withColumn("refreshed", is_target & (F.col("snapshot_phase") == AFTER))
    )


REFRESH_AFTER_SNAPSHOT_SQL = f"""
WITH {sql.SIZES_CTE},
target AS (
    SELECT run_id FROM purge_log WHERE operation = 'RUN_END'
    ORDER BY log_timestamp DESC, log_id DESC LIMIT 1),
history AS (
    SELECT run_id, snapshot_phase, size_bytes, false AS refreshed FROM space_snapshot
    WHERE snapshot_phase <> 'AFTER' OR run_id NOT IN (FROM target)
    UNION ALL SELECT run_id, 'AFTER', size_bytes, true FROM target, sizes WHERE module <> 'OTHER')
SELECT run_id, snapshot_phase, count(*) AS segment_rows, sum(size_bytes)::BIGINT AS total_bytes,
       refreshed
FROM history GROUP BY ALL"""


def classify_snapshot_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy snapshot history, backfilling each row's module from its table."""
    warehouse = create_warehouse(spark, data_dir)
    warehouse.snapshots.migrate(warehouse.source["space_snapshot"], CORE_POLICY)
    return warehouse.snapshots.read().select(
        "snapshot_id", "owner", "parent_table", "module"
    )


CLASSIFY_SNAPSHOT_MODULES_SQL = f"""
WITH {sql.TABLES_CTE}
SELECT snapshot_id, owner, parent_table,
       if(table_name <> 'spec_trt_log' OR (module IS NOT NULL AND upper(owner) = 'OP'),
          module, 'OTHER') AS module
FROM space_snapshot LEFT JOIN tables ON lower(parent_table) = table_name"""


def space_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sizes before and after every recorded run, by table, by module and in total."""
    return snapshots.compare_snapshots(
        read_table(spark, data_dir, "space_snapshot"), CORE_POLICY
    )


SPACE_COMPARISON_SQL = f"""
WITH {sql.TABLES_CTE},
used AS (
    FROM space_snapshot WINDOW phase AS (PARTITION BY run_id, snapshot_phase)
    QUALIFY snapshot_timestamp = if(snapshot_phase = 'BEFORE',
        min(snapshot_timestamp) OVER phase, max(snapshot_timestamp) OVER phase)),
sums AS (
    SELECT run_id, line_name, sum(size_mb) FILTER (snapshot_phase = 'BEFORE') AS was,
           sum(size_mb) FILTER (snapshot_phase = 'AFTER') AS now
    FROM (SELECT *, unnest([table_name, module, if(module IS NULL, NULL, 'COVERED'), 'ALL'])
                        AS line_name
          FROM used LEFT JOIN tables ON lower(parent_table) = table_name
              AND owner = if(table_name = 'spec_trt_log', 'OP', 'PAYAPP'))
    GROUP BY ALL),
lines(line_kind, line_name) AS (
    SELECT 'TABLE', table_name FROM tables UNION SELECT 'MODULE', module FROM tables
    UNION VALUES ('TOTAL', 'COVERED'), ('TOTAL', 'ALL'))
SELECT run_id, line_kind, line_name, coalesce(was, 0)::DECIMAL(18, 2) AS before_mb,
       coalesce(now, 0)::DECIMAL(18, 2) AS after_mb,
       (before_mb - after_mb)::DECIMAL(18, 2) AS freed_mb,
       if(before_mb > 0, {sql.rounded_quotient("freed_mb * 10000", "before_mb * 100", 1)}, 0)
           ::DECIMAL(18, 1) AS freed_pct
FROM (SELECT DISTINCT run_id FROM space_snapshot) CROSS JOIN lines
LEFT JOIN sums USING (run_id, line_name)"""


_LAST_CAPTURE_CTE = """last_capture AS (
    FROM space_snapshot QUALIFY rank() OVER (
        PARTITION BY run_id ORDER BY snapshot_timestamp DESC, snapshot_phase = 'AFTER' DESC) = 1)"""


def largest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest storage segments in each run's latest snapshot."""
    return snapshots.largest_segments(read_table(spark, data_dir, "space_snapshot"))


LARGEST_SEGMENTS_SQL = f"""
WITH {_LAST_CAPTURE_CTE},
segments AS (
    SELECT run_id, owner, segment_name, segment_type, sum(size_bytes)::BIGINT AS size_bytes
    FROM last_capture GROUP BY ALL)
SELECT run_id,
       (row_number() OVER (PARTITION BY run_id ORDER BY size_bytes DESC,
                           owner, segment_name, segment_type NULLS LAST))::INT AS size_rank,
       owner, segment_name, segment_type, size_bytes
FROM segments QUALIFY size_rank <= 20"""


def storage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize storage usage after each run by owner, segment type and scope (OWN or FOREIGN)."""
    return snapshots.storage_summary(
        read_table(spark, data_dir, "space_snapshot"), CORE_POLICY
    )


STORAGE_SUMMARY_SQL = f"""
WITH {_LAST_CAPTURE_CTE}
SELECT run_id, dimension, label, count(*) AS segment_rows,
       count(DISTINCT (owner, parent_table)) FILTER (parent_table IS NOT NULL) AS table_count,
       sum(size_bytes)::BIGINT AS size_bytes
FROM (SELECT *, unnest(['OWNER', 'TYPE', 'SCOPE']) AS dimension,
             unnest([owner, coalesce(segment_type, 'UNKNOWN'),
                     if(owner IN ('PAYAPP', 'OP'), 'OWN', 'FOREIGN')]) AS label
      FROM last_capture)
GROUP BY ALL"""


def forecast_table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's current and year-end size by linear regression on its history."""
    history = read_table(spark, data_dir, "space_snapshot")
    return snapshots.forecast_growth(history, AS_OF, horizon=date(2026, 1, 1))


FORECAST_TABLE_GROWTH_SQL = f"""
WITH observations AS (
    SELECT run_id, owner, parent_table, sum(size_bytes) / {_MB} AS y,
           date_diff('microsecond', TIMESTAMP '2025-07-01', snapshot_timestamp) / 86400e6 AS x
    FROM (FROM space_snapshot WHERE snapshot_phase = 'BEFORE'
          QUALIFY snapshot_timestamp = min(snapshot_timestamp) OVER (PARTITION BY run_id))
    WHERE parent_table IS NOT NULL GROUP BY ALL)
SELECT owner, parent_table, count(*) AS observations, avg(y) AS mean_mb,
       regr_intercept(y, x) AS current_mb, current_mb + 184 * regr_slope(y, x) AS forecast_mb
FROM observations GROUP BY owner, parent_table HAVING count(DISTINCT x) > 1"""
