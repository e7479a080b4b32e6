"""Queries that run each streaming job over all available input and return its output."""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ebbtide.functions.expressions import aliased_columns
from ebbtide.jobs.purge import run_purge
from ebbtide.operators.cascade import Cascade
from ebbtide.plans.presets import CORE_POLICY
from ebbtide.queries import sql_fragments as sql
from ebbtide.queries.extract import CUTOFF, SETTINGS, create_warehouse, read_tables
from ebbtide.sources.scratch import create_scratch_folder
from ebbtide.sources.tables import FolderTables
from ebbtide.sources.warehouse import Warehouse
from ebbtide.streaming import monitors
from ebbtide.streaming.late_rows import LateRowFilter
from ebbtide.streaming.sources import stream_files, stream_log

PAYMENTS = CORE_POLICY.for_units("PAYMENTS")


def _run_monitor(
    spark: SparkSession, data_dir: str, kind: type, **options: Any
) -> DataFrame:
    monitor = kind(create_scratch_folder(spark, "monitor"), **options)
    events_df = stream_log(FolderTables(spark, data_dir).location("purge_log"))
    monitor.start(events_df).awaitTermination()
    return monitor.read()


def stream_follow_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event since the start of 2024 exactly once, classified for display."""
    return _run_monitor(
        spark, data_dir, monitors.EventMonitor, since=datetime(2024, 1, 1)
    )


STREAM_FOLLOW_LOG_SQL = """
SELECT log_id, run_id, log_timestamp, module,
       CASE WHEN status = 'ERROR' THEN 'ERROR'
            WHEN regexp_full_match(operation, '(RUN|RECLAIM)_(START|END)') THEN 'LIFECYCLE'
            WHEN regexp_full_match(operation, 'PHASE_(START|END)') THEN 'PHASE'
            WHEN operation <> 'DELETE' THEN 'INFO'
            WHEN batch_number IS NOT NULL THEN 'BATCH'
            WHEN length(table_name) > 0 AND rows_affected > 0 THEN 'TABLE_TOTAL'
            ELSE 'INFO' END AS event_class,
       CASE WHEN status <> 'ERROR' OR message <> '' THEN message
            WHEN error_message <> '' THEN error_message ELSE '(no details)' END AS display_text
FROM purge_log WHERE log_timestamp >= TIMESTAMP '2024-01-01'"""


def stream_live_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows processed, error count, last batch and last activity per run and module."""
    return _run_monitor(spark, data_dir, monitors.ProgressMonitor).drop(
        "rows_in_totals", "rows_staged"
    )


STREAM_LIVE_PROGRESS_SQL = f"""
SELECT run_id, module, count(*) AS events,
       {sql.total("rows_affected", "status = 'SUCCESS' AND batch_number IS NOT NULL")}
           AS rows_so_far,
       count(*) FILTER (status = 'ERROR') AS errors, max(batch_number) AS last_batch,
       max(log_timestamp) AS last_activity
FROM purge_log GROUP BY run_id, module"""


def stream_run_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of each run, applying a six-hour inactivity timeout."""
    return _run_monitor(spark, data_dir, monitors.RunStateMonitor)


STREAM_RUN_STATES_SQL = """
WITH runs AS (
    SELECT run_id, max(log_timestamp) AS last_activity, list(DISTINCT operation) AS seen,
           bool_or(status = 'ERROR' AND (module = 'ORCHESTRATOR' OR operation = 'RECLAIM_END'))
               AS failed,
           last_activity + INTERVAL 360 MINUTE < (SELECT max(log_timestamp) FROM purge_log) AS idle
    FROM purge_log GROUP BY run_id)
SELECT run_id,
       CASE WHEN failed THEN 'FAILED'
            WHEN 'RECLAIM_END' IN seen THEN 'DONE'
            WHEN 'RECLAIM_START' IN seen THEN if(idle, 'STALLED', 'RECLAIMING')
            WHEN 'RUN_END' IN seen THEN if(idle, 'DONE', 'PURGED')
            ELSE if(idle, 'STALLED', 'RUNNING') END AS state,
       last_activity
FROM runs"""


def stream_phase_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reclaim phase's state (open, finished or abandoned) and duration, if finished."""
    return _run_monitor(spark, data_dir, monitors.PhaseTimingMonitor)


STREAM_PHASE_TIMINGS_SQL = """
WITH marks AS (
    SELECT *, lead(operation) OVER run AS next_mark, lead(log_timestamp) OVER run AS next_time
    FROM purge_log WHERE operation IN ('PHASE_START', 'PHASE_END')
    WINDOW run AS (PARTITION BY run_id ORDER BY log_id))
SELECT log_id, run_id, message AS phase,
       CASE next_mark WHEN 'PHASE_END' THEN 'FINISHED' WHEN 'PHASE_START' THEN 'ABANDONED'
            ELSE 'OPEN' END AS state,
       if(state = 'FINISHED', date_diff('second', log_timestamp, next_time), NULL) AS seconds
FROM marks WHERE operation = 'PHASE_START'"""


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each run's events, starting a new session after a gap of over six hours."""
    return _run_monitor(spark, data_dir, monitors.ActivitySessionMonitor)


STREAM_ACTIVITY_SESSIONS_SQL = """
WITH gaps AS (
    SELECT *, log_timestamp > lag(log_timestamp) OVER (
        PARTITION BY run_id ORDER BY log_timestamp, log_id) + INTERVAL 360 MINUTE AS opens
    FROM purge_log),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY run_id ORDER BY log_timestamp, log_id) AS session
    FROM gaps)
SELECT run_id, min(log_timestamp) AS session_start, max(log_timestamp) AS session_end,
       count(*) AS events, count(*) FILTER (status = 'ERROR') AS errors
FROM numbered GROUP BY run_id, session"""


def _filter_audit_entries(
    warehouse: Warehouse, tables: dict[str, DataFrame], data_dir: str
) -> DataFrame:
    """Stream the extract's audit entries through the late-row filter and return daily counts."""
    cascade = Cascade.by_age(tables, PAYMENTS, CUTOFF, pin_keys=True)
    row_filter = LateRowFilter(
        warehouse, cascade, table="payment_audit", day_column="audit_date"
    )
    source_dir = FolderTables(warehouse.spark, data_dir).location("payment_audit")
    row_filter.start(
        stream_files(source_dir, tables["payment_audit"].schema)
    ).awaitTermination()
    return row_filter.tally().withColumnRenamed("day", "audit_day")


def stream_late_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incoming audit entries with an expired parent; count kept and dropped rows per day."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse").uri)
    return _filter_audit_entries(
        warehouse, read_tables(spark, data_dir, PAYMENTS.names), data_dir
    )


STREAM_LATE_CHILDREN_SQL = f"""
WITH {sql.EXPIRY_CTES}
SELECT audit_date::DATE AS audit_day, count(*) FILTER (NOT expired) AS kept_rows,
       count(*) FILTER (expired) AS dropped_rows
FROM judged_payment_audit GROUP BY ALL"""


def late_children_after_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the payments, then drop late-arriving audit entries whose parents were deleted.

    Deleted parents can only be identified from the keys that the purge stored. Returns daily counts
    of kept entries, dropped entries and total rows in the live table afterwards.
    """
    warehouse = create_warehouse(spark, data_dir)
    run_purge(warehouse, PAYMENTS, SETTINGS).require_success()
    filter_counts_df = _filter_audit_entries(
        warehouse, warehouse.read(PAYMENTS.names), data_dir
    )
    live_df = warehouse.tables["payment_audit"].selectExpr(
        "DATE(audit_date)", "0L", "0L", "1L"
    )
    counts_df = filter_counts_df.selectExpr("*", "0L AS live_rows").union(live_df)
    return counts_df.groupBy("audit_day").agg(
        *aliased_columns(**{col: f"sum({col})" for col in counts_df.columns[1:]})
    )


LATE_CHILDREN_AFTER_PURGE_SQL = f"""
SELECT *, 2 * kept_rows AS live_rows FROM ({STREAM_LATE_CHILDREN_SQL})"""
