"""Reports on past runs, built from the run log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbtide.concurrency import run_concurrently
from ebbtide.jobs.transcripts import export_run_log
from ebbtide.operators import run_reports, run_timeline, throughput
from ebbtide.plans.presets import CORE_POLICY
from ebbtide.queries import sql_fragments as sql
from ebbtide.queries.extract import AS_OF, read_log, read_table
from ebbtide.sources.scratch import create_scratch_folder

_UNITS = (
    "('PAYMENTS', 'FILE_INTEGRATION', 'AUDIT_LOGS', 'TECH_LOGS', 'BANK_STATEMENTS')"
)
_NEWEST = "ORDER BY log_timestamp DESC, log_id DESC"
_OLDEST = "ORDER BY log_timestamp, log_id"
_NUMBER = r"[0-9]+\.?[0-9]*"


def _extract_decimal_sql(message: str, pattern: str) -> str:
    return f"try_cast(regexp_extract({message}, '{pattern}', 1) AS DECIMAL(24, 12))"


def error_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logged errors, ranked from newest to oldest."""
    return run_reports.error_events(read_log(spark, data_dir))


ERROR_EVENTS_SQL = f"""
SELECT log_id, run_id, log_timestamp, module, table_name, error_code, error_message,
       row_number() OVER ({_NEWEST}) AS recency
FROM purge_log WHERE status = 'ERROR'"""


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest started, finished, reclaimed, unreclaimed and active runs."""
    return run_reports.get_latest_runs(read_log(spark, data_dir), since=AS_OF)


_ENDS = "operation IN ('RUN_END', 'RECLAIM_END')"
_RECLAIMED = "SELECT run_id FROM purge_log WHERE operation = 'RECLAIM_END'"
_FAILED = (
    "SELECT run_id FROM purge_log WHERE module = 'ORCHESTRATOR' AND status = 'ERROR'"
)

LATEST_RUNS_SQL = sql.union_all(
    f"""SELECT '{kind}' AS kind, run_id, log_id, status, message
        FROM (FROM purge_log WHERE {predicate} {_NEWEST} LIMIT 1)
        WHERE kind <> 'unreclaimed' OR run_id NOT IN ({_RECLAIMED})"""
    for kind, predicate in {
        "started": "operation = 'RUN_START'",
        "finished": f"if(EXISTS (FROM purge_log WHERE {_ENDS}), {_ENDS}, operation = 'RUN_START')",
        "reclaimed": "operation = 'RECLAIM_END'",
        "unreclaimed": "operation = 'RUN_END'",
        "active": f"""operation IN ('RUN_START', 'RECLAIM_START') AND (
            log_timestamp >= TIMESTAMP '2025-07-01' OR run_id NOT IN ({_RECLAIMED} UNION {_FAILED}))
        """,
    }.items()
)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts, errors, warnings and duration for each run, by module and in total."""
    return run_reports.run_summary(read_log(spark, data_dir))


RUN_SUMMARY_SQL = f"""
WITH runs AS (
    SELECT run_id, min(log_timestamp) AS started_at, max(log_timestamp) AS finished_at
    FROM purge_log GROUP BY run_id),
modules AS (
    SELECT run_id, module, {sql.total("rows_affected", "status = 'SUCCESS'")} AS total_rows,
           count(*) FILTER (status = 'ERROR') AS errors,
           count(*) FILTER (status = 'WARNING') AS warnings,
           round(max(coalesce(elapsed_seconds, 0)), 1)::DECIMAL(18, 1) AS seconds
    FROM purge_log WHERE operation NOT IN ('INIT', 'RUN_START', 'RUN_END') GROUP BY run_id, module)
FROM modules JOIN runs USING (run_id)
UNION ALL
SELECT run_id, NULL, {sql.total("total_rows")}, {sql.total("errors")}, {sql.total("warnings")},
       {sql.rounded_quotient("date_diff('microsecond', started_at, finished_at)", "1000000", 1)},
       started_at, finished_at
FROM runs LEFT JOIN modules USING (run_id) GROUP BY run_id, started_at, finished_at"""


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the most recently started run by module and status."""
    return run_reports.status_summary(read_log(spark, data_dir))


STATUS_SUMMARY_SQL = f"""
SELECT run_id, module, status, {sql.total("rows_affected")} AS total_rows, count(*) AS events,
       round(coalesce(sum(elapsed_seconds), 0), 1)::DECIMAL(18, 1) AS elapsed_seconds
FROM purge_log
WHERE run_id = (SELECT run_id FROM purge_log WHERE operation = 'RUN_START' {_NEWEST} LIMIT 1)
GROUP BY run_id, module, status"""


def module_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delete duration, row count and error count for each run and unit."""
    return run_reports.module_durations(read_log(spark, data_dir), CORE_POLICY.units)


MODULE_DURATIONS_SQL = f"""
SELECT run_id, module, {sql.total("rows_affected", "status = 'SUCCESS'")} AS total_rows,
       count(*) FILTER (status = 'ERROR') AS errors,
       date_diff('second', min(log_timestamp), max(log_timestamp)) AS seconds
FROM purge_log WHERE operation = 'DELETE' AND module IN {_UNITS} GROUP BY run_id, module"""


def phase_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration in seconds of each reclaim phase in each run."""
    return run_timeline.phase_durations(read_log(spark, data_dir))


PHASE_DURATIONS_SQL = """
WITH marks AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, operation ORDER BY log_id) AS phase_number
    FROM purge_log)
SELECT run_id, phase_number, s.message AS phase,
       date_diff('second', s.log_timestamp, e.log_timestamp) AS seconds,
       (sum(seconds) OVER (PARTITION BY run_id))::BIGINT AS run_total_seconds
FROM marks s JOIN marks e USING (run_id, phase_number)
WHERE s.operation = 'PHASE_START' AND e.operation = 'PHASE_END'"""


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently started runs."""
    return run_reports.run_history(read_log(spark, data_dir))


RUN_HISTORY_SQL = f"""
WITH starts AS (
    FROM purge_log WHERE operation = 'RUN_START'
    QUALIFY row_number() OVER (PARTITION BY run_id {_NEWEST}) = 1),
recent AS (
    SELECT run_id, (row_number() OVER ({_NEWEST}))::INT AS recency
    FROM starts QUALIFY recency <= 10)
SELECT run_id, recency, min(log_timestamp) AS started_at, max(log_timestamp) AS finished_at,
       {sql.rounded_quotient("coalesce(sum(elapsed_seconds), 0) * 1000", "60000", 1)} AS total_minutes,
       {sql.total("rows_affected", "operation = 'DELETE'")} AS rows_deleted,
       count(*) FILTER (status = 'ERROR') AS errors
FROM purge_log JOIN recent USING (run_id) GROUP BY run_id, recency"""


def run_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit register: every started run with its settings and outcome."""
    return run_reports.run_register(read_log(spark, data_dir), CORE_POLICY.units)


def _extract_setting_sql(name: str) -> str:
    return rf"nullif(regexp_replace(regexp_extract(message, '{name}=(\S*)', 1), ',$', ''), '')"


RUN_REGISTER_SQL = rf"""
SELECT run_id, log_timestamp AS started_at, retention_days,
       {_extract_setting_sql("depth")} AS depth, {_extract_setting_sql("mode")} AS mode,
       try_cast(regexp_extract({_extract_setting_sql("cutoff")}, '^\d{{4}}-\d\d-\d\d$') AS DATE) AS cutoff,
       CASE {_extract_setting_sql("dry_run")} WHEN 'Y' THEN true WHEN 'N' THEN false END AS dry_run,
       CASE WHEN run_id IN ({_FAILED}) THEN 'FAILED'
            WHEN run_id NOT IN (SELECT run_id FROM purge_log WHERE operation = 'RUN_END')
                THEN 'UNFINISHED'
            WHEN run_id IN (SELECT run_id FROM purge_log
                            WHERE status = 'ERROR' AND module IN {_UNITS}) THEN 'PARTIAL'
            ELSE 'COMPLETE' END AS outcome
FROM purge_log WHERE operation = 'RUN_START'
QUALIFY row_number() OVER (PARTITION BY run_id {_OLDEST}) = 1"""


def logged_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile batch row counts with totals for the three units whose batches count only root rows."""
    roots = CORE_POLICY.for_units("PAYMENTS", "FILE_INTEGRATION", "TECH_LOGS").roots
    root_table_by_unit = {root.unit: CORE_POLICY.qualified(root.name) for root in roots}
    return run_reports.check_logged_counts(
        read_log(spark, data_dir), root_table_by_unit
    )


LOGGED_COUNT_CHECK_SQL = f"""
SELECT run_id, module, count(DISTINCT batch_number) AS batches,
       greatest(max(batch_number), 0) - count(DISTINCT batch_number) FILTER (batch_number >= 1)
           AS missing_batches,
       {sql.total("rows_affected", "batch_number IS NOT NULL")} AS batch_rows,
       (sum(coalesce(rows_affected, 0)) FILTER (batch_number IS NULL))::BIGINT AS total_rows,
       CASE WHEN total_rows = batch_rows THEN 'MATCH' WHEN total_rows <> batch_rows THEN 'MISMATCH'
            ELSE 'NO_TOTAL' END AS verdict
FROM purge_log
JOIN (VALUES ('PAYMENTS', 'payapp.bulk_payment'), ('FILE_INTEGRATION', 'payapp.file_integration'),
             ('TECH_LOGS', 'op.spec_trt_log')) units(module, root) USING (module)
WHERE operation = 'DELETE' AND status = 'SUCCESS'
    AND (batch_number IS NOT NULL OR table_name = root)
GROUP BY run_id, module"""


def reclaim_space_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the storage sizes before and after each reclaim from its log messages."""
    return run_reports.extract_space_metrics(read_log(spark, data_dir))


RECLAIM_SPACE_METRICS_SQL = f"""
WITH runs AS (
    SELECT run_id, first(message {_OLDEST}) FILTER (operation = 'RECLAIM_START') AS opening,
           first(message {_NEWEST}) FILTER (operation = 'RECLAIM_END') AS closing
    FROM purge_log WHERE operation IN ('RECLAIM_START', 'RECLAIM_END') GROUP BY run_id),
files AS (
    SELECT *, {_extract_decimal_sql("closing", f"datafile ({_NUMBER})")} AS was,
           {_extract_decimal_sql("closing", f"datafile {_NUMBER}->({_NUMBER})")} AS now
    FROM runs)
SELECT run_id, {_extract_decimal_sql("opening", f"used=({_NUMBER})")}::DOUBLE AS used_before_gb,
       {_extract_decimal_sql("closing", f"HWM ({_NUMBER})")}::DOUBLE AS hwm_before_gb,
       {_extract_decimal_sql("closing", f"HWM {_NUMBER}->({_NUMBER})")}::DOUBLE AS hwm_after_gb,
       was::DOUBLE AS datafile_before_gb, now::DOUBLE AS datafile_after_gb,
       {sql.rounded_quotient("(was - now) * 100000000000", "was * 1000000000", 1)} AS saved_pct
FROM files"""


def final_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latest purge and reclaim in one row, including whether to reclaim again."""
    snapshots_df = read_table(spark, data_dir, "space_snapshot")
    return run_reports.final_summary(
        read_log(spark, data_dir), snapshots_df, CORE_POLICY.units
    )


def _elapsed_seconds_sql(start: str, end: str) -> str:
    return (
        sql.rounded_quotient(f"date_diff('microsecond', {start}, {end})", "1000000", 0)
        + "::BIGINT"
    )


FINAL_SUMMARY_SQL = f"""
WITH p AS (FROM purge_log WHERE operation = 'RUN_END' {_NEWEST} LIMIT 1),
r AS (FROM purge_log WHERE operation = 'RECLAIM_END' {_NEWEST} LIMIT 1),
purged AS (FROM purge_log SEMI JOIN p USING (run_id)),
reclaimed AS (FROM purge_log SEMI JOIN r USING (run_id)),
facts AS (
    SELECT (SELECT run_id FROM p) AS purge_run_id, (SELECT run_id FROM r) AS reclaim_run_id,
           {sql.total("rows_affected", "status = 'SUCCESS'")} AS rows_deleted,
           count(*) FILTER (status = 'ERROR') AS errors,
           (SELECT min(log_timestamp) FROM purged WHERE operation = 'RUN_START') AS p_start,
           (SELECT log_timestamp FROM p) AS p_end,
           (SELECT min(log_timestamp) FROM reclaimed WHERE operation = 'RECLAIM_START') AS r_start,
           (SELECT max(log_timestamp) FROM (FROM purged UNION ALL FROM reclaimed)) AS last_event,
           (SELECT round(elapsed_seconds)::BIGINT FROM r) AS reclaim_seconds,
           (SELECT message FROM r) AS closing,
           (SELECT sum(size_mb) FROM space_snapshot WHERE snapshot_phase = 'AFTER'
            AND run_id = coalesce((SELECT run_id FROM p), (SELECT run_id FROM r))) AS used_mb
    FROM purged WHERE operation = 'DELETE' AND module IN {_UNITS})
SELECT purge_run_id, reclaim_run_id, rows_deleted, errors,
       {_elapsed_seconds_sql("p_start", "p_end")} AS purge_seconds, reclaim_seconds,
       {_elapsed_seconds_sql("coalesce(p_start, r_start)", "last_event")} AS total_seconds,
       {_extract_decimal_sql("closing", f"HWM {_NUMBER}->({_NUMBER})")}::DOUBLE AS hwm_after_gb,
       ({_extract_decimal_sql("closing", f"datafile ({_NUMBER})->{_NUMBER}")}
        - {_extract_decimal_sql("closing", f"datafile {_NUMBER}->({_NUMBER})")})::DOUBLE AS saved_gb,
       {sql.rounded_quotient("used_mb * 100", "102400", 2)} AS used_after_gb,
       {_extract_decimal_sql("closing", f"HWM {_NUMBER}->({_NUMBER})")} - used_after_gb > 1 AS reclaim_again
FROM facts"""


def replay_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's log as text and return the numbered lines."""
    log_df = read_log(spark, data_dir)
    output_dir = create_scratch_folder(spark, "transcripts").uri
    lines_df, _ = run_concurrently(
        spark,
        lambda: run_timeline.replay_run(log_df),
        lambda: export_run_log(log_df, output_dir),
    )
    return lines_df


REPLAY_RUN_LOG_SQL = """
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY log_id) AS line_number,
       concat(strftime(log_timestamp, '[%H:%M:%S] '), rpad(module, 16, ' '),
              rpad(operation, 16, ' '), printf('[batch=%5d] ', batch_number),
              printf('[rows=%10d] ', nullif(rows_affected, 0)), table_name || '  ',
              replace(replace(message, chr(10), ' '), chr(13), ''),
              '  (' || round(elapsed_seconds, 1)::DECIMAL(18, 1) || 's)',
              if(status = 'ERROR', '  *ERROR*', ''), if(status = 'WARNING', '  *WARN*', '')) AS line
FROM purge_log"""


_BATCHES_CTE = """batches AS (
    SELECT run_id, module, sum(rows_affected) AS n, max(elapsed_seconds) AS seconds,
           max(log_timestamp) < TIMESTAMP '2025-01-01' AS trains
    FROM purge_log
    WHERE operation = 'DELETE' AND status = 'SUCCESS' AND batch_number IS NOT NULL
        AND rows_affected IS NOT NULL AND elapsed_seconds IS NOT NULL
    GROUP BY run_id, module, batch_number)"""


def batch_size_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delete throughput and batch duration for each batch size used in past runs."""
    return throughput.batch_size_throughput(read_log(spark, data_dir))


BATCH_SIZE_THROUGHPUT_SQL = f"""
WITH {_BATCHES_CTE},
sizes AS (
    SELECT run_id,
           try_cast(regexp_extract(message, 'batch_size=([0-9]+)', 1) AS BIGINT) AS batch_size
    FROM purge_log WHERE operation = 'RUN_START'
    QUALIFY log_id = min(log_id) OVER (PARTITION BY run_id))
SELECT module, batch_size, count(*) AS batches, sum(n)::BIGINT AS total_rows,
       sum(n) / nullif(sum(seconds), 0)::DOUBLE AS rows_per_second,
       list(seconds ORDER BY seconds)[(count(*) * 50 + 99) // 100] AS median_seconds,
       list(seconds ORDER BY seconds)[(count(*) * 95 + 99) // 100] AS p95_seconds
FROM batches JOIN sizes USING (run_id) WHERE batch_size IS NOT NULL GROUP BY module, batch_size"""


def fit_batch_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of batch duration per unit on runs before 2025 and test it on later runs."""
    return throughput.fit_batch_duration(
        read_log(spark, data_dir), test_from=date(2025, 1, 1)
    )


FIT_BATCH_DURATION_SQL = f"""
WITH {_BATCHES_CTE},
models AS (
    SELECT module, count(*) AS train_batches, regr_intercept(seconds, n) AS fixed_seconds,
           regr_slope(seconds, n) AS seconds_per_row, avg(seconds) AS mean
    FROM batches WHERE trains GROUP BY module HAVING count(DISTINCT n) > 1)
SELECT module, train_batches, count(seconds) AS test_batches, fixed_seconds, seconds_per_row,
       avg(abs(seconds - fixed_seconds - seconds_per_row * n)) AS test_mae,
       avg(abs(seconds - mean)) AS baseline_mae
FROM models LEFT JOIN (FROM batches WHERE NOT trains) USING (module) GROUP BY ALL"""
