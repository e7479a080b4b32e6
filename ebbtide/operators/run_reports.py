"""Summary reports on the run log.

The reports support both native and imported logs. Events are ordered by ``log_timestamp``, then
``log_id``. An imported log may record a count twice, per batch and as a total. The basic summaries
sum both without deduplicating; ``check_logged_counts`` reports them separately.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions import messages
from ebbtide.functions.expressions import aliased_columns, is_in, text, total
from ebbtide.functions.numbers import percent, ratio
from ebbtide.functions.times import (
    SECOND_MICROS,
    clock_seconds_between,
    micros_between,
    timestamp,
)
from ebbtide.operators.skew import with_row_number

IS_SUCCESS = "status = 'SUCCESS'"
IS_ERROR = "status = 'ERROR'"
IS_FATAL = "(module = 'ORCHESTRATOR' AND status = 'ERROR')"


def is_operation(*operations: str) -> str:
    return is_in("operation", operations)


def filter_by_run(log_df: DataFrame, run_id: str | None) -> DataFrame:
    """Return the events of one run, or all events if ``run_id`` is None."""
    return log_df if run_id is None else log_df.filter(f"run_id = {text(run_id)}")


def _event_aggregate_sql(
    agg_func: str, operations: Iterable[str], *columns: str
) -> str:
    """Build SQL for the earliest (``min``) or latest (``max``) matching event, as a struct."""
    event_struct = f"struct({', '.join(['log_timestamp', 'log_id', *columns])})"
    return f"{agg_func}({event_struct}) FILTER (WHERE {is_operation(*operations)})"


def get_latest_runs(log_df: DataFrame, since: datetime | None = None) -> DataFrame:
    """Return the latest event and its run ID for each ``kind`` that has one.

    ``started``, ``finished`` and ``reclaimed`` are the latest such events; ``finished`` falls back
    to ``started``. ``unreclaimed`` is the latest purge end, unless its run has been reclaimed.
    ``active`` is the latest start of a run that has neither been reclaimed nor failed, or that
    began at or after ``since``.
    """
    start_operations = ("RUN_START", "RECLAIM_START")
    end_operations = ("RUN_END", "RECLAIM_END")
    event_columns = ("run_id", "status", "message")
    runs_df = (
        log_df.filter(
            f"{is_operation(*start_operations, *end_operations)} OR {IS_FATAL}"
        )
        .groupBy("run_id")
        .agg(
            *aliased_columns(
                started=_event_aggregate_sql("max", ["RUN_START"], *event_columns),
                begun=_event_aggregate_sql("max", start_operations, *event_columns),
                purged=_event_aggregate_sql("max", ["RUN_END"], *event_columns),
                reclaimed=_event_aggregate_sql("max", ["RECLAIM_END"], *event_columns),
                failed=f"bool_or({IS_FATAL})",
            )
        )
    )
    is_active = "reclaimed IS NULL AND NOT failed"
    if since:
        is_active += f" OR begun.log_timestamp >= {timestamp(since)}"
    latest_unreclaimed_sql = "max(purged) FILTER (WHERE reclaimed IS NULL)"
    exprs_by_kind = {
        "started": "max(started)",
        "finished": "coalesce(greatest(max(purged), max(reclaimed)), max(started))",
        "reclaimed": "max(reclaimed)",
        "unreclaimed": f"IF({latest_unreclaimed_sql} = max(purged), max(purged), NULL)",
        "active": f"max(begun) FILTER (WHERE {is_active})",
    }
    return (
        runs_df.agg(*aliased_columns(**exprs_by_kind))
        .unpivot([], list(exprs_by_kind), "kind", "event")
        .filter("event IS NOT NULL")
        .select("kind", "event.run_id", "event.log_id", "event.status", "event.message")
    )


def get_latest_run_id(
    log_df: DataFrame, kind: str, since: datetime | None = None
) -> str | None:
    """Return the run ID from ``get_latest_runs`` for ``kind``, or None if there is no match."""
    matches = (
        get_latest_runs(log_df, since)
        .filter(f"kind = {text(kind)}")
        .select("run_id")
        .collect()
    )
    return matches[0].run_id if matches else None


def _get_recent_runs(log_df: DataFrame, limit: int) -> DataFrame:
    return (
        log_df.filter(is_operation("RUN_START"))
        .groupBy("run_id")
        .agg(*aliased_columns(start=_event_aggregate_sql("max", ["RUN_START"])))
        .orderBy(F.desc("start"))
        .limit(limit)
    )


def error_events(log_df: DataFrame) -> DataFrame:
    """Return all error events, ranked by ``recency`` (1 is the latest)."""
    errors_df = log_df.filter(IS_ERROR).select(
        "log_id",
        "run_id",
        "log_timestamp",
        "module",
        "table_name",
        "error_code",
        "error_message",
    )
    return with_row_number(
        errors_df, "recency", [F.desc("log_timestamp"), F.desc("log_id")]
    )


def run_summary(log_df: DataFrame, run_id: str | None = None) -> DataFrame:
    """Summarize rows, errors, warnings and duration by run and module.

    The row with a null module holds the run's totals.
    """
    is_counted = f"NOT {is_operation('INIT', 'RUN_START', 'RUN_END')}"
    run_seconds_sql = ratio(
        micros_between("first_event", "last_event"), SECOND_MICROS, 1
    )
    return (
        filter_by_run(log_df, run_id)
        .groupingSets([["run_id", "module"], ["run_id"]], "run_id", "module")
        .agg(
            *aliased_columns(
                events=f"count_if({is_counted})",
                total_rows=total(
                    "rows_affected", where=f"{is_counted} AND {IS_SUCCESS}"
                ),
                errors=f"count_if({is_counted} AND {IS_ERROR})",
                warnings=f"count_if({is_counted} AND status = 'WARNING')",
                longest=f"max(coalesce(elapsed_seconds, 0)) FILTER (WHERE {is_counted})",
                first_event="min(log_timestamp)",
                last_event="max(log_timestamp)",
            )
        )
        .filter("module IS NULL OR events > 0")
        .selectExpr(
            "run_id",
            "module",
            "total_rows",
            "errors",
            "warnings",
            f"IF(module IS NULL, {run_seconds_sql}, CAST(longest AS DECIMAL(18, 1))) AS seconds",
            "min(first_event) OVER (PARTITION BY run_id) AS started_at",
            "max(last_event) OVER (PARTITION BY run_id) AS finished_at",
        )
    )


def status_summary(log_df: DataFrame, run_id: str | None = None) -> DataFrame:
    """Summarize a run by module and status, defaulting to the most recently started run."""
    if run_id is None:
        log_df = log_df.join(
            F.broadcast(_get_recent_runs(log_df, 1)), "run_id", "left_semi"
        )
    return (
        filter_by_run(log_df, run_id)
        .groupBy("run_id", "module", "status")
        .agg(
            *aliased_columns(
                total_rows=total("rows_affected"),
                events="count(*)",
                elapsed_seconds=f"CAST({total('elapsed_seconds')} AS DECIMAL(18, 1))",
            )
        )
    )


def module_durations(
    log_df: DataFrame, units: Iterable[str], run_id: str | None = None
) -> DataFrame:
    """Return deleted rows, errors and duration by run and unit.

    The duration is in whole seconds, from the first DELETE event to the last.
    """
    return (
        filter_by_run(log_df, run_id)
        .filter(f"{is_operation('DELETE')} AND {is_in('module', units)}")
        .groupBy("run_id", "module")
        .agg(
            *aliased_columns(
                total_rows=total("rows_affected", where=IS_SUCCESS),
                errors=f"count_if({IS_ERROR})",
                seconds=clock_seconds_between(
                    "min(log_timestamp)", "max(log_timestamp)"
                ),
            )
        )
    )


def run_history(log_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return timings, deleted rows and errors for the ``limit`` most recently started runs."""
    measures = {
        "started_at": "min(log_timestamp)",
        "finished_at": "max(log_timestamp)",
        "total_minutes": ratio(total("elapsed_seconds"), 60, 1),
        "rows_deleted": total("rows_affected", where=is_operation("DELETE")),
        "errors": f"count_if({IS_ERROR})",
    }
    return (
        log_df.join(_get_recent_runs(log_df, limit), "run_id")
        .groupBy("run_id", "start")
        .agg(*aliased_columns(**measures))
        .selectExpr(
            "run_id", "row_number() OVER (ORDER BY start DESC) AS recency", *measures
        )
    )


def run_register(log_df: DataFrame, units: Iterable[str]) -> DataFrame:
    """Return the logged settings and outcome of every started run."""
    dry_run_sql = messages.extract_setting("start.message", "dry_run")
    return (
        log_df.filter(f"{is_operation('RUN_START', 'RUN_END')} OR {IS_ERROR}")
        .groupBy("run_id")
        .agg(
            *aliased_columns(
                start=_event_aggregate_sql(
                    "min", ["RUN_START"], "retention_days", "message"
                ),
                outcome=f"""CASE
                    WHEN bool_or({IS_FATAL}) THEN 'FAILED'
                    WHEN NOT bool_or({is_operation("RUN_END")}) THEN 'UNFINISHED'
                    WHEN bool_or({IS_ERROR} AND {is_in("module", units)}) THEN 'PARTIAL'
                    ELSE 'COMPLETE' END""",
            )
        )
        .filter("start IS NOT NULL")
        .selectExpr(
            "run_id",
            "start.log_timestamp AS started_at",
            "start.retention_days",
            f"{messages.extract_setting('start.message', 'depth')} AS depth",
            f"{messages.extract_setting('start.message', 'mode')} AS mode",
            f"{messages.extract_date_setting('start.message', 'cutoff')} AS cutoff",
            f"CASE {dry_run_sql} WHEN 'Y' THEN true WHEN 'N' THEN false END AS dry_run",
            "outcome",
        )
    )


def check_logged_counts(
    log_df: DataFrame, total_table_by_unit: Mapping[str, str]
) -> DataFrame:
    """Reconcile each unit's batch counts with its logged total to detect missing events.

    ``total_table_by_unit`` maps each unit to check to the table its total is logged under.
    """
    is_batch = "batch_number IS NOT NULL"
    is_total = " OR ".join(
        f"(module = {text(unit)} AND table_name = {text(table_name)})"
        for unit, table_name in total_table_by_unit.items()
    )
    return (
        log_df.filter(
            f"{is_operation('DELETE')} AND {IS_SUCCESS} AND {is_in('module', total_table_by_unit)}"
        )
        .filter(f"{is_batch} OR {is_total}")
        .groupBy("run_id", "module", "batch_number")
        .agg(*aliased_columns(logged=total("rows_affected")))
        .groupBy("run_id", "module")
        .agg(
            *aliased_columns(
                batches="count(batch_number)",
                missing_batches="greatest(max(batch_number), 0) - count_if(batch_number > 0)",
                batch_rows=total("logged", where=is_batch),
                total_rows=f"sum(logged) FILTER (WHERE NOT {is_batch})",
            )
        )
        .selectExpr(
            "*",
            "CASE WHEN total_rows IS NULL THEN 'NO_TOTAL' WHEN total_rows = batch_rows"
            " THEN 'MATCH' ELSE 'MISMATCH' END AS verdict",
        )
    )


def extract_space_metrics(log_df: DataFrame) -> DataFrame:
    """Parse the sizes in GB before and after each run's reclaim from its log messages.

    ``hwm`` is the storage high-water mark. Metrics missing from a message are null.
    """
    size_exprs = {
        "used_before_gb": messages.extract_size("start.message", "used"),
        "hwm_before_gb": messages.extract_size_before("end.message", "HWM"),
        "hwm_after_gb": messages.size_after("end.message", "HWM"),
        "datafile_before_gb": messages.extract_size_before("end.message", "datafile"),
        "datafile_after_gb": messages.size_after("end.message", "datafile"),
    }

    def build_saved_pct_sql(sql_type: str) -> str:
        before = messages.extract_size_before("end.message", "datafile", sql_type)
        after = messages.size_after("end.message", "datafile", sql_type)
        if sql_type == "DOUBLE":
            return (
                f"try_cast(100 - 100 * try_divide({after}, {before}) AS DECIMAL(18, 1))"
            )
        return f"IF({after} < {before} * 1e14, {percent(f'{before} - {after}', before)}, NULL)"

    return (
        log_df.filter(is_operation("RECLAIM_START", "RECLAIM_END"))
        .groupBy("run_id")
        .agg(
            *aliased_columns(
                start=_event_aggregate_sql("min", ["RECLAIM_START"], "message"),
                end=_event_aggregate_sql("max", ["RECLAIM_END"], "message"),
            )
        )
        .select(
            "run_id",
            *aliased_columns(
                **size_exprs,
                saved_pct=messages.with_best_precision(build_saved_pct_sql),
            ),
        )
    )


def final_summary(
    log_df: DataFrame,
    snapshots_df: DataFrame,
    units: Iterable[str],
    threshold_gb: int = 1,
) -> DataFrame:
    """Summarize the latest finished purge and reclaim in one row; they may be different runs.

    ``reclaim_again`` is true if the high-water mark exceeds used space by over ``threshold_gb``.
    """
    # Select both runs in one row, unpivot to one row each for the purge and the reclaim, join to
    # their events and size snapshots, then aggregate back to a single row.
    end_events_df = log_df.filter(is_operation("RUN_END", "RECLAIM_END")).agg(
        *aliased_columns(
            purge=_event_aggregate_sql("max", ["RUN_END"], "run_id"),
            reclaim=_event_aggregate_sql(
                "max", ["RECLAIM_END"], "run_id", "message", "elapsed_seconds"
            ),
        )
    )
    unpivot_sql = "stack(2, true, purge.run_id, false, reclaim.run_id)"
    runs_df = end_events_df.selectExpr(f"{unpivot_sql} AS (purged, run_id)")
    snapshot_run_df = end_events_df.selectExpr(
        "coalesce(purge.run_id, reclaim.run_id) AS run_id"
    )
    combined_df = (
        log_df.drop("message", "error_message")
        .join(F.broadcast(runs_df), "run_id")
        .unionByName(
            snapshots_df.filter("snapshot_phase = 'AFTER'")
            .join(F.broadcast(snapshot_run_df), "run_id")
            .select("size_mb"),
            allowMissingColumns=True,
        )
        .unionByName(end_events_df, allowMissingColumns=True)
    )
    is_purge_delete = (
        f"purged AND {is_operation('DELETE')} AND {is_in('module', units)}"
    )
    summary_df = combined_df.agg(
        *aliased_columns(
            purge="max(purge)",
            reclaim="max(reclaim)",
            rows_deleted=total(
                "rows_affected", where=f"{is_purge_delete} AND {IS_SUCCESS}"
            ),
            errors=f"count_if({is_purge_delete} AND {IS_ERROR})",
            purge_start=f"min(IF(purged AND {is_operation('RUN_START')}, log_timestamp, NULL))",
            reclaim_start=(
                f"min(IF(NOT purged AND {is_operation('RECLAIM_START')}, log_timestamp, NULL))"
            ),
            last_event="max(log_timestamp)",
            used_after_gb=ratio("sum(size_mb)", 1024, 2),
        )
    )

    def build_duration_sql(start: str, end: str) -> str:
        return f"BIGINT({ratio(micros_between(start, end), SECOND_MICROS, 0)})"

    build_hwm_sql = partial(messages.size_after, "reclaim.message", "HWM")
    build_saved_sql = partial(messages.size_saved, "reclaim.message", "datafile")
    needs_reclaim = messages.with_best_precision(
        lambda sql_type: f"{build_hwm_sql(sql_type)} - used_after_gb > {threshold_gb}"
    )
    return summary_df.selectExpr(
        "purge.run_id AS purge_run_id",
        "reclaim.run_id AS reclaim_run_id",
        "rows_deleted",
        "errors",
        f"{build_duration_sql('purge_start', 'purge.log_timestamp')} AS purge_seconds",
        "BIGINT(round(reclaim.elapsed_seconds)) AS reclaim_seconds",
        f"{build_duration_sql('coalesce(purge_start, reclaim_start)', 'last_event')} AS total_seconds",
        f"{build_hwm_sql()} AS hwm_after_gb",
        messages.with_best_precision(
            lambda sql_type: f"DOUBLE({build_saved_sql(sql_type)})"
        )
        + " AS saved_gb",
        "used_after_gb",
        f"{needs_reclaim} AS reclaim_again",
    )
