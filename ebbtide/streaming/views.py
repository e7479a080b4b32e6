"""Transformations used by the monitors. On a complete log, they give a monitor's final output."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.expressions import aliased_columns, total
from ebbtide.functions.times import interval, micros_between, time_bucket, timestamp
from ebbtide.operators.run_reports import (
    IS_ERROR,
    IS_FATAL,
    IS_SUCCESS,
    is_operation,
    filter_by_run,
)

IDLE_TIMEOUT = timedelta(minutes=360)

# The event-time range supported by stall alerts. Timestamps outside it are clamped.
_EVENT_TIME_RANGE = datetime(1900, 1, 1), datetime(2190, 1, 1)

# The states that are still subject to the idle timeout.
OPEN_STATES = ("RUNNING", "PURGED", "RECLAIMING")

_MILESTONE_CONDITIONS = {
    "failed": f"{IS_FATAL} OR ({IS_ERROR} AND {is_operation('RECLAIM_END')})",
    "reclaimed": is_operation("RECLAIM_END"),
    "reclaiming": is_operation("RECLAIM_START"),
    "purged": is_operation("RUN_END"),
}


def follow_log(
    events: DataFrame, since: datetime | None = None, run_id: str | None = None
) -> DataFrame:
    """Return the events at or after ``since``, with their event class and display text."""
    if since:
        events = events.filter(f"log_timestamp >= {timestamp(since)}")
    is_lifecycle = is_operation("RUN_START", "RUN_END", "RECLAIM_START", "RECLAIM_END")
    event_class = f"""CASE
        WHEN {IS_ERROR} THEN 'ERROR'
        WHEN {is_lifecycle} THEN 'LIFECYCLE'
        WHEN {is_operation("PHASE_START", "PHASE_END")} THEN 'PHASE'
        WHEN operation = 'DELETE' AND batch_number IS NOT NULL THEN 'BATCH'
        WHEN operation = 'DELETE' AND table_name <> '' AND rows_affected > 0 THEN 'TABLE_TOTAL'
        ELSE 'INFO' END"""
    error_text = (
        "coalesce(nullif(message, ''), nullif(error_message, ''), '(no details)')"
    )
    return filter_by_run(events, run_id).select(
        "log_id",
        "run_id",
        "log_timestamp",
        "module",
        *aliased_columns(
            event_class=event_class,
            display_text=f"IF({IS_ERROR}, {error_text}, message)",
        ),
    )


def aggregate_progress(events: DataFrame) -> DataFrame:
    """Aggregate event, row and error counts, last batch and last activity per run and module.

    ``rows_so_far`` sums only batch events, since including totals would double-count rows.
    ``rows_in_totals`` sums the other successful events, which are all that an unbatched run logs.
    ``rows_staged`` increases with each table while a unit is still being written.
    """
    is_batch = "batch_number IS NOT NULL"
    return events.groupBy("run_id", "module").agg(
        *aliased_columns(
            events="count(*)",
            rows_so_far=total("rows_affected", where=f"{IS_SUCCESS} AND {is_batch}"),
            errors=f"count_if({IS_ERROR})",
            last_batch="max(batch_number)",
            last_activity="max(log_timestamp)",
            rows_in_totals=total(
                "rows_affected", where=f"{IS_SUCCESS} AND NOT {is_batch}"
            ),
            rows_staged=total("rows_affected", where=is_operation("PROGRESS")),
        )
    )


def extract_milestones(events: DataFrame) -> DataFrame:
    """Derive the run milestone flags for each event."""
    return events.select(
        "run_id",
        *aliased_columns(last_activity="log_timestamp", **_MILESTONE_CONDITIONS),
    )


def merge_milestones(milestones_df: DataFrame) -> DataFrame:
    """Aggregate milestones to one row per run. Row order and duplicates have no effect."""
    flag_aggs = {name: f"bool_or({name})" for name in _MILESTONE_CONDITIONS}
    return milestones_df.groupBy("run_id").agg(
        *aliased_columns(last_activity="max(last_activity)", **flag_aggs)
    )


def classify_runs(
    runs_df: DataFrame, max_event_time: Column, idle: timedelta = IDLE_TIMEOUT
) -> DataFrame:
    """Add ``state`` to merged milestones. ``max_event_time`` is the latest activity of any run.

    A run that has been inactive for longer than ``idle`` is ``DONE`` if its purge had ended and no
    reclaim had begun, and otherwise ``STALLED``.
    """
    is_idle = f"clock - last_activity > {interval(idle)}"
    state = f"""CASE
        WHEN failed THEN 'FAILED'
        WHEN reclaimed THEN 'DONE'
        WHEN reclaiming THEN IF({is_idle}, 'STALLED', 'RECLAIMING')
        WHEN purged THEN IF({is_idle}, 'DONE', 'PURGED')
        ELSE IF({is_idle}, 'STALLED', 'RUNNING') END"""
    return runs_df.withColumn("clock", max_event_time).selectExpr(
        *runs_df.columns, f"{state} AS state"
    )


def compute_run_states(log_df: DataFrame, idle: timedelta = IDLE_TIMEOUT) -> DataFrame:
    """Return the state and last activity of every run in a stored log."""
    runs_df = merge_milestones(extract_milestones(log_df))
    max_event_time = log_df.selectExpr("max(log_timestamp)").scalar()
    return classify_runs(runs_df, max_event_time, idle).select(
        "run_id", "state", "last_activity"
    )


def aggregate_activity_spans(
    events: DataFrame, idle: timedelta = IDLE_TIMEOUT
) -> DataFrame:
    """Pre-aggregate each run's events into time buckets of length ``idle``.

    No gap within a bucket is long enough to end a session. This reduces each run to a few rows per
    day for ``merge_sessions``, regardless of its event count.
    """
    bucket = time_bucket("log_timestamp", idle // timedelta(microseconds=1))
    return (
        events.groupBy("run_id", *aliased_columns(slot=bucket))
        .agg(
            *aliased_columns(
                session_start="min(log_timestamp)",
                session_end="max(log_timestamp)",
                events="count(*)",
                errors=f"count_if({IS_ERROR})",
            )
        )
        .drop("slot")
    )


def merge_sessions(spans_df: DataFrame, idle: timedelta = IDLE_TIMEOUT) -> DataFrame:
    """Merge each run's spans or existing sessions when the gap between them is at most ``idle``."""
    window_spec = "PARTITION BY run_id ORDER BY session_start"
    previous_max_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans_df.selectExpr(
            "*", f"session_start - {previous_max_end} > {interval(idle)} AS after_gap"
        )
        .selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS session")
        .groupBy("run_id", "session")
        .agg(
            *aliased_columns(
                session_start="min(session_start)",
                session_end="max(session_end)",
                events="sum(events)",
                errors="sum(errors)",
            )
        )
        .drop("session")
    )


def stall_alerts(events: DataFrame, idle: timedelta = IDLE_TIMEOUT) -> DataFrame:
    """Emit one alert each time an unfinished run in the event stream exceeds the idle timeout.

    A run's events are grouped into session windows separated by gaps longer than ``idle``. Spark
    keeps one state row per session, then emits and evicts it once the watermark, which is shared by
    all runs, passes the session's end. A session raises no alert if it contains the end of a
    reclaim, a fatal error, or the end of a purge without the start of a reclaim.

    Batches must arrive in event-time order. Unlike in ``RunStateMonitor``, an event that arrives
    after its session has timed out does not retract the result.
    """
    # Watermarks have millisecond precision. Scale event time by 1000 to preserve microseconds.
    earliest, latest = map(timestamp, _EVENT_TIME_RANGE)
    offset_micros = micros_between(
        earliest, f"least(greatest(log_timestamp, {earliest}), {latest})"
    )
    scaled_df = events.selectExpr("*", f"timestamp_millis({offset_micros}) AS tick")
    sessions_df = (
        scaled_df.withWatermark("tick", "1 millisecond")
        .groupBy(
            "run_id",
            F.session_window("tick", f"{idle // idle.resolution} milliseconds"),
        )
        .agg(
            *aliased_columns(
                last="max(struct(log_timestamp, log_id, operation))",
                **{
                    name: f"bool_or({condition})"
                    for name, condition in _MILESTONE_CONDITIONS.items()
                },
            )
        )
    )
    return sessions_df.filter(
        "NOT (failed OR reclaimed OR (purged AND NOT reclaiming))"
    ).selectExpr(
        "run_id",
        "last.log_timestamp AS last_activity",
        "last.log_id AS last_log_id",
        "last.operation AS last_operation",
        "IF(reclaiming, 'RECLAIMING', 'RUNNING') AS stalled_state",
    )
