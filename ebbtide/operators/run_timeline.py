"""Reports on a run's events in log order.

The log can be heavily skewed toward one run, so events are numbered with ``with_row_number``
instead of a window partitioned by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ebbtide.functions.expressions import aliased_columns
from ebbtide.functions.times import clock_seconds_between, time_of_day
from ebbtide.operators.run_reports import is_operation, filter_by_run
from ebbtide.operators.skew import join_lookup, with_row_number, aggregate_by_key
from ebbtide.sources.scratch import pin

IS_PHASE_EVENT = is_operation("PHASE_START", "PHASE_END")
PHASE_EVENT_COLUMNS = ("run_id", "log_id", "log_timestamp", "operation", "message")

# Column widths of a formatted log line.
NAME_WIDTH, BATCH_WIDTH, ROWS_WIDTH = 16, 5, 10


def _zero_pad_sql(number_sql: str, width: int) -> str:
    return (
        f"lpad(STRING({number_sql}), greatest({width}, length(STRING({number_sql}))))"
    )


def event_line_sql() -> str:
    """Build SQL that formats an event as one line of text, omitting null fields."""
    field_exprs = (
        f"'[' || {time_of_day('log_timestamp')} || '] '",
        f"rpad(module, {NAME_WIDTH})",
        f"rpad(operation, {NAME_WIDTH})",
        f"'[batch=' || {_zero_pad_sql('batch_number', BATCH_WIDTH)} || '] '",
        f"'[rows=' || {_zero_pad_sql('nullif(rows_affected, 0)', ROWS_WIDTH)} || '] '",
        "table_name || '  '",
        r"replace(replace(message, '\n', ' '), '\r')",
        "'  (' || STRING(CAST(elapsed_seconds AS DECIMAL(18, 1))) || 's)'",
        "CASE status WHEN 'ERROR' THEN '  *ERROR*' WHEN 'WARNING' THEN '  *WARN*' END",
    )
    return f"concat_ws('', {', '.join(field_exprs)})"


def replay_run(log_df: DataFrame, run_id: str | None = None) -> DataFrame:
    """Format each event as a numbered line of text, for one run or all runs."""
    lines_df = filter_by_run(log_df, run_id).selectExpr(
        "run_id", "log_id", f"{event_line_sql()} AS line"
    )
    numbered_df = with_row_number(
        lines_df, "line_number", ["log_id"], within=["run_id"]
    )
    return numbered_df.select("run_id", "line_number", "line")


def build_transcript(log_df: DataFrame, run_id: str | None = None) -> DataFrame:
    """Return one ``line`` per event, ordered by run and log ID, with a header before each run."""
    events_df = filter_by_run(log_df, run_id)
    header_sql = (
        "format_string('Run %s: started %s, finished %s, %d events',"
        " run_id, STRING(min(log_timestamp)), STRING(max(log_timestamp)), count(*))"
    )
    headers_df = events_df.groupBy("run_id").agg(
        *aliased_columns(log_id="BIGINT(NULL)", line=header_sql)
    )
    lines_df = events_df.selectExpr("run_id", "log_id", f"{event_line_sql()} AS line")
    return headers_df.unionByName(lines_df).orderBy("run_id", "log_id").select("line")


def phase_durations(log_df: DataFrame, run_id: str | None = None) -> DataFrame:
    """Compute reclaim phase durations by pairing a run's nth phase start with its nth end."""
    events_df = (
        filter_by_run(log_df, run_id)
        .filter(IS_PHASE_EVENT)
        .select(*PHASE_EVENT_COLUMNS)
    )
    start_filter, end_filter = (
        f"FILTER (WHERE {is_operation(op)})" for op in ("PHASE_START", "PHASE_END")
    )
    phases_df = pin(
        with_row_number(
            events_df, "phase_number", ["log_id"], within=["run_id", "operation"]
        )
        .groupBy("run_id", "phase_number")
        .agg(
            *aliased_columns(
                phase=f"max(message) {start_filter}",
                seconds=clock_seconds_between(
                    f"max(log_timestamp) {start_filter}",
                    f"max(log_timestamp) {end_filter}",
                ),
            )
        )
        .filter("seconds IS NOT NULL")
    )
    totals_df = aggregate_by_key(
        phases_df, ["run_id"], *aliased_columns(run_total_seconds="sum(seconds)")
    )
    return join_lookup(phases_df, totals_df, ["run_id"])


def classify_phases(events_df: DataFrame) -> DataFrame:
    """Add ``state`` and ``seconds`` to phase start events, based on the run's next phase event.

    A phase is ``FINISHED`` if the next event is an end, ``ABANDONED`` if it is another start, and
    ``OPEN`` if there is none. Both columns are null for end events, which are kept to classify
    events that arrive later.
    """
    numbered_df = with_row_number(
        events_df.select(*PHASE_EVENT_COLUMNS), "place", ["log_id"], ["run_id"]
    )
    next_events_df = numbered_df.selectExpr(
        "run_id",
        "place - 1 AS place",
        "operation AS next_mark",
        "log_timestamp AS next_time",
    )
    state_sql = """CASE WHEN operation = 'PHASE_END' THEN NULL WHEN next_mark IS NULL THEN 'OPEN'
        WHEN next_mark = 'PHASE_END' THEN 'FINISHED' ELSE 'ABANDONED' END"""
    duration_sql = clock_seconds_between("log_timestamp", "next_time")
    return numbered_df.join(next_events_df, ["run_id", "place"], "left").select(
        *PHASE_EVENT_COLUMNS,
        *aliased_columns(
            state=state_sql,
            seconds=f"IF({state_sql} = 'FINISHED', {duration_sql}, NULL)",
        ),
    )
