"""Streaming results match batch results regardless of input batching, ordering or restarts."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ebbtide import CORE_POLICY, Cascade
from ebbtide.queries import monitoring
from ebbtide.sources.files import HadoopPath
from ebbtide.sources.run_log import BufferedRunLogger
from ebbtide.streaming import late_rows, monitors, views
from ebbtide.streaming.late_rows import LateRowFilter
from ebbtide.streaming.sources import stream_files, stream_log
from tests.extracts import CUTOFF
from tests.support import assert_matches_sql, assert_same_rows, to_multiset


def write_input_batches(data_dir: str, table: str, input_dir: Path, num_files: int = 3):
    """Write a table's rows to several Parquet files in random order, yielding after each file."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    indices = Random(3).sample(range(len(rows)), len(rows))
    input_dir.mkdir()
    for index in range(num_files):
        pq.write_table(
            rows.take(indices[index::num_files]), input_dir / f"{index}.parquet"
        )
        yield index


def inject_failure_after_batch(apply_batch):
    """Fail a micro-batch after it is processed, so that it is replayed on restart."""

    def apply_and_fail(batch_df, batch_id):
        apply_batch(batch_df, batch_id)
        raise RuntimeError("stopped before the commit")

    return apply_and_fail


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (monitors.ProgressMonitor, monitoring.STREAM_LIVE_PROGRESS_SQL),
        (monitors.RunStateMonitor, monitoring.STREAM_RUN_STATES_SQL),
        (monitors.ActivitySessionMonitor, monitoring.STREAM_ACTIVITY_SESSIONS_SQL),
        (monitors.PhaseTimingMonitor, monitoring.STREAM_PHASE_TIMINGS_SQL),
    ],
    ids=lambda value: getattr(value, "name", "sql"),
)
def test_monitors_handle_unordered_input_and_replay(
    spark, awkward_dir, tmp_path, kind, sql
):
    root = HadoopPath(spark, str(tmp_path))
    assert kind(root).read().isEmpty()
    for batch_index in write_input_batches(
        awkward_dir, "purge_log", tmp_path / "inbox"
    ):
        monitor = kind(root)
        events_df = stream_log(root / "inbox")
        if batch_index == 1:
            monitor.apply = inject_failure_after_batch(monitor.apply)
            with pytest.raises(StreamingQueryException):
                monitor.start(events_df).awaitTermination()
        else:
            monitor.table = replace(monitor.table, compacted_share=100)
            monitor.start(events_df).awaitTermination()
    assert_matches_sql(
        kind(root).read().drop("rows_in_totals", "rows_staged"), awkward_dir, sql
    )


def test_event_monitor_delivers_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path
):
    root = HadoopPath(spark, str(tmp_path))
    for _ in write_input_batches(awkward_dir, "purge_log", tmp_path / "inbox"):
        monitor = monitors.EventMonitor(root, since=datetime(2024, 1, 1))
        monitor.start(stream_log(root / "inbox", max_files=1)).awaitTermination()
    assert_matches_sql(monitor.read(), awkward_dir, monitoring.STREAM_FOLLOW_LOG_SQL)


def log_at(warehouse, elapsed, **events_by_run):
    for run_id, event in events_by_run.items():
        run_logger = BufferedRunLogger(warehouse.log, run_id)
        run_logger.add(*event, log_timestamp=CUTOFF + elapsed)
        run_logger.flush()


def test_run_states_time_out_and_recover_in_active_stream(warehouse):
    def log_events(minutes, **events_by_run):
        log_at(warehouse, timedelta(minutes=minutes), **events_by_run)

    def get_states():
        query.processAllAvailable()
        return {row.run_id: row.state for row in monitor.read().collect()}

    unit_error = ("PAYMENTS", "DELETE", "ERROR")
    run_end = ("ORCHESTRATOR", "RUN_END")
    log_events(0, a=unit_error, b=run_end, c=("RECLAIM", "RECLAIM_START"))
    log_events(360, d=(*run_end, "ERROR"))
    monitor = monitors.RunStateMonitor(warehouse.root)
    query = monitor.start(stream_log(warehouse.log.folder), every="100 milliseconds")
    try:
        assert get_states() == {
            "a": "RUNNING",
            "b": "PURGED",
            "c": "RECLAIMING",
            "d": "FAILED",
        }
        log_events(361, d=unit_error)
        assert get_states() == {
            "a": "STALLED",
            "b": "DONE",
            "c": "STALLED",
            "d": "FAILED",
        }
        log_events(5, a=run_end)
        assert get_states() == {
            "a": "PURGED",
            "b": "DONE",
            "c": "STALLED",
            "d": "FAILED",
        }
    finally:
        query.stop()
    assert to_multiset(monitor.read()) == to_multiset(
        views.compute_run_states(warehouse.log.read())
    )


def test_progress_monitor_uses_rocksdb_with_changelog_checkpointing(warehouse):
    for minutes in (500, 0):
        log_at(warehouse, timedelta(minutes=minutes), a=("PAYMENTS", "DELETE", "ERROR"))
        monitor = monitors.ProgressMonitor(warehouse.root)
        (query := monitor.start(stream_log(warehouse.log.folder))).awaitTermination()

    (state,) = query.lastProgress.stateOperators
    assert "rocksdbSstFileSize" in state.customMetrics and state.numRowsTotal == 1
    assert list(
        Path(warehouse.root.uri).glob("progress/checkpoint/state/0/*/2*.changelog")
    )
    actual = monitor.read().select("events", "errors", "last_activity").collect()
    assert actual == [(2, 2, CUTOFF + timedelta(minutes=500))]
    assert "HDFS" in warehouse.spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_stall_monitor_alerts_once_per_stall_and_evicts_state(warehouse):
    def run_monitor():
        """Restart the monitor and return all its alerts and its state store row count."""
        monitor = monitors.StallAlertMonitor(warehouse.root)
        (query := monitor.start(stream_log(warehouse.log.folder))).awaitTermination()
        alerts_df = monitor.read().select("run_id", "last_operation", "stalled_state")
        return (
            sorted(alerts_df.collect()),
            query.lastProgress.stateOperators[0].numRowsTotal,
        )

    running = ("PAYMENTS", "DELETE", "ERROR")
    ended = ("ORCHESTRATOR", "RUN_END")
    timeout = views.IDLE_TIMEOUT
    epsilon = timedelta(microseconds=1)
    log_at(
        warehouse,
        0 * epsilon,
        a=running,
        b=ended,
        c=ended,
        d=(*ended, "ERROR"),
        e=ended,
    )
    log_at(warehouse, epsilon, c=("RECLAIM", "RECLAIM_START"))
    log_at(warehouse, timeout, e=running)
    assert run_monitor() == ([], 5)

    log_at(warehouse, timeout + epsilon, a=("PAYMENTS", "INIT"))
    first_alert = ("a", "DELETE", "RUNNING")
    assert run_monitor() == ([first_alert], 3)

    log_at(warehouse, 3 * timeout, f=("RECLAIM", "RECLAIM_END"))
    assert run_monitor() == (
        [first_alert, ("a", "INIT", "RUNNING"), ("c", "RECLAIM_START", "RECLAIMING")],
        1,
    )


def test_late_rows_are_appended_exactly_once_or_dropped(
    spark, warehouse, tables, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(late_rows, "MAX_LOOSE_FOLDERS", 1)
    cascade = Cascade.by_age(tables, CORE_POLICY, CUTOFF, pin_keys=True)
    input_dir = HadoopPath(spark, str(tmp_path / "inbox"))
    for batch_index in write_input_batches(
        awkward_dir, "payment_audit", tmp_path / "inbox"
    ):
        row_filter = LateRowFilter(warehouse, cascade, "payment_audit", "audit_date")
        incoming_df = stream_files(input_dir, tables["payment_audit"].schema)
        if batch_index == 1:
            row_filter.apply = inject_failure_after_batch(row_filter.apply)
            with pytest.raises(StreamingQueryException):
                row_filter.start(incoming_df).awaitTermination()
        else:
            row_filter.start(incoming_df).awaitTermination()

    retained_df = cascade.split("payment_audit").retained
    assert_same_rows(
        warehouse.tables["payment_audit"], tables["payment_audit"].union(retained_df)
    )
    assert len(warehouse.store.current("payment_audit").folders) == 3
    counts_df = row_filter.tally().withColumnRenamed("day", "audit_day")
    assert_matches_sql(counts_df, awkward_dir, monitoring.STREAM_LATE_CHILDREN_SQL)
