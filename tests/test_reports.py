"""Tests for run log and snapshot reports, using hand-computed expected values."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest

from ebbtide import Policy, Table
from ebbtide.operators import run_reports, run_timeline, snapshots, throughput
from ebbtide.operators.frames import create_local_df
from ebbtide.sources.run_log import LOG_SCHEMA
from tests.extracts import CUTOFF
from tests.support import to_multiset


def make_event(
    run_id, offset_seconds, operation, module="UNIT", status="SUCCESS", **fields
):
    timestamp = CUTOFF + timedelta(seconds=offset_seconds)
    required = {"module": module, "operation": operation, "status": status}
    return {"run_id": run_id, "log_timestamp": timestamp, **required, **fields}


@pytest.fixture
def log_of(spark):
    def build_log(*events):
        records = ({"log_id": log_id, **event} for log_id, event in enumerate(events))
        rows = ([record.get(name) for name in LOG_SCHEMA.names] for record in records)
        return create_local_df(spark, rows, LOG_SCHEMA)

    return build_log


def test_count_check_distinguishes_totals_from_batch_counts(log_of):
    log_df = log_of(
        make_event("A", 0, "DELETE", rows_affected=5, batch_number=1),
        make_event("A", 1, "DELETE", rows_affected=3, batch_number=3),
        make_event("A", 2, "DELETE", rows_affected=8, table_name="root"),
        make_event("B", 3, "DELETE", rows_affected=1, batch_number=1),
    )
    summary_df = run_reports.run_summary(log_df, "A").select("module", "total_rows")
    assert to_multiset(summary_df) == to_multiset([("UNIT", 16), (None, 16)])
    assert sorted(
        run_reports.check_logged_counts(log_df, {"UNIT": "root"}).collect()
    ) == [
        ("A", "UNIT", 2, 1, 8, 8, "MATCH"),
        ("B", "UNIT", 1, 0, 1, None, "NO_TOTAL"),
    ]


def test_phase_durations_truncate_timestamps_to_seconds_and_skip_unfinished_phases(
    log_of,
):
    log_df = log_of(
        make_event("A", 0.9, "PHASE_START", message="copy"),
        make_event("A", 1.1, "PHASE_END"),
        make_event("A", 2, "PHASE_START", message="check"),
    )
    assert run_timeline.phase_durations(log_df).collect() == [("A", 1, "copy", 1, 1)]


def test_replay_run_formats_all_line_fields(log_of):
    metrics = {
        "batch_number": 7,
        "rows_affected": 1200,
        "elapsed_seconds": Decimal("0.45"),
    }
    text_fields = {
        "status": "WARNING",
        "table_name": "app.t",
        "message": "two\r\nlines",
    }
    log_df = log_of(make_event("A", 61.9, "DELETE", **metrics, **text_fields))
    assert run_timeline.replay_run(log_df).first().line == (
        "[00:01:01] UNIT            DELETE          [batch=    7] [rows=      1200] "
        "app.t  two lines  (0.5s)  *WARN*"
    )


def test_returns_latest_run_of_each_kind(log_of):
    log_df = log_of(
        make_event("open", 0, "RUN_START"),
        make_event("done", 1, "RUN_START"),
        make_event("done", 2, "RUN_END"),
        make_event("done", 3, "RECLAIM_END"),
        make_event("failed", 4, "RUN_START"),
        make_event("failed", 5, "VALIDATE", "ORCHESTRATOR", "ERROR"),
    )
    runs = dict(run_reports.get_latest_runs(log_df).select("kind", "run_id").collect())
    assert runs == {
        "started": "failed",
        "finished": "done",
        "reclaimed": "done",
        "active": "open",
    }
    assert run_reports.get_latest_run_id(log_df, "active", since=CUTOFF) == "failed"


def test_batch_duration_model_outperforms_mean_baseline_on_holdout(log_of):
    def make_batch_event(batch_number, offset_seconds, row_count):
        metrics = {
            "rows_affected": row_count,
            "elapsed_seconds": Decimal(2 + row_count // 100),
        }
        return make_event(
            "A", offset_seconds, "DELETE", batch_number=batch_number, **metrics
        )

    log_df = log_of(
        make_batch_event(1, -2, 100),
        make_batch_event(2, -1, 300),
        make_batch_event(3, 0, 1000),
    )
    (model,) = throughput.fit_batch_duration(log_df, test_from=CUTOFF).collect()
    assert model[1:] == pytest.approx((2, 1, 2.0, 0.01, 0.0, 8.0))


def test_comparison_treats_missing_tables_as_zero_and_includes_non_policy_tables_in_total(
    spark,
):
    sizes = [
        ("BEFORE", "A", 10),
        ("AFTER", "A", 4),
        ("BEFORE", "C", 5),
        ("AFTER", "C", 6),
    ]
    history_df = create_local_df(
        spark,
        [
            ("RUN", CUTOFF, "APP", phase, table, Decimal(size))
            for phase, table, size in sizes
        ],
        "run_id string, snapshot_timestamp timestamp_ntz, owner string, snapshot_phase string,"
        " parent_table string, size_mb decimal(12, 2)",
    )
    policy = Policy([Table("a", "M"), Table("b", "M")], owner="APP")
    comparison_df = snapshots.compare_snapshots(history_df, policy)
    actual_df = comparison_df.select("line_name", "freed_mb", "freed_pct")
    covered = [(line, 6, 60) for line in ("a", "M", "COVERED")]
    assert to_multiset(actual_df) == to_multiset(
        [*covered, ("b", 0, 0), ("ALL", 5, Decimal("33.3"))]
    )


@pytest.mark.parametrize("digits", [3, 13, 30])
def test_parses_logged_sizes_with_any_number_of_digits(log_of, digits):
    before = 8 * 10 ** (digits - 1)
    after = 2 * 10 ** (digits - 1)
    message = f"HWM 1->{after}, datafile {before}->{after}"
    log_df = log_of(make_event("A", 0, "RECLAIM_END", message=message))
    metrics = run_reports.extract_space_metrics(log_df).first()
    assert metrics[3:] == (float(after), float(before), float(after), Decimal("75.0"))
    sizes_df = log_df.selectExpr(
        "run_id", "'AFTER' AS snapshot_phase", "1024.00 AS size_mb"
    )
    summary = run_reports.final_summary(log_df, sizes_df, ["UNIT"]).first()
    assert summary.saved_gb == pytest.approx(before - after) and summary.reclaim_again
