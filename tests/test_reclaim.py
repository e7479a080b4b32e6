"""Tests for compaction, recovery from interrupted compaction, and vacuuming old versions."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from unittest.mock import Mock

import pytest

from ebbtide import (
    CORE_POLICY,
    Policy,
    PurgeSettings,
    Table,
    Warehouse,
    run_maintenance,
    run_purge,
)
from ebbtide.jobs.erasure import vacuum_superseded_versions
from ebbtide.jobs.maintenance import retake_after_snapshot
from ebbtide.jobs.moves import VerificationError
from ebbtide.jobs.reclaim import reclaim
from ebbtide.jobs.recovery import ReclaimRecord, recover_reclaim, unfinished_reclaims
from ebbtide.operators.run_reports import extract_space_metrics
from ebbtide.operators.run_timeline import phase_durations
from ebbtide.operators.snapshots import compare_snapshots
from ebbtide.plans.settings import SizeMeasure, SettingsError
from tests.support import assert_same_rows, to_multiset, column, list_data_files

SETTINGS = PurgeSettings(date(2025, 7, 1))
TECH_LOGS = CORE_POLICY.for_units("TECH_LOGS")


@pytest.mark.parametrize("files_before", [1, 48])
def test_compacts_files_to_near_target_size(spark, tmp_path, files_before):
    df = spark.range(0, 48_000, 1, files_before).selectExpr(
        "id", "sha2(STRING(id), 256) AS body"
    )
    df.write.parquet(str(tmp_path / "in"))
    warehouse = Warehouse(
        spark, str(tmp_path), {"t": spark.read.parquet(str(tmp_path / "in"))}
    )
    size_before = sum(path.stat().st_size for path in list_data_files(tmp_path / "in"))
    target_bytes = size_before // 4 + 1
    (report,) = reclaim(
        warehouse, Policy([Table("t", "M")]), target_bytes
    ).tables.collect()

    sizes = [path.stat().st_size for path in list_data_files(warehouse.store.root)]
    assert all(0.5 * target_bytes < size < 1.6 * target_bytes for size in sizes)
    assert (report.files_before, report.file_bytes_before) == (
        files_before,
        size_before,
    )
    assert (report.files_after, report.file_bytes_after) == (len(sizes), sum(sizes))
    assert_same_rows(warehouse.tables["t"], df)


def test_reclaim_reuses_last_purge_run_id_once_and_preserves_before_snapshot(warehouse):
    purge_result = run_purge(warehouse, TECH_LOGS, SETTINGS)
    before_rows = to_multiset(
        warehouse.snapshots.read().filter("snapshot_phase = 'BEFORE'")
    )
    first_reclaim = reclaim(warehouse, TECH_LOGS)
    assert first_reclaim.run_id == purge_result.run_id
    assert (
        to_multiset(warehouse.snapshots.read().filter("snapshot_phase = 'BEFORE'"))
        == before_rows
    )
    after_df = warehouse.snapshots.read().filter("snapshot_phase = 'AFTER'")
    assert after_df.count() == before_rows.total()
    reclaimed_df = after_df.filter("parent_table = 'spec_trt_log'")
    assert column(reclaimed_df, "size_bytes") == column(
        first_reclaim.tables, "file_bytes_after"
    )

    log_df = warehouse.log.read()
    assert phase_durations(log_df).count() == 4
    assert None not in extract_space_metrics(log_df).first()
    assert reclaim(warehouse, TECH_LOGS).run_id != purge_result.run_id
    assert warehouse.snapshots.read().count() == 4 * len(CORE_POLICY.names)
    assert unfinished_reclaims(warehouse) == []


def test_rewrite_that_fails_verification_is_not_published(warehouse, monkeypatch):
    original_stage = warehouse.store.stage

    def stage_with_nulls_filled(base, df, **options):
        return original_stage(base, df.fillna({"detail": ""}), **options)

    monkeypatch.setattr(warehouse.store, "stage", stage_with_nulls_filled)
    with pytest.raises(VerificationError, match="spec_trt_log"):
        reclaim(warehouse, TECH_LOGS)

    assert list(warehouse.store) == []
    assert column(
        warehouse.log.read().filter("operation = 'RECLAIM_END'"), "status"
    ) == ["ERROR"]
    (reclaim_id,) = unfinished_reclaims(warehouse)
    assert column(recover_reclaim(warehouse, reclaim_id), "diagnosis") == ["HEALTHY"]
    assert unfinished_reclaims(warehouse) == []


def test_recovery_restores_recoverable_tables_and_reports_failures(spark, tmp_path):
    full_df = spark.range(10).union(spark.range(2))
    low_df = full_df.filter("id < 4")
    high_df = full_df.filter("id >= 4")
    # Table name -> (source rows, scratch rows, expected diagnosis, expected restored row count).
    cases = {
        "healthy": (full_df, low_df, "HEALTHY", 0),
        "stranded": (None, full_df, "STRANDED", 12),
        "copying": (low_df, full_df, "HALF_MOVED", 6),
        "moving": (low_df, high_df, "HALF_MOVED", 6),
        "diverged": (spark.range(99, 100), full_df, "DIVERGED", 0),
        "lost": (low_df, low_df, "LOST", 0),
        "gone": (None, None, "LOST", 0),
        "purged_since": (full_df, full_df, "SUPERSEDED", 0),
    }
    source_tables = {name: df for name, (df, *_) in cases.items() if df is not None}
    warehouse = Warehouse(spark, str(tmp_path), source_tables)
    scratch_paths = {name: str(tmp_path / "scratch" / name) for name in cases}
    record = ReclaimRecord.take(
        warehouse, "RUN", dict.fromkeys(cases, full_df), scratch_paths
    )
    for name, (_, df, *_) in cases.items():
        if df is not None:
            df.coalesce(1).write.parquet(scratch_paths[name])
    warehouse.store.publish(
        warehouse.store.stage(warehouse.store.current("purged_since"), high_df)
    )

    report_df = recover_reclaim(warehouse, record.reclaim_id)
    actual_df = report_df.select("table_name", "diagnosis", "rows_restored")
    assert to_multiset(actual_df) == to_multiset(
        (name, *case[2:]) for name, case in cases.items()
    )
    assert list(warehouse.store) == ["copying", "moving", "purged_since", "stranded"]
    for name in warehouse.store:
        assert_same_rows(
            warehouse.tables[name], high_df if name == "purged_since" else full_df
        )
    assert warehouse.log.read().filter("status = 'ERROR'").count() == 3
    assert unfinished_reclaims(warehouse) == [record.reclaim_id]
    assert set(
        column(recover_reclaim(warehouse, record.reclaim_id), "rows_restored")
    ) == {0}


def test_recovery_restores_missing_table_data_from_interrupted_reclaim(
    warehouse, monkeypatch
):
    store = warehouse.store
    source_df = warehouse.source["spec_trt_log"]
    warehouse.adopt("spec_trt_log")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, "publish", Mock(side_effect=KeyboardInterrupt))
        reclaim(warehouse, TECH_LOGS)

    monkeypatch.setattr(store, "surviving_folders", lambda version: [])
    (report,) = recover_reclaim(warehouse, *unfinished_reclaims(warehouse)).collect()
    assert (report.diagnosis, report.rows_restored) == ("STRANDED", source_df.count())
    assert store.current("spec_trt_log").number == 2
    assert_same_rows(warehouse.tables["spec_trt_log"], source_df)


def test_maintenance_dry_run_logs_report_and_skips_reclaim(warehouse, caplog):
    caplog.set_level("INFO", "ebbtide")
    result = run_maintenance(warehouse, TECH_LOGS, replace(SETTINGS, dry_run=True))
    assert result.reclaim is None and not warehouse.store.root.exists()
    assert result.summary().first().reclaim_run_id is None
    assert (
        "Purge finished with 0 rows deleted" in caplog.text
        and "TECH_LOGS" in caplog.text
    )


def test_vacuum_preserves_source_and_files_from_other_processes(
    spark, warehouse, awkward_dir
):
    run_purge(warehouse, TECH_LOGS, replace(SETTINGS, retention_days=365))
    existing_files = list_data_files(awkward_dir) | list_data_files(
        warehouse.store.root
    )

    reopened = Warehouse(spark, warehouse.root.uri, warehouse.source)
    result = run_maintenance(reopened, TECH_LOGS, SETTINGS, erase=True)

    v1_folders, v2_folders = (
        reopened.store.published("spec_trt_log", n).folders for n in (1, 2)
    )
    assert tuple(entry.folder for entry in result.erased) == v2_folders
    assert tuple(entry.folder for entry in reopened.store.leftovers()) == v1_folders
    assert all(path.exists() for path in existing_files)
    assert reopened.tables["spec_trt_log"].count() == result.purge.reports[0].rows_after
    summary = result.summary().first()
    assert summary.purge_run_id == summary.reclaim_run_id == result.purge.run_id


def test_retake_after_snapshot_is_idempotent(warehouse):
    assert retake_after_snapshot(warehouse, TECH_LOGS) is None
    run_id = run_purge(warehouse, TECH_LOGS, SETTINGS).run_id
    sizes = to_multiset(
        warehouse.snapshots.read().select("snapshot_phase", "size_bytes")
    )
    for _ in range(2):
        refresh = retake_after_snapshot(warehouse, TECH_LOGS)
    assert refresh.run_id == run_id and refresh.comparison.count() == 4
    assert (
        to_multiset(warehouse.snapshots.read().select("snapshot_phase", "size_bytes"))
        == sizes
    )
    before_ids = range(1, 10)
    after_ids = range(28, 37)
    assert sorted(column(warehouse.snapshots.read(), "snapshot_id")) == [
        *before_ids,
        *after_ids,
    ]


def test_vacuum_removes_purged_rows_from_all_store_files(spark, warehouse):
    warehouse.adopt("spec_trt_log")
    (purge_report,) = run_purge(warehouse, TECH_LOGS, SETTINGS).reports
    other_process = Warehouse(spark, warehouse.root.uri)
    noop_report = vacuum_superseded_versions(other_process, TECH_LOGS.names).first()
    stored_row_count = purge_report.rows_before + purge_report.rows_after
    assert noop_report[1:] == (
        purge_report.rows_after,
        stored_row_count,
        0,
        0,
        0,
        False,
    )

    report, rerun_report = (
        vacuum_superseded_versions(warehouse, TECH_LOGS.names).first() for _ in range(2)
    )
    assert report.stored_rows == report.row_count and report.file_bytes_erased > 0
    assert report.is_erased and rerun_report.file_bytes_erased == 0
    remaining_df = spark.read.parquet(*map(str, list_data_files(warehouse.store.root)))
    assert remaining_df.filter("dtlog < '2025-06-01'").isEmpty()
    assert warehouse.source["spec_trt_log"].count() == purge_report.rows_before


def test_mismatched_size_measures_are_rejected_on_write_and_compare(warehouse):
    run_purge(warehouse, TECH_LOGS, SETTINGS)
    with pytest.raises(
        SettingsError, match="FILE_BYTES before with LOGICAL_BYTES after"
    ):
        retake_after_snapshot(warehouse, TECH_LOGS, measure=SizeMeasure.LOGICAL_BYTES)
    history_df = warehouse.snapshots.read()
    assert set(column(history_df, "size_measure")) == {"FILE_BYTES"}
    mismatched_df = history_df.withColumn("size_measure", history_df.snapshot_phase)
    with pytest.raises(Exception, match="unlike measures"):
        compare_snapshots(mismatched_df, TECH_LOGS).collect()
