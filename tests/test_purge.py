"""Tests for purge run output, logging and failure handling."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from ebbtide import (
    CORE_POLICY,
    PAYMENTS_POLICY,
    Link,
    Policy,
    PolicyError,
    PurgeSettings,
    SettingsError,
    Table,
    Warehouse,
    plan_purge,
    resume_purge,
    run_purge,
)
from ebbtide.jobs import purge, waves
from ebbtide.operators.frames import create_local_df
from ebbtide.operators.run_reports import error_events, run_register
from ebbtide.sources.scratch import get_shared_folder
from ebbtide.sources.warehouse import UnfinishedRunError
from tests.extracts import NEW, OLD
from tests.support import assert_same_rows, to_multiset, column, list_data_files

SETTINGS = PurgeSettings(date(2025, 7, 1))
BANK_STATEMENTS_POLICY = CORE_POLICY.for_units("BANK_STATEMENTS")


def collect_log_events(warehouse, condition="true"):
    return warehouse.log.read().filter(condition).orderBy("log_id").collect()


def assert_purged(warehouse, policy, settings=SETTINGS):
    expected = plan_purge(warehouse.source, policy, settings).results()
    for name in policy.names:
        assert_same_rows(warehouse.tables[name], expected[name])


def add_pre_publish_hook(monkeypatch, warehouse, hook):
    publish = warehouse.store.publish
    monkeypatch.setattr(
        warehouse.store, "publish", lambda version: (hook(version), publish(version))
    )


def test_full_run_publishes_tables_and_records_logs_and_metrics(
    spark, warehouse, monkeypatch
):
    publish_order = []
    scratch_before = get_shared_folder(spark).names()
    add_pre_publish_hook(
        monkeypatch, warehouse, lambda version: publish_order.append(version.table)
    )
    result = run_purge(warehouse, CORE_POLICY, SETTINGS)

    assert get_shared_folder(spark).names() == scratch_before
    assert_purged(warehouse, CORE_POLICY)
    assert all(
        publish_order.index(link.target) < publish_order.index(link.source)
        for link in CORE_POLICY.links
    )

    events = collect_log_events(warehouse)
    assert (events[0].operation, events[-1].operation) == ("RUN_START", "RUN_END")
    assert events[-1].status == "SUCCESS"
    reported_counts = [
        (CORE_POLICY.qualified(r.table_name), r.rows_deleted) for r in result.reports
    ]
    for unit in CORE_POLICY.units:
        unit_events = [
            (e.operation, e.table_name, e.rows_affected)
            for e in events
            if e.module == unit
        ]
        names = list(map(CORE_POLICY.qualified, CORE_POLICY.for_units(unit).names))
        unit_counts = [entry for entry in reported_counts if entry[0] in names]
        assert sorted(unit_events[: len(names)]) == sorted(
            ("PROGRESS", *entry) for entry in unit_counts
        )
        assert [
            e[1:] for e in unit_events[len(names) :] if e[0] == "DELETE"
        ] == unit_counts
    (report_name,) = (warehouse.records / "reports" / result.run_id).names()
    assert report_name.startswith("run-summary")
    assert column(purge.reconcile_runs(warehouse), "verdict") == ["MATCH"] * 9
    assert [e.module for e in events if e.status == "WARNING"] == ["AUDIT_LOGS"]
    (total,) = result.summary().filter("module IS NULL").collect()
    assert total.total_rows == sum(report.rows_deleted for report in result.reports) > 0

    runs_df = run_register(warehouse.log.read(), CORE_POLICY.units).drop(
        "run_id", "started_at"
    )
    assert runs_df.collect() == [
        (30, "ALL", "FULL", date(2025, 6, 1), False, "COMPLETE")
    ]
    phase_counts = (
        warehouse.snapshots.read().groupBy("run_id", "snapshot_phase").count()
    )
    assert to_multiset(phase_counts) == to_multiset(
        [(result.run_id, "BEFORE", 9), (result.run_id, "AFTER", 9)]
    )

    rerun = run_purge(warehouse, CORE_POLICY, SETTINGS)
    assert [report.rows_deleted for report in rerun.reports] == [0] * 9
    assert purge.unfinished_purges(warehouse) == []


@pytest.mark.parametrize("mode", ["FULL", "CLOB_ONLY", "CLOB_N_LOGS"])
def test_dry_run_writes_no_tables_and_matches_real_run_counts(warehouse, mode):
    policy = CORE_POLICY.for_units("AUDIT_LOGS", "BANK_STATEMENTS")
    settings = replace(SETTINGS, mode=mode)
    dry_run = run_purge(
        warehouse, policy, replace(settings, dry_run=True)
    ).require_success()
    assert not warehouse.store.root.exists()

    real_run = run_purge(warehouse, policy, settings).require_success()
    assert_purged(warehouse, policy, settings)
    counts_df = warehouse.log.read().filter(
        "status = 'SUCCESS' AND table_name IS NOT NULL"
    )
    predicted_counts, actual_counts = (
        to_multiset(
            counts_df.filter(f"operation {operator} 'DRY_RUN_COUNT'").select(
                "table_name", "rows_affected"
            )
        )
        for operator in ("=", "<>")
    )
    assert predicted_counts == actual_counts and len(actual_counts) == 4
    assert_same_rows(
        *(run.tables().selectExpr("inline(cleared)") for run in (dry_run, real_run))
    )


def test_column_names_are_case_insensitive(warehouse, tables):
    for name, df in tables.items():
        warehouse.source[name] = df.toDF(*map(str.upper, df.columns))
    settings = replace(SETTINGS, mode="CLOB_N_LOGS")
    run_purge(warehouse, CORE_POLICY, settings).require_success()
    for name, df in plan_purge(tables, CORE_POLICY, settings).results().items():
        assert_same_rows(warehouse.tables[name], df.toDF(*map(str.upper, df.columns)))


def test_payload_clearing_is_idempotent(warehouse):
    policy = CORE_POLICY.for_units("PAYMENTS")
    settings = replace(SETTINGS, mode="CLOB_ONLY")
    first, second = (
        run_purge(warehouse, policy, settings).reports[0].cleared for _ in range(2)
    )
    assert first[0]["changed_cells"] > 0
    assert second == [{**first[0], "changed_cells": 0, "bytes_freed": 0}]
    assert list(warehouse.store) == ["payment_audit"]


def test_nothing_is_written_if_settings_or_policy_are_invalid(warehouse):
    with pytest.raises(SettingsError):
        run_purge(warehouse, CORE_POLICY, replace(SETTINGS, depth="LOGS,INVOICES"))
    with pytest.raises(PolicyError, match="no such table"):
        run_purge(
            warehouse, PAYMENTS_POLICY, replace(SETTINGS, require_all_tables=True)
        )
    warehouse.source["file_dispatching"] = warehouse.source["directory_dispatching"]
    with pytest.raises(PolicyError, match="date_reception"):
        run_purge(warehouse, CORE_POLICY, SETTINGS)
    assert not warehouse.root.exists()


def test_failed_unit_is_unchanged_while_other_units_complete(warehouse):
    policy = CORE_POLICY.for_units("AUDIT_LOGS", "TECH_LOGS")
    warehouse.source["audit_trail"] = warehouse.source["audit_trail"].selectExpr(
        "* EXCEPT (detail)",
        "IF(audit_id >= 0, raise_error('unreadable block'), detail) AS detail",
    )
    result = run_purge(warehouse, policy, SETTINGS)

    assert result.failed_units == ["AUDIT_LOGS"]
    assert list(warehouse.store) == ["spec_trt_log"]
    (error,) = error_events(warehouse.log.read()).collect()
    assert error.module == "AUDIT_LOGS" and "unreadable block" in error.error_message
    assert collect_log_events(warehouse)[-1].status == "WARNING"
    with pytest.raises(RuntimeError, match="AUDIT_LOGS"):
        result.require_success()


def test_unit_violating_foreign_key_is_not_published(spark, tmp_path):
    source = {
        "batch": create_local_df(
            spark, [(1, OLD), (2, NEW)], "id long, at timestamp_ntz"
        ),
        "dispute": create_local_df(spark, [(1,), (99,)], "id long"),
    }
    policy = Policy(
        [Table("batch", "M", date_column="at"), Table("dispute", "M")],
        [Link("dispute", "batch", "id", kind="check_only")],
    )
    warehouse = Warehouse(spark, str(tmp_path), source)
    assert run_purge(warehouse, policy, SETTINGS).failed_units == ["M"]
    assert list(warehouse.store) == []
    (error,) = collect_log_events(warehouse, "status = 'ERROR'")
    assert "1 rows would lose their parent" in error.error_message

    source["dispute"] = source["dispute"].filter("id = 99")
    run_purge(warehouse, policy, SETTINGS).require_success()
    assert column(warehouse.tables["batch"], "id") == [2]


def test_missing_tables_are_skipped_with_a_warning(warehouse):
    for name in (
        "audit_trail",
        "directory_dispatching",
        "file_integration",
        "bulk_payment",
    ):
        del warehouse.source[name]
    result = run_purge(warehouse, CORE_POLICY, SETTINGS)

    assert list(warehouse.store) == ["spec_trt_log"]
    units_with_warnings = [
        event.module for event in collect_log_events(warehouse, "status = 'WARNING'")
    ]
    assert sorted(units_with_warnings) == [
        "AUDIT_LOGS",
        "BANK_STATEMENTS",
        "FILE_INTEGRATION",
        "PAYMENTS",
    ]
    assert result.verdict()[0] == "SUCCESS"


def test_snapshots_include_tables_outside_run_scope(warehouse):
    result = run_purge(warehouse, CORE_POLICY.for_units("TECH_LOGS"), SETTINGS)
    sizes = {row.table_name: row for row in result.space_by_component().collect()}
    assert sizes.keys() == {*CORE_POLICY.names, "COVERED", "ALL"}
    assert sizes["payment"].before_bytes == sizes["payment"].after_bytes > 0
    assert sizes["COVERED"].after_bytes == result.reports[0].file_bytes_after
    assert sizes["ALL"].after_bytes == sum(
        sizes[name].after_bytes for name in CORE_POLICY.names
    )


@pytest.mark.parametrize("stop", [KeyboardInterrupt, OSError])
@pytest.mark.parametrize("table", ["spec_trt_log", "file_dispatching"])
def test_interrupted_run_resumes_from_run_records(
    spark, warehouse, monkeypatch, stop, table
):
    policy = CORE_POLICY.for_units("TECH_LOGS", "BANK_STATEMENTS")

    def interrupt(version):
        if version.table == table:
            raise stop

    add_pre_publish_hook(monkeypatch, warehouse, interrupt)
    with pytest.raises(stop):
        run_purge(warehouse, policy, SETTINGS)

    restarted = Warehouse(spark, warehouse.root.uri, warehouse.source)
    first_attempt_tables = list(restarted.store)
    if table == "file_dispatching":
        with pytest.raises(UnfinishedRunError):
            run_purge(restarted, policy, SETTINGS)
        with pytest.raises(UnfinishedRunError):
            warehouse.remove_superseded()
    interrupted_unit = policy.table(table).unit
    for name in policy.for_units(interrupted_unit).names:
        assert_same_rows(restarted.tables[name], restarted.source[name])
    assert_purged(restarted, policy.for_units(*set(policy.units) - {interrupted_unit}))
    (run_id,) = purge.unfinished_purges(restarted)
    result = resume_purge(restarted, run_id)

    assert_purged(restarted, policy)
    attempts = {report.table_name: report.attempt for report in result.reports}
    assert attempts == {
        name: 1 if name in first_attempt_tables else 2 for name in policy.names
    }
    files = list_data_files(restarted.root)
    assert resume_purge(restarted, run_id).reports == result.reports
    assert list_data_files(restarted.root) == files
    events = collect_log_events(
        restarted, "status <> 'ERROR' AND operation <> 'PROGRESS'"
    )
    operations = [event.operation for event in events]
    assert operations == ["RUN_START", "DELETE", "DELETE", "DELETE", "RUN_END"]


def test_concurrently_published_rows_are_not_overwritten(warehouse, monkeypatch):
    store = warehouse.store
    stage_unit = waves.stage_unit
    concurrent_df = warehouse.source["file_dispatching"].limit(3)

    def stage_with_concurrent_publish(*args):
        store.publish(store.stage(store.current("file_dispatching"), concurrent_df))
        return stage_unit(*args)

    monkeypatch.setattr(waves, "stage_unit", stage_with_concurrent_publish)
    assert run_purge(warehouse, BANK_STATEMENTS_POLICY, SETTINGS).failed_units == [
        "BANK_STATEMENTS"
    ]
    assert (
        list(store) == ["file_dispatching"] and store["file_dispatching"].count() == 3
    )


def test_batched_purge_matches_unbatched_purge(warehouse):
    policy = CORE_POLICY.for_units("TECH_LOGS", "BANK_STATEMENTS")
    tech_logs_df = warehouse.source["spec_trt_log"]
    warehouse.source["spec_trt_log"] = tech_logs_df.union(tech_logs_df)
    for batches in (1, 2, "all"):
        settings = replace(SETTINGS, batch_size=7, batches=batches)
        run_purge(warehouse, policy, settings).require_success()

    assert_purged(warehouse, policy)
    events = collect_log_events(
        warehouse, "batch_number > 0 AND table_name = 'op.spec_trt_log'"
    )
    assert [event.batch_number for event in events] == [
        1,
        1,
        2,
        *range(1, len(events) - 2),
    ]
    assert len(events) > 4 and {event.rows_affected for event in events[:-1]} == {7}
    assert column(purge.reconcile_runs(warehouse), "verdict") == ["MATCH"] * 9


def test_batched_clearing_continues_from_previous_run(spark, tmp_path):
    source = {
        "order": create_local_df(
            spark, enumerate([OLD] * 4 + [NEW]), "id long, at timestamp_ntz"
        ),
        "scan": create_local_df(spark, enumerate("abcde"), "id long, image string"),
    }
    policy = Policy(
        [Table("order", "M", date_column="at", unique_keys="id"), Table("scan", "M")],
        [Link("scan", "order", "id")],
        payload_names="image",
    )
    warehouse = Warehouse(spark, str(tmp_path), source)
    for remaining_payloads in ("cde", "e"):
        run_purge(warehouse, policy, replace(SETTINGS, mode="CLOB_ONLY", batch_size=2))
        assert (
            "".join(sorted(column(warehouse.tables["scan"], "image")))
            == remaining_payloads
        )


def test_write_with_missing_row_is_not_published(warehouse, monkeypatch):
    stage = warehouse.store.stage
    policy = CORE_POLICY.for_units("TECH_LOGS")
    monkeypatch.setattr(
        warehouse.store, "stage", lambda base, df: stage(base, df.offset(1))
    )
    assert run_purge(warehouse, policy, SETTINGS).failed_units == ["TECH_LOGS"]
    assert list(warehouse.store) == []
    assert [
        e.error_code for e in collect_log_events(warehouse, "status = 'ERROR'")
    ] == ["VerificationError"]


def test_reconciliation_detects_missing_log_events(warehouse, monkeypatch):
    monkeypatch.setattr(warehouse.log, "write", lambda events: True)
    run_purge(warehouse, CORE_POLICY.for_units("TECH_LOGS"), SETTINGS)
    assert column(purge.reconcile_runs(warehouse), "verdict") == ["NO_TOTAL"]


def test_payments_plan_requires_only_row_selection_columns(spark):
    policy = PAYMENTS_POLICY.for_units("PAYMENTS")
    tables = {}
    cascade_policy = replace(
        policy, links=[link for link in policy.links if link.kind == "cascade"]
    )
    for name in policy.names:
        columns = cascade_policy.deciding_columns(name)
        schema = ", ".join(
            f"{col_name} {'date' if 'date' in col_name else 'long'}"
            for col_name in columns
        )
        tables[name] = create_local_df(spark, [], schema)
    (unit,) = plan_purge(tables, policy, SETTINGS).units
    assert len(unit.changed) == 21 and unit.links == list(cascade_policy.links)
    assert "transmission_execution_audit.import_audit_id" in unit.gaps


def test_detects_payload_columns_by_data_type(spark, warehouse):
    column_metadata = [
        ("JOB_NAME", "NCLOB"),
        ("DTLOG", "BLOB"),
        ("DETAIL", "VARCHAR2"),
        None,
    ]
    column_list_ddl = (
        "column_list array<struct<column_name: string, data_type: string>>"
    )
    dictionary_df = create_local_df(
        spark,
        [("OP.SPEC_TRT_LOG", column_metadata)],
        f"qualified_name string, {column_list_ddl}",
    )
    policy = replace(CORE_POLICY.for_units("TECH_LOGS"), payload_names=())
    settings = replace(SETTINGS, mode="CLOB_ONLY")
    run_purge(warehouse, policy, settings, dictionary=dictionary_df).require_success()
    assert_purged(
        warehouse, policy.with_payloads({"spec_trt_log": ["job_name"]}), settings
    )
    (event,) = collect_log_events(warehouse, "operation = 'CLOB_CLEAR'")
    assert event.message == "Payload columns: job_name" and event.rows_affected > 0


def test_run_succeeds_when_log_and_snapshots_are_unwritable(warehouse, caplog):
    warehouse.log.folder.create(b"not a folder")
    (warehouse.root / "history").create(b"not a folder")
    policy = CORE_POLICY.for_units("TECH_LOGS")
    run_purge(warehouse, policy, SETTINGS).require_success()
    assert_purged(warehouse, policy)
    assert "could not write to the run log" in caplog.text
    assert "could not store the size snapshot" in caplog.text
