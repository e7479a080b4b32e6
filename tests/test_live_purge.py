"""Tests for purging a database in place, using SQLite as the test database."""

from __future__ import annotations

import sqlite3
from contextlib import closing
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from threading import Event

import pytest
from pyspark.sql.types import StringType

from ebbtide import CORE_POLICY, PurgeSettings, plan_purge
from ebbtide.cli import SUCCEEDED, main
from ebbtide.jobs.live_purge import purge_database
from ebbtide.operators.throughput import batch_size_throughput
from ebbtide.sources.database import ROW_ID_COLUMN, Database
from tests.extracts import NEW
from tests.support import to_multiset, list_data_files, get_executed_plan

SETTINGS = PurgeSettings(date(2025, 7, 1))
STATEMENTS = CORE_POLICY.for_units("BANK_STATEMENTS")


def to_database_rows(rows):
    def to_database_value(value):
        if isinstance(value, datetime):
            return value.isoformat(" ", "microseconds")
        return str(value) if isinstance(value, Decimal) else value

    return [tuple(map(to_database_value, row)) for row in rows]


def execute(database, sql, *parameters):
    with closing(database.connect()) as connection, connection:
        return connection.execute(sql, parameters).fetchall()


@pytest.fixture
def database(tables, tmp_path):
    path = str(tmp_path / "payments.db")

    def connect():
        sqlite3.register_adapter(
            datetime, lambda value: value.isoformat(" ", "microseconds")
        )
        return sqlite3.connect(path, timeout=60, isolation_level="IMMEDIATE")

    with closing(connect()) as connection, connection:
        for name, df in tables.items():
            connection.execute(f"CREATE TABLE {name} ({', '.join(df.columns)})")
            insert_sql = (
                f"INSERT INTO {name} VALUES ({', '.join('?' * len(df.columns))})"
            )
            connection.executemany(insert_sql, to_database_rows(df.collect()))
    return Database(connect, placeholder="?{}", readers=3, writers=2)


@pytest.fixture
def purge(warehouse, database, tables):
    schemas = {name: df.schema for name, df in tables.items()}

    def run(policy, settings=SETTINGS, database=database, **options):
        return purge_database(
            warehouse, database, schemas, policy, settings, 7, **options
        )

    return run


def assert_database_matches(database, expected):
    for name, df in expected.items():
        assert to_multiset(execute(database, f"SELECT * FROM {name}")) == to_multiset(
            to_database_rows(df.collect())
        )


@pytest.mark.parametrize(
    "changes",
    [{}, {"mode": "CLOB_N_LOGS", "depth": "PAYMENTS", "protect_shared": True}],
    ids=["delete", "hybrid"],
)
def test_purged_database_matches_purge_plan(
    purge, database, warehouse, tables, changes
):
    settings = replace(SETTINGS, **changes)
    purge(CORE_POLICY, settings).require_success()
    assert_database_matches(
        database, plan_purge(tables, CORE_POLICY, settings).results()
    )
    assert not list_data_files(warehouse.records)


def test_purges_large_table_in_waves_and_logs_every_commit(
    purge, database, warehouse, tables, monkeypatch
):
    monkeypatch.setattr("ebbtide.sources.database.COMMITS_PER_TASK", 2)
    policy = CORE_POLICY.for_units("TECH_LOGS")
    (report,) = purge(policy).require_success().reports
    assert_database_matches(database, plan_purge(tables, policy, SETTINGS).results())

    batches = (
        warehouse.log.read().filter("operation = 'DELETE'").orderBy("log_id").collect()
    )
    assert [batch.batch_number for batch in batches] == list(range(1, len(batches) + 1))
    assert max(batch.rows_affected for batch in batches) == 7
    assert len(list_data_files(warehouse.log.folder)) > 3
    (throughput,) = batch_size_throughput(warehouse.log.read()).collect()
    assert (throughput.batch_size, throughput.total_rows) == (7, report.rows_expired)


def test_waves_contain_sorted_id_ranges_without_extra_shuffle(spark, database):
    row_ids_df = spark.range(0, 4000, 1, 3).selectExpr(
        f"id * 7 % 4000 AS {ROW_ID_COLUMN}"
    )
    ids_by_partition = {}
    for wave_index, wave in enumerate(
        database.waves(row_ids_df, 4000, rows_per_commit=7)
    ):
        plan = get_executed_plan(wave)
        assert "Exchange" not in plan and "Sort" not in plan
        for partition, row_id in wave.selectExpr(
            "spark_partition_id()", ROW_ID_COLUMN
        ).collect():
            ids_by_partition.setdefault((wave_index, partition), []).append(row_id)
    assert set(ids_by_partition) == {
        (wave, partition) for wave in range(3) for partition in range(database.writers)
    }
    assert [
        row_id for ids in sorted(ids_by_partition.values()) for row_id in ids
    ] == list(range(4000))


def test_prepares_next_table_waves_during_database_writes(
    purge, database, tables, monkeypatch
):
    waves = Database.waves
    change_rows = Database.change_rows
    prepared_waves = []
    both_prepared = Event()
    wait_results = []

    def record_waves(self, *args):
        prepared_waves.append(table_waves := waves(self, *args))
        if len(prepared_waves) == 2:
            both_prepared.set()
        return table_waves

    def wait_then_change_rows(self, *args):
        wait_results.append(both_prepared.wait(60))
        return change_rows(self, *args)

    monkeypatch.setattr(Database, "waves", record_waves)
    monkeypatch.setattr(Database, "change_rows", wait_then_change_rows)
    purge(STATEMENTS).require_success()

    assert wait_results == [True, True]
    assert_database_matches(
        database, plan_purge(tables, STATEMENTS, SETTINGS).results()
    )


def test_supports_string_row_ids_and_table_name_mapping(purge, database, tables):
    execute(database, "ALTER TABLE directory_dispatching RENAME TO pieces")
    custom_database = replace(
        database,
        row_id="hex(rowid)",
        row_id_type=StringType(),
        split_by="rowid % 5",
        table_names={"directory_dispatching": "main.pieces"},
    )
    purge(STATEMENTS, database=custom_database).require_success()
    execute(database, "ALTER TABLE pieces RENAME TO directory_dispatching")
    assert_database_matches(
        database, plan_purge(tables, STATEMENTS, SETTINGS).results()
    )


def test_cli_loads_database_from_import_path(
    spark, database, tables, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setitem(globals(), "CHOSEN", database)
    location_args = (
        "--warehouse",
        str(tmp_path),
        "--source",
        awkward_dir,
        "--connect",
        f"{__name__}:CHOSEN",
    )
    purge_args = "--as-of", "2025-07-01", "--depth", "BANK_STATEMENTS"
    assert main(["purge-database", *location_args, *purge_args], spark) == SUCCEEDED
    assert_database_matches(
        database, plan_purge(tables, STATEMENTS, SETTINGS).results()
    )


def test_dry_run_leaves_database_unchanged(purge, database, tables):
    result = purge(STATEMENTS, replace(SETTINGS, dry_run=True))
    assert all(report.rows_expired for report in result.reports)
    assert_database_matches(database, tables)


def test_respects_concurrent_application_writes(purge, database, monkeypatch):
    (updated_file_id,), (file_id_with_new_child,) = execute(
        database,
        """SELECT DISTINCT file_dispatching_id
        FROM file_dispatching JOIN directory_dispatching USING (file_dispatching_id)
        WHERE date_reception < '2025-06' LIMIT 2""",
    )
    file_filter = "WHERE file_dispatching_id = ?"
    child_rows = execute(
        database, f"SELECT * FROM directory_dispatching {file_filter}", updated_file_id
    )
    change_rows = Database.change_rows

    def inject_concurrent_write(self, row_ids, statement, *args):
        if statement.startswith("DELETE FROM directory_dispatching"):
            execute(
                self,
                f"UPDATE file_dispatching SET date_reception = ? {file_filter}",
                NEW,
                updated_file_id,
            )
        else:
            execute(
                self,
                "INSERT INTO directory_dispatching VALUES (999, ?, '', '')",
                file_id_with_new_child,
            )
        return change_rows(self, row_ids, statement, *args)

    monkeypatch.setattr(Database, "change_rows", inject_concurrent_write)
    file_report = purge(STATEMENTS).require_success().reports[-1]

    assert file_report.rows_deleted == file_report.rows_expired - 2
    assert (
        execute(
            database,
            f"SELECT * FROM directory_dispatching {file_filter}",
            updated_file_id,
        )
        == child_rows
    )
    assert execute(
        database,
        f"SELECT 1 FROM file_dispatching {file_filter}",
        file_id_with_new_child,
    )


def count_logged_deletions(warehouse):
    deletions = warehouse.log.read().filter("operation = 'DELETE'")
    return deletions.selectExpr("sum(rows_affected)").first()[0]


def test_counts_rows_deleted_by_lost_task_attempt(purge, warehouse, monkeypatch):
    change_rows = Database.change_rows

    def simulate_task_retry(self, row_ids, *args):
        change_rows(self, row_ids.limit(10), *args)
        return change_rows(self, row_ids, *args)

    monkeypatch.setattr(Database, "change_rows", simulate_task_retry)
    (report,) = purge(CORE_POLICY.for_units("TECH_LOGS")).require_success().reports
    assert (
        count_logged_deletions(warehouse)
        == report.rows_deleted
        == report.rows_expired
        > 10
    )


def test_resumes_failed_run_after_child_rows_are_deleted(
    purge, database, warehouse, tables, monkeypatch
):
    change_rows = Database.change_rows

    def fail_on_parent_delete(self, row_ids, statement, *args):
        if statement.startswith("DELETE FROM file_dispatching"):
            raise ConnectionError
        return change_rows(self, row_ids, statement, *args)

    with monkeypatch.context() as patch:
        patch.setattr(Database, "change_rows", fail_on_parent_delete)
        failed_run = purge(STATEMENTS)
    assert failed_run.failed_units == ["BANK_STATEMENTS"]

    purge(STATEMENTS, run_id=failed_run.run_id).require_success()
    assert_database_matches(
        database, plan_purge(tables, STATEMENTS, SETTINGS).results()
    )
    remaining_count = sum(
        len(execute(database, f"SELECT 1 FROM {name}")) for name in STATEMENTS.names
    )
    initial_count = sum(tables[name].count() for name in STATEMENTS.names)
    assert count_logged_deletions(warehouse) == initial_count - remaining_count
