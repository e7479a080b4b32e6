"""End-to-end CLI tests, from argument parsing to stored results."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from ebbtide import CORE_POLICY, Warehouse
from ebbtide.cli import REFUSED, SUCCEEDED, main
from ebbtide.concurrency import map_concurrently
from ebbtide.queries.keys import STRANDED_ROWS_SQL
from ebbtide.reports import REPORTS
from tests.support import assert_matches_sql, assert_same_rows

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    location_args = ["--warehouse", str(tmp_path / "w"), "--source", awkward_dir]
    default_args = ["--as-of", "2025-07-01", *location_args]
    return lambda command, *options: main(
        [command, *default_args, *map(str, options)], spark
    )


@pytest.fixture
def stored(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "w"))


def test_maintenance_commands_run_end_to_end(run, stored, tmp_path, capsys):
    common_args = (
        "--settings",
        EXAMPLES_DIR / "monthly_purge.conf",
        "--units",
        "tech_logs",
    )
    commands = [
        ["profile"],
        ["layout", "--by", "week"],
        ["purge", "--retention-days", 30, "--reclaim", "--erase"],
        ["reclaim"],
        ["resume"],
        ["recover"],
        ["snapshot"],
        ["monitor", "states"],
        ["export-log", "--output", tmp_path / "text"],
    ]
    assert [run(*command, *common_args) for command in commands] == [SUCCEEDED] * len(
        commands
    )
    assert list(stored.store) == ["spec_trt_log"]
    assert stored.tables["spec_trt_log"].filter("dtlog < '2025-06-01'").isEmpty()
    assert "DONE" in capsys.readouterr().out
    assert "cutoff=2025-06-01" in "".join(
        map(Path.read_text, (tmp_path / "text").glob("part-*"))
    )


def test_batched_archive_and_restore_round_trip(run, stored, tables):
    purge_command = "purge", "--archive", "--batch-size", 9, "--batches", "all"
    commands = [purge_command, ["restore", "--retention-days", 50_000], ["quarantine"]]
    assert [run(*command, "--units", "tech_logs") for command in commands] == [
        SUCCEEDED
    ] * 3
    # One version for each of the three purge waves, and one for the restore.
    assert stored.store.current("spec_trt_log").number == 4
    assert_same_rows(stored.tables["spec_trt_log"], tables["spec_trt_log"])


def test_loads_policy_from_file(run, stored):
    assert run("purge", "--policy", EXAMPLES_DIR / "orders_policy.toml") == SUCCEEDED
    assert list(stored.store) == ["lineitem", "orders"]


@pytest.mark.parametrize(
    "options",
    [
        ("--depth", "NONE"),
        ("--retention-days", "1.5"),
        ("--policy", "none.json"),
        ("--units", "none"),
        ("--source", "/no/such/folder"),
        ("--erase",),
    ],
)
def test_rejects_invalid_options_before_writing(run, stored, capsys, options):
    assert run("purge", *options) == REFUSED
    assert "ebbtide:" in capsys.readouterr().err and not stored.root.exists()


def test_all_reports_run_on_imported_history(spark, run, tmp_path):
    assert run("import-history") == SUCCEEDED

    def count_report_rows(name):
        units = (
            CORE_POLICY.units
            if name in ("unit-durations", "register")
            else ["BANK_STATEMENTS"]
        )
        assert (
            run("report", name, "--output", tmp_path / name, "--units", *units)
            == SUCCEEDED
        )
        return spark.read.parquet(str(tmp_path / name)).count()

    counts = map_concurrently(spark, count_report_rows, REPORTS)
    native_run_reports = {"leftovers", "logged-counts", "space-by-component"}
    assert {name for name, count in counts.items() if not count} == {
        *native_run_reports,
        "stranded-rows",
    }


def test_finds_orphaned_rows_using_data_dictionary(spark, run, sample_dir, tmp_path):
    draft_policy = CORE_POLICY.only(
        ["bulk_payment", "file_dispatching"]
    ).including_childless()
    (tmp_path / "draft.json").write_text(json.dumps(draft_policy.to_dict()))
    options = "--source", sample_dir, "--policy", tmp_path / "draft.json"
    assert (
        run("report", "stranded-rows", *options, "--output", tmp_path / "out")
        == SUCCEEDED
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), sample_dir, STRANDED_ROWS_SQL
    )


def test_filter_arrivals_appends_to_source_rows(run, stored, tables, awkward_dir):
    inbox_args = "--inbox", f"{awkward_dir}/payment.parquet"
    assert (
        run("filter-arrivals", "payment", *inbox_args, "--day-column", "created_at")
        == SUCCEEDED
    )
    source_count = tables["payment"].count()
    assert source_count < stored.tables["payment"].count() < 2 * source_count


def test_filter_arrivals_drops_children_of_purged_parents(run, stored, sample_dir):
    source_args = ("--source", sample_dir)
    inbox_args = ("--inbox", f"{sample_dir}/payment_audit.parquet")
    assert run("purge", *source_args, "--units", "payments") == SUCCEEDED
    retained_df = stored.tables["payment_audit"]
    command = (
        "filter-arrivals",
        "payment_audit",
        *source_args,
        *inbox_args,
        "--day-column",
        "audit_date",
    )
    assert [run(*command), run(*command)] == [SUCCEEDED] * 2
    assert_same_rows(stored.tables["payment_audit"], retained_df.union(retained_df))
