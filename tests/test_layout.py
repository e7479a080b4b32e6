"""Tests that clustering preserves rows and lets a purge avoid rewriting most files."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from ebbtide import (
    Cascade,
    Link,
    Policy,
    PurgeSettings,
    Table,
    Warehouse,
    plan_purge,
    run_purge,
)
from ebbtide.jobs.layout import cluster_for_purge
from ebbtide.jobs.reclaim import reclaim
from ebbtide.jobs.recovery import recover_reclaim
from ebbtide.jobs.rewrite import write_retained
from ebbtide.operators.file_map import file_layout
from ebbtide.sources.layout import TableLayout, PartitionStrategy
from ebbtide.sources.store import part_name
from tests.support import (
    assert_same_rows,
    column,
    list_data_files,
    get_executed_plan,
    session_settings,
)

POLICY = Policy(
    [Table("day", "M", date_column="dated"), Table("entry", "M"), Table("absent", "M")],
    [Link("entry", "day", "day_id"), Link("absent", "day", "day_id")],
    payload_names="body",
)
EXISTING_TABLES_POLICY = POLICY.only(["day", "entry"])
MID_MARCH = date(2025, 3, 15)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Return Parquet-backed tables of 181 days (one with a null date) and 40 entries per day."""
    data_dir = tmp_path_factory.mktemp("days")
    date_expr = "date_add(DATE '2025-01-01', INT(nullif(id, 180))) AS dated"
    body_expr = "sha2(STRING(id), 256) AS body"
    tables = {
        "day": spark.range(0, 181, 1, 2).selectExpr(
            "id AS day_id", date_expr, body_expr
        ),
        "entry": spark.range(0, 7200, 1, 2).selectExpr(
            "nullif(id DIV 40, 7) AS day_id", body_expr
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / name))
    return {name: spark.read.parquet(str(data_dir / name)) for name in tables}


@pytest.fixture
def laid_out(spark, source, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), source)
    report_df = cluster_for_purge(warehouse, POLICY, target_file_bytes=80_000)
    assert column(report_df, "outcome") == ["LAID_OUT", "LAID_OUT", "MISSING"]
    return warehouse


def test_clustering_preserves_rows_and_is_idempotent(laid_out, source):
    store = laid_out.store
    files = list_data_files(laid_out.store.root)
    assert (
        column(cluster_for_purge(laid_out, EXISTING_TABLES_POLICY), "outcome")
        == ["UNCHANGED"] * 2
    )
    assert list_data_files(store.root) == files
    february_df = store.read(store.current("day"), parts=["2025-02"])
    assert (february_df.count(), len(february_df.inputFiles())) == (28, 1)

    file_stats = file_layout(
        laid_out.read(EXISTING_TABLES_POLICY.names), EXISTING_TABLES_POLICY, MID_MARCH
    ).collect()
    assert sorted(row.file_bytes for row in file_stats) == sorted(
        path.stat().st_size for path in files
    )
    assert sum(row.expired_rows for row in file_stats) == 73 + 72 * 40
    for name, df in source.items():
        assert_same_rows(store[name], df)


def test_reclaim_compacts_fragmented_partitions_and_reports_table_totals(
    laid_out, source
):
    store = laid_out.store
    base_version = laid_out.store.current("day")
    late_df = source["day"].filter("month(dated) = 2")
    store.publish(
        store.stage(base_version, late_df.repartition(5)).including(
            base_version.folders
        )
    )
    report = {row.table_name: row for row in reclaim(laid_out, POLICY).tables.collect()}

    assert (report["day"].row_count, report["day"].files_after) == (209, 7)
    assert (report["entry"].row_count, report["entry"].logical_bytes) == (
        7200,
        7200 * 72 - 40 * 8,
    )
    assert set(
        map(part_name, set(store.current("day").folders) - set(base_version.folders))
    ) == {"2025-02"}
    assert_same_rows(store["day"], source["day"].union(late_df))
    assert_same_rows(store["entry"], source["entry"])
    (reclaim_id,) = (laid_out.records / "reclaims").names()
    recovery_df = recover_reclaim(laid_out, reclaim_id).select(
        "diagnosis", "rows_found"
    )
    assert sorted(recovery_df.collect()) == [("HEALTHY", 209), ("HEALTHY", 7200)]


def test_outlier_key_does_not_skew_range_partitions(spark, source, tmp_path):
    entries_df = source["entry"].union(spark.sql("SELECT 9000000000000000000, 'far'"))
    warehouse = Warehouse(spark, str(tmp_path), {**source, "entry": entries_df})
    cluster_for_purge(warehouse, EXISTING_TABLES_POLICY, target_file_bytes=20_000)
    layout = warehouse.store.current("entry").layout
    partition_sizes = Counter(
        warehouse.store["entry"].selectExpr(layout.part).collect()
    ).values()
    assert len(partition_sizes) > 20 and max(partition_sizes) < 1.5 * 7200 / len(
        partition_sizes
    )


@pytest.mark.parametrize(("mode", "months_written"), [("FULL", 1), ("CLOB_ONLY", 3)])
def test_purge_rewrites_only_changed_partitions(laid_out, source, mode, months_written):
    store = laid_out.store
    settings = PurgeSettings(MID_MARCH, retention_days=0, mode=mode)
    before = {name: set(store.current(name).folders) for name in source}
    run_purge(laid_out, EXISTING_TABLES_POLICY, settings).require_success()
    after = {name: set(store.current(name).folders) for name in source}

    for name, expected_df in (
        plan_purge(source, EXISTING_TABLES_POLICY, settings).results().items()
    ):
        assert_same_rows(store[name], expected_df)
    unchanged_partitions = {
        part_name(folder) for folder in before["day"] & after["day"]
    }
    assert unchanged_partitions == {"2025-04", "2025-05", "2025-06", "none"}
    assert len(after["day"] - before["day"]) == months_written
    assert len(before["entry"] & after["entry"]) >= len(before["entry"]) / 2

    run_purge(laid_out, EXISTING_TABLES_POLICY, settings).require_success()
    assert {name: set(store.current(name).folders) for name in source} == after


@pytest.mark.parametrize(
    ("by", "day", "over", "others"),
    [
        (
            PartitionStrategy.MONTH,
            date(2025, 3, 1),
            {"0999-12", "2025-02"},
            {"2025-03", "+10000-01"},
        ),
        (
            PartitionStrategy.MONTH,
            date(2025, 3, 31),
            {"2025-02"},
            {"2025-03", "2026-01"},
        ),
        (
            PartitionStrategy.WEEK,
            date(2025, 3, 9),
            {"2025-02-24"},
            {"2025-03-03", "2025-03-10"},
        ),
        (PartitionStrategy.WEEK, date(2025, 3, 10), {"2025-03-03"}, {"2025-03-10"}),
        (PartitionStrategy.RANGE, date(2025, 3, 10), set(), {"1", "1000000"}),
    ],
)
def test_identifies_fully_expired_partitions_by_name(by, day, over, others):
    assert TableLayout(by, "dated").parts_before({*over, *others, "none"}, day) == over


def test_fully_expired_partitions_are_counted_without_row_level_evaluation(
    laid_out, monkeypatch
):
    evaluated_partitions = set()
    original_split = Cascade.split

    def split_spy(self, name, rows=None):
        files = (self.tables[name] if rows is None else rows).inputFiles()
        evaluated_partitions.update(part_name(file).partition("/")[0] for file in files)
        return original_split(self, name, rows)

    monkeypatch.setattr(Cascade, "split", split_spy)
    store = laid_out.store
    settings = PurgeSettings(MID_MARCH, retention_days=0)
    (unit,) = plan_purge(
        laid_out.read(EXISTING_TABLES_POLICY.names), EXISTING_TABLES_POLICY, settings
    ).units
    write_result = write_retained(unit, store.current("day"), store)
    assert (write_result.expired_rows, store.read(write_result.version).count()) == (
        73,
        108,
    )
    assert min(evaluated_partitions) == "2025-03"


def test_needs_child_retains_childless_row_in_expired_partition(laid_out):
    day_table = Table("day", "M", date_column="dated", needs_child=True)
    policy = Policy(
        [day_table, Table("entry", "M")],
        EXISTING_TABLES_POLICY.links,
        payload_names="body",
    )
    run_purge(
        laid_out, policy, PurgeSettings(MID_MARCH, retention_days=0)
    ).require_success()
    assert column(
        laid_out.store["day"].filter("dated < DATE '2025-03-15'"), "day_id"
    ) == [7]


def test_bucketed_join_avoids_child_shuffle(spark, source, tmp_path):
    spark.sql(f"CREATE DATABASE bucketed LOCATION '{tmp_path}'")
    (link,) = EXISTING_TABLES_POLICY.links_into("entry")
    source["entry"].write.bucketBy(8, *link.child_columns).saveAsTable("bucketed.entry")
    tables = {**source, "entry": spark.table("bucketed.entry")}
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        retained_df = (
            Cascade.by_age(tables, EXISTING_TABLES_POLICY, MID_MARCH, pin_keys=True)
            .split("entry")
            .retained
        )
        plan = get_executed_plan(retained_df)
    assert "Bucketed: true" in plan or "SelectedBucketsCount" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert retained_df.count() == 7200 - 72 * 40
