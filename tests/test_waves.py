"""Tests for incremental commits: waves of batches, failures, resumption and concurrent appends."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from threading import Event

import pytest

from ebbtide import Link, Policy, PurgeSettings, Table, Warehouse, plan_purge, run_purge
from ebbtide.jobs import rewrite, staging, waves
from ebbtide.jobs.layout import cluster_for_purge
from ebbtide.jobs.purge import reconcile_runs, resume_purge, unfinished_purges
from ebbtide.operators.frames import create_local_df
from ebbtide.operators.throughput import delete_batches
from ebbtide.streaming.views import aggregate_progress
from tests.support import to_multiset, column, session_settings

OLD, NEW = date(2025, 1, 1), date(2025, 6, 20)
POLICY = Policy(
    [Table("sale", "M", date_column="day", unique_keys="sale"), Table("item", "M")],
    [Link("item", "sale", "sale")],
    payload_names="scan",
)
SCHEMAS = {"sale": "sale long, day date", "item": "sale long, scan string"}
SALES = [(key, OLD if key < 12 else NEW) for key in range(20)]
ITEMS = [(key, "scan") for key in [*range(20), *range(20), 77, None]]
UNBATCHED_SETTINGS = PurgeSettings(date(2025, 7, 1))
# Six batches, each with two sales and four items.
BATCHED_SETTINGS = replace(UNBATCHED_SETTINGS, batch_size=2, batches="ALL", waves=3)


@pytest.fixture
def shop(spark, tmp_path):
    rows = {"sale": SALES, "item": ITEMS}
    source = {
        name: create_local_df(spark, rows[name], SCHEMAS[name]).coalesce(2)
        for name in rows
    }
    return Warehouse(spark, str(tmp_path), source)


def assert_purged(warehouse, source, policy=POLICY, settings=UNBATCHED_SETTINGS):
    for name, expected_df in plan_purge(source, policy, settings).results().items():
        assert to_multiset(warehouse.tables[name]) == to_multiset(expected_df)


def add_post_staging_hook(monkeypatch, hook):
    """Call ``hook(call_number, unit)`` after each wave or catch-up is staged, counting from 1."""
    stage_unit, results = waves.stage_unit, []

    def stage_with_hook(unit, *args):
        results.append(staged := stage_unit(unit, *args))
        hook(len(results), unit)
        return staged

    monkeypatch.setattr(waves, "stage_unit", stage_with_hook)
    return results


def logged(warehouse, operation):
    return (
        warehouse.log.read()
        .filter(f"operation = '{operation}'")
        .orderBy("log_id")
        .collect()
    )


def test_each_wave_is_published_and_logged_before_the_next_is_staged(shop, monkeypatch):
    snapshots = []

    def record_progress(call_number, unit):
        (progress,) = (
            aggregate_progress(shop.log.read()).filter("module = 'M'").collect()
        )
        snapshots.append(
            (progress.rows_so_far, progress.last_batch, shop.tables["sale"].count())
        )

    staged = add_post_staging_hook(monkeypatch, record_progress)
    item, sale = run_purge(shop, POLICY, BATCHED_SETTINGS).require_success().reports

    assert snapshots == [(0, None, 20), (12, 2, 16), (24, 4, 12)]
    assert (sale.rows_before, sale.rows_deleted, sale.rows_after) == (20, 12, 8)
    assert (item.rows_before, item.rows_deleted, item.rows_after) == (42, 24, 18)
    assert_purged(shop, shop.source)
    commits = logged(shop, "COMMIT")
    assert {row.batch_number: row.rows_affected for row in commits} == {
        2: 12,
        4: 12,
        6: 12,
    }
    timings = delete_batches(shop.log.read()).collect()
    assert [row.row_count for row in timings] == [6] * 6
    total_seconds = sum(row.elapsed_seconds for row in commits)
    assert (
        0 < total_seconds
        and abs(sum(row.seconds for row in timings) - total_seconds) < 0.01
    )

    # Only the first wave writes the unexpired rows.
    for name, retained_count in (("sale", 8), ("item", 18)):
        first, *later = (wave.versions[name] for wave in staged)
        reused = set(first.folders).intersection(
            *(version.folders for version in later)
        )
        assert (
            shop.store.read(replace(first, folders=tuple(reused))).count()
            == retained_count
        )


def test_later_waves_evaluate_count_and_validate_only_the_backlog(shop, monkeypatch):
    def spy_footprints(tables, original=staging.footprints):
        sizes = original(tables)
        counted.extend(size.row_count for size in sizes.values())
        return sizes

    def spy_check_written_purge(
        before, after, links, original=staging.check_written_purge
    ):
        validated.append(after["item"].count())
        return original(before, after, links)

    evaluated, counted, validated = [], [], []
    monkeypatch.setattr(staging, "footprints", spy_footprints)
    monkeypatch.setattr(staging, "check_written_purge", spy_check_written_purge)
    add_post_staging_hook(
        monkeypatch,
        lambda _, unit: evaluated.append(unit.cascade.tables["item"].count()),
    )
    run_purge(shop, POLICY, BATCHED_SETTINGS).require_success()

    assert evaluated == [42, 16, 8]
    # Initial rows, all rows remaining after wave 1, and the backlog after wave 2.
    assert sum(counted) == 62 + 50 + 12
    # All items remaining after wave 1, the retained items, and the backlog after wave 2.
    assert validated == [34, 18, 8]


def test_later_wave_does_not_orphan_retained_rows(shop):
    check_link = Link("item", "sale", "resold", "sale", kind="check_only")
    shop.source["item"] = shop.source["item"].selectExpr(
        "*", "IF(sale = 15, 9L, NULL) AS resold"
    )
    policy = replace(POLICY, links=[*POLICY.links, check_link])
    assert run_purge(
        shop, policy, replace(BATCHED_SETTINGS, batch_size=4)
    ).failed_units == ["M"]

    assert to_multiset(shop.tables["sale"]) == to_multiset(SALES[8:])
    (error,) = shop.log.read().filter("status = 'ERROR'").collect()
    assert "2 rows would lose their parent" in error.error_message


@pytest.mark.parametrize("limit", ["10m", "-1"], ids=["small", "as-if-large"])
def test_waves_handle_null_keys_duplicate_keys_and_shared_rows(spark, shop, limit):
    shared_link = Link("item", "file", "file", kind="last_referrer")
    policy = replace(
        POLICY,
        tables=[*POLICY.tables, Table("file", "M")],
        links=[*POLICY.links, shared_link],
    )
    # Sale 1 spans two waves, sale 3 shares its key with an unexpired row, and an unexpired item
    # still references file 2.
    sales = [
        *((key, OLD) for key in [None, 1, 1, 2, 3, 4]),
        (3, NEW),
        (5, NEW),
        (6, None),
    ]
    items = [
        (1, None, 1),
        (2, "", 2),
        (2, "", 2),
        (3, "a", 1),
        (4, "b", None),
        (5, "c", 2),
    ]
    shop.source["sale"] = create_local_df(spark, sales, SCHEMAS["sale"])
    items.append((None, "d", 3))
    shop.source["item"] = create_local_df(spark, items, f"{SCHEMAS['item']}, file long")
    shop.source["file"] = create_local_df(spark, zip([1, 2, 3, 4, None]), "file long")
    shop.adopt("item")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        run_purge(shop, policy, BATCHED_SETTINGS).require_success()

    assert_purged(shop, shop.source, policy)
    batches_df = shop.log.read().filter(
        "operation = 'DELETE' AND batch_number IS NOT NULL"
    )
    expected = {"sale": {1: 2, 2: 2, 3: 2}, "item": {1: 1, 2: 2, 3: 2}, "file": {3: 1}}
    assert to_multiset(
        batches_df.select("table_name", "batch_number", "rows_affected")
    ) == to_multiset(
        (policy.qualified(name), *batch)
        for name in expected
        for batch in expected[name].items()
    )


def test_wave_runs_one_key_lookup_per_table(spark, shop, monkeypatch):
    def spy_on(action):
        def wrapper(df):
            plan = df._jdf.queryExecution().analyzed().toString()
            lookups.extend(
                attr for attr in ("day#", "scan#") if attr in plan and "_mark_0" in plan
            )
            return action(df)

        return wrapper

    lookups, df_class = [], type(shop.source["item"])
    for name in SCHEMAS:
        shop.adopt(name)
    with monkeypatch.context() as patch:
        patch.setattr(df_class, "count", spy_on(df_class.count))
        patch.setattr(df_class, "write", property(spy_on(df_class.write.fget)))
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            run_purge(
                shop, POLICY, replace(BATCHED_SETTINGS, waves=2)
            ).require_success()

    # Items are looked up once per wave, plus once for the whole backlog.
    assert lookups.count("scan#") == 2 + 1
    # Sales have no payload to avoid reading, so each wave joins them for its log, keys and write.
    assert lookups.count("day#") == 2 * 3
    assert_purged(shop, shop.source)
    assert to_multiset(reconcile_runs(shop).select("batches", "verdict")) == {
        (6, "MATCH"): 2
    }


@pytest.mark.parametrize(
    "kept", ["false", "sale IS NULL OR sale > 11"], ids=["empty", "young"]
)
def test_batched_purge_is_noop_without_expired_rows(spark, shop, kept):
    for name in SCHEMAS:
        shop.source[name] = shop.source[name].filter(kept)
        shop.adopt(name)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = run_purge(shop, POLICY, BATCHED_SETTINGS).require_success()

    assert [report.rows_expired for report in result.reports] == [0, 0]
    assert_purged(shop, shop.source)


def test_unit_is_published_while_another_is_still_staging(shop, monkeypatch):
    shop.source["visit"], published = shop.source["sale"], Event()
    policy = Policy(
        [*POLICY.tables, Table("visit", "V", date_column="day")], POLICY.links
    )
    publish, wait_results = shop.store.publish, []
    monkeypatch.setattr(
        shop.store, "publish", lambda version: (publish(version), published.set())
    )
    add_post_staging_hook(
        monkeypatch,
        lambda _, unit: unit.name == "V" or wait_results.append(published.wait(60)),
    )
    run_purge(shop, policy, UNBATCHED_SETTINGS).require_success()
    assert wait_results == [True]


@pytest.mark.parametrize("stopped_at", [("sale", 2), ("item", 3)])
def test_interrupted_run_keeps_committed_waves_and_resumes(
    spark, shop, monkeypatch, stopped_at
):
    def publish_or_interrupt(version, publish=shop.store.publish):
        if (version.table, version.number) == stopped_at:
            raise KeyboardInterrupt
        publish(version)

    monkeypatch.setattr(shop.store, "publish", publish_or_interrupt)
    with pytest.raises(KeyboardInterrupt):
        run_purge(shop, POLICY, BATCHED_SETTINGS)
    restarted = Warehouse(spark, shop.root.uri, shop.source)
    committed_waves = stopped_at[1] - 1
    assert [restarted.tables[name].count() for name in SCHEMAS] == [
        20 - 4 * committed_waves,
        42 - 8 * committed_waves,
    ]

    result = resume_purge(restarted, *unfinished_purges(restarted)).require_success()
    assert [report.rows_deleted for report in result.reports] == [24, 12]
    assert_purged(restarted, shop.source)
    assert [row.batch_number for row in logged(restarted, "COMMIT")] == [2, 4, 6]
    assert to_multiset(reconcile_runs(restarted).select("batches", "verdict")) == {
        (6, "MATCH"): 2
    }


def test_batches_before_a_failed_batch_are_committed(shop, monkeypatch):
    def inject_failure(call_number, unit):
        if 7 in column(unit.cascade.split("sale").expired, "sale"):
            raise OSError("sale 7 is locked")

    add_post_staging_hook(monkeypatch, inject_failure)
    result = run_purge(shop, POLICY, replace(BATCHED_SETTINGS, waves=1))

    assert result.failed_units == ["M"] and result.verdict()[0] == "WARNING"
    assert [(report.rows_deleted, report.rows_after) for report in result.reports] == [
        (12, 30),
        (6, 14),
    ]
    assert to_multiset(shop.tables["sale"]) == to_multiset(SALES[6:])
    (error,) = shop.log.read().filter("status = 'ERROR'").collect()
    assert (
        error.message.startswith("Batch 4 failed")
        and error.error_message == "sale 7 is locked"
    )
    assert to_multiset(reconcile_runs(shop).select("batches", "verdict")) == {
        (3, "MATCH"): 2
    }


def test_persistent_failure_is_bisected_without_retrying_known_bad_ranges(
    shop, monkeypatch
):
    attempted_ranges = []

    def inject_failure(call_number, unit):
        sale_ids = column(unit.cascade.split("sale").expired, "sale")
        attempted_ranges.append((min(sale_ids), max(sale_ids)))
        if 5 in sale_ids:
            raise OSError("sale 5 is locked")

    add_post_staging_hook(monkeypatch, inject_failure)
    result = run_purge(shop, POLICY, replace(BATCHED_SETTINGS, batch_size=1, waves=1))

    assert attempted_ranges == [(0, 11), (0, 5), (0, 2), (3, 4), (5, 5)]
    assert result.failed_units == ["M"] and to_multiset(
        shop.tables["sale"]
    ) == to_multiset(SALES[5:])


@pytest.mark.parametrize(("failures", "commits"), [(1, [3, 6]), (2, [2, 3, 6])])
def test_wave_size_is_restored_after_transient_failure(
    shop, monkeypatch, failures, commits
):
    def inject_failure(call_number, unit):
        if call_number <= failures:
            raise OSError("the store is busy")

    add_post_staging_hook(monkeypatch, inject_failure)
    run_purge(shop, POLICY, replace(BATCHED_SETTINGS, waves=1)).require_success()

    assert [row.batch_number for row in logged(shop, "COMMIT")] == commits
    assert_purged(shop, shop.source)


@pytest.mark.parametrize("limit", ["10m", "-1"], ids=["small", "as-if-large"])
def test_later_clob_only_waves_rewrite_only_the_backlog(
    spark, shop, monkeypatch, limit
):
    shop.adopt("item")
    staged = add_post_staging_hook(monkeypatch, lambda *_: None)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        result = run_purge(
            shop, POLICY, replace(BATCHED_SETTINGS, mode="CLOB_ONLY", waves=2)
        )

    assert [report.payload_cells for report in result.require_success().reports] == [
        24,
        0,
    ]
    assert_purged(
        shop, shop.source, settings=replace(UNBATCHED_SETTINGS, mode="CLOB_ONLY")
    )
    first, second = (wave.versions["item"] for wave in staged)
    rewritten_df = shop.store.read(second.without(first.folders))
    assert to_multiset(rewritten_df) == {(key, ""): 2 for key in range(12)}


def test_clob_only_waves_count_each_payload_cell_once(spark, shop):
    policy = replace(
        POLICY, links=[*POLICY.links, Link("item", "sale", "resold", "sale")]
    )
    policy = replace(
        policy, tables=[*policy.tables, Table("visit", "V", date_column="day")]
    )
    shop.source["item"] = shop.source["item"].selectExpr("*", "19 - sale AS resold")
    same_day_visits = [(OLD, scan) for scan in [None, "", "b", "c", None, "d", ""]]
    visits = [(date(2024, 1, 1), "a"), *same_day_visits, (NEW, "e")]
    shop.source["visit"] = create_local_df(spark, visits, "day date, scan string")
    result = run_purge(
        shop, policy, replace(BATCHED_SETTINGS, mode="CLOB_ONLY", waves=2)
    ).require_success()

    assert [report.payload_cells for report in result.reports] == [40, 0, 6]
    assert_purged(
        shop, shop.source, policy, replace(UNBATCHED_SETTINGS, mode="CLOB_ONLY")
    )
    assert set(column(reconcile_runs(shop), "verdict")) == {"MATCH"}


@pytest.fixture
def arrive(spark, shop):
    """Simulate appends from another process. ``arrive.all`` holds the source and appended rows."""
    concurrent_writer = Warehouse(spark, shop.root.uri, shop.source)

    def append(name, rows):
        df = create_local_df(spark, rows, SCHEMAS[name]).coalesce(1)
        concurrent_writer.append(name, df)
        append.all[name] = append.all[name].union(df)

    append.all = dict(shop.source)
    return append


def test_concurrent_appends_are_purged_without_rewriting_staged_rows(
    shop, arrive, monkeypatch
):
    def append_late_rows(call_number, unit):
        if call_number == 1:
            arrive("item", [(3, "late"), (15, "late"), (31, "late")])
            arrive("sale", [(30, NEW), (31, OLD)])

    for name in SCHEMAS:
        shop.adopt(name)
    staged = add_post_staging_hook(monkeypatch, append_late_rows)
    result = run_purge(
        shop, POLICY, replace(UNBATCHED_SETTINGS, archive=True)
    ).require_success()

    assert_purged(shop, arrive.all)
    counts = [
        (report.rows_arrived, report.arrivals_expired, report.rows_deleted)
        for report in result.reports
    ]
    assert counts == [(3, 2, 26), (2, 1, 13)]
    assert [row.rows_affected for row in logged(shop, "DELETE")] == [26, 13]
    assert shop.tables["cold-storage/item"].count() == 26
    for name, staged_version in staged[0].versions.items():
        assert set(staged_version.folders) < set(shop.store.current(name).folders)


def test_late_expired_parent_cascades_to_existing_children(shop, arrive, monkeypatch):
    add_post_staging_hook(
        monkeypatch,
        lambda call_number, _: call_number == 2 and arrive("sale", [(77, OLD)]),
    )
    run_purge(shop, POLICY, replace(BATCHED_SETTINGS, batch_size=7)).require_success()
    assert_purged(shop, arrive.all)
    assert 77 not in column(shop.tables["item"], "sale")


def test_late_parent_triggers_reevaluation_of_retained_children_only(
    shop, arrive, monkeypatch
):
    def spy_rewrite(unit, df, base, *args, original=rewrite._rewrite):
        evaluated[base.table].append(df.count())
        return original(unit, df, base, *args)

    def append_late_rows(call_number, unit):
        if call_number == 1:
            arrive("sale", [(77, OLD)])
            arrive("item", [(77, "late"), (15, "late")])

    evaluated = {name: [] for name in SCHEMAS}
    for name in SCHEMAS:
        shop.adopt(name)
    monkeypatch.setattr(rewrite, "_rewrite", spy_rewrite)
    add_post_staging_hook(monkeypatch, append_late_rows)
    item, _ = (
        run_purge(shop, POLICY, replace(UNBATCHED_SETTINGS, archive=True))
        .require_success()
        .reports
    )

    assert_purged(shop, arrive.all)
    assert (item.rows_deleted, item.arrivals_expired, item.rows_after) == (26, 1, 18)
    archived = to_multiset(shop.tables["cold-storage/item"])
    assert archived + to_multiset(shop.tables["item"]) == to_multiset(
        arrive.all["item"]
    )
    assert evaluated["item"] == [42, 18 + 2]


def test_children_are_retained_if_late_row_displaces_parent_from_batch(
    shop, arrive, monkeypatch
):
    for name in SCHEMAS:
        shop.adopt(name)
    add_post_staging_hook(
        monkeypatch,
        lambda call_number, _: call_number == 1 and arrive("sale", [(-1, OLD)]),
    )
    run_purge(shop, POLICY, replace(BATCHED_SETTINGS, batches=1)).require_success()
    assert to_multiset(shop.tables["sale"]) == to_multiset(SALES[1:])
    assert to_multiset(shop.tables["item"]) == to_multiset(
        item for item in ITEMS if item[0] != 0
    )


def test_continuous_appends_are_neither_lost_nor_duplicated(shop, arrive, monkeypatch):
    def publish_then_append(version, publish=shop.store.publish):
        publish(version)
        if version.table == "item":
            arrive("sale", [(50, NEW)])
            assert 3 in column(shop.tables["item"], "sale")

    monkeypatch.setattr(waves, "MAX_CATCH_UPS", 1)
    monkeypatch.setattr(shop.store, "publish", publish_then_append)
    staged = add_post_staging_hook(
        monkeypatch, lambda call_number, _: arrive("item", [(15, str(call_number))])
    )
    run_purge(shop, POLICY, UNBATCHED_SETTINGS).require_success()
    assert len(staged) == 2
    assert_purged(shop, arrive.all)


def test_sweep_deletes_children_appended_after_parent_is_purged(
    shop, arrive, monkeypatch
):
    late_items = [(0, "late"), (0, "late"), (15, "late"), (88, "late")]
    add_post_staging_hook(
        monkeypatch,
        lambda call_number, _: call_number == 2 and arrive("item", late_items),
    )
    result = run_purge(
        shop, POLICY, replace(BATCHED_SETTINGS, waves=2)
    ).require_success()

    assert_purged(shop, arrive.all)
    assert [(report.rows_deleted, report.rows_after) for report in result.reports] == [
        (26, 20),
        (12, 8),
    ]
    assert [row.batch_number for row in logged(shop, "COMMIT")] == [3, 6, 7]
    assert set(column(reconcile_runs(shop), "verdict")) == {"MATCH"}


def test_sweep_deletes_child_appended_during_publish_exactly_once_across_restart(
    spark, shop, arrive, monkeypatch
):
    def publish_with_append_and_interrupt(version, publish=shop.store.publish):
        if (version.table, version.number) == ("sale", 2):
            raise KeyboardInterrupt
        publish(version)
        if (version.table, version.number) == ("item", 1):
            arrive("item", [(3, "late"), (15, "late")])

    monkeypatch.setattr(shop.store, "publish", publish_with_append_and_interrupt)
    with pytest.raises(KeyboardInterrupt):
        run_purge(shop, POLICY, replace(UNBATCHED_SETTINGS, archive=True))
    restarted = Warehouse(spark, shop.root.uri, shop.source)
    result = resume_purge(restarted, *unfinished_purges(restarted)).require_success()

    assert_purged(restarted, arrive.all)
    assert [row.rows_affected for row in logged(restarted, "DELETE")] == [25, 12]
    assert restarted.tables["cold-storage/item"].count() == 25
    # Only the folder containing the late rows was rewritten.
    assert set(shop.store.published("item", 1).folders) < set(
        shop.store.current("item").folders
    )

    # Resuming a completed run deletes nothing, because its log would not record the deletes.
    arrive("item", [(4, "later")])
    assert resume_purge(restarted, result.run_id).reports == result.reports
    assert (
        4 in column(restarted.tables["item"], "sale")
        and len(logged(restarted, "SWEEP")) == 1
    )


def test_explicit_sweep_cascades_from_late_children_and_keeps_unrelated_orphans(
    spark, shop
):
    tables = [*POLICY.tables, Table("note", "M")]
    policy = Policy(tables, [*POLICY.links, Link("note", "item", "about", "scan")])
    shop.source["note"] = create_local_df(
        spark, zip([*"abc", "scan", None]), "about string"
    )
    run_purge(shop, policy, UNBATCHED_SETTINGS).require_success()
    # Sale 1 was purged, sale 2 is reinserted, and sale 88 never existed.
    shop.append(
        "item", create_local_df(spark, [(1, "a"), (2, "b"), (88, "c")], SCHEMAS["item"])
    )
    shop.append("sale", create_local_df(spark, [(2, NEW)], SCHEMAS["sale"]))
    cluster_for_purge(shop, policy.only(["sale", "item"]))

    result = run_purge(
        shop, policy, replace(UNBATCHED_SETTINGS, sweep="Y")
    ).require_success()
    assert [report.rows_deleted for report in result.reports] == [1, 1, 0]
    assert to_multiset(shop.tables["note"]) == to_multiset(zip(["b", "c", None]))
    assert to_multiset(shop.tables["item"].filter("scan <> 'scan'")) == to_multiset(
        [(2, "b"), (88, "c")]
    )


@pytest.mark.parametrize(
    "settings",
    [UNBATCHED_SETTINGS, replace(BATCHED_SETTINGS, waves=1)],
    ids=["whole", "batched"],
)
def test_dry_run_matches_sweep_deletes_without_double_counting(spark, shop, settings):
    tables = [*POLICY.tables, Table("note", "M")]
    policy = Policy(tables, [*POLICY.links, Link("note", "item", "about", "scan")])
    shop.source["note"] = create_local_df(spark, zip("abcd"), "about string")
    run_purge(shop, policy, UNBATCHED_SETTINGS).require_success()
    # Note b references both an item of purged sale 2 and an item of expired sale 30.
    items = [(1, "a"), (2, "b"), (30, "b"), (88, "c")]
    shop.append("item", create_local_df(spark, items, SCHEMAS["item"]))
    shop.append("sale", create_local_df(spark, [(30, OLD)], SCHEMAS["sale"]))

    dry_run = run_purge(
        shop, policy, replace(settings, sweep=True, dry_run=True)
    ).require_success()
    real_run = run_purge(shop, policy, replace(settings, sweep=True)).require_success()
    counts = [(report.rows_before, report.rows_expired) for report in dry_run.reports]
    assert counts == [
        (report.rows_before, report.rows_deleted) for report in real_run.reports
    ]
    assert counts == [(4, 2), (22, 3), (9, 1)]
    assert [report.rows_after for report in dry_run.reports] == [4, 22, 9]
    messages = {row.message for row in logged(shop, "SWEEP")}
    assert messages == {"Counted 3 late children", "Deleted 3 late children"}
    assert set(column(reconcile_runs(shop), "verdict")) == {"MATCH"}
