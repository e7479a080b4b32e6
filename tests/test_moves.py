"""Tests for jobs that move rows between tables: archive, restore and quarantine."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from ebbtide import Link, Policy, PurgeSettings, Table, Warehouse, run_purge
from ebbtide.cli import SUCCEEDED, main
from ebbtide.jobs.erasure import vacuum_superseded_versions
from ebbtide.jobs.quarantine import quarantine_orphans
from ebbtide.jobs.restore import restore_rows
from ebbtide.operators.frames import create_local_df
from ebbtide.sources.warehouse import UnfinishedRunError, cold_name, quarantine_name
from tests.support import to_multiset, column

POLICY = Policy(
    [Table("sale", "M", date_column="day"), Table("item", "M"), Table("note", "M")],
    [
        Link("item", "sale", "sale"),
        Link("note", "sale", "sale"),
        Link("note", "item", "item"),
    ],
)
SALES = [(1, date(2025, 1, 1)), (2, date(2025, 5, 1)), (3, date(2025, 6, 20))]
ITEMS = [(10, 1), (20, 2), (20, 2), (30, 3), (40, 9), (40, 9), (50, None)]
NOTES = [(2, 10), (2, 20), (None, 20), (3, 40), (9, 40), (3, 77), (None, None)]
ARCHIVE_SETTINGS = PurgeSettings(date(2025, 7, 1), archive=True)


@pytest.fixture
def shop(spark, tmp_path):
    source = {
        "sale": create_local_df(spark, SALES, "sale long, day date"),
        "item": create_local_df(spark, ITEMS, "item long, sale long"),
        "note": create_local_df(spark, NOTES, "sale long, item long"),
    }
    return Warehouse(spark, str(tmp_path), source)


@pytest.fixture
def published(shop, monkeypatch):
    """Record table names in the order they are published."""
    publish_order, publish = [], shop.store.publish
    monkeypatch.setattr(
        shop.store,
        "publish",
        lambda version: (publish(version), publish_order.append(version.table)),
    )
    return publish_order


def test_longer_retention_restores_archived_rows_idempotently(shop, published):
    run_purge(shop, POLICY, ARCHIVE_SETTINGS).require_success()
    assert published == [*map(cold_name, POLICY.leaf_first()), "note", "item", "sale"]
    shop.source.clear()
    longer_retention = replace(ARCHIVE_SETTINGS, retention_days=90)

    assert dict(restore_rows(shop, POLICY, longer_retention).collect()) == {
        "sale": 1,
        "item": 2,
        "note": 2,
    }
    assert published[6:9] == ["sale", "item", "note"]
    for name, rows in zip(POLICY.names, (SALES, ITEMS, NOTES)):
        assert to_multiset(shop.tables[name]) == to_multiset(rows[1:])
        assert to_multiset(shop.tables[cold_name(name)]) == to_multiset(rows[:1])
    assert (
        column(restore_rows(shop, POLICY, longer_retention), "rows_restored") == [0] * 3
    )
    assert len(published) == 12


def test_preserves_archived_columns_across_schema_change_and_restore(shop):
    policy, store = POLICY.only(["sale"]), shop.store
    shop.source["sale"] = shop.source["sale"].selectExpr("*", "sale * 10 AS till")
    run_purge(
        shop, policy, replace(ARCHIVE_SETTINGS, retention_days=90)
    ).require_success()
    evolved_df = store["sale"].selectExpr("sale", "day", "'web' AS channel")
    store.publish(store.stage(store.current("sale"), evolved_df))
    run_purge(shop, policy, ARCHIVE_SETTINGS).require_success()
    archived_rows = [(*SALES[0], 10, None), (*SALES[1], None, "web")]
    assert to_multiset(shop.tables[cold_name("sale")]) == to_multiset(archived_rows)

    restore_rows(shop, policy, replace(ARCHIVE_SETTINGS, retention_days=90))
    assert to_multiset(shop.tables[cold_name("sale")]) == to_multiset(archived_rows[:1])
    restore_rows(shop, policy, replace(ARCHIVE_SETTINGS, retention_days=900))
    live_df = shop.tables["sale"].select("sale", "day", "till", "channel")
    assert to_multiset(live_df) == to_multiset(
        [*archived_rows, (*SALES[2], None, "web")]
    )


def test_archived_and_quarantined_rows_do_not_count_as_erased(shop):
    run_purge(shop, POLICY, ARCHIVE_SETTINGS).require_success()
    quarantine_orphans(shop, POLICY)
    (item_report,) = (
        vacuum_superseded_versions(shop, ["item"]).drop("file_bytes_erased").collect()
    )
    assert item_report == ("item", 2, 2, 3, 2, False)


def test_nothing_is_purged_if_archive_is_missing_a_row(shop, monkeypatch):
    def stage_with_row_loss(base, df, stage=shop.store.stage):
        return stage(base, df.distinct() if base.table == cold_name("item") else df)

    monkeypatch.setattr(shop.store, "stage", stage_with_row_loss)
    assert run_purge(shop, POLICY, ARCHIVE_SETTINGS).failed_units == ["M"]
    assert list(shop.store) == [] and cold_name("sale") not in shop.tables


def test_quarantines_orphans_and_dependents_with_first_matching_reason(shop, published):
    assert dict(quarantine_orphans(shop, POLICY).collect()) == {"item": 2, "note": 3}
    assert published == [
        quarantine_name("note"),
        quarantine_name("item"),
        "note",
        "item",
    ]
    assert to_multiset(shop.tables[quarantine_name("item")]) == {
        (40, 9, "MISSING_PARENT"): 2
    }
    expected_notes = [
        (3, 40, "PARENT_QUARANTINED"),
        (9, 40, "MISSING_PARENT"),
        (3, 77, "MISSING_PARENT"),
    ]
    assert to_multiset(shop.tables[quarantine_name("note")]) == to_multiset(
        expected_notes
    )
    assert to_multiset(shop.tables["note"]) == to_multiset([*NOTES[:3], (None, None)])

    assert column(quarantine_orphans(shop, POLICY), "rows_quarantined") == [0, 0]
    assert len(published) == 4


def test_interrupted_move_is_not_visible_until_resumed(spark, shop, monkeypatch):
    def publish_with_interrupt(version, publish=shop.store.publish):
        if version.table == "item":
            raise KeyboardInterrupt
        publish(version)

    monkeypatch.setattr(shop.store, "publish", publish_with_interrupt)
    with pytest.raises(KeyboardInterrupt):
        quarantine_orphans(shop, POLICY)
    assert to_multiset(shop.tables["note"]) == to_multiset(NOTES)
    with pytest.raises(UnfinishedRunError):
        quarantine_orphans(shop, POLICY)

    assert main(["resume", "--warehouse", shop.root.uri], spark) == SUCCEEDED
    assert [shop.tables[name].count() for name in ("item", "note")] == [5, 4]
