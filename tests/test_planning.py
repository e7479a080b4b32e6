"""Tests for forecasts and purge plans against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from ebbtide import Link, Policy, Table
from ebbtide.functions.numbers import MEGABYTE
from ebbtide.operators import outlook, preview, snapshots
from ebbtide.operators.frames import create_local_df
from tests.support import to_multiset

POLICY = Policy(
    [
        Table("sale", "M", date_column="day", needs_child=True, unique_keys="id"),
        Table("item", "M"),
    ],
    [Link("item", "sale", "id")],
)


def june(day):
    return date(2025, 6, day)


@pytest.fixture
def shop(spark):
    """Sale 2 has no items and sale 5 has a null date. One item has a null key; one is an orphan."""
    sales = [
        (1, june(1)),
        (2, june(1)),
        (3, june(10)),
        (4, june(12)),
        (5, None),
        (6, june(2)),
    ]
    items = [1, 1, 1, 3, 3, 4, 5, 6, None, 99]
    return {
        "sale": create_local_df(spark, sales, "id long, day date"),
        "item": create_local_df(spark, zip(items), "id long"),
    }


def test_expiry_calendar_reports_backlog_then_daily_counts(shop):
    # The cutoffs are June 10, 11 and 12. A row dated on the cutoff has not expired yet.
    calendar_df = outlook.expiry_calendar(
        shop, POLICY, june(20), days=3, retention_days=10
    )
    expected_sales = [
        (june(20), "sale", 2, 4),
        (june(21), "sale", 1, 3),
        (june(22), "sale", 0, 3),
    ]
    expected_items = [
        (june(20), "item", 4, 6),
        (june(21), "item", 2, 4),
        (june(22), "item", 0, 4),
    ]
    assert to_multiset(calendar_df) == to_multiset(expected_sales + expected_items)


@pytest.mark.parametrize(
    ("share", "expected"), [(0.2, (18, 40)), (0.6, (9, 96)), (0.8, (None, None))]
)
def test_finds_longest_retention_that_frees_target_fraction(shop, share, expected):
    # Of 160 total bytes, June 1 accounts for 40, June 2 for 24, June 10 for 32 and June 12 for 24.
    retention_df = outlook.retention_for_target(shop, POLICY, june(20), share)
    assert retention_df.collect() == [("M", 160, *expected)]


def test_batch_plan_counts_dependent_rows_per_batch(shop):
    batches_df = preview.plan_batches(shop, POLICY, june(11), batch_size=2)
    assert sorted(batches_df.collect()) == [(1, 1, 3, 2, 5, 7), (2, 6, 6, 1, 1, 9)]


def test_counts_never_expiring_rows_by_reason(shop):
    reasons = {
        "sale": ["NO_CHILD", "NULL_DATE"],
        "item": ["HELD", "NULL_KEY", "ORPHAN"],
    }
    expected = [(table, reason, 1) for table in reasons for reason in reasons[table]]
    assert to_multiset(preview.count_never_expiring_rows(shop, POLICY)) == to_multiset(
        expected
    )


def test_growth_forecast_uses_first_snapshot_before_each_run(spark):
    snapshot_rows = [
        ("A", 1, "T", 4),
        ("A", 1, "T", 6),
        ("A", 2, "T", 99),
        ("B", 11, "T", 36),
    ]
    snapshot_rows += [("C", 21, "T", 50), ("C", 21, "ONCE", 7), ("C", 21, None, 7)]
    history_df = create_local_df(
        spark,
        [
            (run_id, datetime(2025, 6, day), table, mb * MEGABYTE)
            for run_id, day, table, mb in snapshot_rows
        ],
        "run_id string, snapshot_timestamp timestamp_ntz, parent_table string, size_bytes long",
    ).selectExpr("*", "'BEFORE' AS snapshot_phase", "'O' AS owner")
    # Sizes of 10, 36 and 50 MB at ten-day intervals give a mean of 32 MB and a slope of 2 MB/day.
    (forecast,) = snapshots.forecast_growth(history_df, june(21), june(30)).collect()
    assert forecast == ("O", "T", 3, 32, pytest.approx(52), pytest.approx(70))
