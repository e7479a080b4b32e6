"""Tests that keys small on disk but large as a hash table are not broadcast through the driver."""

from __future__ import annotations

import re

import pytest

from ebbtide import Cascade, Link, Policy, Table
from ebbtide.operators.batching import Backlog
from ebbtide.operators.expiry import cascade_child, find_childless_keys, expire_by_age
from ebbtide.operators.frames import create_local_df
from ebbtide.operators.inspection import fits_broadcast
from ebbtide.operators.positions import split_by_rule
from ebbtide.sources.scratch import pin
from tests.extracts import CUTOFF
from tests.support import to_multiset, measure_broadcast_bytes, get_executed_plan

SALES, OLD_SALES = 250_000, 200_000
SALE = Table("sale", "M", date_column="day", unique_keys="sale")
POLICY = Policy([SALE, Table("item", "M")], [Link("item", "sale", "sale")])


@pytest.fixture(scope="module")
def family(spark):
    day_expr = "IF(id % 5 > 0, DATE '2020-01-01', DATE '2030-01-01') AS day"
    sales_df = pin(spark.range(SALES).selectExpr("id AS sale", day_expr))
    assert fits_broadcast(sales_df)
    return {
        "sale": sales_df,
        "item": pin(sales_df.selectExpr("sale", "'scan' AS scan")),
    }


def assert_splits_without_broadcast(split, expired_count):
    """Assert the split's row counts and that only hot keys inlined in the plan are broadcast."""
    for df, expected_count in (split.expired, expired_count), (
        split.retained,
        SALES - expired_count,
    ):
        plan = get_executed_plan(count_df := df.selectExpr("count(*)"))
        broadcast_inputs = re.findall(r"- BroadcastExchange.*\n(.*)", plan)
        assert all("LocalTableScan" in node for node in broadcast_inputs)
        assert count_df.collect() == [(expected_count,)]


def test_does_not_broadcast_large_key_set_or_full_key_column(family):
    cascade = Cascade.by_age(family, POLICY, CUTOFF, pin_keys=True)
    assert_splits_without_broadcast(cascade.split("item"), OLD_SALES)


def test_large_batch_range_does_not_broadcast_positions_or_keys(family):
    batches = Backlog(family, POLICY, CUTOFF, size=1000).batches(last=180)
    for table_name in POLICY.names:
        assert_splits_without_broadcast(batches.split(table_name), 180_000)


def test_large_batch_range_without_unique_key_is_not_broadcast(family):
    policy = Policy([Table("sale", "M", date_column="day")], [])
    batches = Backlog(family, policy, CUTOFF, size=1000).batches(last=None)
    assert_splits_without_broadcast(batches.split("sale"), OLD_SALES)


def test_find_childless_keys_does_not_broadcast_child_keys(family):
    parent_split = expire_by_age(family["sale"], "day", CUTOFF)
    child_keys_df = pin(family["item"].select("sale").filter("sale >= 7"))
    childless_df = find_childless_keys(parent_split, ["sale"], [child_keys_df]).select(
        "sale"
    )
    assert "BroadcastExchange" not in get_executed_plan(childless_df)
    assert sorted(childless_df.collect()) == [(1,), (2,), (3,), (4,), (6,)]


@pytest.mark.parametrize("is_batched", [False, True])
def test_splits_payloads_by_row_position_when_keys_exceed_broadcast_limit(
    family, is_batched
):
    full_cascade = Cascade.by_age(family, POLICY, CUTOFF, pin_keys=True)
    cascade = (
        Backlog(family, POLICY, CUTOFF, size=1000).batches(None)
        if is_batched
        else full_cascade
    )
    (split,), expired_count = split_by_rule(
        family["item"], lambda df: cascade.split("item", df)
    )
    assert expired_count == OLD_SALES
    assert not re.search(
        "Exchange (hash|range)|_mark", get_executed_plan(split.retained)
    )


def test_position_broadcast_uses_little_memory_for_single_batch(family):
    expired_df = (
        Backlog(family, POLICY, CUTOFF, size=1000).batches(last=1).split("sale").expired
    )
    assert 0 < measure_broadcast_bytes(expired_df) < 2**21
    assert sorted(expired_df.select("sale").collect()) == [
        (key,) for key in range(1250) if key % 5
    ]


def test_bitmap_broadcast_uses_little_memory_for_small_table(family):
    cascade = Cascade.by_age(family, POLICY, CUTOFF, pin_keys=True)
    (split,), _ = split_by_rule(family["item"], lambda df: cascade.split("item", df))
    assert (
        0
        < measure_broadcast_bytes(count_df := split.retained.selectExpr("count(*)"))
        < 2**21
    )
    assert count_df.collect() == [(SALES - OLD_SALES,)]


def test_distinguishes_composite_keys_with_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        "ebbtide.operators.broadcasts._hash_of",
        lambda key_columns: f"(xxhash64({', '.join(key_columns)}) & 1)",
    )
    matched_rows = [(1, 2), (1, 2), (3, 4), (5, 6)]
    unmatched_rows = [(2, 1), (1, 4), (1, None), (None, None)]
    df = create_local_df(
        spark, matched_rows + unmatched_rows, "shop long, `sale no` long"
    )
    keys_df = pin(create_local_df(spark, [*matched_rows, (1, None)], df.schema))
    split = cascade_child(df, keys_df, df.columns)
    assert "xxhash64" in get_executed_plan(split.retained)
    assert (to_multiset(split.expired), to_multiset(split.retained)) == (
        to_multiset(matched_rows),
        to_multiset(unmatched_rows),
    )
