"""Tests that splitting by row position matches join results without shuffling payload columns."""

from __future__ import annotations

import re
from datetime import date
from urllib.parse import unquote

import pytest

from ebbtide import CORE_POLICY, PurgeSettings, plan_purge, run_purge
from ebbtide.operators import positions
from ebbtide.operators.expiry import cascade_child
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.inspection import has_positions
from ebbtide.operators.payloads import clear_payload_by_keys
from ebbtide.operators.positions import (
    with_position,
    split_by_position,
    split_excluding_positions,
)
from tests.support import assert_same_rows, get_executed_plan, session_settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def wide(spark, tmp_path_factory):
    """Create 12 Parquet files with several row groups each, in two partitions sharing file names."""
    path = str(tmp_path_factory.mktemp("wide") / "a 100% täble")
    columns = (
        "id % 2 AS half",
        "nullif(id * 7 % 1000, 3) AS key",
        "md5(STRING(id DIV 4)) AS body",
    )
    df = spark.range(0, 24_000, 1, 6).selectExpr(*columns)
    df.write.option("parquet.block.size", 16_384).partitionBy("half").parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def rule(spark):
    keys_df = spark.range(0, 1000, 3).toDF("key")
    return lambda df: cascade_child(df, keys_df, ["key"])


def test_only_plain_parquet_scan_has_positions(spark, wide):
    assert has_positions(wide)
    exploded_df = wide.selectExpr("*", "explode(array(1, 2))")
    assert not any(map(has_positions, [spark.range(1), wide.union(wide), exploded_df]))


@pytest.mark.parametrize(("max_blocks", "shares"), [(1000, 1), (40, 3)])
def test_splits_cover_table_and_read_each_file_once(
    spark, wide, rule, max_blocks, shares
):
    with session_settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.files.maxPartitionBytes": "20k"}
    ):
        splits = split_by_position(wide, rule, max_blocks).splits
        plans = [get_executed_plan(split.retained) for split in splits]
        assert_same_rows(
            union_by_name(split.retained for split in splits), rule(wide).retained
        )
        assert_same_rows(
            union_by_name(split.expired for split in splits), rule(wide).expired
        )
        partition_counts = [split.rows.rdd.getNumPartitions() for split in splits]
        assert sum(partition_counts) == wide.select("*").rdd.getNumPartitions()
    assert len(splits) == shares
    assert not any(re.search("Exchange (hash|range)", plan) for plan in plans)


def test_file_too_large_to_broadcast_falls_back_to_sort_merge_join(spark, wide, rule):
    single_file_df = spark.read.parquet(unquote(wide.inputFiles()[0]))
    splits, expired_count = split_by_position(single_file_df, rule, max_blocks=3)
    retained_df = union_by_name(split.retained for split in splits)
    assert expired_count == rule(single_file_df).expired.count()
    assert "SortMergeJoin" in get_executed_plan(retained_df)
    assert_same_rows(retained_df, rule(single_file_df).retained)


def test_excluded_positions_are_retained_regardless_of_expiry(wide, rule):
    expired_filter = "key % 3 = 0 AND half = 0"
    excluded_filter = "key % 5 = 0 OR key IS NULL"
    bitmaps = split_by_position(wide.filter("half = 0"), rule).bitmaps
    (split,), expired_count = split_excluding_positions(
        wide, bitmaps, with_position(wide).filter(excluded_filter)
    )
    is_expired = f"({expired_filter} AND NOT ({excluded_filter}))"
    assert expired_count == wide.filter(is_expired).count() > 0
    assert_same_rows(split.expired, wide.filter(is_expired))
    assert_same_rows(split.retained, wide.filter(f"{is_expired} IS NOT TRUE"))


@pytest.mark.parametrize("mode", ["FULL", "CLOB_ONLY"])
def test_purge_uses_positions_when_keys_cannot_be_broadcast(
    spark, warehouse, monkeypatch, mode
):
    settings = PurgeSettings(date(2025, 7, 1), mode=mode)
    split_tables = []

    def record_split(df, rule):
        split_tables.extend(
            name for name, source_df in warehouse.source.items() if source_df is df
        )
        return split_by_position(df, rule)

    monkeypatch.setattr(positions, "split_by_position", record_split)
    with session_settings(spark, NO_BROADCAST_CONF):
        run_purge(warehouse, CORE_POLICY, settings).require_success()

    payload_tables = [
        "audit_archive",
        "directory_dispatching",
        "file_dispatching",
        "payment_audit",
    ]
    assert sorted(split_tables) == payload_tables
    for name, expected_df in (
        plan_purge(warehouse.source, CORE_POLICY, settings).results().items()
    ):
        assert_same_rows(warehouse.tables[name], expected_df)


def test_clearing_by_keys_does_not_shuffle_payload(spark, wide):
    keys_df = spark.range(0, 1000, 3).toDF("key")
    with session_settings(spark, NO_BROADCAST_CONF):
        cleared_df = clear_payload_by_keys(wide, keys_df, ["key"], ["body"])
        assert not re.search("Exchange (hash|range)", get_executed_plan(cleared_df))
    assert_same_rows(
        cleared_df, wide.selectExpr("key", "IF(key % 3 = 0, '', body) AS body", "half")
    )
