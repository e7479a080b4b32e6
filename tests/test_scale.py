"""Tests for the query plan properties needed to scale to large, skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ebbtide import CORE_POLICY, Cascade, FolderTables, Link, Policy, Table
from ebbtide.operators.expiry import cascade_child, expire_by_age
from ebbtide.operators.outlook import retention_what_if
from ebbtide.operators.preview import count_never_expiring_rows
from ebbtide.operators.skew import with_salt_bucket, with_running_total, with_salt
from ebbtide.operators.snapshots import largest_segments
from ebbtide.sources.layout import TableLayout, PartitionStrategy
from tests.extracts import CUTOFF
from tests.support import to_multiset, column, get_executed_plan, session_settings

# Lower the thresholds so Spark plans a few megabytes as it would terabytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    df = spark.range(0, 60_000, 1, 8)
    return df.selectExpr(
        "id", "IF(id % 3 = 0, 0, id DIV 9) AS key", "md5(STRING(id)) AS body"
    )


def get_max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_expired_and_retained_date_filters_are_pushed_down(tables):
    split = expire_by_age(tables["spec_trt_log"], "dtlog", CUTOFF)
    assert "LessThan(dtlog,2025-06-01T00:00)" in get_executed_plan(split.expired)
    pushed_filter = "Or(GreaterThanOrEqual(dtlog,2025-06-01T00:00),IsNull(dtlog))"
    assert pushed_filter in get_executed_plan(split.retained)


@pytest.mark.parametrize("hot_key", ["key", "nullif(key, 0)"])
def test_hot_key_is_salted_for_non_file_source(spark, skewed, hot_key):
    keys_df = spark.range(3000).toDF("key").distinct()
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        split = cascade_child(
            skewed.withColumn("key", F.expr(hot_key)), keys_df, ["key"]
        )
        assert get_max_partition_fraction(split.rows.checkpoint()) < 0.25


@pytest.mark.parametrize("hot_key", ["key", "nullif(key, 0)"])
def test_duplicate_hot_key_rows_are_salted_without_aqe(
    spark, skewed, tmp_path, hot_key
):
    skewed.selectExpr(f"{hot_key} AS key").write.parquet(str(tmp_path / "child"))
    tables = {
        "parent": spark.range(3000).selectExpr(
            "id AS key", "DATE '2020-01-01' AS dated"
        ),
        "child": spark.read.parquet(str(tmp_path / "child")),
    }
    policy = Policy(
        [Table("parent", "M", date_column="dated"), Table("child", "M")],
        [Link("child", "parent", "key")],
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        split = Cascade.by_age(tables, policy, CUTOFF).split("child")
        assert get_max_partition_fraction(split.rows.checkpoint()) < 0.25
        assert to_multiset(split.expired) == to_multiset(
            tables["child"].filter("key < 3000")
        )
        assert to_multiset(split.retained) == to_multiset(
            tables["child"].filter("key >= 3000 OR key IS NULL")
        )


def test_running_total_splits_skewed_group_across_ranges(skewed):
    actual_df = with_running_total(
        skewed, "so_far", F.col("id"), [F.desc("body")], within=["key"]
    )
    window_sum = F.sum("id").over(Window.partitionBy("key").orderBy(F.desc("body")))
    assert to_multiset(actual_df) == to_multiset(
        skewed.withColumn("so_far", window_sum)
    )
    ranges_df = (
        actual_df.sparkSession.read.parquet(*actual_df.inputFiles())
        .groupBy("_range")
        .count()
    )
    assert max(row["count"] for row in ranges_df.collect()) < 60_000 / 5


def test_hot_key_is_spread_across_write_partitions(skewed):
    assert (
        get_max_partition_fraction(
            TableLayout(PartitionStrategy.RANGE, "key", 1000).arrange(skewed, 12)
        )
        < 0.15
    )


def test_key_only_reports_prune_payload_columns(tables):
    schemas = re.findall(
        r"ReadSchema: (\S+)",
        get_executed_plan(count_never_expiring_rows(tables, CORE_POLICY)),
    )
    assert schemas and not [
        schema for schema in schemas if "string" in schema or "binary" in schema
    ]


def test_payload_sizes_are_computed_before_joins(tables):
    report_df = retention_what_if(tables, CORE_POLICY, CUTOFF, [30, 60, 90])
    stack = [report_df._jdf.queryExecution().optimizedPlan()]
    join_schemas = []
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Join":
            join_schemas.append(node.schema().simpleString())
    assert join_schemas and not [
        schema for schema in join_schemas if "string" in schema
    ]


def test_small_materialized_key_set_avoids_child_shuffle(spark, tables):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    cascade = Cascade.by_age(tables, CORE_POLICY, CUTOFF, pin_keys=True)
    for name in CORE_POLICY.names:
        assert "Exchange hashpartitioning" not in get_executed_plan(
            cascade.split(name).retained
        )


def test_broadcast_is_forced_only_for_hot_keys(tables):
    cascade = Cascade.by_age(tables, CORE_POLICY, CUTOFF)
    for name in CORE_POLICY.names:
        plan = get_executed_plan(cascade.split(name).retained)
        broadcast_inputs = re.findall(r"- BroadcastExchange.*\n(.*)", plan)
        assert all(
            re.search("LocalTableScan .*_hot#", node) for node in broadcast_inputs
        )


def test_largest_segments_applies_limit_before_shuffle(spark, awkward_dir):
    history_df = FolderTables(spark, awkward_dir)["space_snapshot"]
    assert re.search(
        "WindowGroupLimit.*Partial", get_executed_plan(largest_segments(history_df))
    )


@pytest.mark.parametrize("lanes", [42, 43, 45])
def test_fixed_stride_hot_key_is_spread_evenly_across_salt_buckets(
    spark, tmp_path, lanes
):
    strided_df = spark.range(0, 90_000, 1, 2).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    strided_df.write.parquet(path := str(tmp_path / "rows"))
    hot_keys_df = spark.sql(f"SELECT 0L AS key, {lanes} AS _hot")
    salted_df = with_salt_bucket(
        with_salt(spark.read.parquet(path)), ["key"], hot_keys_df
    ).filter("key = 0")
    bucket_sizes = column(salted_df.groupBy("_lane").count(), "count")
    assert len(bucket_sizes) == lanes and max(bucket_sizes) < 1.25 * 30_000 / lanes
