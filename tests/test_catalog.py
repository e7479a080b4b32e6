"""Tests for purging catalog tables: access paths, publishing and optimizer statistics."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path
from uuid import uuid4

import pytest

from ebbtide import (
    CatalogWarehouse,
    Link,
    Policy,
    PurgeSettings,
    Table,
    plan_purge,
    run_purge,
)
from ebbtide.cli import REFUSED, SUCCEEDED, main
from ebbtide.jobs import waves
from ebbtide.jobs.catalog import (
    COST_BASED_SETTINGS,
    catalog_statistics,
    create_access_paths,
    purge_with_statistics,
    refresh_statistics,
)
from ebbtide.operators import access_paths
from ebbtide.queries.catalogs import EXACT_STATISTICS_SQL, refresh_optimizer_statistics
from tests.support import (
    to_multiset,
    column,
    list_data_files,
    run_sql,
    session_settings,
    count_shuffled_rows,
)

POLICY = Policy(
    [Table("sale", "M", date_column="day"), Table("item", "M")],
    [Link("item", "sale", "sale"), Link("item", "sale", "resold", "sale")],
)
# There are ten sales per day, so this cutoff expires the first 100.
SETTINGS = PurgeSettings(date(2024, 1, 11), retention_days=0)
NUM_ITEMS = 30_000


@pytest.fixture
def database(spark, tmp_path):
    name = f"shop_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path / 'managed'}'")
    return name


@pytest.fixture
def rows(spark):
    """Return sale and item DataFrames, skewed so a third of the items belong to sale 150."""
    day_expr = "date_add(DATE '2024-01-01', INT(id DIV 10)) AS day"
    sale_expr = "IF(id % 3 = 0, 150, nullif(id DIV 10, 700)) AS sale"
    return {
        "sale": spark.range(0, 3_000, 1, 2).selectExpr("id AS sale", day_expr),
        "item": spark.range(0, NUM_ITEMS, 1, 4).selectExpr(
            sale_expr, "nullif(id * 7 % 3100, 5) AS resold"
        ),
    }


@pytest.fixture
def shop(spark, tmp_path, database, rows):
    warehouse = CatalogWarehouse(spark, str(tmp_path / "a warehouse"), database)
    for name, df in rows.items():
        warehouse.register(name, df)
    return warehouse


def assert_purged(spark, database, rows, settings, policy=POLICY):
    for name, expected_df in plan_purge(rows, policy, settings).results().items():
        assert to_multiset(spark.table(f"{database}.{name}")) == to_multiset(
            expected_df
        )


def test_repeated_purges_preserve_access_paths_and_avoid_child_shuffle(
    spark, shop, database, rows, monkeypatch
):
    def split_at_spy(table, expired, split_at=access_paths.split_at):
        shuffled_counts.append(count_shuffled_rows(expired))
        shuffled_counts.append(
            sum(
                count_shuffled_rows(split.retained)
                for split in split_at(table, expired).splits
            )
        )
        # Force the table to be written in several splits, as a large table would be.
        return split_at(table, expired, max_blocks=40)

    shuffled_counts = []
    monkeypatch.setattr(access_paths, "split_at", split_at_spy)
    assert column(create_access_paths(shop, POLICY), "outcome") == ["CREATED"] * 3
    original_definition = replace(shop.store.definition("item"), location="")
    for settings in (SETTINGS, replace(SETTINGS, as_of=date(2024, 1, 21))):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            run_purge(shop, POLICY, settings).require_success()
        assert_purged(spark, database, rows, settings)
        assert column(create_access_paths(shop, POLICY), "outcome") == ["SKIPPED"] * 3

    # Only the 100 expired keys are shuffled, once for each of the two links.
    assert 0 < max(shuffled_counts[0::2]) <= 200 and shuffled_counts[1::2] == [0, 0]
    assert (
        replace(shop.store.definition("item"), location="") == original_definition
        and original_definition.buckets
    )
    for key in ("sale", "resold"):
        actual = to_multiset(shop.store.find("item", key, 2_000))
        assert actual and actual == to_multiset(
            shop.source["item"].filter(f"{key} = 2000")
        )
    assert sorted(shop.source) == ["item", "item__by_resold", "sale"]


def test_composite_key_access_paths_avoid_child_shuffle(
    spark, tmp_path, database, rows, monkeypatch
):
    def split_at_spy(table, expired, split_at=access_paths.split_at):
        shuffled_counts.append(count_shuffled_rows(expired))
        return split_at(table, expired)

    def build_key_exprs(source_col, till_col, number_col):
        return (
            f"STRING({source_col} % 7) AS {till_col}",
            f"nullif({source_col} DIV 7, 3) AS {number_col}",
        )

    sale_key = ("Till", "number")
    resold_key = ("other_till", "other_number")
    shuffled_counts = []
    rows["sale"] = rows["sale"].selectExpr(*build_key_exprs("sale", *sale_key), "day")
    rows["item"] = rows["item"].selectExpr(
        *build_key_exprs("sale", *sale_key), *build_key_exprs("resold", *resold_key)
    )
    policy = replace(
        POLICY,
        links=[Link("item", "sale", key, sale_key) for key in (sale_key, resold_key)],
    )
    shop = CatalogWarehouse(spark, str(tmp_path / "warehouse"), database)
    for name, df in rows.items():
        shop.register(name, df)
    expected_columns = ["day", "Till,number", "other_till,other_number"]
    assert column(create_access_paths(shop, policy), "column_name") == expected_columns

    # The 200 sales that expire at this cutoff include the hot key.
    settings = replace(SETTINGS, as_of=date(2024, 1, 21))
    monkeypatch.setattr(access_paths, "split_at", split_at_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        run_purge(shop, policy, settings).require_success()
    assert 0 < max(shuffled_counts) <= 400
    assert_purged(spark, database, rows, settings, policy)
    assert column(create_access_paths(shop, policy), "outcome") == ["SKIPPED"] * 3
    expected = to_multiset(
        shop.source["item"].filter("other_till = '5' AND other_number = 285")
    )
    assert (
        expected
        and to_multiset(shop.store.find("item", resold_key, "5", 285)) == expected
    )


def test_concurrent_insert_invalidates_index_and_aborts_purge(
    spark, shop, database, rows, monkeypatch
):
    def stage_then_insert(*args, stage_unit=waves.stage_unit):
        staged = stage_unit(*args)
        spark.newSession().sql(
            f"INSERT INTO {database}.item VALUES (2999, 1), (2999, 2999)"
        )
        return staged

    create_access_paths(shop, POLICY)
    with monkeypatch.context() as patch:
        patch.setattr(waves, "stage_unit", stage_then_insert)
        assert run_purge(shop, POLICY, SETTINGS).failed_units == ["M"]
    assert list(shop.store.access_paths("item")) == ["sale"]

    run_purge(shop, POLICY, replace(SETTINGS, archive=True)).require_success()
    rows["item"] = rows["item"].union(spark.sql("VALUES (2999, 2999)"))
    assert_purged(spark, database, rows, SETTINGS)
    assert list(shop.store.access_paths("item")) == ["sale", "resold"]
    assert shop.tables["cold-storage/sale"].count() == 100


def test_managed_table_purge_preserves_partitions_and_original_files(
    spark, database, rows, tmp_path
):
    del rows["item"]
    rows["sale"] = rows["sale"].selectExpr("*", "sale % 2 AS till")
    rows["sale"].write.partitionBy("till").saveAsTable(f"{database}.sale")
    file_names = {path.name for path in list_data_files(tmp_path)}
    policy_path = tmp_path / "policy.toml"
    policy_path.write_text(
        '[[tables]]\nname = "sale"\nmodule = "M"\ndate_column = "day"'
    )
    location_args = (
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--database",
        database,
        "--in-place",
    )
    policy_args = (
        "--policy",
        str(policy_path),
        "--as-of",
        "2024-01-11",
        "--retention-days",
        "0",
    )

    assert main(["reclaim", *location_args, *policy_args], spark) == REFUSED
    assert (
        main(["purge", "--analyze", *location_args, *policy_args], spark) == SUCCEEDED
    )
    assert_purged(spark, database, rows, SETTINGS)
    assert spark.sql(f"SHOW PARTITIONS {database}.sale").collect() == [
        ("till=0",),
        ("till=1",),
    ]
    assert file_names == {path.name for path in list_data_files(tmp_path / "managed")}


def test_refreshed_statistics_enable_broadcast_join(spark, shop, database):
    def get_physical_plan():
        query = f"""SELECT resold FROM {database}.item JOIN {database}.sale USING (sale)
            WHERE day < DATE '2024-01-03'"""
        return spark.sql(query)._jdf.queryExecution().sparkPlan().toString()

    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "2k"}
    with session_settings(spark, COST_BASED_SETTINGS | broadcast_conf):
        assert "SortMergeJoin" in get_physical_plan()
        assert refresh_statistics(shop.source, POLICY) == {
            "sale": "ANALYSED",
            "item": "ANALYSED",
        }
        assert "BroadcastHashJoin" in get_physical_plan()
        spark.sql(f"INSERT INTO {database}.item VALUES (1, 1)")
        assert refresh_statistics(shop.source, POLICY) == {
            "sale": "CURRENT",
            "item": "ANALYSED",
        }


def test_analyze_failure_does_not_abort_purge(shop, caplog):
    # Deliberately corrupt a data file so that statistics collection fails.
    next(Path(shop.root.uri).glob("tables/item/data/*/*.parquet")).write_text(
        "not Parquet"
    )
    policy = Policy([POLICY.tables[0], Table("item", "OTHERS")])
    assert purge_with_statistics(shop, policy, SETTINGS).reports[0].rows_deleted == 100
    assert "could not gather the statistics of item" in caplog.text
    stats_df = catalog_statistics(shop.source, policy.names).select(
        "row_count", "min_value"
    )
    assert to_multiset(stats_df) == to_multiset([(2_900, "100"), (2_900, "2024-01-11")])


@pytest.mark.parametrize(
    "extract", ["sample_dir", pytest.param("empty_dir", marks=pytest.mark.thorough)]
)
def test_catalog_statistics_have_exact_counts_and_close_estimates(
    request, spark, extract
):
    data_dir = request.getfixturevalue(extract)
    stats_df = refresh_optimizer_statistics(spark, data_dir)
    columns, expected = run_sql(data_dir, EXACT_STATISTICS_SQL)
    estimates, exact = (
        {row[:-1]: row[-1] for row in result}
        for result in (stats_df.collect(), expected)
    )
    assert stats_df.columns == columns and estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - count) <= 0.1 * count + 1 for key, count in exact.items()
    )
