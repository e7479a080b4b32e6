"""Tests comparing sketch- and sample-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from ebbtide import CORE_POLICY, Cascade, Link, Policy, Table
from ebbtide.operators.preview import preview
from ebbtide.operators.sampling import sample_rows, estimate_expiry_from_sample
from ebbtide.operators.sizing import estimate_savings
from ebbtide.operators.statistics import find_heavy_hitter_parents, sketch_columns
from ebbtide.queries import planning, profiles, sql_fragments
from tests.extracts import CUTOFF
from tests.support import to_multiset, run_sql, session_settings

PARENT_CHILD_POLICY = Policy(
    [Table("parent", "M", date_column="dated"), Table("child", "M")],
    [Link("child", "parent", "id")],
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = profiles.approx_table_statistics(spark, data_dir).collect()
    assert len(rows) == 39
    for table, column, row_count, null_count, estimate in rows:
        sql = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        _, [(*counts, exact)] = run_sql(data_dir, sql)
        assert [row_count, null_count] == counts
        assert abs(estimate - exact) <= 0.05 * exact


def test_distinct_counts_are_accurate_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr("id", "STRING(id % 45000) AS label")
    estimates = [
        row.approx_distinct
        for row in sketch_columns({"t": df}, PARENT_CHILD_POLICY).collect()
    ]
    assert estimates == pytest.approx([600_000, 45_000], rel=0.03)


def test_payload_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    rows = profiles.approx_payload_percentiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(sql_fragments.PAYLOAD_COLUMNS)
    for table, column, non_null_count, max_size, *estimates in rows:
        sql = f"SELECT {sql_fragments.byte_length(column)} FROM {table} WHERE {column} IS NOT NULL"
        sizes = sorted(size for (size,) in run_sql(data_dir, sql)[1])
        assert (non_null_count, max_size) == (len(sizes), max(sizes, default=None))
        for percentile, estimate in zip((50, 90, 99), estimates):
            assert estimate in (sizes or [None])
            assert (
                100 * bisect_left(sizes, estimate)
                <= (percentile + 0.5) * non_null_count
            )
            assert (
                100 * bisect_right(sizes, estimate)
                >= (percentile - 0.5) * non_null_count
            )


def test_detects_heavy_hitter_at_exactly_one_percent(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 100 = 1 AND id > 1 THEN -2 ELSE id END AS id"
    heavy_hitters_df = find_heavy_hitter_parents(
        {"child": spark.range(0, 200_000, 1, 7).selectExpr(key_expr)},
        PARENT_CHILD_POLICY,
    )
    assert heavy_hitters_df.collect() == [("child", "id", -1, 200_000, 2000)]


def test_small_tables_are_sampled_in_full(spark, data_dir):
    sql = f"""WITH {sql_fragments.EXPIRY_CTES}
        SELECT table_name, total_rows, total_rows, expired_rows / greatest(total_rows, 1)
        FROM expiry WHERE unit = 'PAYMENTS'"""
    assert to_multiset(
        planning.sampled_expiry_estimate(spark, data_dir)
    ) == to_multiset(run_sql(data_dir, sql)[1])


def test_sampling_supports_all_expiry_rule_types(tables):
    policy = CORE_POLICY.for_units("AUDIT_LOGS", "BANK_STATEMENTS").protecting_shared()
    exact_df = preview(Cascade.by_age(tables, policy, CUTOFF))
    estimate_df = estimate_expiry_from_sample(tables, policy, CUTOFF).select(
        "table_name", "expired_share"
    )
    assert to_multiset(estimate_df) == to_multiset(
        exact_df.selectExpr("table_name", "expired_rows / total_rows")
    )


def test_sampling_is_unbiased_with_duplicates_and_independent_of_partitioning(
    spark, tmp_path
):
    # A third of the child rows duplicate one expired row; the other expired rows come last.
    parent_df = spark.range(90_000).selectExpr(
        "id", "IF(id = 0 OR id >= 72000, DATE '2020-01-01', NULL) AS dated"
    )
    child_df = spark.range(0, 90_000, 1, 6).selectExpr("IF(id < 30000, 0, id) AS id")
    child_df.write.parquet(str(tmp_path / "child"))
    tables = {"parent": parent_df, "child": spark.read.parquet(str(tmp_path / "child"))}

    estimates = {
        row.table_name: row[1:]
        for row in estimate_expiry_from_sample(
            tables, PARENT_CHILD_POLICY, CUTOFF
        ).collect()
    }
    assert estimates["parent"] == (90_000, 20_000, pytest.approx(0.2, abs=0.015))
    assert estimates["child"] == (90_000, 20_000, pytest.approx(1 / 3 + 0.2, abs=0.015))

    sample = to_multiset(sample_rows(tables["child"], 500, 90_000, seed=1))
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert to_multiset(sample_rows(tables["child"], 500, 90_000, seed=1)) == sample
    assert to_multiset(sample_rows(tables["child"], 500, 90_000, seed=2)) != sample


def test_missing_root_table_zeroes_only_its_module_estimate(tables):
    tables_without_trail = {
        name: df for name, df in tables.items() if name != "audit_trail"
    }
    baseline_savings, partial_savings = (
        {
            row.module: row.full_mb
            for row in estimate_savings(input_tables, CORE_POLICY, CUTOFF).collect()
        }
        for input_tables in (tables, tables_without_trail)
    )
    assert partial_savings["LOGS"] == 0 < baseline_savings["LOGS"]
    assert partial_savings["PAYMENTS"] == baseline_savings["PAYMENTS"] > 0
