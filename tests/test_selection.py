"""Tests for selecting the first N rows of a backlog without a full sort."""

from __future__ import annotations

from datetime import date
from math import ceil

import pytest

from ebbtide import Link, Policy, Table
from ebbtide.operators import batching, selection
from ebbtide.operators.batching import Backlog
from ebbtide.operators.frames import create_local_df
from ebbtide.operators.selection import first_rows
from ebbtide.plans.policy import LinkKind
from tests.support import to_multiset, column, count_shuffled_rows

OLD, CUTOFF = date(2020, 1, 1), date(2025, 1, 1)


@pytest.mark.parametrize("n", [1, 700, 5_000, None])
def test_first_rows_matches_full_sort(spark, monkeypatch, n):
    monkeypatch.setattr(selection, "SAMPLE_ROWS", 100)
    monkeypatch.setattr(selection, "ONE_TASK_ROWS", 500)
    key_expr = "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN md5(STRING(id)) ELSE '1' END AS `a key`"
    df = spark.range(0, 3_000, 1, 4).selectExpr(key_expr, "xxhash64(id) AS position")
    sorted_rows = sorted(df.collect(), key=lambda row: (row[0] or "", row[1]))
    actual = sorted(first_rows(df, "place", n).collect(), key=lambda row: row.place)
    assert actual == [(*row, rank) for rank, row in enumerate(sorted_rows[:n], 1)]


@pytest.mark.parametrize("size", [100_000, 1_000_000])
def test_shuffle_scales_with_batch_size_not_backlog_size(
    spark, tmp_path, monkeypatch, size
):
    policy = Policy([Table("sale", "M", date_column="day", unique_keys="id")])
    shuffle_counts = []
    sales_df = spark.range(0, size, 1, 8).selectExpr("id", "DATE '2020-01-01' AS day")
    sales_df.write.parquet(path := str(tmp_path / "sale"))
    backlog = Backlog(
        {"sale": spark.read.parquet(path)}, policy, date(2025, 1, 1), size=100
    )

    def spy_first_rows(*args):
        shuffle_counts.append(count_shuffled_rows(ranked_df := first_rows(*args)))
        return ranked_df

    monkeypatch.setattr(batching, "first_rows", spy_first_rows)
    assert sorted(column(backlog.batches(last=1).split("sale").expired, "id")) == list(
        range(100)
    )
    assert 100 <= sum(shuffle_counts) <= 200 + selection.SAMPLE_ROWS


@pytest.mark.parametrize(
    "unranked, n", [(900, 910), (4_000, 4_600), (5_990, None), (7_000, 7_010)]
)
def test_leading_unranked_rows_get_rank_zero(spark, monkeypatch, unranked, n):
    monkeypatch.setattr(selection, "SAMPLE_ROWS", 400)
    monkeypatch.setattr(selection, "ONE_TASK_ROWS", 500)
    key_expr = "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN md5(STRING(id)) ELSE '1' END AS `a key`"
    df = spark.range(0, 6_000, 1, 4).selectExpr(key_expr, "xxhash64(id) AS position")
    sorted_rows = sorted(df.collect(), key=lambda row: (row[0] or "", row[1]))
    expected = [
        (*row, rank * (rank > unranked)) for rank, row in enumerate(sorted_rows[:n], 1)
    ]
    assert to_multiset(first_rows(df, "place", n, unranked=unranked)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("size", [50_000, 500_000])
def test_payload_clearing_ranks_only_the_batch_it_resumes_from(
    spark, monkeypatch, size
):
    sale = Table("sale", "M", date_column="day", unique_keys="id")
    policy = Policy(
        [sale, Table("item", "M")], [Link("item", "sale", "id")], payload_names="scan"
    )
    ids_df = spark.range(0, size, 1, 8)
    resume_offset = size * 3 // 5
    shuffle_counts = []
    tables = {
        "sale": ids_df.selectExpr("id", f"DATE '{OLD}' AS day"),
        "item": ids_df.selectExpr(
            "id", f"IF(id < {resume_offset + 30}, '', 'scan') AS scan"
        ),
    }

    def spy_first_rows(*args):
        shuffle_counts.append(
            count_shuffled_rows((ranked_df := first_rows(*args)).filter("_place > 0"))
        )
        return ranked_df

    monkeypatch.setattr(batching, "first_rows", spy_first_rows)
    backlog = Backlog(tables, policy, CUTOFF, size=100, clearing=True)
    assert backlog.cleared_batches() == resume_offset // 100 and not shuffle_counts
    expired_df = backlog.batches(last=1).split("item").expired
    assert sorted(column(expired_df, "id")) == list(
        range(resume_offset, resume_offset + 100)
    )
    assert 100 <= sum(shuffle_counts) <= 200 + selection.SAMPLE_ROWS


@pytest.mark.parametrize("kind", [LinkKind.ANY_REFERRER, LinkKind.LAST_REFERRER])
@pytest.mark.parametrize("roots", [["sale"], ["sale", "visit"]], ids="-".join)
def test_payload_clearing_starts_at_first_batch_with_uncleared_payload(
    spark, roots, kind
):
    root_tables = [
        Table(name, "M", date_column="day", unique_keys=name) for name in roots
    ]
    links = [
        *(Link("item", name, name) for name in roots),
        Link("item", "file", "file", kind=kind),
    ]
    policy = Policy(
        [*root_tables, Table("item", "M"), Table("file", "M")],
        links,
        payload_names="scan",
    )
    old_rows = [(key, OLD) for key in range(1, 21)]
    items = [(1, 1, 1), (19, 6, 2), (11, 20, 2)]
    tables = {
        name: create_local_df(spark, old_rows, f"{name} long, day date")
        for name in roots
    }
    tables["item"] = create_local_df(spark, items, "sale long, visit long, file long")

    def count_cleared_batches(*scans):
        files_df = create_local_df(spark, enumerate(scans, 1), "file long, scan string")
        return Backlog(
            {**tables, "file": files_df}, policy, CUTOFF, 2, True
        ).cleared_batches()

    batch_numbers = [
        ceil(min(item[: len(roots)]) / 2) for item in items if item[-1] == 2
    ]
    first_batch = (
        max(batch_numbers) if kind is LinkKind.LAST_REFERRER else min(batch_numbers)
    )
    assert (
        count_cleared_batches("", "scan", "of a file that nothing names")
        == first_batch - 1
    )
    assert count_cleared_batches(None, "", "of a file that nothing names") == 0
