"""Tests for self-referencing chains and cycles, against a pure-Python transitive closure."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from random import Random

import pytest

from ebbtide import (
    Cascade,
    Link,
    Policy,
    PolicyError,
    PurgeSettings,
    Table,
    Warehouse,
    run_purge,
)
from ebbtide.operators import cascade, graphs
from ebbtide.operators.frames import create_local_df
from tests.support import to_multiset, column

CUTOFF, NEW = date(2025, 6, 1), date(2025, 6, 20)
SETTINGS = PurgeSettings(date(2025, 7, 1))
SCHEMA = "id long, day date, answers int, quotes array<struct<ids: array<long>>>"
POST = Table(
    "post", "M", "", "day", unique_keys="id", self_references=["answers", "quotes.ids"]
)
POLICY = Policy([POST, Table("vote", "M")], [Link("vote", "post", "id")])


def generate_posts(count):
    """Generate cycles, self-loops, diamonds, dangling/null references and duplicate/null keys."""
    rng, keys = Random(8), [None, *range(count + 5)]

    def make_post(key):
        day = rng.choice([None, CUTOFF - timedelta(rng.randint(0, 40)), *[NEW] * 12])
        quotes = rng.choice([None, [], [None, (None,)], [([rng.choice(keys)] * 2,)]])
        return key, day, rng.choice([None, key, *rng.choices(keys, k=4)]), quotes

    rows = [*map(make_post, [*range(count), 3, 4, None, None])]
    return [*rows, *rows[:5], (900, NEW, 901, None), (901, NEW, 900, None)]


def compute_earliest_dependency_dates(rows):
    """Return the earliest expired date across each row and its transitive dependencies, or None."""
    min_dates = [day if day and day < CUTOFF else None for _, day, *_ in rows]
    for _ in rows:
        for i, (_, _, answers, quotes) in enumerate(rows):
            parent_ids = {answers}.union(
                *(ids or () for (ids,) in filter(None, quotes or ()))
            )
            parent_dates = [
                day
                for row, day in zip(rows, min_dates)
                if row[0] in parent_ids - {None}
            ]
            min_dates[i] = min(
                filter(None, [min_dates[i], *parent_dates]), default=None
            )
    return min_dates


@pytest.fixture
def forum(spark, tmp_path):
    source = {
        "post": create_local_df(spark, generate_posts(70), SCHEMA),
        "vote": spark.range(0, 80, 1, 1),
    }
    return Warehouse(spark, str(tmp_path), source)


def test_rows_expire_with_their_earliest_dependency(forum):
    split = Cascade.by_age(forum.source, POLICY, CUTOFF).split("post")
    expected = [
        (row[0], expiry)
        for row, expiry in zip(
            generate_posts(70), compute_earliest_dependency_dates(generate_posts(70))
        )
    ]
    assert 15 < sum(expiry is not None for _, expiry in expected) < 65
    assert to_multiset(
        split.rows.selectExpr("id", split.mark_if_expired)
    ) == to_multiset(expected)


def test_batched_purge_deletes_transitive_closure_and_child_rows(forum):
    batch_settings = replace(SETTINGS, batch_size=9, batches="ALL", waves=2)
    run_purge(forum, POLICY, batch_settings).require_success()
    expiries = [
        (row[0], expiry)
        for row, expiry in zip(
            generate_posts(70), compute_earliest_dependency_dates(generate_posts(70))
        )
    ]
    assert to_multiset(forum.tables["post"].select("id")) == to_multiset(
        [key] for key, expiry in expiries if not expiry
    )
    purged_ids = {key for key, expiry in expiries if expiry}
    assert set(column(forum.tables["vote"], "id")) == set(range(80)) - purged_ids


@pytest.mark.parametrize(
    "parents", ["id", "id, -1, -10 - id"], ids=["alone", "with-hub-and-root"]
)
def test_long_chain_converges_in_logarithmic_iterations(spark, monkeypatch, parents):
    pin_calls, original_pin = [], graphs.pin
    monkeypatch.setattr(
        graphs, "pin", lambda df: pin_calls.append(df.columns) or original_pin(df)
    )
    chain_df = spark.range(0, 600, 1, 1).selectExpr(
        f"explode(array({parents}))", "id + 1"
    )
    edges_df = chain_df.toDF("source", "target").union(spark.sql("SELECT -2L, -1L"))
    seeds_df = create_local_df(spark, [(9, 2), (550, 1)], "node long, value int")
    actual_df = graphs.propagate_min_value(edges_df, seeds_df)
    assert to_multiset(actual_df) == to_multiset(
        (node, 2 if node < 550 else 1) for node in range(9, 601)
    )
    assert pin_calls.count(["node", "value", "was"]) <= 13


def test_table_with_newly_orphaned_self_reference_is_not_published(forum, monkeypatch):
    monkeypatch.setattr(
        cascade, "closure", lambda split, table: split.expired_keys(["id"])
    )
    assert run_purge(forum, Policy([POST]), SETTINGS).failed_units == ["M"]
    (error,) = column(forum.log.read().filter("status = 'ERROR'"), "error_message")
    assert "would lose their parent in references of post" in error


def test_self_reference_must_be_declared_and_match_key_type(forum):
    with pytest.raises(PolicyError, match="cycle"):
        Policy([Table("post", "M")], [Link("post", "post", "answers", "id")])
    with pytest.raises(PolicyError, match="one column"):
        replace(POST, unique_keys=[("id", "day")])
    for path, error in {
        "quotes.id": "no such",
        "id.x": "no such",
        "day": "unlike",
    }.items():
        with pytest.raises(PolicyError, match=error):
            Policy([replace(POST, self_references=path)]).check(forum.source)
    assert Policy.from_dict(POLICY.to_dict()) == POLICY


@pytest.mark.parametrize(
    "policy", [POLICY, Policy([POST])], ids=["with-votes", "alone"]
)
def test_sweep_deletes_late_arriving_descendants_of_purged_rows(
    spark, tmp_path, policy
):
    initial_rows = [
        (1, date(2025, 1, 1), None, None),
        (2, NEW, 1, None),
        (3, NEW, 1, None),
    ]
    source = {
        "post": create_local_df(spark, initial_rows, SCHEMA),
        "vote": spark.range(4, 10, 1, 1),
    }
    forum = Warehouse(spark, str(tmp_path), source)
    run_purge(forum, policy, SETTINGS).require_success()
    # Post 2 was purged along with post 1, post 3 is reinserted, and post 88 never existed.
    late_rows = [
        (4, NEW, 2, None),
        (5, NEW, 6, [([4],)]),
        (6, NEW, 5, None),
        (None, NEW, 1, None),
    ]
    valid_rows = [(3, NEW, None, None), (7, NEW, 3, None), (8, NEW, 88, None)]
    forum.append("post", create_local_df(spark, [*late_rows, *valid_rows], SCHEMA))

    run_purge(forum, policy, replace(SETTINGS, sweep=True)).require_success()
    assert sorted(column(forum.tables["post"], "id")) == [3, 7, 8]
    assert min(column(forum.tables["vote"], "id")) == (7 if policy.links else 4)
