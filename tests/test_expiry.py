"""Tests for expiry rules and cascades, using hand-computed cases and a row-by-row reference."""

from __future__ import annotations

from datetime import date
from functools import cache
from random import Random

import pytest

from ebbtide import (
    PAYMENTS_POLICY,
    Cascade,
    Link,
    Policy,
    PurgeSettings,
    Table,
    plan_purge,
)
from ebbtide.operators.expiry import (
    KeyLookup,
    cascade_any,
    cascade_child,
    count_by_path,
    expire_by_age,
)
from ebbtide.operators.frames import create_local_df, union_tables
from ebbtide.operators.payloads import clear_payload_by_age, clear_payload_by_keys
from ebbtide.operators.preview import payload_impact
from tests.extracts import CUTOFF, NEW, OLD
from tests.support import assert_same_rows, to_multiset, column


@pytest.fixture
def roots(spark):
    df = create_local_df(
        spark, enumerate([OLD, CUTOFF, NEW, None], 1), "root long, at timestamp_ntz"
    )
    return expire_by_age(df, "at", CUTOFF)


def test_only_rows_strictly_before_the_cutoff_expire(roots):
    assert column(roots.expired, "root") == [1]
    assert column(roots.retained, "root") == [2, 3, 4]


@pytest.mark.parametrize("kind", ["date", "timestamp", "timestamp_ntz"])
def test_cutoff_is_midnight_for_all_date_types(spark, kind):
    values_sql = "('2025-05-31 23:59:59'), ('2025-06-01 00:00:00')"
    df = spark.sql(
        f"SELECT col1 AS written, CAST(col1 AS {kind}) AS at FROM VALUES {values_sql}"
    )
    split = expire_by_age(df, "at", date(2025, 6, 1))
    assert column(split.expired, "written") == ["2025-05-31 23:59:59"]


def test_expiry_cascades_to_children_and_preserves_duplicates(spark, roots):
    rows = [(10, 1), (10, 1), (11, 2), (12, None), (13, 99)]
    child_df = create_local_df(spark, rows, "id long, root long")
    split = cascade_child(child_df, roots.expired.union(roots.expired), ["root"])
    assert to_multiset(split.expired) == to_multiset(rows[:2])
    assert to_multiset(split.retained) == to_multiset(rows[2:])


def test_row_with_two_parents_expires_once_via_first_matching_path(spark, roots):
    payments = create_local_df(
        spark, [(10, 1), (10, 1), (11, 2)], "payment long, root long"
    )
    payments = cascade_child(payments, roots.expired, ["root"])
    rows = [(1, None), (None, 10), (1, 10), (2, 10), (2, 11), (None, None)]
    parents = {"root": roots, "payment": payments}
    split = cascade_any(
        create_local_df(spark, rows, "root long, payment long"),
        [
            KeyLookup(parent.expired_keys([key]), [key])
            for key, parent in parents.items()
        ],
    )
    assert to_multiset(split.expired) == to_multiset(rows[:4])
    path_counts_df = count_by_path(split, ["ROOT", "PAYMENT"])
    assert to_multiset(path_counts_df) == to_multiset(
        [("ROOT", 2, 1), ("PAYMENT", 2, 0), ("KEPT", 2, 0)]
    )


@pytest.mark.parametrize(
    ("protect_shared", "expired"), [(False, [7, 8, 10]), (True, [7])]
)
def test_referenced_rows_expire_with_their_referrers(spark, protect_shared, expired):
    referrer_rows = [(OLD, 7), (OLD, 8), (NEW, 8), (OLD, None), (OLD, 10), (None, 10)]
    trail_df = create_local_df(spark, referrer_rows, "at timestamp_ntz, id long")
    policy = Policy(
        [Table("trail", "M", date_column="at"), Table("kept", "M")],
        [
            Link(
                "trail",
                "kept",
                "id",
                kind="last_referrer" if protect_shared else "any_referrer",
            )
        ],
    )
    cascade = Cascade.by_age(
        {"trail": trail_df, "kept": spark.range(7, 11)}, policy, CUTOFF
    )
    split = cascade.split("kept")
    assert sorted(column(split.expired, "id")) == expired


@pytest.mark.parametrize(
    ("require_child", "retained"), [(True, {2, 3, None}), (False, {3})]
)
def test_old_childless_parents_are_retained_only_when_child_is_required(
    spark, require_child, retained
):
    rows = [(1, OLD), (2, OLD), (3, NEW), (None, OLD)]
    tables = {
        "file": create_local_df(spark, rows, "id long, at timestamp_ntz"),
        "piece": create_local_df(spark, [(1,), (1,), (3,), (None,)], "id long"),
    }
    policy = Policy(
        [
            Table("file", "M", date_column="at", needs_child=require_child),
            Table("piece", "M"),
        ],
        [Link("piece", "file", "id")],
    )
    file_split, piece_split = map(Cascade.by_age(tables, policy, CUTOFF).split, tables)
    assert set(column(file_split.retained, "id")) == retained
    assert to_multiset(file_split.retained) + to_multiset(
        file_split.expired
    ) == to_multiset(rows)
    assert to_multiset(piece_split.retained) == to_multiset([(3,), (None,)])


def test_composite_keys_and_unusual_column_names(spark):
    parents = [("a", 1, OLD), ("a", 2, NEW), ("b", None, OLD)]
    children = [("a", 1, [1]), ("a", 2, [2]), ("b", None, [3]), ("A", 1, [4])]
    tables = {
        "parent": create_local_df(
            spark, parents, "`a b` string, `n.r` long, `order` timestamp_ntz"
        ),
        "child": create_local_df(
            spark, children, "`x.y` string, `from` int, nested array<int>"
        ),
    }
    policy = Policy(
        [
            Table("parent", "M", date_column="order", needs_child=True),
            Table("child", "M"),
        ],
        [Link("child", "parent", ("x.y", "from"), ("a b", "n.r"))],
    )
    cascade = Cascade.by_age(tables, policy, CUTOFF)
    assert sorted(column(cascade.split("child").retained, "nested")) == [[2], [3], [4]]
    assert to_multiset(cascade.split("parent").retained) == to_multiset(parents[1:])


def test_clear_payload_empties_values_and_preserves_nulls(spark):
    schema = "at timestamp_ntz, body string, seal binary"
    rows = [(OLD, "é", b"\xff"), (OLD, "", None), (OLD, None, b"")]
    rows += [(NEW, "x", b"y"), (None, "z", b"")]
    df = create_local_df(spark, rows, schema)
    cleared_df = clear_payload_by_age(df, "at", CUTOFF, ["body", "seal"])
    assert to_multiset(cleared_df) == to_multiset([(OLD, "", b""), *rows[1:]])
    assert_same_rows(
        clear_payload_by_age(cleared_df, "at", CUTOFF, ["body", "seal"]), cleared_df
    )

    policy = Policy([Table("t", "M", date_column="at", payloads=("body", "seal"))])
    impact_df = payload_impact(Cascade.by_age({"t": df}, policy, CUTOFF))
    assert to_multiset(impact_df) == to_multiset(
        [("t", "body", 2, 1, 2), ("t", "seal", 2, 1, 1)]
    )


def test_clear_payload_requires_keys_and_string_or_binary_columns(spark):
    df = create_local_df(spark, [(1, "a"), (None, "b")], "id long, body string")
    assert_same_rows(clear_payload_by_keys(df, df.limit(0), ["id"], ["body"]), df)
    assert_same_rows(clear_payload_by_keys(df, df, ["id"], []), df)
    with pytest.raises(TypeError):
        clear_payload_by_keys(df, df, ["id"], ["id"])


@pytest.mark.parametrize("variant", [False, True])
def test_payments_policy_matches_reference_implementation(spark, variant):
    policy, rng = PAYMENTS_POLICY, Random(variant)
    rows_by_table, tables = {}, {}
    for table in policy.tables:
        keys = {*policy.deciding_columns(table.name), *sum(table.unique_keys, ())}
        domains = {key: ("long", [None, *range(5)]) for key in sorted(keys)}
        domains |= {payload: ("string", ["x"]) for payload in table.payloads}
        if table.date_column:
            domains[table.date_column] = (
                "timestamp_ntz",
                [OLD, OLD, NEW, CUTOFF, None],
            )
        random_rows = [
            (row_id, *(rng.choice(values) for _, values in domains.values()))
            for row_id in range(10)
        ]
        schema = ", ".join(
            [
                "row int",
                *(f"{name} {data_type}" for name, (data_type, _) in domains.items()),
            ]
        )
        tables[table.name] = create_local_df(spark, random_rows, schema)
        rows_by_table[table.name] = [
            dict(zip(["row", *domains], row)) for row in random_rows
        ]

    def find_matching_rows(row, key, other_table):
        return [
            other_row
            for other_row in rows_by_table[other_table]
            if row[key] is not None and other_row[key] == row[key]
        ]

    @cache
    def is_expired(name, row_id):
        table = policy.table(name)
        row = rows_by_table[name][row_id]
        if table.date_column:
            if table.needs_child and not variant:
                if not find_matching_rows(
                    row, "file_dispatching_id", "directory_dispatching"
                ):
                    return False
            return row[table.date_column] == OLD
        for link in policy.links_into(name):
            linked_rows = find_matching_rows(row, link.label, link.source)
            expired_flags = [
                is_expired(link.source, linked_row["row"]) for linked_row in linked_rows
            ]
            if any(expired_flags) and (
                all(expired_flags) or not (link.is_reversed and variant)
            ):
                return True
        return False

    settings = PurgeSettings(
        date(2025, 7, 1), protect_shared=variant, purge_childless=variant
    )
    retained = plan_purge(tables, policy, settings).results()
    expected = [
        (name, row_id)
        for name in rows_by_table
        for row_id in range(10)
        if not is_expired(name, row_id)
    ]
    assert to_multiset(
        union_tables({name: retained[name].select("row") for name in retained})
    ) == to_multiset(expected)
    assert 30 < len(expected) < 240
