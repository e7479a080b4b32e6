"""Checks that a database would enforce and files do not: keys, and equality of two tables.

They are aggregations, not joins: both sides are stacked and summed per key, so a key that owns a
third of a table has shrunk to one row per task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from ebbtide.functions.expressions import named, quoted, text, total
from ebbtide.functions.values import comparable, logical_bytes, row_checksum
from ebbtide.operators.cascade import Cascade
from ebbtide.operators.frames import (
    aggregate_rows,
    local_frame,
    session_of,
    stack,
    stack_tables,
    sum_by_table,
)
from ebbtide.plans.policy import Link, Policy, Table

_HASH_SHIFTS = (0, 16, 32, 48)


class _Side(NamedTuple):
    """A table in a tally: SQL for its key, and for the named amounts that each of its rows adds."""

    rows: DataFrame
    key: Sequence[str]
    amounts: Mapping[str, str]


def _side(rows: DataFrame, columns: Iterable[str], **amounts: str) -> _Side:
    return _Side(rows, [quoted(column) for column in columns], amounts)


def _tally(*sides: _Side) -> DataFrame:
    """Sum every amount per key value. ``has_key`` is false where any part of the key is null."""
    names = [name for side in sides for name in side.amounts]
    parts = [f"key_{place}" for place in range(len(sides[0].key))]
    stacked = stack(
        side.rows.selectExpr(
            *(f"{sql} AS {part}" for sql, part in zip(side.key, parts, strict=True)),
            *(f"BIGINT({side.amounts.get(name, 0)}) AS {name}" for name in names),
        )
        for side in sides
    )
    has_key = " AND ".join(f"{part} IS NOT NULL" for part in parts)
    return stacked.groupBy(*parts).agg(
        *named(has_key=has_key, **{n: f"sum({n})" for n in names})
    )


def _check_links(
    links: Iterable[Link],
    parents: Callable[[Link], Sequence[_Side]],
    children: Callable[[Link, str], _Side],
    findings: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """One row of ``findings`` per link. Links to the same key share a tally, and a parent scan.

    ``children`` and ``findings`` are given the name under which a link's rows are tallied.
    """
    by_parent: dict[tuple, dict[str, Link]] = {}
    for place, link in enumerate(links):
        by_parent.setdefault((link.parent, link.parent_columns), {})[
            f"link_{place}"
        ] = link

    def check(group: Mapping[str, Link]) -> DataFrame:
        sides = (children(link, counted) for counted, link in group.items())
        reports = (
            {
                "child_table": text(link.child),
                "child_column": text(link.label),
                "parent_table": text(link.parent),
                **findings(counted),
            }
            for counted, link in group.items()
        )
        return aggregate_rows(
            _tally(*parents(next(iter(group.values()))), *sides), reports
        )

    return stack(map(check, by_parent.values()))


def check_foreign_keys(
    tables: Mapping[str, DataFrame], links: Iterable[Link]
) -> DataFrame:
    """Per link: its rows, those with a null key, which are valid, and those without a parent."""

    def findings(counted: str) -> dict[str, str]:
        is_orphan = f"has_key AND parents = 0 AND {counted} > 0"
        return {
            "child_rows": total(counted),
            "null_rows": total(counted, where="NOT has_key"),
            "orphan_rows": total(counted, where=is_orphan),
            "orphan_keys": f"count_if({is_orphan})",
            "is_valid": f"count_if({is_orphan}) = 0",
        }

    return _check_links(
        links,
        lambda link: [_side(tables[link.parent], link.parent_columns, parents="1")],
        lambda link, counted: _side(
            tables[link.child], link.child_columns, **{counted: "1"}
        ),
        findings,
    )


def check_unique_keys(tables: Mapping[str, DataFrame], policy: Policy) -> DataFrame:
    """Per declared key: rows with a null in it, values that repeat, and their surplus rows."""
    return stack(
        _tally(_side(tables[table.name], key, holders="1")).agg(
            *named(
                table_name=text(table.name),
                key_columns=text(",".join(key)),
                row_count=total("holders"),
                null_rows=total("holders", where="NOT has_key"),
                duplicate_keys="count_if(has_key AND holders > 1)",
                surplus_rows=total("holders - 1", where="has_key"),
            )
        )
        for table in policy.tables
        for key in table.unique_keys
    )


def key_flaws(tables: Mapping[str, DataFrame], policy: Policy) -> DataFrame:
    """Check unique and foreign keys together, so that a key that is both is shuffled once.

    There is a row for each unique or referenced key and for each link, with its ``row_count`` and
    ``null_rows``. ``flawed_keys`` are the values that repeat or, for a link, that have no parent,
    and ``flawed_rows`` are all rows that hold one. The policy needs at least one key or link.
    """
    links_to = {
        (table.name, key): {} for table in policy.tables for key in table.unique_keys
    }
    for place, link in enumerate(policy.links):
        links_to.setdefault((link.parent, link.parent_columns), {})[
            f"link_{place}"
        ] = link

    def findings(subject: str, counted: str, flaw: str) -> dict[str, str]:
        return {
            "subject": text(subject),
            "row_count": total(counted),
            "null_rows": total(counted, where="NOT has_key"),
            "flawed_keys": f"count_if(has_key AND {flaw})",
            "flawed_rows": total(counted, where=f"has_key AND {flaw}"),
        }

    def check(name: str, key: Sequence[str], links: Mapping[str, Link]) -> DataFrame:
        sides = [_side(tables[name], key, holders="1")]
        reports = [findings(f"{name}({','.join(key)})", "holders", "holders > 1")]
        for counted, link in links.items():
            sides.append(
                _side(tables[link.child], link.child_columns, **{counted: "1"})
            )
            reports.append(
                findings(str(link), counted, f"holders = 0 AND {counted} > 0")
            )
        return aggregate_rows(_tally(*sides), reports)

    return stack(check(*key, links) for key, links in links_to.items())


def _orphans_after(counted: str) -> dict[str, str]:
    bereft = "has_key AND parents_after = 0"
    new_orphans = total(counted, where=f"{bereft} AND parents_before > 0")
    return {
        "orphans_after": total(counted, where=bereft),
        "new_orphans": new_orphans,
        "is_safe": f"{new_orphans} = 0",
    }


def check_planned_purge(cascade: Cascade) -> DataFrame:
    """Per link: orphans now, orphans after the planned deletion, and those it would newly make."""

    def side(name: str, columns: Sequence[str], before: str, after: str) -> _Side:
        decides = [link.target_columns for link in cascade.policy.links_into(name)] == [
            columns
        ]
        split, rows = (
            (cascade.summed(name), "_rows") if decides else (cascade.split(name), "1")
        )
        amounts = {before: rows, after: f"IF({split.is_retained}, {rows}, 0)"}
        return _side(split.rows, columns, **amounts)

    def findings(counted: str) -> dict[str, str]:
        already = total(f"{counted}_before", where="has_key AND parents_before = 0")
        return {"orphans_before": already, **_orphans_after(counted)}

    return _check_links(
        cascade.policy.links,
        lambda link: [
            side(link.parent, link.parent_columns, "parents_before", "parents_after")
        ],
        lambda link, counted: side(
            link.child, link.child_columns, f"{counted}_before", counted
        ),
        findings,
    )


def check_written_purge(
    before: Mapping[str, DataFrame],
    after: Mapping[str, DataFrame],
    links: Iterable[Link],
) -> DataFrame:
    """Per link: the orphans in the written tables, and those that had a parent before."""
    return _check_links(
        links,
        lambda link: [
            _side(before[link.parent], link.parent_columns, parents_before="1"),
            _side(after[link.parent], link.parent_columns, parents_after="1"),
        ],
        lambda link, counted: _side(
            after[link.child], link.child_columns, **{counted: "1"}
        ),
        _orphans_after,
    )


def stranded_rows(
    tables: Mapping[str, DataFrame], policy: Policy, links: Sequence[Link], cutoff: date
) -> DataFrame:
    """What the policy would strand in the tables that it lacks but that ``links`` attach to it.

    ``direct_rows`` point at a row that would be deleted. ``stranded_rows`` do so or point at a
    stranded row, at any depth.
    """
    attached = set(policy.names)
    while (
        further := {link.child for link in links if link.parent in attached} - attached
    ):
        attached |= further
    uncovered = sorted(attached - set(policy.names))
    if not uncovered:
        schema = (
            "table_name string, total_rows long, direct_rows long, stranded_rows long"
        )
        return local_frame(session_of(tables), [], schema)
    gaps = [
        link for link in links if link.child in uncovered and link.parent in attached
    ]
    everything = (*policy.tables, *(Table(name, "UNCOVERED") for name in uncovered))
    completed = replace(
        policy,
        tables=tuple(replace(table, unit="ALL") for table in everything),
        links=(*policy.links, *gaps),
    )
    cascade = Cascade.by_age(tables, completed, cutoff)
    counted = {}
    for name in uncovered:
        split = cascade.summed(name)
        paths = zip(split.paths, completed.links_into(name))
        direct = [path for path, link in paths if link.source in policy.names]
        counted[name] = split.rows.selectExpr(
            "_rows AS total_rows",
            f"IF({' OR '.join(direct) or 'false'}, _rows, 0L) AS direct_rows",
            f"IF({split.is_expired}, _rows, 0L) AS stranded_rows",
        )
    return sum_by_table(counted)


def reconcile(
    expected: Mapping[str, DataFrame], actual: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare tables row for row, repeats included, and say which must be redone.

    Null equals null but not empty. Long values are compared by their SHA-256, so payloads are not
    shuffled. A table that ``actual`` lacks counts as empty; one with other columns is an error.
    """
    reports = {}
    for name, rows in expected.items():
        found = actual[name] if name in actual else rows.limit(0)
        if sorted(found.dtypes) != sorted(rows.dtypes):
            raise ValueError(
                f"{name} has the columns {found.dtypes}, not {rows.dtypes}"
            )
        row = [comparable(field) for field in rows.schema]
        tally = _tally(
            _Side(rows, row, {"wanted": "1"}), _Side(found, row, {"found": "1"})
        )
        reports[name] = tally.agg(
            *named(
                expected_rows=total("wanted"),
                actual_rows=total("found"),
                missing_rows=total("wanted - found", where="wanted > found"),
                unexpected_rows=total("found - wanted", where="found > wanted"),
                must_redo="count_if(wanted <> found) > 0",
            )
        )
    return stack_tables(reports)


def fingerprints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: its rows, its logical bytes, and the sum of its row hashes.

    Tables with the same rows in any order have the same fingerprint, and the fingerprints of two
    tables add up to that of their union. Unlike ``reconcile``, this shuffles no rows.
    """

    def terms(rows: DataFrame) -> DataFrame:
        # The hash is summed in 16-bit pieces, which cannot overflow and are faster than decimals.
        measures = named(
            size=logical_bytes(rows.schema), hash=row_checksum(rows.schema)
        )
        pieces = (
            f"(hash >> {shift}) & 65535 AS bits_{shift}" for shift in _HASH_SHIFTS
        )
        return rows.select(*measures).selectExpr("1L AS row_count", "size", *pieces)

    checksum = " + ".join(f"bits_{shift} * {2**shift}BD" for shift in _HASH_SHIFTS)
    summed = sum_by_table({name: terms(rows) for name, rows in tables.items()})
    return summed.select(
        "table_name", "row_count", *named(logical_bytes="size", checksum=checksum)
    )
