"""What a purge would remove, worked out without removing anything."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.expressions import all_present, named, quoted, text, total
from ebbtide.functions.values import present_cells
from ebbtide.operators.cascade import Cascade
from ebbtide.operators.expiry import MARK, Lookup, cascade_any
from ebbtide.operators.frames import local_frame, session_of, stack_tables, sum_by_table
from ebbtide.operators.skew import number_rows, one_row_per, running_total
from ebbtide.plans.policy import Link, LinkKind, Policy, PolicyError
from ebbtide.sources.scratch import pin

# What clearing comes to: values that are not null, those that are not yet empty, and their bytes.
CLEARING_MEASURES = {
    "payload_cells": "IF({size} >= 0, 1L, 0L)",
    "changed_cells": "IF({size} > 0, 1L, 0L)",
    "bytes_freed": "coalesce({size}, 0L)",
}


def preview(cascade: Cascade) -> DataFrame:
    """Per table: total, expired and retained rows, and the non-null payloads of expired rows."""
    counted = {}
    for name, rows in cascade.tables.items():
        cells = present_cells(cascade.policy.payload_columns(name, rows))
        split = cascade.summed(name, _cells=cells)
        counted[name] = split.rows.selectExpr(
            "_rows AS total_rows",
            f"IF({split.is_expired}, _rows, 0L) AS expired_rows",
            f"IF({split.is_expired}, 0L, _rows) AS retained_rows",
            f"IF({split.is_expired}, _cells, 0L) AS payload_cells",
        )
    return sum_by_table(counted)


def clearing_measures(column: str) -> dict[str, str]:
    """SQL for the ``CLEARING_MEASURES`` of one payload value."""
    size = f"octet_length({quoted(column)})"
    return {kind: sql.format(size=size) for kind, sql in CLEARING_MEASURES.items()}


def payload_impact(cascade: Cascade) -> DataFrame:
    """Per table and payload column, the ``CLEARING_MEASURES`` summed over the expired rows."""
    kinds = list(CLEARING_MEASURES)
    expired, every_column = {}, []
    for name, rows in cascade.tables.items():
        measures, stacked = {}, []
        columns = cascade.policy.payload_columns(name, rows)
        for place, column in enumerate(columns):
            own = {
                f"_{kind}_{place}": sql
                for kind, sql in clearing_measures(column).items()
            }
            measures |= own
            stacked += [text(column), *own]
            every_column.append((name, column, *[0] * len(kinds)))
        if columns:
            unpivot = f"stack({len(columns)}, {', '.join(stacked)})"
            expired[name] = cascade.summed(name, **measures).expired.selectExpr(unpivot)
    schema = ", ".join(
        ["table_name string, column_name string", *(f"{k} long" for k in kinds)]
    )
    cells = local_frame(session_of(cascade.tables), every_column, schema)
    if expired:
        cells = cells.union(stack_tables(expired))
    return cells.groupBy("table_name", "column_name").agg(
        *named(**{k: total(k) for k in kinds})
    )


def batch_plan(
    tables: Mapping[str, DataFrame], policy: Policy, cutoff: date, batch_size: int
) -> DataFrame:
    """Divide the expired rows of a one-root policy into batches of ``batch_size`` root keys.

    Batches are numbered in key order, and a dependent row goes with the earliest one that reaches
    it. Per batch: ``first_key``, ``last_key``, ``<table>_rows`` and the running ``rows_so_far``.
    """
    if len(policy.roots) != 1:
        raise PolicyError(
            "a batch plan needs exactly one root; choose it with Policy.for_units"
        )
    if batch_size < 1:
        raise ValueError("batch_size must be 1 or more")
    root = policy.roots[0]
    key = [quoted(column) for column in root.primary_key]
    expired = (
        Cascade.by_age(tables, policy, cutoff)
        .split(root.name)
        .expired_keys(root.primary_key)
    )
    numbered = number_rows(expired.drop(MARK), "_place", key)
    batches = pin(
        numbered.selectExpr(*key, f"(_place - 1) DIV {batch_size} + 1 AS {MARK}")
    )
    by_batch = partial(cascade_any, parents=[Lookup(batches, root.primary_key)])
    cascade = Cascade(tables, policy, {root.name: by_batch})

    root_key = key[0] if len(key) == 1 else f"struct({', '.join(key)})"
    members = {}
    for name in policy.names:
        split = cascade.summed(name)
        members[name] = split.rows.filter(split.is_expired).select(
            "_rows",
            *named(
                batch_number=split.mark, key=root_key if name == root.name else "NULL"
            ),
        )
    counts = {
        f"{name}_rows": total("_rows", f"table_name = {text(name)}") for name in members
    }
    sized = (
        stack_tables(members)
        .groupBy("batch_number")
        .agg(
            *named(
                first_key="min(key)", last_key="max(key)", **counts, _rows="sum(_rows)"
            )
        )
    )
    return running_total(sized, "rows_so_far", F.col("_rows"), ["batch_number"]).drop(
        "_rows"
    )


def never_expiring(tables: Mapping[str, DataFrame], policy: Policy) -> DataFrame:
    """Count the rows that no purge will ever remove, by table and reason.

    ``NULL_DATE`` and ``NO_CHILD`` apply to roots. Other rows have a ``NULL_KEY``, are an
    ``ORPHAN`` or ``UNREFERENCED``, or are ``HELD`` by a linked row that never expires itself.
    ``NO_RULE`` marks a table that the policy gives neither a date nor a link.
    """
    cascade = Cascade.by_age(tables, policy, cutoff=None)

    def holds(link: Link) -> DataFrame:
        source = cascade.split(link.source)
        verdict = "bool_or" if link.kind is LinkKind.LAST_REFERRER else "bool_and"
        return one_row_per(
            source.rows.filter(all_present(link.source_columns)),
            link.source_columns,
            *named(**{MARK: f"{verdict}({source.is_retained})"}),
        )

    reasons = {}
    for table in policy.tables:
        links = policy.links_into(table.name)
        if table.date_column:
            stuck = cascade.summed(table.name).retained
            reason = f"IF({quoted(table.date_column)} IS NULL, 'NULL_DATE', 'NO_CHILD')"
        elif not links:
            stuck = cascade.presummed(table.name)
            reason = "'NO_RULE'"
        else:
            # A row is caught if it has any linked row; its mark says whether they all hold it.
            rows = cascade.presummed(table.name)
            linked = cascade_any(
                rows, [cascade.lookup(link, rows, holds(link)) for link in links]
            )
            stuck = linked.rows.filter(f"{linked.mark} IS NOT FALSE")
            reason = f"IF({linked.is_expired}, 'HELD', {_unlinked_reason(links)})"
        reasons[table.name] = stuck.selectExpr(f"{reason} AS reason", "_rows")
    return (
        stack_tables(reasons)
        .groupBy("table_name", "reason")
        .agg(*named(row_count="sum(_rows)"))
    )


def _unlinked_reason(links: list[Link]) -> str:
    pointers = [
        all_present(link.child_columns) for link in links if not link.is_reversed
    ]
    return (
        f"IF({' OR '.join(pointers)}, 'ORPHAN', 'NULL_KEY')"
        if pointers
        else "'UNREFERENCED'"
    )
