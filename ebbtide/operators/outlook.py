"""How much expires when: reports for choosing a retention and planning runs.

However many cutoffs a report compares, it runs one cascade. Every row gets the day on which it
falls due, those are summed into a histogram with a row per table and day, and the cutoffs are read
off that.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame

from ebbtide.functions.expressions import named, quoted, total
from ebbtide.functions.times import as_datetime, cutoff_for, month_label, month_start
from ebbtide.functions.values import logical_bytes
from ebbtide.operators.cascade import Cascade
from ebbtide.operators.expiry import Rule, Split
from ebbtide.operators.frames import (
    local_frame,
    session_of,
    stack,
    stack_tables,
    with_facts,
)
from ebbtide.plans.policy import Policy, Table


def _histogram(
    cascade: Cascade, step: str, steps: Iterable[int], weighed: bool
) -> DataFrame:
    """Rows and bytes per table and ``step``, an expression over the day ``dated`` of expired rows.

    Retained rows have a null step. Every table has a row for each of ``steps``, and since the
    expression must give no other values, windows over the result stay small.
    """
    dated = {}
    for name, rows in cascade.tables.items():
        size = logical_bytes(rows.schema if weighed else [])
        split = cascade.summed(name, _bytes=size)
        dated[name] = split.rows.selectExpr(
            f"CAST({split.mark_if_expired} AS DATE) AS dated", "_rows", "_bytes"
        )
    counted = stack_tables(dated).selectExpr(
        "table_name", f"CASE WHEN dated IS NOT NULL THEN {step} END", "_rows", "_bytes"
    )
    every_step = local_frame(
        session_of(cascade.tables),
        [(name, each, 0, 0) for each in steps for name in dated],
        "table_name string, step int, row_count long, size_bytes long",
    )
    return (
        every_step.union(counted)
        .groupBy("table_name", "step")
        .agg(*named(row_count=total("row_count"), size_bytes=total("size_bytes")))
    )


def _longest_retention(as_of: date) -> str:
    """SQL for the greatest number of retention days under which a row of day ``dated`` expires."""
    return f"(datediff(DATE '{as_datetime(as_of).date()}', dated) - 1)"


def retention_what_if(
    tables: Mapping[str, DataFrame],
    policy: Policy,
    as_of: date,
    retentions: Iterable[int],
    weighed: bool = True,
) -> DataFrame:
    """The rows and logical bytes that each retention would remove from each table.

    Unless ``weighed``, bytes are left out, and only key and date columns are read.
    """
    longest_first = sorted(set(retentions), reverse=True)
    cascade = Cascade.by_age(tables, policy, cutoff_for(as_of, longest_first[-1]))
    cases = (
        f"WHEN {_longest_retention(as_of)} >= {days} THEN {days}"
        for days in longest_first
    )
    step = f"CASE {' '.join(cases)} END"
    and_longer = "OVER (PARTITION BY table_name ORDER BY step DESC)"
    return (
        _histogram(cascade, step, longest_first, weighed)
        .filter("step IS NOT NULL")
        .selectExpr(
            "step AS retention_days",
            "table_name",
            f"sum(row_count) {and_longer} AS expired_rows",
            *([f"sum(size_bytes) {and_longer} AS expired_bytes"] if weighed else []),
        )
    )


def eligible_volume(
    tables: Mapping[str, DataFrame],
    policy: Policy,
    as_of: date,
    retentions: Iterable[int] = (90,),
) -> DataFrame:
    """Rows older than each retention, going by age alone: childless roots count too."""
    by_age = policy.including_childless()
    return retention_what_if(
        tables, by_age, as_of, retentions, weighed=False
    ).selectExpr("table_name", "retention_days", "expired_rows AS eligible_rows")


def expiry_calendar(
    tables: Mapping[str, DataFrame],
    policy: Policy,
    first_run: date,
    days: int,
    retention_days: int,
) -> DataFrame:
    """For ``days`` daily runs, the rows of each table that fall due and that are left after it.

    The first run takes the whole backlog. Rows that have yet to arrive are not foreseen.
    """
    first_cutoff = cutoff_for(first_run, retention_days)
    cascade = Cascade.by_age(tables, policy, first_cutoff + timedelta(days=days - 1))
    step = f"greatest(datediff(dated, DATE '{first_cutoff}') + 1, 0)"
    and_later = "OVER (PARTITION BY table_name ORDER BY step DESC NULLS FIRST)"
    return (
        _histogram(cascade, step, range(days), weighed=False)
        .selectExpr(
            f"date_add(DATE '{as_datetime(first_run).date()}', step) AS run_date",
            "table_name",
            "row_count AS due_rows",
            f"sum(row_count) {and_later} - row_count AS rows_left",
        )
        .filter("run_date IS NOT NULL")
    )


def retention_for_target(
    tables: Mapping[str, DataFrame],
    policy: Policy,
    as_of: date,
    share: float = 0.5,
    max_retention_days: int = 730,
) -> DataFrame:
    """Per module, the longest retention that frees ``share`` of its bytes; null if none does."""
    cascade = Cascade.by_age(tables, policy, cutoff_for(as_of, 0))
    step = f"least({_longest_retention(as_of)}, {max_retention_days})"
    by_table = _histogram(cascade, step, [max_retention_days], weighed=True)
    modules = [(table.name, table.module) for table in policy.tables]
    by_module = with_facts(
        by_table, modules, "table_name string, module string"
    ).select(
        "module",
        "step",
        *named(
            total_bytes="sum(size_bytes) OVER (PARTITION BY module)",
            freed="sum(size_bytes) OVER (PARTITION BY module ORDER BY step DESC NULLS LAST)",
        ),
    )
    wanted, whole = Fraction(str(share)).as_integer_ratio()
    enough = f"FILTER (WHERE step IS NOT NULL AND freed * {whole}BD >= total_bytes * {wanted}BD)"
    return by_module.groupBy("module", "total_bytes").agg(
        *named(retention_days=f"max(step) {enough}", freed_bytes=f"min(freed) {enough}")
    )


def monthly_volume(tables: Mapping[str, DataFrame], policy: Policy) -> DataFrame:
    """Rows per calendar month, a dependent row going under the month of its root.

    Undated roots and their dependents form a null month. Rows that no root reaches are left out.
    """
    undated = "DATE '+999999-01-01'"

    def by_month(root: Table) -> Rule:
        mark = f"coalesce({month_start(quoted(root.date_column))}, {undated})"
        return lambda rows: Split(rows, rows.columns, "true", "false", mark)

    cascade = Cascade(
        tables, policy, {root.name: by_month(root) for root in policy.roots}
    )
    months = (
        split.rows.filter(split.is_expired).selectExpr(
            f"{split.mark} AS month", "_rows"
        )
        for split in map(cascade.summed, policy.names)
    )
    return (
        stack(months)
        .groupBy("month")
        .agg(*named(total_rows="sum(_rows)"))
        .select(*named(month=month_label(f"nullif(month, {undated})")), "total_rows")
    )
