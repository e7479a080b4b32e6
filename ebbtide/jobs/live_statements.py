"""Build the SQL statements that purge a live database in batches of rows."""

from __future__ import annotations

from datetime import date

from ebbtide.functions.times import as_datetime
from ebbtide.plans.policy import Link, LinkKind, Policy
from ebbtide.plans.purge_plan import UnitPlan
from ebbtide.plans.settings import PurgeAction
from ebbtide.sources.database import Database


def build_guarded_statement(
    unit: UnitPlan, name: str, database: Database, cutoff: date
) -> tuple[str, list[object]]:
    """Return a DELETE or UPDATE statement and its bind parameters for ``Database.change_rows``.

    The statement skips rows that are no longer expired, have a child that would be orphaned, or
    have already been processed.
    """
    table = database.name_of(name)
    guards = [_expiry_condition(unit.cascade.policy, database, name, row=table)]
    cutoff_params = [as_datetime(cutoff)] * guards[0].count("?")
    if unit.action is PurgeAction.DELETE:
        statement = f"DELETE FROM {table}"
        empty_values = []
        for link in unit.links:
            if link.parent == name and not link.is_reversed:
                child_clause = f"{database.name_of(link.child)} c WHERE {_join_condition(link, 'c', table)}"
                guards.append(f"NOT EXISTS (SELECT 1 FROM {child_clause})")
    else:
        payload_columns = unit.payloads(name)
        dtypes = dict(unit.tables[name].dtypes)
        assignments = (
            f"{column} = CASE WHEN {column} IS NOT NULL THEN ? END"
            for column in payload_columns
        )
        statement = f"UPDATE {table} SET {', '.join(assignments)}"
        empty_values = [
            b"" if dtypes[column] == "binary" else "" for column in payload_columns
        ]
        guards.append(
            " OR ".join(f"LENGTH({column}) > 0" for column in payload_columns)
        )
    conditions = " AND ".join(f"({guard})" for guard in guards)
    return f"{statement} WHERE {conditions}", [*empty_values, *cutoff_params]


def _join_condition(link: Link, child_alias: str, parent_alias: str) -> str:
    join_keys = zip(link.child_columns, link.parent_columns)
    return " AND ".join(
        f"{child_alias}.{column} = {parent_alias}.{key}" for column, key in join_keys
    )


def _expiry_condition(
    policy: Policy, database: Database, name: str, row: str, depth: int = 1
) -> str:
    """Return a SQL predicate for currently expired rows of table ``name``, aliased as ``row``."""
    if date_column := policy.table(name).date_column:
        return f"{row}.{date_column} < ?"
    predicates = []
    for link in policy.links_into(name):
        alias = f"t{depth}"
        join_sql = (
            _join_condition(link, alias, row)
            if link.is_reversed
            else _join_condition(link, row, alias)
        )
        subquery = (
            f"SELECT 1 FROM {database.name_of(link.source)} {alias} WHERE {join_sql}"
        )
        source_expired = _expiry_condition(
            policy, database, link.source, alias, depth + 1
        )
        predicate = f"EXISTS ({subquery} AND ({source_expired}))"
        if link.kind is LinkKind.LAST_REFERRER:
            predicate += f" AND NOT EXISTS ({subquery} AND CASE WHEN {source_expired} THEN 0 ELSE 1 END = 1)"
        predicates.append(f"({predicate})")
    return " OR ".join(predicates)
