"""Transitive expiry in self-referencing tables: a row expires if any row it references expires.

The references form a graph over the primary key, which may contain long chains and cycles. A cycle
expires only if one of its rows expires by date or through a row outside the cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ebbtide.functions.expressions import aliased_columns, quoted
from ebbtide.functions.values import values_at_path
from ebbtide.operators.expiry import MARK, ExpirySplit, make_cascade_rule
from ebbtide.operators.graphs import propagate_min_value
from ebbtide.plans.policy import Table
from ebbtide.sources.scratch import pin


def _referenced_keys_sql(df: DataFrame, table: Table) -> str:
    """Build SQL for the array of distinct, non-null keys that a row references."""
    array_exprs = (values_at_path(df.schema, path)[0] for path in table.self_references)
    return f"array_distinct(concat({', '.join(array_exprs)}))"


def references(df: DataFrame, table: Table) -> DataFrame:
    """Return the edges from each referenced key (``source``) to its referrer's key (``target``)."""
    (key_column,) = table.primary_key
    return df.select(
        *aliased_columns(
            source=f"explode({_referenced_keys_sql(df, table)})",
            target=quoted(key_column),
        )
    )


def closure(
    base_split: ExpirySplit, table: Table, deleted_keys_df: DataFrame | None = None
) -> DataFrame:
    """Return the keys of the expired rows in ``base_split`` and all their transitive dependents.

    Each key gets the minimum mark of the rows that cause it to expire. The keys of already deleted
    rows in ``deleted_keys_df`` are also included, along with their dependents.
    """
    seeds_df = base_split.expired_keys(table.primary_key).toDF("node", "value")
    seeds_df = seeds_df if deleted_keys_df is None else seeds_df.union(deleted_keys_df)
    edges_df = references(base_split.rows, table).filter("source <> target").distinct()
    return propagate_min_value(edges_df, seeds_df).toDF(*table.primary_key, MARK)


def cascade_to_dependents(
    base_split: ExpirySplit, table: Table, expired_keys_df: DataFrame
) -> ExpirySplit:
    """Extend ``base_split`` to also expire rows that reference any key in a ``closure`` result.

    To avoid join fan-out, each distinct array of references is evaluated once and joined back to
    the rows by its hash.
    """
    keys_sql = _referenced_keys_sql(base_split.rows, table)
    hash_sql = f"unhex(sha2(to_json({keys_sql}), 256))"
    helper_columns = aliased_columns(
        _own_mark=base_split.mark_if_expired, _list=hash_sql
    )
    df = base_split.rows.select(*map(quoted, base_split.columns), *helper_columns)
    exploded_df = pin(
        df.select("_list", *aliased_columns(_key=f"explode({keys_sql})")).distinct()
    )
    expired_hashes_df = pin(
        make_cascade_rule(expired_keys_df, ["_key"])(exploded_df).expired_keys(
            ["_list"]
        )
    )
    dependent_split = make_cascade_rule(expired_hashes_df, ["_list"])(df)
    return ExpirySplit(
        dependent_split.rows,
        base_split.columns,
        is_expired=f"(_own_mark IS NOT NULL OR {dependent_split.is_expired})",
        is_retained=f"(_own_mark IS NULL AND {dependent_split.is_retained})",
        mark=f"least(_own_mark, {dependent_split.mark})",
        key_sets=[*base_split.key_sets, expired_hashes_df],
    )
