"""Data dictionary analysis for determining policy coverage and purge order.

The dictionary has one row per table: ``qualified_name``, ``owner``, ``table_name``, ``size_bytes``,
a ``column_list`` of names and types, and ``foreign_keys``, each with a ``parent``,
``child_cols`` and ``parent_cols``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from ebbtide.functions.expressions import aliased_columns, is_in, text, total
from ebbtide.functions.values import PAYLOAD_TYPES
from ebbtide.operators import graphs
from ebbtide.operators.skew import join_lookup, aggregate_by_key
from ebbtide.plans.policy import Link, Policy
from ebbtide.sources.scratch import pin

# Types of candidate date columns, and name prefixes of dropped and system-generated tables.
DATE_TYPE_NAMES = ("DATE", "TIMESTAMP(6)", "TIMESTAMP(6) WITH TIME ZONE")
SYSTEM_PREFIXES = ("BIN$", "SYS_")
MAX_LISTED_DATE_COLUMNS = 5
LARGE_OBJECT_TYPE_NAMES = ("CLOB", "NCLOB", "BLOB")


def _build_fk_graph(
    dictionary: DataFrame, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return a node per table with the given columns, and an edge to each of its known parents."""
    parents_expr = "array_distinct(foreign_keys.parent) AS parents"
    nodes = graphs.assign_node_ids(
        dictionary.selectExpr("qualified_name", parents_expr, *columns)
    )
    references_df = nodes.selectExpr(
        "node AS source", "* EXCEPT (node)", "explode(parents) AS parent"
    )
    targets_df = nodes.selectExpr("qualified_name AS parent", "node AS target")
    return nodes.drop("parents"), join_lookup(
        references_df.drop("parents"), targets_df, ["parent"], "inner"
    )


def get_declared_links(
    dictionary: DataFrame, policy: Policy, table_names: Iterable[str]
) -> list[Link]:
    """Return the declared foreign keys among the given tables as links for integrity checks.

    Names are uppercase in the dictionary and lowercase in the returned links.
    """
    name_lookup = {policy.qualified(name).upper(): name for name in table_names}
    foreign_keys_df = (
        dictionary.filter(is_in("qualified_name", name_lookup))
        .selectExpr("qualified_name", "inline(foreign_keys)")
        .filter(
            f"{is_in('parent', name_lookup)} AND size(child_cols) > 0 AND size(parent_cols) > 0"
        )
        .selectExpr(
            "qualified_name",
            "parent",
            *(
                f"transform({side}_cols, name -> lower(name))"
                for side in ("child", "parent")
            ),
        )
    )
    fk_rows = sorted(foreign_keys_df.distinct().collect())
    return [
        Link(name_lookup[child], name_lookup[parent], *columns)
        for child, parent, *columns in fk_rows
    ]


def _get_lob_columns(dictionary: DataFrame) -> DataFrame:
    return (
        dictionary.selectExpr(
            "qualified_name", "posexplode(column_list) AS (place, entry)"
        )
        .filter(is_in("entry.data_type", LARGE_OBJECT_TYPE_NAMES))
        .selectExpr(
            "qualified_name",
            "place + 1 AS column_position",
            "entry.column_name",
            "entry.data_type",
        )
    )


def find_payload_columns(dictionary: DataFrame, policy: Policy) -> DataFrame:
    """Return every large object (LOB) column in the dictionary with its policy coverage.

    The ``finding`` is ``DECLARED`` if the policy lists the column, ``MISSED`` if it covers only the
    table, and ``UNCOVERED`` otherwise. Names in the policy are uppercased for comparison.
    """
    payloads_by_table = {
        policy.qualified(table.name).upper(): map(
            str.upper, table.payloads + policy.payload_names
        )
        for table in policy.tables
    }
    when_clauses = (
        f"WHEN {text(name)} THEN IF({is_in('column_name', columns)}, 'DECLARED', 'MISSED')"
        for name, columns in payloads_by_table.items()
    )
    finding_expr = (
        f"CASE qualified_name {' '.join(when_clauses)} ELSE 'UNCOVERED' END AS finding"
    )
    return _get_lob_columns(dictionary).selectExpr("*", finding_expr)


def with_lob_payloads(
    policy: Policy, dictionary: DataFrame, tables: Mapping[str, DataFrame]
) -> Policy:
    """Return the policy with the dictionary's LOB columns added as payloads, if string or binary.

    Column names are matched case-insensitively. Tables missing from the dictionary are unchanged.
    """
    name_lookup = {
        policy.qualified(name).upper(): name for name in policy.names if name in tables
    }
    lob_df = _get_lob_columns(dictionary.filter(is_in("qualified_name", name_lookup)))
    lob_columns = set(
        lob_df.selectExpr("qualified_name", "lower(column_name)").collect()
    )
    return policy.with_payloads(
        {
            name: [
                field.name
                for field in tables[name].schema
                if (qualified_name, field.name.lower()) in lob_columns
                if isinstance(field.dataType, PAYLOAD_TYPES)
            ]
            for qualified_name, name in name_lookup.items()
        }
    )


def fk_coverage(
    dictionary: DataFrame, policy: Policy, max_depth: int = 10
) -> DataFrame:
    """Classify the tables of the policy's owners by purge coverage.

    ``UNCOVERED`` tables reference a ``COVERED`` table within ``max_depth`` foreign key hops, so a
    purge orphans their rows; ``fk_path`` gives the reference chain. The rest are ``STANDALONE``,
    and their ``date_columns`` list candidate columns for making them root tables.
    """
    is_date = (
        f"each.column_name IS NOT NULL AND {is_in('each.data_type', DATE_TYPE_NAMES)}"
    )
    date_cols_expr = f"slice(filter(column_list, each -> {is_date}).column_name, 1, {MAX_LISTED_DATE_COLUMNS})"
    owned_tables_df = dictionary.filter(is_in("owner", policy.owners))
    nodes, edges = _build_fk_graph(
        owned_tables_df, "table_name", "size_bytes", f"{date_cols_expr} AS dates"
    )
    is_covered = is_in(
        "qualified_name", (policy.qualified(name).upper() for name in policy.names)
    )
    paths_df = graphs.shortest_paths(
        edges.selectExpr("target AS source", "source AS target", "table_name AS name"),
        nodes.filter(is_covered).selectExpr("node", "table_name AS name"),
        max_depth,
    )
    is_system = " OR ".join(
        f"startswith(table_name, {text(prefix)})" for prefix in SYSTEM_PREFIXES
    )
    return (
        nodes.join(paths_df, "node", "left")
        .filter(f"depth IS NOT NULL OR NOT ({is_system})")
        .selectExpr(
            "qualified_name",
            "CASE WHEN depth = 0 THEN 'COVERED' WHEN depth > 0 THEN 'UNCOVERED'"
            " ELSE 'STANDALONE' END AS coverage",
            "depth",
            "path AS fk_path",
            "coalesce(size_bytes, 0) AS size_bytes",
            "IF(size(dates) > 0, array_join(dates, ', '), NULL) AS date_columns",
        )
    )


def coverage_totals(coverage_df: DataFrame) -> DataFrame:
    """Aggregate ``fk_coverage`` into table count, total bytes and max depth per coverage class."""
    return coverage_df.groupBy("coverage").agg(
        *aliased_columns(
            table_count="count(*)",
            size_bytes=total("size_bytes"),
            max_depth="max(depth)",
        )
    )


def delete_order(dictionary: DataFrame) -> DataFrame:
    """Assign delete waves in topological order: leaf tables in wave 1, parents after all children.

    The wave is null if a cycle among the table's descendants blocks it. Self-referencing foreign
    keys are ignored.
    """
    nodes, edges = _build_fk_graph(dictionary)
    edges = edges.select("source", "target").filter("source <> target")
    return (
        nodes.join(
            edges.groupBy(*aliased_columns(node="target")).count(), "node", "left"
        )
        .join(graphs.longest_path_lengths(edges), "node", "left")
        .selectExpr(
            "qualified_name",
            "coalesce(count, 0) AS child_tables",
            "IF(count IS NULL, 1, length) AS delete_wave",
        )
    )


def _with_component_stats(
    nodes: DataFrame, components: DataFrame, **measures: str
) -> DataFrame:
    """Add per-component aggregates to each table. Unassigned tables form singleton components."""
    members = nodes.join(components, "node", "left").selectExpr(
        "* EXCEPT (component)", "coalesce(component, node) AS component"
    )
    members = pin(members)
    return join_lookup(
        members,
        aggregate_by_key(members, ["component"], *aliased_columns(**measures)),
        ["component"],
    )


def fk_cycles(dictionary: DataFrame) -> DataFrame:
    """Return the tables in foreign key cycles, grouped by strongly connected component."""
    self_reference_expr = "array_contains(foreign_keys.parent, qualified_name) IS TRUE AS references_itself"
    nodes, edges = _build_fk_graph(dictionary, self_reference_expr)
    components = graphs.strongly_connected_components(edges.select("source", "target"))
    return (
        _with_component_stats(
            nodes,
            components,
            cycle_group="min(qualified_name)",
            group_tables="count(*)",
        )
        .filter("group_tables > 1 OR references_itself")
        .select("qualified_name", "cycle_group", "group_tables", "references_itself")
    )


def fk_table_groups(dictionary: DataFrame) -> DataFrame:
    """Return each table's connected component in the undirected foreign key graph, and its size."""
    nodes, edges = _build_fk_graph(dictionary, "size_bytes")
    return _with_component_stats(
        nodes,
        graphs.connected_components(edges.select("source", "target")),
        group_name="min(qualified_name)",
        group_tables="count(*)",
        group_bytes=total("size_bytes"),
    ).select("qualified_name", "group_name", "group_tables", "group_bytes")
