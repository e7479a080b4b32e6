"""Reports on table sizes and policy coverage.

Sizes are logical bytes (see ``ebbtide.functions.values``), and every report scans each table once.
For on-disk sizes, which need no scan, see ``ebbtide.sources.footprint``.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from ebbtide.functions.expressions import aliased_columns, text, total
from ebbtide.functions.numbers import MEGABYTE, megabytes, percent, ratio
from ebbtide.functions.values import logical_bytes
from ebbtide.operators.expiry import expire_by_age
from ebbtide.operators.frames import sum_by_table, with_metadata
from ebbtide.plans.policy import Policy

ROW_DATA = "ROW_DATA"


def _payload_fields(
    policy: Policy, table_name: str, df: DataFrame
) -> list[StructField]:
    return [df.schema[column] for column in policy.payload_columns(table_name, df)]


def _with_policy_metadata(
    sizes_df: DataFrame, tables: Mapping[str, DataFrame], policy: Policy
) -> DataFrame:
    metadata_rows = [
        (
            name,
            policy.module_of(name),
            name in policy.names,
            ", ".join(sorted(policy.payload_columns(name, df))) or None,
        )
        for name, df in tables.items()
    ]
    schema = "table_name string, module string, covered boolean, payload_columns string"
    return with_metadata(sizes_df, metadata_rows, schema)


def table_sizes(tables: Mapping[str, DataFrame], policy: Policy) -> DataFrame:
    """Return ``row_count``, ``size_bytes``, ``payload_bytes`` and policy metadata for each table.

    Column pruning limits the scan to the columns needed for the measures the caller selects.
    """
    sizes_by_table = {
        name: df.selectExpr(
            "1L AS row_count",
            f"{logical_bytes(df.schema)} AS size_bytes",
            f"{logical_bytes(_payload_fields(policy, name, df))} AS payload_bytes",
        )
        for name, df in tables.items()
    }
    return _with_policy_metadata(sum_by_table(sizes_by_table), tables, policy)


def component_sizes(tables: Mapping[str, DataFrame], policy: Policy) -> DataFrame:
    """Return ``size_bytes`` by table and payload column, grouping other columns as ``ROW_DATA``."""
    components = {}
    for table_name, df in tables.items():
        payload_fields = _payload_fields(policy, table_name, df)
        other_fields = [field for field in df.schema if field not in payload_fields]
        components[table_name] = {
            ROW_DATA: other_fields,
            **{field.name: [field] for field in payload_fields},
        }
    size_columns = [
        f"size_{index}" for index in range(max(map(len, components.values())))
    ]

    def select_component_sizes(table_name: str) -> DataFrame:
        size_exprs = dict(
            zip(size_columns, map(logical_bytes, components[table_name].values()))
        )
        return tables[table_name].select(
            *aliased_columns(**{**dict.fromkeys(size_columns, "0L"), **size_exprs})
        )

    metadata_rows = [
        (name, list(table_components)) for name, table_components in components.items()
    ]
    totals_df = sum_by_table({name: select_component_sizes(name) for name in tables})
    return (
        with_metadata(
            totals_df, metadata_rows, "table_name string, components array<string>"
        )
        .selectExpr("*", "posexplode(components) AS (place, component)")
        .selectExpr(
            "table_name",
            "component",
            f"array({', '.join(size_columns)})[place] AS size_bytes",
        )
    )


def module_sizes(sizes_df: DataFrame) -> DataFrame:
    """Aggregate ``table_sizes`` output by module, adding size and payload percentages."""
    return (
        sizes_df.groupBy("module")
        .agg(
            *aliased_columns(
                size_bytes=total("size_bytes"), payload_bytes=total("payload_bytes")
            )
        )
        .selectExpr("*", "sum(size_bytes) OVER () AS all_bytes")
        .selectExpr(
            "module",
            "size_bytes",
            f"{percent('size_bytes', 'all_bytes')} AS size_pct",
            "payload_bytes",
            f"{percent('payload_bytes', 'size_bytes')} AS payload_pct",
        )
    )


def payload_sizes(sizes_df: DataFrame) -> DataFrame:
    """Rank the covered tables with payload data in ``table_sizes`` output by payload size."""
    return sizes_df.filter("covered AND payload_bytes > 0").selectExpr(
        "table_name",
        "module",
        "payload_columns",
        "payload_bytes",
        "row_number() OVER (ORDER BY payload_bytes DESC, table_name) AS size_rank",
    )


def _filter_by_min_size(sizes_df: DataFrame, min_mb: float) -> DataFrame:
    return sizes_df.filter(f"{megabytes('size_bytes')} >= {min_mb}BD")


def size_audit(sizes_df: DataFrame, min_mb: float = 0.01) -> DataFrame:
    """Report ``table_sizes`` output in MB for all tables of at least ``min_mb``, covered or not."""
    return _filter_by_min_size(sizes_df, min_mb).selectExpr(
        "table_name",
        "covered",
        "row_count",
        f"{megabytes('size_bytes')} AS size_mb",
        "payload_columns",
        f"{megabytes('payload_bytes')} AS payload_mb",
        f"{percent('payload_bytes', 'size_bytes')} AS payload_pct",
    )


def coverage_summary(sizes_df: DataFrame, min_mb: float = 0.01) -> DataFrame:
    """Summarize policy coverage and payload share from ``table_sizes`` output in one row.

    Only tables of at least ``min_mb`` are included.
    """
    return (
        _filter_by_min_size(sizes_df, min_mb)
        .agg(
            *aliased_columns(
                covered_bytes=total("size_bytes", where="covered"),
                total_bytes=total("size_bytes"),
                payload_bytes=total("payload_bytes"),
            )
        )
        .selectExpr(
            "covered_bytes",
            "total_bytes - covered_bytes AS uncovered_bytes",
            "total_bytes",
            f"{percent('covered_bytes', 'total_bytes')} AS coverage_pct",
            "payload_bytes",
            f"{percent('payload_bytes', 'total_bytes')} AS payload_pct",
        )
    )


def estimate_savings(
    tables: Mapping[str, DataFrame], policy: Policy, cutoff: date
) -> DataFrame:
    """Estimate the megabytes each purge mode would free, by module and ``TOTAL``, without joins.

    A module is assumed to shrink in proportion to its first root table. If that table is missing
    or empty, the module's full estimate is 0 and other modules are unaffected. Payload estimates
    ignore age, so they are upper bounds. For exact figures, see ``retention_what_if`` and
    ``payload_impact``.
    """
    first_root_by_module = {root.module: root for root in reversed(policy.roots)}
    available_tables = {name: tables[name] for name in policy.names if name in tables}
    sizes_by_table = {}
    for table_name, df in available_tables.items():
        table = policy.table(table_name)
        is_first_root = first_root_by_module.get(table.module) is table
        is_expired = (
            expire_by_age(df, table.date_column, cutoff).is_expired
            if is_first_root
            else "false"
        )
        sizes_by_table[table_name] = df.selectExpr(
            f"{logical_bytes(df.schema)} AS size_bytes",
            f"{logical_bytes(_payload_fields(policy, table_name, df))} AS payload_bytes",
            f"{int(is_first_root)}L AS root_rows",
            f"IF({is_expired}, 1L, 0L) AS old_rows",
        )
    expired_mb_sql = ratio(
        "CAST(sum(size_bytes) AS DECIMAL(19)) * sum(old_rows)",
        f"sum(root_rows) * {MEGABYTE}BD",
        2,
    )
    log_bytes_sql = f"IF(module = {text(policy.log_module)}, sum(size_bytes), 0)"
    estimates = {
        "full_mb": f"coalesce({expired_mb_sql}, 0)",
        "clob_only_mb": megabytes("sum(payload_bytes)"),
        "clob_n_logs_mb": megabytes(f"sum(payload_bytes) + {log_bytes_sql}"),
    }
    return (
        _with_policy_metadata(sum_by_table(sizes_by_table), available_tables, policy)
        .groupBy("module")
        .agg(*aliased_columns(**estimates))
        .rollup("module")
        .agg(
            *aliased_columns(
                **{
                    column: f"CAST(sum({column}) AS DECIMAL(18, 2))"
                    for column in estimates
                }
            )
        )
        .selectExpr("coalesce(module, 'TOTAL') AS module", *estimates)
    )
