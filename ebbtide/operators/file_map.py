"""Locate expired data in a table's files to identify which are worth rewriting."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from ebbtide.functions.expressions import aliased_columns, quoted, text, total
from ebbtide.functions.values import logical_bytes
from ebbtide.operators.cascade import Cascade
from ebbtide.operators.frames import union_tables, with_metadata
from ebbtide.plans.policy import OTHER_MODULE, Policy


def file_layout(
    tables: Mapping[str, DataFrame], policy: Policy, cutoff: date
) -> DataFrame:
    """Return each file's size, row count, date range, expired share and reclaimable logical bytes.

    The tables must be read directly from files. Only root tables have a date range, and tables
    outside the policy have no expired rows.
    """
    cascade = Cascade.by_age(tables, policy, cutoff)
    date_columns = {root.name: quoted(root.date_column) for root in policy.roots}
    row_stats_by_table = {}
    for name, df in tables.items():
        metadata_cols = aliased_columns(
            _path="_metadata.file_path",
            _file_bytes="_metadata.file_size",
            _bytes=logical_bytes(df.schema),
        )
        split = cascade.split(name, df.select("*", *metadata_cols))
        row_stats_by_table[name] = split.rows.selectExpr(
            "_path AS file_path",
            "_file_bytes AS file_bytes",
            f"CAST({date_columns.get(name, 'NULL')} AS TIMESTAMP_NTZ) AS dated",
            f"CASE WHEN {split.is_expired} THEN _bytes END AS expired_bytes",
        )
    return (
        union_tables(row_stats_by_table)
        .groupBy("table_name", "file_path", "file_bytes")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                oldest="min(dated)",
                newest="max(dated)",
                expired_rows="count(expired_bytes)",
                expired_share="count(expired_bytes) / count(*)",
                reclaimable_bytes=total("expired_bytes"),
            )
        )
    )


def folder_layout(files_df: DataFrame) -> DataFrame:
    """Aggregate ``file_layout`` by folder and rank each table's folders by reclaimable bytes.

    On ties, the folder with the oldest data ranks first.
    """
    rank_window = "PARTITION BY table_name ORDER BY reclaimable_bytes DESC, oldest NULLS LAST, folder"
    return (
        files_df.groupBy(
            "table_name",
            *aliased_columns(folder="regexp_replace(file_path, '/[^/]*$', '')"),
        )
        .agg(
            *aliased_columns(
                row_count=total("row_count"),
                oldest="min(oldest)",
                newest="max(newest)",
                expired_share="sum(expired_rows) / sum(row_count)",
                reclaimable_bytes=total("reclaimable_bytes"),
                files="count(*)",
                file_bytes=total("file_bytes"),
            )
        )
        .selectExpr("*", f"row_number() OVER ({rank_window}) AS reclaim_rank")
    )


def layout_summary(files_df: DataFrame, policy: Policy) -> DataFrame:
    """Aggregate ``file_layout`` separately by owner, by module and by policy coverage."""
    table_metadata = [
        (name, policy.owner_of(name), policy.module_of(name)) for name in policy.names
    ]
    dimension_labels = (
        f"'OWNER', coalesce(owner, {text(policy.owner)}),"
        f" 'MODULE', coalesce(module, {text(OTHER_MODULE)}),"
        " 'COVERAGE', IF(module IS NULL, 'UNCOVERED', 'COVERED')"
    )
    return (
        with_metadata(
            files_df, table_metadata, "table_name string, owner string, module string"
        )
        .selectExpr("*", f"stack(3, {dimension_labels}) AS (dimension, label)")
        .groupBy("dimension", "label")
        .agg(
            *aliased_columns(
                table_count="count(DISTINCT table_name)",
                row_count=total("row_count"),
                reclaimable_bytes=total("reclaimable_bytes"),
                files="count(*)",
                file_bytes=total("file_bytes"),
            )
        )
    )
