"""Partition tables by the columns that a purge filters on.

Root tables are partitioned by month and other tables by key range. Since ids increase over time,
rows that expire together are co-located, so a routine purge rewrites only a few partitions.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from ebbtide.concurrency import map_concurrently, run_concurrently
from ebbtide.functions.expressions import quoted
from ebbtide.functions.values import get_column_type
from ebbtide.jobs.moves import VerificationError
from ebbtide.jobs.reclaim import compact_table, target_file_count
from ebbtide.jobs.recovery import collect_fingerprints
from ebbtide.operators.frames import create_local_df
from ebbtide.plans.policy import Policy
from ebbtide.sources.footprint import TableStats, footprints
from ebbtide.sources.layout import TableLayout, PartitionStrategy
from ebbtide.sources.store import TableVersion
from ebbtide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MAX_KEY_PARTS = 20_000


def purge_column(policy: Policy, name: str) -> str:
    """Return the date column of a root table, or the first cascade key of any other table."""
    table = policy.table(name)
    links = policy.links_into(name)
    return (
        table.date_column
        or (links[0].target_columns if links else table.primary_key)[0]
    )


def _key_layout(df: DataFrame, column: str, num_partitions: int) -> TableLayout:
    """Build a range layout for an integral key, falling back to hash partitioning.

    Quantile bounds keep the partitions balanced despite gaps and outliers in the ids.
    """
    if num_partitions > 1 and isinstance(
        get_column_type(df.schema, column), IntegralType
    ):
        probabilities = [i / num_partitions for i in range(1, num_partitions)]
        quantiles = df.approxQuantile(
            quoted(column), probabilities, relativeError=0.1 / num_partitions
        )
        if bounds := sorted({min(int(quantile), 2**63 - 1) for quantile in quantiles}):
            return TableLayout(PartitionStrategy.BOUNDS, column, bounds=tuple(bounds))
    return TableLayout(PartitionStrategy.HASH, column, num_partitions)


def cluster_for_purge(
    warehouse: Warehouse,
    policy: Policy,
    dated_by: PartitionStrategy = PartitionStrategy.MONTH,
    target_file_bytes: int | None = None,
    force: bool = False,
) -> DataFrame:
    """Partition the policy's tables and report each as ``LAID_OUT``, ``UNCHANGED`` or ``MISSING``.

    Tables that already have the target layout are skipped unless ``force`` is set, which also
    recomputes the key ranges of tables that have grown.
    """
    tables, base_versions = warehouse.open_settled(policy.names)
    policy = policy.fitted(tables)
    policy.only(tables).check(tables)

    def has_target_layout(name: str) -> bool:
        layout = base_versions[name].layout
        if force or not layout or layout.column != purge_column(policy, name):
            return False
        return layout.by == dated_by or not policy.table(name).date_column

    to_rewrite = {
        name: df for name, df in tables.items() if not has_target_layout(name)
    }
    if to_rewrite:
        _rewrite(
            warehouse, policy, to_rewrite, base_versions, dated_by, target_file_bytes
        )
    report_rows = []
    for name in policy.names:
        outcome = (
            "LAID_OUT"
            if name in to_rewrite
            else "UNCHANGED" if name in tables else "MISSING"
        )
        logger.info("layout of %s: %s", name, outcome)
        report_rows.append((name, purge_column(policy, name), outcome))
    schema = "table_name string, layout_column string, outcome string"
    return create_local_df(warehouse.spark, report_rows, schema)


def _rewrite(
    warehouse: Warehouse,
    policy: Policy,
    tables: Mapping[str, DataFrame],
    base_versions: Mapping[str, TableVersion],
    dated_by: PartitionStrategy,
    target_file_bytes: int | None,
) -> None:
    store = warehouse.store
    table_stats = footprints(tables)

    def choose_layout(name: str, stats: TableStats) -> TableLayout:
        column = purge_column(policy, name)
        if policy.table(name).date_column:
            return TableLayout(dated_by, column)
        num_partitions = min(
            target_file_count(store.spark, stats.file_bytes, target_file_bytes),
            MAX_KEY_PARTS,
        )
        return _key_layout(tables[name], column, num_partitions)

    def stage_table(name: str) -> TableVersion:
        base = replace(
            base_versions[name], layout=choose_layout(name, table_stats[name])
        )
        return compact_table(
            store, base, tables[name], table_stats[name], target_file_bytes
        )

    expected, versions = run_concurrently(
        warehouse.spark,
        lambda: collect_fingerprints(tables),
        lambda: map_concurrently(warehouse.spark, stage_table, tables),
    )
    actual = collect_fingerprints(
        map_concurrently(warehouse.spark, lambda n: store.read(versions[n]), tables)
    )
    if mismatched := [name for name in tables if actual[name] != expected[name]]:
        raise VerificationError(
            f"the rows of {', '.join(mismatched)} changed in the rewrite"
        )
    for version in versions.values():
        store.publish(version)
