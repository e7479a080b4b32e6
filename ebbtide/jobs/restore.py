"""Restore archived rows from cold storage after the retention period has been extended."""

from __future__ import annotations

from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame

from ebbtide.concurrency import map_concurrently, run_concurrently
from ebbtide.jobs.moves import publish_atomically, require_same_rows, stage_shares
from ebbtide.operators.cascade import Cascade
from ebbtide.operators.frames import create_local_df
from ebbtide.operators.positions import split_by_rule
from ebbtide.plans.policy import Policy
from ebbtide.plans.settings import PurgeSettings
from ebbtide.sources.footprint import count_table_rows
from ebbtide.sources.run_log import BufferedRunLogger, new_run_id
from ebbtide.sources.scratch import temporary_pins
from ebbtide.sources.store import TableVersion
from ebbtide.sources.warehouse import Warehouse, cold_name


def restore_rows(
    warehouse: Warehouse, policy: Policy, settings: PurgeSettings
) -> DataFrame:
    """Restore the archived rows that a purge with ``settings`` would have retained.

    Expiry is evaluated on the union of live and archived rows, as if nothing had been purged, so the
    live tables match the result of a single purge with that cutoff. Live rows are never rewritten
    or deleted. Parents are published before their dependents, and readers see all tables change
    atomically. Columns dropped after archiving are restored with the rows to avoid data loss.
    Returns ``rows_restored`` for each table that has cold storage.
    """
    spark, store = warehouse.spark, warehouse.store
    live_dfs, base_versions = warehouse.open_settled(settings.selected(policy))
    cold_tables, cold_versions = warehouse.open_settled(map(cold_name, live_dfs))
    policy = settings.adjust(policy.fitted(live_dfs).reachable(live_dfs))
    names = [
        name for name in reversed(policy.leaf_first()) if cold_name(name) in cold_tables
    ]
    archived_dfs = {name: cold_tables[cold_name(name)] for name in names}
    combined_dfs = live_dfs | {
        n: live_dfs[n].unionByName(archived_dfs[n], allowMissingColumns=True)
        for n in names
    }
    cascade = Cascade.by_age(combined_dfs, policy, settings.cutoff, pin_keys=True)

    def stage_table(name: str) -> list[TableVersion]:
        has_payloads = bool(policy.payload_columns(name, archived_dfs[name]))
        splits = split_by_rule(
            archived_dfs[name], partial(cascade.split, name), has_payloads
        ).splits
        return run_concurrently(
            spark,
            lambda: stage_shares(
                store, base_versions[name], splits, attrgetter("retained")
            ),
            lambda: stage_shares(
                store, cold_versions[cold_name(name)], splits, attrgetter("expired")
            ),
        )

    with temporary_pins():
        dfs_to_restore = map_concurrently(
            spark, lambda name: cascade.split(name, archived_dfs[name]).retained, names
        )
        row_counts = count_table_rows(dfs_to_restore)
        staged = map_concurrently(spark, stage_table, filter(row_counts.get, names))
    if staged:
        staged_dfs = {
            name: list(map(store.read, versions)) for name, versions in staged.items()
        }
        require_same_rows({name: archived_dfs[name] for name in staged}, staged_dfs)

    run_logger = BufferedRunLogger(warehouse.log, new_run_id())
    live_versions = [
        restored.added_to(base_versions[name]) for name, (restored, _) in staged.items()
    ]
    publish_atomically(
        warehouse,
        run_logger.run_id,
        [*live_versions, *(archived for _, archived in staged.values())],
    )
    for name in names:
        event = policy.table(name).unit, "RESTORE", "SUCCESS"
        run_logger.add(
            *event, table_name=policy.qualified(name), rows_affected=row_counts[name]
        )
    run_logger.flush()
    return create_local_df(
        spark, row_counts.items(), "table_name string, rows_restored long"
    )
