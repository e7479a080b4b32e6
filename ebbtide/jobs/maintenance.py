"""Run a maintenance window: purge, compact the remaining data, and report the reclaimed space."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ebbtide.jobs.measuring import save_report, take_snapshot
from ebbtide.jobs.purge import PurgeResult, run_purge
from ebbtide.jobs.reclaim import ReclaimResult, reclaim
from ebbtide.operators.run_reports import final_summary, is_operation, filter_by_run
from ebbtide.operators.snapshots import compare_snapshots
from ebbtide.plans.policy import Policy
from ebbtide.plans.settings import SizeMeasure, PurgeSettings
from ebbtide.sources.snapshot_history import AFTER, BEFORE
from ebbtide.sources.store import UnreferencedFolder
from ebbtide.sources.warehouse import Warehouse


@dataclass(frozen=True)
class MaintenanceResult:
    """The result of a maintenance run.

    ``reclaim`` is None after a dry run. ``erased`` lists the deleted folders.
    """

    purge: PurgeResult
    reclaim: ReclaimResult | None = None
    erased: Sequence[UnreferencedFolder] = ()

    def summary(self) -> DataFrame:
        """Return a single-row summary of the purge and reclaim steps."""
        warehouse = self.purge.warehouse
        events_df = filter_by_run(warehouse.log.read(), self.purge.run_id)
        return final_summary(
            events_df, warehouse.snapshots.read(), self.purge.policy.units
        )


def run_maintenance(
    warehouse: Warehouse,
    policy: Policy,
    settings: PurgeSettings | None = None,
    target_file_bytes: int | None = None,
    erase: bool = False,
    dictionary: DataFrame | None = None,
) -> MaintenanceResult:
    """Purge, then reclaim the selected tables under the same run id. A dry run only counts rows.

    If ``erase`` is set, versions that this process wrote and has since superseded are deleted at
    the end; see ``TableStore.remove_superseded``.
    """
    purge_result = run_purge(warehouse, policy, settings, dictionary)
    if purge_result.settings.dry_run:
        return MaintenanceResult(purge_result)
    selected_policy = policy.only(purge_result.settings.selected(policy))
    reclaim_result = reclaim(
        warehouse, selected_policy, target_file_bytes, purge_result.run_id
    )
    deleted_folders = warehouse.remove_superseded() if erase else ()
    result = MaintenanceResult(purge_result, reclaim_result, deleted_folders)
    save_report(warehouse, purge_result.run_id, "final-summary", result.summary)
    return result


@dataclass(frozen=True)
class SnapshotRefresh:
    """The run whose AFTER snapshot was refreshed, and its updated before-and-after comparison."""

    run_id: str
    comparison: DataFrame


def retake_after_snapshot(
    warehouse: Warehouse,
    policy: Policy,
    log_df: DataFrame | None = None,
    measure: SizeMeasure | None = None,
) -> SnapshotRefresh | None:
    """Refresh the AFTER snapshot of the latest finished purge, or return None if there is none.

    The size measure comes from the run's BEFORE snapshot, and a conflicting ``measure`` is
    rejected. Pass ``measure`` for legacy snapshots that do not record one, and ``log_df`` if their
    runs are not in the warehouse log.
    """
    run_ends_df = (warehouse.log.read() if log_df is None else log_df).filter(
        is_operation("RUN_END")
    )
    (run_id,) = run_ends_df.selectExpr(
        "max_by(run_id, struct(log_timestamp, log_id))"
    ).first()
    if run_id is None:
        return None
    names = set(policy.names)
    before_scope = warehouse.snapshots.scope(run_id, BEFORE)
    if has_measure := bool(before_scope and before_scope.measure):
        names = before_scope.tables
        measure = measure or before_scope.measure
    measure = measure or SizeMeasure.FILE_BYTES
    if not take_snapshot(
        warehouse, run_id, policy, AFTER, measure, names, by_component=has_measure
    ):
        raise RuntimeError(f"could not store the snapshot of run {run_id}")
    comparison_df = compare_snapshots(warehouse.snapshots.read(), policy, run_id)
    save_report(warehouse, run_id, "space-comparison", lambda: comparison_df)
    return SnapshotRefresh(run_id, comparison_df)
