"""Reclaim space by compacting tables into well-sized files and verifying that the data is unchanged."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession

from ebbtide.concurrency import map_concurrently, run_concurrently
from ebbtide.functions.numbers import GIGABYTE, MEGABYTE
from ebbtide.jobs.measuring import file_sizes, take_snapshot
from ebbtide.jobs.moves import VerificationError
from ebbtide.jobs.recovery import ReclaimRecord, collect_fingerprints
from ebbtide.operators.frames import create_local_df
from ebbtide.operators.integrity import check_key_constraints
from ebbtide.operators.run_reports import get_latest_run_id
from ebbtide.plans.policy import Policy, PolicyError
from ebbtide.plans.settings import SizeMeasure
from ebbtide.sources.files import OwnedFolder
from ebbtide.sources.footprint import (
    DataFileStats,
    TableStats,
    get_data_file_stats,
    footprints,
)
from ebbtide.sources.run_log import RECLAIM, BufferedRunLogger, new_run_id
from ebbtide.sources.snapshot_history import AFTER, BEFORE, SizeSnapshot
from ebbtide.sources.store import TableStore, TableVersion
from ebbtide.sources.warehouse import Warehouse

MIN_FILE_BYTES = 4 * MEGABYTE
MAX_FILE_BYTES = 128 * MEGABYTE
# Factor by which a file may exceed the target size before the writer starts a new one.
FILE_SIZE_SLACK = 1.5
# Compact a partition once its file count exceeds this multiple of its target file count.
FRAGMENTATION_LIMIT = 2

REPORT_SCHEMA = (
    "table_name string, row_count long, logical_bytes long, files_before long, files_after long, "
    "file_bytes_before long, file_bytes_after long"
)


@dataclass(frozen=True)
class ReclaimResult:
    """``tables`` reports each table's total rows and bytes, and its file stats before and after."""

    run_id: str
    tables: DataFrame


def target_file_count(
    spark: SparkSession, file_bytes: int, target_file_bytes: int | None
) -> int:
    """Return the number of files a table should be written to.

    The target size defaults to 128 MB, reduced to as little as 4 MB if needed to give each core
    in the cluster a file to write and read.
    """
    if target_file_bytes is None:
        bytes_per_core = math.ceil(file_bytes / spark.sparkContext.defaultParallelism)
        target_file_bytes = min(max(bytes_per_core, MIN_FILE_BYTES), MAX_FILE_BYTES)
    if target_file_bytes < 1:
        raise ValueError("the target file size must be positive")
    return max(1, math.ceil(file_bytes / target_file_bytes))


def compact_table(
    store: TableStore,
    base: TableVersion,
    df: DataFrame,
    size: TableStats,
    target_file_bytes: int | None = None,
    folder: OwnedFolder | None = None,
) -> TableVersion:
    """Stage ``df`` in files close to the target size. ``size`` holds its current stats.

    Tables without a layout are not shuffled: small splits are coalesced and large ones are split
    on write. Otherwise, rows are sorted according to the layout. Data that is not backed by files
    has no known size and keeps its existing parallelism.
    """
    if not size.file_bytes:
        return store.stage(
            base, base.layout.arrange(df) if base.layout else df, folder=folder
        )
    num_files = target_file_count(store.spark, size.file_bytes, target_file_bytes)
    rows_per_file = math.ceil(size.row_count / num_files * FILE_SIZE_SLACK)
    compacted_df = (
        base.layout.arrange(df, num_files) if base.layout else df.coalesce(num_files)
    )
    return store.stage(base, compacted_df, rows_per_file=rows_per_file, folder=folder)


def reclaim(
    warehouse: Warehouse,
    policy: Policy,
    target_file_bytes: int | None = None,
    run_id: str | None = None,
) -> ReclaimResult:
    """Compact the policy's existing tables, publishing them only if all pass verification.

    Partitioned tables have only their fragmented partitions rewritten, but are still measured,
    recorded and verified in full.

    By default, events are logged under the latest finished purge, or under a new run if that purge
    was already reclaimed. An existing BEFORE snapshot is kept; the AFTER snapshot is always retaken.
    """
    tables, base_versions = warehouse.open_settled(policy.names)
    if not tables:
        raise PolicyError("none of the policy's tables exists")
    policy = policy.only(tables).fitted(tables)
    policy.check(tables)
    if not run_id and warehouse.log.folder.names():
        run_id = get_latest_run_id(warehouse.log.read(), "unreclaimed")
    run_logger = BufferedRunLogger(warehouse.log, run_id or new_run_id())
    try:
        return _ReclaimRun(warehouse, policy, target_file_bytes, run_logger).run(
            tables, base_versions
        )
    except Exception as error:
        run_logger.add_error(RECLAIM, "RECLAIM_END", error)
        raise
    finally:
        run_logger.flush()


@dataclass(frozen=True)
class _ReclaimRun:
    warehouse: Warehouse
    policy: Policy
    target_file_bytes: int | None
    journal: BufferedRunLogger
    started: datetime = field(default_factory=datetime.now)

    def run(
        self, tables: Mapping[str, DataFrame], base_versions: Mapping[str, TableVersion]
    ) -> ReclaimResult:
        warehouse = self.warehouse
        spark = self.warehouse.spark
        store = self.warehouse.store
        stats_before = {name: get_data_file_stats(df) for name, df in tables.items()}
        start_message = (
            f"Reclaim started (used={_format_total_gigabytes(stats_before)}GB)"
        )
        self.journal.add(RECLAIM, "RECLAIM_START", message=start_message)

        with self._phase("Record contents"):
            unchanged_versions, dfs_to_compact = self._divide(tables, base_versions)
            folders = {
                name: store.reserve(base) for name, base in base_versions.items()
            }
            scratch_dirs = {name: folder.uri for name, folder in folders.items()}
            run_id = self.journal.run_id
            record, key_checks, table_stats = run_concurrently(
                spark,
                lambda: ReclaimRecord.take(
                    warehouse, run_id, dfs_to_compact, scratch_dirs, unchanged_versions
                ),
                lambda: _check_key_constraints(tables, self.policy),
                lambda: footprints(dfs_to_compact),
            )

        def compact(name: str) -> TableVersion:
            df = dfs_to_compact[name]
            size = table_stats[name]
            target_bytes = self.target_file_bytes
            compacted = compact_table(
                store, base_versions[name], df, size, target_bytes, folders[name]
            )
            return compacted.including(unchanged_versions[name].folders)

        with self._phase("Rewrite tables"):
            staged = map_concurrently(spark, compact, tables)
        with self._phase("Verify tables"):
            self._verify(staged, record, key_checks)
        with self._phase("Publish tables"):
            for name in self.policy.leaf_first():
                store.publish(staged[name])
            record.release(warehouse)

        stats_after = map_concurrently(
            spark, lambda name: get_data_file_stats(store[name]), tables
        )
        self._account(stats_before, stats_after)
        return ReclaimResult(run_id, _report(spark, record, stats_before, stats_after))

    @contextmanager
    def _phase(self, title: str) -> Iterator[None]:
        self.journal.add(RECLAIM, "PHASE_START", message=title)
        self.journal.flush()
        yield
        self.journal.add(RECLAIM, "PHASE_END", message=f"{title}: done")

    def _divide(
        self, tables: Mapping[str, DataFrame], base_versions: Mapping[str, TableVersion]
    ) -> tuple[dict[str, TableVersion], dict[str, DataFrame]]:
        """Return, per table, a version holding only its unchanged folders and the rows to compact."""
        spark = self.warehouse.spark
        store = self.warehouse.store
        target_bytes = self.target_file_bytes
        unchanged_versions = {
            name: replace(base, folders=()) for name, base in base_versions.items()
        }
        dfs_to_compact = dict(tables)
        for name, base in base_versions.items():
            if base.layout:
                fragmented = {
                    partition
                    for partition, (num_files, size_bytes) in store.files_by_part(
                        base
                    ).items()
                    if num_files
                    > FRAGMENTATION_LIMIT
                    * target_file_count(spark, size_bytes, target_bytes)
                }
                unchanged_versions[name] = unchanged_versions[name].including(
                    base.folders_outside(fragmented)
                )
                dfs_to_compact[name] = store.read(base, fragmented)
        return unchanged_versions, dfs_to_compact

    def _verify(
        self,
        staged: Mapping[str, TableVersion],
        record: ReclaimRecord,
        key_checks_before: set[Row],
    ) -> None:
        spark = self.warehouse.spark
        staged_dfs = map_concurrently(
            spark, lambda name: self.warehouse.store.read(staged[name]), staged
        )
        fingerprints, key_checks_after = run_concurrently(
            spark,
            lambda: collect_fingerprints(staged_dfs),
            lambda: _check_key_constraints(staged_dfs, self.policy),
        )
        if mismatched := [
            name for name in staged if fingerprints[name] != record.tables[name].whole
        ]:
            raise VerificationError(
                f"the rows of {', '.join(mismatched)} changed in the rewrite"
            )
        if key_checks_after != key_checks_before:
            raise VerificationError(
                f"keys changed in the rewrite: {key_checks_after - key_checks_before}"
            )

    def _account(
        self,
        stats_before: Mapping[str, DataFileStats],
        stats_after: Mapping[str, DataFileStats],
    ) -> None:
        """Save the size snapshots and log the end of the reclaim."""
        snapshots = self.warehouse.snapshots
        run_logger = self.journal
        if before_scope := snapshots.scope(run_logger.run_id, BEFORE):
            measure = before_scope.measure or SizeMeasure.FILE_BYTES
            names = {*before_scope.tables, *stats_after}
            take_snapshot(
                self.warehouse, run_logger.run_id, self.policy, AFTER, measure, names
            )
        else:
            old_sizes, new_sizes = (
                {name: stats[name].size_bytes for name in stats}
                for stats in (stats_before, stats_after)
            )
            other_tables = set(self.warehouse.tables) - new_sizes.keys()
            other_sizes = file_sizes(self.warehouse, run_logger.run_id, other_tables)
            size_snapshots = SizeSnapshot(
                BEFORE, other_sizes | old_sizes, self.started
            ), SizeSnapshot(AFTER, other_sizes | new_sizes)
            snapshots.record(run_logger.run_id, self.policy, *size_snapshots)
        size_change = f"{_format_total_gigabytes(stats_before)}->{_format_total_gigabytes(stats_after)}GB"
        end_message = f"Reclaim finished: HWM {size_change}, datafile {size_change}"
        elapsed = run_logger.elapsed
        run_logger.add(
            RECLAIM,
            "RECLAIM_END",
            "SUCCESS",
            message=end_message,
            elapsed_seconds=elapsed,
        )


def _format_total_gigabytes(file_stats: Mapping[str, DataFileStats]) -> str:
    return f"{sum(stats.size_bytes for stats in file_stats.values()) / GIGABYTE:.6f}"


def _report(
    spark: SparkSession,
    record: ReclaimRecord,
    stats_before: Mapping[str, DataFileStats],
    stats_after: Mapping[str, DataFileStats],
) -> DataFrame:
    rows = []
    for name, before in stats_before.items():
        fingerprint = record.tables[name].whole
        after = stats_after[name]
        file_metrics = before.files, after.files, before.size_bytes, after.size_bytes
        rows.append(
            (name, fingerprint.row_count, fingerprint.logical_bytes, *file_metrics)
        )
    return create_local_df(spark, rows, REPORT_SCHEMA)


def _check_key_constraints(tables: Mapping[str, DataFrame], policy: Policy) -> set[Row]:
    """Check all unique and foreign keys. Existing violations are allowed but must not change."""
    has_keys = policy.links or any(table.unique_keys for table in policy.tables)
    return set(check_key_constraints(tables, policy).collect()) if has_keys else set()
