"""Write the rows of a table that a purge retains, rewriting as little data as possible.

* Partitioned tables have only their affected partitions rewritten. When expiry depends only on the
  date, expired monthly and weekly partitions are dropped by name, and only row counts are read.
* Small key sets are broadcast. With large ones, tables without payload columns use a shuffle join,
  and tables with payload columns are split by row position so that payloads are never shuffled.
* Catalog tables are searched using their buckets and indexes, which are preserved on write.
* A multi-wave run separates out the backlog in the first wave, and later waves rewrite only that.
* Row counts and positions found while counting delete batches are reused instead of recomputed.
* Rows that arrive during a wave are written separately, unless they change which other rows expire.
  If they can only add to a deletion, the rows already deleted are not re-evaluated.
* A sweep of late-arriving child rows rewrites only the folders that contain them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import cache, partial
from operator import attrgetter
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql.types import DateType, TimestampNTZType

from ebbtide.concurrency import run_concurrently
from ebbtide.functions.expressions import aliased_columns, total
from ebbtide.functions.values import get_column_type
from ebbtide.jobs.moves import (
    merge_versions,
    require_same_rows,
    stage_shares,
    write_splits_concurrently,
)
from ebbtide.operators.access_paths import split_by_access_paths
from ebbtide.operators.expiry import MARK, KeyLookup, ExpirySplit, cascade_any
from ebbtide.operators.payloads import clear_payloads
from ebbtide.operators.positions import (
    ShardedSplit,
    split_by_rule,
    with_position,
    split_at,
    split_excluding_positions,
)
from ebbtide.operators.preview import CLEARING_MEASURES, clearing_measures
from ebbtide.plans.purge_plan import SplitTable, UnitPlan
from ebbtide.plans.settings import PurgeAction
from ebbtide.sources.catalog import CatalogStore
from ebbtide.sources.store import TableStore, TableVersion, part_name
from ebbtide.sources.warehouse import cold_name

_PLACE = "xxhash64(_metadata.file_path, _metadata.row_index)"
_FOLDER = "element_at(split(_metadata.file_path, '/'), -2)"


def sum_clearing_metrics(
    left_metrics: Sequence[Mapping], right_metrics: Sequence[Mapping]
) -> list[dict[str, Any]]:
    """Sum two sets of ``CLEARING_MEASURES`` for the same payload columns."""
    return [
        {
            **left,
            **{metric: left[metric] + right[metric] for metric in CLEARING_MEASURES},
        }
        for left, right in zip(left_metrics, right_metrics, strict=True)
    ]


class Rewrite(NamedTuple):
    """The result of staging a table rewrite.

    Attributes:
        expired_rows: the number of rows to delete, counted independently of the write.
        cleared: the ``CLEARING_MEASURES`` of each cleared payload column.
        cold: the cold storage version with the deleted rows appended, if archiving is enabled.
        spared: the folders of ``version`` that later waves of the run can skip.
    """

    version: TableVersion
    expired_rows: int = 0
    cleared: Sequence[dict[str, Any]] = ()
    cold: TableVersion | None = None
    spared: Sequence[str] = ()

    @property
    def payload_cells(self) -> int:
        return sum(metrics["payload_cells"] for metrics in self.cleared)

    def after(self, previous: Rewrite) -> Rewrite:
        """Merge this partial rewrite with a previous rewrite of the table's other rows."""
        metrics = sum_clearing_metrics(self.cleared, previous.cleared)
        version = self.version.including(previous.version.folders)
        cold_version = self.cold and self.cold.including(previous.cold.folders)
        return Rewrite(
            version, self.expired_rows + previous.expired_rows, metrics, cold_version
        )


class WaveDeletions(NamedTuple):
    """The rows that a wave's batches delete from a table. ``positions`` is set only if needed."""

    row_count: int
    positions: DataFrame | None = None


class _Draft(NamedTuple):
    unit: UnitPlan
    base: TableVersion
    written: Rewrite


class Rewriter:
    """Rewrites a unit's tables across waves, tracking which data can be skipped."""

    def __init__(self, store: TableStore) -> None:
        self._store = store
        self._drafts: dict[str, _Draft] = {}
        self._spared: dict[str, Sequence[str]] = {}
        self._folders: dict[str, Sequence[str]] = {}

    def begin_wave(self, base_versions: Mapping[str, TableVersion]) -> None:
        """Start a wave, resetting the skipped folders if another job changed any table in the unit."""
        folders = {name: base.folders for name, base in base_versions.items()}
        rewrites = {name: draft.written for name, draft in self._drafts.items()}
        staged_folders = {
            name: rewrite.version.folders for name, rewrite in rewrites.items()
        }
        if folders == self._folders | staged_folders:
            self._spared |= {name: rewrite.spared for name, rewrite in rewrites.items()}
        elif folders != self._folders:
            self._spared = {}
        self._folders, self._drafts = folders, {}

    def halves(
        self, unit: UnitPlan, base_versions: Mapping[str, TableVersion]
    ) -> dict[str, SplitTable]:
        """Return the split tables if a deletion can be planned on its backlog alone, else ``{}``.

        Every table must already be split, because a skipped row can prevent a row in another table
        from expiring. No table may have grown during the wave, because a late-arriving row can
        cause a skipped row to expire.
        """
        is_unchanged = self._folders == {
            name: base.folders for name, base in base_versions.items()
        }
        all_tables_split = all(self._spared.get(name) for name in unit.changed)
        if unit.action is not PurgeAction.DELETE or not (
            is_unchanged and all_tables_split
        ):
            return {}
        return {
            name: SplitTable.of(base_versions[name], self._spared[name])
            for name in unit.changed
        }

    def write(
        self,
        unit: UnitPlan,
        base: TableVersion,
        has_more_waves: bool = False,
        taken: WaveDeletions | None = None,
    ) -> Rewrite:
        """Stage a table for the current wave, or apply late arrivals if it is already staged."""
        name, store = base.table, self._store
        if isinstance(store, CatalogStore):
            return _rewrite_by_name(unit, store.draft(base), store)
        if draft := self._drafts.get(name):
            rewrite = _apply_late_arrivals(unit, base, store, draft)
        elif skipped_folders := self._spared.get(name):
            backlog_version = base.without(skipped_folders)
            rewrite = _rewrite(
                unit,
                store.read(backlog_version),
                backlog_version,
                store,
                taken if unit.halves else None,
            )
            rewrite = rewrite._replace(
                version=rewrite.version.including(skipped_folders),
                spared=skipped_folders,
            )
        elif has_more_waves and not base.layout:
            rewrite = _rewrite(
                unit, unit.cascade.tables[name], base, store, taken, sets_apart=True
            )
        else:
            rewrite = write_retained(unit, base, store, taken)
        self._drafts[name] = _Draft(unit, base, rewrite)
        return rewrite


def write_retained(
    unit: UnitPlan,
    base: TableVersion,
    store: TableStore,
    taken: WaveDeletions | None = None,
) -> Rewrite:
    """Stage the retained rows of one of the unit's tables as the version following ``base``."""
    if unit.is_sweep and not base.layout:
        return _rewrite_touched_folders(unit, base, store, taken)
    if not (expired_partitions := _expired_partitions(unit, base)):
        return _rewrite(unit, unit.cascade.tables[base.table], base, store, taken)
    pruned_version = replace(
        base, folders=tuple(base.folders_outside(expired_partitions))
    )
    write = partial(_rewrite, unit, store.read(pruned_version), pruned_version, store)
    rewrite, dropped_count = run_concurrently(
        store.spark, write, store.read(base, expired_partitions).count
    )
    return rewrite._replace(expired_rows=rewrite.expired_rows + dropped_count)


def _rewrite_touched_folders(
    unit: UnitPlan, base: TableVersion, store: TableStore, taken: WaveDeletions | None
) -> Rewrite:
    with_folder_df = store.read(base).select("*", *aliased_columns(_folder=_FOLDER))
    affected_folders = (
        unit.affected(base.table, with_folder_df).select("_folder").distinct().collect()
    )
    unchanged_folders = base.without(folder for (folder,) in affected_folders).folders
    affected_version = base.without(unchanged_folders)
    rewrite = _rewrite(
        unit, store.read(affected_version), affected_version, store, taken
    )
    return rewrite._replace(version=rewrite.version.including(unchanged_folders))


def _rewrite_by_name(
    unit: UnitPlan, draft: TableVersion, store: CatalogStore
) -> Rewrite:
    """Stage a catalog table in its existing layout, using its access paths to find expired rows."""
    sharded_split = split_by_access_paths(
        unit.cascade, draft.table, store.access_paths(draft.table)
    )
    rewrite = _rewrite(
        unit, unit.cascade.tables[draft.table], draft, store, shares=sharded_split
    )
    return rewrite._replace(version=store.with_indexes(rewrite.version))


def _apply_late_arrivals(
    unit: UnitPlan, base: TableVersion, store: TableStore, draft: _Draft
) -> Rewrite:
    """Append late-arriving rows to a draft, provided its original set of expired rows is unchanged.

    That set changes when an expired parent arrives after its children. The draft's retained rows
    are then purged again or, if a purged row may now need retaining, the table is fully rewritten.
    """
    retained_version = draft.written.version

    def fingerprint_expired_rows(plan: UnitPlan, rows: DataFrame) -> Row:
        with_position_df = rows.select("*", *aliased_columns(_place=_PLACE))
        expired_df = plan.cascade.split(base.table, with_position_df).expired
        return expired_df.selectExpr("count(*)", "bit_xor(_place)").first()

    def merge_late_arrivals(folders_to_rewrite: Sequence[str] = ()) -> Rewrite:
        pending_version = base.without(draft.base.folders).including(folders_to_rewrite)
        previous_rewrite = draft.written._replace(
            version=retained_version.without(folders_to_rewrite)
        )
        return _rewrite(
            unit, store.read(pending_version), pending_version, store
        ).after(previous_rewrite)

    if not draft.base.number:
        return write_retained(unit, base, store)
    if _covers_earlier_deletes(unit, draft.unit, base.table):
        is_unchanged = unit.affected(base.table, store.read(retained_version)).isEmpty()
        return merge_late_arrivals(() if is_unchanged else retained_version.folders)
    old_fingerprint, new_fingerprint = run_concurrently(
        store.spark,
        partial(
            fingerprint_expired_rows, draft.unit, draft.unit.cascade.tables[base.table]
        ),
        partial(fingerprint_expired_rows, unit, draft.unit.tables[base.table]),
    )
    return (
        merge_late_arrivals()
        if old_fingerprint == new_fingerprint
        else write_retained(unit, base, store)
    )


def _covers_earlier_deletes(unit: UnitPlan, previous_unit: UnitPlan, name: str) -> bool:
    """Return whether the key sets alone prove that ``unit`` deletes every row ``previous_unit`` did."""
    if unit.action is not PurgeAction.DELETE or not unit.cascade.follows_links_only(
        name
    ):
        return False
    for link in unit.cascade.policy.links_into(name):
        current_keys = KeyLookup(unit.cascade.keys(link), link.source_columns)
        if not cascade_any(
            previous_unit.cascade.keys(link).drop(MARK), [current_keys]
        ).retained.isEmpty():
            return False
    return True


def _expired_partitions(unit: UnitPlan, base: TableVersion) -> set[str]:
    """Return the partitions that can be identified as fully expired from their names alone.

    This never applies to time-zone-aware timestamps, whose partition depends on the session that
    wrote them.
    """
    if not (base.layout and unit.drops_all_old_rows(base.table, base.layout.column)):
        return set()
    column_type = get_column_type(unit.tables[base.table].schema, base.layout.column)
    partitions = (
        map(part_name, base.folders)
        if isinstance(column_type, DateType | TimestampNTZType)
        else ()
    )
    return base.layout.parts_before(partitions, unit.cutoff)


def _rewrite(
    unit: UnitPlan,
    rows: DataFrame,
    base: TableVersion,
    store: TableStore,
    taken: WaveDeletions | None = None,
    sets_apart: bool = False,
    shares: ShardedSplit | None = None,
) -> Rewrite:
    name = base.table
    unchanged_folders = []
    positions = taken and taken.positions
    if base.layout:
        affected_partitions = base.layout.parts_of(unit.affected(name, rows))
        rows, unchanged_folders = store.read(
            base, affected_partitions
        ), base.folders_outside(affected_partitions)

    @cache
    def split_rows() -> ShardedSplit:
        if positions:
            return split_at(rows, positions)
        return shares or split_by_rule(
            rows, partial(unit.cascade.split, name), bool(unit.payloads(name))
        )

    if unit.action is PurgeAction.CLEAR and sets_apart:
        return _clear_wave_payloads(unit, rows, split_rows(), base, store)
    if unit.action is PurgeAction.CLEAR:
        rewrite = _clear_payloads(split_rows(), unit.payloads(name), base, store)
        return rewrite._replace(version=rewrite.version.including(unchanged_folders))

    def count_expired_rows() -> int:
        known_count = taken.row_count if taken else split_rows().expired_rows
        return (
            sum(split.expired.count() for split in split_rows().splits)
            if known_count is None
            else known_count
        )

    if sets_apart:
        subsets = _split_remaining_rows(unit, name, rows, positions)
    else:
        subsets = [(split_rows().splits, attrgetter("retained"))]
    write_tasks = (partial(stage_shares, store, base, *subset) for subset in subsets)
    expired_count, *staged = run_concurrently(
        store.spark, count_expired_rows, *write_tasks
    )
    cold_version = (
        _archive_expired_rows(rows, split_rows(), merge_versions(staged), store)
        if unit.archives
        else None
    )
    skipped_folders = staged[0].folders if sets_apart else ()
    return Rewrite(
        merge_versions(staged).including(unchanged_folders),
        expired_count,
        cold=cold_version,
        spared=skipped_folders,
    )


def _split_remaining_rows(
    unit: UnitPlan, name: str, rows: DataFrame, positions: DataFrame | None = None
) -> list[tuple[list[ExpirySplit], Callable]]:
    """Split the rows remaining after a wave into unexpired rows and the backlog for later waves.

    ``positions`` identifies the current wave's rows, if known.
    """
    split_backlog = partial(unit.backlog.cascade.split, name)
    has_payloads = bool(unit.payloads(name))

    def split_later_waves(rows: DataFrame) -> ExpirySplit:
        current_split = unit.cascade.split(name, rows)
        backlog_split = split_backlog(current_split.retained)
        return replace(
            backlog_split, key_sets=[*current_split.key_sets, *backlog_split.key_sets]
        )

    age_split = split_by_rule(rows, split_backlog, has_payloads)
    if age_split.bitmaps:
        wave_positions = (
            positions or unit.cascade.split(name, with_position(rows)).expired
        )
        backlog_splits = split_excluding_positions(
            rows, age_split.bitmaps, wave_positions
        ).splits
    elif positions:
        backlog_splits = [
            split_backlog(split.retained) for split in split_at(rows, positions).splits
        ]
    else:
        backlog_splits = split_by_rule(rows, split_later_waves, has_payloads).splits
    return [
        (age_split.splits, attrgetter("retained")),
        (backlog_splits, attrgetter("expired")),
    ]


def _archive_expired_rows(
    rows: DataFrame, shares: ShardedSplit, retained: TableVersion, store: TableStore
) -> TableVersion:
    """Append expired rows to cold storage and verify that every row is retained or archived."""
    base = store.current(cold_name(name := retained.table))
    archived = stage_shares(store, base, shares.splits, attrgetter("expired"))
    require_same_rows(
        {name: rows}, {name: [store.read(retained), store.read(archived)]}
    )
    return archived.added_to(base)


def _clear_wave_payloads(
    unit: UnitPlan,
    rows: DataFrame,
    shares: ShardedSplit,
    base: TableVersion,
    store: TableStore,
) -> Rewrite:
    """Clear the payloads of the current wave's rows and stage unexpired rows separately.

    Later waves cannot skip cleared rows, since one may replace an equivalent row in a later batch.
    """
    expired_split = ShardedSplit(
        [
            replace(split, rows=split.rows.filter(split.is_expired))
            for split in shares.splits
        ]
    )
    clear_task = partial(
        _clear_payloads, expired_split, unit.payloads(base.table), base, store
    )
    write_tasks = (
        partial(stage_shares, store, base, *subset)
        for subset in _split_remaining_rows(unit, base.table, rows)
    )
    cleared, unexpired, backlog = run_concurrently(
        store.spark, clear_task, *write_tasks
    )
    return cleared._replace(
        version=merge_versions([unexpired, backlog, cleared.version]),
        spared=unexpired.folders,
    )


def _clear_payloads(
    shares: ShardedSplit, columns: Sequence[str], base: TableVersion, store: TableStore
) -> Rewrite:
    write = partial(_write_cleared, columns=columns, base=base, store=store)
    staged, split_metrics = zip(*write_splits_concurrently(store, shares.splits, write))
    totals = sum(split_metrics, Counter())
    column_metrics = [
        {
            "column_name": column,
            **{metric: totals[f"{column} {metric}"] for metric in CLEARING_MEASURES},
        }
        for column in columns
    ]
    return Rewrite(merge_versions(staged), cleared=column_metrics)


def _write_cleared(
    split: ExpirySplit, columns: Sequence[str], base: TableVersion, store: TableStore
) -> tuple[TableVersion, Counter]:
    """Stage a split with its expired payloads cleared, and return the version and its metrics.

    Metrics are observed in the write stage, where each task is counted exactly once.
    """
    agg_exprs = {
        f"{column} {metric}": total(sql, where=split.is_expired)
        for column in columns
        for metric, sql in clearing_measures(column).items()
    }
    observation = Observation()
    observed_split = replace(
        split, rows=split.rows.observe(observation, *aliased_columns(**agg_exprs))
    )
    return store.stage(base, clear_payloads(observed_split, columns)), Counter(
        observation.get
    )
