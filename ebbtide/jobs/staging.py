"""Stage and verify the purge output for one unit without publishing it."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import StrEnum
from functools import partial
from operator import add, attrgetter
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from ebbtide.concurrency import OnceCache, map_concurrently, run_concurrently
from ebbtide.functions.expressions import aliased_columns, text, total
from ebbtide.functions.values import count_non_null
from ebbtide.jobs.moves import VerificationError
from ebbtide.jobs.rewrite import Rewrite, WaveDeletions, sum_clearing_metrics
from ebbtide.operators.frames import union_tables, sum_by_table
from ebbtide.operators.integrity import check_written_purge
from ebbtide.operators.positions import POSITION, with_position, needs_positional_split
from ebbtide.operators.preview import payload_impact, preview
from ebbtide.operators.self_references import references
from ebbtide.plans.policy import Link, LinkKind
from ebbtide.plans.purge_plan import SplitTable, UnitPlan
from ebbtide.plans.settings import PurgeAction
from ebbtide.sources.catalog import CatalogStore
from ebbtide.sources.footprint import TableStats, footprints
from ebbtide.sources.scratch import pin
from ebbtide.sources.store import TableStore, TableVersion
from ebbtide.sources.warehouse import Warehouse

BATCH_SCHEMA = "table_name string, batch_number long, rows_affected long"


class Outcome(StrEnum):
    PURGED = "PURGED"
    PREVIEWED = "PREVIEWED"  # Counted by a dry run.
    SKIPPED = "SKIPPED"  # Exists, but is unreachable from any root or depends on a missing table.
    MISSING = "MISSING"
    FAILED = "FAILED"  # Unchanged since the unit's last commit, if any.


@dataclass(frozen=True)
class TableReport:
    """Outcome and metrics of a run for one table. Metrics that do not apply are None.

    ``rows_arrived`` counts rows appended while a wave was being written, and ``arrivals_expired``
    counts the subset that the wave purged. Both are included in the other metrics.
    """

    table_name: str
    outcome: Outcome
    attempt: int | None = None
    rows_before: int | None = None
    rows_expired: int | None = None
    rows_deleted: int | None = None
    rows_after: int | None = None
    file_bytes_before: int | None = None
    file_bytes_after: int | None = None
    payload_cells: int | None = None
    cleared: Sequence[Mapping[str, Any]] = field(default_factory=list)
    rows_arrived: int = 0
    arrivals_expired: int = 0

    def followed_by(self, other: TableReport) -> TableReport:
        """Merge this cumulative report with the next wave's report."""
        if other.outcome == Outcome.FAILED:
            return replace(self, outcome=Outcome.FAILED)
        if other.outcome not in (Outcome.PURGED, Outcome.PREVIEWED):
            return other
        metric_names = (name for name in _ADDED_UP if getattr(other, name) is not None)
        sums = {
            name: getattr(self, name) + getattr(other, name) for name in metric_names
        }
        if other.outcome == Outcome.PREVIEWED:
            return replace(self, **sums)
        return replace(
            other,
            rows_before=other.rows_before + self.rows_deleted,
            file_bytes_before=self.file_bytes_before,
            cleared=sum_clearing_metrics(self.cleared, other.cleared),
            **sums,
        )


_ADDED_UP = (
    "rows_expired",
    "rows_deleted",
    "payload_cells",
    "rows_arrived",
    "arrivals_expired",
)

REPORT_SCHEMA = (
    "table_name string, outcome string, attempt int, rows_before long, rows_expired long, "
    "rows_deleted long, rows_after long, file_bytes_before long, file_bytes_after long, "
    "payload_cells long, cleared array<struct<"
    "column_name string, payload_cells long, changed_cells long, bytes_freed long>>, "
    "rows_arrived long, arrivals_expired long"
)


class Wave(NamedTuple):
    """The batch range ``first`` to ``last``, where ``final`` is the unit's last batch in the run.

    ``cleared`` is the value of ``Backlog.cleared_batches`` at the start of the run.
    """

    first: int
    last: int
    final: int
    cleared: int

    def __str__(self) -> str:
        return f"Batches {self.first} to {self.last} of {self.final}"


@dataclass(frozen=True)
class StagedUnit:
    """Serializable record of everything needed to publish one wave of a unit.

    Attributes:
        reports: one report per table in the unit, in leaf-first order.
        versions: the versions to publish, in order: any cold storage, then the tables, leaf-first.
        dangling: per link, the number of retained rows that the policy intentionally orphans.
        batches: for a batched run, the folder of per-batch counts in ``BATCH_SCHEMA``.
        wave: the batch range that those counts cover.
        is_sweep: whether this is the sweep, which deletes late children after the other waves.
    """

    reports: Sequence[TableReport]
    versions: Mapping[str, TableVersion] = field(default_factory=dict)
    dangling: Mapping[str, int] = field(default_factory=dict)
    seconds: float = 0.0
    batches: str | None = None
    wave: Wave | None = None
    is_sweep: bool = False

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> StagedUnit:
        reports = [TableReport(**report) for report in data["reports"]]
        versions = {
            name: TableVersion.from_dict(raw) for name, raw in data["versions"].items()
        }
        wave = data["wave"] and Wave(*data["wave"])
        return cls(**{**data, "reports": reports, "versions": versions, "wave": wave})

    @property
    def is_last(self) -> bool:
        return not self.wave or self.wave.last == self.wave.final


class WaveVerifier:
    """Verifies each ``SplitTable`` of a unit across waves, caching results by immutable folder."""

    def __init__(self, store: TableStore) -> None:
        self._store = store
        self._sizes: dict[Sequence[str], TableStats] = {}
        self._spared_orphans = OnceCache()

    def measure(self, tables: Mapping[str, SplitTable]) -> dict[str, TableStats]:
        """Return the stats of each table, computing them only for parts not already cached."""
        uncached = {
            f"{kind} {name}": part
            for name, split_table in tables.items()
            for kind, part in split_table._asdict().items()
            if part.folders not in self._sizes
        }
        stats = footprints(
            {label: self._store.read(part) for label, part in uncached.items()}
        )
        self._sizes |= {uncached[label].folders: size for label, size in stats.items()}
        return {
            name: TableStats(
                *map(add, self._sizes[spared.folders], self._sizes[backlog.folders])
            )
            for name, (spared, backlog) in tables.items()
        }

    def rules_out_orphans(
        self, unit: UnitPlan, splits: Mapping[str, SplitTable]
    ) -> bool:
        """Return whether checking each part of ``splits`` separately rules out new orphans.

        This holds if no spared row depends on a backlog row and no backlog row has lost its parent.
        Orphans that the policy allows must be counted on the full tables instead.
        """
        kinds = {link.kind for link in unit.links}
        if not unit.halves or LinkKind.ANY_REFERRER in kinds:
            return False

        def count_spared_orphans() -> dict[Link, int]:
            spared_dfs = {
                name: self._store.read(split.spared) for name, split in splits.items()
            }
            return _count_new_orphans(unit, unit.tables, spared_dfs)

        spared_folders = tuple(split.spared.folders for split in splits.values())
        if self._spared_orphans.get(spared_folders, count_spared_orphans):
            return False
        self.measure(splits)
        if not any(
            self._sizes[split.backlog.folders].row_count for split in splits.values()
        ):
            return True
        backlog_dfs = {
            name: self._store.read(split.backlog) for name, split in splits.items()
        }
        return not _count_new_orphans(unit, unit.cascade.tables, backlog_dfs)


def stage_unit(
    unit: UnitPlan,
    warehouse: Warehouse,
    dry_run: bool,
    write: Callable[[str, WaveDeletions | None], Rewrite],
    verifier: WaveVerifier,
) -> StagedUnit:
    """Execute a unit's plan, calling ``write`` to stage each of its tables by name."""
    if not unit.cascade.tables:
        staged = StagedUnit([])
    elif dry_run:
        staged = _count(warehouse.spark, unit)
    else:
        store = warehouse.store
        is_batched = unit.backlog and unit.changed
        batches_uri, deletions = (
            _count_batches(warehouse, unit) if is_batched else (None, {})
        )
        staged, _ = run_concurrently(
            warehouse.spark,
            lambda: _rewrite(
                store, unit, lambda name: write(name, deletions.get(name)), verifier
            ),
            lambda: (
                _record_expired_parent_keys(warehouse, unit)
                if unit.action is PurgeAction.DELETE
                else None
            ),
        )
        staged = replace(staged, batches=batches_uri)
    skipped = footprints({name: unit.tables[name] for name in unit.skipped})
    unprocessed_reports = [
        *(
            _build_table_report(name, Outcome.SKIPPED, stats, stats)
            for name, stats in skipped.items()
        ),
        *(TableReport(name, Outcome.MISSING) for name in unit.missing),
    ]
    return replace(staged, reports=[*staged.reports, *unprocessed_reports])


def count_arrivals(
    staged: StagedUnit,
    unit: UnitPlan,
    store: TableStore,
    since: Mapping[str, TableVersion],
    until: Mapping[str, TableVersion],
) -> StagedUnit:
    """Add counts of the rows appended between ``since`` and ``until`` to a wave's reports."""
    arrival_dfs = {}
    for name in unit.cascade.tables:
        if folders := store.arrivals(since[name], until[name]):
            split = unit.cascade.split(
                name, store.read(replace(until[name], folders=folders))
            )
            count_cols = aliased_columns(
                rows_arrived="1L", arrivals_expired=f"IF({split.is_expired}, 1L, 0L)"
            )
            arrival_dfs[name] = split.rows.select(*count_cols)
    count_rows = sum_by_table(arrival_dfs).collect() if arrival_dfs else []
    metrics = {row.table_name: row.asDict() for row in count_rows}
    reports = [
        replace(report, **metrics.get(report.table_name, {}))
        for report in staged.reports
    ]
    return replace(staged, reports=reports)


def _build_table_report(
    name: str, outcome: Outcome, before: TableStats, after: TableStats
) -> TableReport:
    return TableReport(
        name,
        outcome,
        rows_before=before.row_count,
        rows_deleted=before.row_count - after.row_count,
        rows_after=after.row_count,
        file_bytes_before=before.file_bytes,
        file_bytes_after=after.file_bytes,
    )


def _count(spark: SparkSession, unit: UnitPlan) -> StagedUnit:
    counts, column_metrics = run_concurrently(
        spark,
        lambda: {row.table_name: row for row in preview(unit.cascade).collect()},
        lambda: (
            payload_impact(unit.cascade).collect()
            if unit.action is PurgeAction.CLEAR
            else []
        ),
    )
    return StagedUnit(
        [
            TableReport(
                name,
                Outcome.PREVIEWED,
                rows_before=counts[name].total_rows,
                rows_expired=counts[name].expired_rows,
                rows_deleted=0,
                rows_after=counts[name].total_rows,
                payload_cells=counts[name].payload_cells,
                cleared=[
                    row.asDict() for row in column_metrics if row.table_name == name
                ],
            )
            for name in unit.cascade.policy.leaf_first()
        ]
    )


def _rewrite(
    store: TableStore,
    unit: UnitPlan,
    write: Callable[[str], Rewrite],
    verifier: WaveVerifier,
) -> StagedUnit:
    spark = store.spark
    tables = unit.cascade.tables
    is_clearing = unit.action is PurgeAction.CLEAR
    rewrites, before = run_concurrently(
        spark,
        lambda: map_concurrently(spark, write, unit.changed),
        lambda: verifier.measure(unit.halves) if unit.halves else footprints(tables),
    )
    written = map_concurrently(
        spark, lambda name: store.read(rewrites[name].version), rewrites
    )
    splits = {
        name: SplitTable.of(r.version, r.spared)
        for name, r in rewrites.items()
        if r.spared
    }
    unsplit_dfs = {name: df for name, df in written.items() if name not in splits}
    links_intact = is_clearing or verifier.rules_out_orphans(unit, splits)
    after, dangling = run_concurrently(
        spark,
        lambda: before | verifier.measure(splits) | footprints(unsplit_dfs),
        lambda: {} if links_intact else _verify_referential_integrity(unit, written),
    )

    reports = []
    for name in unit.cascade.policy.leaf_first():
        report = _build_table_report(name, Outcome.PURGED, before[name], after[name])
        rewrite = rewrites.get(name, Rewrite(TableVersion(name)))
        if report.rows_deleted != rewrite.expired_rows:
            change = f"went from {report.rows_before} to {report.rows_after} rows"
            raise VerificationError(
                f"{name} {change}, but {rewrite.expired_rows} were to go"
            )
        if is_clearing:
            report = replace(
                report,
                payload_cells=rewrite.payload_cells,
                cleared=list(rewrite.cleared),
            )
        reports.append(
            report
            if is_clearing
            else replace(report, rows_expired=rewrite.expired_rows)
        )
    versions = [r.cold for r in rewrites.values()] + [
        r.version for r in rewrites.values()
    ]
    return StagedUnit(reports, {v.table: v for v in versions if v}, dangling)


def _count_batches(
    warehouse: Warehouse, unit: UnitPlan
) -> tuple[str, dict[str, WaveDeletions]]:
    """Write the affected row or cell counts per table and batch, and return the folder URI.

    For a delete, also return each table's deletions so that they need not be recomputed.
    """
    is_clearing = unit.action is PurgeAction.CLEAR
    # Rows in catalog tables are looked up through access paths instead of by position.
    candidates = (
        [] if is_clearing or isinstance(warehouse.store, CatalogStore) else unit.changed
    )
    positions = map_concurrently(
        warehouse.spark, partial(_materialize_delete_positions, unit), candidates
    )
    affected_dfs, total_exprs = {}, {}
    for name in unit.changed:
        table = unit.policy.qualified(name)
        total_exprs[name] = total("rows_affected", where=f"table_name = {text(table)}")
        if positions.get(name):
            affected_dfs[table] = positions[name].selectExpr(
                "batch_number", "1L AS amount"
            )
        else:
            split = unit.cascade.split(name)
            amount = count_non_null(unit.payloads(name)) if is_clearing else "1L"
            batch_cols = aliased_columns(batch_number=split.mark, amount=amount)
            affected_dfs[table] = split.rows.filter(split.is_expired).select(
                *batch_cols
            )
    grouped = union_tables(affected_dfs).groupBy("table_name", "batch_number")
    counts_df = grouped.agg(*aliased_columns(rows_affected="sum(amount)"))
    observation = Observation()
    folder = (warehouse.records / "batches").fresh_folder()
    counts_df.observe(observation, *aliased_columns(**total_exprs)).write.parquet(
        folder.uri
    )
    delete_targets = [] if is_clearing else unit.changed
    return folder.uri, {
        name: WaveDeletions(observation.get.get(name, 0), positions.get(name))
        for name in delete_targets
    }


def _materialize_delete_positions(unit: UnitPlan, name: str) -> DataFrame | None:
    """Materialize each expired row's position and batch, if the table needs a positional split."""
    df = unit.cascade.tables[name]
    if not needs_positional_split(
        df, unit.cascade.split(name), bool(unit.payloads(name))
    ):
        return None
    split = unit.cascade.split(name, with_position(df))
    expired_df = split.rows.filter(split.is_expired)
    return pin(expired_df.select(*POSITION, *aliased_columns(batch_number=split.mark)))


def _record_expired_parent_keys(warehouse: Warehouse, unit: UnitPlan) -> None:
    """Record the keys of parent rows about to be deleted, for use by the late-child filter."""
    cascade = unit.cascade
    links = (link for link in cascade.policy.links if link.kind is LinkKind.CASCADE)
    key_getters = {
        (link.parent, link.parent_columns): partial(cascade.keys, link)
        for link in links
    }
    for table in cascade.self_referencing:
        key_getters[table.name, table.primary_key] = partial(cascade.own_keys, table)
    for parent, get_keys in key_getters.items():
        warehouse.purged_keys.add(*parent, get_keys())


def _count_new_orphans(
    unit: UnitPlan, before: Mapping[str, DataFrame], written: Mapping[str, DataFrame]
) -> dict[Link, int]:
    """Count rows per link whose parent is in ``before`` but not ``written``, omitting zeros."""
    after = {**unit.tables, **written}
    links = unit.links
    for table in filter(attrgetter("self_references"), unit.cascade.policy.tables):
        after[refs_name := f"references of {table.name}"] = references(
            after[table.name], table
        )
        links.append(Link(refs_name, table.name, "source", table.primary_key))
    links_by_key = {(link.child, link.label, link.parent): link for link in links}
    results = (
        check_written_purge(before, after, links).collect() if links_by_key else ()
    )
    return {
        links_by_key[
            row.child_table, row.child_column, row.parent_table
        ]: row.new_orphans
        for row in results
        if row.new_orphans
    }


def _verify_referential_integrity(
    unit: UnitPlan, written: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Raise on new orphans that the policy forbids, and return per-link counts of the rest."""
    dangling = {}
    for link, orphan_count in _count_new_orphans(unit, unit.tables, written).items():
        if link.kind is not LinkKind.ANY_REFERRER:
            raise VerificationError(
                f"{orphan_count} rows would lose their parent in {link}"
            )
        dangling[str(link)] = orphan_count
    return dangling
