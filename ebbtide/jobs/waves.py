"""Execute one unit of a purge run with incremental commits.

A *wave* is the work that a unit writes, verifies and commits together: all of its expired rows or,
in a batched run, a range of whole batches. A wave is *committed* by storing a record of its output,
then published table by table in leaf-first order, and logged. The next wave is planned against the
published tables, so an interrupted run keeps its committed work and resumes from there. Once a
delete has stored its backlog separately, its waves are planned against the backlog only.

A wave that fails before its commit has no effect. It is retried by bisection until a single batch
fails, which ends the unit; all earlier batches stay committed. After a second failure the error is
assumed to be persistent, so the half that must contain it is split again without a full retry.

Rows appended to the unit's tables while a wave is being written are handled by a catch-up pass
before the commit: the wave is replanned on the updated tables, and only the changes are written.
A row that arrives after catch-up, or after the wave that deleted its parent, would stay orphaned
forever. A final wave, the *sweep*, deletes these late children, as one extra batch if batched.
If a sweep is requested, a dry run counts it against the rows that its other deletes would retain.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from ebbtide.jobs.rewrite import Rewrite, Rewriter, WaveDeletions
from ebbtide.jobs.staging import (
    BATCH_SCHEMA,
    Outcome,
    StagedUnit,
    TableReport,
    WaveVerifier,
    Wave,
    count_arrivals,
    stage_unit,
)
from ebbtide.operators.late_children import LateChildCascade, find_purged_parents
from ebbtide.plans.policy import Policy
from ebbtide.plans.purge_plan import UnitPlan, plan_unit
from ebbtide.plans.settings import PurgeAction, PurgeSettings
from ebbtide.sources.files import HadoopPath
from ebbtide.sources.run_log import BufferedRunLogger
from ebbtide.sources.scratch import temporary_pins
from ebbtide.sources.store import TableVersion
from ebbtide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Maximum catch-up passes per wave. Rows that arrive during the last pass are left to the sweep.
MAX_CATCH_UPS = 3

Tables = Mapping[str, DataFrame]
Bases = Mapping[str, TableVersion]
Planner = Callable[[Tables, Bases], UnitPlan | None]


def log_operation(action: PurgeAction, dry_run: bool) -> str:
    """Return the operation name under which a unit logs its counts."""
    if dry_run:
        return "DRY_RUN_COUNT"
    return "DELETE" if action is PurgeAction.DELETE else "CLOB_CLEAR"


@dataclass(frozen=True)
class AttemptContext:
    """State shared by all units during one attempt of a run.

    Attributes:
        logged: the highest batch number of each event type logged by earlier attempts, keyed by
            module, operation, table and whether the event belongs to a batch.
        counts: the logged total for each table, populated when its unit finishes.
    """

    warehouse: Warehouse
    policy: Policy
    settings: PurgeSettings
    journal: BufferedRunLogger
    records: HadoopPath
    number: int
    logged: Mapping[tuple, int | None]
    counts: dict[str, int] = field(default_factory=dict)

    def log_once(
        self, module: str, operation: str, status: str, **values: object
    ) -> None:
        if (module, operation, values.get("table_name"), False) not in self.logged:
            self.journal.add(module, operation, status, **values)


class UnitRun:
    """Executes one unit. ``full_plan`` covers the entire unit as of ``base_versions``."""

    def __init__(
        self, attempt: AttemptContext, full_plan: UnitPlan, base_versions: Bases
    ) -> None:
        self._attempt = attempt
        self._whole = full_plan
        self._name = full_plan.name
        self._warehouse = attempt.warehouse
        self._settings = attempt.settings
        self._journal = attempt.journal
        self._records = attempt.records / "units" / full_plan.name
        self._operation = log_operation(full_plan.action, attempt.settings.dry_run)
        self._opened = full_plan.tables, {
            name: base_versions[name] for name in full_plan.tables
        }
        self._rewriter = Rewriter(attempt.warehouse.store)
        self._verifier = WaveVerifier(attempt.warehouse.store)
        self._done: list[StagedUnit] = []
        self._wave: Wave | None = None
        self._failed: list[Wave] = []

    def execute(self) -> list[TableReport]:
        """Finalize the waves committed by earlier attempts, then run the remaining waves."""
        for record in self._records.names():
            self._finish(StagedUnit.from_dict((self._records / record).read_json()))
        while not (self._done and self._done[-1].is_last):
            self._commit(self._stage_or_fail(self._plan))
        if self._needs_sweep():
            self._rewriter = Rewriter(self._warehouse.store)
            planner = (
                self._preview_sweep if self._settings.dry_run else self._plan_sweep
            )
            self._commit(replace(self._stage_or_fail(planner), is_sweep=True))
        reports_by_table: dict[str, list[TableReport]] = {}
        for report in (report for staged in self._done for report in staged.reports):
            reports_by_table.setdefault(report.table_name, []).append(report)
        reports = [
            reduce(TableReport.followed_by, group)
            for group in reports_by_table.values()
        ]
        self._log_totals(reports)
        return reports

    def _commit(self, staged: StagedUnit) -> None:
        # A failure is final once any wave has been committed. Until then, a resumed run retries.
        if staged.versions or self._records.exists():
            (self._records / f"{len(self._done) + 1:010d}.json").create_json(
                asdict(staged)
            )
        self._finish(staged)

    def _stage_or_fail(self, planner: Planner) -> StagedUnit:
        while True:
            self._wave = None
            try:
                with temporary_pins():
                    return self._stage(planner)
            except Exception as error:
                logger.exception(
                    "unit %s of run %s failed", self._name, self._journal.run_id
                )
                wave = self._wave
                if not wave or wave.first == wave.last:
                    message = (
                        wave
                        and f"Batch {wave.first} failed and was not applied: {error}"
                    )
                    self._journal.add_error(
                        self._name, self._operation, error, message=message
                    )
                    table_names = self._whole.policy.names
                    return StagedUnit(
                        [TableReport(name, Outcome.FAILED) for name in table_names]
                    )
                self._failed.append(wave)
                message = f"{wave} failed, and will be tried in halves: {error}"
                self._journal.add(self._name, "RETRY", "WARNING", message=message)

    def _stage(self, planner: Planner) -> StagedUnit:
        """Write and verify the next wave, restaging on appends up to ``MAX_CATCH_UPS`` times."""
        start_time = time.monotonic()
        warehouse = self._warehouse
        dry_run = self._settings.dry_run
        tables, base_versions = self._opened or warehouse.open_settled(
            self._whole.tables
        )
        self._opened, initial_versions = None, base_versions
        self._rewriter.begin_wave(base_versions)
        for catch_ups in range(MAX_CATCH_UPS + 1):
            if not (unit := planner(tables, base_versions)):
                return StagedUnit([], seconds=time.monotonic() - start_time)
            write = partial(self._write, unit, base_versions, is_first=not catch_ups)
            staged = stage_unit(unit, warehouse, dry_run, write, self._verifier)
            has_appends = staged.versions and any(
                map(warehouse.store.arrivals, base_versions.values())
            )
            if not has_appends or catch_ups == MAX_CATCH_UPS:
                break
            tables, base_versions = warehouse.open_settled(tables)
        if catch_ups:
            staged = count_arrivals(
                staged, unit, warehouse.store, initial_versions, base_versions
            )
        for version in staged.versions.values():
            warehouse.store.require_publishable(version)
        return replace(staged, wave=self._wave, seconds=time.monotonic() - start_time)

    def _plan(self, tables: Tables, base_versions: Bases) -> UnitPlan:
        settings = self._settings
        store = self._warehouse.store
        splits = self._rewriter.halves(self._whole, base_versions)
        inputs = {
            **tables,
            **{name: store.read(split.backlog) for name, split in splits.items()},
        }
        unit = plan_unit(
            self._name, inputs, self._attempt.policy, settings, not settings.dry_run
        )
        unit = replace(
            unit, tables={name: tables[name] for name in unit.tables}, halves=splits
        )
        if not (unit.backlog and unit.changed) or settings.dry_run:
            return unit
        if self._done:
            _, committed, final, cleared = self._done[-1].wave
        else:
            committed, cleared, final = (
                0,
                unit.backlog.cleared_batches(),
                settings.batches or math.inf,
            )
            final = max(min(unit.backlog.batch_count() - cleared, final), 1)
        wave_size = math.ceil(final / (settings.waves or final))
        ends = (
            final,
            committed + wave_size - committed % wave_size,
            *self._halfway_points(committed),
        )
        self._wave = wave = Wave(
            committed + 1, min(end for end in ends if end > committed), final, cleared
        )
        return replace(
            unit, cascade=unit.backlog.batches(wave.last, wave.first, cleared)
        )

    def _halfway_points(self, last_committed: int) -> list[int]:
        """Return the bisection points used to isolate a failing batch after ``last_committed``."""
        if self._failed and self._failed[-1].last <= last_committed:
            # The last failed wave has since been fully committed, so the error was transient.
            self._failed.clear()
        midpoints = [(wave.first + wave.last) // 2 for wave in self._failed]
        return (
            [*midpoints, (last_committed + 1 + self._failed[-1].last) // 2]
            if len(midpoints) > 1
            else midpoints
        )

    def _needs_sweep(self) -> bool:
        """Return whether to run a sweep. False if the unit failed or already logged its totals."""
        unit, last_staged = self._whole, self._done[-1]
        if unit.action is not PurgeAction.DELETE or not (
            unit.links or unit.cascade.self_referencing
        ):
            return False
        if any(report.outcome == Outcome.PREVIEWED for report in last_staged.reports):
            return self._settings.sweep
        logged_totals = (key[:2] for key in self._attempt.logged if not key[-1])
        if (
            last_staged.is_sweep
            or not last_staged.versions
            or (self._name, self._operation) in logged_totals
        ):
            return False
        current_versions = {
            name: self._warehouse.store.current(name) for name in unit.changed
        }
        return self._settings.sweep or bool(self._latecomers(current_versions))

    def _latecomers(self, base_versions: Bases) -> dict[str, TableVersion]:
        """Return the folders appended to each table since the first wave last read it."""
        initial = self._done[0].versions
        appended_since = self._warehouse.store.appended_since
        appends = (
            appended_since(initial[name].number, base_versions[name])
            for name in base_versions.keys() & initial.keys()
        )
        return {version.table: version for version in appends if version.folders}

    def _plan_sweep(self, tables: Tables, base_versions: Bases) -> UnitPlan | None:
        """Plan the sweep, or return None if there are no late children.

        Falls back to a full table scan if any of a table's late-arriving folders were deleted.
        """
        settings = self._settings
        store = self._warehouse.store

        def read_late_rows(version: TableVersion) -> DataFrame:
            all_folders_exist = len(store.surviving_folders(version)) == len(
                version.folders
            )
            return store.read(version) if all_folders_exist else tables[version.table]

        late_dfs = {
            name: read_late_rows(v)
            for name, v in self._latecomers(base_versions).items()
        }
        unit = plan_unit(self._name, tables, self._attempt.policy, settings)
        candidates = tables if settings.sweep else late_dfs
        if not (
            parents := find_purged_parents(
                unit.cascade, candidates, self._warehouse.purged_keys
            )
        ):
            return None
        batch = self._done[-1].wave.last + 1 if unit.backlog else 0
        self._wave = Wave(batch, batch, batch, cleared=0) if batch else None
        return replace(unit, cascade=LateChildCascade(unit.cascade, parents, batch))

    def _preview_sweep(self, tables: Tables, base_versions: Bases) -> UnitPlan | None:
        """Plan a dry-run sweep, or return None if the purge would retain no late children."""
        purge = self._plan(tables, base_versions)
        unbatched = replace(self._settings, batch_size=None)
        retained_dfs = {
            **tables,
            **{name: purge.result(name) for name in purge.changed},
        }
        unit = plan_unit(self._name, retained_dfs, self._attempt.policy, unbatched)
        parents = find_purged_parents(
            unit.cascade, retained_dfs, self._warehouse.purged_keys
        )
        return (
            replace(unit, cascade=LateChildCascade(unit.cascade, parents))
            if parents
            else None
        )

    def _write(
        self,
        unit: UnitPlan,
        base_versions: Bases,
        name: str,
        deletions: WaveDeletions | None,
        is_first: bool,
    ) -> Rewrite:
        has_more_waves = bool(self._wave) and self._wave.last < self._wave.final
        rewrite = self._rewriter.write(
            unit, base_versions[name], has_more_waves, deletions
        )
        if is_first:
            self._journal.add(
                self._name,
                "PROGRESS",
                table_name=unit.policy.qualified(name),
                rows_affected=rewrite.expired_rows + rewrite.payload_cells,
                message="Written, not yet published",
            )
            self._journal.flush()
        return rewrite

    def _finish(self, staged: StagedUnit) -> None:
        """Publish and log a committed wave, skipping steps that an earlier attempt completed."""
        metadata = {
            "run_id": self._journal.run_id,
            "attempt": self._attempt.number,
            "published_with": {
                name: version.number for name, version in staged.versions.items()
            },
        }
        attempts = {
            name: self._warehouse.store.commit(version.noting(**metadata)).notes[
                "attempt"
            ]
            for name, version in staged.versions.items()
        }
        reports = [
            replace(r, attempt=attempts.get(r.table_name)) for r in staged.reports
        ]
        self._done.append(replace(staged, reports=reports))
        self._opened = None
        if staged.dangling:
            counts = "; ".join(
                f"{count} in {link}" for link, count in staged.dangling.items()
            )
            message = f"Retained rows now point at a deleted shared row: {counts}"
            self._attempt.log_once(self._name, "VALIDATE", "WARNING", message=message)
        if staged.is_sweep and (
            late_count := sum(report.rows_expired or 0 for report in reports)
        ):
            message = f"{'Counted' if self._settings.dry_run else 'Deleted'} {late_count} late children"
            self._attempt.log_once(self._name, "SWEEP", "INFO", message=message)
        if staged.wave:
            self._log_wave(staged, staged.wave)

    def _log_wave(self, staged: StagedUnit, wave: Wave) -> None:
        def is_logged(operation: str) -> bool:
            events = self._attempt.logged.items()
            prefix = (self._name, operation)
            return any(
                (batch or 0) >= wave.first for key, batch in events if key[:2] == prefix
            )

        if not is_logged(self._operation):
            counts_df = self._warehouse.spark.read.schema(BATCH_SCHEMA).parquet(
                staged.batches
            )
            tables = list(map(self._whole.policy.qualified, self._whole.changed))
            timing_args = range(wave.first, wave.last + 1), staged.seconds
            self._journal.add_batches(
                self._name, self._operation, counts_df, tables, *timing_args
            )
        if not is_logged("COMMIT"):
            self._journal.add(
                self._name,
                "COMMIT",
                batch_number=wave.last,
                rows_affected=sum(
                    self._affected(report) or 0 for report in staged.reports
                ),
                message=f"{wave} committed",
                elapsed_seconds=staged.seconds,
            )
        self._journal.flush()

    def _affected(self, report: TableReport) -> int | None:
        return (
            report.payload_cells
            if self._whole.action is PurgeAction.CLEAR
            else report.rows_expired
        )

    def _log_totals(self, reports: list[TableReport]) -> None:
        """Log per-table totals, with elapsed time on the first only to avoid double counting."""
        unit = self._whole
        log = partial(self._attempt.log_once, self._name)
        if unit.gaps:
            log(self._operation, "WARNING", message=unit.gaps)
        seconds = sum(staged.seconds for staged in self._done)
        for report in (r for r in reports if self._affected(r) is not None):
            table = unit.policy.qualified(report.table_name)
            self._attempt.counts[table] = self._affected(report)
            log_table = partial(
                log, table_name=table, rows_affected=self._affected(report)
            )
            if unit.archives and not self._settings.dry_run:
                log_table(
                    "ARCHIVE", "INFO", message="Copied to cold storage and verified"
                )
            columns = ", ".join(unit.payloads(report.table_name)) or "none"
            message = (
                f"Payload columns: {columns}"
                if unit.action is PurgeAction.CLEAR
                else None
            )
            log_table(
                self._operation, "SUCCESS", message=message, elapsed_seconds=seconds
            )
            seconds = None
        self._journal.flush()
