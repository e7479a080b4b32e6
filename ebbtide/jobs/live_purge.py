"""Purge an operational database in place while its application keeps writing.

Spark reads the key and date columns and computes the cascade. Executors then apply the changes one
table at a time, leaf tables first, in small transactions. The extract may be stale by then, so each
statement rechecks its rows, skipping any that are no longer expired or have gained a child row.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import chain, count, pairwise
from threading import Lock

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbtide.concurrency import OnceCache, map_concurrently, run_concurrently
from ebbtide.jobs.live_statements import build_guarded_statement
from ebbtide.jobs.purge import PurgeResult
from ebbtide.jobs.staging import Outcome, TableReport
from ebbtide.jobs.waves import log_operation
from ebbtide.operators.frames import create_local_df
from ebbtide.operators.inspection import is_simple_file_scan
from ebbtide.operators.preview import preview
from ebbtide.plans.policy import Policy
from ebbtide.plans.purge_plan import UnitPlan, plan_purge
from ebbtide.plans.settings import PurgeAction, Mode, PurgeSettings, SettingsError
from ebbtide.sources.database import ROW_ID_COLUMN, Database
from ebbtide.sources.run_log import ORCHESTRATOR, BufferedRunLogger, new_run_id
from ebbtide.sources.scratch import pin, temporary_pins
from ebbtide.sources.store import TableStore
from ebbtide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

ROWS_PER_COMMIT = 5000


def purge_database(
    warehouse: Warehouse,
    database: Database,
    schemas: Mapping[str, StructType],
    policy: Policy,
    settings: PurgeSettings,
    rows_per_commit: int = ROWS_PER_COMMIT,
    run_id: str | None = None,
) -> PurgeResult:
    """Delete or clear the expired rows of the tables in ``schemas``, logging to the warehouse.

    If a unit fails, its committed changes remain and the other units continue. To resume a failed
    or interrupted run, call again with the same ``run_id`` and settings. The run reuses its
    original key extracts, which is needed for parents whose children have already been deleted.

    A row counts as deleted if it was expired, existed when the call began, and is absent after its
    batch. Task retries therefore do not undercount, and resumed runs do not double count.
    """
    if rows_per_commit < 1:
        raise ValueError("rows_per_commit must be 1 or more")
    if settings.archive or (settings.batch_size and settings.mode is not Mode.FULL):
        raise SettingsError(
            "a live purge reads only keys: it cannot archive, or clear in batches"
        )
    spark = warehouse.spark
    names = [name for name in settings.selected(policy) if name in schemas]
    if any(policy.table(name).self_references for name in names):
        raise SettingsError(
            "a live purge deletes leaves first, so no table may reference itself"
        )
    # Plan against empty tables to validate the policy before querying the database.
    plan_purge(
        {name: create_local_df(spark, [], schemas[name]) for name in names},
        policy,
        settings,
    )

    run_logger = BufferedRunLogger(warehouse.log, run_id or new_run_id())
    start_message = (
        f"Live purge started. batch_size={rows_per_commit}, {settings.describe(policy)}"
    )
    run_logger.add(
        ORCHESTRATOR,
        "RUN_START",
        message=start_message,
        retention_days=settings.retention_days,
    )
    run_logger.flush()
    extracts = TableStore(warehouse.records / "extracts" / run_logger.run_id)
    try:
        is_resumed = len(extracts) > 0
        extract = partial(_extract_key_columns, database, extracts, policy, schemas)
        plan = plan_purge(
            map_concurrently(spark, extract, names), policy, settings, pin_keys=True
        )
        purge = _UnitPurge(database, settings, rows_per_commit, run_logger, is_resumed)
        reports = list(
            chain.from_iterable(map_concurrently(spark, purge.run, plan.units).values())
        )
        result = PurgeResult(warehouse, policy, settings, run_logger.run_id, reports)
        (status, message), elapsed = result.verdict(), run_logger.elapsed
        run_logger.add(
            ORCHESTRATOR, "RUN_END", status, message=message, elapsed_seconds=elapsed
        )
    except Exception as error:
        run_logger.add_error(ORCHESTRATOR, "RUN_END", error)
        raise
    finally:
        run_logger.flush()
    if not result.failed_units:
        _truncate_extracts(extracts)
    return result


def _extract_key_columns(
    database: Database,
    extracts: TableStore,
    policy: Policy,
    schemas: Mapping[str, StructType],
    name: str,
) -> DataFrame:
    """Return a table's key and date columns, extracted once per run, with other columns null."""
    table = policy.table(name)
    required_columns = [
        *policy.deciding_columns(name),
        *(table.primary_key if table.unique_keys else ()),
    ]
    fields = [
        field
        for field in schemas[name]
        if field.name.lower() in map(str.lower, required_columns)
    ]
    if name not in extracts:
        source_df = database.read(extracts.spark, name, fields)
        extracts.publish(extracts.stage(extracts.current(name), source_df))
    omitted_fields = (field for field in schemas[name] if field not in fields)
    return extracts[name].withColumns(
        {f.name: F.lit(None).cast(f.dataType) for f in omitted_fields}
    )


def _truncate_extracts(extracts: TableStore) -> None:
    """Truncate the extracts so that the keys of purged rows are not retained."""
    for version in map(extracts.current, extracts):
        extracts.publish(replace(version, number=version.number + 1, folders=()))
    extracts.remove_superseded()


@dataclass(frozen=True)
class _UnitPurge:
    """Purges units, planning them concurrently but writing to the database one wave at a time."""

    database: Database
    settings: PurgeSettings
    rows_per_commit: int
    journal: BufferedRunLogger
    is_resumed: bool
    turn: Lock = field(default_factory=Lock)

    def run(self, unit: UnitPlan) -> list[TableReport]:
        operation = log_operation(unit.action, self.settings.dry_run)
        names = unit.cascade.policy.leaf_first()
        if unit.gaps:
            self.journal.add(unit.name, operation, "WARNING", message=unit.gaps)
        try:
            with temporary_pins():
                reports = list(self._purge_tables(unit, names))
        except Exception as error:
            logger.exception("unit %s of run %s failed", unit.name, self.journal.run_id)
            self.journal.add_error(unit.name, operation, error)
            reports = [TableReport(name, Outcome.FAILED) for name in names]
        reports += [TableReport(name, Outcome.SKIPPED) for name in unit.skipped]
        return reports + [TableReport(name, Outcome.MISSING) for name in unit.missing]

    def _purge_tables(
        self, unit: UnitPlan, names: Sequence[str]
    ) -> Iterator[TableReport]:
        """Purge each table while Spark counts the unit's rows and prepares the next table."""
        cache, batch_numbers = OnceCache(), count(1)

        def get_waves(name: str) -> Iterable[DataFrame]:
            return cache.get(name, partial(self._waves, unit, name))

        def get_counts() -> dict[str, Row]:
            count_rows = cache.get(None, lambda: preview(unit.cascade).collect())
            return {row.table_name: row for row in count_rows}

        for name, next_name in pairwise([*names, *names[-1:]]):
            spark = unit.tables[name].sparkSession
            apply_changes = partial(
                self._change, unit, name, get_waves(name), batch_numbers
            )
            rows_affected, counts, _ = run_concurrently(
                spark, apply_changes, get_counts, partial(get_waves, next_name)
            )
            yield self._report(unit, counts[name], rows_affected)

    def _pending(self, unit: UnitPlan, name: str) -> DataFrame:
        """Return a table's expired rows, excluding those deleted by an earlier attempt."""
        expired_df = unit.cascade.split(name).expired
        if not self.is_resumed:
            return expired_df
        remaining_ids_df = pin(self.database.read(expired_df.sparkSession, name, []))
        return expired_df.join(remaining_ids_df, ROW_ID_COLUMN, "left_semi")

    def _waves(self, unit: UnitPlan, name: str) -> Iterable[DataFrame]:
        """Split a table's pending row ids into waves.

        The ids are materialized so that range partitioning does not run the cascade's joins twice.
        """
        if self.settings.dry_run or name not in unit.changed:
            return ()
        pending_df = self._pending(unit, name).select(ROW_ID_COLUMN)
        pending_df = pending_df if is_simple_file_scan(pending_df) else pin(pending_df)
        row_count = pending_df.count()
        return (
            self.database.waves(pending_df, row_count, self.rows_per_commit)
            if row_count
            else ()
        )

    def _change(
        self,
        unit: UnitPlan,
        name: str,
        waves: Iterable[DataFrame],
        batch_numbers: Iterator[int],
    ) -> int:
        """Delete or clear rows and return the affected count, logging each commit as a batch."""
        commit_args = self.rows_per_commit, (
            name if unit.action is PurgeAction.DELETE else None
        )
        log_batch = partial(self._log, unit, name)
        rows_affected = 0
        for wave_df in waves:
            statement = build_guarded_statement(
                unit, name, self.database, self.settings.cutoff
            )
            with self.turn:
                commits = self.database.change_rows(wave_df, *statement, *commit_args)
            for (row_count, seconds), batch_number in zip(commits, batch_numbers):
                log_batch(
                    rows_affected=row_count,
                    batch_number=batch_number,
                    elapsed_seconds=seconds,
                )
                rows_affected += row_count
            self.journal.flush()
        return rows_affected

    def _report(self, unit: UnitPlan, counts: Row, rows_affected: int) -> TableReport:
        """Build a table's report, logging a single event if there was nothing to commit."""
        name = counts.table_name
        dry_run = self.settings.dry_run
        if dry_run or not counts.expired_rows or name not in unit.changed:
            self._log(unit, name, rows_affected=counts.expired_rows if dry_run else 0)
        return TableReport(
            name,
            Outcome.PREVIEWED if dry_run else Outcome.PURGED,
            rows_before=counts.total_rows,
            rows_expired=counts.expired_rows,
            rows_deleted=rows_affected if unit.action is PurgeAction.DELETE else 0,
        )

    def _log(self, unit: UnitPlan, name: str, **event_fields: object) -> None:
        event = unit.name, log_operation(unit.action, self.settings.dry_run), "SUCCESS"
        self.journal.add(*event, table_name=unit.policy.qualified(name), **event_fields)
