"""Orchestrate a purge run.

Units run concurrently, and each commits, publishes and logs its work incrementally; see ``waves``.
A failed unit is logged and stays at its last commit while the others continue. Committed work is
never replanned: ``resume_purge`` completes an interrupted run from its saved state.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from ebbtide.concurrency import MAX_CONCURRENT_JOBS, map_concurrently
from ebbtide.functions.expressions import aliased_columns, total
from ebbtide.jobs.measuring import file_sizes, save_report, take_snapshot
from ebbtide.jobs.staging import REPORT_SCHEMA, Outcome, TableReport
from ebbtide.jobs.waves import AttemptContext, UnitRun
from ebbtide.operators.dictionary import with_lob_payloads
from ebbtide.operators.frames import create_local_df
from ebbtide.operators.run_reports import (
    IS_ERROR,
    IS_SUCCESS,
    is_operation,
    filter_by_run,
    run_summary,
)
from ebbtide.operators.snapshots import compare_components, compare_snapshots
from ebbtide.plans.policy import Policy
from ebbtide.plans.purge_plan import plan_purge
from ebbtide.plans.settings import SizeMeasure, PurgeSettings
from ebbtide.sources.files import HadoopPath
from ebbtide.sources.run_log import ORCHESTRATOR, BufferedRunLogger, new_run_id
from ebbtide.sources.snapshot_history import AFTER, BEFORE, SizeSnapshot
from ebbtide.sources.store import TableVersion
from ebbtide.sources.warehouse import Warehouse, cold_name

logger = logging.getLogger(__name__)

_RUN_RECORD = "run.json"
_FINISHED_RECORD = "finished.json"


@dataclass(frozen=True)
class PurgeResult:
    """The result of a purge run."""

    warehouse: Warehouse
    policy: Policy
    settings: PurgeSettings
    run_id: str
    reports: Sequence[TableReport]

    @property
    def failed_units(self) -> list[str]:
        failed_tables = (
            report.table_name
            for report in self.reports
            if report.outcome == Outcome.FAILED
        )
        return list(
            dict.fromkeys(self.policy.table(name).unit for name in failed_tables)
        )

    def verdict(self) -> tuple[str, str]:
        """Return the run's final status and message."""
        rows_deleted = sum(report.rows_deleted or 0 for report in self.reports)
        message = f"Purge finished with {rows_deleted} rows deleted"
        if self.failed_units:
            return "WARNING", f"{message}; failed: {', '.join(self.failed_units)}"
        return "SUCCESS", message

    def require_success(self) -> PurgeResult:
        """Return this result, or raise ``RuntimeError`` if any unit failed."""
        if self.failed_units:
            raise RuntimeError(
                f"{self.verdict()[1]}. See run {self.run_id} in the log."
            )
        return self

    def tables(self) -> DataFrame:
        """Return one row per selected table with its ``TableReport``, module, unit and action."""
        actions = self.settings.actions(self.policy)
        rows = []
        for report in self.reports:
            table = self.policy.table(report.table_name)
            rows.append(
                (*astuple(report), table.module, table.unit, actions[table.name])
            )
        schema = f"{REPORT_SCHEMA}, module string, unit string, action string"
        return create_local_df(self.warehouse.spark, rows, schema)

    def summary(self) -> DataFrame:
        """Summarize the run's log events by module."""
        return run_summary(self.warehouse.log.read(), self.run_id)

    def space_comparison(self) -> DataFrame:
        """Compare the sizes of the selected tables before and after the run."""
        selected_policy = self.policy.only(report.table_name for report in self.reports)
        return compare_snapshots(
            self.warehouse.snapshots.read(), selected_policy, self.run_id
        )

    def space_by_component(self) -> DataFrame:
        """Return the space freed per table and component, relative to all warehouse tables."""
        snapshots_df = filter_by_run(self.warehouse.snapshots.read(), self.run_id)
        return compare_components(
            snapshots_df, [report.table_name for report in self.reports]
        )


def run_purge(
    warehouse: Warehouse,
    policy: Policy,
    settings: PurgeSettings | None = None,
    dictionary: DataFrame | None = None,
) -> PurgeResult:
    """Purge the current tables and publish the results. For one unit, see ``Policy.for_units``.

    If a data ``dictionary`` is given, the columns it types as LOBs are also treated as payloads.

    Invalid settings, or a policy that does not match the tables, raise before anything is written.
    """
    settings = settings or PurgeSettings()
    tables, base_versions = warehouse.open_settled(settings.selected(policy))
    if settings.archive:
        warehouse.require_settled(map(cold_name, tables))
    if dictionary is not None:
        policy = with_lob_payloads(policy, dictionary, tables)
    run = _PurgeRun(warehouse, policy, settings, new_run_id(), tables, base_versions)
    run_config = {"policy": policy.to_dict(), "settings": settings.to_dict()}
    (run.records / _RUN_RECORD).create_json(run_config)
    return run.execute()


def resume_purge(warehouse: Warehouse, run_id: str) -> PurgeResult:
    """Resume an interrupted run with its original settings and cutoff.

    Committed waves are preserved, and log events are not duplicated.
    """
    run_config = (_records(warehouse) / run_id / _RUN_RECORD).read_json()
    policy = Policy.from_dict(run_config["policy"])
    settings = PurgeSettings(**run_config["settings"])
    events_df = filter_by_run(warehouse.log.read(), run_id).filter(f"NOT ({IS_ERROR})")
    group_keys = (
        "module",
        "operation",
        "table_name",
        *aliased_columns(of_batch="batch_number IS NOT NULL"),
    )
    logged = {
        row[:-1]: row[-1]
        for row in events_df.groupBy(*group_keys).max("batch_number").collect()
    }
    tables_and_versions = warehouse.open(settings.selected(policy))
    return _PurgeRun(
        warehouse, policy, settings, run_id, *tables_and_versions, logged
    ).execute()


def unfinished_purges(warehouse: Warehouse) -> list[str]:
    """Return the ids of unfinished runs, whether interrupted or still in progress."""
    records_dir = _records(warehouse)
    return [
        run_id
        for run_id in records_dir.names()
        if not (records_dir / run_id / _FINISHED_RECORD).exists()
    ]


def reconcile_runs(warehouse: Warehouse, log_df: DataFrame | None = None) -> DataFrame:
    """Reconcile logged row counts with the counts recorded for each finished run and table.

    The ``verdict`` is ``MATCH``, ``NO_TOTAL`` if the table's total is not in the log, or
    ``MISMATCH`` if that total, or the sum of the table's batches, differs from
    ``recorded_rows``. Pass ``log_df`` to audit a copy of the warehouse log, such as an export.
    """
    (records_dir := _records(warehouse)).make_folder()
    schema = "run_id string, is_batched boolean, counts map<string, long>"
    finished_df = warehouse.spark.read.schema(schema).json(
        records_dir.uri,
        multiLine=True,
        recursiveFileLookup=True,
        pathGlobFilter=_FINISHED_RECORD,
    )
    recorded_df = finished_df.selectExpr(
        "*", "explode(counts) AS (table_name, recorded)"
    ).drop("counts")
    operation_filter = is_operation("DELETE", "CLOB_CLEAR", "DRY_RUN_COUNT")
    aggregations = aliased_columns(
        recorded_rows="max(recorded)",
        total_rows="sum(rows_affected) FILTER (WHERE batch_number IS NULL)",
        batches="count(batch_number)",
        batch_rows=total("rows_affected", where="batch_number IS NOT NULL"),
        is_batched="bool_or(is_batched)",
    )
    verdict_expr = """CASE WHEN total_rows IS NULL THEN 'NO_TOTAL'
        WHEN total_rows = recorded_rows AND batch_rows = IF(is_batched, total_rows, 0) THEN 'MATCH'
        ELSE 'MISMATCH' END AS verdict"""
    return (
        (warehouse.log.read() if log_df is None else log_df)
        .filter(f"{operation_filter} AND {IS_SUCCESS}")
        .unionByName(recorded_df, allowMissingColumns=True)
        .groupBy("run_id", "table_name")
        .agg(*aggregations)
        .filter("recorded_rows IS NOT NULL")
        .selectExpr("* EXCEPT (is_batched)", verdict_expr)
    )


def _records(warehouse: Warehouse) -> HadoopPath:
    return warehouse.records / "purges"


class _PurgeRun:
    """A single attempt of a purge run. For ``logged``, see ``AttemptContext``."""

    def __init__(
        self,
        warehouse: Warehouse,
        policy: Policy,
        settings: PurgeSettings,
        run_id: str,
        tables: Mapping[str, DataFrame],
        base_versions: Mapping[str, TableVersion],
        logged: Mapping[tuple, int | None] | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.policy = policy
        self.settings = settings
        self.run_id = run_id
        self.records = _records(warehouse) / run_id
        self.journal = BufferedRunLogger(warehouse.log, run_id)
        attempt_number = len((self.records / "attempts").names()) + 1
        self.attempt = AttemptContext(
            warehouse,
            policy,
            settings,
            self.journal,
            self.records,
            attempt_number,
            logged or {},
        )
        plan = plan_purge(tables, policy, replace(settings, batch_size=None))
        self.units = [UnitRun(self.attempt, unit, base_versions) for unit in plan.units]

    def execute(self) -> PurgeResult:
        started_at = datetime.now()
        settings = self.settings
        attempt = self.attempt
        (self.records / "attempts" / f"{attempt.number}.json").create_json(
            started_at.isoformat()
        )
        message = f"Purge started. {settings.describe(self.policy)}"
        days = settings.retention_days
        attempt.log_once(
            ORCHESTRATOR, "RUN_START", "INFO", message=message, retention_days=days
        )
        self.journal.flush()
        try:
            if not (self.records / "units").exists():
                self._scan_sizes(BEFORE)
            max_workers = settings.parallel_units or MAX_CONCURRENT_JOBS
            reports_by_unit = map_concurrently(
                self.warehouse.spark, UnitRun.execute, self.units, max_workers
            )
            reports = [
                report
                for unit_reports in reports_by_unit.values()
                for report in unit_reports
            ]
            result = PurgeResult(
                self.warehouse, self.policy, settings, self.run_id, reports
            )
            self._close(result, started_at)
        except Exception as error:
            self.journal.add_error(ORCHESTRATOR, "RUN_END", error)
            raise
        finally:
            self.journal.flush()
        return result

    def _close(self, result: PurgeResult, started_at: datetime) -> None:
        finished_path = self.records / _FINISHED_RECORD
        if finished_path.exists():
            return
        self._measure(result, started_at)
        status, message = result.verdict()
        event_fields = {"message": message, "elapsed_seconds": self.journal.elapsed}
        self.attempt.log_once(ORCHESTRATOR, "RUN_END", status, **event_fields)
        self.journal.flush()
        finished_path.create_json(
            {
                "run_id": self.run_id,
                "status": status,
                "is_batched": bool(self.settings.batch_size)
                and not self.settings.dry_run,
                "counts": self.attempt.counts,
                "tables": list(map(asdict, result.reports)),
            }
        )
        logger.info("run %s: %s", self.run_id, message)
        save_report(self.warehouse, self.run_id, "run-summary", result.summary)

    def _scan_sizes(self, phase: str) -> None:
        warehouse = self.warehouse
        measure = SizeMeasure.LOGICAL_BYTES
        if self.settings.measure is measure and not self.settings.dry_run:
            take_snapshot(
                warehouse, self.run_id, self.policy, phase, measure, warehouse.tables
            )

    def _measure(self, result: PurgeResult, started_at: datetime) -> None:
        """Finalize the size snapshots, which cover every warehouse table, purged or not."""
        self._scan_sizes(AFTER)
        reports = {report.table_name: report for report in result.reports}
        reports = {
            name: report
            for name, report in reports.items()
            if report.file_bytes_before is not None
        }
        if reports and self.settings.measure is SizeMeasure.FILE_BYTES:
            unmeasured_tables = set(self.warehouse.tables) - reports.keys()
            other_sizes = file_sizes(self.warehouse, self.run_id, unmeasured_tables)
            sizes_before = other_sizes | {
                name: report.file_bytes_before for name, report in reports.items()
            }
            sizes_after = other_sizes | {
                name: report.file_bytes_after for name, report in reports.items()
            }
            snapshots = SizeSnapshot(BEFORE, sizes_before, started_at), SizeSnapshot(
                AFTER, sizes_after
            )
            self.warehouse.snapshots.record(self.run_id, self.policy, *snapshots)
