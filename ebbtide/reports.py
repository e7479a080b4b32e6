"""Registry of the read-only warehouse reports available from the CLI."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple, dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame

from ebbtide.jobs.purge import reconcile_runs
from ebbtide.operators import (
    dictionary,
    file_map,
    integrity,
    outlook,
    preview,
    run_reports,
    run_timeline,
    sampling,
    sizing,
    snapshots,
    statistics,
    throughput,
)
from ebbtide.operators.batching import Backlog
from ebbtide.operators.cascade import Cascade
from ebbtide.operators.frames import create_local_df
from ebbtide.plans.policy import Policy, PolicyError
from ebbtide.plans.settings import PurgeSettings
from ebbtide.sources.warehouse import Warehouse
from ebbtide.streaming import views

CANDIDATE_RETENTIONS = (30, 60, 90, 180, 365)
DICTIONARY_TABLE = "data_dictionary"


@dataclass(frozen=True)
class ReportInputs:
    """Inputs shared by all reports. Each is loaded lazily when a report accesses it."""

    warehouse: Warehouse
    declared: Policy
    settings: PurgeSettings
    run_id: str | None = None

    @cached_property
    def tables(self) -> dict[str, DataFrame]:
        return self.warehouse.read(self.settings.selected(self.declared))

    @property
    def installed(self) -> Policy:
        """The policy restricted to the selected tables that exist."""
        return self.declared.only(self.tables).fitted(self.tables)

    @property
    def policy(self) -> Policy:
        """The effective policy for a purge with these settings."""
        return self.settings.adjust(
            self.declared.fitted(self.tables).reachable(self.tables)
        )

    @property
    def as_of(self) -> date:
        return self.settings.as_of

    @property
    def cutoff(self) -> date:
        return self.settings.cutoff

    @property
    def cascade(self) -> Cascade:
        if batch_size := self.settings.batch_size:
            backlog = Backlog(self.tables, self.policy, self.cutoff, batch_size)
            return backlog.batches(self.settings.batches)
        return Cascade.by_age(self.tables, self.policy, self.cutoff)

    @cached_property
    def all_tables(self) -> dict[str, DataFrame]:
        """Every table, whether or not the policy covers it."""
        return self.warehouse.read(self.warehouse.tables)

    @property
    def sizes(self) -> DataFrame:
        return sizing.table_sizes(self.all_tables, self.declared)

    @property
    def files(self) -> DataFrame:
        return file_map.file_layout(self.all_tables, self.policy, self.cutoff)

    @property
    def log(self) -> DataFrame:
        return run_reports.filter_by_run(self.warehouse.log.read(), self.run_id)

    @property
    def history(self) -> DataFrame:
        return run_reports.filter_by_run(self.warehouse.snapshots.read(), self.run_id)

    @property
    def dictionary(self) -> DataFrame:
        if DICTIONARY_TABLE not in self.warehouse.tables:
            raise PolicyError(f"no such table: {DICTIONARY_TABLE}")
        return self.warehouse.tables[DICTIONARY_TABLE]


def _leftover_folders(inputs: ReportInputs) -> DataFrame:
    folders = map(astuple, inputs.warehouse.leftovers())
    schema = "table_name string, folder string, size_bytes long"
    return create_local_df(inputs.warehouse.spark, folders, schema)


def _stale_statistics(inputs: ReportInputs) -> DataFrame:
    history = inputs.warehouse.statistics
    if history.exists():
        profiles_df = history.read()
    else:
        profiles_df = statistics.profile_tables(inputs.tables, inputs.as_of).limit(0)
    latest_df = statistics.get_latest_profiles(profiles_df, inputs.tables)
    return statistics.find_stale_profiles(latest_df, inputs.as_of)


def _stranded_rows(inputs: ReportInputs) -> DataFrame:
    links = dictionary.get_declared_links(
        inputs.dictionary, inputs.declared, inputs.all_tables
    )
    return integrity.count_stranded_rows(
        inputs.all_tables, inputs.policy, links, inputs.cutoff
    )


def _check_imported_counts(inputs: ReportInputs) -> DataFrame:
    """Check imported run logs for internal consistency; they have no run records to reconcile."""
    native_runs_df = reconcile_runs(inputs.warehouse).select("run_id")
    root_tables = {
        root.unit: inputs.declared.qualified(root.name)
        for root in inputs.declared.roots
    }
    return run_reports.check_logged_counts(inputs.log, root_tables).join(
        native_runs_df, "run_id", "left_anti"
    )


REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    # Purge planning.
    "preview": lambda i: preview.preview(i.cascade),
    "payload-impact": lambda i: preview.payload_impact(i.cascade),
    "sampled-expiry": lambda i: sampling.estimate_expiry_from_sample(
        i.tables, i.policy, i.cutoff
    ),
    "savings": lambda i: sizing.estimate_savings(i.tables, i.declared, i.cutoff),
    "monthly-volume": lambda i: outlook.monthly_volume(i.tables, i.policy),
    "eligible-volume": lambda i: outlook.eligible_volume(
        i.tables, i.policy, i.as_of, CANDIDATE_RETENTIONS
    ),
    "what-if": lambda i: outlook.retention_what_if(
        i.tables, i.policy, i.as_of, (*CANDIDATE_RETENTIONS, i.settings.retention_days)
    ),
    "calendar": lambda i: outlook.expiry_calendar(
        i.tables, i.policy, i.as_of, days=31, retention_days=i.settings.retention_days
    ),
    "retention-for-half": lambda i: outlook.retention_for_target(
        i.tables, i.policy, i.as_of
    ),
    "batch-plan": lambda i: preview.plan_batches(
        i.tables, i.policy, i.cutoff, i.settings.batch_size or 1000
    ),
    "never-expiring": lambda i: preview.count_never_expiring_rows(i.tables, i.policy),
    # Sizes and storage.
    "size-audit": lambda i: sizing.size_audit(i.sizes),
    "module-sizes": lambda i: sizing.module_sizes(i.sizes),
    "payload-sizes": lambda i: sizing.payload_sizes(
        sizing.table_sizes(i.tables, i.declared)
    ),
    "coverage": lambda i: sizing.coverage_summary(i.sizes),
    "files": lambda i: i.files,
    "folders": lambda i: file_map.folder_layout(i.files),
    "file-summary": lambda i: file_map.layout_summary(i.files, i.declared),
    "leftovers": _leftover_folders,
    # Columns and keys.
    "column-sketches": lambda i: statistics.sketch_columns(i.tables, i.declared),
    "payload-percentiles": lambda i: statistics.payload_percentiles(
        i.tables, i.declared
    ),
    "heavy-parents": lambda i: statistics.find_heavy_hitter_parents(
        i.tables, i.installed
    ),
    "stale-statistics": _stale_statistics,
    "foreign-keys": lambda i: integrity.check_foreign_keys(i.tables, i.installed.links),
    "unique-keys": lambda i: integrity.check_unique_keys(i.tables, i.installed),
    "purge-integrity": lambda i: integrity.check_planned_purge(i.cascade),
    "changes": lambda i: integrity.reconcile(
        {name: i.warehouse.source[name] for name in i.tables}, i.tables
    ),
    # Data dictionary.
    "fk-coverage": lambda i: dictionary.fk_coverage(i.dictionary, i.declared),
    "fk-coverage-totals": lambda i: dictionary.coverage_totals(
        dictionary.fk_coverage(i.dictionary, i.declared)
    ),
    "stranded-rows": _stranded_rows,
    "payload-columns": lambda i: dictionary.find_payload_columns(
        i.dictionary, i.declared
    ),
    "fk-cycles": lambda i: dictionary.fk_cycles(i.dictionary),
    "fk-groups": lambda i: dictionary.fk_table_groups(i.dictionary),
    "delete-order": lambda i: dictionary.delete_order(i.dictionary),
    # Run history.
    "run-summary": lambda i: run_reports.run_summary(i.log),
    "status": lambda i: run_reports.status_summary(i.log, i.run_id),
    "history": lambda i: run_reports.run_history(i.log),
    "register": lambda i: run_reports.run_register(i.log, i.declared.units),
    "latest-runs": lambda i: run_reports.get_latest_runs(i.log),
    "run-states": lambda i: views.compute_run_states(i.log),
    "errors": lambda i: run_reports.error_events(i.log).orderBy("recency"),
    "logged-counts": lambda i: run_reports.filter_by_run(
        reconcile_runs(i.warehouse), i.run_id
    ),
    "imported-counts": _check_imported_counts,
    "unit-durations": lambda i: run_reports.module_durations(i.log, i.declared.units),
    "phase-durations": lambda i: run_timeline.phase_durations(i.log),
    "reclaim-metrics": lambda i: run_reports.extract_space_metrics(i.log),
    "final-summary": lambda i: run_reports.final_summary(
        i.log, i.history, i.declared.units
    ),
    "batch-throughput": lambda i: throughput.batch_size_throughput(i.log),
    "batch-model": lambda i: throughput.fit_batch_duration(i.log, test_from=i.cutoff),
    "space-comparison": lambda i: snapshots.compare_snapshots(
        i.history, i.declared.only(i.settings.selected(i.declared))
    ),
    "space-by-component": lambda i: snapshots.compare_components(
        i.history, i.settings.selected(i.declared)
    ),
    "largest-segments": lambda i: snapshots.largest_segments(i.history),
    "storage-summary": lambda i: snapshots.storage_summary(i.history, i.declared),
    "growth": lambda i: snapshots.forecast_growth(
        i.history, i.as_of, i.as_of + timedelta(180)
    ),
}
