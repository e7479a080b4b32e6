"""Command-line interface: ``python -m ebbtide <command> --warehouse FOLDER --source FOLDER ...``."""

from __future__ import annotations

import json
import logging
import pkgutil
import sys
import tomllib
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, fields
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ebbtide.jobs.catalog import (
    catalog_statistics,
    create_access_paths,
    purge_with_statistics,
    refresh_statistics,
)
from ebbtide.jobs.erasure import vacuum_superseded_versions
from ebbtide.jobs.layout import cluster_for_purge
from ebbtide.jobs.live_purge import ROWS_PER_COMMIT, purge_database
from ebbtide.jobs.maintenance import retake_after_snapshot, run_maintenance
from ebbtide.jobs.moves import finish_move, unfinished_moves
from ebbtide.jobs.purge import PurgeResult, resume_purge, run_purge, unfinished_purges
from ebbtide.jobs.quarantine import quarantine_orphans
from ebbtide.jobs.reclaim import reclaim
from ebbtide.jobs.recovery import recover_reclaim, unfinished_reclaims
from ebbtide.jobs.restore import restore_rows
from ebbtide.jobs.statistics import gather_statistics
from ebbtide.jobs.transcripts import export_run_log
from ebbtide.operators.cascade import Cascade
from ebbtide.plans.policy import Policy, PolicyError
from ebbtide.plans.presets import CORE_POLICY, PAYMENTS_POLICY
from ebbtide.plans.settings import PurgeSettings, SettingsError
from ebbtide.reports import DICTIONARY_TABLE, REPORTS, ReportInputs
from ebbtide.session import build_session
from ebbtide.sources.catalog import CatalogWarehouse
from ebbtide.sources.files import HadoopPath
from ebbtide.sources.layout import PartitionStrategy
from ebbtide.sources.tables import CatalogTables, FolderTables
from ebbtide.sources.warehouse import UnfinishedRunError, Warehouse
from ebbtide.streaming.late_rows import LateRowFilter
from ebbtide.streaming.monitors import MONITORS
from ebbtide.streaming.sources import stream_files, stream_log

PRESETS = {"payments": PAYMENTS_POLICY, "core": CORE_POLICY}
SUCCEEDED, FAILED, REFUSED = 0, 1, 2


@dataclass(frozen=True)
class CommandContext:
    """Parsed CLI options and the warehouse, policy and settings resolved from them."""

    options: Namespace
    warehouse: Warehouse
    policy: Policy
    settings: PurgeSettings

    def show(self, report_df: DataFrame) -> None:
        report_df.show(self.options.show_rows, truncate=False)

    def show_purge(self, result: PurgeResult) -> bool:
        print(f"Run {result.run_id}: {result.verdict()[1]}")
        count_columns = (
            "rows_before",
            "rows_expired",
            "rows_deleted",
            "rows_after",
            "payload_cells",
        )
        self.show(
            result.tables().select(
                "unit", "table_name", "action", "outcome", *count_columns
            )
        )
        self.show(result.summary())
        if any(report.file_bytes_before for report in result.reports):
            self.show(result.space_comparison().drop("run_id"))
        return not result.failed_units


def _purge(call: CommandContext) -> bool:
    """Delete or clear expired data, and optionally compact the tables."""
    options, warehouse = call.options, call.warehouse
    if options.erase and not options.reclaim:
        raise SettingsError("--erase needs --reclaim")
    if options.reclaim if options.in_place else options.analyze:
        raise SettingsError(
            "--analyze goes only with --in-place, and --reclaim only without"
        )
    purge_args = warehouse, call.policy, call.settings
    dictionary_df = warehouse.tables.get(DICTIONARY_TABLE)
    if options.analyze:
        return call.show_purge(purge_with_statistics(*purge_args, dictionary_df))
    if not options.reclaim:
        return call.show_purge(run_purge(*purge_args, dictionary_df))
    result = run_maintenance(
        *purge_args, options.target_file_bytes, dictionary=dictionary_df
    )
    succeeded = call.show_purge(result.purge)
    call.show(result.summary())
    if options.erase:
        call.show(
            vacuum_superseded_versions(warehouse, call.settings.selected(call.policy))
        )
    return succeeded


def _restore(call: CommandContext) -> bool:
    """Restore rows within the given retention period from cold storage."""
    call.show(restore_rows(call.warehouse, call.policy, call.settings))
    return True


def _quarantine(call: CommandContext) -> bool:
    """Quarantine orphaned rows and their dependents."""
    selected_policy = call.policy.only(call.settings.selected(call.policy))
    call.show(quarantine_orphans(call.warehouse, selected_policy))
    return True


def _purge_database(call: CommandContext) -> bool:
    """Purge an operational database in place. The source only supplies the tables' schemas."""
    options = call.options
    tables = call.warehouse.read(call.policy.names)
    result = purge_database(
        call.warehouse,
        pkgutil.resolve_name(options.connect),
        {name: df.schema for name, df in tables.items()},
        call.policy,
        call.settings,
        options.rows_per_commit,
        options.run_id,
    )
    return call.show_purge(result)


def _resume(call: CommandContext) -> bool:
    """Resume one or all interrupted runs. They must no longer be running."""
    warehouse = call.warehouse
    requested_id = call.options.run_id
    move_ids = [
        run_id
        for run_id in unfinished_moves(warehouse)
        if requested_id in (None, run_id)
    ]
    for run_id in move_ids:
        finish_move(warehouse, run_id)
    purge_ids = (
        {requested_id} - set(move_ids) if requested_id else unfinished_purges(warehouse)
    )
    return all(
        [call.show_purge(resume_purge(warehouse, run_id)) for run_id in purge_ids]
    )


def _reclaim(call: CommandContext) -> bool:
    """Compact the tables without purging."""
    selected_policy = call.policy.only(call.settings.selected(call.policy))
    call.show(
        reclaim(call.warehouse, selected_policy, call.options.target_file_bytes).tables
    )
    return True


def _recover(call: CommandContext) -> bool:
    """Verify the tables of every interrupted reclaim, and restore them if needed."""
    for reclaim_id in unfinished_reclaims(call.warehouse):
        call.show(recover_reclaim(call.warehouse, reclaim_id))
    return not unfinished_reclaims(call.warehouse)


def _layout(call: CommandContext) -> bool:
    """Cluster the tables by the date or key that a purge filters on."""
    options = call.options
    selected_policy = call.policy.only(call.settings.selected(call.policy))
    target_bytes = options.target_file_bytes
    if options.in_place:
        call.show(create_access_paths(call.warehouse, selected_policy, target_bytes))
    else:
        call.show(
            cluster_for_purge(
                call.warehouse, selected_policy, options.by, target_bytes, options.again
            )
        )
    return True


def _analyze(call: CommandContext) -> bool:
    """Refresh missing or stale catalog statistics for the cost-based optimizer."""
    if not call.options.database:
        raise SettingsError("analyze needs --database")
    catalog = call.warehouse.source
    selected_policy = call.policy.only(call.settings.selected(call.policy))
    outcomes = refresh_statistics(catalog, selected_policy)
    call.show(catalog_statistics(catalog, outcomes))
    return "FAILED" not in outcomes.values()


def _profile(call: CommandContext) -> bool:
    """Compute statistics for the key and date columns."""
    warehouse = call.warehouse
    table_names = [
        name for name in call.settings.selected(call.policy) if name in warehouse.tables
    ]
    failures = gather_statistics(warehouse, table_names, call.settings.as_of)
    if warehouse.statistics.exists():
        call.show(warehouse.statistics.read().orderBy("profiled_at", ascending=False))
    return not failures


def _snapshot(call: CommandContext) -> bool:
    """Retake the AFTER snapshot of the latest finished purge, and compare it with BEFORE."""
    result = retake_after_snapshot(call.warehouse, call.policy)
    if result:
        call.show(result.comparison)
    return True


def _import_history(call: CommandContext) -> bool:
    """Import another system's run log and size snapshots from the source tables."""
    warehouse = call.warehouse
    if "space_snapshot" in warehouse.source:
        warehouse.snapshots.migrate(warehouse.source["space_snapshot"], call.policy)
    append_result = warehouse.log.append(warehouse.source["purge_log"])
    print(
        f"Events accepted: {append_result.accepted}, refused: {append_result.refused}"
    )
    return append_result.written


def _export_log(call: CommandContext) -> bool:
    """Export the run log as text for all runs, one run, or the "latest" finished run."""
    export_run_log(call.warehouse.log.read(), call.options.output, call.options.run_id)
    return True


def _report(call: CommandContext) -> bool:
    """Show a report, or write the full report to a new folder as Parquet."""
    inputs = ReportInputs(
        call.warehouse, call.policy, call.settings, call.options.run_id
    )
    report_df = REPORTS[call.options.name](inputs)
    if call.options.output:
        report_df.write.parquet(call.options.output)
    else:
        call.show(report_df)
    return True


def _monitor(call: CommandContext) -> bool:
    """Refresh and show a streaming view of the run log, once or at a fixed interval."""
    warehouse = call.warehouse
    seconds = call.options.every
    monitor = MONITORS[call.options.name](warehouse.root / "monitors")
    warehouse.log.folder.make_folder()
    query = monitor.start(
        stream_log(warehouse.log.folder), seconds and f"{seconds} seconds"
    )
    while seconds and not query.awaitTermination(seconds):
        call.show(monitor.newest_first())
    query.awaitTermination()
    call.show(monitor.newest_first())
    return True


def _filter_arrivals(call: CommandContext) -> bool:
    """Stream rows from a folder into a table, dropping those whose parents have expired."""
    warehouse, options = call.warehouse, call.options
    unit_policy = call.policy.for_units(call.policy.table(options.table).unit)
    tables = warehouse.read(unit_policy.names)
    policy = call.settings.adjust(unit_policy.fitted(tables).reachable(tables))
    if options.table not in policy.names:
        raise PolicyError(f"{options.table} is missing, or no root leads to it")
    cascade = Cascade.by_age(tables, policy, call.settings.cutoff, pin_keys=True)
    row_filter = LateRowFilter(warehouse, cascade, options.table, options.day_column)
    stream_df = stream_files(
        HadoopPath(warehouse.spark, options.inbox), tables[options.table].schema
    )
    row_filter.start(
        stream_df, options.every and f"{options.every} seconds"
    ).awaitTermination()
    call.show(row_filter.tally().orderBy("day"))
    return True


def _common_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    data = parser.add_argument_group("data")
    data.add_argument(
        "--warehouse", required=True, help="folder of published tables and logs"
    )
    data.add_argument(
        "--source", help="folder of input tables, each named <table>.<format>"
    )
    data.add_argument("--format", default="parquet", help="file format of the source")
    data.add_argument(
        "--database", help="catalog database to read in place of --source"
    )
    data.add_argument(
        "--in-place", action="store_true", help="publish into --database too"
    )
    data.add_argument(
        "--policy", default="payments", help="payments, core, or a JSON/TOML file"
    )
    data.add_argument(
        "--units", nargs="+", type=str.upper, help="only these units of the policy"
    )
    data.add_argument(
        "--show-rows", type=int, default=100, help="rows of a report to print"
    )
    settings = parser.add_argument_group("settings")
    settings.add_argument(
        "--settings", help="file of NAME=value lines; the options below win over it"
    )
    settings.add_argument("--as-of", help="the run's date (default: now)")
    settings.add_argument("--retention-days", help="days to keep (default: 30)")
    settings.add_argument(
        "--depth", help="ALL (default), or modules separated by commas"
    )
    settings.add_argument("--mode", help="FULL (default), CLOB_ONLY or CLOB_N_LOGS")
    settings.add_argument(
        "--batch-size", help="work in batches of this many rows of each root"
    )
    settings.add_argument(
        "--batches", help="how many batches to take (default: 1), or ALL"
    )
    settings.add_argument(
        "--waves", help="in how many commits to take them (default: 3), or ALL"
    )
    settings.add_argument(
        "--parallel-units", help="how many units run at a time (default: ALL)"
    )
    settings.add_argument(
        "--measure", help="FILE_BYTES (default) or LOGICAL_BYTES, for snapshots"
    )
    settings.add_argument(
        "--sweep", action=BooleanOptionalAction, help="delete late children too"
    )
    for flag in (
        "dry-run",
        "archive",
        "protect-shared",
        "purge-childless",
        "require-all-tables",
    ):
        settings.add_argument(f"--{flag}", action=BooleanOptionalAction)
    return parser


def _parser() -> ArgumentParser:
    common_parser = _common_options()
    parser = ArgumentParser(
        "ebbtide", description="Data retention for related tables, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[CommandContext], bool]
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, parents=[common_parser], help=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    purge = add_command("purge", _purge)
    purge.add_argument(
        "--reclaim", action="store_true", help="compact the tables afterwards"
    )
    purge.add_argument(
        "--erase", action="store_true", help="then erase the uncompacted versions"
    )
    purge.add_argument(
        "--analyze", action="store_true", help="use and renew catalog statistics"
    )
    layout = add_command("layout", _layout)
    layout.add_argument(
        "--by",
        type=PartitionStrategy,
        choices=["month", "week"],
        default=PartitionStrategy.MONTH,
    )
    layout.add_argument(
        "--again", action="store_true", help="also tables already laid out"
    )
    for subparser in (purge, layout, add_command("reclaim", _reclaim)):
        subparser.add_argument(
            "--target-file-bytes", type=int, help="default: up to 128 MB"
        )
    add_command("restore", _restore)
    add_command("quarantine", _quarantine)
    add_command("recover", _recover)
    add_command("profile", _profile)
    add_command("analyze", _analyze)
    add_command("snapshot", _snapshot)
    add_command("import-history", _import_history)
    export = add_command("export-log", _export_log)
    export.add_argument("--output", required=True, help="new folder for the text files")
    report = add_command("report", _report)
    report.add_argument("name", choices=REPORTS)
    report.add_argument("--output", help="new folder for the report as Parquet")
    purge_db = add_command("purge-database", _purge_database)
    purge_db.add_argument(
        "--connect", required=True, metavar="MODULE:NAME", help="a Database object"
    )
    purge_db.add_argument("--rows-per-commit", type=int, default=ROWS_PER_COMMIT)
    for subparser in (add_command("resume", _resume), export, report, purge_db):
        subparser.add_argument("--run-id", help="the run to finish or to report on")
    monitor = add_command("monitor", _monitor)
    monitor.add_argument("name", choices=MONITORS)
    filter_arrivals = add_command("filter-arrivals", _filter_arrivals)
    filter_arrivals.add_argument("table")
    filter_arrivals.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    filter_arrivals.add_argument(
        "--day-column", required=True, help="date by which rows are tallied"
    )
    for subparser in (monitor, filter_arrivals):
        subparser.add_argument(
            "--every", type=int, metavar="SECONDS", help="keep running"
        )
    return parser


def load_policy(name_or_path: str) -> Policy:
    """Load a preset policy by name, or a policy from a JSON or TOML file."""
    if name_or_path in PRESETS:
        return PRESETS[name_or_path]
    parse = tomllib.loads if name_or_path.endswith(".toml") else json.loads
    try:
        return Policy.from_dict(parse(Path(name_or_path).read_text(encoding="utf-8")))
    except (OSError, ValueError) as error:
        raise PolicyError(f"cannot use policy {name_or_path}: {error}") from error


def _load_source(spark: SparkSession, options: Namespace) -> Mapping[str, DataFrame]:
    """Load the source tables. Reject a missing source, so a typo is not read as an empty one."""
    if options.database:
        if not spark.catalog.databaseExists(options.database):
            raise SettingsError(f"no such database: {options.database}")
        return CatalogTables(spark, options.database)
    if options.source:
        if not HadoopPath(spark, options.source).exists():
            raise SettingsError(f"no such folder: {options.source}")
        return FolderTables(spark, options.source, options.format)
    return {}


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    source = _load_source(spark, options)
    if not options.in_place:
        return Warehouse(spark, options.warehouse, source)
    if not options.database:
        raise SettingsError("--in-place needs --database")
    if options.run in (_reclaim, _recover, _restore, _quarantine, _filter_arrivals):
        raise SettingsError("this command cannot work --in-place")
    return CatalogWarehouse(spark, options.warehouse, options.database)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return exit code 0 on success, 1 if any part failed, or 2 if it was rejected."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        overrides = {
            field.name: getattr(options, field.name) for field in fields(PurgeSettings)
        }
        settings = PurgeSettings.load(options.settings, **overrides)
        policy = load_policy(options.policy)
        policy = policy.for_units(*options.units) if options.units else policy
        settings.actions(policy)
        if settings.dry_run and options.run in (_restore, _quarantine):
            raise SettingsError("this command has no dry run")

        spark = spark or build_session()
        call = CommandContext(options, _warehouse(spark, options), policy, settings)
        return SUCCEEDED if options.run(call) else FAILED
    except (PolicyError, SettingsError, UnfinishedRunError) as error:
        print(f"ebbtide: {error}", file=sys.stderr)
        return REFUSED
