"""Full and per-unit purge queries. Each writes and publishes its tables, then reports results."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.expressions import aliased_columns, total
from ebbtide.jobs.purge import PurgeResult, run_purge
from ebbtide.operators.cascade import Cascade
from ebbtide.operators.expiry import expire_by_age
from ebbtide.operators.frames import union_by_name, union_tables, with_metadata
from ebbtide.operators.preview import preview
from ebbtide.operators.sizing import component_sizes, table_sizes
from ebbtide.operators.skew import with_running_total
from ebbtide.plans.policy import Policy
from ebbtide.plans.presets import CORE_POLICY
from ebbtide.plans.settings import PurgeSettings
from ebbtide.queries import sql_fragments as sql
from ebbtide.queries.extract import (
    AS_OF,
    AUDITED_TABLES,
    CUTOFF,
    SETTINGS,
    create_warehouse,
)


def _purge(
    spark: SparkSession, data_dir: str, policy: Policy = CORE_POLICY, **settings: Any
) -> PurgeResult:
    warehouse = create_warehouse(spark, data_dir)
    return run_purge(warehouse, policy, replace(SETTINGS, **settings)).require_success()


def purge_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete data older than 30 days from all modules and return row counts per table."""
    report = _purge(spark, data_dir).tables()
    return report.select(
        "table_name", "unit", "rows_before", "rows_deleted", "rows_after"
    )


PURGE_FULL_RUN_SQL = f"""
WITH {sql.EXPIRY_CTES}
SELECT table_name, unit, total_rows AS rows_before, expired_rows AS rows_deleted,
       retained_rows AS rows_after
FROM expiry"""


def purge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and log what the full purge would remove, without writing any business table."""
    report = _purge(spark, data_dir, dry_run=True).tables()
    return report.selectExpr(
        "table_name",
        "rows_before AS total_rows",
        "rows_expired AS expired_rows",
        "rows_before - rows_expired AS retained_rows",
        "payload_cells",
    )


PURGE_DRY_RUN_SQL = f"""
WITH {sql.EXPIRY_CTES}
SELECT table_name, total_rows, expired_rows, retained_rows, payload_cells FROM expiry"""


def purge_payloads_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear expired payloads without deleting rows and return metrics per payload column."""
    result = _purge(spark, data_dir, mode="CLOB_ONLY")
    cleared = result.tables().selectExpr("table_name", "inline(cleared)", "rows_after")
    cleared_tables = result.warehouse.read(
        report.table_name for report in result.reports if report.cleared
    )
    sizes_after = component_sizes(cleared_tables, CORE_POLICY).toDF(
        "table_name", "column_name", "bytes_left"
    )
    return cleared.join(sizes_after, ["table_name", "column_name"])


PURGE_PAYLOADS_ONLY_SQL = f"WITH {sql.EXPIRY_CTES}\n" + sql.union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
               count(size) FILTER (expired) AS payload_cells,
               count(*) FILTER (expired AND size > 0) AS changed_cells,
               {sql.total("size", "expired")} AS bytes_freed, count(*) AS rows_after,
               {sql.total("size", "NOT expired")} AS bytes_left
        FROM (SELECT expired, {sql.byte_length(column)} AS size FROM judged_{table})"""
    for table, column in sql.PAYLOAD_COLUMNS
)


def purge_payloads_and_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge payments in hybrid mode: clear their payloads and delete logs, even if not selected."""
    result = _purge(spark, data_dir, depth="PAYMENTS", mode="CLOB_N_LOGS")
    sizes = table_sizes(result.warehouse.read(CORE_POLICY.names), CORE_POLICY)
    actions = result.settings.actions(CORE_POLICY).items()
    return with_metadata(sizes, actions, "table_name string, action string").selectExpr(
        "table_name",
        "action",
        "row_count AS rows_after",
        "payload_bytes AS payload_bytes_after",
    )


PURGE_PAYLOADS_AND_LOGS_SQL = f"""
WITH {sql.EXPIRY_CTES}
SELECT table_name,
       CASE module WHEN 'PAYMENTS' THEN 'CLEAR' WHEN 'LOGS' THEN 'DELETE' ELSE 'KEEP' END AS action,
       if(module = 'LOGS', retained_rows, total_rows) AS rows_after,
       if(module = 'BANK_STATEMENTS', total_payload, retained_payload) AS payload_bytes_after
FROM expiry"""


def purge_selected_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge two modules unattended with 90-day retention, parsing settings from raw strings."""
    settings = PurgeSettings.load(
        as_of="2025-07-01",
        retention_days="90",
        depth=" logs, Bank_Statements",
        mode="full",
    )
    result = run_purge(
        create_warehouse(spark, data_dir), CORE_POLICY, settings
    ).require_success()
    return result.tables().select("table_name", "module", "rows_deleted", "rows_after")


PURGE_SELECTED_MODULES_SQL = f"""
WITH {sql.expiry_ctes("SELECT TIMESTAMP '2025-04-02' AS cutoff")}
SELECT table_name, module, expired_rows AS rows_deleted, retained_rows AS rows_after
FROM expiry WHERE module <> 'PAYMENTS'"""


def _union_published_tables(
    result: PurgeResult, **columns: tuple[str, ...]
) -> DataFrame:
    """Select the given columns from each published table and union the results."""
    store = result.warehouse.store
    return union_tables(
        {name: store[name].selectExpr(*exprs) for name, exprs in columns.items()}
    )


def purge_bulk_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete expired bulk payments with their payments and audit entries; return retained keys."""
    return _union_published_tables(
        _purge(spark, data_dir, CORE_POLICY.for_units("PAYMENTS")),
        bulk_payment=("bulk_payment_id", "BIGINT(NULL) AS payment_id"),
        payment=("bulk_payment_id", "payment_id"),
        payment_audit=("bulk_payment_id", "payment_id"),
    )


PURGE_BULK_PAYMENTS_SQL = f"""
WITH {sql.EXPIRY_CTES}
SELECT 'bulk_payment' AS table_name, bulk_payment_id, NULL::BIGINT AS payment_id
FROM judged_bulk_payment WHERE NOT expired
UNION ALL SELECT 'payment', bulk_payment_id, payment_id FROM judged_payment WHERE NOT expired
UNION ALL
SELECT 'payment_audit', bulk_payment_id, payment_id FROM judged_payment_audit WHERE NOT expired"""


def purge_file_integrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete imported order files that are past retention and return the retained rows."""
    result = _purge(spark, data_dir, CORE_POLICY.for_units("FILE_INTEGRATION"))
    return result.warehouse.store["file_integration"]


PURGE_FILE_INTEGRATIONS_SQL = """
FROM file_integration WHERE (integration_date < TIMESTAMP '2025-06-01') IS NOT TRUE"""


def purge_audit_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete expired audit entries and the archives they reference; return retained keys."""
    return _union_published_tables(
        _purge(spark, data_dir, CORE_POLICY.for_units("AUDIT_LOGS")),
        audit_trail=("audit_id", "audit_archive_id"),
        audit_archive=("BIGINT(NULL) AS audit_id", "audit_archive_id"),
    )


PURGE_AUDIT_LOGS_SQL = f"""
WITH {sql.EXPIRY_CTES}
SELECT 'audit_trail' AS table_name, audit_id, audit_archive_id
FROM judged_audit_trail WHERE NOT expired
UNION ALL SELECT 'audit_archive', NULL, audit_archive_id FROM judged_audit_archive WHERE NOT expired
"""


def purge_tech_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete expired technical logs in an afternoon run; the cutoff is truncated to midnight."""
    afternoon = AS_OF.replace(hour=14, minute=30)
    result = _purge(
        spark, data_dir, CORE_POLICY.for_units("TECH_LOGS"), as_of=afternoon
    )
    return result.warehouse.store["spec_trt_log"]


PURGE_TECH_LOGS_SQL = (
    "FROM spec_trt_log WHERE (dtlog < TIMESTAMP '2025-06-01') IS NOT TRUE"
)


def purge_bank_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete expired statement files and their directory rows; return retained keys and sizes."""
    return _union_published_tables(
        _purge(spark, data_dir, CORE_POLICY.for_units("BANK_STATEMENTS")),
        file_dispatching=(
            "file_dispatching_id",
            "BIGINT(NULL) AS directory_dispatching_id",
            "BIGINT(octet_length(file_content)) AS payload_bytes",
        ),
        directory_dispatching=(
            "file_dispatching_id",
            "directory_dispatching_id",
            "BIGINT(octet_length(breakdown_content)) AS payload_bytes",
        ),
    )


PURGE_BANK_STATEMENTS_SQL = f"""
WITH {sql.EXPIRY_CTES}
SELECT 'file_dispatching' AS table_name, file_dispatching_id,
       NULL::BIGINT AS directory_dispatching_id, strlen(file_content) AS payload_bytes
FROM judged_file_dispatching WHERE NOT expired
UNION ALL
SELECT 'directory_dispatching', file_dispatching_id, directory_dispatching_id,
       strlen(breakdown_content)
FROM judged_directory_dispatching WHERE NOT expired"""


def purge_next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge only the next 1,000 expired bulk payments and report the remaining backlog."""
    policy = CORE_POLICY.for_units("PAYMENTS")
    result = _purge(spark, data_dir, policy, batch_size=1000)
    backlog = preview(
        Cascade.by_age(result.warehouse.read(policy.names), policy, CUTOFF)
    )
    return backlog.join(result.tables(), "table_name").selectExpr(
        "table_name", "rows_deleted", "rows_after", "expired_rows AS expired_left"
    )


PURGE_NEXT_BATCH_SQL = f"""
WITH {sql.EXPIRY_CTES},
batch AS (SELECT bulk_payment_id FROM judged_bulk_payment WHERE expired ORDER BY 1 LIMIT 1000),
payments AS (SELECT payment_id FROM payment WHERE bulk_payment_id IN (FROM batch)),
deleted(table_name, rows_deleted) AS (
    SELECT 'bulk_payment', count(*) FROM batch
    UNION ALL SELECT 'payment', count(*) FROM payments
    UNION ALL SELECT 'payment_audit', count(*) FROM payment_audit
              WHERE bulk_payment_id IN (FROM batch) OR payment_id IN (FROM payments))
SELECT table_name, rows_deleted, total_rows - rows_deleted AS rows_after,
       expired_rows - rows_deleted AS expired_left
FROM deleted JOIN expiry USING (table_name)"""


def purge_all_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge each unit's backlog in batches of 1,000: one in the first run, the rest in the second.

    Return the deleted and remaining row counts per run, table and batch, based on the run log.
    """
    warehouse = create_warehouse(spark, data_dir)
    run_metadata = []
    for run_number, batches in enumerate((1, "ALL"), 1):
        settings = replace(SETTINGS, batch_size=1000, batches=batches)
        result = run_purge(warehouse, CORE_POLICY, settings).require_success()
        run_metadata += [
            (result.run_id, report.table_name, run_number, report.rows_before)
            for report in result.reports
        ]
    batch_deletes = (
        warehouse.log.read()
        .filter("operation = 'DELETE' AND batch_number IS NOT NULL")
        .withColumn("table_name", F.substring_index("table_name", ".", -1))
        .selectExpr(
            "run_id", "table_name", "batch_number", "rows_affected AS rows_deleted"
        )
    )
    partition_cols = ["run_id", "table_name"]
    running_totals = with_running_total(
        batch_deletes, "so_far", F.col("rows_deleted"), ["batch_number"], partition_cols
    )
    schema = "run_id string, table_name string, run_number int, rows_before long"
    return with_metadata(running_totals, run_metadata, schema).select(
        "run_number",
        "table_name",
        "batch_number",
        "rows_deleted",
        *aliased_columns(rows_left="rows_before - so_far"),
    )


def _numbered(table: str, order: str, size: int) -> str:
    return f"""{table}_batches AS (
        SELECT *, (row_number() OVER (ORDER BY {order}) - 1) // {size} + 1 AS batch
        FROM judged_{table} WHERE expired)"""


def _batch_lookup_sql(agg_func: str, table: str, join_key: str) -> str:
    return f"(SELECT {agg_func}(batch) FROM {table}_batches b WHERE b.{join_key} = t.{join_key})"


def _batch_ctes(size: int) -> str:
    """Build a ``<table>_batches`` CTE per business table, assigning expired rows a ``batch``."""
    return f"""{sql.EXPIRY_CTES},
{_numbered("bulk_payment", "bulk_payment_id", size)},
{_numbered("audit_trail", "audit_id", size)},
{_numbered("file_integration", "integration_date", size)},
{_numbered("spec_trt_log", "dtlog", size)},
{_numbered("directory_dispatching", "file_dispatching_id", size)},
payment_batches AS (
    SELECT *, {_batch_lookup_sql("min", "bulk_payment", "bulk_payment_id")} AS batch FROM payment t),
payment_audit_batches AS (
    SELECT *, least({_batch_lookup_sql("min", "bulk_payment", "bulk_payment_id")},
                    {_batch_lookup_sql("min", "payment", "payment_id")}) AS batch FROM payment_audit t),
audit_archive_batches AS (
    SELECT *, {_batch_lookup_sql("min", "audit_trail", "audit_archive_id")} AS batch FROM audit_archive t),
file_dispatching_batches AS (
    SELECT {_batch_lookup_sql("max", "directory_dispatching", "file_dispatching_id")} AS batch
    FROM file_dispatching t)"""


PURGE_ALL_IN_BATCHES_SQL = f"""
WITH {_batch_ctes(1000)},
counted AS (
    SELECT table_name, batch, count(*) AS rows_deleted
    FROM ({sql.union_all(f"SELECT '{t}' table_name, batch FROM {t}_batches" for t in sql.TABLE_MODULE_UNITS)})
    WHERE batch IS NOT NULL GROUP BY ALL)
SELECT if(batch = 1, 1, 2) AS run_number, table_name, greatest(batch - 1, 1) AS batch_number,
       rows_deleted,
       (total_rows - sum(rows_deleted) OVER (PARTITION BY table_name ORDER BY batch))::BIGINT
           AS rows_left
FROM counted JOIN expiry USING (table_name)"""


def clear_payloads_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear expired payment and audit log payloads in batches of 250, over three runs.

    The first two runs process one batch each and the third processes the rest. No rows are
    deleted, so each run must infer where to resume from the table contents. Return the cells
    cleared and bytes freed per run and payload column.
    """
    warehouse = create_warehouse(spark, data_dir)
    policy = CORE_POLICY.for_units(*_CLEARED_UNITS)

    def run_batches(run_number: int, batches: int | str) -> DataFrame:
        settings = replace(
            SETTINGS, mode="CLOB_ONLY", batch_size=250, batches=batches, waves=1
        )
        report = run_purge(warehouse, policy, settings).require_success().tables()
        cleared = report.selectExpr(
            f"{run_number} AS run_number", "table_name", "inline(cleared)"
        )
        return cleared.drop("payload_cells")

    return union_by_name(run_batches(*args) for args in enumerate((1, 1, "ALL"), 1))


_CLEARED_UNITS = "PAYMENTS", "AUDIT_LOGS"
_CLEARED = [
    pair
    for pair in sql.PAYLOAD_COLUMNS
    if sql.TABLE_MODULE_UNITS[pair[0]][1] in _CLEARED_UNITS
]
_CELLS_BY_BATCH = sql.union_all(
    f"SELECT '{table}' AS table_name, batch, {sql.byte_length(column)} AS size FROM {table}_batches"
    for table, column in _CLEARED
)

CLEAR_PAYLOADS_IN_BATCHES_SQL = f"""
WITH {_batch_ctes(250)},
emptied AS (
    SELECT *, least(dense_rank() OVER (PARTITION BY unit ORDER BY batch), 3) AS run_number
    FROM ({_CELLS_BY_BATCH}) JOIN tables USING (table_name) WHERE batch IS NOT NULL AND size > 0),
grid(run_number, table_name, column_name) AS (
    FROM (VALUES (1), (2), (3)), (VALUES {", ".join(map(str, _CLEARED))}))
SELECT grid.*, count(size) AS changed_cells, {sql.total("size")} AS bytes_freed
FROM grid LEFT JOIN emptied USING (run_number, table_name) GROUP BY ALL"""


def purge_space_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge payments and report the space freed per component from the run's snapshots."""
    result = _purge(spark, data_dir, depth="PAYMENTS", measure="LOGICAL_BYTES")
    return result.space_by_component().drop("run_id")


def _component_size_sql(table: str, component: str, size: str) -> str:
    is_purged = sql.TABLE_MODULE_UNITS.get(table, [None])[0] == "PAYMENTS"
    return f"""SELECT '{table}', '{component}', {is_purged}, {sql.total(size)},
                      {sql.total(size, "NOT expired" if is_purged else "true")}
               FROM {"judged_" * is_purged}{table}"""


_COMPONENTS = sql.union_all(
    [
        _component_size_sql(table, "ROW_DATA", sql.row_data_bytes(table))
        for table in AUDITED_TABLES
    ]
    + [
        _component_size_sql(table, column, sql.byte_length(column))
        for table, column in sql.PAYLOAD_COLUMNS
    ]
)

PURGE_SPACE_REPORT_SQL = f"""
WITH {sql.EXPIRY_CTES},
parts(table_name, component, purged, before_bytes, after_bytes) AS ({_COMPONENTS}),
lines AS (
    SELECT * EXCLUDE (purged) FROM parts
    UNION ALL SELECT 'ALL', 'TOTAL', {sql.total("before_bytes")}, {sql.total("after_bytes")}
              FROM parts
    UNION ALL SELECT 'COVERED', 'TOTAL', {sql.total("before_bytes")}, {sql.total("after_bytes")}
              FROM parts WHERE purged)
SELECT *, coalesce({sql.rounded_quotient("100 * (before_bytes - after_bytes)", "before_bytes", 1)}, 0)
              AS freed_pct
FROM lines"""


def scheduled_purges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three monthly purges in one warehouse, each reading the previous run's output."""
    warehouse = create_warehouse(spark, data_dir)

    def run_monthly_purge(as_of: date) -> DataFrame:
        result = run_purge(
            warehouse, CORE_POLICY, PurgeSettings(as_of)
        ).require_success()
        report_cols = "table_name", "rows_deleted", "rows_after"
        return result.tables().select(F.lit(as_of).alias("as_of"), *report_cols)

    return union_by_name(run_monthly_purge(date(2025, month, 1)) for month in (5, 6, 7))


_MONTHLY_CUTOFFS = """SELECT make_date(2025, range, 1) AS as_of, as_of - INTERVAL 30 DAY AS cutoff
    FROM range(5, 8)"""

SCHEDULED_PURGES_SQL = f"""
WITH {sql.expiry_ctes(_MONTHLY_CUTOFFS)}
SELECT as_of, table_name,
       expired_rows - lag(expired_rows, 1, 0) OVER (PARTITION BY table_name ORDER BY as_of)
           AS rows_deleted,
       retained_rows AS rows_after
FROM expiry"""


def protect_shared_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge audit logs, keeping archives that retained entries reference.

    Return the reference counts and outcome for each archive.
    """
    policy = CORE_POLICY.for_units("AUDIT_LOGS")
    warehouse = _purge(spark, data_dir, policy, protect_shared=True).warehouse
    trail = expire_by_age(warehouse.source["audit_trail"], "audit_timestamp", CUTOFF)
    ref_counts = trail.rows.groupBy("audit_archive_id").agg(
        *aliased_columns(
            old=f"count_if({trail.is_expired})", young=f"count_if({trail.is_retained})"
        )
    )
    retained_keys = warehouse.store["audit_archive"].selectExpr(
        "audit_archive_id", "true AS kept"
    )
    return (
        warehouse.source["audit_archive"]
        .join(ref_counts, "audit_archive_id", "left")
        .join(retained_keys, "audit_archive_id", "left")
        .selectExpr(
            "audit_archive_id",
            "coalesce(old, 0) AS expired_refs",
            "coalesce(young, 0) AS retained_refs",
            "IF(kept, IF(old > 0, 'SHARED', 'KEPT'), 'DELETED') AS outcome",
        )
    )


PROTECT_SHARED_ARCHIVES_SQL = f"""
WITH {sql.EXPIRY_CTES}
SELECT audit_archive_id, count(*) FILTER (expired) AS expired_refs,
       count(*) FILTER (NOT expired) AS retained_refs,
       CASE WHEN expired_refs = 0 THEN 'KEPT' WHEN retained_refs = 0 THEN 'DELETED'
            ELSE 'SHARED' END AS outcome
FROM audit_archive LEFT JOIN judged_audit_trail USING (audit_archive_id)
GROUP BY audit_archive_id"""


def purge_childless_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge bank statements, including files with no directory rows; return the deleted files."""
    policy = CORE_POLICY.for_units("BANK_STATEMENTS")
    warehouse = _purge(spark, data_dir, policy, purge_childless=True).warehouse
    join_key = "file_dispatching_id"
    grouped_by_file = warehouse.source["directory_dispatching"].groupBy(join_key)
    directory_stats = grouped_by_file.agg(
        *aliased_columns(
            pieces="count(*)", routed=total("octet_length(breakdown_content)")
        )
    )
    return (
        warehouse.source["file_dispatching"]
        .selectExpr(join_key, "coalesce(octet_length(file_content), 0) AS own")
        .join(warehouse.store["file_dispatching"], join_key, "left_anti")
        .join(directory_stats, join_key, "left")
        .selectExpr(
            join_key,
            "coalesce(pieces, 0) AS directory_rows",
            "own + coalesce(routed, 0) AS bytes_freed",
        )
    )


PURGE_CHILDLESS_FILES_SQL = f"""
SELECT file_dispatching_id, count(directory_dispatching_id) AS directory_rows,
       coalesce(max(strlen(file_content)), 0) + {sql.total("strlen(breakdown_content)")}
           AS bytes_freed
FROM file_dispatching LEFT JOIN directory_dispatching USING (file_dispatching_id)
WHERE date_reception < TIMESTAMP '2025-06-01'
GROUP BY file_dispatching_id"""


ORDERS_POLICY = {
    "tables": [
        {"name": "orders", "module": "SALES", "date_column": "o_orderdate"},
        {"name": "lineitem", "module": "SALES"},
    ],
    "links": [
        {
            "child": "lineitem",
            "child_columns": "l_orderkey",
            "parent": "orders",
            "parent_columns": "o_orderkey",
        }
    ],
}


def cascade_custom_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete orders older than 90 days and cascade to line items, using a dict-defined policy."""
    policy = Policy.from_dict(ORDERS_POLICY)
    settings = PurgeSettings(
        datetime(1998, 4, 1), retention_days=90, require_all_tables=True
    )
    result = run_purge(
        create_warehouse(spark, data_dir), policy, settings
    ).require_success()
    return result.tables().select(
        "table_name", "rows_before", "rows_deleted", "rows_after"
    )


CASCADE_CUSTOM_POLICY_SQL = """
WITH old AS (SELECT o_orderkey FROM orders WHERE o_orderdate < TIMESTAMP '1998-01-01'),
counted(table_name, rows_before, rows_deleted) AS (
    SELECT 'orders', count(*), count(*) FILTER (o_orderkey IN (FROM old)) FROM orders
    UNION ALL SELECT 'lineitem', count(*), count(*) FILTER (l_orderkey IN (FROM old)) FROM lineitem)
SELECT *, rows_before - rows_deleted AS rows_after FROM counted"""


DICTIONARY_POLICY = {
    "tables": [
        {
            "name": "data_dictionary",
            "module": "CATALOG",
            "date_column": "last_analyzed",
            "unique_keys": "qualified_name",
            "self_references": "foreign_keys.parent",
        }
    ]
}


def cascade_within_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete data dictionary rows older than 90 days, cascading recursively to referencing rows."""
    policy = Policy.from_dict(DICTIONARY_POLICY)
    table = "data_dictionary"
    join_key = "qualified_name"
    result = _purge(spark, data_dir, policy, retention_days=90)
    expiry = expire_by_age(
        result.warehouse.source[table], "last_analyzed", result.settings.cutoff
    )
    retained_keys = result.warehouse.store[table].selectExpr(join_key, "true AS kept")
    outcome = f"CASE WHEN kept THEN 'KEPT' WHEN {expiry.is_expired} THEN 'OLD' ELSE 'CASCADED' END"
    return expiry.rows.join(retained_keys, join_key, "left").select(
        join_key, *aliased_columns(outcome=outcome)
    )


CASCADE_WITHIN_TABLE_SQL = """
WITH RECURSIVE gone AS (
    SELECT qualified_name FROM data_dictionary WHERE last_analyzed < TIMESTAMP '2025-04-02'
    UNION
    SELECT child FROM gone
    JOIN (SELECT qualified_name AS child, unnest(foreign_keys) AS entry FROM data_dictionary)
      ON entry.parent = qualified_name)
SELECT qualified_name,
       CASE WHEN last_analyzed < TIMESTAMP '2025-04-02' THEN 'OLD'
            WHEN qualified_name IN (FROM gone) THEN 'CASCADED' ELSE 'KEPT' END AS outcome
FROM data_dictionary"""
