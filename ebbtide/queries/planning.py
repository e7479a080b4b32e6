"""Purge planning queries: expiry volumes, schedules and batch plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import outlook, preview
from ebbtide.operators.cascade import Cascade
from ebbtide.operators.sampling import estimate_expiry_from_sample
from ebbtide.plans.presets import CORE_POLICY
from ebbtide.queries import sql_fragments as sql
from ebbtide.queries.extract import AS_OF, CUTOFF, read_tables

_PAYMENTS = CORE_POLICY.for_units("PAYMENTS")
_ROOTS_AND_PAYMENTS = CORE_POLICY.only(
    ["payment", *(root.name for root in CORE_POLICY.roots)]
)

_DATED_CTE = """dated(table_name, dated) AS (
    SELECT 'bulk_payment', value_date FROM bulk_payment
    UNION ALL SELECT 'payment', value_date FROM payment JOIN bulk_payment USING (bulk_payment_id)
    UNION ALL SELECT 'file_integration', integration_date FROM file_integration
    UNION ALL SELECT 'audit_trail', audit_timestamp FROM audit_trail
    UNION ALL SELECT 'spec_trt_log', dtlog FROM spec_trt_log
    UNION ALL SELECT 'file_dispatching', date_reception FROM file_dispatching)"""


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per calendar month across the root tables and the payment table."""
    tables = read_tables(spark, data_dir, _ROOTS_AND_PAYMENTS.names)
    return outlook.monthly_volume(tables, _ROOTS_AND_PAYMENTS)


MONTHLY_VOLUME_SQL = f"""
WITH {_DATED_CTE}
SELECT strftime(dated, '%Y-%m') AS month, count(*) AS total_rows FROM dated GROUP BY ALL"""


def eligible_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows older than 30, 60 and 90 days in each root table and the payment table."""
    tables = read_tables(spark, data_dir, _ROOTS_AND_PAYMENTS.names)
    return outlook.eligible_volume(tables, _ROOTS_AND_PAYMENTS, AS_OF, (30, 60, 90))


ELIGIBLE_VOLUME_SQL = f"""
WITH {_DATED_CTE}
SELECT t.table_name, retention_days,
       (SELECT count(*) FROM dated d WHERE d.table_name = t.table_name
        AND d.dated < TIMESTAMP '2025-07-01' - to_days(retention_days)) AS eligible_rows
FROM unnest({_ROOTS_AND_PAYMENTS.names}) t(table_name), unnest([30, 60, 90]) r(retention_days)"""


def retention_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact rows and bytes that each of five retention periods would purge per table."""
    retentions = (30, 60, 90, 180, 365)
    return outlook.retention_what_if(
        read_tables(spark, data_dir), CORE_POLICY, AS_OF, retentions
    )


_FIVE_CUTOFFS = """SELECT retention_days, TIMESTAMP '2025-07-01' - to_days(retention_days) AS cutoff
    FROM unnest([30, 60, 90, 180, 365]) r(retention_days)"""

RETENTION_WHAT_IF_SQL = f"""
WITH {sql.expiry_ctes(_FIVE_CUTOFFS)}
SELECT retention_days, table_name, expired_rows, expired_bytes FROM expiry"""


def expiry_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows purged per table and day for a month of daily runs with 30-day retention."""
    tables = read_tables(spark, data_dir)
    return outlook.expiry_calendar(
        tables, CORE_POLICY, AS_OF, days=31, retention_days=30
    )


_DAILY_CUTOFFS = """SELECT DATE '2025-07-01' + range::INT AS run_date,
    run_date - INTERVAL 30 DAY AS cutoff FROM range(31)"""

EXPIRY_CALENDAR_SQL = f"""
WITH {sql.expiry_ctes(_DAILY_CUTOFFS)}
SELECT run_date, table_name,
       expired_rows - lag(expired_rows, 1, 0) OVER (PARTITION BY table_name ORDER BY run_date)
           AS due_rows,
       retained_rows AS rows_left
FROM expiry"""


def retention_for_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each module's longest retention, up to two years, that frees at least half its bytes."""
    return outlook.retention_for_target(
        read_tables(spark, data_dir), CORE_POLICY, AS_OF
    )


# SQL expression for the date that determines row expiry in each table, which must be aliased as t.
_DECIDING_DATES = {
    "bulk_payment": "value_date",
    "payment": "(SELECT value_date FROM bulk_payment WHERE bulk_payment_id = t.bulk_payment_id)",
    "payment_audit": """least(
        (SELECT value_date FROM bulk_payment WHERE bulk_payment_id = t.bulk_payment_id),
        (SELECT min(value_date) FROM payment JOIN bulk_payment USING (bulk_payment_id)
         WHERE payment_id = t.payment_id))""",
    "file_integration": "integration_date",
    "audit_trail": "audit_timestamp",
    "audit_archive": """(SELECT min(audit_timestamp) FROM audit_trail
        WHERE audit_archive_id = t.audit_archive_id)""",
    "spec_trt_log": "dtlog",
    "file_dispatching": """CASE WHEN file_dispatching_id IN
        (SELECT file_dispatching_id FROM directory_dispatching) THEN date_reception END""",
    "directory_dispatching": """(SELECT date_reception FROM file_dispatching
        WHERE file_dispatching_id = t.file_dispatching_id)""",
}

_DATED_BYTES = sql.union_all(
    f"""SELECT '{sql.TABLE_MODULE_UNITS[table][0]}' AS module, ({date_expr})::DATE AS day,
               {sql.row_bytes(table)} AS bytes FROM {table} t"""
    for table, date_expr in _DECIDING_DATES.items()
)

RETENTION_FOR_TARGET_SQL = f"""
WITH {sql.TABLES_CTE},
days AS (SELECT module, day, sum(bytes) AS bytes FROM ({_DATED_BYTES}) GROUP BY ALL),
tried AS (
    SELECT module, r, {sql.total("bytes")} AS total_bytes,
           {sql.total("bytes", "day < DATE '2025-07-01' - r")} AS freed
    FROM (SELECT DISTINCT module, range::INT AS r FROM tables, range(731))
    LEFT JOIN days USING (module)
    GROUP BY module, r)
SELECT module, total_bytes, max(r) FILTER (2 * freed >= total_bytes) AS retention_days,
       arg_max(freed, r) FILTER (2 * freed >= total_bytes) AS freed_bytes
FROM tried GROUP BY module, total_bytes"""


def payload_clearing_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact cell and byte counts that payload clearing would affect, per column."""
    return preview.payload_impact(
        Cascade.by_age(read_tables(spark, data_dir), CORE_POLICY, CUTOFF)
    )


PAYLOAD_CLEARING_PREVIEW_SQL = f"WITH {sql.EXPIRY_CTES}\n" + sql.union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(size) AS payload_cells,
               count(*) FILTER (size > 0) AS changed_cells, {sql.total("size")} AS bytes_freed
        FROM (SELECT {sql.byte_length(column)} AS size FROM judged_{table} WHERE expired)"""
    for table, column in sql.PAYLOAD_COLUMNS
)


def batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split expired bulk payments into batches of 1,000 and count each batch's dependent rows."""
    tables = read_tables(spark, data_dir, _PAYMENTS.names)
    return preview.plan_batches(tables, _PAYMENTS, CUTOFF, batch_size=1000).selectExpr(
        "batch_number",
        "first_key AS first_id",
        "last_key AS last_id",
        "bulk_payment_rows AS bulk_rows",
        "payment_rows",
        "payment_audit_rows AS audit_rows",
        "rows_so_far",
    )


BATCH_PLAN_SQL = """
WITH roots AS (
    SELECT bulk_payment_id, (row_number() OVER (ORDER BY bulk_payment_id) + 999) // 1000 AS batch
    FROM bulk_payment WHERE value_date < TIMESTAMP '2025-06-01'),
payments AS (SELECT payment_id, batch FROM payment JOIN roots USING (bulk_payment_id)),
audits AS (
    SELECT least((SELECT min(batch) FROM roots WHERE bulk_payment_id = a.bulk_payment_id),
                 (SELECT min(batch) FROM payments WHERE payment_id = a.payment_id)) AS batch
    FROM payment_audit a),
batches AS (
    SELECT batch AS batch_number, min(bulk_payment_id) AS first_id,
           max(bulk_payment_id) AS last_id, count(*) AS bulk_rows,
           (SELECT count(*) FROM payments p WHERE p.batch = r.batch) AS payment_rows,
           (SELECT count(*) FROM audits a WHERE a.batch = r.batch) AS audit_rows
    FROM roots r GROUP BY batch)
SELECT *, (sum(bulk_rows + payment_rows + audit_rows) OVER (ORDER BY batch_number))::BIGINT
              AS rows_so_far
FROM batches"""


def never_expiring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that will never be eligible for purging, by table and reason."""
    return preview.count_never_expiring_rows(read_tables(spark, data_dir), CORE_POLICY)


def _unlinked_reason_sql(table: str) -> str:
    keys = [
        (column, parent) for child, column, parent in sql.FOREIGN_KEYS if child == table
    ]
    all_keys_null = " AND ".join(f"{column} IS NULL" for column, _ in keys)
    has_parent = " OR ".join(
        f"{column} IN (SELECT {column} FROM {parent})" for column, parent in keys
    )
    return f"CASE WHEN {all_keys_null} THEN 'NULL_KEY' WHEN {has_parent} THEN 'HELD' ELSE 'ORPHAN' END"


_REASONS = {
    **dict.fromkeys(sql.TABLE_MODULE_UNITS, "'NULL_DATE'"),
    **{
        table: _unlinked_reason_sql(table)
        for table in ("payment", "payment_audit", "directory_dispatching")
    },
    "file_dispatching": "if(date_reception IS NULL, 'NULL_DATE', 'NO_CHILD')",
    "audit_archive": """if(audit_archive_id IN (SELECT audit_archive_id FROM audit_trail),
        'HELD', 'UNREFERENCED')""",
}

NEVER_EXPIRING_ROWS_SQL = f"""
WITH {sql.expiry_ctes("SELECT 'infinity'::TIMESTAMP AS cutoff")}
""" + sql.union_all(
    f"""SELECT '{table}' AS table_name, reason, count(*) AS row_count
        FROM (SELECT {reason_expr} AS reason FROM judged_{table} WHERE NOT expired) GROUP BY reason"""
    for table, reason_expr in _REASONS.items()
)


def sampled_expiry_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expired fraction of each payment table from a sample of 20,000 rows."""
    return estimate_expiry_from_sample(
        read_tables(spark, data_dir, _PAYMENTS.names), _PAYMENTS, CUTOFF
    )
