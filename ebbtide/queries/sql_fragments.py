"""Shared DuckDB SQL fragments. All rules are hardcoded here, independently of the policy."""

from __future__ import annotations

from collections.abc import Iterable

# Table name -> (8-byte fixed-width columns, non-payload text columns, payload columns).
_COLUMNS = {
    "bulk_payment": (
        "bulk_payment_id value_date created_at",
        "company_code payment_type status",
        "",
    ),
    "payment": (
        "payment_id bulk_payment_id amount created_at",
        "payment_ref beneficiary_name currency",
        "",
    ),
    "payment_audit": (
        "bulk_payment_id payment_id audit_date",
        "audit_action user_login",
        "detail",
    ),
    "file_integration": (
        "integration_date",
        "file_name channel status",
        "content signature",
    ),
    "audit_trail": (
        "audit_id audit_timestamp audit_archive_id",
        "user_login entity_type",
        "detail",
    ),
    "audit_archive": ("audit_archive_id archived_at", "", "content"),
    "spec_trt_log": ("dtlog", "job_name severity", "detail"),
    "file_dispatching": (
        "file_dispatching_id date_reception",
        "bank_code file_name",
        "file_content",
    ),
    "directory_dispatching": (
        "directory_dispatching_id file_dispatching_id",
        "directory_name",
        "breakdown_content",
    ),
    "purge_log": (
        "log_id log_timestamp rows_affected batch_number retention_days elapsed_seconds",
        "run_id module operation table_name status message error_code error_message",
        "",
    ),
    "space_snapshot": (
        "snapshot_id snapshot_timestamp size_bytes size_mb",
        "run_id snapshot_phase owner segment_name segment_type parent_table",
        "",
    ),
}

# The module and unit of each business table.
TABLE_MODULE_UNITS = {
    "bulk_payment": ("PAYMENTS", "PAYMENTS"),
    "payment": ("PAYMENTS", "PAYMENTS"),
    "payment_audit": ("PAYMENTS", "PAYMENTS"),
    "file_integration": ("PAYMENTS", "FILE_INTEGRATION"),
    "audit_trail": ("LOGS", "AUDIT_LOGS"),
    "audit_archive": ("LOGS", "AUDIT_LOGS"),
    "spec_trt_log": ("LOGS", "TECH_LOGS"),
    "file_dispatching": ("BANK_STATEMENTS", "BANK_STATEMENTS"),
    "directory_dispatching": ("BANK_STATEMENTS", "BANK_STATEMENTS"),
}

# All foreign keys, as (child table, column, parent table).
FOREIGN_KEYS = (
    ("payment", "bulk_payment_id", "bulk_payment"),
    ("payment_audit", "bulk_payment_id", "bulk_payment"),
    ("payment_audit", "payment_id", "payment"),
    ("audit_trail", "audit_archive_id", "audit_archive"),
    ("directory_dispatching", "file_dispatching_id", "file_dispatching"),
)

PAYLOAD_COLUMNS = tuple(
    (table, column)
    for table in TABLE_MODULE_UNITS
    for column in _COLUMNS[table][2].split()
)
KEY_AND_DATE_COLUMNS = tuple(
    (table, column)
    for table in TABLE_MODULE_UNITS
    for column in _COLUMNS[table][0].split()
    if column != "amount"
)


def non_payload_columns(table: str) -> list[str]:
    return " ".join(_COLUMNS[table][:2]).split()


def union_all(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def byte_length(column: str) -> str:
    return f"octet_length({column})" if column == "signature" else f"strlen({column})"


def _sum_byte_lengths(columns: str) -> str:
    return " + ".join(
        ["0", *(f"coalesce({byte_length(column)}, 0)" for column in columns.split())]
    )


def _count_non_null(columns: str) -> str:
    return " + ".join(
        ["0", *(f"({column} IS NOT NULL)::INT" for column in columns.split())]
    )


def row_data_bytes(table: str) -> str:
    fixed_width_cols, text_cols, _ = _COLUMNS[table]
    fixed_bytes = " + ".join(
        f"if({column} IS NULL, 0, 8)" for column in fixed_width_cols.split()
    )
    return f"({fixed_bytes} + {_sum_byte_lengths(text_cols)})"


def row_bytes(table: str) -> str:
    return f"({row_data_bytes(table)} + {_sum_byte_lengths(_COLUMNS[table][2])})"


def total(expression: str, where: str = "true") -> str:
    return f"coalesce(sum({expression}) FILTER ({where}), 0)::BIGINT"


def rounded_quotient(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL that divides integers, rounding half away from zero; null if the divisor is 0."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    unscaled = f"sign({dividend}) * ((abs({dividend}) * {2 * 10**scale} + {divisor}) // (2 * {divisor}))"
    return (
        f"(({unscaled})::DECIMAL(24, 0) * {10**-scale:.{scale}f})::DECIMAL(18, {scale})"
    )


TABLES_CTE = "tables(table_name, module, unit) AS (VALUES {})".format(
    ", ".join(
        f"('{table}', '{module}', '{unit}')"
        for table, (module, unit) in TABLE_MODULE_UNITS.items()
    )
)

SIZES_CTE = "sizes AS ({})".format(
    union_all(
        f"""SELECT '{table}' AS table_name, '{TABLE_MODULE_UNITS.get(table, ["OTHER"])[0]}' AS module,
                   count(*) AS row_count, {total("bytes")} AS size_bytes,
                   {total("payload")} AS payload_bytes
            FROM (SELECT {row_bytes(table)} AS bytes, {_sum_byte_lengths(columns[2])} AS payload
                  FROM {table})"""
        for table, columns in _COLUMNS.items()
    )
)


def _has_expired_parent(parent: str, join_key: str) -> str:
    return f"""EXISTS (FROM judged_{parent} p
        WHERE p.expired AND p.{join_key} = t.{join_key} AND p.cutoff = c.cutoff)"""


_EXPIRY_RULES = {
    "bulk_payment": "value_date < cutoff",
    "payment": _has_expired_parent("bulk_payment", "bulk_payment_id"),
    "payment_audit": (
        f"{_has_expired_parent('bulk_payment', 'bulk_payment_id')} OR {_has_expired_parent('payment', 'payment_id')}"
    ),
    "file_integration": "integration_date < cutoff",
    "audit_trail": "audit_timestamp < cutoff",
    "audit_archive": _has_expired_parent("audit_trail", "audit_archive_id"),
    "spec_trt_log": "dtlog < cutoff",
    "file_dispatching": """date_reception < cutoff AND EXISTS (
        FROM directory_dispatching d WHERE d.file_dispatching_id = t.file_dispatching_id)""",
    "directory_dispatching": _has_expired_parent(
        "file_dispatching", "file_dispatching_id"
    ),
}


def expiry_ctes(cutoffs: str = "SELECT TIMESTAMP '2025-06-01' AS cutoff") -> str:
    """Build CTEs that evaluate the expiry rules for every row at each cutoff.

    ``judged_<table>`` adds ``cutoff`` and ``expired`` columns to a table, and ``expiry`` aggregates
    the results by cutoff and table.
    """
    table_ctes = (
        f"""judged_{table} AS (
            SELECT t.*, c.cutoff, coalesce({rule}, false) AS expired FROM {table} t, cutoffs c)"""
        for table, rule in _EXPIRY_RULES.items()
    )
    all_rows = union_all(
        f"""SELECT '{table}' AS table_name, cutoff, expired, {row_bytes(table)} AS bytes,
                   {_sum_byte_lengths(_COLUMNS[table][2])} AS payload, {_count_non_null(_COLUMNS[table][2])} AS cells
            FROM judged_{table}"""
        for table in TABLE_MODULE_UNITS
    )
    return f"""{TABLES_CTE}, cutoffs AS ({cutoffs}), {", ".join(table_ctes)},
        expiry AS (
            SELECT grid.*, count(expired) AS total_rows,
                   count(*) FILTER (expired) AS expired_rows,
                   count(*) FILTER (NOT expired) AS retained_rows,
                   {total("bytes")} AS total_bytes, {total("bytes", "expired")} AS expired_bytes,
                   {total("payload")} AS total_payload,
                   {total("payload", "NOT expired")} AS retained_payload,
                   {total("cells", "expired")} AS payload_cells
            FROM (FROM tables, cutoffs) grid LEFT JOIN ({all_rows}) USING (table_name, cutoff)
            GROUP BY ALL)"""


EXPIRY_CTES = expiry_ctes()
