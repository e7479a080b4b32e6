"""Key integrity checks on the data, and foreign key analysis of the data dictionary."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ebbtide.jobs import quarantine
from ebbtide.operators import dictionary, integrity
from ebbtide.operators.cascade import Cascade
from ebbtide.operators.frames import union_tables
from ebbtide.plans.presets import CORE_POLICY
from ebbtide.queries import sql_fragments as sql
from ebbtide.queries.extract import CUTOFF, create_warehouse, read_table, read_tables
from ebbtide.sources.warehouse import quarantine_name

_LINKED = CORE_POLICY.for_units("PAYMENTS", "AUDIT_LOGS", "BANK_STATEMENTS")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for each foreign key in the policy."""
    return integrity.check_foreign_keys(
        read_tables(spark, data_dir, _LINKED.names), _LINKED.links
    )


CHECK_FOREIGN_KEYS_SQL = sql.union_all(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
               count(*) AS child_rows, count(*) - count(id) AS null_rows,
               count(id) FILTER (orphan) AS orphan_rows,
               count(DISTINCT id) FILTER (orphan) AS orphan_keys, orphan_rows = 0 AS is_valid
        FROM (SELECT {column} AS id,
                     NOT EXISTS (FROM {parent} p WHERE p.{column} = c.{column}) AS orphan
              FROM {child} c)"""
    for child, column, parent in sql.FOREIGN_KEYS
)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate values for each unique key in the policy."""
    keyed_table_names = [
        table.name for table in CORE_POLICY.tables if table.unique_keys
    ]
    return integrity.check_unique_keys(
        read_tables(spark, data_dir, keyed_table_names), CORE_POLICY
    )


CHECK_UNIQUE_KEYS_SQL = sql.union_all(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_columns, {sql.total("n")} AS row_count,
               {sql.total("n", "has_null")} AS null_rows,
               count(*) FILTER (n > 1 AND NOT has_null) AS duplicate_keys,
               {sql.total("n - 1", "NOT has_null")} AS surplus_rows
        FROM (SELECT count(*) AS n, {key.replace(",", " IS NULL OR ")} IS NULL AS has_null
              FROM {table} GROUP BY {key})"""
    for table, key in (
        ("bulk_payment", "bulk_payment_id"),
        ("payment", "payment_id"),
        ("payment", "bulk_payment_id,payment_ref"),
        ("audit_trail", "audit_id"),
        ("audit_archive", "audit_archive_id"),
        ("file_dispatching", "file_dispatching_id"),
        ("directory_dispatching", "directory_dispatching_id"),
    )
)


def purge_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the planned purge would introduce new foreign key violations."""
    tables = read_tables(spark, data_dir, _LINKED.names)
    integrity_df = integrity.check_planned_purge(
        Cascade.by_age(tables, _LINKED, CUTOFF)
    )
    return integrity_df.drop("parent_table")


PURGE_INTEGRITY_CHECK_SQL = f"WITH {sql.EXPIRY_CTES}\n" + sql.union_all(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column,
               count(*) FILTER (NOT had) AS orphans_before,
               count(*) FILTER (NOT expired AND NOT has) AS orphans_after,
               count(*) FILTER (NOT expired AND had AND NOT has) AS new_orphans,
               new_orphans = 0 AS is_safe
        FROM (SELECT expired, {column} IN (SELECT {column} FROM {parent}) AS had,
                     {column} IN (SELECT {column} FROM judged_{parent} WHERE NOT expired) AS has
              FROM judged_{child} WHERE {column} IS NOT NULL)"""
    for child, column, parent in sql.FOREIGN_KEYS
)


def stranded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows a draft policy would orphan by purging two root tables without their children."""
    full_policy = CORE_POLICY.for_units("PAYMENTS", "BANK_STATEMENTS")
    draft_policy = full_policy.only(
        ["bulk_payment", "file_dispatching"]
    ).including_childless()
    tables = read_tables(spark, data_dir, full_policy.names)
    return integrity.count_stranded_rows(
        tables, draft_policy, full_policy.links, CUTOFF
    )


STRANDED_ROWS_SQL = f"""
WITH {sql.EXPIRY_CTES}
SELECT table_name, total_rows,
       if(table_name <> 'payment_audit', expired_rows,
          (SELECT count(*) FROM payment_audit JOIN judged_bulk_payment USING (bulk_payment_id)
           WHERE expired)) AS direct_rows,
       expired_rows AS stranded_rows
FROM expiry WHERE table_name IN ('payment', 'payment_audit', 'directory_dispatching')"""


_EDGES_CTE = """edges AS (
    SELECT DISTINCT qualified_name AS child, fk.parent
    FROM (SELECT qualified_name, unnest(foreign_keys) AS fk FROM data_dictionary)
    WHERE fk.parent IN (SELECT qualified_name FROM data_dictionary))"""

_REACH_CTE = """reach(child, parent) AS (
    FROM edges UNION SELECT r.child, e.parent FROM reach r JOIN edges e ON e.child = r.parent)"""


def fk_coverage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dependents of purged tables that the policy omits, with the foreign key path to each."""
    return dictionary.fk_coverage(
        read_table(spark, data_dir, "data_dictionary"), CORE_POLICY
    )


FK_COVERAGE_SCAN_SQL = f"""
WITH RECURSIVE {sql.TABLES_CTE}, {_EDGES_CTE},
own AS (FROM data_dictionary WHERE owner IN ('PAYAPP', 'OP')),
walks(qualified_name, depth, fk_path) AS (
    SELECT qualified_name, 0, table_name FROM own WHERE qualified_name IN (
        SELECT if(table_name = 'spec_trt_log', 'OP.', 'PAYAPP.') || upper(table_name) FROM tables)
    UNION
    SELECT child, depth + 1, fk_path || ' -> ' || table_name
    FROM walks JOIN edges ON parent = walks.qualified_name JOIN own ON own.qualified_name = child
    WHERE depth < 10),
best AS (
    FROM walks QUALIFY row_number() OVER (PARTITION BY qualified_name ORDER BY depth, fk_path) = 1)
SELECT qualified_name,
       CASE WHEN depth IS NULL THEN 'STANDALONE' WHEN depth = 0 THEN 'COVERED' ELSE 'UNCOVERED' END
           AS coverage,
       depth, fk_path, coalesce(size_bytes, 0) AS size_bytes,
       list_aggregate([c.column_name FOR c IN column_list IF c.column_name IS NOT NULL
           AND c.data_type IN ('DATE', 'TIMESTAMP(6)', 'TIMESTAMP(6) WITH TIME ZONE')][:5],
           'string_agg', ', ') AS date_columns
FROM own LEFT JOIN best USING (qualified_name)
WHERE depth IS NOT NULL OR table_name[:4] NOT IN ('BIN$', 'SYS_')"""


def fk_coverage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table count, total bytes and maximum depth for each coverage class."""
    return dictionary.coverage_totals(fk_coverage_scan(spark, data_dir))


FK_COVERAGE_TOTALS_SQL = f"""
SELECT coverage, count(*) AS table_count, {sql.total("size_bytes")} AS size_bytes,
       max(depth) AS max_depth
FROM ({FK_COVERAGE_SCAN_SQL}) GROUP BY coverage"""


def delete_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each data dictionary table a delete wave in topological order, leaves first."""
    return dictionary.delete_order(read_table(spark, data_dir, "data_dictionary"))


DELETE_ORDER_SQL = f"""
WITH RECURSIVE all_{_EDGES_CTE}, edges AS (FROM all_edges WHERE child <> parent), {_REACH_CTE},
blocked AS (
    SELECT parent FROM reach WHERE child IN (SELECT child FROM reach WHERE child = parent)),
waves(name, wave) AS (
    SELECT qualified_name, 1 FROM data_dictionary WHERE qualified_name NOT IN (FROM blocked)
    UNION
    SELECT parent, wave + 1 FROM waves JOIN edges ON child = name
    WHERE parent NOT IN (FROM blocked))
SELECT qualified_name, (SELECT count(*) FROM edges WHERE parent = qualified_name) AS child_tables,
       (SELECT max(wave) FROM waves WHERE name = qualified_name) AS delete_wave
FROM data_dictionary"""


def fk_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of tables whose foreign keys form cycles."""
    return dictionary.fk_cycles(read_table(spark, data_dir, "data_dictionary"))


FK_CYCLES_SQL = f"""
WITH RECURSIVE {_EDGES_CTE}, {_REACH_CTE}
SELECT a.child AS qualified_name, min(a.parent) AS cycle_group, count(*) AS group_tables,
       a.child IN (SELECT child FROM edges WHERE child = parent) AS references_itself
FROM reach a JOIN reach b ON a.child = b.parent AND a.parent = b.child
GROUP BY a.child"""


def fk_table_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the foreign key graph, as candidates for new modules."""
    return dictionary.fk_table_groups(read_table(spark, data_dir, "data_dictionary"))


FK_TABLE_GROUPS_SQL = f"""
WITH RECURSIVE {_EDGES_CTE},
ties(a, b) AS (FROM edges UNION SELECT parent, child FROM edges),
reached(qualified_name, origin) AS (
    SELECT qualified_name, qualified_name FROM data_dictionary
    UNION SELECT b, origin FROM reached JOIN ties ON a = qualified_name WHERE origin < b),
members AS (SELECT qualified_name, min(origin) AS group_name FROM reached GROUP BY ALL)
SELECT qualified_name, group_name, count(*) OVER whole AS group_tables,
       (sum(coalesce(size_bytes, 0)) OVER whole)::BIGINT AS group_bytes
FROM members JOIN data_dictionary USING (qualified_name)
WINDOW whole AS (PARTITION BY group_name)"""


def find_payload_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the data dictionary's LOB columns against a draft policy that declares two of them."""
    declared_payloads = {
        "file_dispatching": ["file_content"],
        "directory_dispatching": ["breakdown_content"],
    }
    draft_policy = replace(CORE_POLICY, payload_names=()).with_payloads(
        declared_payloads
    )
    return dictionary.find_payload_columns(
        read_table(spark, data_dir, "data_dictionary"), draft_policy
    )


FIND_PAYLOAD_COLUMNS_SQL = f"""
WITH {sql.TABLES_CTE},
covered AS (SELECT upper(if(unit = 'TECH_LOGS', 'op.', 'payapp.') || table_name) FROM tables)
SELECT qualified_name, column_position::INT AS column_position, entry.column_name, entry.data_type,
       CASE WHEN qualified_name || ' ' || entry.column_name IN (
                'PAYAPP.FILE_DISPATCHING FILE_CONTENT',
                'PAYAPP.DIRECTORY_DISPATCHING BREAKDOWN_CONTENT') THEN 'DECLARED'
            WHEN qualified_name IN (FROM covered) THEN 'MISSED' ELSE 'UNCOVERED' END AS finding
FROM (SELECT qualified_name, unnest(column_list) AS entry,
             generate_subscripts(column_list, 1) AS column_position FROM data_dictionary)
WHERE entry.data_type IN ('CLOB', 'NCLOB', 'BLOB')"""


_ID_COLUMNS = (
    "bulk_payment_id",
    "payment_id",
    "file_dispatching_id",
    "directory_dispatching_id",
)


def quarantine_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine orphan rows and their dependents, and return their IDs."""
    warehouse = create_warehouse(spark, data_dir)
    ids_by_table = {}
    for name, _ in quarantine.quarantine_orphans(warehouse, CORE_POLICY).collect():
        df = warehouse.tables[quarantine_name(name)]
        id_exprs = (
            col if col in df.columns else f"BIGINT(NULL) AS {col}"
            for col in _ID_COLUMNS
        )
        ids_by_table[name] = df.selectExpr(
            *id_exprs, f"{quarantine.REASON_COLUMN} AS reason"
        )
    return union_tables(ids_by_table)


def _is_orphan_sql(column: str, parent: str) -> str:
    return f"({column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent}))"


QUARANTINE_ORPHANS_SQL = f"""
WITH lost AS (FROM payment WHERE {_is_orphan_sql("bulk_payment_id", "bulk_payment")})
SELECT 'payment_audit' AS table_name, bulk_payment_id, payment_id,
       NULL::BIGINT AS file_dispatching_id, NULL::BIGINT AS directory_dispatching_id,
       CASE WHEN {_is_orphan_sql("bulk_payment_id", "bulk_payment")}
                 OR {_is_orphan_sql("payment_id", "payment")} THEN 'MISSING_PARENT'
            WHEN payment_id IN (SELECT payment_id FROM lost) THEN 'PARENT_QUARANTINED' END AS reason
FROM payment_audit WHERE reason IS NOT NULL
UNION ALL SELECT 'payment', bulk_payment_id, payment_id, NULL, NULL, 'MISSING_PARENT' FROM lost
UNION ALL
SELECT 'directory_dispatching', NULL, NULL, file_dispatching_id, directory_dispatching_id,
       'MISSING_PARENT'
FROM directory_dispatching WHERE {_is_orphan_sql("file_dispatching_id", "file_dispatching")}"""
