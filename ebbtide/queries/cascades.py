"""Read-only queries that apply the expiry rules in isolation and return lazy DataFrames."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.operators.cascade import Cascade
from ebbtide.operators.expiry import count_by_path, expire_by_age, expire_where
from ebbtide.operators.payloads import clear_payload_by_age, clear_payload_by_keys
from ebbtide.operators.preview import preview
from ebbtide.plans.policy import Link, Policy, Table
from ebbtide.plans.presets import CORE_POLICY
from ebbtide.queries import sql_fragments as sql
from ebbtide.queries.extract import CUTOFF, read_table, read_tables


def clear_payloads_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all imported files, with the content and signature of expired rows cleared."""
    files_df = read_table(spark, data_dir, "file_integration")
    return clear_payload_by_age(
        files_df, "integration_date", CUTOFF, ["content", "signature"]
    )


CLEAR_PAYLOADS_BY_AGE_SQL = """
SELECT * EXCLUDE (old) REPLACE (
    if(old AND content IS NOT NULL, '', content) AS content,
    if(old AND signature IS NOT NULL, ''::BLOB, signature) AS signature)
FROM (SELECT *, integration_date < TIMESTAMP '2025-06-01' AS old FROM file_integration)"""


def clear_payloads_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all audit archives, clearing the content of those referenced by an expired audit entry."""
    tables = read_tables(spark, data_dir, ["audit_trail", "audit_archive"])
    expired_df = expire_by_age(tables["audit_trail"], "audit_timestamp", CUTOFF).expired
    return clear_payload_by_keys(
        tables["audit_archive"], expired_df, ["audit_archive_id"], ["content"]
    )


CLEAR_PAYLOADS_BY_KEYS_SQL = f"""
WITH {sql.EXPIRY_CTES}
SELECT audit_archive_id, archived_at, if(expired AND content IS NOT NULL, '', content) AS content
FROM judged_audit_archive"""


def cascade_either_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payment audit entries by which of their two parent tables causes them to expire."""
    policy = CORE_POLICY.for_units("PAYMENTS")
    cascade = Cascade.by_age(read_tables(spark, data_dir, policy.names), policy, CUTOFF)
    path_counts_df = count_by_path(
        cascade.split("payment_audit"), ["BY_BULK_PAYMENT", "BY_PAYMENT"]
    )
    return path_counts_df.toDF("path", "audit_rows", "both_parents_rows")


CASCADE_EITHER_PARENT_SQL = f"""
WITH {sql.EXPIRY_CTES},
parents AS (
    SELECT bulk_payment_id IN (SELECT bulk_payment_id FROM judged_bulk_payment WHERE expired) AS b,
           payment_id IN (SELECT payment_id FROM judged_payment WHERE expired) AS p
    FROM payment_audit),
entries AS (
    SELECT *, CASE WHEN b THEN 'BY_BULK_PAYMENT' WHEN p THEN 'BY_PAYMENT' ELSE 'KEPT' END AS path
    FROM parents)
SELECT paths.path, count(entries.path) AS audit_rows, count(*) FILTER (b AND p) AS both_parents_rows
FROM (VALUES ('BY_BULK_PAYMENT'), ('BY_PAYMENT'), ('KEPT')) paths(path)
LEFT JOIN entries ON entries.path = paths.path
GROUP BY paths.path"""


SALES_GRAPH = Policy(
    tables=[
        Table(name, "SALES")
        for name in ("region", "nation", "customer", "supplier", "orders", "lineitem")
    ],
    links=[
        Link("nation", "region", "n_regionkey", "r_regionkey"),
        Link("customer", "nation", "c_nationkey", "n_nationkey"),
        Link("supplier", "nation", "s_nationkey", "n_nationkey"),
        Link("orders", "customer", "o_custkey", "c_custkey"),
        Link("lineitem", "orders", "l_orderkey", "o_orderkey"),
        Link("lineitem", "supplier", "l_suppkey", "s_suppkey"),
    ],
)


def cascade_from_root_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a cascading delete of one sales region through a diamond-shaped foreign key graph."""
    tables = read_tables(spark, data_dir, SALES_GRAPH.names)
    expire_asia = partial(expire_where, condition=F.expr("r_name = 'ASIA'"))
    counts_df = preview(Cascade(tables, SALES_GRAPH, {"region": expire_asia}))
    return counts_df.select("table_name", "expired_rows", "retained_rows")


CASCADE_FROM_ROOT_KEYS_SQL = """
WITH gone_region AS (SELECT r_regionkey FROM region WHERE r_name = 'ASIA'),
gone_nation AS (SELECT n_nationkey FROM nation WHERE n_regionkey IN (FROM gone_region)),
gone_customer AS (SELECT c_custkey FROM customer WHERE c_nationkey IN (FROM gone_nation)),
gone_supplier AS (SELECT s_suppkey FROM supplier WHERE s_nationkey IN (FROM gone_nation)),
gone_orders AS (SELECT o_orderkey FROM orders WHERE o_custkey IN (FROM gone_customer)),
gone_lineitem AS (
    SELECT 1 FROM lineitem
    WHERE l_orderkey IN (FROM gone_orders) OR l_suppkey IN (FROM gone_supplier))
""" + sql.union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS expired_rows,
               (SELECT count(*) FROM {table}) - count(*) AS retained_rows
        FROM gone_{table}""" for table in SALES_GRAPH.names
)
