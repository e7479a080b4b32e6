"""Helpers for building and combining DataFrames that describe multiple tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbtide.functions.expressions import aliased_columns, quoted, text, total


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so no Python worker is needed."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_spark_session(tables: Mapping[str, DataFrame]) -> SparkSession:
    if not tables:
        raise ValueError("no tables were given")
    return next(iter(tables.values())).sparkSession


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name.

    The unions form a balanced tree, because Spark reanalyses the whole plan at every union.
    """
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is no table, key or column to work on")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(union_by_name(dfs[middle:]))


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending each one's mapping key as a ``table_name`` column."""
    return union_by_name(
        df.selectExpr(f"{text(name)} AS table_name", "*") for name, df in tables.items()
    )


def sum_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with the sum of each integer column, or 0 if the table is empty.

    All tables share a single shuffle of one row per table and task. Rows are grouped by table
    index, because hashing the table name for every row would cost more than computing the sums.
    """
    measures = [quoted(measure) for measure in next(iter(tables.values())).columns]
    table_ids_df = get_spark_session(tables).range(0, len(tables), 1, 1)
    indexed_dfs = [
        table_ids_df.selectExpr(
            "INT(id) AS _table", *(f"0L AS {measure}" for measure in measures)
        ),
        *(df.selectExpr(f"{i} AS _table", "*") for i, df in enumerate(tables.values())),
    ]
    name_expr = f"array({', '.join(map(text, tables))})[_table] AS table_name"
    sum_exprs = (f"{total(measure)} AS {measure}" for measure in measures)
    return (
        union_by_name(indexed_dfs)
        .groupBy("_table")
        .agg(*map(F.expr, [name_expr, *sum_exprs]))
        .drop("_table")
    )


def aggregate_rows(df: DataFrame, agg_specs: Iterable[Mapping[str, str]]) -> DataFrame:
    """Compute several sets of identically named aggregates in one scan, returning a row per set."""
    structs = (
        f"struct({', '.join(f'{sql} AS {quoted(name)}' for name, sql in spec.items())})"
        for spec in agg_specs
    )
    return df.agg(*aliased_columns(reports=f"array({', '.join(structs)})")).selectExpr(
        "inline(reports)"
    )


def with_metadata(
    df: DataFrame, metadata: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Enrich each row with policy or schema metadata about its table or column.

    ``metadata`` is left joined on the columns it shares with ``df``. It has one row per table or
    column regardless of data volume, so it is broadcast.
    """
    metadata_df = create_local_df(df.sparkSession, metadata, schema)
    join_cols = [column for column in metadata_df.columns if column in df.columns]
    return df.join(F.broadcast(metadata_df), join_cols, "left")
