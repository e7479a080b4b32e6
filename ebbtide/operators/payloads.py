"""Clear large-object columns without deleting their rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from ebbtide.functions.expressions import quoted
from ebbtide.functions.values import PAYLOAD_TYPES, logical_bytes, get_column_type
from ebbtide.operators.expiry import (
    ExpirySplit,
    expire_by_age,
    make_cascade_rule,
    build_sized_key_set,
)
from ebbtide.operators.positions import split_by_rule


def clear_payloads(split: ExpirySplit, columns: Sequence[str]) -> DataFrame:
    """Return all rows, with the payloads of expired rows set to empty. Nulls are preserved."""
    select_exprs = {column.lower(): quoted(column) for column in split.columns}
    for column in {column.lower() for column in columns}:
        data_type = get_column_type(split.rows.schema, column)
        quoted_name = select_exprs[column]
        if not isinstance(data_type, PAYLOAD_TYPES):
            raise TypeError(f"payload {column} is neither text nor binary")
        empty_literal = "X''" if isinstance(data_type, BinaryType) else "''"
        should_clear = f"{split.is_expired} AND {quoted_name} IS NOT NULL"
        select_exprs[column] = (
            f"IF({should_clear}, {empty_literal}, {quoted_name}) AS {quoted_name}"
        )
    return split.rows.selectExpr(*select_exprs.values())


def filter_uncleared(split: ExpirySplit, columns: Sequence[str]) -> ExpirySplit:
    """Filter the split to rows that still have a non-empty payload."""
    size_sql = logical_bytes(split.rows.schema[column] for column in columns)
    return replace(split, rows=split.rows.filter(f"{size_sql} > 0"))


def clear_payload_by_age(
    df: DataFrame, date_column: str, cutoff: date, columns: Sequence[str]
) -> DataFrame:
    """Clear the payloads of rows dated strictly before the cutoff, in a single projection."""
    return clear_payloads(expire_by_age(df, date_column, cutoff), columns)


def clear_payload_by_keys(
    df: DataFrame, keys: DataFrame, on: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Clear the payloads of rows whose ``on`` columns match a row of ``keys``.

    The payloads of a Parquet table are not shuffled, regardless of the number of keys.
    """
    sharded_split = split_by_rule(
        df, make_cascade_rule(build_sized_key_set(df, keys, on), on), bool(columns)
    )
    return sharded_split.rows(lambda split: clear_payloads(split, columns))
