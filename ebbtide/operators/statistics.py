"""Profiles of columns, exact and sketched, for judging what a purge will run into."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from ebbtide.functions.expressions import all_present, named, quoted, text, total
from ebbtide.functions.numbers import ratio
from ebbtide.functions.times import (
    DAY_MICROS,
    as_datetime,
    epoch_micros,
    from_epoch_micros,
    micros_between,
    timestamp,
)
from ebbtide.operators.frames import (
    aggregate_rows,
    local_frame,
    session_of,
    stack,
    stack_tables,
    with_facts,
)
from ebbtide.operators.skew import number_rows
from ebbtide.plans.policy import DATE_TYPES, Policy

# 2^14 buckets give a standard error of 0.8% in at most 8 KB per column.
SKETCH_BITS = 14
# A percentile is off by at most one rank in this many.
PERCENTILE_ACCURACY = 10_000
# One task merges the partial sketches, so a scan is run as at most this many tasks that make one.
MAX_SKETCHES = 4096
# The least share that counts as heavy. Its inverse bounds the candidates that are broadcast.
MIN_HEAVY_SHARE = 0.0002


def _per_column(
    rows: DataFrame,
    columns: Sequence[str],
    measures: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    reports = (
        {"column_name": text(column), **measures(quoted(column))} for column in columns
    )
    return aggregate_rows(rows.coalesce(MAX_SKETCHES), reports)


def key_and_date_fields(rows: DataFrame) -> list[StructField]:
    """The dates and timestamps, and the whole-number columns whose name ends in ``_id``."""
    return [
        field
        for field in rows.schema
        if isinstance(field.dataType, DATE_TYPES)
        or (
            isinstance(field.dataType, IntegralType)
            and field.name.lower().endswith("_id")
        )
    ]


def profile_tables(tables: Mapping[str, DataFrame], as_of: date) -> DataFrame:
    """Exact counts and extremes of every key and date column.

    Every value becomes a pair of whole numbers, its column's and its own, and all pairs are counted
    in one aggregation. That shrinks repeated values before the shuffle and spreads distinct ones
    over the cluster.
    """
    columns, values = [], []
    for name, rows in tables.items():
        pairs = []
        for field in key_and_date_fields(rows):
            column = quoted(field.name)
            is_id = isinstance(field.dataType, IntegralType)
            value = (
                column if is_id else epoch_micros(f"CAST({column} AS TIMESTAMP_NTZ)")
            )
            pairs.append(f"{len(columns)}, BIGINT({value})")
            columns.append((len(columns), name, field.name, is_id))
        if pairs:
            values.append(
                rows.selectExpr(f"stack({len(pairs)}, {', '.join(pairs)})", "1L")
            )
    every_column = local_frame(
        session_of(tables),
        [(place, None, 0) for place in range(len(columns))],
        "place int, value long, weight long",
    )
    profiles = (
        stack(each.toDF(*every_column.columns) for each in [every_column, *values])
        .groupBy("place", "value")
        .agg(*named(weight="sum(weight)"))
        .groupBy("place")
        .agg(
            *named(
                row_count=total("weight"),
                null_count=total("weight", where="value IS NULL"),
                distinct_count="count(value)",
                least="min(value)",
                greatest="max(value)",
            )
        )
    )
    schema = "place int, table_name string, column_name string, is_id boolean"
    return with_facts(profiles, columns, schema).select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        *named(
            min_id="IF(is_id, least, NULL)",
            max_id="IF(is_id, greatest, NULL)",
            min_time=from_epoch_micros("IF(is_id, NULL, least)"),
            max_time=from_epoch_micros("IF(is_id, NULL, greatest)"),
            profiled_at=timestamp(as_of),
        ),
    )


def sketch_columns(tables: Mapping[str, DataFrame], policy: Policy) -> DataFrame:
    """Rows, nulls and a HyperLogLog count of distinct values, for every column but the payloads.

    Each table is scanned once, and nothing but fixed-size sketches is shuffled.
    """

    def measures(column: str) -> dict[str, str]:
        hashed = f"IF({column} IS NULL, NULL, xxhash64({column}))"
        return {
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column})",
            "approx_distinct": f"hll_sketch_estimate(hll_sketch_agg({hashed}, {SKETCH_BITS}))",
        }

    sketched = {}
    for name, rows in tables.items():
        payloads = policy.payload_columns(name, rows)
        if columns := [column for column in rows.columns if column not in payloads]:
            sketched[name] = _per_column(rows, columns, measures)
    return stack_tables(sketched)


def payload_percentiles(
    tables: Mapping[str, DataFrame],
    policy: Policy,
    percents: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Per payload column: its values and greatest size, both exact, and sketched percentiles."""
    shares = f"array({', '.join(f'{percent / 100}D' for percent in percents)})"

    def measures(column: str) -> dict[str, str]:
        size = f"BIGINT(octet_length({column}))"
        sizes = f"approx_percentile({size}, {shares}, {PERCENTILE_ACCURACY})"
        return {
            "cells": f"count({column})",
            "max_bytes": f"max({size})",
            **{
                f"p{percent}_bytes": f"{sizes}[{place}]"
                for place, percent in enumerate(percents)
            },
        }

    sketched = {}
    for name, rows in tables.items():
        if columns := policy.payload_columns(name, rows):
            sketched[name] = _per_column(rows, columns, measures)
    return stack_tables(sketched)


def heavy_parents(
    tables: Mapping[str, DataFrame], policy: Policy, share: float = 0.01
) -> DataFrame:
    """The parent keys that own at least ``share`` of the rows referring through a link.

    A frequent-items sketch names at most ``2 / share`` candidates and misses no heavy key. A second
    scan counts just those, exactly, so the keys themselves are never shuffled. The keys of all
    links must have a common type.
    """
    if not MIN_HEAVY_SHARE <= share <= 1:
        raise ValueError(f"share must be from {MIN_HEAVY_SHARE} to 1")
    wanted, whole = Fraction(str(share)).as_integer_ratio()
    tagged = []
    for link in policy.links:
        key = f"({', '.join(map(quoted, link.child_columns))}) AS id"
        keys = (
            tables[link.child].filter(all_present(link.child_columns)).selectExpr(key)
        )
        sketch = keys.coalesce(MAX_SKETCHES).freqItems(["id"], share / 2)
        candidates = sketch.selectExpr("explode(id_freqItems) AS hit")
        tagged.append(
            keys.join(F.broadcast(candidates), F.expr("id = hit"), "left").selectExpr(
                f"{text(link.child)} AS child_table",
                f"{text(link.label)} AS child_column",
                "hit AS parent_id",
            )
        )
    return (
        stack(tagged)
        .groupBy("child_table", "child_column", "parent_id")
        .count()
        .selectExpr(
            "* EXCEPT (count)",
            "sum(count) OVER (PARTITION BY child_table, child_column) AS referencing_rows",
            "count AS parent_rows",
        )
        .filter(
            f"parent_id IS NOT NULL AND parent_rows * {whole} >= referencing_rows * {wanted}"
        )
    )


def latest_profiles(statistics: DataFrame, names: Iterable[str]) -> DataFrame:
    """From a history of ``profile_tables`` results, the input of ``stale_profiles`` for tables."""
    latest = statistics.groupBy(*named(qualified_name="table_name")).agg(
        *named(
            num_rows="max_by(row_count, profiled_at)", last_analyzed="max(profiled_at)"
        )
    )
    wanted = local_frame(statistics.sparkSession, zip(names), "qualified_name string")
    return wanted.join(latest, "qualified_name", "left")


def stale_profiles(profiles: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Tables never analysed, or not within ``days``, with the largest given first ``priority``."""
    oldest_fresh = timestamp(as_datetime(as_of) - timedelta(days=days))
    age = ratio(micros_between("last_analyzed", timestamp(as_of)), DAY_MICROS, 0)
    stale = profiles.filter(
        f"last_analyzed IS NULL OR last_analyzed < {oldest_fresh}"
    ).selectExpr(
        "qualified_name", "num_rows", "last_analyzed", f"BIGINT({age}) AS days_stale"
    )
    return number_rows(
        stale, "priority", [F.desc_nulls_last("num_rows"), "qualified_name"]
    )
