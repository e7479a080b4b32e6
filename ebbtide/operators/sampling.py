"""Estimate expiry from a sample of each table, without running the whole cascade."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.concurrency import run_each
from ebbtide.functions.expressions import quoted
from ebbtide.operators.cascade import Cascade
from ebbtide.operators.expiry import Lookup, Split, cascade_any
from ebbtide.operators.frames import session_of, sum_by_table, with_facts
from ebbtide.operators.inspection import has_positions
from ebbtide.plans.policy import LinkKind, Policy
from ebbtide.sources.scratch import pin

# The largest sample. It bounds what is broadcast, and far exceeds what any estimate needs.
MAX_SAMPLE_ROWS = 1_000_000


def _with_ticket(rows: DataFrame, seed: int) -> DataFrame:
    """Give each row its own number from [0, 1), independent even of its exact copies.

    For Parquet tables it is drawn from the row's place in its file, so the sample does not change
    with the way that the scan is split into tasks.
    """
    if not has_positions(rows):
        return rows.withColumn("_ticket", F.rand(seed))
    drawn = f"xxhash64({seed}, _metadata.file_name, _metadata.file_size, _metadata.row_index)"
    return rows.selectExpr(
        "*", f"shiftrightunsigned({drawn}, 11) / pow(2, 53) AS _ticket"
    )


def sample_rows(rows: DataFrame, size: int, total_rows: int, seed: int) -> DataFrame:
    """At most ``size`` of the ``total_rows`` rows, each as likely as any other.

    These are the rows with the lowest tickets. Nearly all others are discarded in the scan, with
    a margin of eight standard deviations, so only about ``size`` rows are ever sorted.
    """
    if total_rows <= size:
        return rows
    shortlist = (size + 8 * math.sqrt(size) + 32) / total_rows
    ticketed = _with_ticket(rows, seed).filter(f"_ticket < {shortlist}D")
    return ticketed.orderBy("_ticket").limit(size).drop("_ticket")


def _judge(cascade: Cascade, name: str, rows: DataFrame, bounded: bool) -> Split:
    """Divide some rows of a table, looking up only the rows that they are linked to."""
    links = cascade.policy.links_into(name)
    if not links:
        return cascade.split(name, rows)
    key_sets = []
    for link in links:
        key = list(link.source_columns)
        wanted = rows.selectExpr(*map(quoted, link.target_columns)).toDF(*key)
        linked = cascade.tables[link.source].join(
            F.broadcast(wanted) if bounded else wanted.distinct(), key, "left_semi"
        )
        source = _judge(cascade, link.source, linked, bounded=False)
        by_last = link.kind is LinkKind.LAST_REFERRER
        keys = source.released_keys(key) if by_last else source.expired_keys(key)
        key_sets.append(Lookup(keys, link.target_columns))
    return cascade_any(rows, key_sets)


def sampled_expiry(
    tables: Mapping[str, DataFrame],
    policy: Policy,
    cutoff: date,
    size: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Per table: its rows, the size of its sample, and the expired share of that sample.

    With the default size, the share has a standard error of at most 0.0036.
    """
    if not 0 < size <= MAX_SAMPLE_ROWS:
        raise ValueError(f"the sample size must be from 1 to {MAX_SAMPLE_ROWS}")
    cascade = Cascade.by_age(tables, policy, cutoff)

    def draw(name: str) -> tuple[int, DataFrame]:
        total_rows = cascade.tables[name].count()
        sample = sample_rows(cascade.tables[name], size, total_rows, seed)
        deciding = [quoted(column) for column in policy.deciding_columns(name)]
        split = _judge(
            cascade, name, pin(sample.selectExpr(*deciding or ["1 AS _row"])), True
        )
        return total_rows, split.rows.selectExpr(
            "1L AS sample_rows", f"IF({split.is_expired}, 1L, 0L) AS expired_rows"
        )

    drawn = run_each(session_of(cascade.tables), draw, policy.names)
    counted = sum_by_table({name: judged for name, (_, judged) in drawn.items()})
    totals = [(name, total_rows) for name, (total_rows, _) in drawn.items()]
    return with_facts(counted, totals, "table_name string, total_rows long").selectExpr(
        "table_name",
        "total_rows",
        "sample_rows",
        "coalesce(try_divide(expired_rows, sample_rows), 0D) AS expired_share",
    )
