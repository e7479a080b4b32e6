"""Skew-resistant lookup joins and rankings that stay parallel in the presence of hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, VariantType

from ebbtide.functions.expressions import all_not_null, aliased_columns, quoted
from ebbtide.operators.inspection import (
    fits_broadcast,
    is_simple_file_scan,
    with_row_index,
)
from ebbtide.sources.scratch import pin

# Sample fraction for hot key detection, salt buckets (lanes) per task, and the cap on total buckets.
HOT_KEY_SAMPLE = 0.01
LANES_PER_TASK = 4
MAX_LANES = 2**17
SALT = "_salt"


def aggregate_by_key(
    rows: DataFrame, key: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate to one row per key, for use as the lookup side of a join on that key.

    The keys are unique, so the join never fans out. The result also hides its partitioning from
    the planner, which would otherwise reuse the aggregate's shuffle: adaptive query execution (AQE)
    splits a hot key on the other side only if both sides come directly from a shuffle. The extra
    shuffle moves one narrow row per key, and is skipped when the result can be broadcast.
    """
    group_keys = {f"_key_{index}": quoted(column) for index, column in enumerate(key)}
    opaque_keys = {
        column: f"IF(count(*) > 0, {quoted(column)}, NULL)" for column in key
    }
    return (
        rows.groupBy(*aliased_columns(**group_keys))
        .agg(*aliased_columns(**opaque_keys), *agg_exprs)
        .drop(*group_keys)
    )


def _num_salt_buckets(rows: DataFrame) -> int:
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(LANES_PER_TASK * shuffle_partitions, MAX_LANES)


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], rate: float = HOT_KEY_SAMPLE
) -> DataFrame:
    """Return keys that exceed one salt bucket's share of rows, with their bucket count as ``_hot``.

    Hot keys cannot outnumber the buckets, so they are embedded in the plan and safe to broadcast.
    Frequencies are estimated by sampling at ``rate``, which affects performance but not correctness.
    """
    columns = list(map(quoted, key))
    num_buckets = _num_salt_buckets(rows)
    sample_df = rows.selectExpr(*columns).sample(rate, seed=0)
    # The empty grouping set counts the whole sample, so it sorts first.
    counts_df = sample_df.groupingSets([columns, []], *columns).agg(
        *aliased_columns(_hot="count(*)")
    )
    top_counts = (
        counts_df.filter("_hot > 1")
        .orderBy(F.desc("_hot"))
        .limit(num_buckets + 1)
        .toArrow()
    )
    sample_size = top_counts["_hot"][0].as_py() if len(top_counts) else 1
    return (
        rows.sparkSession.createDataFrame(top_counts, counts_df.schema)
        .withColumn("_hot", F.expr(f"INT(ceil(_hot * {num_buckets} / {sample_size}))"))
        .filter(f"_hot > 1 AND {all_not_null(key)}")
    )


def with_salt(rows: DataFrame) -> DataFrame:
    """Add the ``SALT`` column required by ``salted_lookup``.

    The salt is derived from the Parquet row index, which distinguishes even exact duplicates. The
    index is hashed so that a key recurring at a fixed stride still uses all of its buckets. Without
    a row index, the numeric and date columns are hashed, plus the string and binary columns if
    there are fewer than two. Unlike a random salt, both are deterministic across task retries.
    """
    if SALT in rows.columns:
        return rows
    if (indexed_df := with_row_index(rows, SALT)) is not None:
        return indexed_df.withColumn(SALT, F.hash(SALT))
    atomic_fields = [
        field for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    atomic_fields = [
        field for field in atomic_fields if not isinstance(field.dataType, VariantType)
    ]
    fixed_width = [
        field
        for field in atomic_fields
        if not isinstance(field.dataType, StringType | BinaryType)
    ]
    hash_columns = [
        quoted(field.name)
        for field in (fixed_width if len(fixed_width) > 1 else atomic_fields)
    ]
    return rows.withColumn(SALT, F.xxhash64(F.lit(0), *hash_columns))


def with_salt_bucket(
    rows: DataFrame, key: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add a salt bucket column, ``_lane``, that splits rows with hot or null keys by ``SALT``."""
    num_buckets_sql = (
        f"IF({all_not_null(key)}, coalesce(_hot, 1), {_num_salt_buckets(rows)})"
    )
    return rows.join(F.broadcast(hot_keys), list(key), "left").selectExpr(
        "* EXCEPT (_hot)", f"INT(pmod({SALT}, {num_buckets_sql})) AS _lane"
    )


def salted_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    hot_keys: DataFrame,
    how: str = "left",
    hint: str | None = None,
) -> DataFrame:
    """Perform a salted join that distributes rows with hot or null keys across tasks.

    AQE detects skew by compressed size, and rows that repeat one key compress so well that it
    creates too few splits. Only the ``lookup`` rows that match ``hot_keys`` are replicated.
    """
    replicated_df = lookup.join(F.broadcast(hot_keys), list(key), "left").selectExpr(
        "* EXCEPT (_hot)", "explode(sequence(0, coalesce(_hot, 1) - 1)) AS _lane"
    )
    replicated_df = replicated_df.hint(hint) if hint else replicated_df
    return (
        with_salt_bucket(rows, key, hot_keys)
        .join(replicated_df, [*key, "_lane"], how)
        .drop("_lane")
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has one row per key.

    Unless one side is known to be small, the lookup is materialized to determine its size. Spark
    broadcasts it if it is within the broadcast threshold; otherwise the join is salted.
    """
    if not (fits_broadcast(rows) or fits_broadcast(lookup)):
        lookup = lookup if is_simple_file_scan(lookup) else pin(lookup)
        if not fits_broadcast(lookup):
            salted_df = with_salt(rows if is_simple_file_scan(rows) else pin(rows))
            return salted_lookup(
                salted_df, lookup, key, find_hot_keys(salted_df, key), how
            ).drop(SALT)
    return rows.join(lookup, list(key), how)


def with_running_total(
    rows: DataFrame,
    name: str,
    value: Column,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value``, sorted by ``order``, per ``within`` group.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned so
    that a large group spans many partitions. Each partition is summed independently and then offset
    by the total of the preceding ones, which needs only one row per partition. Range boundaries are
    sampled, so the partitioned rows are materialized before being read twice. ``order`` must have
    no ties, and ``within`` must have no nulls.
    """
    partitioned_df = pin(
        rows.withColumn("_value", value)
        .repartitionByRange(*within, *order)
        .withColumn("_range", F.spark_partition_id())
    )
    partition_keys = [*within, "_range"]
    offset_window = Window.partitionBy(*within).orderBy("_range")
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(F.sum("_value").alias("_sum"))
        .select(
            *partition_keys,
            (F.sum("_sum").over(offset_window) - F.col("_sum")).alias("_shift"),
        )
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumn("_local", F.sum("_value").over(running_window))
        .join(offsets_df, partition_keys)
        .selectExpr(*map(quoted, rows.columns), f"_shift + _local AS {quoted(name)}")
    )


def with_row_number(
    rows: DataFrame,
    name: str,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number, like ``row_number``, that scales to groups of any size."""
    return with_running_total(rows, name, F.lit(1), order, within)
