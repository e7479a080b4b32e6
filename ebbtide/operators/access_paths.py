"""Find a table's expired rows using its buckets and indexes, without shuffling the table.

An *access path* for a single-column or composite key is a table that Spark knows to be bucketed by
that key and that provides every row's position: either the table itself or a secondary index. Only
the expired keys are shuffled, to match the bucketing. The matching positions are then applied to a
regular scan as bitmaps; see ``positions``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.expressions import all_not_null, quoted
from ebbtide.operators.cascade import Cascade
from ebbtide.operators.expiry import MARK
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.inspection import fits_broadcast
from ebbtide.operators.positions import POSITION, ShardedSplit, with_position, split_at
from ebbtide.operators.skew import find_hot_keys

# Each hot composite key needs its own predicate, so only the most frequent are handled separately.
MAX_HOT_TUPLES = 128


def access_path_name(key: Sequence[str]) -> str:
    return ",".join(key).lower()


def key_equals(key: Sequence[str], values: Sequence[object]) -> Column:
    """Build an equality predicate on the key columns that can be pushed down to the file scan."""
    pairs = zip(key, values, strict=True)
    return reduce(
        and_, (F.col(quoted(column)) == F.lit(value) for column, value in pairs)
    )


def build_index_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key and ``POSITION`` of each row whose key columns are all non-null."""
    return (
        with_position(rows)
        .filter(all_not_null(key))
        .select(*map(quoted, key), *POSITION)
    )


def repartition_for_buckets(
    rows: DataFrame, key: Sequence[str], buckets: int
) -> DataFrame:
    """Repartition so each task writes only a few buckets and hot keys are spread across tasks."""
    columns = list(map(quoted, key))
    bucket = F.pmod(F.hash(*columns), buckets)
    salted = rows.withColumn("_origin", F.spark_partition_id())
    return salted.repartitionByRange(buckets, bucket, *columns, "_origin").drop(
        "_origin"
    )


def _is_hot_key(path: DataFrame, key: Sequence[str]) -> Column:
    hot_keys = find_hot_keys(path, key).orderBy(F.desc("_hot")).drop("_hot").collect()
    if len(key) == 1:
        return F.col(quoted(key[0])).isin([value for (value,) in hot_keys])
    return reduce(
        or_,
        (key_equals(key, values) for values in hot_keys[:MAX_HOT_TUPLES]),
        F.lit(False),
    )


def lookup_positions(path: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row positions in an access path whose key is in ``keys``.

    Each bucket is read by a single task, so the few hot keys are excluded from the bucketed join by
    a filter that skips their row groups. They are looked up in a separate scan that splits files.
    """
    keys = keys.drop(MARK).toDF(*key)
    is_hot = F.lit(False) if fits_broadcast(keys) else _is_hot_key(path, key)
    bucketed_matches = path.filter(~is_hot).join(keys, list(key), "left_semi")
    hot_matches = path.filter(is_hot).join(
        F.broadcast(keys.filter(is_hot)), list(key), "left_semi"
    )
    return bucketed_matches.union(hot_matches).select(*POSITION)


def split_by_access_paths(
    cascade: Cascade, name: str, paths: Mapping[str, DataFrame]
) -> ShardedSplit | None:
    """Split a table into expired and retained rows using ``paths``, keyed by ``access_path_name``.

    Return None unless rows expire only through links and every incoming link has an access path.
    """
    path_names = {
        link: access_path_name(link.target_columns)
        for link in cascade.policy.links_into(name)
    }
    if not (
        cascade.follows_links_only(name) and paths.keys() >= set(path_names.values())
    ):
        return None
    positions = (
        lookup_positions(
            paths[path_names[link]], cascade.keys(link), link.target_columns
        )
        for link in path_names
    )
    return split_at(cascade.tables[name], union_by_name(positions))
