"""Broadcast joins that avoid over-allocating hash table memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ebbtide.functions.expressions import quoted
from ebbtide.functions.values import get_column_type


def _hash_of(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"


def broadcast_lookup(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Left join ``df`` to a small, broadcast lookup table on ``key_cols``.

    With a join key wider than 64 bits, every job allocates a full memory page (up to 64 MB) on the
    driver, regardless of the lookup's size. To avoid this, a composite key of longs, such as a row
    position, is joined on its hash, and matches are then verified against the full key.
    """
    key_types = (
        get_column_type(side.schema, column)
        for side in (df, lookup_df)
        for column in key_cols
    )
    if len(key_cols) == 1 or any(key_type != LongType() for key_type in key_types):
        return df.join(F.broadcast(lookup_df), list(key_cols), "left")
    left_cols = list(map(quoted, key_cols))
    right_cols = [f"_held_{i}" for i in range(len(key_cols))]
    # Use <= and >= because Spark would add an equality predicate back into the hash join key.
    equality_checks = map("{0} <= {1} AND {0} >= {1}".format, left_cols, right_cols)
    join_condition = " AND ".join(
        [f"{_hash_of(left_cols)} = {_hash_of(right_cols)}", *equality_checks]
    )
    renamed_df = lookup_df.withColumnsRenamed(
        dict(zip(key_cols, right_cols, strict=True))
    )
    return df.join(F.broadcast(renamed_df), F.expr(join_condition), "left").drop(
        *right_cols
    )
