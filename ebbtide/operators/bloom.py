"""A blocked Bloom filter for key sets that are too large to broadcast.

The filter is a table of eight-word blocks, and a key sets one bit in each word of its block (Putze,
Sanders and Singler, 2007). It can therefore be built with a regular aggregation and probed with a
regular broadcast join, using at most two bytes per key.

If that is still too large, the filter stores ranges of adjacent keys instead, by dropping the low
bits of the key's last integer column. Ids are usually assigned chronologically, so billions of old
ids collapse into few ranges, which rarely contain recent ids.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    StringType,
)

from ebbtide.functions.expressions import all_not_null, aliased_columns, quoted
from ebbtide.functions.values import get_column_type
from ebbtide.sources.scratch import pin, checkpoint_and_count

WORDS = [f"_word_{i}" for i in range(8)]
# The false positive rate is about 1 in 1,000 at the target load and 1 in 30 at the maximum load.
KEYS_PER_BLOCK, MAX_KEYS_PER_BLOCK = 32, 64
# About 100 MB once broadcast, which covers 67 million keys.
MAX_BLOCKS = 2**20
# Rows that bypass the shuffle are scanned twice, which is only worthwhile if few rows pass.
MAX_PASSING_SHARE = 0.25
SAMPLE_SHARE = 0.01
MIN_SAMPLE_ROWS = 100
MAX_SAMPLE_ROWS = 10_000
# Candidate numbers of low bits to drop when there are too many keys to fit in the filter.
SHIFTS = range(3, 43, 3)

_HASHED_AS_COMPARED = StringType(), BinaryType(), DateType(), LongType()


def _hash_input_types(rows: DataFrame, key: Sequence[str]) -> list[DataType]:
    dtypes = (get_column_type(rows.schema, column) for column in key)
    return [
        LongType() if isinstance(dtype, IntegralType) else dtype for dtype in dtypes
    ]


def _shifted_key_sql(rows: DataFrame, key: Sequence[str], shift: int) -> str:
    """Return SQL for the key columns, with the last integer column right-shifted by ``shift``."""
    dtypes = dict(zip(map(quoted, key), _hash_input_types(rows, key), strict=True))
    exprs = {
        column: f"CAST({column} AS {dtype.simpleString()})"
        for column, dtype in dtypes.items()
    }
    for column in [column for column, dtype in dtypes.items() if dtype == LongType()][
        -1:
    ]:
        exprs[column] = f"shiftright({exprs[column]}, {shift})"
    return ", ".join(exprs.values())


def _find_min_shift(keys: DataFrame, key: Sequence[str]) -> tuple[int, int] | None:
    """Return the smallest shift that fits the keys in a filter, and the approximate range count."""
    if (count := keys.count()) <= MAX_BLOCKS * MAX_KEYS_PER_BLOCK:
        return 0, count
    estimates = (
        f"approx_count_distinct(xxhash64({_shifted_key_sql(keys, key, shift)}))"
        for shift in SHIFTS
    )
    shift_counts = zip(SHIFTS, keys.selectExpr(*estimates).first(), strict=True)
    return next(
        (pair for pair in shift_counts if pair[1] <= MAX_BLOCKS * KEYS_PER_BLOCK), None
    )


def _with_bloom_hashes(
    rows: DataFrame, key_sql: str, size: int
) -> tuple[DataFrame, list[str]]:
    """Return the rows with their key's ``_filter_block``, and SQL for its bit mask in each word."""
    block_sql = f"pmod(xxhash64({key_sql}), {size})"
    bits_sql = f"xxhash64(1, {key_sql})"
    masks = [f"shiftleft(1L, INT((_bits >> {6 * i}) & 63))" for i in range(len(WORDS))]
    return (
        rows.select("*", *aliased_columns(_filter_block=block_sql, _bits=bits_sql)),
        masks,
    )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``size`` blocks over keys, or over ranges of ``2 ** shift`` keys.

    ``blocks`` holds only the non-empty blocks. ``strays`` holds known false positives to reject.
    """

    blocks: DataFrame
    size: int
    shift: int = 0
    strays: DataFrame | None = None

    @classmethod
    def of(cls, keys: DataFrame, key: Sequence[str]) -> BloomFilter | None:
        """Build a filter from distinct keys; return None if even ranges exceed ``MAX_BLOCKS``."""
        if not (sizing := _find_min_shift(keys, key)):
            return None
        shift, count = sizing
        size = min(max(math.ceil(count / KEYS_PER_BLOCK), 1), MAX_BLOCKS)
        hashed, masks = _with_bloom_hashes(
            keys, _shifted_key_sql(keys, key, shift), size
        )
        words = {
            word: f"bit_or({mask})" for word, mask in zip(WORDS, masks, strict=True)
        }
        return cls(
            pin(hashed.groupBy("_filter_block").agg(*aliased_columns(**words))),
            size,
            shift,
        )

    def exact_for(
        self, hot_keys: DataFrame, keys: DataFrame, key: Sequence[str]
    ) -> BloomFilter:
        """Return this filter of ``keys`` with no false positives on a table's few ``hot_keys``."""
        positives = self.probe(
            hot_keys.selectExpr(*map(quoted, key)), key, "_stray"
        ).filter("_stray")
        true_positives = keys.join(F.broadcast(hot_keys), list(key), "left_semi")
        false_positives, count = checkpoint_and_count(
            positives.join(true_positives, list(key), "left_anti")
        )
        return replace(self, strays=false_positives) if count else self

    def probe(self, rows: DataFrame, key: Sequence[str], name: str) -> DataFrame:
        """Add a boolean column that is false if the key is definitely absent and true otherwise."""
        hashed, masks = _with_bloom_hashes(
            rows, _shifted_key_sql(rows, key, self.shift), self.size
        )
        match_sql = " AND ".join(map("({} & {}) <> 0".format, WORDS, masks))
        probed = hashed.join(F.broadcast(self.blocks), "_filter_block", "left")
        if self.strays:
            probed = probed.join(F.broadcast(self.strays), list(key), "left")
            match_sql += " AND _stray IS NULL"
        might_contain = (
            f"({all_not_null(key)} AND {match_sql}) IS TRUE AS {quoted(name)}"
        )
        return probed.selectExpr(*map(quoted, rows.columns), might_contain)


def build_filter_if_selective(
    rows: DataFrame,
    keys: DataFrame,
    key: Sequence[str],
    hot_keys: DataFrame | None = None,
    rate: float = SAMPLE_SHARE,
) -> BloomFilter | None:
    """Build a Bloom filter of ``keys`` if a sample at ``rate`` shows that it rejects most ``rows``.

    Return None if too many sampled rows match a key, since those would pass any filter, or if the
    key has a type whose equal values may hash differently, such as collated strings.
    """
    dtypes = _hash_input_types(rows, key)
    is_hash_safe = all(
        dtype in _HASHED_AS_COMPARED or isinstance(dtype, DecimalType)
        for dtype in dtypes
    )
    if not is_hash_safe or dtypes != _hash_input_types(keys, key):
        return None
    sampled = rows.selectExpr(*map(quoted, key)).sample(rate, seed=0)
    arrow_sample = sampled.orderBy(F.rand(1)).limit(MAX_SAMPLE_ROWS).toArrow()
    if len(arrow_sample) < MIN_SAMPLE_ROWS:
        return None
    sample = keys.sparkSession.createDataFrame(arrow_sample, sampled.schema)
    match_count = keys.join(F.broadcast(sample), list(key)).count()
    if match_count > MAX_PASSING_SHARE * len(arrow_sample) or not (
        bloom := BloomFilter.of(keys, key)
    ):
        return None
    if hot_keys and bloom.shift:
        bloom = bloom.exact_for(hot_keys, keys, key)
    (pass_rate,) = (
        bloom.probe(sample, key, "_passes").selectExpr("avg(INT(_passes))").first()
    )
    return bloom if pass_rate <= MAX_PASSING_SHARE else None
