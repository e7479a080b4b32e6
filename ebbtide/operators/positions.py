"""Split a wide table by key sets of any size without shuffling its payloads.

Joining to a key set that is too large to broadcast would shuffle the whole table once per join key.
Instead, only the keys and each row's file position go through the joins. Expired positions are
packed into bitmaps and broadcast to a plain table scan, one bounded shard of files at a time.
Payloads pass directly from reader to writer in their original order.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.expressions import aliased_columns, total
from ebbtide.operators.broadcasts import broadcast_lookup
from ebbtide.operators.expiry import ExpiryRule, ExpirySplit
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.inspection import has_positions, is_light
from ebbtide.sources.scratch import pin

WORDS_PER_BLOCK = 8
BLOCK_ROWS = 64 * WORDS_PER_BLOCK
# About 80 MB once broadcast, which covers roughly 250 million rows.
MAX_BROADCAST_BLOCKS = 500_000

# Identify a file by its size and path hash, which are much more compact than the full path.
_BLOCK = {
    "_file": "xxhash64(_metadata.file_path)",
    "_file_bytes": "_metadata.file_size",
    "_block": f"_metadata.row_index DIV {BLOCK_ROWS}",
}
_OFFSET = f"INT(_metadata.row_index % {BLOCK_ROWS})"
POSITION = (*_BLOCK, "_offset")
_WORDS = [
    f"bit_or(IF(_offset DIV 64 = {word_index}, shiftleft(1L, _offset % 64), 0L))"
    for word_index in range(WORDS_PER_BLOCK)
]


@dataclass(frozen=True, kw_only=True)
class _PositionalSplit(ExpirySplit):
    bitmaps: DataFrame


class ShardedSplit(NamedTuple):
    """A table's splits, one per shard. ``expired_rows`` is the total across shards, if known."""

    splits: list[ExpirySplit]
    expired_rows: int | None = None

    @property
    def bitmaps(self) -> DataFrame | None:
        """The expired-position bitmaps of all shards, or None if not split by position."""
        return next(
            (
                split.bitmaps
                for split in self.splits
                if isinstance(split, _PositionalSplit)
            ),
            None,
        )

    def rows(self, select_rows: Callable[[ExpirySplit], DataFrame]) -> DataFrame:
        """Union the rows selected from each shard.

        Multiple shards are checkpointed sequentially, so only one broadcast is held at a time.
        """
        shard_dfs = list(map(select_rows, self.splits))
        return union_by_name(shard_dfs if len(shard_dfs) == 1 else map(pin, shard_dfs))


def with_position(rows: DataFrame) -> DataFrame:
    """Add the ``POSITION`` columns to a table that satisfies ``has_positions``."""
    return rows.select("*", *aliased_columns(**_BLOCK, _offset=_OFFSET))


def split_by_position(
    rows: DataFrame, rule: ExpiryRule, max_blocks: int = MAX_BROADCAST_BLOCKS
) -> ShardedSplit:
    """Split a table by ``rule``, in shards to be run separately. Requires ``has_positions``."""
    return split_at(rows, rule(with_position(rows)).expired, max_blocks)


def split_at(
    rows: DataFrame, expired: DataFrame, max_blocks: int = MAX_BROADCAST_BLOCKS
) -> ShardedSplit:
    """Split a table by the ``POSITION`` of its ``expired`` rows, which may contain duplicates.

    Files are assigned to shards by hash, so shards target half the limit to allow for skew. A shard
    that still exceeds the limit because of a single huge file is joined without a broadcast.
    """
    return _split_by_bitmaps(
        rows, pin(_build_position_bitmaps(expired, _WORDS)), max_blocks
    )


def split_excluding_positions(
    rows: DataFrame, bitmaps: DataFrame, spared: DataFrame
) -> ShardedSplit:
    """Split a table by its ``ShardedSplit.bitmaps``, retaining the rows at ``spared`` positions."""
    combined = bitmaps.unionByName(spared.select(*POSITION), allowMissingColumns=True)
    masked_words = [
        f"bit_or(_words[{index}]) & ~{word}" for index, word in enumerate(_WORDS)
    ]
    remaining_bitmaps = _build_position_bitmaps(combined, masked_words).filter(
        "exists(_words, word -> word <> 0)"
    )
    return _split_by_bitmaps(rows, pin(remaining_bitmaps))


def _build_position_bitmaps(positions: DataFrame, words: list[str]) -> DataFrame:
    return positions.groupBy(*_BLOCK).agg(
        *aliased_columns(_words=f"array({', '.join(words)})")
    )


def _split_by_bitmaps(
    rows: DataFrame, bitmaps: DataFrame, max_blocks: int = MAX_BROADCAST_BLOCKS
) -> ShardedSplit:
    bit_count_sql = "aggregate(_words, 0, (bits, word) -> bits + bit_count(word))"
    block_count, expired_rows = bitmaps.selectExpr(
        "count(*)", total(bit_count_sql)
    ).first()
    shard_count = (
        1 if block_count <= max_blocks else math.ceil(2 * block_count / max_blocks)
    )
    shard_sql = f"pmod(_file, {shard_count})"
    blocks_by_shard = (
        dict(bitmaps.groupBy(F.expr(shard_sql)).count().collect())
        if shard_count > 1
        else {0: block_count}
    )
    expired_bit = "coalesce(getbit(_words[INT(_offset DIV 64)], _offset % 64), 0)"

    def split_shard(shard: int) -> ExpirySplit:
        scan, shard_bitmaps = (
            df.filter(f"{shard_sql} = {shard}") for df in (with_position(rows), bitmaps)
        )
        if blocks_by_shard.get(shard, 0) <= max_blocks:
            joined = broadcast_lookup(scan, shard_bitmaps, list(_BLOCK))
        else:
            joined = scan.join(shard_bitmaps.hint("merge"), list(_BLOCK), "left")
        is_expired = f"{expired_bit} = 1"
        is_retained = f"{expired_bit} = 0"
        return _PositionalSplit(
            joined, rows.columns, is_expired, is_retained, "true", bitmaps=bitmaps
        )

    return ShardedSplit(
        [split_shard(shard) for shard in range(shard_count)], expired_rows
    )


def needs_positional_split(
    rows: DataFrame, join_split: ExpirySplit, is_wide: bool
) -> bool:
    """Return whether joins would shuffle a wide table that could be split by position instead."""
    return (
        is_wide and not all(map(is_light, join_split.key_sets)) and has_positions(rows)
    )


def split_by_rule(
    rows: DataFrame, rule: ExpiryRule, is_wide: bool = True
) -> ShardedSplit:
    """Apply a rule using joins, or by position if the joins would shuffle a wide table."""
    join_split = rule(rows)
    if needs_positional_split(rows, join_split, is_wide):
        return split_by_position(rows, rule)
    return ShardedSplit([join_split])
