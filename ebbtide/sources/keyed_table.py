"""A merge-on-read table that stores upserts in an append-only, last-write-wins change log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.expressions import quoted
from ebbtide.operators.expiry import cascade_child
from ebbtide.sources.store import TableStore, TableVersion

# Maximum number of lookup values to push down to the file scan as an IN filter.
MAX_LISTED_VALUES = 200
# Number of similarly sized deltas to merge into one, which limits a long log's folder count.
MERGED_AT_ONCE = 8

_CHANGE, _SIZES = "_change", "rows_by_folder"


@dataclass(frozen=True)
class KeyedTable:
    """A compacted base plus the deltas written since. All rows for a key are replaced together.

    An upsert writes only its own rows. The table is compacted once the deltas reach
    ``compacted_share`` of the base, so write amplification does not grow with table size.

    Compacted rows are sorted by ``clustered_by`` and then by key, so lookups on either can skip
    most Parquet pages.
    """

    store: TableStore
    name: str
    key: Sequence[str]
    clustered_by: Sequence[str] = ()
    compacted_share: float = 0.5

    def current(self) -> TableVersion:
        return self.store.current(self.name)

    def exists(self) -> bool:
        return self.name in self.store

    def read(self) -> DataFrame:
        if not (version := self.current()).number:
            raise KeyError(self.name)
        return self._latest(version).drop(_CHANGE)

    def matching(self, rows: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Return the stored rows that match ``rows`` on the key, or on the key prefix ``on``."""
        key_col = quoted(self.key[0])
        values = [
            value
            for (value,) in rows.select(key_col).distinct().take(MAX_LISTED_VALUES + 1)
        ]
        predicate = (
            F.col(key_col).isin(values) if len(values) <= MAX_LISTED_VALUES else "true"
        )
        candidates_df = self._latest(self.current(), predicate).drop(_CHANGE)
        return cascade_child(candidates_df, rows, on or self.key).expired

    def upsert(
        self, rows: DataFrame, row_count: int | None = None, **notes: Any
    ) -> None:
        """Atomically replace the stored rows for every key in ``rows`` and save the ``notes``.

        ``rows`` is evaluated once. Pass ``row_count`` to avoid a count after the write.
        """
        base = self.current().noting(**notes)
        delta = self.store.stage(
            base, rows.selectExpr("*", f"{base.number + 1}L AS {_CHANGE}")
        )
        counts = [
            *base.notes.get(_SIZES, ()),
            row_count or self.store.read(delta).count(),
        ]
        version = delta.added_to(base)
        ratios = [self.compacted_share, *[MERGED_AT_ONCE - 1] * len(counts)]
        merge_starts = [
            i
            for i in range(len(counts) - 1)
            if sum(counts[i + 1 :]) >= ratios[i] * counts[i]
        ]
        if base.number and not counts[-1]:
            version, counts = version.without(delta.folders), counts[:-1]
        elif merge_starts:
            unchanged_folders = version.folders[: merge_starts[0]]
            merged_df = self._latest(version.without(unchanged_folders))
            compacted = self.store.stage(
                base, merged_df.orderBy(*self.clustered_by, *self.key)
            )
            counts[merge_starts[0] :] = [self.store.read(compacted).count()]
            version = compacted.including(unchanged_folders)
        self.store.publish(version.noting(**{_SIZES: counts}))

    def _latest(
        self, version: TableVersion, wanted: Column | str = "true"
    ) -> DataFrame:
        """Return the latest rows for each key. The base folder is only filtered, not windowed."""
        base_df, delta_df = (
            self.store.read(replace(version, folders=folders)).filter(wanted)
            for folders in (version.folders[:1], version.folders[1:])
        )
        if len(version.folders) == 1:
            return base_df
        max_change = F.max(_CHANGE).over(Window.partitionBy(*map(quoted, self.key)))
        latest_df = (
            delta_df.withColumn("_last", max_change)
            .filter(f"{_CHANGE} = _last")
            .drop("_last")
        )
        return cascade_child(base_df, delta_df, self.key).retained.unionByName(
            latest_df
        )
