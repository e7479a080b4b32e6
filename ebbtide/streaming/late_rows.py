"""Filter late-arriving rows so that ongoing application writes do not undo a purge."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ebbtide.functions.expressions import aliased_columns, quoted
from ebbtide.operators.cascade import Cascade
from ebbtide.operators.expiry import MARK, cascade_any, build_key_set, prepare_lookup
from ebbtide.operators.frames import create_local_df
from ebbtide.operators.inspection import is_light
from ebbtide.operators.skew import SALT, with_salt
from ebbtide.plans.policy import Link
from ebbtide.sources.scratch import pin, temporary_pins
from ebbtide.sources.store import RETAINED_STREAM_VERSIONS, TableStore, TableVersion
from ebbtide.sources.warehouse import Warehouse
from ebbtide.streaming.sources import create_checkpointed_writer

_BATCH_NOTE = "arrivals_batch_id"
_LOOSE_NOTE = "arrivals_folders"
# Once the stream has appended this many folders, they are compacted into one.
MAX_LOOSE_FOLDERS = 32


class LateRowFilter:
    """Appends incoming rows to a table, dropping those whose parents have expired or been purged.

    The blocked parent keys are computed once, on the first micro-batch: the keys that expire in
    ``cascade`` plus those already purged from the warehouse. Rows whose parent never existed are
    accepted.

    The table and the daily counts each commit the batch ID atomically with their rows, so replaying
    a batch after a restart is idempotent. Stop the stream while a job rewrites the table: whichever
    publishes second fails, although no data is lost.
    """

    def __init__(
        self, warehouse: Warehouse, cascade: Cascade, table: str, day_column: str
    ) -> None:
        self._warehouse = warehouse
        self._cascade = cascade
        self._table = table
        self._day_column = day_column
        self._state = TableStore(warehouse.root / "arrivals" / table)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        # Salt here: a row's file position is available on the stream but not in its micro-batches.
        writer = create_checkpointed_writer(
            with_salt(stream_df), self._state.root / "checkpoint", every
        )
        return writer.foreachBatch(self.apply).start()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._warehouse.require_settled(self._cascade.tables)
        store = self._warehouse.store
        base = self._warehouse.adopt(self._table)
        if not _is_new_batch(base, batch_id):
            return
        blocked_keys = self._closed_keys
        with temporary_pins():
            staged = store.stage(base, self._admitted(batch, blocked_keys).drop(SALT))
        self._count(batch, store.read(staged), batch_id)
        store.publish(self._appended(base, staged).noting(**{_BATCH_NOTE: batch_id}))

    @cached_property
    def _closed_keys(self) -> dict[Link, DataFrame]:
        """The expired or purged parent keys for each link into the table."""
        blocked_keys, cascade = {}, self._cascade
        for link in cascade.policy.links_into(self._table):
            source = link.source
            key_columns = link.source_columns
            purged_df = self._warehouse.purged_keys.gone_from(
                source, key_columns, cascade.tables[source]
            )
            keys_df = (
                cascade.keys(link)
                .drop(MARK)
                .union(purged_df)
                .toDF(*link.target_columns)
            )
            blocked_keys[link] = pin(build_key_set(keys_df, link.target_columns))
        return blocked_keys

    def _admitted(
        self, batch: DataFrame, blocked_keys: dict[Link, DataFrame]
    ) -> DataFrame:
        """Return the rows of the batch to retain.

        Large key sets are first semi-joined to the batch's keys to avoid shuffling them per batch.
        """
        if not blocked_keys:
            return self._cascade.split(self._table, batch).retained
        lookups, spark = [], self._warehouse.spark
        for link, keys_df in blocked_keys.items():
            join_keys = list(link.target_columns)
            if not is_light(keys_df):
                keys_df = pin(
                    keys_df.join(
                        pin(build_key_set(batch, join_keys), spark),
                        join_keys,
                        "left_semi",
                    )
                )
            lookups.append(prepare_lookup(batch, keys_df, join_keys))
        return cascade_any(batch, lookups).retained

    def _appended(self, base: TableVersion, staged: TableVersion) -> TableVersion:
        store = self._warehouse.store
        base_folders = set(base.folders)
        uncompacted = [
            *filter(base_folders.__contains__, base.notes.get(_LOOSE_NOTE, ())),
            *staged.folders,
        ]
        if len(uncompacted) < MAX_LOOSE_FOLDERS + len(staged.folders):
            return staged.including(base.folders).noting(**{_LOOSE_NOTE: uncompacted})
        df = store.read(replace(staged, folders=tuple(uncompacted))).hint("rebalance")
        compacted = store.stage(base, df).including(
            sorted(base_folders - set(uncompacted))
        )
        return compacted.noting(**{_LOOSE_NOTE: []})

    def tally(self) -> DataFrame:
        """Return the cumulative ``kept_rows`` and ``dropped_rows`` counts per ``day``."""
        empty_df = create_local_df(
            self._state.spark, [], "day date, kept_rows long, dropped_rows long"
        )
        return self._state.get("tally", empty_df)

    def _count(self, batch: DataFrame, kept: DataFrame, batch_id: int) -> None:
        """Add a batch to the daily counts. The dropped count is input rows minus written rows."""
        base = self._state.current("tally")
        if not _is_new_batch(base, batch_id):
            return
        day_expr = f"CAST({quoted(self._day_column)} AS DATE)"
        daily_counts_df = (
            self.tally()
            .union(batch.selectExpr(day_expr, "0L", "1L"))
            .union(kept.selectExpr(day_expr, "1L", "-1L"))
            .groupBy("day")
            .agg(
                *aliased_columns(
                    kept_rows="sum(kept_rows)", dropped_rows="sum(dropped_rows)"
                )
            )
        )
        self._state.publish(
            self._state.stage(base, daily_counts_df).noting(**{_BATCH_NOTE: batch_id})
        )
        self._state.remove_superseded(RETAINED_STREAM_VERSIONS)


def _is_new_batch(version: TableVersion, batch_id: int) -> bool:
    return version.notes.get(_BATCH_NOTE, -1) < batch_id
