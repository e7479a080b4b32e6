"""Streaming monitors that incrementally maintain tables from the run log.

Each monitor stores its output and checkpoint under one directory and resumes from it on restart.
``start`` uses ``every`` as the trigger interval; by default it processes available data and stops.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbtide.functions.expressions import aliased_columns, is_in
from ebbtide.operators.frames import create_local_df, union_by_name
from ebbtide.operators.run_timeline import (
    IS_PHASE_EVENT,
    PHASE_EVENT_COLUMNS,
    classify_phases,
)
from ebbtide.operators.skew import join_lookup, aggregate_by_key
from ebbtide.session import held_settings
from ebbtide.sources.files import HadoopPath
from ebbtide.sources.keyed_table import KeyedTable
from ebbtide.sources.run_log import LOG_SCHEMA
from ebbtide.sources.scratch import pin, temporary_pins
from ebbtide.sources.store import RETAINED_STREAM_VERSIONS, TableStore
from ebbtide.streaming import views
from ebbtide.streaming.sources import STATE_STORE_CONF, create_checkpointed_writer


class Monitor(ABC):
    """A live view of the run log. ``recency`` names the column used to sort rows newest first."""

    name: ClassVar[str]
    recency: ClassVar[str]

    @abstractmethod
    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query over the log events."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the view."""

    def newest_first(self) -> DataFrame:
        return self.read().orderBy(self.recency, ascending=False)


class AppendMonitor(Monitor):
    """Appends each row of a ``view`` exactly once to a Parquet directory."""

    def __init__(
        self, root: HadoopPath, view: Callable[[DataFrame], DataFrame]
    ) -> None:
        self._folder, self._view = root / self.name, view

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        writer = create_checkpointed_writer(
            self._view(events), self._folder / "checkpoint", every
        )
        with held_settings(events.sparkSession, STATE_STORE_CONF):
            return writer.start((self._folder / "data").uri, format="parquet")

    def read(self) -> DataFrame:
        spark = self._folder.spark
        data_path = self._folder / "data"
        schema = self._view(create_local_df(spark, [], LOG_SCHEMA)).schema
        empty_df = create_local_df(spark, [], schema)
        return (
            spark.read.schema(schema).parquet(data_path.uri)
            if data_path.exists()
            else empty_df
        )


class EventMonitor(AppendMonitor):
    """Records each new event, classified for display."""

    name, recency = "events", "log_id"

    def __init__(
        self, root: HadoopPath, since: datetime | None = None, run_id: str | None = None
    ) -> None:
        super().__init__(root, partial(views.follow_log, since=since, run_id=run_id))


class StallAlertMonitor(AppendMonitor):
    """Emits an alert when an unfinished run exceeds the idle timeout; see ``stall_alerts``."""

    name, recency = "stalls", "last_activity"

    def __init__(self, root: HadoopPath, idle: timedelta = views.IDLE_TIMEOUT) -> None:
        super().__init__(root, partial(views.stall_alerts, idle=idle))


class UpsertMonitor(Monitor):
    """Upserts the rows changed by each micro-batch.

    The batch ID is committed atomically with its rows, so a batch replayed after a restart is
    detected and skipped.
    """

    key: ClassVar[tuple[str, ...]] = ("run_id",)
    output_mode: ClassVar[str] = "append"
    clustered_by: ClassVar[tuple[str, ...]] = ()

    def __init__(self, root: HadoopPath) -> None:
        self._root = root
        self.table = KeyedTable(
            TableStore(root), self.name, self.key, self.clustered_by
        )

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        writer = create_checkpointed_writer(
            self.prepare(events), self._root / self.name / "checkpoint", every
        )
        with held_settings(events.sparkSession, STATE_STORE_CONF):
            return writer.outputMode(self.output_mode).foreachBatch(self.apply).start()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.current().notes.get("batch_id", -1) >= batch_id:
            # Spark commits the state of a streaming aggregation only when its output is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with temporary_pins():
            updates_df = self.changes(batch)
            self.table.upsert(updates_df, batch_id=batch_id, **self.notes(updates_df))
        self.table.store.remove_superseded(RETAINED_STREAM_VERSIONS)

    def stored(self) -> DataFrame:
        """Return the table, including internal columns. It is empty before the first batch."""
        if self.table.exists():
            return self.table.read()
        return self.changes(
            self.prepare(create_local_df(self._root.spark, [], LOG_SCHEMA))
        )

    def read(self) -> DataFrame:
        return self.stored()

    @abstractmethod
    def prepare(self, events: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""

    def changes(self, batch: DataFrame) -> DataFrame:
        """Return the rows to upsert for every key affected by a prepared batch."""
        return batch

    def notes(self, updates_df: DataFrame) -> dict[str, Any]:
        """Return table-level metadata that lets the next batch avoid a full table scan."""
        return {}


class ProgressMonitor(UpsertMonitor):
    """Tracks row counts, errors, last batch and last activity for each run and module."""

    name, recency = "progress", "last_activity"
    key = ("run_id", "module")
    output_mode = "update"

    def prepare(self, events: DataFrame) -> DataFrame:
        return views.aggregate_progress(events)


class _IdleTimeoutMonitor(UpsertMonitor):
    def __init__(self, root: HadoopPath, idle: timedelta = views.IDLE_TIMEOUT) -> None:
        super().__init__(root)
        self.idle = idle


class RunStateMonitor(_IdleTimeoutMonitor):
    """Tracks the state of every run. Open runs time out as the log's event time advances.

    State is kept in the output table, so a timed-out run becomes active again if it logs an event.
    Each batch reads only the runs it references and the open runs, which are clustered together.
    """

    name, recency = "states", "last_activity"
    clustered_by = ("state",)

    def prepare(self, events: DataFrame) -> DataFrame:
        return views.extract_milestones(events)

    def changes(self, batch: DataFrame) -> DataFrame:
        runs_df = pin(views.merge_milestones(batch), self._root.spark)
        max_event_time = F.lit(self.notes(runs_df)["clock"]).cast("timestamp_ntz")
        if self.table.exists():
            open_runs_df = self.table.read().filter(is_in("state", views.OPEN_STATES))
            existing_df = self.table.matching(runs_df).union(open_runs_df)
            runs_df = views.merge_milestones(
                union_by_name([runs_df, existing_df.drop("state")])
            )
        return pin(views.classify_runs(runs_df, max_event_time, self.idle))

    def notes(self, updates_df: DataFrame) -> dict[str, Any]:
        previous_max = F.lit(self.table.current().notes.get("clock")).cast(
            "timestamp_ntz"
        )
        max_event_time = F.greatest(F.max("last_activity"), previous_max).cast("string")
        return {"clock": updates_df.select(max_event_time).first()[0]}

    def read(self) -> DataFrame:
        return self.stored().select("run_id", "state", "last_activity")


class ActivitySessionMonitor(_IdleTimeoutMonitor):
    """Sessionizes each run's events. A late event that bridges two sessions merges them."""

    name, recency = "sessions", "session_end"

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.select("run_id", "log_timestamp", "status")

    def changes(self, batch: DataFrame) -> DataFrame:
        spans_df = views.aggregate_activity_spans(batch, self.idle)
        if self.table.exists():
            spans_df = pin(spans_df)
            spans_df = spans_df.unionByName(self.table.matching(spans_df))
        return views.merge_sessions(spans_df, self.idle)


class PhaseTimingMonitor(UpsertMonitor):
    """Tracks each reclaim phase's state (open, finished or abandoned) and duration if finished."""

    name, recency = "phases", "log_id"
    key = ("run_id", "log_id")

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.filter(IS_PHASE_EVENT).select(*PHASE_EVENT_COLUMNS)

    def changes(self, batch: DataFrame) -> DataFrame:
        """Reclassify the phases affected by the batch.

        A new phase event affects only its predecessor, so a run's earlier events are skipped.
        """
        if not self.table.exists():
            return classify_phases(batch)
        batch = pin(batch, self._root.spark)
        run_key = ["run_id"]
        min_log_ids_df = aggregate_by_key(
            batch, run_key, *aliased_columns(first_new="min(log_id)")
        )
        existing_df = join_lookup(
            self.table.matching(batch, run_key), min_log_ids_df, run_key
        )
        # All events before the first new one share a group, from which only the latest is kept.
        affected_df = existing_df.groupBy(
            "run_id", F.greatest("log_id", "first_new")
        ).agg(F.max_by(F.struct(*PHASE_EVENT_COLUMNS), "log_id").alias("mark"))
        return classify_phases(batch.unionByName(affected_df.select("mark.*")))

    def read(self) -> DataFrame:
        starts_df = self.stored().filter("state IS NOT NULL")
        return starts_df.selectExpr(
            "log_id", "run_id", "message AS phase", "state", "seconds"
        )


_MONITOR_CLASSES = (
    EventMonitor,
    StallAlertMonitor,
    ProgressMonitor,
    RunStateMonitor,
    ActivitySessionMonitor,
    PhaseTimingMonitor,
)
MONITORS = {monitor_cls.name: monitor_cls for monitor_cls in _MONITOR_CLASSES}
