"""Snapshots of table sizes taken before and after each run."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from ebbtide.functions.numbers import megabytes
from ebbtide.operators.frames import create_local_df
from ebbtide.operators.sizing import ROW_DATA
from ebbtide.operators.snapshots import classify_segments
from ebbtide.plans.policy import Policy
from ebbtide.plans.settings import SizeMeasure, SettingsError
from ebbtide.sources.keyed_table import KeyedTable
from ebbtide.sources.store import TableStore

logger = logging.getLogger(__name__)

BEFORE, AFTER = "BEFORE", "AFTER"

_SNAPSHOT_WITH_MEASURE_SCHEMA = (
    "snapshot_id long, run_id string, snapshot_phase string, snapshot_timestamp timestamp_ntz, "
    "owner string, segment_name string, segment_type string, parent_table string, "
    "size_bytes long, module string, size_measure string"
)


@dataclass(frozen=True)
class SizeSnapshot:
    """Table sizes for one phase of a run.

    ``sizes`` is either a mapping of table name to bytes, or a DataFrame of ``table_name``,
    ``component`` and ``size_bytes`` with one row per table and component.
    """

    phase: str
    sizes: DataFrame | Mapping[str, int]
    taken_at: datetime = field(default_factory=datetime.now)
    measure: SizeMeasure = SizeMeasure.FILE_BYTES

    def __post_init__(self) -> None:
        if self.phase not in (BEFORE, AFTER):
            raise ValueError(
                f"the phase must be {BEFORE} or {AFTER}, not {self.phase!r}"
            )

    def segments(self) -> list[tuple[str, str, str, int]]:
        """Return the name, type, table and size in bytes of each segment."""
        if not isinstance(self.sizes, DataFrame):
            return [(table, "TABLE", table, size) for table, size in self.sizes.items()]
        size_rows = self.sizes.select("table_name", "component", "size_bytes").collect()
        return [
            (
                f"{table}.{component}",
                "TABLE" if component == ROW_DATA else "PAYLOAD",
                table,
                size,
            )
            for table, component, size in sorted(size_rows)
        ]


class SnapshotScope(NamedTuple):
    """The tables and size measure of a stored snapshot. Legacy snapshots have no measure."""

    tables: list[str]
    measure: SizeMeasure | None


class SnapshotHistory:
    """Stores one snapshot per run and phase. Recording a phase again overwrites it."""

    def __init__(self, store: TableStore) -> None:
        self._spark = store.spark
        self._table = KeyedTable(store, "space_snapshot", ("run_id", "snapshot_phase"))

    def read(self) -> DataFrame:
        return (
            _ensure_size_measure_column(self._table.read())
            if self._table.exists()
            else self._frame([])
        )

    def has(self, run_id: str, phase: str) -> bool:
        return self.scope(run_id, phase) is not None

    def scope(self, run_id: str, phase: str) -> SnapshotScope | None:
        """Return the scope of the snapshot for a run and phase, or None if there is none."""
        if not self._table.exists():
            return None
        key_df = create_local_df(
            self._spark, [(run_id, phase)], "run_id string, snapshot_phase string"
        )
        snapshot_df = _ensure_size_measure_column(self._table.matching(key_df))
        count, tables, measure = snapshot_df.selectExpr(
            "count(*)", "collect_set(parent_table)", "max(size_measure)"
        ).first()
        return (
            SnapshotScope(sorted(tables), measure and SizeMeasure(measure))
            if count
            else None
        )

    def record(self, run_id: str, policy: Policy, *snapshots: SizeSnapshot) -> bool:
        """Upsert a run's snapshots and return whether the write succeeded.

        Write failures only log a warning. Raises ``SettingsError`` if the run's two phases would
        use different size measures, as they could not be compared.
        """
        try:
            self._require_one_measure(run_id, snapshots)
            last_id = self._table.current().notes.get("last_snapshot_id", 0)
            rows = []
            for snapshot in snapshots:
                snapshot_fields = (run_id, snapshot.phase, snapshot.taken_at)
                for name, segment_type, table, size in snapshot.segments():
                    last_id += 1
                    owner, module = policy.owner_of(table), policy.module_of(table)
                    segment = (
                        owner,
                        name,
                        segment_type,
                        table,
                        size,
                        module,
                        snapshot.measure.value,
                    )
                    rows.append((last_id, *snapshot_fields, *segment))
            self._table.upsert(self._frame(rows), len(rows), last_snapshot_id=last_id)
        except SettingsError:
            raise
        except Exception:
            logger.warning(
                "could not store the size snapshot of run %s", run_id, exc_info=True
            )
            return False
        return True

    def migrate(self, legacy_df: DataFrame, policy: Policy) -> bool:
        """Initialize the table from a legacy history, backfilling the module column if missing.

        Returns False without making changes if a history has already been migrated.
        """
        current = self._table.current()
        if current.notes.get("migrated"):
            return False
        if current.number:
            raise ValueError(
                "migrate an older history before the first run, or ids could clash"
            )
        (last_id,) = legacy_df.selectExpr("coalesce(max(snapshot_id), 0)").first()
        df = (
            legacy_df
            if "module" in legacy_df.columns
            else classify_segments(legacy_df, policy)
        )
        dtypes = (
            (name, dtype)
            for name, dtype in self._frame([]).dtypes
            if name in df.columns
        )
        typed_df = df.withColumns(
            {name: df[name].cast(dtype) for name, dtype in dtypes}
        )
        self._table.upsert(
            _ensure_size_measure_column(typed_df),
            last_snapshot_id=last_id,
            migrated=True,
        )
        return True

    def _require_one_measure(
        self, run_id: str, snapshots: Iterable[SizeSnapshot]
    ) -> None:
        measures = {snapshot.phase: snapshot.measure for snapshot in snapshots}
        for phase in {BEFORE, AFTER} - measures.keys():
            measures[phase] = (
                stored_scope := self.scope(run_id, phase)
            ) and stored_scope.measure
        if len(set(measures.values()) - {None}) > 1:
            mismatch = f"{measures[BEFORE]} before with {measures[AFTER]} after"
            raise SettingsError(f"run {run_id} cannot compare {mismatch}")

    def _frame(self, rows: Iterable[tuple]) -> DataFrame:
        size_mb_sql = f"CAST({megabytes('size_bytes')} AS DECIMAL(12, 2)) AS size_mb"
        df = create_local_df(self._spark, rows, _SNAPSHOT_WITH_MEASURE_SCHEMA)
        trailing_cols = "module", "size_measure"
        return df.selectExpr(
            f"* EXCEPT ({', '.join(trailing_cols)})", size_mb_sql, *trailing_cols
        )


def _ensure_size_measure_column(history_df: DataFrame) -> DataFrame:
    is_legacy = "size_measure" not in history_df.columns
    return (
        history_df.selectExpr("*", "STRING(NULL) AS size_measure")
        if is_legacy
        else history_df
    )
