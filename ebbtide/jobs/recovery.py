"""Record table fingerprints before a reclaim, and recover the tables if it is interrupted.

The *live* table is its current state in the warehouse. Its *scratch directory* is the folder that
the reclaim was rewriting it into.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, replace
from enum import StrEnum
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ebbtide.concurrency import try_map_concurrently
from ebbtide.jobs.moves import VerificationError
from ebbtide.operators.frames import create_local_df
from ebbtide.operators.integrity import fingerprints, reconcile
from ebbtide.sources.files import HadoopPath
from ebbtide.sources.run_log import RECLAIM, BufferedRunLogger
from ebbtide.sources.store import TableStore, TableVersion
from ebbtide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_CONTENTS_RECORD = "contents.json"
_RELEASED_RECORD = "released.json"


@dataclass(frozen=True)
class Fingerprint:
    row_count: int = 0
    logical_bytes: int = 0
    checksum: int = 0

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(*map(sum, zip(astuple(self), astuple(other))))


def collect_fingerprints(tables: Mapping[str, DataFrame]) -> dict[str, Fingerprint]:
    """Collect the ``fingerprints`` of the given tables, keyed by table name."""
    rows = fingerprints(tables).collect()
    return {name: Fingerprint(*map(int, metrics)) for name, *metrics in rows}


@dataclass(frozen=True)
class ExpectedTableState:
    """A table's contents at ``version``, and the scratch directory it was being rewritten to.

    ``kept`` lists the folders excluded from the rewrite, and ``staying`` is the fingerprint of
    their rows. ``fingerprint`` covers all other rows.
    """

    fingerprint: Fingerprint
    schema: Mapping[str, Any]
    scratch: str
    version: int = 0
    kept: Sequence[str] = ()
    staying: Fingerprint = Fingerprint()

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> ExpectedTableState:
        fingerprint_fields = {
            name: Fingerprint(**data.get(name, {}))
            for name in ("fingerprint", "staying")
        }
        return cls(**{**data, **fingerprint_fields})

    @property
    def whole(self) -> Fingerprint:
        return self.fingerprint + self.staying


@dataclass(frozen=True)
class ReclaimRecord:
    """The expected state of every table in a reclaim."""

    reclaim_id: str
    run_id: str
    tables: Mapping[str, ExpectedTableState]

    @classmethod
    def take(
        cls,
        warehouse: Warehouse,
        run_id: str,
        tables: Mapping[str, DataFrame],
        scratch_dirs: Mapping[str, str],
        unchanged_versions: Mapping[str, TableVersion] | None = None,
    ) -> ReclaimRecord:
        """Fingerprint both the rows to rewrite and the unchanged rows, and save the record.

        ``unchanged_versions`` maps tables in the store to a version holding only the folders that
        are excluded from the rewrite.
        """
        unchanged_versions, expected = unchanged_versions or {}, {}
        unchanged_dfs = {
            name: warehouse.store.read(version)
            for name, version in unchanged_versions.items()
            if version.folders
        }
        unchanged_fingerprints = (
            collect_fingerprints(unchanged_dfs) if unchanged_dfs else {}
        )
        for name, fingerprint in collect_fingerprints(tables).items():
            schema, version = tables[name].schema.jsonValue(), unchanged_versions.get(
                name, TableVersion(name)
            )
            unchanged_state = (
                version.number,
                version.folders,
                unchanged_fingerprints.get(name, Fingerprint()),
            )
            expected[name] = ExpectedTableState(
                fingerprint, schema, scratch_dirs[name], *unchanged_state
            )
        record = cls(uuid4().hex, run_id, expected)
        (_records(warehouse) / record.reclaim_id / _CONTENTS_RECORD).create_json(
            asdict(record)
        )
        return record

    @classmethod
    def load(cls, warehouse: Warehouse, reclaim_id: str) -> ReclaimRecord:
        data = (_records(warehouse) / reclaim_id / _CONTENTS_RECORD).read_json()
        tables = {
            name: ExpectedTableState.from_dict(table)
            for name, table in data["tables"].items()
        }
        return cls(reclaim_id, data["run_id"], tables)

    def release(self, warehouse: Warehouse) -> None:
        """Mark all live tables as intact, so recovery no longer needs the scratch directories."""
        marker_path = _records(warehouse) / self.reclaim_id / _RELEASED_RECORD
        if not marker_path.exists():
            marker_path.create_json(sorted(self.tables))


def unfinished_reclaims(warehouse: Warehouse) -> list[str]:
    """Return the IDs of reclaims whose scratch directories have not been released."""
    records_dir = _records(warehouse)
    return [
        reclaim_id
        for reclaim_id in records_dir.names()
        if not (records_dir / reclaim_id / _RELEASED_RECORD).exists()
    ]


def _records(warehouse: Warehouse) -> HadoopPath:
    return warehouse.records / "reclaims"


class RecoveryStatus(StrEnum):
    HEALTHY = "HEALTHY"  # The live table is complete.
    SUPERSEDED = "SUPERSEDED"  # A later job published a new version; restoring would undo that job.
    STRANDED = "STRANDED"  # The rewritten rows exist only in the scratch directory.
    HALF_MOVED = "HALF_MOVED"  # The live table has some rows; the scratch directory has the rest.
    DIVERGED = "DIVERGED"  # The live table has rows that are not in the recorded state.
    LOST = (
        "LOST"  # The live and scratch data cannot rebuild the table, or cannot be read.
    )


_UNRECOVERED = (RecoveryStatus.DIVERGED, RecoveryStatus.LOST)


class _RecoveryResult(NamedTuple):
    diagnosis: RecoveryStatus
    rows_found: int | None
    rows_restored: int = 0


def recover_reclaim(warehouse: Warehouse, reclaim_id: str) -> DataFrame:
    """Recover the tables of an interrupted reclaim and return a report with one row per table.

    Healthy tables are not modified. Neither are unrecoverable ones, which are logged as errors.
    Scratch directories are released only once every table is intact, and are never deleted here.
    """
    record = ReclaimRecord.load(warehouse, reclaim_id)
    futures = try_map_concurrently(
        warehouse.spark,
        lambda name: _recover_table(warehouse, name, record.tables[name]),
        record.tables,
    )
    run_logger = BufferedRunLogger(warehouse.log, record.run_id)
    rows = []
    for name, future in futures.items():
        if error := future.exception():
            logger.error("could not recover %s", name, exc_info=error)
        result = (
            _RecoveryResult(RecoveryStatus.LOST, None) if error else future.result()
        )
        is_intact = result.diagnosis not in _UNRECOVERED
        run_logger.add(
            RECLAIM,
            "RECOVER",
            "SUCCESS" if is_intact else "ERROR",
            table_name=name,
            rows_affected=result.rows_restored,
            message=result.diagnosis,
            error_message=error and str(error),
        )
        rows.append((name, is_intact, *result))
    run_logger.flush()
    if all(is_intact for _, is_intact, *_ in rows):
        record.release(warehouse)
    schema = "table_name string, is_sound boolean, diagnosis string, rows_found long"
    report_df = create_local_df(warehouse.spark, rows, f"{schema}, rows_restored long")
    return report_df.selectExpr("*", "rows_found + rows_restored AS rows_after")


def _recover_table(
    warehouse: Warehouse, name: str, expected: ExpectedTableState
) -> _RecoveryResult:
    spark = warehouse.spark
    schema = StructType.fromJson(expected.schema)
    base = warehouse.store.current(name)
    existing_folders = warehouse.store.surviving_folders(base)
    if any(
        folder in expected.kept for folder in set(base.folders) - set(existing_folders)
    ):
        return _RecoveryResult(RecoveryStatus.LOST, None)
    unchanged_folders = tuple(
        folder for folder in existing_folders if folder in expected.kept
    )
    affected_folders = tuple(
        folder for folder in existing_folders if folder not in expected.kept
    )
    live_df = warehouse.rows_at(
        replace(base, folders=affected_folders)
    ) or create_local_df(spark, [], schema)
    unchanged_dfs = (
        {"kept": warehouse.store.read(replace(base, folders=unchanged_folders))}
        if unchanged_folders
        else {}
    )
    actual = collect_fingerprints({"moved": live_df, **unchanged_dfs})
    live_fingerprint = actual["moved"]
    unchanged_fingerprint = actual.get("kept", Fingerprint())
    rows_found = live_fingerprint.row_count + unchanged_fingerprint.row_count
    if (
        live_fingerprint + unchanged_fingerprint == expected.whole
        and name in warehouse.tables
    ):
        return _RecoveryResult(RecoveryStatus.HEALTHY, rows_found)
    if base.number > expected.version:
        has_all_folders = len(existing_folders) == len(base.folders)
        return _RecoveryResult(
            RecoveryStatus.SUPERSEDED if has_all_folders else RecoveryStatus.LOST,
            rows_found,
        )
    if (
        unchanged_fingerprint != expected.staying
        or not HadoopPath(spark, expected.scratch).exists()
    ):
        return _RecoveryResult(RecoveryStatus.LOST, rows_found)
    return _restore_from_scratch_dir(
        warehouse.store, base, live_df, live_fingerprint, expected
    )._replace(rows_found=rows_found)


def _restore_from_scratch_dir(
    store: TableStore,
    base: TableVersion,
    live_df: DataFrame,
    live_fingerprint: Fingerprint,
    expected: ExpectedTableState,
) -> _RecoveryResult:
    """Publish the scratch data, alone or unioned with live rows, if it matches the expected state."""
    spark = store.spark
    name = base.table
    schema = StructType.fromJson(expected.schema)
    recovered_df = spark.read.schema(schema).parquet(
        expected.scratch, recursiveFileLookup=True
    )
    scratch_fingerprint = collect_fingerprints({name: recovered_df})[name]
    if live_fingerprint + scratch_fingerprint == expected.fingerprint:
        recovered_df = recovered_df.unionByName(live_df)
    elif scratch_fingerprint != expected.fingerprint:
        return _RecoveryResult(RecoveryStatus.LOST, live_fingerprint.row_count)
    elif reconcile({name: recovered_df}, {name: live_df}).first().unexpected_rows:
        return _RecoveryResult(RecoveryStatus.DIVERGED, live_fingerprint.row_count)

    restored_version = store.stage(base, recovered_df)
    if (
        collect_fingerprints({name: store.read(restored_version)})[name]
        != expected.fingerprint
    ):
        raise VerificationError(f"the restored {name} differs from the record")
    store.publish(restored_version.including(expected.kept))
    return _RecoveryResult(
        (
            RecoveryStatus.HALF_MOVED
            if live_fingerprint.row_count
            else RecoveryStatus.STRANDED
        ),
        live_fingerprint.row_count,
        expected.fingerprint.row_count - live_fingerprint.row_count,
    )
