"""Warehouse that stores all job data for one database under a single root directory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ebbtide.concurrency import map_concurrently
from ebbtide.sources.files import HadoopPath
from ebbtide.sources.keyed_table import KeyedTable
from ebbtide.sources.purged_keys import PurgedKeyStore
from ebbtide.sources.run_log import RunLog
from ebbtide.sources.snapshot_history import SnapshotHistory
from ebbtide.sources.store import (
    UnreferencedFolder,
    TableStore,
    TableVersion,
    VersionConflictError,
)


def cold_name(table: str) -> str:
    """Return the storage name for a table's archived rows. It is hidden from table listings."""
    return f"cold-storage/{table}"


def quarantine_name(table: str) -> str:
    """Return the storage name for a table's orphaned rows. It is hidden from table listings."""
    return f"in-quarantine/{table}"


class UnfinishedRunError(RuntimeError):
    """Raised when an interrupted run left a unit partially published and must be resumed first."""


class Warehouse:
    """Published tables overlaid on a read-only source, along with the run history.

    A table is read from ``source`` until a job first publishes it, and from the store after that,
    so each run builds on the previous run's output. The source is never modified.

    The tables of a unit are published sequentially, but the changes become visible to warehouse
    readers atomically, when the last table is published.

    Attributes:
        tables: the current state of every table, by name.
        records: run settings and progress, used to resume interrupted runs.
        purged_keys: the keys of parent rows deleted by purges.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.root = HadoopPath(spark, str(root))
        self.source = {} if source is None else source
        self.store = TableStore(self.root / "tables")
        self.log = RunLog(self.root / "run_log")
        self.records = self.root / "records"
        self.purged_keys = PurgedKeyStore(self.root / "purged_keys")
        history_store = TableStore(self.root / "history")
        self.snapshots = SnapshotHistory(history_store)
        self.statistics = KeyedTable(
            history_store,
            "table_statistics",
            ("profiled_at", "table_name", "column_name"),
        )

    @property
    def tables(self) -> Mapping[str, DataFrame]:
        return _CurrentTables(self)

    def visible(self, name: str) -> TableVersion:
        """Return the latest version whose unit is fully published. Version 0 is the source."""
        version = self.store.current(name)
        if self._is_settled(version):
            return version
        pending_version = self.store.replacement(
            name, version.notes["published_with"][name]
        )
        return self.store.published(name, pending_version.number - 1) or TableVersion(
            name
        )

    def rows_at(self, version: TableVersion) -> DataFrame | None:
        return (
            self.store.read(version)
            if version.number
            else self.source.get(version.table)
        )

    def open(
        self, names: Iterable[str]
    ) -> tuple[dict[str, DataFrame], dict[str, TableVersion]]:
        """Return the named tables and the versions they were read at, skipping missing tables.

        A job stages its output against the version it read, so it cannot overwrite a newer one.
        """
        versions = map_concurrently(self.spark, self.visible, names)
        dfs = map_concurrently(
            self.spark, lambda name: self.rows_at(versions[name]), versions
        )
        tables = {name: df for name, df in dfs.items() if df is not None}
        return tables, {name: versions[name] for name in tables}

    def open_settled(
        self, names: Iterable[str]
    ) -> tuple[dict[str, DataFrame], dict[str, TableVersion]]:
        """Like ``open``, but raise if a unit is partially published. Use in jobs that publish."""
        tables, versions = self.open(names)
        self.require_settled(versions)
        return tables, versions

    def require_settled(self, names: Iterable[str]) -> None:
        for version in map_concurrently(self.spark, self.store.current, names).values():
            if not self._is_settled(version):
                raise UnfinishedRunError(f"resume run {version.notes['run_id']} first")

    def adopt(self, name: str) -> TableVersion:
        """Return the stored version to append to, copying the table from the source if needed."""
        base = self.store.current(name)
        if not base.number and name in self.source:
            with suppress(VersionConflictError):
                self.store.publish(
                    replace(self.store.stage(base, self.source[name]), appended=[])
                )
            base = self.store.current(name)
        return base

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. A concurrent purge neither blocks nor overwrites the append."""
        self.adopt(name)
        self.store.append(name, df)

    def read(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the named tables, skipping any that do not exist."""
        return self.open(names)[0]

    def leftovers(self) -> list[UnreferencedFolder]:
        """List unreferenced data folders. Raise if readers still need earlier table versions."""
        self.require_settled(self.store)
        return self.store.leftovers()

    def remove_superseded(self) -> list[UnreferencedFolder]:
        """Delete the unreferenced data folders written by this warehouse instance."""
        self.require_settled(self.store)
        return self.store.remove_superseded()

    def _is_settled(self, version: TableVersion) -> bool:
        publish_order = list(version.notes.get("published_with", {}).items())
        return (
            not publish_order or self.store.replacement(*publish_order[-1]) is not None
        )


class _CurrentTables(Mapping[str, DataFrame]):
    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse

    def __contains__(self, name: object) -> bool:
        return name in self._warehouse.store or name in self._warehouse.source

    def __getitem__(self, name: str) -> DataFrame:
        df = self._warehouse.rows_at(self._warehouse.visible(name))
        if df is None:
            raise KeyError(name)
        return df

    def __iter__(self) -> Iterator[str]:
        return iter(dict.fromkeys([*self._warehouse.source, *self._warehouse.store]))

    def __len__(self) -> int:
        return sum(1 for _ in self)
