"""Versioned Parquet tables with immutable data files.

Spark writes new rows to a new folder. A small numbered JSON manifest then *publishes* them by
listing the folders in the table's next version. Readers see either the old or the new version, a
failed job leaves the old version intact, and unchanged folders are reused without copying::

    <root>/<table>/data/<id>/[_part=<name>/]*.parquet
    <root>/<table>/versions/<number>.json
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from ebbtide.functions.expressions import quoted
from ebbtide.sources.files import HadoopPath, OwnedFolder
from ebbtide.sources.layout import TableLayout

PARTITION_COLUMN = "_part"
# Streams publish continuously, so they retain this many versions for in-flight readers.
RETAINED_STREAM_VERSIONS = 30


class VersionConflictError(RuntimeError):
    """Raised when another job has published a new version since this job read the table."""


def part_name(folder: str) -> str:
    return folder.rpartition(f"/{PARTITION_COLUMN}=")[2]


@dataclass(frozen=True)
class TableVersion:
    """One version of a table. Version 0 means the table does not exist in the store yet.

    ``notes`` holds metadata that jobs store with the data, such as the last stream batch applied,
    and carries over from each version to the next. An append-only version lists its new folders
    in ``appended``.
    """

    table: str
    number: int = 0
    schema: Mapping[str, Any] | None = None
    folders: tuple[str, ...] = ()
    layout: TableLayout | None = None
    notes: Mapping[str, Any] = field(default_factory=dict)
    appended: list[str] | None = None

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> TableVersion:
        layout = data["layout"] and TableLayout(**data["layout"])
        return cls(**{**data, "folders": tuple(data["folders"]), "layout": layout})

    def folders_of(self, parts: Collection[str]) -> list[str]:
        return [folder for folder in self.folders if part_name(folder) in parts]

    def folders_outside(self, parts: Collection[str]) -> list[str]:
        return [folder for folder in self.folders if part_name(folder) not in parts]

    def including(self, folders: Iterable[str]) -> TableVersion:
        """Return a copy that also references ``folders`` from an earlier version."""
        return replace(self, folders=tuple(dict.fromkeys([*folders, *self.folders])))

    def without(self, folders: Iterable[str]) -> TableVersion:
        excluded = set(folders)
        return replace(
            self, folders=tuple(name for name in self.folders if name not in excluded)
        )

    def added_to(self, base: TableVersion) -> TableVersion:
        """Return a copy that includes all rows of ``base``, with the two schemas merged."""
        fields: dict[str, StructField] = {}
        for schema in filter(None, (base.schema, self.schema)):
            for column in StructType.fromJson(schema).toNullable():
                if (
                    fields.setdefault(column.name.lower(), column).dataType
                    != column.dataType
                ):
                    raise TypeError(
                        f"{self.table} holds {column.name} with another type"
                    )
        schema = StructType(list(fields.values())).jsonValue()
        return replace(self.including(base.folders), schema=schema)

    def noting(self, **notes: Any) -> TableVersion:
        return replace(self, notes={**self.notes, **notes})


@dataclass(frozen=True)
class UnreferencedFolder:
    """A data folder that the table's current version does not reference."""

    table: str
    folder: str
    size_bytes: int


class TableStore(Mapping[str, DataFrame]):
    """The published tables under a root folder. Maps each table name to its current data."""

    def __init__(self, root: HadoopPath) -> None:
        self.root = root
        self.spark = root.spark
        self._written: dict[str, dict[OwnedFolder, float]] = {}

    def __contains__(self, name: object) -> bool:
        return self._entry(str(name), 1).exists()

    def __getitem__(self, name: str) -> DataFrame:
        version = self.current(name)
        if not version.number:
            raise KeyError(name)
        return self.read(version)

    def __iter__(self) -> Iterator[str]:
        return (name for name in self.root.names() if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def current(self, name: str) -> TableVersion:
        """Return the latest version.

        Version numbers are contiguous, so an exponential search avoids listing every manifest.
        """
        upper = 1
        while self._entry(name, upper).exists():
            upper *= 2
        candidates = range(upper // 2 + 1, upper)
        offset = bisect_left(
            candidates, True, key=lambda n: not self._entry(name, n).exists()
        )
        return (
            self.published(name, upper // 2 + offset)
            if upper > 1
            else TableVersion(name)
        )

    def published(self, name: str, number: int) -> TableVersion | None:
        """Return the version with this number, or None if it has not been published."""
        manifest = self._entry(name, number)
        return (
            TableVersion.from_dict(manifest.read_json()) if manifest.exists() else None
        )

    def read(
        self, version: TableVersion, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read a staged or published version, pruned to the partitions in ``parts`` if given."""
        schema = StructType.fromJson(version.schema)
        folders = version.folders if parts is None else version.folders_of(parts)
        data_path = self._data(version.table)
        return self.spark.read.schema(schema).parquet(
            *((data_path / name).uri for name in folders)
        )

    def surviving_folders(self, version: TableVersion) -> list[str]:
        """Return the version's folders that still exist."""
        return [
            name
            for name in version.folders
            if (self._data(version.table) / name).exists()
        ]

    def files_by_part(self, version: TableVersion) -> dict[str, tuple[int, int]]:
        """Return the file count and total bytes for each partition of a partitioned version."""
        partition_stats: dict[str, tuple[int, int]] = {}
        for folder in version.folders:
            file_count, size_bytes = (self._data(version.table) / folder).contents()
            totals = partition_stats.get(part_name(folder), (0, 0))
            partition_stats[part_name(folder)] = (
                totals[0] + file_count,
                totals[1] + size_bytes,
            )
        return partition_stats

    def reserve(self, base: TableVersion) -> OwnedFolder:
        """Reserve a data folder path for the version after ``base``."""
        folder = self._data(base.table).fresh_folder()
        self._written.setdefault(base.table, {})[folder] = base.number + 1
        return folder

    def stage(
        self,
        base: TableVersion,
        rows: DataFrame,
        rows_per_file: int = 0,
        folder: OwnedFolder | None = None,
    ) -> TableVersion:
        """Write ``rows`` as the version after ``base``, using its layout, without publishing."""
        folder = folder or self.reserve(base)
        name = folder.uri.rpartition("/")[2]
        layout = base.layout
        schema = rows.schema.jsonValue()
        if layout:
            writer = (
                rows.selectExpr("*", f"{layout.part} AS {PARTITION_COLUMN}")
                .sortWithinPartitions(PARTITION_COLUMN, quoted(layout.column))
                .write.partitionBy(PARTITION_COLUMN)
            )
        else:
            writer = rows.write
        writer.option("maxRecordsPerFile", rows_per_file).parquet(folder.uri)
        paths = (
            [f"{name}/{subdir}" for subdir in _list_partitions(folder)]
            if layout
            else [name]
        )
        return TableVersion(
            base.table, base.number + 1, schema, tuple(paths), layout, base.notes
        )

    def publish(self, version: TableVersion) -> None:
        """Make a staged version current, or raise if another job published its number first."""
        try:
            self._entry(version.table, version.number).create_json(asdict(version))
        except FileExistsError as error:
            raise VersionConflictError(
                f"{version.table} has changed since it was read"
            ) from error

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows and publish immediately, even if another job has staged a version."""
        base = self.current(name)
        folder = self.reserve(base)
        self._written[name][folder] = math.inf
        staged = self.stage(base, rows, folder=folder)
        while (latest := self.current(name)).layout == base.layout:
            number = latest.number + 1
            folders = list(staged.folders)
            next_version = replace(
                staged, number=number, notes=latest.notes, appended=folders
            )
            with suppress(VersionConflictError):
                self.publish(next_version.added_to(latest))
                self._written[name][folder] = number
                return
        raise VersionConflictError(
            f"{name} was laid out anew while rows were written for it"
        )

    def replacement(self, name: str, number: int) -> TableVersion | None:
        """Return the first version at or after ``number`` that is not append-only, if any."""
        while (
            version := self.published(name, number)
        ) and version.appended is not None:
            number += 1
        return version

    def arrivals(
        self, base: TableVersion, until: TableVersion | None = None
    ) -> list[str]:
        """Return the folders appended since ``base``. Any other change raises a conflict."""
        folders = []
        for number in range(base.number, (until or self.current(base.table)).number):
            if (appended := self.published(base.table, number + 1).appended) is None:
                raise VersionConflictError(
                    f"{base.table} has changed since it was read"
                )
            folders += appended
        return folders

    def appended_since(self, number: int, until: TableVersion) -> TableVersion:
        """Return ``until`` with only the folders appended from version ``number`` onwards.

        Folders that have since been rewritten are included.
        """
        versions = (
            self.published(until.table, n) for n in range(number, until.number + 1)
        )
        folders = (folder for version in versions for folder in version.appended or ())
        return replace(until, folders=tuple(folders))

    def require_publishable(self, version: TableVersion) -> None:
        """Raise ``VersionConflictError`` if committing ``version`` would conflict."""
        if self.replacement(version.table, version.number):
            raise VersionConflictError(f"{version.table} has changed since it was read")

    def commit(self, version: TableVersion) -> TableVersion:
        """Publish a staged version, rebasing it onto any appends made since its base version.

        Returns the published version. This operation is idempotent.
        """
        while True:
            with suppress(VersionConflictError):
                if not self._entry(version.table, version.number).exists():
                    self.publish(version)
                    return version
            existing = self.published(version.table, version.number)
            if existing and existing.appended is not None:
                concurrent_append = replace(existing, folders=tuple(existing.appended))
                version = replace(
                    version.added_to(concurrent_append), number=version.number + 1
                )
            elif existing and existing.folders == version.folders:
                return existing
            else:
                raise VersionConflictError(
                    f"{version.table} has changed since it was read"
                )

    def leftovers(self) -> list[UnreferencedFolder]:
        """List the data folders, written by any process, that no current version references."""
        unreferenced = []
        for table in self.root.names():
            referenced = set(self.current(table).folders)
            data_path = self._data(table)
            for name in data_path.names():
                for folder in _find_unreferenced_paths(data_path / name, referenced):
                    unreferenced.append(
                        UnreferencedFolder(
                            table, folder, (data_path / folder).size_bytes()
                        )
                    )
        return unreferenced

    def remove_superseded(self, keep_versions: int = 1) -> list[UnreferencedFolder]:
        """Delete folders this instance wrote that the last ``keep_versions`` versions do not use.

        Source data and folders written by other processes (see ``leftovers``) are never deleted,
        nor is staged data that may still be published. DataFrames over deleted versions will fail.
        """
        removed = []
        for table, owned_folders in self._written.items():
            oldest_retained = self.published(
                table, self.current(table).number - keep_versions + 1
            )
            for folder, number in list(owned_folders.items()):
                if not oldest_retained or number > oldest_retained.number:
                    continue
                for path in (
                    _find_unreferenced_paths(folder, set(oldest_retained.folders))
                    if folder.exists()
                    else ()
                ):
                    size_bytes = (self._data(table) / path).size_bytes()
                    folder.remove(path.partition("/")[2])
                    removed.append(UnreferencedFolder(table, path, size_bytes))
                if not folder.exists():
                    del owned_folders[folder]
        return removed

    def _data(self, name: str) -> HadoopPath:
        return self.root / name / "data"

    def _entry(self, name: str, number: int) -> HadoopPath:
        return self.root / name / "versions" / f"{number:010d}.json"


def _list_partitions(folder: HadoopPath) -> list[str]:
    return [name for name in folder.names() if name.startswith(f"{PARTITION_COLUMN}=")]


def _find_unreferenced_paths(folder: HadoopPath, referenced: set[str]) -> list[str]:
    """Return the folder if it is entirely unreferenced, otherwise its unreferenced partitions."""
    name = folder.uri.rpartition("/")[2]
    partition_paths = [f"{name}/{subdir}" for subdir in _list_partitions(folder)]
    if referenced.isdisjoint([name, *partition_paths]):
        return [name]
    return [path for path in partition_paths if path not in referenced]
