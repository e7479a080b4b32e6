"""Parquet tables registered in a Spark catalog and queried by name.

Data is written to a new directory with the table's bucketing, partitioning and sort order, and the
catalog is then pointed at that location. Readers never see a partially written table, and the
previous data files are left unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.concurrency import OnceCache, map_concurrently
from ebbtide.functions.expressions import quoted, text
from ebbtide.operators.access_paths import (
    key_equals,
    repartition_for_buckets,
    build_index_rows,
    access_path_name,
)
from ebbtide.operators.positions import POSITION, with_position
from ebbtide.plans.settings import SettingsError
from ebbtide.sources.files import HadoopPath
from ebbtide.sources.store import TableStore, TableVersion, VersionConflictError
from ebbtide.sources.tables import CatalogTables
from ebbtide.sources.warehouse import Warehouse

# Table property keys: the data files' sort column, and the table state an index was built from.
SORTED_BY = "ebbtide.sorted_by"
INDEX_OF = "ebbtide.index_of"


def describe_table(spark: SparkSession, table: str) -> dict[str, Any]:
    """Return a table's full catalog metadata."""
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0])


def index_name(table: str, key: Sequence[str]) -> str:
    return f"{table}__by_{'__'.join(key)}".lower()


@dataclass(frozen=True)
class TableDefinition:
    """The location and storage layout of a catalog table. ``columns`` is a DDL schema string."""

    location: str
    columns: str
    partitioned_by: Sequence[str] = ()
    bucketed_by: Sequence[str] = ()
    bucket_order: Sequence[str] = ()
    buckets: int = 0
    properties: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, table: str) -> TableDefinition:
        metadata = describe_table(spark, table)
        if metadata.get("provider", "").lower() != "parquet":
            raise SettingsError(f"{table} is not a table USING parquet")
        layout_keys = ("partition_columns", "bucket_columns", "sort_columns")
        return cls(
            metadata["location"],
            spark.table(table).schema.toDDL(),
            *(metadata.get(key, ()) for key in layout_keys),
            int(metadata.get("num_buckets", 0)),
            metadata.get("table_properties", {}),
        )

    def state(self, spark: SparkSession) -> str:
        """Return a fingerprint of the table that changes on every rewrite or insert."""
        folder = HadoopPath(spark, self.location)
        file_count, size_bytes = folder.contents() if folder.exists() else (0, 0)
        return f"{self.location.rpartition('/')[2]}-{file_count}-{size_bytes}"

    def write(self, rows: DataFrame, table: str) -> None:
        """Append rows to this location through a temporary staging table named after ``table``."""
        spark = rows.sparkSession
        staging_table = _temp_table_name(table, "draft")
        if sort_column := self.properties.get(SORTED_BY):
            rows = rows.sortWithinPartitions(
                *map(quoted, [*self.partitioned_by, sort_column])
            )
        HadoopPath(spark, self.location).make_folder()
        self._create(spark, staging_table)
        try:
            rows.write.insertInto(staging_table)
        finally:
            spark.sql(f"DROP TABLE {staging_table}")

    def assign(self, spark: SparkSession, table: str) -> None:
        """Point a catalog table at this location without deleting any files.

        This is atomic unless the table is partitioned or its bucketing changes. Spark cannot alter
        either in place, so two renames swap in a new table and the name briefly does not resolve.
        """
        if not spark.catalog.tableExists(table):
            self._create(spark, table)
        elif (
            not self.partitioned_by
            and TableDefinition.of(spark, table)._clauses == self._clauses
        ):
            spark.sql(f"ALTER TABLE {table} SET LOCATION {text(self.location)}")
            if self.properties:
                spark.sql(f"ALTER TABLE {table} SET {self._property_clause}")
        else:
            self._create(spark, new_table := _temp_table_name(table, "next"))
            spark.sql(
                f"ALTER TABLE {table} RENAME TO {(old_table := _temp_table_name(table, 'replaced'))}"
            )
            spark.sql(f"ALTER TABLE {new_table} RENAME TO {table}")
            # Dropping a managed table would delete its files, so that is left to its owner.
            if describe_table(spark, old_table)["type"] == "EXTERNAL":
                spark.sql(f"DROP TABLE {old_table}")

    @property
    def _clauses(self) -> str:
        layout = {"PARTITIONED": self.partitioned_by, "CLUSTERED": self.bucketed_by}
        layout["SORTED"] = self.bucket_order
        clauses = [
            f"{kind} BY ({', '.join(map(quoted, cols))})"
            for kind, cols in layout.items()
            if cols
        ]
        return " ".join(
            [*clauses, f"INTO {self.buckets} BUCKETS" if self.buckets else ""]
        )

    @property
    def _property_clause(self) -> str:
        pairs = ", ".join(
            f"{text(key)} = {text(value)}" for key, value in self.properties.items()
        )
        return pairs and f"TBLPROPERTIES ({pairs})"

    def _create(self, spark: SparkSession, table: str) -> None:
        storage_clauses = (
            f"{self._clauses} LOCATION {text(self.location)} {self._property_clause}"
        )
        spark.sql(
            f"CREATE TABLE {table} ({self.columns}) USING parquet {storage_clauses}"
        )
        if self.partitioned_by:
            spark.catalog.recoverPartitions(table)


def _temp_table_name(table: str, purpose: str) -> str:
    return f"{table.removesuffix('`')}__{purpose}_{uuid4().hex}`"


class CatalogStore(TableStore):
    """A table store that also publishes tables to a catalog database.

    Each catalog table is stored in a single directory. To create its next version, start a
    ``draft``, append rows with one or more ``stage`` calls, and finalize it with ``with_indexes``.
    """

    def __init__(self, root: HadoopPath, catalog: CatalogTables) -> None:
        super().__init__(root)
        self.catalog = catalog
        self._turns = OnceCache()

    def definition(self, name: str) -> TableDefinition:
        return TableDefinition.of(self.spark, self.catalog.qualified(name))

    def indexes(self, name: str) -> dict[str, TableDefinition]:
        """Return a table's indexes, including stale ones, keyed by index table name."""
        prefix = index_name(name, ())
        candidates = {
            table: self.definition(table)
            for table in self.catalog
            if table.startswith(prefix)
        }
        return {
            table: index
            for table, index in candidates.items()
            if table == index_name(name, index.bucketed_by)
        }

    def access_paths(self, name: str) -> dict[str, DataFrame]:
        """Return the up-to-date access paths, keyed by ``access_path_name``.

        Each holds all values of a key with their row positions. An index is up to date only if the
        table has not changed since it was built.
        """
        table_def = self.definition(name)
        layout_keys = (
            SORTED_BY in table_def.properties and [table_def.properties[SORTED_BY]],
            table_def.bucketed_by,
        )
        paths = {
            access_path_name(key): build_index_rows(self.catalog[name], key)
            for key in layout_keys
            if key
        }
        for table, index in self.indexes(name).items():
            if index.properties.get(INDEX_OF) == table_def.state(self.spark):
                paths[access_path_name(index.bucketed_by)] = self.catalog[table]
        return paths

    def find(self, name: str, key: str | Sequence[str], *values: Any) -> DataFrame:
        """Look up rows by key value, using the key's access path, if any, to prune files."""
        key = [key] if isinstance(key, str) else key
        df = with_position(self.catalog[name])
        predicate = key_equals(key, values)
        if index_df := self.access_paths(name).get(access_path_name(key)):
            files = index_df.filter(predicate).select(POSITION[0]).distinct().collect()
            df = df.filter(F.col(POSITION[0]).isin([file for (file,) in files]))
        return df.filter(predicate).drop(*POSITION)

    def draft(
        self, base: TableVersion, definition: TableDefinition | None = None
    ) -> TableVersion:
        """Start a draft of the version after ``base``, defaulting to the current definition."""
        definition = definition or self.definition(base.table)
        draft_def = replace(definition, location=self.reserve(base).uri)
        return base.noting(
            definition=asdict(draft_def), drafted_after=base.number, indexes={}
        )

    def stage(
        self, base: TableVersion, rows: DataFrame, *args: Any, **kwargs: Any
    ) -> TableVersion:
        if base.notes.get("drafted_after") != base.number:
            if base.table in self.catalog:
                raise SettingsError(
                    f"this job cannot rewrite the catalog table {base.table}"
                )
            return super().stage(base, rows, *args, **kwargs)
        draft_def = TableDefinition(**base.notes["definition"])
        with self._turns.get(draft_def.location, Lock):
            draft_def.write(rows, self.catalog.qualified(base.table))
        schema = rows.schema.jsonValue()
        folder = draft_def.location.rpartition("/")[2]
        return TableVersion(
            base.table, base.number + 1, schema, (folder,), notes=base.notes
        )

    def build_index(
        self, name: str, rows: DataFrame, table_def: TableDefinition, key: Sequence[str]
    ) -> TableDefinition:
        """Build an unpublished index on ``key`` for the ``rows`` at ``table_def.location``."""
        index_df = build_index_rows(rows, key)
        num_buckets = max(table_def.buckets, 1)
        folder = (self.root / "indexes" / index_name(name, key)).fresh_folder()
        properties = {INDEX_OF: table_def.state(self.spark)}
        schema_ddl = index_df.schema.toNullable().toDDL()
        index = TableDefinition(
            folder.uri, schema_ddl, (), key, key, num_buckets, properties
        )
        index.write(
            repartition_for_buckets(index_df, key, num_buckets),
            self.catalog.qualified(name),
        )
        return index

    def with_indexes(self, staged: TableVersion) -> TableVersion:
        """Finalize a draft by rebuilding each of the table's indexes."""
        index_args = (
            staged.table,
            self.read(staged),
            TableDefinition(**staged.notes["definition"]),
        )
        keys = (index.bucketed_by for index in self.indexes(staged.table).values())
        indexes = {
            access_path_name(key): asdict(self.build_index(*index_args, key))
            for key in keys
        }
        return staged.noting(indexes=indexes)

    def require_publishable(self, version: TableVersion) -> None:
        super().require_publishable(version)
        self._require_unchanged(version)

    def publish(self, version: TableVersion) -> None:
        if "definition" in version.notes:
            self._require_unchanged(version)
            table = version.table
            indexes = version.notes["indexes"]
            index_defs = {
                index_name(table, index["bucketed_by"]): index
                for index in indexes.values()
            }
            for name, definition in {
                table: version.notes["definition"],
                **index_defs,
            }.items():
                TableDefinition(**definition).assign(
                    self.spark, self.catalog.qualified(name)
                )
        super().publish(version)

    def _require_unchanged(self, version: TableVersion) -> None:
        """Raise if the table changed since it was read, as concurrent inserts would be lost."""
        if state_at_read := version.notes.get("read_at"):
            draft_state = TableDefinition(**version.notes["definition"]).state(
                self.spark
            )
            if self.definition(version.table).state(self.spark) not in (
                state_at_read,
                draft_state,
            ):
                raise VersionConflictError(
                    f"{version.table} has changed since it was read"
                )


class CatalogWarehouse(Warehouse):
    """A warehouse that reads tables from a catalog database and publishes purges back to it.

    New data files, the log and run records are stored under ``root``. Tables are published one at
    a time, dependents first. Other sessions see the change after ``REFRESH TABLE``, and must not
    insert during a purge: a unit fails if one of its tables is modified concurrently.
    """

    source: CatalogTables

    def __init__(self, spark: SparkSession, root: str, database: str) -> None:
        super().__init__(spark, root, CatalogTables(spark, database))
        self.store: CatalogStore = CatalogStore(self.store.root, self.source)

    def register(self, name: str, rows: DataFrame) -> None:
        """Save rows as a new table in the catalog database."""
        if name in self.source:
            raise SettingsError(f"{self.source.qualified(name)} exists already")
        table_def = TableDefinition("", rows.schema.toNullable().toDDL())
        base = self.store.draft(
            self.store.current(name).noting(read_at=None), table_def
        )
        self.store.publish(self.store.stage(base, rows))

    def rows_at(self, version: TableVersion) -> DataFrame | None:
        return self.source.get(version.table) or super().rows_at(version)

    def open(
        self, names: Iterable[str]
    ) -> tuple[dict[str, DataFrame], dict[str, TableVersion]]:
        def capture_state_and_refresh(name: str) -> str | None:
            if name not in self.source:
                return None
            state = self.store.definition(name).state(self.spark)
            self.spark.catalog.refreshTable(self.source.qualified(name))
            return state

        states = map_concurrently(self.spark, capture_state_and_refresh, names)
        tables, versions = super().open(states)
        return tables, {
            name: versions[name].noting(read_at=states[name]) for name in tables
        }
