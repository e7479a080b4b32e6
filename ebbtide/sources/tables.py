"""Sources of input tables.

A source is any mapping from table name to DataFrame, so a plain dict works for tables loaded
another way, such as with ``spark.read.jdbc``. A deployment may not have every table in the policy,
so jobs check which ones exist in the source.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from ebbtide.concurrency import map_concurrently
from ebbtide.functions.expressions import quoted
from ebbtide.sources.files import HadoopPath


class FolderTables(Mapping[str, DataFrame]):
    """The tables in a folder, each stored as a file or directory named ``<table>.<format>``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        **options: str,
    ) -> None:
        self._spark = spark
        self._folder = HadoopPath(spark, str(folder))
        self._format = file_format
        self._options = options

    def location(self, name: str) -> HadoopPath:
        return self._folder / f"{name}.{self._format}"

    def __contains__(self, name: object) -> bool:
        return self.location(str(name)).exists()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(name)
        return self._spark.read.load(
            self.location(name).uri, self._format, **self._options
        )

    def __iter__(self) -> Iterator[str]:
        suffix = f".{self._format}"
        return (
            name.removesuffix(suffix)
            for name in self._folder.names()
            if name.endswith(suffix)
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)


class CatalogTables(Mapping[str, DataFrame]):
    """The tables of one database in a Spark catalog."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        self.spark = spark
        self._database = database

    def qualified(self, name: str) -> str:
        return f"{self._database}.{quoted(name)}"

    def __contains__(self, name: object) -> bool:
        return self.spark.catalog.tableExists(self.qualified(str(name)))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(name)
        return self.spark.table(self.qualified(name))

    def __iter__(self) -> Iterator[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {self._database}").collect()
        return (table.tableName for table in tables if not table.isTemporary)

    def __len__(self) -> int:
        return sum(1 for _ in self)


def load_tables(
    spark: SparkSession, source: Mapping[str, DataFrame], table_names: Iterable[str]
) -> dict[str, DataFrame]:
    """Load the named tables that exist in the source, listing their files concurrently."""
    tables = map_concurrently(spark, source.get, table_names)
    return {name: df for name, df in tables.items() if df is not None}
