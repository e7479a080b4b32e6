"""Reference dates, table readers and a warehouse factory for the extract used by the queries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbtide.plans.presets import CORE_POLICY
from ebbtide.plans.settings import PurgeSettings
from ebbtide.sources.run_log import LOG_SCHEMA
from ebbtide.sources.scratch import create_scratch_folder
from ebbtide.sources.tables import FolderTables, load_tables
from ebbtide.sources.warehouse import Warehouse

AS_OF = datetime(2025, 7, 1)
SETTINGS = PurgeSettings(as_of=AS_OF)
CUTOFF = SETTINGS.cutoff
AUDITED_TABLES = [*CORE_POLICY.names, "purge_log", "space_snapshot"]
PAYLOAD_TABLES = [
    name for name in CORE_POLICY.names if name not in ("bulk_payment", "payment")
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return FolderTables(spark, data_dir)[name]


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = tuple(CORE_POLICY.names)
) -> dict[str, DataFrame]:
    return load_tables(spark, FolderTables(spark, data_dir), names)


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    location = FolderTables(spark, data_dir).location("purge_log")
    return spark.read.schema(LOG_SCHEMA).parquet(location.uri)


class _PaymentsDatabase(FolderTables):
    """A source that lists only the payments database tables. Others in the folder remain readable."""

    def __iter__(self) -> Iterator[str]:
        return (name for name in AUDITED_TABLES if name in self)


def create_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(
        spark,
        create_scratch_folder(spark, "warehouse").uri,
        _PaymentsDatabase(spark, data_dir),
    )
