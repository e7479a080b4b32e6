"""Maintain a history of table profiles."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from ebbtide.concurrency import try_map_concurrently
from ebbtide.operators.frames import create_local_df, union_by_name
from ebbtide.operators.statistics import profile_tables
from ebbtide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def gather_statistics(
    warehouse: Warehouse, table_names: Iterable[str], as_of: date
) -> list[str]:
    """Profile each table's key and date columns and upsert into ``warehouse.statistics``.

    Rerunning with the same ``as_of`` overwrites the earlier statistics. A table that cannot be
    profiled logs a warning and does not block the others. Returns the names of the failed tables.
    """

    def profile_table(name: str) -> DataFrame:
        profile_df = profile_tables({name: warehouse.tables[name]}, as_of)
        return create_local_df(warehouse.spark, profile_df.collect(), profile_df.schema)

    profiles, failed_tables = [], []
    for name, future in try_map_concurrently(
        warehouse.spark, profile_table, table_names
    ).items():
        if error := future.exception():
            logger.warning("could not profile %s: %r", name, error)
            failed_tables.append(name)
        else:
            profiles.append(future.result())
    if profiles:
        warehouse.statistics.upsert(union_by_name(profiles))
    return failed_tables
