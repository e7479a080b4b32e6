"""Take a run's size snapshots and save its final reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from ebbtide.concurrency import try_map_concurrently, map_concurrently
from ebbtide.operators.sizing import component_sizes, table_sizes
from ebbtide.plans.policy import Policy
from ebbtide.plans.settings import SizeMeasure
from ebbtide.sources.footprint import get_data_file_stats
from ebbtide.sources.run_log import ORCHESTRATOR, BufferedRunLogger
from ebbtide.sources.snapshot_history import SizeSnapshot
from ebbtide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _load_readable_tables(
    warehouse: Warehouse, run_id: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Load the named tables, skipping unreadable ones with a warning.

    A table that is only being measured must not fail the run.
    """
    tables = {}
    run_logger = BufferedRunLogger(warehouse.log, run_id)
    for name, future in try_map_concurrently(
        warehouse.spark, warehouse.tables.get, sorted(names)
    ).items():
        if error := future.exception():
            logger.warning("could not measure %s", name, exc_info=error)
            message = f"{name} is missing from the size snapshot: {error}"
            run_logger.add(ORCHESTRATOR, "SNAPSHOT", "WARNING", message=message)
        elif future.result() is not None:
            tables[name] = future.result()
    run_logger.flush()
    return tables


def file_sizes(
    warehouse: Warehouse, run_id: str, names: Iterable[str]
) -> dict[str, int]:
    """Return the total file size in bytes of each readable table, for a run's snapshot."""
    tables = _load_readable_tables(warehouse, run_id, names)
    return map_concurrently(
        warehouse.spark,
        lambda name: get_data_file_stats(tables[name]).size_bytes,
        tables,
    )


def take_snapshot(
    warehouse: Warehouse,
    run_id: str,
    policy: Policy,
    phase: str,
    measure: SizeMeasure,
    names: Iterable[str],
    by_component: bool = True,
) -> bool:
    """Snapshot current table sizes for one phase of a run, and return whether they were stored.

    ``by_component`` applies only to logical bytes.
    """
    if measure is SizeMeasure.FILE_BYTES:
        sizes = file_sizes(warehouse, run_id, names)
    elif not (tables := _load_readable_tables(warehouse, run_id, names)):
        return False
    elif by_component:
        sizes = component_sizes(tables, policy)
    else:
        sizes = dict(
            table_sizes(tables, policy).select("table_name", "size_bytes").collect()
        )
    return warehouse.snapshots.record(
        run_id, policy, SizeSnapshot(phase, sizes, measure=measure)
    )


def save_report(
    warehouse: Warehouse, run_id: str, title: str, build_report: Callable[[], DataFrame]
) -> None:
    """Save a small report under ``records/reports/<run_id>`` and log it. Only warn on failure."""
    try:
        content = json.dumps(
            [row.asDict() for row in build_report().collect()], default=str
        )
        filename = f"{title}-{datetime.now():%Y%m%dT%H%M%S%f}.json"
        (warehouse.records / "reports" / run_id / filename).create(content.encode())
        logger.info("%s of run %s: %s", title, run_id, content)
    except Exception:
        logger.warning("could not make the %s of run %s", title, run_id, exc_info=True)
