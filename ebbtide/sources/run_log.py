"""The run log: an append-only folder of Parquet files with one row per audit event."""

from __future__ import annotations

import logging
import secrets
import time
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from threading import Lock
from typing import Any
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from ebbtide.functions.expressions import all_not_null, is_in
from ebbtide.sources.files import HadoopPath

logger = logging.getLogger(__name__)

LOG_SCHEMA = (
    StructType()
    .add("log_id", LongType())
    .add("run_id", StringType())
    .add("log_timestamp", TimestampNTZType())
    .add("module", StringType())
    .add("operation", StringType())
    .add("table_name", StringType())
    .add("rows_affected", LongType())
    .add("batch_number", LongType())
    .add("retention_days", LongType())
    .add("status", StringType())
    .add("message", StringType())
    .add("error_code", StringType())
    .add("error_message", StringType())
    .add("elapsed_seconds", DecimalType(10, 3))
)
REQUIRED_COLUMNS = (
    "log_id",
    "run_id",
    "log_timestamp",
    "module",
    "operation",
    "status",
)
TEXT_COLUMNS = ("message", "error_message")
MAX_TEXT_LENGTH = 4000
STATUSES = ("SUCCESS", "ERROR", "WARNING", "INFO")

# Module names for events that do not belong to a purge unit.
ORCHESTRATOR = "ORCHESTRATOR"
RECLAIM = "RECLAIM"


@dataclass(frozen=True)
class LogWriteResult:
    """The result of appending events to the log. The counts are None if the append failed."""

    written: bool
    accepted: int | None = None
    refused: int | None = None


class RunLog:
    """Audit events for all runs. Write failures are logged as warnings and never raised."""

    def __init__(self, folder: HadoopPath) -> None:
        self.folder = folder
        # Concurrent Spark appends to the same folder delete each other's temporary files.
        self._appending = Lock()

    def read(self) -> DataFrame:
        self.folder.make_folder()
        return self.folder.spark.read.schema(LOG_SCHEMA).parquet(self.folder.uri)

    def append(self, events_df: DataFrame) -> LogWriteResult:
        """Bulk load any number of events, such as a log exported from another system.

        Events with a missing required value or an unknown status are rejected. The rest are
        deduplicated by ``log_id``, including across loads, so a failed load is safe to retry.
        """
        is_valid = f"{all_not_null(REQUIRED_COLUMNS)} AND {is_in('status', STATUSES)}"
        typed_df = events_df.selectExpr(*map(_build_storage_expr, LOG_SCHEMA))
        try:
            total, accepted = typed_df.selectExpr(
                "count(*)", f"count_if({is_valid})"
            ).first()
            deduped_df = typed_df.where(is_valid).dropDuplicates(["log_id"])
            new_df = deduped_df.join(
                self.read().select("log_id"), "log_id", "left_anti"
            )
            with self._appending:
                new_df.write.mode("append").parquet(self.folder.uri)
        except Exception:
            logger.warning(
                "could not append to the run log %s", self.folder, exc_info=True
            )
            return LogWriteResult(written=False)
        rejected = total - accepted
        level = logging.WARNING if rejected else logging.INFO
        logger.log(level, "refused %d of %d delivered events", rejected, total)
        return LogWriteResult(True, accepted, rejected)

    def write_many(self, events_df: DataFrame) -> bool:
        """Append a DataFrame of new events and return whether the write succeeded."""
        try:
            typed_df = events_df.selectExpr(*map(_build_storage_expr, LOG_SCHEMA))
            with self._appending:
                typed_df.write.mode("append").parquet(self.folder.uri)
        except Exception:
            logger.warning(
                "could not write to the run log %s", self.folder, exc_info=True
            )
            return False
        return True

    def write(self, events: list[dict[str, Any]]) -> bool:
        """Append a small list of events and return whether the write succeeded.

        The driver writes them directly to one new file. No Spark job is involved, so this works
        even when jobs are failing, and concurrent runs do not share a commit folder.
        """
        try:
            buffer = pa.BufferOutputStream()
            pq.write_table(
                pa.Table.from_pylist(events, to_arrow_schema(LOG_SCHEMA)), buffer
            )
            (self.folder / f"events-{uuid4().hex}.parquet").create(
                buffer.getvalue().to_pybytes()
            )
        except Exception:
            logger.warning(
                "could not write to the run log %s", self.folder, exc_info=True
            )
            return False
        return True


def _build_storage_expr(column: StructField) -> str:
    cast_sql = f"CAST({column.name} AS {column.dataType.simpleString()})"
    value_sql = (
        f"left({cast_sql}, {MAX_TEXT_LENGTH})"
        if column.name in TEXT_COLUMNS
        else cast_sql
    )
    return f"{value_sql} AS {column.name}"


def new_run_id() -> str:
    return uuid4().hex.upper()


class BufferedRunLogger:
    """Buffers the events of one run until ``flush`` to avoid writing many small files.

    A ``log_id`` is a microsecond timestamp followed by a random three-digit writer ID. IDs
    therefore follow write order, even across attempts, without a counter shared between runs.
    """

    def __init__(self, run_log: RunLog, run_id: str) -> None:
        self.run_id = run_id
        self._log = run_log
        self._pending: list[dict[str, Any]] = []
        self._started = time.monotonic()
        self._last_micros = 0
        self._writer = secrets.randbelow(1000)
        self._lock = Lock()

    @property
    def elapsed(self) -> float:
        """Seconds since this logger was created."""
        return time.monotonic() - self._started

    def add(
        self, module: str, operation: str, status: str = "INFO", **fields: Any
    ) -> None:
        """Buffer an event. ``fields`` sets additional log columns."""
        event = {
            "run_id": self.run_id,
            "log_timestamp": datetime.now(),
            "module": module,
            "operation": operation,
            "status": status,
            "rows_affected": 0,
            **fields,
        }
        for column in TEXT_COLUMNS:
            if event.get(column):
                event[column] = event[column][:MAX_TEXT_LENGTH]
        if event.get("elapsed_seconds") is not None:
            event["elapsed_seconds"] = Decimal(f"{event['elapsed_seconds']:.3f}")
        with self._lock:
            self._last_micros = max(self._last_micros + 1, time.time_ns() // 1000)
            self._pending.append(
                {"log_id": self._last_micros * 1000 + self._writer, **event}
            )

    def add_batches(
        self,
        module: str,
        operation: str,
        counts_df: DataFrame,
        tables: list[str],
        batches: range,
        seconds: float,
    ) -> None:
        """Immediately log one event per ``table_name``, ``batch_number``, ``rows_affected`` row.

        The volume can be large, so executors write the events using an ID range reserved here.
        Within a batch, events follow the order of ``tables``. The ``batches`` ran together, so
        ``seconds`` is split evenly between them.
        """
        with self._lock:
            base_micros = max(self._last_micros, time.time_ns() // 1000)
            self._last_micros = base_micros + len(batches) * len(tables)
        table_pos = F.array_position(F.lit(tables), F.col("table_name"))
        micros = (
            base_micros
            + (F.col("batch_number") - batches.start) * len(tables)
            + table_pos
        )
        fields = {"run_id": self.run_id, "module": module, "operation": operation}
        fields |= {"status": "SUCCESS", "log_timestamp": datetime.now().isoformat()}
        fields |= {
            "log_id": micros * 1000 + self._writer,
            "elapsed_seconds": seconds / len(batches),
        }
        missing = (name for name in LOG_SCHEMA.names if name not in counts_df.columns)
        self._log.write_many(
            counts_df.withColumns({name: F.lit(fields.get(name)) for name in missing})
        )

    def add_error(
        self, module: str, operation: str, error: BaseException, **fields: Any
    ) -> None:
        details = {"error_code": type(error).__name__, "error_message": str(error)}
        self.add(
            module,
            operation,
            "ERROR",
            elapsed_seconds=self.elapsed,
            **details,
            **fields,
        )

    def flush(self) -> None:
        """Write the buffered events. If the write fails, they are retried on the next flush."""
        with self._lock:
            if self._pending and self._log.write(self._pending):
                self._pending = []
