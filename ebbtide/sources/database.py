"""Read and modify an operational database from Spark executors over DB-API connections."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, LongType, StructField, StructType

from ebbtide.sources.scratch import pin

ROW_ID_COLUMN = "_row_id"
FETCH_SIZE = 10_000
COMMITS_PER_TASK = 100
# Some databases allow at most 1,000 values per IN list, or 999 bind parameters per statement.
MAX_IDS_PER_STATEMENT = 900


@dataclass(frozen=True)
class Database:
    """A DB-API database connector. Table and column names must be plain, unquoted identifiers.

    Attributes:
        connect: a DB-API connection factory. It is pickled and called on the executors.
        row_id: an indexed column or pseudocolumn that uniquely identifies rows in every table.
            Work is partitioned by it, so a hot foreign key does not cause task skew.
        row_id_type: the Spark type of ``row_id``.
        split_by: an integer SQL expression to partition reads by, if the row ID is not an integer.
        table_names: SQL name overrides by table, such as ``op.spec_trt_log``.
        placeholder: the bind parameter format, where ``{}`` is the parameter's 1-based position.
        readers: the maximum number of concurrent read connections per table.
        writers: the maximum number of concurrent write connections to the database.
    """

    connect: Callable[[], Any]
    row_id: str = "rowid"
    row_id_type: DataType = LongType()
    split_by: str | None = None
    table_names: Mapping[str, str] = field(default_factory=dict)
    placeholder: str = "?"
    readers: int = 8
    writers: int = 4

    def name_of(self, table: str) -> str:
        return self.table_names.get(table, table)

    def read(
        self, spark: SparkSession, table: str, fields: Sequence[StructField]
    ) -> DataFrame:
        """Read ``ROW_ID_COLUMN`` and the given fields of a table using parallel range queries."""
        connect = self.connect
        split_by = self.split_by or self.row_id
        table = self.name_of(table)
        with closing(connect()) as connection, closing(connection.cursor()) as cursor:
            cursor.execute(f"SELECT MIN({split_by}), MAX({split_by}) FROM {table}")
            lower_bound, upper_bound = (int(bound or 0) for bound in cursor.fetchone())
        stride = (upper_bound - lower_bound) // self.readers + 1
        schema = StructType([StructField(ROW_ID_COLUMN, self.row_id_type), *fields])
        arrow_schema = to_arrow_schema(schema)
        columns = ", ".join([self.row_id, *schema.names[1:]])
        query = self._bound(
            f"SELECT {columns} FROM {table} WHERE {split_by} BETWEEN ? AND ?"
        )

        def fetch_ranges(
            range_starts: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as connection, closing(
                connection.cursor()
            ) as cursor:
                for start in (
                    start for batch in range_starts for start in batch[0].to_pylist()
                ):
                    cursor.execute(query, (start, start + stride - 1))
                    while rows := cursor.fetchmany(FETCH_SIZE):
                        arrays = [pa.array(column) for column in zip(*rows)]
                        yield pa.record_batch(arrays, names=arrow_schema.names).cast(
                            arrow_schema
                        )

        return spark.range(
            lower_bound, upper_bound + 1, stride, self.readers
        ).mapInArrow(fetch_ranges, schema)

    def change_rows(
        self,
        row_ids: DataFrame,
        statement: str,
        parameters: Sequence[Any],
        rows_per_commit: int,
        delete_target: str | None = None,
    ) -> list[Row]:
        """Execute a statement on batches of row IDs, with one connection per ``row_ids`` partition.

        The statement must end in a predicate, and ``parameters`` are bound to its ``?``
        placeholders. It must be idempotent, because a retried task executes it again.

        Returns ``changed`` and ``seconds`` for each commit. If ``delete_target`` names the table
        being deleted from, ``changed`` counts every requested row that no longer exists afterwards,
        including rows whose deletion was committed by a failed task attempt.
        """
        connect = self.connect
        batch_size = min(rows_per_commit, MAX_IDS_PER_STATEMENT)
        id_predicate = f"{self.row_id} IN ({', '.join('?' * batch_size)})"
        statement = self._bound(f"{statement} AND {id_predicate}")
        count_remaining_sql = delete_target and self._bound(
            f"SELECT COUNT(*) FROM {self.name_of(delete_target)} WHERE {id_predicate}"
        )

        def execute_batch(cursor: Any, batch_ids: tuple) -> int:
            # Pad short batches with a repeated ID so the database only parses one statement.
            padded_ids = batch_ids + batch_ids[:1] * (batch_size - len(batch_ids))
            cursor.execute(statement, (*parameters, *padded_ids))
            if not count_remaining_sql or cursor.rowcount == len(batch_ids):
                return cursor.rowcount
            cursor.execute(count_remaining_sql, padded_ids)
            return len(batch_ids) - cursor.fetchone()[0]

        def to_list(ids: pa.Array) -> list:
            return (
                ids.to_numpy().tolist()
                if pa.types.is_integer(ids.type)
                else ids.to_pylist()
            )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ids = (
                row_id for batch in batches for row_id in to_list(batch[ROW_ID_COLUMN])
            )
            with closing(connect()) as connection, closing(
                connection.cursor()
            ) as cursor:
                for chunk in batched(ids, rows_per_commit):
                    start_time = time.monotonic()
                    changed = sum(
                        execute_batch(cursor, batch_ids)
                        for batch_ids in batched(chunk, batch_size)
                    )
                    connection.commit()
                    seconds = time.monotonic() - start_time
                    yield pa.record_batch({"changed": [changed], "seconds": [seconds]})

        # Collect directly, without a shuffle: losing shuffle output would rerun the write tasks.
        return row_ids.mapInArrow(
            process_partition, "changed long, seconds double"
        ).collect()

    def waves(
        self, df: DataFrame, row_count: int, rows_per_commit: int
    ) -> Iterator[DataFrame]:
        """Split row IDs into sorted ranges for ``change_rows``, in waves of ``writers`` tasks.

        Each task makes about ``COMMITS_PER_TASK`` commits, so progress is visible between waves and
        task retries are cheap. With multiple waves, all ranges are sorted up front and materialized
        as one file each, so the database does not wait for a shuffle between waves.
        """
        num_tasks = max(
            self.writers, math.ceil(row_count / (rows_per_commit * COMMITS_PER_TASK))
        )
        ids_df = df.select(ROW_ID_COLUMN).repartitionByRange(num_tasks, ROW_ID_COLUMN)
        if num_tasks == self.writers:
            return iter([ids_df.sortWithinPartitions(ROW_ID_COLUMN)])
        waves_df = ids_df.selectExpr(
            ROW_ID_COLUMN, f"spark_partition_id() DIV {self.writers} AS wave"
        )
        materialized_df = pin(
            waves_df.sortWithinPartitions("wave", ROW_ID_COLUMN), partition_by="wave"
        )
        waves = range(math.ceil(num_tasks / self.writers))
        return (
            materialized_df.where(f"wave = {wave}").coalesce(self.writers)
            for wave in waves
        )

    def _bound(self, statement: str) -> str:
        head, *parts = statement.split("?")
        formatted = (
            self.placeholder.format(position) + part
            for position, part in enumerate(parts, 1)
        )
        return head + "".join(formatted)
