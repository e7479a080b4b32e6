"""Shared operator utilities for reading a corpus and cleaning up intermediate data."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial, wraps
from typing import Concatenate

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.functions.expressions import quoted
from ebbtide.llm.batches import SLICE_SIZE, computed
from ebbtide.operators.expiry import MARK, make_cascade_rule
from ebbtide.operators.inspection import estimated_bytes, fits_broadcast
from ebbtide.operators.positions import split_by_rule
from ebbtide.session import held_settings
from ebbtide.sources.scratch import pin, temporary_pins

STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch sent to Python has three copies in memory, all outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_SIZE),
}
# Write one metadata file per this many bytes of corpus text.
CORPUS_BYTES_PER_FILE = 2**23
# Minimum factor by which the file count must drop to justify an extra shuffle.
MIN_FILE_SAVING = 4


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return F.coalesce(F.col(quoted(column)).cast("string"), F.lit(""))


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop null IDs and deduplicate by ``key``, keeping the row whose ``content`` sorts first.

    The duplicate check reads only the IDs, so a table with unique IDs is not shuffled.
    """
    rows = rows.filter(F.col(key).isNotNull())
    if not rows.groupBy(key).count().filter("count > 1").count():
        return rows
    row = F.col("row")
    row_number = F.row_number().over(
        Window.partitionBy(row[key]).orderBy(row[content], F.to_json(row))
    )
    ranked_df = rows.select(F.struct("*").alias("row")).withColumn("place", row_number)
    return ranked_df.filter("place = 1").select("row.*")


def texts_by_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, treating null text as empty, and deduplicate by ID."""
    return deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def _compress_array(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(map(compress, texts.cast(pa.large_binary()).to_pylist()))


def compress_texts(texts: DataFrame) -> DataFrame:
    """Compress the output of ``texts_by_id`` before a shuffle. Use ``expand`` to decompress it.

    Spark's default shuffle codec has no entropy coder, so it shrinks prose by only a third.
    """
    return texts.withColumn(
        "text", computed(texts.sparkSession, _compress_array, texts.text, "binary")
    )


def expand(texts: pa.Array) -> pa.Array:
    return pa.array(map(zstandard.ZstdDecompressor().decompress, texts.to_pylist()))


def join_texts(texts: DataFrame, metadata: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``texts_by_id`` output to materialized metadata, compressing text for shuffle joins."""
    if fits_broadcast(metadata):
        return texts.join(metadata, "doc_id", how)
    decompressed = computed(texts.sparkSession, expand, F.col("text"), "binary").cast(
        "string"
    )
    return (
        compress_texts(texts)
        .join(metadata, "doc_id", how)
        .withColumn("text", decompressed)
    )


def filter_by_id(documents: DataFrame, ids: DataFrame, keep: bool) -> DataFrame:
    """Deduplicate documents by ID, then keep or drop those in ``ids``, preserving all columns.

    Parquet-backed documents are filtered by row position to avoid shuffling their text.
    """
    columns = documents.columns
    temp_names = (
        name if name == "doc_id" else f"column_{index}"
        for index, name in enumerate(columns)
    )
    deduplicated_df = deduplicate_by_id(documents).toDF(*temp_names)
    splits = split_by_rule(
        deduplicated_df,
        make_cascade_rule(pin(ids.selectExpr("doc_id", f"true AS {MARK}")), ["doc_id"]),
    )
    return splits.rows(lambda split: split.expired if keep else split.retained).toDF(
        *columns
    )


def coalesce_for_output(metadata: DataFrame, texts: DataFrame) -> DataFrame:
    """Reduce the partition count of narrow, shuffled ``metadata`` based on the size of ``texts``.

    Otherwise, a session tuned for a much larger corpus writes one small file per shuffle partition.
    Without its native library, Hadoop spawns several processes per file on a mounted disk.
    """
    num_files = estimated_bytes(texts) // CORPUS_BYTES_PER_FILE + 1
    num_partitions = int(metadata.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        metadata.repartition(num_files)
        if num_files * MIN_FILE_SAVING <= num_partitions
        else metadata
    )


@contextmanager
def in_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Scope a multi-step job, yielding a function that persists results in the shared directory.

    Each step materializes a table, and its shuffle files are released once the write completes.
    Intermediate tables are deleted on exit. Peak disk usage is set by the largest step rather than
    the sum of all steps.
    """
    caller_context = copy_context()
    with held_settings(spark, STEP_SETTINGS), temporary_pins():
        yield partial(caller_context.run, pin)


def stored_result[**Options](
    operator: Callable[Concatenate[DataFrame, Options], DataFrame],
) -> Callable[Concatenate[DataFrame, Options], DataFrame]:
    """Decorate an operator to run eagerly within ``in_steps`` and persist only its result."""

    @wraps(operator)
    def wrapper(
        rows: DataFrame, *args: Options.args, **kwargs: Options.kwargs
    ) -> DataFrame:
        with in_steps(rows.sparkSession) as persist_result:
            return persist_result(operator(rows, *args, **kwargs))

    return wrapper
