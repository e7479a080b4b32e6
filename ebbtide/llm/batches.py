"""Utilities for running NumPy and Arrow code on executors in size-bounded slices."""

from __future__ import annotations

import gc
import io
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import Any
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

import ebbtide
from ebbtide.llm.arrays import lengths_to_offsets, run_offsets
from ebbtide.sources.scratch import create_scratch_folder

# Working memory is a multiple of the slice size or the largest single value, whichever is greater.
SLICE_SIZE = 2**22
# For operations that store many numbers per word and need about 50x the input size in memory.
SMALL_SLICE_SIZE = 2**20

Columns = Mapping[str, Any]

_ship_lock = Lock()
_shipped_to: WeakSet = WeakSet()

_built: dict[Hashable, Any] = {}
_in_use: set[Hashable] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors, unless it was loaded from an archive they also have."""
    package_dir = Path(ebbtide.__file__).parent
    with _ship_lock:
        if spark.sparkContext in _shipped_to or not package_dir.is_dir():
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        scratch_dir = create_scratch_folder(spark, "code")
        (zip_path := scratch_dir / f"{package_dir.name}-modules.zip").create(
            buffer.getvalue()
        )
        scratch_dir.remove_at_exit()
        spark.sparkContext.addPyFile(zip_path.uri)
        _shipped_to.add(spark.sparkContext)


def kept_by_worker[Source: Hashable, Made](
    build: Callable[[Source], Made], source: Source
) -> Made:
    """Return ``build(source)``, cached on the worker until a task finishes without using it."""
    cache_key = build, source
    if cache_key not in _built:
        _built[cache_key] = build(source)
    _in_use.add(cache_key)
    return _built[cache_key]


def with_memory_cleanup[Result](results: Iterable[Result]) -> Iterator[Result]:
    """Yield a task's results, then free unused cache entries and Arrow memory for worker reuse."""
    yield from results
    if unused_keys := _built.keys() - _in_use:
        for cache_key in unused_keys:
            del _built[cache_key]
        gc.collect()
    _in_use.clear()
    pa.default_memory_pool().release_unused()


def iter_slices(column: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split a string, binary or list column into row slices of about ``size`` bytes or elements."""
    is_list = pa.types.is_nested(column.type)
    lengths = pc.list_value_length(column) if is_list else pc.binary_length(column)
    starts = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
    return (
        slice(start, stop)
        for start, stop in pairwise(run_offsets(starts // size).tolist())
    )


def computed(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    column: Column,
    result_type: str,
    size: int = SLICE_SIZE,
) -> Column:
    """Apply an element-wise ``function`` to slices of ``column`` as an Arrow UDF."""
    ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_to_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            array[row_slice]
            for array in arrays
            for row_slice in iter_slices(array, size)
        )
        return with_memory_cleanup(function(chunk).cast(arrow_type) for chunk in chunks)

    return F.arrow_udf(apply_to_slices, result_type)(column)


def _make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    ship_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(dict(columns)).cast(arrow_schema)


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each partition's batches, emitting one batch per column mapping."""
    to_batch = _make_batch_builder(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: with_memory_cleanup(map(to_batch, function(batches))), schema
    )


def map_slices(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``function`` to each slice of rows, using the ``by`` column to size the slices."""

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            function(batch[row_slice])
            for batch in batches
            for row_slice in iter_slices(batch[by], size)
        )

    return map_partitions(df, apply_to_slices, schema)


def map_groups(
    df: DataFrame, key: str, function: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``function`` to each group. Group sizes must be bounded."""
    to_batch = _make_batch_builder(df.sparkSession, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(to_batch(function(group))), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    function: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each cogroup with rows on both sides. Group sizes must be bounded."""
    to_batch = _make_batch_builder(left.sparkSession, schema)
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def apply_if_matched(left_group, right_group):
        return (
            pa.table(to_batch(function(left_group, right_group)))
            if len(left_group) and len(right_group)
            else empty_table
        )

    # Alias one side's columns to avoid ambiguous attributes when both sides share a source table.
    right = right.select(*(F.col(name).alias(name) for name in right.columns))
    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(apply_if_matched, schema)
    )
