"""Working space in the folder that the cluster shares, named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ebbtide.sources.files import HadoopPath, OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = Lock()
_temp_checkpoint_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "temporary_pins", default=None
)


def get_shared_folder(spark: SparkSession) -> HadoopPath:
    """Return the folder shared by all executors. Only local mode falls back to a temp folder."""
    sc = spark.sparkContext
    with _shared_folder_lock:
        checkpoint_dir = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="ebbtide-"))
            checkpoint_dir = sc.getCheckpointDir()
    return HadoopPath(spark, checkpoint_dir)


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a new subfolder of the shared folder."""
    return get_shared_folder(spark).fresh_folder(f"{prefix}-")


def pin(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Checkpoint ``rows`` to a shared Parquet table that lasts until the application exits.

    This truncates the lineage, survives executor loss, and gives the planner an accurate size.
    Unlike a native Spark checkpoint, it supports column and partition pruning and can be read by
    another session.
    """
    spark = spark or rows.sparkSession
    folder = create_scratch_folder(spark, "pinned")
    if (temp_folders := _temp_checkpoint_folders.get()) is not None:
        temp_folders.append(folder)
    rows.write.parquet(folder.uri, partitionBy=partition_by)
    if temp_folders is None:
        folder.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(folder.uri)


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` with ``pin`` and count them during the write."""
    observation = Observation()
    return pin(
        rows.observe(observation, F.count("*").alias("rows"))
    ), observation.get.get("rows", 0)


@contextmanager
def temporary_pins() -> Iterator[None]:
    """Delete the block's ``pin`` checkpoints when it ends, rather than at application exit."""
    folders: list[OwnedFolder] = []
    token = _temp_checkpoint_folders.set(folders)
    try:
        yield
    finally:
        _temp_checkpoint_folders.reset(token)
        for folder in folders:
            folder.remove()
