"""Move rows between tables: write them in splits, check for data loss, and publish atomically."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict
from threading import BoundedSemaphore

from pyspark.sql import DataFrame

from ebbtide.concurrency import map_concurrently
from ebbtide.operators.expiry import ExpirySplit
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.integrity import fingerprints
from ebbtide.sources.files import HadoopPath
from ebbtide.sources.store import TableStore, TableVersion
from ebbtide.sources.warehouse import Warehouse

# Each split holds a broadcast while being written, so limit concurrency across all tables and jobs.
MAX_CONCURRENT_SPLIT_WRITES = 12
_split_write_semaphore = BoundedSemaphore(MAX_CONCURRENT_SPLIT_WRITES)


class VerificationError(RuntimeError):
    """Rewritten tables failed verification and were not published."""


def write_splits_concurrently[Result](
    store: TableStore,
    splits: Sequence[ExpirySplit],
    write: Callable[[ExpirySplit], Result],
) -> list[Result]:
    """Write a table's splits concurrently, up to the shared concurrency limit."""

    def write_split(index: int) -> Result:
        with _split_write_semaphore:
            return write(splits[index])

    return list(map_concurrently(store.spark, write_split, range(len(splits))).values())


def merge_versions(versions: Sequence[TableVersion]) -> TableVersion:
    """Merge versions staged on the same base into one version containing all their folders."""
    return versions[0].including(
        folder for version in versions[1:] for folder in version.folders
    )


def stage_shares(
    store: TableStore,
    base: TableVersion,
    splits: Sequence[ExpirySplit],
    rows: Callable[[ExpirySplit], DataFrame],
) -> TableVersion:
    """Apply ``rows`` to each split and stage the results as the next version after ``base``."""
    return merge_versions(
        write_splits_concurrently(
            store, splits, lambda split: store.stage(base, rows(split))
        )
    )


def require_same_rows(
    sources: Mapping[str, DataFrame], outputs: Mapping[str, Sequence[DataFrame]]
) -> None:
    """Raise ``VerificationError`` unless the union of each table's outputs matches its source."""
    dfs = {f"whole {name}": df for name, df in sources.items()}
    dfs |= {f"parts {name}": union_by_name(outputs[name]) for name in sources}
    checksums = {name: values for name, *values in fingerprints(dfs).collect()}
    if mismatched := [
        name
        for name in sources
        if checksums[f"whole {name}"] != checksums[f"parts {name}"]
    ]:
        raise VerificationError(
            f"rows of {', '.join(mismatched)} were lost or changed on the way"
        )


def _records(warehouse: Warehouse) -> HadoopPath:
    return warehouse.records / "moves"


def publish_atomically(
    warehouse: Warehouse, run_id: str, versions: Iterable[TableVersion]
) -> None:
    """Publish versions in order. They become visible together when the last one is published.

    A manifest is written first so that ``finish_move`` can resume after an interruption.
    """
    versions = list(versions)
    for version in versions:
        warehouse.store.require_publishable(version)
    version_numbers = {version.table: version.number for version in versions}
    manifest = [
        asdict(v.noting(run_id=run_id, published_with=version_numbers))
        for v in versions
    ]
    if manifest:
        (_records(warehouse) / f"{run_id}.json").create_json(manifest)
        finish_move(warehouse, run_id)


def _load_recorded_versions(warehouse: Warehouse, run_id: str) -> list[TableVersion]:
    return list(
        map(
            TableVersion.from_dict, (_records(warehouse) / f"{run_id}.json").read_json()
        )
    )


def finish_move(warehouse: Warehouse, run_id: str) -> None:
    """Publish any versions in the run's manifest that are not yet published."""
    for version in _load_recorded_versions(warehouse, run_id):
        warehouse.store.commit(version)


def unfinished_moves(warehouse: Warehouse) -> list[str]:
    """Return the ids of runs that were interrupted before publishing the last table of a move."""
    run_ids = (name.removesuffix(".json") for name in _records(warehouse).names())
    last_versions = {
        run_id: _load_recorded_versions(warehouse, run_id)[-1] for run_id in run_ids
    }
    is_published = warehouse.store.replacement
    return [
        run_id
        for run_id, version in last_versions.items()
        if not is_published(version.table, version.number)
    ]
