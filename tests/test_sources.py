"""Tests for table sources, the versioned table store, and its history tables."""

from __future__ import annotations

from contextlib import ExitStack
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from ebbtide import CORE_POLICY, CatalogTables, FolderTables
from ebbtide.concurrency import map_concurrently
from ebbtide.jobs.statistics import gather_statistics
from ebbtide.jobs.transcripts import LATEST, export_run_log
from ebbtide.operators.frames import create_local_df
from ebbtide.operators.run_timeline import replay_run
from ebbtide.operators.sizing import component_sizes
from ebbtide.operators.statistics import get_latest_profiles, find_stale_profiles
from ebbtide.session import held_settings
from ebbtide.sources import keyed_table
from ebbtide.sources.files import HadoopPath
from ebbtide.sources.footprint import footprints
from ebbtide.sources.keyed_table import KeyedTable
from ebbtide.sources.run_log import LOG_SCHEMA, LogWriteResult, RunLog
from ebbtide.sources.scratch import pin, get_shared_folder, temporary_pins
from ebbtide.sources.snapshot_history import SizeSnapshot
from ebbtide.sources.store import TableStore, TableVersion, VersionConflictError
from ebbtide.sources.tables import load_tables
from tests.support import assert_same_rows, to_multiset, list_data_files


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(HadoopPath(spark, str(tmp_path / "a store")))


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_folder_source_lists_only_existing_tables(spark, tmp_path, file_format):
    spark.range(0, 3, 1, 1).write.save(
        str(tmp_path / f"here.{file_format}"), file_format
    )
    source = FolderTables(spark, str(tmp_path), file_format)
    loaded = load_tables(spark, source, ["here", "elsewhere"])
    assert list(source) == list(loaded) == ["here"]
    (part_file,) = tmp_path.glob("*/part-*")
    assert footprints(loaded) == {"here": (3, 1, part_file.stat().st_size)}


def test_catalog_source_lists_only_existing_tables(spark, tmp_path):
    spark.sql(f"CREATE DATABASE listed LOCATION '{tmp_path}'")
    df = spark.range(0, 4, 1, 1).selectExpr("id", "id % 2 AS half")
    df.write.partitionBy("half").saveAsTable("listed.here")
    source = CatalogTables(spark, "listed")
    assert list(source) == ["here"] and "elsewhere" not in source
    size = sum(path.stat().st_size for path in list_data_files(tmp_path))
    assert footprints({**source, "made": df}) == {
        "here": (4, 2, size),
        "made": (4, 0, 0),
    }


def test_staged_rows_are_invisible_until_published_and_conflicting_publish_fails(
    spark, store
):
    base = store.current("t")
    staged = store.stage(base, spark.range(2))
    conflicting = store.stage(base, spark.range(5))
    assert "t" not in store and store.remove_superseded() == []
    store.publish(staged)
    with pytest.raises(VersionConflictError):
        store.publish(conflicting)
    assert [entry.folder for entry in store.remove_superseded()] == list(
        conflicting.folders
    )
    assert store["t"].count() == 2


def test_current_returns_latest_published_version(store):
    for number in range(1, 19):
        store.publish(TableVersion("t", number))
        assert store.current("t").number == number


def test_upsert_keeps_latest_rows_per_key_across_compactions(spark, store, monkeypatch):
    monkeypatch.setattr(keyed_table, "MERGED_AT_ONCE", 3)
    table = KeyedTable(store, "t", ["key"], clustered_by=["value"])
    batches = [
        [(key // 2, "old") for key in range(60)],
        [(3, "new"), (4, "open")],
        [],
        [(5, "new"), (5, "new")],
        [(3, "newer"), (5, "newer")],
        [(3, "newest")],
        [(key, "many") for key in range(25, 90)],
        [(3, "last")],
    ]
    expected, folders = [], []
    for batch_id, rows in enumerate(batches):
        table.upsert(
            create_local_df(spark, rows, "key long, value string"), delivery=batch_id
        )
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert to_multiset(table.read()) == to_multiset(expected)
        folders.append(table.current().folders)

    assert list(map(len, folders)) == [1, 2, 2, 3, 2, 3, 1, 2]
    assert folders[0][0] == folders[5][0] != folders[6][0]
    keys_df = spark.range(2, 6).toDF("key")
    assert to_multiset(table.matching(keys_df)) == to_multiset(
        row for row in expected if 2 <= row[0] < 6
    )
    assert table.current().notes["delivery"] == 7
    assert store.remove_superseded() and store.leftovers() == []


def test_write_amplification_is_stable_when_table_grows_tenfold(spark, store):
    def measure_bytes_per_row(table_size, batch_size):
        def make_df(start, stop):
            return spark.range(start, stop, 1, 1).selectExpr(
                "md5(STRING(id)) AS key", "id"
            )

        table = KeyedTable(store, f"{table_size}-{batch_size}", ["key"])
        table.upsert(make_df(0, table_size), table_size)
        bytes_before, (base_folder,) = (
            store.root / table.name
        ).size_bytes(), table.current().folders
        for start in range(
            table_size // 2, table_size // 2 + 50 * batch_size, batch_size
        ):
            table.upsert(make_df(start, start + batch_size), batch_size)
        bytes_written = (store.root / table.name).size_bytes() - bytes_before
        return (
            bytes_written / (50 * batch_size),
            base_folder not in table.current().folders,
        )

    cases = [(20_000, 400), (200_000, 400), (200_000, 4_000)]
    costs, compacted = zip(
        *map_concurrently(
            spark, lambda case: measure_bytes_per_row(*case), cases
        ).values()
    )
    assert compacted == (True, False, True)
    assert max(costs[1:]) < 1.1 * costs[0]


def test_pin_writes_to_checkpoint_dir_and_temporary_files_are_removed(spark):
    with temporary_pins():
        (path,) = pin(spark.range(0, 3, 1, 1)).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in path
    assert not HadoopPath(spark, path).exists()


def test_setting_is_restored_when_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.cbo.enabled"
    first, second = (held_settings(spark, {conf_key: "true"}) for _ in range(2))
    with ExitStack() as stack:
        with first:
            stack.enter_context(second)
        assert spark.conf.get(conf_key) == "true"
    assert spark.conf.get(conf_key) == "false"


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def make_event(log_id, **changes):
    fields = {
        "log_id": log_id,
        "run_id": "R",
        "log_timestamp": datetime(2025, 1, 1),
        "module": "M",
    }
    fields |= {"operation": "DELETE", "status": "INFO", **changes}
    return [fields.get(name) for name in LOG_SCHEMA.names]


def test_log_rejects_invalid_events_and_deduplicates_valid_ones(spark, warehouse):
    log = warehouse.log
    events = [
        make_event(1, message="😀" * 4001),
        make_event(2),
        make_event(2),
        make_event(3, status="info"),
    ]
    events += [make_event(None), make_event(4, run_id=None), make_event(5, status=None)]
    assert log.append(create_local_df(spark, events, LOG_SCHEMA)) == LogWriteResult(
        True, 3, 4
    )
    files_before = list_data_files(log.folder)
    log.append(
        create_local_df(
            spark, [make_event(1, message="again"), make_event(6)], LOG_SCHEMA
        )
    )

    assert files_before < list_data_files(log.folder)
    expected = [(1, "😀" * 4000), (2, None), (6, None)]
    assert to_multiset(log.read().select("log_id", "message")) == to_multiset(expected)


def test_failed_log_append_warns_without_raising(spark, tmp_path, caplog):
    (tmp_path / "log").write_text("not a folder")
    log = RunLog(HadoopPath(spark, str(tmp_path / "log")))
    assert not log.append(create_local_df(spark, [make_event(1)], LOG_SCHEMA)).written
    assert "could not append" in caplog.text


def read_lines(folder: Path) -> list[str]:
    content = "".join(path.read_text("utf-8") for path in sorted(folder.glob("part-*")))
    return content.split("\n")[:-1]


def test_log_export_writes_header_and_ordered_lines_per_run(
    spark, awkward_dir, tmp_path
):
    log_df = FolderTables(spark, awkward_dir)["purge_log"]
    export_run_log(log_df, str(tmp_path / "all"))
    actual, run_id = [], None
    for line in read_lines(tmp_path / "all"):
        if line.startswith("Run "):
            run_id = line[4:36]
        else:
            actual.append((run_id, line))
    assert actual == [
        (row.run_id, row.line) for row in sorted(replay_run(log_df).collect())
    ]

    events = [make_event(1, run_id="A", operation="RUN_END"), make_event(2, run_id="B")]
    export_run_log(
        create_local_df(spark, events, LOG_SCHEMA), str(tmp_path / "one"), LATEST
    )
    assert read_lines(tmp_path / "one") == [
        "Run A: started 2025-01-01 00:00:00, finished 2025-01-01 00:00:00, 1 events",
        "[00:00:00] M               RUN_END         ",
    ]


def test_recording_same_phase_overwrites_snapshot(warehouse, tables):
    sizes = component_sizes(tables, CORE_POLICY)
    for _ in range(2):
        assert warehouse.snapshots.record(
            "RUN", CORE_POLICY, SizeSnapshot("BEFORE", sizes)
        )
    assert warehouse.snapshots.read().count() == 17
    assert warehouse.snapshots.has("RUN", "BEFORE") and not warehouse.snapshots.has(
        "RUN", "AFTER"
    )
    with pytest.raises(ValueError, match="phase"):
        SizeSnapshot("DURING", sizes)


def test_history_migration_is_idempotent_and_new_ids_do_not_collide(
    spark, warehouse, awkward_dir
):
    legacy_df = FolderTables(spark, awkward_dir)["space_snapshot"]
    history = warehouse.snapshots
    assert history.migrate(legacy_df, CORE_POLICY)
    files = list_data_files(warehouse.root)
    assert (
        not history.migrate(legacy_df, CORE_POLICY)
        and list_data_files(warehouse.root) == files
    )
    assert_same_rows(history.read().drop("module", "size_measure"), legacy_df)

    history.record("RUN", CORE_POLICY, SizeSnapshot("AFTER", {"payment": 1}))
    assert (
        history.read().select("snapshot_id").distinct().count() == legacy_df.count() + 1
    )


def test_gather_statistics_appends_history_and_skips_failed_tables(warehouse, caplog):
    may, july = date(2025, 5, 1), date(2025, 7, 1)
    assert gather_statistics(
        warehouse, ["spec_trt_log", "nowhere", "payment"], may
    ) == ["nowhere"]
    assert "could not profile nowhere" in caplog.text
    gather_statistics(warehouse, ["spec_trt_log"], july)

    history_df = warehouse.statistics.read()
    assert history_df.filter("column_name = 'dtlog'").count() == 2
    latest_df = get_latest_profiles(history_df, ["spec_trt_log", "payment", "nowhere"])
    stale_df = find_stale_profiles(latest_df, july).select(
        "qualified_name", "days_stale", "priority"
    )
    assert to_multiset(stale_df) == to_multiset(
        [("payment", 61, 1), ("nowhere", None, 2)]
    )
