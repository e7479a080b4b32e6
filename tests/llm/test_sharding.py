"""Tests for sharding: row order against a Python reference, stratification and output files."""

from __future__ import annotations

import json
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
import xxhash

from ebbtide.llm.queries import stratified_shards
from ebbtide.llm.sharding import ShardingConfig, assign_shards, write_shards
from ebbtide.operators.frames import create_local_df
from tests.llm.corpora import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset, session_settings

SCHEMA = "doc_id long, text string, source string"


def make_skewed_corpus(num_rows):
    """Build rows where half share one source, a third share one text, and some sources occur once."""
    rng = random.Random(4)
    sources = ["hot"] * 10 + ["warm"] * 5 + ["", None, None, "null", "rare"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 40_000),
        *["a copy"] * (num_rows // 3),
    ]
    texts += [generate_text(rng, 20) for _ in range(num_rows - len(texts))]
    row_sources = [
        rng.choice(sources) if i % 100 else f"single {i}" for i in range(num_rows)
    ]
    return list(zip(range(-5, 7 * num_rows, 7), texts, row_sources))


def compute_seeded_hash(seed, content):
    return xxhash.xxh64_intdigest(
        content, xxhash.xxh64_intdigest(seed.to_bytes(8, "little"), 42)
    )


def compute_expected_shards(rows, config):
    strata, sort_keys = defaultdict(list), []
    for doc_id, _, source in rows:
        id_hash = compute_seeded_hash(
            config.seed, doc_id.to_bytes(8, "little", signed=True)
        )
        strata[json.dumps([source])].append(
            (id_hash - 2**64 * (id_hash >= 2**63), doc_id)
        )
    for stratum, members in strata.items():
        phase = (compute_seeded_hash(config.seed, stratum.encode()) >> 11) / 2**53
        ranked = enumerate(sorted(members))
        sort_keys += [
            ((rank + phase) / len(members), *member) for rank, member in ranked
        ]
    shard_sizes = Counter()
    for position, (*_, doc_id) in enumerate(sorted(sort_keys)):
        shard = position * config.shards // len(sort_keys)
        yield doc_id, shard, shard_sizes[shard]
        shard_sizes[shard] += 1


def assert_shards_balanced(assignments, source_by_id, num_shards):
    """Assert that shard sizes differ by at most one and each source is split evenly, up to rounding."""
    shard_sizes = Counter(shard for _, shard, _ in assignments)
    assert (
        max(shard_sizes.values())
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )
    expected_slots = [
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    ]
    assert to_multiset(row[1:] for row in assignments) == to_multiset(expected_slots)
    source_shard_counts = Counter(
        (source_by_id[doc_id], shard) for doc_id, shard, _ in assignments
    )
    source_totals = Counter(source_by_id.values())
    for source, total in source_totals.items():
        tolerance = 2 + len(source_totals) * total / len(assignments)
        assert all(
            abs(source_shard_counts[source, shard] - total / num_shards) <= tolerance
            for shard in range(num_shards)
        )


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["small", "as-if-large"]
)
def test_write_shards_preserves_rows_in_interleaved_order(spark, tmp_path, settings):
    rows = make_skewed_corpus(603)
    config = ShardingConfig(shards=4, seed=9, file_bytes=30_000)
    edge_case_rows = [
        (None, "no id", "hot"),
        rows[20],
        (rows[30][0], "not the least text", "warm"),
    ]
    conflicting_columns = ["slot", "shard", "draw", "stratum", "row", "file", "place"]
    documents_df = add_conflicting_columns(
        create_local_df(spark, rows + edge_case_rows, SCHEMA), conflicting_columns
    ).repartition(5)
    with session_settings(spark, settings):
        written_df = write_shards(documents_df, config, str(tmp_path / "out"))

    expected = list(compute_expected_shards(rows, config))
    assert_shards_balanced(expected, {doc_id: source for doc_id, _, source in rows}, 4)
    assert to_multiset(written_df.select("doc_id", "shard", "slot")) == to_multiset(
        expected
    )
    assert to_multiset(written_df.drop("shard", "slot")) == to_multiset(
        (*row, *["extra"] * 6) for row in rows
    )
    for shard in range(4):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for path in files
            for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))


def test_assignment_depends_on_seed_and_allows_empty_shards(spark):
    rows = make_skewed_corpus(60)
    config = ShardingConfig(shards=100)
    documents_df = create_local_df(spark, rows, SCHEMA)
    seed0_df, seed1_df = (
        assign_shards(documents_df, replace(config, seed=seed)) for seed in (0, 1)
    )
    assert (
        to_multiset(seed0_df)
        == to_multiset(compute_expected_shards(rows, config))
        != to_multiset(seed1_df)
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    written_df = write_shards(
        create_local_df(spark, [], SCHEMA), ShardingConfig(3), str(tmp_path / "out")
    )
    assert written_df.isEmpty() and written_df.columns == [
        "doc_id",
        "text",
        "source",
        "slot",
        "shard",
    ]
    with pytest.raises(ValueError, match="1 or more"):
        ShardingConfig(0)


def test_sample_data_round_trips_through_balanced_shards(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    result_df = stratified_shards(spark, sample_dir)
    content_by_id = {row["doc_id"]: (row["text"] or "").encode() for row in documents}
    expected = (
        (doc_id, len(content) + 1, zlib.crc32(content), "rows")
        for doc_id, content in content_by_id.items()
    )
    assert to_multiset(
        result_df.select("doc_id", "size", "text_crc32", "law")
    ) == to_multiset(expected)
    source_by_id = {row["doc_id"]: row["source"] for row in documents}
    assert_shards_balanced(
        result_df.select("doc_id", "shard", "slot").collect(), source_by_id, 8
    )
    rows = [(doc_id, None, source) for doc_id, source in source_by_id.items()]
    config = ShardingConfig(8, seed=2025)
    assert to_multiset(result_df.select("doc_id", "shard", "slot")) == to_multiset(
        compute_expected_shards(rows, config)
    )
