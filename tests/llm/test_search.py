"""Tests for exact top-k vector search."""

from __future__ import annotations

import math
import random
import tracemalloc

import numpy as np
import pytest

from ebbtide.llm import queries, search
from ebbtide.llm.search import BlockIndex, top_matches
from ebbtide.operators.frames import create_local_df
from tests.llm.corpora import add_conflicting_columns
from tests.support import assert_matches_sql, to_multiset

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def test_nearest_embeddings_matches_sql(spark, sample_dir):
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries.NEAREST_EMBEDDINGS_SQL)


def test_ties_and_edge_case_vectors_match_brute_force(spark):
    rng = random.Random(0)
    valid_rows = [
        (vec_id, rng.choices([-1.0, -0.001, 0.0, 0.5], k=3))
        for vec_id in range(-20, 130)
    ]
    valid_rows += [
        (200, []),
        (201, [1.0]),
        (202, [0.5, 0.5, 0.5, 2.0]),
        (203, [1e6, 0.5, -1e6]),
    ]
    invalid_rows = [
        *enumerate([None, [1.0, None], [math.nan], [-math.inf]], 300),
        (None, [9.0]),
    ]
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in valid_rows
    }
    expected = []
    for query_id, query_vector in vectors.items():
        scores = {
            vec_id: sum(map(math.prod, zip(query_vector, vectors[vec_id])))
            for vec_id in vectors
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    df = add_conflicting_columns(
        create_local_df(
            spark, valid_rows + invalid_rows + valid_rows[:5], EMBEDDINGS_SCHEMA
        ),
        ["tile"],
    )
    result_df = top_matches(df, df, 5, block_size=4, shard_size=40, group_size=50)
    assert to_multiset(result_df) == to_multiset(expected)


def test_handles_fewer_than_k_vectors_and_empty_inputs(spark):
    df = create_local_df(spark, [(1, [1.0]), (2, [-2.0])], EMBEDDINGS_SCHEMA)
    result_df = top_matches(df, df.filter("vec_id = 1"), 5, scale=1, skip_own=False)
    assert to_multiset(result_df) == to_multiset([(1, 1, 1, 1), (1, 2, 2, -2)])
    assert top_matches(df.limit(0), df, 5).collect() == []
    assert top_matches(df, df.limit(0), 5).collect() == []


def test_prunes_most_blocks_when_vectors_are_clustered_by_id():
    rng = np.random.default_rng(0)
    centroids = np.repeat(rng.integers(-99, 99, (100, 16)), 32, axis=0)
    vectors = centroids + rng.integers(-5, 5, centroids.shape)
    index = BlockIndex(np.arange(3200), vectors, 32)
    query_vectors = vectors[::100]
    _, _, scores = index.search(query_vectors, 5)
    assert np.array_equal(
        scores.reshape(-1, 5), -np.sort(-query_vectors @ vectors.T)[:, :5]
    )
    assert index.blocks_scored < 0.05 * 100 * len(query_vectors)


def test_routes_queries_to_few_shards_when_vectors_are_clustered_by_id(
    spark, monkeypatch
):
    def visited_spy(shards, queries_df, visits_df, *args, original=search._visited):
        visit_counts.append(visits_df.count())
        return original(shards, queries_df, visits_df, *args)

    rng, visit_counts = np.random.default_rng(0), []
    centroids = np.repeat(rng.integers(-99, 99, (15, 32)), 100, axis=0)
    vectors = centroids + rng.integers(-5, 5, centroids.shape)
    df = create_local_df(
        spark, enumerate(vectors.astype(float).tolist()), EMBEDDINGS_SCHEMA
    )
    monkeypatch.setattr(search, "_visited", visited_spy)
    monkeypatch.setattr(search, "SHARDS_PER_BUNDLE", 8)
    result_df = top_matches(
        df, df.filter("vec_id % 25 = 0"), 5, 1, False, shard_size=50
    )

    expected_ids = np.argsort(-vectors[::25] @ vectors.T, kind="stable")[:, :5]
    assert [
        row.vec_id for row in sorted(result_df.collect())
    ] == expected_ids.ravel().tolist()
    assert sum(visit_counts) < 60 * 30 / 5


def test_raises_when_scores_could_overflow(spark):
    df = create_local_df(spark, [(1, [1e12]), (2, [1e12])], EMBEDDINGS_SCHEMA)
    with pytest.raises(Exception, match="may not fit in 64 bits"):
        top_matches(df, df, 1)


def test_peak_memory_is_bounded_for_many_high_dimensional_queries():
    rng = np.random.default_rng(1)
    vectors, query_vectors = (
        rng.integers(-9, 9, (size, 512)).astype("f4") for size in (64, 3000)
    )
    index = BlockIndex(np.arange(64), vectors, 32)
    excluded_ids = np.arange(3000) % 64
    tracemalloc.start()
    query_indices, ids, _ = index.search(query_vectors, 3, excluded_ids)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    scores = query_vectors @ vectors.T
    scores[np.arange(3000), excluded_ids] = -np.inf
    assert np.array_equal(query_indices, np.repeat(np.arange(3000), 3))
    assert np.array_equal(ids.reshape(-1, 3), np.argsort(-scores, kind="stable")[:, :3])
    assert peak_bytes < 16 * 2**20
