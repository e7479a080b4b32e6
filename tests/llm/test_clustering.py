"""Test k-means clustering against a pure Python implementation of Lloyd's algorithm."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from ebbtide.llm import clustering
from ebbtide.llm.clustering import (
    KMeansConfig,
    NearestCentroidFinder,
    assign_embeddings,
    cluster_embeddings,
)
from ebbtide.llm.queries import embedding_clusters
from ebbtide.operators.frames import create_local_df
from tests.llm.corpora import add_conflicting_columns
from tests.support import to_multiset

SCHEMA = "vec_id long, embedding array<double>"


def sha256(content):
    return hashlib.sha256(content.encode()).hexdigest()


def find_nearest_centroid(vector, centroids):
    distances = [
        sum((x - c) ** 2 for x, c in zip(vector, centroid, strict=True))
        for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def run_reference_kmeans(embeddings, config):
    vectors = {
        vec_id: [math.floor(config.scale * x) for x in embedding]
        for vec_id, embedding in embeddings
    }
    shuffled_ids = sorted(vectors, key=lambda vec_id: sha256(f"{config.seed}:{vec_id}"))
    centroids = [vectors[vec_id] for vec_id in shuffled_ids[: config.k]]
    for _ in range(config.rounds):
        groups = [[] for _ in centroids]
        for vector in vectors.values():
            groups[find_nearest_centroid(vector, centroids)[0]].append(vector)
        means = ([sum(axis) // len(group) for axis in zip(*group)] for group in groups)
        centroids = [mean or previous for mean, previous in zip(means, centroids)]
    return [
        (vec_id, *find_nearest_centroid(vector, centroids))
        for vec_id, vector in vectors.items()
    ], centroids


POINTS_STRATEGY = st.lists(
    st.tuples(*[st.integers(-2, 2)] * 3), min_size=1, max_size=12
)


@given(POINTS_STRATEGY, POINTS_STRATEGY)
def test_finds_nearest_centroid_and_breaks_ties_by_index(vectors, centroids):
    finder = NearestCentroidFinder(np.array(centroids))
    vector_array = np.array(vectors)
    labels = finder.winners(vector_array)
    actual = zip(labels.tolist(), finder.distances(vector_array, labels).tolist())
    assert list(actual) == [
        find_nearest_centroid(vector, centroids) for vector in vectors
    ]


def test_uncached_bisectors_are_exact_at_component_limit(monkeypatch):
    monkeypatch.setattr(clustering, "KEPT_COMPONENTS", 40)
    rng = random.Random(1)
    limit = KMeansConfig(k=1, dimensions=4).largest_component
    corners = [rng.choices([-limit, limit - 1, limit], k=4) for _ in range(60)]
    finder = NearestCentroidFinder(np.array(corners[:20]))
    labels = finder.winners(np.array(corners))
    actual = zip(labels.tolist(), finder.distances(np.array(corners), labels).tolist())
    assert list(actual) == [
        find_nearest_centroid(corner, corners[:20]) for corner in corners
    ]


@pytest.mark.parametrize(("k", "rounds"), [(7, 4), (3, 0), (500, 1)])
def test_drops_invalid_vectors_and_matches_brute_force(spark, k, rounds):
    rng = random.Random(2)
    config = KMeansConfig(k, dimensions=3, rounds=rounds, scale=4, seed=5)
    valid_rows = [
        (vec_id, [rng.uniform(-1, 1) for _ in range(3)]) for vec_id in range(-20, 80)
    ]
    valid_rows += [(vec_id, [0.5, -0.5, -0.01]) for vec_id in range(100, 150)]
    invalid_vectors = [None, [], [1.0], [0.0] * 4, [0.0, None, 0.0]]
    invalid_vectors += [[0.0, 0.0, value] for value in (math.nan, math.inf, -math.inf)]
    invalid_rows = [
        *enumerate(invalid_vectors, 200),
        (None, [0.0] * 3),
        valid_rows[0],
        (100, [0.9, 0.9, 0.9]),
    ]
    embeddings_df = add_conflicting_columns(
        create_local_df(spark, valid_rows + invalid_rows, SCHEMA),
        ["vector", "cluster", "distance"],
    )
    members_df, clusters_df = cluster_embeddings(embeddings_df.repartition(5), config)

    expected, centroids = run_reference_kmeans(valid_rows, config)
    assert to_multiset(members_df) == to_multiset(expected)
    cluster_rows = sorted(clusters_df.collect())
    assert [row.centroid for row in cluster_rows] == centroids
    for row in cluster_rows:
        distances = [
            distance for _, cluster, distance in expected if cluster == row.cluster
        ]
        assert (row.vectors, row.cluster_inertia) == (len(distances), sum(distances))
        assert row.inertia == sum(distance for *_, distance in expected)


def test_assigns_new_vectors_to_nearest_existing_centroid(spark):
    rng = random.Random(3)
    config = KMeansConfig(5, dimensions=2, rounds=2, scale=1)
    points = [
        (vec_id, [float(rng.randint(-4, 4)) for _ in range(2)]) for vec_id in range(160)
    ]
    clusters_df = cluster_embeddings(
        create_local_df(spark, points[:60], SCHEMA), config
    ).clusters
    invalid_rows = [(900, None), (901, [math.nan, 0.0]), (None, [0.0, 0.0]), points[-1]]
    new_vectors_df = add_conflicting_columns(
        create_local_df(spark, points[60:] + invalid_rows, SCHEMA),
        ["cluster", "vector"],
    )
    members_df, cluster_stats_df = assign_embeddings(
        new_vectors_df, clusters_df, config
    )

    centroids = run_reference_kmeans(points[:60], config)[1]
    expected = [
        (vec_id, *find_nearest_centroid(vector, centroids))
        for vec_id, vector in points[60:]
    ]
    assert to_multiset(members_df) == to_multiset(expected)
    assert [row.centroid for row in sorted(cluster_stats_df.collect())] == centroids
    assert cluster_stats_df.first().inertia == sum(
        distance for *_, distance in expected
    )
    assert assign_embeddings(
        new_vectors_df.limit(0), clusters_df, config
    ).members.isEmpty()
    for invalid_clusters_df in (
        clusters_df.limit(0),
        clusters_df.filter("cluster <> 1"),
        clusters_df.union(clusters_df),
    ):
        with pytest.raises(ValueError, match="expected clusters"):
            assign_embeddings(new_vectors_df, invalid_clusters_df, config)


def test_empty_table_has_no_clusters(spark):
    members_df, clusters_df = cluster_embeddings(
        create_local_df(spark, [], SCHEMA), KMeansConfig(4, 2)
    )
    assert members_df.columns == ["vec_id", "cluster", "distance"]
    assert members_df.isEmpty() and clusters_df.isEmpty()
    with pytest.raises(ValueError, match="1 or more"):
        KMeansConfig(0, 2)


def test_rejects_vectors_whose_distances_could_overflow(spark):
    with pytest.raises(PySparkException, match="vector 7 may not fit"):
        cluster_embeddings(
            create_local_df(spark, [(7, [1e30, 0.0])], SCHEMA), KMeansConfig(1, 2)
        )


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    members, centroids = run_reference_kmeans(
        zip(table["vec_id"], table["embedding"]), KMeansConfig(40, 64, seed=2)
    )
    inertias = [
        sum(distance for _, label, distance in members if label == cluster)
        for cluster in range(40)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in members
    ]
    assert to_multiset(embedding_clusters(spark, sample_dir)) == to_multiset(expected)
