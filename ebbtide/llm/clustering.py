"""Lloyd's k-means in integer arithmetic, with the nearest centroid found by pairwise comparison.

The points equidistant from two centroids form a bisecting hyperplane, and the side a vector lies on
determines the nearer centroid. The normal and threshold of each hyperplane are precomputed once per
round. Centroid 0 is compared with 1, the nearer of the two with 2, and so on: k - 1 sign tests find
the nearest centroid, and only its distance is computed.

There is no rounding error after quantisation, so the result is independent of partitioning. Each
round scans the vectors once and shuffles only k partial sums per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.expressions import aliased_columns
from ebbtide.llm.batches import Columns, map_partitions, iter_slices
from ebbtide.llm.corpus import deduplicate_by_id, in_steps
from ebbtide.operators.frames import create_local_df
from ebbtide.sources.scratch import pin

# Vector components processed per chunk, sized to fit in the CPU cache.
STEP_COMPONENTS = 2**16
# Cache limit for normals, in components (64 MB). The rest are recomputed for every chunk.
KEPT_COMPONENTS = 2**23

CLUSTERS = "cluster int, centroid array<long>, vectors long, cluster_inertia long, inertia long"


@dataclass(frozen=True)
class KMeansConfig:
    """Parameters for k-means clustering.

    Only vectors with exactly ``dimensions`` components are clustered, with each component ``x``
    quantised to ``floor(scale * x)``. The initial centroids are the ``k`` vectors with the smallest
    SHA-256 of ``<seed>:<vec_id>``, numbered in that order.
    """

    k: int
    dimensions: int
    rounds: int = 5
    scale: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.k, self.dimensions, self.scale) < 1 or self.rounds < 0:
            raise ValueError(
                "k, dimensions and scale must be 1 or more, and rounds 0 or more"
            )

    @property
    def largest_component(self) -> int:
        """The largest magnitude for which distances and sign tests cannot overflow int64."""
        return isqrt((2**63 - 1) // (4 * self.dimensions))


class ClusteringResult(NamedTuple):
    """Cluster assignments and per-cluster statistics.

    ``members`` has the ``vec_id``, ``cluster`` and squared ``distance`` of every vector.
    ``clusters`` has at most k rows with the ``CLUSTERS`` schema, including empty clusters. Inertia
    is the sum of squared distances, reported per cluster and overall.
    """

    members: DataFrame
    clusters: DataFrame


class NearestCentroidFinder:
    """Finds each vector's nearest centroid, breaking ties by the lowest index."""

    def __init__(self, centroids: np.ndarray) -> None:
        self._centroids = centroids
        self._norms = np.einsum("ij,ij->i", centroids, centroids)
        num_cached = min(
            isqrt(2 * KEPT_COMPONENTS // centroids.shape[1]), len(centroids)
        )
        self._kept = [self._bisectors(candidate) for candidate in range(num_cached)]

    def _bisectors(self, candidate: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the normals and thresholds separating ``candidate`` from each earlier centroid.

        The candidate is nearer to x if normal . x > threshold.
        """
        normals = 2 * (self._centroids[candidate] - self._centroids[:candidate])
        return normals, self._norms[candidate] - self._norms[:candidate]

    def winners(self, vectors: np.ndarray) -> np.ndarray:
        nearest = np.zeros(len(vectors), np.intp)
        for candidate in range(1, len(self._centroids)):
            is_cached = candidate < len(self._kept)
            normals, thresholds = (
                self._kept[candidate] if is_cached else self._bisectors(candidate)
            )
            is_nearer = (
                np.einsum("ij,ij->i", vectors, normals[nearest]) > thresholds[nearest]
            )
            nearest[is_nearer] = candidate
        return nearest

    def distances(self, vectors: np.ndarray, assignments: np.ndarray) -> np.ndarray:
        residuals = vectors - self._centroids[assignments]
        return np.einsum("ij,ij->i", residuals, residuals)


def _iter_vector_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for chunk in (
            batch[part] for part in iter_slices(batch["vector"], STEP_COMPONENTS)
        ):
            yield chunk, chunk["vector"].flatten().to_numpy().astype(np.int64).reshape(
                len(chunk), -1
            )


def _sum_clusters(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    finder = NearestCentroidFinder(centroids)
    sums = np.zeros_like(centroids)
    sizes = np.zeros(len(centroids), np.int64)
    for _, vectors in _iter_vector_chunks(batches):
        assignments = finder.winners(vectors)
        np.add.at(sums, assignments, vectors)
        sizes += np.bincount(assignments, minlength=len(sizes))
    cells = np.flatnonzero(counts := np.repeat(sizes, sums.shape[1]))
    yield {"cell": cells, "total": sums.ravel()[cells], "vectors": counts[cells]}


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the centroids after one round. Centroids of empty clusters are unchanged."""
    schema = "cell long, total long, vectors long"
    partial_sums = map_partitions(
        vectors.select("vector"), partial(_sum_clusters, centroids), schema
    )
    sums = partial_sums.groupBy("cell").sum("total", "vectors").toArrow()
    cells, totals, sizes = (column.to_numpy() for column in sums.columns)
    updated = centroids.copy()
    updated.flat[cells] = totals // sizes
    return updated


def _assign_batches(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    finder = NearestCentroidFinder(centroids)
    for chunk, vectors in _iter_vector_chunks(batches):
        assignments = finder.winners(vectors)
        distances = finder.distances(vectors, assignments)
        yield {"vec_id": chunk["vec_id"], "cluster": assignments, "distance": distances}


def _assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    schema = "vec_id long, cluster int, distance long"
    return map_partitions(vectors, partial(_assign_batches, centroids), schema)


def _quantise_embeddings(embeddings: DataFrame, config: KMeansConfig) -> DataFrame:
    vectors = embeddings.selectExpr(
        "BIGINT(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS embedding"
    )
    is_finite = "forall(embedding, x -> abs(x) < DOUBLE('infinity'))"
    valid_vectors = vectors.filter(
        f"size(embedding) = {config.dimensions} AND {is_finite}"
    )
    quantise_expr = f"""IF(abs({config.scale} * x) <= {config.largest_component},
        INT(floor({config.scale} * x)),
        raise_error('distances from vector ' || vec_id || ' may not fit in 64 bits'))"""
    return deduplicate_by_id(valid_vectors, "vec_id", "embedding").selectExpr(
        "vec_id", f"transform(embedding, x -> {quantise_expr}) AS vector"
    )


def _initial_centroids(vectors: DataFrame, config: KMeansConfig) -> np.ndarray:
    sort_key = F.expr(f"sha2('{config.seed}:' || STRING(vec_id), 256)")
    ids = [
        row.vec_id for row in vectors.select("vec_id").orderBy(sort_key).take(config.k)
    ]
    vectors_by_id = dict(vectors.filter(F.col("vec_id").isin(ids)).collect())
    return np.array([vectors_by_id[vec_id] for vec_id in ids], np.int64).reshape(
        -1, config.dimensions
    )


def _summarise_clusters(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    stats_df = members.groupBy("cluster").agg(
        *aliased_columns(vectors="count(*)", inertia="sum(distance)")
    )
    stats = {
        cluster: (count, inertia) for cluster, count, inertia in stats_df.collect()
    }
    total_inertia = sum(inertia for _, inertia in stats.values())
    indexed = enumerate(centroids.tolist())
    rows = (
        (cluster, centroid, *stats.get(cluster, (0, 0)), total_inertia)
        for cluster, centroid in indexed
    )
    return create_local_df(members.sparkSession, rows, CLUSTERS)


def cluster_embeddings(embeddings: DataFrame, config: KMeansConfig) -> ClusteringResult:
    """Run k-means on a DataFrame of ``vec_id`` and ``embedding``.

    Each round assigns every vector to its nearest centroid and updates each centroid to the mean of
    its vectors, rounded down. Vectors are reassigned after the last round.

    Rows with a null id are dropped, as are vectors that are null, have the wrong length, or contain
    a null or non-finite component. Rows are deduplicated by id, keeping the smallest vector; equal
    vectors with different ids all count. Ties go to the lowest cluster id, so the second of two
    equal centroids gets no vectors. With fewer than k vectors there are as many clusters as
    vectors, and empty input gives empty results. Other columns are ignored. Distances that could
    overflow 64 bits raise an error; use a smaller scale in that case.
    """
    with in_steps(embeddings.sparkSession) as pin_result:
        vectors = pin(_quantise_embeddings(embeddings, config))
        centroids = _initial_centroids(vectors, config)
        for _ in range(config.rounds):
            previous, centroids = centroids, _update_centroids(vectors, centroids)
            if np.array_equal(previous, centroids):
                break
        members = pin_result(_assign_clusters(vectors, centroids))
        return ClusteringResult(members, _summarise_clusters(members, centroids))


def assign_embeddings(
    embeddings: DataFrame, clusters: DataFrame, config: KMeansConfig
) -> ClusteringResult:
    """Assign new vectors to the ``clusters`` fitted with ``config``, in a single pass.

    Centroids are not updated. Counts and inertia cover only the new vectors, so they can be
    compared with the earlier statistics to detect data drift.

    Invalid vectors, ties, duplicates, extra columns and empty input are handled as in
    ``cluster_embeddings``. Raises ``ValueError`` if the clusters are not numbered consecutively
    from 0 or do not match the config.
    """
    cluster_rows = sorted(clusters.select("cluster", "centroid").take(config.k + 1))
    shapes = [(cluster, len(centroid)) for cluster, centroid in cluster_rows]
    if (
        not cluster_rows
        or shapes
        != list(enumerate([config.dimensions] * config.k))[: len(cluster_rows)]
    ):
        raise ValueError(
            "expected clusters 0, 1, ... of the method's number and dimensions"
        )
    centroids = np.array([row.centroid for row in cluster_rows], np.int64)
    with in_steps(embeddings.sparkSession) as pin_result:
        members = pin_result(
            _assign_clusters(_quantise_embeddings(embeddings, config), centroids)
        )
        return ClusteringResult(members, _summarise_clusters(members, centroids))
