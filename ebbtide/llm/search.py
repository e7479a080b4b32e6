"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Vectors are quantised to integers, range-partitioned by id into shards, and split into blocks. The
per-dimension minima and maxima give an upper bound on the score of any vector in a block or shard.
Within a shard, each query scans blocks in descending order of upper bound, and stops when the next
bound is below its k-th best score.

Shards are pruned in the same way: a query searches the shard with the highest upper bound first,
and is then routed only to shards whose bound is at least the k-th best score found there.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.expressions import aliased_columns
from ebbtide.llm.arrays import flatten_lists
from ebbtide.llm.batches import Columns, map_groups, map_cogroups
from ebbtide.llm.corpus import deduplicate_by_id, stored_result
from ebbtide.operators.skew import join_lookup
from ebbtide.sources.scratch import pin

# Target vector components per shard or query group, and array elements per search batch.
TILE_COMPONENTS, STEP_CELLS = 2**23, 2**20
# Number of shards for which a task computes the score bounds of one query group.
SHARDS_PER_BUNDLE = 128

_NO_SCORE = np.iinfo(np.int64).min + 1


class BlockIndex:
    """A block-max index: a forward index for scoring, plus per-block maxima for pruning.

    Each dimension maps to two terms, one for each sign of the query component, so that weights and
    maxima work as in text retrieval, where they are non-negative.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int) -> None:
        positions = np.arange(ceil(len(ids) / block_size) * block_size).reshape(
            -1, block_size
        )
        block_rows = np.argsort(ids)[np.minimum(positions, len(ids) - 1)]
        self._ids = ids[block_rows]
        self._forward = vectors[block_rows]
        self._is_filler = positions >= len(ids)
        self._term_maxima = np.hstack(
            [self._forward.max(axis=1), -self._forward.min(axis=1)]
        )
        self.blocks_scored = 0

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None = None,
        min_scores: np.ndarray | int = _NO_SCORE,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query row index, vector id and score of up to ``k`` top matches per query.

        Ties go to the smaller id, so a block whose bound equals the k-th score is still scanned.
        ``excluded_ids`` holds one id to exclude per query, and ``min_scores`` a threshold below
        which matches may be pruned. Queries are processed in batches, so working memory does not
        depend on the query count.
        """
        batch_size = max(
            STEP_CELLS // max(len(self._forward), self._forward[0].size), 1
        )
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(queries), batch_size)
        )
        min_scores = np.broadcast_to(min_scores, len(queries))
        batch_results = (
            self._best(
                queries[batch],
                k,
                None if excluded_ids is None else excluded_ids[batch],
                min_scores[batch],
            )
            for batch in batches
        )
        ids, scores = map(np.vstack, zip(*batch_results, strict=True))
        is_match = scores > _NO_SCORE
        return np.nonzero(is_match)[0], ids[is_match], scores[is_match]

    def _best(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None,
        min_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        bounds = np.maximum(np.hstack([queries, -queries]), 0) @ self._term_maxima.T
        scores = np.full((len(queries), k), _NO_SCORE)
        ids = np.zeros((len(queries), k), np.int64)
        active = np.arange(len(queries))
        for next_blocks in np.argsort(-bounds, axis=1).T:
            next_bounds = bounds[active, next_blocks[active]].astype(np.int64)
            active = active[
                next_bounds >= np.maximum(scores[active, -1], min_scores[active])
            ]
            if not len(active):
                break
            blocks = next_blocks[active]
            self.blocks_scored += len(blocks)
            block_scores = (self._forward[blocks] @ queries[active, :, None])[
                ..., 0
            ].astype(np.int64)
            block_scores[self._is_filler[blocks]] = _NO_SCORE
            if excluded_ids is not None:
                block_scores[self._ids[blocks] == excluded_ids[active, None]] = (
                    _NO_SCORE
                )

            may_improve = block_scores.max(axis=1) >= scores[active, -1]
            rows = active[may_improve]
            all_scores = np.hstack([scores[rows], block_scores[may_improve]])
            all_ids = np.hstack([ids[rows], self._ids[blocks[may_improve]]])
            top_k = np.lexsort((all_ids, -all_scores))[:, :k]
            scores[rows] = np.take_along_axis(all_scores, top_k, axis=1)
            ids[rows] = np.take_along_axis(all_ids, top_k, axis=1)
        return ids, scores


def _pad_vectors(*tables: pa.Table) -> list[np.ndarray]:
    """Return each table's vectors as a matrix, zero-padded to a common width."""
    ragged = [flatten_lists(table["vector"].combine_chunks()) for table in tables]
    width = max(1, *(np.diff(offsets).max() for _, offsets in ragged))
    matrices = [np.zeros((len(table), width), np.int64) for table in tables]
    for matrix, (values, offsets) in zip(matrices, ragged, strict=True):
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrices


def _to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert two tables to matrices of the fastest dtype that keeps inner products exact."""
    matrices = _pad_vectors(*tables)
    magnitude_bounds = [
        np.abs(matrix.astype(np.float64)).max(axis=0) + 1 for matrix in matrices
    ]
    for dtype, bits in ((np.float32, 24), (np.float64, 53), (np.int64, 63)):
        if np.dot(*magnitude_bounds) < 2.0**bits:
            return [matrix.astype(dtype) for matrix in matrices]
    raise OverflowError("inner products may not fit in 64 bits; choose a smaller scale")


def _search_tile(
    k: int, block_size: int, skip_own: bool, shard: pa.Table, group: pa.Table
) -> Columns:
    vectors, queries = _to_matrices(shard, group)
    query_ids = group["vec_id"].to_numpy()
    index = BlockIndex(shard["vec_id"].to_numpy(), vectors, block_size)
    min_scores = group["floor"].to_numpy()
    rows, ids, scores = index.search(
        queries, k, query_ids if skip_own else None, min_scores
    )
    is_candidate = scores >= min_scores[rows]
    return {
        "query_id": query_ids[rows[is_candidate]],
        "vec_id": ids[is_candidate],
        "score": scores[is_candidate],
    }


def _term_maxima(shard: pa.Table) -> Columns:
    """Return the shard's maximum and negated minimum for each dimension, interleaved."""
    (vectors,) = _pad_vectors(shard)
    maxima = np.column_stack([vectors.max(axis=0), -vectors.min(axis=0)]).ravel()
    return {"shard": [shard["shard"][0].as_py()], "vector": [maxima]}


def _score_upper_bounds(maxima: pa.Table, terms: pa.Table) -> np.ndarray:
    shard_maxima, query_weights = _to_matrices(maxima, terms)
    return (query_weights @ shard_maxima.T).astype(np.int64)


def _select_best_shards(maxima: pa.Table, terms: pa.Table) -> Columns:
    bounds = _score_upper_bounds(maxima, terms)
    shards = maxima["shard"].to_numpy()[bounds.argmax(axis=1)]
    return {
        "vec_id": terms["vec_id"].to_numpy(),
        "shard": shards,
        "bound": bounds.max(axis=1),
    }


def _select_candidate_shards(maxima: pa.Table, terms: pa.Table) -> Columns:
    ids, searched_shards, min_scores = (
        terms[name].to_numpy() for name in ("vec_id", "shard", "floor")
    )
    shards = maxima["shard"].to_numpy()
    meets_threshold = _score_upper_bounds(maxima, terms) >= min_scores[:, None]
    rows, shard_indices = np.nonzero(
        meets_threshold & (shards != searched_shards[:, None])
    )
    return {
        "vec_id": ids[rows],
        "shard": shards[shard_indices],
        "floor": min_scores[rows],
    }


def _quantise_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    vectors = embeddings.selectExpr(
        "BIGINT(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS embedding"
    )
    finite_vectors = vectors.filter(
        "forall(embedding, x -> abs(x) < DOUBLE('infinity'))"
    )
    return deduplicate_by_id(finite_vectors, "vec_id", "embedding").selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * x)) AS vector"
    )


def _count_and_max_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the vector count and the maximum dimension (at least 1)."""
    return tuple(
        vectors.selectExpr("count(*)", "greatest(max(size(vector)), 1)").first()
    )


def _route_queries_to_shards(
    maxima: DataFrame,
    asked: DataFrame,
    groups: int,
    select_shards: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``select_shards`` to every combination of shard maxima bundle and query group."""
    num_bundles = max(ceil(maxima.count() / SHARDS_PER_BUNDLE), 1)
    terms_expr = (
        "flatten(transform(vector, x -> array(greatest(x, 0), greatest(-x, 0))))"
    )
    first_tile = f"pmod(xxhash64(vec_id), {groups}) * {num_bundles}"
    max_tile = num_bundles * groups - 1
    return map_cogroups(
        maxima.selectExpr(
            "*",
            f"explode(sequence(shard % {num_bundles}, {max_tile}L, {num_bundles})) AS tile",
        ),
        asked.withColumn("vector", F.expr(terms_expr)).selectExpr(
            "*",
            f"explode(sequence({first_tile}, {first_tile} + {num_bundles - 1})) AS tile",
        ),
        "tile",
        select_shards,
        schema,
    )


def _visited(
    shards: DataFrame,
    asked: DataFrame,
    visits: DataFrame,
    group_size: int,
    search: Callable,
) -> DataFrame:
    """Search each shard with the queries routed to it, in groups of about ``group_size``."""
    group_counts = pin(
        visits.groupBy("shard").agg(
            *aliased_columns(groups=f"ceil(count(*) / {group_size})")
        )
    )
    explode_groups_expr = "explode(sequence(0L, groups - 1)) AS group"
    replicated_shards = shards.join(group_counts, "shard").selectExpr(
        "*", explode_groups_expr
    )
    routed_queries = join_lookup(visits, group_counts, ["shard"]).join(asked, "vec_id")
    grouped_queries = routed_queries.selectExpr(
        "*", "pmod(xxhash64(vec_id), groups) AS group"
    )
    tiled = (
        df.selectExpr("*", f"shard * {2**32}L + group AS tile")
        for df in (replicated_shards, grouped_queries)
    )
    return map_cogroups(
        *tiled, "tile", search, "query_id long, vec_id long, score long"
    )


@stored_result
def top_matches(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = 256,
    skip_own: bool = True,
    block_size: int = 32,
    shard_size: int = 32_768,
    group_size: int = 32_768,
) -> DataFrame:
    """Return the top ``k`` embeddings by inner product for each query, or all if there are fewer.

    Both inputs have ``vec_id`` and ``embedding`` columns. Each component ``x`` is quantised to
    ``floor(scale * x)``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, with
    ties going to the smaller id. ``skip_own`` excludes the vector with the same id as the query.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the minimum vector. Shorter vectors, including empty ones, are
    zero-padded. Other columns are ignored, and the result is empty if either input is. Scores that
    could overflow 64 bits raise an error rather than wrap.

    The three sizes affect only speed and memory. A shard is replicated once per query group routed
    to it, so equal shard and group sizes minimise the shuffle. Both are reduced for long vectors.
    """
    if min(k, block_size, shard_size, group_size) < 1:
        raise ValueError("k and all sizes must be at least 1")
    vectors = _quantise_embeddings(embeddings, scale)
    query_vectors = _quantise_embeddings(queries, scale)
    (vector_count, vector_dim), (query_count, query_dim) = _count_and_max_dimension(
        vectors
    ), _count_and_max_dimension(query_vectors)
    max_tile_rows = max(TILE_COMPONENTS // max(vector_dim, query_dim), 1)
    shard_size = min(shard_size, max_tile_rows)
    group_size = min(group_size, max_tile_rows)
    num_groups = max(ceil(query_count / group_size), 1)
    parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
    partitioned = vectors.repartitionByRange(
        max(ceil(vector_count / shard_size), parallelism), "vec_id"
    )
    shards = pin(partitioned.withColumn("shard", F.spark_partition_id()))
    maxima = pin(
        map_groups(shards, "shard", _term_maxima, "shard int, vector array<long>")
    )
    search = partial(_search_tile, k, block_size, skip_own)
    route_schema = "vec_id long, shard int"

    best_shards = _route_queries_to_shards(
        maxima,
        query_vectors,
        num_groups,
        _select_best_shards,
        f"{route_schema}, bound long",
    )
    route_aggs = aliased_columns(shard="max_by(shard, bound)", floor=f"{_NO_SCORE}L")
    initial_routes = pin(best_shards.groupBy("vec_id").agg(*route_aggs))
    matches = pin(_visited(shards, query_vectors, initial_routes, group_size, search))

    kth_scores = matches.groupBy("query_id").agg(
        *aliased_columns(kth=f"IF(count(*) = {k}, min(score), NULL)")
    )
    scored_routes = initial_routes.join(
        kth_scores.toDF("vec_id", "kth"), "vec_id", "left"
    )
    queries_with_threshold = query_vectors.join(
        scored_routes.withColumn("floor", F.coalesce("kth", "floor")), "vec_id"
    )
    remaining_routes = pin(
        _route_queries_to_shards(
            maxima,
            queries_with_threshold,
            num_groups,
            _select_candidate_shards,
            f"{route_schema}, floor long",
        )
    )
    matches = matches.union(
        _visited(shards, query_vectors, remaining_routes, group_size, search)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)
