"""Align the tokens of two tokenizers for cross-tokenizer model distillation.

Both tokenizations cover the same bytes. The two sequences are split at every shared token boundary,
producing *groups* that decode to the same bytes. Every token of A is *linked* to every token of B
in its group, and the *count* of an id pair is the number of documents in which it is linked.

Documents are shuffled by their full text, so each distinct text is tokenized and aligned once. Its
pairs are weighted by its number of copies, and its metrics are joined back to all of its doc ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.expressions import aliased_columns
from ebbtide.llm.arrays import lengths_to_offsets, reduce_per_row, run_offsets
from ebbtide.llm.batches import (
    SMALL_SLICE_SIZE,
    Columns,
    map_partitions,
    map_slices,
    iter_slices,
)
from ebbtide.llm.corpus import in_steps, texts_by_id
from ebbtide.llm.token_groups import (
    TOKEN_GROUPS_TYPE,
    ID_BITS,
    TokenAlignment,
    TokenizerPair,
    summed,
)
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.skew import join_lookup
from ebbtide.sources.scratch import pin

# Number of pair counts to broadcast per pass, at 16 bytes each.
PAIRS_PER_PASS = 2**22
# Number of pair counts a task buffers for map-side aggregation before flushing to the shuffle.
_MAX_BUFFERED_PAIRS = 2**20


class AlignmentView(NamedTuple):
    """Name, type and builder function of an output column that represents each text's alignment."""

    name: str
    type: str
    of: Callable[[TokenAlignment], pa.Array]


GROUPS_VIEW = AlignmentView("groups", TOKEN_GROUPS_TYPE, TokenAlignment.groups)


class CorpusAlignment(NamedTuple):
    """Alignment metrics for all ``documents``, and the id ``pairs`` linked in any of them.

    ``pairs`` has ``a_id``, ``b_id``, ``count`` and ``is_best``, which is true if no pair with the
    same ``a_id`` has a higher count. The best pairs map vocabulary A to vocabulary B.
    """

    documents: DataFrame
    pairs: DataFrame


def _packed(pairs: np.ndarray, links: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Compress each text's pairs and link counts, byte-shuffled for the best compression ratio."""
    planes = np.column_stack([pairs, links]).astype("<i8").view(np.uint8).T
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        compress(planes[:, start:stop].tobytes()) for start, stop in pairwise(offsets)
    ]


def _unpack_pairs(packed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    decompressed = map(zstandard.ZstdDecompressor().decompress, packed.to_pylist())
    entries = [
        np.frombuffer(planes, np.uint8).reshape(16, -1).T for planes in decompressed
    ]
    pairs, links = np.ascontiguousarray(np.concatenate(entries)).view("<i8").T
    return pairs, links, lengths_to_offsets(list(map(len, entries)))


def _align_batch(
    tokenizers: TokenizerPair, view: AlignmentView, batch: pa.RecordBatch
) -> Columns:
    alignment = tokenizers.align(batch["text"])
    pairs, links, offsets = alignment.links()
    return {
        "digest": batch["digest"],
        "copies": batch["copies"],
        "packed": _packed(pairs, links, offsets),
        "n_a": np.diff(alignment.a.by_group[alignment.by_text]),
        "n_b": np.diff(alignment.b.by_group[alignment.by_text]),
        "n_groups": np.diff(alignment.by_text),
        "n_links": reduce_per_row(np.add, links, offsets),
        "shown": view.of(alignment),
    }


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> Columns:
        pairs, counts = summed(*map(np.concatenate, zip(*buffer, strict=True)))
        buffer.clear()
        return {"pair": pairs, "count": counts}

    for batch in batches:
        for chunk in (
            batch[part] for part in iter_slices(batch["packed"], SMALL_SLICE_SIZE)
        ):
            pairs, _, offsets = _unpack_pairs(chunk["packed"])
            buffer.append(
                summed(pairs, np.repeat(chunk["copies"].to_numpy(), np.diff(offsets)))
            )
            if sum(len(pairs) for pairs, _ in buffer) > _MAX_BUFFERED_PAIRS:
                yield flush()
    if buffer:
        yield flush()


def _pair_counts(aligned_df: DataFrame) -> DataFrame:
    """Count the documents that link each id pair, and flag the most frequent pairs per ``a_id``.

    Each window partition is bounded by the vocabulary size of B.
    """
    partial_counts_df = map_partitions(
        aligned_df.select("packed", "copies"), _count_pairs, "pair long, count long"
    )
    counts_df = partial_counts_df.groupBy("pair").agg(
        *aliased_columns(count="sum(count)")
    )
    id_cols = aliased_columns(
        a_id=f"INT(pair >> {ID_BITS})", b_id=f"INT(pair % {2**ID_BITS})"
    )
    is_best = F.col("count") == F.max("count").over(Window.partitionBy("a_id"))
    return counts_df.select(*id_cols, "count").withColumn("is_best", is_best)


def _compute_batch_weights(table: Broadcast, batch: pa.RecordBatch) -> Columns:
    lookup_keys, signed_counts = table.value
    pairs, links, offsets = _unpack_pairs(batch["packed"])
    indices = np.minimum(np.searchsorted(lookup_keys, pairs), len(lookup_keys) - 1)
    matched_counts = np.where(lookup_keys[indices] == pairs, signed_counts[indices], 0)
    return {
        "digest": batch["digest"],
        "n_best": reduce_per_row(np.add, links * (matched_counts > 0), offsets),
        "count_sum": reduce_per_row(np.add, links * np.abs(matched_counts), offsets),
    }


def _compute_partial_weights(aligned_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Compute each text's ``n_best`` and ``count_sum`` over a subset of the pairs.

    The broadcast table encodes ``is_best`` in the sign of each count: negative means not best.
    """
    spark = aligned_df.sparkSession
    exprs = (
        f"shiftleft(BIGINT(a_id), {ID_BITS}) + b_id AS pair",
        "IF(is_best, count, -count)",
    )
    columns = pairs_df.selectExpr(*exprs).toArrow().sort_by("pair").columns
    table = spark.sparkContext.broadcast([column.to_numpy() for column in columns])
    packed_df = aligned_df.select("digest", "packed")
    schema = "digest binary, n_best long, count_sum long"
    try:
        return pin(
            map_slices(
                packed_df,
                partial(_compute_batch_weights, table),
                schema,
                "packed",
                SMALL_SLICE_SIZE,
            )
        )
    finally:
        table.destroy()


def _link_weights(
    aligned_df: DataFrame, pairs_df: DataFrame, pairs_per_pass: int
) -> DataFrame:
    """Compute each text's ``n_best`` and ``count_sum``, summed over one pass per ``a_id`` range.

    A pass holds at most ``pairs_per_pass`` pairs plus those of one more id. Planning the passes
    collects only one count per id to the driver.
    """
    pairs_per_id = pairs_df.groupBy("a_id").count().toArrow().sort_by("a_id")
    ids, sizes = (column.to_numpy() for column in pairs_per_id.columns)
    partial_dfs = [aligned_df.selectExpr("digest", "0L AS n_best", "0L AS count_sum")]
    for start, stop in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // pairs_per_pass)
    ):
        pass_pairs_df = pairs_df.filter(
            f"a_id BETWEEN {ids[start]} AND {ids[stop - 1]}"
        )
        partial_dfs.append(_compute_partial_weights(aligned_df, pass_pairs_df))
    sum_cols = aliased_columns(n_best="sum(n_best)", count_sum="sum(count_sum)")
    return union_by_name(partial_dfs).groupBy("digest").agg(*sum_cols)


def align_corpus(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    view: AlignmentView = GROUPS_VIEW,
    pairs_per_pass: int = PAIRS_PER_PASS,
) -> CorpusAlignment:
    """Align each full text and compute its metrics from the corpus-wide pair counts.

    Each document row has ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair ``is_best``), ``count_sum`` (pair counts summed over its links)
    and the ``view`` column, which defaults to ``groups``, each with ``a_ids`` and ``b_ids``.

    Null and empty texts have no tokens, so they get zero metrics and no groups, as do texts that
    either tokenizer cannot reproduce exactly. Very long texts are aligned without chunking, using
    memory proportional to their size. All pairs tied for the highest count are marked best. Each
    copy of a text is counted. Rows with a null id are dropped, and rows that share an id are
    deduplicated, keeping the minimum text. Other columns are ignored, and empty input gives empty
    results. ``pairs_per_pass`` affects only speed and memory use.
    """
    if pairs_per_pass < 1:
        raise ValueError("pairs_per_pass must be 1 or more")
    count_cols = "n_a", "n_b", "n_groups", "n_links"
    count_fields = ", ".join(f"{name} long" for name in count_cols)
    schema = (
        f"digest binary, copies long, packed binary, {count_fields}, shown {view.type}"
    )
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    with in_steps(documents.sparkSession) as persist_result:
        texts_df = texts_by_id(documents)
        # Map-side aggregation limits skew: a hot text reaches its reducer only once per task.
        distinct_df = (
            texts_df.groupBy("text")
            .agg(*aliased_columns(copies="count(*)"))
            .select("*", digest)
        )
        align_fn = partial(_align_batch, tokenizers, view)
        aligned_df = pin(
            map_slices(distinct_df, align_fn, schema, size=SMALL_SLICE_SIZE)
        )
        pairs_df = persist_result(_pair_counts(aligned_df))
        weights_df = _link_weights(aligned_df, pairs_df, pairs_per_pass)
        metrics_df = aligned_df.select("digest", *count_cols, "shown").join(
            weights_df, "digest"
        )
        joined_df = join_lookup(
            pin(texts_df.select("doc_id", digest)), metrics_df, ["digest"], "inner"
        )
        view_col = F.col("shown").alias(view.name)
        result_df = persist_result(
            joined_df.select("doc_id", *count_cols, "n_best", "count_sum", view_col)
        )
        return CorpusAlignment(result_df, pairs_df)
