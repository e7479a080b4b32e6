"""Near-duplicate detection: cluster documents transitively by word shingle similarity.

1. Compute a SetSketch for each text, and collapse identical texts to one representative.
2. Bucket similar sketches by LSH banding of their registers to generate candidate pairs.
3. Prune a pair if the joint likelihood of its sketches rules out the threshold, or if its
   ``parity`` bitmaps do, which catches near misses. Verify the rest on their full shingle sets.
4. Compute connected components over the verified pairs.

A large bucket only pairs each member with one representative, which resolves a cluster of near
duplicates in one comparison per member. If members still end up in different components, as when
they only share a long passage, ``prefix_filter`` finds all remaining matches among them.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.expressions import aliased_columns
from ebbtide.llm.arrays import as_binaries, bytes_of
from ebbtide.llm.batches import SMALL_SLICE_SIZE, Columns, map_slices
from ebbtide.llm.components import connected_components
from ebbtide.llm.corpus import filter_by_id, stored_result, texts_by_id
from ebbtide.llm.parity import symmetric_difference_lower_bounds, parity_bitmaps
from ebbtide.llm.prefix_filter import pairs_across_components
from ebbtide.llm.set_sketch import REGISTER_DTYPE, JointLikelihood, sketch
from ebbtide.llm.shingles import intersection_and_union_sizes, shingle_sets
from ebbtide.operators.skew import join_lookup
from ebbtide.sources.scratch import pin

MAX_BAND_WIDTH = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    ``threshold`` is the minimum Jaccard similarity over shingles of ``shingle_words`` words.
    Sketches are sized so that a pair exactly at the threshold shares no bucket with probability
    ``miss_probability``; the likelihood test has a similar false negative rate. ``small_bucket`` is
    the maximum bucket size for all-pairs comparison, and only affects performance.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-7
    small_bucket: int = 8

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so boundary cases use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def band_width(self) -> int:
        """The widest band, in registers, that a pair at the threshold shares with probability >= 0.3."""
        widths = range(1, MAX_BAND_WIDTH + 1)
        return max(
            (width for width in widths if self.threshold**width >= 0.3), default=1
        )

    @property
    def bands(self) -> int:
        collision_probability = min(self.threshold**self.band_width, 0.99)
        return ceil(log(self.miss_probability) / log(1 - collision_probability))


def _compute_sketches(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    shingles = shingle_sets(batch["text"], similarity.shingle_words)
    n_registers = similarity.bands * similarity.band_width
    registers = sketch(
        hashes := shingles.hashes[shingles.codes], shingles.offsets, n_registers
    )
    contents = batch["text"].cast(pa.large_binary()).to_pylist()
    return {
        "doc_id": batch["doc_id"],
        "digest": [hashlib.sha256(content).digest() for content in contents],
        "n_shingles": shingles.sizes,
        "registers": as_binaries(
            registers.ravel(), np.arange(len(batch) + 1) * n_registers
        ),
        "parity": parity_bitmaps(hashes, shingles.offsets),
    }


def _filter_pairs_by_sketch(
    similarity: SimilarityConfig, pairs: pa.RecordBatch
) -> Columns:
    def read_registers(column: str) -> np.ndarray:
        return bytes_of(pairs[column])[0].view(REGISTER_DTYPE).reshape(len(pairs), -1)

    sizes = pairs["n_shingles"].to_numpy(), pairs["other_n_shingles"].to_numpy()
    likelihood = JointLikelihood(
        read_registers("registers"), read_registers("other_registers"), *sizes
    )
    estimate = likelihood.estimate()
    ratio = similarity.ratio
    log_likelihood_ratio = likelihood.log_at(similarity.threshold) - likelihood.log_at(
        estimate
    )
    is_likely = (estimate >= similarity.threshold) | (
        log_likelihood_ratio >= log(similarity.miss_probability)
    )
    min_difference = symmetric_difference_lower_bounds(
        pairs["parity"], pairs["other_parity"]
    )
    max_overlap = np.minimum(np.minimum(*sizes), (sum(sizes) - min_difference) // 2)
    is_possible = (
        max_overlap * ratio.denominator >= (sum(sizes) - max_overlap) * ratio.numerator
    )
    return {
        id_col: pairs[id_col].filter(is_likely & is_possible)
        for id_col in ("doc_id", "other_id")
    }


def _verify_pairs(similarity: SimilarityConfig, pairs: pa.RecordBatch) -> Columns:
    intersection, union = intersection_and_union_sizes(
        pairs["text"], pairs["other_text"], similarity.shingle_words
    )
    is_match = (
        intersection * similarity.ratio.denominator
        >= union * similarity.ratio.numerator
    )
    return {id_col: pairs[id_col].filter(is_match) for id_col in ("doc_id", "other_id")}


def _join_pair_documents(
    pairs: DataFrame, documents: DataFrame, *columns: str
) -> DataFrame:
    """Join ``columns`` from both documents onto each pair. Only ``other_id`` may be skewed."""
    renamed = (f"{column} AS other_{column}" for column in columns)
    other_docs = documents.selectExpr("doc_id AS other_id", *renamed)
    with_other_docs = join_lookup(pin(pairs), other_docs, ["other_id"], "inner")
    return with_other_docs.join(documents.select("doc_id", *columns), "doc_id")


def _find_similar_pairs(
    pairs: DataFrame, candidate_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter candidate pairs by their sketches, then verify the rest on their full texts."""
    schema = "doc_id long, other_id long"
    with_sketches = _join_pair_documents(
        pairs, candidate_docs, "n_shingles", "registers", "parity"
    )
    filtered_pairs = map_slices(
        with_sketches,
        partial(_filter_pairs_by_sketch, similarity),
        schema,
        by="registers",
    )
    with_texts = _join_pair_documents(filtered_pairs, candidate_docs, "text")
    verify = partial(_verify_pairs, similarity)
    return pin(map_slices(with_texts, verify, schema, size=SMALL_SLICE_SIZE))


def _bucket_members(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``bucket_size`` for LSH buckets with multiple members."""
    band_bytes = similarity.band_width * REGISTER_DTYPE.itemsize
    bands = sketches.selectExpr(
        "*", f"explode(sequence(0, {similarity.bands - 1})) AS band"
    )
    bucket_expr = f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket"
    members = pin(bands.selectExpr(bucket_expr, "doc_id"))
    sizes = (
        members.groupBy("bucket")
        .agg(*aliased_columns(bucket_size="count(*)"))
        .filter("bucket_size > 1")
    )
    return pin(join_lookup(members, sizes, ["bucket"], "inner"))


def _small_bucket_pairs(members: DataFrame) -> DataFrame:
    """Generate all pairs within each bucket. Assumes the buckets are small."""
    buckets = members.groupBy("bucket").agg(
        *aliased_columns(ids="sort_array(collect_list(doc_id))")
    )
    return (
        buckets.select("ids")
        .distinct()
        .selectExpr("posexplode(ids) AS (place, doc_id)", "ids")
        .selectExpr("doc_id", "explode(slice(ids, 1, place)) AS other_id")
    )


def _representative_pairs(members: DataFrame) -> DataFrame:
    """Pair members with their bucket's representative: the one with the largest total bucket size."""
    total_bucket_size = F.sum("bucket_size").over(Window.partitionBy("doc_id"))
    representatives = (
        members.withColumn("typical", total_bucket_size)
        .groupBy("bucket")
        .agg(*aliased_columns(other_id="min_by(doc_id, struct(-typical, doc_id))"))
    )
    paired = join_lookup(members, representatives, ["bucket"], "inner")
    return paired.filter("doc_id <> other_id").select("doc_id", "other_id")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    component_id = F.coalesce("component_id", "doc_id")
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", component_id
    )


def _unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for members of buckets spanning multiple components."""
    assigned = pin(_with_component(members.select("bucket", "doc_id"), components))
    bucket_flags = assigned.groupBy("bucket").agg(
        *aliased_columns(mixed="min(component_id) < max(component_id)")
    )
    unresolved = join_lookup(
        assigned, bucket_flags.filter("mixed"), ["bucket"], "inner"
    )
    return pin(unresolved.select("doc_id", "component_id").distinct())


def _find_components(
    texts: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    members = _bucket_members(sketches, similarity)
    small_buckets = members.filter(F.col("bucket_size") <= similarity.small_bucket)
    large_buckets = members.filter(F.col("bucket_size") > similarity.small_bucket)
    candidate_sketches = sketches.join(members.select("doc_id").distinct(), "doc_id")
    candidate_docs = pin(candidate_sketches.join(texts, "doc_id"))

    candidate_pairs = (
        _small_bucket_pairs(small_buckets)
        .union(_representative_pairs(large_buckets))
        .distinct()
    )
    components = connected_components(
        _find_similar_pairs(candidate_pairs, candidate_docs, similarity)
    )

    unresolved = _unresolved_members(large_buckets, components)
    if unresolved.isEmpty():
        return components
    unresolved_docs = candidate_docs.select("doc_id", "text").join(unresolved, "doc_id")
    remaining_pairs = pairs_across_components(
        unresolved_docs, similarity.shingle_words, similarity.ratio
    )
    return connected_components(
        _find_similar_pairs(remaining_pairs, candidate_docs, similarity).union(
            components
        )
    )


@stored_result
def near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents whose shingle sets are similar, directly or transitively.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id
    in its connected component) and ``kept`` (whether that id is its own). Matches are verified, so
    there are no false positives.

    A text shorter than the shingle size forms a single shingle. Null texts and texts without words
    have no shingles and never match. Texts are never truncated, and the threshold is inclusive.
    Rows with a null id are skipped, and rows that share an id are deduplicated to the text that
    sorts first. Other columns are ignored, and empty input produces an empty result.
    """
    texts = texts_by_id(documents)
    schema = (
        "doc_id long, digest binary, n_shingles long, registers binary, parity binary"
    )
    sketches = pin(
        map_slices(
            texts, partial(_compute_sketches, similarity), schema, size=SMALL_SLICE_SIZE
        )
    )

    non_empty = sketches.filter("n_shingles > 0")
    groups = non_empty.groupBy("digest").agg(
        *aliased_columns(original="min(doc_id)", copies="count(*)")
    )
    grouped = join_lookup(
        non_empty.select("doc_id", "digest"), groups.filter("copies > 1"), ["digest"]
    )
    duplicates = pin(grouped.filter("doc_id > original").select("doc_id", "original"))
    deduplicated = non_empty.drop("digest").join(duplicates, "doc_id", "left_anti")

    components = _find_components(texts, deduplicated, similarity)
    duplicate_components = join_lookup(
        duplicates, components.toDF("original", "component_id"), ["original"]
    )
    all_components = components.union(
        duplicate_components.selectExpr("doc_id", "coalesce(component_id, original)")
    )
    assigned = _with_component(sketches.select("doc_id", "n_shingles"), all_components)
    return assigned.withColumn("kept", F.expr("doc_id = component_id"))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document in each ``near_duplicates`` cluster, with all columns unchanged."""
    duplicates = near_duplicates(documents, similarity).filter("NOT kept")
    return filter_by_id(documents, duplicates, keep=False)
