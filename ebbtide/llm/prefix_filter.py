"""Exact set-similarity join using prefix filtering, for documents with heavily overlapping content.

With shingles sorted by ascending frequency, the first shingle shared by two similar sets falls in
the prefix of both (Xiao, Wang, Lin and Yu, 2008). Common boilerplate sorts last, so it generates no
candidate pairs. Documents already known to be in the same component are never paired either.

Templated documents share even their rarest shingles with many others, so each document also has an
XOR bitmap in which every shingle flips one bit (Sandes, Teodoro and Melo, 2020). The Hamming
distance between two bitmaps is a lower bound on the size of the sets' symmetric difference. This
prunes most such pairs within the join task, before they are stored or shuffled.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.expressions import aliased_columns
from ebbtide.llm.arrays import owners
from ebbtide.llm.batches import SMALL_SLICE_SIZE, Columns, map_slices
from ebbtide.llm.shingles import shingle_sets
from ebbtide.operators.skew import join_lookup
from ebbtide.sources.scratch import pin

POSTINGS_PER_LANE = 2048
_BITMAP = [f"bits_{word}" for word in range(16)]


def _build_postings(width: int, batch: pa.RecordBatch) -> Columns:
    sets = shingle_sets(batch["text"], width)
    return {
        "shingle": sets.hashes[sets.codes].view(np.int64),
        "doc_id": np.repeat(batch["doc_id"].to_numpy(), sets.sizes),
        "component_id": np.repeat(batch["component_id"].to_numpy(), sets.sizes),
        "size": np.repeat(sets.sizes, sets.sizes),
    }


def _build_bitmaps(width: int, batch: pa.RecordBatch) -> Columns:
    sets = shingle_sets(batch["text"], width)
    num_bits = 64 * len(_BITMAP)
    bit_indices = (
        owners(sets.offsets) * num_bits
        + (sets.hashes % num_bits).astype(np.int64)[sets.codes]
    )
    words = np.packbits(
        np.bincount(bit_indices, minlength=len(batch) * num_bits) % 2
    ).view(np.int64)
    return {
        "doc_id": batch["doc_id"],
        **dict(zip(_BITMAP, words.reshape(len(batch), -1).T)),
    }


def _meets_threshold(
    threshold: Fraction, overlap: str, size: str, other_size: str
) -> str:
    """Build a SQL predicate checking that the overlap and set sizes meet the Jaccard threshold."""
    overlap_factor = threshold.numerator + threshold.denominator
    return f"{overlap} * {overlap_factor}L >= ({size} + {other_size}) * {threshold.numerator}L"


def _prefix_postings(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return postings that could be the first shared with a similar document in another component.

    ``rest`` counts the document's shingles from this posting onward. Shingles that occur in only
    one component cannot be shared and are treated as sorting first. ``early`` marks postings that
    could be the first shared with a document of equal or greater size.
    """
    aggregations = aliased_columns(
        frequency="count(*)", mixed="min(component_id) < max(component_id)"
    )
    shingle_stats = (
        postings.groupBy("shingle").agg(*aggregations).filter("mixed").drop("mixed")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("frequency"), "shingle"
    )
    return (
        join_lookup(postings, shingle_stats, ["shingle"], "inner")
        .withColumn("rest", F.row_number().over(frequency_window))
        .filter(f"rest * {threshold.denominator}L >= size * {threshold.numerator}L")
        .withColumn(
            "early", F.expr(_meets_threshold(threshold, "rest", "size", "size"))
        )
        .drop("frequency")
    )


def _candidate_postings(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate postings with their shingle's ``main`` component and salt bucket count.

    In a similar pair, the smaller document's posting is ``early``. A posting therefore needs enough
    remaining shingles to match the smallest document in which that shingle is ``early``.
    """
    shingle_stats = (
        prefixes.groupBy("shingle", "component_id")
        .agg(
            *aliased_columns(postings="count(*)", smallest="min(IF(early, size, NULL))")
        )
        .groupBy("shingle")
        .agg(
            *aliased_columns(
                main="max_by(component_id, struct(postings, component_id))",
                lanes=f"INT(ceil(sum(postings) / {POSTINGS_PER_LANE}))",
                smallest="min(smallest)",
                components="count(*)",
            )
        )
        .filter("components > 1 AND smallest IS NOT NULL")
    )
    postings = join_lookup(prefixes, shingle_stats, ["shingle"], "inner")
    return postings.filter(_meets_threshold(threshold, "rest", "size", "smallest"))


def pairs_across_components(
    documents: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return (``doc_id``, ``other_id``) candidates covering all similar cross-component pairs.

    ``documents`` has ``doc_id``, ``text`` and ``component_id``. For each shingle, only documents
    outside its main component probe for matches, so a large component's cost is linear in its size.
    """
    schema = "shingle long, doc_id long, component_id long, size long"
    postings = pin(
        map_slices(
            documents, partial(_build_postings, width), schema, size=SMALL_SLICE_SIZE
        )
    )
    schema = ", ".join(f"{column} long" for column in ["doc_id", *_BITMAP])
    bitmaps = map_slices(
        documents, partial(_build_bitmaps, width), schema, size=SMALL_SLICE_SIZE
    )
    candidates = pin(
        _candidate_postings(pin(_prefix_postings(postings, threshold)), threshold).join(
            bitmaps, "doc_id"
        )
    )

    # At least one posting in each joined pair must be ``early``.
    probe_side = (
        candidates.filter("component_id <> main")
        .selectExpr("*", "explode(sequence(0, lanes - 1)) AS lane")
        .selectExpr(
            "*", "explode(IF(early, array(true, false), array(true))) AS other_early"
        )
    )
    index_side = candidates.selectExpr(
        "shingle",
        "INT(pmod(xxhash64(doc_id), lanes)) AS lane",
        "doc_id AS other_id",
        *(
            f"{column} AS other_{column}"
            for column in ("component_id", "size", "rest", "early")
        ),
        *(f"{word} AS other_{word}" for word in _BITMAP),
    )
    hamming_distance = " + ".join(
        f"bit_count({word} ^ other_{word})" for word in _BITMAP
    )
    max_overlap = (
        f"least(rest, other_rest, (size + other_size - ({hamming_distance})) DIV 2)"
    )
    return (
        probe_side.join(index_side, ["shingle", "lane", "other_early"])
        .filter("other_component_id = main OR other_component_id < component_id")
        .filter(_meets_threshold(threshold, max_overlap, "size", "other_size"))
        .selectExpr("other_id AS doc_id", "doc_id AS other_id")
        .distinct()
    )
