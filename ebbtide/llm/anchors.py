"""Find candidate regions for repeated long substrings in a corpus, with no false negatives.

A *window* is a fixed-length substring. Its *anchor* is a fingerprint of two thirds of the window,
taken at a position that depends only on the window's bytes (winnowing: Schleimer, Wilkerson and
Aiken, 2003). Equal windows have equal anchors, and adjacent windows usually do too, so one row
represents a whole *run* of windows. A window whose anchor occurs once cannot be a duplicate.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ebbtide.functions.expressions import aliased_columns
from ebbtide.llm.arrays import (
    GOLDEN,
    as_lists,
    bytes_of,
    changes,
    owners,
    run_offsets,
    mix64,
    flatten_lists,
)
from ebbtide.llm.batches import Columns, map_slices
from ebbtide.llm.corpus import (
    compress_texts,
    expand,
    coalesce_for_output,
    stored_result,
)
from ebbtide.llm.suffix_array import uint64_windows
from ebbtide.operators.skew import join_lookup
from ebbtide.sources.scratch import pin

MIN_LENGTH, MAX_LENGTH = 16, 2**14
# Maximum number of windows per run. A region has fewer than twice this many.
CHUNK_SIZE = 2**16 - MAX_LENGTH
MAX_REGION_BYTES = 2 * CHUNK_SIZE + MAX_LENGTH

REGIONS_SCHEMA = (
    "doc_id long, start int, text binary,"
    " stretches array<struct<first: int, windows: int, anchor: long, uses: int, all_uses: long>>"
)


def fingerprints(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of ``length`` bytes (at least 8) at each start in ``uint64_windows``."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = (hashes ^ words[starts + offset]) * GOLDEN
        hashes ^= hashes >> 29
    return mix64(hashes)


def _minimizer_positions(words: np.ndarray, span: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in every ``span`` consecutive words."""
    positions = np.arange(len(words), dtype=np.uint32)
    minima = (words * GOLDEN >> 48).astype(np.uint32) << 16 | positions
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima & 0xFFFF


def _compute_anchor_runs(length: int, batch: pa.RecordBatch) -> Columns:
    data, offsets = bytes_of(batch["text"])
    words = uint64_windows(data)
    span = length // 3
    num_windows = len(data) - length + 1
    chunks = [np.empty((3, 0), np.int64)]
    for base in range(0, num_windows, CHUNK_SIZE):
        minimizers = _minimizer_positions(
            words[base : min(base + CHUNK_SIZE, num_windows) + span - 1], span
        )
        bounds = run_offsets(minimizers)
        chunks.append(
            np.stack([minimizers[bounds[:-1]], bounds[:-1], bounds[1:]]) + base
        )
    positions, starts, stops = np.hstack(chunks)

    # The texts were scanned as one buffer, so drop windows that cross a document boundary.
    rows = np.searchsorted(offsets, positions, side="right") - 1
    starts = np.maximum(starts, offsets[rows])
    stops = np.minimum(stops, offsets[rows + 1] - length + 1)
    positions, rows, starts, stops = np.stack([positions, rows, starts, stops])[
        :, starts < stops
    ]

    anchors = fingerprints(words, positions, length - span + 1)
    run_bounds = run_offsets(anchors, rows, starts // CHUNK_SIZE)
    first_indices = run_bounds[:-1]
    return {
        "anchor": anchors[first_indices].view(np.int64),
        "doc_id": batch["doc_id"].take(rows[first_indices]),
        "first": starts[first_indices] - offsets[rows[first_indices]],
        "windows": stops[run_bounds[1:] - 1] - starts[first_indices],
        "uses": np.diff(run_bounds),
    }


@stored_result
def _find_candidate_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return the sorted runs (``stretches``) per ``doc_id`` whose anchor occurs more than once."""
    schema = "anchor long, doc_id long, first int, windows int, uses int"
    runs = pin(map_slices(texts, partial(_compute_anchor_runs, length), schema))
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(*aliased_columns(all_uses="sum(uses)"))
        .filter("all_uses > 1")
    )
    runs_expr = (
        "sort_array(collect_list(struct(first, windows, anchor, uses, all_uses)))"
    )
    candidates = join_lookup(
        runs, coalesce_for_output(repeated_anchors, texts), ["anchor"], "inner"
    )
    return coalesce_for_output(
        candidates.groupBy("doc_id").agg(*aliased_columns(stretches=runs_expr)), texts
    )


def _build_regions(length: int, batch: pa.RecordBatch) -> Columns:
    data, offsets = bytes_of(expand(batch["text"]))
    runs, list_offsets = flatten_lists(batch["stretches"])
    rows = owners(list_offsets)
    starts = runs.field("first").to_numpy()
    stops = starts + runs.field("windows").to_numpy()
    first_runs = np.flatnonzero(
        changes(rows, starts // CHUNK_SIZE) | (starts != np.roll(stops, 1))
    )
    bounds = np.append(first_runs, len(starts))
    doc_offsets = offsets[rows[first_runs]]
    ends = doc_offsets + stops[bounds[1:] - 1] + length - 1
    return {
        "doc_id": batch["doc_id"].take(rows[first_runs]),
        "start": starts[first_runs],
        "text": [
            data[start:end].tobytes()
            for start, end in zip(doc_offsets + starts[first_runs], ends)
        ],
        "stretches": as_lists(runs, bounds),
    }


def find_candidate_regions(texts: DataFrame, length: int) -> DataFrame:
    """Return bounded-size regions that cover each potentially duplicated window exactly once.

    Each region has its bytes, its ``start`` offset in the document and its runs (``stretches``).
    ``uses`` counts an anchor's occurrences within the run, and ``all_uses`` across the corpus.
    """
    candidates = compress_texts(texts).join(
        _find_candidate_runs(texts, length), "doc_id"
    )
    return map_slices(candidates, partial(_build_regions, length), REGIONS_SCHEMA)
