"""Exact substring deduplication using sharded suffix arrays.

1. ``anchors`` filters the corpus to candidate regions that may contain duplicates. These are
   partitioned into 2 MB shards, with similar regions colocated.
2. Each shard builds a suffix array. Adjacent suffixes with a long enough common prefix mark
   duplicates.
3. A window that is unique within its shard may have a duplicate in another. A fingerprint directory
   identifies the shard to probe, and a binary search of its suffix array checks for an exact match.

The directory avoids comparing every pair of shards, so all steps scale linearly with corpus size.
Fingerprint collisions cause neither false positives nor false negatives: if a collision routes a
probe to the wrong shard, all other shards with that fingerprint are probed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.expressions import aliased_columns, total
from ebbtide.llm import anchors
from ebbtide.llm.arrays import (
    as_binaries,
    as_lists,
    as_structs,
    bytes_of,
    lengths_to_offsets,
    owners,
    ranges,
    run_offsets,
)
from ebbtide.llm.batches import (
    Columns,
    map_groups,
    map_cogroups,
    map_partitions,
    iter_slices,
)
from ebbtide.llm.corpus import (
    coalesce_for_output,
    join_texts,
    stored_result,
    texts_by_id,
)
from ebbtide.llm.suffix_array import (
    MAX_SHARD_BYTES,
    compute_lcp_array,
    contains,
    uint64_windows,
    sort_suffixes,
)
from ebbtide.sources.scratch import pin

SHARD_BYTES = MAX_SHARD_BYTES - anchors.MAX_REGION_BYTES
REGIONS_PER_LANE = 128
ENTRIES_PER_RANGE = 2**20

# Numeric arrays are serialized as binary. ``suffixes`` holds one position, in suffix order, per
# distinct window that may also occur in another shard. ``lonely`` flags those that occur only once
# in this shard.
_SHARDS = (
    "text binary, suffixes binary, lonely binary,"
    " regions array<struct<position: int, doc_id: long, start: int>>,"
    " spans array<struct<doc_id: long, start: int, end: int>>"
)
_REFERRALS = "shard long, records binary"
_PROBES = "shard long, origin long, position int, doc_id long, start int, probe binary"
_ANSWERS = (
    "spans array<struct<doc_id: long, start: int, end: int>>,"
    " misses array<struct<range: long, records: binary>>"
)
_ENTRY = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i8"), ("position", "<i4"), ("lonely", "?")]
)
_REFERRAL = np.dtype([("target", "<i8"), ("position", "<i4")])


def _column(table: pa.Table, name: str) -> pa.Array:
    return table[name].combine_chunks()


def _unpack_column(table: pa.Table, name: str, dtype: np.dtype | str) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), dtype)


def _covered_spans(
    pieces: pa.Table, windows: np.ndarray, is_match: np.ndarray, length: int
) -> Columns:
    """Return the document spans covered by the windows of ``pieces`` flagged in ``is_match``."""
    offsets = lengths_to_offsets(windows)
    piece_ids = owners(offsets)
    bounds = run_offsets(piece_ids, is_match)
    starts = bounds[:-1][is_match[bounds[:-1]]]
    stops = bounds[1:][is_match[bounds[:-1]]]
    shifts = (pieces["start"].to_numpy() - offsets[:-1])[piece_ids[starts]]
    return {
        "doc_id": pieces["doc_id"].to_numpy()[piece_ids[starts]],
        "start": starts + shifts,
        "end": stops + shifts + length - 1,
    }


def _has_external_anchor_uses(stretches: pa.Array) -> np.ndarray:
    """Return a mask of the windows whose anchor also occurs outside ``stretches``."""
    _, anchor_ids = np.unique(stretches.field("anchor"), return_inverse=True)
    local_uses = np.bincount(anchor_ids, stretches.field("uses"))[anchor_ids]
    return np.repeat(
        local_uses < stretches.field("all_uses").to_numpy(), stretches.field("windows")
    )


def _index_shard(length: int, regions: pa.Table) -> Columns:
    """Build the suffix array index for one shard, storing identical regions only once."""
    encoded = _column(regions, "text").dictionary_encode()
    (text, offsets), codes = bytes_of(encoded.dictionary), encoded.indices.to_numpy()
    suffix_array = sort_suffixes(text)
    class_by_position = np.empty(len(text), np.int32)
    class_by_position[suffix_array] = np.cumsum(
        compute_lcp_array(text, suffix_array, length) < length
    )

    window_counts = np.diff(offsets)[codes] - length + 1
    positions = ranges(offsets[codes], window_counts)
    class_ids = class_by_position[positions]
    occurrences = np.bincount(class_ids)

    has_external_uses = _has_external_anchor_uses(
        _column(regions, "stretches").flatten()
    )
    representatives = np.full(len(occurrences), -1, "<i4")
    representatives[class_ids[has_external_uses]] = positions[has_external_uses]
    locations = as_structs(
        position=offsets[codes],
        doc_id=_column(regions, "doc_id"),
        start=_column(regions, "start"),
    )
    spans = as_structs(
        **_covered_spans(regions, window_counts, occurrences[class_ids] > 1, length)
    )
    return {
        "text": [text.tobytes()],
        "suffixes": [representatives[representatives >= 0].tobytes()],
        "lonely": [(occurrences[representatives >= 0] == 1).tobytes()],
        "regions": as_lists(locations.take(np.argsort(codes)), [0, len(locations)]),
        "spans": as_lists(spans, [0, len(spans)]),
    }


def _index_shards(
    length: int, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    pending = []
    for batch in batches:
        regions = pa.concat_tables([*pending, pa.table(batch)])
        *full_slices, last_slice = iter_slices(regions["text"], size)
        yield from (
            _index_shard(length, regions[row_slice]) for row_slice in full_slices
        )
        pending = [regions[last_slice]]
    yield from (_index_shard(length, regions) for regions in pending)


def _build_shards(regions: DataFrame, length: int, size: int) -> DataFrame:
    """Partition regions by their minimum anchor, salting hot keys, and index them as shards."""
    min_anchor_expr = (
        "array_min(transform(stretches, each -> struct(each.anchor, each.all_uses)))"
    )
    num_salts_expr = f"ceil(least.all_uses / {REGIONS_PER_LANE})"
    partitioned_df = (
        regions.selectExpr("*", f"{min_anchor_expr} AS least")
        .selectExpr(
            "*",
            "least.anchor",
            f"pmod(xxhash64(doc_id, start), {num_salts_expr}) AS lane",
        )
        .repartition("anchor", "lane")
        .sortWithinPartitions("anchor", "doc_id", "start")
        .select(regions.columns)
    )
    shards = map_partitions(
        partitioned_df, partial(_index_shards, length, size), _SHARDS
    )
    return pin(shards.withColumn("shard", F.monotonically_increasing_id()))


class _DirectoryLayout(NamedTuple):
    """Directory settings: window ``length``, fingerprint ``bits`` and bucket count (``ranges``)."""

    length: int
    bits: int
    ranges: int

    def fingerprints(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return anchors.fingerprints(uint64_windows(data), starts, self.length) >> (
            64 - self.bits
        )


def _build_directory_entries(
    layout: _DirectoryLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each shard's directory entries, packed by fingerprint bucket."""
    for shard in (
        pa.table(batch[i : i + 1]) for batch in batches for i in range(len(batch))
    ):
        positions = _unpack_column(shard, "suffixes", "<i4")
        text_order = np.argsort(positions)
        entries = np.empty(len(positions), _ENTRY)
        entries["shard"], entries["position"] = (
            shard["shard"][0].as_py(),
            positions[text_order],
        )
        entries["lonely"] = _unpack_column(shard, "lonely", "?")[text_order]
        text = _unpack_column(shard, "text", "u1")
        entries["fingerprint"] = layout.fingerprints(text, positions[text_order])
        yield _pack_records_by_key(
            "range", entries["fingerprint"] % layout.ranges, entries
        )


def _pack_records_by_key(name: str, keys: np.ndarray, records: np.ndarray) -> Columns:
    order = np.argsort(keys)
    bounds = run_offsets(keys[order])
    packed = as_binaries(records[order].view(np.uint8), bounds * records.itemsize)
    return {name: keys[order[bounds[:-1]]], "records": packed}


def _route_to_next_shard(directory: pa.Table) -> Columns:
    """Route each locally unique window to the next shard with its fingerprint to balance load."""
    entries = _unpack_column(directory, "records", _ENTRY)
    entries = entries[np.lexsort((entries["shard"], entries["fingerprint"]))]
    group_bounds = run_offsets(entries["fingerprint"])
    shard_bounds = run_offsets(entries["fingerprint"], entries["shard"])
    successors = shard_bounds[1:][owners(shard_bounds)]
    group_ids = owners(group_bounds)
    successors = np.where(
        successors < group_bounds[group_ids + 1], successors, group_bounds[group_ids]
    )
    routes = np.empty(len(entries), _REFERRAL)
    routes["target"], routes["position"] = (
        entries["shard"][successors],
        entries["position"],
    )
    needs_probe = entries["lonely"] & (routes["target"] != entries["shard"])
    return _pack_records_by_key(
        "shard", entries["shard"][needs_probe], routes[needs_probe]
    )


def _route_to_remaining_shards(directory: pa.Table, missed: pa.Table) -> Columns:
    """Route each unmatched window to every other shard with the same fingerprint."""
    entries, misses = (
        _unpack_column(table, "records", _ENTRY) for table in (directory, missed)
    )
    entries = entries[np.argsort(entries["fingerprint"])]
    find = partial(np.searchsorted, entries["fingerprint"], misses["fingerprint"])
    starts = find(side="left")
    counts = find(side="right") - find(side="left")
    sources = np.repeat(misses, counts)
    routes = np.empty(counts.sum(), _REFERRAL)
    routes["target"] = entries["shard"][ranges(starts, counts)]
    routes["position"] = sources["position"]
    is_cross_shard = routes["target"] != sources["shard"]
    return _pack_records_by_key(
        "shard", sources["shard"][is_cross_shard], routes[is_cross_shard]
    )


def _build_probes(length: int, shard: pa.Table, referred: pa.Table) -> Columns:
    """Extract probe bytes for routed windows, merging consecutive windows with the same target."""
    routes = _unpack_column(referred, "records", _REFERRAL)
    routes = routes[np.lexsort((routes["position"], routes["target"]))]
    positions = routes["position"]
    targets = routes["target"]
    bounds = run_offsets(targets, positions - np.arange(len(positions)))
    starts = positions[bounds[:-1]]
    ends = positions[bounds[1:] - 1] + length
    regions = _column(shard, "regions").flatten()
    text = shard["text"][0].as_py()
    source_regions = regions.take(
        np.searchsorted(regions.field("position"), starts, side="right") - 1
    )
    return {
        "shard": targets[bounds[:-1]],
        "origin": np.full(len(starts), shard["shard"][0].as_py()),
        "position": starts,
        "doc_id": source_regions.field("doc_id"),
        "start": starts
        + pc.subtract(
            source_regions.field("start"), source_regions.field("position")
        ).to_numpy(),
        "probe": [text[start:end] for start, end in zip(starts, ends, strict=True)],
    }


def _match_probes(
    layout: _DirectoryLayout, shard: pa.Table, probes: pa.Table
) -> Columns:
    """Return spans for probe windows found in the shard and directory entries for the misses."""
    data, offsets = bytes_of(_column(probes, "probe"))
    window_counts = np.diff(offsets) - layout.length + 1
    text = _unpack_column(shard, "text", "u1")
    suffixes = _unpack_column(shard, "suffixes", "<i4")
    is_match = contains(
        text,
        suffixes,
        data,
        starts := ranges(offsets[:-1], window_counts),
        layout.length,
    )
    spans = as_structs(**_covered_spans(probes, window_counts, is_match, layout.length))

    missed = np.zeros(np.count_nonzero(~is_match), _ENTRY)
    missed["fingerprint"] = layout.fingerprints(data, starts[~is_match])
    missed["shard"] = np.repeat(probes["origin"].to_numpy(), window_counts)[~is_match]
    missed["position"] = ranges(probes["position"].to_numpy(), window_counts)[~is_match]
    misses = as_structs(
        **_pack_records_by_key("range", missed["fingerprint"] % layout.ranges, missed)
    )
    return {
        "spans": as_lists(spans, [0, len(spans)]),
        "misses": as_lists(misses, [0, len(misses)]),
    }


def _find_cross_shard_spans(
    shards: DataFrame, texts: DataFrame, length: int, bits: int
) -> DataFrame:
    """Return spans covered by windows that are unique in their shard but also occur in another."""
    (num_entries,) = shards.selectExpr(total("length(lonely)")).first()
    num_partitions = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    layout = _DirectoryLayout(
        length, bits, max(ceil(num_entries / ENTRIES_PER_RANGE), num_partitions)
    )
    index_df = shards.select("shard", "text", "suffixes", "lonely")
    directory = map_partitions(
        index_df,
        partial(_build_directory_entries, layout),
        "range long, records binary",
    )

    def probe_shards(routes: DataFrame) -> DataFrame:
        source_df, target_df = (
            shards.select("shard", "text", name) for name in ("regions", "suffixes")
        )
        probes = map_cogroups(
            source_df, routes, "shard", partial(_build_probes, length), _PROBES
        )
        responses = map_cogroups(
            target_df, probes, "shard", partial(_match_probes, layout), _ANSWERS
        )
        return pin(coalesce_for_output(responses, texts))

    results = probe_shards(
        map_groups(directory, "range", _route_to_next_shard, _REFERRALS)
    )
    if not (misses := results.selectExpr("inline(misses)")).isEmpty():
        fallback_routes = map_cogroups(
            directory, misses, "range", _route_to_remaining_shards, _REFERRALS
        )
        results = results.union(probe_shards(fallback_routes))
    return results.selectExpr("inline(spans)")


@stored_result
def _repeated_spans(
    texts: DataFrame, length: int, shard_bytes: int, bits: int
) -> DataFrame:
    """Return the sorted, maximal duplicate ``spans`` for each ``doc_id`` that has any."""
    shards = _build_shards(
        anchors.find_candidate_regions(texts, length), length, shard_bytes
    )
    spans_df = shards.selectExpr("inline(spans)").union(
        _find_cross_shard_spans(shards, texts, length, bits)
    )
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_df = (
        spans_df.withColumn("is_apart", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("is_apart").over(window_spec))
        .groupBy("doc_id", "run")
        .agg(*aliased_columns(span="struct(min(start) AS start, max(end) AS end)"))
        .groupBy("doc_id")
        .agg(*aliased_columns(spans="sort_array(collect_list(span))"))
    )
    return coalesce_for_output(merged_df, texts)


def remove_repeats(
    documents: DataFrame,
    length: int = 400,
    shard_bytes: int = SHARD_BYTES,
    fingerprint_bits: int = 64,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. Returns one row per document with ``doc_id``,
    ``n_bytes``, the removed ``spans`` (maximal, zero-based, end-exclusive byte ranges), ``kept``
    (the remaining bytes) and ``text`` (those bytes decoded, without partially removed characters).

    Null text is treated as empty, and texts are searched in full regardless of length. Rows with a
    null ID are dropped, and duplicate IDs keep the text that sorts first. Other columns are
    ignored, and empty input produces an empty result. ``shard_bytes`` and ``fingerprint_bits``
    affect only speed and memory usage.
    """
    if not anchors.MIN_LENGTH <= length <= anchors.MAX_LENGTH:
        raise ValueError(
            f"length must lie between {anchors.MIN_LENGTH} and {anchors.MAX_LENGTH}"
        )
    if not 0 < shard_bytes <= SHARD_BYTES:
        raise ValueError(f"shard_bytes must lie between 1 and {SHARD_BYTES}")
    texts = texts_by_id(documents)
    retained_parts_expr = """zip_with(
        array(0) || spans.end, spans.start || array(length(content)),
        (first, stop) -> STRING(substring(content, first + 1, stop - first)))"""
    valid_utf8_expr = (
        "IF(is_valid_utf8(part), part, btrim(make_valid_utf8(part), '\ufffd'))"
    )
    return (
        join_texts(
            texts, _repeated_spans(texts, length, shard_bytes, fingerprint_bits), "left"
        )
        .selectExpr(
            "doc_id", "BINARY(text) AS content", "coalesce(spans, array()) AS spans"
        )
        .selectExpr("*", f"{retained_parts_expr} AS parts")
        .selectExpr(
            "doc_id",
            "BIGINT(length(content)) AS n_bytes",
            "spans",
            "BINARY(array_join(parts, '')) AS kept",
            f"array_join(transform(parts, part -> {valid_utf8_expr}), '') AS text",
        )
    )
