"""Test byte-level substring deduplication and the underlying suffix arrays."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbtide.llm import corpus, queries, repeats
from ebbtide.llm.repeats import remove_repeats
from ebbtide.llm.suffix_array import compute_lcp_array, contains, sort_suffixes
from ebbtide.operators import skew
from ebbtide.operators.frames import create_local_df
from ebbtide.sources.scratch import pin
from tests.llm.corpora import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset, run_sql, session_settings

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 20])
).map(b"".join)


def brute_force_remove_repeats(texts, length):
    """Yield the original bytes, removed spans and remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]

    def hash_windows(content):
        return (
            hash(content[start : start + length])
            for start in range(len(content) - length + 1)
        )

    counts = Counter(
        window_hash for content in contents for window_hash in hash_windows(content)
    )
    for content in contents:
        removal_mask = bytearray(len(content))
        for start, window_hash in enumerate(hash_windows(content)):
            if counts[window_hash] > 1:
                removal_mask[start : start + length] = b"x" * length
        remaining = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        yield content, [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], remaining


@settings(deadline=None)
@given(REPETITIVE_BYTES_STRATEGY, REPETITIVE_BYTES_STRATEGY, st.integers(1, 50))
def test_suffix_array_lcp_and_search_match_brute_force(content, probe, length):
    text = np.frombuffer(content, np.uint8)
    expected = sorted(content[start:] for start in range(len(content)))
    suffix_array = sort_suffixes(text)
    assert [content[start:] for start in suffix_array] == expected
    expected_lcp = [
        min(len(commonprefix(pair)), length) for pair in zip([b"", *expected], expected)
    ]
    assert compute_lcp_array(text, suffix_array, length).tolist() == expected_lcp
    starts = np.arange(len(probe) - length + 1)
    full_windows = suffix_array[suffix_array + length <= len(text)]
    actual = contains(
        text, full_windows, np.frombuffer(probe, np.uint8), starts, length
    )
    assert actual.tolist() == [
        probe[start : start + length] in content for start in starts
    ]


def test_query_matches_brute_force(spark, sample_dir):
    ids, texts = zip(*run_sql(sample_dir, "SELECT doc_id, text FROM documents")[1])
    expected = [
        (
            id,
            len(content),
            len(content) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for id, (content, spans, remaining) in zip(
            ids, brute_force_remove_repeats(texts, 400)
        )
    ]
    assert to_multiset(queries.repeated_passages(spark, sample_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(("length", "shard_bytes"), [(16, 300), (60, 2_000)])
def test_repeats_are_found_across_many_small_shards(spark, length, shard_bytes):
    rng = random.Random(length)
    source = generate_text(rng, 400, "ру")
    long_text = generate_text(rng, 25_000, "ze")
    boundary_text = rng.randbytes(90).hex()
    slices = [(rng.randrange(2000), rng.randrange(150)) for _ in range(120)]
    texts = [
        f"{generate_text(rng, 9)}{source[start : start + size]}{generate_text(rng, 5)}"
        for start, size in slices
    ]
    texts += ["a" * 120_000, "b" * length, "c" * (length + 1), "xyz" * 50]
    texts += [*EDGE_CASE_TEXTS, long_text, long_text[40_000:110_000]]
    texts += [
        boundary_text[:length],
        f"<{boundary_text[:length]}>",
        boundary_text[-length + 1 :],
        f"({boundary_text[-length + 1 :]})",
    ]
    with session_settings(spark, NO_BROADCAST_CONF):
        actual = sorted(
            remove_repeats(
                make_documents_df(spark, texts), length, shard_bytes
            ).collect()
        )
    for row, (content, spans, remaining) in zip(
        actual, brute_force_remove_repeats(texts, length), strict=True
    ):
        assert (row.n_bytes, list(map(tuple, row.spans)), row.kept) == (
            len(content),
            spans,
            remaining,
        )


def test_finds_all_repeats_despite_fingerprint_collisions(spark):
    rng = random.Random(3)
    source = generate_text(rng, 300)
    slices = [(rng.randrange(1500), rng.randrange(150)) for _ in range(60)]
    texts = [source[start : start + size] for start, size in slices]
    result_df = remove_repeats(
        make_documents_df(spark, texts), 30, shard_bytes=100, fingerprint_bits=7
    )
    expected = [spans for _, spans, _ in brute_force_remove_repeats(texts, 30)]
    assert [
        list(map(tuple, row.spans)) for row in sorted(result_df.collect())
    ] == expected


def test_repeats_do_not_span_documents_and_output_text_is_valid_utf8(spark):
    shared = "0123456789abcdefghij"
    rows = [(1, "KLMNOPQRST"), (2, "UVWXYZ!?#%"), *[(3, "KLMNOPQRSTUVWXYZ!?#%")] * 2]
    rows += [(4, f"x{shared}é."), (5, f"y{shared}è,"), (None, "KLMNOPQRSTUVWXYZ!?#%")]
    documents_df = add_conflicting_columns(
        create_local_df(spark, rows, "doc_id int, text string"), ["spans", "kept"]
    )
    result_df = remove_repeats(documents_df.coalesce(1), 16).select(
        "doc_id", "text", "kept"
    )
    unchanged = [(id, text, text.encode()) for id, text in rows[:3]]
    assert to_multiset(result_df) == to_multiset(
        [*unchanged, (4, "x.", b"x\xa9."), (5, "y,", b"y\xa8,")]
    )


def test_small_corpus_writes_few_files_despite_many_shuffle_partitions(
    spark, monkeypatch
):
    rng, file_counts = random.Random(5), {}
    shared = [generate_text(rng, 20) for _ in range(30)]
    texts = [
        f"{generate_text(rng, 9)} {rng.choice(shared)} {rng.choice(shared)}"
        for _ in shared
    ]

    def pin_and_count_files(df):
        pinned_df = pin(df)
        if "text" not in df.columns:
            file_counts[tuple(df.columns)] = len(pinned_df.inputFiles())
        return pinned_df

    for module in corpus, repeats, skew:
        monkeypatch.setattr(module, "pin", pin_and_count_files)
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, NO_BROADCAST_CONF | many_partitions_conf):
        actual = sorted(
            remove_repeats(pin(make_documents_df(spark, texts)), 40).collect()
        )
    assert [row.kept for row in actual] == [
        remaining for _, _, remaining in brute_force_remove_repeats(texts, 40)
    ]
    assert list(file_counts.values()) == [1] * 4


def test_minimum_repeat_length_is_measured_in_bytes_not_words(spark):
    short_text, long_text = (
        " ".join(f"{letter}{i:03}" for i in range(80)) for letter in "ab"
    )
    texts = [f"({short_text})", f"[{short_text}]", f"({long_text}.)", f"[{long_text}.]"]
    actual = sorted(remove_repeats(make_documents_df(spark, texts)).collect())
    assert len(short_text) == 399
    assert [row.text for row in actual] == [*texts[:2], "()", "[]"]


def test_empty_table_has_no_repeats(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
