"""Test near-duplicate detection: sketches, exact prefix filtering and connected components."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ebbtide.llm import near_dedup, queries
from ebbtide.llm.arrays import lengths_to_offsets
from ebbtide.llm.components import connected_components
from ebbtide.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from ebbtide.llm.parity import symmetric_difference_lower_bounds, parity_bitmaps
from ebbtide.llm.prefix_filter import pairs_across_components
from ebbtide.llm.set_sketch import JointLikelihood, merge, sketch
from ebbtide.operators.frames import create_local_df
from tests.llm.corpora import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    generate_words,
)
from tests.support import (
    assert_matches_sql,
    to_multiset,
    session_settings,
    count_shuffled_rows,
)


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def find_similar_pairs(texts, width):
    shingle_sets = enumerate(make_shingles(text, width) for text in texts)
    return {
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if left and 5 * len(left & right) >= 4 * len(left | right)
    }


def compute_component_ids(nodes, pairs):
    component_ids = {node: node for node in nodes}
    while unmerged_pairs := [
        pair for pair in pairs if component_ids[pair[0]] != component_ids[pair[1]]
    ]:
        for left, right in unmerged_pairs:
            component_ids[left] = component_ids[right] = min(
                component_ids[left], component_ids[right]
            )
    return component_ids


def generate_near_duplicate_texts():
    """Generate exact duplicates, chained edits, a near-duplicate cluster and texts sharing a passage."""
    rng = random.Random(5)
    numbered_words = [f"w{i}" for i in range(40)]
    chain_words = generate_words(rng, 160)
    base_words = generate_words(rng, 60)
    passage = generate_text(rng, 50)
    long_text = generate_text(rng, 30_000, "ze")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "É",
        "é",
        long_text,
        long_text + " end",
        *["same old story"] * 40,
    ]
    texts += [" ".join(numbered_words[:size]) for size in (9, 11, 30, 38)]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 100, 5)]
    texts += [
        " ".join(rng.choices([word, "?"], [24, 1])[0] for word in base_words)
        for _ in range(90)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 25))}" for _ in range(90)]
    rng.shuffle(texts)
    return texts


def compute_sketches(*sets):
    return sketch(np.concatenate(sets), lengths_to_offsets(list(map(len, sets))), 2048)


@pytest.fixture
def elements():
    return np.random.default_rng(1).integers(0, 2**64, 4000, np.uint64)


def test_merged_sketches_equal_sketch_of_union(elements):
    singleton, left, right, union, empty = compute_sketches(
        elements[:1], elements[1:900], elements[500:], elements, elements[:0]
    )
    assert np.array_equal(merge(merge(singleton, left), merge(right, empty)), union)
    assert singleton.all() and not empty.any()


@pytest.mark.parametrize(
    ("size", "start", "stop"), [(9, 1, 10), (900, 100, 1000), (50, 0, 4000)]
)
def test_register_match_rate_and_estimate_approximate_jaccard_similarity(
    elements, size, start, stop
):
    left, right = compute_sketches(elements[:size], elements[start:stop])
    likelihood = JointLikelihood(
        left[None], right[None], *np.array([[size], [stop - start]])
    )
    assert (left == right).mean() == pytest.approx((size - start) / stop, abs=0.03)
    assert likelihood.estimate()[0] == pytest.approx((size - start) / stop, abs=0.03)


def test_bitmaps_of_any_length_never_overestimate_symmetric_difference(elements):
    sets = [
        elements[start:][:size]
        for start in (0, 3)
        for size in (0, 1, 32, 33, 512, 520, 3000)
    ]
    bitmaps = parity_bitmaps(
        np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
    )
    pairs = list(combinations(range(len(sets)), 2))
    bounds = symmetric_difference_lower_bounds(
        *(bitmaps.take(list(indices)) for indices in zip(*pairs))
    )
    exact = np.array(
        [len(np.setxor1d(sets[left], sets[right])) for left, right in pairs]
    )
    assert (bounds <= exact).all() and (bounds[exact == 1] == 1).all()


def test_sketch_filter_prunes_below_threshold_pairs_before_fetching_text():
    rng, config = random.Random(4), SimilarityConfig()
    edits = [rng.sample(range(1000), 14) for _ in range(30)] + [[7], [500]]
    texts = [
        " ".join("?" if i in positions else f"w{i}" for i in range(1000))
        for positions in edits
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    sketches = pa.record_batch(near_dedup._compute_sketches(config, batch))
    left, right = (
        sketches.take(list(indices))
        for indices in zip(*combinations(range(len(texts)), 2))
    )
    names = [
        *left.schema.names,
        "other_id",
        *(f"other_{name}" for name in left.schema.names[1:]),
    ]
    filtered = near_dedup._filter_pairs_by_sketch(
        config, pa.record_batch(left.columns + right.columns, names)
    )
    candidates = set(zip(*(ids.to_pylist() for ids in filtered.values())))
    true_pairs = find_similar_pairs(texts, 5)
    assert (
        true_pairs
        and true_pairs <= candidates
        and len(candidates - true_pairs) < (len(left) - len(true_pairs)) / 4
    )


def test_query_matches_sql(spark, sample_dir):
    result_df = queries.near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries.NEAR_DUPLICATE_GROUPS_SQL)


def test_corpus_with_large_buckets_matches_brute_force(spark):
    texts = generate_near_duplicate_texts()
    component_ids = compute_component_ids(
        range(len(texts)), find_similar_pairs(texts, 2)
    )
    sizes = [len(make_shingles(text, 2)) for text in texts]
    expected = [
        (id, size, component_ids[id], component_ids[id] == id)
        for id, size in enumerate(sizes)
    ]
    with session_settings(spark, NO_BROADCAST_CONF):
        result_df = near_duplicates(
            make_documents_df(spark, texts),
            SimilarityConfig(shingle_words=2, small_bucket=3),
        )
    assert to_multiset(result_df) == to_multiset(expected)


def test_prefix_filter_has_full_recall_and_few_false_positives(spark):
    texts = [
        text for text in generate_near_duplicate_texts() if text and len(text) < 10_000
    ]
    documents_df = make_documents_df(spark, texts).selectExpr(
        "*", "doc_id DIV 4 AS component_id"
    )
    pairs_df = pairs_across_components(documents_df, 5, Fraction(4, 5))
    candidates = {tuple(sorted(pair)) for pair in pairs_df.collect()}
    true_pairs = {
        pair for pair in find_similar_pairs(texts, 5) if pair[0] // 4 != pair[1] // 4
    }
    assert true_pairs <= candidates and len(candidates) < 2 * len(true_pairs)


def test_templated_texts_yield_few_candidates_and_shuffle_scales_linearly(spark):
    rng, shuffled_row_counts = random.Random(3), []
    slots = np.array([rng.choices(range(10), k=20) for _ in range(2_000)])
    template = " ".join(f"w{i}-{{}}" if i % 10 == 5 else f"w{i}" for i in range(200))
    for count in (500, 2_000):
        slot_values = slots[:count]
        texts = (template.format(*row) for row in slot_values)
        documents_df = make_documents_df(spark, texts).selectExpr(
            "*", "doc_id AS component_id"
        )
        with session_settings(spark, NO_BROADCAST_CONF):
            pairs_df = pairs_across_components(documents_df, 2, Fraction(4, 5))
            shuffled_row_counts.append(count_shuffled_rows(pairs_df))
        # Each differing slot changes 2 of the 199 shingles, so 9 matching slots meet the threshold.
        true_pairs = np.argwhere(
            np.triu((slot_values[:, None] == slot_values).sum(axis=2) >= 9, 1)
        ).tolist()
        candidates = list(map(sorted, pairs_df.collect()))
        assert (
            true_pairs
            and all(pair in candidates for pair in true_pairs)
            and len(candidates) < count
        )
    assert shuffled_row_counts[1] < 4.5 * shuffled_row_counts[0]


def test_connected_components_handles_chains_and_hubs_across_tasks(spark):
    chain = random.Random(2).sample(range(1000, 1200), 200)
    pairs = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100)),
        (-5, 500),
        (7, 7),
    ]
    component_ids = compute_component_ids(
        {node for pair in pairs for node in pair}, pairs
    )
    result_df = connected_components(
        create_local_df(spark, pairs, "a long, b long"), links_per_task=80
    )
    assert to_multiset(result_df) == to_multiset(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


def test_deduplication_preserves_columns_and_handles_null_and_duplicate_ids(spark):
    text = generate_text(random.Random(1), 80)
    rows = [
        (None, text),
        (4, text),
        (4, text),
        (3, text + " more"),
        (5, None),
        (6, None),
    ]
    documents_df = create_local_df(spark, rows, "doc_id long, text string")
    documents_df = add_conflicting_columns(
        documents_df, ["kept", "component_id", "registers", "bucket"]
    )
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset([(3,), (5,), (6,)])


def test_empty_table_has_no_groups(spark):
    assert near_duplicates(make_documents_df(spark, [])).collect() == []
