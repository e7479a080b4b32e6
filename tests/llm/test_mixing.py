"""Test mixing sources to target weights."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from ebbtide.llm import queries
from ebbtide.llm.mixing import (
    LEVELS,
    MixtureConfig,
    mix_sources,
    sample_mixture_documents,
    token_budgets,
)
from ebbtide.operators.frames import create_local_df
from tests.llm.corpora import add_conflicting_columns
from tests.support import to_multiset, run_sql

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def make_corpus(spark, leaves):
    rows = [
        (id, "w " * size, lang, source)
        for id, (lang, source, size) in enumerate(leaves)
    ]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


def test_unused_budget_is_redistributed_to_siblings_before_ancestors(spark):
    leaves = [("en", "a", 10), ("en", "b", 900), ("en", "c", 900), ("de", "a", 40)]
    leaves += [("en", "d", 900), ("fr", "d", 900), ("en", "e", 100), ("en", "off", 900)]
    config = MixtureConfig(
        domain_of={
            "a": "web",
            "b": "web",
            "c": "web",
            "d": "books",
            "e": "code",
            "off": "code",
        },
        domain_weights={"web": 2},
        source_weights={"b": 3, "off": 0},
        total_tokens=1075,
    )
    result_df = token_budgets(make_corpus(spark, leaves), config).select(
        "lang", "source", "budget"
    )
    # Code has only 100 tokens, so web and books split 975 at 2:1. German web fills only 40 of its 325,
    # so English web gets 610. Source a has only 10, so b and c split the remaining 600 at 3:1.
    budgets = [10, 450, 150, 40, 163, 162, 100, 0]
    assert to_multiset(result_df) == to_multiset(
        (*leaf[:2], budget) for leaf, budget in zip(leaves, budgets)
    )


def compute_expected_allocation(capacities, config, budget, depth=0):
    """Allocate a budget by weight, redistributing any excess to children with spare capacity."""
    if depth == len(LEVELS):
        return dict.fromkeys(capacities, budget)
    subtrees = defaultdict(dict)
    for leaf, capacity in capacities.items():
        subtrees[leaf[depth]][leaf] = capacity
    weights = config.weights(LEVELS[depth])
    allocated = dict.fromkeys(subtrees, 0.0)
    for _ in subtrees:
        under_capacity = [
            name for name in subtrees if allocated[name] < sum(subtrees[name].values())
        ]
        rate = (budget - sum(allocated.values())) / (
            sum(map(weights.get, under_capacity)) or 1
        )
        for name in under_capacity:
            allocated[name] = min(
                allocated[name] + rate * weights[name], sum(subtrees[name].values())
            )
    child_allocations = (
        compute_expected_allocation(subtrees[name], config, allocated[name], depth + 1)
        for name in subtrees
    )
    return {
        leaf: share for shares in child_allocations for leaf, share in shares.items()
    }


@pytest.mark.parametrize("seed", range(3))
def test_random_tree_budgets_match_weighted_water_filling(spark, seed):
    rng = random.Random(seed)
    levels = ("xyz", "deu", "abcdefg")
    weights = ({name: rng.randint(1, 9) for name in level} for level in levels)
    domain_by_source = {source: rng.choice("xyz") for source in levels[2]}
    config = MixtureConfig(
        domain_by_source, *weights, total_tokens=rng.randint(500, 3000)
    )
    pairs = rng.sample(list(product(*levels[1:])), 14)
    leaves = [(*pair, rng.choice([3, 40, 200, 900])) for pair in pairs]
    capacities = {
        (domain_by_source[source], lang, source): size for lang, source, size in leaves
    }
    expected = compute_expected_allocation(capacities, config, config.total_tokens)
    budgets = (
        token_budgets(make_corpus(spark, leaves), config)
        .select(*LEVELS, "budget")
        .collect()
    )
    assert {row[:3]: row.budget for row in budgets} == pytest.approx(
        expected, abs=len(LEVELS)
    )
    assert sum(row.budget for row in budgets) == round(sum(expected.values()))


def test_each_leaf_fills_budget_in_epoch_and_seeded_hash_order(spark):
    rng = random.Random(0)
    leaves = [("en", rng.choice("aaaaaabbc"), rng.randint(1, 30)) for _ in range(400)]
    documents_df = make_corpus(spark, leaves)
    config = MixtureConfig(total_tokens=4500, max_epochs=4, seed=7)
    candidates_df = documents_df.selectExpr(
        "*", "explode(sequence(0, 3)) AS epoch"
    ).orderBy("epoch", F.expr("shiftrightunsigned(xxhash64(7L, epoch, doc_id), 11)"))
    tokens_by_source, expected = defaultdict(int), []
    for row in candidates_df.collect():
        size = leaves[row.doc_id][2]
        offset = tokens_by_source[row.source]
        if offset < 1500:
            expected.append(
                (row.doc_id, row.epoch, offset, size, min(size, 1500 - offset))
            )
        tokens_by_source[row.source] += size
    assert to_multiset(mix_sources(documents_df, config).drop(*LEVELS)) == to_multiset(
        expected
    )
    assert {epoch for _, epoch, *_ in expected} >= {0, 1}


def test_sampling_breaks_hash_ties_by_doc_id(spark):
    # Use an isolated session in which every hash maps to the same sort key.
    isolated_spark = spark.newSession()
    isolated_spark.udf.register(
        "shiftrightunsigned", lambda hash_value, bits: 0, "long"
    )
    documents_df = (
        make_corpus(isolated_spark, [("en", "a", 3)] * 20)
        .orderBy(F.desc("doc_id"))
        .repartition(3)
    )
    mixture_df = mix_sources(documents_df, MixtureConfig(total_tokens=14))
    expected = [(doc_id, 3 * doc_id, min(3, 14 - 3 * doc_id)) for doc_id in range(5)]
    assert to_multiset(
        mixture_df.select("doc_id", "token_offset", "tokens_taken")
    ) == to_multiset(expected)


def test_query_allocates_budget_by_domain_weights(spark, sample_dir):
    _, texts = run_sql(sample_dir, "SELECT text FROM documents")
    word_count = sum(len(text.split()) for (text,) in texts)
    mixture_df = queries.training_mixture(spark, sample_dir)
    tokens_by_domain = dict(mixture_df.groupBy("domain").sum("tokens_taken").collect())
    assert sum(tokens_by_domain.values()) == word_count
    targets = {
        "web": word_count * 0.5,
        "books": word_count * 0.3,
        "reference": word_count * 0.2,
    }
    assert tokens_by_domain == pytest.approx(targets, abs=1)


def test_edge_case_rows_repeat_up_to_max_epochs_when_budget_exceeds_corpus(spark):
    rows = [
        (1, "a b", None, None),
        (2, None, "en", "s"),
        (3, " ", "en", "s"),
        (None, "a", "", ""),
    ]
    rows += [(4, "long " * 200_000, "en", "it's"), (1, "a b", None, None)]
    documents_df = add_conflicting_columns(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA), ["domain", "epoch", "n_tokens"]
    )
    config = MixtureConfig(source_weights={"it's": 2}, corpus_share=9, max_epochs=2)
    mixture_df = sample_mixture_documents(documents_df, config)
    assert mixture_df.columns == documents_df.columns
    assert to_multiset(mixture_df.select("doc_id")) == {(1,): 2, (4,): 2}


def test_empty_table_returns_empty_mixture(spark):
    assert mix_sources(make_corpus(spark, []), MixtureConfig()).collect() == []


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="0 or more"):
        MixtureConfig(language_weights={"en": -1})
