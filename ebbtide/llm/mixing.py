"""Weighted corpus mixing over a hierarchy of domains, languages and sources.

The token budget is allocated top-down: each node splits its budget among its children by weight.
Budget that a child cannot use is redistributed to its siblings, and returns to the level above only
when they are all at capacity. Each leaf then samples its documents in a seeded random order,
different for every epoch, until its budget is exhausted.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.expressions import lookup_expr, aliased_columns, text
from ebbtide.llm.corpus import (
    filter_by_id,
    deduplicate_by_id,
    stored_result,
    text_or_empty,
)
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.skew import join_lookup
from ebbtide.sources.scratch import pin

LEVELS = ["domain", "lang", "source"]
UNKNOWN = "unknown"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings. Weights are relative among siblings; a weight of 0 excludes a node.

    ``domain_of`` maps sources to domains, defaulting to ``unknown``. Nodes with no explicit weight
    use ``other_weight``. The budget is ``total_tokens`` if set, otherwise ``corpus_share`` of all
    tokens. Each document is sampled at most ``max_epochs`` times.
    """

    domain_of: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            weight for level in LEVELS for weight in self.weights(level).values()
        ]
        values = [
            *weights,
            self.other_weight,
            self.corpus_share,
            self.total_tokens or 0,
        ]
        if not all(0 <= value < inf for value in values) or self.max_epochs < 1:
            raise ValueError(
                "weights and budgets must be 0 or more, and max_epochs 1 or more"
            )

    def weights(self, level: str) -> Mapping[str, float]:
        by_level = self.domain_weights, self.language_weights, self.source_weights
        return by_level[LEVELS.index(level)]


def _lookup_or_default(column: str, mapping: Mapping[str, str], default: str) -> str:
    return (
        f"coalesce({lookup_expr(column, mapping)}, {default})" if mapping else default
    )


def _weight(recipe: MixtureConfig, level: str) -> str:
    weights = {
        name: f"{float(weight)!r}D" for name, weight in recipe.weights(level).items()
    }
    return _lookup_or_default(level, weights, f"{float(recipe.other_weight)!r}D")


def _count_document_tokens(
    documents: DataFrame, recipe: MixtureConfig, tokens: Column | None
) -> DataFrame:
    """Return the leaf keys and ``n_tokens`` of every document with at least one token."""
    tokens = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        if tokens is None
        else tokens
    )
    key_columns = aliased_columns(
        **{name: f"coalesce(STRING({name}), {text(UNKNOWN)})" for name in LEVELS[1:]}
    )
    token_counts = deduplicate_by_id(documents).select(
        "doc_id", *key_columns, tokens.cast("long").alias("n_tokens")
    )
    domains = {source: text(domain) for source, domain in recipe.domain_of.items()}
    domain = F.expr(_lookup_or_default("source", domains, text(UNKNOWN)))
    return pin(token_counts.withColumn("domain", domain)).filter("n_tokens > 0")


def _divide(nodes: DataFrame, parent_keys: list[str], level: str) -> DataFrame:
    """Split each parent's ``budget`` among its children by weight, capped at their ``capacity``.

    Uses weighted water-filling: every child gets the same rate of tokens per unit weight, up to its
    capacity. With children sorted by ``capacity / weight``, that rate is the maximum ratio of
    remaining budget to remaining weight after filling any prefix of them.
    """
    sibling_window = Window.partitionBy(*parent_keys)
    asc_window = sibling_window.orderBy(F.expr("capacity / weight"), level)
    running_window = asc_window.rowsBetween(Window.unboundedPreceding, 0)
    desc_window = sibling_window.orderBy(
        F.expr("capacity / weight").desc(), F.desc(level)
    )
    remaining_budget = (
        F.col("budget") - F.sum("capacity").over(running_window) + F.col("capacity")
    )
    unsaturated_share = "IF(capacity <= rate * weight, 0, rate * weight)"
    return (
        nodes.withColumn("rate", remaining_budget / F.sum("weight").over(desc_window))
        .withColumn("rate", F.max("rate").over(sibling_window))
        # Round the running total instead of each share to preserve the sum.
        .withColumn(
            "mark",
            F.round(F.sum(F.expr(unsaturated_share)).over(running_window)).cast("long"),
        )
        .withColumn("share", F.col("mark") - F.lag("mark", 1, 0).over(asc_window))
        .selectExpr(
            *parent_keys,
            level,
            "IF(capacity <= rate * weight, capacity, least(share, capacity)) AS budget",
        )
    )


def _allocate_budgets(token_counts: DataFrame, recipe: MixtureConfig) -> DataFrame:
    leaves = pin(
        token_counts.groupBy(*LEVELS).agg(
            *aliased_columns(documents="count(*)", tokens="sum(n_tokens)")
        )
    )
    total = recipe.total_tokens
    if total is None:
        total = round(
            recipe.corpus_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
        )
    active_leaves = leaves.filter(
        " AND ".join(f"{_weight(recipe, level)} > 0" for level in LEVELS)
    )
    budgets = None
    for depth, level in enumerate(LEVELS):
        parent_keys = LEVELS[:depth]
        nodes = active_leaves.groupBy(*parent_keys, level).agg(
            *aliased_columns(
                capacity=f"sum(tokens) * {recipe.max_epochs}",
                weight=_weight(recipe, level),
            )
        )
        with_budget = (
            nodes.join(budgets, parent_keys)
            if parent_keys
            else nodes.withColumn("budget", F.lit(total))
        )
        budgets = _divide(with_budget, parent_keys, level)
    return leaves.join(budgets, LEVELS, "left").fillna({"budget": 0})


@stored_result
def token_budgets(
    documents: DataFrame, recipe: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return ``documents``, ``tokens`` and ``budget`` per leaf, to preview a recipe."""
    return _allocate_budgets(_count_document_tokens(documents, recipe, tokens), recipe)


@stored_result
def mix_sources(
    documents: DataFrame, recipe: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Sample a mixture, with one row per sampled document per epoch.

    Returns ``doc_id``, ``domain``, ``lang``, ``source``, the zero-based ``epoch``, the
    ``token_offset`` in the leaf's token stream, ``n_tokens`` and ``tokens_taken``. ``tokens_taken``
    is below ``n_tokens`` only for a leaf's last document, and sums to exactly the budget, or to the
    corpus capacity if that is lower. ``tokens`` is the token count expression, and defaults to the
    word count.

    A null language or source becomes ``unknown``. Documents without tokens, including null texts,
    are never sampled; very long documents are sampled like any other. Hash ties are broken by id.
    Rows with a null id are skipped, and rows that share an id are deduplicated to the text that
    sorts first. Other columns are ignored, and empty input produces an empty result.

    An epoch of n documents is sorted in about sqrt(n) slices, so no task sorts a whole leaf.
    """
    token_counts = _count_document_tokens(documents, recipe, tokens)
    budgets = pin(_allocate_budgets(token_counts, recipe).filter("budget > 0"))
    candidates = pin(
        join_lookup(token_counts, budgets, LEVELS, "inner")
        .selectExpr("*", "explode(sequence(0, INT((budget - 1) DIV tokens))) AS epoch")
        .selectExpr(
            "*",
            f"shiftrightunsigned(xxhash64({recipe.seed}L, epoch, doc_id), 11) AS draw",
        )
        .selectExpr("*", f"floor(draw / {2**53}D * ceil(sqrt(documents))) AS slice")
    )
    slice_keys = [*LEVELS, "epoch", "slice"]
    epoch_window = Window.partitionBy(*LEVELS, "epoch").orderBy("slice")
    slice_offsets = (
        candidates.groupBy(*slice_keys)
        .agg(*aliased_columns(size="sum(n_tokens)"))
        .select(
            *slice_keys,
            (F.sum("size").over(epoch_window) - F.col("size")).alias("shift"),
        )
    )
    running_tokens = F.sum("n_tokens").over(
        Window.partitionBy(*slice_keys).orderBy("draw", "doc_id")
    )
    return (
        candidates.join(slice_offsets, slice_keys)
        .withColumn(
            "token_offset", running_tokens + F.expr("epoch * tokens + shift - n_tokens")
        )
        .filter("token_offset < budget")
        .selectExpr(
            "doc_id",
            *LEVELS,
            "epoch",
            "token_offset",
            "n_tokens",
            "least(n_tokens, budget - token_offset) AS tokens_taken",
        )
    )


def sample_mixture_documents(
    documents: DataFrame, recipe: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return each document in full and unchanged, once per epoch that ``mix_sources`` samples it."""
    samples = mix_sources(documents, recipe, tokens)
    (last_epoch,) = samples.selectExpr("coalesce(max(epoch), 0)").first()
    epoch_samples = (
        samples.filter(f"epoch = {epoch}") for epoch in range(last_epoch + 1)
    )
    return union_by_name(
        filter_by_id(documents, sample, keep=True) for sample in epoch_samples
    )
