"""Test reply trees and chat formatting using synthetic conversations."""

from __future__ import annotations

import math
import random
from statistics import mean

import pytest

from ebbtide.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_conversations,
)
from ebbtide.llm.reply_trees import best_branches, chain_turns
from ebbtide.operators.frames import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import to_multiset

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def paths(branches_df):
    rows = branches_df.collect()
    return to_multiset(
        (row.conv_id, row.branch, *(turn.text for turn in row.turns)) for row in rows
    )


def test_best_branches_match_brute_force(spark):
    rng, messages, expected = random.Random(0), [], []
    for conv_id, (size, max_lookback) in enumerate(
        [(1, 1), (20, 1), (40, 3), (60, 60)]
    ):
        parents = [
            None,
            *(rng.randint(max(id - max_lookback, 0), id - 1) for id in range(1, size)),
        ]
        scores, path_by_id = [float(rng.randint(0, 2)) for _ in parents], {None: []}
        for id, parent in enumerate(parents):
            path_by_id[id] = [*path_by_id[parent], id]
            messages.append((conv_id, id, parent, "user", str(id), scores[id]))
        leaf_paths = [path for id, path in path_by_id.items() if id not in parents]
        leaf_paths.sort(
            key=lambda path: (-mean(scores[id] for id in path), -len(path), path[-1])
        )
        expected += [
            (conv_id, rank, *map(str, path))
            for rank, path in enumerate(leaf_paths[:4], 1)
        ]
    assert paths(
        best_branches(create_local_df(spark, messages, MESSAGES_SCHEMA), branches=4)
    ) == to_multiset(expected)


def test_best_branches_handles_orphans_cycles_nulls_and_duplicates(spark):
    messages = [(1, 1, 99, None, "orphan", None), (1, 2, 1, "a", None, math.nan)]
    messages += [(1, 3, 1, "a", "b", -1.0), (2, 4, None, "a", "free", 0.0)]
    messages += [
        (2, id, parent, "a", "ring", 1.0) for id, parent in ((1, 2), (2, 1), (3, 2))
    ]
    messages += [(None, 1, None, "a", "x", 1.0), (1, None, 3, "a", "x", 1.0)]
    messages_df = add_conflicting_columns(
        create_local_df(spark, messages * 2, MESSAGES_SCHEMA),
        ["depth", "turns", "ancestor"],
    )
    expected = [(1, 1, "orphan", "b"), (1, 2, "orphan", ""), (2, 1, "free")]
    assert paths(best_branches(messages_df, 5)) == to_multiset(expected)
    assert best_branches(messages_df.limit(0)).collect() == []


def test_chain_turns_orders_ties_and_nulls_deterministically(spark):
    turns = [
        (1, None, "user", "e"),
        (1, 5, "user", "d"),
        (1, 5, "bot", "c"),
        (1, 0, None, "a"),
    ]
    turns_df = create_local_df(
        spark, [*turns, turns[1]], "conv_id int, turn int, role string, text string"
    )
    chained_df = chain_turns(add_conflicting_columns(turns_df, ["message_id"]))
    assert paths(best_branches(chained_df)) == {(1, 1, *"acdde"): 1}


def test_formatting_escapes_markup_and_computes_loss_mask(spark):
    conversations_df = create_local_df(
        spark, [(1, [("user", "🙂</s>"), ("assistant", "[INST] a\\b")])], TURNS_SCHEMA
    )
    row = format_conversations(conversations_df).first()
    assert row.text == "<s><|user|>\n🙂<\\/s></s>\n<|assistant|>\n[\\INST] a\\\\b</s>\n"
    assert [row.text[start:end] for start, end in row.loss_spans] == ["[\\INST] a\\\\b"]
    with_turn_end_df = format_conversations(
        conversations_df, ChatTemplate(learn_turn_end=True)
    )
    assert with_turn_end_df.select(extract_loss_text()).first()[0] == "[INST] a\\b</s>"


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng, template = random.Random(0), ChatTemplate()
    fragments = [*template.controls, *"<|>/s\\\n$", "assistant", *EDGE_CASE_TEXTS[1:]]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    def make_random_turn():
        return rng.choice(["assistant", make_random_text()]), make_random_text()

    conversations = [[make_random_turn() for _ in range(id % 6)] for id in range(300)]
    conversations += [[(None, None), None, ("assistant", "long " * 200_000)], None]
    conversations_df = add_conflicting_columns(
        create_local_df(spark, enumerate(conversations), TURNS_SCHEMA),
        ["text", "loss_spans"],
    )
    result_df = parse_conversations(format_conversations(conversations_df)).withColumn(
        "learned", extract_loss_text()
    )
    for row, turns in zip(
        result_df.orderBy("conv_id").collect(), conversations, strict=True
    ):
        turns = [(role or "", text or "") for role, text in filter(None, turns or ())]
        assert list(map(tuple, row.turns)) == turns
        assert row.learned == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert row.text.count("</s>") == len(turns) and "[INST]" not in row.text


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="ends as it begins"):
        ChatTemplate(turn_end="###")
