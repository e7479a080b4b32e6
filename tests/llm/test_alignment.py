"""Test token alignment against both tokenizer libraries and brute-force token pairing."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ebbtide.llm.alignment import AlignmentView, align_corpus
from ebbtide.llm.pieces import PieceModel
from ebbtide.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_alignment
from ebbtide.llm.token_groups import TokenizerPair
from ebbtide.llm.vocabularies import JsonTokenizer, tokenizer_path
from ebbtide.operators.frames import create_local_df
from tests.llm.corpora import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset, session_settings

# Byte-level BPE maps printable bytes to their own code points and the rest, in order, from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(str(tokenizer_path(BYTE_TOKENIZER)))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=str(tokenizer_path(PIECE_MODEL))
    )


@cache
def tokenizers():
    tokenizer_a = JsonTokenizer.load(
        tokenizer_path(BYTE_TOKENIZER), match_special=False
    )
    return TokenizerPair(tokenizer_a, PieceModel.load(tokenizer_path(PIECE_MODEL)))


def a_bytes(key):
    code_points = map(ord, libraries()[0].id_to_token(key))
    return bytes(
        code if code < 256 else NON_PRINTABLE_BYTES[code - 256] for code in code_points
    )


def b_bytes(key):
    piece = (tokenizer_b := libraries()[1]).id_to_piece(key)
    return (
        bytes.fromhex(piece[3:5])
        if tokenizer_b.is_byte(key)
        else piece.replace("▁", " ").encode()
    )


def split_into_groups(text):
    if not text:
        return []
    tokenizer_a, tokenizer_b = libraries()
    a_ids = tokenizer_a.encode(" " + text, add_special_tokens=False).ids
    b_ids = tokenizer_b.encode(text)
    decoded = {b"".join(map(a_bytes, a_ids)), b"".join(map(b_bytes, b_ids))}
    if decoded != {f" {text}".encode()}:
        return []
    groups = []
    offset_diff = 0
    a_ids = a_ids[::-1]
    b_ids = b_ids[::-1]
    while a_ids or b_ids:
        if offset_diff == 0:
            groups.append(([], []))
        if offset_diff <= 0:
            offset_diff += len(a_bytes(a_ids[-1]))
            groups[-1][0].append(a_ids.pop())
        else:
            offset_diff -= len(b_bytes(b_ids[-1]))
            groups[-1][1].append(b_ids.pop())
    return groups


def notation(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def brute_force_alignment(documents):
    """Return the expected per-document metrics and groups, and the expected token pair rows."""
    groups_by_doc = {doc_id: split_into_groups(text) for doc_id, text in documents}
    pairs_by_doc = {
        doc_id: [*(p for group in groups for p in product(*group))]
        for doc_id, groups in groups_by_doc.items()
    }
    counts = Counter(pair for pairs in pairs_by_doc.values() for pair in set(pairs))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    best_pairs = {
        pair for pair, count in counts.items() if count == max_counts[pair[0]]
    }
    metrics = [
        (
            doc_id,
            *(
                sum(len(group[side]) for group in groups_by_doc[doc_id])
                for side in (0, 1)
            ),
            len(groups_by_doc[doc_id]),
            len(pairs),
            sum(pair in best_pairs for pair in pairs),
            sum(map(counts.get, pairs)),
            notation(groups_by_doc[doc_id]),
        )
        for doc_id, pairs in pairs_by_doc.items()
    ]
    return metrics, [
        (*pair, count, pair in best_pairs) for pair, count in counts.items()
    ]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text("ab é\n▁日🙂'1.=") | st.text(), min_size=1, max_size=5))
def test_groups_end_at_shared_token_boundaries(texts):
    actual = tokenizers().align(pa.array(texts)).notation()
    assert actual == [notation(split_into_groups(text)).encode() for text in texts]


@pytest.mark.parametrize(
    ("plan", "pairs_per_pass"), [({}, 10**6), (NO_BROADCAST_CONF, 250)]
)
def test_edge_cases_and_duplicates_match_brute_force(spark, plan, pairs_per_pass):
    rng = random.Random(6)
    texts = [
        generate_text(rng, 30, lang) for lang in ("ka", "ze", "ру") for _ in range(4)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "marked▁word",
        "=" * 3_000,
        "ha" * 500,
        generate_text(rng, 30_000),
    ]
    texts += [texts[0]] * 15 + [texts[5], texts[5] + " "]
    invalid_ids_df = create_local_df(
        spark, [(None, "no id"), (0, texts[0]), (1, "я")], "doc_id long, text string"
    )
    documents_df = add_conflicting_columns(
        make_documents_df(spark, texts).union(invalid_ids_df),
        ["digest", "copies", "groups"],
    )
    with session_settings(spark, plan):
        result = align_corpus(documents_df, tokenizers(), pairs_per_pass=pairs_per_pass)

    expected_metrics, expected_pairs = brute_force_alignment(enumerate(texts))
    assert len(expected_pairs) > 2 * 250 and to_multiset(result.pairs) == to_multiset(
        expected_pairs
    )
    actual_metrics = (
        (*row, notation(groups)) for *row, groups in result.documents.collect()
    )
    assert to_multiset(actual_metrics) == to_multiset(expected_metrics)


def test_each_distinct_text_is_aligned_once(spark):
    aligned_count = spark.sparkContext.accumulator(0)

    def format_and_count(alignment):
        aligned_count.add(len(notations := alignment.notation()))
        return pa.array(notations)

    documents_df = make_documents_df(spark, ["one", "two", "one "] * 40, partitions=6)
    result = align_corpus(
        documents_df, tokenizers(), AlignmentView("written", "binary", format_and_count)
    )
    assert aligned_count.value == 3 and result.documents.count() == 120


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_tokens_has_no_pairs(spark, texts):
    result = align_corpus(make_documents_df(spark, texts), tokenizers())
    assert sorted(result.documents.collect()) == [
        (doc_id, *[0] * 6, []) for doc_id in range(len(texts))
    ]
    assert result.pairs.isEmpty()


def test_sample_documents_match_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    metrics, _ = brute_force_alignment(zip(table["doc_id"], table["text"]))
    expected = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in metrics
    ]
    assert to_multiset(tokenizer_alignment(spark, sample_dir)) == to_multiset(expected)
