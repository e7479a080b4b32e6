"""Tests for tokenizers and token ID files."""

from __future__ import annotations

import random
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ebbtide.llm import queries
from ebbtide.llm.pieces import PieceModel, _Segmenter, decode_pieces, encode_pieces
from ebbtide.llm.token_files import TokenFiles, TokenLayout
from ebbtide.llm.vocabularies import JsonTokenizer, tokenizer_path
from ebbtide.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset, column, list_data_files, run_sql

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 '.,-=1é×日🙂",
    "  ",
    "the",
    "ing",
    "'s",
    "ll",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
TEXTS_STRATEGY = st.lists(st.text() | EDGE_CASE_TEXT_STRATEGY, min_size=1)


@pytest.fixture(scope="module")
def pieces():
    return PieceModel.load(tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def piece_library(pieces):
    return SentencePieceProcessor(model_proto=pieces.content)


@pytest.fixture(scope="module")
def byte_bpe():
    return JsonTokenizer.load(tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library_ids(byte_bpe):
    reference = Tokenizer.from_str(byte_bpe.definition)
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def sample_texts(sample_dir):
    return run_sql(sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")[1]


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS_STRATEGY)
def test_piece_model_matches_sentencepiece_and_round_trips(
    pieces, piece_library, texts
):
    encoded = pieces.encode(pa.array(texts))
    assert pieces.decode(encoded).to_pylist() == texts
    for text, ids in zip(texts, encoded.to_pylist(), strict=True):
        assert ids == piece_library.encode(text) or "▁" in text


def test_unigram_model_selects_most_likely_segmentation(pieces, tmp_path):
    # Keep the same pieces and scores, but patch the serialized model type to unigram.
    head, _, tail = pieces.content.rpartition(b"\x18\x02 ")
    (path := tmp_path / "unigram.model").write_bytes(head + b"\x18\x01 " + tail)
    model = PieceModel.load(path)
    reference = SentencePieceProcessor(str(path))
    texts = generate_text(random.Random(0), 300, "ze").split() + [
        "internationalisation",
        "a🙂b",
    ]
    encoded = model.encode(pa.array(texts)).to_pylist()
    assert not model.is_bpe and encoded != pieces.encode(pa.array(texts)).to_pylist()
    for text, ids in zip(texts, encoded, strict=True):
        assert reference.decode(ids) == text
        assert sum(map(reference.get_score, ids)) == sum(
            map(reference.get_score, reference.encode(text))
        )


def enumerate_segmentations(word, pieces):
    prefixes = (piece for piece in pieces if word.startswith(piece))
    segmentations = [
        [prefix, *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(word[len(prefix) :], pieces)
    ]
    return segmentations if word else [[]]


@settings(deadline=None)
@given(
    longer=st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-4, -2)),
    words=st.lists(st.text("ab", max_size=8)),
)
def test_segmenter_breaks_ties_by_longest_last_piece(longer, words):
    def ranking_key(pieces):
        return sum(map(scores.get, pieces)), [len(piece) for piece in reversed(pieces)]

    scores = {"a": -1, "b": -1, **longer}
    expected = [
        max(enumerate_segmentations(word, scores), key=ranking_key) for word in words
    ]
    assert sorted(_Segmenter(scores, is_bpe=False).segment(words)) == list(
        enumerate(expected)
    )


def test_piece_round_trip_query_matches_sentencepiece(
    spark, sample_dir, sample_texts, piece_library
):
    actual = queries.piece_round_trip(spark, sample_dir).orderBy("doc_id").collect()
    expected = [(doc_id, piece_library.encode(text)) for doc_id, text in sample_texts]
    assert list(map(tuple, actual)) == [
        (doc_id, len(ids), True, ids) for doc_id, ids in expected
    ]


def test_edge_case_rows_round_trip(spark, pieces, piece_library):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 999,
        "ab" * 20_000,
        generate_text(random.Random(0), 50_000),
        "▁a ▁",
    ]
    documents_df = add_conflicting_columns(
        make_documents_df(spark, texts * 2), ["token_ids", "decoded"]
    )
    rows = sorted(
        decode_pieces(encode_pieces(documents_df, pieces), pieces, "decoded").collect()
    )
    assert [row.decoded for row in rows] == [text or "" for text in texts * 2]
    rows_without_space_marker = [row for row in rows if "▁" not in row.decoded]
    assert all(
        row.token_ids == piece_library.encode(row.decoded)
        for row in rows_without_space_marker
    )
    assert encode_pieces(make_documents_df(spark, []), pieces).collect() == []


def test_special_and_invalid_ids_decode_to_placeholders(spark, pieces):
    rows = [(None,), ([1, 2],), ([0, None, 10**6],), ([3 + 0xC3],)]
    decoded_df = decode_pieces(
        create_local_df(spark, rows, "token_ids array<long>"), pieces
    )
    assert column(decoded_df, "text") == ["", "", "⁇  ⁇  ⁇ ", "�"]


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS_STRATEGY)
def test_per_word_encoding_matches_full_text_encoding(byte_bpe, library_ids, texts):
    assert byte_bpe.encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_special_tokens_can_be_encoded_as_plain_text(name):
    reference = Tokenizer.from_file(str(tokenizer_path(name)))
    texts = EDGE_CASE_TEXTS[1:]
    reference.encode_special_tokens = True
    actual = JsonTokenizer.load(tokenizer_path(name), match_special=False).encode(
        pa.array(texts)
    )
    expected = reference.encode_batch(texts, add_special_tokens=False)
    assert actual.to_pylist() == [encoding.ids for encoding in expected]


def test_stored_token_ids_query_matches_reference_tokenizer(
    spark, sample_dir, sample_texts, library_ids
):
    encoded = {doc_id: [*library_ids(text), 2] for doc_id, text in sample_texts}
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, ids), start in zip(
            encoded.items(), [0, *accumulate(map(len, encoded.values()))]
        )
    ]
    assert to_multiset(queries.stored_token_ids(spark, sample_dir)) == to_multiset(
        expected
    )


def test_edge_case_rows_are_written_in_order_and_read_by_offset(
    spark, tmp_path, byte_bpe, library_ids
):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(0), 50_000)]
    rows = [*enumerate(texts), (4, "x"), (None, "no id")][::-1]
    documents_df = add_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string"), ["shard"]
    )
    token_files = TokenFiles(spark, str(tmp_path)).write(
        documents_df, byte_bpe, end_id=2
    )
    expected_ids = [token_id for text in texts for token_id in [*library_ids(text), 2]]
    for start, stop in ((0, len(expected_ids) + 5), (3, 40), (500, 510), (7, 7)):
        chunks = column(token_files.window(start, stop).orderBy("start"), "token_ids")
        assert [token_id for chunk in chunks for token_id in chunk] == expected_ids[
            start:stop
        ]
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write(documents_df, byte_bpe)


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_page_skipping_and_column_pruning(
    spark, tmp_path, byte_bpe, encoding, stored_as
):
    rng = random.Random(0)
    documents_df = make_documents_df(
        spark, [generate_text(rng, 40) for _ in range(2000)]
    )
    layout = TokenLayout(encoding, row_group_bytes=40_000, page_rows=16)
    token_files = TokenFiles(spark, str(tmp_path)).write(
        documents_df, byte_bpe, layout=layout
    )
    (footer,) = map(pq.read_metadata, list_data_files(tmp_path / "tokens"))
    ids_metadata = footer.row_group(0).column(3)
    assert footer.num_row_groups > 2 and stored_as in ids_metadata.encodings
    assert (
        ids_metadata.has_offset_index and footer.row_group(0).column(0).has_column_index
    )

    filtered_df = spark.read.parquet(str(tmp_path / "tokens")).filter("doc_id = 777")
    assert len(filtered_df.collect()) == 1
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 32
    counts_df = token_files.documents().select("start", "n_tokens")
    assert "token_ids" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_writes_empty_dataset(spark, tmp_path, byte_bpe):
    token_files = TokenFiles(spark, str(tmp_path)).write(
        make_documents_df(spark, []), byte_bpe
    )
    assert token_files.documents().collect() == token_files.window(0, 9).collect() == []
