"""Test the corpus pipeline per stage and end to end."""

from __future__ import annotations

import random

import corpus_pipeline
from ebbtide.llm.pieces import PieceModel, decode_pieces
from ebbtide.llm.queries import PIECE_MODEL
from ebbtide.llm.vocabularies import tokenizer_path
from ebbtide.operators.frames import create_local_df
from ebbtide.sources.scratch import pin, get_shared_folder
from tests.llm.corpora import SYLLABLES, generate_text, add_conflicting_columns
from tests.support import column

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [
        (id, generate_text(rng, 100, lang), lang, f"src{id % 20}", None)
        for id, lang in enumerate(list(SYLLABLES) * 30)
    ]
    clean_rows += [
        (90, generate_text(rng, 100), None, None, 1),
        (91, generate_text(rng, 20_000), "ka", "src0", 1),
    ]
    rows_without_words = [
        (100, None, "ka", "src0", 0),
        (101, "", None, None, 0),
        (102, "1 2", "ze", "", 3),
    ]
    duplicate_rows = [
        (110, clean_rows[0][1].replace(" ", "\n "), "ka", "", 1),
        clean_rows[1],
        (None, *clean_rows[2][1:]),
    ]
    near_duplicate_rows = [(120, clean_rows[3][1].upper() + " kaki", "ka", "src4", 1)]
    raw_df = create_local_df(
        spark,
        clean_rows + rows_without_words + duplicate_rows + near_duplicate_rows,
        DOCUMENTS_SCHEMA,
    )
    documents_df = input_df = add_conflicting_columns(
        raw_df, ["score", "kept", "component_id", "epoch", "token_ids"]
    )

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_df.dtypes
        documents_df = pin(stage(spark, documents_df, str(tmp_path)))
        ids_by_stage[name] = sorted(
            column(documents_df.fillna({"doc_id": -1}), "doc_id")
        )
    assert ids_by_stage["language_id"] == sorted([-1, 1, *range(92), 110, 120])
    assert ids_by_stage["exact_dedup"] == [*range(92), 120]
    assert ids_by_stage["near_dedup"] == list(range(92))
    assert set(ids_by_stage["mix_sources"]) <= set(range(92))
    assert ids_by_stage["sentencepiece"] == ids_by_stage["mix_sources"]
    decoded = decode_pieces(
        documents_df, PieceModel.load(tokenizer_path(PIECE_MODEL))
    ).collect()
    assert all(row.text == clean_rows[row.doc_id][1] for row in decoded)
    assert sum(len(row.text.split()) for row in decoded) >= 0.8 * (91 * 100 + 20_000)


def test_empty_table_returns_no_rows(spark, tmp_path):
    create_local_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_retains_only_previous_stage_scratch_table(spark, tmp_path, monkeypatch):
    def get_pinned_tables():
        return {
            name
            for name in get_shared_folder(spark).names()
            if name.startswith("pinned")
        }

    def copy_stage(spark, docs, sf_dir):
        table_counts.append(len(get_pinned_tables() - initial_tables))
        return pin(docs)

    spark.range(3).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", copy_stage)] * 4)
    table_counts = []
    initial_tables = get_pinned_tables()
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 3
    assert (
        table_counts == [0, 1, 1, 1] and len(get_pinned_tables() - initial_tables) == 1
    )
