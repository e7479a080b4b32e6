"""Tests for the conditional random field (CRF) and the language and toxicity models built on it."""

from __future__ import annotations

import random
import re
import tracemalloc
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from ebbtide.llm import crf, queries
from ebbtide.llm.crf import Lattice, Tagger
from ebbtide.llm.language import (
    LanguageModel,
    fit_languages,
    identify_languages,
    filter_by_language,
)
from ebbtide.llm.toxicity import find_cues, fit_toxicity, score_toxicity
from ebbtide.llm.words import FeatureConfig, WordBatch
from ebbtide.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    generate_words,
)
from tests.support import to_multiset, column

# Insults made up for these tests.
INSULTS = ["grobnik", "flurgle", "snarp"]
LABELS_SCHEMA = "doc_id long, toxic int"


def collect_sorted(df):
    return df.orderBy("doc_id").collect()


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 3, 4, 9, 11])
    scores = rng.normal(0, 2, (11, 3))
    transitions = rng.normal(0, 2, (3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, stop in pairwise(offsets):
        positions = np.arange(start, stop)
        paths = np.array(list(product(range(3), repeat=stop - start)), int)
        transition_scores = transitions[paths[:, :-1], paths[:, 1:]]
        path_weights = np.exp(
            scores[positions, paths].sum(axis=1) + transition_scores.sum(axis=1)
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    lattice = Lattice(scores, transitions, offsets)
    assert np.allclose(lattice.marginals(), marginals)
    assert np.allclose(lattice.expected_transitions(), transition_counts)


def brute_force_marginals(tagger, text):
    """Compute a short text's marginals by scoring each word separately and summing over all paths."""
    word_batches = (
        WordBatch.of(pa.array([word])) for word in re.findall(r"[^\W\d_]+", text)
    )
    scores = [
        tagger.weights[:, tagger.features.of(batch)[1]].sum(axis=1)
        for batch in word_batches
    ]
    marginals = np.zeros((len(scores), len(tagger.weights)))
    for path in product(range(len(tagger.weights)), repeat=len(scores)):
        transition_score = tagger.openings[path[0]] + sum(
            tagger.transitions[pair] for pair in pairwise(path)
        )
        emission_score = sum(score[label] for score, label in zip(scores, path))
        marginals[range(len(path)), path] += np.exp(
            float(emission_score + transition_score)
        )
    return marginals / marginals[0].sum()


def make_random_tagger(num_labels):
    rng = np.random.default_rng(0)
    shapes = [(num_labels, 2**18), (num_labels, num_labels), num_labels]
    weights, *transition_params = (
        rng.standard_normal(shape, np.float32) for shape in shapes
    )
    return Tagger(
        FeatureConfig(ngrams=(1, 2, 3), prefixes=(3, 4)),
        weights / 4,
        *transition_params,
    )


@pytest.mark.parametrize("words_at_once", [1, 2, 7])
def test_segmented_marginals_match_full_text_marginals(monkeypatch, words_at_once):
    texts = [
        generate_text(random.Random(size), size) for size in (0, 14, 1, 0, 30, 4, 0)
    ]
    tagger = make_random_tagger(3)
    batch = WordBatch.of(pa.array(texts))
    expected = tagger.marginals(batch)
    monkeypatch.setattr(crf, "LATTICE_CELLS", 3 * words_at_once)
    assert np.allclose(tagger.marginals(batch), expected, atol=1e-5)


def test_peak_memory_is_bounded_for_long_text_with_100_languages():
    model = LanguageModel(tuple(f"l{i}" for i in range(100)), make_random_tagger(100))
    texts = pa.array([generate_text(random.Random(0), 250_000, "ze")])
    tracemalloc.start()
    model.label(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert texts.nbytes > 1_900_000 and peak_bytes < 200 * 2**20


def test_word_batch_extracts_letter_runs_with_code_point_offsets():
    batch = WordBatch.of(pa.array(["🙂 Été, été!", None, "42 ❤️", "ÉTÉ"]))
    assert [batch.vocabulary()[code] for code in batch.codes] == ["été", "été", "été"]
    assert list(zip(batch.starts, batch.ends)) == [(2, 5), (7, 11), (0, 3)]
    assert batch.offsets.tolist() == [0, 2, 2, 2, 3]


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 120, lang), lang) for lang in SYLLABLES for _ in range(40)
    ]
    rows += [(None, "ka"), ("123", "xx"), (generate_text(rng, 50), None), rows[0]]
    documents_df = create_local_df(spark, rows, "text string, lang string")
    return fit_languages(add_conflicting_columns(documents_df, ["size"]))


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        queries.document_languages(spark, sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == labels_df.count() and 0.2 < len(is_correct) / len(rows) < 0.3
    assert np.mean(is_correct) > 0.98 and all(0 <= row.score <= 1 for row in rows)


def test_language_predictions_match_brute_force_and_break_ties_by_name(
    spark, languages
):
    texts = ["Kata zelben, ра!", "x", "q 1 w-e", "ung ei ka pf ни", "toku"]
    for text, row in zip(
        texts,
        collect_sorted(identify_languages(make_documents_df(spark, texts), languages)),
    ):
        mean_marginals = brute_force_marginals(languages.tagger, text).mean(axis=0)
        assert row.lang_pred == languages.languages[mean_marginals.argmax()]
        assert row.score == pytest.approx(mean_marginals.max(), abs=1e-4)
    param_names = "weights", "transitions", "openings"
    zeroed_tagger = replace(
        languages.tagger,
        **{name: 0 * getattr(languages.tagger, name) for name in param_names},
    )
    (tied_prediction,) = (
        replace(languages, tagger=zeroed_tagger).label(pa.array(["zel ра"])).to_pylist()
    )
    assert (tied_prediction["lang_pred"], tied_prediction["score"]) == (
        "ka",
        pytest.approx(1 / 3),
    )


def test_fit_languages_is_robust_to_duplicates_and_languages_with_few_long_texts(spark):
    rng = random.Random(7)
    schema = "text string, lang string"
    short_docs = [
        (generate_text(rng, 60, lang), lang) for lang in ("ka", "ze") for _ in range(40)
    ]
    long_docs = [(generate_text(rng, 40_000, "ру"), "ру") for _ in range(3)]
    distinct_df = create_local_df(spark, short_docs + long_docs, schema)
    duplicates_df = spark.range(100_000).selectExpr(f"'{short_docs[-1][0]}'", "'ze'")
    model, model_with_duplicates = (
        fit_languages(df, 50) for df in (distinct_df, distinct_df.union(duplicates_df))
    )
    assert np.array_equal(model_with_duplicates.tagger.weights, model.tagger.weights)
    unseen_texts = pa.array(generate_text(rng, 30, lang) for lang in SYLLABLES)
    assert model_with_duplicates.label(unseen_texts).field(
        "lang_pred"
    ).to_pylist() == list(SYLLABLES)
    with pytest.raises(ValueError, match="max_languages"):
        fit_languages(distinct_df, max_languages=2)


def test_detects_language_switch_at_correct_word(spark, languages):
    rng = random.Random(1)
    segments = [
        (generate_text(rng, size, lang), lang)
        for size, lang in zip((30, 4, 16), SYLLABLES)
    ]
    text = " ".join(segment for segment, _ in segments)
    row = identify_languages(make_documents_df(spark, [text]), languages).first()
    assert [
        (text[span.start : span.end], span.lang) for span in row.lang_spans
    ] == segments
    assert (row.lang_pred, row.score) == ("ka", pytest.approx(0.6, abs=0.02))


def test_identify_languages_handles_edge_case_rows(spark, languages):
    documents_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, generate_text(random.Random(2), 60_000, "ze")]
    )
    result_df = identify_languages(
        add_conflicting_columns(documents_df.union(documents_df), ["score", "lang"]),
        languages,
    )
    rows = collect_sorted(result_df)
    assert (
        languages.languages == ("ka", "ze", "ру")
        and result_df.columns.count("score") == 1
    )
    assert [(row.lang_pred, row.score, row.lang_spans) for row in rows[:8]] == [
        ("und", 0, [])
    ] * 8
    assert all(row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in rows[8:])
    assert all((row.lang_pred, row.lang) == ("ze", "extra") for row in rows[-2:])
    assert rows[-1].score > 0.99


def test_language_filter_drops_wordless_mixed_and_other_language_texts(
    spark, languages
):
    monolingual_texts = [
        generate_text(random.Random(3), 20, lang) for lang in SYLLABLES
    ]
    documents_df = make_documents_df(
        spark, [*monolingual_texts, " ".join(monolingual_texts), None, "12 34"]
    )
    assert sorted(column(filter_by_language(documents_df, languages), "doc_id")) == [
        0,
        1,
        2,
    ]
    assert column(filter_by_language(documents_df, languages, ["ze"]), "doc_id") == [1]


def test_classifies_many_languages_with_smaller_slice_size(spark, languages):
    # Each synthetic language uses its own five ideographs.
    rng = random.Random(5)
    alphabets = [
        [chr(0x4E00 + 5 * lang + offset) for offset in range(5)] for lang in range(40)
    ]
    rows = [
        (
            " ".join("".join(rng.choices(alphabet, k=3)) for _ in range(12)),
            f"l{lang}",
            doc_index == 0,
        )
        for lang, alphabet in enumerate(alphabets)
        for doc_index in range(6)
    ]
    documents_df = create_local_df(
        spark, rows, "text string, lang string, held_out boolean"
    )
    model = fit_languages(documents_df.filter("NOT held_out"))
    predictions = identify_languages(documents_df.filter("held_out"), model).collect()
    assert [row.lang_pred for row in predictions] == [row.lang for row in predictions]
    assert model.slice_size == languages.slice_size // 10


def test_model_fit_on_empty_input_predicts_undetermined_language(spark):
    model = fit_languages(create_local_df(spark, [], "text string, lang string"))
    documents_df = make_documents_df(spark, ["some words", "1 2"])
    assert to_multiset(
        identify_languages(documents_df, model).select("lang_pred", "score")
    ) == {("und", 0): 2}
    assert column(filter_by_language(documents_df, model), "doc_id") == [0]
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


@pytest.fixture(scope="module")
def rude_corpus(spark):
    rng, texts = random.Random(0), []
    for doc_id in range(240):
        words = generate_words(rng, rng.randint(20, 120), "ka" if doc_id % 2 else "ру")
        for _ in range(len(words) // 25 + 1 if doc_id % 5 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append(" ".join(words))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(241)] + [
        (None, 1),
        (1, None),
        (0, 1),
    ]
    documents_df = add_conflicting_columns(
        make_documents_df(spark, [*texts, None]), ["toxic"]
    )
    return documents_df, create_local_df(spark, labels, LABELS_SCHEMA)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, sample_dir
):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    rows = held_out_df.join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.75
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.03


def test_toxic_spans_and_scores_for_edge_case_rows(spark, rude_corpus):
    toxic_text = "🙂 kata miro GROBNIK toku nami kiku, snarp! rota kami tona"
    documents_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 60_000), toxic_text]
    )
    duplicated_df = add_conflicting_columns(documents_df.union(documents_df), ["score"])
    rows = collect_sorted(score_toxicity(duplicated_df, fit_toxicity(*rude_corpus)))
    assert [row.score for row in rows[:8]] == [0] * 8
    assert all(0 <= row.score < 0.5 and not row.toxic_spans for row in rows[:-2])
    assert all(row.score > 0.5 for row in rows[-2:])
    assert [toxic_text[span.start : span.end] for span in rows[-1].toxic_spans] == [
        "GROBNIK",
        "snarp",
    ]


def test_toxicity_matches_brute_force_and_generalizes_beyond_cues(spark, rude_corpus):
    # Add one occurrence of a made-up insult similar to the others, and many duplicates of a clean text.
    (documents_df, labels_df), rare_insult_text = rude_corpus, "kata miro zobnik toku"
    extra_df = spark.range(1000, 9000).selectExpr(
        "id", f"IF(id = 1000, '{rare_insult_text}', 'ka')"
    )
    documents_df = documents_df.select("doc_id", "text").union(extra_df)
    labels_df = labels_df.union(extra_df.selectExpr("id", "INT(id = 1000)"))
    model = fit_toxicity(documents_df, labels_df, documents_per_class=200)
    examples_df = documents_df.join(labels_df, "doc_id").selectExpr(
        "text", "toxic = 1 AS toxic"
    )
    assert not [cue for cue in find_cues(examples_df) if cue.startswith("zob")]

    texts = ["nami zobnik", "snarp", "kata, Flurgle grobnik to", "miro ku"]
    rows = collect_sorted(score_toxicity(make_documents_df(spark, texts), model))
    assert [span[:2] for span in rows[0].toxic_spans] == [(5, 11)] and not rows[
        3
    ].toxic_spans
    for text, row in zip(texts, rows):
        toxic_probs = brute_force_marginals(model.tagger, text)[:, 1]
        features = (
            1,
            np.log1p(toxic_probs @ toxic_probs),
            np.log1p(5 * toxic_probs @ toxic_probs),
            toxic_probs.max(),
        )
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-model.coefficients @ features)), abs=1e-4
        )


def test_held_out_labels_do_not_leak_into_scores(spark, rude_corpus, tmp_path):
    def run_queries(data_dir, corrupt_labels):
        documents_df, labels_df = rude_corpus
        fold_expr = "crc32(STRING(doc_id))"
        true_lang_expr = "IF(doc_id % 2 = 1, 'ka', 'ру')"
        lang_expr = f"IF({corrupt_labels} AND {fold_expr} % 4 = 2, 'xx', {true_lang_expr}) AS lang"
        toxic_expr = (
            f"IF({corrupt_labels} AND {fold_expr} % 5 = 0, 1 - toxic, toxic) AS toxic"
        )
        documents_df.selectExpr("doc_id", "text", lang_expr).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        labels_df.selectExpr("doc_id", toxic_expr).write.parquet(
            f"{data_dir}/labels.parquet"
        )
        return [collect_sorted(query(spark, data_dir)) for query in scoring_queries]

    scoring_queries = queries.toxicity_scores, queries.document_languages
    assert run_queries(f"{tmp_path}/true", False) == run_queries(
        f"{tmp_path}/spoiled", True
    )


def test_learns_multi_word_spans_from_annotations(spark, rude_corpus):
    rng, phrase = random.Random(4), "you utter snarp"
    contexts = [generate_text(rng, 8) for _ in range(40)]
    rows = [
        (f"{context} {phrase} {context}", [(len(context), len(f"{context} {phrase}"))])
        for context in contexts
    ]
    rows += [(f"{context} you {context}", None) for context in contexts]
    annotated_df = create_local_df(
        spark, rows, "text string, spans array<struct<start: int, end: int>>"
    )
    model = fit_toxicity(*rude_corpus, annotated_df)
    text = f"kata you miro {phrase} toku"
    (span,) = (
        score_toxicity(make_documents_df(spark, [text]), model).first().toxic_spans
    )
    assert text[span.start : span.end] == phrase


def test_model_fit_without_labels_predicts_non_toxic(spark):
    model = fit_toxicity(
        make_documents_df(spark, []), create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_toxicity(make_documents_df(spark, ["snarp"]), model).first().score < 0.5
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
