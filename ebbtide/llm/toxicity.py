"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

The tagger is trained on span-annotated texts. If only document-level labels are available, spans
come from weak supervision: cue words, which are far more frequent in toxic documents, are annotated
first, and an initial tagger then pseudo-labels the toxic documents that contain no cue. Logistic
regression maps a document's per-word marginals to the probability that the document is toxic.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.expressions import aliased_columns, total
from ebbtide.llm.arrays import as_lists, as_structs, owners, reduce_per_row, run_offsets
from ebbtide.llm.batches import SMALL_SLICE_SIZE, computed
from ebbtide.llm.corpus import text_or_empty
from ebbtide.llm.crf import Tagger, first_word_indices, fit_tagger
from ebbtide.llm.words import PASSAGE_PATTERN, FeatureConfig, WordBatch
from ebbtide.sources.scratch import pin, temporary_pins

_SPANS_TYPE = "array<struct<start: int, end: int, probability: double>>"
RESULT_TYPE = f"struct<score: double, toxic_spans: {_SPANS_TYPE}>"

STEM_LENGTHS = (4, 5, 6, 7, 8)
FEATURES = FeatureConfig(prefixes=STEM_LENGTHS, suffixes=(4,))
# A cue is a word or stem at least this many times more frequent in toxic texts than in clean ones.
MIN_CUE_LIFT = 10

# Minimum word count used as the denominator of the toxic word percentage.
_SHORT_TEXT_LENGTH = 20
_SUMMARY_SIZE, _RIDGE, _NEWTON_STEPS = 4, 0.05, 40

_compute_in_small_slices = partial(computed, size=SMALL_SLICE_SIZE)


def _compute_summary_features(words: WordBatch, toxic_probs: np.ndarray) -> np.ndarray:
    """Return per-text features: intercept, log toxic word count and percentage, max probability.

    Marginals are squared before summing, so small probabilities do not accumulate over a long text.
    Length only affects the percentage, so a text without toxic words scores low at any length.
    """
    soft_count = reduce_per_row(np.add, toxic_probs**2, words.offsets)
    percentage = (
        100 * soft_count / np.maximum(np.diff(words.offsets), _SHORT_TEXT_LENGTH)
    )
    max_probs = reduce_per_row(np.maximum, toxic_probs, words.offsets)
    return np.column_stack(
        [np.ones(len(max_probs)), np.log1p(soft_count), np.log1p(percentage), max_probs]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """A word tagger (label 1 is toxic) and the regression coefficients for document scoring."""

    tagger: Tagger
    coefficients: np.ndarray

    def assess(self, texts: pa.Array) -> pa.Array:
        words = WordBatch.of(texts)
        toxic_probs = self.tagger.marginals(words)[:, 1].astype(np.float64)
        run_bounds = run_offsets(toxic_probs >= 0.5, owners(words.offsets))
        max_probs = reduce_per_row(np.maximum, toxic_probs, run_bounds)
        starts = run_bounds[:-1][max_probs >= 0.5]
        stops = run_bounds[1:][max_probs >= 0.5]
        scores = _sigmoid(
            _compute_summary_features(words, toxic_probs) @ self.coefficients
        )
        return as_structs(
            score=np.where(np.diff(words.offsets) > 0, scores, 0.0),
            toxic_spans=words.spans(
                starts, stops, probability=max_probs[max_probs >= 0.5]
            ),
        )


def _sample(documents: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Sample distinct ``text`` per ``toxic`` class; ``weight`` restores the class proportions."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        *aliased_columns(toxic="bool_or(BOOLEAN(toxic))")
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    texts = texts.withColumn("draw", F.xxhash64("text"))
    labelled = texts.select("doc_id", "draw").distinct().join(valid_labels, "doc_id")
    deduplicated = pin(
        labelled.groupBy("draw", "toxic").agg(*aliased_columns(doc_id="min(doc_id)"))
    )
    class_counts = deduplicated.selectExpr(
        "count_if(NOT toxic)", "count_if(toxic)"
    ).first()
    clean, toxic = (
        deduplicated.filter(F.col("toxic") == bool(label))
        .orderBy("draw")
        .limit(per_class)
        .withColumn("weight", F.lit(max(count / per_class, 1.0)))
        for label, count in enumerate(class_counts)
    )
    sampled = texts.join(F.broadcast(clean.union(toxic)), ["doc_id", "draw"])
    return sampled.select("text", "toxic", "weight").distinct()


def find_cues(examples: DataFrame) -> frozenset[str]:
    """Return the words (with a trailing space) and stems overrepresented in ``toxic`` texts.

    A word is counted once per distinct context (previous and next word), so near-duplicates of a
    text do not turn all its words into cues. A cue must also occur in more than one text.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]+"), 0).alias(
        "words"
    )
    context_sql = "xxhash64(get(words, place - 1), get(words, place + 1)) AS around"
    occurrences = (
        examples.select("toxic", F.xxhash64("text").alias("source"), words)
        .selectExpr(
            "*",
            f"inline(transform(words, (word, place) -> struct(word, {context_sql})))",
        )
        .groupBy("word", "around", "toxic")
        .agg(*aliased_columns(source="min(IF(toxic, source, NULL))"))
    )
    aggregates = aliased_columns(
        bad="count_if(toxic)",
        good="count_if(NOT toxic)",
        first="min(source)",
        last="max(source)",
    )
    word_stats = pin(occurrences.groupBy("word").agg(*aggregates))
    toxic_total, clean_total = word_stats.selectExpr(
        total("bad"), total("good")
    ).first()
    stems = ", ".join(f"left(word || ' ', {length})" for length in STEM_LENGTHS)
    cues = (
        word_stats.selectExpr(
            f"explode(array_distinct(array(word || ' ', {stems}))) AS cue", "*"
        )
        .groupBy("cue")
        .agg(
            *aliased_columns(
                bad="sum(bad)", good="sum(good)", is_spread="min(first) < max(last)"
            )
        )
        .filter(
            f"is_spread AND bad >= {MIN_CUE_LIFT} * (good * {toxic_total / max(clean_total, 1):e} + 0.5)"
        )
    )
    return frozenset(row.cue for row in cues.select("cue").collect())


def _find_cue_spans(cues: frozenset[str], texts: pa.Array) -> pa.Array:
    def is_cue(word: str) -> bool:
        return word in cues or any(word[:length] in cues for length in STEM_LENGTHS)

    words = WordBatch.of(texts)
    cue_mask = np.array([is_cue(word + " ") for word in words.vocabulary()], bool)
    cue_indices = np.flatnonzero(cue_mask[words.codes])
    return words.spans(cue_indices, cue_indices + 1)


def annotate_cue_spans(examples: DataFrame) -> DataFrame:
    """Split ``text`` into passages and add cue ``spans``, empty unless the text is ``toxic``."""
    passage = F.explode(F.regexp_extract_all("text", F.lit(PASSAGE_PATTERN), 0)).alias(
        "text"
    )
    spans = _compute_in_small_slices(
        examples.sparkSession,
        partial(_find_cue_spans, find_cues(examples)),
        F.expr("IF(toxic, text, '')"),
        "array<struct<start: int, end: int>>",
    )
    passages = examples.select(
        F.xxhash64("text", "toxic").alias("source"), "toxic", passage
    )
    return pin(passages.withColumn("spans", spans))


def _find_most_toxic_words(tagger: Tagger, texts: pa.Array) -> pa.Array:
    """Return each text's most likely toxic word and the log-probability that no word is toxic."""
    words = WordBatch.of(texts)
    toxic_probs = np.minimum(tagger.marginals(words)[:, 1].astype(np.float64), 1 - 1e-9)
    top_indices = np.lexsort((-toxic_probs, owners(words.offsets)))[
        first_word_indices(words.offsets)
    ]
    return as_structs(
        suspects=words.spans(
            top_indices, top_indices + 1, probability=toxic_probs[top_indices]
        ),
        log_clean=reduce_per_row(np.add, np.log1p(-toxic_probs), words.offsets),
    )


def _fit_tagger_from_labels(examples: DataFrame, per_class: int) -> Tagger:
    """Fit a tagger on cue spans, then refit with pseudo-labels for toxic documents without cues.

    A word is pseudo-labelled if its probability exceeds 0.5, conditional on its document containing
    at least one toxic word. Documents with no such word are excluded from training.
    """
    annotated = annotate_cue_spans(examples)
    doc_window = Window.partitionBy("source")
    docs_with_cues = annotated.filter("size(spans) > 0").select("source").distinct()
    seed_examples = annotated.filter("NOT toxic").unionByName(
        annotated.join(docs_with_cues, "source")
    )
    tagger = _fit_tagger_from_spans(seed_examples, per_class)

    schema = f"struct<suspects: {_SPANS_TYPE}, log_clean: double>"
    prediction = _compute_in_small_slices(
        examples.sparkSession,
        partial(_find_most_toxic_words, tagger),
        F.col("text"),
        schema,
    )
    confident_sql = "filter(guess.suspects, word -> word.probability > any_toxic / 2)"
    pseudo_labelled = pin(
        annotated.filter("toxic")
        .join(docs_with_cues, "source", "left_anti")
        .withColumn("guess", prediction)
        .withColumn("any_toxic", -F.expm1(F.sum("guess.log_clean").over(doc_window)))
        .selectExpr(
            "text",
            f"transform({confident_sql}, word -> struct(word.start, word.end)) AS spans",
        )
        .filter("size(spans) > 0")
    )
    augmented = seed_examples.select(pseudo_labelled.columns).union(pseudo_labelled)
    return (
        tagger
        if pseudo_labelled.isEmpty()
        else _fit_tagger_from_spans(augmented, per_class)
    )


def _fit_tagger_from_spans(annotated: DataFrame, per_class: int) -> Tagger:
    spans = F.coalesce(F.array_compact("spans"), F.array()).alias("spans")
    texts = annotated.select(text_or_empty().alias("text"), spans).distinct()
    positives, negatives = (
        texts.filter(condition).orderBy(F.xxhash64("text"), "spans").limit(per_class)
        for condition in ("size(spans) > 0", "size(spans) = 0")
    )
    sampled_rows = (
        positives.union(negatives).select(F.xxhash64("text", F.lit(1)), "*").collect()
    )
    examples = [
        (
            text,
            [
                (span.start, span.end, 1)
                for span in spans
                if None not in (span.start, span.end)
            ],
        )
        for _, text, spans in sorted(sampled_rows, key=lambda row: row[0])
    ]
    return fit_tagger(examples, 2, FEATURES)


def _extract_summary_features(tagger: Tagger, texts: pa.Array) -> pa.Array:
    words = WordBatch.of(texts)
    features = _compute_summary_features(
        words, tagger.marginals(words)[:, 1].astype(np.float64)
    )
    return as_lists(features.ravel(), np.arange(len(texts) + 1) * _SUMMARY_SIZE)


def _fit_score_coefficients(examples: DataFrame, tagger: Tagger) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method, adding an empty text as a clean example."""
    features_col = _compute_in_small_slices(
        examples.sparkSession,
        partial(_extract_summary_features, tagger),
        F.col("text"),
        "array<double>",
    )
    rows = sorted(examples.select("toxic", "weight", features_col).collect())
    matrix = np.array(
        [(0, 1, *np.eye(_SUMMARY_SIZE)[0]), *((*row[:2], *row[2]) for row in rows)]
    )
    labels = matrix[:, 0]
    weights = matrix[:, 1] / matrix[:, 1].mean()
    features = matrix[:, 2:]
    coefficients = np.zeros(_SUMMARY_SIZE)
    ridge = _RIDGE * np.eye(_SUMMARY_SIZE)
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (labels - scores)) - ridge @ coefficients
        hessian = (features.T * (weights * scores * (1 - scores))) @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(np.abs(step).max(), 1)
    return coefficients


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    annotated: DataFrame | None = None,
    documents_per_class: int = 4_000,
    passages_per_class: int = 5_000,
    max_annotated_length: int = 4_000,
) -> ToxicityModel:
    """Fit a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    ``annotated`` optionally provides short texts with human-annotated toxic ``spans``, given as
    ``start`` and ``end`` code point offsets. If omitted, spans are derived from the labels.

    The sample is capped at ``documents_per_class`` distinct texts per class, which stay on the
    executors, and ``passages_per_class`` passages each with and without spans. Only annotated texts
    of at most ``max_annotated_length`` characters are sampled. Texts are deduplicated, null ids and
    labels are ignored, and a document with conflicting labels is treated as toxic. If there are no
    toxic labels, no text scores as toxic.
    """
    with temporary_pins():
        examples = pin(_sample(documents, labels, documents_per_class))
        if annotated is None:
            tagger = _fit_tagger_from_labels(examples, passages_per_class)
        else:
            short_texts = annotated.filter(F.length("text") <= max_annotated_length)
            tagger = _fit_tagger_from_spans(short_texts, passages_per_class)
        return ToxicityModel(tagger, _fit_score_coefficients(examples, tagger))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` and ``toxic_spans`` columns for each full ``text``, without a shuffle.

    ``score`` ranges from 0 to 1. ``toxic_spans`` lists runs of words with a toxic probability of at
    least 0.5, as zero-based, end-exclusive code point offsets with their maximum ``probability``.

    A text that is null or has no letters scores 0 and has no spans. Each input row produces one
    output row, including duplicates. Other columns are not read and pass through unchanged, except
    that existing columns with the output names are overwritten.
    """
    result = _compute_in_small_slices(
        documents.sparkSession, model.assess, text_or_empty(), RESULT_TYPE
    )
    return documents.withColumns(
        {name: result[name] for name in ("score", "toxic_spans")}
    )
