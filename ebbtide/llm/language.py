"""Word-level language identification with support for code-switching.

A conditional random field (CRF) labels each word from its affixes, character n-grams, lexicon
membership and neighbouring labels. It is trained on monolingual documents, with passages in
different languages spliced together to create synthetic code-switched examples.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.expressions import lookup_expr
from ebbtide.llm.arrays import as_structs, owners, reduce_per_row, run_offsets
from ebbtide.llm.batches import SMALL_SLICE_SIZE, computed
from ebbtide.llm.corpus import text_or_empty
from ebbtide.llm.crf import Example, Tagger, fit_tagger
from ebbtide.llm.words import PASSAGE_PATTERN, FeatureConfig, WordBatch

UNDETERMINED = "und"
_LETTER = r"\p{L}"
RESULT_TYPE = (
    "struct<lang_pred: string, score: double,"
    " lang_spans: array<struct<start: int, end: int, lang: string>>>"
)

# Minimum number of occurrences in a language's sample for a word to enter its lexicon.
MIN_LEXICON_COUNT = 3
MAX_INSERTED_WORDS = 12
# Typical passage size in bytes, and the oversampling factor.
_PASSAGE_BYTES, _SURPLUS = 320, 3
# Maximum number of languages for which texts are labelled in full-size slices.
_FEW_LANGUAGES = 4


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages and a tagger with one label per language."""

    languages: tuple[str, ...]
    tagger: Tagger

    @property
    def slice_size(self) -> int:
        """Bytes of text to label per slice. Memory per word grows with the number of languages."""
        return (
            SMALL_SLICE_SIZE
            * _FEW_LANGUAGES
            // max(len(self.languages), _FEW_LANGUAGES)
        )

    def label(self, texts: pa.Array) -> pa.Array:
        words = WordBatch.of(texts)
        expected_counts = 0
        segment_labels = []
        for marginals, offsets in self.tagger.segments(words):
            expected_counts += reduce_per_row(
                np.add, marginals.astype(np.float64), offsets
            )
            segment_labels.append(marginals.argmax(axis=1))
        word_counts = np.diff(words.offsets)
        labels = np.concatenate(segment_labels)
        lang_names = np.array(self.languages or [UNDETERMINED])
        is_known = (word_counts > 0) & bool(self.languages)
        span_offsets = run_offsets(labels, owners(words.offsets))
        starts, ends = span_offsets[:-1], span_offsets[1:]
        return as_structs(
            lang_pred=np.where(
                is_known, lang_names[expected_counts.argmax(axis=1)], UNDETERMINED
            ),
            score=is_known
            * np.minimum(expected_counts.max(axis=1) / np.maximum(word_counts, 1), 1),
            lang_spans=words.spans(starts, ends, lang=lang_names[labels[starts]]),
        )


def _sample(
    documents: DataFrame, per_language: int, max_languages: int
) -> list[tuple[str, str]]:
    """Sample the ``per_language`` distinct passages with the lowest hashes for each ``lang``.

    Languages are interleaved in the result. Only passages below a hash threshold are shuffled. The
    threshold is estimated from each language's size and raised while duplicates leave too few
    distinct passages, so it does not affect the result.
    """
    labelled = documents.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    labelled = labelled.filter(
        (F.col("lang") != UNDETERMINED) & F.col("text").rlike(_LETTER)
    )
    sizes = (
        labelled.groupBy("lang")
        .agg(F.sum(F.octet_length("text")))
        .take(max_languages + 1)
    )
    if len(sizes) > max_languages:
        raise ValueError(
            f"the documents name more than max_languages = {max_languages} languages"
        )
    rates = {
        lang: _SURPLUS * per_language * _PASSAGE_BYTES / size for lang, size in sizes
    }
    passage = F.explode(F.regexp_extract_all("text", F.lit(PASSAGE_PATTERN), 0)).alias(
        "text"
    )
    rank, samples = (
        F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text")),
        [],
    )
    while rates:
        rate = lookup_expr("lang", {lang: f"{rate:e}" for lang, rate in rates.items()})
        candidates = (
            labelled.filter(F.col("lang").isin(list(rates)))
            .select("lang", passage)
            .selectExpr(
                f"shiftrightunsigned(xxhash64(text), 11) / {2**53}D AS draw", "*"
            )
            .filter(F.expr(f"draw <= {rate}") & F.col("text").rlike(_LETTER))
            .distinct()
        )
        ranked = candidates.select(rank.alias("place"), "lang", "text")
        rows = ranked.filter(F.col("place") <= per_language).collect()
        counts = Counter(row.lang for row in rows)
        retry_langs = [
            lang
            for lang, rate in rates.items()
            if counts[lang] < per_language and rate < 1
        ]
        samples += [row for row in rows if row.lang not in retry_langs]
        rates = {
            lang: rates[lang] * _SURPLUS * per_language / (counts[lang] + 1)
            for lang in retry_langs
        }
    return [(lang, text) for _, lang, text in sorted(samples)]


def _build_lexicon(passages: Sequence[str]) -> np.ndarray:
    words = WordBatch.of(pa.array(passages, pa.string()))
    counts = np.bincount(words.codes, minlength=words.vocabulary_size)
    return words.hashes()[counts >= MIN_LEXICON_COUNT]


def _make_code_switched_examples(passages: Sequence[tuple[int, str]]) -> list[Example]:
    """Build training examples, inserting a few words of a random passage into every second one."""
    rng, examples = random.Random(0), []
    for index, (label, text) in enumerate(passages):
        parts = [(label, text)]
        if index % 2:
            (insert_label, insert_text), words = rng.choice(passages), text.split()
            insert_at = rng.randint(0, len(words))
            length = rng.randint(1, MAX_INSERTED_WORDS)
            segments = (
                words[:insert_at],
                insert_text.split()[:length],
                words[insert_at:],
            )
            parts = list(
                zip((label, insert_label, label), map(" ".join, segments), strict=True)
            )
        spliced, spans = "", []
        for part_label, part in parts:
            spans.append((len(spliced), len(spliced) + len(part), part_label))
            spliced += part + " "
        examples.append((spliced, spans))
    return examples


def fit_languages(
    documents: DataFrame, passages_per_language: int = 1_500, max_languages: int = 200
) -> LanguageModel:
    """Train a language identification model on ``text``, using ``lang`` as the label.

    The model is fitted on a sample drawn from all documents: up to ``passages_per_language``
    distinct passages per language, each under 400 characters. Duplicate texts count once, and a
    very long text contributes passages just as many short ones would. Rows with no language or no
    letters are skipped; if no rows remain, the model has no languages.

    Every language in the input is included. Each adds 1 MB to the model sent to the executors, so
    ``ValueError`` is raised if there are more than ``max_languages``.
    """
    passages = _sample(documents, passages_per_language, max_languages)
    languages = tuple(sorted({lang for lang, _ in passages}))
    lexicons = (
        _build_lexicon([text for lang, text in passages if lang == target])
        for target in languages
    )
    features = FeatureConfig(
        ngrams=(1, 2, 3), prefixes=(3, 4), suffixes=(3, 4), lexicons=(*lexicons,)
    )
    examples = _make_code_switched_examples(
        [(languages.index(lang), text) for lang, text in passages]
    )
    return LanguageModel(
        languages, fit_tagger(examples, max(len(languages), 1), features)
    )


def _language_prediction_column(documents: DataFrame, model: LanguageModel) -> Column:
    spark = documents.sparkSession
    return computed(spark, model.label, text_or_empty(), RESULT_TYPE, model.slice_size)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add language predictions for the full ``text`` of each row, without a shuffle.

    ``lang_pred`` is the language with the highest expected word count, with ties broken by name,
    and ``score`` is its expected fraction of the words. ``lang_spans`` lists the single-language
    spans as zero-based, end-exclusive code point offsets.

    Null texts and texts without letters are labelled ``und`` with score 0, as is every text if the
    model has no languages. Memory for a very long text scales with its length, regardless of the
    number of languages. Each input row produces one output row, including duplicates. Other columns
    pass through unread, except that any with the same name as an output column is overwritten.
    """
    prediction = _language_prediction_column(documents, model)
    output_columns = "lang_pred", "score", "lang_spans"
    return documents.withColumns({name: prediction[name] for name in output_columns})


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. By default, any of the model's languages is accepted; if the model
    has none, only texts without letters are dropped.
    """
    if languages is None and not model.languages:
        return documents.filter(text_or_empty().rlike(_LETTER))
    prediction = _language_prediction_column(documents, model)
    allowed = list(model.languages if languages is None else languages)
    return documents.filter(
        prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
    )
