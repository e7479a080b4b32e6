"""Convert raw documents to token ids: language filtering, deduplication, mixing and tokenization.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``, where ``DATA_DIR`` contains
``documents.parquet``. Each stage takes ``(spark, docs, sf_dir)``, and its output is materialized
before the next starts, so losing an executor only requires recomputing the current stage.

Every stage except the last is a row filter that preserves the input schema, and all stages accept
an empty table. See the operators' docstrings for details.
"""

from __future__ import annotations

import argparse
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.corpus import in_steps
from ebbtide.llm.exact_dedup import drop_exact_duplicates
from ebbtide.llm.language import fit_languages, filter_by_language
from ebbtide.llm.mixing import sample_mixture_documents
from ebbtide.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from ebbtide.llm.pieces import PieceModel, encode_pieces
from ebbtide.llm.queries import PIECE_MODEL, TRAINING_MIX
from ebbtide.llm.vocabularies import tokenizer_path
from ebbtide.queries.extract import read_table
from ebbtide.session import build_session

# Limit to one epoch so that mixing does not reintroduce duplicates after deduplication.
SINGLE_PASS_MIX = replace(TRAINING_MIX, corpus_share=0.8, max_epochs=1)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half of their text in one language.

    The model is fitted on rows with a ``lang`` label, but a null ``lang`` does not exclude a row.
    Texts that are null, empty or contain no letters are dropped. Long texts are not truncated.
    Duplicates get the same score but count only once in training.
    """
    return filter_by_language(docs, fit_languages(docs), min_score=0.5)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping the smallest id.

    Null text is treated as empty, and long texts are not truncated. This stage and the next two
    drop rows with a null id and keep one row per id.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each cluster linked by at least 80% five-word shingle similarity.

    Texts with no words are all kept, and long texts are not truncated.
    """
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents to 80% of the word count, downsampling strata over their target weight.

    Texts with no words are dropped. A null language or source forms its own small stratum. A very
    long text is sampled like any other, and is not truncated even if it exceeds its budget.
    """
    return sample_mixture_documents(docs, SINGLE_PASS_MIX)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``lang``, ``source``, ``token_ids`` and ``n_tokens``.

    Encoding is lossless for text of any length. Null and empty texts produce no tokens, duplicate
    rows are preserved, and other columns are dropped.
    """
    encoded_df = encode_pieces(docs, PieceModel.load(tokenizer_path(PIECE_MODEL)))
    token_count = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "lang", "source", "token_ids", token_count)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_to_targets),
    ("sentencepiece", encode_texts),
]


def _materialize_stages(spark: SparkSession, stages: int, sf_dir: str) -> DataFrame:
    """Materialize the output of the first ``stages`` stages, deleting intermediate outputs."""
    if not stages:
        return read_table(spark, sf_dir, "documents")
    _, last_stage = STAGES[stages - 1]
    with in_steps(spark) as materialize:
        return materialize(
            last_stage(spark, _materialize_stages(spark, stages - 1, sf_dir), sf_dir)
        )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in sequence on the documents in ``sf_dir``."""
    return _materialize_stages(spark, len(STAGES), sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded documents")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
