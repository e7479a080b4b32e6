"""Predefined ``query(spark, data_dir)`` functions over a directory of corpus tables."""

from __future__ import annotations

import hashlib
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.alignment import AlignmentView, align_corpus
from ebbtide.llm.arrays import as_binaries, flatten_lists
from ebbtide.llm.batches import computed
from ebbtide.llm.clustering import KMeansConfig, cluster_embeddings
from ebbtide.llm.exact_dedup import exact_duplicates
from ebbtide.llm.language import fit_languages, identify_languages
from ebbtide.llm.mixing import MixtureConfig, mix_sources
from ebbtide.llm.near_dedup import SimilarityConfig, near_duplicates
from ebbtide.llm.pieces import PieceModel, encode_pieces
from ebbtide.llm.repeats import remove_repeats
from ebbtide.llm.search import top_matches
from ebbtide.llm.sharding import ShardingConfig, write_shards
from ebbtide.llm.token_files import TokenFiles
from ebbtide.llm.token_groups import TokenAlignment, TokenizerPair
from ebbtide.llm.toxicity import fit_toxicity, score_toxicity
from ebbtide.llm.vocabularies import JsonTokenizer, tokenizer_path
from ebbtide.queries.extract import read_table
from ebbtide.sources.scratch import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

_SOURCES_BY_DOMAIN = {
    "web": range(10),
    "books": range(10, 15),
    "reference": range(15, 20),
}
# Upsamples curated domains and lower-resource languages, capped at three epochs.
TRAINING_MIX = MixtureConfig(
    domain_of={
        f"src{i}": domain
        for domain, source_ids in _SOURCES_BY_DOMAIN.items()
        for i in source_ids
    },
    domain_weights={"web": 5, "books": 3, "reference": 2},
    language_weights={"en": 5, "de": 2, "fr": 2, "es": 2},
    source_weights={"src0": 3},
    max_epochs=3,
    seed=2025,
)


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with word-bigram Jaccard similarity >= 0.8."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates(documents, SimilarityConfig(threshold=0.8, shingle_words=2))


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized training mixture, with one row per document occurrence."""
    return mix_sources(read_table(spark, data_dir, "documents"), TRAINING_MIX)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out 20% from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("INT(score >= 0.5) AS predicted"),
        "toxic_spans",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same whitespace-normalized text."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def _checksums(token_ids: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(token_ids)
    packed = as_binaries(ids.to_numpy().astype("<u4"), offsets)
    return pa.array(map(zlib.crc32, packed.to_pylist()))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids, then read back each document's offset, token count and checksum."""
    folder = create_scratch_folder(spark, "tokens")
    tokenizer = JsonTokenizer.load(tokenizer_path(BYTE_TOKENIZER))
    documents = read_table(spark, data_dir, "documents")
    token_files = TokenFiles(spark, folder.uri).write(documents, tokenizer, END_ID)
    folder.remove_at_exit()
    checksum = computed(spark, _checksums, F.col("token_ids"), "long")
    return token_files.documents().select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document removal statistics."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), length=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (bytes, span) -> bytes + span.end - span.start) AS n_removed",
        "BIGINT(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = PieceModel.load(tokenizer_path(PIECE_MODEL))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(documents, model, verify=True)
    token_count = "BIGINT(size(token_ids)) AS n_tokens"
    return encoded.selectExpr("doc_id", token_count, "round_trip", "token_ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th vector, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_matches(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5, scale=256)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document and its spans, holding out 25% from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = fit_languages(documents.filter(~held_out))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_spans"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=40, five iterations) and return assignments, distances and inertias."""
    embeddings = read_table(spark, data_dir, "embeddings")
    assignments, clusters = cluster_embeddings(
        embeddings, KMeansConfig(k=40, dimensions=64, seed=2)
    )
    digest = (
        "sha2(array_join(CAST(centroid AS ARRAY<STRING>), ','), 256) AS centroid_sha256"
    )
    cluster_stats = clusters.selectExpr("cluster", "cluster_inertia", "inertia", digest)
    joined = assignments.join(F.broadcast(cluster_stats), "cluster")
    return joined.select(*assignments.columns, *cluster_stats.columns[1:])


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write eight shards stratified by source, then read back each document's shard assignment.

    Shards are balanced by ``rows``, so changing the shard count reassigns all documents and
    ``grown_shard`` is null.
    """
    folder = create_scratch_folder(spark, "shards")
    documents = read_table(spark, data_dir, "documents")
    sharded = write_shards(documents, ShardingConfig(shards=8, seed=2025), folder.uri)
    folder.remove_at_exit()
    text_bytes = "BINARY(coalesce(text, ''))"
    return sharded.selectExpr(
        "doc_id",
        f"length({text_bytes}) + 1L AS size",
        f"crc32({text_bytes}) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "INT(NULL) AS grown_shard",
        "source",
    )


def _group_digests(alignment: TokenAlignment) -> pa.Array:
    serialized = alignment.notation()
    return pa.array(
        [hashlib.sha256(groups).hexdigest() if groups else "" for groups in serialized]
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens."""
    tokenizers = TokenizerPair(
        JsonTokenizer.load(tokenizer_path(BYTE_TOKENIZER), match_special=False),
        PieceModel.load(tokenizer_path(PIECE_MODEL)),
    )
    digests = AlignmentView("groups_sha256", "string", _group_digests)
    return align_corpus(
        read_table(spark, data_dir, "documents"), tokenizers, digests
    ).documents


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 1], ' ') FOR i IN range(1, greatest(len(words), 2))])
        AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * n_shared >= 80 * (a.n_shingles + b.n_shingles - n_shared)
), reached AS (
    SELECT doc_id, doc_id AS found FROM documents
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = found
)
SELECT doc_id, n_shingles, min(found) AS component_id, min(found) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
      FROM documents)
WINDOW same AS (PARTITION BY content)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best)::INT AS rank, vec_id, score FROM scores
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""
