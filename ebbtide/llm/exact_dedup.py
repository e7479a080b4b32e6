"""Exact deduplication in three stages, so that no task has to process a whole duplicate group.

Duplicates are aggregated per task, then per salt bucket of their digest, and finally across salt
buckets. The digest is only used for partitioning: every stage groups by the full content.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.llm.arrays import (
    as_binaries,
    as_lists,
    bytes_of,
    is_whitespace,
    lengths_to_offsets,
)
from ebbtide.llm.batches import Columns, map_slices
from ebbtide.llm.corpus import filter_by_id, stored_result, texts_by_id
from ebbtide.operators.skew import SALT, find_hot_keys, with_salt_bucket
from ebbtide.sources.scratch import pin

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def _normalise_whitespace(texts: pa.Array) -> pa.Array:
    data, offsets = bytes_of(texts)
    is_space = is_whitespace(data)
    is_repeated = np.append(is_space, False)
    is_repeated[1:] &= is_space
    is_repeated[offsets] = False
    normalised = np.where(is_space, np.uint8(0x20), data)[~is_repeated[:-1]]
    return as_binaries(
        normalised, offsets - np.searchsorted(np.flatnonzero(is_repeated), offsets)
    )


def _combine_locally(batch: pa.RecordBatch) -> Columns:
    contents = _normalise_whitespace(batch["text"]).dictionary_encode()
    group_ids = contents.indices.to_numpy()
    doc_ids = batch["doc_id"].to_numpy()
    distinct = contents.dictionary
    return {
        "text_sha256": [
            hashlib.sha256(content).hexdigest() for content in distinct.to_pylist()
        ],
        "content": distinct,
        "doc_ids": as_lists(
            doc_ids[np.lexsort((doc_ids, group_ids))],
            lengths_to_offsets(np.bincount(group_ids)),
        ),
    }


def combine_groups(partial_groups: DataFrame, hot_digests: DataFrame) -> DataFrame:
    """Merge partial groups of ``text_sha256``, ``content`` and ascending ``doc_ids``.

    ``hot_digests`` sets the number of salt buckets for each hot digest. Other digests have a single
    bucket, whose result is already final, so only the contents of hot digests are shuffled twice.
    """
    # A retried task may group its rows differently, but still assigns them all the same salt.
    salted = partial_groups.withColumn(SALT, F.spark_partition_id())
    salt_window = Window.partitionBy("text_sha256", "_lane", "content")
    merged = pin(
        with_salt_bucket(salted, ["text_sha256"], hot_digests)
        .withColumn("winner", F.min(F.expr("doc_ids[0]")).over(salt_window))
        .withColumn("members", F.sum(F.size("doc_ids")).over(salt_window))
        .join(F.broadcast(hot_digests), "text_sha256", "left")
        .selectExpr(
            "text_sha256",
            "doc_ids",
            "winner",
            "members",
            "IF(_hot IS NOT NULL AND winner = doc_ids[0], content, NULL) AS content",
        )
    )
    content_window = Window.partitionBy("text_sha256", "content")
    # Safe to broadcast: one row per salt bucket of a hot digest, regardless of corpus size.
    hot_groups = merged.filter("content IS NOT NULL").select(
        "winner",
        F.min("winner").over(content_window).alias("champion"),
        F.sum("members").over(content_window).alias("all_members"),
    )
    return (
        merged.join(F.broadcast(hot_groups), "winner", "left")
        .selectExpr(
            "explode(doc_ids) AS doc_id",
            "coalesce(champion, winner) AS keep_id",
            "coalesce(all_members, members) AS group_size",
            "text_sha256",
        )
        .selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
        )
    )


@stored_result
def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per document with ``doc_id``, ``keep_id`` (the minimum id in its group),
    ``group_size``, ``kept`` and ``text_sha256`` (the hash of the normalised UTF-8 text).

    Null text is treated as empty, and texts are never truncated. Rows with a null id are skipped,
    and rows that share an id are deduplicated to the text that sorts first. Other columns are
    ignored, and empty input produces an empty result.
    """
    texts = texts_by_id(documents)
    schema = "text_sha256 string, content binary, doc_ids array<long>"
    digests = texts.select(
        F.sha2(F.regexp_replace("text", WHITESPACE_PATTERN, " "), 256).alias(
            "text_sha256"
        )
    )
    return combine_groups(
        map_slices(texts, _combine_locally, schema),
        find_hot_keys(digests, ["text_sha256"]),
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the documents that ``exact_duplicates`` keeps, with all columns unchanged."""
    return filter_by_id(
        documents, exact_duplicates(documents).filter("NOT kept"), keep=False
    )
