"""Parquet storage for token ids, laid out to read individual documents without a full scan.

A dataset is a directory with two tables::

    tokens/   doc_id, shard, shard_offset, n_tokens, token_ids; one file per shard
    shards/   shard, first_doc_id, last_doc_id, documents, tokens, shard_start

Documents are sorted by id within and across shards, so row group statistics and page indexes prune
a lookup by id to a few pages. Token counts can be read without scanning any token ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.expressions import aliased_columns
from ebbtide.llm.arrays import as_lists, flatten_lists
from ebbtide.llm.batches import Columns, map_partitions, iter_slices
from ebbtide.llm.corpus import texts_by_id

TOKENS_SCHEMA = "doc_id long, shard_offset long, n_tokens long, token_ids array<int>"
SHARDS_SCHEMA = "shard int, first_doc_id long, last_doc_id long, documents long, tokens long, shard_start long"


class Encoder(Protocol):
    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""


@dataclass(frozen=True)
class TokenLayout:
    """Parquet settings for token ids. A read decodes at least a page and at most a row group.

    ``dictionary`` bit-packs each id to the width needed for the distinct ids in its row group, and
    suits text. ``delta`` packs the differences between consecutive ids, and suits very large
    vocabularies.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 2**19
    page_rows: int = 256
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")

    def options(self) -> dict[str, str | int | bool]:
        # The Parquet v2 writer delta-encodes integers when dictionary encoding is disabled.
        return {
            "compression": self.compression,
            "parquet.compression.codec.zstd.level": 1,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


def _encode_shard(
    encoder: Encoder, end_id: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    shard_offset = 0
    for documents in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        ids, offsets = flatten_lists(encoder.encode(documents["text"]))
        if end_id is not None:
            ids = np.insert(ids.to_numpy(), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        yield {
            "doc_id": documents["doc_id"],
            "shard_offset": shard_offset + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "token_ids": as_lists(ids, offsets),
        }
        shard_offset += offsets[-1]


@dataclass(frozen=True)
class TokenFiles:
    """A dataset of token ids in a directory accessible to Spark."""

    spark: SparkSession
    path: str

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(f"{TOKENS_SCHEMA}, shard int").parquet(
            f"{self.path}/tokens"
        )

    def write(
        self,
        documents: DataFrame,
        encoder: Encoder,
        end_id: int | None = None,
        layout: TokenLayout = TokenLayout(),
    ) -> TokenFiles:
        """Encode each text in full, append ``end_id`` and write the ids. Nothing is overwritten.

        Texts are sorted before encoding because they are smaller than their token ids. The shards
        table is written last, so its presence marks the dataset as complete.

        Null text is treated as empty and yields only the end id. Rows with a null id are dropped,
        and the rest are deduplicated by id, keeping the minimum text. Other columns are ignored,
        and empty input gives an empty dataset.
        """
        sorted_texts = texts_by_id(documents).orderBy("doc_id")
        encoded = map_partitions(
            sorted_texts, partial(_encode_shard, encoder, end_id), TOKENS_SCHEMA
        )
        sharded = encoded.withColumn("shard", F.spark_partition_id())
        sharded.write.options(**layout.options()).parquet(f"{self.path}/tokens")

        shard_aggs = aliased_columns(
            first_doc_id="min(doc_id)",
            last_doc_id="max(doc_id)",
            documents="count(*)",
            tokens="sum(n_tokens)",
        )
        start_expr = "sum(tokens) OVER (ORDER BY shard) - tokens AS shard_start"
        shards = (
            self._tokens().groupBy("shard").agg(*shard_aggs).selectExpr("*", start_expr)
        )
        shards.write.parquet(f"{self.path}/shards")
        return self

    def shards(self) -> DataFrame:
        return self.spark.read.schema(SHARDS_SCHEMA).parquet(f"{self.path}/shards")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``.

        Filtering on ``doc_id`` skips row groups and pages; ``token_ids`` is read only if selected.
        """
        joined = self._tokens().join(
            self.shards().select("shard", "shard_start"), "shard"
        )
        start_expr = "shard_start + shard_offset AS start"
        return joined.selectExpr("doc_id", start_expr, "n_tokens", "token_ids")

    def window(self, start: int, stop: int) -> DataFrame:
        """Return the rows of ``documents`` sliced to the global token range ``[start, stop)``.

        Token counts are read first to determine which pages of token ids are needed.
        """
        overlap_condition = (
            f"greatest(start, {start}) < least(start + n_tokens, {stop})"
        )
        overlapping = self.documents().filter(overlap_condition)
        first_id, last_id = overlapping.selectExpr("min(doc_id)", "max(doc_id)").first()
        slice_offset = f"greatest({start} - start, 0)"
        slice_length = f"least(n_tokens, {stop} - start) - {slice_offset}"
        return overlapping.filter(
            F.col("doc_id").between(first_id, last_id)
        ).selectExpr(
            "doc_id",
            f"start + {slice_offset} AS start",
            f"{slice_length} AS n_tokens",
            f"slice(token_ids, INT({slice_offset}) + 1, INT({slice_length})) AS token_ids",
        )
