"""Stratified sharding: split a corpus into shards that preserve its source proportions.

The rows of each source are ranked in a seeded random order. The r-th of a source's n rows gets the
sort key (r + phase) / n, where the phase, between 0 and 1, is sampled once per source so that small
sources do not all land in the middle. Sorting by this key interleaves the sources evenly, so every
contiguous range, including every shard and shard prefix, preserves their proportions.

Only ids are ranked. Texts are shuffled once, directly to the task that writes their file.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.expressions import aliased_columns, quoted
from ebbtide.llm.corpus import deduplicate_by_id, in_steps, stored_result, text_or_empty
from ebbtide.operators.skew import join_lookup, with_row_number, aggregate_by_key
from ebbtide.sources.scratch import pin


@dataclass(frozen=True)
class ShardingConfig:
    """The number of shards and the columns to stratify by.

    Each shard is written as files of about ``file_bytes`` of text, with one task per file.
    """

    shards: int
    strata: tuple[str, ...] = ("source",)
    seed: int = 0
    file_bytes: int = 2**25

    def __post_init__(self) -> None:
        if min(self.shards, self.file_bytes) < 1 or not self.strata:
            raise ValueError(
                "shards and file_bytes must be 1 or more, and strata name a column"
            )

    def stratum_and_draw(self) -> list[Column]:
        """Return the ``stratum`` key and ``draw``, a seeded hash of ``doc_id``.

        The hash is a bijection on 64-bit integers, so distinct ids never collide.
        """
        strata_expr = ", ".join(f"STRING({quoted(column)})" for column in self.strata)
        hash_expr = f"xxhash64({self.seed}L, BIGINT(doc_id))"
        return aliased_columns(stratum=f"to_json(array({strata_expr}))", draw=hash_expr)


def _hash_to_uniform(hash_expr: str) -> str:
    return f"(shiftrightunsigned({hash_expr}, 11) / {2**53}D)"


def _places(documents: DataFrame, sharding: ShardingConfig) -> DataFrame:
    """Return ``doc_id``, ``stratum``, ``draw``, ``shard`` and ``slot`` for each document.

    Expects the output of ``deduplicate_by_id``.
    """
    hashed_ids = pin(documents.select("doc_id", *sharding.stratum_and_draw()))
    stratum_sizes = aggregate_by_key(
        hashed_ids, ["stratum"], *aliased_columns(size="count(*)")
    )
    ranked = join_lookup(
        pin(with_row_number(hashed_ids, "rank", ["draw"], ["stratum"])),
        stratum_sizes,
        ["stratum"],
    )
    phase = _hash_to_uniform(f"xxhash64({sharding.seed}L, stratum)")
    fractional_ranks = ranked.selectExpr(
        *hashed_ids.columns, f"(rank - 1 + {phase}) / size AS fraction"
    )
    row_count = max(hashed_ids.count(), 1)
    num_shards = sharding.shards
    return with_row_number(fractional_ranks, "place", ["fraction", "draw"]).selectExpr(
        *hashed_ids.columns,
        f"INT((place - 1) * {num_shards} DIV {row_count}L) AS shard",
        f"place - 1 - (shard * {row_count}L + {num_shards - 1}) DIV {num_shards} AS slot",
    )


@stored_result
def assign_shards(documents: DataFrame, sharding: ShardingConfig) -> DataFrame:
    """Assign each ``doc_id`` a ``shard`` and a ``slot`` within it, both 0-based and contiguous.

    Shard row counts differ by at most one. The result depends only on the ids, their strata and the
    seed, so rows count equally even if their text is null, empty, very long or duplicated.

    Null is a separate stratum, and sort key ties are broken by ``draw``. Rows with a null id are
    dropped, and the rest are deduplicated by id, keeping the minimum text. Other columns are
    ignored. Empty input gives an empty result, and fewer rows than shards leaves some shards empty.
    """
    return _places(deduplicate_by_id(documents), sharding).select(
        "doc_id", "shard", "slot"
    )


def _route_to_files(
    documents: DataFrame,
    assignments: DataFrame,
    sharding: ShardingConfig,
    num_files: int,
) -> DataFrame:
    """Return each document as a ``row`` struct, with its ``draw`` and target ``file``.

    A file holds one range of ``draw`` values per stratum, so a range join replaces a join on every
    id. Bucketing ``draw`` into cells limits the ranges that each row is compared with, and spreads
    a skewed stratum across tasks if the range table is too large for Spark to broadcast.
    """
    bucket = F.expr(f"floor({_hash_to_uniform('draw')} * {num_files})").alias("cell")
    ranges = assignments.groupBy("stratum", bucket, "file").agg(
        *aliased_columns(low="min(draw)", high="max(draw)")
    )
    packed = documents.select(F.struct("*").alias("row"), *sharding.stratum_and_draw())
    candidates = packed.select("*", bucket).join(pin(ranges), ["stratum", "cell"])
    return candidates.filter("draw BETWEEN low AND high").select("file", "draw", "row")


def write_shards(
    documents: DataFrame, sharding: ShardingConfig, path: str
) -> DataFrame:
    """Write documents to ``path/shard=<n>`` according to ``assign_shards``, and read them back.

    Reading a shard's files in name order yields its rows in ``slot`` order. All columns are
    preserved, except that existing ``shard`` or ``slot`` columns are replaced. The output directory
    must not exist: nothing is overwritten.
    """
    spark = documents.sparkSession
    with in_steps(spark):
        documents = deduplicate_by_id(documents)
        assignments = pin(_places(documents, sharding))
        row_count, total_bytes = documents.agg(
            F.count("*"), F.sum(F.octet_length(text_or_empty()))
        ).first()
        files_per_shard = max(
            ceil((total_bytes or 0) / sharding.shards / sharding.file_bytes), 1
        )
        num_files = sharding.shards * files_per_shard
        file_expr = f"INT(shard * {files_per_shard} + slot DIV {max(ceil(row_count / num_files), 1)}L) AS file"
        assignments = assignments.selectExpr("*", file_expr)

        # Match rows to their assignments in the write task to avoid shuffling the texts twice.
        combined = _route_to_files(
            documents, assignments, sharding, num_files
        ).unionByName(
            assignments.select(
                "file", "draw", F.struct("slot", "shard").alias("place")
            ),
            allowMissingColumns=True,
        )
        assigned = combined.repartitionById(num_files, "file").select(
            "row",
            F.max("place").over(Window.partitionBy("file", "draw")).alias("place"),
        )
        document_columns = (
            f"row.{quoted(name)}" for name in documents.drop("slot", "shard").columns
        )
        rows = assigned.filter("row IS NOT NULL").selectExpr(
            *document_columns, "place.*"
        )
        writer = rows.sortWithinPartitions("shard", "slot").write
        writer.parquet(path, partitionBy="shard", compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
