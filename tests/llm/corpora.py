"""Synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators.frames import create_local_df

# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "ka": ["ka", "ki", "ku", "ta", "to", "na", "mi", "ro"],
    "ze": ["zel", "sch", "ür", "ben", "ach", "ung", "ei", "pf"],
    "ру": ["ра", "бо", "ни", "ск", "ов", "ль", "да", "же"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "123 456 !!! ❤️",
    "x",
    "  two  spaces\n\nand\tmore \n ",
    "It's 9 o'clock; they'll come.\r\nDON'T  go  \n　x\u0085 y",
    "İstanbul ﬁn é 日本語 🙂👩‍👩‍👧 \x00 \\ � \U0010fffd",
    "<|endoftext|> </s> <s> <unk> <0x41>",
]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def generate_words(rng: random.Random, count: int, lang: str = "ka") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(rng: random.Random, word_count: int, lang: str = "ka") -> str:
    return " ".join(generate_words(rng, word_count, lang))


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    return create_local_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(partitions)


def add_conflicting_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add columns that collide with an operator's internal columns, plus one with a dotted name."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in [*names, "a.b"]))
