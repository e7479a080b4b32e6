"""Keys of purged parent rows, used to distinguish their late-arriving children from orphans."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame

from ebbtide.functions.expressions import quoted
from ebbtide.sources.files import HadoopPath
from ebbtide.sources.scratch import pin


@dataclass(frozen=True)
class PurgedKeyStore:
    """Append-only Parquet folders, one per table and key, that store only the key columns.

    Keys are recorded before their rows are deleted and remain after a restore, so a recorded key
    that is also present in its table does not count as purged.
    """

    root: HadoopPath

    def _folder(self, table: str, key: Sequence[str]) -> HadoopPath:
        return self.root / table / f"by-{quote('-'.join(key).lower(), safe='')}"

    def add(self, table: str, key: Sequence[str], keys: DataFrame) -> None:
        folder = self._folder(table, key).fresh_folder()
        keys.selectExpr(*map(quoted, key)).write.parquet(folder.uri)

    def gone_from(self, table: str, key: Sequence[str], df: DataFrame) -> DataFrame:
        """Return the purged ``key`` values that are absent from ``df``. May contain duplicates."""
        folder = self._folder(table, key)
        existing_df = df.selectExpr(*map(quoted, key))
        if not folder.exists():
            return existing_df.limit(0)
        reader = self.root.spark.read.schema(existing_df.schema)
        purged_df = reader.parquet(folder.uri, recursiveFileLookup=True)
        return purged_df.join(existing_df, list(key), "left_anti")

    def among(self, lookup_df: DataFrame, table: str, df: DataFrame) -> DataFrame:
        """Restrict ``gone_from`` to the keys in ``lookup_df``. Small lookups avoid a shuffle."""
        key = lookup_df.columns
        existing_df = pin(
            df.selectExpr(*map(quoted, key)).join(lookup_df, key, "left_semi")
        )
        return self.gone_from(table, key, existing_df).join(lookup_df, key, "left_semi")
