"""Handle late-arriving child rows whose parent has already been purged.

These rows never expire by age, because a cascade treats them as orphans and retains them. The keys
recorded by earlier purges distinguish them from true orphans. That key store grows with every run,
so it is only scanned for the keys that candidate rows reference, usually few enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ebbtide.functions.expressions import all_not_null, quoted
from ebbtide.operators.cascade import Cascade
from ebbtide.operators.expiry import MARK, ExpirySplit, build_key_set
from ebbtide.operators.self_references import closure, references
from ebbtide.plans.policy import Link, LinkKind, Table
from ebbtide.sources.purged_keys import PurgedKeyStore
from ebbtide.sources.scratch import pin

# Purged parent keys, indexed by the referencing link, or by table name for self-references.
ParentKeys = Mapping[Link | str, DataFrame]


def find_purged_parents(
    cascade: Cascade, candidates: Mapping[str, DataFrame], key_store: PurgedKeyStore
) -> ParentKeys:
    """Return the purged keys referenced by each table's ``candidates``, omitting empty results."""
    purged_keys = {}
    for link in cascade.policy.links:
        if link.kind is LinkKind.CASCADE and link.child in candidates:
            foreign_key = link.child_columns
            parent_key = link.parent_columns
            referenced = (
                candidates[link.child]
                .filter(all_not_null(foreign_key))
                .selectExpr(*map(quoted, foreign_key))
            )
            lookup_keys = pin(referenced.toDF(*parent_key).distinct())
            purged_keys[link] = pin(
                key_store.among(lookup_keys, link.parent, cascade.tables[link.parent])
            )
    for table in cascade.self_referencing:
        if table.name in candidates:
            referenced = references(candidates[table.name], table).select("source")
            lookup_keys = pin(referenced.toDF(*table.primary_key).distinct())
            purged_keys[table.name] = pin(
                key_store.among(lookup_keys, table.name, cascade.tables[table.name])
            )
    return {
        link_or_table: keys
        for link_or_table, keys in purged_keys.items()
        if not keys.isEmpty()
    }


class LateChildCascade(Cascade):
    """A cascade that expires children of purged ``parents`` and their dependents as one ``batch``.

    Root rows never expire here, regardless of age: the next purge removes them with their children.
    """

    def __init__(
        self, base_cascade: Cascade, parents: ParentKeys, batch: int = 0
    ) -> None:
        self._parents, self._mark = parents, f"{batch}L"
        rules = {root.name: self._retain_all for root in base_cascade.policy.roots}
        super().__init__(base_cascade.tables, base_cascade.policy, rules, pin_keys=True)

    def _retain_all(self, df: DataFrame) -> ExpirySplit:
        return ExpirySplit(df, df.columns, "false", "true", self._mark)

    def keys(self, link: Link) -> DataFrame:
        expiring_keys = super().keys(link)

        def add_purged_keys() -> DataFrame:
            combined_keys = self._parents[link].union(expiring_keys.drop(MARK))
            return pin(build_key_set(combined_keys, link.parent_columns, self._mark))

        return (
            self._key_sets.get(link, add_purged_keys)
            if link in self._parents
            else expiring_keys
        )

    def _closure(self, table: Table) -> DataFrame:
        if table.name not in self._parents:
            return super()._closure(table)
        purged_keys = build_key_set(
            self._parents[table.name], table.primary_key, self._mark
        )
        return closure(
            self._own_split(table.name, self.tables[table.name]), table, purged_keys
        )
