"""Propagate expiry from a policy's root tables through foreign keys, to any depth."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from ebbtide.concurrency import OnceCache
from ebbtide.functions.expressions import aliased_columns, quoted
from ebbtide.operators.expiry import (
    KeySample,
    KeyLookup,
    ExpiryRule,
    ExpirySplit,
    cascade_any,
    find_childless_keys,
    expire_by_age,
    shuffling_lookup,
    retain_childless_parents,
    would_shuffle,
)
from ebbtide.operators.inspection import fits_broadcast, is_simple_file_scan
from ebbtide.operators.self_references import closure, cascade_to_dependents
from ebbtide.operators.skew import HOT_KEY_SAMPLE, find_hot_keys
from ebbtide.plans.policy import Link, LinkKind, Policy, PolicyError, Table
from ebbtide.sources.scratch import pin


class Cascade:
    """Computes the expired rows of every table, given an expiry rule for each root table.

    Keys are always read from the pre-purge tables, and only key columns are propagated between
    tables.

    A large table's key set is materialized to the shared directory on first use, so it is computed
    once for all child tables. This also gives Spark its actual size, so a small key set is
    broadcast before any payload is shuffled. ``pin_keys`` enables this for small tables too.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        policy: Policy,
        root_rules: Mapping[str, ExpiryRule],
        pin_keys: bool = False,
    ) -> None:
        self.tables = {name: tables[name] for name in policy.names if name in tables}
        self.policy = policy
        policy.check(self.tables)
        self._roots = {
            policy.table(name).name: rule for name, rule in root_rules.items()
        }
        self._key_rules: dict[str, ExpiryRule] = {}
        self._pin_keys = pin_keys
        self._key_sets = OnceCache()
        self._prepared = OnceCache()
        self._samples = OnceCache()

    @classmethod
    def by_age(
        cls,
        tables: Mapping[str, DataFrame],
        policy: Policy,
        cutoff: date | None,
        pin_keys: bool = False,
    ) -> Cascade:
        """Create a cascade that starts from the root rows dated before ``cutoff``."""
        cascade = cls(tables, policy, {}, pin_keys)
        for root in policy.roots:
            age_rule = partial(
                expire_by_age, date_column=root.date_column, cutoff=cutoff
            )
            rule = (
                cascade._sparing_childless(root, age_rule)
                if root.needs_child
                else age_rule
            )
            # Childless root keys match no child row, so child tables can skip the childless check.
            if root.needs_child:
                cascade._key_rules[root.name] = age_rule
            cascade._roots[root.name] = rule
        return cascade

    def from_roots(
        self, root_rules: Mapping[str, ExpiryRule], pin_keys: bool = False
    ) -> Cascade:
        """Create a cascade over the same tables with new root rules, sharing the sample cache."""
        cascade = Cascade(self.tables, self.policy, root_rules, pin_keys)
        cascade._samples = self._samples
        return cascade

    def split(self, name: str, rows: DataFrame | None = None) -> ExpirySplit:
        """Split a table into expired and retained rows.

        Pass ``rows`` to split other data with the same schema, such as a sample or new records.
        """
        rows = self.tables[name] if rows is None else rows
        if not (
            table := next((t for t in self.self_referencing if t.name == name), None)
        ):
            return self._own_split(name, rows)

        def split_with_dependents() -> ExpirySplit:
            return cascade_to_dependents(
                self._own_split(name, rows), table, self.own_keys(table)
            )

        return self._prepared.get((name, rows), split_with_dependents)

    @property
    def self_referencing(self) -> list[Table]:
        """The tables whose rows can expire and cascade to other rows of the same table."""
        tables = (table for table in self.policy.tables if table.self_references)
        links_into = self.policy.links_into
        return [
            table
            for table in tables
            if table.name in self._roots or links_into(table.name)
        ]

    def own_keys(self, table: Table) -> DataFrame:
        """Return the key set that propagates expiry within a ``self_referencing`` table."""
        return self._key_sets.get(table.name, partial(self._closure, table))

    def _closure(self, table: Table) -> DataFrame:
        return closure(self._own_split(table.name, self.tables[table.name]), table)

    def follows_links_only(self, name: str) -> bool:
        """Return whether a table's rows expire if and only if they match a link's ``keys``."""
        has_own_rule = name in self._roots or self.policy.table(name).self_references
        return bool(self.policy.links_into(name)) and not has_own_rule

    def _own_split(self, name: str, rows: DataFrame) -> ExpirySplit:
        if name in self._roots:
            return self._roots[name](rows)
        links = self.policy.links_into(name)
        return cascade_any(
            rows, [self.lookup(link, rows, self.keys(link)) for link in links]
        )

    def summed(self, name: str, **measures: str) -> ExpirySplit:
        """Split a table for a report that only sums ``_rows`` and other measures.

        A table with a single link is pre-aggregated by join key. This reduces each hot key to one
        row before the join, without an extra shuffle.
        """
        return self.split(name, self.presummed(name, **measures))

    def presummed(self, name: str, **measures: str) -> DataFrame:
        """Return the rows that ``summed`` splits, pre-aggregated where possible."""
        rows = self.tables[name]
        links = self.policy.links_into(name)
        measures = {"_rows": "1L", **measures}
        if len(links) != 1 or not self.follows_links_only(name):
            return rows.select("*", *aliased_columns(**measures))
        sum_exprs = {measure: f"sum({sql})" for measure, sql in measures.items()}
        return rows.groupBy(*map(quoted, links[0].target_columns)).agg(
            *aliased_columns(**sum_exprs)
        )

    def lookup(self, link: Link, rows: DataFrame, keys: DataFrame) -> KeyLookup:
        """Prepare the join of ``rows`` to a key set. The table is sampled at most once."""
        if not would_shuffle(rows, keys, on := link.target_columns):
            return KeyLookup(keys, on)
        table = self.tables[link.target]
        sample = (
            self._samples.get(link, partial(self._sample, link))
            if is_simple_file_scan(table)
            else None
        )
        return self._prepared.get(
            (link, keys), partial(shuffling_lookup, table, keys, on, sample)
        )

    def _sample(self, link: Link) -> KeySample:
        """Sample the join keys of a link's target table, using one scan for all incoming links."""
        links = *self.policy.links_into(link.target), link
        columns = {
            column.lower(): quoted(column)
            for incoming in links
            for column in incoming.target_columns
        }

        def materialize_sample() -> DataFrame:
            keys = self.tables[link.target].selectExpr(*columns.values())
            return pin(keys.sample(HOT_KEY_SAMPLE, seed=0))

        sample_df = self._samples.get((link.target, *columns), materialize_sample)
        return KeySample(
            find_hot_keys(sample_df, link.target_columns, rate=1.0), sample_df, rate=1.0
        )

    def keys(self, link: Link) -> DataFrame:
        """Return the key set that determines which rows of the link's target table expire."""
        get_keys = (
            ExpirySplit.released_keys
            if link.kind is LinkKind.LAST_REFERRER
            else ExpirySplit.expired_keys
        )
        key_rule = None if link.is_reversed else self._key_rules.get(link.source)
        rule = key_rule or partial(self.split, link.source)
        return self._key_set(
            link.source,
            (link.source_columns, link.kind),
            lambda: get_keys(rule(self.tables[link.source]), link.source_columns),
        )

    def _key_set(
        self, table: str, kind: Hashable, build: Callable[[], DataFrame]
    ) -> DataFrame:
        def compute_key_set() -> DataFrame:
            skip_pin = not self._pin_keys and fits_broadcast(self.tables[table])
            return build() if skip_pin else pin(build())

        return self._key_sets.get((table, kind), compute_key_set)

    def _sparing_childless(self, root: Table, rule: ExpiryRule) -> ExpiryRule:
        links = self.policy.cascades_from(root.name)
        if len({link.parent_columns for link in links}) != 1:
            raise PolicyError(
                f"{root.name} needs children, all pointing at the same key"
            )
        key_cols = links[0].parent_columns

        def build_childless_keys() -> DataFrame:
            child_key_dfs = [
                self.tables[link.child].selectExpr(*map(quoted, link.child_columns))
                for link in links
            ]
            return find_childless_keys(
                rule(self.tables[root.name]), key_cols, child_key_dfs
            )

        return lambda rows: retain_childless_parents(
            rule(rows),
            key_cols,
            self._key_set(root.name, "childless", build_childless_keys),
        )
