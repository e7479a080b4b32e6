"""Quarantine orphaned rows, which a cascading purge would never reach."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame

from ebbtide.concurrency import OnceCache, map_concurrently, run_concurrently
from ebbtide.functions.expressions import quoted, text
from ebbtide.jobs.moves import publish_atomically, require_same_rows, stage_shares
from ebbtide.operators.expiry import (
    MARK,
    ExpirySplit,
    cascade_any,
    build_key_set,
    prepare_lookup,
)
from ebbtide.operators.frames import create_local_df
from ebbtide.operators.positions import split_by_rule
from ebbtide.plans.policy import Link, LinkKind, Policy, PolicyError
from ebbtide.sources.footprint import count_table_rows
from ebbtide.sources.run_log import BufferedRunLogger, new_run_id
from ebbtide.sources.scratch import pin, temporary_pins
from ebbtide.sources.store import TableVersion
from ebbtide.sources.warehouse import Warehouse, quarantine_name

REASON_COLUMN = "quarantine_reason"
# A row's marker is the index of its first applicable reason.
REASONS = ("MISSING_PARENT", "PARENT_QUARANTINED")


class OrphanDetector:
    """Splits tables into valid rows and rows with a broken foreign key, direct or transitive.

    Foreign keys are the policy's cascade links. A null foreign key is valid.
    """

    def __init__(self, tables: Mapping[str, DataFrame], policy: Policy) -> None:
        self._tables = tables
        self._policy = policy
        self._keys = OnceCache()

    def references(self, name: str) -> list[Link]:
        return [
            link
            for link in self._policy.links_into(name)
            if link.kind is LinkKind.CASCADE
        ]

    def split(self, name: str, df: DataFrame) -> ExpirySplit:
        """Split ``df`` into orphaned (``expired``) and valid (``retained``) rows."""
        lookups = [
            prepare_lookup(
                df,
                self._keys.get(link, partial(self._broken, link)),
                link.child_columns,
            )
            for link in self.references(name)
        ]
        return cascade_any(df, lookups)

    def explained(self, name: str, df: DataFrame) -> DataFrame:
        """Return the orphaned rows of ``df`` with their quarantine reason."""
        split = self.split(name, df)
        reason_expr = (
            f"array({', '.join(map(text, REASONS))})[{split.mark}] AS {REASON_COLUMN}"
        )
        return split.rows.filter(split.is_expired).selectExpr(
            *map(quoted, df.columns), reason_expr
        )

    def _broken(self, link: Link) -> DataFrame:
        """Return the foreign key values whose parent is missing or is itself being quarantined."""
        join_keys = list(link.child_columns)
        parent_df = self._tables[link.parent]
        parent_keys_df = (
            parent_df.selectExpr(*map(quoted, link.parent_columns))
            .toDF(*join_keys)
            .distinct()
        )
        orphan_keys_df = build_key_set(self._tables[link.child], join_keys, "0").join(
            parent_keys_df, join_keys, "left_anti"
        )
        if self.references(link.parent):
            orphan_parents_df = self.split(link.parent, parent_df).expired
            orphan_keys_df = orphan_keys_df.union(
                build_key_set(orphan_parents_df, link.parent_columns, "1")
            )
        return pin(orphan_keys_df.toDF(*join_keys, MARK))


def quarantine_orphans(warehouse: Warehouse, policy: Policy) -> DataFrame:
    """Move rows with a broken foreign key, and their dependents, to ``quarantine_name(table)``.

    Moved rows keep all their columns and gain a ``quarantine_reason``. The quarantine tables are
    published first, then the cleaned tables in leaf-first order; all changes become visible
    atomically. Tables without orphans are unchanged. Returns ``rows_quarantined`` for each table
    that has a foreign key.
    """
    spark, store = warehouse.spark, warehouse.store
    tables, base_versions = warehouse.open_settled(policy.names)
    policy = policy.only(tables).fitted(tables)
    policy.check(tables)
    detector = OrphanDetector(tables, policy)
    names = list(filter(detector.references, policy.leaf_first()))
    if conflicts := [
        name for name in names if REASON_COLUMN in map(str.lower, tables[name].columns)
    ]:
        raise PolicyError(
            f"{', '.join(conflicts)} already has a column {REASON_COLUMN}"
        )
    warehouse.require_settled(map(quarantine_name, names))
    quarantine_bases = {name: store.current(quarantine_name(name)) for name in names}

    def stage_table(name: str) -> list[TableVersion]:
        has_payloads = bool(policy.payload_columns(name, tables[name]))
        splits = split_by_rule(
            tables[name], partial(detector.split, name), has_payloads
        ).splits

        def get_orphans_with_reason(split: ExpirySplit) -> DataFrame:
            return detector.explained(name, pin(split.expired))

        writes = [
            partial(
                stage_shares,
                store,
                quarantine_bases[name],
                splits,
                get_orphans_with_reason,
            )
        ]
        if counts[name]:
            writes.append(
                partial(
                    stage_shares,
                    store,
                    base_versions[name],
                    splits,
                    attrgetter("retained"),
                )
            )
        return run_concurrently(spark, *writes)

    with temporary_pins():
        orphan_dfs = map_concurrently(
            spark, lambda name: detector.split(name, tables[name]).expired, names
        )
        counts = count_table_rows(orphan_dfs)
        staged = map_concurrently(
            spark,
            stage_table,
            [n for n in names if counts[n] or not quarantine_bases[n].number],
        )
    if moved := {name: staged[name] for name in names if counts[name]}:
        outputs = {
            n: [store.read(version).drop(REASON_COLUMN) for version in moved[n]]
            for n in moved
        }
        require_same_rows({name: tables[name] for name in moved}, outputs)

    run_logger = BufferedRunLogger(warehouse.log, new_run_id())
    quarantine_versions = [
        added.added_to(quarantine_bases[name]) for name, (added, *_) in staged.items()
    ]
    publish_atomically(
        warehouse,
        run_logger.run_id,
        [*quarantine_versions, *(cleaned for _, cleaned in moved.values())],
    )
    for name in names:
        event = policy.table(name).unit, "QUARANTINE", "SUCCESS"
        run_logger.add(
            *event, table_name=policy.qualified(name), rows_affected=counts[name]
        )
    run_logger.flush()
    return create_local_df(
        spark, counts.items(), "table_name string, rows_quarantined long"
    )
