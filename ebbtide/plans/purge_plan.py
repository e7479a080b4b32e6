"""Build a purge plan of lazy DataFrames from a policy and settings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from ebbtide.operators.batching import Backlog
from ebbtide.operators.cascade import Cascade
from ebbtide.operators.late_children import LateChildCascade
from ebbtide.operators.payloads import clear_payloads, filter_uncleared
from ebbtide.plans.policy import Link, Policy, PolicyError
from ebbtide.plans.settings import PurgeAction, PurgeSettings
from ebbtide.sources.store import TableVersion


class SplitTable(NamedTuple):
    """A table whose expired rows (``backlog``) are stored separately from its retained rows."""

    spared: TableVersion
    backlog: TableVersion

    @classmethod
    def of(cls, version: TableVersion, retained_folders: Sequence[str]) -> SplitTable:
        return cls(
            replace(version, folders=tuple(retained_folders)),
            version.without(retained_folders),
        )


@dataclass(frozen=True, eq=False)
class UnitPlan:
    """The purge plan for a single unit.

    Attributes:
        policy: the policy restricted to this unit.
        tables: the unit's existing tables.
        cascade: the expiry cascade over the tables that can be purged.
        cutoff: the earliest date to retain.
        backlog: all expired rows, in a batched run. The cascade then covers only the selected
            batches and marks rows with their batch number.
        archives: whether deleted rows are archived to cold storage.
        absent_columns: the optional columns missing from the unit's tables.
        halves: the split tables written by an earlier wave, if the cascade reads only the backlog.
    """

    name: str
    action: PurgeAction
    policy: Policy
    tables: Mapping[str, DataFrame]
    cascade: Cascade
    cutoff: date
    backlog: Backlog | None = None
    archives: bool = False
    absent_columns: Sequence[str] = ()
    halves: Mapping[str, SplitTable] = field(default_factory=dict)

    @property
    def missing(self) -> list[str]:
        return [name for name in self.policy.names if name not in self.tables]

    @property
    def skipped(self) -> list[str]:
        """The tables that exist but cannot be purged; see ``Policy.reachable``."""
        return [name for name in self.tables if name not in self.cascade.tables]

    @property
    def links(self) -> list[Link]:
        """The foreign keys that a deletion could violate, including those of skipped tables."""
        installed_policy = self.policy.only(self.tables)
        return [
            link
            for link in installed_policy.links
            if link.parent in self.cascade.tables
        ]

    @property
    def gaps(self) -> str:
        """A message listing missing tables and columns and skipped tables; empty if there are none."""
        groups = {
            "Missing": [*self.missing, *self.absent_columns],
            "Skipped": self.skipped,
        }
        return " ".join(
            f"{label}: {', '.join(names)}." for label, names in groups.items() if names
        )

    @property
    def changed(self) -> list[str]:
        """The tables that the action can modify, in leaf-first order."""
        names = self.cascade.policy.leaf_first()
        return [
            name
            for name in names
            if self.action is PurgeAction.DELETE or self.payloads(name)
        ]

    @property
    def is_sweep(self) -> bool:
        """Whether the plan deletes only late-arriving children of purged rows, with no expiry by age."""
        return isinstance(self.cascade, LateChildCascade)

    def payloads(self, name: str) -> list[str]:
        return self.cascade.policy.payload_columns(name, self.cascade.tables[name])

    def drops_all_old_rows(self, name: str, date_column: str) -> bool:
        """Return whether all rows with ``date_column`` before the cutoff can be dropped without a scan."""
        table = self.cascade.policy.table(name)
        requires_scan = (
            self.backlog or self.archives or self.is_sweep or table.needs_child
        )
        return (
            self.action is PurgeAction.DELETE
            and table.date_column == date_column
            and not requires_scan
        )

    def affected(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """Return the rows to delete or clear in a table, or in ``df`` if given.

        When clearing payloads, rows that are already cleared are excluded.
        """
        split = self.cascade.split(name, df)
        is_delete = self.action is PurgeAction.DELETE
        return (
            split if is_delete else filter_uncleared(split, self.payloads(name))
        ).expired

    def result(self, name: str) -> DataFrame:
        """Return the table with the purge action applied."""
        split = self.cascade.split(name)
        if self.action is PurgeAction.DELETE:
            return split.retained
        return clear_payloads(split, self.payloads(name))


@dataclass(frozen=True)
class PurgePlan:
    """A run's input tables and the plans for its selected units, in policy order."""

    tables: Mapping[str, DataFrame]
    units: tuple[UnitPlan, ...]

    def results(self) -> dict[str, DataFrame]:
        """Return all tables with the purge applied. Unselected tables are unchanged."""
        purged_tables = {
            name: unit.result(name) for unit in self.units for name in unit.changed
        }
        return {**self.tables, **purged_tables}


def plan_unit(
    name: str,
    tables: Mapping[str, DataFrame],
    policy: Policy,
    settings: PurgeSettings,
    pin_keys: bool = False,
) -> UnitPlan:
    """Build the plan for one unit selected by the settings; see ``plan_purge``."""
    unit_policy = policy.for_units(name)
    action = settings.actions(policy)[unit_policy.names[0]]
    unit_tables = {
        table: tables[table] for table in unit_policy.names if table in tables
    }
    absent_columns, unit_policy = unit_policy.absent_columns(
        unit_tables
    ), unit_policy.fitted(unit_tables)
    (
        unit_policy if settings.require_all_tables else unit_policy.only(unit_tables)
    ).check(unit_tables)
    reachable_policy = settings.adjust(unit_policy.reachable(unit_tables))
    cutoff = settings.cutoff
    if settings.batch_size:
        backlog = Backlog(
            unit_tables,
            reachable_policy,
            cutoff,
            settings.batch_size,
            action is PurgeAction.CLEAR,
        )
        cascade = backlog.batches(settings.batches)
    else:
        backlog = None
        cascade = Cascade.by_age(unit_tables, reachable_policy, cutoff, pin_keys)
    return UnitPlan(
        name,
        action,
        unit_policy,
        unit_tables,
        cascade,
        cutoff,
        backlog,
        settings.archive,
        absent_columns,
    )


def plan_purge(
    tables: Mapping[str, DataFrame],
    policy: Policy,
    settings: PurgeSettings,
    pin_keys: bool = False,
) -> PurgePlan:
    """Validate the settings and policy against the tables and build the purge plan.

    ``tables`` may omit some of the policy's tables; see ``Policy.reachable``. For ``pin_keys``, see
    ``Cascade``. Planning triggers no Spark jobs, except to copy a table for a ``Backlog``.
    """
    actions = settings.actions(policy)
    unit_plans = []
    for name in policy.units:
        unit_policy = policy.for_units(name)
        if len(unit_policy.modules) > 1:
            raise PolicyError(
                f"unit {name} spans the modules {', '.join(unit_policy.modules)}"
            )
        if actions[unit_policy.names[0]] is not PurgeAction.KEEP:
            unit_plans.append(plan_unit(name, tables, policy, settings, pin_keys))
    return PurgePlan(tables, tuple(unit_plans))
