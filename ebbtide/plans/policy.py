"""The retention policy: which tables expire by date, and how expiry propagates via foreign keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from enum import StrEnum
from graphlib import CycleError, TopologicalSorter
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from ebbtide.functions.values import PAYLOAD_TYPES, get_column_type, values_at_path

DATE_TYPES = (DateType, TimestampType, TimestampNTZType)
OTHER_MODULE = "OTHER"


class PolicyError(ValueError):
    """Raised when a policy is inconsistent or does not match the tables it is applied to."""


class LinkKind(StrEnum):
    """How expiry propagates across a foreign key."""

    CASCADE = "cascade"  # The child expires with its parent.
    ANY_REFERRER = (
        "any_referrer"  # The parent expires when any referencing child expires.
    )
    LAST_REFERRER = (
        "last_referrer"  # The parent expires when its last referencing child expires.
    )
    CHECK_ONLY = (
        "check_only"  # No propagation, but a purge must preserve referential integrity.
    )


def _to_column_tuple(names: str | Iterable[str]) -> tuple[str, ...]:
    return (names,) if isinstance(names, str) else tuple(names)


def _set_frozen_attrs(instance: object, **attrs: Any) -> None:
    for name, value in attrs.items():
        object.__setattr__(instance, name, value)


@dataclass(frozen=True)
class Table:
    """A table covered by the retention policy.

    Attributes:
        module: the group of tables that a user selects for a run.
        unit: the group of tables that are verified and published together; defaults to the module.
        date_column: makes the table a *root*, whose rows expire by their own date.
        needs_child: retain an old root row as long as no child row references it.
        unique_keys: each key is a column or a list of columns. The first key orders batches.
        payloads: large-object columns, in addition to those matched by ``Policy.payload_names``.
        owner: the database schema, if it differs from the policy's.
        self_references: columns, or dotted paths into structs and arrays, that reference this
            table's primary key. A row expires with any row that it references, transitively.
    """

    name: str
    module: str
    unit: str = ""
    date_column: str | None = None
    needs_child: bool = False
    unique_keys: tuple[tuple[str, ...], ...] = ()
    payloads: tuple[str, ...] = ()
    owner: str | None = None
    self_references: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        _set_frozen_attrs(
            self,
            module=self.module.upper(),
            unit=(self.unit or self.module).upper(),
            unique_keys=tuple(
                _to_column_tuple(key) for key in _to_column_tuple(self.unique_keys)
            ),
            payloads=_to_column_tuple(self.payloads),
            self_references=_to_column_tuple(self.self_references),
        )
        if self.self_references and (self.needs_child or len(self.primary_key) > 1):
            rule = "must have a key of one column, and cannot need a child"
            raise PolicyError(f"{self.name} references itself, and so {rule}")

    @property
    def primary_key(self) -> tuple[str, ...]:
        if not self.unique_keys:
            raise PolicyError(f"{self.name} declares no key")
        return self.unique_keys[0]


@dataclass(frozen=True)
class Link:
    """A foreign key from ``child`` to ``parent``. The parent's columns default to the child's.

    Expiry propagates from ``source`` to ``target``; ``kind`` determines the direction.
    """

    child: str
    parent: str
    child_columns: tuple[str, ...]
    parent_columns: tuple[str, ...] = ()
    kind: LinkKind = LinkKind.CASCADE

    def __post_init__(self) -> None:
        _set_frozen_attrs(
            self,
            child_columns=_to_column_tuple(self.child_columns),
            parent_columns=_to_column_tuple(self.parent_columns or self.child_columns),
            kind=LinkKind(self.kind),
        )
        if not self.child_columns or len(self.child_columns) != len(
            self.parent_columns
        ):
            raise PolicyError(f"{self} needs the same number of columns at both ends")

    def __str__(self) -> str:
        return f"{self.child}({self.label}) -> {self.parent}"

    @property
    def label(self) -> str:
        return ",".join(self.child_columns)

    @property
    def is_reversed(self) -> bool:
        return self.kind in (LinkKind.ANY_REFERRER, LinkKind.LAST_REFERRER)

    @property
    def source(self) -> str:
        return self.child if self.is_reversed else self.parent

    @property
    def target(self) -> str:
        return self.parent if self.is_reversed else self.child

    @property
    def source_columns(self) -> tuple[str, ...]:
        return self.child_columns if self.is_reversed else self.parent_columns

    @property
    def target_columns(self) -> tuple[str, ...]:
        return self.parent_columns if self.is_reversed else self.child_columns


@dataclass(frozen=True)
class Policy:
    """A retention policy, defined by its tables and the foreign keys between them.

    Attributes:
        payload_names: column names that are treated as large objects in every table.
        owner: the database schema recorded for the tables in logs and size snapshots.
        log_module: the module whose rows are deleted in hybrid mode.
        optional_columns: ``table.column`` names that an installation may lack; see ``fitted``.
    """

    tables: tuple[Table, ...]
    links: tuple[Link, ...] = ()
    payload_names: tuple[str, ...] = ()
    owner: str = "DEFAULT"
    log_module: str = "LOGS"
    optional_columns: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        _set_frozen_attrs(
            self,
            tables=tuple(self.tables),
            links=tuple(self.links),
            payload_names=_to_column_tuple(self.payload_names),
            log_module=self.log_module.upper(),
            optional_columns=_to_column_tuple(self.optional_columns),
        )
        if len(set(self.names)) < len(self.names):
            raise PolicyError("a table is declared twice")
        for link in self.links:
            if self.table(link.child).unit != self.table(link.parent).unit:
                raise PolicyError(
                    f"{link} joins two units; linked tables must share one"
                )
        self.leaf_first()
        for table in self.roots:
            if self.links_into(table.name):
                raise PolicyError(
                    f"{table.name} cannot expire both by date and through a key"
                )
        for link in self.links:
            if (
                link.kind is LinkKind.LAST_REFERRER
                and len(self.links_into(link.parent)) > 1
            ):
                raise PolicyError(
                    f"{link} cannot protect rows that also expire by another key"
                )

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Policy:
        """Build a policy from a mapping, such as a parsed JSON or TOML file."""
        try:
            tables = tuple(Table(**table) for table in data["tables"])
            links = tuple(Link(**link) for link in data.get("links", ()))
            return cls(**{**data, "tables": tables, "links": links})
        except (KeyError, TypeError) as error:
            raise PolicyError(f"malformed policy: {error}") from error

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @property
    def names(self) -> list[str]:
        return [table.name for table in self.tables]

    @property
    def modules(self) -> list[str]:
        return list(dict.fromkeys(table.module for table in self.tables))

    @property
    def units(self) -> list[str]:
        return list(dict.fromkeys(table.unit for table in self.tables))

    @property
    def owners(self) -> list[str]:
        return list(dict.fromkeys(self.owner_of(name) for name in self.names))

    @property
    def roots(self) -> list[Table]:
        return [table for table in self.tables if table.date_column]

    def table(self, name: str) -> Table:
        for table in self.tables:
            if table.name == name:
                return table
        raise PolicyError(f"unknown table {name}")

    def module_of(self, name: str) -> str:
        """Return the table's module, or ``OTHER`` for a table outside the policy."""
        return self.table(name).module if name in self.names else OTHER_MODULE

    def owner_of(self, name: str) -> str:
        return (self.table(name).owner if name in self.names else None) or self.owner

    def qualified(self, name: str) -> str:
        """Return the lowercase ``owner.table`` name used in the run log."""
        return f"{self.owner_of(name)}.{name}".lower()

    def links_into(self, name: str) -> list[Link]:
        """Return the links that propagate expiry to the table, in declaration order."""
        propagating_links = (
            link for link in self.links if link.kind is not LinkKind.CHECK_ONLY
        )
        return [link for link in propagating_links if link.target == name]

    def cascades_from(self, name: str) -> list[Link]:
        cascades = (link for link in self.links if link.kind is LinkKind.CASCADE)
        return [link for link in cascades if link.parent == name]

    def deciding_columns(self, name: str) -> list[str]:
        """Return the table's date column and its join key columns from every link."""
        columns = [self.table(name).date_column]
        for link in self.links:
            columns += link.child_columns if link.child == name else ()
            columns += link.parent_columns if link.parent == name else ()
        return list(dict.fromkeys(filter(None, columns)))

    def payload_columns(self, name: str, df: DataFrame) -> list[str]:
        """Return a table's large-object columns. The table does not have to be in the policy."""
        declared = self.table(name).payloads if name in self.names else ()
        payloads = {column.lower() for column in self.payload_names + declared}
        return [column for column in df.columns if column.lower() in payloads]

    def leaf_first(self) -> list[str]:
        """Sort the tables topologically into a safe purge order: link targets before sources."""
        sorter = TopologicalSorter({name: () for name in self.names})
        for link in self.links:
            if link.kind is not LinkKind.CHECK_ONLY or link.child != link.parent:
                sorter.add(link.source, link.target)
        try:
            return list(sorter.static_order())
        except CycleError as error:
            raise PolicyError(
                f"links form a cycle: {' -> '.join(error.args[1])}"
            ) from error

    def only(self, names: Iterable[str]) -> Policy:
        """Return a copy restricted to the given tables and the links between them."""
        selected = {self.table(name).name for name in names}
        return replace(
            self,
            tables=tuple(table for table in self.tables if table.name in selected),
            links=tuple(
                link for link in self.links if {link.child, link.parent} <= selected
            ),
        )

    def for_units(self, *units: str) -> Policy:
        if unknown := set(units) - set(self.units):
            raise PolicyError(f"unknown unit {', '.join(sorted(unknown))}")
        return self.only(table.name for table in self.tables if table.unit in units)

    def reachable(self, existing_tables: Iterable[str]) -> Policy:
        """Return a copy restricted to the ``existing_tables`` that can still be purged.

        Tables that are no longer reachable from a root are excluded. So is a ``needs_child`` root
        with a missing child table, since all its rows would appear to have no children.
        """
        available_policy = self.only(set(existing_tables) & set(self.names))
        reachable_tables: set[str] = set()
        for name in reversed(available_policy.leaf_first()):
            table = self.table(name)
            if table.needs_child and available_policy.cascades_from(
                name
            ) != self.cascades_from(name):
                continue
            sources = {link.source for link in available_policy.links_into(name)}
            if table.date_column or sources & reachable_tables:
                reachable_tables.add(name)
        return available_policy.only(reachable_tables)

    def absent_columns(self, tables: Mapping[str, DataFrame]) -> list[str]:
        """Return the optional columns that are missing from the given tables."""
        split_names = (column.rpartition(".") for column in self.optional_columns)
        return [
            f"{name}.{column}"
            for name, _, column in split_names
            if name in self.names and name in tables
            if column.lower() not in map(str.lower, tables[name].columns)
        ]

    def fitted(self, tables: Mapping[str, DataFrame]) -> Policy:
        """Return a copy without the links, keys and payloads that use ``absent_columns``."""
        missing_columns = set(self.absent_columns(tables))

        def has_columns(name: str, *columns: str) -> bool:
            return missing_columns.isdisjoint(f"{name}.{column}" for column in columns)

        pruned_tables = (
            replace(
                table,
                unique_keys=[
                    key for key in table.unique_keys if has_columns(table.name, *key)
                ],
                payloads=[
                    column
                    for column in table.payloads
                    if has_columns(table.name, column)
                ],
            )
            for table in self.tables
        )
        valid_links = (
            link
            for link in self.links
            if has_columns(link.child, *link.child_columns)
            and has_columns(link.parent, *link.parent_columns)
        )
        return replace(self, tables=tuple(pruned_tables), links=tuple(valid_links))

    def with_payloads(self, extra_payloads: Mapping[str, Iterable[str]]) -> Policy:
        """Return a copy with additional payload columns for the given tables."""
        tables = (
            replace(
                table,
                payloads=dict.fromkeys(
                    [*table.payloads, *extra_payloads.get(table.name, ())]
                ),
            )
            for table in self.tables
        )
        return replace(self, tables=tuple(tables))

    def protecting_shared(self) -> Policy:
        """Return a copy that keeps a shared row as long as any retained row references it."""
        links = (
            replace(link, kind=LinkKind.LAST_REFERRER) if link.is_reversed else link
            for link in self.links
        )
        return replace(self, links=tuple(links))

    def including_childless(self) -> Policy:
        """Return a copy in which old root rows expire whether or not they have a child."""
        tables = (replace(table, needs_child=False) for table in self.tables)
        return replace(self, tables=tuple(tables))

    def check(self, tables: Mapping[str, DataFrame]) -> None:
        """Raise ``PolicyError`` if a table or column is missing, or a type is incompatible."""
        if missing_tables := [name for name in self.names if name not in tables]:
            raise PolicyError(f"no such table: {', '.join(missing_tables)}")

        def resolve_type(name: str, column: str) -> DataType:
            try:
                return get_column_type(tables[name].schema, column)
            except KeyError:
                raise PolicyError(f"no such column: {name}.{column}") from None

        for table in self.tables:
            name, date_column = table.name, table.date_column
            if date_column and not isinstance(
                resolve_type(name, date_column), DATE_TYPES
            ):
                raise PolicyError(f"{name}.{date_column} is not a date or timestamp")
            for column in (*table.payloads, *self.payload_columns(name, tables[name])):
                if not isinstance(resolve_type(name, column), PAYLOAD_TYPES):
                    raise PolicyError(
                        f"payload {name}.{column} is neither text nor binary"
                    )
            for key in table.unique_keys:
                for column in key:
                    resolve_type(name, column)
            for path in table.self_references:
                try:
                    _, data_type = values_at_path(tables[name].schema, path)
                except KeyError:
                    raise PolicyError(f"no such column: {name}.{path}") from None
                _require_compatible_types(
                    f"{name}({path}) -> {name}",
                    data_type,
                    resolve_type(name, *table.primary_key),
                )
        for link in self.links:
            for child_column, parent_column in zip(
                link.child_columns, link.parent_columns
            ):
                _require_compatible_types(
                    link,
                    resolve_type(link.child, child_column),
                    resolve_type(link.parent, parent_column),
                )


def _require_compatible_types(reference: object, *key_types: DataType) -> None:
    if key_types[0] != key_types[1] and not all(
        isinstance(key_type, IntegralType) for key_type in key_types
    ):
        type_names = " and ".join(key_type.simpleString() for key_type in key_types)
        raise PolicyError(f"{reference} compares unlike types: {type_names}")
