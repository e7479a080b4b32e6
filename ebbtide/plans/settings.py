"""Parse and validate the settings for a purge run."""

from __future__ import annotations

from collections.abc import Iterable
from configparser import ConfigParser
from configparser import Error as ConfigError
from dataclasses import asdict, dataclass, field, fields
from datetime import date, datetime
from enum import StrEnum
from pathlib import Path
from typing import Any

from ebbtide.functions.times import as_datetime, cutoff_for
from ebbtide.plans.policy import Policy

ALL_MODULES = "ALL"

_BOOLEAN_STRINGS = {
    "Y": True,
    "YES": True,
    "TRUE": True,
    "N": False,
    "NO": False,
    "FALSE": False,
}


class SettingsError(ValueError):
    """Raised when a setting is unknown or has an invalid value."""


class Mode(StrEnum):
    FULL = "FULL"  # Delete expired rows.
    CLOB_ONLY = "CLOB_ONLY"  # Keep all rows and clear the payloads of expired rows.
    CLOB_N_LOGS = (
        "CLOB_N_LOGS"  # Like CLOB_ONLY, but delete expired logs, even if not selected.
    )


class SizeMeasure(StrEnum):
    """How sizes are measured in a snapshot."""

    FILE_BYTES = "FILE_BYTES"  # File size of each table; requires no scan.
    LOGICAL_BYTES = "LOGICAL_BYTES"  # Data size of each payload column and of the remaining columns.


class PurgeAction(StrEnum):
    """The action applied to a table's expired rows."""

    DELETE = "DELETE"
    CLEAR = "CLEAR"
    KEEP = "KEEP"


def _normalize_token(value: Any) -> str:
    return "".join(str(value).split()).upper()


def _parse_datetime(value: date | str) -> datetime:
    return (
        datetime.fromisoformat(value.strip())
        if isinstance(value, str)
        else as_datetime(value)
    )


def _parse_int(value: int | str, least: int) -> int:
    if not str(value).strip().isdecimal() or int(value) < least:
        raise ValueError(f"expected a whole number, {least} or more")
    return int(value)


def _parse_limit(value: int | str | None) -> int | None:
    return (
        None
        if value is None or _normalize_token(value) == "ALL"
        else _parse_int(value, least=1)
    )


def _parse_modules(value: str | Iterable[str]) -> tuple[str, ...]:
    tokens = map(
        _normalize_token, value.split(",") if isinstance(value, str) else value
    )
    modules = tuple(dict.fromkeys(filter(None, tokens)))
    if not modules:
        raise ValueError("expected ALL or a list of modules")
    return modules


def _parse_bool(value: bool | str) -> bool:
    if _normalize_token(value) not in _BOOLEAN_STRINGS:
        raise ValueError("expected Y or N")
    return _BOOLEAN_STRINGS[_normalize_token(value)]


_SETTING_PARSERS = {
    "as_of": _parse_datetime,
    "retention_days": lambda value: _parse_int(value, least=0),
    "depth": _parse_modules,
    "mode": lambda value: Mode(_normalize_token(value)),
    "dry_run": _parse_bool,
    "batch_size": lambda value: None if value is None else _parse_int(value, least=1),
    "batches": _parse_limit,
    "waves": _parse_limit,
    "parallel_units": _parse_limit,
    "archive": _parse_bool,
    "sweep": _parse_bool,
    "measure": lambda value: SizeMeasure(_normalize_token(value)),
    "protect_shared": _parse_bool,
    "purge_childless": _parse_bool,
    "require_all_tables": _parse_bool,
}


@dataclass(frozen=True)
class PurgeSettings:
    """Settings for a purge run. Values may also be strings; case and whitespace are ignored.

    Attributes:
        as_of: the reference timestamp for the run.
        retention_days: the retention period. The cutoff is midnight this many days before ``as_of``.
        depth: the modules to purge, or ``ALL``.
        dry_run: count and log without writing to any business table.
        batch_size: the number of expired rows per batch for each root table, in ascending key order.
        batches: the number of batches to process, or ``ALL``.
        waves: the number of commits each unit splits its batches across, or ``ALL`` for one per batch.
        parallel_units: the number of units to run concurrently, in policy order, or ``ALL``.
        archive: move deleted rows into cold storage, from which they can be restored.
        measure: how sizes are measured in the run's snapshots.
        protect_shared: keep a shared row while a retained row still references it.
        purge_childless: also delete old root rows that the policy retains for having no children.
        require_all_tables: fail if a selected table is missing instead of skipping it.
        sweep: also delete orphaned rows whose parent was purged by an earlier run.
    """

    as_of: datetime = field(default_factory=datetime.now)
    retention_days: int = 30
    depth: tuple[str, ...] = (ALL_MODULES,)
    mode: Mode = Mode.FULL
    dry_run: bool = False
    batch_size: int | None = None
    batches: int | None = 1
    waves: int | None = 3
    parallel_units: int | None = None
    archive: bool = False
    measure: SizeMeasure = SizeMeasure.FILE_BYTES
    protect_shared: bool = False
    purge_childless: bool = False
    require_all_tables: bool = False
    sweep: bool = False

    def __post_init__(self) -> None:
        for name, parse in _SETTING_PARSERS.items():
            value = getattr(self, name)
            try:
                object.__setattr__(self, name, parse(value))
            except (TypeError, ValueError) as error:
                raise SettingsError(f"bad {name} {value!r}: {error}") from error
        if self.retention_days >= self.as_of.toordinal():
            raise SettingsError(
                f"a retention of {self.retention_days} days starts before year 1"
            )
        if self.archive and self.mode is not Mode.FULL:
            raise SettingsError(
                "archiving needs mode FULL: cleared payloads would not be kept"
            )

    @classmethod
    def load(cls, path: str | None = None, **overrides: Any) -> PurgeSettings:
        """Load settings from a file of ``NAME=value`` lines. Non-None overrides take precedence."""
        values: dict[str, Any] = {}
        if path:
            parser = ConfigParser(inline_comment_prefixes="#", interpolation=None)
            try:
                parser.read_string(
                    "[DEFAULT]\n" + Path(path).read_text(encoding="utf-8")
                )
            except (OSError, ConfigError) as error:
                raise SettingsError(f"cannot read {path}: {error}") from error
            if parser.sections():
                raise SettingsError(
                    f"{path} must hold NAME=value lines only, without sections"
                )
            values.update(parser.defaults())
        values.update(
            {name: value for name, value in overrides.items() if value is not None}
        )
        if unknown := values.keys() - {setting.name for setting in fields(cls)}:
            raise SettingsError(f"unknown setting {', '.join(sorted(unknown))}")
        return cls(**values)

    def to_dict(self) -> dict[str, Any]:
        return {**asdict(self), "as_of": self.as_of.isoformat()}

    @property
    def cutoff(self) -> date:
        return cutoff_for(self.as_of, self.retention_days)

    def actions(self, policy: Policy) -> dict[str, PurgeAction]:
        """Return the purge action for each table in the policy."""
        if unknown := set(self.depth) - {ALL_MODULES, *policy.modules}:
            choices = ", ".join([ALL_MODULES, *policy.modules])
            raise SettingsError(
                f"unknown module {', '.join(sorted(unknown))}; choose from {choices}"
            )
        return {
            table.name: self._action(table.module, policy) for table in policy.tables
        }

    def adjust(self, policy: Policy) -> Policy:
        """Return the policy with the overrides from these settings applied."""
        policy = policy.protecting_shared() if self.protect_shared else policy
        return policy.including_childless() if self.purge_childless else policy

    def selected(self, policy: Policy) -> list[str]:
        """Return the names of the tables selected for row deletion or payload clearing."""
        return [
            name
            for name, action in self.actions(policy).items()
            if action is not PurgeAction.KEEP
        ]

    def _action(self, module: str, policy: Policy) -> PurgeAction:
        if self.mode is Mode.CLOB_N_LOGS and module == policy.log_module:
            return PurgeAction.DELETE
        if module not in self.depth and ALL_MODULES not in self.depth:
            return PurgeAction.KEEP
        return PurgeAction.DELETE if self.mode is Mode.FULL else PurgeAction.CLEAR

    def describe(self, policy: Policy) -> str:
        """Format the effective settings as the log message that the run register parses."""
        modules = dict.fromkeys(map(policy.module_of, self.selected(policy)))
        log_fields = {
            "depth": ALL_MODULES if ALL_MODULES in self.depth else ",".join(modules),
            "mode": self.mode,
            "cutoff": self.cutoff,
            "batch_size": self.batch_size,
            "dry_run": "Y" if self.dry_run else "N",
            "retention_days": self.retention_days,
            "batches": self.batch_size and (self.batches or "ALL"),
            "waves": (
                (self.waves or "ALL") if self.batch_size and self.batches != 1 else None
            ),
            "archive": "Y" if self.archive else None,
            "sweep": "Y" if self.sweep else None,
            "protect_shared": "Y" if self.protect_shared else None,
            "purge_childless": "Y" if self.purge_childless else None,
        }
        return ", ".join(
            f"{name}={value}" for name, value in log_fields.items() if value is not None
        )
