"""Tests for policy and settings validation, serialization and action selection."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from ebbtide import (
    CORE_POLICY,
    PAYMENTS_POLICY,
    Link,
    Mode,
    Policy,
    PolicyError,
    PurgeSettings,
    SettingsError,
    Table,
)
from ebbtide.operators.frames import create_local_df

ROOT = Table("root", "M", date_column="made")
LEAF = Table("leaf", "M")


def test_preset_has_27_tables_in_three_modules_and_five_units():
    modules = [table.module for table in PAYMENTS_POLICY.tables]
    assert [
        modules.count(name) for name in ("PAYMENTS", "LOGS", "BANK_STATEMENTS")
    ] == [22, 3, 2]
    assert [root.unit for root in PAYMENTS_POLICY.roots] == PAYMENTS_POLICY.units
    assert len(PAYMENTS_POLICY.for_units("PAYMENTS").tables) == 21


def test_leaf_first_order_respects_every_link():
    index_of = PAYMENTS_POLICY.leaf_first().index
    assert all(
        index_of(link.target) < index_of(link.source) for link in PAYMENTS_POLICY.links
    )
    assert index_of("audit_archive") < index_of("audit_trail")
    assert index_of("transmission_execution") < index_of("transmission_exception")


def test_policy_json_round_trip():
    assert (
        Policy.from_dict(json.loads(json.dumps(PAYMENTS_POLICY.to_dict())))
        == PAYMENTS_POLICY
    )


@pytest.mark.parametrize(
    ("tables", "links", "complaint"),
    [
        ([ROOT, ROOT], [], "twice"),
        ([ROOT], [Link("leaf", "root", "id")], "unknown table leaf"),
        ([LEAF], [Link("leaf", "leaf", "id")], "cycle"),
        (
            [ROOT, LEAF],
            [Link("leaf", "root", "id"), Link("root", "leaf", "id")],
            "cycle",
        ),
        ([ROOT, LEAF], [Link("root", "leaf", "id")], "both by date and through a key"),
        ([ROOT, Table("leaf", "N")], [Link("leaf", "root", "id")], "two units"),
        (
            [ROOT, LEAF],
            [
                Link("root", "leaf", "id", kind="last_referrer"),
                Link("leaf", "root", "owner"),
            ],
            "cannot protect",
        ),
    ],
)
def test_rejects_inconsistent_policies(tables, links, complaint):
    with pytest.raises(PolicyError, match=complaint):
        Policy(tables, links)


@pytest.mark.parametrize(
    "data", [{}, {"tables": [{"name": "t"}]}, {"tables": [], "colour": "red"}]
)
def test_rejects_malformed_policy_data(data):
    with pytest.raises(PolicyError, match="malformed"):
        Policy.from_dict(data)


@pytest.mark.parametrize(
    ("root", "leaf", "complaint"),
    [
        ("id long", "id long", "no such column: root.made"),
        ("id long, made string", "id long", "not a date"),
        ("id long, made date", "other long", "no such column: leaf.id"),
        ("id long, made date", "id string", "unlike types"),
        ("id long, made date", "id int, body int", "neither text nor binary"),
        ("id long, made date", None, "no such table: leaf"),
    ],
)
def test_validates_policy_against_schemas(spark, root, leaf, complaint):
    policy = Policy([ROOT, LEAF], [Link("leaf", "root", "id")], payload_names="body")
    schemas = {"root": root, "leaf": leaf}
    with pytest.raises(PolicyError, match=complaint):
        policy.check(
            {
                name: create_local_df(spark, [], ddl)
                for name, ddl in schemas.items()
                if ddl
            }
        )


def test_tables_depending_on_missing_table_are_unreachable():
    missing_tables = {"payment", "audit_trail", "directory_dispatching"}
    reachable = PAYMENTS_POLICY.reachable(
        set(PAYMENTS_POLICY.names) - missing_tables
    ).names
    assert {"bulk_payment", "payment_audit", "import_audit_messages"} <= set(reachable)
    assert not {"invoice_additional_info", "audit_archive", "file_dispatching"} & set(
        reachable
    )


def test_defaults_and_cutoff():
    settings = PurgeSettings(datetime(2025, 7, 1, 14, 30))
    assert (settings.retention_days, settings.depth, settings.mode) == (
        30,
        ("ALL",),
        Mode.FULL,
    )
    assert settings.cutoff == date(2025, 6, 1)
    assert PurgeSettings(**json.loads(json.dumps(settings.to_dict()))) == settings


@pytest.mark.parametrize(
    ("depth", "mode", "actions"),
    [
        ("ALL", "FULL", "DELETE DELETE DELETE"),
        ("logs, all", "full", "DELETE DELETE DELETE"),
        (" logs, Bank_Statements", " Full ", "KEEP DELETE DELETE"),
        ("LOGS", "CLOB_ONLY", "KEEP CLEAR KEEP"),
        ("PAYMENTS", "clob_n_logs", "CLEAR DELETE KEEP"),
    ],
)
def test_depth_and_mode_determine_module_actions(depth, mode, actions):
    actions_by_table = PurgeSettings(depth=depth, mode=mode).actions(CORE_POLICY)
    representative_tables = ("payment", "spec_trt_log", "file_dispatching")
    assert [actions_by_table[name] for name in representative_tables] == actions.split()


@pytest.mark.parametrize(
    "bad",
    [
        {"retention_days": -1},
        {"retention_days": 1.5},
        {"retention_days": True},
        {"retention_days": 10**9},
        {"mode": "SOME"},
        {"depth": " , "},
        {"depth": "ALL,LOG"},
        {"dry_run": "perhaps"},
        {"as_of": "soon"},
        {"batch_size": 0},
        {"batches": 0},
        {"archive": "Y", "mode": "CLOB_ONLY"},
        {"retenton_days": 365},
    ],
)
def test_rejects_invalid_settings(bad):
    with pytest.raises(SettingsError):
        PurgeSettings.load(**bad).actions(CORE_POLICY)


def test_arguments_override_settings_file(tmp_path):
    path = tmp_path / "purge.conf"
    path.write_text(
        "# nightly\nRETENTION_DAYS=90  # a quarter\nDEPTH = logs\nDRY_RUN=Y\n"
    )
    settings = PurgeSettings.load(str(path), dry_run=False, depth=None)
    assert (settings.retention_days, settings.depth, settings.dry_run) == (
        90,
        ("LOGS",),
        False,
    )
