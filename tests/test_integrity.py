"""Tests for key constraint checks and for exact and fingerprint-based table reconciliation."""

from __future__ import annotations

import pytest

from ebbtide import Link, Policy, Table
from ebbtide.jobs.recovery import collect_fingerprints
from ebbtide.operators.frames import create_local_df
from ebbtide.operators.integrity import check_key_constraints, reconcile
from tests.extracts import CUTOFF
from tests.support import get_executed_plan

SCHEMA = "a string, b string, c binary, d map<string, timestamp_ntz>"
ROW = ("x" * 100, None, b"\xff", {"at": CUTOFF})
NEAR_DUPLICATE_ROWS = {
    "swapped": (None, "x" * 100, *ROW[2:]),
    "emptied": ("x" * 100, "", *ROW[2:]),
    "last_letter": ("x" * 99 + "X", *ROW[1:]),
    "other_byte": (*ROW[:2], b"\xfe", ROW[3]),
    "microsecond": (*ROW[:3], {"at": CUTOFF.replace(microsecond=1)}),
}


def test_reconcile_and_fingerprints_detect_minimal_differences(spark):
    expected_df = create_local_df(spark, [ROW, ROW], SCHEMA)
    actual_tables = {
        name: create_local_df(spark, [ROW, row], SCHEMA)
        for name, row in NEAR_DUPLICATE_ROWS.items()
    }
    actual_tables |= {"same": expected_df, "once": expected_df.limit(1)}

    report_df = reconcile(
        dict.fromkeys([*actual_tables, "absent"], expected_df), actual_tables
    )
    diffs = {row.table_name: row[3:] for row in report_df.collect()}
    other_expected_diffs = {
        "same": (0, 0, False),
        "once": (1, 0, True),
        "absent": (2, 0, True),
    }
    assert (
        diffs == dict.fromkeys(NEAR_DUPLICATE_ROWS, (1, 1, True)) | other_expected_diffs
    )

    fingerprints = collect_fingerprints(actual_tables)
    assert len({fingerprint.checksum for fingerprint in fingerprints.values()}) == len(
        actual_tables
    )
    assert fingerprints["once"] + fingerprints["once"] == fingerprints["same"]


def test_reconcile_rejects_schema_mismatch(spark):
    with pytest.raises(ValueError, match="columns"):
        reconcile(
            {"t": spark.range(1)}, {"t": spark.range(1).selectExpr("INT(id) AS id")}
        )


def test_unique_and_foreign_key_checks_share_one_shuffle(spark):
    link = Link("entry", "day", "day_id")
    day_table = Table("day", "M", date_column="dated", unique_keys=[("day_id",)])
    ids_by_table = {"day": [1, 2, 2, 2, 3, None], "entry": [1, 2, 8, 9, 9, None, None]}
    tables = {
        name: create_local_df(spark, zip(ids), "day_id long")
        for name, ids in ids_by_table.items()
    }
    report_df = check_key_constraints(
        tables, Policy([day_table, Table("entry", "M")], [link])
    )
    expected = {"day(day_id)": (6, 1, 1, 3), str(link): (7, 2, 2, 3)}
    assert {row.subject: row[1:] for row in report_df.collect()} == expected
    assert get_executed_plan(report_df).count("Exchange hashpartitioning") == 1
