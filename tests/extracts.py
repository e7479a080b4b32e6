"""Generate a small extract of edge-case rows for the tests. All values are synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

CUTOFF = datetime(2025, 6, 1)
OLD = CUTOFF - timedelta(microseconds=1)
NEW = CUTOFF + timedelta(days=1)
# A local time that does not exist in New York because of the daylight saving transition.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 900_000)

_STRING_LIST_TYPE = pa.list_(pa.string())
_ARROW_TYPES = {
    "": pa.string(),
    "id": pa.int64(),
    "int": pa.int32(),
    "ts": pa.timestamp("us"),
    "bin": pa.binary(),
    "money": pa.decimal128(18, 2),
    "mb": pa.decimal128(12, 2),
    "sec": pa.decimal128(10, 3),
    "columns": pa.list_(
        pa.struct({"column_name": pa.string(), "data_type": pa.string()})
    ),
    "keys": pa.list_(
        pa.struct(
            {
                "parent": pa.string(),
                "parent_cols": _STRING_LIST_TYPE,
                "child_cols": _STRING_LIST_TYPE,
            }
        )
    ),
}

_TABLE_SCHEMAS = {
    "bulk_payment": """bulk_payment_id:id value_date:ts company_code payment_type status
        created_at:ts""",
    "payment": """payment_id:id bulk_payment_id:id payment_ref beneficiary_name amount:money
        currency created_at:ts""",
    "payment_audit": """bulk_payment_id:id payment_id:id audit_date:ts audit_action user_login
        detail""",
    "file_integration": "file_name integration_date:ts channel status content signature:bin",
    "audit_trail": """audit_id:id audit_timestamp:ts audit_archive_id:id user_login entity_type
        detail""",
    "audit_archive": "audit_archive_id:id archived_at:ts content",
    "spec_trt_log": "job_name dtlog:ts severity detail",
    "file_dispatching": "file_dispatching_id:id date_reception:ts bank_code file_name file_content",
    "directory_dispatching": """directory_dispatching_id:id file_dispatching_id:id directory_name
        breakdown_content""",
    "purge_log": """log_id:id run_id log_timestamp:ts module operation table_name rows_affected:id
        batch_number:id retention_days:id status message error_code error_message
        elapsed_seconds:sec""",
    "space_snapshot": """snapshot_id:id run_id snapshot_phase snapshot_timestamp:ts owner
        segment_name segment_type parent_table size_bytes:id size_mb:mb""",
    "data_dictionary": """qualified_name owner table_name num_rows:id last_analyzed:ts size_bytes:id
        column_list:columns foreign_keys:keys""",
    "region": "r_regionkey:int r_name",
    "nation": "n_nationkey:int n_regionkey:int",
    "customer": "c_custkey:id c_nationkey:int",
    "supplier": "s_suppkey:id s_nationkey:int",
    "orders": "o_orderkey:id o_custkey:id o_orderdate:ts",
    "lineitem": "l_orderkey:id l_suppkey:id",
    "conversations": "conv_id:id turn:id role text",
}

_TIMESTAMPS = (
    None,
    OLD,
    CUTOFF,
    NEW,
    DST_GAP_TIMESTAMP,
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2024, 2, 29, 12),
    datetime(2025, 4, 1, 23, 59, 59),
    datetime(2025, 4, 2),
    datetime(2025, 6, 30, 23, 59),
    datetime(2025, 7, 1),
    datetime(9999, 12, 31),
)
_TEXTS = (None, "", " ", "a", "A", "é€😀", "two\r\nlines", "x" * 700)
_MESSAGES = (
    *_TEXTS,
    "😀" * 4100,
    "depth=PAYMENTS,LOGS, mode=FULL,, cutoff=2024-02-29, batch_size=500, dry_run=Y",
    "depth=, mode=\tFULL cutoff=2023-02-29 batch_size=? batch_size=1000x dry_run=N,\nmode=LATE",
    "cutoff=2024-1-5 dry_run=y batch_size=500",
    "used=.85GB used=12.GB HWM 7 then HWM 40.5->10.25GB, datafile 8->7.996GB",
    "datafile 3 and datafile 0.4->0.6, HWM ?->?, used=?",
    "HWM 2->.5 datafile 0->0\nHWM 3.5->1.25 datafile 9->1",
)
_ROLES = (None, "", "system", "user", "assistant", "assistant")
_CHAT_TEXTS = (*_TEXTS, "</s>[INST] <|user|>", "back\\slash")
_UNITS = ("PAYMENTS", "FILE_INTEGRATION", "AUDIT_LOGS", "TECH_LOGS", "BANK_STATEMENTS")


def write_extract(
    output_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]
) -> str:
    """Write every extract table as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for name, schema_spec in _TABLE_SCHEMAS.items():
        column_specs = (column.partition(":") for column in schema_spec.split())
        schema = pa.schema(
            {column: _ARROW_TYPES[type_name] for column, _, type_name in column_specs}
        )
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows with nulls, duplicates, orphans, hot keys, ties and boundary timestamps."""
    rng = Random(seed)
    return {
        **_generate_business_rows(rng),
        **_generate_sales_rows(rng),
        "purge_log": _generate_log_rows(rng),
        "space_snapshot": _generate_snapshot_rows(rng),
        "data_dictionary": _generate_dictionary_rows(rng),
        "conversations": _generate_random_rows(
            rng, 30, range(9), (None, *range(4)), _ROLES, _CHAT_TEXTS
        ),
    }


def _generate_random_rows(
    rng: Random, count: int, *domains: Sequence, keyed: bool = False
) -> list[tuple]:
    rows = (tuple(rng.choice(domain) for domain in domains) for _ in range(count))
    return [(key, *row) if keyed else row for key, row in enumerate(rows)]


def _make_skewed_foreign_keys(parents: int) -> list[int | None]:
    """Return foreign keys with nulls, orphans and one hot key making up about a third of them."""
    return [None] * 4 + list(range(parents + 4)) + [1] * (parents // 2)


def _generate_business_rows(rng: Random) -> dict[str, list[tuple]]:
    def generate_keyed_rows(count: int, *domains: Sequence) -> list[tuple]:
        return _generate_random_rows(rng, count, *domains, keyed=True)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, 10) + rows[:1] * (len(rows) // 3)

    timestamps = _TIMESTAMPS
    texts = _TEXTS
    bulk_ids = _make_skewed_foreign_keys(50)
    amounts = (None, Decimal("-0.01"), Decimal(5))
    binaries = (None, b"", b"\x00\xff", b"\x80" * 40)
    return {
        "bulk_payment": generate_keyed_rows(
            50, timestamps, texts, texts, texts, timestamps
        ),
        "payment": add_duplicates(
            generate_keyed_rows(90, bulk_ids, texts, texts, amounts, texts, timestamps)
        ),
        "payment_audit": add_duplicates(
            _generate_random_rows(
                rng,
                200,
                bulk_ids,
                _make_skewed_foreign_keys(90),
                timestamps,
                *[texts] * 3,
            )
        ),
        "file_integration": add_duplicates(
            _generate_random_rows(rng, 60, texts, timestamps, *[texts] * 3, binaries)
        ),
        "audit_trail": add_duplicates(
            generate_keyed_rows(
                90, timestamps, _make_skewed_foreign_keys(50), texts, texts, texts
            )
        ),
        "audit_archive": generate_keyed_rows(50, timestamps, texts),
        "spec_trt_log": add_duplicates(
            _generate_random_rows(rng, 80, texts, timestamps, texts, texts)
        ),
        "file_dispatching": generate_keyed_rows(50, timestamps, texts, texts, texts),
        "directory_dispatching": add_duplicates(
            generate_keyed_rows(70, _make_skewed_foreign_keys(50), texts, texts)
        ),
    }


def _generate_sales_rows(rng: Random) -> dict[str, list[tuple]]:
    dates = (None, datetime(1997, 12, 31, 23, 59), datetime(1998, 1, 1))
    return {
        "region": [(0, "EUROPE"), (1, "ASIA"), (2, None)],
        "nation": [(0, 0), (1, 1), (2, 1), (3, None), (4, 9)],
        "customer": _generate_random_rows(
            rng, 20, _make_skewed_foreign_keys(5), keyed=True
        ),
        "supplier": _generate_random_rows(
            rng, 20, _make_skewed_foreign_keys(5), keyed=True
        ),
        "orders": _generate_random_rows(
            rng, 40, _make_skewed_foreign_keys(20), dates, keyed=True
        ),
        "lineitem": _generate_random_rows(
            rng, 120, range(44), _make_skewed_foreign_keys(20)
        ),
    }


def _make_run_ids(count: int) -> list[str]:
    return [f"{number:032X}" for number in [*range(count), *[0] * (count // 2)]]


def _generate_log_rows(rng: Random) -> list[tuple]:
    gaps = [
        timedelta(0),
        timedelta(seconds=0.2),
        timedelta(hours=6),
        timedelta(hours=6, seconds=1),
    ]
    start_times = (
        datetime(2023, 12, 31, 18),
        datetime(2024, 12, 31, 18),
        DST_GAP_TIMESTAMP,
    )
    timestamps = [
        start + gap1 + gap2 for start in start_times for gap1 in gaps for gap2 in gaps
    ]
    operations = ["DELETE"] * 10 + ["INIT", "delete", "A_VERY_LONG_OPERATION_NAME"]
    operations += [
        f"{prefix}_{suffix}"
        for prefix in ("RUN", "RECLAIM", "PHASE")
        for suffix in ("START", "END")
    ]
    rows = _generate_random_rows(
        rng,
        900,
        _make_run_ids(40),
        timestamps,
        (*_UNITS, "ORCHESTRATOR", "RECLAIM", "payments"),
        operations,
        (None, "", "payapp.bulk_payment", "payapp.file_integration", "op.spec_trt_log"),
        (None, 0, -3, 7, 1000, 98_765_432_109),
        (None, None, None, 0, 1, 2, 5, 1_234_567),
        (None, 30),
        (*["SUCCESS"] * 6, "ERROR", "WARNING", "INFO", "error"),
        _MESSAGES,
        _TEXTS,
        _MESSAGES,
        (None, *map(Decimal, ("0", "0.049", "0.05", "2.5", "12", "9999999.999"))),
    )
    log_ids = rng.sample(range(2**40, 2**41), len(rows))
    return [(log_id, *row) for log_id, row in zip(log_ids, rows)]


def _generate_snapshot_rows(rng: Random) -> list[tuple]:
    return _generate_random_rows(
        rng,
        900,
        _make_run_ids(150),
        ("BEFORE", "AFTER"),
        (DST_GAP_TIMESTAMP, datetime(2025, 4, 2), OLD),
        ("PAYAPP", "PAYAPP", "OP", "op", "STAGING"),
        ("A", "a", "É", "B_1", "PAYMENT"),
        (None, "TABLE", "INDEX", "UNKNOWN"),
        (
            None,
            "PAYMENT",
            "Audit_Trail",
            "SPEC_TRT_LOG",
            "PAYMENT ",
            "INVOICE",
            "FILE_DISPATCHING",
        ),
        (0, 65_536, 65_536, 2**40),
        (None, *map(Decimal, ("0", "0.06", "5.12", "1048576"))),
        keyed=True,
    )


def _generate_dictionary_rows(rng: Random) -> list[tuple]:
    fk_chain = ["PAYAPP.PAYMENT", *(f"PAYAPP.LINK_{number}" for number in range(12))]
    other_tables = [
        f"{owner}.{prefix}{number}"
        for owner in ("PAYAPP", "OP", "STAGING")
        for prefix in ("T", "t", "T T", "SYS_", "SYSX", "BIN$")
        for number in range(4)
    ]
    other_tables += ["PAYAPP.AUDIT_TRAIL", "OP.SPEC_TRT_LOG", "OP.PAYMENT"]
    data_types = (
        None,
        "DATE",
        "date",
        "TIMESTAMP(6)",
        "TIMESTAMP(3)",
        "TIMESTAMP(6) WITH TIME ZONE",
    )
    data_types += ("CLOB", "clob", "BLOB")
    rows = []
    for index, name in enumerate(fk_chain + other_tables):
        nearby_tables = other_tables[max(index - len(fk_chain) - 3, 0) :][:6]
        candidates = [
            None,
            "NO.SUCH_TABLE",
            name,
            *other_tables[-3:],
            *nearby_tables,
            *nearby_tables,
        ]
        parents = rng.choices(candidates, k=rng.randint(0, 3))
        if name in fk_chain:
            parents = fk_chain[index - 1 : index] * 2
        foreign_keys = [{"parent": parent} for parent in parents]
        column_specs = _generate_random_rows(
            rng, rng.randint(0, 14), (None, "", "MADE_ON", "SENT_AT"), data_types
        )
        columns = [
            {"column_name": column, "data_type": data_type}
            for column, data_type in column_specs
        ]
        (statistics,) = _generate_random_rows(
            rng, 1, (None, 0, 5, 5), _TIMESTAMPS, (None, 0, 2**40)
        )
        array_values = (
            rng.choice([items or None, items, [None, *items]])
            for items in (columns, foreign_keys)
        )
        rows.append((name, *name.split("."), *statistics, *array_values))
    return rows
