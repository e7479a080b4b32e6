"""Tests comparing SQL expression builders with equivalent Python calculations."""

from __future__ import annotations

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import example, given, settings
from hypothesis import strategies as st

from ebbtide.functions import messages, numbers, times, values
from ebbtide.functions.expressions import text
from ebbtide.operators.frames import create_local_df
from tests.extracts import OLD, DST_GAP_TIMESTAMP
from tests.support import column

FAST_HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, sql):
    return spark.sql(f"SELECT {sql}").first()[0]


@FAST_HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 2**62)), min_size=20
    )
)
@example([(1, 8), (-1, 8), (1_249_999_999_999, 10**13), (0, 3)])
def test_ratio_rounds_half_up_without_double_rounding(spark, pairs):
    actual_df = create_local_df(spark, pairs, "a long, b long").selectExpr(
        numbers.ratio("a", "b", 2)
    )
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        expected = [(Decimal(a) / b).quantize(Decimal("0.01")) for a, b in pairs]
    assert [value for (value,) in actual_df.collect()] == expected


def test_percent_is_null_for_zero_denominator(spark):
    assert evaluate(spark, numbers.percent("1", "0")) is None


@FAST_HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(st.datetimes(), st.datetimes()), min_size=20))
@example(
    [
        (datetime(1969, 12, 31, 23, 59, 59, 900_000), DST_GAP_TIMESTAMP),
        (DST_GAP_TIMESTAMP, OLD),
    ]
)
def test_wall_clock_arithmetic_ignores_session_time_zone(spark, pairs):
    actual_df = create_local_df(
        spark, pairs, "a timestamp_ntz, b timestamp_ntz"
    ).selectExpr(
        times.clock_seconds_between("a", "b"),
        times.time_of_day("a"),
        f"{times.from_epoch_micros(times.epoch_micros('a'))} = a",
    )
    truncated_pairs = [
        [timestamp.replace(microsecond=0) for timestamp in pair] for pair in pairs
    ]
    assert actual_df.collect() == [
        ((b - a).total_seconds(), str(a.time()), True) for a, b in truncated_pairs
    ]


def test_parses_sizes_from_messages(spark):
    message = text("HWM 40->10GB, datafile 3 or datafile 50->12.5GB, used=.85")
    assert evaluate(spark, messages.size_after(message, "HWM")) == 10
    assert evaluate(spark, messages.extract_size_before(message, "datafile")) == 3
    assert evaluate(spark, messages.size_saved(message, "datafile")) == Decimal("37.5")
    assert evaluate(spark, messages.extract_size(message, "used")) is None


def test_string_literals_escape_quotes_and_backslashes(spark):
    assert evaluate(spark, text("it's \\n `odd`")) == "it's \\n `odd`"


def test_logical_bytes_for_each_data_type(spark):
    rows = [("é", b"ab", 1, [1, 2]), (None, None, None, None)]
    df = create_local_df(spark, rows, "a string, b binary, c int, d array<int>")
    sizes_df = df.selectExpr(f"{values.logical_bytes(df.schema)} AS size")
    assert column(sizes_df, "size") == [2 + 2 + 8 + len("[1,2]"), 0]
