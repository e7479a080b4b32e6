"""Throughput metrics and duration estimates based on historical delete batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.expressions import all_not_null, aliased_columns
from ebbtide.functions.messages import extract_count_setting
from ebbtide.functions.times import timestamp
from ebbtide.operators.run_reports import IS_SUCCESS, is_operation
from ebbtide.operators.skew import join_lookup, aggregate_by_key, with_running_total


def delete_batches(log: DataFrame) -> DataFrame:
    """Return ``row_count``, ``seconds`` and ``finished_at`` per timed, successful delete batch."""
    has_metrics = all_not_null(["batch_number", "rows_affected", "elapsed_seconds"])
    return (
        log.filter(f"{is_operation('DELETE')} AND {IS_SUCCESS} AND {has_metrics}")
        .groupBy("run_id", "module", "batch_number")
        .agg(
            *aliased_columns(
                row_count="sum(rows_affected)",
                seconds="max(elapsed_seconds)",
                finished_at="max(log_timestamp)",
            )
        )
    )


def batch_size_throughput(log: DataFrame) -> DataFrame:
    """Compute rows per second and the exact median and p95 duration per unit and batch size.

    Percentiles use a cumulative count over distinct durations, so no task has to hold a whole group.
    """
    batch_size_sql = extract_count_setting("min_by(message, log_id)", "batch_size")
    batch_sizes_df = aggregate_by_key(
        log.filter(is_operation("RUN_START")),
        ["run_id"],
        *aliased_columns(batch_size=batch_size_sql),
    )
    group_keys = ["module", "batch_size"]
    durations_df = (
        join_lookup(delete_batches(log), batch_sizes_df, ["run_id"])
        .filter("batch_size IS NOT NULL")
        .groupBy(*group_keys, "seconds")
        .agg(*aliased_columns(tied="count(*)", row_count="sum(row_count)"))
    )
    ranked_df = with_running_total(
        durations_df, "at_or_below", F.col("tied"), ["seconds"], group_keys
    )

    def build_percentile_sql(percentile: int) -> str:
        return (
            f"min(seconds) FILTER (WHERE at_or_below * 100 >= batches * {percentile})"
        )

    return (
        join_lookup(
            ranked_df,
            aggregate_by_key(
                ranked_df, group_keys, *aliased_columns(batches="sum(tied)")
            ),
            group_keys,
        )
        .groupBy(*group_keys, "batches")
        .agg(
            *aliased_columns(
                total_rows="sum(row_count)",
                rows_per_second="try_divide(sum(row_count), DOUBLE(sum(seconds * tied)))",
                median_seconds=build_percentile_sql(50),
                p95_seconds=build_percentile_sql(95),
            )
        )
    )


def fit_batch_duration(log: DataFrame, test_from: date) -> DataFrame:
    """Fit ``seconds = fixed_seconds + seconds_per_row * rows`` by least squares for each unit.

    Batches from ``test_from`` onward are held out as the test set. ``test_mae`` is the model's mean
    absolute error on that set, and ``baseline_mae`` is the error of always predicting the mean
    duration of the training batches.
    """
    batches_df = delete_batches(log).selectExpr(
        "module",
        "row_count",
        "DOUBLE(seconds) AS seconds",
        f"finished_at >= {timestamp(test_from)} AS held_out",
    )
    models_df = aggregate_by_key(
        batches_df.filter("NOT held_out"),
        ["module"],
        *aliased_columns(
            fixed_seconds="regr_intercept(seconds, row_count)",
            seconds_per_row="regr_slope(seconds, row_count)",
            mean_seconds="avg(seconds)",
            spread="min(row_count) < max(row_count)",
        ),
    )

    def build_mae_sql(prediction_sql: str) -> str:
        return f"avg(abs(seconds - ({prediction_sql}))) FILTER (WHERE held_out)"

    return (
        join_lookup(batches_df, models_df, ["module"])
        .filter("spread")
        .groupBy("module")
        .agg(
            *aliased_columns(
                train_batches="count_if(NOT held_out)",
                test_batches="count_if(held_out)",
                fixed_seconds="max(fixed_seconds)",
                seconds_per_row="max(seconds_per_row)",
                test_mae=build_mae_sql("fixed_seconds + seconds_per_row * row_count"),
                baseline_mae=build_mae_sql("mean_seconds"),
            )
        )
    )
