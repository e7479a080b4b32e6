"""Reports over a history of size snapshots.

A *capture* is the set of rows with the same run, phase and timestamp. Histories from other systems
can contain several captures for a phase, or none.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from ebbtide.functions.expressions import (
    lookup_expr,
    aliased_columns,
    is_in,
    text,
    total,
)
from ebbtide.functions.numbers import MEGABYTE, percent
from ebbtide.functions.times import DAY_MICROS, epoch_micros, micros_between, timestamp
from ebbtide.operators.skew import join_lookup, aggregate_by_key
from ebbtide.plans.policy import OTHER_MODULE, Policy


def classify_segments(snapshots: DataFrame, policy: Policy) -> DataFrame:
    """Add the ``module`` of each row's parent table (case-insensitive), or ``OTHER`` if unmatched.

    A table that declares its own owner in the policy only matches rows with that owner.
    """
    modules = {table.name.upper(): text(table.module) for table in policy.tables}
    owners = {
        table.name.upper(): text((table.owner or "").upper()) for table in policy.tables
    }
    owner_sql = lookup_expr("_parent", owners)
    owner_matches = f"{owner_sql} = '' OR {owner_sql} = upper(owner)"
    module_sql = (
        f"IF({owner_matches}, {lookup_expr('_parent', modules)}, {text(OTHER_MODULE)})"
    )
    normalized_df = snapshots.selectExpr("*", "upper(parent_table) AS _parent")
    return normalized_df.selectExpr("* EXCEPT (_parent)", f"{module_sql} AS module")


def _select_capture(snapshots: DataFrame, agg_func: str, order_sql: str) -> DataFrame:
    selected_df = aggregate_by_key(
        snapshots, ["run_id"], *aliased_columns(_chosen=f"{agg_func}({order_sql})")
    )
    return (
        join_lookup(snapshots, selected_df, ["run_id"])
        .filter(f"{order_sql} = _chosen")
        .drop("_chosen")
    )


def get_first_before_capture(snapshots: DataFrame) -> DataFrame:
    """Return the rows of each run's earliest BEFORE capture."""
    before_df = snapshots.filter("snapshot_phase = 'BEFORE'")
    return _select_capture(before_df, "min", "snapshot_timestamp")


def get_latest_capture(snapshots: DataFrame) -> DataFrame:
    """Return the rows of each run's latest capture, preferring AFTER when timestamps tie."""
    snapshot_micros = epoch_micros("snapshot_timestamp")
    return _select_capture(
        snapshots, "max", f"{snapshot_micros} * 2 + IF(snapshot_phase = 'AFTER', 1, 0)"
    )


def _require_same_measure_sql(agg_sql: str) -> str:
    """An aggregate over one run, which raises an error if its sizes are in unlike measures."""
    error_sql = "raise_error('the snapshots of run ' || run_id || ' hold unlike measures of size')"
    return f"IF(min(size_measure) <> max(size_measure), {error_sql}, {agg_sql})"


def compare_snapshots(
    snapshots: DataFrame, policy: Policy, run_id: str | None = None
) -> DataFrame:
    """Compare megabytes before and after each run, or one run, by table, by module and in total.

    The first BEFORE capture is compared with the last AFTER capture, and missing sizes count as 0.
    The ``COVERED`` total sums the policy's tables, and ``ALL`` sums every segment. Each capture is
    aggregated to one row as it is read, so the history is scanned once and never joined.
    """
    if run_id is not None:
        snapshots = snapshots.filter(f"run_id = {text(run_id)}")
    measure_sql = "max(size_measure)" if "size_measure" in snapshots.columns else "0"
    table_indices = {
        name.upper(): str(index) for index, name in enumerate(policy.names)
    }
    table_sizes = {
        name: total(
            "size_mb",
            where=f"place = {index} AND owner = {text(policy.owner_of(name))}",
        )
        for index, name in enumerate(policy.names)
    }

    def sum_table_sizes(names: Iterable[str]) -> str:
        return " + ".join(table_sizes[name] for name in names)

    report_lines = {("TABLE", name): size for name, size in table_sizes.items()}
    for module in policy.modules:
        report_lines["MODULE", module] = sum_table_sizes(
            n for n in table_sizes if policy.module_of(n) == module
        )
    report_lines["TOTAL", "COVERED"] = sum_table_sizes(table_sizes)
    report_lines["TOTAL", "ALL"] = total("size_mb")
    sizes_sql = ", ".join(
        f"CAST({size} AS DECIMAL(18, 2))" for size in report_lines.values()
    )
    titles_sql = ", ".join(
        f"array({text(kind)}, {text(name)})" for kind, name in report_lines
    )

    def build_phase_sizes_sql(agg_func: str, phase: str) -> str:
        phase_filter = f"FILTER (WHERE snapshot_phase = '{phase}')"
        return _require_same_measure_sql(
            f"{agg_func}(sizes, snapshot_timestamp) {phase_filter}"
        )

    return (
        snapshots.selectExpr(
            "*", f"{lookup_expr('upper(parent_table)', table_indices)} AS place"
        )
        .groupBy("run_id", "snapshot_phase", "snapshot_timestamp")
        .agg(*aliased_columns(sizes=f"array({sizes_sql})", size_measure=measure_sql))
        .groupBy("run_id")
        .agg(
            *aliased_columns(
                before=build_phase_sizes_sql("min_by", "BEFORE"),
                after=build_phase_sizes_sql("max_by", "AFTER"),
            )
        )
        .selectExpr("*", f"posexplode(array({titles_sql})) AS (line, title)")
        .selectExpr(
            "run_id",
            "title[0] AS line_kind",
            "title[1] AS line_name",
            "coalesce(before[line], 0) AS before_mb",
            "coalesce(after[line], 0) AS after_mb",
        )
        .selectExpr(
            "*",
            "CAST(before_mb - after_mb AS DECIMAL(18, 2)) AS freed_mb",
            f"coalesce({percent('before_mb - after_mb', 'before_mb')}, 0) AS freed_pct",
        )
    )


def compare_components(
    snapshots: DataFrame, covered_tables: Iterable[str]
) -> DataFrame:
    """Compare bytes before and after each run of this library, by table and component and in total.

    Totals are reported for the ``COVERED`` tables and for ``ALL`` tables. A table measured by file
    size has a single component, ``FILES``. Mixed size measures raise an error.
    """
    component_sql = "coalesce(nullif(substring(segment_name, length(parent_table) + 2), ''), 'FILES')"
    total_labels_sql = f"IF({is_in('parent_table', covered_tables)}, 'COVERED', NULL), 'TOTAL', 'ALL', 'TOTAL'"
    stack_sql = f"stack(3, parent_table, {component_sql}, {total_labels_sql}) AS (table_name, component)"
    size_aggs = {
        f"{phase.lower()}_bytes": _require_same_measure_sql(
            total("size_bytes", f"snapshot_phase = '{phase}'")
        )
        for phase in ("BEFORE", "AFTER")
    }
    freed_pct_sql = percent("before_bytes - after_bytes", "before_bytes")
    return (
        snapshots.selectExpr("*", stack_sql)
        .filter("table_name IS NOT NULL AND size_measure IS NOT NULL")
        .groupBy("run_id", "table_name", "component")
        .agg(*aliased_columns(**size_aggs))
        .selectExpr("*", f"coalesce({freed_pct_sql}, 0) AS freed_pct")
    )


def largest_segments(snapshots: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` largest segments in each run's latest capture, with ties broken by name.

    Spark limits each run to ``top_n`` rows per task before shuffling for the ranking.
    """
    segment_keys = ("owner", "segment_name", "segment_type")
    size_window = f"PARTITION BY run_id ORDER BY size_bytes DESC, {', '.join(segment_keys)} NULLS LAST"
    return (
        get_latest_capture(snapshots)
        .groupBy("run_id", *segment_keys)
        .agg(*aliased_columns(size_bytes=total("size_bytes")))
        .selectExpr(
            "run_id",
            f"row_number() OVER ({size_window}) AS size_rank",
            *segment_keys,
            "size_bytes",
        )
        .filter(f"size_rank <= {top_n}")
    )


def storage_summary(snapshots: DataFrame, policy: Policy) -> DataFrame:
    """Summarize storage after each run by owner, segment type and scope (``OWN`` or ``FOREIGN``)."""
    scope_sql = f"IF({is_in('owner', policy.owners)}, 'OWN', 'FOREIGN')"
    labels_sql = f"'OWNER', owner, 'TYPE', coalesce(segment_type, 'UNKNOWN'), 'SCOPE', {scope_sql}"
    return (
        get_latest_capture(snapshots)
        .selectExpr("*", f"stack(3, {labels_sql}) AS (dimension, label)")
        .groupBy("run_id", "dimension", "label")
        .agg(
            *aliased_columns(
                segment_rows="count(*)",
                table_count="count(DISTINCT owner, parent_table)",
                size_bytes=total("size_bytes"),
            )
        )
    )


def forecast_growth(snapshots: DataFrame, as_of: date, horizon: date) -> DataFrame:
    """Estimate table sizes at ``as_of`` and ``horizon`` by linear regression on pre-run sizes.

    A table needs captures at two or more distinct times. The forecast is not clipped at zero.
    """

    def build_day_offset_sql(timestamp_sql: str) -> str:
        return f"{micros_between(timestamp(as_of), timestamp_sql)} / {DAY_MICROS}"

    return (
        get_first_before_capture(snapshots)
        .filter("parent_table IS NOT NULL")
        .groupBy("run_id", "owner", "parent_table", "snapshot_timestamp")
        .agg(
            *aliased_columns(
                mb=f"sum(size_bytes) / {MEGABYTE}",
                day=build_day_offset_sql("snapshot_timestamp"),
            )
        )
        .groupBy("owner", "parent_table")
        .agg(
            *aliased_columns(
                observations="count(*)",
                mean_mb="avg(mb)",
                current_mb="regr_intercept(mb, day)",
                slope="regr_slope(mb, day)",
                spread="min(snapshot_timestamp) < max(snapshot_timestamp)",
            )
        )
        .filter("spread")
        .selectExpr(
            "* EXCEPT (slope, spread)",
            f"current_mb + slope * ({build_day_offset_sql(timestamp(horizon))}) AS forecast_mb",
        )
    )
