"""Tests for built-in queries against reference SQL on sample, edge-case and empty extracts."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import product

import pytest

from ebbtide.queries import (
    cascades,
    catalogs,
    history,
    keys,
    monitoring,
    planning,
    profiles,
    purges,
    sizes,
    storage,
)
from tests.support import assert_rows_approx_equal, run_sql

# The reference SQL for these queries omits storage-dependent columns.
PARTIAL_REFERENCE_SQL = {
    storage.reclaim_tables: storage.RECLAIMED_CONTENTS_SQL,
    storage.purge_and_reclaim: storage.FREED_BYTES_SQL,
    storage.remove_superseded_versions: storage.ERASED_VERSIONS_SQL,
    storage.layout_for_purge: storage.LAYOUT_GROUPS_SQL,
    storage.file_layout_map: storage.RECLAIMABLE_WEEKS_SQL,
    storage.file_storage_summary: storage.RECLAIMABLE_GROUPS_SQL,
    storage.purge_laid_out_tables: storage.YEAR_OLD_ROWS_SQL,
}
MODULES = (
    purges,
    cascades,
    catalogs,
    planning,
    sizes,
    storage,
    profiles,
    keys,
    history,
    monitoring,
)
REFERENCE_SQL = {
    query: getattr(module, f"{name.upper()}_SQL")
    for module in MODULES
    for name, query in vars(module).items()
    if hasattr(module, f"{name.upper()}_SQL")
} | PARTIAL_REFERENCE_SQL

# These queries take different code paths without broadcast joins, so always test that case too.
SCALE_SENSITIVE_QUERIES = {
    purges.purge_full_run,
    purges.purge_dry_run,
    purges.purge_payloads_only,
    purges.purge_next_batch,
    purges.cascade_within_table,
    cascades.clear_payloads_by_keys,
    keys.quarantine_orphans,
    keys.fk_coverage_scan,
    keys.delete_order,
    keys.fk_cycles,
    keys.fk_table_groups,
    *(query for query in REFERENCE_SQL if query.__module__ == monitoring.__name__),
}

SLOW_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
    "ExistingRDD",
)

# Each scenario is (extract fixture, whether to disable auto-broadcast to simulate large data).
SCENARIOS = {
    "sample": ("sample_dir", False),
    "awkward": ("awkward_dir", False),
    "awkward-as-if-large": ("awkward_dir", True),
    "empty": ("empty_dir", False),
}


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple, Future]]:
    """Submit the selected cases to a thread pool up front, as each spends most of its time waiting."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(query, session, data_dir):
        result_df = query(session, data_dir)
        rows = result_df.collect()
        return (
            result_df.columns,
            rows,
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    def submit_query(query, scenario):
        extract_fixture, is_large = SCENARIOS[scenario]
        session = no_broadcast_session if is_large else spark
        return pool.submit(
            run_query, query, session, request.getfixturevalue(extract_fixture)
        )

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["query"], item.callspec.params["setting"])
        for item in selected
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {case: submit_query(*case) for case in cases}
        pool.shutdown(cancel_futures=True)


def generate_test_cases() -> Iterator:
    for query, scenario in product(REFERENCE_SQL, SCENARIOS):
        _, is_large = SCENARIOS[scenario]
        runs_by_default = (
            query in SCALE_SENSITIVE_QUERIES if is_large else scenario != "empty"
        )
        yield pytest.param(
            query, scenario, marks=() if runs_by_default else pytest.mark.thorough
        )


@pytest.mark.parametrize(("query", "setting"), list(generate_test_cases()))
def test_query_matches_reference_sql(request, results, query, setting):
    columns, rows, plan = results[query, setting].result()
    expected_columns, expected_rows = run_sql(
        request.getfixturevalue(SCENARIOS[setting][0]), REFERENCE_SQL[query]
    )

    ignored_columns = [
        name
        for name in columns
        if query in PARTIAL_REFERENCE_SQL and name.startswith("file")
    ]
    assert [name for name in columns if name not in ignored_columns] == expected_columns
    assert_rows_approx_equal(
        ([row[name] for name in expected_columns] for row in rows), expected_rows
    )
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
