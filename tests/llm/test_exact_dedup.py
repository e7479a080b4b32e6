"""Test exact deduplication."""

from __future__ import annotations

import re
import time
import timeit
from hashlib import sha256

import pyarrow as pa
import pytest

from ebbtide.llm import exact_dedup, queries
from ebbtide.llm.exact_dedup import (
    combine_groups,
    drop_exact_duplicates,
    exact_duplicates,
)
from ebbtide.operators.frames import create_local_df
from ebbtide.sources.scratch import pin
from tests.llm.corpora import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    get_executed_plan,
    session_settings,
)


def test_query_matches_sql(spark, sample_dir):
    result_df = queries.exact_duplicate_groups(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries.EXACT_DUPLICATE_GROUPS_SQL)


def test_edge_cases_and_skewed_group_match_brute_force(spark):
    long_text = "word " * 300_000
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a \n b",
        "a b ",
        " a b",
        "A b",
        "a b",
        long_text,
        long_text + "!",
        long_text,
    ]
    texts += [f"hot{' ' * (i % 3)}text" if i % 3 else str(i) for i in range(3000)]
    normalized_texts = [re.sub("[ \t-\r]+", " ", text or "") for text in texts]
    expected = [
        (
            doc_id,
            keep_id,
            normalized_texts.count(text),
            doc_id == keep_id,
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in enumerate(normalized_texts)
        for keep_id in [normalized_texts.index(text)]
    ]
    assert to_multiset(
        exact_duplicates(make_documents_df(spark, texts, partitions=12))
    ) == to_multiset(expected)


def test_hash_collisions_do_not_merge_distinct_content(spark):
    groups = [
        (digest, b"%d" % (i % 2), [base_id + i])
        for digest, base_id in (("hot", 0), ("calm", 100))
        for i in range(20)
    ]
    result_df = combine_groups(
        create_local_df(
            spark, groups, "text_sha256 string, content binary, doc_ids array<long>"
        ),
        create_local_df(spark, [("hot", 5)], "text_sha256 string, _hot int"),
    )
    assert to_multiset(result_df.select("keep_id", "group_size")) == {
        (id, 10): 10 for id in (0, 1, 100, 101)
    }


def test_deduplication_preserves_columns_and_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (2, "z"),
        (2, "b"),
        (3, "b"),
        (4, None),
        (5, ""),
    ]
    documents_df = create_local_df(spark, rows, "doc_id long, text string")
    documents_df = add_conflicting_columns(
        documents_df, ["kept", "keep_id", "content", "row", "place", "_lane"]
    )
    deduped_df = drop_exact_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(1, "a"), (2, "b"), (4, None)]
    )


@pytest.mark.parametrize("clashes", [["_file", "_mark_0", "_salt"], ["_metadata"]])
def test_materialized_duplicates_are_dropped_by_row_position_when_available(
    spark, clashes
):
    documents_df = pin(
        add_conflicting_columns(make_documents_df(spark, "abacb"), clashes)
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        deduped_df = drop_exact_duplicates(documents_df)
        assert ("Exchange hashpartitioning" in get_executed_plan(deduped_df)) == (
            "_metadata" in clashes
        )
    assert_same_rows(deduped_df, documents_df.filter("doc_id IN (0, 1, 3)"))


def test_empty_table_has_no_groups(spark):
    assert exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_whitespace_normalization_time_is_comparable_for_indented_text_and_prose():
    def measure_cpu_time(line):
        texts = pa.array([line * 200] * 1000)
        timings = timeit.repeat(
            lambda: exact_dedup._normalise_whitespace(texts), "", time.thread_time, 5, 1
        )
        return min(timings)

    assert measure_cpu_time("\n            x = f(y)") < 6 * measure_cpu_time(
        "some more words here "
    )
