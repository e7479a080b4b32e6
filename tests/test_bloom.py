"""Tests for the Bloom filter that lets rows known to be retained bypass a cascade's shuffle."""

from __future__ import annotations

from datetime import date

import pytest

from ebbtide import Cascade, Link, Policy, Table
from ebbtide.operators import bloom
from ebbtide.operators.batching import Backlog
from ebbtide.operators.bloom import BloomFilter, build_filter_if_selective
from ebbtide.operators.expiry import cascade_child
from ebbtide.sources.scratch import pin
from tests.support import to_multiset, session_settings, count_shuffled_rows

NUM_CHILD_ROWS = 60_000
POLICY = Policy(
    [Table("sale", "M", date_column="day"), Table("item", "M")],
    [Link("item", "sale", "sale"), Link("item", "sale", "resold", "sale")],
)


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def family(spark):
    """Build sales (2% expired) and items (a third share one sale key, and some have a null key)."""
    day_expr = "IF(id % 50 = 0, DATE '2020-01-01', DATE '2030-01-01') AS day"
    sale_expr = (
        "INT(CASE WHEN id % 3 = 0 THEN 1 WHEN id % 31 > 0 THEN id DIV 2 END) AS sale"
    )
    return {
        "sale": pin(spark.range(25_000).selectExpr("id AS sale", day_expr)),
        "item": pin(
            spark.range(NUM_CHILD_ROWS).selectExpr(
                sale_expr, "IF(id % 7 = 0, id, NULL) AS resold"
            )
        ),
    }


def test_shuffles_under_10_percent_of_child_rows_when_few_expire(family):
    split = Cascade.by_age(family, POLICY, date(2025, 1, 1)).split("item")
    assert 0 < count_shuffled_rows(split.retained) < NUM_CHILD_ROWS / 10
    is_expired = " OR ".join(
        f"({key} % 50 = 0 AND {key} < 25000)" for key in ("sale", "resold")
    )
    assert to_multiset(split.expired) == to_multiset(family["item"].filter(is_expired))
    assert to_multiset(split.retained) == to_multiset(
        family["item"].filter(f"({is_expired}) IS NOT TRUE")
    )


def test_table_sample_is_reused_across_links_and_batches(family, monkeypatch):
    def sample_spy(df, *args, original=type(family["item"]).sample, **kwargs):
        sampled_files.append(set(df.inputFiles()))
        return original(df, *args, **kwargs)

    sampled_files = []
    backlog = Backlog(family, POLICY, date(2025, 1, 1), size=100)
    monkeypatch.setattr(type(family["item"]), "sample", sample_spy)
    splits = [
        cascade.split("item") for cascade in (backlog.cascade, backlog.batches(last=5))
    ]
    assert sampled_files.count(set(family["item"].inputFiles())) == 1

    is_expired = " OR ".join(
        f"({key} % 50 = 0 AND {key} < 25000)" for key in ("sale", "resold")
    )
    for split in splits:
        assert to_multiset(split.retained) == to_multiset(
            family["item"].filter(f"({is_expired}) IS NOT TRUE")
        )
    link = POLICY.links[0]
    full_cascade = backlog.cascade
    lookup = full_cascade.lookup(link, family["item"], full_cascade.keys(link))
    assert lookup.screen and to_multiset(lookup.hot.select("sale")) == {(1,): 1}


def test_filter_at_capacity_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 50)
    df = spark.range(20_000).selectExpr("id", "md5(STRING(id)) AS code")
    key_columns = ["id", "code"]
    matched_df = (
        BloomFilter.of(df.filter("id < 3200"), key_columns)
        .probe(df, key_columns, "passes")
        .filter("passes")
    )
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(id < 3200)", "count_if(id >= 3200)"
    ).first()
    assert true_positives == 3200 and false_positives < 0.05 * 16_800
    assert BloomFilter.of(df.filter("id <= 3200"), key_columns) is None


def test_filter_falls_back_to_key_ranges_above_size_limit(spark, family, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 10)
    # Expired sales have low IDs (including negative ones), except for a few backdated sales.
    is_expired = (
        "(sale BETWEEN -4000 AND 0 OR sale BETWEEN 64 AND 700 OR sale % 5000 = 4999)"
    )
    keys_df = pin(spark.range(-4_000, 30_000).toDF("sale").filter(is_expired))
    bloom_filter = BloomFilter.of(keys_df, ["sale"])
    assert keys_df.count() > 7 * 10 * bloom.MAX_KEYS_PER_BLOCK
    assert bloom_filter.shift > 0 and bloom_filter.blocks.count() <= 10
    assert (
        bloom_filter.probe(keys_df, ["sale"], "passes").filter("NOT passes").isEmpty()
    )

    # The hot key (sale 1) shares a range with an expired key but still bypasses the shuffle.
    split = cascade_child(family["item"], keys_df, ["sale"])
    assert (
        0 < count_shuffled_rows(split.retained) - keys_df.count() < NUM_CHILD_ROWS / 20
    )
    assert to_multiset(split.retained) == to_multiset(
        family["item"].filter(f"{is_expired} IS NOT TRUE")
    )
    # Keys spread across the whole table hit every range, so nothing can be pruned.
    assert (
        build_filter_if_selective(
            family["item"], family["sale"].filter("sale % 20 = 0"), ["sale"]
        )
        is None
    )


def test_skips_filter_when_unselective_or_key_types_are_incompatible(family):
    assert build_filter_if_selective(family["item"], family["sale"], ["sale"]) is None
    collated_df = family["item"].selectExpr("STRING(sale) COLLATE UTF8_LCASE AS sale")
    assert (
        build_filter_if_selective(collated_df, collated_df.limit(1), ["sale"]) is None
    )
    assert (
        build_filter_if_selective(
            family["item"], family["sale"].selectExpr("'2' AS sale"), ["sale"]
        )
        is None
    )


def test_does_not_build_filter_when_keys_match_most_rows(family, monkeypatch):
    monkeypatch.setattr(BloomFilter, "of", lambda *_: pytest.fail("a filter was built"))
    assert build_filter_if_selective(family["item"], family["sale"], ["sale"]) is None
