"""Rules that split a table into expired and retained rows.

Each expired row has a *mark*: its own date in a table with a date column, otherwise the minimum
mark of the rows that cause it to expire. A single cascade therefore determines both whether and
when a row expires. Other marks, such as batch numbers, propagate the same way.

A *key set* is a DataFrame with one row per non-null key: the key columns followed by ``MARK``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.expressions import all_not_null, aliased_columns, quoted
from ebbtide.functions.times import timestamp
from ebbtide.functions.values import get_column_type
from ebbtide.operators.bloom import SAMPLE_SHARE, BloomFilter, build_filter_if_selective
from ebbtide.operators.broadcasts import broadcast_lookup
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.inspection import (
    fits_broadcast,
    is_bucketed_by,
    is_light,
    is_simple_file_scan,
)
from ebbtide.operators.skew import (
    find_hot_keys,
    aggregate_by_key,
    salted_lookup,
    with_salt,
)
from ebbtide.sources.scratch import pin

MARK = "_mark"


@dataclass(frozen=True)
class ExpirySplit:
    """A table split into expired and retained rows. All rows are preserved, including duplicates.

    Attributes:
        rows: the table's rows, plus any helper columns used by the SQL expressions below.
        columns: the table's original columns.
        is_expired: predicate that is true for expired rows and false or null otherwise.
        is_retained: the complement, written explicitly to allow predicate pushdown.
        mark: expression for the mark of an expired row.
        paths: one predicate for each foreign key through which a row can expire.
        key_sets: the key sets joined to ``rows``.
    """

    rows: DataFrame
    columns: Sequence[str]
    is_expired: str
    is_retained: str
    mark: str
    paths: Sequence[str] = ()
    key_sets: Sequence[DataFrame] = ()

    @property
    def expired(self) -> DataFrame:
        return self.rows.filter(self.is_expired).selectExpr(*map(quoted, self.columns))

    @property
    def retained(self) -> DataFrame:
        return self.rows.filter(self.is_retained).selectExpr(*map(quoted, self.columns))

    @property
    def mark_if_expired(self) -> str:
        return f"CASE WHEN {self.is_expired} THEN {self.mark} END"

    def expired_keys(self, key_cols: Sequence[str]) -> DataFrame:
        """Return the key set of values that appear in at least one expired row."""
        return build_key_set(self.rows.filter(self.is_expired), key_cols, self.mark)

    def released_keys(self, key_cols: Sequence[str]) -> DataFrame:
        """Return the key set of values that appear only in expired rows."""
        mark_expr = (
            f"CASE WHEN NOT bool_or({self.is_retained}) THEN max({self.mark}) END"
        )
        keys = aggregate_by_key(
            self.rows.filter(all_not_null(key_cols)),
            key_cols,
            *aliased_columns(**{MARK: mark_expr}),
        )
        return keys.filter(f"{MARK} IS NOT NULL")


ExpiryRule = Callable[[DataFrame], ExpirySplit]


def build_key_set(
    rows: DataFrame, key_cols: Sequence[str], mark: str = "true"
) -> DataFrame:
    """Return the distinct non-null keys with the minimum ``mark`` for each."""
    return aggregate_by_key(
        rows.filter(all_not_null(key_cols)),
        key_cols,
        *aliased_columns(**{MARK: f"min({mark})"}),
    )


def expire_by_age(
    rows: DataFrame, date_column: str, cutoff: date | None
) -> ExpirySplit:
    """Expire rows dated strictly before the cutoff. Rows with a null date are retained.

    A cutoff of ``None`` is unbounded, so every row with a non-null date expires.
    """
    date_expr = quoted(date_column)
    if cutoff is None:
        return ExpirySplit(
            rows,
            rows.columns,
            f"{date_expr} IS NOT NULL",
            f"{date_expr} IS NULL",
            date_expr,
        )
    cutoff_expr = f"CAST({timestamp(cutoff)} AS {get_column_type(rows.schema, date_column).simpleString()})"
    is_retained = f"({date_expr} >= {cutoff_expr} OR {date_expr} IS NULL)"
    return ExpirySplit(
        rows, rows.columns, f"{date_expr} < {cutoff_expr}", is_retained, date_expr
    )


def expire_where(rows: DataFrame, condition: Column) -> ExpirySplit:
    """Expire rows that match the condition, regardless of age."""
    flagged_df = rows.withColumn("_chosen", condition)
    return ExpirySplit(
        flagged_df, rows.columns, "_chosen", "(_chosen IS NOT TRUE)", "true"
    )


class KeyLookup(NamedTuple):
    """A key set and the columns to join it on.

    For a shuffle join, ``hot`` holds the hot keys to salt and ``screen`` is an optional Bloom
    filter on the key set.
    """

    keys: DataFrame
    on: Sequence[str]
    hot: DataFrame | None = None
    screen: BloomFilter | None = None


def _with_join_hint(keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Hint a key set so neither side of its join to ``rows`` is broadcast unless it ``is_light``.

    Without a hint, Spark broadcasts millions of keys, or a table's entire key column, because their
    files are small. Each such job builds its own hash table on the driver.
    """
    if is_light(keys):
        return F.broadcast(keys)
    return keys if is_light(rows) and not fits_broadcast(keys) else keys.hint("merge")


def _join_lookups(rows: DataFrame, lookups: Mapping[str, KeyLookup]) -> DataFrame:
    """Left join each lookup, adding its mark as a column named after its key in ``lookups``."""
    joined_df = rows
    for mark_col, (keys, on, hot_keys, _) in lookups.items():
        if hot_keys:
            joined_df = salted_lookup(
                joined_df, keys.toDF(*on, mark_col), on, hot_keys, hint="merge"
            )
        elif is_light(keys):
            joined_df = broadcast_lookup(joined_df, keys.toDF(*on, mark_col), on)
        else:
            joined_df = joined_df.join(
                _with_join_hint(keys, rows).toDF(*on, mark_col), list(on), "left"
            )
    return joined_df


def _join_lookups_with_prefilter(
    rows: DataFrame, lookups: Mapping[str, KeyLookup]
) -> DataFrame:
    """Like ``_join_lookups``, but rows that match no Bloom filter bypass the shuffle joins."""
    shuffle_lookups = {
        mark_col: lookup for mark_col, lookup in lookups.items() if lookup.screen
    }
    rows = _join_lookups(
        rows,
        {
            mark_col: lookups[mark_col]
            for mark_col in lookups
            if mark_col not in shuffle_lookups
        },
    )
    for mark_col, lookup in shuffle_lookups.items():
        rows = lookup.screen.probe(rows, lookup.on, mark_col)
    might_match = f"({' OR '.join(shuffle_lookups)})"
    candidates_df, bypass_df = (
        rows.filter(expr).drop(*shuffle_lookups)
        for expr in (might_match, f"NOT {might_match}")
    )
    return _join_lookups(candidates_df, shuffle_lookups).unionByName(
        bypass_df, allowMissingColumns=True
    )


def cascade_any(rows: DataFrame, parents: Sequence[KeyLookup]) -> ExpirySplit:
    """Expire rows that match any parent key set, without duplicating them.

    Null and orphan keys do not cause expiry. A key set is broadcast only if it ``is_light``, since
    most of a table may be expired. When computing ``retained``, rows that match one key set are
    filtered out before the next join.
    """
    if not parents:
        return ExpirySplit(rows, rows.columns, "false", "true", "NULL")
    lookups = {f"{MARK}_{i}": parent for i, parent in enumerate(parents)}
    mark_cols = list(lookups)
    shuffle_lookups = [parent for parent in parents if parent.hot]
    if (
        shuffle_lookups
        and all(parent.screen for parent in shuffle_lookups)
        and is_simple_file_scan(rows)
    ):
        joined_df = _join_lookups_with_prefilter(with_salt(rows), lookups)
    else:
        joined_df = _join_lookups(with_salt(rows) if shuffle_lookups else rows, lookups)
    paths = [f"{mark_col} IS NOT NULL" for mark_col in mark_cols]
    return ExpirySplit(
        joined_df,
        rows.columns,
        is_expired=f"({' OR '.join(paths)})",
        is_retained=f"({' AND '.join(f'{mark_col} IS NULL' for mark_col in mark_cols)})",
        mark=mark_cols[0] if len(mark_cols) == 1 else f"least({', '.join(mark_cols)})",
        paths=paths,
        key_sets=[parent.keys for parent in parents],
    )


def would_shuffle(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> bool:
    return not (fits_broadcast(rows) or is_light(keys) or is_bucketed_by(rows, on))


class KeySample(NamedTuple):
    """A table's hot keys, the ``rows`` to sample its keys from, and the sampling ``rate``."""

    hot: DataFrame
    rows: DataFrame
    rate: float


def shuffling_lookup(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], sample: KeySample | None = None
) -> KeyLookup:
    """Prepare a join that ``would_shuffle``, reducing shuffle volume and skew."""
    hot_keys, population_df, rate = sample or KeySample(
        find_hot_keys(rows, on), rows, SAMPLE_SHARE
    )
    can_prefilter = is_simple_file_scan(rows) and is_simple_file_scan(keys)
    bloom_filter = (
        build_filter_if_selective(
            population_df, keys.toDF(*on, MARK), on, hot_keys, rate
        )
        if can_prefilter
        else None
    )
    return KeyLookup(keys, on, hot_keys, bloom_filter)


def prepare_lookup(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> KeyLookup:
    """Prepare the join of ``rows`` to a key set, for inputs of any size."""
    return (
        shuffling_lookup(rows, keys, on)
        if would_shuffle(rows, keys, on)
        else KeyLookup(keys, on)
    )


def make_cascade_rule(keys: DataFrame, on: Sequence[str]) -> ExpiryRule:
    """Return a rule that expires rows whose ``on`` columns match the key set."""
    return lambda rows: cascade_any(rows, [prepare_lookup(rows, keys, on)])


def build_sized_key_set(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Build a key set, materializing it to get its size unless it or ``rows`` is clearly small."""
    key_set = build_key_set(keys, on)
    return key_set if fits_broadcast(rows) or is_light(key_set) else pin(key_set)


def cascade_child(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> ExpirySplit:
    """Expire rows whose ``on`` columns match ``keys``, which may contain duplicates or nulls."""
    return make_cascade_rule(build_sized_key_set(rows, keys, on), on)(rows)


def find_childless_keys(
    parents: ExpirySplit, key_cols: Sequence[str], child_key_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Return the key set of expired parents that no child row references.

    Each DataFrame in ``child_key_dfs`` must contain only the foreign key columns.
    """
    child_keys = union_by_name(df.toDF(*key_cols) for df in child_key_dfs).distinct()
    child_keys = child_keys if is_light(child_keys) else child_keys.hint("merge")
    return parents.expired_keys(key_cols).join(child_keys, list(key_cols), "left_anti")


def retain_childless_parents(
    parents: ExpirySplit, key_cols: Sequence[str], childless_keys: DataFrame
) -> ExpirySplit:
    """Reclassify childless parents as retained. Rows that are already retained bypass the join."""
    is_candidate = f"{parents.is_expired} AND {all_not_null(key_cols)}"
    is_exempt = f"{parents.is_retained} OR NOT {all_not_null(key_cols)}"
    lookup_df = _with_join_hint(childless_keys, parents.rows).toDF(*key_cols, "_spared")
    joined_df = parents.rows.filter(is_candidate).join(
        lookup_df, list(key_cols), "left"
    )
    return replace(
        parents,
        rows=parents.rows.filter(is_exempt).unionByName(
            joined_df, allowMissingColumns=True
        ),
        is_expired=f"({is_candidate} AND _spared IS NULL)",
        is_retained=f"({is_exempt} OR _spared IS NOT NULL)",
        key_sets=[*parents.key_sets, childless_keys],
    )


def count_by_path(
    split: ExpirySplit, labels: Sequence[str], retained_label: str = "KEPT"
) -> DataFrame:
    """Count rows by the first foreign key that expires them, given one label per key.

    ``several_paths_rows`` counts the rows in each group that also expire through a later key.
    """
    matches_expr = f"array({', '.join(split.paths)})"
    counts_df = split.rows.selectExpr(
        f"array_position({matches_expr}, true) AS place",
        "1L AS row_count",
        f"IF({' + '.join(f'IF({path}, 1, 0)' for path in split.paths)} > 1, 1L, 0L) AS several",
    )
    zeros_df = split.rows.sparkSession.range(len(labels) + 1).selectExpr(
        "id", "0L", "0L"
    )
    return (
        counts_df.union(zeros_df)
        .groupBy("place")
        .agg(
            *aliased_columns(
                row_count="sum(row_count)", several_paths_rows="sum(several)"
            )
        )
        .select(
            F.get(F.lit([retained_label, *labels]), F.col("place").cast("int")).alias(
                "path"
            ),
            "row_count",
            "several_paths_rows",
        )
    )
