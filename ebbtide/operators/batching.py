"""Process a backlog of expired rows in numbered batches.

Each root table's expired rows are numbered in key order, or by date if it has no key, and their
batch number propagates through the cascade as their mark. Rows are identified by their Parquet file
position, so tables without a key can be batched and exact duplicates can fall in different batches.
Only the rows in the requested batches are ranked; see ``selection``.

Cleared rows stay in the backlog, so a clearing run must find where the previous run stopped. To do
so, each row's sort key is propagated as its mark. The smallest sort key to reach an uncleared
payload is used as a bound, and counting the rows up to that bound gives its batch number.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.concurrency import OnceCache
from ebbtide.functions.expressions import aliased_columns, quoted
from ebbtide.functions.values import logical_bytes, count_non_null
from ebbtide.operators.cascade import Cascade
from ebbtide.operators.expiry import (
    MARK,
    KeyLookup,
    ExpiryRule,
    ExpirySplit,
    cascade_any,
    make_cascade_rule,
)
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.inspection import has_positions, is_simple_file_scan
from ebbtide.operators.payloads import filter_uncleared
from ebbtide.operators.selection import first_rows, filter_up_to_bound
from ebbtide.plans.policy import Link, LinkKind, Policy, Table
from ebbtide.sources.scratch import pin

_POSITION = {
    "_in_file": "xxhash64(_metadata.file_path)",
    "_of_size": "_metadata.file_size",
    "_at_row": "_metadata.row_index",
}


def _get_batching_link(policy: Policy, root: Table) -> Link | None:
    """Return the link to the batching table if the root expires only with its sole child table."""
    links = policy.cascades_from(root.name)
    is_sole_link = len(links) == 1 and policy.links_into(links[0].child) == links
    return links[0] if root.needs_child and is_sole_link else None


def get_batching_table(policy: Policy, root: Table) -> tuple[str, Sequence[str]]:
    """Return the name and sort columns of the table whose rows define a root's batches."""
    if link := _get_batching_link(policy, root):
        return link.child, link.child_columns
    return root.name, root.primary_key if root.unique_keys else [root.date_column]


def _with_position(rows: DataFrame) -> DataFrame:
    return rows.select("*", *aliased_columns(**_POSITION))


def _cascade_from_batching_tables(
    backlog: Cascade, split_fn: Callable[[str, DataFrame], ExpirySplit]
) -> Cascade:
    """Build a cascade from the rows ``split_fn(name, rows)`` expires in each batching table."""
    cache, rules = OnceCache(), {}

    def expire_with_last_child(link: Link, rows: DataFrame) -> ExpirySplit:
        def build_rule() -> ExpiryRule:
            child_split = split_fn(link.child, backlog.tables[link.child])
            return make_cascade_rule(
                pin(child_split.released_keys(link.child_columns)), link.parent_columns
            )

        return cache.get(link, build_rule)(rows)

    for root in backlog.policy.roots:
        name, _ = get_batching_table(backlog.policy, root)
        rules[name] = partial(split_fn, name)
        if link := _get_batching_link(backlog.policy, root):
            rules[root.name] = partial(expire_with_last_child, link)
    return backlog.from_roots(rules, pin_keys=True)


def _cascade_from_positions(
    backlog: Cascade, get_positions: Callable[[str], DataFrame]
) -> Cascade:
    """Build a cascade from the rows at ``get_positions(name)`` in each batching table."""
    cache = OnceCache()

    def split_by_position(name: str, rows: DataFrame) -> ExpirySplit:
        positions = cache.get(name, lambda: pin(get_positions(name)))
        split = cascade_any(
            _with_position(rows), [KeyLookup(positions, list(_POSITION))]
        )
        return replace(split, columns=rows.columns)

    return _cascade_from_batching_tables(backlog, split_by_position)


def _min_uncleared_mark(cascade: Cascade) -> DataFrame:
    """Return the minimum mark among expired rows with an uncleared payload, as column ``bound``."""
    marks = []
    for name, rows in cascade.tables.items():
        pending = filter_uncleared(
            cascade.split(name), cascade.policy.payload_columns(name, rows)
        )
        marks.append(pending.rows.selectExpr(f"{pending.mark_if_expired} AS mark"))
    return union_by_name(marks).selectExpr("min(mark) AS bound")


class _RemainingCascade(Cascade):
    """A view of another cascade that excludes rows covered by batches before ``first``."""

    def __init__(self, base: Cascade, first: int) -> None:
        rules = {name: partial(base.split, name) for name in base.tables}
        super().__init__(base.tables, base.policy, rules)
        self._first = first

    def split(self, name: str, rows: DataFrame | None = None) -> ExpirySplit:
        split = self._own_split(name, self.tables[name] if rows is None else rows)
        return replace(
            split,
            is_expired=f"({split.is_expired} AND {split.mark} >= {self._first})",
            is_retained=f"({split.is_retained} OR {split.mark} < {self._first})",
        )


class Backlog:
    """The expired rows of a set of tables, processed in batches of ``size`` rows per root.

    A dependent row belongs to the first batch that cascades to it. A root that requires a child is
    batched by the rows of its child table, and expires with its last child. A batching table that
    is not backed by Parquet is materialized to Parquet first.

    Deleted rows leave the backlog. With ``clearing`` the rows remain, so batches before the first
    one with an uncleared payload are skipped.

    Attributes:
        cascade: the cascade for the entire backlog.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        policy: Policy,
        cutoff: date,
        size: int,
        clearing: bool = False,
    ) -> None:
        self._orders = dict(get_batching_table(policy, root) for root in policy.roots)
        self._size = size
        self._clearing = clearing
        self._built = OnceCache()
        materialized = {
            n: pin(tables[n]) for n in self._orders if not has_positions(tables[n])
        }
        self.cascade = Cascade.by_age({**tables, **materialized}, policy, cutoff)

    def batch_count(self) -> int:
        """Return the total number of batches, including cleared ones."""
        counts = (self._waiting(name)[1] for name in self._orders)
        return math.ceil(max(counts, default=0) / self._size)

    def cleared_batches(self) -> int:
        """Return the number of batches before the first one with an uncleared payload."""

        def count_cleared() -> int:
            kinds = {link.kind for link in self.cascade.policy.links}
            # A row that depends on several roots expires with the last of them, and only batch
            # numbers are comparable across roots.
            if len(self._orders) > 1 and LinkKind.LAST_REFERRER in kinds:
                numbered = _cascade_from_positions(
                    self.cascade, partial(self._numbered, 1, None, 0)
                )
                first_uncleared = _min_uncleared_mark(numbered).first()
            else:
                first_uncleared = map(self._first_uncleared_batch, self._orders)
            return min(filter(None, first_uncleared), default=1) - 1

        return (
            self._built.get(None, count_cleared)
            if self._clearing and self._orders
            else 0
        )

    def batches(
        self, last: int | None, first: int = 1, cleared: int | None = None
    ) -> Cascade:
        """Return the cascade for a run's batches ``first`` to ``last``, marked by batch number.

        If ``last`` is None, all remaining batches are included. Batches before ``first`` must
        already have been applied to the tables, in which case ``cleared`` is the value of
        ``cleared_batches`` at the start of the run.
        """

        def get_positions(name: str) -> DataFrame:
            num_skipped = self.cleared_batches() if cleared is None else cleared
            return self._numbered(
                first, last, -num_skipped if self._clearing else first - 1, name
            )

        marked = _cascade_from_positions(self.cascade, get_positions)
        return _RemainingCascade(marked, first) if self._clearing else marked

    def _first_uncleared_batch(self, batching_table: str) -> int:
        """Return the table's first batch that cascades to an uncleared payload, or 0 if none."""
        sort_keys, _ = self._waiting(batching_table)

        def mark_with_sort_key(name: str, rows: DataFrame) -> ExpirySplit:
            if name != batching_table:
                unmarked = rows.withColumn("_order", F.lit(None).cast(sort_keys.schema))
                return ExpirySplit(unmarked, rows.columns, "false", "true", "_order")
            sort_key_sql = f"struct({', '.join(self._order(name))})"
            split = self.cascade.split(name, _with_position(rows))
            return replace(split, columns=rows.columns, mark=sort_key_sql)

        bound = pin(
            _min_uncleared_mark(
                _cascade_from_batching_tables(self.cascade, mark_with_sort_key)
            )
        )
        return math.ceil(filter_up_to_bound(sort_keys, bound).count() / self._size)

    def _order(self, name: str) -> list[str]:
        """Return the SQL sort expressions that give a batching table's rows a total order."""
        rows = self.cascade.tables[name]
        sort_exprs = list(map(quoted, self._orders[name]))
        if self._clearing:
            # Positions change with every rewrite, so break ties by sorting cleared rows first.
            payloads = self.cascade.policy.payload_columns(name, rows)
            sort_exprs.append(
                f"{logical_bytes(rows.schema[column] for column in payloads)} > 0 AS _due"
            )
            sort_exprs.append(f"{count_non_null(payloads)} AS _cells")
        return [*sort_exprs, *_POSITION]

    def _waiting(self, name: str) -> tuple[DataFrame, int]:
        """Return the sort keys and count of a batching table's expired rows."""

        def compute_sort_keys() -> tuple[DataFrame, int]:
            expired = self.cascade.split(
                name, _with_position(self.cascade.tables[name])
            ).expired
            sort_keys = expired.selectExpr(*self._order(name))
            sort_keys = sort_keys if is_simple_file_scan(sort_keys) else pin(sort_keys)
            return sort_keys, sort_keys.count()

        return self._built.get(name, compute_sort_keys)

    def _numbered(
        self, first: int, last: int | None, offset: int, name: str
    ) -> DataFrame:
        """Return a key set of row positions, marked with batch numbers ``1 + offset`` to ``last``.

        Rows in batches before ``first`` are not ranked and all share one lower batch number.
        """
        (rows, count), num_preceding = (
            self._waiting(name),
            (first - 1 - offset) * self._size,
        )
        ranked = first_rows(
            rows, "_place", last and (last - offset) * self._size, count, num_preceding
        )
        batch_number_sql = f"(_place - 1) DIV {self._size} + {1 + offset}"
        return ranked.selectExpr(*_POSITION, f"{batch_number_sql} AS {MARK}")
