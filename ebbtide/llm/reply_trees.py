"""Select conversation branches from reply trees.

A *messages* table has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and
``score``. Ancestors are resolved by pointer jumping: each self-join doubles the distance covered,
so a tree of depth d takes about log2(d) joins, none of which include the text column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.expressions import aliased_columns
from ebbtide.llm.corpus import stored_result, text_or_empty
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.skew import join_lookup
from ebbtide.sources.scratch import pin


def chain_turns(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear message chains.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by
    role, then text. Null roles and texts are treated as empty. Other columns are ignored.
    """
    content_columns = text_or_empty("role").alias("role"), text_or_empty().alias("text")
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    return (
        turns.select("conv_id", "turn", *content_columns)
        .withColumn("message_id", F.row_number().over(turn_window))
        .selectExpr(
            "conv_id",
            "message_id",
            "nullif(message_id - 1, 0) AS parent_id",
            "role",
            "text",
            "DOUBLE(NULL) AS score",
        )
    )


def _distinct_messages(messages: DataFrame) -> DataFrame:
    message = F.struct(
        "parent_id",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        F.expr("nanvl(DOUBLE(score), NULL) AS score"),
    )
    valid_messages = messages.filter("conv_id IS NOT NULL AND message_id IS NOT NULL")
    grouped = valid_messages.groupBy("conv_id", "message_id").agg(
        F.min(message).alias("message")
    )
    return grouped.select("conv_id", "message_id", "message.*")


def _resolve_ancestors(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Resolve each message's path to its root by pointer jumping.

    Returns each path's ``depth``, score sum (``points``) and scored message count (``scored``),
    plus a jump table for each k giving the ``ancestor`` 2^k levels above a message. Fully resolved
    conversations skip later iterations, so a few deep trees do not increase the cost of the rest.
    """
    paths = messages.selectExpr(
        "conv_id",
        "message_id",
        "parent_id AS ancestor",
        "1L AS depth",
        "coalesce(score, 0) AS points",
        "BIGINT(score IS NOT NULL) AS scored",
    )
    sum_columns = ("depth", "points", "scored")
    jump_tables = []
    seen_counts = [0]
    resolved = [paths.filter("ancestor IS NULL")]
    # If an iteration resolves no messages, the remaining ones are all on or below a cycle.
    while (
        count := (unresolved := paths.filter("ancestor IS NOT NULL")).count()
    ) not in seen_counts:
        seen_counts.append(count)
        jump_tables.append(unresolved.select("conv_id", "message_id", "ancestor"))
        ancestor_paths = paths.selectExpr(
            "conv_id",
            "message_id AS ancestor",
            f"struct(ancestor, {', '.join(sum_columns)}) AS above",
        )
        sum_exprs = (
            f"{name} + coalesce(above.{name}, 0) AS {name}" for name in sum_columns
        )
        joined = join_lookup(unresolved, ancestor_paths, ["conv_id", "ancestor"])
        extended = pin(
            joined.selectExpr("conv_id", "message_id", "above.ancestor", *sum_exprs)
        )
        resolved.append(extended.filter("ancestor IS NULL"))
        unresolved_conv_ids = (
            extended.filter("ancestor IS NOT NULL").select("conv_id").distinct()
        )
        paths = paths.filter("ancestor IS NULL").union(extended)
        paths = pin(join_lookup(paths, unresolved_conv_ids, ["conv_id"], "inner"))
    return union_by_name(resolved), jump_tables


@stored_result
def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Select the top ``branches`` root-to-leaf paths in each conversation.

    Returns ``conv_id``, ``branch`` (one-based rank), ``leaf_id``, ``branch_score`` and ``turns``,
    a list of ``role`` and ``text`` in root-to-leaf order. Paths are ranked by mean message score,
    ignoring nulls and NaNs, and unscored paths rank last. Ties are broken by the longer path, then
    the smaller leaf id.

    A message with a null or missing parent is a root. Messages on or below a cycle are excluded.
    Rows missing either id are dropped, and the rest are deduplicated on both ids. Null roles and
    texts are treated as empty, and text is never truncated. Other columns are ignored, and empty
    input gives an empty result. Trees can be any size, provided a single path fits in a row.
    """
    if branches < 1:
        raise ValueError("branches must be at least 1")
    messages = pin(_distinct_messages(messages))
    message_keys = ["conv_id", "message_id"]
    paths, jump_tables = _resolve_ancestors(messages)

    parents = messages.selectExpr("conv_id", "parent_id AS message_id").distinct()
    rank_order = F.desc_nulls_last("branch_score"), F.desc("depth"), "message_id"
    path_nodes = (
        paths.join(parents, message_keys, "left_anti")
        .withColumn("branch_score", F.expr("try_divide(points, scored)"))
        .withColumn(
            "branch",
            F.row_number().over(Window.partitionBy("conv_id").orderBy(*rank_order)),
        )
        .filter(F.col("branch") <= branches)
        .selectExpr(
            *message_keys, "depth", "branch", "message_id AS leaf_id", "branch_score"
        )
    )
    # Each distance from a leaf has a unique binary decomposition, so each ancestor is visited once.
    branch_columns = ["conv_id", "branch", "leaf_id", "branch_score"]
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        stack_expr = f"stack(2, message_id, depth, ancestor, depth - {2**level}L) AS (message_id, depth)"
        path_nodes = path_nodes.join(jump_table, message_keys, "left").selectExpr(
            *branch_columns, stack_expr
        )
        path_nodes = path_nodes.filter("message_id IS NOT NULL")

    sorted_turns = "sort_array(collect_list(struct(depth, role, text)))"
    turns = aliased_columns(
        turns=f"transform({sorted_turns}, turn -> struct(turn.role, turn.text))"
    )
    return path_nodes.join(messages, message_keys).groupBy(*branch_columns).agg(*turns)
