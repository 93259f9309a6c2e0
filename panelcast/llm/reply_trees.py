"""Select the top-scoring root-to-leaf paths of reply trees using only built-in Spark operations."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lit,
    nanvl,
    nullif,
    row_number,
    struct,
)

from panelcast.sources.scratch import ScratchFolder, materialize


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert linear conversations (``conv_id``, ``turn``, ``role``, ``text``) to reply trees.

    Every row becomes a reply to the previous row. Null turns sort last, and ties are broken by role and text.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        *map(asc_nulls_last, ("turn", "role", "text"))
    )
    messages = turns.select(
        "conv_id", row_number().over(turn_window).alias("message_id"), "role", "text"
    )
    return messages.withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0.0)}
    )


def select_top_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Return the turns of the ``per_tree`` root-to-leaf paths with the highest mean score in each conversation.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other columns are
    ignored. The result has ``conv_id``, ``branch`` (the 1-based rank), ``branch_score``, ``turn``, ``role`` and
    ``text``.

    Uses pointer jumping: each self-join doubles the ancestor distance, so a depth of d takes log2(d) joins, none of
    which shuffles text. Only the selected paths are then expanded. A message with very many replies is a skewed key in
    plain left joins, which adaptive query execution splits.

    A message whose parent is null or missing is a root. Cyclic paths and messages with a null id are dropped. A null
    or NaN score counts as 0, and ties go to the lower leaf id. Messages are deduplicated by id, keeping the first when
    sorted by parent, score, role and text. A null ``conv_id`` is treated as a regular conversation id.
    """
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    deduplicated = (
        messages.filter(col("message_id").isNotNull())
        .groupBy("conv_id", "message_id")
        .agg(
            F.min(struct("parent_id", score.alias("score"), "role", "text")).alias(
                "message"
            )
        )
        # Wrap conv_id in a struct to make the join key null-safe.
        .select(
            struct("conv_id").alias("tree"),
            col("message_id").alias("node"),
            "message.*",
        )
    )
    with ScratchFolder(messages.sparkSession, "ancestors") as scratch:
        parents = scratch.keep(
            deduplicated.selectExpr(
                "tree", "node", "parent_id AS ancestor", "1L AS depth", "score"
            )
        )
        resolved, ancestor_tables = _build_ancestor_tables(parents, scratch)
        leaves = resolved.join(
            parents.selectExpr("tree", "ancestor AS node").distinct(),
            ["tree", "node"],
            "left_anti",
        )
        rank_window = Window.partitionBy("tree").orderBy(desc("branch_score"), "node")
        top_leaves = (
            leaves.selectExpr(
                "tree", "node", "depth - 1 AS turn", "score / depth AS branch_score"
            )
            .withColumn("branch", row_number().over(rank_window))
            .filter(col("branch") <= per_tree)
        )
        paths = materialize(_expand_paths(top_leaves, ancestor_tables), "branches")
    turns = paths.join(deduplicated, ["tree", "node"])
    return turns.select(
        "tree.conv_id", "branch", "branch_score", "turn", "role", "text"
    )


def _build_ancestor_tables(
    parents: DataFrame, scratch: ScratchFolder
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each message's ``depth`` and cumulative ``score`` from its root, and the binary lifting tables.

    Table k maps a message to its ancestor 2**k levels up.
    """
    iteration_results, ancestor_tables = [parents], []

    def get_resolved() -> DataFrame:
        return reduce(DataFrame.union, iteration_results).filter("ancestor IS NULL")

    # Bound the iterations: a path longer than its tree's message count must contain a cycle.
    max_tree_size = parents.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    for _ in range(max_tree_size.bit_length()):
        unresolved = iteration_results[-1].filter("ancestor IS NOT NULL")
        if unresolved.isEmpty():
            break
        ancestor_tables.append(unresolved.select("tree", "node", "ancestor"))
        ancestors = (
            get_resolved()
            .union(unresolved)
            .toDF("tree", "ancestor", "next_ancestor", "more_depth", "more_score")
        )
        extended_paths = unresolved.join(
            ancestors, ["tree", "ancestor"], "left"
        ).selectExpr(
            "tree",
            "node",
            "next_ancestor AS ancestor",
            "depth + coalesce(more_depth, 0) AS depth",
            "score + coalesce(more_score, 0) AS score",
        )
        iteration_results.append(scratch.keep(extended_paths))
    return get_resolved(), ancestor_tables


def _expand_paths(leaves: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into one row per message on its path.

    Each ancestor is reached exactly once, because every distance is a unique sum of distinct powers of two.
    """
    paths = leaves
    for level, ancestors in reversed(list(enumerate(ancestor_tables))):
        stack_expr = (
            f"stack(2, node, turn, ancestor, turn - {1 << level}) AS (node, turn)"
        )
        paths = paths.join(ancestors, ["tree", "node"], "left").selectExpr(
            "tree", "branch", "branch_score", stack_expr
        )
        paths = paths.filter("turn >= 0")
    return paths
