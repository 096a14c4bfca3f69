"""Extract branches from reply trees using only Spark SQL self-joins.

Each join doubles the distance to a message's known ancestor (pointer jumping), so the number of
joins is logarithmic in tree depth. Joins carry only ids and numbers and are keyed by message rather
than by tree, so deep or very large trees do not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.ranking import get_top_n_per_group
from shelfcast.scratch import stage


def select_best_branches(nodes: DataFrame, branches_per_tree: int) -> DataFrame:
    """Return one row per message on each of the top-ranked root-to-leaf paths of every tree.

    ``nodes`` has ``tree``, ``node``, ``parent`` and ``score``, and is unique on the first two. Branches
    are ranked by highest mean score, then greatest length, then smallest leaf id. The result has ``tree``,
    ``branch_rank``, ``branch_score``, ``node`` and a zero-based ``depth``. A message whose parent is
    missing is treated as a root. Messages in or below a cycle have no root and are excluded.
    """
    edges = nodes.select(
        "tree",
        "node",
        F.col("parent").alias("above"),
        F.lit(1).cast("long").alias("length"),
        "score",
    )
    levels = _build_ancestor_tables(stage(edges))
    parents = levels[0].select("tree", F.col("above").alias("node"))
    leaves = (
        levels[-1]
        .filter(F.isnull("above"))
        .join(parents.distinct(), ["tree", "node"], "left_anti")
    )
    scored = leaves.withColumn("branch_score", F.col("score") / F.col("length"))
    top_leaves = get_top_n_per_group(
        scored,
        ["tree"],
        [F.desc("branch_score"), F.desc("length"), "node"],
        branches_per_tree,
    )
    branch_cols = ["tree", F.col("row_no").alias("branch_rank"), "branch_score"]
    return _expand_paths(
        top_leaves.select(*branch_cols, "node", (F.col("length") - 1).alias("depth")),
        levels[:-1],
    )


def _build_ancestor_tables(edges: DataFrame) -> list[DataFrame]:
    """Build tables where level ``k`` has each node's ``2 ** k``-th ancestor (``above``), path length and path score."""
    levels, prev_unresolved = [edges], None
    # In a tree, each join resolves at least one node to its root. Without progress, the rest are in or below cycles.
    while (
        n_unresolved := levels[-1].filter(F.col("above").isNotNull()).count()
    ) not in (0, prev_unresolved):
        level, prev_unresolved = levels[-1], n_unresolved
        ancestors = level.toDF("tree", "above", "further", "more_length", "more_score")
        joined = level.filter(F.col("above").isNotNull()).join(
            ancestors, ["tree", "above"], "left"
        )
        path_totals = [
            (F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).alias(name)
            for name in ("length", "score")
        ]
        next_level = joined.select(
            "tree", "node", F.col("further").alias("above"), *path_totals
        )
        levels.append(stage(next_level.union(level.filter(F.isnull("above")))))
    return levels


def _expand_paths(paths: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Expand each leaf into its full path, longest jumps first. Each node appears exactly once per path."""
    for power, level in reversed(list(enumerate(levels))):
        current = F.struct("node", "depth")
        ancestor = F.struct(
            F.col("above").alias("node"), (F.col("depth") - (1 << power)).alias("depth")
        )
        ancestor_lookup = level.select("tree", "node", "above").filter(
            F.col("above").isNotNull()
        )
        path_nodes = F.when(
            F.col("depth") >= 1 << power, F.array(current, ancestor)
        ).otherwise(F.array(current))
        joined = paths.join(ancestor_lookup, ["tree", "node"], "left")
        paths = joined.select(
            "tree", "branch_rank", "branch_score", F.inline(path_nodes)
        )
    return paths
