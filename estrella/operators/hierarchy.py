"""Walking an adjacency-list hierarchy (categories) with iterated joins.

Each step is one join of the current frontier with the parent table, so a
chain of depth d costs d joins over rows that are still walking; rows that
have ended drop out of the frontier.  The parent table is the hierarchy
itself, keyed by id; joining it is a broadcast when small and a shuffle join
otherwise.  The loop stops when no row is still walking, which the driver
learns from one ``isEmpty`` per step.  The frontier is checkpointed at every
step (to the shared checkpoint folder), so neither the plan nor the
recomputation grows with the depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ancestor_paths(nodes: DataFrame, id_col: str, parent_col: str, name_col: str) -> DataFrame:
    """Root, depth, name path and a broken flag for every node.

    ``nodes`` has one row per id.  Each node follows ``parent_col`` upward
    until the parent is null, missing, or already visited on its chain.
    Output: ``id_col, root_id, depth, path, broken`` where ``path`` joins the
    names from the root down with ``' > '`` and ``broken`` is true when the
    chain ended at a missing id or a repeat.
    """
    parents = nodes.select(
        F.col(id_col).alias("__pid"),
        F.col(parent_col).alias("__pparent"),
        F.col(name_col).alias("__pname"),
    )
    walk = nodes.select(
        F.col(id_col).alias("node"),
        F.col(id_col).alias("top"),
        F.col(parent_col).alias("next"),
        F.array(F.col(name_col)).alias("names"),
        F.array(F.col(id_col)).alias("seen"),
        F.lit(0).alias("depth"),
    )
    done_parts = []
    while True:
        ended_root = walk.where(F.col("next").isNull()).select(
            "node", "top", "names", "depth", F.lit(False).alias("broken")
        )
        ended_cycle = walk.where(F.col("next").isNotNull() & F.array_contains("seen", F.col("next"))).select(
            "node", "top", "names", "depth", F.lit(True).alias("broken")
        )
        going = walk.where(F.col("next").isNotNull() & ~F.array_contains("seen", F.col("next")))
        joined = going.join(parents, F.col("next") == F.col("__pid"), "left")
        ended_missing = joined.where(F.col("__pid").isNull()).select(
            "node", "top", "names", "depth", F.lit(True).alias("broken")
        )
        walk = joined.where(F.col("__pid").isNotNull()).select(
            "node",
            F.col("__pid").alias("top"),
            F.col("__pparent").alias("next"),
            F.concat(F.array(F.col("__pname")), F.col("names")).alias("names"),
            F.concat(F.col("seen"), F.array(F.col("__pid"))).alias("seen"),
            (F.col("depth") + 1).alias("depth"),
        )
        done_parts.append(ended_root.unionByName(ended_cycle).unionByName(ended_missing))
        walk = walk.checkpoint()
        if walk.isEmpty():
            break
    out = done_parts[0]
    for part in done_parts[1:]:
        out = out.unionByName(part)
    return out.select(
        F.col("node").alias(id_col),
        F.col("top").alias("root_id"),
        F.col("depth").cast("int").alias("depth"),
        F.array_join("names", " > ").alias("path"),
        F.col("broken"),
    )


def ancestor_pairs(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """``(node, ancestor)`` for every node and each existing ancestor,
    the node itself included; a walk stops at a null or missing parent or a
    repeat.  Used to roll measures up a hierarchy with one join."""
    parents = nodes.select(F.col(id_col).alias("__pid"), F.col(parent_col).alias("__pparent"))
    walk = nodes.select(
        F.col(id_col).alias("node"),
        F.col(id_col).alias("ancestor"),
        F.col(parent_col).alias("next"),
        F.array(F.col(id_col)).alias("seen"),
    )
    parts = [walk.select("node", "ancestor")]
    while True:
        going = walk.where(F.col("next").isNotNull() & ~F.array_contains("seen", F.col("next")))
        walk = going.join(parents, F.col("next") == F.col("__pid"), "inner").select(
            "node",
            F.col("__pid").alias("ancestor"),
            F.col("__pparent").alias("next"),
            F.concat(F.col("seen"), F.array(F.col("__pid"))).alias("seen"),
        )
        walk = walk.checkpoint()
        if walk.isEmpty():
            break
        parts.append(walk.select("node", "ancestor"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
