"""Connected components of a bipartite graph by min-label propagation.

Members (customers) link to shared items (addresses).  Every member starts
with its own id as label; each round an item takes the smallest label of its
members, each member the smallest label of its items, and labels then jump
once through the label's own label (shortcutting), which roughly halves the
remaining distance per round.  All steps are joins and grouped ``min``
aggregates, which combine map-side, so an item shared by very many members is
reduced before the shuffle.  The label table is checkpointed each round, and
the loop ends when a round changes no label (one count per round).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, member: str, item: str) -> DataFrame:
    """``(member, component)``: component is the smallest member id reachable
    through shared items.  ``edges`` holds ``(member, item)`` pairs, non-null."""
    e = edges.select(F.col(member).alias("m"), F.col(item).alias("i")).distinct().checkpoint()
    labels = e.select("m").distinct().select("m", F.col("m").alias("lab")).checkpoint()
    while True:
        item_lab = e.join(labels, "m").groupBy("i").agg(F.min("lab").alias("ilab"))
        member_lab = e.join(item_lab, "i").groupBy("m").agg(F.min("ilab").alias("lab"))
        hop = member_lab.select(F.col("m").alias("hm"), F.col("lab").alias("hlab"))
        jumped = member_lab.join(hop, F.col("lab") == F.col("hm"), "left").select(
            "m", F.least(F.col("lab"), F.coalesce(F.col("hlab"), F.col("lab"))).alias("lab")
        )
        new_labels = jumped.checkpoint()
        changed = (
            new_labels.join(labels.select("m", F.col("lab").alias("old")), "m")
            .where(F.col("lab") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = new_labels
        if changed == 0:
            break
    return labels.select(F.col("m").alias(member), F.col("lab").alias("component"))
