"""Graphs whose links lie in a table: connected components, and nodes that can go.

For components, every node repeatedly takes the smallest label among its neighbours, and then
the label of its label, so the depth that remains halves with each pass.  All
state stays in tables; each pass is written to the shared checkpoint folder,
which keeps plans short and lets a lost executor resume from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of each linked node.

    ``links`` has the columns ``a`` and ``b`` in either order; repeated links
    and links of a node with itself do no harm.  A node with very many links
    is reduced before the shuffle, as only the smallest label counts.
    """
    both = links.select("a", "b").union(links.select("b", "a")).toDF("node", "next").distinct()
    both = materialize(both, "component-links")
    labels = materialize(
        both.groupBy("node").agg(F.min("next").alias("low"))
        .select("node", F.least("node", "low").alias("component")), "component-labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "next"), "next")
                .groupBy("node").agg(F.min("component").alias("near")))
        stepped = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("via"))
        above = labels.select(F.col("node").alias("via"), F.col("component").alias("above"))
        moved = materialize(
            stepped.join(above, "via", "left")
            .select("node", "before", F.least("via", "above").alias("component")), "component-labels")
        labels = moved.select("node", "component")
        if moved.where(F.col("before") != F.col("component")).isEmpty():
            return labels


def near_kept(links: DataFrame, order: DataFrame) -> DataFrame:
    """``node`` of nodes to remove: each is linked to one that stays, and no two that stay are linked.

    ``order`` has the values ``first`` and ``then`` of each linked ``node``.  In
    each pass, nodes that precede all those linked to them stay, and those
    linked to them go.  The first pass goes by ``first``; the others go by
    ``then``, which should be as good as random, so that a long chain needs few
    passes.
    """
    a, b = (order.select(F.col("node").alias(x), F.col("first").alias(f"first_{x}"), F.col("then").alias(f"then_{x}"))
            for x in "ab")
    left = materialize(links.select("a", "b").union(links.select("b", "a")).toDF("a", "b").where("a != b")
                       .join(a, "a").join(b, "b").select(
        "a", "b", (F.col("first_a") < F.col("first_b")).alias("by_first"),
        (F.col("then_a") < F.col("then_b")).alias("by_then")), "open-links")
    gone, by = links.select(F.col("a").alias("node")).limit(0), "by_first"
    while not left.isEmpty():
        stay = left.groupBy("a").agg(F.bool_and(by).alias("stays")).where("stays").select("a")
        go = materialize(left.join(stay, "a", "left_semi").select(F.col("b").alias("node")).distinct(), "near-kept")
        gone = gone.union(go)
        for end in "ab":
            left = left.join(go.withColumnRenamed("node", end), end, "left_anti")
        left, by = materialize(left.select("a", "b", "by_first", "by_then"), "open-links"), "by_then"
    return gone
