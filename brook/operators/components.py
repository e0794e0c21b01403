"""Connected components in a number of rounds that grows with the logarithm
of the graph's size.

Each round is a few joins and aggregations, fully distributed.  Lineage is cut
with `checkpoint()` into the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brook.session import checkpoint_root


def bipartite_components(edges: DataFrame, left: str, right: str,
                         label_of_right: str) -> tuple[DataFrame, DataFrame]:
    """Label every node with the smallest `label_of_right` in its component.

    `edges` has columns `left`, `right` and `label_of_right` (an orderable
    value of the right node, such as its id).  Returns (left labels, right
    labels) as DataFrames of (node, label).
    """
    checkpoint_root(edges.sparkSession)
    # The two kinds of nodes may have equal values; a prefix tells them apart.
    e = edges.select(
        left, right, label_of_right,
        F.concat(F.lit("l"), F.col(left).cast("string")).alias("_a"),
        F.concat(F.lit("r"), F.col(right).cast("string")).alias("_b")
    ).distinct().checkpoint()
    found = connected_components(e, "_a", "_b")
    named = e.join(found, e["_a"] == found["node"]).select(
        left, right, label_of_right, "component").checkpoint()
    labels = named.groupBy("component").agg(
        F.min(label_of_right).alias("label"))
    labeled = named.select(left, right, "component").join(labels, "component")
    return (labeled.select(left, "label").distinct(),
            labeled.select(right, "label").distinct())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its
    component: columns `node` and `component`.

    Alternates two steps until the edges stay the same: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    The number of rounds grows with the logarithm of the graph's size, also
    for long chains.  Rows with a null end or with equal ends are ignored.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.select(F.col(left).alias("a"), F.col(right).alias("b"))
             .where("a <> b").distinct().checkpoint())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        links = _to_smallest(both, F.col("b") > F.col("a"))
        down = links.select(F.greatest("a", "b").alias("a"),
                            F.least("a", "b").alias("b"))
        # Written first, so that the join can split a node with many links.
        lowest = down.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
        links = (down.join(lowest, "a").where("b <> low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest.select("a", F.col("low").alias("b")))
                 .distinct().checkpoint())
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast(
            "decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def _to_smallest(both: DataFrame, wanted: Column) -> DataFrame:
    """Join the wanted neighbours of each node to the smallest of the node and
    its neighbours."""
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.least("a", "low").alias("low")).checkpoint()
    return (both.where(wanted).join(lowest, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).checkpoint())
