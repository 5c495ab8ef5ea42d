"""Connected components of an edge table by alternating star contraction.

Every round links each node's larger neighbours to its smallest one, then each node to its smallest
neighbour, so paths shorten by a factor and the number of rounds grows with the logarithm of the
largest component, not with its diameter. The loop ends when a round leaves the edges as they were
(one row comes back to the driver per round). Every round is written as a table under the checkpoint
folder, which cuts the lineage and survives executor loss; the previous round's table is then deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import materialize, remove_table


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node of the node's component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst`` among those nodes.
    """
    spark = nodes.sparkSession
    high, low = F.greatest("src", "dst"), F.least("src", "dst")
    stars, path = materialize(edges.where("src <> dst").select(high.alias("a"), low.alias("b")).distinct())
    before = _fingerprint(stars)
    while before[0]:
        contracted, new_path = materialize(_to_own_minimum(_to_common_minimum(stars)))
        remove_table(spark, path)
        stars, path, after = contracted, new_path, _fingerprint(contracted)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return (nodes.select("node").distinct().join(roots, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def _to_common_minimum(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours, linked to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _to_own_minimum(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours, linked to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    others = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free checksum of the edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.hash("a", "b").cast("long")), F.lit(0)),
                           F.coalesce(F.sum(F.hash("b", "a", F.lit(7)).cast("long")), F.lit(0))).first())
