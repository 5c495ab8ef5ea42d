"""Frequent pairs found with hashed counts, for data in which nearly all pairs are rare.

Counting pairs moves one row per task and distinct pair, and most of those pairs turn out to be rare. Here pairs are first
counted in a fixed number of hash buckets, of which a task sends one row each at most. A pair can only be frequent if the
bucket that it falls in is, so all other pairs are dropped where they arise and never move. Buckets hold at least as many
transactions as each of their pairs, so no frequent pair is lost; pairs that share a frequent bucket are told apart by the
exact count that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.mining import SPLIT_ITEMS, check_min_support, co_occurring_pairs
from basketry.operators.tidsets import distinct_pairs
from basketry.session import materialize, remove_table


def frequent_pairs(pairs: DataFrame, min_support: int, buckets: int = 1 << 18, split_items: int = SPLIT_ITEMS) -> DataFrame:
    """(items, support) of the pairs of items that at least ``min_support`` transactions hold; ``items`` is ascending.

    The list of frequent buckets goes to every task. It has at most ``buckets`` numbers.
    """
    check_min_support(min_support)
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    held = distinct_pairs(pairs)
    frequent = held.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_support).select("item")
    kept, kept_path = materialize(held.join(frequent, "item", "left_semi"))
    found = co_occurring_pairs(kept, split_items).withColumn("bucket", F.pmod(F.xxhash64("first", "second"), F.lit(buckets)))
    full = found.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_support).select("bucket")
    full, full_path = materialize(full)
    counted = (found.join(F.broadcast(full), "bucket", "left_semi").groupBy("first", "second").agg(F.count(F.lit(1)).alias("support"))
               .where(F.col("support") >= min_support).select(F.array("first", "second").alias("items"), "support"))
    result, _ = materialize(counted)
    for path in (kept_path, full_path):
        remove_table(pairs.sparkSession, path)
    return result
