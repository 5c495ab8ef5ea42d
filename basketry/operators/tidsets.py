"""Inverted indexes (item to transactions) and the grid operators built on them.

Array-valued tidsets put all transactions of one item in one value, which one task must hold.
They serve small and medium data and people reading results; the mining operators in
``basketry.operators.mining`` work on (tid, item) rows and never build them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.mining import check_min_support, frequent_k_tidsets
from basketry.session import reliable_checkpoint, shuffle_partitions


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct (tid, item) rows: a repeated line or item counts once per transaction."""
    return pairs.select("tid", "item").where(F.col("tid").isNotNull() & F.col("item").isNotNull()).distinct()


def sorted_tids(col: str = "tid") -> F.Column:
    """Aggregate: the tids of a group, ascending in binary string order (rows must be distinct)."""
    return F.sort_array(F.collect_list(F.col(col)))


def item_tidsets(pairs: DataFrame) -> DataFrame:
    """(item, tids): each item's distinct transactions in ascending binary order."""
    return distinct_pairs(pairs).groupBy("item").agg(sorted_tids().alias("tids"))


def item_supports(pairs: DataFrame) -> DataFrame:
    """(item, support): number of distinct transactions of each item."""
    return distinct_pairs(pairs).groupBy("item").agg(F.count(F.lit(1)).alias("support"))


def encoded_tidsets(pairs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(item_id, tids): the inverted index keyed by dictionary id."""
    return item_tidsets(pairs).join(dictionary, "item").select("item_id", "tids")


def frequent_items(pairs: DataFrame, dictionary: DataFrame, min_support: int) -> DataFrame:
    """(item_id, support, tids) of items on at least ``min_support`` transactions.

    Supports are counted first, so tidsets are built for frequent items only.
    """
    check_min_support(min_support)
    dp = distinct_pairs(pairs)
    frequent = (dp.groupBy("item").agg(F.count(F.lit(1)).alias("support"))
                .where(F.col("support") >= min_support))
    tids = dp.join(frequent.select("item"), "item", "left_semi").groupBy("item").agg(sorted_tids().alias("tids"))
    return (frequent.join(tids, "item").join(dictionary, "item")
            .select("item_id", F.col("support").cast("long"), "tids"))


def pair_candidates(pairs: DataFrame, dictionary: DataFrame, min_support: int) -> DataFrame:
    """The co-occurrence grid of the frequent items: every ordered pair, self-pairs included.

    The |F|^2 grid is the output itself, so its size is quadratic in the number of frequent
    items by definition. Shared transactions are found in the baskets of one item at a time
    (never by intersecting arrays), then the grid is completed with empty tidsets.
    """
    check_min_support(min_support)
    dp = distinct_pairs(pairs)
    frequent = reliable_checkpoint(dp.groupBy("item").agg(F.count(F.lit(1)).alias("support"))
                                   .where(F.col("support") >= min_support).join(dictionary, "item").select("item", "item_id"))
    fl = pairs.join(frequent, "item").select("tid", F.col("item_id").alias("item"))
    two = (frequent_k_tidsets(fl, 1, 2)
           .select(F.col("items")[0].alias("lo"), F.col("items")[1].alias("hi"), "tids"))
    one = fl.distinct().groupBy(F.col("item").alias("lo")).agg(sorted_tids().alias("tids")).select("lo", F.col("lo").alias("hi"), "tids")
    shared = two.unionByName(one)
    # Only the list of frequent items is sent to the tasks; the grid grows from it there.
    left = frequent.select(F.col("item_id").alias("left_id")).repartition(shuffle_partitions(pairs.sparkSession), "left_id")
    grid = left.crossJoin(F.broadcast(frequent.select(F.col("item_id").alias("right_id"))))
    lo = F.least("left_id", "right_id")
    hi = F.greatest("left_id", "right_id")
    out = grid.join(shared, (lo == F.col("lo")) & (hi == F.col("hi")), "left")
    return out.select(
        "left_id", "right_id",
        F.array_distinct(F.array(lo, hi)).alias("items"),
        F.coalesce(F.col("tids"), F.array().cast("array<string>")).alias("tids"),
    )
