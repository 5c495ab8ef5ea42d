"""Choosing items that together reach as many transactions as possible.

The best choice of k items cannot be found quickly, so items are picked one after another, each time the one that adds
the most new transactions. That reaches at least 63 per cent of what the best choice does.

A pick needs one count over the transactions not yet reached. They are kept as one row each with the array of their
items, so leaving out those that hold a pick is a filter, without a join or a shuffle of rows: only counts per item move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.tidsets import distinct_pairs
from basketry.session import materialize, remove_table


def widest_reach(pairs: DataFrame, k: int) -> DataFrame:
    """(pick, item, new_transactions, reached_share) of at most ``k`` picks; fewer when every transaction is reached.

    Of items that add equally many transactions, the smallest is picked.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = pairs.sparkSession
    left, path = materialize(distinct_pairs(pairs).groupBy("tid").agg(F.collect_list("item").alias("items")))
    total = written = remaining = left.count()
    picks: list[tuple[int, str, int, float]] = []
    while remaining and len(picks) < k:
        counts = left.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
        best = counts.orderBy(F.desc("n"), "item").first()
        remaining -= best["n"]
        picks.append((len(picks) + 1, best["item"], best["n"], (total - remaining) / total))
        left = left.where(~F.array_contains("items", best["item"]))
        if remaining < written / 2:  # the next counts read only what is left
            smaller, smaller_path = materialize(left)
            remove_table(spark, path)
            left, path, written = smaller, smaller_path, remaining
    remove_table(spark, path)
    item = pairs.schema["item"].dataType.simpleString()
    return spark.createDataFrame(picks, f"pick long, item {item}, new_transactions long, reached_share double")
