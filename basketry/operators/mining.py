"""Level-wise frequent itemset mining on (tid, item) rows.

Each level keeps one row per (transaction, frequent itemset) instead of one tid array per itemset.
Level k+1 joins those rows on tid with the transaction's frequent items that sort after the set's
last item, drops candidates that have an infrequent k-subset of the two kinds checked below, and
counts. Only the rows of sets that reach the threshold are written, and only for a next level or a
caller that wants the transactions; the last level of a mining job just counts. Work therefore
follows the combinations that occur, never the square of the item count, and tidsets, when
wanted, are collected only for the survivors.

Skew: counts are partial aggregations, so a product on most transactions is combined map-side
before any shuffle. Lines are deduplicated per (tid, item) before the tid join, so an invoice with
very many lines contributes one row per distinct item. A transaction with more than
``split_items`` frequent items is split over several join tasks: its set rows are hashed into
ceil(n / split_items) parts and its item list is copied to every part, so no task extends more
than about ``split_items`` rows of one transaction. Adaptive execution splits any remaining
oversized join partition.

Segments (a country, a month, a channel) are extra key columns: every count, join and semi-join
carries them, so all segments are mined in the same jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.prefix_mining import mine
from basketry.session import materialize, reliable_checkpoint, remove_table

# Frequent items of one transaction handled by one join task.
SPLIT_ITEMS = 1024


def check_min_support(min_support: int) -> None:
    if int(min_support) < 1:
        raise ValueError(f"min_support must be at least 1, got {min_support}")


def transactions(rows: DataFrame, by: list[str]) -> DataFrame:
    """(by..., support): how many transactions hold each set; ``rows`` has one row per set and transaction."""
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("support"))


def repeating_owners(rows: DataFrame, by: list[str]) -> DataFrame:
    """(by..., support): how many owners hold each set in two or more of their transactions.

    ``tid`` is a struct with the field ``owner``.
    """
    per_owner = rows.groupBy(*by, F.col("tid.owner").alias("_owner")).agg(F.count(F.lit(1)).alias("_n"))
    return transactions(per_owner.where(F.col("_n") >= 2), by)


@dataclass
class Level:
    """Result of one mining level."""

    size: int
    supports: DataFrame  # (segments..., items, support) of the frequent sets of this size
    rows: DataFrame      # (segments..., tid, _parts, items, last) one row per transaction holding such a set


class LevelwiseMiner:
    """Frequent itemsets of (segments..., tid, item) rows at an absolute, inclusive threshold.

    ``support_of`` counts the rows of each set; no set may count more than one of its subsets. Sets that hold one of
    the ascending pairs ``items`` of ``apart`` are left out.
    """

    def __init__(self, pairs: DataFrame, min_support: int, segments: Sequence[str] = (),
                 tid: str = "tid", item: str = "item", split_items: int = SPLIT_ITEMS,
                 support_of: Callable[[DataFrame, list[str]], DataFrame] = transactions, apart: DataFrame | None = None):
        check_min_support(min_support)
        if split_items < 1:
            raise ValueError("split_items must be at least 1")
        self.min_support = int(min_support)
        self.split_items = int(split_items)
        self._support_of = support_of
        self._apart = apart
        self._tables: list[str] = []
        self._cached: list[DataFrame] = []
        self.keys = list(segments)
        cols = [F.col(c) for c in self.keys] + [F.col(tid).alias("tid"), F.col(item).alias("item")]
        self.pairs = (pairs.select(*cols)
                      .where(F.col("tid").isNotNull() & F.col("item").isNotNull())
                      .distinct())

    def _keep(self, df: DataFrame) -> DataFrame:
        """Cache a table whose plan has a bounded size (the supports of level 1)."""
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._cached.append(df)
        return df

    def _write(self, df: DataFrame) -> DataFrame:
        """Write a level's supports or rows once as a table under the checkpoint folder.

        Later levels read the files, so every plan stays flat: cached tables print their whole
        cached plan, and nesting them level after level grows the plan text about tenfold per
        level. A lost executor costs no recomputation either.
        """
        table, path = materialize(df)
        self._tables.append(path)
        return table

    def release(self) -> None:
        """Drop the caches and delete the tables this miner wrote; results built from them must
        be written first."""
        for df in self._cached:
            df.unpersist()
        self._cached.clear()
        for path in self._tables:
            remove_table(self.pairs.sparkSession, path)
        self._tables.clear()

    def levels(self, max_size: int | None = None) -> Iterator[Level]:
        """Yield the levels 1, 2, ... until no set is frequent or ``max_size`` is reached."""
        keys, ms = self.keys, self.min_support
        supports1 = self._keep(self._support_of(self.pairs, [*keys, "item"]).where(F.col("support") >= ms))
        if supports1.isEmpty():
            return
        kept = self.pairs.join(supports1.select(*keys, "item"), [*keys, "item"], "left_semi")
        # Number of join parts of each transaction, from its count of frequent items.
        parts = (kept.groupBy(*keys, "tid").agg(F.count(F.lit(1)).alias("_n"))
                 .select(*keys, "tid", F.ceil(F.col("_n") / F.lit(self.split_items)).cast("int").alias("_parts")))
        frequent_pairs = self._write(kept.join(parts, [*keys, "tid"]))
        rows = frequent_pairs.select(*keys, "tid", "_parts", F.array("item").alias("items"), F.col("item").alias("last"))
        yield Level(1, supports1.select(*keys, F.array("item").alias("items"), "support"), rows)

        nxt = frequent_pairs.select(*keys, "tid", F.col("item").alias("next"),
                                    F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
        size = 1
        while max_size is None or size < max_size:
            size += 1
            if size >= 3:
                rows = self._write(rows)
            left = rows.withColumn("_part", F.pmod(F.xxhash64("items"), F.col("_parts")).cast("int"))
            cand = left.join(nxt, [*keys, "tid", "_part"]).where(F.col("next") > F.col("last"))
            if size >= 3:
                if size == 3:
                    pair_sets = supports.select(*keys, "items")
                # Apriori pruning: {last, next} and (items without last) + {next} must be frequent.
                for subset, known in ((F.array("last", "next"), pair_sets),
                                      (F.concat(F.slice("items", 1, size - 2), F.array("next")), supports)):
                    cand = cand.withColumn("_sub", subset).join(
                        known.select(*keys, F.col("items").alias("_sub")), [*keys, "_sub"], "left_semi")
            cand = cand.select(*keys, "tid", "_parts", F.concat("items", F.array("next")).alias("items"),
                               F.col("next").alias("last"))
            if size == 2 and self._apart is not None:  # larger sets grow from the pairs that remain
                cand = cand.join(self._apart, "items", "left_anti")
            supports = self._write(self._support_of(cand, [*keys, "items"]).where(F.col("support") >= ms))
            if supports.isEmpty():
                return
            rows = cand.join(supports.select(*keys, "items"), [*keys, "items"], "left_semi")
            yield Level(size, supports, rows)


def frequent_itemsets(pairs: DataFrame, min_support: int, min_size: int = 1, max_size: int | None = None,
                      segments: Sequence[str] = (), support_of: Callable[[DataFrame, list[str]], DataFrame] = transactions,
                      apart: DataFrame | None = None) -> DataFrame:
    """(segments..., items, support) for every frequent set with min_size <= size <= max_size.

    ``items`` is ascending (binary order for text items, numeric for ids).
    """
    if min_size < 1 or (max_size is not None and max_size < min_size):
        raise ValueError("need 1 <= min_size <= max_size")
    check_min_support(min_support)
    if support_of is transactions:
        return mine(pairs, int(min_support), min_size, max_size, segments, apart=apart)
    miner = LevelwiseMiner(pairs, min_support, segments, support_of=support_of, apart=apart)
    keys = list(segments)
    parts = [lvl.supports.select(*keys, "items", F.col("support").cast("long"))
             for lvl in miner.levels(max_size) if lvl.size >= min_size]
    if not parts:
        miner.release()
        return _empty_sets(pairs, keys)
    # Written once to the reliable checkpoint folder, so the level caches can be dropped.
    result = reliable_checkpoint(_union_or_empty(parts, pairs, keys))
    miner.release()
    return result


def frequent_k_itemsets(pairs: DataFrame, min_support: int, k: int, segments: Sequence[str] = ()) -> DataFrame:
    """(segments..., items, support) of the frequent sets of exactly ``k`` items."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return frequent_itemsets(pairs, min_support, k, k, segments)


def frequent_k_occurrences(pairs: DataFrame, min_support: int, k: int, segments: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(supports, rows) of the frequent sets of exactly ``k`` items.

    ``rows`` holds one row per (segments..., tid, items) for those sets: the row form of their
    tidsets, whose count per set equals its support.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    check_min_support(min_support)
    keys = list(segments)
    if k == 1:
        supports = mine(pairs, int(min_support), 1, 1, segments)
        rows = pairs.where("tid IS NOT NULL AND item IS NOT NULL").select(*keys, "tid", F.array("item").alias("items")).distinct()
        return supports, rows.join(supports.select(*keys, "items"), [*keys, "items"], "left_semi").select(*keys, "tid", "items")
    found = mine(pairs, int(min_support), k, k, segments, with_tids=True)
    return found.select(*keys, "items", "support").distinct(), found.select(*keys, F.explode("tids").alias("tid"), "items")


def frequent_k_tidsets(pairs: DataFrame, min_support: int, k: int) -> DataFrame:
    """(items, support, tids) of the frequent sets of two or more items, exactly ``k``; ``tids`` in ascending binary order.

    A transaction number moves once on its way from the mining task to its set, without the names of the items.
    """
    check_min_support(min_support)
    found = mine(pairs, int(min_support), k, k, with_tids=True)
    return found.groupBy("items", "support").agg(F.sort_array(F.flatten(F.collect_list("tids"))).alias("tids"))


def with_tidsets(supports: DataFrame, rows: DataFrame, segments: Sequence[str] = ()) -> DataFrame:
    """Add ``tids`` (ascending binary order) to frequent sets from their occurrence rows."""
    keys = list(segments)
    tids = rows.groupBy(*keys, "items").agg(F.sort_array(F.collect_list("tid")).alias("tids"))
    return supports.join(tids, [*keys, "items"])


def _empty_sets(pairs: DataFrame, keys: list[str]) -> DataFrame:
    item_type = pairs.schema["item"].dataType
    return pairs.select(*keys, F.array(F.col("item")).alias("items"),
                        F.lit(0).cast("long").alias("support")).limit(0).select(
        *keys, F.col("items").cast(f"array<{item_type.simpleString()}>").alias("items"), "support")


def _union_or_empty(parts: list[DataFrame], pairs: DataFrame, keys: list[str]) -> DataFrame:
    if not parts:
        return _empty_sets(pairs, keys)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """(rank, items, support) of the k pairs with the highest support over the whole input.

    Ties go by first then second item ascending. Instead of counting every pair, the pairs at or
    above a threshold are mined with pruning; the threshold starts at the k-th largest item
    support and drops until at least k pairs reach it (or it is 1, when every pair is counted).
    Every pair ranked in the top k then has a support at or above the final threshold, so the
    result is exact.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    dp = pairs.select("tid", "item").where(F.col("tid").isNotNull() & F.col("item").isNotNull()).distinct()
    dp = dp.persist(StorageLevel.MEMORY_AND_DISK)
    item_supports = dp.groupBy("item").agg(F.count(F.lit(1)).alias("support"))
    top_items = item_supports.orderBy(F.desc("support")).limit(k).agg(F.min("support")).first()[0]
    threshold = max(1, int(top_items or 1))
    while True:
        found = frequent_k_itemsets(dp, threshold, 2)
        if threshold == 1 or found.count() >= k:
            break
        threshold = max(1, threshold // 4)
    order = [F.desc("support"), F.element_at("items", 1), F.element_at("items", 2)]
    # At most k rows, so this window runs on a bounded table.
    best = found.orderBy(*order).limit(k)
    ranked = reliable_checkpoint(best.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                                             "items", F.col("support").cast("long")))
    dp.unpersist()
    return ranked


def co_occurring_pairs(pairs: DataFrame, split_items: int = SPLIT_ITEMS) -> DataFrame:
    """(tid, first, second) for every two distinct items of a transaction, first < second.

    ``pairs`` holds distinct (tid, item) rows. A transaction with more than ``split_items`` items
    is split over several join tasks as in the level-wise miner.
    """
    parts = (pairs.groupBy("tid").agg(F.count(F.lit(1)).alias("_n"))
             .select("tid", F.ceil(F.col("_n") / F.lit(int(split_items))).cast("int").alias("_parts")))
    sized = pairs.join(parts, "tid")
    left = sized.select("tid", F.col("item").alias("first"),
                        F.pmod(F.xxhash64("item"), F.col("_parts")).cast("int").alias("_part"))
    right = sized.select("tid", F.col("item").alias("second"),
                         F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    return (left.join(right, ["tid", "_part"]).where(F.col("first") < F.col("second"))
            .select("tid", "first", "second"))
