"""Dense numbering and dictionary encoding.

A global ``row_number()`` without a partition runs in one task. Here the rows are range
partitioned on the ordering columns, the partitioned table is materialised once (so the sampled
range bounds cannot change between evaluations), each partition numbers its own rows, and the
running totals of the partition sizes (one row per partition) supply the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import reliable_checkpoint, shuffle_partitions


def dense_numbering(df: DataFrame, order_by: Sequence[str], id_col: str, weight_col: str | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` 1, 2, ... in ``order_by`` order (ties in any order).

    With ``weight_col`` every row takes ``weight`` consecutive numbers and ``id_col`` is the
    first of them, so the numbers of all rows together are 1..sum(weight).
    """
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    order = [F.col(c) for c in order_by]
    ranged = reliable_checkpoint(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    weight = F.lit(1).cast("long") if weight_col is None else F.col(weight_col).cast("long")
    upto = F.sum(weight).over(Window.partitionBy("_part").orderBy(*order)
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_upto", upto).withColumn("_w", weight)
    totals = ranged.groupBy("_part").agg(F.sum(weight).alias("_total"))
    # At most one row per range partition, so this window and broadcast are bounded by n.
    before = F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("_part", F.coalesce(before, F.lit(0)).cast("long").alias("_before"))
    numbered = local.join(F.broadcast(offsets), "_part")
    first = F.col("_before") + F.col("_upto") - F.col("_w") + F.lit(1)
    return numbered.withColumn(id_col, first.cast("long")).drop("_part", "_upto", "_w", "_before")


def item_dictionary(pairs: DataFrame, item: str = "item") -> DataFrame:
    """(item_id, item): every distinct item numbered 1..N in binary string order."""
    items = pairs.select(F.col(item).alias("item")).where(F.col("item").isNotNull()).distinct()
    return dense_numbering(items, ["item"], "item_id").select("item_id", "item")


def encode_items(df: DataFrame, dictionary: DataFrame, item: str = "item") -> DataFrame:
    """Add ``item_id`` to every row by its item (inner join with the dictionary)."""
    return df.join(dictionary.withColumnRenamed("item", item), item)


def occurrence_groups(pairs: DataFrame) -> DataFrame:
    """Occurrence numbering of basket lines in (tid, item) order, one row per (tid, item).

    Equal lines are first counted, so a transaction or an item with very many lines is one row
    per distinct (tid, item). Columns: tid, item, lines, first_id (ids first_id .. first_id+lines-1).
    """
    groups = pairs.groupBy("tid", "item").agg(F.count(F.lit(1)).alias("lines"))
    return dense_numbering(groups, ["tid", "item"], "first_id", weight_col="lines")


def occurrence_dictionary(pairs: DataFrame) -> DataFrame:
    """(occurrence_id, item): one id per basket line, lines ordered by tid then item."""
    groups = occurrence_groups(pairs)
    ids = F.explode(F.sequence(F.col("first_id"), F.col("first_id") + F.col("lines") - 1))
    return groups.select(ids.alias("occurrence_id"), "item")


def occurrence_baskets(pairs: DataFrame) -> DataFrame:
    """(tid, ids): the consecutive occurrence ids of each transaction's lines.

    The ids of a transaction form one range, so only its first id and line count are aggregated.
    """
    groups = occurrence_groups(pairs)
    per_tid = groups.groupBy("tid").agg(F.min("first_id").alias("_first"), F.sum("lines").alias("_lines"))
    ids = F.sequence(F.col("_first"), F.col("_first") + F.col("_lines") - 1)
    return per_tid.select("tid", ids.alias("ids"))
