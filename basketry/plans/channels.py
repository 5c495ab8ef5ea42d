"""Mining over every sales channel at once: the line table, CSV export files and the till feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import mining
from basketry.sources.exports import typed_lines
from basketry.sources.tables import invoice_lines, till_feed
from basketry.sources.till_feed import current_lines

MIN_SUPPORT = 400


def channel_lines(spark: SparkSession, tables_dir: str, export_folder: str) -> DataFrame:
    """(channel, invoice_no, stock_code) of all channels: invoice lines, valid export lines and
    current feed lines (latest usable message per key, voids removed)."""
    parts = [
        invoice_lines(spark, tables_dir).select(F.lit("lines").alias("channel"), "invoice_no", "stock_code"),
        typed_lines(spark, export_folder).select(F.lit("exports").alias("channel"), "invoice_no", "stock_code"),
        current_lines(till_feed(spark, tables_dir)).select(F.lit("feed").alias("channel"), "invoice_no", "stock_code"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def all_channel_triples(spark: SparkSession, tables_dir: str, export_folder: str,
                        min_support: int = MIN_SUPPORT) -> DataFrame:
    """(items, support) of frequent triples with transactions kept apart per channel."""
    lines = channel_lines(spark, tables_dir, export_folder)
    pairs = (lines.where(F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull())
             .select(F.concat("channel", F.lit(":"), "invoice_no").alias("tid"), F.col("stock_code").alias("item")))
    return mining.frequent_k_itemsets(pairs, min_support, 3)
