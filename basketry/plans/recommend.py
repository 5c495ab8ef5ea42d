"""Rules learned on earlier invoices, applied to later ones.

Lines before ``cut`` (UTC) train the rules; lines at or after it are the baskets to score.
Training mines the frequent sets of 2..max_size items, keeps the rules (Z minus y) -> y whose
confidence reaches ``min_confidence`` and writes them as a table that scoring reads back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators import mining, rules, tidsets
from basketry.session import new_run_dir
from basketry.sinks.text import write_table
from basketry.sources.tables import basket_lines, invoice_lines

MIN_SUPPORT = 400
MIN_CONFIDENCE = 0.5
MAX_SIZE = 3
TOP = 5
# First instant of the scored period unless a caller gives another: the last quarter of 2025.
DEFAULT_CUT = "2025-10-01T00:00:00+00:00"


def _instant(cut: str | dt.datetime):
    value = dt.datetime.fromisoformat(cut) if isinstance(cut, str) else cut
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def split_at(spark: SparkSession, tables_dir: str, cut: str | dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(training pairs, test pairs) of basket lines before and from ``cut``."""
    lines = invoice_lines(spark, tables_dir)
    at = _instant(cut)
    train = basket_lines(lines.where(F.col("invoice_date") < at))
    test = basket_lines(lines.where(F.col("invoice_date") >= at))
    return train, test


def train_rules(train: DataFrame, min_support: int, max_size: int, min_confidence: float) -> DataFrame:
    """(antecedent, consequent, support, confidence) from sets of 2..max_size items."""
    sets = mining.frequent_itemsets(train, min_support, 1, max_size)
    return rules.single_rules(sets, min_confidence).select("antecedent", "consequent", "support", "confidence")


def _trained(spark: SparkSession, train: DataFrame, min_support: int, max_size: int, min_confidence: float,
             rules_path: str | None) -> DataFrame:
    path = rules_path or new_run_dir(spark, "rules")
    write_table(train_rules(train, min_support, max_size, min_confidence), path)
    return spark.read.parquet(path)


def rule_recommendations(spark: SparkSession, tables_dir: str, cut: str | dt.datetime = DEFAULT_CUT,
                         min_support: int = MIN_SUPPORT, max_size: int = MAX_SIZE,
                         min_confidence: float = MIN_CONFIDENCE, rules_path: str | None = None) -> DataFrame:
    """(tid, item, score): products recommended for each later invoice, scored by best confidence."""
    train, test = split_at(spark, tables_dir, cut)
    kept = _trained(spark, train, min_support, max_size, min_confidence, rules_path)
    return rules.recommendations(kept, test).select("tid", "item", "score")


def _best(candidates: DataFrame, top: int) -> DataFrame:
    """The ``top`` candidates of each transaction with their ``rank`` by score, ties by item.

    Candidates of one basket are bounded by the number of rule consequents.
    """
    order = Window.partitionBy("tid").orderBy(F.desc("score"), F.asc("item"))
    return candidates.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)


def rule_recommendations_top_k(spark: SparkSession, tables_dir: str, cut: str | dt.datetime = DEFAULT_CUT,
                               min_support: int = MIN_SUPPORT, max_size: int = MAX_SIZE,
                               min_confidence: float = MIN_CONFIDENCE, k: int = TOP,
                               rules_path: str | None = None) -> DataFrame:
    """(tid, rank, item, score): the ``k`` best products recommended for each later invoice."""
    found = rule_recommendations(spark, tables_dir, cut, min_support, max_size, min_confidence, rules_path)
    return _best(found, k).select("tid", "rank", "item", "score")


def holdout_rule_evaluation(spark: SparkSession, tables_dir: str, cut: str | dt.datetime = DEFAULT_CUT,
                            min_support: int = MIN_SUPPORT, max_size: int = MAX_SIZE,
                            min_confidence: float = MIN_CONFIDENCE, top: int = TOP,
                            rules_path: str | None = None) -> DataFrame:
    """(evaluated, hits, hit_rate): how often the greatest item of a later basket, hidden, is among
    the first ``top`` recommendations for the rest of it."""
    train, test = split_at(spark, tables_dir, cut)
    kept = _trained(spark, train, min_support, max_size, min_confidence, rules_path)
    basket = tidsets.distinct_pairs(test)
    per_tid = basket.groupBy("tid").agg(F.count(F.lit(1)).alias("_n"), F.max("item").alias("hidden"))
    evaluated = per_tid.where(F.col("_n") >= 2).select("tid", "hidden")
    visible = (basket.join(evaluated, "tid").where(F.col("item") != F.col("hidden")).select("tid", "item"))
    cands = rules.recommendations(kept, visible)
    hits = (_best(cands, top).join(evaluated, "tid")
            .where(F.col("item") == F.col("hidden")).select("tid").distinct())
    flagged = evaluated.join(hits.withColumn("_hit", F.lit(1)), "tid", "left")
    out = flagged.agg(F.count(F.lit(1)).alias("evaluated"), F.coalesce(F.sum("_hit"), F.lit(0)).alias("hits"))
    return out.select(F.col("evaluated").cast("long"), F.col("hits").cast("long"),
                      F.when(F.col("evaluated") > 0, F.col("hits") / F.col("evaluated")).otherwise(F.lit(0.0))
                      .alias("hit_rate"))
