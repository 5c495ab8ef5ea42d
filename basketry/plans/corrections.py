"""Jobs that correct the invoice line table: wrong product codes, and customers who want their lines erased."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.codes import normalized_code
from basketry.operators import mining, occurrences
from basketry.session import new_run_dir
from basketry.sinks.text import write_table
from basketry.sources.tables import LINE_COLUMNS, basket_lines, invoice_lines, product_catalog

MIN_SUPPORT = 400


def _name(description: F.Column) -> F.Column:
    """A description without outer spaces, with single inner spaces and in lower case; null if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(F.trim(description), " +", " ")), F.lit(""))


def match_products(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """``lines`` with ``catalog_code`` and ``matched_by`` ('code' or 'description'), both null where no product fits.

    A known code wins over any description. A name that several products share identifies none of them.
    """
    codes = catalog.where(F.col("stock_code") != "").select(F.col("stock_code").alias("_code"), F.col("stock_code").alias("_by_code")).distinct()
    names = (catalog.select(_name(F.col("description")).alias("_name"), "stock_code").where(F.col("_name").isNotNull()).distinct()
             .groupBy("_name").agg(F.min("stock_code").alias("_by_name"), F.count(F.lit(1)).alias("_n")).where("_n = 1").drop("_n"))
    keyed = lines.withColumns({"_code": normalized_code(F.col("stock_code")), "_name": _name(F.col("description"))})
    found = keyed.join(codes, "_code", "left").join(names, "_name", "left")
    matched_by = F.when(F.col("_by_code").isNotNull(), F.lit("code")).when(F.col("_by_name").isNotNull(), F.lit("description"))
    return found.select(*lines.columns, F.coalesce("_by_code", "_by_name").alias("catalog_code"), matched_by.alias("matched_by"))


def line_code_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The invoice lines that belong to a catalog product, with its code and what it was found by.

    Writes them to ``<out_dir>/lines`` and all other lines, as stored, to ``<out_dir>/unmatched``, each replacing earlier
    output, and returns the written lines.
    """
    out_dir = out_dir or new_run_dir(spark, "line-repair")
    matched = match_products(invoice_lines(spark, tables_dir).select(*LINE_COLUMNS), product_catalog(spark, tables_dir))
    write_table(matched.where(F.col("catalog_code").isNotNull()), f"{out_dir}/lines")
    write_table(matched.where(F.col("catalog_code").isNull()).select(*LINE_COLUMNS), f"{out_dir}/unmatched")
    return spark.read.parquet(f"{out_dir}/lines")


def customer_erasure(spark: SparkSession, tables_dir: str, customer_ids: Sequence[int] = (11001,), min_support: int = MIN_SUPPORT,
                     out_dir: str | None = None) -> DataFrame:
    """(items, support_before, support_after, still_frequent) of the frequent three-product sets when customers are erased.

    The job keeps these tables under ``out_dir``: ``lines`` without any line of the erased customers, ``triples`` (items,
    support) with the sets frequent among those lines, ``changes`` with the returned rows, and ``erased`` with the ids of
    each request. The ids are written first, and the other tables follow from them, so a request that was stopped or comes
    again gives the same tables, and customers erased by earlier requests stay erased.

    Only invoices with an erased line can lose a set, so only they are counted again.
    """
    out_dir = out_dir or new_run_dir(spark, "customer-erasure")
    ids = sorted({int(c) for c in customer_ids})
    asked = spark.createDataFrame([(c,) for c in ids], "customer_id long")
    request = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()[:16]
    write_table(asked, f"{out_dir}/erased/request={request}")
    erased_before = spark.read.parquet(f"{out_dir}/erased").select("customer_id").distinct().join(asked, "customer_id", "left_anti")

    # A left anti join keeps lines without a customer.
    before = invoice_lines(spark, tables_dir).select(*LINE_COLUMNS).join(erased_before, "customer_id", "left_anti").select(*LINE_COLUMNS)
    write_table(before.join(asked, "customer_id", "left_anti").select(*LINE_COLUMNS), f"{out_dir}/lines")
    staying = spark.read.parquet(f"{out_dir}/lines")

    frequent = mining.frequent_k_itemsets(basket_lines(before), min_support, 3)
    touched = basket_lines(before.join(asked, "customer_id", "left_semi")).select("tid").distinct()

    def held(lines: DataFrame, name: str) -> DataFrame:
        counted = occurrences.set_supports(basket_lines(lines).join(touched, "tid", "left_semi"), frequent, with_tids=False)
        return counted.withColumnRenamed("support", name)

    after = F.col("support") - F.col("all_lines") + F.col("staying_lines")
    changes = (frequent.join(held(before, "all_lines"), "items").join(held(staying, "staying_lines"), "items")
               .select("items", F.col("support").alias("support_before"), after.alias("support_after"), (after >= min_support).alias("still_frequent")))
    write_table(changes, f"{out_dir}/changes")
    changes = spark.read.parquet(f"{out_dir}/changes")
    write_table(changes.where("still_frequent").select("items", F.col("support_after").alias("support")), f"{out_dir}/triples")
    return changes
