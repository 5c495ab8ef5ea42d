"""Data checks on invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.codes import normalized_code


def unknown_stock_codes(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Codes on lines that the catalog lacks, with line and invoice counts.

    A null code is one value. ``matches_after_cleanup`` tells whether trimming outer spaces and
    upper-casing would find the code in the catalog.
    """
    per_code = (lines.groupBy("stock_code")
                .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("invoice_no").alias("invoices")))
    codes = catalog.select("stock_code").distinct()
    unknown = per_code.join(codes, per_code["stock_code"].eqNullSafe(codes["stock_code"]), "left_anti")
    cleaned = unknown.withColumn("_clean", normalized_code(F.col("stock_code")))
    known = codes.select(F.col("stock_code").alias("_clean"), F.lit(True).alias("_hit"))
    out = cleaned.join(known, "_clean", "left")
    return out.select("stock_code", F.col("lines").cast("long"), F.col("invoices").cast("long"),
                      F.coalesce("_hit", F.lit(False)).alias("matches_after_cleanup"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Every distinct row value that occurs at least twice, with its number of copies.

    Grouping treats nulls as equal, and the per-task partial counts mean a value repeated very
    many times is combined before the shuffle.
    """
    cols = df.columns
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2).select(*cols, F.col("copies").cast("long")))
