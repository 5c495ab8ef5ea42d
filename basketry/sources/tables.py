"""Readers for the retail tables and the basket-line view of invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INVOICE_LINE_SCHEMA = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.TimestampType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
])

LINE_COLUMNS = [f.name for f in INVOICE_LINE_SCHEMA.fields]

# Schema of a basket line: transaction id and item, both text as stored.
BASKET_LINE_SCHEMA = T.StructType([
    T.StructField("tid", T.StringType()),
    T.StructField("item", T.StringType()),
])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines")


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_catalog")


def till_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "till_feed")


def export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_files")


def basket_lines(lines: DataFrame, tid: str = "invoice_no", item: str = "stock_code") -> DataFrame:
    """Project invoice lines to (tid, item) text pairs.

    Rows with a null transaction or item are left out; everything else is kept exactly as
    stored (no trimming, case kept, the empty string is an item) and repeated rows stay.
    """
    return (lines
            .where(F.col(tid).isNotNull() & F.col(item).isNotNull())
            .select(F.col(tid).cast("string").alias("tid"), F.col(item).cast("string").alias("item")))
