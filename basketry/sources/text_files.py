"""Line-numbered reading of a folder of text files.

Spark splits large files into byte ranges read by different tasks, so a line number is not known
inside a task. Each line gets its position within its split from the scan order, and the counts
of the earlier splits of the same file (a table with one row per split) supply the offset.
Nothing is gathered on one machine and files of any size stay splittable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def qualified(spark: SparkSession, folder: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")


def scan_text(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Raw scan of the text files under ``folder``: (_path, _block, line), split at LF only."""
    return (spark.read
            .option("lineSep", "\n")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob)
            .text(folder)
            .select(F.col("_metadata.file_path").alias("_path"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.col("value").alias("line")))


def number_lines(scanned: DataFrame, root: str) -> DataFrame:
    """(file_name, line_no, line) from a scan with ``_path``, ``_block`` and ``line``.

    ``scanned`` must be a plain file scan (its partitions and row order are the same on every
    evaluation); ``root`` is the qualified folder that file names are made relative to.
    """
    rows = scanned.withColumn("_row", F.monotonically_increasing_id())
    splits = (rows.groupBy("_path", "_block")
              .agg(F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_lines")))
    before = F.sum("_lines").over(Window.partitionBy("_path").orderBy("_block")
                                  .rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.withColumn("_lines_before", F.coalesce(before, F.lit(0)))
    # One row per file split: never more than the list of splits that the scan itself is planned from. Sent to every
    # task, it leaves the text where it was read.
    numbered = rows.join(F.broadcast(splits.select("_path", "_block", "_first_row", "_lines_before")), ["_path", "_block"])
    rel = F.expr(f"substring(_path, {len(root) + 2})")
    return numbered.select(
        rel.alias("file_name"),
        (F.col("_lines_before") + F.col("_row") - F.col("_first_row") + 1).cast("int").alias("line_no"),
        "line",
    )


def read_text_lines(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """All lines of the files under ``folder`` (recursively) as (file_name, line_no, line).

    ``file_name`` is the path relative to ``folder``; ``line_no`` counts from 1. Lines are split
    at LF only, so a carriage return before it stays in ``line``.
    """
    return number_lines(scan_text(spark, folder, glob), qualified(spark, folder))
