"""Jobs over a folder of shop CSV export files.

The folder holds one CSV file per shop and month (``shop000/2025-03.csv``), each with a header
line. The mining jobs read only the first two fields of each data line, split at commas with
quotes as ordinary characters; the ingest job parses full RFC 4180 lines into the typed line
schema.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.layouts import basket_line, itemset_line, mapping_line
from basketry.operators import encoding, mining
from basketry.session import new_run_dir, path_exists
from basketry.sinks.text import write_text
from basketry.sources.exports import (EXPORT_GLOB, TYPED_EXPORT_COLUMNS, data_lines_of, parsed_lines,
                                      transaction_pairs)
from basketry.sources.text_files import number_lines, qualified

log = logging.getLogger(__name__)

MIN_SUPPORT = 400


def csv_transactions_scan(spark: SparkSession, folder: str) -> DataFrame:
    """(tid, item) of every data line of the export files, repeated lines kept."""
    return transaction_pairs(spark, folder)


@dataclass
class TripleMiningResult:
    triples: DataFrame   # (items, support, tids) with item ids
    dictionary: DataFrame  # (item_id, item)
    count: int           # number of result lines written


def run_triple_mining(spark: SparkSession, folder: str, result_path: str, dictionary_path: str,
                      min_support: int = MIN_SUPPORT) -> TripleMiningResult:
    """Mine the frequent triples of an export folder and write the result and dictionary texts.

    Result lines '([ids],support,[tids])' are sorted by support descending, then items; the
    dictionary lines 'id -> item' by id. Both outputs are replaced on every run, so a rerun after
    a stop rewrites identical outputs.
    """
    pairs = transaction_pairs(spark, folder)
    dictionary = encoding.item_dictionary(pairs)
    encoded = pairs.distinct().join(dictionary, "item").select("tid", F.col("item_id").alias("item"))
    supports, rows = mining.frequent_k_occurrences(encoded, min_support, 3)
    triples = mining.with_tidsets(supports, rows).select("items", "support", "tids")
    write_text(triples, result_path, itemset_line(F.col("items"), F.col("support"), F.col("tids")).alias("value"),
               [F.desc("support"), F.asc("items")])
    write_text(dictionary, dictionary_path, mapping_line(F.col("item_id"), F.col("item")).alias("value"),
               [F.col("item_id")])
    count = spark.read.text(result_path).count()
    log.info("frequent item sets found: %d", count)
    return TripleMiningResult(triples, spark.read.text(dictionary_path), count)


def export_triple_mining(spark: SparkSession, folder: str, out_dir: str | None = None,
                         min_support: int = MIN_SUPPORT) -> DataFrame:
    """(items, support, tids) of the frequent triples of an export folder; writes the texts under ``out_dir``."""
    out_dir = out_dir or new_run_dir(spark, "export-triples")
    return run_triple_mining(spark, folder, f"{out_dir}/result", f"{out_dir}/mapping", min_support).triples


def export_basket_mapping(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """(tid, ids): occurrence ids of each invoice's lines; writes the id-to-item and basket texts."""
    out_dir = out_dir or new_run_dir(spark, "export-baskets")
    pairs = transaction_pairs(spark, folder)
    groups = encoding.occurrence_groups(pairs)
    ids = F.explode(F.sequence(F.col("first_id"), F.col("first_id") + F.col("lines") - 1))
    occ = groups.select(ids.alias("occurrence_id"), "item")
    write_text(occ, f"{out_dir}/mapping", mapping_line(F.col("occurrence_id"), F.col("item")).alias("value"),
               [F.col("occurrence_id")])
    per_tid = groups.groupBy("tid").agg(F.min("first_id").alias("_first"), F.sum("lines").alias("_lines"))
    baskets = per_tid.select("tid", F.sequence(F.col("_first"), F.col("_first") + F.col("_lines") - 1).alias("ids"))
    write_text(baskets, f"{out_dir}/baskets", basket_line(F.col("tid"), F.col("ids")).alias("value"))
    return baskets


def export_lines_ingest(spark: SparkSession, folder: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Load an export folder into the typed line table, once per file across restarts.

    A Structured Streaming file source tracks which files were processed in its checkpoint, so a
    restarted or repeated run loads only new files. Each micro-batch numbers its files' lines,
    writes the valid ones to ``<out_dir>/lines`` and the invalid ones with a reason to
    ``<out_dir>/quarantine``; a batch replayed after a failure replaces its own partition.
    Returns the typed line table.
    """
    out_dir = out_dir or new_run_dir(spark, "export-ingest")
    root = qualified(spark, folder)
    reader = (spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", EXPORT_GLOB))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.text(folder).select(F.col("_metadata.file_path").alias("_path"),
                                        F.col("_metadata.file_block_start").alias("_block"),
                                        F.col("value").alias("line"))

    def load(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_lines(data_lines_of(number_lines(batch, root))).persist()
        _write_batch(parsed.where(F.col("reason").isNull()).select(*TYPED_EXPORT_COLUMNS), f"{out_dir}/lines", batch_id)
        _write_batch(parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"),
                     f"{out_dir}/quarantine", batch_id)
        parsed.unpersist()

    query = (stream.writeStream.foreachBatch(load)
             .option("checkpointLocation", f"{out_dir}/_checkpoints/ingest")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    schema = parsed_lines(spark.createDataFrame([], "file_name string, line_no int, line string")).select(*TYPED_EXPORT_COLUMNS).schema
    if not path_exists(spark, f"{out_dir}/lines"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_dir}/lines")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))
