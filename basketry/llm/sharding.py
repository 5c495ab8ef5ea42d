"""Sharding of records by weighted rendezvous hashing.

Every shard draws a score for a record from the hash of the record's key and the shard's number, and
the highest score takes the record. A shard's chance follows its weight. As no score depends on the
other shards, one more shard only takes records into itself, and one shard less only gives its own away.

Nulls are keys like others; equal keys go to one shard. A null text has no bytes. The plan has no
Python and shuffles only keys, sizes and checksums, never the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 40
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16
#: Parts in which the records of a shard are numbered, each by a task of its own.
NUMBERING_PARTS = 64


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that takes ``key``, of ``len(weights)`` shards; a shard of weight 0 takes nothing."""
    def score(shard: int, weight: float) -> Column:
        # The hash as a uniform number above 0 and below 1; -weight / ln(u) is greatest with a chance of weight / sum.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / F.lit(float(1 << 53))
        return F.struct((F.lit(-float(weight)) / F.ln(uniform)).alias("score"), F.lit(shard).alias("shard"))

    drawn = [score(i, w) for i, w in enumerate(weights) if w > 0]
    return (F.greatest(*drawn) if len(drawn) > 1 else drawn[0])["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """``records`` with the columns shard and slot, the record's number in its shard from 0 without gaps.

    Records of a shard are numbered in parts by their key's hash; the sizes of the parts before it,
    at most ``NUMBERING_PARTS`` a shard, give each part its first number.
    """
    part = F.pmod(F.xxhash64(F.col(key), F.lit("part")), F.lit(NUMBERING_PARTS))
    placed = records.withColumn("shard", rendezvous_shard(F.col(key), weights)).withColumn("_part", part)
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = placed.groupBy("shard", "_part").count().select(
        "shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    number = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(key))
    numbered = placed.withColumn("_number", number).join(F.broadcast(firsts), ["shard", "_part"])
    return numbered.withColumn("slot", F.col("_first") + F.col("_number") - 1).select(*records.columns, "shard", "slot")


def write_shards(docs: DataFrame, path: str, weights: Sequence[float] = (1.0,) * SHARDS) -> None:
    """Write ``docs`` with all their columns to ``path``, one folder per shard."""
    docs.withColumn("shard", rendezvous_shard(F.col("doc_id"), weights)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document, and the shard that it would have with one shard more."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    data = F.coalesce("text", F.lit("")).cast("binary")
    records = docs.select("doc_id", (F.octet_length(data) + RECORD_BYTES).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    sharded = assign_shards(records, "doc_id", [1.0] * SHARDS)
    grown = rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), F.col("shard").cast("int"),
                          F.col("slot").cast("long"), grown.cast("int").alias("grown_shard"))
