"""Exact deduplication with a Golomb-coded exchange of fingerprints.

Most documents of a corpus are unique, so their keys need not travel. The documents are read once:

1. Every task hashes its texts in blocks. The hash space is cut into ranges, each with an owner; a
   block sends each owner the sorted short fingerprints of its range as Golomb-coded differences.
2. An owner decodes what it received and returns one bit per fingerprint: seen more than once, or not.
3. Blocks mark the documents whose bit is set. Only these suspects are shuffled, and they are verified
   by the SHA-256 digest and length of all their bytes before they count as equal.

A group of copies is counted by partial aggregation, so it may hold any share of the rows. The join
of the marks is an ordinary one: Spark broadcasts them (one bit per document) while they are small.

Texts are equal when identical after lower-casing A-Z only; null counts as the empty text. Of equal
texts the row with the largest doc_id stays (a null doc_id comes last; of repeated rows, one stays).
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import materialize, shuffle_partitions

#: Bits of a fingerprint; more bits give fewer false suspects and longer codes.
FINGERPRINT_BITS = 40
#: Most documents of one block, so that a task holds a bounded number of digests.
BLOCK_ROWS = 1 << 17

_SENT = "block long, owner int, rank int, doc_id long, digest binary, n_bytes long, codes binary, n_codes int"


def golomb_encode(values: np.ndarray, span: int) -> bytes:
    """Code sorted integers below ``span`` as Golomb-Rice differences: quotients in unary, then remainders."""
    if not len(values):
        return b""
    gaps = np.diff(values.astype(np.int64), prepend=0)
    k = _remainder_bits(len(values), span)
    ends = np.cumsum((gaps >> k) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, dtype=np.uint8)
    unary[ends] = 1
    remainders = ((gaps[:, None] >> np.arange(k)) & 1).astype(np.uint8)
    quotients = np.packbits(unary).tobytes()
    return len(quotients).to_bytes(4, "little") + quotients + np.packbits(remainders).tobytes()


def golomb_decode(codes: bytes, n: int, span: int) -> np.ndarray:
    """The ``n`` integers that ``golomb_encode`` coded."""
    if not n:
        return np.zeros(0, dtype=np.int64)
    k, size = _remainder_bits(n, span), int.from_bytes(codes[:4], "little")
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(codes, np.uint8, size, 4)))[:n]
    bits = np.unpackbits(np.frombuffer(codes, np.uint8, offset=4 + size), count=n * k) if k else np.zeros(0, np.uint8)
    remainders = bits.reshape(n, k).astype(np.int64) @ (1 << np.arange(k, dtype=np.int64))
    return np.cumsum(((np.diff(ends, prepend=-1) - 1) << k) + remainders)


def _remainder_bits(n: int, span: int) -> int:
    return max(0, int(np.log2(max(1.0, 0.69 * span / n))))


def _send_blocks(batches: Iterator[pa.RecordBatch], owners: int) -> Iterator[pa.RecordBatch]:
    """Rows of the documents, and for each block and owner one row of codes."""
    task, count, ids, digests, sizes = TaskContext.get().partitionId(), 0, [], [], []
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            data = (text.as_py() or b"").lower()
            ids.append(doc_id)
            digests.append(hashlib.sha256(data).digest())
            sizes.append(len(data))
        if len(ids) >= BLOCK_ROWS:
            yield from _block(task << 32 | count, ids, digests, sizes, owners)
            count, ids, digests, sizes = count + 1, [], [], []
    if ids:
        yield from _block(task << 32 | count, ids, digests, sizes, owners)


def _block(block: int, ids: list, digests: list[bytes], sizes: list[int], owners: int) -> Iterator[pa.RecordBatch]:
    span = -(-(1 << FINGERPRINT_BITS) // owners)
    heads = np.frombuffer(b"".join(d[:8] for d in digests), dtype=">u8") >> np.uint64(64 - FINGERPRINT_BITS)
    heads = heads.astype(np.int64)
    order = np.argsort(heads, kind="stable")
    owner, low = heads[order] // span, heads[order] % span
    starts = np.searchsorted(owner, np.arange(owners + 1))
    n = len(ids)
    schema = pa.schema([("block", pa.int64()), ("owner", pa.int32()), ("rank", pa.int32()), ("doc_id", pa.int64()),
                        ("digest", pa.binary()), ("n_bytes", pa.int64()), ("codes", pa.binary()), ("n_codes", pa.int32())])
    yield pa.record_batch([
        pa.array(np.full(n, block)), pa.array(owner.astype(np.int32)), pa.array((np.arange(n) - starts[owner]).astype(np.int32)),
        pa.array([ids[i] for i in order], pa.int64()), pa.array([digests[i] for i in order], pa.binary()),
        pa.array([sizes[i] for i in order], pa.int64()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.int32())], schema=schema)
    own = np.flatnonzero(np.diff(starts))
    yield pa.record_batch([
        pa.array(np.full(len(own), block)), pa.array(own.astype(np.int32)), pa.nulls(len(own), pa.int32()),
        pa.nulls(len(own), pa.int64()), pa.nulls(len(own), pa.binary()), pa.nulls(len(own), pa.int64()),
        pa.array([golomb_encode(low[starts[o]:starts[o + 1]], span) for o in own], pa.binary()),
        pa.array(np.diff(starts)[own].astype(np.int32))], schema=schema)


def _answer(owner_rows: pa.Table, owners: int) -> pa.Table:
    """One owner's answer: for each block, the bits of the fingerprints that it has met more than once."""
    span = -(-(1 << FINGERPRINT_BITS) // owners)
    counts = owner_rows.column("n_codes").to_pylist()
    values = np.concatenate([golomb_decode(c, n, span) for c, n in
                             zip(owner_rows.column("codes").to_pylist(), counts, strict=True)])
    order = np.argsort(values, kind="stable")
    equal = np.diff(values[order]) == 0
    repeated = np.zeros(len(values), dtype=np.uint8)
    repeated[order[1:][equal]] = repeated[order[:-1][equal]] = 1
    ends = np.cumsum(counts)
    bits = [np.packbits(repeated[e - n:e]).tobytes() for e, n in zip(ends, counts, strict=True)]
    return pa.table({"block": owner_rows.column("block"), "owner": owner_rows.column("owner"), "marks": pa.array(bits, pa.binary())})


def mark_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): which row of its group of equal texts stays.

    Columns: doc_id, keep_id (doc_id of the row that stays), group_size, kept, text_sha256 (lowercase
    hex of the normalised text in UTF-8).
    """
    owners = min(4096, max(1, shuffle_partitions(docs.sparkSession)))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    sent, _ = materialize(texts.mapInArrow(lambda batches: _send_blocks(batches, owners), _SENT))
    marks, _ = materialize(sent.where("codes IS NOT NULL").select("block", "owner", "codes", "n_codes").groupBy("owner")
                           .applyInArrow(lambda rows: _answer(rows, owners), "block long, owner int, marks binary"))

    rows = sent.where("codes IS NULL").select("block", "owner", "rank", "doc_id", "digest", "n_bytes")
    byte = F.conv(F.hex(F.expr("substring(marks, cast(rank div 8 as int) + 1, 1)")), 16, 10).cast("int")
    repeated = F.expr("(seen >> (7 - rank % 8)) & 1 = 1")
    marked = rows.join(marks, ["block", "owner"]).withColumn("seen", byte).withColumn("suspect", repeated)
    place = F.struct("doc_id", "block", "owner", "rank").alias("place")
    alone = marked.where("NOT suspect").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                               F.lit(True).alias("kept"), "digest")
    suspects = marked.where("suspect").select("doc_id", place, "digest", "n_bytes")
    groups = suspects.groupBy("digest", "n_bytes").agg(F.max("place").alias("stays"), F.count(F.lit(1)).alias("group_size"))
    copies = suspects.join(groups, ["digest", "n_bytes"]).select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size", (F.col("place") == F.col("stays")).alias("kept"), "digest")
    return alone.unionByName(copies).select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were.

    Only the ids of copies are joined to the documents, so texts stay where they lie while those ids are few. Where rows
    with one doc_id partly stay, as repeated rows do, these rows alone are compared by their texts.
    """
    marks, _ = materialize(mark_copies(docs).select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("sha"), "kept"))
    ids, _ = materialize(marks.groupBy("id").agg(F.max("kept").alias("partly"), F.min("kept").alias("whole")).where("NOT whole").select("id", "partly"))
    own = docs["doc_id"].cast("long")
    single = docs.join(ids.select("id"), own.eqNullSafe(ids["id"]), "left_anti")
    partly = ids.where("partly")
    if partly.isEmpty():
        return single

    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    digest = F.sha2(F.translate(F.coalesce(docs["text"], F.lit("")), upper, lower).cast("binary"), 256)
    several = docs.join(partly, own.eqNullSafe(partly["id"]), "left_semi").select(F.struct("*").alias("row"), own.alias("own_id"), digest.alias("own_sha"))
    stay = marks.where("kept")
    same = several["own_id"].eqNullSafe(stay["id"]) & (several["own_sha"] == stay["sha"])
    return single.union(several.join(stay, same, "left_semi").dropDuplicates(["own_sha"]).select("row.*"))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of equal texts over the whole documents table."""
    return mark_copies(spark.read.parquet(f"{tables}/documents.parquet"))
