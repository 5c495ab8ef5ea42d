"""Hard negatives: vectors of another label that are almost as near to an anchor as those of its own label.

Every anchor has its nearest vectors of the same label as positives. For each of them, the hard negatives are the
nearest vectors of other labels whose score lies in a window below the positive's score. Scores are inner products
of whole numbers, so they are exact and ties are true ties, which go by vec_id.

Candidates are laid out along a Hilbert curve through their leading directions, so that near vectors share blocks
of a Parquet table. Every block has a zone map: the least and greatest value of each dimension. Interval arithmetic
bounds the scores of an anchor with all vectors of a block without reading it. An anchor then reads only blocks that
may hold something for it: for its positives those that can beat the ones in its own block, for its negatives those
whose scores meet one of its windows.

Anchors are compared in groups with one block at a time, so a task holds a bounded number of both, whatever the
share of a label or the size of the table. Each comparison returns only the best few of a block, and a window
function keeps the best of all blocks.

Rows without a label or a vector, or with a null or non-finite component, take no part. Missing components of a
shorter vector count as 0. Rows that repeat a vec_id are candidates of their own, but an anchor with the least label
and vector stands for them, and is not compared with its own vec_id. Scores must fit in a long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import materialize, shuffle_partitions

#: Components are multiplied by this and rounded down.
SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative's score is at least and at most this many hundredths of the positive's.
WINDOW = (30, 90)

#: Most vectors of a block, and about how many anchors and zone maps one task compares at a time.
BLOCK_ROWS, GROUP_ANCHORS, GROUP_ZONES = 4096, 1024, 8192
#: Directions and bits of the curve, and about how many vectors the directions are fitted on.
DIRECTIONS, BITS, SAMPLE_VECTORS = 8, 7, 4000

_PLACED = "vec_id long, label long, vector array<long>, place long"
_BLOCKS = "block long, ids array<long>, labels array<long>, vectors binary, low binary, high binary"
_ANCHORS = "anchor_id long, label long, vector binary, least long"
_READS = "anchor_id long, block long"
_POSITIVES = "anchor_id long, positive_id long, positive_score long"
_NEGATIVES = "anchor_id long, place int, positive_id long, negative_id long, positive_score long, negative_score long"


def hilbert_places(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points (rows of whole numbers below ``2 ** bits``), by Skilling's transform."""
    x = points.T.astype(np.int64)
    for b in range(bits - 1, 0, -1):
        bit, below = 1 << b, (1 << b) - 1
        for axis in x:
            high = axis & bit != 0
            swap = np.where(high, 0, (x[0] ^ axis) & below)
            axis ^= swap
            x[0] ^= np.where(high, below, swap)
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    x ^= flips
    places = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            places = places << 1 | axis >> b & 1
    return places


class Layout:
    """How vectors are kept in blocks: their width, and the smallest type that holds all their components."""

    def __init__(self, width: int, largest: int):
        self.width, self.dtype = width, np.min_scalar_type(-largest - 1)

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Rows of a list array, filled up with zeros."""
        out = np.zeros((len(vectors), self.width), self.dtype)
        out[np.arange(self.width) < np.asarray(vectors.value_lengths())[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
        return out

    def read(self, column: pa.ChunkedArray) -> np.ndarray:
        rows = column.to_pylist()
        return np.frombuffer(b"".join(rows), self.dtype).reshape(len(rows), self.width)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [f.split() for f in schema.split(", ")]
    return pa.table({name: pa.array([r[i] for r in rows], types[kind]) for i, (name, kind) in enumerate(fields)})


def _inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two whole-number matrices; floats are faster, and exact below 2 ** 53."""
    a, b = a.astype(float), b.astype(float)
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(a.shape[1], 1)
    return (a @ b.T).astype(np.int64) if largest < 2 ** 53 else a.astype(np.int64) @ b.astype(np.int64).T


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each anchor (rows) with any vector between ``low`` and ``high`` (columns)."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return _inner(up, low) + _inner(down, high), _inner(up, high) + _inner(down, low)


def _best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest allowed scores, ties by id."""
    at = np.flatnonzero(allowed)
    if len(at) > count:
        at = at[scores[at] >= np.partition(scores[at], -count)[-count]]
    return at[np.lexsort((ids[at], -scores[at]))][:count]


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and ``vector`` in whole numbers of the rows that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector")))


def _curve(vectors: DataFrame, count: int, layout: Layout):
    """Function that places vectors on the curve, fitted on a sample of them."""
    share = F.pmod(F.xxhash64("vec_id", F.lit("curve")), F.lit(1 << 30)) < int(min(1, SAMPLE_VECTORS / max(count, 1)) * (1 << 30))
    sample = vectors.where(share).select("vector").toArrow().column(0).combine_chunks()
    points = layout.matrix(sample).astype(float)
    if not points.size:
        return lambda matrix: np.zeros(len(matrix), np.int64)
    points = points[np.lexsort(points.T)]  # in one order, however the rows arrive
    middle = points.mean(axis=0)
    axes = np.linalg.eigh((points - middle).T @ (points - middle))[1][:, ::-1][:, :DIRECTIONS]
    unit = ((points - middle) @ axes).std(axis=0) * 6 / (1 << BITS) + 1e-9
    return lambda matrix: hilbert_places(np.clip((matrix - middle) @ axes / unit + (1 << BITS - 1), 0, (1 << BITS) - 1).astype(np.int64), BITS)


def candidate_blocks(vectors: DataFrame, count: int, layout: Layout) -> DataFrame:
    """Blocks of ``vectors`` (vec_id, label, vector) along the curve: ids, labels, vectors and zone map in a row."""
    curve = _curve(vectors, count, layout)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns, pa.array(curve(layout.matrix(batch.column(2))))], names=["vec_id", "label", "vector", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, waiting = TaskContext.get().partitionId(), 0, []

        def packed(rows: pa.Table) -> pa.RecordBatch:
            matrix = layout.matrix(rows.column("vector").combine_chunks())
            return _table([(task << 32 | number, rows.column("vec_id").to_pylist(), rows.column("label").to_pylist(), matrix.tobytes(),
                            matrix.min(axis=0).tobytes(), matrix.max(axis=0).tobytes())], _BLOCKS).to_batches()[0]

        for batch in batches:
            waiting.append(batch)
            while sum(map(len, waiting)) >= BLOCK_ROWS:
                rows = pa.Table.from_batches(waiting)
                yield packed(rows.slice(0, BLOCK_ROWS))
                number, waiting = number + 1, rows.slice(BLOCK_ROWS).to_batches()
        if sum(map(len, waiting)):
            yield packed(pa.Table.from_batches(waiting))

    parts = max(1, min(shuffle_partitions(vectors.sparkSession), -(-count // BLOCK_ROWS)))
    placed = vectors.mapInArrow(place, _PLACED).repartitionByRange(parts, "place", "vec_id")
    return placed.sortWithinPartitions("place", "vec_id", "label").mapInArrow(pack, _BLOCKS)


def _anchors(blocks: DataFrame, every: int, layout: Layout) -> DataFrame:
    """Vectors whose id is divisible by ``every``, with the score of the last positive that their own block offers."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in range(len(batch)):
                row = pa.Table.from_batches([batch.slice(block, 1)])
                ids, labels, matrix = _block(row, layout)
                found = []
                for i in np.flatnonzero(ids % every == 0):
                    scores = _inner(matrix[i:i + 1], matrix)[0]
                    best = _best(scores, ids, (labels == labels[i]) & (ids != ids[i]), POSITIVES)
                    found.append((ids[i], labels[i], matrix[i].tobytes(), scores[best[-1]] if len(best) == POSITIVES else None))
                yield from _table(found, _ANCHORS).to_batches()

    found = blocks.select("block", "ids", "labels", "vectors").mapInArrow(find, _ANCHORS)
    return found.groupBy("anchor_id").agg(F.min(F.struct("label", "vector", "least")).alias("a")).select("anchor_id", "a.*")


def _block(row: pa.Table, layout: Layout) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels = (np.array(row.column(n)[0].as_py(), np.int64) for n in ("ids", "labels"))
    return ids, labels, np.frombuffer(row.column("vectors")[0].as_py(), layout.dtype).reshape(len(ids), layout.width)


def _compare(anchors: DataFrame, others: DataFrame, keys: list[str], answer, schema: str) -> DataFrame:
    """Rows that ``answer`` gives for the anchors and the others of equal ``keys``, where there are both."""
    def both(a: pa.Table, b: pa.Table) -> pa.Table:
        return _table(list(answer(a, b)) if len(a) and len(b) else [], schema)

    others = others.toDF(*others.columns)  # both sides may come from one table
    return anchors.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInArrow(both, schema)


def _reads(anchors: DataFrame, zones: DataFrame, shelves: int, layout: Layout, wanted) -> DataFrame:
    """Blocks that each anchor must read: those whose least and greatest score ``wanted`` does not rule out."""
    def choose(a: pa.Table, z: pa.Table) -> Iterator[tuple]:
        least, greatest = score_bounds(layout.read(a.column("vector")), layout.read(z.column("low")), layout.read(z.column("high")))
        ids, blocks = a.column("anchor_id").to_pylist(), z.column("block").to_pylist()
        for i, j in zip(*np.nonzero(wanted(a, least, greatest)), strict=True):
            yield ids[i], blocks[j]

    groups = F.sequence(F.lit(0), F.lit(shelves - 1)).cast("array<long>")
    return _compare(anchors.withColumn("shelf", F.explode(groups)), zones, ["group", "shelf"], choose, _READS)


def mine(vectors: DataFrame, every: int = 100) -> DataFrame:
    """Hard negatives of ``vectors`` (vec_id, label, embedding) for the anchors, whose vec_id is divisible by ``every``.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    vectors = whole_vectors(vectors)
    facts = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    count, layout = facts[0], Layout(facts[1] or 0, facts[2] or 0)
    blocks, _ = materialize(candidate_blocks(vectors, count, layout))
    groups, shelves = -(-count // every // GROUP_ANCHORS) or 1, -(-count // BLOCK_ROWS // GROUP_ZONES) or 1
    anchors, _ = materialize(_anchors(blocks, every, layout).withColumn("group", F.pmod(F.xxhash64("anchor_id"), F.lit(groups))))
    zones = (blocks.select("block", "low", "high", F.pmod(F.xxhash64("block"), F.lit(shelves)).alias("shelf"))
             .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>"))))

    def read(asking: DataFrame, wanted, answer, schema: str) -> DataFrame:
        """``answer`` for each group of anchors and each block that one of them must read."""
        reads, _ = materialize(_reads(asking, zones, shelves, layout, wanted).join(asking, "anchor_id"))
        needed = blocks.select("block", "ids", "labels", "vectors").join(reads.select("block", "group").distinct(), "block")
        return _compare(reads, needed, ["block", "group"], answer, schema)

    def can_beat(a: pa.Table, least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
        known = np.array([np.iinfo(np.int64).min if x is None else x for x in a.column("least").to_pylist()])
        return greatest >= known[:, None]

    def positives_in(a: pa.Table, block: pa.Table) -> Iterator[tuple]:
        ids, labels, matrix = _block(block, layout)
        scores = _inner(layout.read(a.column("vector")), matrix)
        for i, (anchor, label) in enumerate(zip(a.column("anchor_id").to_pylist(), a.column("label").to_pylist(), strict=True)):
            for at in _best(scores[i], ids, (labels == label) & (ids != anchor), POSITIVES):
                yield anchor, ids[at], scores[i, at]

    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    nearest = (read(anchors, can_beat, positives_in, _POSITIVES).withColumn("place", F.row_number().over(first)).where(F.col("place") <= POSITIVES)
               .groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives")))
    asking, _ = materialize(anchors.join(nearest, "anchor_id"))

    def meets_window(a: pa.Table, least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
        met = np.zeros(least.shape, bool)
        for i, positives in enumerate(a.column("positives").to_pylist()):
            for p in positives:
                met[i] |= (100 * greatest[i] >= WINDOW[0] * p["positive_score"]) & (100 * least[i] <= WINDOW[1] * p["positive_score"])
        return met

    def negatives_in(a: pa.Table, block: pa.Table) -> Iterator[tuple]:
        ids, labels, matrix = _block(block, layout)
        scores = _inner(layout.read(a.column("vector")), matrix)
        for i, (anchor, label, positives) in enumerate(zip(*(a.column(n).to_pylist() for n in ("anchor_id", "label", "positives")), strict=True)):
            hundredfold = np.where(labels == label, np.iinfo(np.int64).min, 100 * scores[i])
            for p in positives:
                inside = (hundredfold >= WINDOW[0] * p["positive_score"]) & (hundredfold <= WINDOW[1] * p["positive_score"])
                for at in _best(scores[i], ids, inside, NEGATIVES):
                    yield anchor, p["place"], p["positive_id"], ids[at], p["positive_score"], scores[i, at]

    hardest = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    found = read(asking, meets_window, negatives_in, _NEGATIVES).withColumn("rank", F.row_number().over(hardest))
    return found.where(F.col("rank") <= NEGATIVES).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
