"""Near-duplicate documents by an LSH forest over MinHash signatures, confirmed on full shingle sets.

Every document becomes the set of its runs of words (shingles) and a MinHash signature of it. Documents
with equal sets are one node. The nodes are then sorted in several orders, each beginning with other
values of the signature: similar sets share a long prefix in some order and come to stand side by side.

* Candidates: in each order a node is compared with the ``NEIGHBOURS`` nodes before it that share at
  least the first ``PREFIX_VALUES`` values. Where few nodes share that prefix, these are all of them;
  where many do, they are those with the longest common prefix, so the depth adapts to the region.
  The orders are range partitioned, which also splits regions of any size.
* Clusters: candidates whose signatures agree enough are joined into clusters. No link leaves a cluster.
* Confirmation: the texts of each cluster are read again and every link inside it is decided on the
  full sets, by counting shared shingles exactly. A cluster beyond ``RUN_SHINGLES`` is first confirmed in
  overlapping runs along every sorted order, so no task holds an unbounded group. Members that this leaves
  apart are then joined on their rarest shingles, of which sets alike enough share one, and compared in full.

Two sets are linked when |A and B| / |A or B| >= ``percent`` / 100. A null or empty text has an empty set,
which is linked with nothing. Rows without a doc_id take no part and keep a null component. Rows that
share a doc_id count as one document. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.words import shingle_set
from basketry.operators.graph import connected_components
from basketry.session import materialize, shuffle_partitions

#: Length of a signature, and number of sorted orders; each order starts with values of its own.
SIGNATURE_VALUES, ORDERS = 64, 16
#: Values that candidates share at least. At similarity 0.8 a pair misses all orders once in 100,000.
PREFIX_VALUES = 3
#: Nodes before it with which a node is compared in each order.
NEIGHBOURS = 32
#: Equal values of 64 that make a candidate: over three standard deviations below 80 per cent.
EQUAL_VALUES = 40
#: Most shingles confirmed together, and nodes that one run shares with the next.
RUN_SHINGLES, OVERLAP = 4_000_000, 256
#: Bits of a shingle by which its frequency is counted, and holders of a shingle that one join task takes.
FREQUENCY_BITS, HOLDERS = 18, 1000
#: Bits of the filter that picks the texts to confirm: 4 MB, whatever the number of documents.
FILTER_BITS = 1 << 25

_FACTORS = np.random.default_rng(20_240_601).integers(1, 1 << 63, SIGNATURE_VALUES, dtype=np.uint64) | np.uint64(1)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each of the hash functions over a non-empty set."""
    least = np.full(SIGNATURE_VALUES, 0xFFFFFFFF, dtype=np.uint64)
    for i in range(0, len(shingles), 2048):
        hashed = np.multiply.outer(_FACTORS, shingles[i:i + 2048])
        np.minimum(least, (hashed >> np.uint64(32)).min(axis=1), out=least)
    return least.astype("<u4")


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py(), width) for text in batch.column(1)]
        yield pa.record_batch(
            [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
             pa.array([minhash(s).tobytes() if len(s) else None for s in sets], pa.binary())],
            names=["doc_id", "n_shingles", "set_key", "signature"])


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node once per order: the region of its first values, and the signature turned to start there."""
    step = SIGNATURE_VALUES // ORDERS
    for batch in batches:
        values = np.array([np.frombuffer(s, "<u4") for s in batch.column(1).to_pylist()]).reshape(-1, SIGNATURE_VALUES)
        for k in range(ORDERS if len(values) else 0):
            turned = np.roll(values, -k * step, axis=1)
            region = np.full(len(values), k + 1, dtype=np.uint64)
            for i in range(PREFIX_VALUES):
                region = (region ^ turned[:, i]) * np.uint64(0x9E3779B97F4A7C15)
                region ^= region >> np.uint64(29)
            prefix = turned.astype(np.uint8)  # the lowest byte of each value is enough to sort and compare
            yield pa.record_batch([batch.column(0), pa.array(region.view(np.int64)), pa.array([r.tobytes() for r in prefix], pa.binary())],
                                  names=["node", "region", "prefix"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate links along a sorted order; links that add nothing within a batch are left out."""
    nodes, regions, prefixes = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, SIGNATURE_VALUES), np.uint8)
    for batch in batches:
        new = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, SIGNATURE_VALUES)
        nodes = np.concatenate([nodes[-NEIGHBOURS:], batch.column(0).to_numpy()])
        regions = np.concatenate([regions[-NEIGHBOURS:], batch.column(1).to_numpy()])
        prefixes = np.concatenate([prefixes[-NEIGHBOURS:], new])
        leader: dict[int, int] = {}
        links = []
        for lag in range(1, NEIGHBOURS + 1):
            at = np.flatnonzero(regions[lag:] == regions[:-lag])
            if not len(at):
                break
            alike = at[(prefixes[at + lag] == prefixes[at]).sum(axis=1) >= EQUAL_VALUES]
            for a, b in zip(nodes[alike + lag].tolist(), nodes[alike].tolist(), strict=True):
                a, b = _find(leader, a), _find(leader, b)
                if a != b:
                    leader[max(a, b)] = min(a, b)
                    links.append((a, b))
        src, dst = zip(*links, strict=True) if links else ((), ())
        yield pa.record_batch([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])


def _find(leader: dict[int, int], node: int) -> int:
    while (up := leader.get(node, node)) != node:
        leader[node] = leader.get(up, up)
        node = up
    return node


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component number of each set, by links between sets that are alike enough; exact.

    A set is compared with all others by counting over the lists of sets that hold its shingles. Once
    every set outside the largest component has been compared, no link can be missing.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    component, open_ = np.arange(n), np.ones(n, dtype=bool)
    owners = np.repeat(np.arange(n), sizes)
    _, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(shingles, kind="stable")
    holders, starts = owners[order], np.concatenate([[0], np.cumsum(np.bincount(shingles))])
    ends = np.cumsum(sizes)
    while True:
        counts = np.bincount(component, minlength=n)
        left = np.flatnonzero(open_ & (component != counts.argmax())) if counts.max() > 1 else np.flatnonzero(open_)
        if not len(left):
            return component
        i = left[0]
        open_[i] = False
        own = shingles[ends[i] - sizes[i]:ends[i]]
        shared = np.bincount(np.concatenate([holders[starts[s]:starts[s + 1]] for s in own]), minlength=n)
        linked = np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes - shared))
        merged = np.unique(component[linked])
        if len(merged) > 1:
            component[np.isin(component, merged)] = merged[0]


def _confirm(batches: Iterator[pa.RecordBatch], width: int, percent: int, most: int) -> Iterator[pa.RecordBatch]:
    """Links between the members of each run of rows with the same cluster and order."""
    run, nodes, sets, held = None, [], [], 0

    def links() -> pa.RecordBatch:
        component = link_sets(sets, percent) if len(sets) > 1 else np.zeros(len(sets), np.int64)
        ids = np.array(nodes, dtype=np.int64)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, component, ids)
        at = np.flatnonzero(least[component] != ids)
        return pa.record_batch([pa.array(ids[at]), pa.array(least[component][at])], names=["src", "dst"])

    for batch in batches:
        for node, cluster, place, key, text in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2, 4, 5)), strict=True):
            if run != (cluster, place) or held >= most:
                if sets:
                    yield links()
                # A set is always compared with the one before it, however large both are.
                again = min(OVERLAP, max(1, len(sets) // 2), len(sets)) if run == (cluster, place) else 0
                nodes, sets = nodes[len(nodes) - again:], sets[len(sets) - again:]
                run, held = (cluster, place), sum(map(len, sets))
            shingles = shingle_set(text, width)
            if xxhash.xxh3_128_digest(shingles.tobytes()) == key:  # else another text under the same doc_id
                nodes.append(node)
                sets.append(shingles)
                held += len(shingles)
    if sets:
        yield links()


def _links_apart(members: DataFrame, found: DataFrame, width: int, percent: int) -> DataFrame:
    """Every link between ``members`` (node, set_key, text) whose ends the links ``found`` do not connect.

    With shingles in one order, rarest first, two sets that are alike enough share one of the first
    ``reach`` shingles of the larger and the first ``indexed`` ones of the smaller. Of the holders of a
    shingle, those in its largest component need no comparison with each other.
    """
    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(n, c, k, shingle_set(t, width).tobytes()) for n, c, k, t in zip(*(col.to_pylist() for col in batch.columns), strict=True)]
            rows = [r for r in rows if xxhash.xxh3_128_digest(r[3]) == r[2]]  # else another text under the same doc_id
            yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                                  names=["node", "component", "set_key", "shingles"])

    def bucket(shingles: np.ndarray) -> np.ndarray:
        return (shingles >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            for data in batch.column(0).to_pylist():
                np.add.at(counts, bucket(np.frombuffer(data, np.uint64)), 1)
        at = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(at), pa.array(counts[at])], names=["bucket", "n"])

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for component, key, data in zip(*(col.to_pylist() for col in batch.columns), strict=True):
                own = np.frombuffer(data, np.uint64)
                size = len(own)
                reach = size + 1 + -percent * size // 100
                indexed = size + 1 + -2 * percent * size // (100 + percent)
                first = own[np.lexsort((own, frequency.value[bucket(own)]))[:reach]]
                yield pa.record_batch([pa.array(first.view(np.int64)), pa.array([key] * len(first), pa.binary()), pa.array(np.full(len(first), component)),
                                       pa.array(np.full(len(first), size)), pa.array(np.arange(len(first)) < indexed)],
                                      names=["shingle", "set_key", "component", "size", "indexed"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for a, b, x, y in zip(*(col.to_pylist() for col in batch.columns), strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * shared >= percent * (len(x) + len(y) - shared):
                    links.append((a, b))
            yield pa.record_batch([pa.array([k[i] for k in links], pa.int64()) for i in (0, 1)], names=["src", "dst"])

    groups = connected_components(members.select("node").distinct(), found)
    sets, _ = materialize(members.join(groups, "node").select("node", "component", "set_key", "text")
                          .mapInArrow(read_sets, "node long, component long, set_key binary, shingles binary").dropDuplicates(["set_key"]))
    counted = sets.select("shingles").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(1 << FREQUENCY_BITS, np.int64)
    frequencies[counted.column("bucket").to_numpy()] = counted.column("n").to_numpy()
    frequency = sets.sparkSession.sparkContext.broadcast(frequencies)  # of fixed size

    held, _ = materialize(sets.select("component", "set_key", "shingles").mapInArrow(
        rarest, "shingle long, set_key binary, component long, size long, indexed boolean"))
    shares = held.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
    split = (shares.groupBy("shingle").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.sum("n").alias("holders"),
                                           F.count(F.lit(1)).alias("components")).where("components > 1"))
    held, _ = materialize(held.join(split, "shingle").withColumn("inner", F.col("component") == F.col("largest"))
                          .withColumn("parts", (F.col("holders") / HOLDERS).cast("int") + 1)
                          .select("shingle", "set_key", "component", "size", "indexed", "inner", "parts"))

    def meet(few: DataFrame, many: DataFrame, smaller: str, larger: str) -> DataFrame:
        """Pairs that share a shingle; the holders in ``many`` are dealt out over its parts."""
        a = few.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).alias("a")
        b = many.withColumn("part", F.pmod(F.hash("set_key"), F.col("parts"))).alias("b")
        alike = f"{smaller}.size <= {larger}.size AND 100 * {smaller}.size >= {percent} * {larger}.size AND a.component <> b.component"
        return (a.join(b, F.expr(f"a.shingle = b.shingle AND a.part = b.part AND {alike}"))
                .select(F.least("a.set_key", "b.set_key").alias("x"), F.greatest("a.set_key", "b.set_key").alias("y")))

    outer = held.where("NOT inner")
    pairs = meet(outer.where("indexed"), held, "a", "b").union(meet(outer, held.where("inner AND indexed"), "b", "a")).distinct()
    x, y = (sets.select(F.col("set_key").alias(k), F.col("node").alias(f"{k}_node"), F.col("shingles").alias(f"{k}_set")) for k in "xy")
    return pairs.join(x, "x").join(y, "y").select("x_node", "y_node", "x_set", "y_set").mapInArrow(compare, "src long, dst long")


def _likely_among(texts: DataFrame, members: DataFrame) -> DataFrame:
    """``texts`` without most of those whose node is not in ``members``, and with all the others.

    The nodes of ``members`` are marked in a bitmap of fixed size, so that texts are picked where they are read.
    """
    bit = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS)) + 1
    block, place = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    marks = members.groupBy(block.alias("block")).agg(F.bitmap_construct_agg(place).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return (texts.withColumn("block", block).join(F.broadcast(marks), "block")
            .where(F.getbit(byte, (place % 8).cast("int")) == 1).select(texts.columns))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, run_shingles: int = RUN_SHINGLES) -> DataFrame:
    """The near-duplicate group of each row of ``docs`` (doc_id, text).

    Columns: doc_id; n_shingles (size of the document's set of ``width``-word shingles); component_id
    (smallest doc_id that links reach, itself included); kept (doc_id = component_id).
    """
    spark, links = docs.sparkSession, "src long, dst long"
    parts = shuffle_partitions(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    sketches, _ = materialize(texts.mapInArrow(lambda b: _sketch(b, width), "doc_id long, n_shingles long, set_key binary, signature binary"))
    sets = sketches.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    nodes, _ = materialize(sets.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"),
                                                      F.first("n_shingles").alias("n_shingles")))

    forest = nodes.select("node", "signature").mapInArrow(_orders, "node long, region long, prefix binary")
    ordered = forest.repartitionByRange(parts, "region", "prefix").sortWithinPartitions("region", "prefix", "node")
    candidates, _ = materialize(ordered.mapInArrow(_neighbours, links).distinct())
    ends = candidates.select(F.col("src").alias("node")).union(candidates.select("dst")).distinct()
    clusters, _ = materialize(connected_components(ends, candidates))

    members = nodes.join(clusters, "node").select("node", F.col("component").alias("cluster"), "set_key", "signature", "n_shingles")
    weights = members.groupBy("cluster").agg(F.sum("n_shingles").alias("weight"))
    members, _ = materialize(members.join(weights, "cluster"))
    # Few documents are in clusters, so their texts are picked before anything is shuffled.
    read = _likely_among(texts.withColumnRenamed("doc_id", "node"), members)

    def confirmed(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(lambda b: _confirm(b, width, percent, run_shingles), links)

    columns = ["node", "cluster", "place", "prefix", "set_key", "text"]
    small = (members.where(F.col("weight") <= run_shingles).withColumn("place", F.lit(0).cast("long")).withColumn("prefix", F.lit(b""))
             .join(read, "node").select(columns).repartition(parts, "cluster").sortWithinPartitions("cluster", "node"))
    edges = confirmed(small)
    large = members.where(F.col("weight") > run_shingles)
    if not large.isEmpty():
        turned = large.select("node", "signature").mapInArrow(_orders, "node long, region long, prefix binary")
        runs = (turned.join(large.select("node", "cluster", "set_key"), "node").join(read, "node")
                .withColumn("place", F.col("region")).select(columns)
                .repartitionByRange(parts, "cluster", "place", "prefix").sortWithinPartitions("cluster", "place", "prefix", "node"))
        found, _ = materialize(confirmed(runs))
        apart = _links_apart(large.select("node", "set_key").join(read, "node"), found, width, percent)
        edges = edges.union(found).union(apart)
    edges, _ = materialize(edges)
    groups = connected_components(edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct(), edges)

    owners = nodes.join(groups, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    found = sketches.join(owners, "set_key", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns as they were."""
    dropped = near_duplicates(docs, width, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents alike in at least 80 per cent of their word pairs, over the whole documents table."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), width=2)
