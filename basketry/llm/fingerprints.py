"""SimHash fingerprints of documents, and tables that find fingerprints within a Hamming radius.

The terms of a text are its pairs of neighbouring words in lower case, weighted by their length, so
that content counts more than function words. Every term's hash votes with its weight on each of
``BITS`` bits; the sign of the vote is the bit. Texts with many terms in common agree in many bits.

Votes are counted by sums over exploded terms: two counters share one long, and partial aggregation
leaves one row per document before the shuffle. All of it is plain Spark SQL, without Python.

A null text counts as empty; the empty text has a fingerprint like any other. Rows that share an id are
one document whose terms vote together. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.encoding import dense_numbering
from basketry.session import materialize

#: Bits of a fingerprint, in longs of 64.
LONGS = 2
BITS = 64 * LONGS
#: Most bits in which fingerprints found by ``within_radius`` differ, and the blocks of its tables. Texts that
#: share 80 per cent of their word pairs differ in 12 to 15 bits as a rule, unrelated ones in about 64.
RADIUS, BLOCKS = 23, 8
#: Cost of looking under one more value, in comparisons of two fingerprints.
LOOKUP = 50

_PAIR = 0x0000000100000001  # one counter in each half of a long


def simhash(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per distinct ``keys`` of ``texts``: the keys and ``fingerprint``, lowercase hex of BITS bits."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")
    pairs = F.arrays_zip(words.alias("w"), F.slice(words, 2, F.size(words)).alias("x"))
    terms = texts.select(*keys, F.inline(pairs).alias("w", "x"))
    weight = (F.length("w") + F.coalesce(F.length("x"), F.lit(0)) + 1).cast("long")
    hashed = terms.select(*keys, weight.alias("weight"), *(F.xxhash64("w", "x", F.lit(i)).alias(f"h{i}") for i in range(LONGS)))
    votes = [F.sum(F.shiftrightunsigned(f"h{i}", b).bitwiseAND(F.lit(_PAIR)) * F.col("weight")).alias(f"v{i}_{b}")
             for i in range(LONGS) for b in range(32)]
    counted = hashed.groupBy(*keys).agg(F.sum("weight").alias("total"), *votes)

    def bits(i: int) -> Column:
        """The i-th long: bit b from the lower counter of its vote, bit b + 32 from the upper one."""
        value = F.lit(0).cast("long")
        for b in range(32):
            vote = F.col(f"v{i}_{b}")
            for half, at in ((vote.bitwiseAND(F.lit(0xFFFFFFFF)), b), (F.shiftrightunsigned(vote, 32), b + 32)):
                one = F.lit((1 << at) - (1 << 64 if at == 63 else 0)).cast("long")
                value = value.bitwiseOR(F.when(half * 2 > F.col("total"), one).otherwise(F.lit(0).cast("long")))
        return value

    return counted.select(*keys, F.lower(F.concat(*(F.lpad(F.hex(bits(i)), 16, "0") for i in range(LONGS)))).alias("fingerprint"))


def hamming(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    def half(c: Column, i: int, part: int) -> Column:
        return F.conv(F.substring(c, 16 * i + 8 * part + 1, 8), 16, 10).cast("long")

    return sum((F.bit_count(half(a, i, p).bitwiseXOR(half(b, i, p))) for i in range(LONGS) for p in (0, 1)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of weighted terms in common that two fingerprints suggest: 1 for equal ones, 0 from half of the bits on."""
    return F.greatest(F.lit(0.0), F.cos(hamming(a, b) * F.lit(3.141592653589793 / BITS)))


def blocks_for(fingerprints: int, radius: int = RADIUS) -> int:
    """The number of blocks, at most ``BLOCKS``, that makes a query cheapest among so many fingerprints.

    Fewer blocks are wider ones: a query looks under more values and meets fewer unrelated fingerprints there, so its
    cost grows more slowly than the table. The pairs found are the same.
    """
    def cost(blocks: int) -> float:
        values = blocks * sum(comb(BITS // blocks, n) for n in range(radius // blocks + 1))
        return values * (LOOKUP + fingerprints / 2 ** (BITS / blocks))

    return min(range(4, BLOCKS + 1), key=cost)


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """Every pair of a query and a stored fingerprint that differ in at most ``radius`` bits.

    Both tables have one row per distinct ``fingerprint``; the result has the columns query, fingerprint
    and distance. A fingerprint is cut into ``blocks``. With at most ``radius`` bits changed, some block has
    at most ``radius // blocks`` of them. So each stored fingerprint stands under each of its blocks, each
    query looks under all values so near to its own blocks, and an equality join finds every such pair.
    """
    if radius < 0 or not 3 <= blocks <= BITS // 4:
        raise ValueError("the radius must not be negative, and a block has 1 to 11 hex digits")
    bounds = [i * (BITS // 4) // blocks for i in range(blocks + 1)]

    def number(start: int, stop: int) -> Column:
        return F.conv(F.substring("fingerprint", start + 1, stop - start), 16, 10).cast("long")

    def flips(width: int) -> Column:
        values = [sum(1 << b for b in bits) for n in range(radius // blocks + 1) for bits in combinations(range(width), n)]
        return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")

    def keyed(df: DataFrame, name: str) -> DataFrame:
        longs = [F.shiftleft(number(16 * i, 16 * i + 8), 32).bitwiseOR(number(16 * i + 8, 16 * i + 16)).alias(f"{name}{i}") for i in range(LONGS)]
        tables = [F.struct(F.lit(n).alias("n"), number(bounds[n], bounds[n + 1]).alias("key")) for n in range(blocks)]
        return df.select(*longs, F.inline(F.array(*tables)).alias("n", "key"))

    def text(name: str) -> Column:
        return F.lower(F.concat(*(F.lpad(F.hex(f"{name}{i}"), 16, "0") for i in range(LONGS))))

    widths = sorted({4 * (b - a) for a, b in zip(bounds, bounds[1:], strict=False)})
    near_keys = F.lit(None).cast("array<long>")
    for width in widths:
        near_keys = F.when(F.col("n").isin([n for n in range(blocks) if 4 * (bounds[n + 1] - bounds[n]) == width]), flips(width)).otherwise(near_keys)
    asked = keyed(queries, "q").withColumn("flip", F.explode(near_keys)).withColumn("key", F.col("key").bitwiseXOR(F.col("flip"))).drop("flip")
    stored = keyed(fingerprints, "f").withColumnsRenamed({"n": "_n", "key": "_key"})
    distance = sum((F.bit_count(F.col(f"q{i}").bitwiseXOR(F.col(f"f{i}"))) for i in range(LONGS)), F.lit(0))

    def apart(n: int) -> Column:
        """Bits in which the n-th blocks of a pair differ."""
        block = ((1 << 4 * (bounds[n + 1] - bounds[n])) - 1) << BITS - 4 * bounds[n + 1]
        parts = [block >> 64 * (LONGS - 1 - i) & (1 << 64) - 1 for i in range(LONGS)]
        return sum((F.bit_count(F.col(f"q{i}").bitwiseXOR(F.col(f"f{i}")).bitwiseAND(F.lit(m - (m >> 63 << 64)).cast("long")))
                    for i, m in enumerate(parts) if m), F.lit(0))

    # A pair that is near in several blocks counts in the first of them only.
    first = F.coalesce(*(F.when(apart(n) <= radius // blocks, n) for n in range(blocks)))
    # Spark sizes the queries before they are spread over their values, and would broadcast them by that size.
    pairs = asked.join(stored.hint("merge"), (F.col("n") == F.col("_n")) & (F.col("key") == F.col("_key")) & (distance <= radius) & (F.col("n") == first))
    return pairs.select(text("q").alias("query"), text("f").alias("fingerprint"), distance.alias("distance"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents, and how far they tell an edited text from another document.

    A document's edited text has its last third replaced by the beginning of the next document in
    descending doc_id; the first one follows the last. For every document whose doc_id is divisible by
    100, ``similar`` counts the documents, itself included, with a fingerprint within the radius. Rows without
    a doc_id are left out.
    """
    docs = (spark.read.parquet(f"{tables}/documents.parquet").where("doc_id IS NOT NULL")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    numbers = dense_numbering(docs.select("doc_id").distinct(), ["doc_id"], "n")
    last = numbers.agg(F.max("n")).first()[0] or 0
    following = numbers.select(F.col("doc_id").alias("before"), F.when(F.col("n") == 1, last).otherwise(F.col("n") - 1).alias("n"))
    links, _ = materialize(following.join(numbers, "n").select("before", F.col("doc_id").alias("next")))

    sizes = docs.select(F.col("doc_id").alias("before"), F.floor(F.length("text") / 3).cast("int").alias("take"))
    wanted = links.join(sizes, "before").groupBy("before", "next").agg(F.max("take").alias("take"))
    heads = (wanted.join(docs, wanted["next"] == docs["doc_id"]).select("before", F.expr("substring(text, 1, take)").alias("head"))
             .groupBy("before").agg(F.max("head").alias("head")))
    kept = F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 3) as int))")
    head = F.expr("substring(head, 1, cast(floor(length(text) / 3) as int))")
    both = docs.join(heads, docs["doc_id"] == heads["before"]).select("doc_id", "text", F.concat(kept, head).alias("edited"))
    # Size and digest travel with the terms' votes, so the texts are joined only once.
    facts = [F.length("text").cast("long").alias("n_chars"), F.unhex(F.sha2(F.col("edited").cast("binary"), 256)).alias("edited_digest")]
    versions = both.select("doc_id", *facts, F.inline(F.array(
        F.struct(F.lit(False).alias("is_edited"), F.col("text")), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))))
    return _compared(simhash(versions, ["doc_id", "is_edited", "n_chars", "edited_digest"]), links, blocks_for(last))


def _compared(prints: DataFrame, links: DataFrame, blocks: int) -> DataFrame:
    """The fingerprints of both versions of each document side by side, with those of the next document."""
    prints, _ = materialize(prints)
    own = prints.where("NOT is_edited").select("doc_id", "fingerprint")
    edited = prints.where("is_edited").select("doc_id", "n_chars", F.lower(F.hex("edited_digest")).alias("edited_sha256"),
                                              F.col("fingerprint").alias("edited_fingerprint"))
    after = links.join(own, links["next"] == own["doc_id"]).select(F.col("before").alias("doc_id"), F.col("fingerprint").alias("_next"))

    stored = own.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("documents"))
    asked = own.where("doc_id % 100 = 0").select("fingerprint").distinct()
    similar = (within_radius(asked, stored.select("fingerprint"), blocks=blocks).join(stored, "fingerprint")
               .groupBy(F.col("query").alias("fingerprint")).agg(F.sum("documents").alias("_similar")))
    a = F.col("fingerprint")
    return (own.join(edited, "doc_id").join(after, "doc_id").join(similar, "fingerprint", "left")
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness(a, F.col("edited_fingerprint")).alias("near_edited"), likeness(a, F.col("_next")).alias("near_next"),
                    F.when(F.col("doc_id") % 100 == 0, F.col("_similar")).alias("similar")))
