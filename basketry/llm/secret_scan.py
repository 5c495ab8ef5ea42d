"""Secret scans over an incremental ledger of text blobs.

A text is content-addressed by its SHA-256 digest, whatever paths or versions hold it. The ledger is a
table of the blobs that each rule version has scanned, with the findings in them. A run scans only blobs
that the ledger lacks for its rule version, adds them, and joins the findings back to every path. Copies
of a blob are folded before the shuffle, so a blob may be held by any share of the rows.

Matches are leftmost and do not overlap within a kind; positions count code points and ends are exclusive.
A null text counts as empty and has no findings. Scans use Spark's own functions, without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import new_run_dir, path_exists


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a Java pattern, and the fewest characters of ``group`` that make a match count."""

    kind: str
    pattern: str
    group: int = 0
    fewest: int = 1


#: Rules in the order in which findings at the same place are listed. A change needs a new version.
RULES_VERSION = "1"
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", fewest=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

_LEDGER = "blob string, rules_version string, findings array<struct<start:bigint,rank:int,kind:string,stop:bigint>>"


def rule_matches(text: Column, rule: Rule, rank: int) -> Column:
    """Array of (start, rank, kind, stop) of a rule's matches in a text.

    Spark gives the matches and the text between them; their running lengths are the positions.
    """
    pattern = F.lit(rule.pattern)
    between, matches = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    checked = matches if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    steps = F.zip_with(F.zip_with(between, matches, lambda b, m: F.struct(b.alias("b"), m.alias("m"))), checked,
                       lambda p, c: F.struct(F.length(p["b"]).cast("long").alias("gap"), F.length(p["m"]).cast("long").alias("size"),
                                             F.length(c).alias("checked")))
    nothing = F.array().cast("array<struct<start:bigint,rank:int,kind:string,stop:bigint>>")
    start = F.struct(F.lit(0).cast("long").alias("at"), nothing.alias("found"))

    def step(state: Column, s: Column) -> Column:
        begin = state["at"] + s["gap"]
        end = begin + F.coalesce(s["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("stop"))
        found = F.when(s["checked"] >= rule.fewest, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    return F.when(text.rlike(rule.pattern), F.aggregate(steps, start, step, lambda state: state["found"])).otherwise(nothing)


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, rules_version: str = RULES_VERSION) -> DataFrame:
    """``versions`` (any columns, text among them) with ``findings`` in place of the text.

    ``ledger`` is the path of the ledger table; it is made by the first run and grows by the blobs that
    are new to the rule version. A run that fails leaves it as it was.
    """
    spark = versions.sparkSession
    addressed = versions.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("_blob", F.sha2(F.col("text").cast("binary"), 256))
    blobs = addressed.groupBy(F.col("_blob").alias("blob")).agg(F.first("text").alias("text"))
    if path_exists(spark, ledger):
        seen = spark.read.schema(_LEDGER).parquet(ledger).where(F.col("rules_version") == rules_version).select("blob")
        blobs = blobs.join(seen, "blob", "left_anti")
    found = F.concat(*(rule_matches(F.col("text"), rule, i) for i, rule in enumerate(rules)))
    scanned = blobs.select("blob", F.lit(rules_version).alias("rules_version"), F.array_sort(found).alias("findings"))
    scanned.write.mode("append").parquet(ledger)

    known = (spark.read.schema(_LEDGER).parquet(ledger).where((F.col("rules_version") == rules_version) & (F.size("findings") > 0))
             .select(F.col("blob").alias("_blob"), "findings"))
    joined = addressed.drop("text").join(known, "_blob", "left").drop("_blob")
    return joined.withColumn("findings", F.coalesce("findings", F.array().cast("array<struct<start:bigint,rank:int,kind:string,stop:bigint>>")))


def document_secrets(spark: SparkSession, tables: str, ledger: str | None = None) -> DataFrame:
    """Secrets of every document: how many of each kind, and where.

    With the ``ledger`` path of an earlier run, only texts that it lacks are scanned. Without one, a new ledger is made.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    scanned = scan_versions(docs, ledger or new_run_dir(spark, "secret-ledger"))
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["stop"])), ",")
    kinds = F.transform("findings", lambda f: f["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}") for rule in RULES]
    return scanned.select("doc_id", *counts, F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans"))
