"""Mixing of documents to target weights by soft membership.

The domains of a corpus are known for a table of labelled documents only. A classifier learns them from a
bounded sample of those (``SAMPLE_TEXTS``) and gives every document its probabilities, so a document
belongs in part to several domains. A domain then has an expected number of tokens: over all documents,
rate times tokens times probability. The rates, none negative, are fitted by least squares so that these totals
meet the targets: each step of projected gradient descent sums the totals over all documents in Spark and corrects
one number per domain, from which every document's rate follows. Gaps are weighed by how much the domains overlap
in the documents that still count, so that mixed documents do not slow the descent. It ends when the targets are
met, or when the gap no longer shrinks: then they cannot be reached, and a warning names the domains.

A document is then repeated or left out by its rate: the whole part of it always counts, the rest decides
by the hash of its doc_id. A null text has no tokens. Labels of other domains than the targets are
ignored. Without any label there is nothing to weigh: every domain is equally likely, and every rate is 1.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.features import BUCKETS, STATISTICS, text_features
from basketry.llm.samples import about
from basketry.session import materialize

#: Labelled documents to fit on.
SAMPLE_TEXTS = 8000
EPOCHS, RATE = 5, 0.1
#: Share of tokens for each domain of the labels: sound text, toxic text, and text of poor form.
TARGETS = {"sound": 0.95, "toxic": 0.02, "poor": 0.03}
#: The descent ends when every total is this near to its target, or when so many steps have not made the gap smaller.
TOLERANCE, PATIENCE = 1e-3, 8


@dataclass
class DomainModel:
    """Linear softmax over hashed words and scaled statistics of a text's form."""

    words: np.ndarray
    form: np.ndarray
    bias: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def posteriors(self, buckets: np.ndarray, form: np.ndarray) -> np.ndarray:
        logits = self.words[buckets].sum(axis=0) + np.clip((form - self.mean) / self.scale, -5, 5) @ self.form + self.bias
        shifted = np.exp(logits - logits.max())
        return shifted / shifted.sum()


def fit_domains(features: list[tuple[np.ndarray, np.ndarray]], domains: list[int], count: int, seed: int = 5) -> DomainModel:
    forms = np.array([f for _, f in features]).reshape(-1, len(STATISTICS))
    some = len(forms) > 0
    model = DomainModel(np.zeros((BUCKETS, count)), np.zeros((len(STATISTICS), count)), np.zeros(count),
                        forms.mean(axis=0) if some else np.zeros(len(STATISTICS)), (forms.std(axis=0) if some else 0) + np.full(len(STATISTICS), 1e-6))
    seen, rng = np.full((BUCKETS, count), 1e-2), np.random.default_rng(seed)
    for epoch in range(EPOCHS):
        for i in rng.permutation(len(features)):
            buckets, form = features[i]
            error = model.posteriors(buckets, form)
            error[domains[i]] -= 1
            seen[buckets] += error * error
            model.words[buckets] -= RATE * error / np.sqrt(seen[buckets])
            model.form -= 0.02 / (1 + epoch) * np.outer(np.clip((form - model.mean) / model.scale, -5, 5), error)
            model.bias -= 0.02 / (1 + epoch) * error
    return model


def learn_domains(labelled: DataFrame, domains: list[str]) -> DomainModel:
    """Model of the ``domain`` of ``labelled`` (doc_id, text, domain)."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([b.tolist() for b, _ in found], pa.list_(pa.int64())),
                                   pa.array([d.tolist() for _, d in found], pa.list_(pa.float64()))], names=["domain", "buckets", "form"])

    rows = (about(labelled.where(F.col("domain").isin(domains)), SAMPLE_TEXTS).select("domain", F.col("text").cast("binary"))
            .mapInArrow(extract, "domain string, buckets array<long>, form array<double>").collect())
    rows.sort(key=lambda r: (r["form"], r["buckets"], r["domain"]))  # one model, however the rows arrive
    return fit_domains([(np.array(r["buckets"], np.int64), np.array(r["form"])) for r in rows],
                       [domains.index(r["domain"]) for r in rows], len(domains))


def memberships(docs: DataFrame, model: DomainModel) -> DataFrame:
    """doc_id, tokens (words between white space) and posteriors of each of ``docs`` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size, whatever the corpus

    @F.pandas_udf("struct<tokens:bigint,posteriors:array<double>>")
    def belong(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([(len((t or b"").split()), shared.value.posteriors(*text_features(t))) for t in texts],
                               columns=["tokens", "posteriors"])

    return docs.select("doc_id", belong(F.col("text").cast("binary")).alias("m")).select("doc_id", "m.tokens", "m.posteriors")


def _rate(corrections: np.ndarray) -> Column:
    """1 plus the corrections weighted by a document's posteriors, projected to 0 where negative.

    A rate within a hundredth of a whole number is that number, so that documents of one sound domain all stay.
    """
    parts = (F.col("posteriors")[i] * float(c) for i, c in enumerate(corrections))
    rate = F.greatest(F.lit(0.0), sum(parts, F.lit(1.0)))
    return F.when(F.abs(rate - F.round(rate)) < 0.01, F.round(rate)).otherwise(rate)


def fit_rates(members: DataFrame, targets: Mapping[str, float], total: float | None = None) -> np.ndarray:
    """Corrections of the document rates, one per domain, that bring its expected tokens to the targets.

    ``total`` is the number of tokens to reach. By default it lets the first domain keep all that it has.
    """
    wanted, n = np.array(list(targets.values()), dtype=float), len(targets)
    wanted /= wanted.sum()

    def totals(corrections: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens of each domain, and of each two domains what the documents that count have in common."""
        p, rate = F.col("posteriors"), _rate(corrections)
        counts = F.when(rate > 0, F.col("tokens")).otherwise(0)
        row = members.agg(*(F.sum(F.col("tokens") * rate * p[i]) for i in range(n)), *(F.sum(counts * p[i] * p[j]) for i in range(n) for j in range(n))).first()
        found = np.array([x or 0.0 for x in row])
        return found[:n], found[n:].reshape(n, n)

    corrections = np.zeros(n)
    have, common = totals(corrections)
    goal = wanted * (total if total is not None else have[0] / max(wanted[0], 1e-9))
    least, waited, step = np.inf, 0, 1.0
    while True:
        gaps = np.abs(have - goal) / np.maximum(goal, 1)
        if gaps.max(initial=0) < 0.99 * least:
            least, missed, waited = gaps.max(initial=0), gaps > TOLERANCE, 0
            best = corrections, have, common
        else:
            waited, step = waited + 1, step / 2
        if least <= TOLERANCE or waited == PATIENCE:
            break
        corrections, have, common = best
        corrections = corrections - step * np.linalg.pinv(common, rcond=1e-9, hermitian=True) @ (have - goal)
        have, common = totals(corrections)
    if missed.any():
        names = ", ".join(name for name, far in zip(targets, missed, strict=True) if far)
        warnings.warn(f"targets that cannot be reached: {names}; the largest gap is {least:.1%}", stacklevel=2)
    return best[0]


def mix(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float] = TARGETS, total: float | None = None) -> DataFrame:
    """Rate of every row of ``docs`` (doc_id, text), learnt from ``labelled`` (doc_id, text, domain).

    Columns: doc_id, tokens, posteriors (in the order of ``targets``), rate, and copies, the number of
    times that the document is taken.
    """
    labelled = labelled.where(F.col("domain").isin(list(targets)))
    members, _ = materialize(memberships(docs, learn_domains(labelled, list(targets))))
    known = not labelled.isEmpty()
    rated = members.withColumn("rate", _rate(fit_rates(members, targets, total) if known else np.zeros(len(targets))))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def take_mixed(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """``docs`` with every row left out or repeated by its rate, all columns as they were."""
    copies = (mix(docs, labelled, targets).where("copies <> 1").groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("times")))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"))
    taken = rows.join(copies, F.col("own_id").eqNullSafe(F.col("mixed_id")), "left")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.coalesce("times", F.lit(1))))).select("row.*")


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, text and domain of the labelled documents."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "sound")
    return docs.select("doc_id", "text").join(labels.select("doc_id", domain.alias("domain")).where("domain IS NOT NULL"), "doc_id")


def document_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Domain memberships and mixing rate of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return mix(docs, labelled_domains(docs, spark.read.parquet(f"{tables}/labels.parquet")))
