"""Document quality by a factorisation machine.

A document's features are its hashed distinct words, statistics of its form and numeric metadata. The
machine adds to a linear score a low-rank weight for every pair of features. Half the difference between
the square of the sum and the sum of the squares gives all pairs in time linear in the features.

It is fitted by adaptive gradient descent in numpy on a bounded sample of labelled documents
(``SAMPLE_TEXTS``), of which tasks extract the features; every document is scored on its whole text. A
null text counts as empty, a missing metadata value as the mean. Without any label every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.features import BUCKETS, text_features
from basketry.llm.samples import about, held_out

#: Labelled documents to fit on; rank of the pair weights.
SAMPLE_TEXTS, RANK = 6000, 6
EPOCHS, RATE, SHRINK = 4, 0.05, 1e-4


@dataclass
class FactorisationMachine:
    """Weights of all features: the hashed words first, then the dense ones, which are centred and scaled."""

    bias: float
    linear: np.ndarray
    pairs: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def inputs(self, buckets: np.ndarray, dense: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers and values; the words share a length of 1."""
        values = np.clip(np.nan_to_num((dense - self.mean) / self.scale), -5, 5)
        return (np.concatenate([buckets, BUCKETS + np.arange(len(dense))]),
                np.concatenate([np.full(len(buckets), 1 / np.sqrt(max(1, len(buckets)))), values]))

    def score(self, at: np.ndarray, x: np.ndarray) -> tuple[float, np.ndarray]:
        """Score between 0 and 1, and the sums that its gradient needs."""
        weighted = self.pairs[at] * x[:, None]
        sums = weighted.sum(axis=0)
        total = self.bias + self.linear[at] @ x + 0.5 * (sums @ sums - (weighted * weighted).sum())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30)))), sums


def fit(features: Sequence[tuple[np.ndarray, np.ndarray]], labels: Sequence[int], seed: int = 3) -> FactorisationMachine:
    dense, rng = np.array([d for _, d in features], dtype=float), np.random.default_rng(seed)
    mean = np.nan_to_num(np.nanmean(dense, axis=0))
    scale = np.nan_to_num(np.nanstd(dense, axis=0)) + 1e-6
    size = BUCKETS + dense.shape[1]
    fm = FactorisationMachine(0.0, np.zeros(size), rng.normal(0, 0.02, (size, RANK)), mean, scale)
    rows = [fm.inputs(*f) for f in features]
    seen_linear, seen_pairs, seen_bias = np.full(size, 1e-6), np.full((size, RANK), 1e-6), 1e-6
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            at, x = rows[i]
            p, sums = fm.score(at, x)
            error = p - labels[i]
            g = error * x + SHRINK * fm.linear[at]
            v = fm.pairs[at]
            h = error * x[:, None] * (sums - v * x[:, None]) + SHRINK * v
            seen_linear[at] += g * g
            seen_pairs[at] += h * h
            seen_bias += error * error
            fm.linear[at] -= RATE * g / np.sqrt(seen_linear[at])
            fm.pairs[at] -= RATE * h / np.sqrt(seen_pairs[at])
            fm.bias -= RATE * error / np.sqrt(seen_bias)
    return fm


def learn_quality(labelled: DataFrame, metadata: Sequence[str] = ("n_chars",)) -> FactorisationMachine | None:
    """A machine that scores ``label`` (0 or 1) of ``labelled`` (doc_id, text, label and metadata)."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([b.tolist() for b, _ in found], pa.list_(pa.int64())),
                                   pa.array([d.tolist() for _, d in found], pa.list_(pa.float64())), batch.column(2)],
                                  names=["label", "buckets", "form", "metadata"])

    sample = about(labelled.where("label IS NOT NULL"), SAMPLE_TEXTS)
    rows = (sample.select(F.col("label").cast("int"), F.col("text").cast("binary"), _numbers(metadata))
            .mapInArrow(extract, "label int, buckets array<long>, form array<double>, metadata array<double>").collect())
    rows.sort(key=lambda r: (r["form"], r["buckets"], r["label"]))  # one model, however the rows arrive
    features = [(np.array(r["buckets"], np.int64), np.array([*r["form"], *_metadata(r["metadata"])], float)) for r in rows]
    return fit(features, [r["label"] for r in rows]) if rows else None


def _numbers(metadata: Sequence[str]):
    return F.array(*(F.col(c).cast("double") for c in metadata)).cast("array<double>").alias("metadata")


def _metadata(values: Sequence[float | None]) -> list[float]:
    return [np.nan if v is None or np.isnan(v) else float(np.log1p(max(0.0, v))) for v in values]


def score_quality(docs: DataFrame, machine: FactorisationMachine | None, metadata: Sequence[str] = ("n_chars",)) -> DataFrame:
    """All columns of ``docs`` with ``score``, from 0 to 1: how likely the label is 1."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)  # of fixed size, whatever the corpus

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        machine = shared.value
        for texts, numbers in batches:
            yield pd.Series([_score(machine, t, m) for t, m in zip(texts, numbers, strict=True)], dtype=float)

    return docs.withColumn("score", score(F.col("text").cast("binary"), _numbers(metadata)))


def _score(machine: FactorisationMachine | None, text: bytes | None, metadata: Sequence[float]) -> float:
    if machine is None:
        return 0.5
    buckets, form = text_features(text)
    return machine.score(*machine.inputs(buckets, np.array([*form, *_metadata(metadata)])))[0]


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, by a machine that has not learnt from a third of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "n_chars")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    machine = learn_quality(docs.where(~held_out()).join(labels.where("label IS NOT NULL"), "doc_id"))
    return score_quality(docs, machine).select(
        "doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
