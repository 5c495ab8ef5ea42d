"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of the letter runs in its words, hashed into a fixed table; a
linear softmax gives the probabilities of the languages. The model is fitted by stochastic gradient
descent in numpy on a bounded sample of labelled texts (``SAMPLE_TEXTS``). It learns each of them whole, and by
two pieces of a few words, so that it can tell short texts apart too. Every document is scored by its whole text.

Probabilities are calibrated on sampled texts that the fit has not seen: a temperature makes them match
the share of right answers, and a text is rejected when its probability is lower than that of all but
``REJECTED_SHARE`` of those texts, and below ``HIGHEST_BAR``. A text that mixes known languages splits its
probability between them, so it stays if its parts, on average, pass the bar on their own.

A null text and one without letters get the language ``und`` and score 0, and are rejected. Without any labelled
text there is no model: every document gets ``und`` and score 0, and none is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.samples import about, held_out

BUCKETS, DIMENSIONS = 1 << 15, 16
#: Labelled texts to fit on, and first and last word of the short pieces that are learnt beside each whole text.
SAMPLE_TEXTS, PIECES = 3000, ((0, 8), (8, 10))
STEPS, RATE, BATCH = 1000, 8.0, 16
#: Share of labelled texts that may fall below the bar of rejection, and the highest bar.
REJECTED_SHARE, HIGHEST_BAR = 0.001, 0.6
#: Words of each part in which a doubtful text is judged again.
PART_WORDS = 10
UNKNOWN = "und"

#: Types in which subwords and their shares travel to the driver: six bytes for each distinct subword of a text.
_SENT = (np.uint16, np.float32)
_LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def subwords(text: bytes) -> np.ndarray:
    """Buckets of all runs of two to four bytes inside the words of a text, where a blank marks a word's end.

    Everything in ASCII but letters parts words.
    """
    letters = np.frombuffer(b" " + text.lower() + b" ", np.uint8)
    letters = np.where(_LETTERS[letters], letters, 32).astype(np.uint32)
    blank, found = letters == 32, []
    for n in (2, 3, 4):
        size = len(letters) - n + 1
        if size < 1:
            break
        run, whole = np.full(size, n, np.uint32), ~(blank[:size] & blank[1:size + 1])
        for i in range(n):
            run = (run ^ letters[i:size + i]) * np.uint32(0x9E3779B1)
            run ^= run >> np.uint32(15)
            if 0 < i < n - 1:
                whole &= ~blank[i:size + i]
        found.append(run[whole] % BUCKETS)
    return np.concatenate(found).astype(np.int64)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # of each bucket for each language
    bias: np.ndarray
    temperature: float = 1.0
    bar: float = 0.0

    def probabilities(self, text: bytes) -> np.ndarray:
        """Probability of each language for a text with a letter."""
        at, total = subwords(text), np.zeros(len(self.languages))
        for i in range(0, len(at), 1 << 20):
            total += self.scores[at[i:i + (1 << 20)]].sum(axis=0)
        return _softmax((total / len(at) + self.bias)[None] / self.temperature)[0]


def _softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=1, keepdims=True))
    return shifted / shifted.sum(axis=1, keepdims=True)


def subword_shares(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct subwords of a text, and the share of each."""
    at, counts = np.unique(subwords(text), return_counts=True)
    return at, counts / max(1, counts.sum())


def fit(pieces: list[list[tuple[np.ndarray, np.ndarray]]], labels: list[str], seed: int = 7) -> LanguageModel:
    """Fit on the subword shares of each text's pieces and on its language; every fifth text calibrates the result."""
    languages = sorted(set(labels))
    y, rng = np.array([languages.index(x) for x in labels]), np.random.default_rng(seed)
    learn = [i for i in range(len(pieces)) if i % 5 or len(pieces) < 50]
    rows = [(y[i], at, share) for i in learn for at, share in pieces[i] if len(at)]
    vectors, weights = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)), np.zeros((DIMENSIONS, len(languages)))
    bias = np.zeros(len(languages))
    for step in range(STEPS if rows else 0):
        chosen = [rows[i] for i in rng.integers(0, len(rows), BATCH)]
        hidden = np.array([share @ vectors[at] for _, at, share in chosen])
        error = _softmax(hidden @ weights + bias)
        error[np.arange(BATCH), [label for label, _, _ in chosen]] -= 1
        rate = RATE * (1 - step / STEPS) / BATCH
        for (_, at, share), back in zip(chosen, error @ weights.T, strict=True):
            vectors[at] -= rate * np.outer(share, back)
        weights -= rate * hidden.T @ error
        bias -= rate * error.sum(axis=0)
    model = LanguageModel(languages, (vectors @ weights).astype(np.float32), bias)
    return _calibrate(model, [(label, at, share) for i, label in enumerate(y) if i % 5 == 0 for at, share in pieces[i] if len(at)])


def _calibrate(model: LanguageModel, unseen: list[tuple[int, np.ndarray, np.ndarray]]) -> LanguageModel:
    if len(unseen) < 30:
        return model
    logits = np.array([share @ model.scores[at] for _, at, share in unseen]) + model.bias
    right = np.arange(len(unseen)), [label for label, _, _ in unseen]
    model.temperature = float(min(np.geomspace(0.25, 8, 41), key=lambda t: -np.log(_softmax(logits / t)[right] + 1e-12).mean()))
    model.bar = min(HIGHEST_BAR, float(np.quantile(_softmax(logits / model.temperature).max(axis=1), REJECTED_SHARE)))
    return model


def learn_languages(labelled: DataFrame) -> LanguageModel | None:
    """A model of the non-null ``lang`` of ``labelled`` (doc_id, text, lang), or None without labelled text."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                words = text.split()
                if _has_letter(text):
                    found = [subword_shares(piece) for piece in (text, *(b" ".join(words[a:b]) for a, b in PIECES))]
                    rows.append((lang, *([pair[k].astype(kind).tobytes() for pair in found] for k, kind in enumerate(_SENT))))
            yield pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.string(), *[pa.list_(pa.binary())] * 2))],
                                  names=["lang", "subwords", "shares"])

    sample = about(labelled.where("lang IS NOT NULL AND text IS NOT NULL"), SAMPLE_TEXTS).select("lang", F.col("text").cast("binary"))
    rows = sorted(tuple(r) for r in sample.mapInArrow(extract, "lang string, subwords array<binary>, shares array<binary>").collect())
    order = np.random.default_rng(1).permutation(len(rows))
    pieces = [[tuple(np.frombuffer(x, kind) for x, kind in zip(pair, _SENT, strict=True)) for pair in zip(*rows[i][1:], strict=True)] for i in order]
    return fit(pieces, [rows[i][0] for i in order]) if rows else None


def _has_letter(text: bytes) -> bool:
    return bool(re.search(rb"[A-Za-z]", text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def _prediction(docs: DataFrame, model: LanguageModel | None) -> Column:
    """lang_pred, score and rejected of the text of ``docs``, as one column."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size, whatever the corpus

    @F.pandas_udf("struct<lang_pred:string,score:double,rejected:boolean>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([_predict(text, shared.value) for text in texts], columns=["lang_pred", "score", "rejected"])

    return predict(F.col("text").cast("binary"))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score (probability of that language) and rejected of each row of ``docs`` (doc_id, text)."""
    return docs.select("doc_id", _prediction(docs, model).alias("found")).select("doc_id", "found.*")


def keep_known(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The rows of ``docs`` that the model does not reject, all columns as they were; all rows without a model."""
    return docs.where(~_prediction(docs, model)["rejected"]) if model else docs


def _predict(text: bytes | None, model: LanguageModel | None) -> tuple[str, float, bool]:
    if model is None or text is None or not _has_letter(text):
        return UNKNOWN, 0.0, model is not None
    p = model.probabilities(text)
    return model.languages[p.argmax()], float(p.max()), bool(p.max() < model.bar and _parts_score(text, model) < model.bar)


def _parts_score(text: bytes, model: LanguageModel) -> float:
    """Mean probability of the likeliest language over the parts of a text that have letters."""
    words = text.split()
    parts = (b" ".join(words[i:i + PART_WORDS]) for i in range(0, len(words), PART_WORDS))
    return float(np.mean([model.probabilities(part).max() for part in parts if _has_letter(part)]))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, by a model that has not learnt from a third of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    found = identify(docs.select("doc_id", "text"), learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
