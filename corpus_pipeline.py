"""Preparation of a text corpus for training, from raw documents to packed sequences.

Each stage is a function of (spark, docs, tables folder) whose result is written as a table and read
again as the next one's documents. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.llm import exact_dedup, language_id, mixing, near_dedup, packing
from basketry.session import materialize, remove_table


def known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a language that the model knows; all of them where no document's language is known."""
    return language_id.keep_known(docs, language_id.learn_languages(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that shares at least 80 per cent of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def mixed_domains(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Sound documents, and as much toxic and poor text as the target weights allow; all of them without labels."""
    return mixing.take_mixed(docs, mixing.labelled_domains(docs, spark.read.parquet(f"{tables}/labels.parquet")))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Training sequences of at most 2048 tokens, a row for each piece of a document."""
    return packing.pack_documents(docs, packing.word_vocabulary())


STAGES = [
    ("language ID", known_languages),
    ("exact deduplication", distinct_texts),
    ("near deduplication", distinct_contents),
    ("mixing to target weights", mixed_domains),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table in the folder ``tables``; only the last stage's table stays."""
    docs, before = spark.read.parquet(f"{tables}/documents.parquet"), None
    for _, stage in STAGES:
        docs, path = materialize(stage(spark, docs, tables))
        if before:
            remove_table(spark, before)
        before = path
    return docs
