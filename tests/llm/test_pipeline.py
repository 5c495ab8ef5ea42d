"""The whole pipeline over the smallest tables: every stage keeps the columns, and sound text stays."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from basketry.session import materialize


def test_stages(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, _ = materialize(stage(spark, docs, tables))
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[1] == counts[0] and counts[2] < counts[1] and counts[-1] > 0.6 * counts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_stages_without_labels_and_with_further_columns(spark, data_root, scratch):
    """Nothing is known of languages and labels, and columns bear names that operators use themselves."""
    names = ["score", "lang_pred", "rejected", "_id", "_sha", "copy_key", "stays", "kept", "row", "times", "rate", "copies", "node", "component"]
    tables = os.path.join(scratch, "unlabelled")
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).withColumn("lang", F.lit(None).cast("string"))
    docs = docs.select("*", *(F.col("doc_id").alias(name) for name in names))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.001", "labels.parquet"))
    labels.limit(0).write.parquet(os.path.join(tables, "labels.parquet"))
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, _ = materialize(stage(spark, docs.union(docs.limit(1)), tables))
        assert docs.columns[-len(names):] == names and docs.where(" OR ".join(f"`{name}` <> doc_id" for name in names)).count() == 0
        counts.append(docs.count())
    assert counts[1] == counts[0] + 1 and counts[2] < counts[1] and counts[4] == counts[3] + 1
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tables).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_only_the_last_table_stays(spark, data_root):
    def pipeline_tables() -> int:
        folder = os.path.join(spark.sparkContext.getCheckpointDir().removeprefix("file:"), "basketry-tables")
        return sum("text" in spark.read.parquet(os.path.join(folder, f)).columns and "source" in spark.read.parquet(os.path.join(folder, f)).columns
                   for f in os.listdir(folder))

    materialize(spark.range(1))
    before = pipeline_tables()
    assert corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001")).count() > 0
    assert pipeline_tables() == before
