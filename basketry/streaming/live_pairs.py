"""Shared invoices of product pairs, kept current from the state of each invoice on the till feed.

The stream keeps, for every invoice, the latest message of each of its lines. A batch of messages changes the products of
some invoices, and each product that comes or goes changes the support of its pairs with the other products there. Only
these changes are written, so a batch costs what its own invoices cost, however long the feed has run. They are written as a
partition named by the batch, which a repeated batch replaces; the sum of all changes is the support.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from basketry.operators.mining import check_min_support
from basketry.session import new_run_dir, path_exists
from basketry.sources.till_feed import parse_messages, usable_messages
from basketry.streaming.feed import FEED_GLOB, feed_stream, write_batch

_STATE = "keys array<string>, offsets array<long>, items array<string>"
_CHANGES = "item string, change int, others array<string>"


def changed_products(before: set[str], after: set[str]) -> list[tuple[str, int, list[str]]]:
    """(product, -1 or 1, the products it forms a pair with) of each step from one basket to the other."""
    basket, steps = set(before), []
    for item in sorted(before - after):
        basket.remove(item)
        steps.append((item, -1, sorted(basket)))
    for item in sorted(after - before):
        steps.append((item, 1, sorted(basket)))
        basket.add(item)
    return steps


def _update_invoice(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take the messages of one invoice into its state, and give the changes of its products."""
    lines = {k: (offset, item) for k, offset, item in zip(*state.get, strict=True)} if state.exists else {}
    before = {item for _, item in lines.values() if item is not None}
    for batch in batches:
        for key, offset, item in zip(batch["key"], batch["offset"], batch["item"], strict=True):
            if key not in lines or offset > lines[key][0]:
                lines[key] = (int(offset), None if pd.isna(item) else item)
    state.update((list(lines), [offset for offset, _ in lines.values()], [item for _, item in lines.values()]))
    after = {item for _, item in lines.values() if item is not None}
    yield pd.DataFrame(changed_products(before, after), columns=["item", "change", "others"])


def run_live_pairs(spark: SparkSession, folder: str, out_dir: str, glob: str = FEED_GLOB, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume all available messages; returns (items, support) of every pair on at least one current invoice.

    A line belongs to the invoice named by its key. A further run with the same ``out_dir`` reads new messages only.
    """
    messages = usable_messages(parse_messages(feed_stream(spark, folder, glob, max_files_per_trigger)))
    lines = messages.select(F.substring_index("key", "/", 1).alias("invoice"), "key", "offset", F.col("stock_code").alias("item"))
    changes = lines.groupBy("invoice").applyInPandasWithState(_update_invoice, _CHANGES, _STATE, "update", GroupStateTimeout.NoTimeout)
    written = f"{out_dir}/pair_changes"

    def write(batch: DataFrame, batch_id: int) -> None:
        pairs = batch.select("change", F.explode("others").alias("other"), "item")
        summed = pairs.groupBy(F.array_sort(F.array("item", "other")).alias("items")).agg(F.sum("change").alias("change"))
        write_batch(summed.where("change <> 0"), written, batch_id)

    query = (changes.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", f"{out_dir}/_checkpoints/pair_changes").trigger(availableNow=True).start())
    query.awaitTermination()
    if not path_exists(spark, written):
        return spark.createDataFrame([], "items array<string>, support long")
    schema = "items array<string>, change long, batch int"
    return (spark.read.schema(schema).parquet(written).groupBy("items").agg(F.sum("change").alias("support")).where("support > 0"))


def live_pair_support(spark: SparkSession, tables_dir: str, min_support: int = 2, out_dir: str | None = None) -> DataFrame:
    """(items, support) of pairs on at least ``min_support`` current invoices of the feed, counted as its messages arrive."""
    check_min_support(min_support)
    return run_live_pairs(spark, tables_dir, out_dir or new_run_dir(spark, "live-pairs")).where(F.col("support") >= min_support)
