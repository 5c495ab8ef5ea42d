"""Inverted indexes as bitmaps, and supports counted on them bit by bit.

Transactions are numbered, and an item's transactions become one bitmap of fixed size for each range of 32,768 numbers. So no
value grows with the number of an item's transactions, as an array of them would. The transactions that hold a whole set are
the bits set in the bitmaps of all its items.

Very many pairs can be asked for at once. They are counted range by range: a task holds the bitmaps of one range and counts all
pairs of items that meet there, so no bitmap is copied to each of the pairs it is part of.

A bitmap takes 4 KB however few bits are set, so the index suits items on many transactions. It is written compressed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.encoding import dense_numbering
from basketry.operators.occurrences import normalized_sets
from basketry.operators.tidsets import distinct_pairs


def item_bitmaps(pairs: DataFrame) -> DataFrame:
    """(item, block, bitmap): each item's transactions, one bitmap for each range of transaction numbers with any of them."""
    held = distinct_pairs(pairs)
    numbers = dense_numbering(held.select("tid").distinct(), ["tid"], "number")
    numbered = held.join(numbers, "tid").select("item", F.bitmap_bucket_number("number").alias("block"), F.bitmap_bit_position("number").alias("bit"))
    return numbered.groupBy("item", "block").agg(F.bitmap_construct_agg("bit").alias("bitmap"))


def _pairs_of_block(rows: pa.Table) -> pa.Table:
    """(first, second, n) of every two items that share transactions of the one range in ``rows``; n is their number."""
    rows = rows.sort_by("item")
    bitmaps = np.stack([np.frombuffer(b.as_py(), np.uint8) for b in rows["bitmap"]])
    words, bits = bitmaps.view(np.uint64), np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    # The items of each transaction, end to end and ascending, and where each bit of an item stands among them.
    places = np.concatenate([np.flatnonzero(np.unpackbits(b, bitorder="little")) for b in bitmaps])
    order = np.argsort(places, kind="stable")
    items = np.repeat(np.arange(len(bitmaps)), bits)[order]
    ends = np.searchsorted(places[order], places, side="right")
    at = np.empty(len(order), np.int64)
    at[order] = np.arange(len(order))
    firsts, seconds, counts, upto = [], [], [], np.cumsum(bits)
    for item, (begin, end) in enumerate(zip(upto - bits, upto)):
        later = ends[begin:end] - at[begin:end] - 1
        if later.sum() < (len(words) - item) * words.shape[1]:
            inside = np.repeat(at[begin:end] + 1 - np.cumsum(later) + later, later) + np.arange(later.sum())
            found, n = np.unique(items[inside], return_counts=True)
        else:  # so many items meet here that comparing whole bitmaps is cheaper
            n = np.bitwise_count(words[item + 1:] & words[item]).sum(axis=1, dtype=np.int64)
            found = np.flatnonzero(n) + item + 1
            n = n[n > 0]
        firsts.append(np.full(len(found), item))
        seconds.append(found)
        counts.append(n)
    names = rows["item"].combine_chunks()
    return pa.table({"first": names.take(pa.array(np.concatenate(firsts))), "second": names.take(pa.array(np.concatenate(seconds))),
                     "n": pa.array(np.concatenate(counts), pa.int64())})


def pair_supports(bitmaps: DataFrame) -> DataFrame:
    """(items, support) of every two items with a transaction in common, from the index of ``item_bitmaps``."""
    item = bitmaps.schema["item"].dataType.simpleString()
    met = bitmaps.groupBy("block").applyInArrow(_pairs_of_block, f"first {item}, second {item}, n long")
    return met.groupBy("first", "second").agg(F.sum("n").alias("support")).select(F.array("first", "second").alias("items"), "support")


def bitmap_supports(bitmaps: DataFrame, sets: DataFrame) -> DataFrame:
    """(items, support) of requested sets, from the index of ``item_bitmaps``; 0 for sets that no transaction holds.

    Sets are taken as distinct items in ascending order, and empty ones are left out.
    """
    wanted = normalized_sets(sets)
    in_pairs = wanted.where(F.size("items") == 2).select(F.explode("items").alias("item")).distinct()
    pairs = pair_supports(bitmaps.join(in_pairs, "item", "left_semi"))
    members = wanted.where(F.size("items") != 2).select("items", F.explode("items").alias("item"))
    # Of a range in which an item never occurs there is no bitmap, and so no transaction with the whole set.
    shared = (members.join(bitmaps, "item").groupBy("items", "block")
              .agg(F.count(F.lit(1)).alias("present"), F.bitmap_count(F.bitmap_and_agg("bitmap")).alias("n"))
              .where(F.col("present") == F.size("items")))
    supports = shared.groupBy("items").agg(F.sum("n").alias("support")).unionByName(pairs)
    return wanted.join(supports, "items", "left").select("items", F.coalesce("support", F.lit(0)).cast("long").alias("support"))
