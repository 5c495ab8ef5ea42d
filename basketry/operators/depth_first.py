"""Frequent sets of every size, mined depth first.

Each item is mined apart from the others, in the transactions that hold it: every set grows by one more common item at a time,
going deep into one path before it turns to the next. So a task holds the transactions of one path only, and no set is looked
at that is not frequent over all transactions, however low the threshold.

The number of shuffles does not grow with the size of the sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketry.operators.mining import check_min_support
from basketry.operators.prefix_mining import ENTRIES, mine


def depth_first_itemsets(pairs: DataFrame, min_support: int, max_size: int | None = None, block: int = ENTRIES) -> DataFrame:
    """(items, support) of the frequent sets of up to ``max_size`` items, exactly.

    ``block`` is the number of items that one task holds, in all transactions of a path. A path with more is dealt out by
    its next item.
    """
    check_min_support(min_support)
    if block < 1 or (max_size is not None and max_size < 1):
        raise ValueError("block and max_size must be at least 1")
    return mine(pairs, int(min_support), 1, max_size, entries=block)
