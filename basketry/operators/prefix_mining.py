"""Frequent sets mined in the baskets of one item at a time.

Frequent items are numbered by falling support, and a transaction becomes one ascending array of those numbers. Each item
then gets, from every transaction that holds it, the part of the array before it: the items more common than itself. All
larger frequent sets whose rarest item it is are found in these parts, so each item is mined apart from all others, and a set
is counted in one place only. Very common items have many parts, but short ones.

What is shuffled is one part per basket line, whatever the size and the number of the sets. The parts of an item travel packed, all
those of many transactions in one row. An item whose parts are too many for one task is dealt out again, by the next item of its sets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.encoding import dense_numbering
from basketry.session import materialize, remove_table, shuffle_partitions

#: Items in all the parts that one task mines together, at most.
ENTRIES = 4_000_000
#: Pairs of items that are counted together, at most, unless they are those of one item.
PAIRS = 1 << 20
#: Transactions packed in one row, and those of a set that are given in one row, at most.
TIDS = 65_536
#: Sets of up to this many items get the names of their items by one join for each place.
PLACES = 4


def _grow(items: np.ndarray, lengths: np.ndarray, rows: np.ndarray, least: int, fewest: int, most: int | None,
          with_rows: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(sets, supports, rows) of the frequent sets of ``fewest`` to ``most`` items in baskets laid end to end, each ascending.

    They come in blocks of sets of one size, a set in each line of ``sets``. ``rows`` numbers the baskets. With ``with_rows``
    a block has the baskets of its first set, then those of the next, and so on. Pairs are counted for many items at once.
    """
    counts = np.bincount(items)
    common = np.flatnonzero(counts >= least)
    supports, width = counts[common], len(common)
    place = np.full(len(counts), -1)
    place[common] = np.arange(width)
    items, basket = place[items], np.repeat(np.arange(len(lengths)), lengths)
    kept = items >= 0
    items, basket = items[kept], basket[kept]
    order = np.argsort(items, kind="stable")
    if fewest <= 1 and width:
        yield common[:, None], supports, rows[basket[order]] if with_rows else rows[:0]
    if width < 2 or most == 1:
        return
    before = order - np.searchsorted(basket, np.arange(len(lengths)))[basket[order]]
    ends = np.concatenate([[0], np.cumsum(supports)])
    upto = np.concatenate([[0], np.cumsum(before)])[ends]
    begin = 0
    while begin < width:
        end = min(np.searchsorted(upto, upto[begin] + PAIRS, "right") - 1, begin + PAIRS // width)
        end = max(begin + 1, end)
        at, more = order[ends[begin]:ends[end]], before[ends[begin]:ends[end]]
        other = items[np.repeat(at - np.cumsum(more), more) + np.arange(more.sum())]
        pair = np.repeat((items[at] - begin) * width, more) + other
        together = np.bincount(pair, minlength=1)
        found = np.flatnonzero(together >= least)
        if len(found):
            first, second = found // width + begin, found % width
            often = together[pair] >= least if with_rows or most != 2 else None
            if fewest <= 2:
                held = rows[:0]
                if with_rows:
                    held = rows[np.repeat(basket[at], more)[often][np.argsort(pair[often], kind="stable")]]
                yield np.column_stack([common[first], common[second]]), together[found], held
            if most != 2:
                inside = np.concatenate([[0], np.cumsum(often)])[np.concatenate([[0], np.cumsum(more)])]
                other, sizes = other[often], np.diff(inside)
                for item in (begin + np.flatnonzero(np.bincount(first - begin) > 1)).tolist():
                    a, b = ends[item] - ends[begin], ends[item + 1] - ends[begin]
                    wide = sizes[a:b] > 1
                    larger = _grow(other[inside[a]:inside[b]][np.repeat(wide, sizes[a:b])], sizes[a:b][wide], rows[basket[at[a:b][wide]]],
                                   least, max(2, fewest - 1), None if most is None else most - 1, with_rows)
                    for sets, n, where in larger:
                        yield np.column_stack([np.full(len(sets), common[item]), common[sets]]), n, where
        begin = end


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)


def _packed(batches: Iterator[pa.RecordBatch], by: list[str], with_tids: bool) -> Iterator[pa.RecordBatch]:
    """(path, sizes, items[, tids]) of (by..., code) rows: the baskets of many transactions end to end in each row.

    All rows of a transaction, which the columns ``by`` name, are in the same partition. A basket's codes are distinct and ascending.
    """
    held = list(batches)
    if not sum(b.num_rows for b in held):
        return
    rows = pa.Table.from_batches(held)
    basket = np.zeros(len(rows), np.int64)
    for column in by:
        named = rows[column].combine_chunks().dictionary_encode()
        basket = basket * len(named.dictionary) + named.indices.to_numpy()
        if len(by) > 1:
            basket = np.unique(basket, return_inverse=True)[1]
    code = rows["code"].to_numpy()
    width = int(code.max()) + 1
    numbers, items = np.divmod(np.unique(basket * width + code), width)
    starts = np.append(np.flatnonzero(np.diff(numbers, prepend=-1)), len(items))
    if with_tids:
        tids = rows["tid"].combine_chunks().take(pa.array(np.unique(basket, return_index=True)[1]))
    for begin in range(0, len(starts) - 1, TIDS):
        ends = starts[begin:begin + TIDS + 1]
        sizes = np.diff(ends)
        out = {"path": pa.array([None], pa.string()), "sizes": _lists(pa.array(sizes, pa.int32()), [len(sizes)]),
               "items": _lists(pa.array(items[ends[0]:ends[-1]].astype(code.dtype)), [ends[-1] - ends[0]])}
        if with_tids:
            out["tids"] = _lists(tids.slice(begin, len(sizes)), [len(sizes)])
        yield pa.RecordBatch.from_pydict(out)


def _dealt(batches: Iterator[pa.RecordBatch], with_tids: bool, only_counts: bool) -> Iterator[pa.RecordBatch]:
    """The packed baskets dealt out by each of their items: the path with that item, and the part of every basket before it.

    With ``only_counts`` come (path, support, entries): the number of these parts and of the items in them.
    """
    for row in (batch.slice(at, 1) for batch in batches for at in range(batch.num_rows)):
        sizes, items = row["sizes"].flatten().to_numpy(), row["items"].flatten().to_numpy()
        begun, path = np.cumsum(sizes) - sizes, row["path"][0].as_py()
        order = np.argsort(items, kind="stable")
        basket = np.repeat(np.arange(len(sizes)), sizes)[order]
        before = order - begun[basket]

        def paths(codes: np.ndarray) -> pa.Array:
            return pa.array([f"{path},{c}" if path else str(c) for c in codes.tolist()], pa.string())

        if only_counts:
            codes, first, support = np.unique(items[order], return_index=True, return_counts=True)
            entries = np.add.reduceat(before, first) if len(first) else first
            yield pa.RecordBatch.from_pydict({"path": paths(codes), "support": pa.array(support, pa.int64()), "entries": pa.array(entries, pa.int64())})
            continue
        if not (with_tids and path):  # an empty part tells only that its transaction holds the path
            order, basket, before = order[before > 0], basket[before > 0], before[before > 0]
        upto, begin = np.cumsum(before), 0
        while begin < len(order):
            end = max(begin + 1, int(np.searchsorted(upto, upto[begin] + PAIRS)))
            code, where, n = items[order[begin:end]], basket[begin:end], before[begin:end]
            first = np.flatnonzero(np.diff(code.astype(np.int64), prepend=-1))
            parts = np.diff(np.append(first, len(code)))
            held = items[np.repeat(begun[where] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            out = {"path": paths(code[first]), "sizes": _lists(pa.array(n, pa.int32()), parts), "items": _lists(pa.array(held), np.add.reduceat(n, first))}
            if with_tids:
                out["tids"] = _lists(row["tids"].flatten().take(pa.array(where)), parts)
            yield pa.RecordBatch.from_pydict(out)
            begin = end


def _sets_of(parts: pa.Table, min_support: int, min_size: int, max_size: int | None, with_tids: bool) -> pa.Table:
    """(codes, support[, tids]) of the frequent sets that grow from the one path of ``parts``."""
    path = [int(code) for code in parts["path"][0].as_py().split(",")]
    items, lengths = (parts[c].combine_chunks().flatten().to_numpy() for c in ("items", "sizes"))
    if not len(items):
        items, lengths = np.zeros(0, int), lengths[:0]
    # Few items with high codes are numbered anew, so that counting takes no longer than reading them.
    names, items = np.unique(items, return_inverse=True) if items.max(initial=0) >= len(items) else (np.arange(items.max() + 1), items)
    most = None if max_size is None else max_size - len(path)
    none = np.zeros(0, int)
    codes, sizes, supports, pieces, tids = [none.astype(np.int32)], [none], [none], [none], [none]
    for sets, n, rows in _grow(items, lengths, np.arange(len(lengths)), min_support, min_size - len(path), most, with_tids):
        found = np.column_stack([np.tile(np.array(path, np.int32), (len(sets), 1)), names[sets].astype(np.int32)])
        if with_tids:
            again = -(-n // TIDS)
            piece = np.full(again.sum(), TIDS)
            piece[np.cumsum(again) - 1] = n - (again - 1) * TIDS
            found, n = np.repeat(found, again, axis=0), np.repeat(n, again)
            pieces.append(piece)
            tids.append(rows)
        codes.append(found.ravel())
        sizes.append(np.full(len(found), found.shape[1]))
        supports.append(n)
    out = {"codes": _lists(pa.array(np.concatenate(codes)), np.concatenate(sizes)), "support": pa.array(np.concatenate(supports), pa.int64())}
    if with_tids:
        out["tids"] = _lists(parts["tids"].combine_chunks().flatten().take(pa.array(np.concatenate(tids))), np.concatenate(pieces))
    return pa.table(out)


def mine(pairs: DataFrame, min_support: int, min_size: int = 1, max_size: int | None = None, segments: Sequence[str] = (),
         with_tids: bool = False, apart: DataFrame | None = None, entries: int = ENTRIES) -> DataFrame:
    """(segments..., items, support) of the frequent sets of (segments..., tid, item) rows, ``items`` ascending.

    With ``with_tids``, which needs sets of two or more items, they have their transactions as ``tids``, in one or more rows.
    Sets that hold one of the ascending pairs ``items`` of ``apart`` are left out. A task mines parts with ``entries`` items at most, unless one path of items cannot be dealt out further.
    """
    if with_tids and min_size < 2:
        raise ValueError("transactions are given for sets of two or more items only")
    keys, tables, tasks = list(segments), [], shuffle_partitions(pairs.sparkSession)

    def write(df: DataFrame) -> DataFrame:
        table, path = materialize(df)
        tables.append(path)
        return table

    lines = pairs.select(*keys, "tid", "item").where("tid IS NOT NULL AND item IS NOT NULL")
    # An item has at least as many lines as transactions, and lines are counted before anything is shuffled.
    listed = lines.groupBy(*keys, "item").agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") >= min_support)
    numbered = dense_numbering(listed.withColumn("_rarity", -F.col("lines")), ["_rarity"], "code")
    numbered = write(numbered.select(*keys, "item", F.col("code").cast("int").alias("code")))
    narrow = "smallint" if numbered.count() < 1 << 15 else "int"  # most of what is shuffled are codes
    tid = f", tids array<{pairs.schema['tid'].dataType.simpleString()}>" if with_tids else ""
    packed = f"path string, sizes array<int>, items array<{narrow}>{tid}"
    coded = lines.join(numbered, [*keys, "item"]).select(*keys, "tid", F.col("code").cast(narrow).alias("code"))
    parts = write(coded.repartition(*keys, "tid").mapInArrow(lambda rows: _packed(rows, [*keys, "tid"], with_tids), packed))
    found, singles, size = [], None, 1
    while True:
        each = parts.mapInArrow(lambda rows: _dealt(rows, with_tids, False), packed)
        paths = write(parts.mapInArrow(lambda rows: _dealt(rows, with_tids, True), "path string, support long, entries long")
                      .groupBy("path").agg(F.sum("support").alias("support"), F.sum("entries").alias("entries"))
                      .where(F.col("support") >= min_support))
        if size == 1 and min_size == 1:
            singles = (paths.select(F.col("path").cast("int").alias("code"), "support").join(numbered, "code")
                       .select(*keys, F.array("item").alias("items"), "support"))
        if size >= max(2, min_size):
            whole = paths.select("path", "support")
            if with_tids:
                whole = whole.join(each.select("path", "tids"), "path")
            found.append(whole.select(F.split("path", ",").cast("array<int>").alias("codes"), "support", *(["tids"] if with_tids else [])))
        if size == max_size:
            break
        large = paths.where(F.col("entries") > entries).select("path")
        any_large = not large.isEmpty()
        small = each.join(paths.where(F.col("entries") <= entries).select("path"), "path", "left_semi")
        # Paths differ much in what there is to mine, so they are dealt to all tasks, however little is shuffled.
        mined = (small.repartition(tasks, "path").groupBy("path")
                 .applyInArrow(lambda rows: _sets_of(rows, min_support, min_size, max_size, with_tids), f"codes array<int>, support long{tid}"))
        found.append(write(mined))
        if not any_large:
            break
        parts = write(each.join(large, "path", "left_semi"))
        size += 1
    if found and apart is not None:
        found = [_without(reduce(DataFrame.unionByName, found), apart, numbered)]
    result = _named(found, numbered, keys, with_tids, max_size) if found else None
    if min_size == 1:
        result = singles if result is None else singles.unionByName(result)
    result, _ = materialize(result)
    for path in tables:
        remove_table(pairs.sparkSession, path)
    return result


def _named(found: list[DataFrame], numbered: DataFrame, keys: list[str], with_tids: bool, max_size: int | None) -> DataFrame:
    """The found sets with their items and segments in place of the codes."""
    sets = reduce(DataFrame.unionByName, found)
    columns = [*keys, "items", "support", *(["tids"] if with_tids else [])]
    if max_size is not None and max_size <= PLACES:  # the few items are sent to the sets, which need not move
        for at in range(max_size):
            name = numbered.select(F.col("code").alias("_code"), F.col("item").alias(f"_{at}"), *(keys if at == 0 else []))
            sets = sets.join(name, F.get("codes", F.lit(at)) == F.col("_code"), "left").drop("_code")
        return sets.withColumn("items", F.array_sort(F.array_compact(F.array(*[f"_{at}" for at in range(max_size)])))).select(*columns)
    members = (sets.select("codes").distinct() if with_tids else sets).withColumn("code", F.explode("codes"))
    by = ["codes"] if with_tids else ["codes", "support"]
    named = (members.join(numbered, "code").groupBy(*by)
             .agg(F.array_sort(F.collect_list("item")).alias("items"), *[F.first(k).alias(k) for k in keys]))
    return (sets.join(named, "codes") if with_tids else named).select(*columns)


def _without(sets: DataFrame, apart: DataFrame, numbered: DataFrame) -> DataFrame:
    """The found sets that hold none of the pairs of items ``apart``."""
    code = numbered.select("item", "code")
    pairs = (apart.select(F.col("items")[0].alias("item"), F.col("items")[1].alias("other"))
             .join(code, "item").join(code.select(F.col("item").alias("other"), F.col("code").alias("with")), "other")
             .select(F.greatest("code", "with").alias("a"), F.least("code", "with").alias("b")))
    # The codes of a set fall, as it grows from its rarest item.
    each = sets.select("codes", F.posexplode("codes").alias("at", "a"))
    both = each.select("codes", "a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("b"))
    return sets.join(both.join(pairs, ["a", "b"], "left_semi").select("codes"), "codes", "left_anti")
