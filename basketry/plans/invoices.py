"""Jobs over the invoice line table.

Every function takes a session and the folder holding the tables (``<name>.parquet``) and returns
a DataFrame. Basket lines are the invoice lines with a transaction number and a stock code, both
kept exactly as stored: ``tid`` is the invoice number and ``item`` the stock code. Support is the
number of distinct transactions holding all items of a set; thresholds are absolute and inclusive.
Item ids number all distinct items 1..N in binary (UTF-8 byte) order of their codes.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.dates import utc_date
from basketry.functions.layouts import basket_line, itemset_line, mapping_line
from basketry.operators import encoding, estimates, mining, occurrences, rules, summaries, tidsets, validation
from basketry.operators.graph import connected_components
from basketry.operators.itemsets import distinct_itemsets, itemsets_of_size, with_support
from basketry.session import new_run_dir, reliable_checkpoint
from basketry.sinks.text import write_table, write_text
from basketry.sources.tables import basket_lines, invoice_lines, product_catalog

MIN_SUPPORT = 400


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basket_lines(invoice_lines(spark, tables_dir))


def _encoded(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(basket lines, dictionary, distinct (tid, item=item_id) lines)."""
    pairs = _pairs(spark, tables_dir)
    dictionary = encoding.item_dictionary(pairs)
    encoded = (tidsets.distinct_pairs(pairs).join(dictionary, "item")
               .select("tid", F.col("item_id").alias("item")))
    return pairs, dictionary, encoded


def decode_sets(sets: DataFrame, dictionary: DataFrame, col: str = "items", out: str = "items") -> DataFrame:
    """Replace an array of item ids by the array of their codes (same order, ids ascending)."""
    exploded = sets.select(F.col(col).alias("_key"), F.explode(col).alias("item_id")).distinct()
    decoded = (exploded.join(dictionary, "item_id")
               .groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("item_id", "item"))).alias("_pairs")))
    joined = sets.join(decoded, sets[col] == decoded["_key"])
    return joined.drop("_key").withColumn(out, F.col("_pairs.item")).drop("_pairs")


def encode_sets(sets: DataFrame, dictionary: DataFrame, col: str = "items", out: str = "item_ids") -> DataFrame:
    """Add the ids of an ascending array of codes, aligned with it."""
    exploded = sets.select(F.col(col).alias("_key"), F.explode(col).alias("item")).distinct()
    encoded = (exploded.join(dictionary, "item")
               .groupBy("_key").agg(F.sort_array(F.collect_list("item_id")).alias("_ids")))
    joined = sets.join(encoded, sets[col] == encoded["_key"])
    return joined.drop("_key").withColumnRenamed("_ids", out)


def set_ids(sets: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(items, ids): for each distinct ascending array of codes, the array of their ids.

    Ids number codes in binary order, so the id array is ascending too. Only the items of the
    given sets are looked up, so mining can run on the codes and map just its result.
    """
    return encode_sets(sets.select("items").distinct(), dictionary, "items", "ids")


def _with_ids(sets: DataFrame, dictionary: DataFrame, columns: list[str]) -> DataFrame:
    """``sets`` with ``items`` (codes) replaced by their ids, keeping ``columns`` in order."""
    mapped = sets.join(set_ids(sets, dictionary), "items")
    return mapped.select(*[F.col("ids").alias("items") if c == "items" else F.col(c) for c in columns])


def _with_ids_by_place(sets: DataFrame, dictionary: DataFrame, k: int) -> DataFrame:
    """``sets`` of ``k`` items each, with ids in place of the codes.

    The dictionary is joined once for each place, so sets with long lists of transactions need not be shuffled for it.
    """
    names = reliable_checkpoint(dictionary)
    mapped = sets
    for at in range(k):
        name = names.select(F.col("item").alias("_item"), F.col("item_id").alias(f"_{at}"))
        mapped = mapped.join(name, F.get("items", F.lit(at)) == F.col("_item")).drop("_item")
    ids = F.array(*[f"_{at}" for at in range(k)]).alias("items")
    return mapped.select(*[ids if c == "items" else F.col(c) for c in sets.columns])


# Sources, dictionaries and baskets

def transaction_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tid, item) of every basket line, repeated rows kept."""
    return _pairs(spark, tables_dir)


def item_tidsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(item, tids): each item's distinct transactions, ascending."""
    return tidsets.item_tidsets(_pairs(spark, tables_dir))


def item_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(item_id, item) for every distinct item."""
    return encoding.item_dictionary(_pairs(spark, tables_dir))


def encoded_tidsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(item_id, tids): the inverted index by item id."""
    pairs = _pairs(spark, tables_dir)
    return tidsets.encoded_tidsets(pairs, encoding.item_dictionary(pairs))


def occurrence_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(occurrence_id, item): one id per basket line in (tid, item) order."""
    return encoding.occurrence_dictionary(_pairs(spark, tables_dir))


def occurrence_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tid, ids): each transaction's occurrence ids."""
    return encoding.occurrence_baskets(_pairs(spark, tables_dir))


def encoded_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tid, items): each transaction's distinct item ids, ascending; the input form for mining."""
    _, _, encoded = _encoded(spark, tables_dir)
    return encoded.groupBy("tid").agg(F.sort_array(F.collect_list("item")).alias("items"))


def basket_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(basket_size, invoices, lines): how many transactions hold how many distinct items."""
    pairs = _pairs(spark, tables_dir)
    per_tid = pairs.groupBy("tid").agg(F.countDistinct("item").alias("basket_size"),
                                       F.count(F.lit(1)).alias("lines"))
    return (per_tid.groupBy("basket_size")
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("lines").alias("lines"))
            .select(F.col("basket_size").cast("long"), F.col("invoices").cast("long"), F.col("lines").cast("long")))


def dictionary_text_sink(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write 'id -> item' lines in id order; returns the written lines."""
    path = path or new_run_dir(spark, "dictionary-text")
    dictionary = encoding.item_dictionary(_pairs(spark, tables_dir))
    write_text(dictionary, path, mapping_line(F.col("item_id"), F.col("item")).alias("value"), [F.col("item_id")])
    return spark.read.text(path)


def basket_text_sink(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write '(tid,[ids])' lines of the occurrence baskets; returns the written lines."""
    path = path or new_run_dir(spark, "basket-text")
    baskets = encoding.occurrence_baskets(_pairs(spark, tables_dir))
    write_text(baskets, path, basket_line(F.col("tid"), F.col("ids")).alias("value"))
    return spark.read.text(path)


# Frequent items, pairs and triples with ids

def frequent_items(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT) -> DataFrame:
    """(item_id, support, tids) of the frequent items."""
    pairs = _pairs(spark, tables_dir)
    return tidsets.frequent_items(pairs, encoding.item_dictionary(pairs), min_support)


def frequent_k_itemsets(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT, k: int = 3) -> DataFrame:
    """(items, support) of the frequent sets of exactly k item ids."""
    pairs = _pairs(spark, tables_dir)
    sets = mining.frequent_k_itemsets(pairs, min_support, k)
    return _with_ids(sets, encoding.item_dictionary(pairs), ["items", "support"])


def pair_candidates(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT) -> DataFrame:
    """(left_id, right_id, items, tids) over the grid of frequent items."""
    pairs = _pairs(spark, tables_dir)
    return tidsets.pair_candidates(pairs, encoding.item_dictionary(pairs), min_support)


def _frequent_sets_with_tids(pairs: DataFrame, min_support: int, k: int) -> DataFrame:
    """(items, support, tids) of the frequent k-sets, items as ids."""
    sets = mining.frequent_k_tidsets(pairs, min_support, k)
    return _with_ids_by_place(sets, encoding.item_dictionary(pairs), k)


def frequent_pairs(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT) -> DataFrame:
    """(items, support, tids) of the frequent pairs of item ids."""
    return _frequent_sets_with_tids(_pairs(spark, tables_dir), min_support, 2)


def frequent_triples(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT) -> DataFrame:
    """(items, support, tids) of the frequent three-item sets of item ids."""
    return _frequent_sets_with_tids(_pairs(spark, tables_dir), min_support, 3)


def _triple_candidates(pairs: DataFrame, min_support: int) -> DataFrame:
    """(items, tids) of the candidate triples in codes."""
    pair_sets = mining.frequent_k_itemsets(pairs, min_support, 2).select("items")
    # Pairs that share an item are joined like the items of a transaction, so a product in very many
    # pairs is split over tasks.
    members = pair_sets.select(F.explode("items").alias("tid"), F.col("items").alias("item"))
    unions = mining.co_occurring_pairs(members).select(F.array_sort(F.array_union("first", "second")).alias("items"))
    unions = distinct_itemsets(itemsets_of_size(unions, 3))
    found = occurrences.set_occurrences(pairs, unions, 3)
    tids = found.groupBy("items").agg(F.sort_array(F.collect_list("tid")).alias("tids"))
    return (unions.join(tids, "items", "left")
            .select("items", F.coalesce("tids", F.array().cast("array<string>")).alias("tids")))


def triple_candidates(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT) -> DataFrame:
    """(items, tids): three-item unions of two frequent pairs that share an item.

    Candidates come from a join of the frequent pairs on their shared item; their transactions
    are found by matching the candidates against the baskets (possibly none).
    """
    pairs = _pairs(spark, tables_dir)
    return _with_ids(_triple_candidates(pairs, min_support), encoding.item_dictionary(pairs), ["items", "tids"])


def itemset_support(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT) -> DataFrame:
    """(items, support, tids): every candidate triple with its support, frequent or not (0 included)."""
    pairs = _pairs(spark, tables_dir)
    counted = with_support(_triple_candidates(pairs, min_support))
    return _with_ids(counted, encoding.item_dictionary(pairs), ["items", "support", "tids"])


def itemsets_by_support(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT) -> DataFrame:
    """(pos, items, support): frequent triples ranked by support, ties by items."""
    pairs = _pairs(spark, tables_dir)
    found = mining.frequent_k_itemsets(pairs, min_support, 3)
    sets = _with_ids(found, encoding.item_dictionary(pairs), ["items", "support"]).withColumn("_neg", -F.col("support"))
    ranked = encoding.dense_numbering(sets, ["_neg", "items"], "pos")
    return ranked.select("pos", "items", "support")


def frequent_itemset_count(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT) -> DataFrame:
    """(n): number of frequent three-item sets."""
    sets = mining.frequent_k_itemsets(_pairs(spark, tables_dir), min_support, 3)
    return sets.agg(F.count(F.lit(1)).cast("long").alias("n"))


def itemset_text_sink(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT,
                      path: str | None = None) -> DataFrame:
    """Write '([ids],support,[tids])' lines of the frequent triples, by support then items."""
    path = path or new_run_dir(spark, "itemset-text")
    sets = _frequent_sets_with_tids(_pairs(spark, tables_dir), min_support, 3)
    line = itemset_line(F.col("items"), F.col("support"), F.col("tids")).alias("value")
    write_text(sets, path, line, [F.desc("support"), F.asc("items")])
    return spark.read.text(path)


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT,
                      min_size: int = 1, max_size: int | None = None) -> DataFrame:
    """(items, support) of the frequent sets of item ids of every size in range."""
    pairs = _pairs(spark, tables_dir)
    sets = mining.frequent_itemsets(pairs, min_support, min_size, max_size)
    return _with_ids(sets, encoding.item_dictionary(pairs), ["items", "support"])


def itemset_occurrences(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT) -> DataFrame:
    """(items, tid): one row per frequent triple and transaction holding it."""
    pairs = _pairs(spark, tables_dir)
    mining.check_min_support(min_support)
    found = mining.mine(pairs, int(min_support), 3, 3, with_tids=True).select("items", "tids")
    return _with_ids_by_place(found, encoding.item_dictionary(pairs), 3).select("items", F.explode("tids").alias("tid"))


def line_triple_mining(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT,
                       out_dir: str | None = None) -> DataFrame:
    """The triple-mining job: write the decoded triples and the dictionary as tables.

    Writes ``<out_dir>/triples`` (items, item_ids, support) and ``<out_dir>/dictionary``
    (item_id, item), each replacing earlier output, and returns the written triples. Their number is
    reported in ``<out_dir>/report`` (triples).
    """
    out_dir = out_dir or new_run_dir(spark, "line-triples")
    pairs = _pairs(spark, tables_dir)
    dictionary = encoding.item_dictionary(pairs)
    sets = mining.frequent_k_itemsets(pairs, min_support, 3)
    result = encode_sets(sets, dictionary).select("items", "item_ids", F.col("support").cast("long"))
    write_table(dictionary, f"{out_dir}/dictionary")
    write_table(result, f"{out_dir}/triples")
    written = spark.read.parquet(f"{out_dir}/triples")
    write_table(written.agg(F.count(F.lit(1)).alias("triples")), f"{out_dir}/report")
    return written


def item_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(item, tid): the inverted index with one row per product and invoice, for products on most invoices."""
    return _pairs(spark, tables_dir).select("item", "tid").distinct()


def relative_support_itemsets(spark: SparkSession, tables_dir: str, min_share: float | str = "0.0035") -> DataFrame:
    """(items, support, share): frequent sets of any size at a threshold relative to the number of invoices.

    The share is read as a decimal number, so a set exactly at the threshold is in.
    """
    pairs = _pairs(spark, tables_dir)
    invoices = pairs.select("tid").distinct().count()
    least = max(1, math.ceil(Decimal(str(min_share)) * invoices))
    sets = mining.frequent_itemsets(pairs, least, 1, None)
    return sets.select("items", F.col("support").cast("long"), (F.col("support") / F.lit(max(1, invoices))).alias("share"))


def decoded_triples(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT) -> DataFrame:
    """(items, descriptions, support): frequent triples with catalog names (null when unknown)."""
    sets = mining.frequent_k_itemsets(_pairs(spark, tables_dir), min_support, 3)
    catalog = product_catalog(spark, tables_dir).select(F.col("stock_code").alias("item"), "description")
    exploded = sets.select("items", F.posexplode("items").alias("pos", "item"))
    named = (exploded.join(catalog, "item", "left")
             .groupBy("items").agg(F.sort_array(F.collect_list(F.struct("pos", "description"))).alias("_d")))
    return (sets.join(named, "items")
            .select("items", F.col("_d.description").alias("descriptions"), F.col("support").cast("long")))


# Frequent sets by code

def top_pairs(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """(rank, items, support) of the k pairs bought together most often."""
    return mining.top_k_pairs(_pairs(spark, tables_dir), k)


# Product sets whose support is checked by the lookup job: the carrier bag alone, with postage,
# a repeated code, a lower-case variant, an empty code and a code absent from the data.
LOOKUP_SETS = [["47566K"], ["47566K", "POST"], ["POST", "47566K", "POST"], ["47566k"], [""], ["NO-SUCH-CODE"],
               ["47566K", "POST", "NO-SUCH-CODE"]]


def itemset_support_lookup(spark: SparkSession, tables_dir: str, sets: list[list[str]] | DataFrame | None = None) -> DataFrame:
    """(items, support, tids) of requested product sets (a list of code lists or a DataFrame with ``items``)."""
    requested = sets if sets is not None else LOOKUP_SETS
    if not isinstance(requested, DataFrame):
        requested = spark.createDataFrame([(list(s),) for s in requested], "items array<string>")
    return occurrences.set_supports(_pairs(spark, tables_dir), requested)


def pair_rules(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT) -> DataFrame:
    """(antecedent, consequent, support, confidence, lift) for both directions of each frequent pair."""
    pairs = _pairs(spark, tables_dir)
    n = rules.transaction_count(pairs)
    sets = mining.frequent_itemsets(pairs, min_support, 1, 2)
    singles = tidsets.item_supports(pairs)
    found = sets.where(F.size("items") == 2)
    both = (found.select(F.element_at("items", 1).alias("antecedent"), F.element_at("items", 2).alias("consequent"), "support")
            .unionByName(found.select(F.element_at("items", 2).alias("antecedent"),
                                      F.element_at("items", 1).alias("consequent"), "support")))
    ante = singles.select(F.col("item").alias("antecedent"), F.col("support").alias("_sa"))
    cons = singles.select(F.col("item").alias("consequent"), F.col("support").alias("_sc"))
    out = both.join(ante, "antecedent").join(cons, "consequent")
    return out.select("antecedent", "consequent", F.col("support").cast("long"),
                      (F.col("support") / F.col("_sa")).alias("confidence"),
                      (F.col("support") * F.lit(float(n)) / (F.col("_sa") * F.col("_sc"))).alias("lift"))


def association_rules(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT,
                      min_confidence: float = 0.8) -> DataFrame:
    """(antecedent, consequent, support, confidence, lift) of single-consequent rules."""
    pairs = _pairs(spark, tables_dir)
    n = rules.transaction_count(pairs)
    sets = mining.frequent_itemsets(pairs, min_support)
    found = rules.with_lift(rules.single_rules(sets, min_confidence), n)
    return found.select("antecedent", "consequent", "support", "confidence", "lift")


def closed_itemsets(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT) -> DataFrame:
    """(items, support) of the closed frequent sets."""
    return summaries.closed_itemsets(mining.frequent_itemsets(_pairs(spark, tables_dir), min_support))


def maximal_itemsets(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT) -> DataFrame:
    """(items, support) of the maximal frequent sets."""
    return summaries.maximal_itemsets(mining.frequent_itemsets(_pairs(spark, tables_dir), min_support))


def item_cooccurrence_components(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT,
                                 min_pair_support: int | None = None, min_lift: float = 1.0) -> DataFrame:
    """(item, component): frequent items grouped by strong co-purchase links."""
    pairs = _pairs(spark, tables_dir)
    link_support = min_support if min_pair_support is None else min_pair_support
    n = rules.transaction_count(pairs)
    singles = tidsets.item_supports(pairs)
    nodes = singles.where(F.col("support") >= min_support).select(F.col("item").alias("node"), "support")
    node_pairs = (tidsets.distinct_pairs(pairs).join(nodes.select(F.col("node").alias("item")), "item", "left_semi"))
    linked = mining.frequent_k_itemsets(node_pairs, max(1, link_support), 2)
    a = nodes.select(F.col("node").alias("src"), F.col("support").alias("_sa"))
    b = nodes.select(F.col("node").alias("dst"), F.col("support").alias("_sb"))
    edges = (linked.select(F.element_at("items", 1).alias("src"), F.element_at("items", 2).alias("dst"), "support")
             .join(a, "src").join(b, "dst")
             .where(F.col("support") * F.lit(float(n)) / (F.col("_sa") * F.col("_sb")) > F.lit(float(min_lift)))
             .select("src", "dst"))
    comps = connected_components(nodes.select("node"), edges)
    return comps.select(F.col("node").alias("item"), "component")


# Mining of derived baskets

def _segment_mining(pairs: DataFrame, min_support: int, max_size: int, segment: str | None = None) -> DataFrame:
    segments = [segment] if segment else []
    return mining.frequent_itemsets(pairs, min_support, 1, max_size, segments)


def frequent_itemsets_by_country(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT,
                                 max_size: int = 3) -> DataFrame:
    """(country, items, support): sets mined separately per customer country."""
    lines = invoice_lines(spark, tables_dir).where(F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull())
    pairs = lines.select("country", F.col("invoice_no").alias("tid"), F.col("stock_code").alias("item"))
    return _segment_mining(pairs.where(F.col("country").isNotNull()), min_support, max_size, "country")


def frequent_itemsets_by_month(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT,
                               max_size: int = 3) -> DataFrame:
    """(month, items, support): sets mined separately per UTC calendar month of the invoice."""
    from basketry.functions.dates import utc_month
    lines = invoice_lines(spark, tables_dir).where(F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull())
    pairs = lines.select(utc_month(F.col("invoice_date")).alias("month"), F.col("invoice_no").alias("tid"),
                         F.col("stock_code").alias("item"))
    return _segment_mining(pairs.where(F.col("month").isNotNull()), min_support, max_size, "month")


def customer_itemsets(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT, max_size: int = 3) -> DataFrame:
    """(items, support): sets bought by many customers, each customer's lines as one basket."""
    lines = invoice_lines(spark, tables_dir)
    pairs = basket_lines(lines, tid="customer_id", item="stock_code")
    return _segment_mining(pairs, min_support, max_size)


def customer_repeat_sets(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT) -> DataFrame:
    """(items, customers): sets of two or more products that customers bought together again.

    A customer counts once for a set that at least two of their invoices hold whole.
    """
    lines = invoice_lines(spark, tables_dir)
    kept = lines.where(F.col("customer_id").isNotNull() & F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull())
    pairs = kept.select(F.struct(F.col("customer_id").alias("owner"), "invoice_no").alias("tid"),
                        F.col("stock_code").alias("item"))
    sets = mining.frequent_itemsets(pairs, min_support, 2, support_of=mining.repeating_owners)
    return sets.select("items", F.col("support").alias("customers"))


def itemset_support_trend(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT) -> DataFrame:
    """(items, quarter_start, support, change): frequent triples by calendar quarter (UTC).

    Every set has a row for each quarter between the first and the last basket line. ``change`` is
    the difference from the quarter before, null in the first. An invoice whose lines lie in two
    quarters counts in a quarter when its lines of that quarter hold the whole set.
    """
    lines = invoice_lines(spark, tables_dir)
    sets = mining.frequent_k_itemsets(basket_lines(lines), min_support, 3).select("items")
    dated = lines.withColumn("tid", F.struct(F.trunc(utc_date(F.col("invoice_date")), "quarter").alias("quarter"), "invoice_no"))
    pairs = (dated.where(F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull() & F.col("tid.quarter").isNotNull())
             .select("tid", F.col("stock_code").alias("item")))
    first, last = pairs.agg(F.min("tid.quarter"), F.max("tid.quarter")).first()
    quarters = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 3 months"))
    found = (occurrences.set_occurrences(pairs, sets, 3)
             .groupBy("items", F.col("tid.quarter").alias("quarter_start")).agg(F.count(F.lit(1)).alias("_n")))
    counted = (sets.withColumn("quarter_start", F.explode(quarters)).join(found, ["items", "quarter_start"], "left")
               .select("items", "quarter_start", F.coalesce("_n", F.lit(0)).cast("long").alias("support")))
    before = F.lag("support").over(Window.partitionBy("items").orderBy("quarter_start"))
    return counted.withColumn("change", F.col("support") - before)


def clean_basket_mining(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT, max_size: int = 3) -> DataFrame:
    """(items, support) over real purchases: normalised codes; no returns, adjustments, service lines
    or non-positive quantities."""
    from basketry.functions.codes import SERVICE_CODES, is_adjustment, is_credit_note, normalized_code
    lines = invoice_lines(spark, tables_dir)
    item = normalized_code(F.col("stock_code"))
    keep = (F.col("invoice_no").isNotNull() & ~is_credit_note(F.col("invoice_no")) & ~is_adjustment(F.col("invoice_no"))
            & item.isNotNull() & (item != "") & ~item.isin(*SERVICE_CODES) & (F.col("quantity") > 0))
    pairs = lines.where(keep).select(F.col("invoice_no").alias("tid"), item.alias("item"))
    return _segment_mining(pairs, min_support, max_size)


def returned_itemsets(spark: SparkSession, tables_dir: str, min_support: int = 20, max_size: int = 3) -> DataFrame:
    """(items, support): sets returned together, mined over credit notes only."""
    from basketry.functions.codes import is_credit_note
    pairs = _pairs(spark, tables_dir).where(is_credit_note(F.col("tid")))
    return _segment_mining(pairs, min_support, max_size)


def department_itemsets(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT, max_size: int = 3) -> DataFrame:
    """(departments, support): sets of catalog departments bought together."""
    catalog = product_catalog(spark, tables_dir).select(F.col("stock_code").alias("item"), "department")
    pairs = _pairs(spark, tables_dir).join(catalog, "item").select("tid", F.col("department").alias("item"))
    sets = _segment_mining(pairs, min_support, max_size)
    return sets.select(F.col("items").alias("departments"), "support")


def base_code_itemsets(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT, max_size: int = 3) -> DataFrame:
    """(items, support) with colour variants rolled up to their five-digit base code."""
    from basketry.functions.codes import base_code
    pairs = _pairs(spark, tables_dir).select("tid", base_code(F.col("item")).alias("item"))
    return _segment_mining(pairs, min_support, max_size)


# Estimates

def approx_item_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(item, est_support): distinct transactions per item from mergeable sketches."""
    return estimates.approx_item_support(_pairs(spark, tables_dir))


def approx_frequent_pairs(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT) -> DataFrame:
    """(items, est_support) of pairs estimated frequent from a transaction sample."""
    return estimates.approx_frequent_pairs(_pairs(spark, tables_dir), min_support)


def heavy_hitter_items(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """(item, est_lines) of the k items on the most lines (repeated rows count)."""
    lines = invoice_lines(spark, tables_dir).where(F.col("stock_code").isNotNull())
    return estimates.heavy_hitters(lines.select(F.col("stock_code").alias("item")), k)


def sampled_triple_mining(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT,
                          fraction: float = 0.25, seed: int = 0) -> DataFrame:
    """(items, sample_support, est_support) of triples estimated frequent from a sample of invoices."""
    return estimates.sampled_frequent_triples(_pairs(spark, tables_dir), min_support, fraction, seed)


# Data checks

def unknown_stock_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(stock_code, lines, invoices, matches_after_cleanup) of codes the catalog lacks."""
    return validation.unknown_stock_codes(invoice_lines(spark, tables_dir), product_catalog(spark, tables_dir))


def duplicate_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines occurring more than once, with their number of copies."""
    return validation.duplicate_rows(invoice_lines(spark, tables_dir))
