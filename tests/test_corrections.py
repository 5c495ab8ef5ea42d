"""Erasure requests that repeat or follow each other, and lines set aside by code repair, on made-up invoices."""

from __future__ import annotations

import datetime as dt
import os

from basketry.plans import corrections
from basketry.sources.tables import INVOICE_LINE_SCHEMA, LINE_COLUMNS
from brute import frequent


def write_lines(spark, folder, rows):
    at = dt.datetime(2025, 3, 3, 10, 0)
    lines = [(tid, item, name, 1, at, 1.0, customer, "France") for tid, item, name, customer in rows]
    spark.createDataFrame(lines, INVOICE_LINE_SCHEMA).write.parquet(f"{folder}/invoice_lines.parquet")


def test_erased_customers_stay_erased(spark, scratch):
    folder, out = os.path.join(scratch, "erasure-tables"), os.path.join(scratch, "erasure-out")
    rows = [(f"{c}-{n}", item, None, c) for c in (1, 2, 3) for n in range(c) for item in "abcd"[:2 + c]]
    rows += [("guest", item, None, None) for item in "abc"] + [("2-0", "d", None, None)]  # a line of the invoice without a customer
    write_lines(spark, folder, rows)

    def tables():
        kept = sorted((r.invoice_no, r.stock_code, r.customer_id or 0) for r in spark.read.parquet(f"{out}/lines").collect())
        return kept, {tuple(r["items"]): r.support for r in spark.read.parquet(f"{out}/triples").collect()}

    gone = set()
    for asked in ([2], [2], [3, 99], [2]):
        before = [r for r in rows if r[3] not in gone - set(asked)]
        gone |= set(asked)
        after = [r for r in rows if r[3] not in gone]
        changes = {tuple(r["items"]): (r.support_before, r.support_after, r.still_frequent)
                   for r in corrections.customer_erasure(spark, folder, asked, 2, out).collect()}
        old, new = (frequent([r[:2] for r in part], 1, 3, 3) for part in (before, after))
        assert changes == {s: (n, new.get(s, 0), new.get(s, 0) >= 2) for s, n in old.items() if n >= 2}
        assert tables() == (sorted((t, i, c or 0) for t, i, _, c in after), {s: n for s, n in new.items() if n >= 2})


def test_every_line_is_repaired_or_set_aside(spark, scratch):
    folder, out = os.path.join(scratch, "repair-tables"), os.path.join(scratch, "repair-out")
    rows = [("1", " 10a ", "BOWL", 1), ("1", "10A", None, 1), ("2", "lost", " red   MUG", 1), ("2", None, "Red Mug", None),
            ("2", None, "Red Mug", None), ("3", "lost", "twin", 1), ("3", "", "  ", 1), ("4", "\t10A", None, 1)]
    write_lines(spark, folder, rows)
    catalog = [("10A", "Plate"), ("20", "Red Mug "), ("30", "Twin"), ("31", "TWIN"), ("40", ""), ("50", None)]
    spark.createDataFrame(catalog, "stock_code string, description string").write.parquet(f"{folder}/product_catalog.parquet")
    repaired = corrections.line_code_repair(spark, folder, out)
    assert sorted((r.catalog_code, r.matched_by) for r in repaired.collect()) == [("10A", "code")] * 2 + [("20", "description")] * 3
    aside = spark.read.parquet(f"{out}/unmatched")
    assert aside.columns == LINE_COLUMNS and sorted(r.invoice_no for r in aside.collect()) == ["3", "3", "4"]
