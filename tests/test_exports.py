"""CSV export folders: the two-field scan, occurrence mapping, triple mining and typed ingest."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from basketry.plans import exports
from basketry.sources.text_files import read_text_lines
from brute import frequent, tids_of

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"

# Made-up shop exports: CRLF endings, empty lines, a quoted description holding a comma and a
# doubled quote, a repeated line, a file without a final newline and lines that do not parse.
SHOP_A = (HEADER + "\r\n"
          "5001,A1,RED MUG,2,01/05/2025 09:30,1.25,12345,United Kingdom\r\n"
          "5001,B2,\"BOWL, BLUE\",1,01/05/2025 09:30,3.5,12345,United Kingdom\r\n"
          "5001,A1,RED MUG,2,01/05/2025 09:30,1.25,12345,United Kingdom\r\n"
          "\r\n"
          "5002,A1,RED MUG,-1,01/06/2025 10:00,1.25,,France\r\n"
          "5002,C3,\"SAY \"\"HI\"\" SIGN\",4,01/06/2025 10:00,.5,777,France\r\n")
SHOP_B = (HEADER + "\n"
          "5003,A1,RED MUG,1,02/01/2025 23:59,1.25,42,Spain\n"
          "5003,B2,BOWL,1,02/01/2025 23:59,3.5,42,Spain\n"
          "5003,C3,SIGN,x,02/01/2025 23:59,0.5,42,Spain\n"
          "5004,A1,RED MUG,1,2025-02-02 10:00,1.25,42,Spain\n"
          "5004,B2,BOWL,1,02/02/2025 10:00,3.5,4.2,Spain\n"
          "5004,C3,SIGN,1,02/02/2025 10:00,0.5,,Spain,extra")


def make_folder(files: dict[str, str]) -> str:
    root = tempfile.mkdtemp(prefix="run-exports-", dir="/tmp")
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return root


FILES = {"shop000/2025-01.csv": SHOP_A, "shop001/2025-02.csv": SHOP_B}


def expected_lines(files):
    out = []
    for name, text in files.items():
        for no, line in enumerate(text.split("\n"), start=1):
            if no > 1:
                line = line[:-1] if line.endswith("\r") else line
                if line:
                    out.append((name, no, line))
    return out


def expected_pairs(files):
    pairs = []
    for _, _, line in expected_lines(files):
        fields = line.split(",")
        pairs.append((fields[0], fields[1]))
    return pairs


def test_numbered_lines(spark):
    root = make_folder(FILES)
    got = sorted(tuple(r) for r in read_text_lines(spark, root, "*.csv").collect())
    # A final newline ends the last line; it does not start an empty one.
    want = sorted((name, no, line) for name, text in FILES.items()
                  for no, line in enumerate(text.removesuffix("\n").split("\n"), start=1))
    assert got == want


def test_transaction_scan(spark):
    root = make_folder(FILES)
    got = sorted(tuple(r) for r in exports.csv_transactions_scan(spark, root).collect())
    assert got == sorted(expected_pairs(FILES))


def test_basket_mapping(spark, scratch):
    root = make_folder(FILES)
    out = tempfile.mkdtemp(prefix="run-mapping-", dir=scratch)
    got = {r.tid: list(r.ids) for r in exports.export_basket_mapping(spark, root, f"{out}/job").collect()}
    ordered = sorted(expected_pairs(FILES), key=lambda p: (p[0].encode(), p[1].encode()))
    want = {}
    for n, (tid, _) in enumerate(ordered, start=1):
        want.setdefault(tid, []).append(n)
    assert got == want
    mapping = [r.value for r in spark.read.text(f"{out}/job/mapping").collect()]
    assert mapping == [f"{n} -> {item}" for n, (_, item) in enumerate(ordered, start=1)]


def test_triple_mining_texts(spark, scratch):
    # Ten made-up invoices with one frequent triple among three codes.
    body = "".join(f"{t},{c},X,1,01/01/2025 10:00,1.0,1,UK\n" for t in range(10) for c in ("P", "Q", "R")[: 3 if t < 7 else 2])
    files = {"shop002/2025-03.csv": HEADER + "\n" + body}
    root = make_folder(files)
    out = tempfile.mkdtemp(prefix="run-triples-", dir=scratch)
    result = exports.run_triple_mining(spark, root, f"{out}/result", f"{out}/mapping", min_support=5)
    rows = expected_pairs(files)
    want = {s: c for s, c in frequent(rows, 5).items() if len(s) == 3}
    assert want == {("P", "Q", "R"): 7} and result.count == 1
    tids = ", ".join(sorted(tids_of(rows, ("P", "Q", "R"))))
    assert [r.value for r in spark.read.text(f"{out}/result").collect()] == [f"([1, 2, 3],7,[{tids}])"]
    assert [r.value for r in result.dictionary.collect()] == ["1 -> P", "2 -> Q", "3 -> R"]


def test_typed_ingest_once_per_file(spark, scratch):
    root = make_folder(FILES)
    out = tempfile.mkdtemp(prefix="run-ingest-", dir=scratch)
    first = exports.export_lines_ingest(spark, root, out)
    got = {(r.file_name, r.line_no): r for r in first.collect()}
    assert sorted(got) == [("shop000/2025-01.csv", n) for n in (2, 3, 4, 6, 7)] + [("shop001/2025-02.csv", n) for n in (2, 3)]
    quoted = got[("shop000/2025-01.csv", 3)]
    assert quoted.description == "BOWL, BLUE" and quoted.quantity == 1 and quoted.unit_price == 3.5
    assert got[("shop000/2025-01.csv", 7)].description == 'SAY "HI" SIGN'
    assert got[("shop000/2025-01.csv", 6)].customer_id is None
    assert got[("shop000/2025-01.csv", 2)].invoice_date.replace(tzinfo=None) == dt.datetime(2025, 1, 5, 9, 30)
    bad = {(r.file_name, r.line_no): r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert bad == {
        ("shop001/2025-02.csv", 4): "quantity is not an integer",
        ("shop001/2025-02.csv", 5): "invoice date is not MM/DD/YYYY HH:MM",
        ("shop001/2025-02.csv", 6): "customer id is not empty or an integer",
        ("shop001/2025-02.csv", 7): "not 8 CSV fields",
    }
    # A second run sees no new file; a new file is loaded alone.
    assert exports.export_lines_ingest(spark, root, out).count() == 7
    with open(os.path.join(root, "shop001", "2025-03.csv"), "w", encoding="utf-8") as f:
        f.write(HEADER + "\n5005,D4,CUP,3,03/01/2025 08:00,2,9,Spain\n")
    again = exports.export_lines_ingest(spark, root, out)
    assert again.count() == 8 and again.where("invoice_no = '5005'").count() == 1


def test_a_line_without_a_comma_stops_every_use_of_the_pairs(spark):
    pairs = exports.transaction_pairs(spark, make_folder({"a.csv": HEADER + "\n5001,A1\nbroken\n"}))
    for use in (pairs.count, pairs.select("item").collect):
        with pytest.raises(Exception, match="without a comma: a.csv line 3"):
            use()


def test_a_very_long_quoted_field_is_read(spark):
    long = "x" * 100_000
    folder = make_folder({"a.csv": f'{HEADER}\n5001,A1,"{long}",2,01/05/2025 09:30,1.25,,France\n'})
    rows = exports.export_lines_ingest(spark, folder).collect()
    assert [r.description for r in rows] == [long]


def test_a_folder_without_valid_lines_gives_an_empty_table(spark):
    lines = exports.export_lines_ingest(spark, make_folder({"a.csv": HEADER + "\nbroken\n"}))
    assert lines.count() == 0 and "stock_code" in lines.columns
