"""Personal data against plain patterns. All texts, addresses and numbers are made up for these tests."""

from __future__ import annotations

import random
import re

from basketry.llm import personal_data
from basketry.llm.personal_data import KINDS, find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def counts(kind: str, found: str) -> bool:
    digits = [int(d) for d in re.sub("[^0-9]", "", found)]
    if kind == "ip":
        return all(int(n) <= 255 for n in found.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_search(text: str | None) -> list[tuple[int, int, str]]:
    found = [(m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if counts(kind, m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    letters = ["0123456789 -+.()@ab", "01.@a", "09 -", "+1 ().-2", "a@b.-é", "1.2", "5 ", "4-"]
    texts = ["".join(rng.choices(rng.choice(letters), k=rng.randint(0, 45))) for _ in range(20_000)]
    return [None, "", "a@b.c@d.e", "é" * 70_000 + " x@y.zz " + "1.2.3.4.5.6.7.8 " * 3000 + "7" * 9000, "0" * 3000 + "1.1.1.1", *texts]


def test_findings_equal_those_of_plain_patterns():
    for text in made_up_texts():
        assert [f for f in find_personal_data(text) if f[2] in KINDS] == plain_search(text), text


def test_findings_that_need_a_cue():
    text = "My IBAN: DE89 3704 0044 0532 0130 00 AND ftp://bob:pw@host.org/x. Account number: 12345678. IBAN DE88 3704 0044 0532 0130 00"
    found = [(text[a:b], kind) for a, b, kind in find_personal_data(text) if kind not in KINDS]
    assert found == [("DE89 3704 0044 0532 0130 00", "iban"), ("ftp://bob:pw@host.org", "login"), ("12345678", "account")]
    assert find_personal_data("See https://host.org/a, account number unknown; iban, too. At 10:30 we met 1,200 people.") == []


def test_scans_of_a_table(spark):
    texts = made_up_texts()[:300]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(7, "a@b.c", "x"), (None, "a@b.c", None)], "doc_id long, text string, findings string")
    found = {}
    for row in personal_data.scan_texts(docs).collect():
        found.setdefault(row["doc_id"], []).append([(f["start"], f["stop"], f["kind"]) for f in row["findings"] if f["kind"] in KINDS])
    assert found.pop(None) == [[(0, 5, "email")]]
    assert sorted(found.pop(7)) == sorted([plain_search(texts[7]), [(0, 5, "email")]])
    assert found == {i: [plain_search(t)] for i, t in enumerate(texts) if i != 7}
    assert personal_data.scan_texts(docs.limit(0)).count() == 0
