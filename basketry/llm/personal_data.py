"""Personal data in texts, found by anchor expansion.

One pass of an Aho-Corasick automaton over a text finds its anchors: at-signs, schemes, plus signs, digits
that touch and words that announce an account. Only there does a parser of the anchor's kind read on to both
sides, finds the exact bounds and checks what it has found. Text without anchors costs one pass.

Kinds, in the order in which findings at the same place are listed:

* email, ip (four numbers up to 255), card (12 to 19 digits with a right check digit), phone (a plus sign and 9
  to 15 digits);
* login: a web address that names an account (``scheme://user@host``);
* iban: an international account number with right check digits, after the word IBAN;
* account: a number of 6 to 17 digits after a word such as "account number".

Findings of a kind are leftmost and do not overlap. Positions count code points, and ends are exclusive. A null
text counts as empty and has no findings. Each text is scanned where it lies, so the job shuffles nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds that every scan reports, and those that need a scheme or a cue before them.
KINDS = ("email", "ip", "card", "phone")
CUED_KINDS = ("login", "iban", "account")

#: Words that announce an account number, as written in running text; capitals are found too.
ACCOUNT_CUES = ("account number", "account no", "acct no", "social security number", "ssn")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789.+-")
_DIGITS = "0123456789"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_FOUR_NUMBERS = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[A-Za-z0-9._~%!$&'*+,;=:-]++@[A-Za-z0-9.-]*[A-Za-z0-9]")
_IBAN = re.compile(r"[ :#]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"\.?[ :#]{0,3}([0-9](?:[ -]?[0-9]){5,16})(?![ -]?[0-9]|[A-Za-z])")


def _digits(found: str) -> str:
    return "".join(c for c in found if c in _DIGITS)


def _luhn(digits: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _back(text: str, at: int, start: int, letters: frozenset[str] | str) -> int:
    """Begin of the run of ``letters`` that ends at ``at``, not before ``start``."""
    while at > start and text[at - 1] in letters:
        at -= 1
    return at


# A parser takes the text, the first and last place of the anchor, and where the last finding of its kind ended.
# It returns where its own begins and ends and whether it counts, or None. What does not count is passed over.

def _email(text: str, first: int, last: int, done: int) -> tuple[int, int, bool] | None:
    start, domain = _back(text, first, done, _LOCAL), _DOMAIN.match(text, last + 1)
    return (start, domain.end(), True) if domain and start < first else None


def _ip(text: str, first: int, last: int, done: int) -> tuple[int, int, bool] | None:
    found = _FOUR_NUMBERS.match(text, _back(text, first + 1, done, _DIGITS))
    return found and (found.start(), found.end(), all(len(n.lstrip("0")) <= 3 and int(n[-3:]) <= 255 for n in found.groups()))


def _card(text: str, first: int, last: int, done: int) -> tuple[int, int, bool] | None:
    found = _SPACED_DIGITS.match(text, first)
    digits = _digits(found[0]) if found.end() - first < 40 else ""
    return first, found.end(), 12 <= len(digits) <= 19 and _luhn(digits)


def _phone(text: str, first: int, last: int, done: int) -> tuple[int, int, bool] | None:
    found = _DIALLED.match(text, first)
    return found and (first, found.end(), 9 <= len(_digits(found[0])) <= 15)


def _login(text: str, first: int, last: int, done: int) -> tuple[int, int, bool] | None:
    start, found = _back(text, first, done, _SCHEME), _LOGIN.match(text, last + 1)
    return (start, found.end(), True) if found and start < first else None


def _iban(text: str, first: int, last: int, done: int) -> tuple[int, int, bool] | None:
    found = _IBAN.match(text, last + 1)
    if not found:
        return None
    # Words in capitals may follow, so the number is the longest run of its groups with right check digits.
    ends = [found.end(), *(found.start(1) + m.start() for m in reversed([*re.finditer(" ", found[1])]))]
    for end in ends:
        number = text[found.start(1):end].replace(" ", "")
        if len(number) >= 15 and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1:
            return found.start(1), end, True
    return None


def _account(text: str, first: int, last: int, done: int) -> tuple[int, int, bool] | None:
    found = _ACCOUNT.match(text, last + 1)
    return found and (found.start(1), found.end(1), True)


_PARSERS = {"email": _email, "ip": _ip, "card": _card, "phone": _phone, "login": _login, "iban": _iban, "account": _account}


@cache
def _anchors() -> ahocorasick.Automaton:
    """Automaton of all anchors; each worker builds it once."""
    anchors = {"@": "email", "://": "login"}
    anchors |= {f"+{d}": "phone" for d in _DIGITS} | {f"{a}.{b}": "ip" for a in _DIGITS for b in _DIGITS}
    anchors |= {f"{a}{gap}{b}": "card" for a in _DIGITS for gap in ("", " ", "-") for b in _DIGITS}
    anchors |= {form: kind for kind, cues in (("iban", ["iban"]), ("account", ACCOUNT_CUES)) for cue in cues
                for form in (cue, cue.capitalize(), cue.title(), cue.upper())}
    automaton = ahocorasick.Automaton()
    for anchor, kind in anchors.items():
        automaton.add_word(anchor, (kind, len(anchor)))
    automaton.make_automaton()
    return automaton


def find_personal_data(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the personal data in a text, by start and then in the order of the kinds."""
    found, done = [], dict.fromkeys(_PARSERS, 0)
    for last, (kind, size) in _anchors().iter(text or ""):
        first = last - size + 1
        if first < done[kind]:
            continue
        if span := _PARSERS[kind](text, first, last, done[kind]):
            start, done[kind], counts = span
            if counts:
                found.append((start, done[kind], kind))
    order = (*KINDS, *CUED_KINDS)
    return sorted(found, key=lambda f: (f[0], order.index(f[2])))


def scan_texts(docs: DataFrame) -> DataFrame:
    """doc_id and ``findings`` (start, stop, kind) of each row of ``docs`` (doc_id, text); other columns are not read."""
    spans = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("kind", pa.string())]))

    @F.arrow_udf("array<struct<start:bigint,stop:bigint,kind:string>>")
    def findings(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([[dict(zip(("start", "stop", "kind"), f, strict=True)) for f in find_personal_data(t.as_py())] for t in texts], spans)

    return docs.select("doc_id", findings("text").alias("findings"))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document: how much of each kind, and where."""
    scanned = scan_texts(spark.read.parquet(f"{tables}/documents.parquet"))

    def of(*kinds: str) -> Column:
        return F.filter("findings", lambda f: f["kind"].isin(*kinds))

    def joined(findings: Column | str) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["stop"])), ",")

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return scanned.select("doc_id", *counts, F.sha2(joined(of(*KINDS)).cast("binary"), 256).alias("base_sha256"),
                          joined("findings").alias("spans"))
