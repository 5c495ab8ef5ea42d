"""Main text of web pages by consensus paths of their hosts.

Pages of a host share a template, so their main text lies under the same tags and classes. In a first
pass every page scores its containers by the running text in their blocks, and votes for the
generalised path (tags and classes without digits) of the best ones. Spark adds up the votes per host.
In a second pass every page takes its containers at its host's winning path, or its own best ones where
it lacks the path or has no text there, and gives the text of the whole article around them.

An article element, or else a main element, marks that whole. Without either it reaches up to the outermost
container that adds running text or a heading. The body counts only where it holds such text itself, as its
containers are otherwise separate parts of the page.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are left
out. They are known by their tags, by names such as ``cookie-text``, and by the host's pages: an element with a
class whose text is the same on pages with different articles does not belong to the article. None of this
leaves out a heading for its name, nor an element that holds the article or most of the page's running text.

Character references are decoded, white space becomes one space, and blocks are joined by one space. A
null or empty page has an empty text. Broken markup is read as far as it goes: unclosed elements end with
their parent, and the head ends where content starts.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import materialize

#: Containers of a page that get a vote.
VOTES = 3

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title)\b.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][\w:-]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)(?:>|\Z)|<[/!?a-z][^>]*(?:>|\Z)""", re.S | re.I | re.X)
_ATTRIBUTES = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var".split())
_CONTAINERS = set("article main section div td body".split())
_ROOTS = {"html", "body", "main"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: An element that starts ends an open one of these, up to the nearest of the second set.
_ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
_HEAD_TAGS = {"head", "title", "meta", "link", "style", "script", "base", "noscript", "template"}
#: Elements outside the main text by their tag.
_ASIDE_TAGS = set("nav footer aside button select dialog iframe object menu head".split())
#: Words that name such elements, if all other words of the name are among the second set.
_ASIDE_WORDS = set("""ad ads advert advertisement adverts advertising aside breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disqus dialog footer form gdpr login masthead menu menubar modal nav navbar navigation newsletter notice
    notices overlay pager pagination popup promo promoted promotion recommended related replies reply search share sharing sidebar
    signup social sponsor sponsored subscribe toolbar widget""".split())
_PLAIN_WORDS = set("""area article articles bar block body bottom box card column container content entry google group holder inner item items
    js left link links list main message outer page panel post posts right row section site slot small story text title top unit wrap
    wrapper""".split())
#: An element's text repeats if so many different articles stand beside it, and at most half as many different texts in it.
REPEATED = 3


@dataclass
class Element:
    tag: str
    path: str
    parent: int
    named_aside: bool  # outside the main text by its name, or as a form or hidden element
    named_header: bool
    article: bool
    heading: bool
    classed: bool
    aside: bool = False  # outside the main text, itself or by an element around it
    header: bool = False  # in a header, where only headings belong to an article


@dataclass
class Page:
    elements: list[Element] = field(default_factory=list)
    blocks: list[tuple[int, str, int]] = field(default_factory=list)  # element, text, characters in links

    def around(self, at: int) -> Iterator[int]:
        """An element and those around it, from the innermost."""
        while at >= 0:
            yield at
            at = self.elements[at].parent


def _words(name: str) -> list[str]:
    return [w for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()) if w]


def _named(attributes: str) -> tuple[str, bool, bool]:
    """Generalised classes of an element, and whether it is outside the main text or a header by its attributes."""
    found = {name.lower(): "".join(values) for name, *values in reversed(_ATTRIBUTES.findall(attributes))}
    classes = sorted({re.sub(r"\d+", "", c) for c in found.get("class", "").lower().split()})
    names = [_words(name) for key in ("class", "id", "role") for name in found.get(key, "").split()]
    aside = any(_ASIDE_WORDS.intersection(words) and _ASIDE_WORDS.union(_PLAIN_WORDS).issuperset(words) for words in names)
    hidden = found.get("hidden", "false").lower() != "false" or re.search(r"display\s*:\s*none", found.get("style", ""), re.I)
    return ".".join(["", *classes]), aside or bool(hidden), any({"header", "banner"}.intersection(words) for words in names)


def read_page(source: str) -> Page:
    """Elements of a page and its blocks of text in page order."""
    page, stack, pieces, links = Page(), [], [], 0

    def end_block() -> None:
        nonlocal links
        if text := " ".join("".join(pieces).split()):
            page.blocks.append((stack[-1] if stack else -1, text, links))
        pieces.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        if text:
            text = html.unescape(text)
            pieces.append(text)
            links += len(text.strip()) * any(page.elements[i].tag == "a" for i in stack[-4:])

    def close(tags: set[str], within: set[str] = frozenset()) -> None:
        for depth in range(len(stack) - 1, -1, -1):
            tag = page.elements[stack[depth]].tag
            if tag in tags:
                del stack[depth:]
                return
            if tag in within:
                return

    at = 0
    for mark in _MARKUP.finditer(source):
        if stack and page.elements[stack[-1]].tag == "head" and source[at:mark.start()].strip():
            stack.pop()
        add(source[at:mark.start()])
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        inline = tag in _INLINE
        if not inline:
            pieces.append(" ") if tag in _VOID else end_block()
        if tag in _VOID:
            continue
        if mark[2]:
            close({tag}, set() if tag in _CONTAINERS or tag in _ROOTS else _CONTAINERS - {"td"})
            continue
        if tag not in _HEAD_TAGS:
            close({"head"})
        if not inline:
            close({"p"}, _CONTAINERS | {"table", "li", "blockquote"})
            if tag in _ENDS:
                close(*_ENDS[tag])
        up = page.elements[stack[-1]] if stack else Element("", "", -1, False, False, False, False, False)
        classes, aside, header = _named(mark[4]) if mark[4].strip() else ("", False, False)
        heading, root = tag in _HEADINGS, tag in _ROOTS
        page.elements.append(Element(tag, up.path if inline else f"{up.path}/{tag}{classes}", stack[-1] if stack else -1,
                                     tag == "form" or aside and not heading and not root and tag != "header", tag == "header" or header and not heading and not root,
                                     up.article or tag in ("article", "main"), up.heading or heading, bool(classes) and not inline))
        stack.append(len(page.elements) - 1)
    add(source[at:])
    end_block()
    mark_asides(page)
    return page


def mark_asides(page: Page, repeated: Collection[str] = ()) -> None:
    """Mark the elements outside the main text; ``repeated`` has the paths of the host whose text repeats."""
    def inherit(stays: set[int]) -> None:
        for i, e in enumerate(page.elements):
            up = page.elements[e.parent] if e.parent >= 0 else None
            e.aside = bool(up and up.aside) or e.tag in _ASIDE_TAGS or i not in stays and (e.named_aside or e.path in repeated and e.classed)
            e.header = bool(up and up.header) or e.named_header

    inherit({i for i, _ in enumerate(page.elements)})
    starts = (i for i, e in enumerate(page.elements) if not e.aside and not e.named_aside and (
        e.tag in ("article", "main") or e.tag == "h1" and (e.article or not e.header)))
    stays, held = set(page.around(next(starts, -1))), defaultdict(int)
    for at, text, links in page.blocks:
        if at >= 0 and not page.elements[at].aside:
            for i in page.around(at):
                held[i] += max(0, len(text) - 2 * links)
            held[-1] += max(0, len(text) - 2 * links)
    # Most of the text may also lie in readers' comments, but not in a form or where nothing else marks an article.
    inherit(stays | {i for i, n in held.items() if i >= 0 and 2 * n > held[-1] and (not stays or page.elements[i].tag == "form")})


def _main_blocks(page: Page) -> Iterator[tuple[int, str, int]]:
    for at, text, links in page.blocks:
        e = page.elements[at] if at >= 0 else None
        if e is None or not e.aside and (not e.header or e.article and e.heading):
            yield at, text, links


def score_containers(page: Page) -> dict[int, float]:
    """Containers of a page by the running text in them; half of it counts for the container around, and so on."""
    scores: dict[int, float] = defaultdict(float)
    for at, text, links in _main_blocks(page):
        worth = max(0, len(text) - 2 * links)
        for i in page.around(at):
            if page.elements[i].tag in _CONTAINERS:
                scores[i] += worth * (1.5 if page.elements[i].tag in ("article", "main") else 1)
                worth /= 2
    return dict(scores)


def _whole_articles(page: Page, roots: set[int]) -> set[int]:
    """For each container the one around it, or itself, that holds all of its article."""
    held: dict[int, int] = defaultdict(int)  # running text in a container
    flow = set()  # containers with running text or a heading of their own, in no container inside
    for at, text, links in _main_blocks(page):
        worth, own = max(0, len(text) - 2 * links), True
        heading = at >= 0 and page.elements[at].heading
        for i in page.around(at):
            if page.elements[i].tag in _CONTAINERS:
                held[i] += worth
                if own and (worth or heading):
                    flow.add(i)
                own = False

    def whole(root: int) -> int:
        around = [i for i in page.around(root) if page.elements[i].tag in _CONTAINERS]
        for tag in ("article", "main"):
            if marked := [i for i in around if page.elements[i].tag == tag]:
                return marked[-1]
        for i in around:
            if i in flow or page.elements[i].tag != "body" and held[i] > held[root]:
                root = i
        return root

    return {whole(root) for root in roots}


def _text_in(page: Page, roots: set[int]) -> str:
    inside: dict[int, bool] = {-1: False}
    for i, e in enumerate(page.elements):
        inside[i] = i in roots or inside[e.parent]
    return " ".join(text for at, text, _ in _main_blocks(page) if inside[at])


def main_text(source: str | None, path: str | None = None, repeated: Collection[str] = ()) -> str:
    """Text of the article around the containers at ``path``, or around the page's best ones, without ``repeated`` paths."""
    page = read_page(source or "")
    if repeated:
        mark_asides(page, repeated)

    def text_at(path: str) -> str:
        roots = {i for i, e in enumerate(page.elements) if e.path == path and e.tag in _CONTAINERS}
        return _text_in(page, _whole_articles(page, roots)) if _text_in(page, roots) else ""

    text = text_at(path) if path else ""
    if not text:
        scores = score_containers(page)
        best = max(scores, key=lambda i: scores[i], default=None)
        text = text_at(page.elements[best].path) if best is not None else " ".join(text for _, text, _ in _main_blocks(page))
    return text


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Votes of the pages of a batch by host and path, already added up, and the texts that may repeat."""
    for batch in batches:
        votes: dict[tuple[str, str], float] = defaultdict(float)
        texts: set[tuple[str, str, int, int]] = set()
        for host, source in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            page = read_page(source.as_py() or "")
            scores = score_containers(page)
            total = sum(scores.values()) or 1.0
            for i in sorted(scores, key=lambda i: -scores[i])[:VOTES]:
                votes[host, page.elements[i].path] += scores[i] / total
            texts.update((host, *found) for found in classed_texts(page))
        rows = [(h, p, v, None, None) for (h, p), v in votes.items()] + [(h, p, None, article, text) for h, p, article, text in texts]
        kinds = {"host": pa.string(), "path": pa.string(), "votes": pa.float64(), "article": pa.int64(), "text": pa.int64()}
        yield pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], names=list(kinds))


def classed_texts(page: Page) -> set[tuple[str, int, int]]:
    """Path of each element with a class, a hash of the page's longest block outside of it, and one of its text."""
    inside: dict[int, list[str]] = defaultdict(list)
    blocks = list(_main_blocks(page))
    longest = sorted(((len(text), text, at) for at, text, _ in blocks), reverse=True)
    for at, text, _ in blocks:
        for i in page.around(at):
            if page.elements[i].classed:
                inside[i].append(text)

    def beside(i: int) -> str:
        return next((text for _, text, at in longest if i not in page.around(at)), "")

    return {(page.elements[i].path, *(xxhash.xxh3_64_intdigest(t) - (1 << 63) for t in (beside(i), " ".join(texts)))) for i, texts in inside.items()}


def host_of(url: Column) -> Column:
    """Host of an address in lower case, empty where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def extract_text(pages: DataFrame) -> DataFrame:
    """All columns of ``pages`` (url, html) but the html, with ``text``, the main text of each page."""
    hosted = pages.withColumn("_host", host_of(F.col("url")))
    votes = hosted.select("_host", "html").mapInArrow(_votes, "host string, path string, votes double, article long, text long")
    # Votes are rounded, as their sum depends on the order in which tasks end.
    paths = votes.groupBy("host", "path").agg(F.round(F.sum("votes"), 6).alias("votes"), F.approx_count_distinct("article").alias("articles"),
                                              F.approx_count_distinct("text").alias("texts"))
    repeats = (F.col("articles") >= REPEATED) & (2 * F.col("texts") <= F.col("articles"))
    hosts = paths.groupBy(F.col("host").alias("_host")).agg(F.min(F.when(F.col("votes").isNotNull(), F.struct(-F.col("votes"), "path")))["path"].alias("_path"),
                                                            F.sort_array(F.collect_list(F.when(repeats, F.col("path")))).alias("_repeated"))
    hosts, _ = materialize(hosts)  # a row per host; written first, its size tells Spark how to join

    @F.pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series([main_text(s, p, set() if r is None else set(r)) for s, p, r in zip(*columns, strict=True)], dtype=object)

    return hosted.join(hosts, "_host", "left").withColumn("text", text("html", "_path", "_repeated")).drop("_host", "_path", "_repeated", "html")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page, with its number of characters."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
