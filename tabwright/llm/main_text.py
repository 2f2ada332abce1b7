"""Main text of web pages by wrapper induction.

Pages of one host share a layout.  Their trees are aligned by simple tree matching and merged
into a wrapper: a tree of slots that knows, for each slot, how many pages have it, whether its
text ever changes, and how much of it is links.  Slots with the same text on every page are
template; slots that vary are content, unless their element or its names say that they are
menus, notices, adverts, comments or the like.  Where pages mark their article, content is
taken from inside it, all of it.

Wrappers merge in any order, so each task sends one small wrapper per host and no host's pages
ever have to meet in one place.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.page_tree import Page, read_page
from tabwright.llm.staging import written
from tabwright.sources.tables import read_table

#: Pages on which a slot must have shown the same text to count as template.
TEMPLATE_PAGES = 20
#: Bytes of all wrappers up to which they are sent to every executor.
BROADCAST_BYTES = 64 << 20

ASIDE_TAGS = frozenset("nav footer aside form button dialog menu header".split())
ASIDE_NAMES = re.compile(
    r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|masthead|menu|"
    r"modal|nav\w*|newsletter|notices?|popup|promo\w*|related|reply|replies|respond|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|toolbar|widget|complementary|contentinfo|search)(?![a-z])"
)
#: Elements whose names describe the page or the article, not a part to leave out.
WHOLE_TAGS = frozenset("html body main article".split())
MAIN_NAMES = re.compile(r"(?<![a-z])(main|article)(?![a-z])")

# A wrapper node is [label, pages, text digest or None once it varied, characters, characters in links, children].
Wrapper = list


def page_wrapper(page: Page) -> Wrapper:
    """The wrapper of a single page."""
    texts: list[list[str]] = [[] for _ in page.slots]
    linked = [0] * len(page.slots)
    for slot, text, in_link in page.pieces:
        if not text.isspace():
            texts[slot].append(text)
            linked[slot] += len(text) * in_link

    def node(i: int) -> Wrapper:
        text = " ".join(" ".join(texts[i]).split())
        digest = hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest() if text else ""
        return [page.slots[i].label, 1, digest, len(text), linked[i], [node(c) for c in page.slots[i].children]]

    return node(0)


def match(a: Wrapper, b: Wrapper) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: the most nodes that two trees share in order, and the pairs of their
    roots' children by which they do.  Roots with different labels share nothing."""
    if a[0] != b[0]:
        return 0, []
    left, right = a[5], b[5]
    if [x[0] for x in left] == [x[0] for x in right]:  # the usual case needs no table
        return 1 + sum(match(x, y)[0] for x, y in zip(left, right, strict=True)), [(i, i) for i in range(len(left))]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    size = [[match(x, y)[0] for y in right] for x in left]
    for i in range(1, len(left) + 1):
        for j in range(1, len(right) + 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + size[i - 1][j - 1])
    pairs, i, j = [], len(left), len(right)
    while i and j:
        if size[i - 1][j - 1] and best[i][j] == best[i - 1][j - 1] + size[i - 1][j - 1]:
            i, j = i - 1, j - 1
            pairs.append((i, j))
        elif best[i][j] == best[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return 1 + best[-1][-1], pairs[::-1]


def merge(a: Wrapper, b: Wrapper) -> Wrapper:
    """One wrapper for the pages of both; slots without a partner stay, in order."""
    children, i, j = [], 0, 0
    for x, y in [*match(a, b)[1], (len(a[5]), len(b[5]))]:
        children += a[5][i:x] + b[5][j:y]
        if x < len(a[5]):
            children.append(merge(a[5][x], b[5][y]))
        i, j = x + 1, y + 1
    return [a[0], a[1] + b[1], a[2] if a[2] == b[2] else None, a[3] + b[3], a[4] + b[4], children]


def _set_aside(label: str) -> bool:
    tag, _, names = label.partition(" ")
    return tag in ASIDE_TAGS or tag not in WHOLE_TAGS and bool(ASIDE_NAMES.search(names))


def _around_article(page: Page) -> set[int]:
    """The elements around the page's marked article: its main element, or else its longest article."""
    sizes = [0] * len(page.slots)
    for slot, text, _ in page.pieces:
        sizes[slot] += len(text)
    for i in range(len(page.slots) - 1, 0, -1):
        sizes[page.slots[i].parent] += sizes[i]
    tags = [slot.tag for slot in page.slots]
    marked = [i for i, tag in enumerate(tags) if tag == ("main" if "main" in tags else "article")]
    around, i = set(), max(marked, key=lambda i: sizes[i], default=0)
    while i > 0:
        i = page.slots[i].parent
        around.add(i)
    return around


def content_slots(page: Page, wrapper: Wrapper | None) -> set[int]:
    """The slots of a page whose text is content, by its host's wrapper."""
    own = page_wrapper(page)
    partner: dict[int, Wrapper] = {}

    def align(i: int, mine: Wrapper, theirs: Wrapper) -> None:
        partner[i] = theirs
        for x, y in match(mine, theirs)[1]:
            align(page.slots[i].children[x], mine[5][x], theirs[5][y])

    if wrapper:
        align(0, own, wrapper)
    varied = any(w[2] is None and not _set_aside(w[0]) for w in partner.values())

    around = _around_article(page)

    def collect(i: int, inside: bool) -> tuple[set[int], set[int]]:
        """Content slots in marked articles, and all others that could be content."""
        slot = page.slots[i]
        comment = inside and slot.tag == "article" and bool(ASIDE_NAMES.search(slot.names))
        aside = _set_aside(slot.label) and i not in around and not (inside and slot.tag == "header")
        if aside or comment or slot.tag == "head":
            return set(), set()
        inside = inside or slot.tag in ("article", "main") or bool(MAIN_NAMES.search(slot.names))
        w = partner.get(i)
        template = not inside and varied and w is not None and w[2] is not None and w[1] >= TEMPLATE_PAGES
        links = not inside and w is not None and w[4] > w[3] / 2
        mine = set() if template or links else {i}
        marked, other = (mine, set()) if inside else (set(), mine)
        for c in slot.children:
            m, o = collect(c, inside)
            marked |= m
            other |= o
        return marked, other

    marked, other = collect(0, False)
    return marked or other


def main_text(html: str, wrapper: Wrapper | None = None) -> str:
    """The page's content blocks in page order, white space and joints as single spaces."""
    page = read_page(html)
    keep = content_slots(page, wrapper)
    # Left-out slots part the text around them.
    return " ".join("".join(text if slot in keep else " " for slot, text, _ in page.pieces).split())


def induce_wrappers(pages: DataFrame, host: str = "host", html: str = "html") -> DataFrame:
    """``host`` and ``wrapper`` (as JSON): every page of every host is part of its wrapper."""
    schema = "host string, wrapper string"

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Wrapper] = {}
        for b in batches:
            for name, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                one = page_wrapper(read_page(text))
                found[name] = merge(found[name], one) if name in found else one
            if len(found) > 10_000:  # bounds the task's memory, not the result
                yield rows(found)
                found = {}
        yield rows(found)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host_, wrapper = None, None
        for b in batches:
            for name, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                if name != host_ and host_ is not None:
                    yield rows({host_: wrapper})
                one = json.loads(text)
                wrapper = merge(wrapper, one) if name == host_ else one
                host_ = name
        if host_ is not None:
            yield rows({host_: wrapper})

    def rows(found: dict[str, Wrapper]) -> pa.RecordBatch:
        texts = [json.dumps(w) for w in found.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(texts, pa.string())], ["host", "wrapper"])

    read = pages.select(F.coalesce(host, F.lit("")).alias("host"), F.coalesce(html, F.lit("")).alias("html"))
    parts = read.mapInArrow(partial, schema)
    return parts.repartition("host").sortWithinPartitions("host").mapInArrow(combine, schema)


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` without its html, with ``text``; empty where a page has no content or is null.

    Pages without a readable host in their url share one wrapper.  Every row is kept.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url, r"^[^:/?#]*://([^/?#]*)", 1), F.lit("")))
    others = [c for c in pages.columns if c != html]
    wrappers = written(induce_wrappers(pages.select(host.alias("host"), html)), "wrappers")
    size = wrappers.agg(F.coalesce(F.sum(F.octet_length("wrapper")), F.lit(0))).first()[0]
    wrappers = wrappers.select(F.col("host").alias("_host"), F.col("wrapper").alias("_wrapper"))
    if size <= BROADCAST_BYTES:
        wrappers = F.broadcast(wrappers)
    joined = pages.join(wrappers, host == F.col("_host"), "left").select(*others, html, "_wrapper")
    schema = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in others)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str | None, Wrapper | None] = {None: None}
        for b in batches:
            texts = []
            for page, wrapper in zip(*(c.to_pylist() for c in b.columns[-2:]), strict=True):
                if wrapper not in known:
                    known = {None: None} if len(known) > 1_000 else known
                    known[wrapper] = json.loads(wrapper)
                texts.append(main_text(page or "", known[wrapper]))
            yield pa.RecordBatch.from_arrays([*b.columns[:-2], pa.array(texts, pa.string())], [*others, "text"])

    return joined.mapInArrow(extract, f"{schema}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
