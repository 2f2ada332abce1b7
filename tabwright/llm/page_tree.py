"""A forgiving reader of HTML pages that keeps what text extraction needs.

A page becomes a tree of slots.  A slot stands for a block element, or for several siblings of
one kind: all paragraphs of an article are one slot, so pages of one layout have one tree
whatever their length.  The text stays in page order, each piece with its slot.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup; the first ones' content isn't text for readers either.
UNREAD = frozenset("script style noscript template iframe object svg math textarea title select".split())
#: Siblings of these kinds are one slot wherever they stand.
FLOW = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl li dt dd table thead tbody tfoot tr td th blockquote pre figure figcaption".split())
#: An element's start ends the open elements named here, up to the nearest enclosing one of the second set.
_LIST, _TABLE = frozenset(("ul", "ol", "dl")), frozenset(("table",))
ENDS = {"li": (frozenset(("li",)), _LIST), "dt": (frozenset(("dt", "dd")), _LIST), "dd": (frozenset(("dt", "dd")), _LIST)}
ENDS |= {"tr": (frozenset(("tr",)), _TABLE), "td": (frozenset(("td", "th")), _TABLE), "th": (frozenset(("td", "th")), _TABLE)}
_NESTS = frozenset(("table", "td", "th", "button", "object", "html"))

#: Blocks nested deeper than this belong to the slot around them.
DEEPEST = 60

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<more>(?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.DOTALL,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


@dataclass
class Slot:
    """One kind of block at one place: tag, class, id and role names, and what lies in it."""

    tag: str
    names: str
    parent: int
    children: list[int] = field(default_factory=list)

    @property
    def label(self) -> str:
        return f"{self.tag} {self.names}"


@dataclass
class Page:
    """``slots[0]`` is the page; ``pieces`` holds (slot, text, whether it is in a link)."""

    slots: list[Slot]
    pieces: list[tuple[int, str, bool]]


def _names(more: str) -> str:
    found = " ".join(a or b or c for _, a, b, c in _NAMES.findall(more))
    return re.sub(r"\d+", "0", found.lower()).strip()  # numbered ids are of one kind


def read_page(html: str) -> Page:
    """Never fails: unclosed, crossed and cut-off markup is read as far as it makes sense."""
    slots, pieces = [Slot("page", "", -1)], []
    open_: list[tuple[str, int]] = []  # tag and slot of the open elements, inline ones included
    depth = [0]
    at, links = 0, 0

    def slot() -> int:
        return open_[-1][1] if open_ else 0

    def close(tags: frozenset[str], limits: frozenset[str]) -> None:
        nonlocal links
        for i in range(len(open_) - 1, -1, -1):
            if open_[i][0] in tags:
                links -= sum(t == "a" for t, _ in open_[i:])
                pieces.append((slot(), " ", False))
                del open_[i:]
                return
            if open_[i][0] in limits:
                return

    while at < len(html):
        mark = _MARKUP.search(html, at)
        end = mark.start() if mark else len(html)
        if end > at:
            pieces.append((slot(), unescape(html[at:end]), links > 0))
        if not mark:
            break
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if not tag:
            continue
        if mark["end"]:
            if tag in INLINE:
                for i in range(len(open_) - 1, -1, -1):
                    if open_[i][0] == tag:
                        del open_[i]
                        links -= tag == "a"
                        break
                    if open_[i][0] not in INLINE:
                        break
            else:
                close(frozenset((tag,)), frozenset())
            continue
        if tag in UNREAD:
            closing = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = closing.end() if closing else len(html)
            continue
        if tag in VOID:
            if tag in ("br", "hr"):
                pieces.append((slot(), " ", False))
            continue
        if tag in INLINE:
            open_.append((tag, slot()))
            links += tag == "a"
            continue
        close(*ENDS[tag]) if tag in ENDS else close(frozenset(("p",)), _NESTS)
        pieces.append((slot(), " ", False))
        parent, names = slot(), _names(mark["more"])
        if depth[parent] >= DEEPEST:
            open_.append((tag, parent))
            continue
        siblings = slots[parent].children
        same = [i for i in (siblings if tag in FLOW else siblings[-1:]) if slots[i].tag == tag and slots[i].names == names]
        if not same:
            same = [len(slots)]
            siblings.append(len(slots))
            slots.append(Slot(tag, names, parent))
            depth.append(depth[parent] + 1)
        open_.append((tag, same[0]))
    return Page(slots, pieces)
