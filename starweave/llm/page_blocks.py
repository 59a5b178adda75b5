"""Text blocks and containers of one HTML page."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from hashlib import sha1
from html import unescape
from typing import NamedTuple

_WORDS = re.compile(r"[a-z]+")
_DIGITS = re.compile(r"\d+")
# A comment, a declaration, or a tag with its attributes; the last form takes broken quotes.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)
    |<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)
     (?P<attrs>(?>(?:[^>"']+|"[^"]*"|'[^']*')*)(?=>)|[^>]*)(?:>|\Z)""", re.S | re.X)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")

# Elements whose text is never part of an article.
DROPPED = frozenset("""aside button canvas dialog footer iframe input math menu nav noscript object
    script select style svg template textarea title""".split())
# What a form is filled in by, besides the controls above.
FORM_PARTS = frozenset("datalist label legend".split())
# Words in class, id or role attributes that mark something beside the article.
BESIDE = frozenset("""ad ads advert advertisement advertising advertorial alert banner breadcrumb
    breadcrumbs consent cookie cookies copyright disclaimer footer gdpr login masthead menu modal nav
    navbar navigation newsletter notice notices notification outbrain pager pagination paywall popup
    promo promotion related search share sharing sidebar signup skyscraper social sponsor sponsored
    subscribe taboola toolbar widget""".split())
# Words that mark what readers wrote, which may well be longer than the article.
READERS = frozenset("comment commentlist comments discussion disqus replies respond".split())
# Classes that name what an article is about, not what an element is for.
TOPIC = re.compile(r"(?:cat|category|post_tag|tag|tax|term|topic)[-_]")
# Words that turn one of these marks into a remark on the layout, as in "has-sidebar".
LAYOUT = frozenset("has no with without".split())
CONTENT = frozenset("article body content entry main post story text".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("article body div main section".split())
CELLS = frozenset(["td"])  # bound what stands in them, but are parts of a table, not of the page
BLOCKS = CONTAINERS | CELLS | HEADINGS | frozenset("""address aside blockquote caption center dd details dialog dl
    dt fieldset figcaption figure footer form head header hgroup hr html legend li menu nav ol p pre
    summary table tbody tfoot thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEAD_ONLY = frozenset("base link meta noscript script style template title".split())
INLINE = frozenset("a abbr b cite code em i mark q s small span strong sub sup time u".split())
ARTICLE = 200  # what being marked as the article is worth, in characters of text
PARAGRAPH = 80  # characters from which a block counts as prose
LONGEST_PATH = 1000  # characters from which a digest stands for the outer part of a path
LIMITS = CONTAINERS | CELLS | {"table", "li"}
# An element that opens while one of these is open ends it, up to the nearest enclosing limit.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
        "th": ({"td", "th"}, {"tr", "table"})}


# Elements whose content is text up to their end tag, whatever it looks like.
RAW = {tag: re.compile(f"</{tag}", re.I) for tag in ("iframe", "script", "style", "textarea", "title")}


class Traits(NamedTuple):
    """What a start tag says about its element."""

    step: str
    mark: str
    anchor: bool
    hidden: bool
    header: bool
    bonus: int


@lru_cache(maxsize=4096)
def _traits(tag: str, attributes: str) -> Traits:
    values = {}
    for name, *value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), unescape("".join(value)).lower())
    names = {k: [set(_WORDS.findall(n)) for n in values.get(k, "").split() if not TOPIC.match(n)]
             for k in ("class", "id", "role", "itemprop")}
    if tag in HEADINGS:  # its id names a section, such as "related-work", for links to lead there
        names["id"] = []
    own = [n for k in names for n in names[k] if not n & LAYOUT]
    mark = "readers" if any(n & READERS for n in own) else \
        "beside" if any(n & BESIDE for n in own) else "form" if tag == "form" else ""
    by_id = mark == "beside" and not any(n & BESIDE for k in names if k != "id" for n in names[k])
    classes = sorted(_DIGITS.sub("", c) for c in values.get("class", "").split())
    article = tag in ("article", "main") or "articlebody" in values.get("itemprop", "")
    return Traits(
        ".".join([tag, *classes]), "" if tag in ("html", "body") else mark, by_id and tag == "section",
        "hidden" in values or values.get("aria-hidden") == "true"
        or "display:none" in values.get("style", "").replace(" ", ""),
        tag == "header" or tag in CONTAINERS - {"body"} and any("header" in n for n in own),
        ARTICLE if article else 50 if any(n & CONTENT for k in names for n in names[k]) else 0)


class Element(NamedTuple):
    tag: str
    parent: int
    path: str
    dropped: bool
    mark: str = ""
    bonus: int = 0
    header: bool = False
    link: bool = False


class Block(NamedTuple):
    text: str
    owner: int
    links: int
    heading: bool


class Page:
    """A page's ``elements`` (parents first) and the ``blocks`` of text they own."""

    def __init__(self, html: str):
        self.elements = [Element("", -1, "", False)]
        self.blocks: list[Block] = []
        self.open = [0]
        self.forms = 0
        self.inside: list[str] = []
        self.links = 0
        at = 0
        while markup := _MARKUP.search(html, at):
            self._data(html[at:markup.start()])
            at = markup.end()
            if tag := markup["tag"]:
                tag = tag.lower()
                if markup["end"]:
                    self._end(tag)
                    continue
                self._start(tag, markup["attrs"])
                if tag in RAW:
                    end = RAW[tag].search(html, at)
                    at = end.start() if end else len(html)
        self._data(html[at:])
        self._end_block()
        if any(element.mark for element in self.elements):
            self._drop_marked()

    def _end_block(self) -> None:
        if self.inside:
            if text := " ".join("".join(self.inside).split()):
                heading = any(self.elements[i].tag in HEADINGS for i in self.open[-3:])
                self.blocks.append(Block(text, self.open[-1], self.links, heading))
            self.inside, self.links = [], 0

    def _close_to(self, depth: int) -> None:
        self._end_block()
        del self.open[depth:]

    def _end_open(self, tags: set[str] | frozenset[str], limits: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.elements[self.open[depth]].tag
            if tag in tags:
                return self._close_to(depth)
            if tag in limits:
                return None

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._end_block()
            if tag in ENDS:
                self._end_open(*ENDS[tag])
            else:
                self._end_open({"p"}, LIMITS)
        elif tag == "br":
            self.inside.append(" ")
        if tag in VOID:
            return
        if tag not in HEAD_ONLY and self.elements[self.open[-1]].tag == "head":
            self._close_to(len(self.open) - 1)
        above = self.elements[self.open[-1]]
        own = _traits(tag, attributes)
        header = above.header or own.header
        title = tag in HEADINGS and "article" in above.path  # an article's header keeps its title
        self.forms += tag == "form"
        in_form = tag in FORM_PARTS and self.forms and any(
            self.elements[i].tag == "form" for i in self.open)
        dropped = (above.dropped and not (title and above.header) or tag in DROPPED or in_form
                   or own.hidden or header and not title and tag not in INLINE)
        path = above.path
        if tag in CONTAINERS and tag != "body":
            if len(path) > LONGEST_PATH:
                path = f"{'article ' * ('article' in path)}{sha1(path.encode()).hexdigest()}"
            path = f"{path}>{own.step}"
        mark = "" if own.anchor and "article" in above.path else own.mark
        self.elements.append(Element(tag, self.open[-1], path, dropped, mark, own.bonus, header,
                                     above.link or tag == "a"))
        self.open.append(len(self.elements) - 1)

    def _end(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            element = self.elements[self.open[depth]]
            if element.tag == tag:
                if tag in BLOCKS:
                    self._end_block()
                del self.open[depth:]
                return
            if element.tag in CONTAINERS | CELLS and tag not in BLOCKS:
                return

    def _data(self, data: str) -> None:
        element = self.elements[self.open[-1]]
        if data and not element.dropped:
            self.inside.append(unescape(data))
            if element.link:
                self.links += len(data)

    def _drop_marked(self) -> None:
        """Drop the text of elements that are marked as forms, as readers' words or as something else
        beside the article, unless the mark can't mean that.

        A mark on what readers wrote doesn't count if there is hardly a paragraph outside of it. Any other
        mark doesn't count for an element with at least half of the page's remaining text, nor for a form
        that holds an article: such an element wraps the page, or is the article."""
        elements, n = self.elements, len(self.elements)

        def drop(gone: Callable[[int, list[int], bool], bool]) -> None:
            size, article = [0] * n, [False] * n
            for block in self.blocks:
                size[block.owner] += max(0, len(block.text) - block.links)
            for i in range(n - 1, 0, -1):
                article[i] |= elements[i].bonus == ARTICLE and size[i] > 0
                size[elements[i].parent] += size[i]
                article[elements[i].parent] |= article[i]
            out = [False] * n
            for i in range(1, n):
                out[i] = out[elements[i].parent] or bool(elements[i].mark) and gone(i, size, article[i])
            self.blocks = [b for b in self.blocks if not out[b.owner]]

        drop(lambda i, size, _: elements[i].mark == "readers" and size[0] - size[i] >= PARAGRAPH)
        drop(lambda i, size, article: elements[i].mark != "readers" and 2 * size[i] < size[0]
             and not (elements[i].mark == "form" and article))

    def scores(self) -> dict[int, int]:
        """How much each container looks like the article: long text counts for it and link text
        against it, and so do all of them for what encloses it. Short lines without links, such as
        the cells of a table, never count against it; a paragraph's worth of them in one container
        counts like a heading. An article scores above all its parts."""
        total = [0] * len(self.elements)
        lines = [0] * len(self.elements)
        inside = [-1 << 62] * len(self.elements)  # the best score within each element
        filled = [False] * len(self.elements)
        for block in self.blocks:
            size = len(block.text)
            if size >= PARAGRAPH:
                total[block.owner] += size - 3 * block.links
            elif block.links:
                total[block.owner] -= 20 + block.links
            elif block.heading:
                total[block.owner] += 20
            else:
                lines[block.owner] += size
            filled[block.owner] = True
        scores = {}
        for i in range(len(total) - 1, -1, -1):
            element = self.elements[i]
            if filled[i] and (not i or element.tag in CONTAINERS):
                total[i] += 20 * (lines[i] >= PARAGRAPH)
                lines[i] = 0
                scores[i] = total[i] + element.bonus
                if element.bonus == ARTICLE and element.tag != "main":
                    scores[i] = max(scores[i], inside[i] + 1)
                inside[i] = max(inside[i], scores[i])
            if i:
                total[element.parent] += total[i]
                lines[element.parent] += lines[i]
                inside[element.parent] = max(inside[element.parent], inside[i])
                filled[element.parent] |= filled[i]
        return scores

    def best(self) -> int:
        """The best container, the innermost of equals."""
        scores = self.scores()
        return max(scores, key=lambda i: (scores[i], i), default=0)

    def _around(self, inner: Iterable[int]) -> set[int]:
        """All elements that enclose any of ``inner``."""
        around = set()
        for at in inner:
            while (at := self.elements[at].parent) >= 0 and at not in around:
                around.add(at)
        return around

    def text_at(self, path: str) -> str:
        """The text of an article whose containers have ``path``, or "" where none has.

        Adverts or sections may split an article over several such containers. Those with more
        links than text, or less marked as content than the best one, are no part of it. Headings
        and paragraphs right beside a part belong to it too, and so does all that stands between
        the first and the last of these, but for containers of links."""
        elements, scores = self.elements, self.scores()
        found = [i for i in scores if elements[i].path == path]
        if not found:
            return ""
        prose = {i: score - elements[i].bonus for i, score in scores.items()}
        best = max(found, key=lambda i: (scores[i], i))
        # Where only its tag tells a container from others, a stray line does not make it a part.
        least = 0 if "." in path.rpartition(">")[2] else 1
        parts = {i for i in found
                 if prose[i] >= least and elements[i].bonus >= elements[best].bonus} | {best}
        around = self._around([best])
        parts -= around  # containers nested very deeply share their path
        around |= self._around(parts)
        nearest = [0] * len(elements)  # container of each element
        within, links = [False] * len(elements), [False] * len(elements)
        for i, element in enumerate(elements):
            above = max(element.parent, 0)
            nearest[i] = i if i in scores else nearest[above]
            within[i] = i in parts or within[above]
            links[i] = not within[i] and (links[above] or i not in around and prose.get(i, 0) < 0)
        beside = {nearest[max(elements[i].parent, 0)] for i in parts if i}
        belongs = [k for k, b in enumerate(self.blocks) if within[b.owner]
                   or nearest[b.owner] in beside and len(b.text) > 3 * b.links
                   and (b.heading or len(b.text) >= PARAGRAPH)]
        return "\n\n".join(b.text for b in self.blocks[belongs[0]:belongs[-1] + 1] if not links[b.owner])

    def text(self, container: int) -> str:
        """The container's blocks in page order, two line ends apart."""
        within = [False] * len(self.elements)
        for i, element in enumerate(self.elements):
            within[i] = i == container or element.parent >= 0 and within[element.parent]
        return "\n\n".join(b.text for b in self.blocks if within[b.owner])
