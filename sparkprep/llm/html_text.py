"""Main text of web pages by the ratio of text to tags along tag paths.

Within a page, text nodes with the same path of tags from the root are weighed
together: their text length and punctuation per node, smoothed over paths that
follow each other on the page.  The paths above the threshold, and the title,
are content.  Articles with content are the text, or on a page without articles
the smallest part that holds all content; all its blocks stay, in page order.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments never count, whatever their ratio.  Only one that is told by a
word in its class, id or role does count if it holds the title or an article and
most of the page's text, for then it wraps the text.

A null or empty page, and one without text outside such parts, gives an empty
text.  Unclosed and stray tags are tolerated; time grows with a page's length.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset "
                   "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol "
                   "option p pre section summary table tbody td tfoot th thead tr ul".split())
SKIPPED = frozenset("head title nav header footer aside menu form button select option textarea input script style "
                    "noscript template iframe svg canvas object dialog".split())
#: Words in a class, id or role that mark a part as no article text.
SKIPPED_WORDS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie "
                          "cookies disqus footer header menu nav navbar navigation newsletter notice popup promo related "
                          "share sharing sidebar social sponsor sponsored subscribe complementary contentinfo".split())
#: Words that make such a class tell of a state: a part that has a sidebar is none.
STATE_WORDS = frozenset("has have with without no hide show".split())
#: Containers that hold an article as a whole.
ARTICLE = frozenset(("article", "main"))
#: Blocks that hold a piece of text and no others.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th caption figcaption".split())
#: Tags that end an open tag of the same kind.
SIBLINGS = {"p": BLOCKS, "li": frozenset(("li",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")),
            "tr": frozenset(("tr",)), "td": frozenset(("td", "th", "tr")), "th": frozenset(("td", "th", "tr"))}
PUNCTUATION = re.compile(r"[.,;:!?。，！？、]")


class Part(NamedTuple):
    """A block element, or a part marked as no article text; ``parent`` is the number of the one around it."""

    tag: str
    parent: int
    path: int = 0


class Open(NamedTuple):
    """An open tag with the innermost block and marked part it lies in."""

    tag: str
    block: int
    mark: int
    skipped: bool


class PageBlocks(HTMLParser):
    """Collects the blocks of a page, each as the texts of its marked and unmarked parts."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Open("", 0, 0, False)]
        self.inline: list[Counter[str]] = [Counter()]  # tags open within each open block
        self.open_blocks: Counter[str] = Counter()
        self.elements, self.marks = [Part("", 0)], [Part("", 0)]
        self.paths: dict[tuple[int, str], int] = {}
        self.titled = {0: False}  # marked parts that hold the title or an article
        self.seen_title = False
        self.blocks: list[tuple[int, list[tuple[int, str]]]] = []
        self.text: list[tuple[int, str]] = []

    def end_block(self) -> None:
        if self.text:
            self.blocks.append((self.open[-1].block, self.text))
            self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in BLOCKS:
            self.end_block()
            while tag in SIBLINGS.get(inner := self.elements[self.open[-1].block].tag, ()):
                self.handle_endtag(inner)
        if tag in VOID:
            return
        _, block, mark, skipped = self.open[-1]
        names = [set(re.split(r"[^a-z]+", name)) for k, v in attrs if k in ("class", "id", "role") and v for name in v.lower().split()]
        if tag not in ("html", "body", "main") and any(n & SKIPPED_WORDS and not n & STATE_WORDS for n in names):
            self.marks.append(Part(tag, mark))
            mark = len(self.marks) - 1
        elif not skipped and (tag in ARTICLE or tag == "h1" and not self.seen_title):
            self.seen_title |= tag == "h1"
            around = mark
            while around and around not in self.titled:
                self.titled[around] = True
                around = self.marks[around].parent
        if tag in BLOCKS:
            path = self.paths.setdefault((self.elements[block].path, tag), len(self.paths) + 1)
            self.elements.append(Part(tag, block, path))
            block = len(self.elements) - 1
            self.inline.append(Counter())
            self.open_blocks[tag] += 1
        else:
            self.inline[-1][tag] += 1
        self.open.append(Open(tag, block, mark, skipped or tag in SKIPPED))

    def handle_endtag(self, tag: str) -> None:
        if not (self.open_blocks if tag in BLOCKS else self.inline[-1])[tag]:
            return  # a stray end tag
        if tag in BLOCKS:
            self.end_block()
        closed = ""
        while closed != tag:
            closed = self.open.pop().tag
            if closed in BLOCKS:
                self.inline.pop()
                self.open_blocks[closed] -= 1
            else:
                self.inline[-1][closed] -= 1

    def handle_data(self, data: str) -> None:
        if not self.open[-1].skipped:
            self.text.append((self.open[-1].mark, data))

    def unmarked(self) -> list[tuple[int, str]]:
        """(element, text) of the blocks, without the parts that are marked and don't wrap the article."""
        size = [0] * len(self.marks)
        for _, parts in self.blocks:
            for mark, data in parts:
                size[mark] += len(data)
        for mark in range(len(size) - 1, 0, -1):
            size[self.marks[mark].parent] += size[mark]
        kept = [True] * len(size)
        for mark in range(1, len(size)):
            kept[mark] = kept[self.marks[mark].parent] and mark in self.titled and 2 * size[mark] > size[0]
        texts = [(e, " ".join("".join(data for mark, data in parts if kept[mark]).split())) for e, parts in self.blocks]
        return [(e, text) for e, text in texts if text]


def content_paths(blocks: list[tuple[int, str]], elements: list[Part]) -> set[int]:
    """Tag paths whose blocks have much text and punctuation for their number."""
    nodes: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    for element, text in blocks:
        node = nodes[elements[element].path]
        for i, n in enumerate((1, len(text), len(PUNCTUATION.findall(text)))):
            node[i] += n
    number, length, punctuation = np.array(list(nodes.values()), float).T
    ratio = length / number * (1 + punctuation / number)
    smooth = np.convolve(np.pad(ratio, 1, mode="edge"), (0.25, 0.5, 0.25), "valid")
    return {path for path, r in zip(nodes, np.maximum(ratio, smooth)) if r >= ratio.mean()}


def content_roots(blocks: list[tuple[int, str]], elements: list[Part]) -> set[int]:
    """The elements whose blocks are the main text."""
    paths = content_paths(blocks, elements)
    # The outermost article or main part around each element; elements come after those around them.
    article = [0] * len(elements)
    for i, part in enumerate(elements[1:], start=1):
        article[i] = article[part.parent] or (i if part.tag in ARTICLE else 0)
    content = [e for e, _ in blocks if elements[e].path in paths]
    if articles := {article[e] for e in content} - {0}:
        return articles
    common = Counter(content + [e for e, _ in blocks if elements[e].tag == "h1"][:1])
    wanted = common.total()
    for i in range(len(elements) - 1, 0, -1):
        if common[i] == wanted:
            # A single block stands for the part it is in.
            return {i if elements[i].tag not in TEXT_BLOCKS else elements[i].parent}
        common[elements[i].parent] += common[i]
    return {0}


def main_text(html: str | None) -> str:
    """The article's blocks, one to a line, each with single blanks."""
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    blocks = page.unmarked()
    if not blocks:
        return ""
    roots = content_roots(blocks, page.elements)
    inside = [0 in roots] * len(page.elements)
    for i, part in enumerate(page.elements[1:], start=1):
        inside[i] = inside[part.parent] or i in roots
    return "\n".join(text for element, text in blocks if inside[element])


@F.pandas_udf(T.StringType())
def extract_text(html: pd.Series) -> pd.Series:
    """Column form of :func:`main_text`."""
    return html.map(main_text)
