"""Main text of web pages, by a graphical model on the page's element tree.

Every block element is either part of the main text or not. An element's tag,
class and id words, links and amount of text speak for one or the other, and a
child tends to be what its parent is. Both tables are counted on labelled pages.
Messages passed from the leaves to the root and back give each element's
probability, given the whole page, in time linear in the page's size.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.llm.labelled_pages import LABELLED_PAGES
from ludus.sources.tables import read_table

# Elements that do not begin a new block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
# Elements whose content is no text of the page.
UNSEEN = frozenset("script style noscript template textarea title iframe svg select button".split())
# An end tag may be missing: a new element closes an open one of these, up to the listed borders.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-zA-Z][^>]*+(?:>|\Z)|[^<]++|<""", re.S
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")


@dataclass
class Page:
    """Block elements in page order, and the page's text between their borders."""

    parents: list[int]
    tags: list[tuple[str, str]]  # tag and attributes
    chars: list[int]  # of the element's own text
    linked: list[int]  # of them, inside links
    blocks: list[tuple[int, str]]  # element and text


def parse(page: str) -> Page:
    """The element tree of any text; wrong or missing end tags are tolerated."""
    out = Page([-1], [("html", "")], [0], [0], [])
    open_, here, at, link = [(0, "html")], [], 0, False
    depth = Counter()  # started elements without an end tag so far, by tag; never too few

    def end_block() -> None:
        if here:
            text = "".join(here)
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            if text:
                out.blocks.append((open_[-1][0], text))
            here.clear()

    size = len(page)
    while at < size:
        token = _TOKEN.match(page, at)
        at = token.end()
        closing, tag, attributes = token.groups()
        if tag is None:
            text = token[0]
            if text[0] != "<" or text == "<":
                here.append(text)
                node = open_[-1][0]
                out.chars[node] += len(text)
                out.linked[node] += len(text) * link
            continue
        tag = tag.lower()
        if tag in INLINE:
            link = not closing if tag == "a" else link
            continue
        if tag in VOID:
            if tag in ("br", "hr"):
                end_block()
            continue
        if tag in UNSEEN:
            if not closing and not (tag == "svg" and attributes.endswith("/")):  # others cannot close themselves
                stop = re.compile(f"</{re.escape(tag)}[^>]*(?:>|\\Z)", re.I).search(page, at)
                at = stop.end() if stop else size
            continue
        end_block()
        link = False
        if closing:
            if not depth[tag]:
                continue
            depth[tag] -= 1
            for k in range(len(open_) - 1, 0, -1):
                if open_[k][1] == tag:
                    del open_[k:]
                    break
            continue
        if open_[-1][1] == "p":
            open_.pop()
        if tag in CLOSES:
            same, borders = CLOSES[tag]
            for k in range(len(open_) - 1, 0, -1):
                if open_[k][1] in borders:
                    break
                if open_[k][1] in same:
                    del open_[k:]
                    break
        out.parents.append(open_[-1][0])
        out.tags.append((tag, attributes))
        out.chars.append(0)
        out.linked.append(0)
        open_.append((len(out.parents) - 1, tag))
        depth[tag] += 1
    end_block()
    return out


def _named(tag: str, attributes: str) -> list[str]:
    """Features of an element that its start tag gives."""
    names = {w for found in _NAMED.findall(attributes) for w in _WORDS.findall("".join(found).lower())} if attributes else ()
    return [f"<{tag}>", *names]


def _measured(chars: int, linked: int) -> tuple[int, int]:
    """Features of an element's own text: its rough length and share of links."""
    return min(3, chars.bit_length() // 3), 0 if 2 * linked < chars or not chars else 1


class Model:
    """Ratios of probabilities, main text to the rest, by feature; and of a child's label given its parent's."""

    def __init__(self, pages: Iterable[str]) -> None:
        seen, totals, moves = (Counter(), Counter()), [0, 0], [[1.0, 1.0], [1.0, 1.0]]
        for text in pages:
            page, labels = parse(text), []
            for parent, (tag, attributes), chars, linked in zip(page.parents, page.tags, page.chars, page.linked):
                mark = re.search(r"data-main=([01])", attributes)
                label = int(mark[1]) if mark else labels[parent] if labels else 0
                if labels:
                    moves[labels[parent]][label] += 1
                labels.append(label)
                totals[label] += 1
                seen[label].update([*_named(tag, attributes), _measured(chars, linked)])
        self.ratio = {
            f: (seen[1][f] + 0.2) / (totals[1] + 0.4) / ((seen[0][f] + 0.2) / (totals[0] + 0.4)) for f in seen[0] | seen[1]
        }
        self.move = [[n / sum(row) for n in row] for row in moves]
        self.by_tag: dict[tuple[str, str], float] = {}

    def marginals(self, page: Page) -> list[float]:
        """Probability of each element to be main text, given the whole page."""
        (rest_rest, rest_main), (main_rest, main_main) = self.move
        n, evidence = len(page.parents), []
        if len(self.by_tag) > 100_000:
            self.by_tag.clear()
        for tag, chars, linked in zip(page.tags, page.chars, page.linked):
            odds = self.by_tag.get(tag)
            if odds is None:
                odds = 1.0
                for feature in _named(*tag):
                    odds *= self.ratio.get(feature, 1.0)
                self.by_tag[tag] = odds = min(max(odds, 1e-9), 1e9)
            evidence.append(odds * self.ratio.get(_measured(chars, linked), 1.0))
        # Upward: odds of each element from all below it. A parent precedes its children.
        upward = [1.0] * n
        for k in range(n - 1, 0, -1):
            odds = evidence[k]
            upward[k] = (main_rest + main_main * odds) / (rest_rest + rest_main * odds)
            parent = page.parents[k]
            evidence[parent] = min(max(evidence[parent] * upward[k], 1e-100), 1e100)
        # Downward: the parent's odds without what this child told it.
        for k in range(1, n):
            above = evidence[page.parents[k]] / upward[k]
            evidence[k] *= (rest_main + main_main * above) / (rest_rest + main_rest * above)
            evidence[k] = min(max(evidence[k], 1e-100), 1e100)
        return [odds / (1 + odds) for odds in evidence]

    def extract(self, text: str | None) -> str:
        if not text:
            return ""
        page = parse(text)
        if len(page.parents) == 1:  # without elements, all is text
            return " ".join(block for _, block in page.blocks)
        main = self.marginals(page)
        return " ".join(block for element, block in page.blocks if main[element] >= 0.5)


def main_text_column(column: str | Column, pages: list[str] | None = None) -> Column:
    """Main text of a column of web pages; NULL and pages without any give an empty text."""
    pages = pages or LABELLED_PAGES

    @F.pandas_udf("string")
    def extract(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = Model(pages)
        for part in parts:
            yield pd.Series([model.extract(page) for page in part], dtype=object)

    return extract(F.col(column) if isinstance(column, str) else column)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, base_dir, "pages")
    return pages.select("page_id", "url", main_text_column("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
