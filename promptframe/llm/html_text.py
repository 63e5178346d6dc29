"""Main text of web pages by a graphical model on the tree of their elements.

Every element is main text or not.  Its tag, names and links speak for one or the
other, and so does the label of the element around it.  Messages passed once up and
once down the tree give the exact chance of every element under all this evidence
(sum-product).  The weights are learnt from marked pages by gradient ascent.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.llm.labelled_pages import LABELLED_PAGES

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements whose text is never shown as text.
HIDDEN = {"script", "style", "template", "noscript", "title", "head", "svg", "textarea", "iframe", "object"}
#: Elements that can stand in a head; any other ends it, as does text.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Elements that go on in the line they stand in; all others begin a block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp",
    "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: An opening tag ends an open element of its group, looked for no further than the listed parents.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
PARAGRAPH_LIMITS = {"article", "aside", "body", "button", "div", "footer", "form", "header", "li", "main", "nav", "section", "table", "td", "th"}
NAME_PART = re.compile(r"[a-z]+")


@dataclass
class Element:
    tag: str
    parent: int
    features: list[str]
    main: bool | None = None  # as marked in a page to learn from


@dataclass
class Page(HTMLParser):
    """Elements in page order, and the text pieces with the element that each stands in."""

    elements: list[Element] = field(default_factory=lambda: [Element("", -1, ["page"])])
    pieces: list[tuple[int, str]] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open, self.hidden = [0], 0

    @classmethod
    def parse(cls, html: str) -> Page:
        page = cls()
        page.feed(html)
        page.close()
        return page

    def _end(self, at: int) -> None:
        for k in self.open[at:]:
            self.hidden -= self.elements[k].tag in HIDDEN
            if self.elements[k].tag not in INLINE:
                self.pieces.append((k, " "))
        del self.open[at:]

    def _find(self, tags: set[str], limits: set[str]) -> int:
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.elements[self.open[at]].tag
            if tag in tags:
                return at
            if tag in limits:
                return 0
        return 0

    def _in_head(self) -> bool:
        return self.elements[self.open[-1]].tag == "head"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD and self._in_head():
            self._end(len(self.open) - 1)
        if tag in VOID:
            if tag not in INLINE:
                self.pieces.append((self.open[-1], " "))
            return
        if tag == "body" and (at := self._find({"head"}, set())):
            self._end(at)
        tags, limits = ENDS.get(tag, ({"p"}, PARAGRAPH_LIMITS) if tag not in INLINE else (set(), set()))
        if tags and (at := self._find(tags, limits)):
            self._end(at)
        given = dict(attrs)
        names = " ".join(given.get(k) or "" for k in ("class", "id", "role")).lower()
        marked = given.get("data-main")
        self.elements.append(Element(tag, self.open[-1], [f"<{tag}>", *sorted(set(NAME_PART.findall(names)))], None if marked is None else marked == "1"))
        self.open.append(len(self.elements) - 1)
        self.hidden += tag in HIDDEN
        if tag not in INLINE:
            self.pieces.append((self.open[-1], " "))

    def handle_endtag(self, tag: str) -> None:
        if at := self._find({tag}, set()):
            self._end(at)

    def handle_data(self, data: str) -> None:
        if self.hidden and self._in_head() and data.strip(" \t\n\f\r"):
            self._end(len(self.open) - 1)
        if not self.hidden:
            self.pieces.append((self.open[-1], data))


@dataclass
class Labeller:
    """Weights of the model: evidence of an element's features, and of its parent's label."""

    weights: dict[str, float]
    steps: list[list[float]]  # log potentials by label of the parent and of the child

    def chances(self, elements: list[Element]) -> tuple[list[float], list[tuple[float, float, float, float]]]:
        """Chance of main text for every element, and of each pair of labels of it and its parent.

        Two labels need one number a message, the log odds.  Children come after their
        parents, so one pass from the end sends all messages up, and one from the start
        sends them down.
        """
        (t00, t01), (t10, t11) = self.steps
        odds = [sum(self.weights.get(f, 0.0) for f in e.features) for e in elements]
        up = [0.0] * len(elements)
        for k in range(len(elements) - 1, 0, -1):
            up[k] = _add(t10, t11 + odds[k]) - _add(t00, t01 + odds[k])
            odds[elements[k].parent] += up[k]
        pairs = [(0.0, 0.0, 0.0, 0.0)] * len(elements)
        for k in range(1, len(elements)):
            above = odds[elements[k].parent] - up[k]
            joint = [t00, t01 + odds[k], t10 + above, t11 + above + odds[k]]
            top = max(joint)
            shares = [math.exp(x - top) for x in joint]
            total = sum(shares)
            pairs[k] = tuple(x / total for x in shares)
            odds[k] += _add(t01, t11 + above) - _add(t00, t10 + above)
        return [1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for x in odds], pairs

    def main_text(self, html: str | None) -> str:
        """Text of the elements that are more likely main text than not."""
        page = Page.parse(html or "")
        chances, _ = self.chances(page.elements)
        return " ".join("".join(text if chances[k] >= 0.5 else " " for k, text in page.pieces).split())


def _add(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def train_labeller(pages: list[str] = LABELLED_PAGES, rounds: int = 300) -> Labeller:
    """Learn the weights from pages whose main text is marked."""
    parsed = []
    for html in pages:
        elements = Page.parse(html).elements
        for e in elements:
            e.main = bool(elements[e.parent].main if e.parent >= 0 else False) if e.main is None else e.main
        parsed.append(elements)
    names = sorted({f for elements in parsed for e in elements for f in e.features})
    model = Labeller(dict.fromkeys(names, 0.0), [[0.0, 0.0], [0.0, 0.0]])
    squares, step_squares = dict.fromkeys(names, 1e-3), np.full(4, 1e-3)
    for _ in range(rounds):
        gradient, step_gradient = {f: -0.02 * w for f, w in model.weights.items()}, -0.02 * np.ravel(model.steps)
        for elements in parsed:
            chances, pairs = model.chances(elements)
            for k, (e, chance) in enumerate(zip(elements, chances)):
                for f in e.features:
                    gradient[f] += e.main - chance
                if k:
                    step_gradient -= pairs[k]
                    step_gradient[2 * elements[e.parent].main + e.main] += 1
        for f, g in gradient.items():
            squares[f] += g * g
            model.weights[f] += 0.3 * g / math.sqrt(squares[f])
        step_squares += step_gradient**2
        model.steps = (np.ravel(model.steps) + 0.3 * step_gradient / np.sqrt(step_squares)).reshape(2, 2).tolist()
    return model


def extract_text(pages: DataFrame, labeller: Labeller, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: ``page_id``, ``url`` and ``text``.

    Character references are decoded, white space becomes one space, and blocks are
    joined by one space in page order.  A null or empty page, or one without main text,
    gives an empty text.  Rows that repeat an id are read each on its own; other columns
    are not carried.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [labeller.main_text(html.as_py()) for html in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string")
