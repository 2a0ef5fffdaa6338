"""Main text of web pages by a tree-structured graphical model.

The block elements of a page form a tree of yes-or-no variables: does this
element belong to the main text? Each element has a potential from its tag,
its class and id names, its amount of text and its share of links, and each
parent-child pair has one for agreeing or not. Sum-product messages, passed
once up and once down the tree, give every element's exact probability. Both
kinds of potential are estimated from labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.llm.labelled_pages import labelled_pages
from nearfield.sources.tables import read_table

TRAINING_PAGES = 600

# Elements whose content is never shown as text.
SILENT = frozenset("head script style noscript template iframe svg select textarea button object canvas audio video datalist annotation annotation-xml".split())
RAW = frozenset(("script", "style", "textarea", "title", "iframe", "noscript"))
VOID = frozenset("area base br col embed hr img input link meta source track wbr param".split())
MATH = frozenset(
    "math annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
# Elements that stand within a line of text and don't end a paragraph.
INLINE = MATH | frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var br wbr img input "
    "audio button canvas datalist iframe map meter nobr noscript object output picture progress rb rp rt rtc ruby script select slot style svg template textarea video".split()
)
IN_HEAD = frozenset("base basefont bgsound link meta noscript script style template title head".split())  # any other element ends an open head
PARTS = frozenset("nav header footer aside form".split())  # a page without these, names and links is plain
# An opening tag ends an open element of these, as far as the nearest of the second ones.
ENDS = {
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu"))),
    "dt": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "dd": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "tr": (frozenset(("tr",)), frozenset(("table",))),
    "td": (frozenset(("td", "th")), frozenset(("tr", "table"))),
    "th": (frozenset(("td", "th")), frozenset(("tr", "table"))),
}
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*)|[^>=]+|=)*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|data-main|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
NAME_PART = re.compile(r"[a-z]+")


@dataclass
class Element:
    tag: str
    parent: int
    names: tuple[str, ...] = ()
    label: int | None = None
    texts: list[tuple[int, str]] = field(default_factory=list)
    size: int = 0
    linked: int = 0


def parse(html: str) -> list[Element]:
    """Block elements in page order, parents before children, with their own text runs.

    Each run is (number, text); a block boundary starts a new number, so that
    the runs of all elements in order of number are the blocks of the page.
    """
    elements = [Element("page", -1)]
    stack: list[tuple[str, int]] = [("page", 0)]  # tag and its block element
    silent = links = run = 0
    at = 0

    def pop(to: int) -> None:
        nonlocal silent, links, run
        while len(stack) > to:
            tag, _ = stack.pop()
            silent -= tag in SILENT
            links -= tag == "a"
            run += not silent and tag not in INLINE

    def add(text: str) -> None:
        if stack[-1][0] == "head" and text.strip():
            pop(len(stack) - 1)
        if silent or not text:
            return
        element = elements[stack[-1][1]]
        text = unescape(text)
        if element.texts and element.texts[-1][0] == run:
            element.texts[-1] = (run, element.texts[-1][1] + text)
        else:
            element.texts.append((run, text))
        n = len(text.strip())
        element.size += n
        element.linked += n if links else 0

    while m := TOKEN.search(html, at):
        add(html[at : m.start()])
        at = m.end()
        closing, tag, attributes = (m.group(1), m.group(2), m.group(3)) if m.group(2) else (m.group(4), m.group(5), m.group(6))
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    pop(i)
                    break
                if tag in INLINE and tag not in SILENT and stack[i][0] not in INLINE:
                    break
            continue
        if stack[-1][0] == "head" and tag not in IN_HEAD:
            pop(len(stack) - 1)
        if (tag == "svg" or tag in MATH) and attributes.endswith("/"):
            continue
        if tag in VOID:
            if tag == "br":
                add(" ")
            run += not silent and tag == "hr"
            continue
        if tag not in INLINE and not silent:
            ended, within = ENDS.get(tag, (frozenset(("p",)), frozenset(("td", "th", "li", "button", "table"))))
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in ended or stack[i][0] == "p":
                    pop(i)
                    break
                if stack[i][0] in within:
                    break
            run += 1
            found = {a.lower(): (b or c or d or "") for a, b, c, d in ATTRIBUTE.findall(attributes)} if attributes else {}
            names = tuple(sorted({p for k in ("class", "id", "role") for p in NAME_PART.findall(found.get(k, "").lower())}))
            label = int(found["data-main"]) if found.get("data-main") in ("0", "1") else None
            elements.append(Element(tag, stack[-1][1], names, label))
            stack.append((tag, len(elements) - 1))
        else:
            stack.append((tag, stack[-1][1]))
        silent += tag in SILENT
        links += tag == "a"
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            if tag == "textarea" or tag in SILENT or tag == "title":
                at = end.start() if end else len(html)
    add(html[at:])
    return elements


def features(elements: list[Element]) -> list[list[str]]:
    """What the model sees of each element; text and links include the element's descendants."""
    size, linked = [e.size for e in elements], [e.linked for e in elements]
    for i in range(len(elements) - 1, 0, -1):
        size[elements[i].parent] += size[i]
        linked[elements[i].parent] += linked[i]
    plain = not linked[0] and not any(e.names or e.tag in PARTS for e in elements)
    out = []
    for e, n, k in zip(elements, size, linked):
        seen = [f"page {'plain' if plain else 'with parts'}", f"tag {e.tag}", f"size {min(10, n.bit_length())}", f"links {round(4 * k / n) if n else 0}"]
        out.append(seen + [f"name {name}" for name in e.names])
    return out


@dataclass(frozen=True)
class Model:
    """Log-odds of the features, and probabilities [parent][child] of the labels."""

    prior: float
    odds: dict[str, float]
    follows: tuple[tuple[float, float], tuple[float, float]]


def train(pages: Iterable[str]) -> Model:
    """Estimate the potentials from pages whose elements are labelled by ``data-main``."""
    counts, seen, pairs = (Counter(), Counter()), Counter(), Counter()
    for html in pages:
        elements = parse(html)
        elements[0].label = int(all(e.label != 0 for e in elements))  # a page may be main text as a whole
        for i, (e, fs) in enumerate(zip(elements, features(elements))):
            if e.label is None:
                e.label = elements[e.parent].label
            seen[e.label] += 1
            counts[e.label].update(set(fs))
            if i:
                pairs[elements[e.parent].label, e.label] += 1
    odds = {f: math.log((counts[1][f] + 0.5) / (seen[1] + 1)) - math.log((counts[0][f] + 0.5) / (seen[0] + 1)) for f in counts[0] | counts[1]}
    follows = tuple(tuple((pairs[a, b] + 1) / (pairs[a, 0] + pairs[a, 1] + 2) for b in (0, 1)) for a in (0, 1))
    return Model(0.0, odds, follows)


def marginals(elements: list[Element], model: Model) -> list[float]:
    """Probability that each element is main text, by messages up and down the tree."""
    n = len(elements)
    own = []
    for fs in features(elements):
        p = 1 / (1 + math.exp(-max(-30.0, min(30.0, model.prior + sum(model.odds.get(f, 0.0) for f in fs)))))
        own.append((1 - p, p))
    (a, b), (c, d) = model.follows
    below = list(own)  # an element's potential times its children's messages
    up = [(1.0, 1.0)] * n
    for i in range(n - 1, 0, -1):
        x, y = below[i]
        to = (a * x + b * y, c * x + d * y)
        total = to[0] + to[1]
        up[i] = to = (to[0] / total, to[1] / total)
        x, y = below[elements[i].parent]
        x, y = x * to[0], y * to[1]
        below[elements[i].parent] = (x / (x + y), y / (x + y))
    belief = list(below)
    for i in range(1, n):
        x, y = belief[elements[i].parent]
        x, y = x / up[i][0], y / up[i][1]  # the parent without this element
        down = (x * a + y * c, x * b + y * d)
        x, y = below[i][0] * down[0], below[i][1] * down[1]
        belief[i] = (x / (x + y), y / (x + y))
    return [y for _, y in belief]


@lru_cache(maxsize=1)
def default_model() -> Model:
    """The model trained on the labelled example pages, once for each process."""
    return train(labelled_pages(TRAINING_PAGES))


def main_text(html: str | None, model: Model | None = None) -> str:
    """The blocks of main text, one to a line; empty for a null page or one without any."""
    if not html:
        return ""
    elements = parse(html)
    runs = [run for e, p in zip(elements, marginals(elements, model or default_model())) if p > 0.5 for run in e.texts]
    blocks = (" ".join(text.split()) for _, text in sorted(runs, key=lambda run: run[0]))
    return "\n".join(b for b in blocks if b)


def extract_main_text(pages: DataFrame, html: str = "html", model: Model | None = None) -> DataFrame:
    """``pages`` without the markup, with ``text`` and ``n_chars``; columns of these names are replaced.

    Null, empty and text-free pages have an empty text. Each page is parsed
    whole. The model is small and is sent with the tasks.
    """
    model = model or default_model()

    def extract(values: pd.Series) -> pd.Series:
        return pd.Series([main_text(v, model) for v in values], dtype=object)

    keep = [F.col(f"`{c}`") for c in pages.columns if c not in (html, "text", "n_chars")]
    text = F.pandas_udf(extract, "string")(F.col(html))
    return pages.select(*keep, text.alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
