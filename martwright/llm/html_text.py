"""Main text of web pages: a tree-structured graphical model over the nodes of each page.

A node is an element that forms a block, or a run of text inside one.  Each belongs
to the article or to what surrounds it.  Tags, words in class names, length and
links speak for one or the other, and a node mostly sides with its parent.
Messages passed up the tree and down again give each text's exact probability
of being part of the article.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.page_layouts import labelled_pages
from martwright.llm.work import portions
from martwright.sources.tables import read_table

BLOCKS = set("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu nav ol option p pre search section select summary table tbody
td textarea tfoot th thead tr ul""".split())
#: Elements whose text is never shown as text.
HIDDEN = set("audio canvas datalist head iframe math noframes noscript object script style svg template title video".split())
#: An element of the first kind ends open ones of the second, unless one of the third lies between.
ENDS = {**dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})), "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
        "option": ({"option"}, {"select"}), "tr": ({"tr"}, {"table"}), **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"}))}
#: Never hold anything, so they don't become parents.
EMPTY = {"hr"}
#: Elements that often start something new; others do so only if they have a name.
SECTIONS = set("article aside body dialog footer form head header main menu nav search section".split())
#: Kinds of nodes, which side with their parents to different degrees.
SECTION, PLAIN, TEXT = range(3)
NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class PageTree(HTMLParser):
    """The nodes of a page in page order, each after its parent: ``parent``, ``depth``, ``kind``, ``cues``, ``text`` (``None`` for elements), ``label``.

    Labels come from ``data-main`` attributes (1 or 0), which training pages carry; a
    node without one has its parent's.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.parent, self.depth, self.kind, self.cues, self.text, self.label = [0], [0], [SECTION], [["page"]], [None], [0]
        self.open, self.tags, self.counts = [0], [""], Counter()
        self.run, self.linked, self.link_depth, self.hidden = [], 0, 0, 0
        self.plain = [0]
        self.feed(html or "")
        self.close()
        self.close_to(0)

    def add(self, kind: int, cues: list[str], text: str | None = None, label: int | None = None) -> None:
        above = self.open[-1]
        self.parent.append(above)
        self.depth.append(len(self.open))
        self.kind.append(kind)
        self.cues.append(cues)
        self.text.append(text)
        self.label.append(self.label[above] if label is None else label)

    def end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            links = "links" if 2 * self.linked > len(text) else "some links" if self.linked else "no links"
            self.plain[-1] += len(text) - self.linked
            self.add(TEXT, [links, f"length {len(text).bit_length() // 2}", f"text in {self.tags[-1]}"], text)
        self.run, self.linked = [], 0

    def close_to(self, depth: int) -> None:
        self.end_run()
        while len(self.open) > depth:
            node, tag, plain = self.open.pop(), self.tags.pop(), self.plain.pop()
            self.cues[node].append(f"holds {max(plain, 0).bit_length() // 2}")
            if self.kind[node] == PLAIN:
                self.plain[-1] += plain
            self.counts[tag] -= 1
            self.hidden -= tag in HIDDEN
        if self.link_depth > depth:
            self.link_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.link_depth = len(self.open)
        elif tag == "br":
            self.run.append(" ")
        elif tag in BLOCKS or tag in HIDDEN:
            if self.tags[-1] == "p" and tag in BLOCKS:
                self.close_to(len(self.tags) - 1)
            ended, limits = ENDS.get(tag, ((), ()))
            if any(self.counts[t] > 0 for t in ended):
                at = len(self.tags) - 1
                while at and self.tags[at] not in ended and self.tags[at] not in limits:
                    at -= 1
                if self.tags[at] in ended:
                    self.close_to(at)
            self.end_run()
            given = dict(attrs)
            names = NAME.findall(" ".join(given.get(a) or "" for a in ("class", "id", "role")))
            label = given.get("data-main")
            kind = SECTION if names or tag in SECTIONS else PLAIN
            self.add(kind, [f"<{tag}>", f"<{self.tags[-1]}> holds {'plain' if kind == PLAIN else 'section'}", *{n.lower() for n in names}], label=None if label is None else int(label))
            if tag not in EMPTY:
                self.open.append(len(self.parent) - 1)
                self.tags.append(tag)
                self.plain.append(0)
                self.counts[tag] += 1
                self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """A slash before the end of a tag means nothing in HTML, except within drawings and formulas."""
        if not self.counts["svg"] > 0 and not self.counts["math"] > 0:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        elif self.counts[tag] > 0:
            at = len(self.tags) - 1
            while self.tags[at] != tag:
                at -= 1
            self.close_to(at)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.run.append(data)
            if self.link_depth:
                self.linked += len(data)


class Forest:
    """The nodes of several pages in arrays; ``levels`` lists them by depth, the pages themselves first."""

    def __init__(self, pages: list[PageTree], cue_ids: dict[str, int]):
        starts = np.cumsum([0, *(len(p.parent) for p in pages)])
        self.starts = starts[:-1]
        self.parent = np.concatenate([np.array(p.parent) + s for p, s in zip(pages, starts)]).astype(int) if pages else np.zeros(0, int)
        cues = [(at, cue_ids[c]) for at, found in enumerate(c for p in pages for c in p.cues) for c in found if c in cue_ids]
        self.cue_node, self.cue = np.array(cues, int).reshape(-1, 2).T
        self.kind = np.array([k for p in pages for k in p.kind], int)
        depth = np.array([d for p in pages for d in p.depth], int)
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)


@dataclass(frozen=True)
class PageModel:
    """``weights`` of cues for being part of the article, and ``edges[kind, parent's state, own state]``."""

    cue_ids: dict[str, int]
    weights: np.ndarray
    edges: np.ndarray

    def beliefs(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Log marginals of every node, and of every node with its parent."""
        up = np.zeros((len(forest.parent), 2))
        up[:, 1] = np.bincount(forest.cue_node, self.weights[forest.cue], len(up))
        edge = self.edges[forest.kind]
        message = np.zeros_like(up)
        for level in forest.levels[:0:-1]:
            message[level] = np.logaddexp.reduce(edge[level] + up[level, None, :], axis=2)
            np.add.at(up, forest.parent[level], message[level])
        belief, pair = up.copy(), np.zeros((len(up), 2, 2))
        for level in forest.levels[1:]:
            outside = belief[forest.parent[level]] - message[level]
            pair[level] = outside[:, :, None] + edge[level] + up[level, None, :]
            belief[level] = np.logaddexp.reduce(pair[level], axis=1)
        total = np.logaddexp.reduce(belief, axis=1)
        return belief - total[:, None], pair - total[:, None, None]


def train(labelled: list[str], steps: int = 150, rate: float = 0.1, decay: float = 1.0) -> PageModel:
    """Fit cues and edges to pages whose ``data-main`` attributes tell the article, by gradient ascent on their likelihood.

    The pages are a bounded set of examples: a thousand take seconds, and no more are needed.
    """
    pages = [PageTree(html) for html in labelled]
    cue_ids = {c: i for i, c in enumerate(sorted({c for p in pages for found in p.cues for c in found}))}
    forest = Forest(pages, cue_ids)
    label = np.array([x for p in pages for x in p.label])
    inner = np.setdiff1d(np.arange(len(label)), forest.starts)
    seen_cues = np.bincount(forest.cue, label[forest.cue_node], len(cue_ids))
    seen_edges = np.zeros((3, 2, 2))
    np.add.at(seen_edges, (forest.kind[inner], label[forest.parent[inner]], label[inner]), 1)
    values = np.zeros(len(cue_ids) + 12)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        model = PageModel(cue_ids, values[:-12], values[-12:].reshape(3, 2, 2))
        belief, pair = model.beliefs(forest)
        expected_edges = np.zeros((3, 2, 2))
        np.add.at(expected_edges, forest.kind[inner], np.exp(pair[inner]))
        expected_cues = np.bincount(forest.cue, np.exp(belief[forest.cue_node, 1]), len(cue_ids))
        slope = np.append(seen_cues - expected_cues, seen_edges - expected_edges) - decay * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return PageModel(cue_ids, values[:-12], values[-12:].reshape(3, 2, 2))


@cache
def default_model() -> PageModel:
    return train(labelled_pages())


def main_texts(pages: list[str | None], model: PageModel) -> list[str]:
    """The article of each page: its texts in page order, one to a line."""
    trees = [PageTree(html) for html in pages]
    forest = Forest(trees, model.cue_ids)
    kept = model.beliefs(forest)[0][:, 1] > np.log(0.5)
    return ["\n".join(t for t, k in zip(tree.text, kept[s:].tolist()) if t is not None and k) if len(tree.text) > 1 else ""
            for tree, s in zip(trees, forest.starts)]


def extract_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` (the article) and ``n_chars`` of each row of ``pages`` (with ``html``).

    White space inside a block becomes one space; blocks are joined by line breaks.
    NULL and empty pages, and pages without an article, give the empty text.  Repeated
    rows and NULL ids stay as they are.
    """
    model = model or default_model()

    def extract(batches):
        for batch in batches:
            texts = [t for some in portions(batch["html"]) for t in main_texts(list(some), model)]
            yield batch[["page_id", "url"]].assign(text=texts)

    kept = pages.select("page_id", "url", "html")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema.fields[:2])
    return kept.mapInPandas(extract, f"{schema}, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
