"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node that is either content or not. Its tag, names and
text speak for one or the other, and a potential links it to its parent. Messages passed
up and down the tree give each node's exact marginal. The weights are trained on labelled
pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivefleet.llm.labelled_pages import LABEL, compose_pages

#: Elements that end a block of text; all others run on within it.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text is never shown as text of the page. The head is not one of them: its
#: tags may be left out, and what may stand in it is hidden by itself.
HIDDEN = frozenset("annotation annotation-xml button datalist iframe noscript object option script select style svg template textarea title".split())
#: Elements that a slash at the end of the start tag closes.
SELF_CLOSING = frozenset("annotation annotation-xml math svg".split())
#: Elements that say what everything within them is for.
REGIONS = frozenset("article aside footer form header main nav".split())
#: An element that starts ends an open element of these kinds, unless one of the others holds it.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
#: Stems that names of page parts are made of.
STEMS = (
    "nav menu breadcrumb header masthead head foot side aside widget related recommend share social comment repl discuss cookie consent "
    "notice alert banner popup modal ad ads advert sponsor promo newsletter subscri form login search copyright "
    "article content main post entry story body text".split()
)
WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")


class Page(HTMLParser):
    """Reads a page into nodes (parent, depth, features) and its text in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parents, self.depths, self.features, self.labels = [-1], [0], [["tag:root"]], [False]
        self.texts: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("root", 0)]
        self.hidden, self.hidden_depth, self.links = "", 0, 0
        self.chars, self.linked = [0], [0]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.hidden:
            if tag == "body":  # an element of the head that was never closed
                self.hidden = ""
            else:
                self.hidden_depth += tag == self.hidden
                return
        if tag in HIDDEN:
            self.hidden, self.hidden_depth = tag, 1
        elif tag in BLOCKS:
            self._end_implied(tag)
            node = len(self.parents)
            self.parents.append(self.open[-1][1])
            self.depths.append(self.depths[self.open[-1][1]] + 1)
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            words = {w.lower() for w in WORD.findall(names)}
            stems = {s for s in STEMS for w in words if (w == s if len(s) < 4 else w.startswith(s) or w.endswith(s))}
            own = [f"name:{s}" for s in sorted(stems)] + ([f"tag:{tag}"] if tag in REGIONS else [])
            inherited = [f for f in self.features[self.parents[-1]] if f.startswith("in ")]
            self.features.append([*dict.fromkeys([*own, f"tag:{tag}", *inherited, *(f"in {f}" for f in own)])])
            label = next((v for k, v in attrs if k == LABEL), None)
            self.labels.append(self.labels[self.parents[-1]] if label is None else label == "1")
            self.chars.append(0)
            self.linked.append(0)
            self.open.append((tag, node))
            self.texts.append((node, " "))
        elif tag == "a":
            self.links = 1
        elif tag in ("br", "hr"):
            self.texts.append((self.open[-1][1], " "))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag not in SELF_CLOSING:  # a slash does not close an HTML element
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden:
                self.hidden_depth -= 1
                if not self.hidden_depth:
                    self.hidden = ""
        elif tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break
            self.texts.append((self.open[-1][1], " "))

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            node = self.open[-1][1]
            self.texts.append((node, data))
            if not data.isspace():
                self.chars[node] += len(data)
                self.linked[node] += len(data) * self.links

    def _end_implied(self, tag: str) -> None:
        if self.open[-1][0] == "p":  # no block may stand in a paragraph
            self.open.pop()
            self.links = 0
        ends, holders = IMPLIED_ENDS.get(tag, ((), ()))
        for i in range(len(self.open) - 1, 0, -1) if ends else ():
            if self.open[i][0] in holders:
                break
            if self.open[i][0] in ends:
                del self.open[i:]
                break


class Forest(NamedTuple):
    """Nodes of many pages; `levels` lists them by depth, roots first."""

    parents: np.ndarray
    levels: list[np.ndarray]
    nodes: np.ndarray  # for each feature that a node has, the node
    features: np.ndarray  # and the feature


class TreeModel(NamedTuple):
    names: dict[str, int]
    weights: np.ndarray  # of each feature for content
    links: np.ndarray  # potential by parent's and child's state


def read_page(html: str) -> Page:
    page = Page()
    page.feed(html)
    page.close()
    for features, chars, linked in zip(page.features, page.chars, page.linked):
        features.append(f"chars:{min(5, (chars > 0) + (chars > 25) + (chars > 80) + (chars > 200) + (chars > 500))}")
        features.append(f"linked:{2 * linked > chars > 0}")
    return page


def plant(pages: list[Page], names: dict[str, int]) -> Forest:
    starts = np.cumsum([0, *(len(p.parents) for p in pages)])
    parents = np.concatenate([np.where(np.array(p.parents) < 0, -1, np.array(p.parents) + s) for p, s in zip(pages, starts)])
    depths = np.concatenate([p.depths for p in pages])
    order = np.argsort(depths, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)
    pairs = [(s + i, names[f]) for p, s in zip(pages, starts.tolist()) for i, fs in enumerate(p.features) for f in fs if f in names]
    nodes, features = np.array(pairs, np.int64).reshape(-1, 2).T
    return Forest(parents, levels, nodes, features)


def pass_messages(forest: Forest, model: TreeModel) -> tuple[np.ndarray, np.ndarray]:
    """Sum-product on every tree: the chance that each node is content, and the joint
    chance of its parent's and its own state (zero for roots)."""
    n = len(forest.parents)
    scores = np.zeros((n, 2))
    scores[:, 1] = np.bincount(forest.nodes, model.weights[forest.features], n)
    up = np.zeros((n, 2))  # to the parent, by the parent's state
    for level in forest.levels[:0:-1]:
        up[level] = np.logaddexp(scores[level, :1] + model.links[:, 0], scores[level, 1:] + model.links[:, 1])
        np.add.at(scores, forest.parents[level], up[level])
    joint = np.zeros((n, 2, 2))
    beliefs = scores.copy()
    for level in forest.levels[1:]:
        above = beliefs[forest.parents[level]] - up[level]
        both = above[:, :, None] + model.links + scores[level, None, :]
        beliefs[level] = np.logaddexp(both[:, 0], both[:, 1])
        joint[level] = np.exp(both - np.logaddexp(beliefs[level, 0], beliefs[level, 1])[:, None, None])
    return 1 / (1 + np.exp(np.clip(beliefs[:, 0] - beliefs[:, 1], -500, 500))), joint


def fit_tree_model(labelled: Iterable[str], steps: int = 150, rate: float = 0.3, decay: float = 2e-4) -> TreeModel:
    """Maximum likelihood on labelled pages, in which an attribute marks what is content."""
    pages = [read_page(html) for html in labelled]
    names = {name: i for i, name in enumerate(sorted({f for p in pages for fs in p.features for f in fs}))}
    forest = plant(pages, names)
    labels = np.concatenate([p.labels for p in pages]).astype(int)
    children = np.flatnonzero(forest.parents >= 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[forest.parents[children]], labels[children]), 1)
    model = TreeModel(names, np.zeros(len(names)), np.zeros((2, 2)))
    speed = [np.full(len(names), 1e-8), np.full((2, 2), 1e-8)]
    for _ in range(steps):
        content, joint = pass_messages(forest, model)
        slopes = (
            np.bincount(forest.features, (labels - content)[forest.nodes], len(names)) / len(labels) - decay * model.weights,
            (seen - joint.sum(axis=0)) / len(labels) - decay * model.links,
        )
        for values, slope, total in zip(model[1:], slopes, speed):
            total += slope**2
            values += rate * slope / np.sqrt(total)
    return model


def extract_texts(pages: list[str], model: TreeModel) -> list[str]:
    """The main text of each page; blocks in page order, white space turned into one space."""
    read = [read_page(html) for html in pages]
    if not read:
        return []
    content, texts, start = pass_messages(plant(read, model.names), model)[0] >= 0.5, [], 0
    for page in read:
        own = content[start : start + len(page.parents)]
        texts.append(" ".join("".join(text if own[node] else " " for node, text in page.texts).split()))
        start += len(page.parents)
    return texts


def extract_main_text(pages: DataFrame, labelled: Iterable[str] | None = None, batch: int = 256) -> DataFrame:
    """Main text of every page, from its whole html.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are left out. Null and empty pages, and pages without any content,
    give an empty text. Repeated rows give one row each. Reads page_id, url and html
    only. An empty table gives no rows. `labelled` are the pages to train on; by default
    they are composed from page parts of known role.

    Returns page_id, url, text and n_chars (code points).
    """
    shared = pages.sparkSession.sparkContext.broadcast(tuple(fit_tree_model(labelled or compose_pages())))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = TreeModel(*shared.value)
        for rows in batches:
            for at in range(0, rows.num_rows, batch):
                part = rows.slice(at, batch)
                texts = extract_texts(part.column(2).to_pylist(), model)
                columns = [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
