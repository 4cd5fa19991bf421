"""Main text of web pages by a graphical model over the tree of page elements.

Every element and every run of text is either part of the article or not. The state of a node
depends on that of its parent and shows in the node's tag, names and text. Messages up and down the
tree give each run's probability, and the runs that are more likely than not form the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.labelled_pages import LABELLED_PAGES
from tabwright.llm.staging import read_table

#: Elements whose text flows with the text around them.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()) | frozenset(
    "math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot msub msup msubsup munder mover munderover mtable mtr mtd mstyle mpadded".split()
)
#: Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = frozenset("title script style template noscript svg annotation annotation-xml iframe object select textarea button".split())
#: Elements that can stand in the head of a page; any other one ends it, since its end tag may be left out.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that end where one of the named elements begins.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
}


@dataclass
class Node:
    tag: str
    parent: int
    cues: list[str]
    marked: bool | None = None
    text: list[str] = field(default_factory=list)
    size: int = 0
    linked: int = 0
    block: int = 0


class PageTree(HTMLParser):
    """Elements and runs of text of a page in page order; a node's parent comes before it.

    Elements within a line are nodes only if they are marked or have one of the ``foreign`` names. They
    part the text into runs, but not into blocks.
    """

    def __init__(self, page: str, foreign: frozenset[str] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("#page", -1, [])]
        self.open = [0]
        self.foreign = foreign
        self.within: list[tuple[str, int]] = []
        self.links = 0
        self.hidden = 0
        self.head = False
        self.block = 0
        self.gap = ""
        self.run: Node | None = None
        last = page.rfind("<")
        if last >= 0 and ">" not in page[last:] and re.match(r"</?[a-zA-Z!]", page[last:]):
            page = page[:last]  # a page that was cut off inside a tag
        self.feed(page)
        self.close()
        for node in reversed(self.nodes[1:]):
            self.nodes[node.parent].size += node.size
            self.nodes[node.parent].linked += node.linked

    def _end_block(self) -> None:
        self.run, self.gap = None, ""
        self.block += 1

    def _add(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Open an element; one within a line only if it is marked or has a foreign name."""
        named = dict(attrs)
        names = set(re.findall(r"[a-z]+", " ".join(str(named.get(k) or "") for k in ("class", "id", "role")).lower()))
        marked = True if "main" in named else False if "other" in named else None
        if tag in INLINE:
            own = marked is not None or not names.isdisjoint(self.foreign)
            self.within.append((tag, len(self.nodes) if own else 0))
            if not own:
                return
        self.nodes.append(Node(tag, self.open[-1], sorted(names), marked))
        self.open.append(len(self.nodes) - 1)
        self.run = None

    def _end_within(self, tag: str) -> None:
        """Close the last open element of this name within the line, with all that it holds."""
        for at in range(len(self.within) - 1, -1, -1):
            if self.within[at][0] == tag:
                for _, node in self.within[at:]:
                    if node in self.open[1:]:
                        del self.open[self.open.index(node) :]
                        self.run = None
                del self.within[at:]
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "head":
            self.head = True
            return
        if tag == "body":
            self.hidden = 0
        self.head &= bool(self.hidden) or tag in IN_HEAD
        if tag in VOID:
            if tag in ("br", "img", "input"):
                self.handle_data(" ")
            elif tag == "hr":
                self._end_block()
            return
        if tag in HIDDEN:
            self.hidden += 1
        elif tag in INLINE:
            self.links += tag == "a"
            if not self.hidden:
                self._add(tag, attrs)
        elif not self.hidden:
            at = len(self.open) - 1
            while self.nodes[self.open[at]].tag in INLINE:
                at -= 1
            top = self.nodes[self.open[at]].tag
            if top == "p" or tag in ENDED_BY.get(top, ()):
                del self.open[at:]
            self._end_block()
            self._add(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "head":
            self.head = False
        elif tag in HIDDEN:
            self.hidden = max(0, self.hidden - 1)
        elif tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            if not self.hidden:
                self._end_within(tag)
        elif not self.hidden:
            self._end_block()
            for depth in range(len(self.open) - 1, 0, -1):
                if self.nodes[self.open[depth]].tag == tag:
                    del self.open[depth:]
                    break

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        if self.run is None:
            if not data.strip():
                self.gap = " "
                return
            self.head = False
            self.run = Node("#text", self.open[-1], [], text=[self.gap], block=self.block)
            self.nodes.append(self.run)
        self.run.text.append(data)
        self.run.size += len(data)
        self.run.linked += len(data) if self.links else 0


def _cues(node: Node) -> list[str]:
    """What shows of a node's state: its tag, whether it is mostly links, its names, and a run's length."""
    linked = " of links" if 2 * node.linked > node.size else " long" if node.tag == "#text" and node.size > 60 else ""
    return [f"<{node.tag}{linked}>", *node.cues]


class ContentModel:
    """State potentials of nodes and of parent-child pairs, counted from pages with marked main text."""

    def __init__(self, pages: Sequence[str] = LABELLED_PAGES):
        counts: Counter = Counter()
        for page in pages:
            nodes = PageTree(page).nodes
            marks = [False] * len(nodes)
            for i, node in enumerate(nodes[1:], 1):
                marks[i] = marks[node.parent] if node.marked is None else node.marked
            holds = [mark and node.tag == "#text" for mark, node in zip(marks, nodes, strict=True)]
            for i in range(len(nodes) - 1, 0, -1):
                holds[nodes[i].parent] |= holds[i]
            for i, node in enumerate(nodes[1:], 1):
                counts[holds[node.parent], holds[i]] += 1
                counts[holds[i]] += 1
                counts.update((cue, holds[i]) for cue in _cues(node))
        self.step = [[log((counts[up, down] + 0.1) / (counts[up, False] + counts[up, True] + 0.2)) for down in (False, True)] for up in (False, True)]
        cues = {key[0] for key in counts if isinstance(key, tuple) and isinstance(key[0], str)}
        self.cue = {c: [log((counts[c, state] + 0.02) / (counts[state] + 0.1)) for state in (False, True)] for c in cues}
        self.foreign = frozenset(c for c, (off, on) in self.cue.items() if off > on and not c.startswith("<"))

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Probability of each node to be part of the article, by one pass up the tree and one down."""
        below = [[0.0, 0.0] for _ in nodes]
        for node, own in zip(nodes, below, strict=True):
            for cue in _cues(node):
                off, on = self.cue.get(cue, (0.0, 0.0))
                own[0] += off
                own[1] += on
        sent = [[0.0, 0.0] for _ in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            sent[i] = [_log_sum(below[i][0] + step[0], below[i][1] + step[1]) for step in self.step]
            parent = below[nodes[i].parent]
            parent[0] += sent[i][0]
            parent[1] += sent[i][1]
        whole = [below[0]]
        for i in range(1, len(nodes)):
            above = [whole[nodes[i].parent][state] - sent[i][state] for state in (0, 1)]
            whole.append([below[i][s] + _log_sum(above[0] + self.step[0][s], above[1] + self.step[1][s]) for s in (0, 1)])
        return [1 / (1 + exp(min(off - on, 700.0))) for off, on in whole]

    def extract(self, page: str | None) -> str:
        """The article's blocks in page order, one per line; empty for a page without one."""
        nodes = PageTree(page or "", self.foreign).nodes
        blocks: dict[int, list[str]] = {}
        for node, likely in zip(nodes, self.marginals(nodes), strict=True):
            if node.tag == "#text" and likely > 0.5:
                blocks.setdefault(node.block, []).extend(node.text)
        return "\n".join(filter(None, (" ".join("".join(text).split()) for text in blocks.values())))


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + log(1 + exp(-abs(a - b)))


def extract_text(pages: DataFrame, html_col: str = "html", labelled: Sequence[str] = LABELLED_PAGES) -> DataFrame:
    """The pages with ``text`` (their main text) in place of the markup.

    The text is empty for NULL or empty markup and for pages without an article. Rows are independent,
    so repeated rows give repeated results; an earlier column ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ContentModel(labelled)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                text = pa.array([model.extract(page.as_py()) for page in part.column(len(kept))], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], text], [*kept, "text"])

    schema = pages.select(*(F.col(f"`{c}`") for c in kept), F.lit("").alias("text")).schema
    return pages.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{html_col}`")).mapInArrow(run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
