"""The main text of web pages, found with a graphical model on the tree of elements.

Each block element is a node with a hidden state: main text or not. Its own tag,
names and links speak for one of them, and a potential ties it to its parent's
state. Messages pass from the leaves up and from the root down (sum-product), so
each node's marginal takes the whole page into account. All potentials are
counted on labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.llm.common import fresh
from quizlake.llm.labelled_pages import PAGES

#: Elements whose content is no markup and no text of the page; without an end tag it runs to the page's end.
_RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>|\Z", re.I) for tag in ("script", "style", "title", "iframe", "textarea")}
#: Other elements whose content is no text of the page; without an end tag it runs to the next block element's tag.
_SILENT = frozenset("noscript template svg annotation annotation-xml object select button canvas audio video".split())
_BLOCKS = frozenset("""html body address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr caption ul""".split())
#: Elements that end an open element of their kind, up to the nearest of the containers.
_ENDS = {"p": ({"p"}, _BLOCKS - {"p"}), "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']*+(?:"[^"]*+"|'[^']*+'))*+[^>"']*+|[^>]*+)>""", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class Node:
    __slots__ = ("tag", "parent", "attributes", "chars", "linked")

    def __init__(self, tag: str, parent: int, attributes: str):
        self.tag, self.parent, self.attributes, self.chars, self.linked = tag, parent, attributes, 0, 0

    def features(self) -> list[str]:
        """Tag, words of its class, id and role, and whether most of its own text is links."""
        names = {w for m in _NAMES.finditer(self.attributes) for w in re.findall(r"[a-z]+", (m[1] or m[2] or m[3] or "").lower())} if self.attributes else ()
        return [f"<{self.tag}>", *names, "linked" if 2 * self.linked > self.chars else "plain"] if self.chars else [f"<{self.tag}>", *names]


def is_empty(attributes: str) -> bool:
    """Whether a tag closes itself; a slash right after an unquoted value belongs to the value."""
    return attributes.endswith("/") and (len(attributes) == 1 or attributes[-2] in "\"' \t\r\n\f")


def tokens(page: str) -> Iterator[tuple[str, str, str, int, int]]:
    """Tags and comments in page order: the slash of an end tag, name, attributes, start and end. What a silent element holds belongs to its tag."""
    found, at, ends, open_ = [], 0, {}, {tag: [] for tag in _SILENT}
    while token := _TOKEN.search(page, at):
        at, slash, tag, attributes = token.end(), token[1], (token[2] or "").lower(), token[3] or ""
        opens = not slash and not is_empty(attributes)
        if tag in _RAW and opens:
            at = _RAW[tag].search(page, at).end()
        elif tag in _SILENT and opens:
            open_[tag].append(len(found))
        elif tag in _SILENT and slash and open_[tag]:
            ends[open_[tag].pop()] = len(found)
        found.append((slash, tag, attributes, token.start(), at))
    unclosed, i = {i for places in open_.values() for i in places}, 0
    while i < len(found):
        slash, tag, attributes, start, end = found[i]
        if i in ends:
            i = ends[i]
            end = found[i][4]
        elif i in unclosed:
            while i + 1 < len(found) and found[i + 1][1] not in _BLOCKS:
                i += 1
            end = found[i + 1][3] if i + 1 < len(found) else len(page)
        yield slash, tag, attributes, start, end
        i += 1


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements in page order, parents first, and the text blocks with their element."""
    nodes, blocks, stack, text, at, in_link = [Node("html", -1, "")], [], [0], [], 0, False

    def add(raw: str) -> None:
        if raw:
            text.append(raw)
            if in_link:
                nodes[stack[-1]].linked += len(raw.strip())

    def close() -> None:
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if joined:
                nodes[stack[-1]].chars += len(joined)
                blocks.append((stack[-1], joined))

    for slash, tag, attributes, start, end in tokens(page):
        add(page[at:start])
        at = end
        if tag == "a":
            in_link = not slash
        elif tag == "br":
            text.append(" ")
        elif tag in _BLOCKS:
            close()
            if slash:
                for depth in range(len(stack) - 1, 0, -1):
                    if nodes[stack[depth]].tag == tag:
                        del stack[depth:]
                        break
                continue
            ended, containers = _ENDS.get(tag, ({"p"}, _BLOCKS - {"p"}))
            for depth in range(len(stack) - 1, 0, -1):
                if nodes[stack[depth]].tag in ended:
                    del stack[depth:]
                    break
                if nodes[stack[depth]].tag in containers:
                    break
            nodes.append(Node(tag, stack[-1], attributes))
            stack.append(len(nodes) - 1)
    add(page[at:])
    close()
    return nodes, blocks


class Model:
    """Log potentials for the states 0 (other) and 1 (main text)."""

    def __init__(self, pages: list[str], smoothing: float = 0.3):
        seen, totals, pairs = (Counter(), Counter()), [0, 0], Counter()
        for page in pages:
            nodes, _ = parse(page)
            states: list[int] = []
            for node in nodes:
                state = 1 if "data-main" in node.attributes else 0 if "data-other" in node.attributes or node.parent < 0 else states[node.parent]
                if node.parent >= 0:
                    pairs[states[node.parent], state] += 1
                states.append(state)
                totals[state] += 1
                seen[state].update(node.features())
        self.ratio = {f: math.log((seen[1][f] + smoothing) / (totals[1] + 2 * smoothing)) - math.log((seen[0][f] + smoothing) / (totals[0] + 2 * smoothing))
                      for f in seen[0] | seen[1]}
        self.edge = [[(pairs[p, s] + smoothing) / (pairs[p, 0] + pairs[p, 1] + 2 * smoothing) for s in (0, 1)] for p in (0, 1)]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Probability of main text per node. Messages are ratios of state 1 to state 0."""
        (stay, enter), (leave, remain) = self.edge
        own = [math.exp(max(-30.0, min(30.0, sum(self.ratio.get(f, 0.0) for f in node.features())))) for node in nodes]
        below, up = own[:], [1.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):  # children come after their parents
            up[i] = (leave + remain * below[i]) / (stay + enter * below[i])
            below[nodes[i].parent] = min(1e200, max(1e-200, below[nodes[i].parent] * up[i]))
        belief = below[:]
        for i in range(1, len(nodes)):
            rest = belief[nodes[i].parent] / up[i]  # what the parent hears from all others
            belief[i] = min(1e200, max(1e-200, below[i] * (enter + remain * rest) / (stay + leave * rest)))
        return [b / (1 + b) for b in belief]


def main_text(page: str, model: Model) -> str:
    nodes, blocks = parse(page)
    chance = model.marginals(nodes)
    return "\n".join(text for node, text in blocks if chance[node] > 0.5)


def extract(pages: DataFrame, html_col: str = "html", result: str = "text", labelled: list[str] = PAGES) -> DataFrame:
    """``pages`` with the column ``result``: the page's main text, its blocks joined by line feeds.

    Character references are decoded and white space within a block becomes one
    blank. A null or empty page, and one without main text, has an empty text. A
    column named like ``result`` is replaced.
    """
    model = Model(labelled)

    @F.arrow_udf("string")
    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page, model) for page in pages.to_pylist()], pa.string())

    name = fresh(pages, "_page")
    return pages.withColumn(name, run(F.coalesce(F.col(html_col), F.lit("")))).withColumn(result, F.col(name)).drop(name)
