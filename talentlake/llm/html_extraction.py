"""The main text of web pages by minimum-cut labelling.

The text of a page falls into blocks, and neighbouring blocks of one container element
form a node. A linear classifier scores each node by its surroundings, length and links;
the score is the cost of labelling the node against it. Nodes that follow each other, and
nodes of one container with something else between them, are joined by smoothness edges:
parting two nodes costs the more, the more containers they share. A maximum flow finds
the labelling of least total cost, and the blocks of its content nodes are the text.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.batches import arrow_schema, text_slices

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^<>])*+)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

# Elements whose content is never text of the page.
HIDDEN = frozenset("script style template noscript title textarea select button svg math iframe object head".split())
# Of these, the ones that hold no elements and reach to the end of the page without an end tag.
RAW_TEXT = {tag: re.compile(rf"</{tag}\b[^<>]*>", re.I) for tag in ("script", "style", "title", "textarea")}
# The ones that may hold others of their kind, and the ones that a slash closes.
NESTING = frozenset("svg math object template".split())
DRAWINGS = ("svg", "math")
# Elements that hold blocks.
CONTAINERS = frozenset("""address article aside blockquote body center details dialog div dl fieldset figure footer form
    header main menu nav ol section table ul""".split())
# Elements that only begin and end a block.
BREAKS = frozenset("caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary tbody td tfoot th thead tr".split())

# What containers say about their content, by element and by the words of class, id and role.
PLAIN_ELEMENTS = {"article": 4.0, "main": 4.0, "nav": -9.0, "aside": -9.0, "footer": -9.0, "form": -9.0, "menu": -9.0,
                  "dialog": -9.0}
CONTENT_NAMES = frozenset("article articlebody content entry main post story".split())
CLUTTER_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disclaimer footer login masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo promotion related search share sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
# Words that say nothing beside one of these. In an article, `related-posts` is clutter, but `related-work` isn't.
NEUTRAL_NAMES = frozenset("""area articles bar block bottom box button buttons container form group icons inner inline
    item items left link links list media outer panel posts right section slot top unit wrap wrapper""".split())
CLUTTER = -9.0
CONTENT = 4.0
LINKED = -5.0  # for a node that is all links
LONG = 2.0  # for a node of LONG_WORDS words or more
LONG_WORDS = 40
BIAS = -0.5
PLAIN_PAGE_BIAS = 0.5  # where nothing is marked as an article, all text is content unless something tells against it
SMOOTHNESS = 1.5


@dataclass
class Element:
    """An open container: its tag, and the sum of what it and its parents say.

    Around an article, a name such as `no-sidebar` or a form often tells of the page's
    layout only, so `article_score` leaves these out; within one, they count.
    """

    tag: str
    score: float
    depth: int  # of containers, itself included
    in_article: bool = False
    article_score: float = 0.0  # what an article or main element in it starts from
    within: bool = False  # whether it is an article or in one; main elements don't count
    last_node: int | None = None


@dataclass
class Node:
    """Neighbouring blocks of one container."""

    parent: Element
    blocks: list[str] = field(default_factory=list)
    words: int = 0
    linked: int = 0

    def score(self, bias: float) -> float:
        """Above zero for content."""
        return (bias + self.parent.score + LINKED * self.linked / max(1, self.words)
                + LONG * min(1.0, self.words / LONG_WORDS))


def _open(tag: str, attributes: str, parent: Element) -> Element:
    values = [] if tag == "body" else NAMES.findall(attributes)
    whole_names = [set(re.findall("[a-z]+", name)) for value in values for name in value.lower().strip("\"'").split()]
    names = set().union(*whole_names)
    clutter = names & CLUTTER_NAMES if not parent.in_article else any(
        name & CLUTTER_NAMES and name <= CLUTTER_NAMES | NEUTRAL_NAMES for name in whole_names)
    score = PLAIN_ELEMENTS.get(tag, 0.0)
    if tag == "header" and not parent.in_article:
        score = CLUTTER
    is_article = tag in ("article", "main")
    before = parent.article_score if is_article else parent.score
    article_score = parent.article_score + (0.0 if tag == "form" else score)
    if clutter:
        score += CLUTTER
    elif names & CONTENT_NAMES:
        score += CONTENT
        article_score += CONTENT
    total = max(-18.0, min(8.0, before + score))
    within = parent.within or tag == "article"
    return Element(tag, total, parent.depth + 1, parent.in_article or is_article,
                   total if within else max(-18.0, min(8.0, article_score)), within)


@dataclass
class Mark:
    """A tag, or a comment or hidden element without a tag name, and where it starts and ends in the page."""

    start: int
    end: int
    tag: str = ""
    closing: bool = False
    attributes: str = ""


def page_marks(page: str) -> list[Mark]:
    """The tags of a page in order, with hidden elements whole; those without an end tag are their start tag alone."""
    marks: list[Mark] = []
    unclosed: dict[str, list[Mark]] = {tag: [] for tag in HIDDEN}
    at = 0
    while found := MARKUP.search(page, at):
        at = found.end()
        tag, closing = (found[2] or "").lower(), bool(found[1])
        if tag not in HIDDEN:
            marks.append(Mark(found.start(), at, tag, closing, found[3] or ""))
            continue
        mark = Mark(found.start(), at)
        marks.append(mark)
        in_drawing = tag in DRAWINGS or any(unclosed[drawing] for drawing in DRAWINGS)
        if closing:
            if unclosed[tag]:
                unclosed[tag].pop().end = at
        elif in_drawing and found[3].endswith("/"):
            continue
        elif tag in RAW_TEXT:
            end = RAW_TEXT[tag].search(page, at)
            mark.end = at = end.end() if end else len(page)
        else:
            if tag not in NESTING:
                unclosed[tag].clear()
            unclosed[tag].append(mark)
    return marks


def page_nodes(page: str) -> tuple[list[Node], list[tuple[int, int, float]]]:
    """The nodes of a page in order, and its smoothness edges with their costs."""
    stack = [Element("", 0.0, 1)]
    nodes: list[Node] = []
    edges: list[tuple[int, int, float]] = []
    pieces: list[str] = []
    open_tags: Counter[str] = Counter()
    at, links, linked = 0, 0, 0
    shared = 1  # containers that stayed open since the last node

    def end_block() -> None:
        nonlocal linked, shared
        block = " ".join(html.unescape("".join(pieces)).split()) if pieces else ""
        pieces.clear()
        if block:
            here, parent = len(nodes), stack[-1]
            if not nodes or nodes[-1].parent is not parent:
                near = {parent.last_node: parent.depth} if parent.last_node is not None else {}
                if nodes:
                    near.setdefault(here - 1, shared)
                for other, common in near.items():
                    edges.append((other, here, SMOOTHNESS * common / max(nodes[other].parent.depth, parent.depth)))
                nodes.append(Node(parent))
                parent.last_node = here
            shared = parent.depth
            nodes[-1].blocks.append(block)
            nodes[-1].words += block.count(" ") + 1
            nodes[-1].linked += linked
        linked = 0

    def add_text(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(text)
            if links:
                linked += len(text.split())

    for mark in page_marks(page):
        if mark.start < at:  # in a hidden element
            continue
        add_text(page[at:mark.start])
        at, tag, closing = mark.end, mark.tag, mark.closing
        if tag in CONTAINERS:
            end_block()
            if not closing:
                stack.append(_open(tag, mark.attributes, stack[-1]))
                open_tags[tag] += 1
            elif open_tags[tag]:
                while (closed := stack.pop().tag) != tag:
                    open_tags[closed] -= 1
                open_tags[tag] -= 1
                shared = min(shared, stack[-1].depth)
        elif tag in BREAKS:
            end_block()
        elif tag == "br":
            pieces.append(" ")
        elif tag == "a":
            links = 0 if closing else 1
    add_text(page[at:])
    end_block()
    return nodes, edges


def least_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Per node, whether it is content in a labelling of least cost.

    A node whose own score outweighs all its edges keeps its label whatever the others
    get; its edges then count towards its neighbours' scores. A flow settles the rest.
    """
    scores = list(scores)
    near: list[dict[int, float]] = [{} for _ in scores]
    for a, b, cost in edges:
        near[a][b] = near[a].get(b, 0.0) + cost
        near[b][a] = near[b].get(a, 0.0) + cost
    label: list[bool | None] = [None] * len(scores)
    waiting = deque(range(len(scores)))
    while waiting:
        i = waiting.popleft()
        if label[i] is None and abs(scores[i]) >= sum(near[i].values()):
            label[i] = scores[i] > 0
            for j, cost in near[i].items():
                del near[j][i]
                scores[j] += cost if label[i] else -cost
                waiting.append(j)
            near[i] = {}
    rest = [i for i, known in enumerate(label) if known is None]

    def reach(starts: list[int]) -> tuple[dict[int, int | None], int | None]:
        """The nodes that flow can reach, each with where it came from, and one that can take it."""
        seen: dict[int, int | None] = dict.fromkeys(starts)
        queue = deque(starts)
        while queue:
            i = queue.popleft()
            if scores[i] < -1e-9:
                return seen, i
            for j, room in near[i].items():
                if room > 1e-9 and j not in seen:
                    seen[j] = i
                    queue.append(j)
        return seen, None

    while True:
        seen, end = reach([i for i in rest if scores[i] > 1e-9])
        if end is None:
            break
        path = [end]
        while (before := seen[path[-1]]) is not None:
            path.append(before)
        steps = list(zip(path[1:], path))
        flow = min(scores[path[-1]], -scores[end], *(near[i][j] for i, j in steps))
        scores[path[-1]] -= flow
        scores[end] += flow
        for i, j in steps:
            near[i][j] -= flow
            near[j][i] += flow
    for i in rest:
        label[i] = i in seen
    return [bool(x) for x in label]


def main_text(page: str) -> str:
    """The content blocks of a page, one per line; empty if there are none."""
    nodes, edges = page_nodes(page)
    bias = BIAS if any(n.parent.in_article for n in nodes) else PLAIN_PAGE_BIAS
    keep = least_cut([n.score(bias) for n in nodes], edges)
    return "\n".join(block for node, content in zip(nodes, keep) if content for block in node.blocks)


def _extract(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "html"):
        texts = pa.array([main_text(page or "") for page in batch["html"].to_pylist()], schema[-1].type)
        kept = [batch[f.name].cast(f.type) for f in list(schema)[:-1]]
        yield pa.RecordBatch.from_arrays([*kept, texts], schema=schema)


def extract_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """One row per page: the `keep` columns and `text`. Null markup gives an empty text.

    Repeated rows stay repeated, and an empty table gives an empty table. The time for a
    page grows with its length, however it is nested or broken.
    """
    source = pages.select(*keep, F.col(html_col).cast("string").alias("html"))
    out = ", ".join(f"`{c}` {source.schema[c].dataType.simpleString()}" for c in keep) + ", text string"
    return source.mapInArrow(functools.partial(_extract, schema=arrow_schema(out)), out)
