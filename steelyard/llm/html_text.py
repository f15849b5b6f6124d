"""The main text of web pages by a minimum cut between content and boilerplate.

A page becomes a row of text blocks. Where a block stands and what it is made of
gives the cost of calling it content or boilerplate; neighbours, and more so those
in the same element, cost extra when they are labelled differently. The cheapest
labelling is a minimum cut of the graph of blocks, found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, functions as F

#: Elements without readable text.
HIDDEN = "script|style|noscript|template|svg|iframe|select|textarea|button|title"
#: Elements within a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTENT = frozenset(("article", "main"))
BOILERPLATE = frozenset("nav header footer aside dialog menu head".split())
#: Elements that hold the page's text whatever surrounds them, and whose names describe the page.
WHOLE = frozenset(("html", "body", "main"))
#: Words in the class, id or role of an element that may hold boilerplate.
HINTS = re.compile(r"\b(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|header|login|menu|modal|nav\w*|newsletter|notice|popup|"
                   r"promo\w*|feedback|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:\b|(?=[-_]))")
_ATTRIBUTES = r"""(?:"[^"]*+"|'[^']*+'|[^'">]++)*+"""
_COMMENT = r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
_TAG = re.compile(rf"{_COMMENT}|<({HIDDEN})\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(>)?", re.S | re.I)
#: Tags of pages with a quote or a tag that never ends: each tag goes up to the next angle bracket.
_LOOSE_TAG = re.compile(rf"{_COMMENT}|<({HIDDEN})\b[^<>]*+>?.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)([^<>]*+)(>?)", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
NEIGHBOUR, SIBLING = 0.3, 0.7
#: What speaks for a block of a page that has short texts only: more than its two neighbours can hold against it.
SHORT = 0.7
#: How much an article speaks for content, a hint against it, and the weight of an article's words beside those of other elements.
ARTICLE, HINT, ARTICLE_WORDS = 4.0, 4.0, 10


@dataclass
class Block:
    """A run of text between block elements: its text, its element, that element's leaning and its characters in links."""

    text: str
    element: int
    leaning: float
    linked: int

    def words(self) -> float:
        """The number of words outside links."""
        return (self.text.count(" ") + 1) * max(0.0, 1 - self.linked / len(self.text))


@dataclass
class Scope:
    """A form or an element with a hint in its name, or the page: the scope around it, its cost at most and its words."""

    around: int
    most: float
    inside: float = 0.0
    own: float = 0.0
    largest: float = 0.0
    share: float = 0.0
    cost: float = 0.0


def leaning(tag: str, above: float) -> float:
    """How much an element makes its text content (above 0) or boilerplate (below), given the element around it."""
    if tag in WHOLE:
        return ARTICLE if tag == "main" else 0.0
    if above < 0 or tag in BOILERPLATE and not (tag == "header" and above > 0):
        return -6.0
    return ARTICLE if tag in CONTENT else above


def hinted(tag: str, attributes: str) -> bool:
    """Whether an element may hold boilerplate, by its name; a form may also surround a whole page."""
    return tag not in WHOLE and (tag == "form" or any(HINTS.search(v.lower().replace("_", " ")) for v in _NAMED.findall(attributes)))


def weigh_hints(blocks: list[Block], scope_of: list[int], in_article: list[bool], scopes: list[Scope]) -> None:
    """Take the cost of the hints around each block from its leaning.

    A hint costs less the more of the text around it the element holds: a wrapper of
    the whole page costs nothing, a box beside the text all. Of several such
    elements side by side, the one with most words isn't held against the others'.
    """
    for block, at, article in zip(blocks, scope_of, in_article):
        if block.leaning >= 0:
            scopes[at].inside += block.words()
            scopes[at].own += block.words() * (ARTICLE_WORDS if article else 1)
    for scope in reversed(scopes[1:]):
        around = scopes[scope.around]
        around.inside += scope.inside
        around.largest = max(around.largest, scope.inside)
    for scope in scopes[1:]:
        around = scopes[scope.around]
        if scope.most:
            beside = around.own + (around.largest if around.largest > scope.inside else 0.0)
            scope.share = max(around.share, min(1.0, beside / scope.inside) if scope.inside else 1.0)
            scope.cost = around.cost + scope.most * scope.share
    for block, at in zip(blocks, scope_of):
        block.leaning -= scopes[at].cost


def tags_of(page: str) -> Iterator[re.Match]:
    """The tags and comments of a page, in one pass: after the first tag without an end, all others are read loosely."""
    at, pattern = 0, _TAG
    while token := pattern.search(page, at):
        if token[3] and token[5] is None:
            pattern = _LOOSE_TAG
            at = token.start()
            continue
        yield token
        at = token.end()


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in their order; unclosed and stray tags are tolerated."""
    blocks, parts, linked, in_link = [], [], 0, 0
    stack, elements, last = [("", 0, 0.0, 0, False)], 0, 0
    scopes, scope_of, in_article, opened = [Scope(0, 0.0)], [], [], Counter()

    def close() -> None:
        nonlocal parts, linked
        if text := " ".join(html.unescape("".join(parts)).split()):
            blocks.append(Block(text, stack[-1][1], stack[-1][2], linked))
            scope_of.append(stack[-1][3])
            in_article.append(stack[-1][4])
        parts, linked = [], 0

    for token in tags_of(page):
        between, last = page[last:token.start()], token.end()
        parts.append(between)
        linked += len(between) * bool(in_link)
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = 0 if token[2] else 1
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        close()
        if token[2]:
            while opened[tag]:
                ended = stack.pop()[0]
                opened[ended] -= 1
                if ended == tag:
                    break
        elif tag not in EMPTY:
            if stack[-1][0] == "p" or stack[-1][0] == tag == "li":
                opened[stack.pop()[0]] -= 1
            opened[tag] += 1
            elements += 1
            _, element, above, scope, article = stack[-1]
            article = article or tag in CONTENT
            if tag == "main" or hinted(tag, token[4]):
                scopes.append(Scope(scope, 0.0 if tag == "main" else HINT if tag in CONTENT else HINT + max(0.0, above)))
                scope, article = len(scopes) - 1, tag in CONTENT
            stack.append((tag, elements if tag not in ("p", "li") else element, leaning(tag, above), scope, article))
    parts.append(page[last:])
    close()
    weigh_hints(blocks, scope_of, in_article, scopes)
    return blocks


def evidence(block: Block, short: bool = False) -> float:
    """What speaks for content, minus what speaks for boilerplate, for a block alone; on a ``short`` page its length says nothing."""
    words = block.text.count(" ") + 1
    return block.leaning + (SHORT if short else min(2.0, words / 10) - 0.5) - 3.0 * min(1.0, block.linked / len(block.text))


def minimum_cut(own: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest edges are cut.

    ``own`` is a node's capacity from the source, or to the sink if negative. A
    node whose own capacity exceeds all its edges keeps its side in every minimum
    cut, so its edges become capacities of its neighbours; the flow is found for the rest.
    """
    n, own = len(own), list(own)
    near: list[dict[int, float]] = [{} for _ in own]
    for a, b, c in edges:
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + c
    side: list[bool | None] = [None] * n
    todo = deque(range(n))
    while todo:
        i = todo.popleft()
        if side[i] is None and abs(own[i]) >= sum(near[i].values()):
            side[i] = own[i] > 0
            for j, c in near[i].items():
                own[j] += c if side[i] else -c
                del near[j][i]
                todo.append(j)
    free = [i for i in range(n) if side[i] is None]
    left = {i: abs(own[i]) for i in free}  # capacity still open from the source or to the sink
    arcs = {i: list(near[i]) for i in free}
    while True:
        # Every round sends all flow that the shortest open paths can take.
        sources = [i for i in free if own[i] > 0 and left[i] > 1e-9]
        level, queue, reached = dict.fromkeys(sources, 0), deque(sources), False
        while queue:
            i = queue.popleft()
            reached |= own[i] < 0 and left[i] > 1e-9
            for j in arcs[i]:
                if near[i][j] > 1e-9 and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if not reached:
            return [i in level if s is None else s for i, s in enumerate(side)]
        tried = dict.fromkeys(level, 0)
        for source in sources:
            path = [source]
            while path and left[source] > 1e-9:
                i = path[-1]
                if own[i] < 0 and left[i] > 1e-9:
                    steps = list(zip(path, path[1:]))
                    flow = min(left[source], left[i], *(near[a][b] for a, b in steps))
                    left[source] -= flow
                    left[i] -= flow
                    for a, b in steps:
                        near[a][b] -= flow
                        near[b][a] += flow
                    path = [source]
                    continue
                while tried[i] < len(arcs[i]) and not (near[i][arcs[i][tried[i]]] > 1e-9 and level.get(arcs[i][tried[i]]) == level[i] + 1):
                    tried[i] += 1
                if tried[i] < len(arcs[i]):
                    path.append(arcs[i][tried[i]])
                else:
                    path.pop()
                    if path:
                        tried[path[-1]] += 1


def main_text(page: str | None) -> str:
    """The content blocks of a page, joined by empty lines; empty for null or a page without content.

    A page with short texts only, such as opening hours, would have none by their
    length, so it is judged again without it.
    """
    blocks, seen, edges = blocks_of(page or ""), {}, []
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEIGHBOUR))
        if block.element in seen:
            edges.append((seen[block.element], i, SIBLING))
        seen[block.element] = i
    kept = minimum_cut([evidence(b) for b in blocks], edges)
    if not any(kept):
        kept = minimum_cut([evidence(b, short=True) for b in blocks], edges)
    return "\n\n".join(b.text for b, content in zip(blocks, kept) if content)


def extract(page: Column) -> Column:
    """The main text of each whole page."""

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(value) for value in batch.to_pylist()], pa.string())

    return extracted(page)
