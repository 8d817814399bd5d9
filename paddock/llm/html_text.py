"""Main text of web pages by minimum-cut labelling.

A page becomes a row of text blocks.  Tags, names and text give each block a cost
for being called content and one for being called boilerplate: its capacities to the
two terminals.  Edges between neighbours, stronger the closer they are in the DOM,
make it costly to label them differently.  The minimum cut is the cheapest labelling.
"""

from __future__ import annotations

import re
from collections import deque
from html import unescape
from typing import NamedTuple

from pyspark.sql import DataFrame, functions as F, types as T

from paddock.llm.texts import map_texts

# Comments and tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?>[^>\"']+|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
# A slash at the end that is not part of an unquoted value.
SELF_CLOSED = re.compile(r"(?:^|[\s\"']|\s[^\s=\"']+)/\Z")
# Elements whose content is no markup: it ends at their closing tag or with the page.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*(?:>|\Z)", re.IGNORECASE)
       for tag in ("script", "style", "title", "textarea", "iframe")}
# Elements whose content is markup but never text of the page; the value tells whether
# they can hold each other.
HIDDEN = {"svg": True, "object": True, "template": True, "noscript": False, "select": False, "button": False}
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label
link mark meta nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Names of page parts, as whole words of class, id or role.  A word may say whose part it is
# and how it is boxed (site-footer, comment-list).  Others only mention a part: tag-politics
# is a story's topic, and layout-sidebar-right holds the whole page.
BOX = r"""(?:[-_]+(?:areas?|bar|block|body|box|buttons?|container|form|group|inner|items?|links?|list|posts?|section|slot|
    text|title|unit|wrap|wrapper|[0-9][a-z0-9]*))*"""
ASIDE = r"""(?:ads?|advert[a-z]*|adsense|banner|breadcrumbs?|captcha|comments?|commentlist|commentary|consent|cookies?|copyright|
    dialog|discussion|disqus|feedback|footer|gdpr|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|
    notification|pager|pagination|popup|promo[a-z]*|recommend[a-z]*|related|replies|reply|respond|reviews?|search|share|
    sharing|sidebar|sign-?up|skip|social|sponsor[a-z]*|subscribe|subscription|tags?|toolbar|trending|widget)"""
ARTICLE = "(?:article|articlebody|content|entry|main|post|story)"


def _words(pattern: str) -> re.Pattern:
    return re.compile(rf"(?<!\S)(?:{pattern})(?!\S)", re.IGNORECASE | re.VERBOSE)


ASIDE_NAMES = _words(rf"(?:(?:article|entry|main|post|primary|secondary|site)[-_]+)?{ASIDE}{BOX}(?:[-_]+{ASIDE}{BOX})*")
HEADER_NAMES = _words(rf"(?:site[-_]+)?(?:header|topbar|top-bar){BOX}")
ARTICLE_NAMES = _words(rf"{ARTICLE}(?:[-_]+{ARTICLE})*{BOX}")
ARTICLE_HINTS = re.compile(rf"(?<![a-z])(?:{ARTICLE}|text)(?![a-z])", re.IGNORECASE)  # also inside longer words

# Headings of reader comments, alone or with their number.
COMMENTS = re.compile(
    r"(?:[0-9]+\s+|(?:all|reader|user)\s+)?(?:comments?|replies|responses|discussion|kommentare?|commentaires?|comentarios?)"
    r"(?:\s*[(:]?\s*[0-9]*\s*\)?)?|(?:leave|post|add|write)\s+a\s+(?:comment|reply)", re.IGNORECASE)

HARD = -6.0  # evidence below this comes from a tag or name that is no part of the text
NEXT, SIBLING = 1.0, 1.0  # edge weights: next block; next block under the same parent


class Block(NamedTuple):
    text: str
    parent: int       # number of the enclosing element
    evidence: float   # for content, above 0, or boilerplate, from tags and names
    linked: int       # characters inside links
    heading: bool


def _page_forms(html: str, markup: list[tuple[int, int, str, str, str]]) -> set[int]:
    """Places of the forms that hold paragraphs and most of the page's text.  Some systems
    put every page into one; it says nothing about its content."""
    forms: list[tuple[int, int, int]] = []   # place, text up to its beginning, text inside
    text = at = paragraphs = 0
    begun: tuple[int, int, int] | None = None
    for start, end, closing, tag, _ in [*markup, (len(html), len(html), "/", "form", "")]:
        text += len(html[at:start].strip())
        at = end
        paragraphs += tag in ("p", "article", "main")
        if tag == "form" and closing and begun:
            if paragraphs > begun[2]:
                forms.append((begun[0], begun[1], text - begun[1]))
            begun = None
        elif tag == "form" and not closing and not begun:
            begun = (start, text, paragraphs)
    return {place for place, _, inside in forms if 2 * inside > text}


def _evidence(tag: str, attributes: str, inherited: float, in_article: bool) -> float:
    if tag in ("article", "main"):
        return max(inherited, 0) + 3
    if tag in ("nav", "aside", "footer", "form", "dialog", "menu", "option") or tag == "header" and not in_article:
        return inherited - 12
    if tag in ("body", "html") or not attributes:
        return inherited
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes))
    if ARTICLE_NAMES.search(names):
        return inherited + 1.5
    if ASIDE_NAMES.search(names) or not in_article and HEADER_NAMES.search(names):
        return inherited - 12
    return inherited + 1.5 if ARTICLE_HINTS.search(names) else inherited


def _markup(html: str) -> list[tuple[int, int, str, str, str]]:
    """Start, end, slash of a closing tag, name and attributes of all markup in page order.
    Comments, raw elements and self-closed hidden ones have no name."""
    found = []
    at = 0
    while markup := MARKUP.search(html, at):
        at = markup.end()
        closing, tag, attributes = markup[1] or "", (markup[2] or "").lower(), markup[3] or ""
        if tag in RAW or tag in HIDDEN:
            empty = not closing and SELF_CLOSED.search(attributes)
            if tag in RAW and not closing and not empty:
                end = RAW[tag].search(html, at)
                at = end.end() if end else len(html)
            if tag in RAW or empty:
                tag = ""
        found.append((markup.start(), at, closing, tag, attributes))
    return found


def _closed(markup: list[tuple[int, int, str, str, str]]) -> set[int]:
    """Places of the hidden elements' opening tags that have a closing tag.  Without one,
    nothing tells where the page's text goes on, so the others hide nothing."""
    found = set()
    waiting: dict[str, list[int]] = {tag: [] for tag in HIDDEN}
    for start, _, closing, tag, _ in markup:
        if tag in HIDDEN:
            if closing:
                found.update(waiting[tag][-1:])
                del waiting[tag][-1:]
            else:
                if not HIDDEN[tag]:
                    waiting[tag].clear()
                waiting[tag].append(start)
    return found


def blocks(html: str) -> list[Block]:
    """Text blocks in page order: the text between two tags that are not inline."""
    found: list[Block] = []
    stack = [("", 0.0, False, 0)]  # open elements: tag, evidence, inside an article, number
    pieces: list[str] = []
    linked = link = elements = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            tag, evidence, _, number = stack[-1]
            parent = stack[-2][3] if len(stack) > 1 else number
            found.append(Block(text, parent, evidence, min(linked, len(text)), tag in HEADINGS))
            if tag in HEADINGS and len(stack) > 2 and COMMENTS.fullmatch(text):
                # The heading and what follows it in the same element are the comments.
                found[-1] = found[-1]._replace(evidence=evidence - 12)
                around, inherited, *rest = stack[-2]
                stack[-2] = (around, inherited - 12, *rest)
        pieces.clear()
        linked = 0

    at = hidden = 0  # hidden: depth of the outermost open element that hides its content
    markup = _markup(html)
    closed, plain = _closed(markup), _page_forms(html, markup)
    for start, end, closing, tag, attributes in markup:
        if start > at and not hidden:
            text = html[at:start]
            pieces.append(text)
            linked += len(text) * (link > 0)
        at = end
        if not tag:
            continue
        if hidden or tag in HIDDEN:
            if not closing:
                if start in closed or hidden and tag not in VOID and tag not in INLINE:
                    stack.append((tag, 0.0, False, 0))
                    hidden = hidden or len(stack) - 1
                continue
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == tag), 0)
            if depth >= hidden or not depth:
                if depth:
                    del stack[depth:]
                    hidden *= depth > hidden
                continue
            del stack[hidden:]  # an element around the hidden one ends, and with it both
            hidden = 0
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            elif tag == "a":
                link = 0 if closing else 1
            continue
        close()
        link = 0
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag not in VOID:
            if stack[-1][0] in ("p", "option", *HEADINGS) or stack[-1][0] == tag in ("li", "td", "th", "tr", "dt", "dd"):
                stack.pop()  # these end where the next block begins
            _, evidence, in_article, _ = stack[-1]
            elements += 1
            stack.append((tag, evidence if start in plain else _evidence(tag, attributes, evidence, in_article),
                          in_article or tag in ("article", "main"), elements))
    pieces.append(html[at:])
    close()
    return found


def preference(block: Block) -> float:
    """How much cheaper it is to call a block content than boilerplate."""
    length = len(block.text)
    value = block.evidence - 0.5 + min(length / 80, 3) + 0.5 * (block.text[-1] in ".!?:;\"'”»…") + block.heading
    return value - 4 * (block.linked > length / 2)


def edges(found: list[Block]) -> list[dict[int, float]]:
    """Smoothness: every block with the next one, and with the next under its parent.
    A page part that is known not to be text, such as a header, weighs on its own blocks only."""
    near: list[dict[int, float]] = [{} for _ in found]
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        for j, weight in ((i - 1, NEXT), (last.get(block.parent, -1), SIBLING)):
            if j >= 0 and (block.evidence < HARD) == (found[j].evidence < HARD):
                near[i][j] = near[j][i] = near[i].get(j, 0) + weight
        last[block.parent] = i
    return near


def minimum_cut(prefer: list[float], near: list[dict[int, float]]) -> list[bool]:
    """The labelling (True: content) that is cheapest over preferences and edges.

    A block whose preference outweighs all its edges keeps it in every minimum cut.
    Such blocks are settled first and passed on to their neighbours as preferences;
    what is left goes through a maximum flow.
    """
    prefer, near = list(prefer), [dict(e) for e in near]
    label: list[bool | None] = [None] * len(prefer)
    open_blocks = deque(range(len(prefer)))
    while open_blocks:
        i = open_blocks.popleft()
        if label[i] is None and abs(prefer[i]) >= sum(near[i].values()):
            label[i] = prefer[i] > 0
            for j, weight in near[i].items():
                prefer[j] += weight if label[i] else -weight
                del near[j][i]
                open_blocks.append(j)
            near[i] = {}
    rest = [i for i, known in enumerate(label) if known is None]
    if rest:
        content = _source_side(rest, prefer, near)
        for i in rest:
            label[i] = i in content
    return label


def _source_side(nodes: list[int], prefer: list[float], near: list[dict[int, float]]) -> set[int]:
    """Augment along shortest paths from content to boilerplate preferences; the
    blocks that the source still reaches are content."""
    supply = {i: max(prefer[i], 0.0) for i in nodes}
    demand = {i: max(-prefer[i], 0.0) for i in nodes}
    room = {i: dict(near[i]) for i in nodes}
    while True:
        before = {i: i for i in nodes if supply[i] > 1e-9}
        queue = deque(before)
        end = None
        while queue and end is None:
            i = queue.popleft()
            if demand[i] > 1e-9:
                end = i
                break
            for j, free in room[i].items():
                if free > 1e-9 and j not in before:
                    before[j] = i
                    queue.append(j)
        if end is None:
            return set(before)
        path = [end]
        while before[path[-1]] != path[-1]:
            path.append(before[path[-1]])
        flow = min(demand[end], supply[path[-1]], *(room[i][j] for j, i in zip(path, path[1:])))
        demand[end] -= flow
        supply[path[-1]] -= flow
        for j, i in zip(path, path[1:]):
            room[i][j] -= flow
            room[j][i] += flow


def main_text(html: str) -> str:
    found = blocks(html)
    content = minimum_cut(list(map(preference, found)), edges(found))
    return "\n".join(block.text for block, keep in zip(found, content) if keep)


def extract_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """``key``, ``text`` and ``n_chars`` (code points) per input row.

    The text has one line per block, with white space inside a block as one space.
    NULL, empty and text-free pages give an empty text.
    """
    found = map_texts(pages, key, html, [T.StructField("text", T.StringType())],
                      lambda texts: [[main_text(t) for t in texts]])
    return found.withColumn("n_chars", F.length("text").cast("long"))
