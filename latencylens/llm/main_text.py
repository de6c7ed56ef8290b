"""Main text of web pages: content and boilerplate are separated by a minimum cut.

A page becomes a graph of its text blocks.  What speaks for or against a block being
content is its capacity to the source or the sink; neighbouring blocks and blocks of the
same parent are tied by edges.  The cheapest cut labels weak blocks like those around them.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latencylens.llm.texts import utf8_values

#: Elements whose content is no markup: it runs to their end tag, or else to the end of the page.
_RAW = "script|style|title|noscript|textarea|iframe"
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in _RAW.split("|")}
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?P<raw>{_RAW})(?=[\s/>])[^>]*>
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)
    |</?[a-z!?/][^>]*(?:>|\Z)
    |(?P<text>[^<]+|<)""",
    re.S | re.I | re.X,
)
#: Elements of ordinary markup whose content is never text of the page.
_LEFT_OUT = frozenset("template select object svg math button canvas audio video".split())
#: Elements that start and end blocks; all others are part of the running text.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset(("hr",))
#: An open element of the first kind ends where one of the second kind starts.
_ENDED_BY = {
    "p": _BLOCKS - {"body", "html"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_SIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu form".split())
#: Words in class names and ids that mark what surrounds the article.
_SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs byline comment comments "
    "consent cookie cookies copyright discussion disqus footer form gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice notices notification pager pagination popup promo promoted promotion recommended "
    "related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe tags "
    "toolbar topbar widget".split()
)
_MAIN_WORDS = frozenset("article body content entry layout main page post story text wrapper".split())
#: Names such as ``has-sidebar`` or ``tag-social`` describe an element and do not say what it is.
_DESCRIBING = frozenset("has with without no is tag category show hide".split())
#: Comments are often articles of their own inside the page's article.
_COMMENT_WORDS = frozenset("comment comments reply replies".split())
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

#: Evidence for (above 0) or against content, in units of capacity.  Fields of a form are
#: short, so a form speaks only weakly against the text in it.
SIDE, SIDE_NAMED, FORM, ARTICLE, MAIN_NAMED = -40, -24, -3, 12, 6
#: Capacities of the edges: next block, and next block of the same parent.
NEXT, SIBLING = 1, 2


@dataclass(slots=True)
class Block:
    text: str
    parent: int
    evidence: int


def _evidence(tag: str, attributes: str, around: int) -> int:
    """What an element says about the text in it, given what surrounds the element."""
    if around <= SIDE:
        return around
    words: set[str] = set()
    if attributes and tag not in ("html", "body"):
        for name, value in _NAMES.findall(attributes):
            name, value = name.lower(), value.strip("\"'")
            if name in ("class", "id"):
                for single in value.split():
                    found = [w.lower() for w in _NAME_WORDS.findall(single)]
                    if found and found[0] not in _DESCRIBING:
                        words.update(found, re.findall("[a-z]+", single.lower()))
            elif name == "role" and value.lower() in _SIDE_ROLES:
                return SIDE
            elif name == "hidden" or name == "aria-hidden" and value.lower() == "true":
                return SIDE
            elif name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
                return SIDE
    if tag in ("nav", "aside", "footer", "menu", "dialog", "search"):
        return SIDE
    if tag == "header" and around < ARTICLE:
        return SIDE
    if tag in ("article", "main") and (around >= 0 or around == FORM) and not words & _COMMENT_WORDS:
        return ARTICLE
    if words & _SIDE_WORDS and not words & _MAIN_WORDS:
        return SIDE_NAMED
    if tag in ("form", "fieldset"):
        return min(around, FORM) if around < ARTICLE else SIDE_NAMED
    if (around >= 0 or around == FORM) and words & _MAIN_WORDS:
        return max(around, MAIN_NAMED)
    return around


def _is_empty(token: re.Match[str]) -> bool:
    """Whether a start tag is an element of its own; HTML's own elements ignore the slash."""
    return token["tag"].lower() in ("svg", "math") and token["attributes"].endswith("/")


def page_tokens(html: str) -> tuple[list[re.Match[str]], set[int]]:
    """The tags and texts of a page without raw content, and the places of closed elements.

    These are the start tags of left-out elements that have an end tag.
    """
    tokens: list[re.Match[str]] = []
    closed: set[int] = set()
    begun: dict[str, list[int]] = {tag: [] for tag in _LEFT_OUT}
    start: int | None = 0
    while start is not None:
        found, start = _TOKEN.finditer(html, start), None
        for token in found:
            if raw := token["raw"]:
                if token[0].endswith("/>") and (begun["svg"] or begun["math"]):
                    continue
                end = _RAW_END[raw.lower()].search(html, token.end())
                start = end.start() if end else None
                break
            if (tag := token["tag"]) and (tag := tag.lower()) in _LEFT_OUT:
                if token["end"]:
                    if begun[tag]:
                        closed.add(begun[tag].pop())
                elif not _is_empty(token):
                    if tag in ("button", "select"):  # these are never nested
                        begun[tag].clear()
                    begun[tag].append(len(tokens))
            tokens.append(token)
    return tokens, closed


def text_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, each with the evidence on it.

    A left-out element ends at its end tag or with the element around it.  One without an
    end tag also ends at the next block, so it never takes the rest of the page with it.
    """
    blocks: list[Block] = []
    stack = [("", 0, 0)]  # open elements: tag, number, evidence
    opened: Counter[str] = Counter()
    parts: list[str] = []
    total = linked = number = 0
    left_out, is_closed = "", False
    inner: Counter[str] = Counter()  # tags open in the left-out element, and its own

    def end_block() -> None:
        nonlocal total, linked
        text = " ".join("".join(parts).split())
        if text:
            tag, _, evidence = next((x for x in reversed(stack) if x[0] != "a"), stack[0])
            # a short block without links may be an item or a step, so it never counts against content
            own = 2 if tag[:1] == "h" and tag[1:].isdigit() else max(1, min(12, len(text) // 12) - 2)
            if linked * 2 > total:
                own = -8
            parent = stack[-2][1] if len(stack) > 1 else 0
            blocks.append(Block(text, parent, evidence + own))
        parts.clear()
        total = linked = 0

    def close(tag: str) -> None:
        while True:
            last = stack.pop()[0]
            opened[last] -= 1
            if last == tag:
                return

    tokens, closed = page_tokens(html)
    for place, token in enumerate(tokens):
        if (text := token["text"]) is not None:
            if left_out:
                continue
            if "&" in text:
                text = unescape(text)
            parts.append(text)
            size = len(text.strip())
            total += size
            if opened["a"]:
                linked += size
            continue
        if not (tag := token["tag"]):
            continue
        tag = tag.lower()
        if left_out:
            if not token["end"]:
                if is_closed or tag not in _BLOCKS and tag not in _LEFT_OUT:
                    inner[tag] += not _is_empty(token)
                    continue
            elif inner[tag]:
                inner[tag] -= 1
                if tag == left_out and not inner[tag]:
                    left_out = ""
                continue
            elif not opened[tag]:
                continue
            left_out = ""
        if tag in _LEFT_OUT:
            if not token["end"] and not _is_empty(token):
                left_out, is_closed = tag, place in closed
                inner = Counter((tag,))
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            if opened["a"]:
                close("a")
            if not token["end"]:
                stack.append((tag, stack[-1][1], stack[-1][2]))
                opened["a"] += 1
        elif tag in _BLOCKS:
            end_block()
            if token["end"]:
                if opened[tag]:
                    close(tag)
                continue
            while (last := stack[-1][0]) in _ENDED_BY and tag in _ENDED_BY[last]:
                close(last)
            if tag not in _VOID:
                number += 1
                stack.append((tag, number, _evidence(tag, token["attributes"], stack[-1][2])))
                opened[tag] += 1
    end_block()
    return blocks


def cut(evidence: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """True for the nodes on the source's side of a minimum cut.

    ``evidence`` is a node's capacity from the source if above 0, else to the sink;
    ``edges`` are (node, node, capacity).  Flow is pushed from each node with supply to the
    nearest one with demand.  Where supply is left and no demand can be reached, all that
    can be reached is on the source's side for good, so no later search enters it.
    """
    free: list[dict[int, int]] = [{} for _ in evidence]
    for i, j, capacity in edges:
        free[i][j] = free[i].get(j, 0) + capacity
        free[j][i] = free[j].get(i, 0) + capacity
    left = list(evidence)
    content = [False] * len(left)
    for start in range(len(left)):
        while left[start] > 0 and not content[start]:
            came, queue, end = {start: start}, deque((start,)), None
            while queue and end is None:
                i = queue.popleft()
                for j, capacity in free[i].items():
                    if capacity > 0 and j not in came and not content[j]:
                        came[j] = i
                        if left[j] < 0:
                            end = j
                            break
                        queue.append(j)
            if end is None:
                for i in came:
                    content[i] = True
                break
            path, j = [], end
            while j != start:
                path.append((came[j], j))
                j = came[j]
            flow = min(left[start], -left[end], *(free[i][j] for i, j in path))
            left[start] -= flow
            left[end] += flow
            for i, j in path:
                free[i][j] -= flow
                free[j][i] += flow
    return content


def main_text(html: str) -> str:
    """The article of a page, its blocks joined by line breaks."""
    blocks = text_blocks(html)
    edges, last_of = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT))
        if block.parent in last_of:
            edges.append((last_of[block.parent], i, SIBLING))
        last_of[block.parent] = i
    kept = cut([block.evidence for block in blocks], edges)
    return "\n".join(block.text for block, keep in zip(blocks, kept) if keep)


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """The main text of every page, one row per row of ``pages``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out.  Character references are decoded, white space within a block
    becomes one space, blocks are joined by line breaks.  A page that is null, empty or
    without content has the text "".  Broken markup is read the way browsers repair it, and
    bytes that are no UTF-8 as replacement characters.

    Returns id, url, text and n_chars (its code points).
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.decode("utf-8", "replace")) for html in utf8_values(batch.column(2))]
            # a reference to half a surrogate pair names no character
            texts = [t.encode("utf-8", "replace").decode() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["id", "url", "text", "n_chars"],
            )

    types = [pages.schema[c].dataType.simpleString() for c in (id_col, url_col)]
    return (
        pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
        .mapInArrow(scan, f"id {types[0]}, url {types[1]}, text string, n_chars long")
        .withColumnsRenamed({"id": id_col, "url": url_col})
    )
