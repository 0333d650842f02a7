"""Main text of web pages by wrapper induction.

Pages of one host share a template. Their block trees are aligned with each other by simple
tree matching into one wrapper per host, which notes for every node whether its text was the
same on all pages. Nodes that never vary belong to the template; varying slots are content,
unless their element or class says that they are navigation, adverts, notices, forms or reader
comments. A heading that never varies is content where varying text follows it ("Introduction").
If what remains of a page lies largely in its article elements, the rest is dropped. Runs of like siblings (the paragraphs of an article) are one repeated node, which
keeps a wrapper small whatever the number and length of its pages.

Wrappers are merged within each task first, then per host in two steps, so a host with a third
of all pages sends one wrapper per task and no page is moved for it.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from itertools import chain, groupby, islice, repeat

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import stored
from rivulet.operators.joins import lookup_join
from rivulet.sources.tables import read_table

# Pages on which a text must be the same before it counts as template: the fewest that can show it.
LEAST_PAGES = 2
# Share of a page's remaining text that its article or main element must hold to be its main text;
# a teaser beside a story in plain elements holds less.
LEAST_SHARE = 0.25
# Elements nested deeper than this are read as siblings, in page order, as browsers do.
_DEEPEST = 150
_MERGE_GROUPS = 256

_HIDDEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "canvas", "textarea", "select", "button"}
_ASIDE = {"nav", "footer", "aside", "form", "dialog", "menu", "head"}
_INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_CLOSED_BY_SIBLING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Words of class names that mark an element as no part of the article.
_ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertisements advertising banner banners sponsor sponsored sponsors promo promos promotion "
    "cookie cookies consent notice notices popup modal newsletter subscribe nav navbar navigation menu menus breadcrumb breadcrumbs "
    "sidebar sidebars widget widgets related share sharing social footer comment comments respond replies pagination pager toolbar "
    "login search complementary contentinfo".split()
)
# The same for elements above the article; within it they hold its title.
_PAGE_HEAD_WORDS = {"header", "masthead", "topbar"}
# Words that may stand beside them: "site-footer" is a footer, but "market-share" shares nothing.
_PLACE_WORDS = set(
    "site page main global top bottom left right side upper lower box container wrapper wrap list area block section bar inner outer "
    "item items slot unit group row primary secondary posts articles links link buttons button form signup message text thread".split()
)
_NAME_PARTS = re.compile(r"[-_]+|(?<=[a-z])(?=[A-Z])|(?<=[^\W\d])(?=\d)")
_DIGIT = re.compile(r"\d")
_SPACE = re.compile(r"\s+")


@lru_cache(maxsize=10_000)
def _names(name: str) -> tuple[bool, bool]:
    """Whether a class name as a whole means something aside from the article, and whether a page's head."""
    telling = {part.lower() for part in _NAME_PARTS.split(name) if part and not part.isdigit()} - _PLACE_WORDS
    return bool(telling) and telling <= _ASIDE_WORDS, bool(telling) and telling <= _PAGE_HEAD_WORDS


class Node:
    """A block element: its label (tag and class), its texts and child nodes in page order, and its page's wrapper of it.

    ``within`` says that it is an article or main element or lies in one.
    """

    __slots__ = ("tag", "label", "dropped", "within", "parts", "wrapper")

    def __init__(self, tag: str, label: str, dropped: bool, within: bool):
        self.tag, self.label, self.dropped, self.within, self.parts, self.wrapper = tag, label, dropped, within, [], None


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html", "html", False, False)
        self.stack = [self.root]
        self.hidden: list[str] = []
        self.deep: Node | None = None  # takes the text of the element at hand, if that is too deep

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _HIDDEN:
            self.hidden.append(tag)
        if self.hidden:
            return
        if tag in _VOID:
            self.handle_data(" ")
            return
        if tag in ("html", "body"):
            return
        named = {name: value or "" for name, value in attrs}
        classes = named.get("class", "").split()
        # A heading's id repeats its text.
        names = [*classes, named.get("role", ""), "" if tag in _HEADINGS else named.get("id", "")]
        marks = [_names(name) for name in names if name]
        dropped = "hidden" in named or any(aside for aside, _ in marks)
        # Inline elements are followed only below a dropped one, to find its end.
        if tag in _INLINE and not dropped and not self.stack[-1].dropped:
            return
        if tag not in _INLINE:
            self._close_paragraph(tag)
        parent = self.stack[-1]
        heads_page = not parent.within and (tag == "header" or any(head for _, head in marks))
        dropped = tag != "main" and (dropped or tag in _ASIDE or heads_page)
        # Names with digits differ from page to page ("post-123").
        label = f"{tag}.{' '.join(name for name in classes if not _DIGIT.search(name))}"
        node = Node(tag, label, dropped or parent.dropped, parent.within or tag in ("article", "main"))
        if len(self.stack) < _DEEPEST:
            parent.parts.append(node)
        self.stack.append(node)
        self.deep = None

    def _close_paragraph(self, tag: str) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            open_tag = self.stack[depth].tag
            if open_tag == "p" or (open_tag == tag and tag in _CLOSED_BY_SIBLING):
                self._close(depth)
                return
            if open_tag not in _INLINE:
                return

    def _close(self, depth: int) -> None:
        del self.stack[depth:]
        self.deep = None

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag) :]
            return
        if tag in _INLINE and not self.stack[-1].dropped:
            return
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                self._close(depth)
                return

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        node = self.stack[-1]
        if len(self.stack) > _DEEPEST:
            if not self.deep:
                self.deep = Node(node.tag, node.label, node.dropped, node.within)
                self.stack[_DEEPEST - 1].parts.append(self.deep)
            node = self.deep
        node.parts.append(data)


def parse(html: str) -> Node:
    """The block tree of a page; broken markup closes what it left open."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _own_text(node: Node) -> str:
    return _SPACE.sub(" ", "".join(x for x in node.parts if isinstance(x, str))).strip()


def _wrap(node: Node) -> list:
    """A page's tree as a wrapper: [label, pages, code of the constant text or None, children]."""
    children: list[list] = []
    for part in node.parts:
        if isinstance(part, Node) and not part.dropped:
            child = _wrap(part)
            if children and children[-1][0] == child[0]:
                children[-1] = merge(children[-1], child, pages=1)
            else:
                children.append(child)
    node.wrapper = [node.label, 1, zlib.crc32(_own_text(node).encode("utf-8", "replace")), children]
    return node.wrapper


def _matches(left: list, right: list) -> int:
    """Size of the largest common top-down tree of two wrappers, by simple tree matching."""
    if left[0] != right[0]:
        return 0
    return 1 + _table(left[3], right[3])[-1][-1]


def _table(left: list, right: list) -> list[list[int]]:
    table = [[0] * (len(right) + 1)]
    for i, one in enumerate(left):
        row = [0]
        for j, other in enumerate(right):
            row.append(max(row[j], table[i][j + 1], table[i][j] + _matches(one, other)))
        table.append(row)
    return table


def _aligned(left: list, right: list) -> list[tuple[list | None, list | None]]:
    """Children of two nodes side by side, in order; None where one has no counterpart."""
    if [x[0] for x in left] == [x[0] for x in right]:
        return list(zip(left, right, strict=True))
    table, i, j, pairs = _table(left, right), len(left), len(right), []
    while i or j:
        if i and table[i][j] == table[i - 1][j]:
            i -= 1
            pairs.append((left[i], None))
        elif j and table[i][j] == table[i][j - 1]:
            j -= 1
            pairs.append((None, right[j]))
        else:
            i, j = i - 1, j - 1
            pairs.append((left[i], right[j]))
    return pairs[::-1]


def merge(left: list, right: list, pages: int | None = None) -> list:
    """One wrapper for the pages of both; ``pages`` is their number if not the sum."""
    children = [merge(a, b, pages) if a and b else a or b for a, b in _aligned(left[3], right[3])]
    return [left[0], pages or left[1] + right[1], left[2] if left[2] == right[2] else None, children]


def _varies(wrapper: list) -> bool:
    return wrapper[2] is None or any(map(_varies, wrapper[3]))


def _counterparts(node: Node, wrapper: list | None) -> Iterator[list | None]:
    """The host wrapper's node for each kept child of ``node``, in page order; like siblings in a row share one."""
    if not wrapper:
        return repeat(None)
    labels = (part.label for part in node.parts if isinstance(part, Node) and not part.dropped)
    runs = [len(list(run)) for _, run in groupby(labels)]
    known = [ours for ours, theirs in _aligned(wrapper[3], node.wrapper[3]) if theirs]
    return chain.from_iterable(map(repeat, known, runs))


def _is_template(node: Node, wrapper: list | None) -> bool:
    """Whether the node's own text is the same on all pages."""
    return wrapper is not None and wrapper[1] >= LEAST_PAGES and wrapper[2] == node.wrapper[2]


def _blocks(node: Node, wrapper: list | None, blocks: list[str], kept: bool = False) -> None:
    """Append the content blocks below ``node`` in page order; its own text counts as content if ``kept``."""
    constant = not kept and _is_template(node, wrapper)
    below = [part for part in node.parts if isinstance(part, Node) and not part.dropped]
    known = list(islice(_counterparts(node, wrapper), len(below)))
    following = zip([*below[1:], None], [*known[1:], None], strict=True)
    text: list[str] = []

    def flush() -> None:
        block = _SPACE.sub(" ", "".join(text)).strip()
        if block and not constant:
            blocks.append(block)
        text.clear()

    children = zip(known, following, strict=False)
    for part in node.parts:
        if isinstance(part, str):
            text.append(part)
        elif not part.dropped:
            flush()
            its, (after, wrapped) = next(children)
            heads = part.tag in _HEADINGS and after is not None and after.tag not in _HEADINGS
            _blocks(part, its, blocks, heads and wrapped is not None and _varies(wrapped))
        elif part.tag not in _INLINE:
            flush()
    flush()


def _text(node: Node, wrapper: list | None) -> str:
    """Content blocks below ``node``, one per line; all of them where nothing below it ever varies."""
    blocks: list[str] = []
    _blocks(node, wrapper if wrapper and _varies(wrapper) else None, blocks)
    return "\n".join(blocks)


def _find(node: Node, wrapper: list | None, tag: str) -> list[tuple[Node, list | None]]:
    """Outermost kept elements of a tag, with their wrapper nodes."""
    found, known = [], _counterparts(node, wrapper)
    for part in node.parts:
        if isinstance(part, Node) and not part.dropped:
            below = next(known)
            found += [(part, below)] if part.tag == tag else _find(part, below, tag)
    return found


def main_text(html: str, wrapper: list | None = None) -> str:
    """Content blocks of a page, one per line; without a wrapper by element and class alone."""
    root = parse(html)
    if wrapper:
        _wrap(root)
    if articles := _find(root, wrapper, "article"):
        found = [(node.label, _text(node, known)) for node, known in articles]
        # Of different kinds of articles, such as posts and teasers, the kind of the longest one.
        kind, _ = max(found, key=lambda article: len(article[1]))
        text = "\n".join(text for label, text in found if text and label == kind)
        if _is_large(text, html, root, wrapper):
            return text
        for node, _ in articles:
            node.parts.clear()
    text = "\n".join(filter(None, (_text(node, known) for node, known in _find(root, wrapper, "main"))))
    return text if text and _is_large(text, html, root, wrapper) else _text(root, wrapper)


def _is_large(text: str, html: str, root: Node, wrapper: list | None) -> bool:
    """Whether ``text`` is at least ``LEAST_SHARE`` of the page's; no page has more text than markup."""
    return len(text) >= LEAST_SHARE * len(html) or len(text) >= LEAST_SHARE * len(_text(root, wrapper))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) of ``pages`` (host, html), the wrapper as JSON."""

    def induce(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list] = {}
        for part in parts:
            for host, html in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                page = _wrap(parse(html))
                found[host] = merge(found[host], page) if host in found else page
        values = [json.dumps(x, separators=(",", ":")) for x in found.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(values, pa.string())], names=["host", "wrapper"])

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        merged = None
        for text in sorted(group["wrapper"]):
            merged = merge(merged, json.loads(text)) if merged else json.loads(text)
        return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [json.dumps(merged, separators=(",", ":"))]})

    named = pages.where("host is not null and html is not null").mapInArrow(induce, "host string, wrapper string")
    partly = named.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(_MERGE_GROUPS))).applyInPandas(combine, named.schema)
    return partly.groupBy("host").applyInPandas(combine, named.schema)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html).

    Text is empty for a null or empty page and for one without content. Pages without a host in
    their url are read without a wrapper. Repeated rows stay repeated.
    """
    rows = pages.select("page_id", "url", "html", F.expr("try_parse_url(url, 'HOST')").alias("host"))
    wrappers = stored(host_wrappers(rows.select("host", "html")), "host-wrappers")

    def extract(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            known = {wrapper: json.loads(wrapper) for wrapper in part.column(3).unique().to_pylist() if wrapper}
            texts = [
                main_text(html, known.get(wrapper)) if html else ""
                for html, wrapper in zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    found = lookup_join(rows, wrappers, "host", "left").select("page_id", "url", "html", "wrapper")
    kind = pages.schema["page_id"].dataType.simpleString()
    return found.mapInArrow(extract, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars."""
    texts = extract_main_text(read_table(spark, base_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
