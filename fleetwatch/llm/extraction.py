"""Main text of web pages by wrapper induction.

Pages of one host share a template, or one for each layout. Each page's tree is aligned with those of a few
pages of its layout and of its host by simple tree matching. Text that stays the same on nearly all of these
is template; text that varies is content. Elements that are never an article's text, such as menus, are left
out beforehand.
"""

from __future__ import annotations

import html as entities
import math
import re
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import materialize

#: A text is template if at least this share of the other pages of its layout or host has it, and at least so many.
TEMPLATE_SHARE = 0.8
TEMPLATE_PAGES = 3
#: Stands for an element's number where the pages that were compared are counted.
VOTES = -1
#: Pages of each layout and host that others are aligned with. Template text is missed only if all of them lack it:
#: of texts on 80% of the pages, one in 600.
REFERENCES = 4
#: Stands for a layout where all pages of a host are meant.
ANY_LAYOUT = 0
#: Elements that make up a layout, with the first of their classes; numbers in it are those of single pages.
CONTAINERS = r"(?i)<(/?(?:div|section|main|article|aside|header|footer|nav|table|td)\b(?:\s+class\s*=\s*[\x22\x27]?[a-z_-]*)?)"
#: What a pair with equal text counts for; more than all the elements of a page.
EQUAL_TEXT = 1 << 32

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|([^<]+|<)""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their end tag.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold no article text.
ASIDE = frozenset("head nav footer aside form button select dialog menu svg canvas object template".split()) | RAW
#: The same, named by class, id or role.
ASIDE_NAMES = frozenset(
    "ad ads adv advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "discussion disqus footer menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted promotion recommended "
    "related replies reply respond search share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Characters of varying text beside a large template that make an article; titles, names and dates are shorter.
LEAST_ARTICLE = 40
#: Elements that end an open paragraph.
BLOCKS = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


class Node:
    """An element; ``items`` are its texts and elements in page order."""

    __slots__ = ("items", "key", "length", "number", "tag")

    def __init__(self, tag: str):
        self.tag, self.items, self.key, self.length, self.number = tag, [], None, 0, -1

    def children(self) -> list[Node]:
        return [x for x in self.items if isinstance(x, Node)]


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    if _HIDDEN.search(attributes):
        return True
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower()
    return bool(names) and not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z0-9]+", names))


def parse(page: str) -> Node:
    """The tree of what may be article text; of pages with article or main elements, these alone."""
    root = Node("html")
    stack, articles, skipping, at = [root], [], 0, 0
    aside: list[str] = []
    while token := _TOKEN.match(page, at):
        at = token.end()
        end, tag, attributes, text = token.groups()
        if text is not None:
            if not aside:
                stack[-1].items.append(text)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if aside:
            # Inside what is left out, only the elements of the same name count.
            if tag == aside[0]:
                skipping += -1 if end else (tag not in VOID and not attributes.endswith("/"))
                if not skipping:
                    aside.clear()
            continue
        if end:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if tag in VOID:
            if tag in ("br", "hr"):
                stack[-1].items.append(Node(tag))
            continue
        closes = ("p",) if tag in BLOCKS else SIBLINGS.get(tag, ())
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in closes:
                del stack[depth:]
                break
            if stack[depth].tag not in INLINE:
                break
        if _is_aside(tag, attributes, any(x.tag in ("article", "main") for x in stack)):
            if tag in RAW:
                close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = close.end() if close else len(page)
            else:
                aside, skipping = [tag], 1
            if tag not in INLINE:
                stack[-1].items.append(Node("br"))
            continue
        node = Node(tag)
        stack[-1].items.append(node)
        stack.append(node)
        if tag in ("article", "main") and not any(x.tag in ("article", "main") for x in stack[:-1]):
            articles.append(node)
    if articles:
        root = Node("html")
        root.items = articles
    _number([root])
    return root


def _number(left: list[Node]) -> None:
    """Number the elements in page order and note each one's own text and what it holds."""
    order = []
    while left:
        node = left.pop()
        node.number = len(order)
        order.append(node)
        left.extend(reversed(node.children()))
    for node in reversed(order):
        own = "".join(x for x in node.items if isinstance(x, str)).split()
        node.key = (node.tag, " ".join(own), tuple(hash(x.key) for x in node.children()))
        node.length = len(node.key[1]) + sum(x.length for x in node.children())


def _texts(nodes: list[Node]) -> set[str]:
    """The elements' own texts, at any depth."""
    found, left = set(), list(nodes)
    while left:
        node = left.pop()
        found.add(node.key[1])
        left.extend(node.children())
    return found


def _kinds(nodes: list[Node], shared: set[str]) -> tuple[list[Node], np.ndarray]:
    """One element of each kind, and each element's kind: those alike but for texts that the other side lacks."""

    def form(node: Node) -> int:
        return hash((node.tag, node.key[1] if node.key[1] in shared else "", *[form(x) for x in node.children()]))

    kinds: dict[int, int] = {}
    one, places = [], []
    for node in nodes:
        place = kinds.setdefault(form(node), len(kinds))
        if place == len(one):
            one.append(node)
        places.append(place)
    return one, np.array(places)


def _best_pairs(left: list[Node], right: list[Node]) -> tuple[int, Iterator[tuple[Node, Node]]]:
    """The highest score of pairs in order, and these pairs, last first.

    Scores are worked out once for each two kinds of elements. Of the table of all pairs, only some rows are
    kept; those between are worked out again on the way back, so memory grows little faster than the lists.
    """
    shared = (_texts(left) & _texts(right)) - {""}
    (some, row_kind), (others, column_kind) = _kinds(left, shared), _kinds(right, shared)
    weight = np.array([[match(x, y) for y in others] for x in some], dtype=np.int64)
    step = math.isqrt(len(left)) + 1

    def below(line: np.ndarray, row: int) -> np.ndarray:
        following = line.copy()
        np.maximum(line[1:], line[:-1] + weight[row_kind[row]][column_kind], out=following[1:])
        return np.maximum.accumulate(following)

    line, kept = np.zeros(len(right) + 1, dtype=np.int64), []
    for row in range(len(left)):
        if row % step == 0:
            kept.append(line)
        line = below(line, row)

    def back() -> Iterator[tuple[Node, Node]]:
        i, j = len(left), len(right)
        while i and j:
            first = (i - 1) // step * step
            lines = [kept[first // step]]
            for row in range(first, i):
                lines.append(below(lines[-1], row))
            while i > first and j:
                here, above = lines[i - first], lines[i - first - 1]
                if here[j] == above[j]:
                    i -= 1
                elif here[j] == here[j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    yield left[i], right[j]

    return int(line[-1]), back()


def match(a: Node, b: Node, pairs: list[tuple[Node, Node]] | None = None) -> int:
    """Simple tree matching, level by level: of all ways to pair elements in order, one with the most equal texts, and of those the most pairs.

    Fills ``pairs`` with the pairs of elements chosen.
    """
    if a.tag != b.tag:
        return 0
    if pairs is not None:
        pairs.append((a, b))
    score = 1 + EQUAL_TEXT * (a.key[1] == b.key[1] != "")
    left, right = a.children(), b.children()
    start = 0
    while start < min(len(left), len(right)) and left[start].key == right[start].key:
        score += match(left[start], right[start], pairs)
        start += 1
    end = 0
    while end < min(len(left), len(right)) - start and left[-1 - end].key == right[-1 - end].key:
        end += 1
    for x, y in zip(left[len(left) - end :], right[len(right) - end :]):
        score += match(x, y, pairs)
    left, right = left[start : len(left) - end], right[start : len(right) - end]
    if not left or not right:
        return score
    if len(left) == len(right) == 1:
        return score + match(left[0], right[0], pairs)
    best, chosen = _best_pairs(left, right)
    if pairs is not None:
        for x, y in chosen:
            match(x, y, pairs)
    return score + best


def main_text(page: Node, template: set[int]) -> str:
    """Texts in page order, without the elements numbered in ``template``; one space between blocks and words."""
    out, left = [], [page]
    while left:
        item = left.pop()
        if isinstance(item, str):
            out.append(item)
            continue
        gap = [] if item.tag in INLINE else [" "]
        items = [x for x in item.items if not isinstance(x, str)] if item.number in template else item.items
        left.extend(gap + items[::-1] + gap)
    return " ".join(entities.unescape("".join(out)).split())


class Wrappers:
    """Trees of the pages that others are aligned with, as a task meets them."""

    def __init__(self, most: int = 200):
        self.trees, self.most = {}, most
        # Elements that are never closed nest deeply, and matching calls itself at each level.
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 100_000))

    def shared(self, page: Node, first: str) -> list[tuple[Node, Node]]:
        """(element of ``first``, element of ``page``) of those paired that have equal text of their own.

        A word set off within a sentence, as in bold, belongs to the sentence and is left out where that differs.
        """
        if first not in self.trees:
            if len(self.trees) >= self.most:
                self.trees.clear()
            self.trees[first] = parse(first)
        pairs: list[tuple[Node, Node]] = []
        match(self.trees[first], page, pairs)
        same, within = [], set()
        for a, b in pairs:
            if a.key[1] != b.key[1] or b.number in within:
                within.update(x.number for x in b.children() if x.tag in INLINE)
            elif b.key[1]:
                same.append((a, b))
        return same


def tell_apart(page: Node, same: list[tuple[Node, Node]]) -> bool:
    """Whether ``page`` holds another article than the page with which it shares the texts ``same``.

    It does if less than half of its text is shared. A container of several blocks without any text that
    varies may be a large template, so it doesn't count if what stands beside it is an article, not only a
    heading or a line.
    """
    if 2 * sum(len(b.key[1]) for _, b in same) < page.length:
        return True
    equal, article = {b.number for _, b in same}, 0

    def beside(node: Node, in_heading: bool) -> tuple[int, int]:
        nonlocal article
        in_heading = in_heading or node.tag in HEADINGS
        length = len(node.key[1])
        shared = length if node.number in equal else 0
        article += 0 if in_heading else length - shared
        blocks = 0
        for child in node.children():
            more, also = beside(child, in_heading)
            length, shared, blocks = length + more, shared + also, blocks + (child.tag not in INLINE)
        return (0, 0) if blocks > 1 and length == shared else (length, shared)

    length, shared = beside(page, False)
    return 2 * shared < length and article >= LEAST_ARTICLE


def _layout(html: Column) -> Column:
    """A hash of which containers open or close after which; how often doesn't matter."""
    tags = F.transform(F.regexp_extract_all(html, F.lit(CONTAINERS), F.lit(1)), F.lower)
    return F.xxhash64(F.array_sort(F.array_distinct(F.zip_with(tags, F.slice(tags, 2, F.greatest(F.size(tags), F.lit(1))), lambda a, b: F.concat_ws(">", a, b)))))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its code points) for every page.

    A text is template if at least 80% of the other articles of the host, or of those in the same layout, have
    it in the same place, and at least three. Pages that share half of their text or more count as one article,
    as what they share may be the article itself, unless it stands in a container of its own beside another article. A page without any text of its own keeps all its article
    text. Null or empty pages have an empty text; pages without a URL form a host of their own. Repeated rows
    come back each.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url_col), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    own = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"), host.alias("host"))
    own = own.withColumn("layout", _layout(F.col("html")))

    # Copies of a page fall into the same part, so the references of a group differ.
    parts = own.where("html != ''").groupBy("host", "layout", F.pmod(F.xxhash64("html"), F.lit(REFERENCES)).alias("part")).agg(
        F.min(F.struct("page_id", "html")).alias("first"), F.count("*").alias("pages"))
    whole = parts.groupBy("host", "part").agg(F.min("first").alias("first"), F.sum("pages").alias("pages"), F.min("layout").alias("least"), F.max("layout").alias("most"))
    gather = (F.collect_list(F.struct("part", F.col("first.html").alias("html"))).alias("firsts"), F.sum("pages").alias("pages"))
    by_layout = parts.groupBy("host", "layout").agg(*gather)
    by_host = whole.groupBy("host").agg(*gather, F.min("least").alias("least"), F.max("most").alias("most")).where("least != most")
    groups = by_layout.unionByName(by_host.select("host", F.lit(ANY_LAYOUT).cast("long").alias("layout"), "firsts", "pages"))
    firsts = materialize(groups.where(F.col("pages") > TEMPLATE_PAGES).drop("pages"), "references")

    def beside(table: DataFrame, column: str) -> DataFrame:
        """Every page with what ``table`` has for its layout, and for its host as ``all_<column>``."""
        layouts, hosts = table.where(F.col("layout") != ANY_LAYOUT), table.where(F.col("layout") == ANY_LAYOUT)
        return own.join(layouts, ["host", "layout"], "left").join(hosts.select("host", F.col(column).alias(f"all_{column}")), "host", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers, seen = Wrappers(), Counter()
        for batch in batches:
            for page, name, layout, alike, others in zip(*(c.to_pylist() for c in batch.columns)):
                tree = parse(page)
                for group, references in ((layout, alike), (ANY_LAYOUT, others)):
                    for first in references or ():
                        # Copies and near copies of a page say nothing about what varies.
                        if first["html"] == page:
                            continue
                        same = wrappers.shared(tree, first["html"])
                        if tell_apart(tree, same):
                            key = name, group, first["part"]
                            seen.update([(*key, VOTES), *((*key, a.number) for a, _ in same)])
        columns = zip(*seen) if seen else [()] * 4
        yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.int64()))), pa.array(list(seen.values()), pa.int64())],
                                         names=["host", "layout", "part", "number", "n"])

    compared = beside(firsts, "firsts").where("html != '' and (firsts is not null or all_firsts is not null)").select("html", "host", "layout", "firsts", "all_firsts")
    counted = compared.mapInArrow(count, "host string, layout long, part long, number long, n long").groupBy("host", "layout", "part", "number").agg(F.sum("n").alias("n"))
    votes = counted.groupBy("host", "layout", "part").agg(F.max(F.when(F.col("number") == VOTES, F.col("n"))).alias("votes"), F.collect_list(F.struct("number", "n")).alias("texts"))
    constant = votes.select("host", "layout", "part", F.expr(
        f"transform(filter(texts, x -> x.number != {VOTES} and x.n >= {TEMPLATE_PAGES} and x.n >= {TEMPLATE_SHARE} * votes), x -> x.number)").alias("template")).where(F.size("template") > 0)
    references = firsts.select("host", "layout", F.inline("firsts")).join(constant, ["host", "layout", "part"])
    wrappers = materialize(references.groupBy("host", "layout").agg(F.collect_list(F.struct("html", "template")).alias("wrappers")), "wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Wrappers()
        for batch in batches:
            texts = []
            for page, alike, others in zip(*(c.to_pylist() for c in batch.columns[2:])):
                tree, numbers = parse(page), set()
                for wrapper in (alike or []) + (others or []):
                    constant = set(wrapper["template"])
                    numbers.update(b.number for a, b in known.shared(tree, wrapper["html"]) if a.number in constant)
                texts.append(main_text(tree, numbers) or (main_text(tree, set()) if numbers else ""))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kind = own.schema["page_id"].dataType.simpleString()
    found = beside(wrappers, "wrappers").select("page_id", "url", "html", "wrappers", "all_wrappers").mapInArrow(extract, f"page_id {kind}, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
