"""Main text of web pages by wrapper induction.

A few pages of each layout of a host are parsed to trees and aligned by simple tree matching.
Nodes with the same text in all of them belong to the template, nodes whose text varies are
content. The deepest node that holds all varying text is the layout's content node; every page
of the layout is read from there, without the blocks that belong to the template.
"""

from __future__ import annotations

import html
import json
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.config import checkpoint_dir

#: Elements that never hold article text, and names in class, id or role that say the same of any but FRAME_TAGS.
ASIDE_TAGS = frozenset("head nav header footer aside form button select textarea iframe noscript template svg object dialog menu".split())
ASIDE_NAMES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disclaimer footer header menu modal nav navbar navigation newsletter notice popup promo promotion related share sidebar social sponsor sponsored subscribe widget".split())
FRAME_TAGS = frozenset("html body main article".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE_TAGS = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
RAW_TAGS = frozenset(("script", "style"))
#: An element that opens while one of these is open ends it.
ENDS = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
SCOPES = frozenset("article body div section main table ul ol dl blockquote".split())
#: Elements that may stand in a page's head; any other one ends it.
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
#: Trees are aligned down to this depth, and each child only with those at about the same place.
DEEPEST, BAND = 200, 64
#: A block belongs to the template if it is the same in all sampled pages, and in no fewer than this.
LEAST_PAGES = 8
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class Node:
    """An element: its label (tag and names without digits), and in page order its child elements and pieces of text."""

    __slots__ = ("tag", "label", "aside", "parts")

    def __init__(self, tag: str, attributes: str = "") -> None:
        names = " ".join("".join(x) for x in _NAMES.findall(attributes)).lower().split()
        self.tag, self.label = tag, ".".join([tag, *(x for x in names if not any(map(str.isdigit, x)))])
        self.aside = tag in ASIDE_TAGS or (tag not in FRAME_TAGS and not ASIDE_NAMES.isdisjoint(names))
        self.parts: list[Node | str] = []

    def children(self) -> list[Node]:
        return [x for x in self.parts if isinstance(x, Node) and not x.aside]


def parse(page: str) -> Node:
    """The element tree of a page; missing and stray end tags are tolerated, scripts and comments dropped.

    The header of an article holds its title and is no aside.
    """
    root = Node("")
    stack, is_open, at = [root], Counter(), 0

    def close(depth: int) -> None:
        is_open.subtract(x.tag for x in stack[depth:])
        del stack[depth:]

    while found := _TAG.search(page, at):
        if found.start() > at:
            stack[-1].parts.append(page[at:found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if is_open[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        if tag in RAW_TAGS:
            end = re.compile(f"</{tag}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if stack[-1].tag == "head" and tag not in HEAD_TAGS:
            close(len(stack) - 1)
        ended = ENDS.get(tag, ())
        if any(is_open[x] for x in ended):
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in ended:
                    close(depth)
                    break
                if stack[depth].tag in SCOPES:
                    break
        node = Node(tag, found[3])
        if tag == "header" and is_open["article"]:
            node.aside = False
        stack[-1].parts.append(node)
        if tag not in VOID_TAGS and not found[3].endswith("/"):
            stack.append(node)
            is_open[tag] += 1
    stack[-1].parts.append(page[at:])
    return root


def is_block(node: Node) -> bool:
    """Whether a node is a block of text without further blocks in it."""
    return node.tag not in INLINE_TAGS and all(isinstance(x, str) or x.tag in INLINE_TAGS for x in node.parts)


def text_of(node: Node, template: frozenset[tuple[str, str]] = frozenset()) -> str:
    """Text below a node without asides and ``template`` blocks: white space runs become one space, blocks are set apart by one."""
    out: list[str] = []
    todo: list[Node | str] = [node]
    labels = {label for label, _ in template}
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            out.append(html.unescape(part))
        elif not part.aside and not (part.label in labels and is_block(part) and (part.label, text_of(part)) in template):
            if part.tag not in INLINE_TAGS:
                out.append(" ")
                todo.append(" ")
            todo.extend(reversed(part.parts))
    return " ".join("".join(out).split())


def below(node: Node) -> list[Node]:
    """A node and all nodes below it outside asides, each before its children."""
    found = [node]
    for x in found:
        found.extend(x.children())
    return found


def own_text(node: Node) -> str:
    return " ".join(" ".join(x for x in node.parts if isinstance(x, str)).split())


def matched(left: Node, right: Node, depth: int = 0) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the size of the largest order-keeping match of two trees, and its node pairs.

    Neighbours with one label are aligned as a run, in which equal texts are paired first.
    """
    if left.label != right.label:
        return 0, []
    if depth == DEEPEST:
        return 1, [(left, right)]
    a, b = ([(label, list(run)) for label, run in groupby(x.children(), lambda n: n.label)] for x in (left, right))

    def match_runs(xs: list[Node], ys: list[Node]) -> tuple[int, list[tuple[Node, Node]]]:
        free: dict[str, list[int]] = {}
        for k in range(len(ys) - 1, -1, -1):
            free.setdefault(own_text(ys[k]), []).append(k)
        equal = {i: found.pop() for i, x in enumerate(xs) if (found := free.get(own_text(x)))}
        taken = set(equal.values())
        rest = zip((i for i in range(len(xs)) if i not in equal), (k for k in range(len(ys)) if k not in taken))
        sizes, pairs = 0, []
        for i, k in [*equal.items(), *rest]:
            size, found = matched(xs[i], ys[k], depth + 1)
            sizes += size
            pairs += found
        return sizes, pairs

    best = [(0, None)] * (len(b) + 1)
    for i, (label, xs) in enumerate(a):
        row, centre = best[:], i * len(b) // len(a)
        last = min(len(b), centre + BAND)
        for j in range(max(0, centre - BAND), last):
            options = [best[j + 1], row[j]]
            if label == b[j][0]:
                size, pairs = match_runs(xs, b[j][1])
                options.append((best[j][0] + size, (best[j], pairs)))
            row[j + 1] = max(options, key=lambda o: o[0])
        row[last + 1:] = [row[last]] * (len(b) - last)
        best = row
    size, chain = best[-1]
    found = [(left, right)]
    while chain:
        (_, before), pairs = chain
        found.extend(pairs)
        chain = before
    return size + 1, found


def learn_wrapper(pages: list[str]) -> str:
    """What pages of one layout have in common, as JSON.

    ``path`` holds the labels from the top to the deepest node with all of the text that varies,
    ``template`` label and text of blocks that are the same in all pages. A page that shares half
    of its text with an earlier one is a copy and teaches nothing.
    """
    trees, seen = [], []
    for tree in map(parse, pages):
        blocks = {text_of(x) for x in below(tree) if is_block(x)}
        size = sum(map(len, blocks))
        if all(2 * sum(map(len, blocks & other)) < size for other in seen):
            trees.append(tree)
            seen.append(blocks)
    if not trees:
        return json.dumps({"path": [], "template": []})
    same, same_block = Counter(), Counter()
    for other in trees[1:]:
        for x, y in matched(trees[0], other)[1]:
            same[id(x)] += own_text(x) == own_text(y)
            same_block[id(x)] += is_block(x) and is_block(y) and text_of(x) == text_of(y)
    nodes, weights = below(trees[0]), {}
    for x in reversed(nodes):
        varies = len(trees) == 1 or same[id(x)] < len(trees) - 1
        weights[id(x)] = (len(own_text(x)) if varies else 0) + sum(weights[id(y)] for y in x.children())
    node, path = trees[0], []
    while weights[id(trees[0])] and (inner := next((x for x in node.children() if weights[id(x)] == weights[id(trees[0])] and x.tag not in INLINE_TAGS and x.tag != "p"), None)):
        node = inner
        path.append(node.label)
    blocks = {(x.label, text_of(x)) for x in nodes if same_block[id(x)] == len(trees) - 1} if len(trees) >= LEAST_PAGES else set()
    return json.dumps({"path": path, "template": sorted(x for x in blocks if x[1])})


def main_text(page: str, wrapper: str | None = None) -> str:
    """Text of all nodes at the wrapper's path, without its template; of the whole page, asides left out, if there is none."""
    root = parse(page)
    nodes, known = [root], json.loads(wrapper) if wrapper else {"path": [], "template": []}
    template = frozenset(map(tuple, known["template"]))
    for label in known["path"]:
        nodes = [x for node in nodes for x in node.children() if x.label == label]
    return " ".join(x for x in (text_of(node, template) for node in nodes) if x) or text_of(root, template)


def layout(page: Column) -> Column:
    """A hash of the sections that a page is made of: their tags and class names without digits."""
    opened = F.regexp_extract_all(page, F.lit(r"(?i)<(?:article|aside|div|footer|header|main|nav|section)(?:\s[^>]*)?>"), F.lit(0))
    named = F.transform(opened, lambda x: F.concat_ws(" ", F.regexp_extract(x, r"<(\w+)", 1), F.regexp_replace(F.regexp_extract(x, r"(?i)\sclass\s*=\s*[\"']?([^\"'>]*)", 1), r"\S*\d\S*", "")))
    return F.xxhash64(F.array_sort(F.array_distinct(F.transform(named, lambda x: F.trim(F.lower(x))))))


def extract_main_text(pages: DataFrame, samples: int = 12) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (with ``html``).

    The wrapper of a layout is learned from at most ``samples`` of its host's pages; each page is
    then read whole. A null page gives an empty text. Pages without a url count as one host.
    """
    def written(table: DataFrame) -> DataFrame:
        path = f"{checkpoint_dir(pages.sparkSession)}/wrappers-{uuid.uuid4().hex}"
        table.write.parquet(path)
        return pages.sparkSession.read.parquet(path)

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][^:/]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", "html", F.xxhash64(host, layout(F.col("html"))).alias("kind"))
    draw = F.xxhash64("page_id")
    # The lists of chosen pages and of wrappers are written first: Spark then knows their sizes before
    # it plans the joins, and moves the pages themselves only if a list is too long to send to them.
    slots = rows.where("html IS NOT NULL").groupBy("kind", F.pmod(draw, F.lit(samples)).alias("slot")).agg(F.min_by("page_id", draw).alias("page_id"))
    chosen = written(slots.select("page_id"))
    learned = rows.select("page_id", "html", "kind").join(chosen, "page_id").groupBy("kind").applyInPandas(
        lambda found: pd.DataFrame({"kind": found.kind[:1], "wrapper": [learn_wrapper(found.sort_values("page_id").html.dropna().unique()[:samples].tolist())]}), "kind long, wrapper string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, wrapper) if page else "" for page, wrapper in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return rows.join(written(learned), "kind", "left").select(F.col("page_id").cast("long"), "url", "html", "wrapper").mapInArrow(extract, "page_id long, url string, text string")
