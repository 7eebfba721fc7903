"""Main text of web pages by wrapper induction.

Pages of one host come from a few templates. Each page is read as a tree of blocks, and pages with the same
outer containers count as one layout. A few pages of each layout are aligned by simple tree matching: the
largest set of node pairs with the same tag and class whose order and parents agree. Blocks that say the
same on all aligned pages belong to the template. What varies is content, but menus, adverts and footers vary
too, so slots in elements that name themselves as such are left out. The layout's content root is the container
that holds nearly all of the varying text of its aligned pages. Outside it, only loose text without any letter
(counters, times) is left out: headlines and leads often stand there. Every page is then read by its layout's
wrapper, or, where its layout has too few pages, by one learned from pages of the whole host.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.session import new_work_dir

PAGES_PER_LAYOUT = 8
LEAST_PAGES = 5           # fewer can't tell template from content
ROOT_SHARE = 0.9
WHOLE_HOST = 0            # stands for all layouts of a host

TOKENS = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
                    r"""|<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|[^<]+|<""", re.S | re.I)
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
             "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre search section summary table tbody td "
             "tfoot th thead tr ul".split())
CONTAINERS = set("article body div main section table tbody td tr".split())
CLOSED_BY = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SKIPPED_TAGS = set("aside button dialog footer form head header menu nav search select".split())
NEVER_SKIPPED = set("html body main article".split())
SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|nav\w*|newsletter|"
    r"notices?|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
LETTER = re.compile(r"[^\W\d_]")
LOOSE = re.compile(r"/(?:body|div|section)(?:\.[^/]*)?$")
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Block:
    """An element that stands on its own, or (with the tag "") a run of text directly in one."""

    __slots__ = ("tag", "name", "children", "text", "wraps", "furniture")

    def __init__(self, tag: str, name: str = "", text: str = ""):
        self.tag, self.name, self.children, self.text, self.wraps = tag, name, [], text, False
        self.furniture = tag in SKIPPED_TAGS

    @property
    def skipped(self) -> bool:
        return self.furniture or not self.wraps and self.named

    @property
    def step(self) -> str:
        return f"/{self.tag}.{self.name}" if self.name else f"/{self.tag}"

    @property
    def named(self) -> bool:
        """Whether its name is one of furniture. Those that tell of the layout, as "with-sidebar", look the same."""
        return bool(self.name and self.tag not in NEVER_SKIPPED and SKIPPED_NAMES.search(self.name))


def find_wrappers(root: Block) -> None:
    """Mark the blocks that are named like furniture, but hold the page's content: its ``main``, else its first
    ``article``, or on pages with neither most of the text."""
    seen, named = Counter(), []

    def size(block):
        if not block.tag and block is not root:
            return len(block.text)
        if block.furniture:
            return 0
        before = seen["main"], seen["article"]
        seen[block.tag] += 1
        total = sum(map(size, block.children))
        if block.named:
            named.append((block, total, seen["main"] > before[0], seen["article"] > before[1] == 0))
        return total

    total = size(root)
    for block, own, has_main, has_first in named:
        block.wraps = has_main if seen["main"] else has_first if seen["article"] else 2 * own > total


def parse(html: str) -> Block:
    """The page's tree of blocks. Markup errors are read as browsers do, as far as text is concerned."""
    root = Block("")
    stack, text = [root], []

    def flush():
        joined = " ".join(unescape("".join(text)).split()) if text else ""
        if joined:
            stack[-1].children.append(Block("", text=joined))
        text.clear()

    def close(tags):
        """Close the innermost open block of these tags, unless a container around it is open further in."""
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                flush()
                del stack[i:]
                return
            if stack[i].tag in CONTAINERS or stack[i].tag in ("ul", "ol", "dl"):
                return

    for m in TOKENS.finditer(html):
        tag = m[3]
        if tag is None:
            if m[0][0] != "<" or m[0] == "<":
                text.append(m[0])
            continue
        tag = tag.lower()
        if tag not in BLOCKS:
            if tag == "br":
                text.append(" ")
            elif tag in ("select", "button"):  # form parts inside a line
                if m[2]:
                    close({tag})
                else:
                    flush()
                    stack.append(Block(tag))
            continue
        if m[2]:
            if any(x.tag == tag for x in stack):
                flush()
                while stack.pop().tag != tag:
                    pass
            continue
        flush()
        close({"p"})
        if tag in CLOSED_BY:
            close(CLOSED_BY[tag])
        name = " ".join(a or b or c for _, a, b, c in NAMES.findall(m[4])) if m[4] else ""
        block = Block(tag, name)
        if tag == "header" and any(x.tag == "article" for x in stack):
            block.furniture = False  # it holds the article's own headline
        stack[-1].children.append(block)
        if tag != "hr":
            stack.append(block)
    flush()
    find_wrappers(root)
    return root


def align(a: Block, b: Block, pairs: list | None = None) -> int:
    """Simple tree matching: the number of nodes in the largest matching of two trees with equal roots.
    With ``pairs``, the matched nodes are added to it."""
    table = [[0] * (len(b.children) + 1)]
    for x in a.children:
        above, row = table[-1], [0]
        for j, y in enumerate(b.children):
            best = max(above[j + 1], row[j])
            if x.tag == y.tag and x.name == y.name:
                best = max(best, above[j] + (align(x, y) if x.children and y.children else 1))
            row.append(best)
        table.append(row)
    if pairs is not None:
        pairs.append((a, b))
        i, j = len(a.children), len(b.children)
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                align(a.children[i], b.children[j], pairs)
    return table[-1][-1] + 1


def texts(block: Block, path: str = "") -> Iterator[tuple[str, str]]:
    """(path, text) of the runs of text that no skipped element holds, in page order."""
    for x in block.children:
        if not x.tag:
            yield path, x.text
        elif not x.skipped:
            yield from texts(x, path + x.step)


def layout(page: Block) -> int:
    """A number for the page's outer containers: those in its body, and those in these. Skipped blocks and text
    don't count, as they come and go."""
    def inner(block):
        return [x for x in block.children if x.tag and not x.skipped and (x.name or x.tag in CONTAINERS or x.tag == "html")]

    top = page
    while len(inner(top)) == 1 and inner(top)[0].tag in ("html", "body"):
        top = inner(top)[0]
    steps = {x.step for x in inner(top)} | {x.step + y.step for x in inner(top) for y in inner(x)}
    return zlib.crc32("\n".join(sorted(steps)).encode()) + 1


def shared_parts(block: Block, shared: set[tuple[str, str]], path: str = "") -> Block:
    """The tree with only those blocks that hold one of the ``shared`` (path, text) pairs."""
    out = Block(block.tag, block.name)
    for x in block.children:
        if not x.tag:
            if (path, x.text) in shared:
                out.children.append(x)
        elif not x.skipped:
            part = shared_parts(x, shared, path + x.step)
            if part.children:
                out.children.append(part)
    return out


def induce(pages: list[str]) -> dict:
    """The wrapper of pages of one layout: its content root and the template's own text blocks."""
    trees = {tuple(t for _, t in texts(tree)): tree for tree in map(parse, pages)}  # copies say nothing new
    if len(trees) < LEAST_PAGES:
        return {"root": "", "template": []}
    # Only text that all pages have can match everywhere, so the rest needs no alignment, however long it is.
    shared = set.intersection(*(set(texts(tree)) for tree in trees.values()))
    first, *others = (shared_parts(tree, shared) for _, tree in sorted(trees.items()))
    same = Counter()
    for tree in others:
        pairs = []
        align(first, tree, pairs)
        same.update(id(a) for a, b in pairs if not a.tag and a.text == b.text)
    constant: list[tuple[str, str]] = []

    def collect(block, path):
        for x in block.children:
            if x.tag:
                collect(x, path + x.step)
            elif same[id(x)] == len(others):
                constant.append((path, x.text))

    collect(first, "")
    template, sizes, total = set(constant), Counter(), 0
    for tree in trees.values():
        for path, text in texts(tree):
            if (path, text) not in template:
                total += len(text)
                steps = path.split("/")[1:]
                for i, step in enumerate(steps):
                    if step.split(".")[0] not in CONTAINERS and step != "html":
                        break
                    sizes["/" + "/".join(steps[:i + 1])] += len(text)
    root = max((path for path, n in sizes.items() if n >= ROOT_SHARE * total), key=len, default="")
    return {"root": root, "template": sorted(template)}


def extract(html: str, wrapper: dict | None) -> str:
    """The page's content blocks, one on each line."""
    return read_page(parse(html), wrapper)


def read_page(page: Block, wrapper: dict | None) -> str:
    found = list(texts(page))
    if wrapper:
        template, root = {tuple(x) for x in wrapper["template"]}, wrapper["root"]
        found = [x for x in found if x not in template]
        inside = [x[0] == root or x[0].startswith(root + "/") for x in found]
        if any(inside):  # a page of another make is read whole
            found = [x for x, within in zip(found, inside) if within or LETTER.search(x[1]) or not LOOSE.search(x[0])]
    return "\n".join(text for _, text in found)


def _layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every page under its layout and under its whole host."""
    for batch in batches:
        own = [layout(parse(html.as_py())) for html in batch.column("html")]
        for number in (own, [WHOLE_HOST] * len(own)):
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("page"), pa.array(number, pa.int64())],
                                             ["host", "page", "layout"])


def _induce(table: pa.Table) -> pa.Table:
    wrapper = induce(table.column("html").to_pylist())
    return table.select(["host", "layout"]).slice(0, 1).append_column("wrapper", pa.array([json.dumps(wrapper)]))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str, dict] = {}
    for batch in batches:
        out = []
        for html, own in zip(batch.column("html"), batch.column("wrappers").to_pylist()):
            if own is not None and own not in known:
                if len(known) > 1000:
                    known.clear()
                known[own] = {int(number): json.loads(wrapper) for number, wrapper in json.loads(own).items()}
            page, wrappers = parse(html.as_py() or ""), known.get(own) or {}
            out.append(read_page(page, wrappers.get(layout(page)) or wrappers.get(WHOLE_HOST)))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(out, pa.string()),
                                          pa.array(map(len, out), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    Wrappers are learned for each layout of a host with at least ``LEAST_PAGES`` different pages, from up to
    ``PAGES_PER_LAYOUT`` of them, taken in hash order, whatever their length. Pages without a readable host, and
    those of hosts with few pages, are read without a wrapper. Null html is empty text; repeated rows and null ids
    are kept.
    """
    spark = pages.sparkSession
    work = new_work_dir(spark, "main_text")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                         F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"))
    hosted = pages.where("host is not null and html is not null").select("host", F.xxhash64("html").alias("page"), "html")
    order = Window.partitionBy("host", "layout").orderBy("page")
    (hosted.mapInArrow(_layouts, "host string, page long, layout long").distinct()
     .withColumn("n", F.row_number().over(order)).where(F.col("n") <= PAGES_PER_LAYOUT).drop("n")
     .write.parquet(f"{work}/chosen"))
    # Written tables have a known size, so that Spark broadcasts them only if they are small.
    chosen = hosted.join(spark.read.parquet(f"{work}/chosen"), ["host", "page"]).dropDuplicates(["host", "page", "layout"])
    (chosen.groupBy("host", "layout").applyInArrow(_induce, "host string, layout long, wrapper string")
     .where(F.col("wrapper") != json.dumps(induce([])))
     .groupBy("host").agg(F.to_json(F.map_from_entries(F.array_sort(F.collect_list(
         F.struct(F.col("layout").cast("string").alias("layout"), "wrapper"))))).alias("wrappers"))
     .write.parquet(f"{work}/wrappers"))
    return (pages.join(spark.read.parquet(f"{work}/wrappers"), "host", "left").select("page_id", "url", "html", "wrappers")
            .mapInArrow(_extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
