"""Extract the main text of web pages by deducing each host's page template.

Pages of one host are filled into a template.  Its parts show as equivalence
classes: places and texts that occur equally often on the same pages.  Classes
that cover most of a host's pages, and whose places lie within places of the
template, form the template; what varies between its parts are slots.  Text that
is itself part of the template is furniture, and so are slots in menus, headers,
footers, sidebars, notices, adverts, forms and comments.  The article is what
remains.  Within an article element, text of the template is furniture where its
element holds nothing else; a repeated line among an article's own lines stays.

Null or empty pages give an empty text.  Hosts with few pages have no template;
their pages are judged by their own markup.  Repeated rows are treated alike.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.llm.common import cut_lineage

MIN_PAGES = 5
MIN_SHARE = 0.5
MIN_CLASS = 2
# Templates of all hosts together are sent to every task up to this size, and joined beyond it.
BROADCAST_BYTES = 16_000_000

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|svg|math|iframe|object|select|button)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<rest>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?][^>]*+>", re.S | re.I)
ATTRIBUTE = re.compile(r"(class|id|role|style|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
# Elements that keep their place open until they are closed.
CONTAINERS = frozenset(
    "html body main article section div nav header footer aside form ul ol dl table tbody tr figure details dialog menu".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption address hr summary head".split())
FURNITURE = frozenset("nav aside footer form menu dialog head".split())
# Parts of a page that only a class, an id or a role tells apart from the article.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sidebar menu nav navbar navigation breadcrumb breadcrumbs cookie "
    "cookies consent notice notices popup modal newsletter subscribe share sharing social related comment comments respond "
    "discussion footer promo promos promotion promotions sponsor sponsors sponsored widget widgets login search "
    "complementary contentinfo alert".split())
HEADER_NAMES = frozenset(["header", "masthead"])
# What such a name may be joined with and still mean the same, as in "site-footer" or "share-buttons".
NAME_FILLERS = frozenset(
    "site page main top bottom left right inner outer box block bar container wrapper wrap list section area links link form "
    "buttons button icons slot unit content group panel overlay dialog posts articles stories signup text label primary "
    "secondary global".split())
# Elements that may hold the whole article, so that their classes say nothing about it.
UNNAMED = frozenset(["html", "body", "main", "article"])


def _named(names: str, known: frozenset[str]) -> bool:
    """Whether one of the class names, taken whole, is a known one or a compound of it and fillers."""
    for name in names.lower().split():
        parts = set(re.split("[-_]+", name)) - {""}
        if parts & known and parts <= known | NAME_FILLERS:
            return True
    return False


@dataclass
class Block:
    """A run of text without a block boundary, where it stands, and what that place is."""

    place: str
    text: str
    furniture: bool
    article: bool
    # Which of the page's elements holds it.
    element: int

    @property
    def part(self) -> str:
        return f"{self.place}\n{zlib.crc32(self.text.encode('utf-8', 'replace'))}"


def part_mark(part: str) -> int:
    """A part's 64-bit hash, equal to Spark's ``xxhash64`` of it."""
    from xxhash import xxh64_digest

    return int.from_bytes(xxh64_digest(part.encode("utf-8", "replace"), 42), "big", signed=True)


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, white space collapsed and references decoded."""
    blocks: list[Block] = []
    stack: list[tuple[str, str, bool, bool, int]] = [("", "", False, False, 0)]
    text: list[str] = []
    own = False  # whether the open paragraph is itself a notice or the like

    def close_block() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            _, place, furniture, article, element = stack[-1]
            blocks.append(Block(place, joined, furniture or own, article, element))

    at = 0
    for m in MARKUP.finditer(page):
        text.append(page[at:m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if name == "br":
            text.append(" ")
        if name not in BLOCKS:
            continue
        close_block()
        own = False
        if m["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
            continue
        values = {a[0].lower(): a[1] or a[2] or a[3] for a in ATTRIBUTE.findall(m["rest"])}
        names = "" if name in UNNAMED else " ".join(values.get(a, "") for a in ("class", "id", "role"))
        hidden = "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in values.get("style", "").replace(" ", "")
        set_apart = hidden or name in FURNITURE or _named(names, FURNITURE_NAMES)
        if name not in CONTAINERS and name != "head":
            own = set_apart
            continue
        _, place, furniture, article, _ = stack[-1]
        article = article or name in ("article", "main")
        furniture = furniture or set_apart or (not article and (name == "header" or _named(names, HEADER_NAMES)))
        label = f"{name}.{'.'.join(sorted(values.get('class', '').lower().split()))}"
        stack.append((name, f"{place}/{label}", furniture, article, m.start() + 1))
    text.append(page[at:])
    close_block()
    return blocks


def _parts(blocks: list[Block]) -> Counter:
    """How often each place, and each text in its place, occurs on a page.

    The elements around the places count as once per page, so that texts that
    stand once on every page share their class.
    """
    found: Counter = Counter()
    for place in {b.place for b in blocks}:
        steps = place.split("/")
        found.update({"/".join(steps[:k]) + "/" for k in range(1, len(steps) + 1)} - found.keys())
    for block in blocks:
        found[block.place] += 1
        found[block.part] += 1
    return found


def _part_rows(batches):
    for batch in batches:
        found = [list(_parts(read_blocks(page or "")).items()) for page in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["host"], batch["page"], pa.array(found, pa.map_(pa.string(), pa.int64()))], names=["host", "page", "parts"])


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``(host, template)``: marks of the texts in each host's template, from ``(host, html)`` rows.

    Copies of a page count once, or its own text would pass for a template.
    """
    pages = pages.select("host", "html", F.xxhash64(F.coalesce("html", F.lit(""))).alias("page"))
    sizes = pages.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("host_pages")).filter(
        F.col("host_pages") >= MIN_PAGES)
    # The sum of page marks times counts is the same for parts with the same occurrence vector.
    found = pages.mapInArrow(_part_rows, "host string, page long, parts map<string,long>").dropDuplicates(["host", "page"])
    mark = F.col("page").bitwiseAND(F.lit(0xFFFFFFFF))
    parts = found.select("host", mark.alias("page"), F.explode("parts").alias("part", "n")).groupBy("host", "part").agg(
        F.count("*").alias("pages"), F.sum((F.col("page") * F.col("n")).cast("decimal(38,0)")).alias("vector"))
    common = parts.join(sizes, "host").filter(F.col("pages") >= MIN_SHARE * F.col("host_pages"))
    classes = common.groupBy("host", "vector", "pages").agg(F.collect_list("part").alias("parts")).filter(
        F.size("parts") >= MIN_CLASS)
    template = classes.groupBy("host").agg(F.array_sort(F.flatten(F.collect_list("parts"))).alias("template"))
    # A class is valid where its places lie in places that the template has.
    place = lambda part: F.substring_index(part, "\n", 1)
    valid = F.filter("template", lambda p: F.array_contains("template", F.concat(F.rtrim(place(p), F.lit("/")), F.lit("/"))))
    # Pages are compared with the texts among the parts only.
    texts = F.transform(F.filter(valid, lambda p: p.contains("\n")), lambda p: F.xxhash64(p))
    return template.select("host", texts.alias("template")).filter(F.size("template") > 0)


def main_text(page: str | None, template: frozenset[int] = frozenset()) -> str:
    """The article's blocks, one per line."""
    blocks = read_blocks(page or "")
    known = [bool(template) and part_mark(b.part) in template for b in blocks]
    varied = {b.element for b, fixed in zip(blocks, known) if not fixed}
    slots = [b for b, fixed in zip(blocks, known) if not b.furniture and (b.element in varied if b.article else not fixed)]
    if any(b.article and not b.furniture for b in blocks):
        slots = [b for b in slots if b.article]
    return "\n".join(b.text for b in slots)


def extract(spark: SparkSession, pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """``pages`` with the main text of each page in column ``text``."""
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1))
    # Written first and measured: while they are small, templates go to the pages and no page moves.
    templates = cut_lineage(spark, deduce_templates(pages.select(host.alias("host"), F.col(source).alias("html"))))
    size = templates.agg(F.sum(F.octet_length("host") + 8 * F.size("template"))).first()[0] or 0
    templates = templates.select(F.col("host").alias("__host"), F.col("template").alias("__template"))
    if size <= BROADCAST_BYTES:
        templates = F.broadcast(templates)

    @F.arrow_udf("string")
    def read(sources: pa.Array, known: pa.Array) -> pa.Array:
        sets: dict[tuple, frozenset] = {}
        out = []
        for page, parts in zip(sources, known):
            parts = tuple(parts.as_py() or ())
            out.append(main_text(page.as_py(), sets.setdefault(parts, frozenset(parts))))
        return pa.array(out, pa.string())

    joined = pages.withColumn("__host", host).join(templates, "__host", "left")
    return joined.withColumn("text", read(F.col(source), F.col("__template"))).select(
        *[c for c in pages.columns if c.lower() != "text"], "text")
