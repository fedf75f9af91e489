"""Main text of web pages, freed from the templates of their sites.

Each page is parsed into text blocks and the element subtrees around them.
All subtrees are hashed and counted per host in Spark; one that recurs on a
large share of its host's different pages is a part of the site, not of the
page, and is deleted with all its text, wherever it stands. Of what is left,
elements whose tag or class says that they are no part of an article (menus,
adverts, forms and the like) go as well, which also cleans the pages of hosts
too small to show what recurs.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.storage import write_scratch_table

#: A subtree belongs to the site when so many different pages of a host have it, and this share of them.
TEMPLATE_PAGES = 10
TEMPLATE_SHARE = 0.1

_TAG = re.compile(r"""<(?:!--.*?(?:--!?>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*)(?:>|\Z)|[!?/][^>]*(?:>|\Z))""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_RAW = {t: re.compile(rf"</{t}\b[^>]*>|\Z", re.I) for t in ("script", "style", "textarea", "title", "noscript", "template", "iframe")}
_NEVER = {"nav", "footer", "aside", "form", "head", "svg", "button", "select", "dialog", "menu"}
_BOXES = _NEVER | {"article", "main", "header", "figure", "div", "section", "ul", "ol", "dl", "table", "body"}
_VOID = {"br", "img", "hr", "input", "meta", "link", "wbr", "source", "col", "area", "base", "embed", "track"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img"}
_INLINE |= {"ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Words in a class, id or role that mark what surrounds an article. Inside one they must stand alone.
_WORDS = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|cookies?|consent|notices?|popup|modal|overlay|newsletter"
    r"|subscribe|signup|login|search|share|sharing|social|comments?|disqus|respond|repl(?:y|ies)|breadcrumbs?|nav\w*|menu|footer"
    r"|related|recommend\w*|widget|toolbar|pagination|alert|contentinfo|complementary)"
)
_AROUND = re.compile(rf"(?:^|[\s_-]){_WORDS}(?:$|[\s_-])", re.I)
_WITHIN = re.compile(rf"(?:^|\s){_WORDS}(?:$|\s)", re.I)


def parse_page(page: str) -> tuple[list[tuple[str, bool, bool]], list[tuple[int, int, int]]]:
    """Text blocks and element subtrees of a page, in time linear in its length.

    A block has its text, whether it is marked as an article's, and whether its
    tags or classes keep it out. A subtree has its hash and the range of blocks it
    holds. Unclosed elements end with the element around them or with the page.
    """
    blocks: list[tuple[str, bool, bool]] = []
    subtrees: list[tuple[int, int, int]] = []
    stack: list[tuple] = []  # name, hash so far, first block, kept out
    open_names: Counter[str] = Counter()
    parts: list[str] = []
    hidden = inside = at = hashed = 0

    def close_block() -> None:
        if parts:
            if text := " ".join("".join(parts).split()):
                blocks.append((text, inside > 0, hidden > 0))
            parts.clear()

    def hash_to(end: int) -> None:
        nonlocal hashed
        if stack:
            stack[-1][1].update(page[hashed:end].encode("utf-8", "replace"))
        hashed = end

    def close_box(end: int) -> None:
        nonlocal hidden, inside
        hash_to(end)
        name, digest, first, away = stack.pop()
        open_names[name] -= 1
        hidden -= away
        inside -= name in ("article", "main")
        if stack:
            stack[-1][1].update(digest.digest())
        if name not in ("body", "article", "main") and first < len(blocks):
            subtrees.append((digest.intdigest() - (1 << 63), first, len(blocks)))

    while match := _TAG.search(page, at):
        if match.start() > at:
            parts.append(html.unescape(page[at : match.start()]))
        at = match.end()
        name = (match[2] or "").lower()
        if not name:
            continue
        if name in _RAW:
            if not match[1]:
                at = _RAW[name].search(page, at).end()
            continue
        if name == "br":
            parts.append(" ")
        elif name not in _INLINE:
            close_block()
        if name not in _BOXES:
            continue
        if match[1]:
            if open_names[name]:
                close_block()
                while stack[-1][0] != name:
                    close_box(match.start())
                close_box(at)
            continue
        close_block()
        marks = [a or b or c for a, b, c in _NAMES.findall(match[3])] if match[3] and name != "body" else []
        told = (_WITHIN if inside else _AROUND).search
        away = name in _NEVER or name == "header" and not inside or any(map(told, marks))
        hash_to(match.start())
        stack.append((name, xxhash.xxh64(), len(blocks), away))
        open_names[name] += 1
        hidden += away
        inside += name in ("article", "main")
    parts.append(html.unescape(page[at:]))
    close_block()
    while stack:
        close_box(len(page))
    return blocks, subtrees


def choose_blocks(blocks: list[tuple[str, bool, bool]], site: list[tuple[int, int]]) -> str:
    """The article among a page's blocks, without the ranges that belong to the site.

    Where the page marks an article, its blocks are taken alone, unless they hold
    less text than the others: then the mark stands on a teaser, and all blocks stay.
    """
    depth = [0] * (len(blocks) + 1)
    for first, last in site:
        depth[first] += 1
        depth[last] -= 1
    own = [(text, marked) for (text, marked, away), d in zip(blocks, accumulate(depth), strict=False) if not d and not away]
    article = [text for text, marked in own if marked]
    if 2 * sum(map(len, article)) < sum(len(text) for text, _ in own):
        article = [text for text, _ in own]
    return "\n".join(article)


_BLOCK = pa.struct([("text", pa.string()), ("marked", pa.bool_()), ("away", pa.bool_())])
_SUBTREE = pa.struct([("subtree", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])


def main_text(pages: DataFrame) -> DataFrame:
    """The text of every page's article, one line per block.

    ``pages`` has ``page_id, url, html``; other columns are ignored. White space
    within a block becomes one space. Pages with equal texts count once when
    subtrees are counted, so an article that a site shows under many addresses
    stays; a part that :data:`TEMPLATE_PAGES` pages and :data:`TEMPLATE_SHARE` of
    the host's pages repeat among different texts goes, however long it is. A
    null or empty page has an empty text; a null address is a host of its own;
    repeated rows give repeated results; very long or deeply nested pages take
    time in proportion to their length. Returns ``page_id, url, text, n_chars``.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                found = [parse_page(x.as_py() or "") for x in rows.column("html")]
                texts = [xxhash.xxh64_intdigest(choose_blocks(b, [])) - (1 << 63) for b, _ in found]
                blocks = [[dict(zip(("text", "marked", "away"), b, strict=True)) for b in bs] for bs, _ in found]
                subtrees = [[dict(zip(("subtree", "first", "last"), s, strict=True)) for s in ss] for _, ss in found]
                yield (
                    rows.drop_columns(["html"])
                    .append_column("content", pa.array(texts, pa.int64()))
                    .append_column("blocks", pa.array(blocks, pa.list_(_BLOCK)))
                    .append_column("subtrees", pa.array(subtrees, pa.list_(_SUBTREE)))
                )

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("blocks"), batch.column("site"), strict=True)
            texts = [
                choose_blocks([tuple(b.values()) for b in blocks.as_py()], [tuple(s.values()) for s in site.as_py() or []])
                for blocks, site in rows
            ]
            yield batch.select(["page_id", "url"]).append_column("text", pa.array(texts, pa.string()))

    kind = pages.schema["page_id"].dataType.simpleString()
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)), F.lit(""))
    source = pages.select(
        "page_id", "url", host.alias("host"), F.xxhash64("page_id", "url", "html").alias("row_key"), "html"
    )
    parsed = source.mapInArrow(
        parse,
        f"page_id {kind}, url string, host string, row_key long, content long, "
        "blocks array<struct<text: string, marked: boolean, away: boolean>>, "
        "subtrees array<struct<subtree: long, first: int, last: int>>",
    )
    # Only hashes are stored; pages are parsed again below, which costs less than a second copy of their text.
    hashes = write_scratch_table(parsed.select("row_key", "host", "content", "subtrees"), "page-subtrees")
    host_pages = hashes.select("host", "content").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("host_pages"))
    site = (
        hashes.select("host", "content", F.explode("subtrees.subtree").alias("subtree"))
        .distinct()
        .groupBy("host", "subtree")
        .agg(F.count(F.lit(1)).alias("pages"))
        .where(F.col("pages") >= TEMPLATE_PAGES)
        .join(host_pages, "host")
        .where(F.col("pages") >= TEMPLATE_SHARE * F.col("host_pages"))
    )
    held = hashes.select("row_key", "host", F.inline("subtrees"))
    ranges = (
        held.join(site, ["host", "subtree"], "left_semi")
        .groupBy("row_key")
        .agg(F.collect_set(F.struct("first", "last")).alias("site"))
    )
    return (
        parsed.select("page_id", "url", "row_key", "blocks")
        .join(ranges, "row_key", "left")
        .select("page_id", "url", "blocks", "site")
        .mapInArrow(choose, f"page_id {kind}, url string, text string")
        .withColumn("n_chars", F.length("text").cast("long"))
    )
