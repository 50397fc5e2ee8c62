"""Main text of web pages, by structure and by comparison with the nearest page of the same site.

Markup tells most of a page's furniture: menus, footers, adverts, forms, comments. What it doesn't tell
is found by comparison: pages of a host are put in the order of their paths, each page's lines are
aligned with those of the page before and the page after by their longest common subsequence, and
shared lines are deleted. Lines inside an ``article`` or ``main`` element are never deleted for being
shared, as two articles may quote the same passage.

Pages are compared by hashes of their lines, so that only one join moves whole pages.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Attributes are passed over once, without trying other ways to pair their quotes; the next tag ends them.
_ATTRIBUTES = r"""(?:[^<>"']++|"[^"]*+"|'[^']*+')*+"""
_TAG = re.compile(
    # comments, and elements whose content isn't text; a name must be whole, and the element closed later on
    r"<!--.*?(?:-->|\Z)|<(?:script|style)(?=[\s/>])" + _ATTRIBUTES + r"(?<=/)>|<(script|style)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"|<(?:noscript|template|svg|iframe|textarea|select|title)(?=[\s/>])" + _ATTRIBUTES + r"(?<=/)>"
    r"|<(noscript|template|svg|iframe|textarea|select|title)(?=[\s>]).*?</\2\s*>"
    # other tags; one with an open quote ends at the next bracket
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)(" + _ATTRIBUTES + r"|[^<>]*+)>|<[!?][^>]*+>", re.DOTALL | re.IGNORECASE)
_NAMED = re.compile(r"""\b(?:class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_ID = re.compile(r"""\bid\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
# Elements that end a line of text.
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split())
_FURNITURE = frozenset("nav footer aside form button dialog menu".split())
# Text of their own, which no name hides.
_PROSE = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre figure figcaption".split())
# A form with so many paragraphs is the page itself, as some sites wrap whole pages.
_FORM_PARAGRAPHS = 3
# Words in a class or role that mark furniture, or one that is a whole id.
_MARKS = frozenset("""ad ads advert advertisement advertisements adverts banner breadcrumb breadcrumbs comment comments
    consent contentinfo cookie cookies disqus footer gdpr masthead menu nav navbar navigation newsletter notice notices
    popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split())
# Names that tell the state of a page or post, such as has-sidebar and comments-open, and not what an element is.
_STATE = re.compile(r"(?<![\w-])(?:(?:has|with|no|without)-[\w-]+|[\w-]+-(?:open|closed|enabled|disabled))(?![\w-])")
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())


def _is_marked(name: str, attributes: str) -> bool:
    if "=" not in attributes or name in _PROSE:
        return False
    if (own := _ID.search(attributes)) and own[1].lower() in _MARKS:
        return True
    words = _STATE.sub("", " ".join("".join(m) for m in _NAMED.findall(attributes)).lower())
    return not _MARKS.isdisjoint(re.split(r"[^a-z]+", words))


def lines_of(html: str) -> list[tuple[str, bool]]:
    """The visible lines of a page that markup doesn't show to be furniture, and whether an article holds each.

    A class, id or role marks no furniture on an article or main element, nor on what holds one, but for
    those within an article, which are comments and the like. A form is read if it holds an article, a
    main heading or several paragraphs.
    """
    out: list[tuple[str, bool]] = []
    text: list[str] = []
    body, articles = 0, 0  # open article and main elements, and the articles of them
    hidden, depth, marked = "", 0, -1  # the furniture element being skipped, how deep, and its place if only its names tell

    def end_line() -> None:
        if line := " ".join(unescape("".join(text)).split()):
            out.append((line, body > 0))
        text.clear()

    at, tags, place, paragraphs = 0, list(_TAG.finditer(html)), 0, 0
    while place < len(tags):
        tag, place = tags[place], place + 1
        if not hidden:
            text.append(html[at:tag.start()])
        at, name = tag.end(), (tag[4] or "").lower()
        closing, empty = tag[3] == "/", name in _EMPTY or (tag[5] or "").endswith("/")
        if name == "body" and not closing:  # what came before is no text
            out.clear(), text.clear()
            body, articles, hidden, marked = 0, 0, "", -1
            continue
        if not name or empty:
            if name in ("br", "hr"):
                text.append(" ")
            continue
        if hidden:
            paragraphs += name == "p" and not closing
            held = name in ("article", "main") or hidden == "form" and (name == "h1" or paragraphs >= _FORM_PARAGRAPHS)
            if marked >= 0 and held and not closing:  # no furniture: read it after all
                at, place, hidden, marked = tags[marked].end(), marked + 1, "", -1
                continue
            if name == hidden:
                depth += -1 if closing else 1
            if depth and not (name in ("article", "main") and not closing and hidden in ("nav", "header")):
                continue  # an article ends a menu or header that was left open
            hidden = ""
            if closing:
                continue
        if name in _BLOCKS:
            end_line()
        if closing:
            body -= name in ("article", "main") and body > 0
            articles -= name == "article" and articles > 0
        elif name in _FURNITURE or name == "header" and not body:
            end_line()
            hidden, depth, marked, paragraphs = name, 1, place - 1 if name == "form" and not articles else -1, 0
        elif name != "html" and (articles or name not in ("article", "main")) and _is_marked(name, tag[5]):
            end_line()
            hidden, depth, marked = name, 1, -1 if articles else place - 1
        else:
            body += name in ("article", "main")
            articles += name == "article"
    if not hidden:
        text.append(html[at:])
    end_line()
    return out


def common_lines(a: list[int], b: list[int]) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``.

    Rows of the table of lengths are kept as bits of whole numbers (a zero where the length grows), so
    a step costs a few machine operations for 64 lines.
    """
    full, places = (1 << len(b)) - 1, {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    rows = [full]
    for line in a:
        v = rows[-1]
        hit = v & places.get(line, 0)
        rows.append(((v + hit) | (v - hit)) & full)
    found, i, j = set(), len(a), len(b)
    length = lambda i, j: j - (rows[i] & (1 << j) - 1).bit_count()
    while i and j:
        here = length(i, j)
        if length(i - 1, j) == here:
            i -= 1
        elif length(i, j - 1) == here:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found.add(i)
    return found


def _hash(line: str) -> int:
    raw = line.encode("utf-8", "surrogatepass")
    return zlib.crc32(raw) << 31 | zlib.adler32(raw) >> 1


def main_text(html: str, neighbours: list[list[int]]) -> str:
    """Text of a page, given the hashes of its neighbours' lines; lines are joined by an empty line."""
    lines = lines_of(html)
    own, shared = [_hash(line) for line, _ in lines], set()
    for other in neighbours:
        shared |= common_lines(own, other)
    if len(shared) == len(lines):  # a copy of its neighbour tells nothing
        shared = set()
    return "\n\n".join(line for i, (line, inside) in enumerate(lines) if inside or i not in shared)


def url_order(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL, in lower case and without scheme, ``www.``, port, query and fragment."""
    rest = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(www\.)?", "")
    return F.regexp_extract(rest, r"^([^/:?#]*)", 1), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _neighbours(lines: DataFrame) -> DataFrame:
    """(page, page_url, near): for pages with lines outside an article, the lines of the pages before and
    after in URL order within the host.

    Rows are dealt by ranges of that order, so a host of any size is spread; the ends of the ranges,
    two rows for each, are then matched with each other.
    """
    order = ["host", "path", "page", "page_url"]
    dealt = lines.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    window = Window.partitionBy("range").orderBy(*order)
    this = F.struct("host", "lines")
    rows = dealt.withColumns({"before": F.lag(this).over(window), "after": F.lead(this).over(window)})
    ends = dealt.groupBy("range").agg(F.min_by(this, F.struct(*order)).alias("first"), F.max_by(this, F.struct(*order)).alias("last"))
    by_range = Window.orderBy("range")
    ends = ends.select("range", F.lag("last").over(by_range).alias("above"), F.lead("first").over(by_range).alias("below"))
    rows = rows.join(F.broadcast(ends), "range")  # a row for each partition
    near = F.array(F.coalesce("before", "above"), F.coalesce("after", "below"))
    return rows.filter("mixed").select("page", "page_url", F.transform(F.filter(near, lambda n: n["host"] == F.col("host")), lambda n: n["lines"]).alias("near"))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
            text_col: str = "text") -> DataFrame:
    """``pages`` without ``html_col`` and with the main text of each whole page as ``text_col``.

    Character references are decoded, white space within a line becomes one space, and lines are
    joined by two line breaks. A null or empty page, or one of furniture only, has an empty text.
    Pages without a URL are compared with each other. Rows that repeat an id and URL are compared
    alike. Other columns are kept, but for one already named ``text_col``.
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                lines = [lines_of(h or "") for h in part.column(4).to_pylist()]
                found = pa.array([[_hash(line) for line, _ in one] for one in lines], pa.list_(pa.int64()))
                mixed = pa.array([not all(inside for _, inside in one) for one in lines])
                yield pa.RecordBatch.from_arrays([*part.columns[:4], found, mixed],
                                                 names=["page", "page_url", "host", "path", "lines", "mixed"])

    host, path = url_order(F.col(url_col))
    key = [F.col(id_col).cast("string").alias("page"), F.col(url_col).alias("page_url")]
    lines = pages.select(*key, host.alias("host"), path.alias("path"), F.col(html_col).alias("html")).mapInArrow(
        hashes, "page string, page_url string, host string, path string, lines array<bigint>, mixed boolean").checkpoint()
    near = _neighbours(lines).groupBy("page", "page_url").agg(F.first("near").alias("near"))
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    whole = pages.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.col(html_col).alias("html"), *key)
    joined = whole.join(near, whole.page.eqNullSafe(near.page) & whole.page_url.eqNullSafe(near.page_url), "left")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                found = [main_text(h or "", n or []) for h, n in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.string())], names=["row", "text"])

    kind = whole.schema["row"].dataType.simpleString()
    out = joined.select("row", "html", "near").mapInArrow(texts, f"row {kind}, text string")
    return out.select(*(F.col("row")[c].alias(c) for c in kept), F.col("text").alias(text_col))
