"""Main text of web pages by element markup and page differencing.

Pages of one site share their menus, notices and footers.  Each page is paired
with the page of its host whose URL path is nearest, their text lines are
aligned by longest common subsequence, and lines that both have are deleted.
Lines inside an element that marks the article are not deleted, as articles
may quote or copy each other; lines inside elements that mark something else,
such as ``nav`` or a class ``ad``, are always deleted.  An element around the
article is no such element, whatever its class.  A part of an article whose name
is that of something sites repeat, such as ``newsletter``, loses the lines that
the other page has too.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|</?([a-zA-Z][\w:-]*)[^<>]*>|<[!?][^>]*>", re.S)
#: Elements whose content is no markup: without an end tag they run to the end of the page.
_RAW = frozenset("script style title textarea iframe".split())
#: Elements whose text is not part of the page's text.
_UNREAD = _RAW | frozenset("noscript template select button svg object canvas audio video annotation annotation-xml".split())
_ATTRIBUTE = re.compile(r"(class|id|role|itemprop|style|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_OTHER_TAGS = frozenset("nav footer aside dialog menu".split())
_OTHER_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar".split())
_ARTICLE_NAMES = re.compile(r"^(?:article|post|entry|story|page|main)[-_]?(?:body|content|text)$|^articlebody$", re.I)
#: Words in a class or id that mark text around an article.
_OTHER_NAMES = re.compile(
    r"(?:^|[-_\s])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menus?|sidebar|breadcrumbs?|cookies?|consent|notices?|comments?|respond|"
    r"disqus\w*|share|sharing|social|related|recommend\w*|newsletter|subscribe|signup|login|popup|modal|pagination|pager|widget|toolbar|copyright|footer)(?=$|[-_\s\d])",
    re.I,
)
_SUFFIX = r"(?:[-_]?(?:area|articles?|banner|bar|block|box|buttons?|container|content|form|icons?|inner|items?|links?|list|posts?|section|slot|stories|unit|widget|wrap|wrapper|\d+))*$"
#: Whole names of parts within an article that differ from page to page and are not of it, and of parts that sites repeat.
_VARYING_PART = re.compile(r"^(?:ads?|advert\w*|sponsor(?:ed)?|promo|promoted|comments?|respond|disqus\w*)" + _SUFFIX, re.I)
_REPEATED_PART = re.compile(r"^(?:banner|menus?|breadcrumbs?|cookies?|consent|notices?|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|popup|modal|pagination|pager|toolbar|copyright)" + _SUFFIX, re.I)
#: Elements that hold a line of the text itself, whatever their name.
_TEXT_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p pre blockquote".split())
#: Bytes of html that one range of pages holds.  The driver keeps two keys per range, about 1 MB for 100 GB of pages.
RANGE_BYTES = 16 << 20
#: Two pages that share more of their open text than this are copies, which show nothing about the site.
COPY_SHARE = 0.8


def _role(tag: str, attributes: str, inside: bool) -> tuple[int, bool, bool]:
    """1: marks the article, -1: marks something else, 0: neither; whether a form or a name says that it is
    something else, which does not hold for an element around the article; and whether it is a part of an
    article with the name of something that sites repeat."""
    if tag in _OTHER_TAGS or (tag == "header" and not inside):
        return -1, False, False
    names, role, doubt = "", int(tag in ("article", "main")), tag == "form"
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), next(filter(None, values), "")
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and re.search(r"display\s*:\s*none", value)):
            return -1, False, False
        if name == "role" and value.lower() in _OTHER_ROLES:
            return -1, False, False
        if name == "role" and value.lower() in ("main", "article"):
            role = 1
        doubt |= name == "role" and value.lower() == "form"
        if name in ("class", "id", "itemprop"):
            names += f" {value}"
    role = role or int(any(map(_ARTICLE_NAMES.match, names.split())))
    if inside:
        own = [] if tag in _TEXT_TAGS else names.split()
        return role, doubt or any(map(_VARYING_PART.match, own)), any(map(_REPEATED_PART.match, own))
    return role, doubt or bool(names and tag not in ("html", "body") and _OTHER_NAMES.search(names)), False


class _Place(NamedTuple):
    """Where a line stands: inside something else for sure, inside an article, in a part of it that sites repeat,
    the outermost article without a doubtful element between, and the doubtful elements around."""

    other: bool = False
    inside: bool = False
    repeated: bool = False
    article: int | None = None
    doubtful: frozenset[int] = frozenset()


def _around_article(lines: list[tuple[str, _Place]], articles: dict[int, frozenset[int]]) -> frozenset[int]:
    """The doubtful elements that hold the page's article, and so are not something else.

    The article is the one in the fewest such elements among those with half the
    text of the longest or more, as comments and teasers can be articles too.
    Without any, elements with three quarters of the text count as around it.
    """
    sizes: Counter = Counter()
    for text, place in lines:
        if not place.other:
            sizes.update(dict.fromkeys([place.article] if articles else [None, *place.doubtful], len(text)))
    if articles:
        most = max(sizes[x] for x in articles)
        return min((articles[x] for x in articles if 2 * sizes[x] >= most), key=len)
    return frozenset(x for x, size in sizes.items() if x is not None and 4 * size >= 3 * sizes[None])


def _ends(html: str, name: str) -> dict[int, int]:
    """Where each element of this name ends, by the place of its start tag; those without an end tag are left out."""
    ends: dict[int, int] = {}
    starts: list[int] = []
    for tag in re.finditer(rf"<(/?){name}(?=[\s/>])[^>]*>", html, re.I):
        if not tag[1]:
            if not tag[0].endswith("/>"):
                starts.append(tag.start())
        elif starts:
            ends[starts.pop()] = tag.end()
    return ends


def text_lines(html: str) -> list[tuple[str, int]]:
    """Each block's text on one line, with 1 inside the article (2 in a part that sites repeat), -1 inside something else, else 0."""
    lines: list[tuple[str, _Place]] = []
    held: list[str] = []
    open_tags: list[tuple[str, _Place]] = [("", _Place())]
    articles: dict[int, frozenset[int]] = {}

    def end_line() -> None:
        if text := " ".join(unescape("".join(held)).split()):
            lines.append((text, open_tags[-1][1]))
        held.clear()

    ends: dict[str, dict[int, int]] = {}
    at = 0
    while found := _MARKUP.search(html, at):
        held.append(html[at : found.start()])
        at = found.end()
        tag = (found[2] or found[4] or "").lower()
        if tag in _UNREAD:
            if found[0].startswith("</") or found[0].endswith("/>"):
                continue
            if tag in _RAW:
                end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            else:
                if tag not in ends:
                    ends[tag] = _ends(html, tag)
                at = ends[tag].get(found.start(), at)
            continue
        if found[4]:
            continue
        if tag == "br":
            held.append(" ")
        if tag not in _BLOCKS and tag != "span" or tag in _VOID:
            if tag == "hr":
                end_line()
            continue
        if tag != "span":
            end_line()
        if found[1]:
            for i in range(len(open_tags) - 1, 0, -1):
                if open_tags[i][0] == tag:
                    if tag == "span":
                        inner = open_tags[i][1]
                        if inner != open_tags[i - 1][1]:
                            end_line()
                    del open_tags[i:]
                    break
            continue
        if tag != "span" and open_tags[-1][0] in ("p", "span") or tag == open_tags[-1][0] == "li":
            while open_tags[-1][0] in ("p", "span") or tag == open_tags[-1][0] == "li":
                open_tags.pop()
        place = open_tags[-1][1]
        if not place.other:
            role, doubt, repeated = _role(tag, found[3], place.inside)
            if (role or doubt or repeated) and tag == "span":
                end_line()
            if role < 0:
                place = place._replace(other=True)
            if doubt:
                place = place._replace(article=None, doubtful=place.doubtful | {found.start()})
            if repeated:
                place = place._replace(repeated=True)
            if role > 0:
                if place.article is None:
                    articles[found.start()] = place.doubtful
                    place = place._replace(article=found.start())
                place = place._replace(inside=True)
        open_tags.append((tag, place))
    held.append(html[at:])
    end_line()
    around = _around_article(lines, articles)
    return [(text, -1 if x.other or x.doubtful - around else x.inside + x.repeated) for text, x in lines]


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Indexes in ``a`` of a longest common subsequence of two lists of lines."""
    low = 0
    while low < min(len(a), len(b)) and a[low] == b[low]:
        low += 1
    high = 0
    while high < min(len(a), len(b)) - low and a[-1 - high] == b[-1 - high]:
        high += 1
    places = defaultdict(list)
    for j in range(len(b) - high - 1, low - 1, -1):
        places[b[j]].append(j)
    # ends[k]: lowest place in b where a common subsequence of k + 1 lines can end
    ends: list[int] = []
    chains: list[tuple[int, tuple | None]] = []
    for i in range(low, len(a) - high):
        for j in places.get(a[i], ()):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(chain)
            elif j < ends[k]:
                ends[k], chains[k] = j, chain
    found = {*range(low), *range(len(a) - high, len(a))}
    step = chains[-1] if chains else None
    while step:
        found.add(step[0])
        step = step[1]
    return found


def main_text(lines: list[str], zones: list[int], neighbours: list[list[str]]) -> str:
    """The article's lines, less those that the nearest page shares in parts that sites repeat, and the open lines that it doesn't share.

    If no page can be compared, the open lines count only where no article is marked.
    """
    size = sum(len(x) for x, zone in zip(lines, zones, strict=True) if zone >= 0)
    if 0 in zones or 2 in zones:
        for other in neighbours:
            shared = common_lines(lines, other)
            if sum(len(lines[i]) for i in shared if zones[i] >= 0) <= COPY_SHARE * size:
                return "\n".join(x for i, x in enumerate(lines) if zones[i] == 1 or zones[i] >= 0 and i not in shared)
    least = int(max(zones, default=0) > 0)
    return "\n".join(x for x, zone in zip(lines, zones, strict=True) if zone >= least)


_PLACE = ["_host", "_path", "_row"]


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``key``, ``url`` and ``text``, the main text of each page, one line per block.

    The whole page is read.  A null or empty page has an empty text.  A page
    without a URL, or alone on its host, is not compared with another.  Of two
    equally near pages, the one before in URL order is compared.  Rows may
    repeat; other columns are ignored.

    Pages are sorted by host and path over all tasks.  The first and last page
    of every range also go to the range beside it, so each page meets both
    neighbours; the ranges' ends are one pair of keys per range, and there is one
    range for every ``range_bytes`` of html.
    """
    ranges = (pages.agg(F.sum(F.octet_length(html))).first()[0] or 0) // range_bytes + 1
    place = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)([^#]*)", 1), F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)([^#]*)", 2)
    row = F.coalesce(F.col(key).cast("string"), F.lit(""))
    given = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"), F.col(html).alias("_html"), F.lower(place[0]).alias("_host"), place[1].alias("_path"), row.alias("_row"))
    sorted_keys = given.select(*_PLACE).repartitionByRange(ranges, *_PLACE).groupBy(F.spark_partition_id().alias("p"))
    ends = sorted(tuple(map(tuple, x)) for x in sorted_keys.agg(F.min(F.struct(*_PLACE)).alias("low"), F.max(F.struct(*_PLACE)).alias("high")).select("low", "high").collect())
    lows, highs = [x[0] for x in ends], [x[1] for x in ends]
    fields = {f.name: f for f in given.schema}
    sent = T.StructType([T.StructField("_range", T.IntegerType()), T.StructField("_own", T.BooleanType()), *(fields[c] for c in ("_key", "_url", *_PLACE)), T.StructField("_lines", T.ArrayType(T.StringType())), T.StructField("_zones", T.ArrayType(T.IntegerType()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                rows, made = [], []
                for i, (page, *at) in enumerate(zip(*(part.column(c).to_pylist() for c in ("_html", *_PLACE)), strict=True)):
                    found = text_lines(page or "")
                    at = tuple(at)
                    k = max(0, bisect_right(lows, at) - 1)
                    near = [k] + [k - 1] * (k > 0 and at == lows[k]) + [k + 1] * (k + 1 < len(lows) and at == highs[k])
                    rows += [i] * len(near)
                    made += [(n, n == k, [x for x, _ in found], [z for _, z in found]) for n in near]
                same = part.take(pa.array(rows, pa.int32()))
                ranges, own, lines, zones = zip(*made, strict=True)
                columns = [pa.array(ranges, pa.int32()), pa.array(own), *(same.column(c) for c in ("_key", "_url", *_PLACE)), pa.array(lines, pa.list_(pa.string())), pa.array(zones, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, sent.names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict | None]:
            for batch in batches:
                for start in range(0, len(batch), 256):
                    yield from batch.slice(start, 256).to_pylist()
            yield None

        before = page = None
        done: list[tuple] = []
        for after in rows():
            if page and page["_own"]:
                near = [x for x in (before, after) if x and page["_host"] and (x["_range"], x["_host"]) == (page["_range"], page["_host"])]
                near.sort(key=lambda x: -_common_start(x["_path"], page["_path"]))
                done.append((page["_key"], page["_url"], main_text(page["_lines"], page["_zones"], [x["_lines"] for x in near])))
            before, page = page, after
            if len(done) >= 256 or after is None and done:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*done, strict=True), kinds, strict=True)], [key, url, "text"])
                done = []

    from pyspark.sql.pandas.types import to_arrow_type

    kinds = [to_arrow_type(fields["_key"].dataType), pa.string(), pa.string()]
    out = T.StructType([T.StructField(key, fields["_key"].dataType), T.StructField(url, T.StringType()), T.StructField("text", T.StringType())])
    ranged = given.mapInArrow(read, sent).repartition(max(1, len(ends)), "_range").sortWithinPartitions("_range", *_PLACE)
    return ranged.mapInArrow(compare, out)


def _common_start(a: str, b: str) -> int:
    """Length of the start that two strings share."""
    for i, (x, y) in enumerate(zip(a, b, strict=False)):
        if x != y:
            return i
    return min(len(a), len(b))
