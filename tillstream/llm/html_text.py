"""Main text of web pages by comparing each with the page of the nearest URL.

Pages of one host share their frame: menus, notices, footers. Pages are put in
order of host and URL path, and each is compared with its neighbour: their
lines are aligned by longest common subsequence, and lines that both have are
deleted. What is left may still hold frame text that changes from page to
page, such as adverts; the mark-up around a line decides about that. Lines
inside an article element are its text even if another page repeats them.

The order comes from a range partitioning by host, path and page, so a host
with very many pages is spread over many tasks; only neighbours meet.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.shared import carried, restored
from tillstream.llm.urls import url_host, url_path

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title)\b(?:.*?</\1\s*>|.*)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?>[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*>?"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr img".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FRAME_TAGS = frozenset("nav footer aside form menu dialog button select noscript template svg iframe object".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_FRAME_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|footer|masthead|cookies?|notice|consent|"
    r"popup|modal|newsletter|subscribe|comments?|disqus|related|share|social|complementary|search)(?:$|[\s_-])",
    re.I,
)
ARTICLE, PAGE, FRAME = 2, 1, 0
_NAMED_FRAME, _FRAMED_ARTICLE = -1, 3  # a frame by its name only, and an article inside one, until the whole page is read


def page_lines(source: str) -> list[tuple[int, str]]:
    """Text lines of a page in order, each with where it stands: ``ARTICLE``, ``FRAME`` or elsewhere on the ``PAGE``.

    Block elements and line breaks end a line; white space in a line becomes
    one space. Scripts, styles and the document head hold no lines.

    Names such as ``sidebar`` mark a frame, but layout wrappers and posts carry
    them too. So they say nothing about a ``main`` element, nor about an
    ``article`` that is not inside another. An article inside an element with
    such a name is a teaser or a comment if the page has articles elsewhere,
    and else the article itself.
    """
    lines: list[tuple[int, str]] = []
    pieces: list[str] = []
    stack: list[tuple[str, int]] = []
    depth: dict[str, int] = {}
    zone = PAGE
    plain_article = False

    def end_line() -> None:
        nonlocal plain_article
        if text := " ".join(html.unescape("".join(pieces)).split()):
            lines.append((zone, text))
            plain_article |= zone == ARTICLE and bool(depth.get("article"))
        pieces.clear()

    for token in _TOKEN.finditer(source):
        if (text := token["text"]) is not None:
            pieces.append(text)
            continue
        if token["tag"] is None:
            continue
        tag = token["tag"].lower()
        if tag not in _INLINE:
            end_line()
        if token["end"]:
            if depth.get(tag):
                while True:
                    name, outer = stack.pop()
                    depth[name] -= 1
                    if outer != zone:
                        end_line()
                        zone = outer
                    if name == tag:
                        break
        elif tag not in _VOID:
            inner = zone
            names = " ".join("".join(m.groups("")) for m in _NAMES.finditer(token["attrs"]))
            if tag in _FRAME_TAGS or (tag == "header" and zone == PAGE):
                inner = FRAME
            elif tag == "main" or (tag == "article" and not depth.get("article")):
                if zone == PAGE or (tag == "main" and zone == _NAMED_FRAME):
                    inner = ARTICLE
                elif zone == _NAMED_FRAME:
                    inner = _FRAMED_ARTICLE
            elif zone != FRAME and tag not in ("html", "body") and _FRAME_NAMES.search(names):
                inner = _NAMED_FRAME
            if inner != zone:
                end_line()
            stack.append((tag, zone))
            depth[tag] = depth.get(tag, 0) + 1
            zone = inner
    end_line()
    final = {_NAMED_FRAME: FRAME, _FRAMED_ARTICLE: FRAME if plain_article else ARTICLE}
    return [(final.get(zone, zone), text) for zone, text in lines]


def shared_lines(ours: list[str], theirs: list[str]) -> set[int]:
    """Places in ``ours`` of a longest common subsequence with ``theirs``.

    One whole number holds a row of the alignment table, one bit a line, so a
    row takes a few machine operations for each 64 lines.
    """
    common = set(ours) & set(theirs)
    mine = [i for i, line in enumerate(ours) if line in common]
    other = [line for line in theirs if line in common]
    where: dict[str, int] = {}
    for j, line in enumerate(other):
        where[line] = where.get(line, 0) | 1 << j
    full = (1 << len(other)) - 1
    row, table = full, []
    for i in mine:
        hit = row & where[ours[i]]
        row = ((row + hit) | (row - hit)) & full
        table.append(row)
    places, i, j = set(), len(mine), len(other)
    while i and j:
        if table[i - 1] >> (j - 1) & 1:
            j -= 1
        else:
            i -= 1
            if not i or table[i - 1] >> (j - 1) & 1:
                j -= 1
                places.add(mine[i])
    return places


def main_text(lines: list[tuple[int, str]], neighbour: list[tuple[int, str]] | None) -> str:
    """The page's own text: without lines shared with ``neighbour`` outside articles, and without frame lines."""
    has_article = any(zone == ARTICLE for zone, _ in lines)
    shared = shared_lines([text for _, text in lines], [text for _, text in neighbour]) if neighbour else set()
    if len(shared) == len(lines):
        shared = set()  # a copy of the page tells nothing about its frame
    own = [(zone, text) for i, (zone, text) in enumerate(lines) if i not in shared or zone == ARTICLE]
    return " ".join(text for zone, text in own if zone == (ARTICLE if has_article else PAGE))


def extract_main_text(
    pages: DataFrame, url_col: str = "url", html_col: str = "html", id_col: str = "page_id", keep: list[str] | None = None
) -> DataFrame:
    """Each row of ``pages`` with ``text``, its main text (empty if there is none).

    A null page is empty. Rows with a null URL are neighbours of each other.
    ``keep`` names the columns to return (default: all); a column named
    ``text`` is replaced.
    """
    url = pages[url_col]
    packed = pages.select(
        carried(pages, keep).alias("row"), url_host(url).alias("host"), url_path(url).alias("path"),
        pages[id_col].alias("page"), pages[html_col].alias("html"),
    )
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = packed.repartitionByRange(parts, "host", "path", "page").sortWithinPartitions("host", "path", "page")

    def compare(batches):
        held = None  # the last page read, which waits for a neighbour if it has none before it
        before = None
        for batch in batches:
            rows, texts = [], []
            for i, (host, source) in enumerate(zip(batch["host"].to_pylist(), batch["html"])):
                lines = page_lines(source.as_py() or "")
                if held is not None:
                    nearest = before or (lines if host == held[1] else None)
                    rows.append(held[0])
                    texts.append(main_text(held[2], nearest))
                    before = held[2] if host == held[1] else None
                held = (batch.select(["row"]).slice(i, 1), host, lines)
            if rows:
                yield _answer(rows, texts)
        if held is not None:
            yield _answer([held[0]], [main_text(held[2], before)])

    schema = packed.select("row", F.lit("").alias("text")).schema
    return restored(ordered.mapInArrow(compare, schema), "row", text=F.col("text"))


def _answer(rows: list[pa.RecordBatch], texts: list[str]) -> pa.RecordBatch:
    row = pa.concat_arrays([r["row"] for r in rows])
    return pa.RecordBatch.from_arrays([row, pa.array(texts, pa.string())], names=["row", "text"])
