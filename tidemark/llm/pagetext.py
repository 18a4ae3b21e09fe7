"""The main text of web pages, by comparing each page with its neighbour on the site.

The different pages of one host are sorted by URL path and each is paired with the nearer
neighbour; copies of a page share its place, and so its neighbours and its text. The
text lines of the two are aligned by their longest common subsequence: what both share comes
from the site's template and goes. Where the markup itself speaks it has the last word: lines
in an article stay, as two pages may well quote the same passage, and lines in menus, footers,
forms or adverts go even if no other page has them.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Sequence

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import numbered, read_corpus, saved

ARTICLE, PLAIN, CHROME = 0, 1, 2

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?>[^>\"']+|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z][^>]*>|<[!?][^>]*>", re.S | re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that begin and end a block of text.
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section select
    summary table tbody td tfoot th thead tr ul""".split())
_CHROME_TAGS = frozenset("nav footer aside form menu dialog button select head".split())
# Words in class, id or role that name a part of the page around the article.
_CHROME_NAMES = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disqus footer menu menubar modal nav navbar navigation newsletter notice notices popup
    promo promoted related replies share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget
    complementary contentinfo search""".split())
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


def _is_chrome(tag: str, more: str, in_article: bool) -> bool:
    if tag in _CHROME_TAGS or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "article", "main") or not more:
        return False
    return any(not _CHROME_NAMES.isdisjoint(re.findall(r"[a-z]+", names.lower())) for names in _NAMES.findall(more))


def page_lines(page: str | None) -> list[tuple[int, str]]:
    """The blocks of text of a page in order, each with what the markup says about it."""
    lines: list[tuple[int, str]] = []
    pieces: list[str] = []
    stack: list[tuple[str, int]] = [("", PLAIN)]
    opened: Counter[str] = Counter()

    def end_block() -> None:
        text = " ".join(entities.unescape("".join(pieces)).split())
        if text:
            lines.append((stack[-1][1], text))
        pieces.clear()

    page, at = page or "", 0
    for token in _TOKEN.finditer(page):
        pieces.append(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        kind = stack[-1][1]
        chrome = not token["close"] and tag not in _VOID and _is_chrome(tag, token["more"], kind == ARTICLE)
        if tag in _BLOCKS or chrome:
            end_block()
        elif tag == "br":
            pieces.append(" ")
        if token["close"]:
            if opened[tag]:
                if any(k != kind for _, k in stack[-2:]):
                    end_block()
                while True:
                    name, _ = stack.pop()
                    opened[name] -= 1
                    if name == tag:
                        break
        elif tag not in _VOID and not token["more"].endswith("/"):
            if kind != CHROME:
                kind = CHROME if chrome else ARTICLE if tag in ("article", "main") else kind
            stack.append((tag, kind))
            opened[tag] += 1
    pieces.append(page[at:])
    end_block()
    return lines


def common_lines(a: Sequence[int], b: Sequence[int]) -> set[int]:
    """Places in ``a`` that a longest common subsequence of ``a`` and ``b`` uses.

    Every row of the usual table is one whole number with a bit for each place of ``b``.
    """
    in_a, in_b = set(a), set(b)
    places = [i for i, x in enumerate(a) if x in in_b]
    other = [x for x in b if x in in_a]
    lead = 0
    while lead < min(len(places), len(other)) and a[places[lead]] == other[lead]:
        lead += 1
    used, places, other = set(places[:lead]), places[lead:], other[lead:]
    where: dict[int, int] = {}
    for j, x in enumerate(other):
        where[x] = where.get(x, 0) | 1 << j
    full = (1 << len(other)) - 1
    rows, row = [], full
    for i in places:
        step = row & where.get(a[i], 0)
        row = ((row + step) | (row - step)) & full
        rows.append(row)
    i, j = len(places), len(other)
    while i and j:
        if rows[i - 1] >> (j - 1) & 1:
            j -= 1
            continue
        i -= 1
        if i == 0 or rows[i - 1] >> (j - 1) & 1:
            used.add(places[i])
            j -= 1
    return used


def line_hashes(lines: Sequence[tuple[int, str]]) -> list[int]:
    """Eight bytes for each line, so that different lines are practically never taken for equal."""
    return [xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63) for _, text in lines]


def outline(lines: Sequence[tuple[int, str]]) -> tuple[bytes, bool]:
    """What copies of a page have in common, whatever menus and adverts surround them, and
    whether the markup leaves any line open."""
    kept = b"".join(xxhash.xxh3_128_digest(text.encode("utf-8", "replace")) for kind, text in lines if kind != CHROME)
    return xxhash.xxh3_128_digest(kept), any(kind == PLAIN for kind, _ in lines)


def _shared_path(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def main_text(page: str | None, path: str, neighbours: Sequence[tuple[str, Sequence[int]]]) -> str:
    """The page's text without the lines it shares with the nearest neighbour ``(path, hashes)``.

    A neighbour that has all of the page's undecided lines is a copy of the page. It says
    nothing about the template, so the other neighbour is asked. One that has more than half of
    their text may be the same article beside another advert: then the neighbour with less counts.
    """
    lines = page_lines(page)
    undecided = {i for i, (kind, _) in enumerate(lines) if kind == PLAIN}
    shared: set[int] = set()
    if undecided:
        hashes = line_hashes(lines)
        whole, least = sum(len(lines[i][1]) for i in undecided), None
        for _, other in sorted(neighbours, key=lambda n: -_shared_path(path, n[0])):
            found = common_lines(hashes, list(other)) & undecided
            if found == undecided and len(undecided) >= sum(kind == ARTICLE for kind, _ in lines):
                continue
            size = sum(len(lines[i][1]) for i in found)
            if least is None or size < least:
                shared, least = found, size
            if 2 * size <= whole:
                break
    return "\n\n".join(text for i, (kind, text) in enumerate(lines) if kind != CHROME and i not in shared)


def extract(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every page (page_id, url, html).

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by an empty line. A NULL or empty html gives an empty text. Pages
    without a URL and those alone on their host have no neighbour and go by markup only.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)
    path = F.regexp_extract(url, r"^(?:(?:[a-zA-Z][\w+.-]*:)?//[^/?#]*)?([^?#]*)", 1)

    @F.pandas_udf("copy binary, open boolean")
    def outlines(htmls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([outline(page_lines(h)) for h in htmls], columns=["copy", "open"])

    @F.pandas_udf("array<bigint>")
    def hashes(htmls: pd.Series) -> pd.Series:
        return pd.Series([line_hashes(page_lines(h)) for h in htmls], dtype=object)

    sites = saved(pages.where(url != "").select("page_id", F.lower(host).alias("host"), path.alias("path"),
                                                outlines("html").alias("_outline"))
                  .select("page_id", "host", "path", "_outline.*"))
    different = (sites.groupBy("host", "copy").agg(F.min(F.struct("path", "page_id")).alias("_first"),
                                                   F.bool_or("open").alias("open"))
                 .select("host", "copy", "open", "_first.*"))
    placed = numbered(different, "host", "path", "page_id")
    asking = placed.where("open").select("host", "copy", F.col("path").alias("own_path"), F.explode(
        F.array(F.col("position") - 1, F.col("position") + 1)).alias("position"))
    beside = saved(asking.join(placed.select("host", "position", "path", "page_id"), ["host", "position"]))
    # Hashing before the join moves a few bytes for each line instead of the pages themselves.
    lines = pages.select("page_id", hashes("html").alias("lines")).dropDuplicates(["page_id"])
    found = (beside.join(lines, "page_id").groupBy("host", "copy", "own_path")
             .agg(F.sort_array(F.collect_list(F.struct("position", "path", "lines"))).alias("near")))
    near = (sites.where("open").join(found, ["host", "copy"])
            .select("page_id", "own_path", "near").dropDuplicates(["page_id"]))

    @F.pandas_udf("string")
    def text(htmls: pd.Series, paths: pd.Series, nears: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, p, [(n["path"], n["lines"]) for n in (near if near is not None else ())])
                          for h, p, near in zip(htmls, paths, nears)], dtype=object)

    return pages.select("page_id", "url", "html").join(near, "page_id", "left").select(
        "page_id", "url", text(F.col("html"), F.coalesce("own_path", path), F.col("near")).alias("text"))


def page_texts(spark, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
