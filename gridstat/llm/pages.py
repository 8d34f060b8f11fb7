"""The main text of web pages.

The markup is read first: what stands in menus, footers, adverts, forms and
the like is dropped, and what an article element holds is the page's text. On
a page without such an element, lines that the page shares with its nearest
neighbour by URL on the same host, in the same order, are the site's own and
are deleted; the lines left are its text. Copies of the page are no neighbours,
as they share its text too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^'">])*+)(>|\Z|(?=["']))""", re.DOTALL)
#: For what follows an attribute that is never closed: a tag ends at the next bracket, quoted or not.
PLAIN_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*+)([^>]*+)(>)""", re.DOTALL)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre
    section summary table tbody tfoot thead tr ul""".split())
RAW = frozenset("script style textarea title noscript noframes iframe xmp template".split())
DROPPED = frozenset("head nav footer aside form button select svg math canvas audio video object menu dialog".split())
#: Pages are copies if less than this part of their characters stands in lines of only one of them.
COPIES_DIFFER = 0.05
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ENDED_BY_NEXT = frozenset("p li dt dd option".split())
DROPPED_NAMES = frozenset("""ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs
    comment comments consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter
    notice notices popup promo promotion related respond share sharing sidebar signup social sponsor sponsored subscribe
    toolbar complementary search""".split())


def _is_dropped(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in DROPPED or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    names = (x for m in NAMED.finditer(attributes) for x in re.split(r"[^a-z]+", m[1].lower()))
    return any(x in DROPPED_NAMES for x in names) or bool(HIDDEN.search(attributes))


def blocks(html: str) -> tuple[list[str], bool]:
    """The lines of a page's blocks without boilerplate, and whether they stem from an article element."""
    inside: list[str] = []
    outside: list[str] = []
    line: list[str] = []
    at, articles, seen, skipped, depth = 0, 0, False, "", 0

    def end_line() -> None:
        if line:
            text = " ".join(unescape("".join(line)).split())
            if text:
                (inside if articles else outside).append(text)
            line.clear()

    position, size, tags, last_end = 0, len(html), TAG, html.rfind(">")
    while position < size:
        m = tags.search(html, position) if position <= last_end or html.find("<!--", position) >= 0 else None
        if m and m[2] and not m[4]:
            # This tag has no end; to look for each next one's as far would take forever.
            tags = PLAIN_TAG
            m = tags.search(html, m.start()) if m.start() <= last_end else None
        if not skipped:
            line.append(html[at:m.start() if m else size])
        if not m:
            break
        at = position = m.end()
        if m[2] is None:
            continue
        closing, tag, attributes = m[1] == "/", m[2].lower(), m[3]
        if tag in RAW and not closing:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, position)
            at = position = end.end() if end else size
            continue
        if skipped:
            if tag == skipped:
                depth += -1 if closing else 1
            if depth == 0 or skipped in ENDED_BY_NEXT and tag in BLOCKS:
                skipped = ""
                if closing or tag not in ENDED_BY_NEXT:
                    continue
            else:
                continue
        if tag in BLOCKS:
            end_line()
        elif tag in ("br", "td", "th"):
            line.append(" ")
        if tag in ("article", "main"):
            articles = max(0, articles - 1) if closing else articles + 1
            seen = True
        elif not closing and tag not in EMPTY and _is_dropped(tag, attributes, articles > 0):
            end_line()
            skipped, depth = tag, 1
    end_line()
    return (inside, True) if seen else (outside, False)


def own_lines(lines: list[str], neighbour: list[str]) -> list[str]:
    """``lines`` without their longest common subsequence with a neighbouring page.

    Each line's row of the table of lengths is one number, with a bit for every
    line of the neighbour that is 0 where the length grows, so a row takes a few
    operations however often lines repeat.
    """
    places: dict[str, int] = defaultdict(int)
    for j, line in enumerate(neighbour):
        places[line] |= 1 << j
    every = (1 << len(neighbour)) - 1
    row, rows = every, []
    for line in lines:
        at = places.get(line, 0)
        row = (row + (row & at) | row & ~at) & every
        rows.append(row)
    own, j = [], len(neighbour) - 1
    for i in range(len(lines) - 1, -1, -1):
        # Lines of the neighbour that add nothing to the length come after the last shared one.
        while j >= 0 and lines[i] != neighbour[j] and rows[i] >> j & 1:
            j -= 1
        if j >= 0 and lines[i] == neighbour[j]:
            j -= 1
        else:
            own.append(lines[i])
    return own[::-1]


def are_copies(lines: list[str], others: list[str]) -> bool:
    """Whether two pages have the same lines, up to small things such as a date or a counter."""
    if lines == others:
        return True
    size = sum(map(len, lines)) + sum(map(len, others))
    if abs(sum(map(len, lines)) - sum(map(len, others))) >= COPIES_DIFFER * size:
        return False
    return sum(map(len, own_lines(lines, others) + own_lines(others, lines))) < COPIES_DIFFER * size


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url`` and ``text`` of every page row: its blocks in order, one a line.

    White space within a block becomes one space and character references are
    decoded. NULL or empty markup, and a page of boilerplate only, give an empty
    text. Pages are dealt out in URL order, so a large host spreads over many
    tasks; a page's neighbour is, of the next ones before and after it in its task
    that are no copies of it, the one with the longer common path. A page without
    any, or with a NULL URL, keeps all lines.
    """
    key_type = pages.schema[key].dataType.simpleString()
    address = F.regexp_extract(F.coalesce(F.col(f"`{url}`"), F.lit("")), r"^[A-Za-z]+://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(F.col(f"`{url}`"), F.lit("")), r"^[A-Za-z]+://([^/?#]*)([^?#]*)", 2)
    ordered = (pages.select(F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").alias("url"), address.alias("host"),
                            path.alias("path"), F.col(f"`{html}`").alias("html"))
               .repartitionByRange("host", "path", F.xxhash64("key")).sortWithinPartitions("host", "path", "key"))

    def text(page, neighbours) -> str:
        _, _, host, path, (lines, settled) = page
        near = [] if settled else [n for n in neighbours if n and host and n[2] == host and not are_copies(lines, n[4][0])]
        if not near:
            return "\n".join(lines)
        nearest = max(near, key=lambda n: len(commonprefix([path, n[3]])))
        return "\n".join(own_lines(lines, nearest[4][0]))

    def extract(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Copies in a row wait for the next other page.
        before, copies = None, []
        for part in parts:
            done = []
            for k, u, host, path, markup in part.itertuples(index=False, name=None):
                page = (k, u, host, path, blocks(markup or ""))
                first = copies[0] if copies else None
                if first and host and first[2] == host and not (first[4][1] or page[4][1]) and are_copies(first[4][0], page[4][0]):
                    copies.append((*page[:4], first[4]) if first[4] == page[4] else page)
                    continue
                done += [(c[0], c[1], text(c, (before, page))) for c in copies]
                before, copies = copies[-1] if copies else None, [page]
            yield pd.DataFrame(done, columns=["key", "url", "text"])
        yield pd.DataFrame([(c[0], c[1], text(c, (before, None))) for c in copies], columns=["key", "url", "text"])

    return ordered.mapInPandas(extract, f"key {key_type}, url string, text string").select(
        F.col("key").alias(key), F.col("url").alias(url), "text")
