"""Main text of web pages: markup rules plus differencing against the nearest page.

A page becomes lines of text, one per block element. Markup that names its purpose
(menus, footers, adverts, forms, comments) is left out. What is left is compared
with the page of the same host whose URL path is nearest: the longest common
subsequence of the two pages' lines is the site's template, and is deleted. Pages with
the same lines count as one place among the URLs, so a page is not compared with its copy.
Paragraphs and headings inside a declared article stay even if the neighbour has
them, since sites carry copies of articles and articles quote each other.
"""

from __future__ import annotations

import hashlib
import os.path
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.llm.lines import longest_increasing
from ratekit.llm.neighbours import with_neighbours
from ratekit.operators.storage import stored

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th figcaption caption".split())
LEFT_OUT = frozenset(
    "head script style noscript template svg canvas iframe object nav footer aside form button select textarea menu "
    "dialog".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that may stand in a head; any other one ends it.
IN_HEAD = frozenset("head base basefont bgsound link meta noframes noscript script style template title".split())
# Start tags that end an open paragraph.
ENDS_P = frozenset(
    "address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
# Elements whose end tags may be missing, by the start tags that end them.
ENDED_BY = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr", "caption", "colgroup"},
    **dict.fromkeys(("tbody", "thead", "tfoot"), {"td", "th", "tr", "caption", "colgroup", "tbody", "thead", "tfoot"}),
}
# Tags inside these elements end nothing outside them.
CLOSED_OFF = frozenset("table td th caption object template select".split())
CLOSED_OFF_FOR = {"p": CLOSED_OFF | {"button"}, "li": CLOSED_OFF | {"ul", "ol"}} | dict.fromkeys(
    ("table", "caption", "colgroup", "tbody", "thead", "tfoot", "tr", "td", "th"), frozenset(("table", "template"))
)
# First words of class names, ids and roles of page parts that are not the article.
PURPOSES = re.compile(
    r"^(ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|nav|navbar|navigation|menu|breadcrumbs?|footer|header|"
    r"masthead|cookies?|consent|gdpr|notices?|alert|popup|modal|newsletter|subscribe|subscription|share|sharing|social|"
    r"related|recommended|comments?|disqus\w*|respond|replies|contentinfo|complementary|search)([-_].*)?$",
    re.IGNORECASE,
)
# A neighbour that has this share of a page's text is a copy of it and shows no template.
COPY_SHARE = 0.9


def _is_block(tag: str) -> bool:
    return tag not in INLINE


def _ends_item_search(tag: str) -> bool:
    """Whether an open ``tag`` keeps a new list item from ending the one around it."""
    return tag not in INLINE and tag not in ("address", "div", "p")


class _Lines(HTMLParser):
    """Collects (text, in article, prose) for each block of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool, bool]] = []
        self.text: list[str] = []
        self.article = 0
        self.prose = False
        self.open: list[str] = []  # open elements, the innermost last
        self.times: defaultdict[str, int] = defaultdict(int)  # how often each is in ``open``
        self.skipped = -1  # place in ``open`` of the element being left out

    def flush(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            self.lines.append((line, self.article > 0, self.prose))
        self.text = []

    def close_from(self, place: int) -> None:
        """End the open elements from ``place`` on."""
        while len(self.open) > place:
            self.times[self.open.pop()] -= 1
        if place <= self.skipped:
            self.skipped = -1

    def open_element(self, tag: str) -> None:
        if tag not in VOID:
            self.open.append(tag)
            self.times[tag] += 1

    def innermost(self, tags: Collection[str], stops: Callable[[str], bool]) -> int:
        """Place of the innermost open element among ``tags``, -1 if there is none before one that ``stops``."""
        for tag in tags:
            if self.times[tag]:
                break
        else:
            return -1
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place] in tags:
                return place
            if stops(self.open[place]):
                break
        return -1

    def close_implied(self, tag: str) -> None:
        """End the elements that the start tag ``tag`` ends by HTML's rules."""
        if tag in ENDED_BY:
            stops = CLOSED_OFF_FOR[tag].__contains__ if tag in CLOSED_OFF_FOR and tag != "li" else _ends_item_search
            while (place := self.innermost(ENDED_BY[tag], stops)) >= 0:
                self.close_from(place)
        if tag in ENDS_P and (place := self.innermost(("p",), CLOSED_OFF_FOR["p"].__contains__)) >= 0:
            self.close_from(place)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.times["head"] and (tag == "body" or (self.open[-1] == "head" and tag not in IN_HEAD)):
            self.close_from(self.open.index("head"))
        if tag in ENDS_P or tag in ENDED_BY:
            self.close_implied(tag)
        names = [n for k, v in attrs if k in ("class", "id", "role") and v for n in v.split()]
        named = tag not in ("html", "body", "main") and any(map(PURPOSES.match, names))
        if self.skipped >= 0:
            if tag not in ("article", "main") or named or self.article:
                self.open_element(tag)
                return
            self.close_from(self.skipped)  # a declared article ends an unclosed menu or header
        if tag not in INLINE:
            self.flush()
            self.prose = tag in PROSE or (self.prose and tag == "br")
        if tag not in VOID and (named or tag in LEFT_OUT or (tag == "header" and not self.article)):
            self.flush()
            self.skipped = len(self.open)
        elif tag in ("article", "main"):
            self.article += 1
        self.open_element(tag)

    def handle_endtag(self, tag: str) -> None:
        skipped = self.skipped
        if tag in ("html", "body"):
            place = -1
        elif self.open and self.open[-1] == tag:
            place = len(self.open) - 1
        else:
            stops = _is_block if tag in INLINE else CLOSED_OFF_FOR.get(tag, CLOSED_OFF).__contains__
            place = self.innermost((tag,), stops)
        if place < 0 <= skipped and tag in INLINE and self.open[skipped] == tag:
            place = skipped  # blocks left open inside it do not keep it open
        if place >= 0:
            self.close_from(place)
        if skipped >= 0 and not 0 <= place < skipped:
            return
        if tag not in INLINE:
            self.flush()
            self.prose = False
        if tag in ("article", "main"):
            self.article = max(0, self.article - 1)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1] == "head" and data.strip():
            self.close_from(len(self.open) - 1)
        if self.skipped < 0:
            self.text.append(data)


def page_lines(html: str | None) -> list[tuple[str, bool]]:
    """(line, protected) for each block that may belong to the main text.

    If the page declares an article with text, only its blocks count.
    """
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    declared = any(article for _, article, _ in parser.lines)
    return [(line, article and prose) for line, article, prose in parser.lines if article or not declared]


def _hashes(lines: list[tuple[str, bool]]) -> list[int]:
    return [int.from_bytes(hashlib.blake2b(l.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True) for l, _ in lines]


def shared_lines(own: list[int], other: list[int]) -> set[int]:
    """Positions of ``own`` in the longest common subsequence with ``other``."""
    places = defaultdict(list)
    for j, h in enumerate(other):
        places[h].append(j)
    pairs = [(i, j) for i, h in enumerate(own) for j in reversed(places.get(h, ()))]
    return {i for i, _ in longest_increasing(pairs)}


def without_template(lines: list[tuple[str, bool]], shared: list[list[int]]) -> str:
    """Main text of a page given the lines that each neighbour shares; the first that is no copy shows the template."""
    size = sum(len(line) for line, _ in lines)
    template = next((set(s) for s in shared if sum(len(lines[i][0]) for i in s) < COPY_SHARE * size), set())
    return " ".join(line for i, (line, protected) in enumerate(lines) if protected or i not in template)


def _shared_by_nearness(page: dict) -> list[list[int]]:
    """Lines shared with each neighbour on the same host, the one with the longest common path first."""
    beside = [n for n in (page["previous"], page["next"]) if n and n["host"] == page["host"] and n["outline"] != page["outline"]]
    common = lambda n: len(os.path.commonprefix([n["path"], page["path"]]))
    own = list(page["hashes"])
    return [sorted(shared_lines(own, list(n["hashes"]))) for n in sorted(beside, key=common, reverse=True)]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: (page_id, url, text).

    ``pages`` has page_id, url and html. A null or empty html gives an empty text.
    Pages without a URL form a host of their own. Rows that repeat page, URL and
    html are one page for the comparison and all returned. The lines' hashes are stored,
    so that each page is parsed twice: to find its neighbours and to take its text.
    """
    keyed = pages.select(
        "page_id", "url", "html", F.struct(F.coalesce("page_id", F.lit(-1)).alias("id"), F.xxhash64("url", "html").alias("version")).alias("page")
    ).select("page_id", "url", "html", F.xxhash64("page").alias("page"))
    url = F.coalesce("url", F.lit(""))
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://([^/?#]*))?([^?#]*)"

    def hash_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page", "host", "path"]].assign(hashes=[_hashes(page_lines(h)) for h in batch["html"]])

    hashed = keyed.select(
        "page", F.lower(F.regexp_extract(url, pattern, 1)).alias("host"), F.regexp_extract(url, pattern, 2).alias("path"), "html"
    ).mapInPandas(hash_lines, "page long, host string, path string, hashes array<long>")
    outlines = stored(hashed.withColumn("outline", F.xxhash64("host", "hashes")), "page-outlines")
    distinct = outlines.where(F.size("hashes") > 0).groupBy("outline").agg(F.min(F.struct("host", "path", "hashes")).alias("first"))
    columns = ["host", "path", "outline", "hashes"]
    placed = with_neighbours(distinct.select("outline", "first.*").select(*columns), columns[:3], columns)

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["outline"]].assign(shared=[_shared_by_nearness(r) for r in batch.to_dict("records")])

    beside = placed.mapInPandas(nearest, "outline long, shared array<array<int>>")
    # Repeated rows fall together where the last join needs them, so dropping them takes no shuffle of its own.
    shared = outlines.select("page", "outline").join(beside, "outline").select("page", "shared").dropDuplicates(["page"])

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [
                without_template(page_lines(html), [] if shared is None else list(shared))
                for html, shared in zip(batch["html"], batch["shared"])
            ]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts})

    return keyed.join(shared, "page", "left").select("page_id", "url", "html", "shared").mapInPandas(
        extract, "page_id long, url string, text string"
    )
