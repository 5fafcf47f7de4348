"""The main text of web pages, told by their elements and by the template that the pages of a site share.

Tokens of a page are its elements' starts and ends and its text blocks.  Tokens that stand on the same pages
of a host form a class; a class with markup is a piece of the host's template, and the pieces nest in each
other.  What a page has in the slots between them is its own text.  Menus, notices, adverts, forms and
comments that element and class names tell are left out too, and where a page marks its article, so is all
around it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwatch.llm.storage import written
from vitalwatch.llm.urlfilter import host_and_path

#: Different pages of a host from which on its template is deduced.
LEAST_PAGES = 5
#: Pages of a host that are read with one copy of its template; larger hosts are dealt out by page.
SLICE = 4_000

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|</?[a-z][^>]*>""",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
#: Elements that a new one of the same kind ends.
ENDS_SAME = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Block elements before which an open paragraph ends.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
ARTICLE = frozenset(("article", "main"))
#: Elements around the whole page, whose names say nothing about a part of it.
WHOLE_PAGE = frozenset(("html", "body"))
#: Elements that never hold article text, and names of those that don't whatever their element.
ASIDE = frozenset("nav footer aside form button select dialog menu head".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice notices alert menu nav navbar navigation breadcrumb breadcrumbs sidebar comment comments disqus respond replies footer related share sharing social newsletter subscribe popup modal pagination toolbar contentinfo complementary search"
    " ad-banner ad-container ad-slot ad-wrapper comment-list comment-respond comments-area cookie-banner cookie-bar cookie-consent cookie-notice nav-links nav-menu newsletter-signup"
    " page-footer post-navigation related-articles related-posts share-buttons site-footer site-navigation social-links social-share widget-area".split()
)
HEADER_NAMES = frozenset(("header", "masthead", "page-header", "site-header", "topbar"))

#: What a token is, in its last two bits.
TEXT, START, END = 0, 1, 3

#: Kind, element path, whether it is within an article, and text.
Block = tuple[int, str, bool, str]


class Element(NamedTuple):
    """An open element; ``aside`` and the like hold for what is directly in it."""

    name: str
    path: str
    article: bool
    aside: bool
    #: Whether it is an aside by elements within the article alone.
    inner: bool
    #: Whether it is, or is within, an inline aside.
    inline: bool
    #: The text before an inline aside, which goes on after it.
    held: list[str] | None


def names_in(attributes: str) -> set[str]:
    """The whole class names, id and role."""
    return {x for found in NAMED.findall(attributes) for value in found for x in value.lower().split()} if attributes else set()


def blocks(page: str) -> list[Block]:
    """The page's text blocks and the starts and ends of its elements, in order.

    Paths name elements with their classes, but for class names with digits, which often number pages.  Blocks within elements that never hold article text are left out.  Where such an element holds the only
    article, and that is longer than the text outside, it is judged by the elements within the article alone.
    """
    open_ = [Element("", "", False, False, False, False, None)]
    found: list[tuple[int, Element, str]] = []
    parts: list[str] = []

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        own = open_[-1]
        if text and not (own.aside and (own.inner or not own.article)):
            found.append((TEXT, own, text))

    def close(at: int) -> None:
        """End the open elements from number ``at`` on."""
        while len(open_) > at:
            if open_[-1].name not in INLINE:
                close_block()
            own = open_.pop()
            if own.held is not None:
                parts[:] = own.held
            if not own.aside:
                found.append((END, own, ""))

    at = 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        within = open_[-1]
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            if m[2]:
                i = len(open_) - 1
                while open_[i].inline and open_[i].name != name:
                    i -= 1
                if open_[i].inline:
                    close(i)
            elif name not in VOID and not m[4].endswith("/") and (within.inline or m[4] and names_in(m[4]) & ASIDE_NAMES):
                open_.append(Element(name, within.path, within.article, True, True, True, None if within.inline else parts.copy()))
                if not within.inline:
                    parts.clear()
            continue
        if m[2]:
            i = len(open_) - 1
            while i and open_[i].name != name:
                i -= 1
            if i:
                close(i)
            else:
                close_block()
            continue
        i = len(open_) - 1
        while open_[i].name in INLINE:
            i -= 1
        if open_[i].name in ENDS_SAME.get(name, ()) or name in ENDS_PARAGRAPH and open_[i].name == "p":
            close(i)
        else:
            close_block()
        if name in VOID or m[4].endswith("/"):
            continue
        within = open_[-1]
        names = set() if name in WHOLE_PAGE else names_in(m[4])
        aside = name in ASIDE or bool(names & ASIDE_NAMES) or not within.article and (name == "header" or bool(names & HEADER_NAMES))
        begins = name in ARTICLE and not within.article
        label = ".".join([name, *sorted(x for x in names if not any(map(str.isdigit, x)))])
        path = f"{within.path}/{label}" if len(open_) < 64 else within.path
        open_.append(Element(name, path, within.article or begins, within.aside or aside, not begins and (within.inner or aside), within.inline, None))
        if not open_[-1].aside:
            found.append((START, open_[-1], ""))
    parts.append(page[at:])
    close(1)
    close_block()
    texts = [(own, text) for kind, own, text in found if kind == TEXT]
    clear = [(own, text) for own, text in texts if not own.aside]
    if any(own.article for own, _ in clear) or 2 * sum(len(text) for _, text in clear) >= sum(len(text) for _, text in texts):
        found = [x for x in found if not x[1].aside]
    return [(kind, own.path, own.article, text) for kind, own, text in found]


def token(kind: int, path: str, text: str) -> int:
    return hashed(f"{path}\n{text}") & ~3 | kind if text else markup(path) | kind


def hashed(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


@lru_cache(100_000)
def markup(path: str) -> int:
    return hashed(path) & ~3


def token_orders(pages: DataFrame) -> DataFrame:
    """``(host, page, tokens, repeated)`` for each different page of a host: tokens that it has once, in order, and others."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"], batch["html"], strict=True):
                counts = Counter(token(kind, path, text) for kind, path, _, text in blocks(page))
                rows.append((host, hashed(page), [t for t, n in counts.items() if n == 1], [t for t, n in counts.items() if n > 1]))
            yield pd.DataFrame(rows, columns=["host", "page", "tokens", "repeated"])

    found = pages.where("host <> ''").mapInPandas(read, "host string, page long, tokens array<long>, repeated array<long>")
    return found.groupBy("host", "page").agg(F.first("tokens").alias("tokens"), F.first("repeated").alias("repeated"))


def classes(orders: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(host, class, tokens)``: tokens on the same pages of a host, at least half of all, with markup among them.

    The occurrence vector that names a class is kept as the combined hash of its pages.  That needs no list
    of pages, so tokens are counted in partial results however many pages a host has.
    """
    single = orders.select("host", "page", F.explode("tokens").alias("token"), F.lit(True).alias("once"))
    repeated = orders.select("host", "page", F.explode("repeated").alias("token"), F.lit(False).alias("once"))
    tokens = single.unionByName(repeated).groupBy("host", "token").agg(F.bit_xor("page").alias("class"), F.count("*").alias("pages"), F.min("once").alias("once"))
    often = tokens.where(F.col("once") & (F.col("pages") >= LEAST_PAGES)).join(sizes, "host").where("2 * pages >= all_pages")
    return often.groupBy("host", "class", "pages").agg(F.collect_list("token").alias("tokens")).where(F.exists("tokens", lambda t: t.bitwiseAND(F.lit(3)) != TEXT)).drop("pages")


def places(order: list[int], classes: dict[int, int]) -> Iterator[tuple[int, int, int, int, int]]:
    """``(class, token, rank, parent, slot)`` of a page's template tokens.

    ``rank`` counts the tokens of the class before it, ``parent`` is the class of the closest element around
    it that is of another class (0 if none), and ``slot`` counts the parent's tokens before it.
    """
    around, ranks = [], Counter()
    for t in order:
        if t not in classes:
            continue
        own = classes[t]
        if t & 3 == END:
            around.pop()
        parent = next((c for c in reversed(around) if c != own), 0)
        yield own, t, ranks[own], parent, ranks[parent]
        ranks[own] += 1
        if t & 3 == START:
            around.append(own)


def beside(rows: DataFrame, hosts: DataFrame, sizes: DataFrame, *by: str) -> DataFrame:
    """``rows`` with the columns of their host in ``hosts (host, ...)``, null if it has none.

    The rows of a large host are dealt out by the columns ``by``.  Only hosts of more than ``SLICE`` pages
    are broadcast, so there is at most one for each ``SLICE`` pages.
    """
    large = F.broadcast(sizes.where(F.col("all_pages") > SLICE).select("host", F.ceil(F.col("all_pages") / SLICE).cast("int").alias("slices")))
    slices = F.coalesce("slices", F.lit(1))
    hosts = hosts.join(large, "host", "left").withColumn("slice", F.explode(F.sequence(F.lit(0), slices - 1))).drop("slices")
    rows = rows.join(large, "host", "left").withColumn("slice", F.pmod(F.xxhash64(*by), slices).cast("int")).drop("slices")
    return rows.join(hosts, ["host", "slice"], "left").drop("slice")


def templates(orders: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(host, class, token, rank, parent, slot)``: the nested template of each host.

    Tokens whose place in their class or in the class around it changes from page to page are left out.
    """
    found = classes(orders, sizes).groupBy("host").agg(F.collect_list(F.struct("class", "tokens")).alias("classes"))
    found = found.select("host", F.flatten(F.transform("classes", lambda c: c["tokens"])).alias("known"), F.flatten(F.transform("classes", lambda c: F.array_repeat(c["class"], F.size(c["tokens"])))).alias("owners"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(host, *place) for host, order, known, owners in batch.itertuples(index=False) for place in places(order.tolist(), dict(zip(known.tolist(), owners.tolist(), strict=True)))]
            yield pd.DataFrame(rows, columns=["host", "class", "token", "rank", "parent", "slot"])

    rows = beside(orders.select("host", "page", "tokens"), found, sizes, "page").where("known is not null").select("host", "tokens", "known", "owners")
    seen = rows.mapInPandas(read, "host string, class long, token long, rank long, parent long, slot long")
    place = ("rank", "parent", "slot")
    steady = seen.groupBy("host", "class", "token").agg(*(F.min(c).alias(c) for c in place), *(F.max(c).alias(f"last_{c}") for c in place))
    return steady.where(" and ".join(f"{c} = last_{c}" for c in place)).select("host", "class", "token", *place)


def main_text(page: str, template: set[int]) -> str:
    """The blocks in the template's slots, one a line; of a page that marks an article, those within it.

    An article that is all template stays whole.
    """
    found = [(token(TEXT, path, text) in template, article, text) for kind, path, article, text in blocks(page) if kind == TEXT]
    own = [(fixed, text) for fixed, article, text in found if article]
    slots = [text for fixed, text in own if not fixed] or [text for _, text in own]
    return "\n".join(slots or [text for fixed, _, text in found if not fixed])


def extracted(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for each row of ``pages (page_id, url, html)``.

    Character references are decoded, white space within a block becomes one space, and blocks are joined
    by line breaks.  A null or empty page, or one without main text, gives an empty text; a page without a
    host, or of a host with fewer than five different pages, is judged by its own elements.  Repeated rows stay.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host_and_path(F.col("url"))[0].alias("host"))
    orders = written(token_orders(pages.select("host", "html")), "tokens")
    sizes = orders.groupBy("host").agg(F.count("*").alias("all_pages"))
    fixed = templates(orders, sizes).where(F.col("token").bitwiseAND(F.lit(3)) == TEXT)
    fixed = written(fixed.groupBy("host").agg(F.collect_list("token").alias("template")), "templates")

    @F.pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for page, template in batches:
            yield pd.Series([main_text(x, set() if t is None else set(t.tolist())) for x, t in zip(page, template, strict=True)], dtype=object)

    return beside(pages, fixed, sizes, "page_id", "url").select("page_id", "url", text("html", "template").alias("text"))
