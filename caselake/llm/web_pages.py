"""Main text of web pages, without the template of their site.

Element subtrees outside a page's article are hashed and counted per host in Spark. Those that
recur on many different pages of the host belong to the site's template and are deleted, also
beside the article in the main part of the page, along with elements that say what they are
(navigation, forms, adverts, comments and the like). The article itself is exempt: copies of an
article, or a sentence that many articles share, also recur, but are text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from caselake.llm.tables import saved, small_side

#: Share of a host's different pages, and their least number, on which a subtree has to recur to
#: count as template. Sections of a site may have templates of their own.
TEMPLATE_SHARE = 0.3
TEMPLATE_PAGES = 3

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*>", re.DOTALL
)
_HINTS = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)", re.IGNORECASE)
_NOT_SHOWN = re.compile(r"(?<![\w-])style\s*=\s*(?:\"[^\"]*?|'[^']*?|[^\s\"']*?)display\s*:\s*none", re.IGNORECASE)
#: Elements that do not end a block of text, those that hold no text themselves in the second line.
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
    "audio button canvas embed iframe img input link meta noscript object picture script select source style svg template textarea track video".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is text up to their end tag, whatever it looks like.
RAW = set("script style textarea title noembed noframes iframe xmp".split())
#: Elements that never belong to the text.
NOT_TEXT = RAW | set("aside audio button canvas datalist dialog footer head menu nav noscript object select svg template video".split())
#: How far inside the page's own text an element is. Only articles are safe from template removal.
PLACES = {"main": 1, "article": 2}
#: Words in class, id or role that name something other than the text.
NOT_TEXT_HINTS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer menu nav navbar navigation newsletter notice "
    "popup promo promoted related respond search share sharing sidebar social sponsor sponsored subscribe".split()
)
#: Words that say nothing more about an element named by one of these hints, as in "comments-area".
FURNITURE = set("area articles bar block body box button buttons container feed form icons inner item items links list news posts section stories widget widgets wrap wrapper".split())
#: Start tags that end an open element of the same group, whose end tag may be left out.
_SIBLINGS = {t: set(g.split()) for g in ("li", "dt dd", "tr", "td th", "option") for t in g.split()}


@dataclass
class Page:
    """Pieces of text as (position, text, place), where text None ends a block and places are those
    of ``PLACES`` or 0, and the source ranges of the elements outside the article."""

    pieces: list[tuple[int, str | None, int]] = field(default_factory=list)
    elements: list[tuple[int, int]] = field(default_factory=list)

    def needs_template(self) -> bool:
        """Whether the site's template can change the text: some of it is not in an article."""
        places = {place for _, text, place in self.pieces if text and text.strip()}
        return 1 in places or places == {0}


def _is_hidden(attributes: str) -> bool:
    """Whether the element has the attribute ``hidden`` or a style that does not show it."""
    lowered = attributes.lower()
    return "hidden" in lowered and bool(_HIDDEN.search(_QUOTED.sub("", attributes))) or "display" in lowered and bool(_NOT_SHOWN.search(attributes))


def _hinted(attributes: str, place: int) -> tuple[bool, bool]:
    """Whether a word of a class, id or role names something other than the text, and whether a
    whole class or role does: "no-sidebar" has such a word, "sidebar" and "sidebar-box" are such names."""
    some = whole = False
    for m in _HINTS.finditer(attributes):
        for name in (m[2] or m[3] or m[4] or "").lower().split():
            words = set(re.split(r"[^a-z]+", name)) - {""}
            if words & NOT_TEXT_HINTS or "header" in words and not place:
                some = True
                whole = whole or m[1].lower() != "id" and words <= NOT_TEXT_HINTS | FURNITURE | {"header"}
    return some, whole


def read_page(source: str, wrappers: frozenset[int] = frozenset()) -> Page:
    """One pass over the tags, tolerating those that are missing or misplaced.

    Names never hide the elements that start at ``wrappers``. If names hide the page's article by
    an element around it, the page is read again with that element as a wrapper.
    """
    page, at = Page(), 0
    # tag, start, counts as text, place, elements around it that only their names hide
    stack: list[tuple[str, int, bool, int, tuple[int, ...]]] = []
    open_tags: Counter[str] = Counter()
    text, place, hiding = True, 0, ()
    around_main: set[int] = set()
    named: set[int] = set()
    hidden_articles: Counter[tuple[int, tuple[int, ...]]] = Counter()

    def add(start: int, end: int) -> None:
        if text and not hiding:
            page.pieces.append((start, source[start:end], place))
        elif text and place == PLACES["article"]:
            article = next(x[1] for x in stack if x[0] == "article")
            hidden_articles[article, hiding] += len(source[start:end].strip())

    def close(depth: int, end: int) -> None:
        nonlocal text, place, hiding
        while len(stack) > depth:
            tag, start, *_ = stack.pop()
            open_tags[tag] -= 1
            inside = stack[-1][3] if stack else 0
            if tag not in INLINE and tag not in PLACES and inside < PLACES["article"]:
                page.elements.append((start, end))
        text, place, hiding = stack[-1][2:] if stack else (True, 0, ())

    while m := _TAG.search(source, at):
        if m.start() > at:
            add(at, m.start())
        start, at = m.span()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag not in INLINE:
            page.pieces.append((start, None, place))
        if m[1]:
            if open_tags[tag]:
                depth = max(i for i, x in enumerate(stack) if x[0] == tag)
                close(depth, at)
            continue
        if tag not in INLINE and tag not in VOID:
            ends = _SIBLINGS.get(tag, {"p"})
            depth = len(stack) - 1
            while depth >= 0 and stack[depth][0] in INLINE:
                depth -= 1
            if depth >= 0 and (stack[depth][0] in ends or stack[depth][0] == "p"):
                close(depth, start)
        if tag in VOID or m[3].endswith("/") and tag not in RAW:
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.IGNORECASE).search(source, at)
            at = end.start() if end else len(source)
        text = text and tag not in NOT_TEXT and (tag != "header" or place > 0)
        place = max(place, PLACES.get(tag, 0))
        if text and tag == "form" and start not in wrappers:
            if place == PLACES["article"]:
                text = False
            else:  # some sites have the whole page in a form, its article included
                hiding += (start,)
        if text and m[3] and tag not in ("html", "body"):
            text = not _is_hidden(m[3])
            some, whole = _hinted(m[3], place) if tag != "main" and start not in wrappers else (False, False)
            if place == PLACES["article"]:
                text = text and not whole
            elif whole or some and not place:
                hiding += (start,)
                if whole:
                    named.add(start)
        if text and tag == "main":
            around_main.update(hiding)
        stack.append((tag, start, text, place, hiding))
        open_tags[tag] += 1
    if at < len(source):
        add(at, len(source))
    close(0, len(source))
    if around_main:
        return read_page(source, wrappers | around_main)
    sizes = Counter()
    for _, piece, where in page.pieces:
        sizes[where] += len((piece or "").strip())
    if hidden_articles and not sizes[PLACES["article"]]:
        # Comments and teasers may be articles too, but are shorter than the text of the page.
        (_, around), size = hidden_articles.most_common(1)[0]
        if size > (sizes.total() if named.intersection(around) else 0):
            return read_page(source, wrappers.union(around))
    return page


def subtree_hashes(source: str, page: Page) -> list[int]:
    """The hash of every element outside the article, in the order of ``page.elements``."""
    return [xxhash.xxh3_64_intdigest(source[a:b]) - (1 << 63) for a, b in page.elements]


def main_text(source: str, template: set[int], page: Page | None = None) -> str:
    """The text blocks, one a line, without subtrees whose hash is in ``template``."""
    page = page or read_page(source)
    ranges = []
    if template and page.needs_template():
        ranges = sorted(r for h, r in zip(subtree_hashes(source, page), page.elements) if h in template)

    def without_template() -> Iterator[tuple[str | None, int]]:
        removed, upcoming = 0, iter(ranges)
        following = next(upcoming, None)
        for at, text, place in page.pieces:
            while following and following[0] <= at:
                removed, following = max(removed, following[1]), next(upcoming, None)
            if text is None or at >= removed or place == PLACES["article"]:
                yield text, place

    pieces = list(without_template())
    has_main = any(place and text and text.strip() for text, place in pieces)
    kept = [text for text, place in pieces if text is None or bool(place) == has_main]

    blocks, block = [], []
    for text in [*kept, None]:
        if text is not None:
            block.append(unescape(text))
        elif block:
            blocks.append(" ".join("".join(block).split()))
            block = []
    return "\n".join(filter(None, blocks))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``main_text``; all rows and columns stay.

    Null and empty pages have an empty text. A page with an empty article gives its whole text. Pages without a host form a site of their own.
    Pages with the same text count once when a site's template is looked for, whatever else differs.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    html = F.coalesce(F.col(html_col), F.lit(""))
    keyed = pages.select(F.struct("*").alias("row"), host.alias("host"), F.xxhash64(html).alias("page"), html.alias("html"))

    @F.pandas_udf("body long, needs_template boolean, subtrees array<long>")
    def read(sources: pd.Series) -> pd.DataFrame:
        found = []
        for source in sources:
            page = read_page(source)
            body = xxhash.xxh3_64_intdigest(main_text(source, set(), page)) - (1 << 63)
            found.append((body, page.needs_template(), subtree_hashes(source, page)))
        return pd.DataFrame(found, columns=["body", "needs_template", "subtrees"])

    found = saved(keyed.select("host", "page", read("html").alias("read")).select("host", "page", "read.*"), "subtrees")
    subtrees = lambda rows, key: rows.select("host", key, F.explode("subtrees").alias("subtree")).distinct()
    sites = saved(found.select("host", "body").distinct().groupBy("host").agg(F.count("*").alias("bodies")), "sites")
    counted = subtrees(found, "body").groupBy("host", "subtree").agg(F.count("*").alias("uses")).where(F.col("uses") >= TEMPLATE_PAGES)
    template = counted.join(small_side(sites), "host").where(F.col("uses") >= TEMPLATE_SHARE * F.col("bodies"))
    template = saved(template.select("host", "subtree"), "site-templates")
    of_page = subtrees(found.where("needs_template"), "page").join(small_side(template), ["host", "subtree"])
    of_page = saved(of_page.groupBy("host", "page").agg(F.collect_list("subtree").alias("template")), "page-templates")

    # Only pages with text outside their article need the template; the others stay where they are.
    @F.pandas_udf("string")
    def own_text(sources: pd.Series) -> pd.Series:
        read = ((s, read_page(s)) for s in sources)
        return pd.Series([None if page.needs_template() else main_text(s, set(), page) for s, page in read], dtype=object)

    @F.pandas_udf("boolean")
    def needs_template(sources: pd.Series) -> pd.Series:
        return pd.Series([read_page(s).needs_template() for s in sources], dtype=bool)

    @F.pandas_udf("string")
    def text(sources: pd.Series, templates: pd.Series) -> pd.Series:
        known = (set() if t is None else set(t) for t in templates)
        return pd.Series([main_text(s, t) for s, t in zip(sources, known)], dtype=object)

    # Not deterministic, so that the filter on the text does not compute it a second time.
    whole = keyed.select("row", own_text.asNondeterministic()("html").alias("main_text")).where(F.col("main_text").isNotNull())
    joined = keyed.where(needs_template("html")).drop("html").join(of_page, ["host", "page"], "left")
    joined = joined.select("row", text(F.coalesce(F.col(f"row.{html_col}"), F.lit("")), "template").alias("main_text"))
    return whole.unionByName(joined).select("row.*", "main_text")
