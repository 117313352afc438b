"""The main text of web pages, found by the template that a site's pages share.

Pages of one host are compared with each other, each distinct article once. A
token is an element or a text with its place among the elements around it.
Tokens with the same number of occurrences on every page form an equivalence
class. The class that most pages have once, in one order, is their frame; it
cuts the pages into slots, and in each slot the next classes are found in the
same way. Text of these classes belongs to the template, all other text fills
slots. Slots of links, such as lists of other articles, and slots with names that
say so, stand around an article. It reaches from the first slot of its own to the
last, with all that stands between them.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most pages that are compared with each other.
GROUP = 200
#: Fewest distinct articles that show a template.
SUPPORT = 3

#: Attributes up to the end of a tag. A quote opens a value right behind "=" only.
_REST = r"(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|select|title|object|canvas)\b{_REST}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({_REST})>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"([\w-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: An element of the same kind ends these, even without an end tag.
ENDS_ITSELF = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th", "option": "option"}
#: Elements, and words in roles, classes and ids, of what stands around an article.
AROUND = set("nav header footer aside form button dialog menu head".split())
AROUND_WORDS = set(
    "ad ads advert adverts advertisement alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus footer"
    " header login masthead menu modal nav navbar navigation newsletter notice overlay pager pagination popup promo promotion recommended related replies reply search share"
    " sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_WORDS = {"article", "post", "entry", "content", "story", "main"}
#: Words that add nothing to a name: "site-footer" is a footer, but "share-prices" are no buttons for sharing.
PLAIN_WORDS = ARTICLE_WORDS | set(
    "area articles bar block body bottom box button buttons column container entries form global group holder inner item items left links list local outer page panel posts primary"
    " right secondary section site stories text title top widgets wrap wrapper".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class Page:
    """The blocks of a page: for each its place, whether it stands around the article, and
    its text. ``links`` has the numbers of those that are links as a whole."""

    def __init__(self, html: str | None):
        self.found: list[tuple[str, tuple[int, ...], str]] = []  # place, surroundings that hold it, text
        self.tokens: list[str | tuple[str, str]] = []  # elements by place, and texts with theirs
        self.forms: dict[int, int] = {}  # characters in each form
        self.stack: list[tuple[str, str, tuple[int, ...]]] = [("", "", ())]  # tag, place, surroundings
        self.text: list[str] = []
        self.links: set[int] = set()
        self.in_link, self.outside = False, False  # and whether the block has text outside of links
        at, html = 0, html or ""
        for m in _MARKUP.finditer(html):
            self._add(html[at : m.start()])
            at = m.end()
            if m[3]:
                self._tag(m[3].lower(), bool(m[2]), m[4])
        self._add(html[at:])
        self._end_block()
        # A form with most of the text is a wrapper of the page, not a part to fill in.
        whole = sum(len(text) for _, _, text in self.found)
        wrappers = {i for i, n in self.forms.items() if 2 * n > whole}
        self.blocks = [(place, not wrappers.issuperset(around), text) for place, around, text in self.found]

    def _add(self, text: str) -> None:
        self.text.append(text)
        self.outside = self.outside or not self.in_link and not text.isspace() and text != ""

    def _end_block(self) -> None:
        text = " ".join(unescape("".join(self.text)).split())
        if text:
            _, place, around = self.stack[-1]
            if not self.outside:
                self.links.add(len(self.found))
            self.found.append((place, around, text))
            self.tokens.append((place, text))
            for i in self.forms.keys() & set(around) if self.forms else ():
                self.forms[i] += len(text)
        self.text, self.outside = [], False

    def _close(self, tags: set[str], stop: set[str] = frozenset()) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] in tags:
                del self.stack[i:]
                break
            if self.stack[i][0] in stop:
                break

    def _tag(self, tag: str, ends: bool, attributes: str) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag == "a":
            self.in_link = not ends
        if tag in INLINE or tag in VOID and tag != "hr":
            return
        self._end_block()
        if ends or tag == "hr":
            self._close({tag})
            return
        if tag in ENDS_ITSELF:
            self._close(set(ENDS_ITSELF[tag].split()), {"ul", "ol", "dl", "table", "div", "article", "section", "blockquote"})
        found = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
        names = [[w.lower() for w in _NAME.findall(name)] for k in ("class", "id", "role") for name in found.get(k, "").split()]
        inside = any(t in ("article", "main") for t, _, _ in self.stack)
        anchor = tag in HEADINGS or tag == "section" and inside  # named after what it says
        about = [] if anchor else [n for n in names if not AROUND_WORDS.isdisjoint(n) and (AROUND_WORDS | PLAIN_WORDS).issuperset(n)]
        article = any(len(n) == 1 and n[0] in ARTICLE_WORDS for n in names)
        if inside or article:
            about = [n for n in about if n != ["header"]]  # an article's own heading
        by_name = about and tag not in ("html", "body", "main") and not (tag == "article" and article)
        by_tag = tag in AROUND and not (tag == "header" and (inside or article))
        hidden = "hidden" in found or found.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", found.get("style", ""))
        _, place, around = self.stack[-1]
        place = f"{place}/{'.'.join([tag, *(w for n in names for w in n)])}"
        if by_name or by_tag or hidden:
            around = (*around, len(self.tokens))
            if tag == "form" and not by_name and not hidden:
                self.forms[len(self.tokens)] = 0
        self.tokens.append(place)
        self.stack.append((tag, place, around))


def distinct_articles(pages: list[Page]) -> list[Page]:
    """One page of each group of pages that share at least half of their text outside the surroundings."""
    kept, known = [], defaultdict(list)
    for page in pages:
        texts = {text for _, around, text in page.blocks if not around}
        size, longest = sum(map(len, texts)), sorted(texts, key=len)[-3:]
        near = {id(other): (other, n) for text in longest for other, n in known[text]}
        if texts and not any(2 * sum(map(len, texts & other)) >= max(size, n) for other, n in near.values()):
            kept.append(page)
            for text in longest:
                known[text].append((texts, size))
    return kept


def template(pages: list[list]) -> set:
    """The tokens of all classes, nested by the slots they stand in. Each page is a list of tokens."""
    found, slots = set(), [pages]
    while slots:
        parts = slots.pop()
        where: dict = defaultdict(list)
        for i, part in enumerate(parts):
            for token, n in Counter(part).items():
                where[token].append((i, n))
        classes = defaultdict(list)
        for token, vector in where.items():
            if len(vector) >= max(SUPPORT, len(parts) / 10) and all(n == 1 for _, n in vector):
                classes[tuple(i for i, _ in vector)].append(token)
        if not classes:
            continue
        having = max(classes, key=lambda v: (len(v), len(classes[v])))
        members = set(classes[having])
        orders = [[t for t in parts[i] if t in members] for i in having]
        frame = {ts[0] for ts in zip(*orders, strict=True) if len(set(ts)) == 1} or {orders[0][0]}  # without those that change places
        found |= frame
        gaps: list[list] = [[] for _ in range(len(frame) + 1)]
        for i in having:
            cuts = [-1, *(at for at, t in enumerate(parts[i]) if t in frame), len(parts[i])]
            for gap, low, high in zip(gaps, cuts, cuts[1:]):
                if high - low > 1:
                    gap.append(parts[i][low + 1 : high])
        others = set(range(len(parts))).difference(having)
        slots += [g for g in [*gaps, [parts[i] for i in sorted(others)]] if len(g) >= SUPPORT]
    return found


def extract(htmls: list[str | None]) -> list[str]:
    """The main text of each page; the pages should be of one host."""
    pages = [Page(h) for h in htmls]
    distinct = distinct_articles(pages)
    fixed = template([p.tokens for p in distinct]) if len(distinct) >= SUPPORT else set()
    out = []
    for page in pages:
        blocks = [(place, text, i in page.links) for i, (place, around, text) in enumerate(page.blocks) if not around]
        # All in an article element is the article's own, and a heading belongs to what follows it.
        whole = lambda place: re.search(r"/(article|main)\b", place)
        slots = [i for i, b in enumerate(blocks) if b[:2] not in fixed or whole(b[0])]
        heading = lambda place: re.search(r"/h[1-6]\b[^/]*$", place)
        own = [i for i in slots if not blocks[i][2] or whole(blocks[i][0]) or heading(blocks[i][0])] or slots or range(len(blocks))
        first, last = (own[0], own[-1]) if own else (0, -1)
        while first > 0 and heading(blocks[first - 1][0]):
            first -= 1
        out.append("\n\n".join(text for _, text, _ in blocks[first : last + 1]))
    return out


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of each row of ``pages`` (page_id, url, html).

    Blocks are in page order with an empty line between them; white space in a
    block is one blank, and character references are decoded. A null or empty
    page, or one without main text, gives an empty text. Pages without a host
    are compared with each other; repeated rows are returned each on its own.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    counts = rows.groupBy("host").count()
    total = rows.count()
    # Large hosts are dealt out. At most 2^20 hosts can have more than that share of all pages.
    large = counts.where(F.col("count") > max(GROUP, total >> 20)).select("host", F.ceil(F.col("count") / GROUP).alias("parts"))
    part = F.coalesce(F.pmod(F.xxhash64("page_id", "url"), F.col("parts")), F.lit(0)).alias("part")
    dealt = rows.join(F.broadcast(large), "host", "left").select("host", part, "page_id", "url", "html")
    dealt = dealt.repartition("host", "part").sortWithinPartitions("host", "part")

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, waiting = None, []

        def done() -> pa.RecordBatch:
            ids, urls, htmls = zip(*waiting)
            return pa.RecordBatch.from_pydict({"page_id": pa.array(ids, pa.int64()), "url": pa.array(urls, pa.string()), "text": pa.array(extract(list(htmls)), pa.string())})

        for batch in batches:
            for low in range(0, batch.num_rows, GROUP):
                for host, part, *page in zip(*(c.to_pylist() for c in batch.slice(low, GROUP).columns), strict=True):
                    if waiting and (key != (host, part) or len(waiting) >= 2 * GROUP):
                        yield done()
                        waiting = []
                    key = host, part
                    waiting.append(page)
        if waiting:
            yield done()

    return dealt.withColumn("page_id", F.col("page_id").cast("long")).mapInArrow(texts, "page_id long, url string, text string")
