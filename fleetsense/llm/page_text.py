"""Main text of web pages: parser events, text-to-tag ratios, smoothing and clustering.

A page is read as a stream of parser events.  Every block element starts a new line; a line's
ratio is its text length over the tags met since the previous line.  The ratios are smoothed
with a Gaussian, and the clusters of lines above a threshold mark the content region.  The region
is then completed from the element that encloses them all, so short paragraphs and lists between
long ones are kept.

The clusters also judge the elements inside.  One that lies outside the clusters and consists of links is
a menu, whatever its name.  A class name is only a hint: one that speaks of adverts or comments removes an
element unless most of the page's text and every article are in it; one such as "header" or "related", which may as well
belong to an article, does so only if the element lies outside the clusters too.  Scripts, forms, menus, sidebars and
footers that are named by their tags never become lines, nor do page headers; the header of an article holds its headline.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsense.llm.arrow_rows import map_rows

# Elements whose text is never content.
SKIPPED = frozenset(
    "script style noscript template head title nav header footer aside form button select textarea "
    "iframe object svg canvas menu dialog".split())
# Elements that may hold the whole article.
CONTAINERS = frozenset("article main section div td body".split())
# Smaller elements that are judged as a whole.
GROUPS = CONTAINERS | frozenset("ul ol dl table header p h1 h2 h3 h4 h5 h6 figure blockquote".split())
# Elements that end a line; all others are part of the running text.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure "
    "h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A new element of the first kind closes an open one of the second within its parent.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Words in class, id or role: the first never name a part of an article, the others may.
FOREIGN = re.compile(
    r"(?:^|[\s_-])(?<!no-)(?<!without-)(?:ads?|adverts?|advertisements?|adsense|banners?|sponsor(?:ed|s)?|promos?|promotions?|comments?|disqus|"
    r"replies|reply|respond|cookies?|consent|gdpr|popups?|modals?|newsletters?|subscribe)(?:$|[\s_-])", re.I)
DOUBTFUL = re.compile(
    r"(?:^|[\s_-])(?:nav|navbar|navigation|menus?|breadcrumbs?|sidebars?|footers?|headers?|masthead|notices?|share|sharing|social|"
    r"related|recommended|pagination|pager|login|search|complementary|contentinfo)(?:$|[\s_-])", re.I)
SPACE = re.compile(r"\s+")


class _Lines(HTMLParser):
    """Collects ``(text, tags, group, linked)`` lines from parser events; ``linked`` counts the characters inside links."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []   # name, starts a skipped part, enclosing container
        self.open_names: Counter[str] = Counter()
        self.skipping = 0
        self.container = 0
        self.names = ["page"]
        self.parents = [0]
        self.hints: list[re.Pattern | None] = [None]
        self.linked = 0
        self.parts: list[str] = []
        self.tags = 0
        self.lines: list[tuple[str, int, int, int]] = []

    def end_line(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        self.parts.clear()
        if text:
            self.lines.append((text, self.tags, self.container, self.linked))
            self.tags = 0
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in CLOSES:
            self._close_sibling(CLOSES[tag])
        elif tag in BLOCKS:
            self._close_sibling({"p"})
        if not self.skipping:
            if tag in BLOCKS:
                self.end_line()
            elif tag == "br":
                self.parts.append(" ")
        if tag in VOID:
            return
        skip = (tag in SKIPPED and not (tag == "header" and (self.open_names["article"] or self.open_names["main"]))
                or any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs))
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        hint = next((p for p in (FOREIGN, DOUBTFUL) if marks and p.search(marks)), None)
        self.open.append((tag, skip, self.container))
        self.open_names[tag] += 1
        self.skipping += skip
        if tag in GROUPS or hint:
            self.names.append(tag)
            self.parents.append(self.container)
            self.hints.append(hint)
            self.container = len(self.names) - 1

    def _close_sibling(self, names: set[str]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0]
            if name in names:
                self._pop_to(i)
                return
            if name in BLOCKS or name in SKIPPED:
                return

    def _pop_to(self, i: int) -> None:
        closed = self.open[i:]
        if not self.skipping and any(name in BLOCKS for name, _, _ in closed):
            self.end_line()
        for name, skip, _ in closed:
            self.skipping -= skip
            self.open_names[name] -= 1
        self.container = closed[0][2]
        del self.open[i:]

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if self.open_names[tag]:
            i = len(self.open) - 1
            while self.open[i][0] != tag:
                i -= 1
            self._pop_to(i)

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.parts.append(data)
            if self.open_names["a"]:
                self.linked += len(data.strip())

    def finish(self) -> None:
        self.close()
        if not self.skipping:
            self.end_line()


def smooth(values: list[float], sigma: float) -> list[float]:
    """Gaussian smoothing; the kernel is renormalised at both ends."""
    reach = max(1, math.ceil(2 * sigma))
    kernel = [math.exp(-(d * d) / (2 * sigma * sigma)) for d in range(-reach, reach + 1)]
    out = []
    for i in range(len(values)):
        lo, hi = max(0, i - reach), min(len(values), i + reach + 1)
        weights = kernel[lo - i + reach:hi - i + reach]
        out.append(sum(w * v for w, v in zip(weights, values[lo:hi])) / sum(weights))
    return out


def main_text(html: str | None, sigma: float = 1.0, threshold: float = 1.0) -> str:
    """The article's text, blocks joined by one space; empty for a page without any.

    ``sigma`` is the smoothing width in lines; lines whose smoothed ratio reaches ``threshold``
    times half the page's mean belong to the content.
    """
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.finish()
    lines = parser.lines
    if not lines:
        return ""
    ratios = smooth([len(text) / max(1, tags) for text, tags, *_ in lines], sigma)
    cut = threshold * 0.5 * sum(ratios) / len(ratios)
    # Characters in each element: all of them, those in the clusters and those in links.
    n = len(parser.names)
    size, clustered, linked = [0] * n, [0] * n, [0] * n
    articles = [int(name in ("article", "main")) for name in parser.names]
    for (text, _, group, in_links), ratio in zip(lines, ratios):
        size[group] += len(text)
        clustered[group] += len(text) * (ratio >= cut)
        linked[group] += in_links
    # Children are numbered after their parents.
    for sums in (size, clustered, linked, articles):
        for g in range(n - 1, 0, -1):
            sums[parser.parents[g]] += sums[g]
    dropped = [False] * n
    for g in range(1, n):
        outside = 2 * clustered[g] < size[g]
        hint = parser.hints[g]
        dropped[g] = (dropped[parser.parents[g]] or hint is FOREIGN and (2 * size[g] < size[0] or articles[g] < articles[0])
                      or hint is DOUBTFUL and outside
                      or outside and 2 * linked[g] > size[g])
    weight = [0] * n
    for (text, _, group, _), ratio in zip(lines, ratios):
        weight[group] += len(text) * (ratio >= cut and not dropped[group])
    total = sum(weight)
    for g in range(n - 1, 0, -1):
        weight[parser.parents[g]] += weight[g]
    # The innermost article or main element with most of the region, else the innermost
    # element of any kind with all of it.
    semantic = [g for g, w in enumerate(weight) if 2 * w > total and parser.names[g] in ("article", "main")]
    home = max(semantic or [g for g, w in enumerate(weight) if w == total and (g == 0 or parser.names[g] in CONTAINERS)])
    inside = [g == home for g in range(n)]
    for g in range(home + 1, n):
        inside[g] = inside[parser.parents[g]]
    return " ".join(text for text, _, group, _ in lines if inside[group] and not dropped[group])


def extract_pages(pages: DataFrame, id_column: str = "page_id", html_column: str = "html",
                  keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """``id``, the kept columns, ``text`` and ``n_chars`` (code points) of every page.

    One row per input row, repeated rows included.  A null or empty page, or one without any
    content, has an empty text.  Other columns are ignored.
    """
    fields = [pages.schema[c] for c in (id_column, *keep)]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)

    def make():
        def extract(row: tuple):
            text = main_text(row[-1])
            yield (*row[:-1], text, len(text))
        return extract

    rows = pages.select(id_column, *keep, F.col(html_column).cast("string").alias("_html"))
    return map_rows(rows, make, f"{schema}, text string, n_chars bigint")
