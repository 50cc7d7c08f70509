"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams a page's events.  They are folded into
lines, one per block of text, each with its text and the number of tags it
took.  The text-to-tag ratios are smoothed with a Gaussian kernel, and regions
whose mean is above the threshold (the standard deviation of the smoothed
ratios) are the content; a region is taken whole, so its short paragraphs
stay.  A region is the text directly inside one container, in an article too.

Markup that names menus, forms, adverts, notices or reader comments removes an
element, however much text it holds, but not one that encloses the article, such as
a form around the whole page.  The article is known by its element, or else by
being the only text that could be one.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from epiledger.llm.storage import table

#: Elements that start a new block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Blocks that belong to the text around them, not to a region of their own.
FLOW = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 hr li p pre td th tr".split())
#: Elements whose content is never shown as text of the page.
APART = frozenset("""audio canvas datalist head iframe noscript object script select style svg template
    textarea title video""".split())
#: Elements that mostly stand beside the article.
BESIDE = frozenset("aside button dialog footer form menu nav".split())
#: Words in a class, id or role that mark an element as something beside the article.
NAMES = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus footer menu modal nav navbar
    navigation newsletter notice notices popup promo promoted related replies search share sharing sidebar
    social sponsor sponsored subscribe toolbar widget""".split())
#: A new one of these ends an open one beside it.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}}
#: Text that could be an article has at least so many characters, and so many per tag.
STORY, STORY_RATIO = 100, 20
KERNEL = np.exp(-0.5 * np.arange(-3, 4) ** 2.0)


class Lines(HTMLParser):
    """Collects [text parts, tags, region] per line of one page, and the tree of its regions."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, bool]] = []  # tag, whether it is shown, region, whether in an article
        self.count: Counter[str] = Counter()
        self.lines: list[list] = [[[], 1, 0]]
        self.parents, self.named = [0], [False]  # per region: the one around it, whether it is named as beside the article
        self.articles = [False]  # per region: whether it is part of an article, and not of something named within

    def _state(self) -> tuple[bool, int, bool]:
        return self.open[-1][1:] if self.open else (True, 0, False)

    def _pop_to(self, tags: set[str], through: set[str] | frozenset[str] | None = None) -> None:
        """Close the innermost open element in ``tags``; give up at an element not in ``through``."""
        if not any(self.count[t] for t in tags):
            return
        at = len(self.open) - 1
        while self.open[at][0] not in tags:
            if through is not None and self.open[at][0] not in through:
                return
            at -= 1
        for tag, *_ in self.open[at:]:
            self.count[tag] -= 1
        del self.open[at:]

    def _line(self, gap: str) -> None:
        region = self._state()[1]
        if self.lines[-1][0]:
            self.lines.append([[], 1, region])
        else:
            self.lines[-1][2] = region
        if gap:
            self.lines[-1][0].append(gap)

    def handle_starttag(self, tag, attrs) -> None:
        if tag in BLOCKS and self.open:
            self._pop_to({"p"}, INLINE_OR_P)
            if tag in SIBLINGS:
                self._pop_to(SIBLINGS[tag], INLINE_OR_P | SIBLINGS[tag])
        shown, region, article = self._state()
        if tag not in VOID:
            named = dict(attrs)
            words = re.split(r"[^a-z0-9]+", " ".join(named.get(k) or "" for k in ("class", "id", "role")).lower())
            shown = shown and tag not in APART and "hidden" not in named
            beside = tag in BESIDE or tag == "header" and not article or (
                tag not in ("html", "body", "main") and not NAMES.isdisjoint(words))
            article = (article or tag in ("article", "main")) and not beside
            if beside or tag in BLOCKS and tag not in FLOW and tag != "header":
                self.parents.append(region)
                self.named.append(beside)
                self.articles.append(article)
                region = len(self.parents) - 1
            self.open.append((tag, shown, region, article))
            self.count[tag] += 1
        self._turn(tag)
        if tag == "br":
            self.handle_data(" ")
        self.lines[-1][1] += 1

    def _turn(self, tag: str) -> None:
        """Start a line at a block's edge, and without a gap in the text where only the region changes."""
        if tag in BLOCKS:
            self._line(" ")
        elif self._state()[1] != self.lines[-1][2]:
            self._line("")

    def handle_endtag(self, tag) -> None:
        self._pop_to({tag})
        self._turn(tag)
        if tag not in BLOCKS:
            self.lines[-1][1] += 1

    def handle_data(self, data) -> None:
        if self._state()[0]:
            self.lines[-1][0].append(data)

    def surroundings(self, sizes: list[int], tags: list[int], regions: list[int]) -> list[bool]:
        """Whether each region lies beside the article; given are the lines."""
        chars, marks = [0] * len(self.parents), [0] * len(self.parents)
        for size, n, region in zip(sizes, tags, regions):
            chars[region] += size
            marks[region] += n
        story = [n * inside for n, inside in zip(chars, self.articles)]
        within, free = self.named[:], False  # in a named region; whether other text could be the article
        for region, parent in enumerate(self.parents[1:], 1):
            within[region] = within[region] or within[parent]
        if sum(story) < STORY:  # no article element: all text may be the story
            free = any(n >= max(STORY, STORY_RATIO * m) and not w for n, m, w in zip(chars, marks, within))
            story = chars
        for region in range(len(story) - 1, 0, -1):
            story[self.parents[region]] += story[region]
        out = [False] * len(story)
        for region in range(1, len(story)):
            encloses = 2 * story[region] > story[0] and not free
            out[region] = out[self.parents[region]] or self.named[region] and not encloses
        return out


INLINE_OR_P = frozenset("""a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark p q s samp
    small span strike strong sub sup time tt u var""".split())


def main_text(html: str | None) -> str:
    """The article of one page; empty for a page without text."""
    page = Lines()
    page.feed((html or "") + "<!-- -->")  # ends a comment that is left open
    page.close()
    lines = [("".join(parts), tags, region) for parts, tags, region in page.lines]
    lines = [x for x in lines if x[0] and not x[0].isspace()]
    if not lines:
        return ""
    sizes = [len(" ".join(text.split())) for text, _, _ in lines]
    beside = page.surroundings(sizes, *list(zip(*lines))[1:])
    own = [i for i, x in enumerate(lines) if not beside[x[2]]] or range(len(lines))
    ratio = np.array([sizes[i] / lines[i][1] for i in own])
    weight = np.convolve(np.ones(len(ratio)), KERNEL, "full")[3:-3]
    smooth = np.convolve(ratio, KERNEL, "full")[3:-3] / weight
    region, size = np.array([lines[i][2] for i in own]), np.array([sizes[i] for i in own])
    mean = np.bincount(region, smooth * size) / np.maximum(np.bincount(region, size), 1)
    content = set(np.flatnonzero(mean >= min(smooth.std(), mean.max())).tolist())
    return " ".join("".join(lines[i][0] for i in own if lines[i][2] in content).split())


@F.arrow_udf(StringType())
def extract_text(html: pa.Array) -> pa.Array:
    """The main text of each page of a column (null: empty)."""
    return pa.array((main_text(x.as_py()) for x in html), pa.string())


def page_texts(spark, base_dir: str) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every saved page."""
    pages = table(spark, base_dir, "pages")
    return (pages.select("page_id", "url", extract_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
