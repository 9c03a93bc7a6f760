"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams a page's events. They give lines, one per block element,
each with its text and the number of tags around it. The ratio of the two is high in prose and
low in navigation. Smoothed over neighbouring lines, the ratios above a threshold mark clusters
of content lines, and the page regions that hold such a cluster are the main text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import load_table

#: Elements that begin and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when another of their kind begins.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
#: Elements whose text never belongs to an article. A form's doesn't either, unless the form holds most of the page.
SKIPPED = frozenset(
    "aside button canvas dialog footer head iframe menu nav noscript object script select style svg template textarea title".split()
)
#: Classes, ids and roles that mark such text in any element, alone or before a hyphen or underscore. Further back in a
#: name they often belong to a wrapper of the whole page, such as "has-sidebar" or "no-comments".
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer menu nav navbar navigation newsletter notice notices popup promo promoted related respond search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
REGIONS = frozenset("article main section div td body".split())
#: An element that ends with the next of its kind is not looked for beyond these.
BARRIERS = REGIONS | {"ul", "ol", "table"}
#: Elements whose ids are anchors made from their own words, such as "related-work".
ANCHORED = frozenset("h1 h2 h3 h4 h5 h6 p".split())
#: Lines on each side that smoothing covers, and its standard deviation in lines.
REACH, SPREAD = 4, 1.5
#: Characters per tag of plain prose. Longer lines count no more, so one of them can't lift the threshold above the others.
PROSE_RATIO = 50.0


class LineParser(HTMLParser):
    """Collects a page's lines as (text, tags, region, form, linked).

    Skipped lines have no region, those outside forms have form 0, and ``linked`` ones are links throughout.

    An article or main element inside a skipped wrapper or a form starts afresh, unless its own
    name marks it, as in a list of comments, or an element that never holds an article is around it.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int | None, int, bool]] = []
        self.open: list[tuple[str, bool, int, int]] = []  # element, whether its text is skipped, its region, its form
        # kept beside the open elements, so that no event has to go through them all
        self.count: Counter[str] = Counter()
        self.skipping = 0
        self.ending: list[int] = []  # places of those that end with the next of their kind, and of the barriers
        self.parts: list[str] = []
        self.tags = self.regions = self.forms = 0
        self.linked = True

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text or self.tags:
            _, skipped, region, form = self.open[-1] if self.open else ("", False, 0, 0)
            self.lines.append((text, self.tags, None if skipped else region, form, self.linked))
        self.parts, self.tags, self.linked = [], 0, True

    def _close(self, depth: int) -> None:
        if any(x[0] in BLOCKS for x in self.open[depth:]) or any(x[1] for x in self.open[depth:]):
            self._end_line()
        for tag, *_ in self.open[depth:]:
            self.count[tag] -= 1
            self.skipping -= tag in SKIPPED
        del self.open[depth:]
        while self.ending and self.ending[-1] >= depth:
            self.ending.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SELF_CLOSING:
            for depth in reversed(self.ending):
                if self.open[depth][0] == tag:
                    self._close(depth)
                    break
                if self.open[depth][0] in BARRIERS:
                    break
        _, skipped, region, form = self.open[-1] if self.open else ("", False, 0, 0)
        names = {
            word.replace("_", "-").split("-")[0] for name, value in attrs
            if value and (name in ("class", "role") or name == "id" and tag not in ANCHORED)
            for word in value.lower().split()
        }
        in_article = self.count["article"] + self.count["main"] > 0
        skip = tag not in ("html", "body", "article", "main") and (
            tag in SKIPPED or not names.isdisjoint(SKIPPED_NAMES) or tag == "header" and not in_article
            or tag == "form" and in_article
        )
        if tag in BLOCKS or skip and not skipped:
            self._end_line()
        self.tags += 1
        if tag == "br" or tag in ("td", "th"):
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in REGIONS and not in_article:
            self.regions += 1
            region = self.regions
        afresh = tag in ("article", "main") and not in_article and names.isdisjoint(SKIPPED_NAMES)
        if afresh and not self.skipping:
            skipped, form = False, 0
        elif tag == "form" and not form and not in_article:
            self.forms += 1
            form = self.forms
        if tag in SELF_CLOSING or tag in BARRIERS:
            self.ending.append(len(self.open))
        self.open.append((tag, skipped or skip, region, form))
        self.count[tag] += 1
        self.skipping += tag in SKIPPED

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        for depth in range(len(self.open) - 1, -1, -1) if self.count[tag] else ():
            if self.open[depth][0] == tag:
                self._close(depth)
                break

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.linked and not self.count["a"] and not data.isspace():
            self.linked = False


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """``ratios`` averaged over their neighbours by a Gaussian."""
    weights = np.exp(-0.5 * (np.arange(-REACH, REACH + 1) / SPREAD) ** 2)
    padded = np.concatenate([np.zeros(REACH), ratios, np.zeros(REACH)])
    return np.convolve(padded, weights / weights.sum(), mode="valid")


def main_text(html: str | None) -> str:
    """The article text of a page, its blocks joined by an empty line; "" if it has none.

    White space inside a block becomes one blank and character references are decoded. Markup
    that is never closed ends with the element around it.
    """
    parser = LineParser()
    parser.feed(html or "")
    parser.close()
    parser._close(0)
    parser._end_line()
    sizes = Counter()
    for text, _, region, form, _ in parser.lines:
        sizes[form] += len(text) if region is not None else 0
    wrappers = {form for form, size in sizes.items() if not form or 2 * size > sizes.total()}
    lines = [(text, tags, region if form in wrappers else None, linked) for text, tags, region, form, linked in parser.lines if text]
    ratios = np.array([min(PROSE_RATIO, len(text) / max(1, tags)) if region is not None else 0.0 for text, tags, region, _ in lines])
    if not ratios.any():
        return ""
    smooth = smoothed(ratios)
    # lines above the threshold cluster as content; the best line always does
    content = (smooth >= min(smooth.std(), smooth[ratios > 0].max())) & (ratios > 0)
    plain = content & ~np.array([linked for *_, linked in lines])  # a menu beside a long paragraph is still a menu
    chosen = {lines[i][2] for i in np.flatnonzero(plain if plain.any() else content)}
    inside = np.flatnonzero([region in chosen for _, _, region, _ in lines])
    # short blocks between chosen ones belong to the text too, unless they are menus
    return "\n\n".join(
        text for i, (text, _, region, linked) in enumerate(lines)
        if region is not None and (region in chosen or inside[0] < i < inside[-1] and not linked)
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``main_text`` of each row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    A null or empty page has empty text; repeated rows give repeated results.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], schema=schema)

    plain = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    found = plain.mapInArrow(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(load_table(spark, base_dir, "pages"))
