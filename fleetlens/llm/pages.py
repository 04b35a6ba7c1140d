"""Main text of web pages by text density.

A streaming HTML parser cuts a page into lines, one for each block element.
Content lines have much text for each tag; the ratios are smoothed over
neighbouring lines with a Gaussian and clustered into dense and sparse ones.
The region with most dense text makes up the main text, with its short
lines, and without the elements that are furniture by name or role.  A region
is an `article` or `main` element, or the page from its first to its last
dense line outside of them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub"
    " sup time tt u var wbr img".split()
)
# Elements without article text.
SKIPPED = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split()
)
SKIPPED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words in class or id that mark site furniture, adverts, notices and reader comments wherever they stand in a name.
SKIPPED_NAMES = frozenset(
    "ads advert advertisement advertising adverts breadcrumb breadcrumbs comments cookie cookies disqus footer masthead"
    " nav navbar newsletter pagination popup sidebar sponsored toolbar".split()
)
# Words that do so only alone or with each other and words for places and parts: "related-posts", but not "related-work".
SKIPPED_ALONE = frozenset(
    "ad banner comment consent menu modal navigation notice notification promo related respond share sharing social sponsor"
    " subscribe widget".split()
)
PLACES = frozenset(
    "area articles bar block bottom box button buttons card container content footer form global header icons inner item items"
    " left legal links list main media message page panel posts primary reader right secondary section site slot stories thread"
    " top unit user wrap wrapper".split()
)
# Start tags that end an open element whose end tag may be left out: the elements they end, and those that shield it.
_BLOCKS = (
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul"
)
ENDED = {tag: [(("p",), ("button", "caption", "object", "td", "th"))] for tag in _BLOCKS.split()}
for _tags, _ended, _shields in (
    ("li", "li", "ul ol menu"),
    ("dt dd", "dt dd", "dl"),
    ("td th", "td th", "table"),
    ("tr", "tr td th", "table"),
    ("tbody thead tfoot", "tbody thead tfoot tr td th", "table"),
    ("option optgroup", "option", "select datalist"),
):
    for _tag in _tags.split():
        ENDED.setdefault(_tag, []).append((tuple(_ended.split()), tuple(_shields.split())))
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _furniture_name(name: str) -> bool:
    words = {word.lower() for word in _NAME.findall(name)}
    return bool(words & SKIPPED_NAMES) or (bool(words & SKIPPED_ALONE) and words <= SKIPPED_ALONE | PLACES)


@dataclass
class Line:
    text: list[str] = field(default_factory=list)
    tags: int = 1
    region: int = 0  # number of the outermost article or main element, 0 outside


class _Lines(HTMLParser):
    """Collects the lines of a page that are not furniture."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.places: dict[str, list[int]] = defaultdict(list)  # where in `open` each tag stands
        self.skipped_at: int | None = None  # depth of the outermost skipped element
        self.region_at: int | None = None
        self.regions = 0
        self.lines = [Line()]

    def updatepos(self, i: int, j: int) -> int:
        return j  # nobody asks for line numbers

    def _break(self) -> None:
        region = self.regions if self.region_at is not None else 0
        self.lines.append(Line(region=region))

    def _furniture(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in SKIPPED or (tag == "header" and self.region_at is None):
            return True
        if tag in ("html", "body") or not attrs:
            return False
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split()
        return (attrs.get("role") or "").lower() in SKIPPED_ROLES or "hidden" in attrs or any(map(_furniture_name, names))

    def _last(self, tags: tuple[str, ...]) -> int:
        """Place of the innermost open element with one of these tags, or -1."""
        return max(self.places[tag][-1] if self.places[tag] else -1 for tag in tags)

    def _close(self, place: int) -> None:
        """Ends the open element at `place` and all within it."""
        while len(self.open) > place:
            self.places[self.open.pop()].pop()
        if self.skipped_at is not None and len(self.open) < self.skipped_at:
            self.skipped_at = None
        if self.region_at is not None and len(self.open) < self.region_at:
            self.region_at = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for ended, shields in ENDED.get(tag, ()):
            place = self._last(ended)
            while place > self._last(shields):
                self._close(place)
                place = self._last(ended)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(tag)
            if self.skipped_at is None and self._furniture(tag, dict(attrs)):
                self.skipped_at = len(self.open)
            elif self.skipped_at is None and self.region_at is None and tag in ("article", "main"):
                self.region_at = len(self.open)
                self.regions += 1
        if tag not in INLINE:
            self._break()
        self.lines[-1].tags += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.places[tag]:
            self._close(self.places[tag][-1])
        if tag not in INLINE:
            self._break()

    def handle_data(self, data: str) -> None:
        if self.skipped_at is None:
            self.lines[-1].text.append(data)


def dense_lines(lengths: np.ndarray, tags: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Whether each line belongs to the dense one of two clusters of smoothed text-to-tag ratios."""
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * sigma**2))
    ratios = np.convolve(lengths / tags, kernel / kernel.sum(), "full")[3:-3]
    dense = ratios >= ratios.mean()
    while not dense.all():  # two-means: the threshold settles halfway between the clusters
        n = dense.sum()
        high = ratios @ dense
        moved = ratios >= (high / n + (ratios.sum() - high) / (len(ratios) - n)) / 2
        if (moved == dense).all() or not moved.any():
            break
        dense = moved
    return dense


def main_text(html: str | None) -> str:
    """The article of a page as one line, or an empty text if there is none."""
    if not isinstance(html, str):
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    lines = [(" ".join("".join(line.text).split()), line) for line in parser.lines]
    lines = [(text, line) for text, line in lines if text]
    if not lines:
        return ""
    lengths = np.array([len(text) for text, _ in lines], float)
    dense = dense_lines(lengths, np.array([line.tags for _, line in lines], float))
    regions = np.array([line.region for _, line in lines])
    inside = dense & (regions > 0)
    if lengths[inside].sum() >= lengths[dense & (regions == 0)].sum():
        chosen = set(regions[inside])
        return " ".join(text for text, line in lines if line.region in chosen)
    first, last = np.flatnonzero(dense)[[0, -1]]
    if first and len(lines[first - 1][0]) < 200:  # the heading
        first -= 1
    return " ".join(text for text, _ in lines[first : last + 1])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Adds `text`, the main text of column `html`, to each row.

    Character references are decoded and white space becomes single blanks.
    Null and empty pages, and pages of nothing but furniture, give an empty
    text.  Rows are handled alone; an input column `text` is replaced.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn("text", extract("html"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
