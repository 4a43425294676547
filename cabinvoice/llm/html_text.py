"""Main content extraction from web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (WWW 2010). A streaming
parser splits a page into lines, one per text block, without building a DOM tree. The lines'
text-to-tag ratios are Gaussian-smoothed and split into two clusters. The elements containing the
dense cluster are the content regions, which are kept in full to preserve an article's short lines.
"""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from cabinvoice.llm.tasks import BatchData, map_texts, sanitize_text

# HTML tags grouped by layout role.
_CONTAINER_TAGS = {"article", "body", "center", "div", "form", "main", "section", "td"}
_PROSE_TAGS = {"blockquote", "h1", "h2", "h3", "h4", "h5", "h6", "p", "pre"}
_ITEM_TAGS = {"dd", "dt", "li", "td", "th", "tr"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_OTHER_BLOCK_TAGS = set(
    "address caption details dl fieldset figcaption figure hgroup hr html ol summary table tbody "
    "tfoot thead ul".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS | _PROSE_TAGS | _ITEM_TAGS | _BOILERPLATE_TAGS | _OTHER_BLOCK_TAGS
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Keywords in a class, id or role that indicate boilerplate, unless the name only describes layout.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe".split()
)
_LAYOUT_WORDS = {"category", "has", "no", "tag", "with", "without"}
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# The weight multiplier for text inside <article> or <main>, and the minimum fraction of the top
# region's score that another region needs in order to be included.
_DECLARED_WEIGHT = 8
_REGION_SHARE = 0.5


def extract_main_text(pages: DataFrame, sigma: float = 1.5) -> DataFrame:
    """Replace the `html` column with the page's main `text` and its length, `n_chars`.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space in document order. `sigma` is the smoothing width, in lines. Each row is processed
    independently and without truncation; null, empty or contentless HTML gives an empty string.
    Existing `text` and `n_chars` columns are overwritten, and other columns are preserved. Empty
    input gives empty output.
    """
    if sigma <= 0:
        raise ValueError(f"The smoothing needs a positive width, not {sigma}")

    def extract_batch(documents: pa.Array) -> BatchData:
        return {
            "text": [html_to_main_text(html, sigma) for html in documents.to_pylist()]
        }

    text = map_texts([sanitize_text("html")], extract_batch, "text string")["text"]
    extracted = pages.withColumn("text", text).drop("html")
    return extracted.withColumn("n_chars", length("text").cast("long"))


def html_to_main_text(html: str, sigma: float = 1.5) -> str:
    """Extract the main text from a single HTML page."""
    lines = _parse_lines(html)
    ratios = np.array([line.weight / line.tags for line in lines])
    if not ratios.any():
        return ""
    smoothed = _gaussian_smooth(ratios, sigma) * (ratios > 0)
    region_scores: Counter[_Region] = Counter()
    for i in np.flatnonzero(smoothed >= _kmeans_threshold(smoothed)):
        region_scores[lines[i].region.widened()] += lines[i].weight

    min_score = _REGION_SHARE * max(region_scores.values())
    regions = [region for region, score in region_scores.items() if score >= min_score]
    start = min(region.start for region in regions)
    end = max(region.end for region in regions)
    headline = [line for line in lines[:start] if line.text][-1:]
    content_lines = [line for line in headline if line.block == "h1"] + lines[start:end]
    return " ".join(line.text for line in content_lines if line.text)


def _parse_lines(html: str) -> list["_Line"]:
    """Parse a page into lines.

    Names such as "content-sidebar-wrap" or "comments-open" can misclassify the only article with a
    headline as boilerplate. In that case, reparse and ignore the names on the headline's ancestors.
    """
    parser = _LineParser().read(html)
    has_headline = any(line.text and line.block == "h1" for line in parser.lines)
    if parser.around_headline and not has_headline:
        parser = _LineParser(nameless=parser.around_headline).read(html)
    return parser.lines


def _gaussian_smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius:-radius]


def _kmeans_threshold(values: np.ndarray) -> float:
    """Return the threshold between two k-means clusters, with the lower centroid fixed at 0."""
    threshold = values.max() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


@dataclass(eq=False, slots=True)
class _Region:
    """The range of lines [`start`, `end`) inside one container element."""

    parent: "_Region | None"
    start: int
    end: int = 0

    def widened(self) -> "_Region":
        """Return the effective region, treating a one-line container as a paragraph of its parent."""
        region = self
        while region.end - region.start == 1 and region.parent and region.parent.parent:
            region = region.parent
        return region


@dataclass(slots=True)
class _Line:
    """A block of text. Boilerplate and link-heavy non-prose blocks have no text and zero weight."""

    text: str
    weight: int
    tags: int
    block: str
    region: _Region


@dataclass(slots=True)
class _Element:
    """An open element, including the state inherited from its ancestors."""

    tag: str
    block: str
    region: _Region
    unseen: bool = False
    furniture: bool = False
    position: tuple[int, int] = (0, 0)


class _LineParser(HTMLParser):
    """Parses HTML into `lines`, tolerating missing and unmatched end tags as browsers do.

    Elements are identified by source position. `around_headline` holds the ancestors of the first
    article's headline. The class, id and role of elements listed in `nameless` are ignored.
    """

    def __init__(self, nameless: Collection[tuple[int, int]] = ()) -> None:
        super().__init__()
        self.lines: list[_Line] = []
        self.around_headline: set[tuple[int, int]] = set()
        self._nameless = nameless
        self._stack = [_Element("", "", _Region(None, 0))]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = self._link_chars = 0
        self._has_furniture = self._in_link = False

    def read(self, html: str) -> "_LineParser":
        self.feed(html)
        self.close()
        return self

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            block = self._stack[-1].block
            if block == "p" or (block == tag and tag in _ITEM_TAGS):
                self._close(block)
        self._tags += 1
        if tag == "br":
            self._parts.append(" ")
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag == "h1" and self._open["article"] and not self.around_headline:
            self.around_headline = {element.position for element in self._stack}
        if tag not in _VOID_TAGS and tag not in ("html", "body"):
            self._stack.append(self._element(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        elif tag == "a":
            self._in_link = False
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if element.furniture:
            self._has_furniture |= not data.isspace()
        elif not element.unseen:
            self._parts.append(data)
            if self._in_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` sections as browsers do, since the base class may raise on them."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # If the page is truncated inside a tag, discard the partial markup so it is not read as text.
        if re.match(r"<(?:[a-zA-Z/!]|\Z)", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()
        for element in self._stack:
            element.region.end = len(self.lines)

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent, position = self._stack[-1], self.getpos()
        in_article = self._open["article"] > 0
        should_check_names = attributes and position not in self._nameless
        boilerplate_names = (
            _find_boilerplate_names(attributes) if should_check_names else set()
        )
        if tag in _BOILERPLATE_TAGS:
            boilerplate_names.add(tag)
        if in_article:
            # A header inside an article contains its title, so it is not boilerplate.
            boilerplate_names.discard("header")
        # Some sites wrap the whole page in a form or leave a menu unclosed.
        is_content = tag == "main" or (tag == "article" and parent.tag == "form")
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        opens_region = tag in _CONTAINER_TAGS and not in_article
        return _Element(
            tag,
            tag if tag in _BLOCK_TAGS else parent.block,
            _Region(parent.region, len(self.lines)) if opens_region else parent.region,
            parent.unseen or tag in _NON_TEXT_TAGS or bool(is_hidden),
            not is_content and (parent.furniture or bool(boilerplate_names)),
            position,
        )

    def _close(self, tag: str) -> None:
        while True:
            element = self._stack.pop()
            self._open[element.tag] -= 1
            element.region.end = len(self.lines)
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text or self._has_furniture:
            element = self._stack[-1]
            weight = max(len(text) - self._link_chars, 0)
            if weight < self._link_chars and element.block not in _PROSE_TAGS:
                text, weight = "", 0
            if self._open["article"] or self._open["main"]:
                weight *= _DECLARED_WEIGHT
            self.lines.append(
                _Line(text, weight, self._tags or 1, element.block, element.region)
            )
            self._tags, self._in_link = 0, False
        self._parts, self._link_chars, self._has_furniture = [], 0, False


def _find_boilerplate_names(attributes: dict[str, str | None]) -> set[str]:
    matches = set()
    for name in " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split():
        words = {word.lower() for word in _WORD_PATTERN.findall(name)}
        if not words & _LAYOUT_WORDS:
            matches |= words & _BOILERPLATE_WORDS
    return matches
