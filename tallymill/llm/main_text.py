"""Extract the main text of a web page from its line-block text density.

After markup is stripped, text lengths are summed over a sliding window of lines. An article appears as a *dense span*
in which the sums reach a threshold, and it ends where they drop to zero (Chen, "General Web Page Text Extraction Based
on the Line Block Distribution Function", 2010). Pages are often served without line breaks, so the lines are rebuilt
from the markup: one per block, with blank lines between regions. The sums cover the whole page; ``article`` and
``main`` elements only mark region boundaries and help to rank the dense spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column

from tallymill.columns import ColumnOrName
from tallymill.llm.batches import map_text_batches
from tallymill.llm.markup import Element, Line, extract_text_lines


@dataclass(frozen=True)
class LineBlockExtractor:
    """Main-text extractor based on text density over a sliding window of ``window`` lines.

    A window is dense if its sum reaches ``surge_chars``, or ``surge_share`` of the page's maximum. The relative
    threshold lets short articles qualify. A line whose fraction of non-link text is below ``min_own_share`` is a link
    line. Two or more consecutive link lines are a menu, as is a single one with at least ``min_menu_links`` links.
    A titled span under ``masthead_chars`` long, outside a dense ``article`` or ``main``, is treated as the site name.
    """

    window: int = 3
    surge_chars: int = 600
    surge_share: float = 0.6
    min_own_share: float = 0.25
    min_menu_links: int = 3
    masthead_chars: int = 100

    def main_text(self, html: ColumnOrName = "html") -> Column:
        """Return the article text of each full HTML page, with blocks joined by single spaces. Requires no shuffle.

        The result is empty for null, empty or boilerplate-only pages. Ties between spans go to the first one.
        """

        def extract_batch(pages: pa.Array) -> dict[str, list[str]]:
            return {"text": [self.extract(page) for page in pages.to_pylist()]}

        return map_text_batches(extract_batch, "text string", html)["text"]

    def extract(self, page: str) -> str:
        """Return the text from the article's first dense span through its last.

        The article consists of the span containing the page title (or else the one with the most text), plus all spans
        in matching regions or the same ``article`` or ``main`` element. Other spans are long comments or sidebars.
        """
        lines = self._with_blank_lines(self._without_menus(extract_text_lines(page)))
        spans = list(
            self.stretches([self._length(line) if line else 0 for line in lines])
        )
        if not spans:
            return ""
        has_semantic_span = any(
            _is_in_semantic_content(lines[span.start]) for span in spans
        )
        titled_sections = {
            _section_key(line) for line in lines if line and _is_semantic_title(line)
        }

        def score_span(span: slice) -> tuple[bool, bool, int, bool]:
            first_line = lines[span.start]
            n_chars = sum(line.own_chars for line in lines[span])
            has_title = any(map(_is_title, lines[span][:-1]))
            if _is_in_semantic_content(first_line):
                previous_line = lines[max(span.start - self.window - 1, 0)]
                has_title |= _is_title(previous_line) or any(
                    map(_is_semantic_title, lines[span])
                )
            elif has_semantic_span:
                has_title &= n_chars >= self.masthead_chars
            return (
                has_title,
                first_line.element.in_main,
                n_chars,
                _is_in_semantic_content(first_line),
            )

        def get_dominant_region(span: slice) -> Element:
            return max(lines[span], key=lambda line: line.own_chars).region or Element(
                "body"
            )

        best_span = max(spans, key=score_span)
        anchor_region = get_dominant_region(best_span)
        anchor_line = lines[best_span.start]

        def is_article_span(span: slice) -> bool:
            section = _section_key(lines[span.start])
            region_matches = get_dominant_region(span).is_like(anchor_region)
            if section == _section_key(anchor_line):
                return region_matches or _is_in_semantic_content(anchor_line)
            return region_matches and (
                section in titled_sections
                or _section_key(anchor_line) not in titled_sections
            )

        article_spans = list(filter(is_article_span, spans))
        sections = {_section_key(lines[span.start]) for span in article_spans}

        def is_continuation(line: Line) -> bool:
            """Detect article text that continues past an embedded box but may be too short to form a dense span."""
            if line.region is None or _section_key(line) not in sections:
                return False
            return line.region.tag in ("article", "main") or (
                line.region is anchor_region and anchor_region.tag != "body"
            )

        extra_indices = [
            index for index, line in enumerate(lines) if line and is_continuation(line)
        ]
        first = min([article_spans[0].start, *extra_indices])
        last = max([article_spans[-1].stop - 1, *extra_indices])
        text_lines = filter(None, lines[first : last + 1])
        return " ".join(
            line.text
            for line in text_lines
            if anchor_line.element.article is None or _section_key(line) in sections
        )

    def stretches(self, lengths: list[int]) -> Iterator[slice]:
        """Yield a slice for each dense span. Spans start at their first non-zero sum to include a short heading."""
        sums = [
            sum(lengths[max(end - self.window, 0) : end])
            for end in range(1, len(lengths) + self.window + 1)
        ]
        threshold = min(self.surge_chars, self.surge_share * max(sums))
        start, is_dense = 0, False
        for index, total in enumerate(sums):
            if total:
                is_dense |= total >= threshold
                continue
            if is_dense:
                yield slice(start, index - self.window + 1)
            start, is_dense = index + 1, False

    def _length(self, line: Line) -> int:
        """Return the non-link length. The headline is always dense, so long comments cannot hide a short article."""
        return max(
            line.own_chars,
            self.surge_chars if line.is_headline or _is_semantic_title(line) else 1,
        )

    def _without_menus(self, lines: list[Line]) -> list[Line]:
        """Remove menus and mark a region boundary where each one was."""
        content_lines, follows_menu = [], False
        for is_link, group in groupby(
            lines, lambda line: line.own_chars < self.min_own_share * len(line.text)
        ):
            run = list(group)
            run[0].at_region_edge |= follows_menu
            follows_menu = is_link and (
                len(run) > 1 or run[0].n_links >= self.min_menu_links
            )
            content_lines += [] if follows_menu else run
        return content_lines

    def _with_blank_lines(self, lines: list[Line]) -> list[Line | None]:
        """Insert ``window`` blank lines between regions, except after a heading within the same section."""
        padded_lines = lines[:1]
        for previous, line in pairwise(lines):
            is_boundary = _section_key(line) != _section_key(previous) or (
                line.at_region_edge and not previous.element.heading
            )
            padded_lines += [None] * (self.window * is_boundary) + [line]
        return padded_lines


def _section_key(line: Line) -> tuple[int | None, bool]:
    """Return a key shared by lines in the same ``article`` and ``main`` elements."""
    return line.element.article, line.element.in_main and line.element.article is None


def _is_in_semantic_content(line: Line) -> bool:
    return line.element.article is not None or line.element.in_main


def _is_title(line: Line) -> bool:
    return line.is_headline or line.element.heading == "h1"


def _is_semantic_title(line: Line) -> bool:
    return line.element.heading == "h1" and _is_in_semantic_content(line)
