"""Extract the main content of web pages using the line-block distribution algorithm.

See Chen, "General web page content extraction based on a line-block distribution function" (2010). Stripping the
markup leaves lines of text, with blank lines at layout boundaries. Line lengths are summed over a sliding window.
The sum rises sharply where body text begins (a "surge") and drops to zero where it ends (a "dive"); the article lies
between the two. Link text counts as zero length, so navigation menus never cause a surge, regardless of their size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, char_length

from docloom.llm.markup import Box, Line, extract_text_lines


@dataclass(frozen=True)
class LineBlockExtractor:
    """Finds main content using blocks of ``window`` lines.

    The content threshold is ``surge`` characters, or half the largest block's length on sparse pages.
    """

    window: int = 3
    surge: int = 80

    def main_lines(self, html: str) -> list[Line]:
        """Return the lines from the start of the article's first content span to the end of its last."""
        if not (lines := list(extract_text_lines(html))):
            return []
        positions = np.cumsum(
            [self.window, *(1 + self._blank_lines(*pair) for pair in pairwise(lines))]
        )
        lengths = np.zeros(positions[-1] + 1 + self.window, np.int64)
        lengths[positions] = _content_lengths(lines)
        spans = [
            range(*np.searchsorted(positions, bounds))
            for bounds in self.surges_and_dives(lengths)
        ]
        if not spans:
            return []

        def score_span(span: range) -> int:
            # Boost spans with a headline so that the article outranks a longer comment thread.
            return lengths[positions[span]].sum() * (
                8 if any(lines[i].is_headline for i in span) else 1
            )

        def get_container(span: range) -> Box:
            return lines[span[lengths[positions[span]].argmax()]].box

        # A gallery or link list can split an article into several spans within the same container.
        main_container = get_container(max(spans, key=score_span))
        article_spans = [
            span
            for span in spans
            if not _container_distance(get_container(span), main_container)
        ]
        return lines[article_spans[0].start : article_spans[-1].stop]

    def surges_and_dives(self, lengths: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the start and end position of each run of non-zero window sums that reaches the threshold."""
        window_sums = np.convolve(lengths, np.ones(self.window, np.int64), "valid")
        threshold = min(self.surge, window_sums.max() / 2)
        for start, end in np.flatnonzero(np.diff(window_sums > 0)).reshape(-1, 2) + 1:
            if window_sums[start:end].max() >= threshold:
                # Only the last line of the first non-zero window contains text.
                yield start + self.window - 1, end

    def _blank_lines(self, line: Line, next_line: Line) -> int:
        """Infer blank lines from the DOM, since HTML may be minified. Two container boundaries end a span."""
        if line.box.article is not next_line.box.article:
            return self.window
        if line.box.article or line.is_headline:
            return 0
        return _container_distance(line.box, next_line.box) * -(-self.window // 2)


def extract_main_text(
    pages: DataFrame,
    extractor: LineBlockExtractor = LineBlockExtractor(),
    *,
    separator: str = " ",
) -> DataFrame:
    """Replace the ``html`` column with its main content, ``text``, and that text's length in code points, ``n_chars``.

    Character references are decoded, Unicode whitespace within each block is collapsed to single spaces, and the
    trimmed blocks are joined with ``separator``. Pages are parsed in full, in one pass and without a shuffle.

    Pages that are null, empty or contain only boilerplate and links produce empty text. Malformed markup is handled
    as in a browser: an unclosed comment, script or tag extends to the end of the page. If spans tie on score, the
    first is used. Rows are processed independently, including duplicates. Other columns pass through, but existing
    ``text`` and ``n_chars`` columns are overwritten. Empty input produces empty output.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        articles = (extractor.main_lines(page.as_py() or "") for page in html_batch)
        return pa.array(
            [separator.join(line.text for line in lines) for lines in articles],
            html_batch.type,
        )

    extracted = pages.withColumn(
        "text", arrow_udf(extract_batch, "string")("html")
    ).drop("html")
    return extracted.withColumn("n_chars", char_length("text").cast("long"))


def _content_lengths(lines: Sequence[Line]) -> list[int]:
    """Return each line's content length. If the page marks an article element, count all text in it and no other."""
    articles = {line.box.article for line in lines} - {None}
    headline_articles = [
        line.box.article for line in lines if line.is_headline and line.box.article
    ]
    if not headline_articles and len(articles) != 1:
        return [line.own_characters for line in lines]
    main_article = headline_articles[0] if headline_articles else articles.pop()
    return [len(line.text) * (line.box.article is main_article) for line in lines]


def _container_distance(box: Box, other: Box) -> int:
    """Return the number of container boundaries between two boxes, capped at two."""
    if box is other or _is_continuation(box, other):
        return 0
    return 1 if box.parent is other or other.parent is box else 2


def _is_continuation(box: Box, other: Box) -> bool:
    """Check whether two boxes are siblings of the same kind.

    Plain ``div`` elements match only when used as paragraphs, since wrapper divs can contain unrelated content.
    """
    is_wrapper = box.kind == "div" and (box.holds_blocks or other.holds_blocks)
    return box.parent is other.parent and box.kind == other.kind and not is_wrapper
