"""Extract the main text of web pages using the line-block distribution algorithm (Chen, 2010).

Once markup is stripped, an article is a long run of text-dense lines, while boilerplate consists of short lines, links
and blank lines. Text density is measured as the sum of line lengths over a sliding window:

* lines are *sparse* where the sum is at or below the lower threshold, and a *peak* is where it reaches the upper one;
* a *segment* is a run of lines between sparse regions, and is considered only if it contains a peak;
* segments with no long blank gap between them form a candidate *body*, and the highest-scoring body is the article.

The extracted text runs from the start of the article's first segment to the end of its last.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm.html_lines import Line, strip_markup
from orderloom.llm.tasks import map_texts

# Minimum effective length of a title, so that even the shortest article reaches the upper threshold.
TITLE_CHARS = 80
# Score multiplier for a body with a title, since a comment section can be longer than the article.
TITLE_WEIGHT = 5


def _find_runs(values: Iterable[object]) -> Iterator[range]:
    """Yield the index range of each run of consecutive equal, truthy values."""
    stop = 0
    for value, run in groupby(values):
        start, stop = stop, stop + len(list(run))
        if value:
            yield range(start, stop)


def _is_title(line: Line) -> bool:
    return line.heading == "h1" and line.length > 0


def _length(line: Line) -> int:
    return max(line.length, TITLE_CHARS) if _is_title(line) else line.length


def _count_chars(lines: Sequence[Line], segments: Sequence[range]) -> int:
    return sum(_length(lines[i]) for segment in segments for i in segment)


def _find_title_range(lines: Sequence[Line], segments: Sequence[range]) -> int | None:
    """Return the index of the first segment that contains a title, or None."""
    return next(
        (
            index
            for index, segment in enumerate(segments)
            if any(_is_title(lines[i]) for i in segment)
        ),
        None,
    )


def _interrupts_body(
    run: range, lines: Sequence[Line], is_dense: Sequence[bool]
) -> bool:
    """Return whether a low-confidence run is entirely sparse, or a zero-weight run creates a sparse region."""
    if lines[run.start].length:
        return not any(is_dense[run.start : run.stop])
    is_short_gap = len(run) <= 2 and any(
        line.length for line in lines[max(run.start - 1, 0) : run.stop + 1]
    )
    return not is_short_gap and not all(is_dense[run.start : run.stop])


@dataclass(frozen=True)
class LineBlocks:
    """Line-block extractor with a window size, upper and lower thresholds, and a maximum blank gap within a body.

    If no window reaches ``surge_chars``, both it and ``dive_chars`` are scaled down proportionally until one does.
    """

    window_lines: int = 5
    surge_chars: int = 80
    dive_chars: int = 32
    gap_lines: int = 7

    def sums(self, lines: Sequence[Line]) -> list[int]:
        """Return the total weighted text length in the sliding window around each line."""
        before = self.window_lines // 2
        after = (self.window_lines - 1) // 2
        prefix_sums = list(
            accumulate([*[0] * before, *map(_length, lines), *[0] * after], initial=0)
        )
        return [
            stop - start
            for start, stop in zip(prefix_sums, prefix_sums[self.window_lines :])
        ]

    def _bodies(
        self, lines: Sequence[Line], segments: Sequence[range]
    ) -> list[list[range]]:
        bodies = [[segments[0]]]
        for previous, segment in pairwise(segments):
            blank_runs = _find_runs(
                not line.text for line in lines[previous.start : segment.stop]
            )
            if any(len(run) > self.gap_lines for run in blank_runs):
                bodies.append([])
            bodies[-1].append(segment)
        return bodies

    def select(self, lines: Sequence[Line]) -> list[int]:
        """Return the indices of the lines that belong to the article."""
        window_sums = self.sums(lines)
        peak_threshold = max(min(self.surge_chars, max(window_sums, default=0)), 1)
        is_dense = [
            total * max(self.surge_chars, 1) > self.dive_chars * peak_threshold
            for total in window_sums
        ]
        low_confidence_runs = _find_runs(
            line.is_doubtful and 1 + bool(line.length) for line in lines
        )
        excluded = {
            i
            for run in low_confidence_runs
            if _interrupts_body(run, lines, is_dense)
            for i in run
        }
        # Paragraphs can be very short, so prose and retained links extend a segment even where density is low.
        extends_segment = (
            line.is_prose or (line.is_doubtful and i not in excluded)
            for i, line in enumerate(lines)
        )
        segments = _find_runs(map(or_, is_dense, extends_segment))
        if not (
            peak_segments := [
                run
                for run in segments
                if max(window_sums[run.start : run.stop]) >= peak_threshold
            ]
        ):
            return []

        def score_body(body: Sequence[range]) -> int:
            return _count_chars(lines, body) * (
                1 if _find_title_range(lines, body) is None else TITLE_WEIGHT
            )

        body = max(self._bodies(lines, peak_segments), key=score_body)
        # An article starts at its title, so drop any preceding text as a notice if it is shorter than the rest.
        if (title_index := _find_title_range(lines, body)) and _count_chars(
            lines, body[:title_index]
        ) < _count_chars(lines, body[title_index:]):
            body = body[title_index:]
        selected = [
            i
            for i in range(body[0].start, body[-1].stop)
            if lines[i].text and i not in excluded
        ]
        # Drop a trailing subheading if the content it introduces was excluded.
        if selected and lines[selected[-1]].heading not in (None, "h1"):
            if not excluded.isdisjoint(
                range(selected[-1], selected[-1] + self.window_lines)
            ):
                selected.pop()
        return selected


def main_text(html: str, extractor: LineBlocks = LineBlocks()) -> str:
    """Extract the article text from a single page, with one line per block."""
    lines = strip_markup(html)
    return "\n".join(lines[i].text for i in extractor.select(lines))


def extract_main_text(
    pages: DataFrame, extractor: LineBlocks = LineBlocks()
) -> DataFrame:
    """Add or replace ``text`` with the article from each full ``html`` page, removing menus, adverts, comments, etc.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Null, empty and boilerplate-only pages produce an empty string. If candidate bodies tie, the first is used.
    All rows and columns are preserved, so empty input gives empty output. No shuffle is required.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, extractor) for html in html_batch.to_pylist()], pa.string()
        )

    return pages.withColumn("text", map_texts(extract_batch, "string", "html"))
