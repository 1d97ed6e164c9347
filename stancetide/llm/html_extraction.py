"""Extract the main text of web pages using tag-path ratios.

An article's blocks share a few root-to-leaf tag paths, which have a high ratio of text and
punctuation to nodes (Wu et al., "Web news extraction via path ratios", CIKM 2013). For each page:

1. Compute a text ratio and a punctuation ratio per path, excluding link text. Boilerplate such as
   a footer gets zero weight, and text far from the headline is down-weighted.
2. Smooth both ratios over the tree, so that headings, lists and tables inherit the scores of the
   surrounding paragraphs.
3. Combine the ratios by geometric mean and keep the paths that score close to the page's maximum.

Pages are processed independently, so there is no shuffle and large sites cause no skew.
"""

import math
import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancetide.llm.blocks import map_blocks
from stancetide.llm.corpus import sanitize_text
from stancetide.llm.html_blocks import Block, Element, parse_page
from stancetide.llm.html_hints import compute_element_weights

# Minimum combined score for a content path, as a fraction of the page's highest score.
THRESHOLD = 0.6

_SMOOTHING_FACTOR = 0.9
_MIN_PROSE_RATIO = 0.3

_PUNCTUATION_PATTERN = re.compile("[.,;:!?…。，、；：！？،؟।]")
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_LAYOUT_TAGS = {"div", "td"}


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add the main `text` of each row's full `html`, and its length in code points as `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Paths with equal scores are kept or dropped together. Null,
    empty and boilerplate-only pages produce an empty string. No other column affects the result.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, threshold) for html in batch.to_pylist()],
            pa.string(),
        )

    text = map_blocks(sanitize_text("html"), lambda: extract, pa.string())
    return pages.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def extract_page_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the main text of a single page."""
    elements, blocks = parse_page(html)
    if not blocks:
        return ""
    weights, article = compute_element_weights(elements, blocks)
    path_by_element = _build_tag_paths(elements)
    for block in blocks:
        if weights[block.element]:
            path_by_element[block.element].add(block, weights[block.element])

    paths = {path for path in path_by_element.values() if path.nodes}
    smooth = partial(_smooth_path_scores, elements, blocks, article)
    text_scores = smooth({path: path.ratio(path.prose) for path in paths})
    punctuation_scores = smooth({path: path.ratio(path.marks) for path in paths})
    scores = {
        path: math.sqrt(text_scores[path] * punctuation_scores[path]) for path in paths
    }
    min_score = threshold * max(scores.values(), default=0)
    content_paths = {
        path for path, score in scores.items() if score and score >= min_score
    }
    lines = (
        b.text
        for b in blocks
        if weights[b.element] and path_by_element[b.element] in content_paths
    )
    return "\n".join(lines)


@dataclass(eq=False)
class _TagPathStats:
    """Totals over a tag path's blocks. `boxes` are the containers they share with nearby blocks."""

    nodes: int = 0
    chars: float = 0
    prose: float = 0
    marks: float = 0
    elements: set[Element] = field(default_factory=set)
    boxes: set[Element] = field(default_factory=set)

    def add(self, block: Block, weight: float) -> None:
        self.nodes += 1
        self.chars += weight * len(block.text)
        self.prose += weight * len(block.prose)
        self.marks += weight * (1 + len(_PUNCTUATION_PATTERN.findall(block.prose)))
        if block.element not in self.elements:
            self.elements.add(container := block.element)
            while container.parent and (
                container.end - container.start == 1 or container.tag == "p"
            ):
                container = container.parent
            self.boxes.add(container)

    def ratio(self, total: float) -> float:
        """Return the weighted geometric mean of `total` per node and `total` per container.

        An article's paragraphs share one container, whereas each comment or teaser has its own.
        """
        return total / (self.nodes**0.25 * len(self.boxes) ** 0.75)


def _build_tag_paths(elements: list[Element]) -> dict[Element, _TagPathStats]:
    """Map each element to the stats of its tag path.

    A path segment is a tag plus its `names`. Unnamed layout containers are keyed by position.
    """
    paths = defaultdict(_TagPathStats)
    path_by_element = {}
    for element in elements:
        segment_key = re.sub(r"\d+", "", element.names) if element.names else ""
        if (
            not segment_key
            and element.tag in _LAYOUT_TAGS
            and element.end - element.start > 1
        ):
            segment_key = element.start
        path_by_element[element] = paths[
            path_by_element.get(element.parent), element.tag, segment_key
        ]
    return path_by_element


def _smooth_path_scores(
    elements: list[Element],
    blocks: list[Block],
    article: Element | None,
    ratios: dict[_TagPathStats, float],
) -> dict[_TagPathStats, float]:
    """Raise each path's score towards that of the best path whose container encloses it.

    Paths that are mostly link text are left unchanged. The `article` element, if any, acts as the
    container for all paths inside it. The root contains everything, so its score does not propagate
    to its layout children. A heading also inherits the score of the following block.
    """
    context_scores = defaultdict(float)
    for path, ratio in ratios.items():
        for container in path.boxes:
            container = article if article and article.holds(container) else container
            context_scores[container] = max(context_scores[container], ratio)
    for element in elements[1:]:
        if element.parent.parent or element.tag not in _LAYOUT_TAGS:
            context_scores[element] = max(
                context_scores[element], context_scores[element.parent]
            )
    for element in reversed(elements):
        if element.tag in _HEADING_TAGS and element.end < len(blocks):
            context_scores[element] = max(
                context_scores[element], context_scores[blocks[element.end].element]
            )

    def smooth_score(path: _TagPathStats) -> float:
        if path.prose < _MIN_PROSE_RATIO * path.chars:
            return ratios[path]
        return max(
            ratios[path],
            _SMOOTHING_FACTOR * max(map(context_scores.__getitem__, path.elements)),
        )

    return {path: smooth_score(path) for path in ratios}
