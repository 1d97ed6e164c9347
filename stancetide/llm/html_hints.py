"""Markup heuristics for locating a page's article and detecting boilerplate."""

import re
from collections.abc import Callable, Iterable
from itertools import accumulate

from stancetide.llm.html_blocks import Block, Element

# Weights for text outside the headline region and outside the article element, respectively.
_FAR_FROM_HEADLINE_WEIGHT = 0.1
_OUTSIDE_ARTICLE_WEIGHT = 0.001

# The headline region is the smallest enclosing element with at least this fraction of the page's
# non-link text, or with two paragraphs of at least this length.
_SURROUNDING_TEXT_RATIO = 0.2
_MIN_PARAGRAPH_CHARS = 80

# Tags and class, id or role tokens that indicate boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_COMMENT_WORDS = {
    *"comment commentlist comments discussion replies reply respond".split()
}
_BOILERPLATE_WORDS = _COMMENT_WORDS | {
    *"ad ads adslot advert advertisement advertising banner promo sponsor sponsored".split(),
    *"alert consent cookie cookies disclaimer gdpr modal newsletter notice popup subscribe".split(),
    *"breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar topbar".split(),
    *"byline complementary contentinfo copyright foot footer legal masthead signup".split(),
    *"aside recommended related share sharing side sidebar social widget".split(),
}
_HEADER_WORDS = {"head", "header"}
_ARTICLE_WORDS = {"article", "entry", "post", "story"}

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Names such as "has-sidebar" or "tag-cookies" describe the page, not the element.
_STATE_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")


def compute_element_weights(
    elements: list[Element], blocks: list[Block]
) -> tuple[dict[Element, float], Element | None]:
    """Return the text weight of each element, and the article element if one is found."""
    boilerplate = _find_boilerplate(elements, blocks)
    content_elements = [element for element in elements if element not in boilerplate]
    prose_lengths = [
        0 if block.element in boilerplate else len(block.prose) for block in blocks
    ]
    count_chars = _build_range_sum(prose_lengths)
    count_paragraphs = _build_range_sum(
        length >= _MIN_PARAGRAPH_CHARS for length in prose_lengths
    )

    def find_headline_region(headline: Element) -> Element:
        min_chars = _SURROUNDING_TEXT_RATIO * (
            count_chars(elements[0]) - count_chars(headline)
        )
        region = headline
        while count_chars(region) - count_chars(headline) < min_chars:
            if count_paragraphs(region) - count_paragraphs(headline) >= 2:
                break
            region = region.parent
        return region

    headlines = [element for element in content_elements if element.tag == "h1"]
    headline = min(
        headlines, key=lambda el: count_chars(find_headline_region(el)), default=None
    )
    region = find_headline_region(headline) if headline else elements[0]

    # Teasers often use <article> too, but they are short and do not contain the headline.
    semantic_elements = [
        el
        for el in content_elements
        if el.tag in ("article", "main") and count_chars(el)
    ]
    candidates = [
        el for el in semantic_elements if 2 * count_chars(el) > count_chars(region)
    ]
    if headline:
        candidates += [el for el in semantic_elements if el.holds(headline)]
        candidates += [
            el
            for el in content_elements
            if el.holds(region) and _get_name_tokens(el) & _ARTICLE_WORDS
        ]
        candidates = [el for el in candidates if el.holds(headline)] or candidates
    elif len(semantic_elements) == 1:
        candidates = semantic_elements
    article = min(candidates, key=count_chars, default=None)

    outside_weight = _OUTSIDE_ARTICLE_WEIGHT if article else _FAR_FROM_HEADLINE_WEIGHT
    weights = {
        el: 1.0 if (article or region).holds(el) else outside_weight
        for el in content_elements
    }
    return weights | dict.fromkeys(boilerplate, 0.0), article


def _find_boilerplate(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return the boilerplate elements and all their descendants.

    A nested article is treated as a comment, and so as boilerplate. An article's own header is not
    boilerplate, nor is a page wrapper such as a form around the whole page or an unclosed menu.
    """
    count_chars = _build_range_sum(len(block.prose) for block in blocks)
    headline_containers, main_containers, article_containers = (
        _find_elements_containing(elements, tag) for tag in ("h1", "main", "article")
    )

    def is_wrapper(element: Element, tokens: set[str]) -> bool:
        has_headline = element in headline_containers
        has_article = element in article_containers
        if element in main_containers or (has_headline and has_article):
            return True
        if tokens & (_HEADER_WORDS | _COMMENT_WORDS) or 2 * count_chars(
            element
        ) <= count_chars(elements[0]):
            return False
        is_page_form = (
            element.tag == "form" and element.holds(elements[0]) and len(blocks) > 2
        )
        return has_headline or has_article or is_page_form

    boilerplate = set()
    in_content = set()
    in_article = set()
    for element in elements:
        tokens = _get_name_tokens(element)
        if (
            tokens & _ARTICLE_WORDS
            or element.tag == "main"
            or element.parent in in_content
        ):
            in_content.add(element)
        if element.tag == "article" or element.parent in in_article:
            in_article.add(element)
        has_boilerplate_hint = (
            element.tag in _BOILERPLATE_TAGS
            or tokens & _BOILERPLATE_WORDS
            or (tokens & _HEADER_WORDS and element not in in_content)
        )
        is_nested_article = element.tag == "article" and element.parent in in_article
        if (
            element.parent in boilerplate
            or (is_nested_article and element not in headline_containers)
            or (has_boilerplate_hint and not is_wrapper(element, tokens))
        ):
            boilerplate.add(element)
    return boilerplate


def _get_name_tokens(element: Element) -> set[str]:
    tokens = (
        _NAME_TOKEN_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", element.names))
        if element.names
        else ()
    )
    return {element.tag, *map(str.lower, tokens)}


def _find_elements_containing(elements: list[Element], tag: str) -> set[Element]:
    """Return the elements with the given tag and all their ancestors."""
    containers = set()
    for element in reversed(elements):
        if element.tag == tag or element in containers:
            containers.update((element, element.parent))
    return containers


def _build_range_sum(block_values: Iterable[int]) -> Callable[[Element], int]:
    prefix_sums = [0, *accumulate(block_values)]
    return lambda element: prefix_sums[element.end] - prefix_sums[element.start]
