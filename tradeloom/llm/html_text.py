"""Main text extraction using tag-path ratios, based on Wu et al., "Web News Extraction via Path Ratios" (2013).

Article paragraphs share a tag path from the root, and that path has far more text and punctuation, both in total and
per node, than the paths of menus and notices. These four features are fused into one score per path. Smoothing then
propagates each path's score to the other paths in the region it spans, which boosts subheadings, lists and
captions. Content is selected with a threshold relative to the highest score.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from tradeloom.llm.batches import map_texts
from tradeloom.llm.html_blocks import CONTAINER_TAGS, Block, Element, Page

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Classes such as "has-sidebar" or "tag-cookies" are modifiers and do not identify the element's role.
_DESCRIPTIVE_NAME = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"(?<![a-z0-9])[a-z]+(?=[0-9]*(?![a-z0-9]))")
_PUNCTUATION = ".,;:!?、。，！？،।"
_MAX_LINK_DENSITY = 0.5
_DECLARED_BONUS = 6


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    output_col: str = "text",
    threshold: float = 0.7,
) -> DataFrame:
    """Add a column with each page's main text: its content blocks in document order, joined by single spaces.

    ``threshold`` is the fraction of the page's highest smoothed score that a block must reach. Null, empty and
    boilerplate-only pages produce an empty string. Pages are parsed in full regardless of length, nesting depth or
    malformed markup. Rows are processed independently, so duplicates are preserved and empty input returns an empty
    result. An existing ``output_col`` is overwritten.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, threshold) for html in html_batch.to_pylist()], pa.string()
        )

    return pages.withColumn(output_col, map_texts(extract_batch, "string", html_col))


def main_text(html: str, threshold: float = 0.7) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(html)
    paths = _candidate_paths(page)
    if not paths:
        return ""
    candidates = sorted(index for indices in paths for index in indices)
    headlines = _find_headlines(page, candidates)
    scores = _smoothed_scores(page, paths, headlines)
    min_score = threshold * max(scores.values())
    content = [index for index in candidates if scores[index] >= min_score]
    if not set(headlines) & set(content):
        content = [index for index in headlines if index < content[0]][-1:] + content
    return " ".join(page.blocks[index].text for index in content)


def fused_score(blocks: list[Block]) -> float:
    """Return the geometric mean of a path's text length and punctuation count, each in total and per node.

    If the path spans a list of records, such as comments with their authors, the totals are averaged per record.
    """
    text = "".join(block.text for block in blocks)
    length = len(text) - sum(block.link_length for block in blocks)
    n_punctuation = sum(map(text.count, _PUNCTUATION))
    containers = {
        block.element if block.element.tag in CONTAINER_TAGS else block.element.parent
        for block in blocks
    } - {None}
    n_records = max(
        sum(
            container.end_block - container.first_block > 1 for container in containers
        ),
        1,
    )
    return (
        math.prod(
            length / count * (1 + n_punctuation / count)
            for count in (n_records, len(blocks))
        )
        ** 0.25
    )


def _find_headlines(page: Page, candidates: list[int]) -> list[int]:
    """Return headline block indices: the first heading that covers most of the page title, or else every ``h1``."""
    headings = {
        index: page.blocks[index]
        for index in candidates
        if page.blocks[index].element.tag in ("h1", "h2")
    }
    matches = [
        i
        for i, block in headings.items()
        if block.text in page.title and 2 * len(block.text) > len(page.title)
    ]
    return matches[:1] or [
        index for index, block in headings.items() if block.element.tag == "h1"
    ]


def _candidate_paths(page: Page) -> list[list[int]]:
    """Group block indices by tag path, excluding boilerplate and paths with high link density."""
    boilerplate = _find_boilerplate(page)
    paths = defaultdict(list)
    for index, block in enumerate(page.blocks):
        if block.element not in boilerplate:
            paths[block.element.path].append(index)
    link_margins = [
        _MAX_LINK_DENSITY * len(block.text) - block.link_length for block in page.blocks
    ]
    return [
        indices
        for indices in paths.values()
        if sum(link_margins[index] for index in indices) >= 0
    ]


def _smoothed_scores(
    page: Page, paths: list[list[int]], headlines: list[int]
) -> dict[int, float]:
    """Assign each block in ``paths`` the highest score among its enclosing regions.

    Text directly in an article gets the article's highest score, but a nested region is boosted only by the blocks
    after it. This retains low-scoring parts of the article body, while trailing comments and notices must qualify
    on their own scores.
    """
    region_scores = _region_scores(page, paths, headlines)
    articles: dict[Element, Element | None] = {}
    for element in page.elements:
        articles[element] = article = articles.get(element.parent) or (
            element if element.tag == "article" else None
        )
        if article and element in region_scores:
            region_scores[article] = max(
                region_scores.get(article, 0.0), region_scores[element]
            )

    scores: dict[Element, float] = {}
    for element in page.elements:
        inherited = (
            0.0
            if articles.get(element.parent) and element in region_scores
            else scores.get(element.parent, 0.0)
        )
        scores[element] = max(region_scores.get(element, 0.0), inherited)

    smoothed, suffix_max = {}, defaultdict(float)
    for index in sorted(
        (index for indices in paths for index in indices), reverse=True
    ):
        element = page.blocks[index].element
        scope = articles[element] or element
        smoothed[index] = suffix_max[scope] = max(suffix_max[scope], scores[element])
    return smoothed


def _region_scores(
    page: Page, paths: list[list[int]], headlines: list[int]
) -> dict[Element, float]:
    """Score each container by summing the paths it spans. Sections within an article count toward the article.

    A region gets one bonus for having the headline and another for scoring highest within an article or main element.
    Boosted scores are capped at the highest unboosted score so that they never push other text below the threshold.
    """
    articles = _nearest_matching_ancestors(
        page, lambda element: element.tag == "article"
    )
    content_roots = _nearest_matching_ancestors(
        page, lambda element: element.tag == "article" or _is_main(element)
    )

    def is_container(element: Element) -> bool:
        return (
            not articles[element]
            if element.tag == "section"
            else element.tag in CONTAINER_TAGS or not element.parent
        )

    def has_headline(element: Element) -> bool:
        return any(
            element.first_block - 1 <= index < element.end_block
            for index in headlines[:1] + headlines[-1:]
        )

    containers = _nearest_matching_ancestors(page, is_container)
    scores: dict[Element, float] = defaultdict(float)
    for indices in paths:
        ancestor = next(
            element
            for element in page.blocks[indices[0]].element.lineage()
            if element.end_block > indices[-1]
        )
        scores[containers[ancestor]] += fused_score(
            [page.blocks[index] for index in indices]
        )

    bonuses = {region: int(has_headline(region)) for region in scores}
    top_regions = {
        content_roots[region]: region
        for region in sorted(scores, key=scores.get)
        if content_roots[region]
    }
    for content_root, region in top_regions.items():
        # An article that is not next to the headline is usually a teaser for another page.
        if has_headline(content_root) or _is_main(content_root) or not headlines:
            bonuses[region] = 1 + has_headline(content_root)
    max_score = max(scores.values())
    return {
        region: min(score * _DECLARED_BONUS ** bonuses[region], max_score)
        for region, score in scores.items()
    }


def _nearest_matching_ancestors(
    page: Page, predicate: Callable[[Element], bool]
) -> dict[Element, Element | None]:
    """Map each element to its nearest ancestor (including itself) that satisfies ``predicate``, or None."""
    ancestors: dict[Element, Element | None] = {}
    for element in page.elements:
        ancestors[element] = (
            element if predicate(element) else ancestors.get(element.parent)
        )
    return ancestors


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements marked up as boilerplate (menus, ads, comments, etc.) and their descendants.

    A boilerplate marker is ignored if the element wraps most of the page text along with a headline or main element.
    """
    text_offsets = [0, *accumulate(len(block.text) for block in page.blocks)]
    content_roots = _nearest_matching_ancestors(
        page, lambda element: element.tag == "article" or _is_main(element)
    )
    content_ancestors = set()
    for element in reversed(page.elements):
        if element in content_ancestors or element.tag == "h1" or _is_main(element):
            content_ancestors.update([element, element.parent])

    def is_boilerplate(element: Element) -> bool:
        words = _name_words(element)
        if element.tag == "header" or "header" in words:
            return not content_roots[element]
        if element.tag not in _BOILERPLATE_TAGS and not words & _BOILERPLATE_WORDS:
            return False
        has_most_text = (
            2 * (text_offsets[element.end_block] - text_offsets[element.first_block])
            > text_offsets[-1]
        )
        return not (has_most_text and element in content_ancestors)

    return {
        element
        for element, ancestor in _nearest_matching_ancestors(
            page, is_boilerplate
        ).items()
        if ancestor
    }


def _name_words(element: Element) -> set[str]:
    if not element.attributes:
        return set()
    names = " ".join(
        element.attributes.get(name, "") for name in ("class", "id", "role")
    )
    return set(_NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names)))
