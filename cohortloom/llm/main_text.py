"""Main content extraction from web pages by scoring the DOM tree.

Boilerplate is removed based on tag, role, class and id. Each remaining paragraph is scored by length
and comma count, and its score is propagated to its ancestors with a weight that decays at each level.
Element scores are then penalized by link density. The highest-scoring container is selected, along
with any siblings that score well or look like prose.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame

from cohortloom.llm.batches import make_batch_mapper, map_text_batches
from cohortloom.llm.documents import sanitize_text
from cohortloom.llm.html_tree import (
    HEADING_TAGS,
    Element,
    Fragment,
    parse_html,
    normalize_whitespace,
)

NON_CONTENT_TAGS = frozenset(
    "audio button canvas dialog head iframe noscript object script select style svg template textarea title "
    "video".split()
)
BOILERPLATE_TAGS = frozenset("aside footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
# Class or id keywords that indicate menus, headers, footers, sidebars, notices, ads and comments.
BOILERPLATE_KEYWORDS = frozenset("""
    breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar
    header masthead topbar copyright foot footer
    aside recommended related share sharing sidebar social widget widgets
    alert consent cookie cookies gdpr modal newsletter notice notices popup signup subscribe
    ad ads advert advertisement advertising adverts banner promo promotion sponsor sponsored
    comment commentlist comments discussion replies reply respond
    """.split())
CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
# Classes with these prefixes describe an element's layout or topic rather than its purpose.
MODIFIER_PREFIX = re.compile(r"(?i)(has|with|without|no|tag|category)[-_]")
NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")

PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre".split()
)
# Tags that group paragraphs within an article but are never the article container.
GROUPING_TAGS = frozenset("dl figure ol table tbody tfoot thead tr ul".split())
MENU_CANDIDATE_TAGS = frozenset("div ol section ul".split())
COMMAS = ",，、،"
MIN_PARAGRAPH_CHARS = 25
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score multipliers for elements marked as content by tag or role, and by a class or id keyword, respectively.
DECLARED_BONUS, NAMED_BONUS = 3, 1.5
# Score threshold for including a sibling, clamped between these fractions of the best score.
SIBLING_POINTS = 10
MIN_SIBLING_SHARE = 0.2
MAX_SIBLING_SHARE = 0.7
MAX_LINK_DENSITY = 0.5


@dataclass(slots=True)
class _Block:
    text: str
    owner: int
    link_chars: int


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url and the article `text` for each row of a table with `page_id`, `url` and `html`.

    Null or empty HTML and boilerplate-only pages produce an empty string. Malformed markup is parsed
    on a best-effort basis, with no length or depth limit. Ties between containers are broken by
    document order. Null and duplicate ids get no special handling, extra columns are ignored, and
    empty input produces empty output. No shuffle is required.
    """
    sanitized_pages = pages.select(
        "page_id", "url", sanitize_text("html").alias("text")
    )
    return map_text_batches(
        sanitized_pages,
        make_batch_mapper(lambda html: (extract_article_text(html),)),
        "text string",
    )


def extract_article_text(html: str) -> str:
    """Return the article's text blocks in document order, joined by single spaces, with HTML entities decoded."""
    elements, fragments = parse_html(html)
    is_boilerplate = _flag_boilerplate(elements, fragments)
    blocks = _build_blocks(
        elements,
        [fragment for fragment in fragments if not is_boilerplate[fragment.element]],
    )
    char_counts = _sum_subtrees(
        elements, ((block.owner, len(block.text)) for block in blocks)
    )
    link_char_counts = _sum_subtrees(
        elements, ((block.owner, block.link_chars) for block in blocks)
    )
    link_density = [
        min(link_chars / total, 1) if total else 0
        for link_chars, total in zip(link_char_counts, char_counts, strict=True)
    ]
    scores = _score_elements(elements, blocks, link_density)
    if not any(scores):
        return ""

    is_selected = [False] * len(elements)
    for index in _select_article_elements(elements, scores, char_counts, link_density):
        is_selected[index] = True
    for index, element in enumerate(elements):
        is_menu = (
            element.tag in MENU_CANDIDATE_TAGS
            and link_density[index] > MAX_LINK_DENSITY
        )
        is_selected[index] |= is_selected[element.parent] and not is_menu
    return " ".join(block.text for block in blocks if is_selected[block.owner])


def _sum_subtrees(
    elements: list[Element], indexed_values: Iterable[tuple[int, int]]
) -> list[int]:
    """Sum (element index, value) pairs over each element's subtree, including the element itself."""
    totals = [0] * len(elements)
    for index, value in indexed_values:
        totals[index] += value
    for index in range(len(elements) - 1, 0, -1):
        totals[elements[index].parent] += totals[index]
    return totals


def _is_article(element: Element) -> bool:
    return (
        element.tag == "article" or element.attributes.get("itemprop") == "articleBody"
    )


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _is_content_landmark(element: Element) -> bool:
    return _is_article(element) or _is_main(element)


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in NON_CONTENT_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def _has_boilerplate_keyword(element: Element) -> bool:
    attributes = element.attributes
    if element.tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES:
        return True
    if (
        not attributes
        or element.tag in ("html", "body")
        or element.tag in HEADING_TAGS
        or _is_main(element)
    ):
        return False
    return not BOILERPLATE_KEYWORDS.isdisjoint(_tokenize_names(element))


def _tokenize_names(element: Element) -> set[str]:
    names = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}".split()
    return {
        token.lower()
        for name in names
        if not MODIFIER_PREFIX.match(name)
        for token in NAME_TOKEN.findall(name)
    }


def _flag_boilerplate(elements: list[Element], fragments: list[Fragment]) -> list[bool]:
    """Flag each element that is boilerplate or is nested inside boilerplate.

    Three cases are exempt to avoid false positives. A form or "sidebar-layout" that contains a landmark
    and most of the page's text is a layout wrapper. An `h1` in the article's own header is its title.
    Inside code blocks, a class such as "comment" is only syntax highlighting.
    """
    is_hidden = _propagate_to_descendants(elements, _is_hidden)
    is_in_article = _propagate_to_descendants(elements, _is_content_landmark)
    is_in_code = _propagate_to_descendants(
        elements, lambda element: element.tag in ("pre", "code")
    )
    visible_fragments = (
        fragment for fragment in fragments if not is_hidden[fragment.element]
    )
    char_counts = _sum_subtrees(
        elements,
        (
            (fragment.element, len(fragment.text.strip()))
            for fragment in visible_fragments
        ),
    )
    landmark_counts = _sum_subtrees(
        elements,
        enumerate(element.tag == "h1" or _is_main(element) for element in elements),
    )
    paragraph_counts = _sum_subtrees(
        elements, enumerate(element.tag == "p" for element in elements)
    )

    is_boilerplate = [False] * len(elements)
    for index, element in enumerate(elements):
        parent = elements[element.parent]
        is_wrapper = (
            landmark_counts[index]
            and paragraph_counts[index]
            and 2 * char_counts[index] > char_counts[0]
            and element.tag != "header"
        )
        is_title = (
            element.tag == "h1"
            and is_in_article[index]
            and "header" in {parent.tag, *_tokenize_names(parent)}
        )
        is_in_boilerplate = is_boilerplate[
            parent.parent if is_title else element.parent
        ]
        is_exempt = is_wrapper or is_in_code[index]
        is_boilerplate[index] = (
            is_hidden[index]
            or is_in_boilerplate
            or (not is_exempt and _has_boilerplate_keyword(element))
        )
    return is_boilerplate


def _propagate_to_descendants(
    elements: list[Element], predicate: Callable[[Element], bool]
) -> list[bool]:
    """Flag each element that satisfies `predicate` or has an ancestor that does."""
    flags = [False] * len(elements)
    for index, element in enumerate(elements):
        flags[index] = flags[element.parent] or predicate(element)
    return flags


def _build_blocks(elements: list[Element], fragments: list[Fragment]) -> list[_Block]:
    blocks = []
    for _, group in groupby(fragments, attrgetter("block")):
        block_fragments = list(group)
        if text := normalize_whitespace(
            "".join(fragment.text for fragment in block_fragments)
        ):
            link_chars = sum(
                len(fragment.text.strip())
                for fragment in block_fragments
                if elements[fragment.element].is_in_link
            )
            blocks.append(
                _Block(text, elements[block_fragments[0].element].container, link_chars)
            )
    return blocks


def _score_elements(
    elements: list[Element], blocks: list[_Block], link_density: list[float]
) -> list[float]:
    nearest_candidate = [0] * len(elements)
    for index, element in enumerate(elements):
        nearest_candidate[index] = (
            nearest_candidate[element.parent]
            if element.tag in PARAGRAPH_TAGS or element.tag in GROUPING_TAGS
            else index
        )
    raw_scores = [0.0] * len(elements)
    for block in blocks:
        length = len(block.text)
        block_score = (
            min(length / MIN_PARAGRAPH_CHARS, 1)
            + sum(map(block.text.count, COMMAS))
            + min(length / 100, 3)
        )
        ancestor = nearest_candidate[block.owner]
        for weight in ANCESTOR_SCORE_WEIGHTS:
            raw_scores[ancestor] += block_score * weight
            if not ancestor:
                break
            ancestor = nearest_candidate[elements[ancestor].parent]
    is_in_landmark = _propagate_to_descendants(elements, _is_content_landmark)

    def get_multiplier(index: int) -> float:
        if is_in_landmark[index]:
            return DECLARED_BONUS
        return (
            1
            if CONTENT_KEYWORDS.isdisjoint(_tokenize_names(elements[index]))
            else NAMED_BONUS
        )

    return [
        score and score * (1 - link_density[index]) * get_multiplier(index)
        for index, score in enumerate(raw_scores)
    ]


def _select_article_elements(
    elements: list[Element],
    scores: list[float],
    char_counts: list[int],
    link_density: list[float],
) -> list[int]:
    """Return the indices of the top-scoring container, expanded to any enclosing article, and its qualifying siblings."""
    best = ancestor = max(range(len(scores)), key=scores.__getitem__)
    min_sibling_score = min(
        max(SIBLING_POINTS, MIN_SIBLING_SHARE * scores[best]),
        MAX_SIBLING_SHARE * scores[best],
    )
    while ancestor and not _is_article(elements[ancestor]):
        ancestor = elements[ancestor].parent
    best = ancestor or best
    is_landmark = _is_content_landmark(elements[best])
    while (
        best
        and not is_landmark
        and char_counts[elements[best].parent] == char_counts[best]
    ):
        best = elements[best].parent
    if not best:
        return [best]

    max_subtree_scores = list(scores)
    for index in range(len(elements) - 1, 0, -1):
        max_subtree_scores[elements[index].parent] = max(
            max_subtree_scores[elements[index].parent], max_subtree_scores[index]
        )

    def should_include(index: int) -> bool:
        tag = elements[index].tag
        if is_landmark:
            return (
                tag == elements[best].tag
                and max_subtree_scores[index] >= min_sibling_score
            )
        has_same_class = elements[index].attributes.get("class", "") == (
            elements[best].attributes.get("class") or None
        )
        is_prose = (
            has_same_class
            or tag in PARAGRAPH_TAGS
            or tag in GROUPING_TAGS
            or max_subtree_scores[index] >= min_sibling_score
        )
        return is_prose and link_density[index] <= MAX_LINK_DENSITY

    siblings = (
        index
        for index in range(1, len(elements))
        if elements[index].parent == elements[best].parent
    )
    return [index for index in siblings if index == best or should_include(index)]
