"""Web page article extraction, using lines shared with similar pages to detect boilerplate."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from itertools import takewhile

from modelyard.llm.markup import HEADINGS, PROSE_TAGS, Element, Line

# Containers marked up as content or as an article score higher. If there is substantial text near
# the title, containers nested further from it (typically comments and teasers) are penalized.
_CONTENT_FACTOR = 3.0
_ARTICLE_FACTOR = 10.0
_DISTANCE_FACTOR = 0.05
_MIN_CONTENT_CHARS = 100
_MIN_SCORE_RATIO = 0.4
_LINK_DENSITY_THRESHOLD = 0.8

_COMMENTS_HEADING = re.compile(
    r"(?i)[\d\s]*((readers?'?|user|leave a) )?(comments?|repl(y|ies)|responses)[\d\s():]*"
)


def _get_dom_path(element: Element) -> tuple[tuple[str, str], ...]:
    return tuple((block.tag, block.style) for block in element.lineage())


def _get_article_ancestors(line: Line) -> list[Element]:
    return [block for block in line.blocks if block.tag == "article"]


def _is_near_title(container: Element, title: Line) -> bool:
    """Return whether the container, or its parent below ``body`` level, contains the title."""
    title_ancestors = {
        block for block in title.blocks if block.tag not in ("body", "html")
    }
    return container is title.container or container.parent in title_ancestors


def _score_containers(
    content_lines: Sequence[Line], title: Line | None
) -> Counter[Element]:
    """Score each container as a candidate article body. An ``article`` is scored as one unit."""
    scores = Counter()
    for line in content_lines:
        scores[(_get_article_ancestors(line) or [line.container])[-1]] += len(
            line.text
        ) * (1 - line.link_share)
    near_title = {
        container for container in scores if title and _is_near_title(container, title)
    }
    has_text_near_title = any(
        scores[container] >= _MIN_CONTENT_CHARS for container in near_title
    )
    for container in scores:
        if has_text_near_title and container not in near_title:
            scores[container] *= _DISTANCE_FACTOR
        elif container.is_content:
            scores[container] *= (
                _ARTICLE_FACTOR if container.tag == "article" else _CONTENT_FACTOR
            )
    return +scores


def _find_article_bodies(
    content_lines: Sequence[Line], title: Line | None
) -> set[Element]:
    """Find the elements that contain the article, based on the page-specific ``content_lines``.

    Prefer the ``article`` enclosing the title. Otherwise take the first group of sibling containers
    that scores high enough relative to the best, since comments and teasers follow the article.
    """
    if title and _get_article_ancestors(title):
        return {_get_article_ancestors(title)[0]}
    scores = _score_containers(
        [line for line in content_lines if line is not title], title
    )
    with_paragraphs = {
        line.container for line in content_lines if line.blocks[0] is not line.container
    }

    def get_group_key(container: Element) -> object:
        parent = container.parent
        if container.tag in ("article", "body", "html"):
            return container
        if container not in with_paragraphs:
            return parent, container.tag
        is_below_title = (
            title and parent is title.container and parent.tag not in ("body", "html")
        )
        if container.style:
            return _get_dom_path(container)
        is_section = container.tag == "section" or parent.is_content or is_below_title
        return (parent, _get_dom_path(container)) if is_section else container

    groups = defaultdict(Counter)
    for container, score in scores.items():
        groups[get_group_key(container)][container] = score
    min_score = _MIN_SCORE_RATIO * max(
        (group.total() for group in groups.values()), default=0
    )
    return next(
        (set(group) for group in groups.values() if group.total() >= min_score), set()
    )


def _slice_article_lines(
    lines: Sequence[Line], bodies: Collection[Element], title: Line | None
) -> Sequence[Line]:
    """Return the lines spanning ``bodies``, plus directly preceding headings or lead paragraphs."""

    def is_heading_or_lead(line: Line) -> bool:
        is_lead = (
            title
            and line.container is title.container
            and len(line.text) >= _MIN_CONTENT_CHARS
        )
        return is_lead or line.blocks[0].tag in HEADINGS

    body_indices = [
        i
        for i, line in enumerate(lines)
        if any(block in bodies for block in line.blocks)
    ]
    if not body_indices:
        return []
    intro_lines = list(
        takewhile(is_heading_or_lead, reversed(lines[: body_indices[0]]))
    )
    return lines[body_indices[0] - len(intro_lines) : body_indices[-1] + 1]


def _is_comments_heading(line: Line) -> bool:
    return line.blocks[0].tag in HEADINGS - {"h1"} and bool(
        _COMMENTS_HEADING.fullmatch(line.text)
    )


def _strip_trailing_boilerplate(
    lines: Sequence[Line], bodies: Collection[Element], template_lines: Collection[Line]
) -> list[Line]:
    """Remove nested ``div`` blocks and template headings that follow the last paragraph."""

    def is_trailing_boilerplate(line: Line) -> bool:
        inner_blocks = takewhile(lambda block: block not in bodies, line.blocks)
        is_nested = sum(
            block.tag == "div" for block in inner_blocks
        ) > 1 and not _get_article_ancestors(line)
        return is_nested or (line.blocks[0].tag in HEADINGS and line in template_lines)

    trimmed_lines = list(lines)
    while trimmed_lines and is_trailing_boilerplate(trimmed_lines[-1]):
        trimmed_lines.pop()
    return trimmed_lines


def extract_article_lines(
    lines: Sequence[Line], shared_indices: Sequence[Collection[int]]
) -> list[str]:
    """Extract the article text, given the indices of the ``lines`` shared with each similar page.

    Shared lines are dropped as boilerplate unless they are regular article paragraphs, since
    articles can quote each other. A line qualifies if it has the same container, tag and style as a
    page-specific paragraph, and either that container is marked up as content or at least one
    similar page lacks the line.
    """
    shared_by_any = {lines[index] for indices in shared_indices for index in indices}
    shared_by_all = {
        lines[index] for index in set.intersection(*map(set, shared_indices or [()]))
    }
    h1_lines = (line for line in lines if line.blocks[0].tag == "h1")
    titles = (
        t
        for t in h1_lines
        if _get_article_ancestors(t) or (t not in shared_by_all and t.link_share < 1)
    )
    title = max(
        titles, key=lambda t: sum(block.is_content for block in t.blocks), default=None
    )
    if title:
        start = lines.index(title)
        preamble = lines[:start] if _get_article_ancestors(title) else []
        lines = [
            *preamble,
            *takewhile(lambda line: not _is_comments_heading(line), lines[start:]),
        ]
    content_lines = [line for line in lines if line not in shared_by_all]
    bodies = _find_article_bodies(content_lines, title)

    def get_style_key(line: Line) -> tuple[Element, str, str]:
        return line.container, line.blocks[0].tag, line.blocks[0].style

    content_styles = {get_style_key(line) for line in content_lines}

    def is_in_nested_article(line: Line) -> bool:
        inner_blocks = takewhile(lambda block: block not in bodies, line.blocks)
        return any(block.tag == "article" for block in inner_blocks)

    def is_boilerplate(line: Line) -> bool:
        block, container = line.blocks[0], line.container
        if line.link_share > _LINK_DENSITY_THRESHOLD:
            return line in shared_by_any or not (
                block.tag == "p" or block.tag in HEADINGS
            )
        if line in shared_by_all and not (
            block.tag in PROSE_TAGS and container.is_content
        ):
            return True
        is_plain = container in bodies and not block.style
        return (
            line in shared_by_any
            and not is_plain
            and get_style_key(line) not in content_styles
        )

    body_lines = _slice_article_lines(lines, bodies, title)
    candidates = [
        line
        for line in body_lines
        if not (is_in_nested_article(line) or is_boilerplate(line))
    ]
    article_lines = {
        title,
        *_strip_trailing_boilerplate(candidates, bodies, shared_by_all),
    }
    return [line.text for line in lines if line in article_lines]
