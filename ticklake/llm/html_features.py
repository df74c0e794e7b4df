"""Block features for article extraction, based on ancestors, text and position in the page."""

import re
from collections import defaultdict
from typing import NamedTuple

from ticklake.llm.crf import SequenceItem
from ticklake.llm.html_blocks import Block, Element, Page

# Keywords in tag names, classes, ids and roles, grouped by the element category they indicate.
CUE_WORDS = {
    "comments": "comment commentlist discussion disqus feedback reactions replies reply respond "
    "response review thread",
    "furniture": "ad adsense advert advertisement advertising alert aside banner bottom breadcrumb "
    "button complementary consent contentinfo cookie copyright crumb cta dialog disclaimer foot "
    "footer form gdpr hidden legal login masthead menu modal nav navbar navigation newsletter "
    "notice overlay pager pagination popular popup promo rail recommended related search share "
    "sharing side sidebar signup social sponsor sponsored subscribe tags teaser toolbar topbar "
    "trending widget",
    "heading": "brand head header logo top",
    "content": "article content entry main post prose story",
}

# Phrases typical of notices, adverts and forms.
_BOILERPLATE_PATTERN = re.compile(
    r"©|copyright|rights reserved|cookie|privacy|newsletter|subscribe|sign (?:in|up)|log in"
    r"|advertis|sponsored|read (?:also|more)|share (?:on|this)|comment|repl(?:y|ies)|related"
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S*)""", re.I
)
_HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)hidden\b(?!-)|display\s*:\s*none|aria-hidden=.?true""", re.I
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CUES = {kind: frozenset(words.split()) for kind, words in CUE_WORDS.items()}
_NON_ARTICLE_CUES = ("comments", "furniture")
_PROSE_CHARS = 60
_NOTICE_CHARS = 300

# A transition between two blocks exits 0, 1 or 2+ containers and enters 0, 1 or 2+.
N_TRANSITION_TYPES = 9


class _Ancestry(NamedTuple):
    """Features inherited from an element and its ancestors, and whether any marks boilerplate."""

    features: frozenset[str] = frozenset()
    nearest_cue: str = "none"
    is_marked: bool = False


def block_features(page: Page) -> list[SequenceItem]:
    """Return each block's features and its transition type from the previous block."""
    if not page.blocks:
        return []
    ancestries = _build_ancestries(page)
    candidate_indices = [
        i
        for i, block in enumerate(page.blocks)
        if not ancestries[block.element].is_marked
    ]
    headline_index = _find_headline(page, ancestries)
    opening, lead = _find_lead_containers(page, candidate_indices, headline_index)
    reference_elements = {
        "densest": _find_densest_element(page, candidate_indices),
        "opening": opening,
        "lead": lead,
    }

    def build_features(index: int, block: Block) -> list[str]:
        ancestry = ancestries[block.element]
        tag = block.element.tag
        container = _container(block)
        base_features = [
            *ancestry.features,
            f"cue={ancestry.nearest_cue}",
            f"tag={tag}",
            *_text_features(block),
        ]
        # Length and tags mean something different inside boilerplate, so use separate features.
        if ancestry.is_marked:
            return ["marked", *(f"marked, {name}" for name in base_features)]
        positions = [
            f"{name}={_relative_position(index, container, element)}"
            for name, element in reference_elements.items()
        ]
        return [
            *base_features,
            *positions,
            ", ".join(positions),
            f"{positions[-1]}, {tag}",
            f"first={index == 0}, last={index == len(page.blocks) - 1}",
            f"from headline={None if headline_index is None else max(-1, min(index - headline_index, 2))}",
            f"{positions[-1]} {lead.tag}",
            f"{positions[-1]}, like the opening={_markup_signature(container) == _markup_signature(opening)}",
            *_container_features(page, container),
        ]

    depths = [0, *(_container(block).depth for block in page.blocks)]
    return [
        SequenceItem(
            build_features(i, block), _transition_type(block, *depths[i : i + 2])
        )
        for i, block in enumerate(page.blocks)
    ]


def _transition_type(block: Block, *container_depths: int) -> int:
    n_exited, n_entered = (
        min(max(depth - block.shared_depth, 0), 2) for depth in container_depths
    )
    return 3 * n_exited + n_entered


def _relative_position(index: int, container: Element, reference: Element) -> str:
    if reference.first <= index < reference.end:
        return f"{min(container.depth - reference.depth, 2)} below"
    return "before" if index < reference.first else "after"


def _markup_signature(element: Element) -> tuple:
    return element.tag, element.attributes, element.depth


def _container_features(page: Page, container: Element) -> list[str]:
    """Return features for the container's size and its first and last blocks.

    Comments tend to start with a name and boxes with a small heading; notices end in a button.
    """
    first = page.blocks[container.first]
    last = page.blocks[container.end - 1]
    return [
        f"among {min((container.end - container.first).bit_length(), 4)}",
        f"opened by {first.element.tag}, prose={_prose_length(first) >= _PROSE_CHARS}",
        f"closed by {last.element.tag}, link={last.link_share > 0.5}",
    ]


def _text_features(block: Block) -> list[str]:
    text = block.text
    last_char = block.text.rstrip("\"'”’»)")[-1:]
    features = [
        f"length={min(len(text).bit_length(), 10)}",
        f"links={round(4 * block.link_share)}",
        f"ends={last_char in '.!?。！？'}",
    ]
    if len(text) <= _NOTICE_CHARS and _BOILERPLATE_PATTERN.search(text.lower()):
        features.append("stock phrase")
    return features


def _match_cue(element: Element) -> str | None:
    names = {element.tag} if "-" not in element.tag else set(element.tag.split("-"))
    if element.attributes:
        parts = _NAME_PART_PATTERN.findall(
            " ".join(_NAME_ATTRIBUTE_PATTERN.findall(element.attributes))
        )
        names |= {
            form
            for part in map(str.lower, parts)
            for form in (part, part.removesuffix("s"))
        }
        if _HIDDEN_ATTRIBUTE_PATTERN.search(element.attributes):
            names.add("hidden")
    return next(
        (kind for kind, words in _CUES.items() if not words.isdisjoint(names)), None
    )


def _build_ancestries(page: Page) -> dict[Element, _Ancestry]:
    wrappers = _find_layout_wrappers(page)
    ancestries = {None: _Ancestry()}
    for element in page.elements:
        inherited = ancestries[element.parent]
        cue = _match_cue(element)
        new_features = (
            {f"in {element.tag}", f"under {cue}"} if cue else {f"in {element.tag}"}
        )
        if cue in _NON_ARTICLE_CUES and element in wrappers:
            new_features, cue = {"in wrapper"}, None
        ancestries[element] = _Ancestry(
            inherited.features | new_features,
            cue or inherited.nearest_cue,
            inherited.is_marked or cue in _NON_ARTICLE_CUES,
        )
    return ancestries


def _find_layout_wrappers(page: Page) -> set[Element]:
    """Find elements wrapping a headline and most of the prose; their names only describe layout."""
    cum_headlines, cum_prose = [0], [0.0]
    for block in page.blocks:
        cum_headlines.append(cum_headlines[-1] + (block.element.tag == "h1"))
        cum_prose.append(cum_prose[-1] + _prose_length(block))
    return {
        element
        for element in page.elements
        if cum_headlines[element.end] - cum_headlines[element.first]
        >= min(cum_headlines[-1], 1)
        and cum_prose[element.end] - cum_prose[element.first]
        > cum_prose[-1] * (0.4 if cum_headlines[-1] else 0.9)
        and element.tag in ("div", "form", "main", "article", "section", "table", "td")
        and element.end - element.first > 1
    }


def _find_headline(page: Page, ancestries: dict[Element, _Ancestry]) -> int | None:
    """Return the index of the heading most likely to be the article title, not the site name."""

    def sort_key(index: int) -> tuple:
        block = page.blocks[index]
        ancestry = ancestries[block.element]
        in_content = "under content" in ancestry.features
        return (
            ancestry.is_marked,
            block.link_share > 0.5,
            block.element.tag,
            not in_content,
            index,
        )

    heading_indices = (
        i for i, block in enumerate(page.blocks) if block.element.tag in ("h1", "h2")
    )
    return min(heading_indices, key=sort_key, default=None)


def _find_densest_element(page: Page, candidate_indices: list[int]) -> Element:
    """Find the element with the most prose; paragraphs one level deeper get half weight."""
    scores = defaultdict(float)
    for i in candidate_indices:
        container = _container(page.blocks[i])
        scores[container] += _prose_length(page.blocks[i])
        if container.parent:
            scores[container.parent] += _prose_length(page.blocks[i]) / 2
    return max(scores, key=scores.get, default=page.elements[0])


def _find_lead_containers(
    page: Page, candidate_indices: list[int], headline_index: int | None
) -> tuple[Element, Element]:
    """Return the first prose container after the headline, and their lowest common ancestor."""
    following_blocks = [
        page.blocks[i]
        for i in candidate_indices
        if headline_index is None or i > headline_index
    ]
    prose_blocks = (
        block for block in following_blocks if _prose_length(block) >= _PROSE_CHARS
    )
    opening = lead = _container(next(prose_blocks, page.blocks[headline_index or 0]))
    while lead.parent and (
        lead.first > headline_index
        if headline_index is not None
        else _is_single_block(lead)
    ):
        lead = lead.parent
    return opening, lead


def _is_single_block(element: Element) -> bool:
    return element.end - element.first == 1 and element.tag not in ("article", "main")


def _container(block: Block) -> Element:
    element = block.element
    return element.parent if element.parent and _is_single_block(element) else element


def _prose_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)
