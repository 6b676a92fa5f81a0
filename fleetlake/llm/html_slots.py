"""Select the article content from a page's template slots."""

from collections import Counter
from collections.abc import Mapping, Set
from dataclasses import dataclass, field

from fleetlake.llm.html_outline import Block, Element, Outline

# Elements that structure prose rather than page layout.
_PARAGRAPH_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
_PROSE_TAGS = _PARAGRAPH_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol pre table tbody tfoot thead tr "
    "ul".split()
)
_ARTICLE_BONUS = 4


@dataclass(frozen=True)
class Template:
    """Token statistics inferred from a host's pages. Empty by default.

    ``fixed`` holds the template's static text tokens. ``usual_chars`` maps each layout element to
    its average length of non-template text. ``stock`` holds the boilerplate elements, which
    mostly rotate through a few repeated texts.
    """

    fixed: Set[int] = frozenset()
    usual_chars: Mapping[int, float] = field(default_factory=dict)
    stock: Set[int] = frozenset()


def find_containers(outline: Outline) -> dict[Element, Element]:
    """Map each element to its nearest layout container, which may be the element itself."""
    containers: dict[Element, Element] = {}
    for element in outline.elements:
        is_content_root = element.parent is None or element.tag in ("article", "main")
        is_paragraph = not is_content_root and (
            element.is_leaf or element.tag in _PROSE_TAGS
        )
        containers[element] = containers[element.parent] if is_paragraph else element
    return containers


def extract_article_text(outline: Outline, template: Template) -> str:
    """Return the article's text blocks in document order, joined by spaces.

    Containers are scored by their average text length in the template, so a long comment cannot
    outweigh a short article. Elements missing from the template are scored on this page alone.
    The template is ignored if it would remove all text, as on a host whose pages are duplicates.
    """
    blocks = [block for block in outline.blocks if not block.element.furniture]
    if not (slots := [block for block in blocks if block.token not in template.fixed]):
        slots, template = blocks, Template()
    containers = find_containers(outline)
    plain_chars, total_chars = Counter(), Counter()
    for block in slots:
        plain_chars[containers[block.element]] += block.plain_chars
        total_chars[containers[block.element]] += len(block.text)
    h1_containers = {
        containers[block.element] for block in slots if block.element.tag == "h1"
    }

    def score_container(element: Element) -> float:
        bonus = _ARTICLE_BONUS if element.article or element in h1_containers else 1
        return bonus * template.usual_chars.get(element.token, plain_chars[element])

    candidates = [
        element
        for element in outline.elements
        if containers[element] is element and not element.furniture
    ]
    body = max(candidates, key=score_container)
    region = _find_article_region(outline, body, body.parent in h1_containers)
    article_blocks = _find_heading_blocks(slots, region, containers) + [
        block for block in slots if block.element in region
    ]
    has_paragraphs = any(block.element.tag == "p" for block in article_blocks)

    def is_boilerplate(block: Block) -> bool:
        """Return whether the block is part of a link list or an ad between paragraphs."""
        element = block.element
        container = containers[block.element]
        if (
            container is not body
            and container not in h1_containers
            and 2 * plain_chars[container] < total_chars[container]
        ):
            return True
        if element.tag in _PARAGRAPH_TAGS:
            return False
        is_menu = not element.article and 4 * block.plain_chars < len(block.text)
        is_advert = (
            has_paragraphs and element.tag == "div" and element.token in template.stock
        )
        return is_menu or is_advert

    return " ".join(block.text for block in article_blocks if not is_boilerplate(block))


def _find_article_region(
    outline: Outline, body: Element, below_headline: bool
) -> set[Element]:
    """Return all elements in the enclosing article, or else in ``body`` and its matching siblings.

    Unnamed siblings match only if they appear under the same headline.
    """
    region = set()
    for element in outline.elements:
        matches_body = element.token == body.token or (
            below_headline and body.unnamed and element.unnamed
        )
        is_section = matches_body and element.parent is body.parent
        if is_section or element is body.article or element.parent in region:
            region.add(element)
    return region


def _find_heading_blocks(
    slots: list[Block], region: set[Element], containers: Mapping[Element, Element]
) -> list[Block]:
    """Return the headline and lead blocks preceding ``region``, unless it has its own headline."""
    if any(block.element.tag == "h1" and block.element in region for block in slots):
        return []
    heading: list[Block] = []
    for block in slots:
        if block.element in region:
            return heading
        in_headline_container = (
            heading and containers[block.element] is containers[heading[0].element]
        )
        if block.element.tag == "h1":
            heading = [block]
        elif in_headline_container and block.element.tag in _PROSE_TAGS:
            heading.append(block)
    return []
