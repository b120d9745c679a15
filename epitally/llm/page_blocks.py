"""Split an HTML page into the leaf blocks of its element tree and extract features for each."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# HTML tags, grouped by how they affect block segmentation.
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_CLOSED_BY_SAME_TAG = set("a dd dt li option td th tr".split())
_CONTAINERS = set(
    "article aside body div footer form header main nav section td".split()
)
_NON_RENDERED_TAGS = "script|style|title|textarea|noscript|template|iframe|svg"

# Common keywords in class, id and role attributes, grouped by the section type they indicate.
NAME_HINTS = {
    "content": "article content entry main post story text blog page body",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar skip",
    "frame": "header masthead topbar top footer foot bottom contentinfo copyright legal",
    "sidebar": "sidebar side aside widget related recommended complementary share social tags rail",
    "notice": "cookie cookies consent gdpr notice alert dialog modal popup newsletter subscribe",
    "advert": "ad ads adv advert advertisement adsbygoogle banner promo sponsor sponsored",
    "comments": "comment comments reply replies respond responses discussion disqus thread",
}
_WORD_TO_HINT = {
    word: hint for hint, words in NAME_HINTS.items() for word in words.split()
}

# All boilerplate types share one extra feature, so the model learns what they have in common once.
_BOILERPLATE_TRAITS = {
    f"in:{tag}" for tag in "aside button dialog footer form menu nav select".split()
}
_BOILERPLATE_TRAITS |= {f"named:{hint}" for hint in NAME_HINTS if hint != "content"}
_LANDMARKS = frozenset({"in:article", "in:main", "named:content"})

_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<unshown>{_NON_RENDERED_TAGS})(?=[\s>])(?:[^<>]*/>|.*?(?:</(?P=unshown)\s*>|\Z))
    | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTES = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_MISLEADING_NAMES = re.compile(
    r"\b(?:(?:has|with|no|tag)-[\w-]+|(?:article|entry|post)-header)"
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_NUMBER = re.compile(r"&#\d{100,};?")


class Element(NamedTuple):
    """An open HTML element, with its own and inherited traits and its enclosing containers."""

    tag: str
    block_tag: str
    traits: frozenset[str]
    container: int
    outer_container: int


class Block(NamedTuple):
    """The text between two block boundaries, with its element and link density."""

    text: str
    element: Element
    link_share: float


def leaf_blocks(page: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed.

    Any non-inline tag ends a block, including ``<br>``. Scripts, styles and comments are skipped.
    Unclosed tags and extra closing tags are tolerated, as in a browser.
    """
    blocks, parts = [], []
    for text, element, ends_block in _text_nodes(_OVERLONG_NUMBER.sub("�", page)):
        if text and (parts or not text.isspace()):
            parts.append((html.unescape(text), element))
        if ends_block and parts:
            raw = "".join(part for part, _ in parts)
            link_chars = sum(
                len(part) for part, parent in parts if "in:a" in parent.traits
            )
            if words := raw.split():
                blocks.append(
                    Block(
                        " ".join(words),
                        _longest_part_element(parts),
                        link_chars / len(raw),
                    )
                )
            parts = []
    return blocks


def block_features(blocks: list[Block]) -> Iterator[tuple[frozenset[str], list[str]]]:
    """Yield (ancestor features, text and position features) for each block of a page."""
    text_scores = Counter()
    for text, element, link_share in blocks:
        text_scores[element.container] += len(text) * (1 - link_share)
        text_scores[element.outer_container] += len(text) * (1 - link_share) / 2
    max_score = max(text_scores.values(), default=0) or 1
    ancestor_features = _ancestor_features({block.element.traits for block in blocks})

    for index, (text, element, link_share) in enumerate(blocks):
        container_score = max(
            text_scores[element.container], text_scores[element.outer_container] / 2
        )
        yield ancestor_features[element.traits], [
            f"tag:{element.block_tag}",
            f"length:{min(len(text).bit_length() // 2, 4)}",
            f"links:{round(link_share * 2)}",
            f"sentence:{text[-1] in '.!?'}",
            f"copyright:{'©' in text}",
            f"prose:{round(3 * container_score / max_score)}",
            f"place:{4 * index // len(blocks)}",
        ]


def _ancestor_features(
    trait_sets: set[frozenset[str]],
) -> dict[frozenset[str], frozenset[str]]:
    """Map each distinct trait set to its features, relative to the other trait sets on the page.

    A form or named container that encloses every block is treated as a wrapper, not boilerplate.
    """
    landmarks = _LANDMARKS & frozenset().union(*trait_sets)
    wrappers = (
        _BOILERPLATE_TRAITS.intersection(*trait_sets) if len(trait_sets) > 2 else set()
    )
    features = {}
    for traits in trait_sets:
        missing_landmarks = {f"not {landmark}" for landmark in landmarks - traits}
        role = f"furniture:{bool(traits & _BOILERPLATE_TRAITS - wrappers)} marked:{bool(traits & landmarks)}"
        features[traits] = traits - wrappers | missing_landmarks | {role}
    return features


def _longest_part_element(parts: list[tuple[str, Element]]) -> Element:
    return max(parts, key=lambda part: len(part[0]))[1]


def _text_nodes(page: str) -> Iterator[tuple[str, Element, bool]]:
    """Yield the visible text before each markup token, its element, and whether it ends a block."""
    stack = [Element("", "", frozenset(), 0, 0)]
    open_counts = Counter()
    offset = 0

    def close_tag(tag: str) -> None:
        target_count = max(open_counts[tag] - 1, 0)
        while open_counts[tag] > target_count:
            open_counts[stack.pop().tag] -= 1

    for markup in _MARKUP.finditer(page):
        tag, parent = (markup["tag"] or "").lower(), stack[-1]
        tag = "heading" if tag in _HEADINGS else tag
        is_block = bool(tag) and tag not in _INLINE
        yield (
            "" if "hidden" in parent.traits else page[offset : markup.start()]
        ), parent, is_block
        offset = markup.end()
        if markup["closes"]:
            close_tag(tag)
        elif tag and tag not in _VOID:
            if is_block and parent.block_tag in ("p", "head"):
                close_tag(parent.block_tag)
            if tag in _CLOSED_BY_SAME_TAG and tag in (
                stack[-1].tag,
                stack[-1].block_tag,
            ):
                close_tag(tag)
            stack.append(_child(stack[-1], tag, markup["attributes"], offset))
            open_counts[tag] += 1
    yield "" if "hidden" in stack[-1].traits else page[offset:], stack[-1], True


def _child(parent: Element, tag: str, attributes: str, position: int) -> Element:
    own_traits = {f"in:{tag}"} if tag == "a" or tag not in _INLINE else set()
    # Skip attributes on <html> and <body>, which often describe everything on the page.
    if tag not in ("html", "body") and attributes:
        own_traits.update(_attribute_traits(attributes))
    traits = parent.traits | own_traits
    if tag == "main":
        traits -= _BOILERPLATE_TRAITS
    elif own_traits & _BOILERPLATE_TRAITS:
        traits -= _LANDMARKS
    if tag in _CONTAINERS:
        return Element(tag, tag, traits, position, parent.container)
    block_tag = parent.block_tag if tag in _INLINE else tag
    return Element(tag, block_tag, traits, parent.container, parent.outer_container)


def _attribute_traits(attributes: str) -> Iterator[str]:
    if "hidden" in _QUOTED.sub("", attributes).replace("=", " ").split():
        yield "hidden"
    if _HIDDEN_STYLE.search(attributes):
        yield "hidden"
    words = _NAME_WORDS.findall(
        _MISLEADING_NAMES.sub("", " ".join(_NAME_ATTRIBUTES.findall(attributes)))
    )
    hints = {_WORD_TO_HINT.get(word.lower()) for word in words} - {None}
    # Other hints take precedence over "content", so "post-comments" counts as comments.
    yield from (f"named:{hint}" for hint in hints - {"content"} or hints)
