"""Extract features for the blocks of a page from their ancestors, text and position."""

import re
from typing import NamedTuple

from milepost.llm.html_blocks import Block, Element, Page

# Keywords commonly used in class, id and role attributes, grouped by the page section they indicate.
ROLE_WORDS = {
    "menu": "menu nav navbar navigation topnav menubar breadcrumb breadcrumbs crumbs pagination pager toolbar skip",
    "header": "header masthead topbar head hdr logo brand banner",
    "footer": "footer foot ftr contentinfo copyright colophon legal imprint",
    "sidebar": "sidebar side aside rail widget complementary related recommended popular trending teaser tags",
    "notice": "notice cookie cookies consent gdpr alert modal popup overlay dialog paywall disclaimer",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle promo promotion sponsor sponsored",
    "form": "form newsletter subscribe signup login search share sharing social",
    "comments": "comment comments reply replies respond responses discussion thread feedback reactions",
    "article": "article content main post entry story text body prose",
}
ROLE_TAGS = {
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "dialog": "notice",
    "form": "form",
    "button": "form",
    "article": "article",
    "main": "article",
}
_ROLE_OF_WORD = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}

# Phrases that are common in the boilerplate around articles.
_BOILERPLATE_PHRASE = re.compile(
    r"©|rights reserved|cookies|privacy policy|terms of|advertisement|sponsored|subscribe|newsletter|sign (?:in|up)|"
    r"log ?in\b|read more|share this|\breply\b|\bcomments?\b|(?:says|wrote):"
)
_SHORT_TEXT = 256


class Context(NamedTuple):
    """The `features` an element inherits from its ancestors, and the innermost `role` among them."""

    features: frozenset[str]
    role: str


def block_contexts(page: Page) -> list[Context]:
    """Return the context of each block."""
    contexts = [Context(frozenset(), "none")]
    cache: dict[tuple, Context] = {}
    wrappers = _find_article_wrappers(page)
    for element in page.elements[1:]:
        tag_and_names = (
            ("div", ()) if element in wrappers else (element.tag, element.names)
        )
        key = contexts[element.parent.number], *tag_and_names
        if key not in cache:
            cache[key] = _child_context(*key)
        contexts.append(cache[key])
    return [contexts[block.element.number] for block in page.blocks]


def block_features(page: Page) -> list[list[str]]:
    """Return the feature names for each block."""
    blocks = page.blocks
    contexts = block_contexts(page)
    h1_indices = [
        i
        for i, block in enumerate(blocks)
        if "in:h1" in contexts[i].features and block.link_share < 1
    ]
    title_index = next(
        (i for i in h1_indices if contexts[i].role in ("article", "none")),
        h1_indices[-1] if h1_indices else None,
    )
    has_article = any(context.role == "article" for context in contexts)
    containers = _containers(page)
    core = _densest_element(page, contexts, containers)
    core_distances = _common_ancestor_distances(page, core)
    title_distances = (
        None
        if title_index is None
        else _common_ancestor_distances(
            page, containers[blocks[title_index].element.number]
        )
    )

    all_features = []
    for index, (block, context) in enumerate(zip(blocks, contexts)):
        element = block.element
        features = [
            "bias",
            *context.features,
            *_text_features(block),
            f"tag:{element.tag}",
            f"role:{context.role}",
            f"role:{context.role}/page_has_article:{has_article}",
            f"from_core:{core_distances[element.number]}",
            f"in_core_itself:{containers[element.number] is core}",
        ]
        if title_index is not None:
            position = (
                "before"
                if index < title_index
                else "at" if index == title_index else "after"
            )
            features += [
                f"{position}_title",
                f"{position}_title:{title_distances[element.number]}",
            ]
        if index in (0, len(blocks) - 1):
            features.append("last" if index else "first")
        all_features.append(features)
    return all_features


def _find_article_wrappers(page: Page) -> set[Element]:
    """Find ancestors of the article containing the headline that only look like boilerplate, e.g. "has-sidebar"."""
    articles: list[Element | None] = [None]
    for element in page.elements[1:]:
        article = articles[element.parent.number]
        if article and element.tag == "h1":
            ancestors = set()
            while article := article.parent:
                ancestors.add(article)
            return {
                node
                for node in ancestors
                if _own_role(node.tag, node.names) not in (None, "article", "header")
            }
        articles.append(
            element if _own_role(element.tag, element.names) == "article" else article
        )
    return set()


def _own_role(tag: str, names: tuple[str, ...]) -> str | None:
    """Infer a role from an element's tag and names. Boilerplate keywords take precedence, as in "comment-body"."""
    if not names:
        return ROLE_TAGS.get(tag)
    roles = {ROLE_TAGS.get(tag), *map(_ROLE_OF_WORD.get, names)}
    return next((role for role in ROLE_WORDS if role in roles), None)


def _child_context(parent: Context, tag: str, names: tuple[str, ...]) -> Context:
    if tag in ("html", "body"):
        return parent
    role = _own_role(tag, names)
    # An article's own header is not boilerplate, and teasers and comments are not article content.
    belongs_to_article = {
        "in:article",
        "in:main",
    } & parent.features or "article" in map(_ROLE_OF_WORD.get, names)
    if tag == "main" or (
        role == "header" and parent.role == "article" and belongs_to_article
    ):
        role = "article"
    if (
        role == "article"
        and tag != "main"
        and parent.role in ("comments", "sidebar", "notice", "advert", "footer")
    ):
        role = parent.role
    own_features = [f"in:{tag}", f"under:{role}"] if role else [f"in:{tag}"]
    if role not in (None, "article"):
        own_features.append("under_furniture")
    return Context(parent.features.union(own_features), role or parent.role)


def _text_features(block: Block) -> list[str]:
    text = block.text
    last_char = text[-1]
    features = [
        f"length:{min(len(text).bit_length(), 10)}",
        f"links:{round(3 * block.link_share + 0.49)}",
        (
            "ends:sentence"
            if last_char in ".!?。"
            else "ends:word" if last_char.isalnum() else "ends:sign"
        ),
    ]
    if len(text) < _SHORT_TEXT and _BOILERPLATE_PHRASE.search(text.lower()):
        features.append("stock_phrase")
    return features


def _containers(page: Page) -> list[Element]:
    """For each element, return the nearest ancestor-or-self that contains more than one block."""
    block_counts = [0] * len(page.elements)
    for block in page.blocks:
        block_counts[block.element.number] += 1
    for element in page.elements[:0:-1]:
        block_counts[element.parent.number] += block_counts[element.number]
    containers = page.elements[:1]
    for element in page.elements[1:]:
        containers.append(
            element
            if block_counts[element.number] > 1
            else containers[element.parent.number]
        )
    return containers


def _densest_element(
    page: Page, contexts: list[Context], containers: list[Element]
) -> Element:
    """Return the element whose own blocks have the most non-link text, downweighting text in boilerplate roles."""
    scores = [0.0] * len(page.elements)
    for block, context in zip(page.blocks, contexts):
        weight = 1 if context.role in ("article", "none") else 0.01
        scores[containers[block.element.number].number] += (
            weight * len(block.text) * (1 - block.link_share)
        )
    return page.elements[scores.index(max(scores))]


def _common_ancestor_distances(
    page: Page, origin: Element, max_distance: int = 3
) -> list[int]:
    """Return the distance from `origin` to its lowest common ancestor with each element, capped at `max_distance`."""
    ancestor_distances, ancestor = {}, origin
    while ancestor is not None and len(ancestor_distances) < max_distance:
        ancestor_distances[ancestor.number] = len(ancestor_distances)
        ancestor = ancestor.parent
    distances = [ancestor_distances.get(0, max_distance)]
    for element in page.elements[1:]:
        distances.append(
            ancestor_distances.get(element.number, distances[element.parent.number])
        )
    return distances
