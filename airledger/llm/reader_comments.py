"""Detect reader comment threads that have no identifying class or id.

Comments are prose, so text and punctuation ratios cannot separate them from the article. Detection
uses structure instead: they follow the article, under a comment heading or as entries with bylines.
"""

import re
from collections import defaultdict
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from airledger.llm.markup import HEADINGS, Element, TextNode

# Comment section headings in English, German, French and Spanish, with an optional comment count.
_COMMENT_HEADING = re.compile(
    r"[\W\d]*+(?:(?:readers?'? |user )?comments?|(?<=\d )(?:repl(?:y|ies)|responses?)"
    r"|leave a (?:comment|reply)|kommentare?|commentaires?|comentarios?)[\W\d]*+",
    re.IGNORECASE,
)
_SIGNATURE_TAGS = ("cite", "time")
_BYLINE_CHARS = 60


class LeadingBlock(NamedTuple):
    """An element's first text block. `before` counts the non-link characters preceding it."""

    tag: str
    text: str
    is_byline: bool
    before: int


def find_comment_threads(
    text_nodes: list[TextNode], min_article_chars: int
) -> set[Element]:
    """Find comment-only elements preceded by at least `min_article_chars` of non-link text."""
    leading_blocks = _find_leading_blocks(text_nodes)
    heading_parents = {
        elem.block.parent for _, elem, _ in text_nodes if elem.block.tag in HEADINGS
    }
    entries_by_parent = defaultdict(list)
    for element, block in leading_blocks.items():
        is_entry = element.tag == "article" or element.tag == "div" and block.is_byline
        has_heading = block.tag in HEADINGS or element in heading_parents
        if is_entry and not has_heading and element.size > len(block.text):
            entries_by_parent[element.parent].append(element)

    def is_thread(element: Element, block: LeadingBlock) -> bool:
        heading = block.text if block.tag in HEADINGS else ""
        entries = entries_by_parent.get(element, [])
        if _COMMENT_HEADING.fullmatch(heading):
            return True
        same_tag_and_class = (
            len({(entry.tag, entry.attributes.get("class")) for entry in entries}) == 1
        )
        covers_element = (
            sum(entry.size for entry in entries) + len(heading) >= element.size
        )
        return len(entries) > 1 and same_tag_and_class and covers_element

    return {
        element
        for element, block in leading_blocks.items()
        if block.before >= min_article_chars and element.size > len(block.text)
        if is_thread(element, block)
    }


def _find_leading_blocks(text_nodes: list[TextNode]) -> dict[Element, LeadingBlock]:
    leading_blocks, preceding_chars = {}, 0
    for _, block_nodes in groupby(
        (node for node in text_nodes if not node[2].isspace()), itemgetter(0)
    ):
        _, elements, fragments = zip(*block_nodes)
        element = elements[0]
        text = "".join(fragments).strip()
        has_attribution = any(
            elem.in_link or elem.tag in _SIGNATURE_TAGS for elem in elements
        )
        block = LeadingBlock(
            element.block.tag,
            text,
            has_attribution and len(text) <= _BYLINE_CHARS,
            preceding_chars,
        )
        while element and element not in leading_blocks:
            leading_blocks[element], element = block, element.parent
        preceding_chars += sum(
            len(fragment)
            for elem, fragment in zip(elements, fragments)
            if not elem.in_link
        )
    return leading_blocks
