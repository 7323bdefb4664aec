"""A minimal HTML parser that resolves the tag path of every text node in one linear pass.

Like a browser, it tolerates malformed input, such as missing or unmatched end tags and truncation.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset(["html", "head", "body"])
# End tag patterns for elements whose content is neither markup nor page text.
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_LONG_NUMERIC_CHARREF = re.compile(r"&#([0-9]{9,})")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `block` is the nearest block-level element; `size` counts non-link text."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    block: "Element | None" = None
    in_link: bool = False
    size: int = 0
    link_size: int = 0


TextNode = tuple[int, Element, str]


def parse(html: str) -> tuple[list[Element], list[TextNode]]:
    """Parse HTML into elements (parents first) and (block index, element, text) text nodes."""
    root = Element("body", {}, None)
    root.block = current = root
    elements, text_nodes, open_tags, block_index = [root], [], Counter(), 0

    def close_through(tags: tuple[str, ...] | frozenset[str]) -> None:
        nonlocal current
        while True:
            closed, current = current, current.parent
            open_tags[closed.tag] -= 1
            if closed.tag in tags:
                return

    after_break = False
    for text, is_end_tag, tag, attributes in _tokenize(html):
        if text:
            text_nodes.append((block_index, current, text))
            if current.in_link:
                current.link_size += len(text.strip())
            else:
                current.size += len(text.strip())
            after_break = after_break and text.isspace()
        if not tag or tag in _IMPLIED_TAGS:
            continue
        previous_block = current.block
        if tag == "br":
            text_nodes.append((block_index, current, " "))
        elif is_end_tag:
            tags = HEADINGS if tag in HEADINGS else (tag,)
            if any(open_tags[name] for name in tags):
                close_through(tags)
        else:
            while tag in _BLOCK_TAGS and _is_closed_by(current.block.tag, tag):
                close_through((current.block.tag,))
            if tag == current.tag == "a":
                close_through(("a",))
            if tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
                in_link = current.in_link or tag == "a" and "href" in attributes.lower()
                current = Element(
                    tag, _parse_attributes(attributes), current, current.block, in_link
                )
                current.block = current if tag in _BLOCK_TAGS else current.block
                elements.append(current)
                open_tags[tag] += 1
        block_index += (
            tag in _BLOCK_TAGS
            or current.block is not previous_block
            or tag == "br"
            and after_break
        )
        after_break = tag == "br"
    for element in reversed(elements[1:]):
        element.parent.size += element.size
        element.parent.link_size += element.link_size
    return elements, text_nodes


def _is_closed_by(open_tag: str, tag: str) -> bool:
    if open_tag in HEADINGS:
        return tag == "p" or tag in HEADINGS
    return open_tag == "p" or open_tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ())


def _tokenize(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (decoded preceding text, is end tag, tag name, raw attributes) tuples."""
    position = 0
    while match := _MARKUP.search(html, position):
        text = _decode_entities(html[position : match.start()])
        position = match.end()
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _RAW_TEXT_END:
            if not slash and not attributes.endswith("/"):
                position = _RAW_TEXT_END[tag].search(html, position).end()
            tag = ""
        yield text, bool(slash), tag, attributes
    yield _decode_entities(html[position:]), False, "", ""


def _decode_entities(text: str) -> str:
    """Decode HTML character references, truncating decimal ones to eight significant digits.

    Python rejects integer strings with thousands of digits, and eight already exceed the Unicode
    range.
    """
    if "&" not in text:
        return text
    return unescape(
        _LONG_NUMERIC_CHARREF.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(text)
    }
