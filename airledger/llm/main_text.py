"""Extract the main text of web pages using tag-path ratios.

An article's paragraphs share one tag path from the root, which has a lot of text and punctuation in
few containers. Menus, teasers and comments have little text across many containers. Both counts
are summed per path and fused into a score. Scores are smoothed over neighbouring paths to boost an
article's headings and lists, and paths that score close to the maximum are kept.

Markup hints such as `<nav>` or `class="cookie-notice"` are applied first, because ratios alone
cannot distinguish a one-line article from a two-line advert. Pages are processed independently, so
the job needs no shuffle.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.corpus import read_corpus, utf8_bytes
from airledger.llm.markup import HEADINGS, Element, TextNode, parse
from airledger.llm.reader_comments import find_comment_threads

# A path is kept if its smoothed score is at least this fraction of the best score.
THRESHOLD = 0.45

# Fraction of a score propagated to a parent or child layout box, and to a parent in an article.
_SPILL, _SPILL_IN_ARTICLE = 0.3, 0.9
# Weights for paths outside an explicitly marked article and outside an inferred one.
_OUTSIDE_MARKED, _OUTSIDE_INFERRED = 0.02, 0.25
_ARTICLE_CHARS, _COLUMN_CHARS = 80, 200
_MAX_LINK_DENSITY = 0.5
# Minimum fused score at which prose in a marked article is always kept (about forty words).
_SECTION_SCORE = 100

# Tags, roles and class or id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer label menu nav object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disqus foot footer form gdpr login masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply share sidebar signup social sponsor sponsored subscribe toolbar topbar trending""".split()
)
_ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])
# Tags that structure text content, as opposed to page layout tags.
_STRUCTURED_CONTENT_TAGS = HEADINGS | frozenset(
    "blockquote dl figure pre table".split()
)
_LIST_TAGS = frozenset(["dl", "ol", "table", "ul"])
_PROSE_TAGS = _STRUCTURED_CONTENT_TAGS | frozenset(
    "caption dd details dt figcaption li ol p summary tbody td tfoot th thead tr ul".split()
)

_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？،؟।]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(r"\b(?:has|no|with)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class TagPath:
    """Aggregated text block statistics for a tag path. `box` is the path to its last layout tag."""

    tag: str
    parent: "TagPath | None"
    in_article: bool
    box: "TagPath | None" = None
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    containers: set[Element] = field(default_factory=set)

    def fused_score(self) -> float:
        """Return the geometric mean of text and punctuation per container, weighted toward text."""
        container_count = max(len(self.containers), 1)
        return (self.chars / container_count) ** 0.75 * (
            1 + self.marks / container_count
        ) ** 0.25


def main_text(html: Column, threshold: float = THRESHOLD) -> Column:
    """Extract the article text from a full page, removing boilerplate, markup and reader comments.

    Character references are decoded, whitespace and single line breaks within a block collapse to
    one space, and blocks are joined in document order with a blank line. Returns an empty string
    if the page is null or has no article.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        sources = (page.as_py().decode("utf-8-sig", "replace") for page in pages)
        return pa.array(
            ["\n\n".join(extract_content_blocks(s, threshold)) for s in sources],
            pa.string(),
        )

    return extract(utf8_bytes(html))


def extract_main_texts(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and `n_chars` for every row, including duplicates.

    Null ids and urls pass through, other columns are ignored, and empty input returns no rows.
    Paths that tie for the best score are all kept.
    """
    texts = pages.select(
        "page_id", "url", main_text(F.col("html"), threshold).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def extract_content_blocks(html: str, threshold: float = THRESHOLD) -> list[str]:
    elements, text_nodes = parse(html)
    elements = _remove_boilerplate(
        elements, find_comment_threads(text_nodes, _ARTICLE_CHARS)
    )
    articles, outside_weight = _find_articles(elements)
    paths = _tag_paths(elements, articles)
    blocks = _measure_blocks(text_nodes, paths)
    scores = _smoothed_scores(
        list(dict.fromkeys(paths.values())), blocks, outside_weight
    )
    return [text for path, text in blocks if scores[path] >= threshold]


def _attribute_tokens(element: Element, *attributes: str) -> frozenset[str]:
    """Tokenize the given attributes' values, ignoring state classes such as has-sidebar."""
    values = " ".join(element.attributes.get(name, "") for name in attributes).strip()
    return frozenset(
        map(str.lower, values and _NAME_WORD.findall(_STATE_CLASS.sub("", values)))
    )


def _elements_containing_tags(
    elements: list[Element], tags: tuple[str, ...]
) -> set[Element]:
    """Return the elements whose tag is in `tags`, along with their ancestors."""
    matches = set()
    for element in reversed(elements):
        if element.tag in tags or element in matches:
            matches.update((element, element.parent))
    return matches


def _is_never_content(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def _remove_boilerplate(
    elements: list[Element], comment_threads: set[Element]
) -> list[Element]:
    """Drop boilerplate and `comment_threads`, subtracting their sizes from ancestors in place.

    Boilerplate tokens are ignored in code and on wrappers with the headline and most of the page.
    """
    root, *descendants = elements
    with_headline = _elements_containing_tags(descendants, ("h1", "main"))
    removed_size_by_kept = {root: 0}
    in_article = set()
    in_code = set()
    for element in (
        element for element in descendants if element.parent in removed_size_by_kept
    ):
        tokens = _attribute_tokens(element, "class", "id") | {element.tag}
        if (
            element.parent in in_article
            or element.tag == "main"
            or tokens & _ARTICLE_WORDS
        ):
            in_article.add(element)
        if element.parent in in_code or element.tag in ("pre", "code"):
            in_code.add(element)
        is_wrapper = element in with_headline and 2 * element.size > root.size
        is_boilerplate = (
            tokens & _BOILERPLATE_WORDS and not is_wrapper and element not in in_code
        )
        is_page_header = "header" in tokens and element not in in_article
        is_comment_thread = element in comment_threads and element not in with_headline
        if (
            is_boilerplate
            or is_page_header
            or is_comment_thread
            or _is_never_content(element)
        ):
            removed_size_by_kept[element.parent] += element.size
        else:
            removed_size_by_kept[element] = 0
    for element in reversed(removed_size_by_kept):
        element.size -= removed_size_by_kept[element]
        if element.parent:
            removed_size_by_kept[element.parent] += removed_size_by_kept[element]
    return list(removed_size_by_kept)


def _find_articles(elements: list[Element]) -> tuple[set[Element], float]:
    """Return the article elements indicated by the markup and the weight for paths outside them.

    Prefers an `<article>` with a headline or over a third of the text, then the smallest element
    with a headline and enough body text, then `<main>`.
    """
    root, *descendants = elements
    with_headline = _elements_containing_tags(descendants, ("h1",))
    marked_articles = [element for element in descendants if element.tag == "article"]
    if articles := with_headline.intersection(marked_articles) or {
        e for e in marked_articles if 3 * e.size > root.size
    }:
        return articles, _OUTSIDE_MARKED

    headlines = {}
    for element in reversed(descendants):
        if element.tag == "h1" or element in headlines:
            headline = headlines.get(element, element)
            if element.size - headline.size >= _ARTICLE_CHARS or element.tag == "main":
                articles.add(element)
            else:
                headlines[element.parent] = headline
    return (
        articles or {element for element in descendants if element.tag == "main"},
        _OUTSIDE_INFERRED,
    )


def _tag_paths(
    elements: list[Element], articles: set[Element]
) -> dict[Element, TagPath]:
    """Map each element to the tag path of its block.

    Path segments with the same tag are distinguished by a layout box's classes, by whether the
    element is an article or a main column, and by whether a list is mostly links.
    """
    root, *descendants = elements
    column_threshold = max(root.size / 3, _COLUMN_CHARS)
    sole_child_tags = {e.parent: e.tag for e in descendants if e.size == e.parent.size}
    root_path = TagPath(root.tag, None, in_article=False)
    root_path.box = root_path
    paths, path_cache = {root: root_path}, {}
    for element in descendants:
        path = parent = paths[element.parent]
        if element.block is element:
            tag, is_article = element.tag, element in articles
            is_large = (
                element.size > column_threshold and sole_child_tags.get(element) != "p"
            )
            is_column = is_large and (
                tag == "td" or tag == "div" and not parent.in_article
            )
            is_prose = (
                tag in _PROSE_TAGS
                or sole_child_tags.get(element) in _STRUCTURED_CONTENT_TAGS
            )
            is_box = is_article or is_column or not is_prose
            is_menu = tag in _LIST_TAGS and element.link_size > element.size
            path_key = (
                parent,
                tag,
                is_article,
                is_column,
                is_menu,
                is_box and _attribute_tokens(element, "class"),
            )
            if (path := path_cache.get(path_key)) is None:
                path = path_cache[path_key] = TagPath(
                    tag, parent, parent.in_article or is_article
                )
                path.box = path if is_box else parent.box
        paths[element] = path
    return paths


def _measure_blocks(
    text_nodes: list[TextNode], paths: dict[Element, TagPath]
) -> list[tuple[TagPath, str]]:
    """Return a (path, text) pair for each text block and add its counts to the path's totals."""
    # A block's container is its nearest ancestor with more text than the block itself.
    containers: dict[Element, Element] = {}
    for element in paths:
        parent = element.parent or element
        has_all_parent_text = (
            parent.size + parent.link_size == element.size + element.link_size
        )
        containers[element] = containers.get(parent) if has_all_parent_text else parent

    blocks = []
    for _, block_nodes in groupby(
        (node for node in text_nodes if node[1] in paths), itemgetter(0)
    ):
        _, elements, fragments = zip(*block_nodes)
        if text := " ".join("".join(fragments).split()):
            link_text = "".join(
                fragment
                for element, fragment in zip(elements, fragments)
                if element.in_link
            )
            link_chars = min(len(" ".join(link_text.split())), len(text))
            path = paths[elements[0]]
            path.chars += len(text) - link_chars
            path.link_chars += link_chars
            path.marks += len(_PUNCTUATION.findall(text))
            path.containers.add(containers[elements[0].block])
            blocks.append((path, text))
    return blocks


def _smoothed_scores(
    paths: list[TagPath], blocks: list[tuple[TagPath, str]], outside_weight: float
) -> dict[TagPath, float]:
    """Return each path's score, normalized by the best score and boosted by neighbouring paths.

    Paths in one layout box share their maximum score, each box gains a fraction of its parent or
    child box's score, and a heading scores at least as high as the next block. An article's
    headline is always kept, as is a lead paragraph directly after it. In a marked article, a box
    with enough punctuated prose is also kept, regardless of the length of other sections.
    """
    prose_scores = {
        path: path.fused_score() * (1 if path.in_article else outside_weight)
        for path in paths
        if path.link_chars <= _MAX_LINK_DENSITY * (path.chars + path.link_chars)
    }
    max_score = max(prose_scores.values(), default=0) or 1
    box_scores = defaultdict(float)
    propagated_scores = defaultdict(float)
    for path, score in prose_scores.items():
        box_scores[path.box] = max(box_scores[path.box], score / max_score)
    nested_boxes = [(path, path.parent.box) for path in paths[1:] if path.box is path]
    for inner, outer in reversed(nested_boxes):
        decay = _SPILL_IN_ARTICLE if outer.in_article else _SPILL
        propagated_scores[outer] = max(
            propagated_scores[outer],
            decay * max(box_scores[inner], propagated_scores[inner]),
        )
    for inner, outer in nested_boxes:
        propagated_scores[inner] = max(
            propagated_scores[inner],
            _SPILL * max(box_scores[outer], propagated_scores[outer]),
        )

    scores = defaultdict(
        float,
        {
            path: box_scores[path.box] + propagated_scores[path.box]
            for path in prose_scores
        },
    )
    if outside_weight == _OUTSIDE_MARKED:
        punctuated_paths = (
            path for path in prose_scores if path.in_article and path.marks
        )
        sections = {
            path.box
            for path in punctuated_paths
            if path.fused_score() >= _SECTION_SCORE
        }
        scores.update(
            {
                path: max(scores[path], 1.0)
                for path in prose_scores
                if path.box in sections
            }
        )
    next_score = 0.0
    for path, _ in reversed(blocks):
        if path.tag == "h1" and path.in_article:
            scores[path] = 1.0
        elif path.tag in HEADINGS and (path in prose_scores or path.in_article):
            scores[path] = max(scores[path], next_score)
        next_score = scores[path]
    for (path, _), (next_path, _) in pairwise(blocks):
        if (
            path.tag == "h1"
            and next_path.tag == "p"
            and next_path.in_article
            and next_path in prose_scores
        ):
            scores[next_path] = max(scores[next_path], scores[path])
    return scores


def page_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the main text of every page in the corpus."""
    return extract_main_texts(read_corpus(spark, corpus, "pages"))
