"""Main text extraction from web pages using composite text density.

After boilerplate removal, the element with the highest density sum is the article's main container.
The lowest density on its path to the body is the threshold for including siblings along that path
and for keeping link lists inside the article. Pages are processed row by row, in time linear in
their size.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matweave.llm.batches import to_utf8_bytes, sliced_udf
from matweave.llm.density import Measure, measured
from matweave.llm.dom import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    STRUCTURE_TAGS,
    Element,
    parse_html,
)
from matweave.llm.furniture import remove_boilerplate

_WHITESPACE_PATTERN = re.compile(r"[\t-\r]\s*| \s+", re.ASCII)
# Minimum article length (more than a byline and a summary), and the density sum multiplier near the title.
_ARTICLE_CHARS, _TITLE_BONUS = 400, 6
# Density sum multiplier for <article> elements.
_ARTICLE_BONUS = 2


def _is_article_continuation(
    sibling: Element, part: Element, measures: dict[Element, Measure], threshold: float
) -> bool:
    """Return whether a sibling of an article part is another part of the same kind, its title or body text."""
    measure = measures[sibling]
    is_dense = measure.density >= threshold or (
        not measure.links and part.parent.tag != "body"
    )
    if (
        sibling.kind() == part.kind()
        and is_dense
        and ("class" in part.attributes or part.tag in ("section", "td"))
    ):
        return True
    # A part containing the title is a complete article, so only siblings of the same kind can extend it.
    is_text = is_dense and sibling.tag in PARAGRAPH_TAGS | STRUCTURE_TAGS
    return not measures[part].has_title and (
        is_text or (measure.has_title and measure.link_chars < measure.plain_chars)
    )


def _find_title_containers(measures: dict[Element, Measure]) -> list[Element]:
    """Return the innermost containers that have both a title and article-length text."""
    title_chars = max(
        (measure.chars for element, measure in measures.items() if element.tag == "h1"),
        default=0,
    )
    innermost, ancestors = [], set()
    for element, measure in measures.items():
        has_text = measure.plain_chars > title_chars + _ARTICLE_CHARS
        if element in ancestors:
            ancestors.add(element.parent)
        elif measure.has_title and has_text and element.tag in CONTAINER_TAGS:
            innermost.append(element)
            ancestors.add(element.parent)
    return innermost[::-1]


def _find_containers_after_lead(
    container: Element, measures: dict[Element, Measure]
) -> list[Element]:
    """Return article-length containers after the enclosing <article>, if it has only a title and a lead paragraph."""
    article = next(
        (element for element in container.path_to_root() if element.tag == "article"),
        None,
    )
    if (
        not article
        or not measures[article].has_title
        or sum(e.tag == "p" for e in article.subtree()) > 1
    ):
        return []
    siblings = article.parent.elements()
    following = (
        element
        for sibling in siblings[siblings.index(article) + 1 :]
        for element in sibling.subtree()
    )
    return [
        e
        for e in following
        if e.tag in CONTAINER_TAGS and measures[e].plain_chars > _ARTICLE_CHARS
    ]


def _find_main_container(measures: dict[Element, Measure]) -> Element:
    """Return the container with the highest density sum, with bounded bonuses for the title and <article> tags."""

    def score(element: Element) -> float:
        return measures[element].density_sum * (
            _ARTICLE_BONUS if element.tag == "article" else 1
        )

    def find_best_container(elements: Iterable[Element]) -> Element:
        return max((e for e in elements if e.tag in CONTAINER_TAGS), key=score)

    best = find_best_container(reversed(measures))
    if title_containers := _find_title_containers(measures):
        candidate = find_best_container(
            element for container in title_containers for element in container.subtree()
        )
        if _TITLE_BONUS * measures[candidate].density_sum >= measures[best].density_sum:
            best = candidate
    # Notices can make a wrapper outscore a short article, so descend into wrappers with no paragraphs of their own.
    while (
        not any(child.tag in PARAGRAPH_TAGS for child in best.elements())
        and best.elements()
    ):
        largest = max(best.elements(), key=lambda child: measures[child].plain_chars)
        has_enough_text = 3 * measures[largest].plain_chars > measures[best].plain_chars
        if not (
            largest.tag in CONTAINER_TAGS
            and measures[largest].has_title
            and has_enough_text
        ):
            break
        best = find_best_container(largest.subtree())
    # Ignore bonuses when comparing a lead with the article body that follows it.
    return max(
        [best, *_find_containers_after_lead(best, measures)],
        key=lambda element: measures[element].density_sum,
    )


def _find_article_parts(
    measures: dict[Element, Measure],
) -> tuple[list[Element], float]:
    """Return the article's subtrees in document order, and the density threshold."""
    path = list(_find_main_container(measures).path_to_root())
    threshold = min(measures[element].density for element in path)
    # Expand to the enclosing <article>, if any. The threshold still removes its link-heavy blocks.
    path = path[
        next((idx for idx, element in enumerate(path) if element.tag == "article"), 0) :
    ]

    parts = deque(path[:1])
    for part in takewhile(lambda element: not measures[element].has_main, path[:-1]):
        siblings = part.parent.elements()
        is_continuation = partial(
            _is_article_continuation, part=part, measures=measures, threshold=threshold
        )
        before, after = (
            reversed(siblings[: siblings.index(part)]),
            siblings[siblings.index(part) + 1 :],
        )
        if any(child.tag in HEADING_TAGS for child in parts[0].elements()[:1]):
            # The article already has a heading, so stop at a menu: any title before it is the site title.
            before = takewhile(
                lambda sibling: not _is_link_heavy_block(
                    sibling, measures[sibling], threshold
                ),
                before,
            )
        parts.extendleft(filter(is_continuation, before))
        # Content after the top-level layout wrapper is the page footer.
        if part is path[0] or part.parent.tag != "body":
            parts.extend(filter(is_continuation, after))
        else:
            parts.extend(
                sibling
                for sibling in after
                if sibling.kind() == part.kind() and is_continuation(sibling)
            )
    return list(parts), threshold


def _is_link_heavy_block(block: Element, measure: Measure, threshold: float) -> bool:
    """Return whether the block is a list or container made up mostly of links.

    A paragraph, list item or cell consisting of a single link counts as article text.
    """
    is_container = block.tag == "div" or (
        measure.links > 1 and block.tag not in PARAGRAPH_TAGS
    )
    return (
        is_container
        and measure.link_chars > 2 * measure.plain_chars
        and measure.density <= threshold
    )


def _iter_block_texts(
    parts: list[Element], measures: dict[Element, Measure], threshold: float
) -> Iterator[str]:
    """Yield the text of each block in document order. None on the stack marks a block boundary."""
    stack: list[Element | str | None] = [None, *reversed(parts)]
    fragments: list[str] = []
    while stack:
        node = stack.pop()
        if node is None:
            yield _WHITESPACE_PATTERN.sub(" ", "".join(fragments)).strip()
            fragments.clear()
        elif isinstance(node, str):
            fragments.append(node)
        elif node.tag == "br":
            fragments.append(" ")
        elif node.tag not in BLOCK_TAGS:
            stack += reversed(node.children)
        elif _is_link_heavy_block(node, measures[node], threshold):
            stack.append(None)
        else:
            stack += [None, *reversed(node.children), None]


def extract_article_text(html: str) -> str:
    """Extract a page's article text, with one line per block and blank lines between blocks."""
    body = parse_html(html)
    remove_boilerplate(body)
    measures = measured(body)
    parts, threshold = _find_article_parts(measures)
    return "\n\n".join(filter(None, _iter_block_texts(parts, measures, threshold)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace ``text``, the article extracted from the full ``html``, and ``n_chars``, its code point count.

    Character references are decoded, and whitespace runs and line breaks within a block collapse to
    one space. Null, empty and textless pages produce an empty string. Ties between candidate containers
    go to the outermost, then the first. All rows and other columns are preserved.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_article_text(html.decode(errors="replace"))
                for html in to_utf8_bytes(batch)
            ],
            pa.string(),
        )

    extracted = pages.withColumn("text", sliced_udf(extract_batch, "string")("html"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))
