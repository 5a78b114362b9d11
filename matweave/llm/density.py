"""Composite text density (Sun, Song and Liao, SIGIR 2011) for DOM elements.

An element's density is its characters per tag, penalised by its proportion of links. Its density sum
is the total density of its children, and is highest for elements with many sibling paragraphs as children.
"""

import math
from dataclasses import dataclass

from matweave.llm.dom import BLOCK_TAGS, Element


@dataclass(slots=True)
class Measure:
    """Text, tag and link statistics for an element's subtree."""

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    links: int = 0
    has_title: bool = False
    has_main: bool = False
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def plain_chars(self) -> int:
        return self.chars - self.link_chars

    def add(self, part: "Measure") -> None:
        self.chars += part.chars
        self.tags += part.tags + 1
        self.link_chars += part.link_chars
        self.links += part.links
        self.has_title |= part.has_title
        self.has_main |= part.has_main


def composite_density(stats: Measure, body_stats: Measure) -> float:
    """Return characters per tag, weighted by a log factor that is large for plain text and zero for link-only text."""
    if not stats.chars:
        return 0.0
    tags = max(stats.tags, 1)
    plain_chars = max(stats.plain_chars, 1)
    link_penalty = (
        stats.chars / plain_chars * stats.link_chars
        + max(body_stats.link_chars, 1) / body_stats.chars * stats.chars
    )
    text_to_link_ratio = (
        stats.chars / max(stats.link_chars, 1) * tags / max(stats.links, 1)
    )
    return (
        stats.chars
        / tags
        * math.log(max(text_to_link_ratio, 1), math.log(link_penalty + math.e))
    )


def counted(elements: list[Element]) -> dict[Element, Measure]:
    """Compute counts, but not densities, for a subtree's elements. The result lists children before parents."""
    measures = {}
    for element in reversed(elements):
        is_main = "main" in (element.tag, element.attributes.get("role"))
        stats = measures[element] = Measure(
            has_title=element.tag == "h1", has_main=is_main
        )
        for child in element.children:
            if isinstance(child, str):
                stats.chars += len(child.strip())
            else:
                stats.add(measures[child])
        stats.has_main |= element.tag == "article" and stats.has_title
        if element.tag == "a" and "href" in element.attributes:
            stats.link_chars, stats.links = stats.chars, stats.links + 1
    return measures


def measured(body: Element) -> dict[Element, Measure]:
    """Compute counts, densities and density sums. Inline text between blocks counts as one additional child."""
    measures = counted(body.subtree())
    for element, stats in measures.items():
        stats.density = composite_density(stats, measures[body])
        inline = Measure(stats.chars, stats.tags, stats.link_chars, stats.links)
        for child in (
            measures[child] for child in element.elements() if child.tag in BLOCK_TAGS
        ):
            stats.density_sum += child.density
            inline.chars, inline.tags = (
                inline.chars - child.chars,
                inline.tags - child.tags - 1,
            )
            inline.link_chars, inline.links = (
                inline.link_chars - child.link_chars,
                inline.links - child.links,
            )
        stats.density_sum += composite_density(inline, measures[body])
    return measures
