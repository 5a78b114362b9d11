"""HTML boilerplate removal based on markup, text labels and DOM structure.

Text density cannot distinguish long notices or user comments from article text, so they are removed
before density is computed.
"""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import takewhile

from matweave.llm.density import Measure, counted
from matweave.llm.dom import BLOCK_TAGS, HEADING_TAGS, PARAGRAPH_TAGS, Element

# Tags that never contain article text, followed by the tags, roles and class or id words that mark boilerplate.
_NON_TEXT_TAGS = frozenset(
    "template svg canvas video audio object select button label dialog menu".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside header footer form".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search menu menubar dialog alertdialog alert".split()
)
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert adverts advertisement advertising sponsor sponsored promo banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar
    header masthead footer copyright sidebar aside widget related recommended share sharing social
    cookie cookies consent gdpr notice popup modal newsletter subscribe signup login
    comment comments reply replies respond discussion
    """.split())
# Generic words that say nothing about a container's content.
_CONTAINER_WORDS = frozenset(
    "area block box container links list posts reader section user wrapper".split()
)
# Classes such as has-comments, ad-free or post-header describe an article and do not mark boilerplate.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?:has|with|no|tag|category)[-_].*|.*[-_](?:free|enabled|disabled)|(?:post|entry|article)[-_]+header"
    r"|content[-_]sidebar[-_].*|sidebar[-_]content[-_]wrap"
)
_ARTICLE_CLASS_PATTERN = re.compile(
    r"(?:post|entry|article|story)[-_]*(?:body|content|text)", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Labels that introduce comments, adverts and related links, in English, German, French and Spanish.
_LABEL_PATTERN = re.compile(
    r"""[\W\d]*(?:
    (?P<comments>(?:readers?'?\s|user\s)?comments?|responses|replies|leave\sa\s(?:comment|reply)
        |(?:leser)?kommentare?|commentaires?|comentarios?)
    |(?P<advert>advertisement|sponsored(?:\scontent)?|anzeige|werbung|publicité|publicidad)
    |(?P<links>related(?:\s\w+)?|read\s(?:also|more|next)|share(?:\sthis)?
        |mehr\szum\sthema|à\slire\saussi|lee\stambién)
    )[\W\d]*""",
    re.IGNORECASE | re.VERBOSE,
)
_COUNT_PATTERN = re.compile(r"\d[\s)]")
_SUBHEADING_TAGS = HEADING_TAGS - {"h1"}
_LABEL_CHARS = 40
_BYLINE_CHARS = 80
_ADVERT_CHARS = 400

ElementMeasures = dict[Element, Measure]


def _tokenize_names(names: str) -> set[str]:
    return set(map(str.lower, _NAME_WORD_PATTERN.findall(names)))


def _get_boilerplate_markers(element: Element, in_article: bool) -> set[str]:
    """Return the boilerplate markers found in an element's own tag and attributes."""
    markers = {element.tag} & _BOILERPLATE_TAGS
    if not element.attributes or element.tag in HEADING_TAGS:
        return markers
    classes, element_id, itemprop = (
        element.attributes.get(name) or "" for name in ("class", "id", "itemprop")
    )
    # Section ids within an article are often heading slugs, such as social-history.
    if (
        in_article
        and element.tag == "section"
        and _tokenize_names(element_id) - _BOILERPLATE_WORDS - _CONTAINER_WORDS
    ):
        element_id = ""
    names = [
        name
        for name in f"{classes} {element_id} {itemprop}".split()
        if not _DESCRIPTIVE_CLASS_PATTERN.fullmatch(name)
    ]
    if not any(map(_ARTICLE_CLASS_PATTERN.fullmatch, names)):
        markers |= _tokenize_names(" ".join(names)) & _BOILERPLATE_WORDS
    return markers | {element.attributes.get("role")} & _BOILERPLATE_ROLES


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )


def _find_boilerplate_by_markup(
    children: list[Element],
    measures: ElementMeasures,
    page_measure: Measure,
    in_article: bool,
) -> Iterator[Element]:
    """Yield hidden children and those with boilerplate markers, ignoring markers on page wrappers and article headers."""
    has_paragraph = any(
        child.tag == "p" and child.parent.tag != "body" for child in children
    )
    for child in children:
        measure = measures[child]
        markers = _get_boilerplate_markers(child, in_article)
        text_ratio = measure.plain_chars / max(page_measure.plain_chars, 1)
        is_page_wrapper = (
            measure.has_main
            or (measure.has_title and text_ratio > 0.5)
            or (markers == {"form"} and text_ratio > 0.9)
        )
        is_article_header = markers == {"header"} and (
            in_article or (measure.has_title and has_paragraph)
        )
        if _is_hidden(child) or (
            markers and not is_page_wrapper and not is_article_header
        ):
            yield child


def _classify_label(element: Element, measure: Measure) -> str | None:
    is_short = 0 < measure.chars <= _LABEL_CHARS and measure.tags < 4
    label_match = is_short and _LABEL_PATTERN.fullmatch(
        " ".join(element.text().split())
    )
    return label_match.lastgroup if label_match else None


def _is_advert(element: Element, measures: ElementMeasures) -> bool:
    """Return whether the element is a small container whose aria-label, text or first child labels it an advert."""
    if (
        element.tag not in ("div", "section")
        or measures[element].has_title
        or measures[element].chars > _ADVERT_CHARS
    ):
        return False
    if aria_match := _LABEL_PATTERN.fullmatch(
        (element.attributes.get("aria-label") or "")[:_LABEL_CHARS]
    ):
        return aria_match.lastgroup == "advert"
    candidates = (
        node
        for node in (element, *element.elements()[:1])
        if node.tag not in ("h2", "h3")
    )
    return any(_classify_label(node, measures[node]) == "advert" for node in candidates)


def _get_section_after_heading(
    children: list[Element], heading_idx: int
) -> list[Element]:
    """Return the siblings after a heading, up to the next heading of the same or a higher level."""
    stop_tags = {tag for tag in HEADING_TAGS if tag <= children[heading_idx].tag}
    following = (children[idx] for idx in range(heading_idx + 1, len(children)))
    return list(takewhile(lambda child: child.tag not in stop_tags, following))


def _find_boilerplate_by_heading(
    children: list[Element], measures: ElementMeasures
) -> Iterator[Element]:
    """Subheadings that announce comments or further links, with these.

    Above running text such a heading is the article's own, unless it counts the comments.
    """
    for idx, heading in enumerate(children):
        if heading.tag not in _SUBHEADING_TAGS or not (
            label := _classify_label(heading, measures[heading])
        ):
            continue
        section = _get_section_after_heading(children, idx)
        if label == "comments" and (
            not section
            or section[0].tag not in PARAGRAPH_TAGS
            or _COUNT_PATTERN.search(heading.text())
        ):
            yield from (heading, *section)
        elif (
            label == "links"
            and section
            and measures[section[0]].link_chars > measures[section[0]].plain_chars
        ):
            yield from (heading, section[0])


def _has_byline(element: Element, measures: ElementMeasures) -> bool:
    """Return whether the element starts with an author and a timestamp, followed by a text block."""
    if element.tag not in ("div", "li", "article") or measures[element].has_title:
        return False
    children = element.elements()
    if not any(child.tag in BLOCK_TAGS for child in children[1:]) or children[
        0
    ].tag in ("h2", "h3"):
        return False
    byline = list(
        takewhile(
            lambda child: measures[child].chars <= _BYLINE_CHARS
            and measures[child].tags < 8,
            children[:-1],
        )
    )
    timestamp_lengths = [
        measures[node].chars
        for child in byline
        for node in child.subtree()
        if node.tag == "time"
    ]
    return bool(timestamp_lengths) and sum(timestamp_lengths) < sum(
        measures[child].chars for child in byline
    )


def _find_comment_thread(
    children: list[Element], measures: ElementMeasures
) -> list[Element]:
    """Return siblings of the same kind that each have a byline. An article has only one, so repeats imply comments."""
    candidates = [child for child in children if _has_byline(child, measures)]
    kind_counts = Counter(element.kind() for element in candidates)
    return [element for element in candidates if kind_counts[element.kind()] > 1]


def _make_placeholder(removed: Element) -> Element | str:
    """Return a placeholder for a removed element. Blocks become <hr> to keep the surrounding text separate."""
    return Element("hr", {}, removed.parent) if removed.tag in BLOCK_TAGS else ""


def remove_boilerplate(body: Element) -> None:
    """Remove menus, notices, adverts, comments and hidden elements from the DOM tree in place."""
    measures = counted(body.subtree())
    stack = [(body, False)]
    while stack:
        element, in_article = stack.pop()
        if element.tag in ("pre", "code") or not (children := element.elements()):
            continue
        boilerplate = set(
            _find_boilerplate_by_markup(children, measures, measures[body], in_article)
        )
        if element.tag not in PARAGRAPH_TAGS:
            adverts = (child for child in children if _is_advert(child, measures))
            boilerplate.update(
                adverts,
                _find_boilerplate_by_heading(children, measures),
                _find_comment_thread(children, measures),
            )
        remaining = (child for child in children if child not in boilerplate)
        stack += [
            (child, in_article or child.tag in ("article", "main"))
            for child in remaining
        ]
        if boilerplate:
            element.children = [
                _make_placeholder(child) if child in boilerplate else child
                for child in element.children
            ]
