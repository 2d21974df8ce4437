"""Extract the main text of web pages by scoring their DOM trees.

Each page is parsed into block elements, excluding hidden elements and boilerplate tags. Paragraphs are scored by length
and comma count, and their scores propagate to ancestors with a decreasing weight at each level. Containers are
penalised for link density and boilerplate-like names. The top-scoring container is kept along with qualifying siblings,
and descendants that look like boilerplate and contain little prose are removed.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.frames import text_of

# Matches comments, declarations and tags with attributes. Unclosed markup runs to the end of input, as in a browser.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# HTML elements, grouped by parsing behaviour.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary th".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_GROUPING_TAGS = frozenset(
    "blockquote dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS
    | _BOILERPLATE_TAGS
    | _GROUPING_TAGS
    | set("article center details div fieldset main section td".split())
)
_WIDGET_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr", "td", "th"},
}
_CLOSED_BY |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Keywords in class, id and role attributes: boilerplate markers, ambiguous words that could also be an article's
# topic, layout terms, content markers, and modifiers that describe a state rather than a page component.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments complementary contentinfo disqus
    footer masthead nav navbar newsletter pager pagination popup promo replies sidebar signup sponsored""".split()
)
_AMBIGUOUS_NAMES = frozenset(
    """advertising alert banner consent cookie cookies copyright dialog discussion foot header login menu modal
    navigation notice related reply share sharing social sponsor subscribe toolbar widget""".split()
)
_LAYOUT_NAMES = frozenset(
    "area articles bar block bottom box container left list page posts right section site top wrap wrapper".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_STATE_NAMES = frozenset("has no tag with".split())
_COMPOUND = re.compile(
    rf"({'|'.join(sorted(_BOILERPLATE_NAMES | _AMBIGUOUS_NAMES))})(?:{'|'.join(_LAYOUT_NAMES)})"
)

_UNLIKELY, _DOUBTFUL = 0.05, 0.5
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 4, 1 / 6)
_MARKED_CONTENT_FACTOR = 3
_HEADLINE_BONUS = 3
_SIBLING_SCORE_RATIO = 0.25
_SENTENCE_SCORE = 2
_MIN_PROSE_RATIO = 0.5


@dataclass(eq=False, slots=True)
class _Element:
    """An element spanning the page's text blocks from ``first`` (inclusive) to ``end`` (exclusive).

    ``trust`` is the score weight from its own class, id and role. ``standing`` also includes its ancestors' weights.
    """

    tag: str
    parent: _Element | None
    first: int
    end: int = 0
    names: frozenset[str] = frozenset()
    is_furniture: bool = False
    trust: float = 1.0
    standing: float = 1.0
    points: float = 0.0
    prose_points: float = 0.0
    paragraphs: int = 0
    chars: int = 0
    link_chars: int = 0

    @property
    def is_marked_content(self) -> bool:
        return self.tag in ("article", "main") or bool(self.names & _CONTENT_NAMES)

    @property
    def link_density(self) -> float:
        return min(self.link_chars / max(self.chars, 1), 1.0)

    @property
    def score(self) -> float:
        factor = self.standing * (
            _MARKED_CONTENT_FACTOR if self.is_marked_content else 1
        )
        return self.points * (1 - self.link_density) * factor

    @property
    def is_clutter(self) -> bool:
        """Whether the element is a link list, or has too little prose to offset a boilerplate-like name."""
        if self.tag in ("div", "ol", "ul") and self.link_density > 0.8:
            return True
        prose_score = (
            self.prose_points / max(self.paragraphs, 1) * (1 - self.link_density)
        )
        return self.trust < 1 and self.trust * prose_score < _MIN_PROSE_RATIO


class _Block(NamedTuple):
    """A run of text directly inside a block element."""

    element: _Element
    text: str
    link_chars: int


def _label_weight(label: set[str]) -> float:
    """Return a label's weight. Ambiguous words are penalised more alone ("share") than in context ("share price")."""
    if label & _BOILERPLATE_NAMES:
        return _UNLIKELY
    if label & _AMBIGUOUS_NAMES:
        topic_words = label - _AMBIGUOUS_NAMES - _LAYOUT_NAMES - _CONTENT_NAMES
        return _DOUBTFUL if any(map(str.isalpha, topic_words)) else _UNLIKELY
    return 1.0


def _parse_attributes(attributes: str) -> tuple[frozenset[str], float, bool]:
    """Return the words in an element's class, id and role, their score weight, and whether the element is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    labels = []
    for label in " ".join(
        values.get(name, "") for name in ("class", "id", "role")
    ).split():
        words = {part.lower() for part in _NAME_PART.findall(label)}
        if not words & _STATE_NAMES:
            labels.append(
                {
                    match[1] if (match := _COMPOUND.fullmatch(word)) else word
                    for word in words
                }
            )
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    is_hidden = is_hidden or bool(_HIDING_STYLE.search(values.get("style", "")))
    return (
        frozenset().union(*labels),
        min(map(_label_weight, labels), default=1.0),
        is_hidden,
    )


class _Page:
    """A parsed page, with block ``elements`` (parents first) and text ``blocks`` in document order."""

    def __init__(self, html: str):
        self.elements = [_Element("body", None, 0)]
        self.blocks: list[_Block] = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._run: list[str] = []
        self._link_chars, self._in_link = 0, False
        self._skipped: list[str] = []

        position = 0
        while markup := _MARKUP.search(html, position):
            self._text(html[position : markup.start()])
            position, (is_end_tag, tag, attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_ENDS and not attributes.endswith("/"):
                position = _RAW_TEXT_ENDS[tag].search(html, position).end()
            else:
                self._start(tag, attributes)
        self._text(html[position:])
        while self._open:
            self._close()

    def _text(self, raw: str) -> None:
        if raw and not self._skipped:
            text = unescape(_OVERLONG_REFERENCE.sub("\ufffd", raw))
            self._run.append(text)
            self._link_chars += len(text.strip()) if self._in_link else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._run).split()):
            self.blocks.append(_Block(self._open[-1], text, self._link_chars))
        self._run, self._link_chars = [], 0

    def _close(self) -> str:
        self._end_block()
        element = self._open.pop()
        element.end = len(self.blocks)
        self._open_tags[element.tag] -= 1
        self._in_link &= (
            element.tag not in _PARAGRAPH_TAGS and element.tag not in _BOILERPLATE_TAGS
        )
        return element.tag

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            self._text(" " if tag in ("br", "hr") else "")
            return
        names, weight, is_hidden = (
            _parse_attributes(attributes) if attributes else (frozenset(), 1.0, False)
        )
        is_boilerplate = is_hidden or tag in _BOILERPLATE_TAGS or tag in _WIDGET_TAGS
        is_skippable = is_boilerplate or (bool(names) and names <= _BOILERPLATE_NAMES)
        if self._skipped or (
            is_skippable
            and tag not in _BLOCK_TAGS
            and tag not in ("html", "body")
            and not self._in_code
        ):
            self._skipped.append(tag)
        elif tag in _BLOCK_TAGS:
            while self._open[-1].tag == "p" or self._open[-1].tag in _CLOSED_BY.get(
                tag, ()
            ):
                self._close()
            self._end_block()
            weight = 1.0 if tag in _HEADING_TAGS else weight
            self.elements.append(
                _Element(
                    tag,
                    self._open[-1],
                    len(self.blocks),
                    0,
                    names,
                    is_boilerplate,
                    weight,
                )
            )
            self._open.append(self.elements[-1])
            self._open_tags[tag] += 1
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    @property
    def _in_code(self) -> bool:
        return self._open_tags["pre"] > 0

    def _end(self, tag: str) -> None:
        if tag in self._skipped[-64:]:
            while self._skipped.pop() != tag:
                pass
        elif self._open_tags[tag]:
            self._skipped.clear()
            while self._close() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in ("br", "p"):
            self._text(" ")


def _get_content_blocks(page: _Page) -> list[_Block]:
    """Return non-boilerplate blocks. Article wrappers and in-article headers are neither filtered nor penalised."""
    contains_article = set()
    contains_heading = set()
    in_article = set()
    in_section = set()
    for element in reversed(page.elements[1:]):
        if element in contains_article or element.tag in ("h1", "main"):
            contains_article.update((element, element.parent))
        if element in contains_heading or element.tag in _HEADING_TAGS:
            contains_heading.update((element, element.parent))
    offsets = [0, *accumulate(len(text) for _, text, _ in page.blocks)]
    for element in page.elements[1:]:
        parent = element.parent
        if element.tag == "article" or parent.is_marked_content or parent in in_article:
            in_article.add(element)
        if parent.tag in ("article", "section") or parent in in_section:
            in_section.add(element)
        is_wrapper = (
            element.tag in ("article", "div", "form", "main")
            and element.end - element.first > 2
        )
        is_wrapper = (
            is_wrapper
            and 2 * (offsets[element.end] - offsets[element.first]) > offsets[-1]
        )
        is_section_header = (
            "header" in (element.tag, *element.names)
            and element in in_section
            and element in contains_heading
        )
        if is_section_header or (
            element in contains_article and (is_wrapper or element in in_article)
        ):
            element.is_furniture, element.trust = False, 1.0
        element.is_furniture |= parent.is_furniture
        element.standing = parent.standing * element.trust
    return [block for block in page.blocks if not block.element.is_furniture]


def _score_block(block: _Block) -> float:
    """Score a block by length and comma count, discounted by link density."""
    score = (
        min(len(block.text) / 25, 1)
        + block.text.count(",")
        + block.text.count("，")
        + len(block.text) / 100
    )
    return score * max(1 - block.link_chars / len(block.text), 0)


def _score_containers(page: _Page, blocks: list[_Block]) -> None:
    """Propagate block scores to ancestor containers. Paragraphs, lists and tables do not count as containers.

    Scores are scaled by the ``trust`` weight of each element they propagate out of. A container with a headline gets
    a bonus for its own paragraphs, so that a long comment thread does not outscore it.
    """
    containers = {None: (None, 1.0)}
    for element in page.elements:
        parent_container, weight = containers[element.parent]
        is_container = (
            element.tag not in _PARAGRAPH_TAGS and element.tag not in _GROUPING_TAGS
        )
        containers[element] = (
            (element, 1.0)
            if is_container
            else (parent_container, weight * element.trust)
        )
    headline_containers = {
        containers[block.element][0] for block in blocks if block.element.tag == "h1"
    }
    for block in blocks:
        element = block.element
        score = _score_block(block)
        element.chars += len(block.text)
        element.link_chars += block.link_chars
        if element.tag not in _HEADING_TAGS:
            element.prose_points += min(score, _SENTENCE_SCORE)
            element.paragraphs += 1
        container, weight = containers[element]
        if container in headline_containers and element.tag != "h1":
            container.points += _HEADLINE_BONUS * score * weight
        for ancestor_weight in _ANCESTOR_WEIGHTS:
            if container:
                container.points += ancestor_weight * score * weight
                score *= weight * container.trust
                container, weight = containers[container.parent]
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.prose_points += element.prose_points * element.trust
        element.parent.paragraphs += element.paragraphs


def _select_article_elements(page: _Page) -> list[_Element]:
    """Return the best container's closest ``article``, or else the container with its headline and related siblings."""
    best = ancestor = max(reversed(page.elements), key=lambda element: element.score)
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor or not best.score:
        return [ancestor] if ancestor else []
    while best.parent and best.parent.chars == best.chars:
        best.parent.points, best.parent.names = (
            best.points,
            best.parent.names | best.names,
        )
        best = best.parent

    headline_index = max(
        (i for i in range(best.first) if page.blocks[i].element.tag == "h1"), default=-1
    )

    def should_include(sibling: _Element) -> bool:
        is_inside_content = best.parent.is_marked_content
        if sibling.tag in _HEADING_TAGS:
            return sibling.first < best.first or is_inside_content
        if sibling.link_density > 0.25 or not sibling.chars or sibling.is_clutter:
            return False
        if sibling.tag in _PARAGRAPH_TAGS or sibling.tag in _GROUPING_TAGS:
            return is_inside_content or sibling.chars > 80
        is_similar = sibling.tag == best.tag and (
            best.tag == "section" or (best.names and sibling.names == best.names)
        )
        if is_similar or (
            is_inside_content and sibling.first <= headline_index < sibling.end
        ):
            return True
        return sibling.score >= _SIBLING_SCORE_RATIO * best.score * (
            1 if sibling.names == best.names else 2
        )

    return [
        element
        for element in page.elements
        if element is best
        or (element.parent is best.parent and should_include(element))
    ]


def main_text(html: str) -> str:
    """Return the text blocks of a page's article in document order, joined by single spaces."""
    page = _Page(html)
    blocks = _get_content_blocks(page)
    _score_containers(page, blocks)
    article_elements = set(_select_article_elements(page))
    for element in page.elements:
        if element.parent in article_elements and not element.is_clutter:
            article_elements.add(element)
    return " ".join(text for element, text, _ in blocks if element in article_elements)


def extract_main_text(pages: DataFrame, *, html: str = "html") -> DataFrame:
    """Add each page's main ``text`` and its length, ``n_chars``. Null and boilerplate-only pages yield empty text.

    Malformed markup is handled as in a browser: unclosed elements end with their parent or the page. Runtime is
    linear in page length, regardless of size or nesting depth. No shuffle is required.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                main_text(raw_html.as_py().decode(errors="replace"))
                for raw_html in html_batch
            ],
            pa.string(),
        )

    text = extract.asNondeterministic()(text_of(html).cast("binary"))
    return pages.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )
