"""Extract the main text of web pages by scoring the DOM tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors
with a weight that decays per level. An element's score is penalized by its link density and by
boilerplate hints in its own or an ancestor's tag and class. The article is the top-scoring element
plus any siblings that score high enough.

Class names penalize a candidate but never exclude it, so a page wrapped in ``content-sidebar-wrap``
or in a form keeps its article. Boilerplate is pruned from the selected subtrees afterwards.
"""

import re
from dataclasses import dataclass
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from worthline.llm.columns import as_string, map_texts, text_or_empty

# Groups of HTML elements, as the HTML standard defines them.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p pre li dt dd address caption figcaption summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header "
    "hgroup hr html main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# A start tag closes an open element in the first tuple, unless a scope boundary from the second
# tuple lies between them.
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "a": (("a",), ()),
}

# Tags and ARIA roles that are never part of an article.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select "
    "style svg template textarea title video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
# Keywords in tags, classes and ids that indicate page layout and third-party content, respectively.
LAYOUT_WORDS = frozenset(
    "banner breadcrumb breadcrumbs footer form header masthead menu modal nav navbar navigation "
    "pager pagination sidebar toolbar widget".split()
)
NON_CONTENT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising comment comments consent cookie cookies "
    "disqus gdpr newsletter notice popup promo related replies reply share sharing social sponsor "
    "sponsored subscribe".split()
)
# A name is classified by its last word, ignoring these: "ad-slot" is an advert, "ad-hoc" is not.
CONTAINER_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container content icons inner item "
    "left links list panel posts right section signup slot stories text thread top unit wrap "
    "wrapper".split()
)
# Classes such as "has-sidebar" or "tag-cookies" are modifiers and do not identify the element type.
MODIFIER_WORDS = frozenset("category has no tag with without".split())
CONTENT_WORDS = frozenset("article content entry main page post story".split())
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

COMMAS = ",،、，"
# Fraction of a paragraph's score added to its parent, grandparent and so on. The nearest
# <article> marks its whole subtree as one text, so it receives the full score.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_FACTOR = 1.25
ARTICLE_BONUS = 5
# Score multipliers for each kind of element and its descendants. A content element inside a layout
# element suggests that the latter is only a wrapper.
PLAIN = 1.0
WRAPPED = 0.5
LAYOUT = 0.05
FOREIGN = 0.01
NEVER = 0.0
# A heavily penalized top candidate must exceed this score, or the page has no article.
MIN_UNLIKELY_CANDIDATE_SCORE = 0.25
SIBLING_SCORE_RATIO = 1 / 3
MIN_SIBLING_SCORE = 5
PROSE_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.75


def extract_main_text(
    pages: DataFrame, html: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add ``output_col`` with each page's article text, stripped of boilerplate and markup.

    Character references are decoded, whitespace is collapsed, and blocks are joined by one space
    in document order. Unclosed and unmatched tags are tolerated at any depth. Null and
    boilerplate-only pages yield an empty string, and long pages are not truncated. Score ties go
    to the first element.
    """
    text = map_texts(
        text_or_empty(html), lambda page: extract_page_text(as_string(page)), "string"
    )
    return pages.withColumn(output_col, text)


@dataclass(slots=True, eq=False)
class Element:
    """A DOM node with text statistics for its subtree, excluding nested penalized subtrees.

    ``kind`` is the element's own score multiplier. ``box`` is the nearest penalized (non-``PLAIN``)
    ancestor or the element itself. ``trust`` is the effective multiplier, including penalties
    inherited from ancestors.
    """

    tag: str
    parent: "Element | None" = None
    kind: float = PLAIN
    is_content: bool = False
    trust: float = PLAIN
    box: "Element | None" = None
    article: "Element | None" = None
    n_chars: int = 0
    n_link_chars: int = 0
    n_links: int = 0
    points: float = 0.0

    def __post_init__(self):
        if parent := self.parent:
            self.trust = PLAIN if self.tag == "main" else min(self.kind, parent.trust)
            if self.kind != PLAIN:
                self.box = self
                return
            self.box, self.article = parent.box, (
                self if self.tag == "article" else parent.article
            )
            if self.is_content and self.trust == LAYOUT:
                self.trust = WRAPPED

    @property
    def link_density(self) -> float:
        return self.n_link_chars / self.n_chars if self.n_chars else 0.0

    @property
    def score(self) -> float:
        base_score = self.points * (CONTENT_FACTOR if self.is_content else 1)
        if self.tag == "article" and base_score:
            base_score += ARTICLE_BONUS
        return base_score * (1 - self.link_density) * self.trust

    @property
    def is_menu(self) -> bool:
        is_container = self.tag in ("div", "ol", "section", "ul")
        return (
            is_container and self.n_links > 1 and self.link_density > MENU_LINK_DENSITY
        )


class PageTree(HTMLParser):
    """A parsed page: ``elements`` in document order and ``blocks`` of (text, element) pairs."""

    def __init__(self, page: str):
        super().__init__()
        self.elements = [Element("html")]
        self.blocks: list[list[tuple[str, Element]]] = [[]]
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = {}
        # The parser rejects some marked sections, which browsers read as comments.
        self.feed(page.removeprefix("\ufeff").replace("<![", "<! ["))
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in IMPLIED_END_TAGS:
            tags_to_close, scope_tags = IMPLIED_END_TAGS[tag]
            if self._depth(*tags_to_close) > self._depth(*scope_tags):
                self._close_from(self._depth(*tags_to_close))
        if tag in BLOCK_TAGS:
            self._close_from(self._depth("p"))
            self._end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            element = Element(tag, self._open[-1], *self._classify(tag, dict(attrs)))
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(element)
            self.elements.append(element)

    def handle_endtag(self, tag):
        self._close_from(
            self._depth(*HEADING_TAGS) if tag in HEADING_TAGS else self._depth(tag)
        )
        if tag in BLOCK_TAGS:
            self._end_block()

    def handle_data(self, data):
        self.blocks[-1].append((data, self._open[-1]))

    def _depth(self, *tags: str) -> int:
        """Return the depth of the innermost open element with one of ``tags``, or 0."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _close_from(self, depth: int) -> None:
        while depth and len(self._open) > depth:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if tag in BLOCK_TAGS:
                self._end_block()

    def _end_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])

    def _classify(
        self, tag: str, attributes: dict[str, str | None]
    ) -> tuple[float, bool]:
        """Return ``(kind, is_content)`` for an element opening at the current position."""
        role = attributes.get("role")
        if "main" in (tag, role):
            return PLAIN, True
        if (
            tag in BOILERPLATE_TAGS
            or role in BOILERPLATE_ROLES
            or _is_hidden(attributes)
        ):
            return NEVER, False
        # Ignore classes inside code (syntax highlighting) and heading ids (slugs of the heading).
        names = "" if self._depth("pre", "code") else attributes.get("class") or ""
        if tag not in HEADING_TAGS:
            names += f" {attributes.get('id') or ''}"
        nouns = {tag, *map(_extract_head_noun, names.split())}
        if self._depth("article", "main"):
            nouns.discard("header")
        if nouns & NON_CONTENT_WORDS:
            return FOREIGN, False
        is_content = bool(nouns & CONTENT_WORDS)
        return LAYOUT if nouns & LAYOUT_WORDS and not is_content else PLAIN, is_content


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )


def _extract_head_noun(name: str) -> str:
    """Return the word in a class or id that identifies the element type, or an empty string."""
    words = [word.lower() for word in NAME_WORD_PATTERN.findall(name)]
    if not words or not MODIFIER_WORDS.isdisjoint(words):
        return ""
    return next(
        (word for word in reversed(words) if word not in CONTAINER_WORDS), words[0]
    )


def extract_page_text(page: str) -> str:
    """Extract the article text from a single HTML page."""
    tree = PageTree(page)
    paragraphs = score_elements(tree)
    selected = _select_article_elements(tree.elements)
    for element in tree.elements:
        if element.parent in selected and element.kind == PLAIN and not element.is_menu:
            selected.add(element)
    return " ".join(
        text for text, block_element in paragraphs if block_element in selected
    )


def score_elements(tree: PageTree) -> list[tuple[str, Element]]:
    """Compute element scores and statistics in place; return (paragraph, block element) pairs."""
    nearest_block = {}
    for element in tree.elements:
        nearest_block[element] = (
            element if element.tag in BLOCK_TAGS else nearest_block[element.parent]
        )

    paragraphs = []
    for block in filter(None, tree.blocks):
        block_element = nearest_block[block[0][1]]
        text_runs = [
            (text, element)
            for text, element in block
            if element.box is block_element.box
        ]
        paragraph = " ".join("".join(text for text, _ in text_runs).split())
        if paragraph and block_element.trust:
            for text, element in text_runs:
                element.n_chars += len(text.strip())
            paragraphs.append((paragraph, block_element))
            _propagate_score(_score_paragraph(paragraph), block_element)

    for element in reversed(tree.elements[1:]):
        if element.tag == "a" and element.n_chars:
            element.n_link_chars, element.n_links = element.n_chars, 1
        if element.kind == PLAIN:
            element.parent.n_chars += element.n_chars
            element.parent.n_link_chars += element.n_link_chars
            element.parent.n_links += element.n_links
    return paragraphs


def _propagate_score(score: float, block_element: Element) -> None:
    """Add a paragraph's weighted score to the ancestors that share its ``box``."""
    ancestor = (
        block_element.parent if block_element.tag in PARAGRAPH_TAGS else block_element
    )
    for weight in ANCESTOR_WEIGHTS:
        if not ancestor or ancestor.box is not block_element.box:
            break
        if ancestor is not block_element.article:
            ancestor.points += weight * score
        ancestor = ancestor.parent
    if block_element.article:
        block_element.article.points += score


def _score_paragraph(paragraph: str) -> float:
    """Score a paragraph: up to 1 for reaching sentence length, 1 per comma, up to 3 for length."""
    length = len(paragraph)
    return (
        min(length / 25, 1) + sum(map(paragraph.count, COMMAS)) + min(length / 100, 3)
    )


def _select_article_elements(elements: list[Element]) -> set[Element]:
    """Select the top candidate and qualifying siblings, ascending wrappers with no other text."""
    best = max(elements, key=lambda element: element.score)
    if (
        best.score <= (0 if best.trust >= WRAPPED else MIN_UNLIKELY_CANDIDATE_SCORE)
        or best.is_menu
    ):
        return set()
    threshold = max(SIBLING_SCORE_RATIO * best.score, MIN_SIBLING_SCORE * best.trust)
    is_article_tag = best.tag == "article"
    while best.kind == PLAIN and best.parent and best.parent.n_chars == best.n_chars:
        best = best.parent

    def should_include(sibling: Element) -> bool:
        if sibling.kind != PLAIN or sibling.link_density > PROSE_LINK_DENSITY:
            return False
        if is_article_tag:
            return sibling.is_content and sibling.score >= threshold
        return sibling.tag in PARAGRAPH_TAGS or sibling.score >= threshold

    siblings = (element for element in elements[1:] if element.parent is best.parent)
    return {best, *filter(should_include, siblings)}
