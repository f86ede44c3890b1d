"""Parse HTML into a flat list of text blocks with shallow features (Kohlschütter, Fankhauser and Nejdl, 2010).

No DOM tree is built. A single pass splits the text at block-level tags and records the range of blocks that each
element spans. Time and memory are linear in the page size, even for deeply nested or malformed markup.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import accumulate

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "tag_rank",
    "container_words",
    "furniture_density",
    "in_article",
    "in_main",
    "in_text_column",
    "after_headline",
)

# Tags grouped by browser behavior: block-level, void, unrendered raw text, and non-text.
_HEADING_LEVELS = {"h1": 1, "h2": 2, "h3": 3, "h4": 4, "h5": 5, "h6": 6}
_TEXT_BLOCK_TAGS = frozenset(
    [
        *_HEADING_LEVELS,
        *"p pre blockquote ul ol li dl dt dd figure figcaption caption address".split(),
    ]
)
_BLOCK_TAGS = _TEXT_BLOCK_TAGS.union(
    "html head body div section article main header footer nav aside menu form fieldset legend dialog details".split(),
    "summary center hgroup hr table thead tbody tfoot tr td th".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "script style title textarea noscript template iframe noembed noframes".split()
)
_NON_TEXT_TAGS = frozenset(
    "svg select datalist button object video audio canvas".split()
)
# Higher-ranked tags are more likely to contain article text. Unlisted tags have rank 0.
_TAG_RANKS = dict.fromkeys(_HEADING_LEVELS, 1) | {"p": 2, "h1": 3}
# Open elements that each start tag implicitly closes. Any block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Tags, roles, ids and class names that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog label".split())
_HEADER_NAMES = frozenset("header masthead".split())
_BOILERPLATE_NAMES = frozenset(
    """nav navbar navigation menu menubar topbar toolbar breadcrumb breadcrumbs crumbs pagination pager footer foot
    copyright contentinfo sidebar side aside widget complementary related recommended share sharing social notice
    cookie cookies consent gdpr alert banner popup modal dialog ad ads adv advert adverts advertisement advertising
    adsbygoogle sponsor sponsored promo newsletter subscribe signup login search comment comments commentlist reply
    replies discussion disqus""".split()
)
_ARTICLE = "article"
_MAIN = "main"
_HEADER = "header"
_FURNITURE = "furniture"
_HIDDEN = "hidden"

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]*+ (?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Approximate bytes per word, used to estimate word counts for scripts written without spaces.
_BYTES_PER_WORD = 10
# Minimum word count for the text after a headline to count as a lead rather than a byline.
_LEAD_WORDS = 25


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    role: str | None
    parent: "_Element | None"
    first: int
    end: int = 0
    container: "_Element | None" = None


@dataclass(slots=True)
class _Block:
    text: str
    words: int
    link_density: float
    furniture_density: float
    element: _Element


@lru_cache(maxsize=4096)
def _infer_role_from_names(names: str) -> str | None:
    parts = {part.lower() for part in _NAME_PART_PATTERN.findall(names)}
    return (
        _FURNITURE
        if parts & _BOILERPLATE_NAMES
        else _HEADER if parts & _HEADER_NAMES else None
    )


def _infer_role(name: str, attributes: str) -> str | None:
    """Infer an element's role from its tag name and attributes."""
    attrs = (
        {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if attributes
        else {}
    )
    if (
        name in _NON_TEXT_TAGS
        or "hidden" in attrs
        or "style" in attrs
        and _HIDDEN_STYLE_PATTERN.search(attrs["style"])
    ):
        return _HIDDEN
    if name in _BOILERPLATE_TAGS:
        return _FURNITURE
    # Ignore heading ids: they are generated from the heading text and don't indicate a role.
    keys = ("role", "class") if name in _HEADING_LEVELS else ("role", "class", "id")
    inferred_role = (
        _infer_role_from_names(" ".join(attrs.get(key, "") for key in keys))
        if attrs
        else None
    )
    return inferred_role or next(
        (
            role
            for role in (name, attrs.get("role"))
            if role in (_ARTICLE, _MAIN, _HEADER)
        ),
        None,
    )


class _BlockParser:
    """Splits a page into `blocks` and collects its block-level `elements` in document order."""

    def __init__(self, html: str):
        self.blocks: list[_Block] = []
        self.elements = [_Element("", None, None, 0)]
        self._innermost = self.elements[0]
        self._open = []
        self._n_open = defaultdict(int)
        self._n_roles = defaultdict(int)
        self._pieces = []
        self._n_linked = 0
        self._n_furniture = 0
        self._after_break, pos = False, 0
        while tag := _MARKUP_PATTERN.search(html, pos):
            if tag.start() > pos:
                self._take_text(html[pos : tag.start()])
            is_end_tag, name, attributes = tag.groups()
            pos = tag.end()
            if is_end_tag:
                self._close(name.lower())
            elif name and (name := name.lower()) in _RAW_TEXT_END_PATTERNS:
                pos = (
                    pos
                    if attributes.endswith("/")
                    else _RAW_TEXT_END_PATTERNS[name].search(html, pos).start()
                )
            elif name:
                self._start(name, attributes)
        self._take_text(html[pos:])
        self._cut()
        for element in (self.elements[0], *self._open):
            element.end = len(self.blocks)

    def _take_text(self, text: str) -> None:
        if self._n_roles[_HIDDEN]:
            return
        if "&" in text:
            text = unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self._pieces.append(text)
        if length := len(text.strip()):
            self._after_break = False
            self._n_linked += length if self._n_open["a"] else 0
            self._n_furniture += (
                length if self._open and self._is_inline_furniture() else 0
            )

    def _is_inline_furniture(self) -> bool:
        return any(
            element.role == _FURNITURE and element.name not in _BLOCK_TAGS
            for element in self._open[-2:]
        )

    def _cut(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            n_words = (
                len(words)
                if text.isascii()
                else max(len(words), len(text.encode()) // _BYTES_PER_WORD)
            )
            link_density = min(self._n_linked / len(text), 1)
            boilerplate_density = min(self._n_furniture / len(text), 1)
            self.blocks.append(
                _Block(
                    text, n_words, link_density, boilerplate_density, self._innermost
                )
            )
        self._pieces, self._n_linked, self._n_furniture = [], 0, 0

    def _start(self, name: str, attributes: str) -> None:
        if name == "br":
            self._cut() if self._after_break else self._pieces.append(" ")
            self._after_break = True
        elif name == "a":
            self._close("a")
        elif name in _BLOCK_TAGS:
            self._cut()
            while (
                self._innermost.name == "p"
                or self._innermost.name in _IMPLIED_END_TAGS.get(name, ())
            ):
                self._close(self._innermost.name)
        if (
            name in _VOID_TAGS
            or name not in _BLOCK_TAGS
            and name != "a"
            and attributes.endswith("/")
        ):
            return
        role = None if name in ("html", "body") else _infer_role(name, attributes)
        element = _Element(name, role, self._innermost, len(self.blocks))
        self._open.append(element)
        self._n_open[name] += 1
        self._n_roles[role] += 1
        if name in _BLOCK_TAGS:
            self.elements.append(element)
            self._innermost = element

    def _close(self, name: str) -> None:
        """Close the innermost `name` element and its unclosed descendants. Heading end tags match any heading level."""
        if name in _HEADING_LEVELS and self._innermost.name in _HEADING_LEVELS:
            name = self._innermost.name
        if name in _BLOCK_TAGS:
            self._cut()
        target_depth = self._n_open[name] - 1
        while self._n_open[name] > max(target_depth, 0):
            element = self._open.pop()
            self._n_open[element.name] -= 1
            self._n_roles[element.role] -= 1
            if element is self._innermost:
                self._cut()
                element.end, self._innermost = len(self.blocks), element.parent


def text_blocks(html: str) -> tuple[list[str], list[tuple]]:
    """Return the text and `FEATURES` of each block in a page, in document order.

    Character references are decoded and whitespace is collapsed. A single ``<br>`` becomes a space, and two in a row
    start a new block. Scripts, styles, controls and hidden elements are skipped.

    A block's *container* is its nearest layout ancestor with multiple blocks, and ``container_words`` counts the
    container's words, excluding links and text marked up as non-content. ``furniture_density`` is the fraction of the
    block inside boilerplate elements such as menus, ads and comments. The remaining features are 1 or -1, or 0 if the
    page lacks that landmark. ``in_article`` is doubled for explicit article markup, and otherwise falls back to the
    headline's container.
    """
    parser = _BlockParser(html)
    blocks = parser.blocks
    elements = [element for element in parser.elements if element.first < element.end]
    if not blocks:
        return [], []
    word_counts = [block.words for block in blocks]
    link_densities = [block.link_density for block in blocks]
    levels = [_HEADING_LEVELS.get(block.element.name, 0) for block in blocks]
    non_link_words = [
        n_words * (1 - density) for n_words, density in zip(word_counts, link_densities)
    ]
    in_boilerplate = _compute_boilerplate_mask(elements, levels, non_link_words)
    content_elements = [
        element
        for element in elements
        if not in_boilerplate[element.first] or not in_boilerplate[element.end - 1]
    ]
    articles = [
        element
        for element in content_elements
        if _ARTICLE in (element.role, element.name)
    ]
    in_article, in_main = _compute_coverage_mask(
        articles, len(blocks)
    ), _compute_coverage_mask(
        (e for e in content_elements if e.role == _MAIN), len(blocks)
    )
    containers = _find_containers(blocks, elements)
    container_words = Counter()

    def count_lead_words(i: int) -> float:
        return sum(non_link_words[i + 1 : min(i + 4, containers[i].end)])

    def headline_sort_key(i: int) -> tuple:
        return -in_article[i], -in_main[i], levels[i], -count_lead_words(i)

    # Exclude site names, which are also headings but are either links or have no text after them.
    headings = [
        i for i, level in enumerate(levels) if level in (1, 2) and not in_boilerplate[i]
    ]
    headings = [
        i
        for i in headings
        if levels[i] == 1
        and link_densities[i] < 1
        or count_lead_words(i) >= _LEAD_WORDS
    ]
    headline_idx = min(headings, key=headline_sort_key, default=None)
    if headline_idx is not None and levels[headline_idx] == 1:
        in_article = _compute_coverage_mask(
            (
                element
                for element in articles
                if element.first <= headline_idx < element.end
            ),
            len(blocks),
        )
    content_words = [
        0 if is_boilerplate or sign < 0 else n
        for n, is_boilerplate, sign in zip(
            non_link_words, in_boilerplate, _mask_to_signs(in_article)
        )
    ]
    for container, count in zip(containers, content_words):
        container_words[container] += count
    in_text_column = (
        in_article
        if any(in_article)
        else _compute_main_content_mask(containers, content_words, headline_idx)
    )
    headline_containers = (
        []
        if headline_idx is None or containers[headline_idx].end == len(blocks)
        else [containers[headline_idx]]
    )
    inferred_article_signs = _mask_to_signs(
        _compute_coverage_mask(headline_containers, len(blocks))
    )
    columns = (
        *(
            word_counts,
            link_densities,
            [0, *word_counts],
            [0, *link_densities],
            [*word_counts[1:], 0],
            [*link_densities[1:], 0],
        ),
        [_TAG_RANKS.get(block.element.name, 0) for block in blocks],
        [container_words[container] for container in containers],
        [
            is_boilerplate or block.furniture_density
            for block, is_boilerplate in zip(blocks, in_boilerplate)
        ],
        [
            2 * explicit or inferred
            for explicit, inferred in zip(
                _mask_to_signs(in_article), inferred_article_signs
            )
        ],
        *map(_mask_to_signs, (in_main, in_text_column)),
        [
            0 if headline_idx is None else 1 if i >= headline_idx else -1
            for i in range(len(blocks))
        ],
    )
    return [block.text for block in blocks], list(zip(*columns))


def _compute_coverage_mask(elements: Iterable[_Element], n_blocks: int) -> list[bool]:
    depth_deltas = [0] * (n_blocks + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _mask_to_signs(inside: list[bool]) -> list[int]:
    outside_value = -any(inside)
    return [1 if is_inside else outside_value for is_inside in inside]


def _compute_boilerplate_mask(
    elements: list[_Element], levels: list[int], non_link_words: list[float]
) -> list[bool]:
    """Return a mask of the blocks inside boilerplate elements.

    Article headers are not boilerplate. Neither are wrappers that contain most of the page's non-link words and one
    of its top-level headings, such as a page-wide form or a content container named after an adjacent sidebar.
    """
    top_level = min(filter(None, levels), default=0)
    cumulative_words = [0, *accumulate(non_link_words)]
    cumulative_top_headings = [0, *accumulate(level == top_level for level in levels)]
    wrapper_threshold = cumulative_words[-1] * (0.5 if top_level == 1 else 0.9)
    in_landmark = _compute_coverage_mask(
        (e for e in elements if e.role in (_ARTICLE, _MAIN) or e.name == _ARTICLE),
        len(levels),
    )

    def is_boilerplate(element: _Element) -> bool:
        if element.role != _FURNITURE and (
            element.role != _HEADER or in_landmark[element.first]
        ):
            return False
        if element.name in _BOILERPLATE_TAGS and element.name != "form":
            return True
        has_most_words = (
            cumulative_words[element.end] - cumulative_words[element.first]
            > wrapper_threshold
        )
        return not (
            has_most_words
            and cumulative_top_headings[element.end]
            > cumulative_top_headings[element.first]
        )

    return _compute_coverage_mask(filter(is_boilerplate, elements), len(levels))


def _find_containers(blocks: list[_Block], elements: list[_Element]) -> list[_Element]:
    for element in elements:
        is_container = (
            element.name not in _TEXT_BLOCK_TAGS and element.end - element.first > 1
        )
        element.container = (
            element
            if is_container or element.parent is None
            else element.parent.container
        )
    return [block.element.container for block in blocks]


def _compute_main_content_mask(
    containers: list[_Element], content_words: list[float], headline_idx: int | None
) -> list[bool]:
    """Return a mask spanning the main container's content: the headline's container, or the one with the most words."""
    container_words = Counter()
    for i, container in enumerate(containers):
        container_words[container] += (
            content_words[i] if headline_idx is None or i > headline_idx else 0
        )
    main_container = max(container_words, key=container_words.get)
    if headline_idx is not None and container_words[containers[headline_idx]] >= min(
        _LEAD_WORDS, container_words[main_container] / 4
    ):
        main_container = containers[headline_idx]
    block_indices = [
        i
        for i, container in enumerate(containers)
        if container is main_container and (content_words[i] or i == headline_idx)
    ]
    return [
        bool(block_indices) and block_indices[0] <= i <= block_indices[-1]
        for i in range(len(containers))
    ]
