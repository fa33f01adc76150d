"""Parse an HTML page into its containers and their text in linear time, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

# HTML tags grouped by role.
CONTAINER_TAGS = frozenset("body main article section div td".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address aside blockquote caption center dd details dialog dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav select svg template video".split()
)
LINK_LIST_TAGS = frozenset("div dl ol section table ul".split())

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role that commonly indicate boilerplate or article content.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
ARTICLE_KEYWORDS = frozenset("article content entry main post story text".split())

# Modifier classes such as ``has-sidebar`` or ``comments-open`` describe an element's state, not its role.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:has|no|with|without|tag|category)[-_].*|.*[-_](?:open|closed|enabled|disabled)"
)

# Fraction of a container's score propagated to its parent, and score multipliers for article tags and keywords.
SCORE_PROPAGATION_FACTOR = 0.7
ARTICLE_TAG_WEIGHT, ARTICLE_WORD_WEIGHT = 2.5, 1.3
MAX_LINK_DENSITY = 0.8
MIN_WRAPPED_CHARACTERS = 100

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element with character counts for the non-boilerplate text in its subtree."""

    tag: str
    step: str
    parent: Element | None = None
    depth: int = 0
    block_depth: int = 0
    weight: float = 1.0
    in_link: bool = False
    is_furniture: bool = False
    has_title: bool = False
    own_characters: int = 0
    prose: int = 0
    linked: int = 0
    links: int = 0
    score: float = 0.0

    def lineage(self) -> Iterator[Element]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent

    def path(self) -> str:
        """Return the path of tags and first classes from the body, with numbers masked: ``body>div.post-#>article``."""
        return ">".join([element.step for element in self.lineage()][::-1])

    def is_left_out(self) -> bool:
        """Return whether the element is flagged as boilerplate or has the link density of a menu."""
        is_menu = self.links > 1 and self.linked > MAX_LINK_DENSITY * (
            self.linked + self.prose
        )
        return self.is_furniture or (is_menu and self.tag in LINK_LIST_TAGS)


class PageOutline:
    """A parsed page. ``containers`` lists those with non-boilerplate text, best article candidate first."""

    def __init__(self, markup: str):
        self._elements = [Element("body", "body")]
        self._runs: list[tuple[int, Element, str]] = []
        self._read(markup)
        self._tally()
        if self._clear_wrappers():
            self._tally()
        content_elements = self._below(self._elements[:1])
        candidates = (
            e
            for e in self._elements
            if e.tag in CONTAINER_TAGS and e in content_elements and e.prose + e.linked
        )
        self.containers = sorted(
            candidates, key=lambda element: -element.score * element.weight
        )

    def at(self, path: str) -> list[Element]:
        """Return the containers at a path. A bare ``div`` or ``td`` is ambiguous, so it must share the top match's parent."""
        segments = path.split(">")
        frontier: set[Element | None] = {None}
        for segment in segments:
            frontier = {
                child
                for parent in frontier
                for child in self._children.get((parent, segment), ())
            }
            if not frontier:
                return []
        matches = [element for element in self.containers if element in frontier]
        is_ambiguous = segments[-1] in ("div", "td")
        return [
            element
            for element in matches
            if not is_ambiguous or element.parent is matches[0].parent
        ]

    def text_of(self, containers: Sequence[Element]) -> str:
        """Return the containers' text blocks in document order, whitespace-normalized and separated by blank lines."""
        content_elements = self._below(containers)
        blocks = groupby(
            (run for run in self._runs if run[1] in content_elements),
            key=lambda run: run[0],
        )
        texts = (
            " ".join("".join(text for *_, text in runs).split()) for _, runs in blocks
        )
        return "\n\n".join(filter(None, texts))

    @cached_property
    def _children(self) -> dict[tuple[Element | None, str], list[Element]]:
        """Elements indexed by parent and path segment, so lookups can stop at the first missing segment."""
        children = defaultdict(list)
        for element in self._elements:
            children[element.parent, element.step].append(element)
        return children

    def _below(self, containers: Sequence[Element]) -> set[Element]:
        content_elements = set(containers)
        for element in self._elements:
            if element.parent in content_elements and not element.is_left_out():
                content_elements.add(element)
        return content_elements

    def _read(self, markup: str) -> None:
        stack = self._elements[:1]
        open_counts = Counter()
        block_id = 0
        after_break = False

        def close_tag(tag: str) -> None:
            while (closed_tag := stack.pop().tag) != tag:
                open_counts[closed_tag] -= 1
            open_counts[tag] -= 1

        for text, is_end, tag, attributes in _tokenize_html(markup):
            if text:
                self._runs.append((block_id, stack[-1], text))
                stack[-1].own_characters += len(text.strip())
                after_break &= text.isspace()
            if tag in BLOCK_TAGS or (tag == "br" and after_break):
                block_id += 1
            elif tag == "br":
                self._runs.append((block_id, stack[-1], " "))
                after_break = True
            if not tag or tag in VOID_TAGS:
                continue
            if is_end:
                if open_counts[tag] and (
                    tag in BLOCK_TAGS
                    or tag in BOILERPLATE_TAGS
                    or _is_open_inline(stack, tag)
                ):
                    close_tag(tag)
                continue
            while tag in BLOCK_TAGS and (
                (enclosing_tag := stack[stack[-1].block_depth].tag)
                in {"p", *IMPLIED_END_TAGS.get(tag, ())}
            ):
                close_tag(enclosing_tag)
            stack.append(_create_element(tag, attributes, stack[-1]))
            self._elements.append(stack[-1])
            open_counts[tag] += 1

    def _tally(self) -> None:
        for element in self._elements:
            element.linked = element.own_characters if element.in_link else 0
            element.score = element.prose = element.own_characters - element.linked
            element.links = int(element.tag == "a")
        for element in self._elements[:0:-1]:
            parent = element.parent
            parent.has_title |= element.has_title
            if not element.is_left_out():
                parent.prose += element.prose
                parent.linked += element.linked
                parent.links += element.links
                parent.score += element.score * (
                    SCORE_PROPAGATION_FACTOR if element.tag in CONTAINER_TAGS else 1
                )

    def _clear_wrappers(self) -> bool:
        """Clear the boilerplate flag on wrappers of the main content and return whether any changed.

        Some pages wrap everything in a form or in a class like ``sidebar-layout``.
        """
        prose_threshold = max(self._elements[0].prose, MIN_WRAPPED_CHARACTERS)
        wrappers: set[Element | None] = set()
        for element in reversed(self._elements):
            if (
                element in wrappers
                or element.tag == "main"
                or (element.has_title and element.prose > prose_threshold)
            ):
                wrappers.update((element, element.parent))
        false_positives = [
            element for element in wrappers if element and element.is_furniture
        ]
        for element in false_positives:
            element.is_furniture = False
        return bool(false_positives)


def _tokenize_html(markup: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(text, is_end, tag, attributes)`` for each run of decoded text and the tag that follows it."""
    position = 0
    while match := _MARKUP_PATTERN.search(markup, position):
        text = markup[position : match.start()]
        position = match.end()
        is_end = bool(match[1])
        tag = (match[2] or "").lower()
        attributes = match[3] or ""
        is_self_closing = attributes.endswith("/") and (
            tag in NON_RENDERED_TAGS or tag == "svg"
        )
        if tag in NON_RENDERED_TAGS and not is_end and not is_self_closing:
            end_match = re.compile(rf"</{tag}(?![\w-])", re.I).search(markup, position)
            position = end_match.start() if end_match else len(markup)
        emit_tag = (
            not is_self_closing
            and tag not in NON_RENDERED_TAGS
            and tag not in ("html", "head", "body")
        )
        yield _decoded(text), is_end, tag if emit_tag else "", attributes
    yield _decoded(markup[position:]), False, "", ""


def _decoded(text: str) -> str:
    return (
        html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text))
        if "&" in text
        else text
    )


def _is_open_inline(stack: Sequence[Element], tag: str) -> bool:
    """Return whether the tag is open in the current block, checking at most the top 64 stack entries."""
    return any(
        element.tag == tag
        for element in stack[max(stack[-1].block_depth, len(stack) - 64) :]
    )


def _create_element(tag: str, attributes: str, parent: Element) -> Element:
    attrs = (
        {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if attributes
        else {}
    )
    names = f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}".split()
    names = [name for name in names if not MODIFIER_CLASS_PATTERN.fullmatch(name)]
    words = {
        word.lower() for name in names for word in _NAME_WORD_PATTERN.findall(name)
    }
    is_hidden = "hidden" in attrs or (
        "style" in attrs and bool(_HIDDEN_STYLE_PATTERN.search(attrs["style"]))
    )
    has_article_hint = tag == "main" or not ARTICLE_KEYWORDS.isdisjoint(words)
    return Element(
        tag,
        step=f"{tag}.{re.sub(r'[0-9>]+', '#', names[0])}" if names else tag,
        parent=parent,
        depth=parent.depth + 1,
        block_depth=parent.depth + 1 if tag in BLOCK_TAGS else parent.block_depth,
        weight=(
            ARTICLE_TAG_WEIGHT
            if tag == "article"
            else ARTICLE_WORD_WEIGHT if has_article_hint else 1.0
        ),
        in_link=parent.in_link or (tag == "a" and "href" in attrs),
        is_furniture=is_hidden
        or tag in BOILERPLATE_TAGS
        or not BOILERPLATE_KEYWORDS.isdisjoint(words),
        has_title=tag == "h1",
    )
