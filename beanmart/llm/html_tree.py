"""Parse HTML into an element tree and a list of text blocks, dropping boilerplate identified by its markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

from beanmart.llm.word_lists import word_set

# Block-level tags (which start a new text block), heading tags, and void tags (which have no end tag).
_BLOCK_TAGS = word_set("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul
""")
HEADING_TAGS = word_set("h1 h2 h3 h4 h5 h6")
_VOID_TAGS = word_set(
    "area base br col embed hr img input link meta param source track wbr"
)

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), word_set("td th tr"))

# Tags, ARIA roles and class/id words that indicate boilerplate. Layout elements may also wrap the whole page.
_BOILERPLATE_TAGS = word_set("""
    aside audio button canvas dialog footer iframe noscript object script select style svg template textarea title video
""")
_LAYOUT_TAGS = word_set("form header menu nav")
_BOILERPLATE_ROLES = word_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
_BOILERPLATE_WORDS = word_set(
    "comment commentlist comments discussion disqus recommended related replies reply respond"
)
_LAYOUT_WORDS = word_set("""
    ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs consent
    cookie cookies copyright disclaimer foot footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice notification pager pagination popup promo share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget
""")

# Layout words that themes also use on full-page wrappers, e.g. "page sidebar-left".
_FRAME_WORDS = word_set("aside footer header menu nav navbar side sidebar")

# Interactive elements that prompt for user input.
_FORM_CONTROL_TAGS = word_set("button input select textarea")

# Class/id words that indicate content, and classes that only describe a state or topic.
_CONTENT_WORDS = word_set("article content entry main post story")
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*"
)
_CLASS_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ |readers?'? )?comments(?: \(\d+\))?|\d+ (?:comment|replies|responses)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Used to truncate numeric character references to eight digits, which already exceeds the Unicode range.
# The standard library parser fails on references with thousands of digits.
_NUMERIC_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element. The scoring step aggregates the last five fields over the element's descendants."""

    tag: str
    classes: str = ""
    parent: Element | None = None
    is_clutter: bool = False
    is_layout: bool = False
    may_wrap_page: bool = False
    is_content: bool = False
    has_blocks: bool = False
    notice_cues: int = 0
    links: int = 0
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0


@dataclass(frozen=True)
class TextBlock:
    """A run of whitespace-normalised text and its innermost enclosing block element."""

    owner: Element
    text: str
    link_chars: int


class PageTree(HTMLParser):
    """A lenient, browser-style HTML parser. ``elements`` lists the block elements in document order, root first.

    ``has_wrapped_content`` is set when a content element is nested in a form or layout element that may wrap the
    page. That content is dropped along with its wrapper unless ``open_wrappers`` is set.
    """

    def __init__(self, html: str, open_wrappers: bool = False):
        super().__init__(convert_charrefs=True)
        self.has_wrapped_content = False
        self._open_wrappers = open_wrappers
        self.elements, self.blocks = [Element("")], []
        self._owner = self.elements[0]
        self._open: list[Element] = []
        self._muting: set[Element] = set()
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self.feed(_NUMERIC_REFERENCE_PATTERN.sub(r"&#\1", html))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._owner.tag, ()):
                self._close_up_to(self._owner.tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.handle_endtag(tag)
        attributes = {name: value or "" for name, value in attrs}
        self._owner.notice_cues += tag in _FORM_CONTROL_TAGS and all(
            element.tag == "form" for element in self._muting
        )
        if tag in _VOID_TAGS or (tag == "a" and "href" not in attributes):
            return

        # Ignore attributes on headings (the id repeats the text) and in code (classes are only syntax highlighting).
        use_attributes = (
            tag not in HEADING_TAGS
            and not self._open_tags["pre"]
            and not self._open_tags["code"]
        )
        element = _classify(tag, attributes if use_attributes else {}, self._owner)
        if (
            tag == "main"
            or attributes.get("role") == "main"
            or attributes.get("itemprop") == "articleBody"
        ):
            self._unmute(self._muting)
        elif tag == "h1" and self._muting:
            self._unmute(self._wrappers_of_headline())
        if (
            self._muting
            and (element.is_content or tag == "h1")
            and not (element.is_layout or element.is_clutter)
        ):
            self._meet_wrapped_content()
        if tag in _BLOCK_TAGS:
            self._owner.has_blocks = True
            self._owner = element
            self.elements.append(element)
        self._owner.links += tag == "a" and not self._muting
        self._open.append(element)
        self._open_tags[tag] += 1
        if element.is_clutter or element.is_layout:
            self._muting.add(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if not self._open_tags[tag]:
            return
        innermost = next(
            element for element in reversed(self._open) if element.tag == tag
        )
        # A misnested formatting end tag, as in <b><p></b>, does not close the blocks inside it.
        if (
            tag in _BLOCK_TAGS
            or tag == "a"
            or innermost.parent is self._owner
            or innermost in self._muting
        ):
            self._close_up_to(tag)

    def handle_data(self, data: str) -> None:
        if not self._muting or self._is_in_headline():
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do. The standard library parser fails on unknown marked sections."""
        return self.parse_bogus_comment(i, report)

    def _is_in_headline(self) -> bool:
        """Return whether the parser is in an article's headline, which counts as content even inside a header."""
        is_headline = (
            self._owner.tag == "h1"
            and self._open_tags["article"] + self._open_tags["main"] > 0
        )
        return is_headline and not any(element.is_clutter for element in self._muting)

    def _wrappers_of_headline(self) -> list[Element]:
        """Return the ancestors of the headline's article, or the enclosing forms if there is no article.

        These elements wrap content, so they must not be dropped as layout.
        """
        if self._open_tags["article"]:
            return self._open[
                : [element.tag for element in self._open].index("article")
            ]
        return [element for element in self._muting if element.tag == "form"]

    def _meet_wrapped_content(self) -> None:
        if all(wrapper.may_wrap_page for wrapper in self._muting):
            self.has_wrapped_content = True
            if self._open_wrappers:
                self._unmute(self._muting)

    def _unmute(self, wrappers: Iterable[Element]) -> None:
        self._muting -= {element for element in wrappers if not element.is_clutter}

    def _close_up_to(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            self._muting.discard(element)
            if element is self._owner:
                self._end_block()
                self._owner = element.parent
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        section = self._owner.parent
        if (
            self._owner.tag in ("h2", "h3", "h4")
            and self.elements[-2] is section
            and _COMMENTS_HEADING_PATTERN.fullmatch(text)
        ):
            # A section that starts with a comments heading contains user comments, so skip its text.
            self._muting.add(section)
        elif text:
            self.blocks.append(
                TextBlock(self._owner, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0


def _classify(tag: str, attributes: dict[str, str], parent: Element) -> Element:
    element = Element(
        tag,
        attributes.get("class", ""),
        parent,
        tag in _BOILERPLATE_TAGS,
        tag in _LAYOUT_TAGS,
    )
    element.is_content, element.may_wrap_page = (
        tag in ("article", "main"),
        tag == "form",
    )
    if attributes and tag not in ("html", "body", "main"):
        class_and_id = _DESCRIPTIVE_CLASS_PATTERN.sub(
            "", f"{element.classes} {attributes.get('id', '')}"
        )
        words = {word.lower() for word in _CLASS_WORD_PATTERN.findall(class_and_id)}
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        element.is_clutter |= (
            is_hidden
            or attributes.get("role") in _BOILERPLATE_ROLES
            or bool(words & _BOILERPLATE_WORDS)
        )
        element.is_layout |= bool(words & _LAYOUT_WORDS)
        element.may_wrap_page |= (
            tag == "div"
            and words & _LAYOUT_WORDS <= _FRAME_WORDS
            and bool(words - _FRAME_WORDS)
        )
        element.is_content |= bool(words & _CONTENT_WORDS)
    return element
