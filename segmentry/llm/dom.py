"""Lenient HTML parsing into a tree of containers and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Matches a comment, an element with non-text content, a tag, or a declaration. Each may be truncated at end of input.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|template)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Class names such as "has-comments" or "tag-social" describe an element's content rather than its role.
_QUALIFIER = re.compile(r"(?<!\S)(?:has|with|no|category|tag)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integer strings with thousands of digits. Eight are enough to detect an out-of-range code point.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML elements grouped by layout role. All others are treated as inline and do not end a block.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote caption figcaption summary address".split()
)
CONTAINER_TAGS = frozenset(
    "article center details div dl fieldset figure main ol section table td th tr ul".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
WIDGET_TAGS = frozenset("audio button canvas iframe object select svg video".split())
VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe""".split()
)
# Maps an open element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
} | dict.fromkeys(("td", "th"), {"td", "th", "tr"})
_BLOCK_LEVEL_TAGS = PROSE_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS


@dataclass(slots=True)
class Container:
    """A layout element. Text in its plain paragraphs, headings and list items is attributed to the container."""

    parent: int
    tag: str
    label: str
    is_furniture: bool = False
    has_title: bool = False
    n_chars: int = 0
    n_link_chars: int = 0
    style: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Page:
    """A parsed page: containers (parents before children) and ``(container index, text)`` blocks in document order."""

    containers: list[Container]
    blocks: list[tuple[int, str]]


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return the keywords in an element's class, id and role, and whether the element is hidden or boilerplate."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = _QUALIFIER.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    keywords = sorted({word.lower() for word in _NAME_WORD.findall(names)})
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return ".".join(keywords), is_hidden or not BOILERPLATE_KEYWORDS.isdisjoint(
        keywords
    )


class _PageParser:
    def __init__(self):
        self.page = Page([Container(-1, "body", "body")], [])
        # Stack of open elements as (tag, container index, whether to skip the element's text).
        self.stack = [("body", 0, False)]
        self.n_open = Counter()
        self.pieces = []
        self.in_link = False
        self.n_link_chars = 0

    def text(self, text: str) -> None:
        if not self.stack[-1][2]:
            self.pieces.append(
                unescape(
                    _DECIMAL_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
                )
            )
            if self.in_link:
                self.n_link_chars += len(self.pieces[-1].strip())

    def end_block(self) -> None:
        if self.pieces and (block := " ".join("".join(self.pieces).split())):
            container_idx = self.stack[-1][1]
            self.page.blocks.append((container_idx, block))
            container = self.page.containers[container_idx]
            container.n_chars += len(block)
            container.n_link_chars += min(self.n_link_chars, len(block))
        self.pieces, self.n_link_chars = [], 0

    def _push(self, tag: str, container_idx: int, skip_text: bool) -> None:
        self.stack.append((tag, container_idx, skip_text))
        self.n_open[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag in _BLOCK_LEVEL_TAGS:
            self.end_block()
            self.in_link = False
        while self.n_open[tag]:
            if self.stack[-1][0] in _BLOCK_LEVEL_TAGS:
                self.end_block()
            closed_tag = self.stack.pop()[0]
            self.n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self._start_block(
                tag, *(_parse_attributes(attributes) if attributes else ("", False))
            )
        elif tag == "hr":
            self.end_block()
        elif tag == "br":
            self.pieces.append(" ")
        elif tag not in VOID_TAGS:
            self.in_link = self.in_link or (tag == "a" and "href" in attributes.lower())
            # Skip this check inside <pre>, where syntax highlighting uses class names such as "comment".
            is_boilerplate = (
                tag in ("span", "ins", "small")
                and not self.n_open["pre"]
                and _parse_attributes(attributes)[1]
            )
            skip_text = (
                tag in WIDGET_TAGS or is_boilerplate
            ) and not attributes.endswith("/")
            if skip_text or self.n_open[tag]:
                self._push(tag, self.stack[-1][1], True)

    def _start_block(self, tag: str, keywords: str, is_boilerplate: bool) -> None:
        self.end_block()
        if self.n_open["p"]:
            self.end("p")
        while tag in _IMPLICITLY_CLOSED_BY.get(self.stack[-1][0], ()):
            self.end(self.stack[-1][0])
        _, container_idx, skip_text = self.stack[-1]
        containers = self.page.containers
        label = f"{tag}.{keywords}"
        containers[container_idx].style.append(label)
        if tag not in PROSE_TAGS or keywords or is_boilerplate:
            containers.append(
                Container(
                    container_idx, tag, label, is_boilerplate or tag in BOILERPLATE_TAGS
                )
            )
            container_idx = len(containers) - 1
        containers[container_idx].has_title |= tag == "h1"
        self._push(tag, container_idx, skip_text)


def parse_html(html: str) -> Page:
    """Parse HTML, decoding character references and collapsing whitespace (including line breaks) in each block."""
    parser = _PageParser()
    tokens = _MARKUP.split(html)
    parser.text(tokens[0])
    for closing_slash, tag, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_block()
    return parser.page
