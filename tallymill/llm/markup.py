"""Strip HTML markup from a page, producing one line of text per block.

The parser makes a single forward pass and handles malformed markup as browsers do: an end tag closes any elements
left open inside it, and an unterminated tag, comment or script extends to the end of the page.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Elements whose content is not part of the page text.
OPAQUE_TAGS = "script|style|title|textarea|noscript|template|iframe|svg|select"

# Void elements have no end tag. Block elements end a line; region elements are blocks that also delimit a region.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
REGION_TAGS = frozenset("article body div main td".split())
BLOCK_TAGS = REGION_TAGS | frozenset(
    "address aside blockquote br caption center dd details dialog dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre section summary table tbody tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())

# Boilerplate is identified by tag, by role, or by a word in the element's class or id.
BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist "
    "comments consent cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# A header whose class or id contains one of these words belongs to the article.
CONTENT_WORDS = frozenset("article entry post story".split())
# A class containing one of these words is a modifier (e.g. "has-sidebar") and does not identify its element.
MODIFIER_WORDS = frozenset("category has no tag with without".split())

# Full headings that introduce reader comments or teasers, in English, German, French and Spanish.
COMMENTS_HEADING = re.compile(
    r"(?:\d+ |no |readers?'? )?(?:comments?|replies|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?:?"
    r"|(?:add|leave|post) a (?:comment|reply):?",
    re.IGNORECASE,
)
TEASERS_HEADING = re.compile(
    r"(?:(?:more|popular|recent|related) (?:articles|posts|stories)|most read|read more|you (?:may|might) also like"
    r"|ähnliche artikel|à lire aussi|artículos relacionados):?",
    re.IGNORECASE,
)

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<slash>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>?|<[!?/][^>]*>?"
    r"|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_OPAQUE_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in OPAQUE_TAGS.split("|")
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Truncate to eight digits, which already exceeds the Unicode range. Python rejects integers with thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Element:
    """An HTML element and the state inherited from its ancestors. ``article`` identifies the enclosing article."""

    tag: str
    classes: str = ""
    depth: int = 0
    first_line: int = 0
    is_furniture: bool = False
    seems_furniture: bool = False
    in_main: bool = False
    article: int | None = None
    in_link: bool = False
    heading: str | None = None

    def is_like(self, other: "Element") -> bool:
        return (self.tag, self.classes, self.depth) == (
            other.tag,
            other.classes,
            other.depth,
        )

    def child(self, tag: str, attribute_text: str, first_line: int) -> "Element":
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attribute_text)
        }
        words = (
            _tokenise_class_and_id(attributes)
            if attributes and tag not in ("html", "body")
            else frozenset()
        )
        role = attributes.get("role", "").lower()
        is_main = (
            tag == "main"
            or role == "main"
            or attributes.get("itemprop") == "articleBody"
        )
        in_content = (
            self.in_main
            or self.article is not None
            or not CONTENT_WORDS.isdisjoint(words)
        )
        is_page_header = (tag == "header" or "header" in words) and not in_content
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        is_likely_boilerplate = (
            tag == "form" or is_page_header or not BOILERPLATE_WORDS.isdisjoint(words)
        )
        return Element(
            tag,
            attributes.get("class") or attributes.get("id", ""),
            self.depth + 1,
            first_line,
            is_furniture=self.is_furniture
            or is_hidden
            or tag in BOILERPLATE_TAGS
            or role in BOILERPLATE_ROLES,
            # Reset at the main element: an enclosing form or boilerplate-like container is only a wrapper.
            seems_furniture=(self.seems_furniture or is_likely_boilerplate)
            and not is_main,
            in_main=self.in_main or is_main,
            article=first_line if tag == "article" else self.article,
            in_link=self.in_link or (tag == "a" and "href" in attributes),
            heading=tag if tag in HEADING_TAGS else self.heading,
        )


@dataclass
class Line:
    """The text of one block, with its non-link character count, link count and containing element.

    A *region* is a container of multiple lines. ``region`` is the innermost one enclosing the line, and
    ``at_region_edge`` is true if a region starts or ends just before the line. ``is_headline`` marks a heading
    whose text is a prefix of the page title.
    """

    text: str
    own_chars: int
    n_links: int
    element: Element
    region: Element | None = None
    at_region_edge: bool = False
    is_headline: bool = False


class _TextLineParser:
    def __init__(self):
        self.lines: list[Line] = []
        self.without_region: list[int] = []
        self.region_ended = self.has_title = False
        self.open = [Element("")]
        self.n_open = Counter({"": 1})
        self.pieces: list[str] = []
        self.own_chars = self.n_links = 0

    def add_text(self, raw_text: str) -> None:
        element = self.open[-1]
        if not (element.is_furniture or element.seems_furniture):
            self.pieces.append(_unescape_html(raw_text))
            if element.heading or not element.in_link:
                self.own_chars += len(self.pieces[-1].strip())
            else:
                self.n_links += element.tag == "a"

    def end_line(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.without_region.append(len(self.lines))
            non_link_chars = min(self.own_chars, len(text))
            self.lines.append(
                Line(
                    text,
                    non_link_chars,
                    self.n_links,
                    self.open[-1],
                    at_region_edge=self.region_ended,
                )
            )
            self.region_ended = False
            self.has_title |= self.open[-1].heading == "h1"
        self.pieces, self.own_chars, self.n_links = [], 0, 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
            if tag != "br" and self.n_open["p"]:
                self.end("p")
        if tag in IMPLICITLY_CLOSED_TAGS and self.open[-1].tag == tag:
            self.end(tag)
        if tag not in VOID_TAGS:
            self.open.append(self.open[-1].child(tag, attributes, len(self.lines)))
            self.n_open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        remaining = self.n_open[tag] - 1
        while self.n_open[tag] > remaining >= 0:
            closed = self.open.pop()
            self.n_open[closed.tag] -= 1
            if closed.tag in HEADING_TAGS and len(self.lines) - closed.first_line == 1:
                self.follow_heading()
            if closed.tag in REGION_TAGS and len(self.lines) - closed.first_line > 1:
                self.lines[closed.first_line].at_region_edge = self.region_ended = True
                while (
                    self.without_region and self.without_region[-1] >= closed.first_line
                ):
                    self.lines[self.without_region.pop()].region = closed

    def follow_heading(self) -> None:
        """Flag containers that open with a comments or teasers heading, and comments after titled text, as boilerplate."""
        heading, parent = self.lines[-1], self.open[-1]
        if heading.element.heading == "h1":
            return
        starts_container = (
            parent.tag in ("div", "section")
            and parent.first_line == len(self.lines) - 1
        )
        if COMMENTS_HEADING.fullmatch(heading.text) or (
            starts_container and TEASERS_HEADING.fullmatch(heading.text)
        ):
            del self.lines[-1], self.without_region[-1]
            self.region_ended |= heading.at_region_edge
            parent.seems_furniture |= starts_container or (
                self.has_title and not self.lines[-1].element.heading
            )

    def finish(self, title: str) -> list[Line]:
        self.end_line()
        self.end("")
        for line in self.lines:
            line.is_headline = bool(line.element.heading) and title.startswith(
                line.text
            )
        return self.lines


def extract_text_lines(page: str) -> list[Line]:
    """Return one line per non-empty, non-boilerplate block of a page, with character references decoded."""
    parser, position, title = _TextLineParser(), 0, ""
    while token := _TOKEN.match(page, position):
        position = token.end()
        tag = (token["tag"] or "").lower()
        if token["text"]:
            parser.add_text(token["text"])
        elif token["slash"]:
            parser.end(tag)
        elif tag in _OPAQUE_END_PATTERNS:
            if not token["attributes"].endswith("/"):
                end_match = _OPAQUE_END_PATTERNS[tag].search(page, position)
                title = page[position : end_match.start()] if tag == "title" else title
                position = end_match.end()
        elif tag:
            parser.start(tag, token["attributes"])
    return parser.finish(" ".join(_unescape_html(title).split()))


def _unescape_html(raw_text: str) -> str:
    return html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", raw_text))


def _tokenise_class_and_id(attributes: dict[str, str]) -> frozenset[str]:
    """Split classes and id into words, skipping modifiers. "cookie-banner" and "cookieBanner" give the same words."""
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    tokenised_names = [
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names
    ]
    return frozenset(
        word
        for words in tokenised_names
        if MODIFIER_WORDS.isdisjoint(words)
        for word in words
    )
