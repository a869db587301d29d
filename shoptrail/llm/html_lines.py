"""Parse HTML into lines of text, one per block element, annotated with their markup context."""

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

# Matches comments, non-content elements, tags and declarations, any of which may be truncated.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python cannot parse integers with thousands of digits; eight already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8}+)[0-9]*")
_LINK_SEPARATORS = " \t\r\n\xa0|/>·•»›"

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    "address article aside body center details dialog div dl fieldset figure footer form header"
    " hgroup hr html main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
# Keywords that indicate boilerplate in a class, id or ARIA role.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies share sharing sidebar"
    " social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_NAME_PATTERN = re.compile(
    r"(?:article|entry|post|story)[-_]?(?:body|content|text)|article"
)
# Modifier classes like "has-sidebar" or "tag-social" do not identify an element's role.
_MODIFIER_NAME_PATTERN = re.compile(r"(?:.*[-_])?(?:has|with|no|tag|category)[-_].*")
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# How explicitly the markup identifies an element as main content, from weakest to strongest.
UNDECLARED, MAIN, ARTICLE = range(3)


class BlockContext(NamedTuple):
    """A text node's innermost block tag and the context inherited from its ancestors."""

    block: str = "body"
    content: int = UNDECLARED
    in_furniture: bool = False
    in_header: bool = False


class TextLine(NamedTuple):
    """The text of one block, with character references decoded and whitespace collapsed."""

    text: str
    place: BlockContext
    is_all_links: bool

    @property
    def is_furniture(self) -> bool:
        """Whether the line is boilerplate, such as a menu or ad. An article's own title is not."""
        is_title = (
            self.place.block in _HEADING_TAGS and self.place.content != UNDECLARED
        )
        is_menu = (
            self.is_all_links and self.place.block != "h1" and not self.is_article_prose
        )
        return (
            self.place.in_furniture
            or is_menu
            or (self.place.in_header and not is_title)
        )

    @property
    def is_article_prose(self) -> bool:
        """Whether the line is a paragraph, heading, list item or cell marked as main content."""
        return self.place.content != UNDECLARED and self.place.block in _PROSE_TAGS


@lru_cache(maxsize=4_096)
def _derive_child_context(
    outer: BlockContext, tag: str, names: str, hidden: bool
) -> BlockContext:
    """Derive an element's context from its parent's context and its own tag and attributes."""
    identifiers = [
        name for name in names.split() if not _MODIFIER_NAME_PATTERN.fullmatch(name)
    ]
    words = (
        set()
        if tag in ("html", "body")
        else set(re.findall("[a-z]+", " ".join(identifiers)))
    )
    is_main = tag == "main" or "main" in identifiers
    is_article = tag == "article" or any(
        map(_ARTICLE_NAME_PATTERN.fullmatch, identifiers)
    )
    is_boilerplate = (
        hidden
        or tag in _BOILERPLATE_TAGS
        or not words.isdisjoint(_BOILERPLATE_KEYWORDS)
    )
    return BlockContext(
        tag if tag in _BLOCK_TAGS else outer.block,
        max(outer.content, ARTICLE if is_article else MAIN if is_main else UNDECLARED),
        hidden if tag == "main" else outer.in_furniture or is_boilerplate,
        tag != "main" and (outer.in_header or tag == "header" or "header" in words),
    )


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's class, id, role and itemprop as one string, and whether it is hidden."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    names = (
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    )
    return " ".join(names), hidden


def _unescape_html(text: str) -> str:
    return html.unescape(
        _LONG_CHAR_REF_PATTERN.sub(r"&#0\1", text) if "&#" in text else text
    )


class _LineParser:
    """Builds text lines while tracking element nesting. Tolerates missing or unmatched end tags."""

    def __init__(self):
        self.lines: list[TextLine] = []
        self._pieces: list[str] = []
        self._all_links = True
        self._open = [("", BlockContext())]
        self._blocks = [BlockContext()]
        self._depths = Counter()

    def text(self, text: str) -> None:
        if self._open[-1][1].in_furniture == self._blocks[-1].in_furniture:
            self._pieces.append(text := _unescape_html(text))
            if not self._depths["a"] and text.strip(_LINK_SEPARATORS):
                self._all_links = False

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            while (
                block := self._blocks[-1].block
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(block)
        if tag == "br":
            self._pieces.append(" ")
        elif tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            names, hidden = _parse_attributes(attributes) if attributes else ("", False)
            context = _derive_child_context(self._open[-1][1], tag, names, hidden)
            self._open.append((tag, context))
            self._depths[tag] += 1
            if tag in _BLOCK_TAGS:
                self._blocks.append(context)

    def end(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._depths[tag]:
            closed_tag = self._open[-1][0]
            if closed_tag in _BLOCK_TAGS:
                self.end_line()
                self._blocks.pop()
            self._open.pop()
            self._depths[closed_tag] -= 1

    def end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.lines.append(TextLine(text, self._blocks[-1], self._all_links))
            self._pieces, self._all_links = [], True


def extract_text_lines(page: str) -> list[TextLine]:
    """Return a page's visible text lines in document order. Runs in linear time."""
    parser = _LineParser()
    parts = _MARKUP_PATTERN.split(page.removeprefix("\ufeff"))
    for text, closing, tag, attributes in zip(
        parts[0::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.text(text)
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(parts[-1])
    parser.end_line()
    return parser.lines
