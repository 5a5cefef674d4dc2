"""Parse possibly malformed HTML into a wrapper expression that matches just that page.

A label is a block tag followed by ``.name`` from its class or id. Unnamed containers are instead distinguished by
``:first``, the tag they start with. A leading ``!`` marks elements that the markup identifies as boilerplate.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict
from functools import lru_cache

from lapsewatch.llm.wrappers import MAX_TERMS, Element, Term

BOILERPLATE_MARKER = "!"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags that make up body text. Siblings of the same kind are treated as a repetition.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p blockquote pre ul ol li dl dt dd figure figcaption address".split()
)
# Tags, and keywords in class, id and role attributes, that indicate non-article content.
BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog noscript template iframe".split()
)
_INLINE_BOILERPLATE_TAGS = frozenset(
    "button select label svg audio video canvas object".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot
    footer gdpr header masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup
    promo related replies reply respond search share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "article main section div center details summary fieldset hgroup table caption tr td th".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps each start tag to the open tags it implicitly closes. Paragraphs are handled separately.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)

# Longer texts are compared by prefix and checksum.
_MAX_LITERAL_CHARS = 48

_TOKEN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)
        |(/?)([a-z][^\s/>]*+)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
        |[!?][^>]*>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(
    r"\s(?:class|id|role|style|hidden|aria-hidden)\b", re.IGNORECASE
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_DECIMAL_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


def parse_page(source: str, keep_text: bool = True) -> Element:
    """Parse HTML into a root element labelled ``page``. If ``keep_text`` is false, keep only text statistics."""
    parser = _BlockParser(keep_text)
    leading_text, *tokens = _TOKEN.split(source)
    parser.text(leading_text)
    for slash, name, attributes, text in zip(
        tokens[1::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        if slash:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
        if text:
            parser.text(text)
    return parser.finish()


@lru_cache(maxsize=4096)
def tag_of(label: str) -> str:
    return re.match(r"!?(\w*)", label)[1]


@lru_cache(maxsize=4096)
def _label(tag: str, attributes: str) -> str:
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    words = _WORD.findall(
        " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or not _BOILERPLATE_KEYWORDS.isdisjoint(map(str.lower, words))
        or "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    # Strip digits from the name, since they are usually page or comment ids.
    names = (values.get("class", "") + " " + values.get("id", "")).split()
    name = "-".join(_WORD.findall(names[0]))[:_MAX_LITERAL_CHARS] if names else ""
    return (
        (BOILERPLATE_MARKER if is_boilerplate else "")
        + tag
        + (f".{name}" if name else "")
    )


def _is_prose(label: str) -> bool:
    return tag_of(label) in PROSE_TAGS


class _BlockParser:
    """Builds a tree of block elements, merging the content between consecutive block tags into one text block."""

    def __init__(self, keep_text: bool) -> None:
        self.keep_text = keep_text
        self.elements = [Element("page", terms=[])]
        self.open_elements = self.elements[:]
        self.open_tags = [""]
        self.open_counts = defaultdict(int)
        self.pieces = []
        self.link_chars = 0
        self.in_link = False
        self.after_break = False
        self.muting_tag, self.muting_depth = "", 0
        self.place, self.open_furniture = 0, 0
        # Running text checksums, keyed by (is outside boilerplate, is prose).
        self.checksums = {(False, False): 0}

    def text(self, text: str) -> None:
        if self.muting_depth:
            return
        if "&" in text:
            text = html.unescape(
                _DECIMAL_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
            )
        self.pieces.append(text)
        if self.in_link:
            self.link_chars += len(text)
        if self.after_break and not text.isspace():
            self.after_break = False

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self.open_tags[-1] == "p" or self.open_tags[
                -1
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._end_element()
            element = Element(_label(tag, attributes), terms=[])
            self.elements.append(element)
            self.open_elements.append(element)
            self.open_tags.append(tag)
            self.open_counts[tag] += 1
            self.open_furniture += element.label.startswith(BOILERPLATE_MARKER)
        elif tag == "hr" or (tag == "br" and self.after_break):
            self._end_block()
        elif tag == "br":
            self.pieces.append(" ")
            self.after_break = True
        elif tag not in _VOID_TAGS and not attributes.endswith("/"):
            self.in_link |= tag == "a"
            if self.muting_depth:
                self.muting_depth += tag == self.muting_tag
            elif tag in _INLINE_BOILERPLATE_TAGS or (
                tag not in ("html", "body")
                and _RELEVANT_ATTRIBUTE.search(attributes)
                and _label(tag, attributes).startswith(BOILERPLATE_MARKER)
            ):
                self.muting_tag, self.muting_depth = tag, 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self.in_link = False
            if self.open_counts[tag]:
                while self._end_element() != tag:
                    pass
        else:
            self.in_link &= tag != "a"
            if self.muting_depth and tag == self.muting_tag:
                self.muting_depth -= 1

    def finish(self) -> Element:
        self._end_block()
        while self.open_tags:
            self._end_element()
        content_checksum = self.checksums[max(self.checksums)]
        for element in self.elements:
            element.story = content_checksum
        return self.elements[0]

    def _end_block(self) -> None:
        self.muting_depth = 0
        if not self.pieces:
            return
        if text := " ".join("".join(self.pieces).split()):
            element = self.open_elements[-1]
            element.chars += len(text)
            element.link_chars += min(self.link_chars, len(text))
            element.literal += text
            if len(element.literal) > _MAX_LITERAL_CHARS:
                element.literal = f"{element.literal[:_MAX_LITERAL_CHARS]}…{zlib.crc32(element.literal.encode()):x}"
            if self.keep_text:
                self.place += 1
                element.blocks.append((self.place, text))
            checksum_key = not self.open_furniture, self.open_tags[
                -1
            ] in PROSE_TAGS and 2 * self.link_chars < len(text)
            self.checksums[checksum_key] = zlib.crc32(
                text.encode(), self.checksums.get(checksum_key, 0)
            )
        self.pieces, self.link_chars, self.after_break = [], 0, False

    def _end_element(self) -> str:
        element = self.open_elements.pop()
        tag = self.open_tags.pop()
        self.open_counts[tag] -= 1
        self.open_furniture -= element.label.startswith(BOILERPLATE_MARKER)
        if (
            element.label == tag
            and tag not in PROSE_TAGS
            and tag not in ("article", "main")
        ):
            if element.terms:
                element.label += ":" + tag_of(next(element.children()).label)
            elif 2 * element.link_chars > element.chars:
                element.label += ":a"
        if len(element.terms) > 1:
            element.fold_repeats(bool if len(element.terms) > MAX_TERMS else _is_prose)
        if self.open_elements:
            self.open_elements[-1].terms.append(Term({element.label: element}))
        return tag
