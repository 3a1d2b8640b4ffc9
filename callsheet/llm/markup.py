"""A lenient HTML parser that builds a tree of block elements and text, even from malformed markup.

Inline tags are flattened into the surrounding text, and non-rendered content is skipped. Missing
end tags are inferred, so the result is always well nested. Tree depth is unlimited.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

TEXT_TAG = "#text"

# Tags that contain prose, and the remaining block-level tags.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol dl li dt dd figure".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside caption center details dialog div fieldset figcaption footer form
    header hgroup main menu nav section summary table td th tr""".split()
)

# Tags and ARIA roles that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header label menu nav object select svg
    video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search
    toolbar""".split()
)

# Words in class names and ids that indicate boilerplate, and layout words that only describe a
# container's type or position. A name marks boilerplate if it has a boilerplate word and any other
# words are layout words: `cookie-bar` matches, but `cookie-recipe` does not.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs
    comment comments consent cookie cookies copyright disqus footer gdpr header masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo related replies reply share
    sharing sidebar signup social sponsor sponsored subscribe toolbar""".split()
)
_LAYOUT_WORDS = frozenset(
    """alert area article articles bar block body bottom box button buttons col column container
    content entry form global google icons inline inner item items label left link links list main
    message mobile outer page panel post posts primary reader right secondary section side site slot
    sticky stories text thread tools top unit user widget wrap wrapper""".split()
)

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_INLINE_ONLY_TAGS = HEADING_TAGS | {"p"}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
        | (?P<unseen>script|style|title|textarea|noscript|template|iframe)(?=[\s/>])
            .*?(?:</(?P=unseen)\s*>|\Z)
        | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
        | [!?][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_STATE_CLASS_PATTERN = re.compile(r"(?<![^\s_-])(?:has|with|no|is|tag|category)[-_]\S*")


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a text node (tag `#text`) with `linked` characters of link text.

    `label` combines the tag with its first class or its id, and is the key for aligning pages.
    `is_suspect` is set if a class or id contains a boilerplate word, even among other words.
    `role` is the element's declared role, falling back to its tag.
    """

    tag: str
    label: str
    is_furniture: bool = False
    is_suspect: bool = False
    role: str = ""
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    linked: int = 0

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)


def parse_page(page: str) -> Node:
    """Parse an HTML page into a tree of blocks and return its root."""
    builder, position = _TreeBuilder(), 0
    for token in _MARKUP.finditer(page):
        if token.start() > position:
            builder.add_text(page[position : token.start()])
        position = token.end()
        _, slash, tag, attributes = token.groups()
        if slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(page[position:])
    builder.end_block()
    return builder.path[0]


class _TreeBuilder:
    """Builds the tree from tags and text in document order."""

    def __init__(self) -> None:
        self.path = [Node("body", "body")]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.linked = 0
        self.in_link = False
        self.in_code = False
        self.muting: list[str] = []

    def add_text(self, raw: str) -> None:
        if not self.muting:
            self.pieces.append(_unescape_text(raw))
            if self.in_link:
                self.linked += len(self.pieces[-1].strip())

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            link_chars = min(self.linked, len(text))
            self.path[-1].children.append(
                Node(TEXT_TAG, TEXT_TAG, text=text, linked=link_chars)
            )
        self.pieces, self.linked, self.muting = [], 0, []

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self.path[-1].tag in _INLINE_ONLY_TAGS or self.path[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._leave()
            node = Node(tag, *self._describe(tag, attributes))
            self.path[-1].children.append(node)
            self.path.append(node)
            self.open_tags[tag] += 1
        elif tag == "hr":
            self.end_block()
        elif tag == "br":
            self.add_text(" ")
        elif tag in ("img", "input", "link", "meta") or attributes.endswith(
            ('"/', " /")
        ):
            return
        elif tag == "a":
            self.in_link = "href" in attributes.lower()
        elif tag == "code":
            self.in_code = True
        elif tag in self.muting or (
            not self.muting and self._describe(tag, attributes)[1]
        ):
            self.muting.append(tag)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            target_count = self.open_tags[tag] - 1
            while 0 <= target_count < self.open_tags[tag]:
                self._leave()
        elif tag in self.muting:
            self.muting.pop()
        elif tag == "a":
            self.in_link = False
        elif tag == "code":
            self.in_code = False

    def _leave(self) -> None:
        self.open_tags[self.path.pop().tag] -= 1
        self.in_link = self.in_code = False

    def _describe(self, tag: str, attributes: str) -> tuple[str, bool, bool, str]:
        """Return an element's label, boilerplate-or-hidden flag, suspected-boilerplate flag and role."""
        if not attributes or tag in ("html", "body", "main"):
            return tag, tag in _BOILERPLATE_TAGS, False, tag
        attr_values = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes.lower())
        }
        classes, ids = (
            _tokenize_names(attr_values.get(attr_name, ""))
            for attr_name in ("class", "id")
        )
        label = ".".join([tag, *next(iter(classes + ids), ())])
        # Ignore names inside code, where classes such as `comment` are for syntax highlighting.
        names = (
            ()
            if self.in_code or self.open_tags["pre"]
            else _semantic_names(tag, classes, ids)
        )
        residual_word_sets = [
            {*words} - _BOILERPLATE_WORDS
            for words in names
            if _BOILERPLATE_WORDS & {*words}
        ]
        role = attr_values.get("role", tag)
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or any(word_set <= _LAYOUT_WORDS for word_set in residual_word_sets)
            or "hidden" in attr_values
            or attr_values.get("aria-hidden") == "true"
            or "display:none" in attr_values.get("style", "").replace(" ", "")
        )
        return (
            label,
            is_boilerplate,
            bool(residual_word_sets),
            tag if tag == "article" else role,
        )


def _tokenize_names(attribute: str) -> list[list[str]]:
    """Split each class name or id into words, dropping state modifiers such as `has-sidebar`."""
    return [
        re.findall("[a-z]+", name)
        for name in _STATE_CLASS_PATTERN.sub("", attribute).split()
    ]


def _semantic_names(
    tag: str, classes: list[list[str]], ids: list[list[str]]
) -> list[list[str]]:
    """Return the names that describe an element, skipping title-derived heading and section ids."""
    if tag in HEADING_TAGS:
        return [words for words in classes if "header" not in words]
    return classes + [words for words in ids if tag != "section" or "comments" in words]


def _unescape_text(raw: str) -> str:
    """Decode character references and remove byte-order marks."""
    if "&#" in raw:
        # Truncate to stay under Python's int parsing limit. Eight digits already exceed the Unicode range.
        raw = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw)
    return html.unescape(raw).replace("\N{BYTE ORDER MARK}", "")
