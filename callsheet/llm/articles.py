"""Article extraction, using a host's wrapper to separate variable text from template text.

The article region is found by descending from the page root while a single child contains the
variable prose and no sibling continues it. Within that region, all headings, paragraphs, lists and
tables are kept, even if they are link-only or identical on every page. Only two things are removed:
elements marked up as boilerplate, and constant text outside any content element.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

from callsheet.llm.markup import HEADING_TAGS, PROSE_TAGS, TEXT_TAG, Node
from callsheet.llm.wrappers import Term, terms_bottom_up, match_children, child_terms

# Text counts as template text if it appears on at least this many distinct pages, never varies at
# that position, and appears on at least this fraction of the pages with its enclosing region.
MIN_TEMPLATE_PAGES = 3
MIN_TEMPLATE_SHARE = 0.5

# Elements that hold article content. Any other element is treated as a layout region.
_CONTENT_TAGS = PROSE_TAGS | frozenset(
    "caption figcaption summary table td th tr".split()
)
_SUBHEADINGS = HEADING_TAGS - {"h1"}
_MAIN_CONTENT_ROLES = ("article", "main")


def strip_boilerplate(page: Node) -> Node:
    """Empty boilerplate elements in place, keeping their tags for page alignment.

    Elements that enclose the article are preserved. A header within the content keeps its headings.
    """
    containers = _find_content_containers(page)
    stack = [(page, False)]
    while stack:
        node, in_content = stack.pop()
        if node in containers:
            node.is_furniture = False
        if node.is_furniture:
            header_nodes = (
                node.walk() if in_content and "header" in node.label.split(".") else ()
            )
            node.children = [
                n for n in header_nodes if n.tag in HEADING_TAGS and not n.is_furniture
            ]
        elif node.children:
            has_paragraphs = node is not page and any(
                child.tag == "p" for child in node.children
            )
            in_content = (
                in_content
                or has_paragraphs
                or node.role in (*_MAIN_CONTENT_ROLES, "section")
            )
            stack += [(child, in_content) for child in node.children]
    return page


def _find_content_containers(page: Node) -> set[Node]:
    """Find elements flagged as boilerplate that enclose the main content.

    An element qualifies if it contains `main` or, when the page has no headline outside boilerplate,
    text with a headline. That text must be an `article`, except inside a form, because some sites
    wrap the whole page in one.
    """
    features_by_node: dict[Node, set[str]] = {}
    for node in reversed([node for node in page.walk() if node.children]):
        features = {node.tag, node.role}.union(
            *(features_by_node.get(child, ()) for child in node.children)
        )
        if node.is_furniture:
            features.discard("free headline")
        elif "h1" in features:
            features.update(["free headline"] if node.tag in ("h1", "article") else ())
            features.update(["headlined article"] if node.tag == "article" else ())
            features.update(["headlined text"] if "p" in features else ())
        features_by_node[node] = features

    def is_content_container(node: Node) -> bool:
        has_text = (
            "headlined text" if node.tag == "form" else "headlined article"
        ) in features_by_node[node]
        return "main" in features_by_node[node] or (
            has_text and "free headline" not in features_by_node[page]
        )

    return {
        node
        for node in features_by_node
        if node.is_furniture and is_content_container(node)
    }


@dataclass(slots=True, eq=False)
class _Part:
    """A DOM node with its matching wrapper term and the content features of its subtree.

    Attributes:
        weight: Average number of variable characters at this position across the host's pages;
            0 if this page has none.
        has_paragraphs: Whether any of that variable text is inside a content element.
        has_words: Whether the subtree contains text that is not dominated by links.
    """

    node: Node
    term: Term
    within: str = ""
    children: list["_Part"] = field(default_factory=list)
    weight: float = 0
    has_paragraphs: bool = False
    has_headline: bool = False
    has_words: bool = False
    declares_article: bool = False

    def texts(self) -> Iterator["_Part"]:
        stack = [self]
        while stack:
            if (part := stack.pop()).node.tag == TEXT_TAG:
                yield part
            stack += reversed(part.children)


class ArticleExtractor:
    """Extracts article text from pages that match a wrapper."""

    def __init__(self, wrapper: Term) -> None:
        self._wrapper = wrapper
        terms = terms_bottom_up(wrapper)
        # If a host serves the same article on every page, constant text does not imply a template.
        has_slots = any(
            t.constant is None and t.prose >= max(t.linked, 1) for t in terms
        )
        self._template = set(map(id, _template_texts(wrapper))) if has_slots else set()
        # Precompute weights to avoid traversing the host's other layouts for every page.
        self._prose: dict[int, int] = {}
        for term in terms:
            child_prose = sum(self._prose[id(child)] for child in term.body)
            is_variable = id(term) not in self._template and term.prose >= term.linked
            self._prose[id(term)] = child_prose + (term.prose if is_variable else 0)

    def main_text(self, page: Node) -> str:
        """Return the text of the page's main region, prepending the headline if it precedes it."""
        parts, headlines = [self._matched(page)], []
        while len(parts) == 1 and (narrowed := _narrow_to_article(*parts)):
            preceding = parts[0].children[: parts[0].children.index(narrowed[0])]
            headlines += [
                text for part in preceding for text in part.texts() if text.has_headline
            ]
            parts = narrowed
        if len(parts) == 1 and parts[0].node.role not in _MAIN_CONTENT_ROLES:
            parts = _trim_boilerplate(*parts)
        blocks = [
            text for part in parts for text in part.texts() if self._is_kept(text)
        ]
        if not any(text.within == "h1" for text in blocks):
            blocks = headlines[-1:] + blocks
        return "\n\n".join(text.node.text for text in blocks)

    def _matched(self, page: Node) -> _Part:
        parts = [_Part(page, self._wrapper)]
        for part in parts:
            if part.node.children:
                pairs = match_children(part.node, part.term)
                part.children = [
                    _Part(node, term, part.node.tag) for node, term in pairs
                ]
                parts += part.children
        for part in reversed(parts):
            (self._judge_text if part.node.tag == TEXT_TAG else self._judge_element)(
                part
            )
        return parts[0]

    def _judge_text(self, text: _Part) -> None:
        node, term = text.node, text.term
        # Consecutive paragraphs share a slot and others may be links, so check this one's link density.
        is_prose_paragraph = text.within == "p" and 2 * node.linked <= len(node.text)
        text.has_words = is_prose_paragraph or term.prose >= term.linked
        is_variable = text.has_words and id(term) not in self._template
        # A site name is constant, whereas a headline varies, even if it is a link.
        text.has_headline = text.within == "h1" and (
            is_variable or term.constant is None
        )
        if is_variable:
            text.weight = term.prose / term.pages or len(node.text)
            text.has_paragraphs = text.within in _CONTENT_TAGS and text.within != "h1"

    def _judge_element(self, part: _Part) -> None:
        for child in part.children:
            part.weight += child.weight
            part.has_paragraphs |= child.has_paragraphs
            part.has_headline |= child.has_headline
            part.has_words |= child.has_words
            part.declares_article |= child.declares_article
        part.declares_article |= (
            part.node.role in _MAIN_CONTENT_ROLES and part.has_words
        )
        if part.weight:
            part.weight = (
                self._prose.get(id(part.term), 0) / part.term.pages or part.weight
            )

    def _is_kept(self, text: _Part) -> bool:
        return text.within in _CONTENT_TAGS or id(text.term) not in self._template


def _narrow_to_article(region: _Part) -> list[_Part]:
    """Return the article's child or similar sibling articles; empty if it spans the whole region."""
    if region.node.role == "article":
        return []
    if (articles := _find_semantic_articles(region)) or region.node.role == "main":
        return articles
    content_parts = [
        part for part in region.children if part.weight or part.has_headline
    ]
    candidates = [
        part for part in content_parts if part.has_headline or not part.node.is_suspect
    ]
    if not any(part.has_paragraphs for part in candidates):
        candidates = content_parts
    best = max(candidates, key=lambda part: part.weight, default=None)
    if best is None or best.node.tag == TEXT_TAG or best.node.tag in PROSE_TAGS:
        return []
    preceding = region.children[: region.children.index(best)]
    subheadings = [
        part
        for part in preceding
        if part.node.tag in _SUBHEADINGS and not best.has_headline
    ]
    siblings = (part for part in content_parts if part is not best)
    return (
        []
        if subheadings or any(_is_article_continuation(part, best) for part in siblings)
        else [best]
    )


def _find_semantic_articles(region: _Part) -> list[_Part]:
    """Return the top-ranked child containing an `article` or `main`, along with similar siblings.

    Return an empty list if the headline and body text lie outside those children, since they are
    then only part of a larger article.
    """
    candidates = [part for part in region.children if part.declares_article]
    if not (
        best := max(
            candidates, key=lambda part: (part.has_headline, part.weight), default=None
        )
    ):
        return []
    other_parts = [part for part in region.children if not part.declares_article]
    if not best.has_headline and any(part.has_headline for part in other_parts):
        other_weight = sum(part.weight for part in other_parts if part.has_paragraphs)
        if other_weight > (0 if region.node.role == "main" else best.weight):
            return []
    signature = best.node.label, best.has_headline
    return [
        part for part in candidates if (part.node.label, part.has_headline) == signature
    ]


def _is_article_continuation(part: _Part, best: _Part) -> bool:
    """Check whether a sibling with variable text continues the highest-weighted part's article."""
    if part.node.tag in (TEXT_TAG, *PROSE_TAGS) or (
        part.node.tag == "section" and part.has_paragraphs
    ):
        return True
    if part.node.is_suspect and not part.has_headline:
        return False
    has_same_label = part.node.label == best.node.label
    if best.has_headline and best.has_paragraphs:
        return part.has_paragraphs and has_same_label
    return (
        part.has_paragraphs
        or part.has_headline
        or has_same_label
        or not best.has_paragraphs
    )


def _trim_boilerplate(region: _Part) -> list[_Part]:
    """Return a non-semantic region's children, without leading or trailing menus and template text."""
    content_indices = [
        i for i, part in enumerate(region.children) if part.weight or part.has_headline
    ]
    if not content_indices:
        return []

    def should_keep(i: int, part: _Part) -> bool:
        if part.has_headline or part.node.tag in (*HEADING_TAGS, "p"):
            return True
        return content_indices[0] <= i <= content_indices[-1] or (
            part.has_words and part.node.tag in _CONTENT_TAGS
        )

    return [part for i, part in enumerate(region.children) if should_keep(i, part)]


def _template_texts(wrapper: Term) -> Iterator[Term]:
    """Yield constant text terms that are frequent enough in their region to be template text."""
    stack = [(wrapper, wrapper)]
    while stack:
        term, region = stack.pop()
        min_pages = max(MIN_TEMPLATE_PAGES, MIN_TEMPLATE_SHARE * region.pages)
        for child in child_terms(term):
            if child.label != TEXT_TAG:
                is_content_tag = child.label.partition(".")[0] in _CONTENT_TAGS
                stack.append((child, region if is_content_tag else child))
            elif child.constant is not None and child.pages >= min_pages:
                yield child
