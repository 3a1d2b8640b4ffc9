"""Site templates as union-free regular expressions (Crescenzi, Mecca and Merialdo, 2001).

A wrapper is a sequence of terms: tags containing nested terms, constant texts, text slots, and
repeated groups, any of which may be optional. A page is a wrapper that matches only itself. Two
wrappers are generalised by aligning them and resolving each mismatch:

- texts that differ become a slot;
- a term missing from one side becomes optional;
- if such a term is similar to its nearest same-label sibling, their span becomes a repeated group.

The result matches everything either input did, so page wrappers can be merged in any order.
All traversals use an explicit stack, so markup depth is not bound by Python's recursion limit.
"""

import json
import zlib
from collections import defaultdict
from collections.abc import Callable, Container, Generator, Iterator, Sequence
from itertools import pairwise
from operator import add
from typing import Any, NamedTuple

from xxhash import xxh3_64_intdigest

from callsheet.llm.markup import PROSE_TAGS, TEXT_TAG, Node

REPEAT_TAG = "#repeat"

# Above this count, same-label siblings on one page are treated as a list even without a mismatch.
_MAX_FIXED_SIBLINGS = 8

# A recursive function written as a generator: it yields nested calls and receives their results.
_RecursiveCall = Generator[Generator, Any, Any]


class Term(NamedTuple):
    """An element, text or repeated group, with statistics over the `pages` that contain it.

    For a text, `prose` and `linked` count the characters outside and inside links, summed over
    pages. `constant` is its checksum if the text never varies, and None once it becomes a slot.
    `group` is the number of the enclosing repeated group, or 0 if there is none. For an element,
    `prose` counts the prose of the terms that were pruned from it.
    """

    label: str
    body: tuple = ()
    optional: bool = False
    pages: int = 1
    prose: int = 0
    linked: int = 0
    constant: int | None = None
    group: int = 0


def build_wrapper(node: Node) -> Term:
    """Build one page's wrapper, folding runs of paragraphs and list items into repeated groups."""

    def visit(node: Node) -> _RecursiveCall:
        terms = []
        for child in node.children:
            terms.append(
                _text_term(child) if child.tag == TEXT_TAG else (yield visit(child))
            )
        return Term(node.label, (yield from _fold(terms, [])))

    return _text_term(node) if node.tag == TEXT_TAG else _run_trampoline(visit(node))


def generalise(one: Term, other: Term) -> Term:
    """Merge two same-label terms from different pages into one that matches what either does."""
    return _run_trampoline(_generalise(one, other, add))


def child_terms(term: Term) -> list[Term]:
    """Return a term's direct child elements and texts, flattening repeated groups."""
    return [
        child
        for t in term.body
        for child in (t.body if t.label == REPEAT_TAG else (t,))
    ]


def match_children(node: Node, term: Term) -> Iterator[tuple[Node, Term]]:
    """Pair each child of a node with its matching term.

    Alignment is only needed for labels with several terms. An unmatched child is paired with a
    wrapper built from the child itself.
    """
    terms, matched = child_terms(term), {}
    term_indices = _indices_by_label(terms)
    for label, indices in _indices_by_label(node.children).items():
        candidates = [terms[i] for i in term_indices.get(label, ())]
        if len(candidates) == 1:
            matched |= dict.fromkeys(indices, candidates[0])
        elif candidates:
            child_wrappers = [_shallow_wrapper(node.children[i]) for i in indices]
            pairs = _weighted_lcs(child_wrappers, candidates, repeating=True)
            matched |= {indices[left]: candidates[right] for left, right in pairs}
    for i, child in enumerate(node.children):
        yield child, matched.get(i) or build_wrapper(child)


def terms_bottom_up(term: Term) -> list[Term]:
    """Return all terms of a wrapper in post-order (children before parents)."""
    visited, stack = [], [term]
    while stack:
        visited.append(stack.pop())
        stack += visited[-1].body
    return visited[::-1]


def size(term: Term) -> int:
    """Return the number of terms in a wrapper."""
    return len(terms_bottom_up(term))


def label_paths(term: Term) -> Iterator[int]:
    """Yield a hash of the label path to each descendant element and text."""
    stack = [(term, 0)]
    while stack:
        parent, path = stack.pop()
        for child in child_terms(parent):
            stack.append((child, _extend_path(path, child)))
            yield stack[-1][1]


def prune_paths(term: Term, paths: Container[int]) -> Term:
    """Remove the terms at the given `label_paths`, adding their prose counts to their parents."""

    def prune(term: Term, path: int) -> _RecursiveCall:
        children, pruned_prose = [], 0
        for child in term.body:
            if child.label == REPEAT_TAG:
                group = yield prune(child, path)
                children += [group._replace(prose=0)] if group.body else []
                pruned_prose += group.prose
            elif (child_path := _extend_path(path, child)) in paths:
                pruned_prose += sum(
                    t.prose for t in terms_bottom_up(child) if t.prose >= t.linked
                )
            else:
                children.append((yield prune(child, child_path)))
        return term._replace(body=tuple(children), prose=term.prose + pruned_prose)

    return _run_trampoline(prune(term, 0))


def as_pattern(term: Term) -> str:
    """Render the wrapper as a regular expression, where `"` is a constant text and `_` a slot."""
    patterns: list[str] = []
    for subterm in terms_bottom_up(term):
        body_pattern = "".join(_pop_n(patterns, len(subterm.body)))
        if subterm.label == REPEAT_TAG:
            pattern = f"({body_pattern})+"
        elif subterm.label == TEXT_TAG:
            pattern = "_" if subterm.constant is None else '"'
        else:
            pattern = f"<{subterm.label}>{body_pattern}</>"
        patterns.append(f"({pattern})?" if subterm.optional else pattern)
    return patterns.pop()


def to_bytes(term: Term) -> bytes:
    """Serialise a wrapper for a binary column, as a flat list of terms with their body lengths."""
    records = [
        (label, len(body), *rest) for label, body, *rest in terms_bottom_up(term)
    ]
    return zlib.compress(json.dumps(records).encode())


def from_bytes(data: bytes) -> Term:
    """Deserialise a wrapper written by `to_bytes`."""
    terms: list[Term] = []
    for label, body_length, *rest in json.loads(zlib.decompress(data)):
        terms.append(Term(label, _pop_n(terms, body_length), *rest))
    return terms.pop()


def _run_trampoline(call: _RecursiveCall) -> Any:
    """Evaluate a generator-based recursive call on an explicit stack and return its result."""
    stack, result = [call], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as exc:
            stack.pop()
            result = exc.value
    return result


def _pop_n(stack: list, count: int) -> tuple:
    start = len(stack) - count
    top, stack[start:] = tuple(stack[start:]), ()
    return top


def _text_term(node: Node) -> Term:
    checksum = zlib.crc32(node.text.encode())
    return Term(
        TEXT_TAG,
        prose=len(node.text) - node.linked,
        linked=node.linked,
        constant=checksum,
    )


def _shallow_wrapper(node: Node) -> Term:
    """Build a wrapper from just the node and child labels, which is all that alignment needs."""
    return Term(node.label, tuple(Term(child.label) for child in node.children))


def _generalise(
    one: Term, other: Term, merge_counts: Callable[[int, int], int]
) -> _RecursiveCall:
    """Merge two terms. `merge_counts` combines page counts: `add` across pages, `max` within one."""
    body = ()
    if one.body or other.body:
        terms = []
        source_masks = []
        groups = defaultdict(list)
        for left, right in _align(child_terms(one), child_terms(other)):
            for side, term in enumerate((left, right)):
                if term and term.group:
                    groups[side, term.group].append(len(terms))
            merged = left and right and (yield _generalise(left, right, merge_counts))
            terms.append(merged or (left or right)._replace(optional=True))
            source_masks.append(bool(left) + 2 * bool(right))
        body = yield from _fold(
            terms, list(groups.values()), source_masks if merge_counts is add else ()
        )
    return Term(
        one.label,
        body,
        one.optional or other.optional,
        merge_counts(one.pages, other.pages),
        one.prose + other.prose,
        one.linked + other.linked,
        one.constant if one.constant == other.constant else None,
        one.group or other.group,
    )


def _extend_path(path: int, term: Term) -> int:
    """Hash the parent `path` with the term's label, using 63 bits so that it fits a long."""
    return xxh3_64_intdigest(f"{path}/{term.label}".encode()) >> 1


def _align(
    left_terms: list[Term], right_terms: list[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Yield aligned pairs of terms, with None where one side has no match."""
    left_start = right_start = 0
    for left, right in [
        *_weighted_lcs(left_terms, right_terms),
        (len(left_terms), len(right_terms)),
    ]:
        yield from ((term, None) for term in left_terms[left_start:left])
        yield from ((None, term) for term in right_terms[right_start:right])
        if left < len(left_terms):
            yield left_terms[left], right_terms[right]
        left_start, right_start = left + 1, right + 1


def _weighted_lcs(
    left_terms: list[Term], right_terms: list[Term], repeating: bool = False
) -> list[tuple]:
    """Return the index pairs of the common label subsequence with the highest total similarity.

    Args:
        repeating: Whether a right term in a repeated group may match several left terms.
    """
    indices = _indices_by_label(right_terms)
    if len(indices) == len(right_terms) and list(indices) == [
        term.label for term in left_terms
    ]:
        return [(i, i) for i in range(len(left_terms))]
    # For each prefix of the right terms, the best score and its linked list of matches.
    best = [(0.0, None)] * (len(right_terms) + 1)
    for left, term in enumerate(left_terms):
        for right in reversed(indices.get(term.label, ())):
            score, chain = best[
                right + 1 if repeating and right_terms[right].group else right
            ]
            score += 0.1 + _label_similarity(term, right_terms[right])
            chain, end = (left, right, chain), right + 1
            while end < len(best) and best[end][0] < score:
                best[end], end = (score, chain), end + 1
    matches, chain = [], best[-1][1]
    while chain:
        matches.append(chain[:2])
        chain = chain[2]
    return matches[::-1]


def _label_similarity(one: Term, other: Term) -> float:
    """Return the Jaccard similarity of the two terms' child labels."""
    left, right = (
        {child.label for child in child_terms(term)} for term in (one, other)
    )
    return len(left & right) / len(left | right) if left or right else 1.0


def _indices_by_label(siblings: Sequence[Term | Node]) -> dict[str, list[int]]:
    indices = defaultdict(list)
    for i, sibling in enumerate(siblings):
        indices[sibling.label].append(i)
    return indices


def _find_repeated_siblings(terms: list[Term]) -> Iterator[Sequence[int]]:
    """Yield index pairs of siblings that are items of one list rather than fixed template parts."""
    for label, indices in _indices_by_label(terms).items():
        if (
            label == TEXT_TAG
            or label in PROSE_TAGS
            or len(indices) > _MAX_FIXED_SIBLINGS
        ):
            yield from pairwise(indices)
            continue
        for pair in pairwise(indices):
            neighbours = [terms[i] for i in pair]
            if (
                any(t.optional or t.group for t in neighbours)
                and _label_similarity(*neighbours) > 0.5
            ):
                yield pair


def _fold(
    terms: list[Term], groups: list[list[int]], source_masks: Sequence[int] = ()
) -> _RecursiveCall:
    """Collapse each span covered by a detected list or by `groups` indices into a repeated group.

    Args:
        source_masks: A bitmask per term, with one bit for each disjoint set of source pages. Terms
            with no bits in common came from different pages, so their page counts are summed.
    """
    if len(terms) < 2 and not groups:
        return tuple(terms)
    span_ends = dict(
        sorted(
            (indices[0], indices[-1])
            for indices in (*groups, *_find_repeated_siblings(terms))
        )
    )
    folded, span_terms, label_masks, end = [], {}, {}, -1
    for i, term in enumerate(terms):
        end = max(end, span_ends.get(i, -1))
        if i > end:
            folded.append(term)
            continue
        mask = source_masks[i] if source_masks else 1
        if existing := span_terms.get(term.label):
            merged = yield _generalise(
                existing, term, max if label_masks[term.label] & mask else add
            )
            label_masks[term.label] |= mask
            span_terms[term.label] = merged._replace(
                optional=existing.optional and term.optional
            )
        else:
            span_terms[term.label], label_masks[term.label] = term, mask
        if i == end:
            # Without unions, a mixed-label group allows any order by making each term optional.
            is_mixed = len(span_terms) > 1
            body = tuple(
                child._replace(
                    optional=child.optional or is_mixed, group=1 + len(folded)
                )
                for child in span_terms.values()
            )
            folded.append(Term(REPEAT_TAG, body, pages=max(t.pages for t in body)))
            span_terms = {}
    return tuple(folded)
