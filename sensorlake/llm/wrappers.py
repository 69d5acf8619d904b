"""RoadRunner-style wrapper induction from the pages of one site (Crescenzi et al., 2001).

The wrapper is a union-free regular expression, initialized from the first page. Each subsequent
page is aligned with it, and every mismatch generalizes it: a term present on only one side becomes
optional, and if it resembles a neighbor, the two collapse into a repeated group. Text nodes always
match and become slots. Elements are aligned level by level, so the wrapper stays well nested.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

from sensorlake.llm.html_tokens import PAGE_TAG, TEXT_TAG, Node
from sensorlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Generic tags that do not identify an element's role, so its inner structure is compared instead.
_LAYOUT_TAGS = frozenset(["div", "table", "tr", "td", "ul"])
_SHAPE_DEPTH = 3
_SHAPE_SIMILARITY_THRESHOLD = 0.5
# Maximum number of terms in one iteration of a repeated group.
_MAX_TANDEM_REPEAT_LENGTH = 6
# Longer sibling sequences are treated as lists without waiting for a mismatch.
_MAX_FIXED_SIBLINGS = 16


@dataclass(eq=False)
class Term:
    """A text slot or an element containing a subexpression, with all the ``nodes`` it matched."""

    label: str
    nodes: list[Node]
    shape: set[str]
    content: list[TermGroup] = field(default_factory=list)

    def children(self) -> Iterator[Term]:
        """Yield the terms of this element's subexpression."""
        return (term for group in self.content for term in group.terms.values())

    def __str__(self) -> str:
        body = "".join(map(str, self.content))
        return TEXT_TAG if self.label == TEXT_TAG else f"<{self.label}>{body}</>"


@dataclass(eq=False)
class TermGroup:
    """A single term, or a repeated group whose terms are each optional in any iteration."""

    terms: dict[str, Term]
    optional: bool = False
    repeated: bool = False

    def absorb(self, other: TermGroup) -> None:
        """Merge ``other`` into this group and mark it as repeated."""
        self.optional, self.repeated = self.optional and other.optional, True
        for label, term in other.terms.items():
            if (existing := self.terms.setdefault(label, term)) is not term:
                existing.nodes += term.nodes
                existing.shape |= term.shape

    def __str__(self) -> str:
        pattern = "({})?" if len(self.terms) > 1 else "{}"
        body = "".join(pattern.format(term) for term in self.terms.values())
        quantifier = ["", "?", "+", "*"][self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body


def _paths(node: Node, depth: int) -> set[str]:
    paths = set()
    for child in node.children:
        label = "#link" if 2 * child.link_chars > len(child.text) else child.label
        paths.add(label)
        if depth > 1:
            paths.update(f"{label}/{path}" for path in _paths(child, depth - 1))
    return paths


def _shape_signature(node: Node) -> set[str]:
    """Return the descendant label paths of a layout element, or an empty set for other nodes.

    The element's own label is included unless it is a bare tag, so the signatures of elements with
    the same qualified label always overlap.
    """
    if node.tag not in _LAYOUT_TAGS:
        return set()
    return _paths(node, _SHAPE_DEPTH) | {node.label} - _LAYOUT_TAGS


def _shape_similarity(shape: set[str], other: set[str]) -> float:
    return len(shape & other) / len(shape | other) if shape or other else 1.0


def _align(groups: list[TermGroup], terms: list[Term]) -> list[int | None]:
    """Return each term's group index in the best order-preserving alignment, or None if unmatched."""
    indices_by_label: dict[str, list[int]] = {}
    for group_idx in reversed(range(len(groups))):
        for label in groups[group_idx].terms:
            indices_by_label.setdefault(label, []).append(group_idx)
    # Score and backpointer of the best alignment ending in each group; index 0 is the empty one.
    scores = [0.0] * (len(groups) + 1)
    backpointers = [None] * (len(groups) + 1)
    for term_idx, term in enumerate(terms):
        for group_idx in indices_by_label.get(term.label, ()):
            similarity = _shape_similarity(
                groups[group_idx].terms[term.label].shape, term.shape
            )
            prev_score = max(scores[: group_idx + 1 + groups[group_idx].repeated])
            if similarity and prev_score + similarity > scores[group_idx + 1]:
                backpointers[group_idx + 1] = (
                    term_idx,
                    group_idx,
                    backpointers[scores.index(prev_score)],
                )
                scores[group_idx + 1] = prev_score + similarity
    alignment: list[int | None] = [None] * len(terms)
    backpointer = backpointers[scores.index(max(scores))]
    while backpointer:
        term_idx, alignment[term_idx], backpointer = backpointer
    return alignment


def _is_tandem_repeat(groups: list[TermGroup]) -> bool:
    """Check that the first and last groups share a label and same-label terms are similar."""
    if groups[0].terms.keys().isdisjoint(groups[-1].terms):
        return False
    shapes: dict[str, set[str]] = {}
    return all(
        _shape_similarity(shapes.setdefault(label, term.shape), term.shape)
        >= _SHAPE_SIMILARITY_THRESHOLD
        for group in groups
        for label, term in group.terms.items()
    )


def _collapse_repeats(groups: list[TermGroup], eagerly: bool) -> list[TermGroup]:
    """Collapse tandem repeats into repeated groups.

    Unless collapsing eagerly, layout elements present on every page, such as columns, stay separate
    even if their shapes are similar.
    """

    def is_collapsible(group: TermGroup) -> bool:
        tags = (term.nodes[0].tag for term in group.terms.values())
        return group.optional or group.repeated or _LAYOUT_TAGS.isdisjoint(tags)

    eagerly |= len(groups) > _MAX_FIXED_SIBLINGS
    collapsed: list[TermGroup] = []
    for group in groups:
        collapsed.append(group)
        length = 2
        while length <= min(len(collapsed), _MAX_TANDEM_REPEAT_LENGTH + 1):
            suffix = collapsed[-length:]
            if (
                eagerly or is_collapsible(suffix[0]) or is_collapsible(suffix[-1])
            ) and _is_tandem_repeat(suffix):
                for other in suffix[1:]:
                    suffix[0].absorb(other)
                del collapsed[1 - length :]
                length = 1
            length += 1
    return collapsed


def _generalize(groups: list[TermGroup], terms: list[Term]) -> list[TermGroup]:
    """Generalize the expression to also match ``terms``, merging their nodes into it."""
    result: list[TermGroup] = []
    skipped: list[TermGroup] = []
    alignment = _align(groups, terms)
    cursor = 0
    for term, group_idx in zip(terms, alignment):
        if group_idx is None:
            result.append(TermGroup({term.label: term}, optional=True))
            continue
        skipped += groups[cursor:group_idx]
        result += groups[cursor : group_idx + 1]
        cursor = group_idx + 1
        # Terms between two iterations of a repeated group belong to that group.
        while result[-1] is not groups[group_idx]:
            groups[group_idx].absorb(result.pop())
        matched = groups[group_idx].terms[term.label]
        matched.nodes += term.nodes
        matched.shape |= term.shape
    unmatched_required = [
        group for group in skipped + groups[cursor:] if not group.optional
    ]
    for group in unmatched_required:
        group.optional = True
    result += groups[cursor:]
    return (
        _collapse_repeats(result, eagerly=False)
        if unmatched_required or None in alignment
        else result
    )


def _infer_content(element: Term, all_alike: bool) -> None:
    first, *others = (
        [Term(child.label, [child], _shape_signature(child)) for child in node.children]
        for node in element.nodes
    )
    # With identical pages or a single node, no mismatch can reveal a repeat, so collapse eagerly.
    element.content = _collapse_repeats(
        [TermGroup({t.label: t}) for t in first], eagerly=all_alike or not others
    )
    for terms in others:
        element.content = _generalize(element.content, terms)
    for term in element.children():
        if term.label != TEXT_TAG:
            _infer_content(term, all_alike)


def infer_wrapper(pages: list[Node]) -> Term:
    """Infer an expression that matches all pages. Each node belongs to exactly one term."""
    wrapper = Term(PAGE_TAG, pages, set())
    page_texts = ([node.text for node in page.texts()] for page in pages)
    first_page_texts = next(page_texts)
    _infer_content(
        wrapper, all_alike=all(texts == first_page_texts for texts in page_texts)
    )
    return wrapper
