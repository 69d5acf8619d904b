"""Identify which wrapper slots contain the article, using statistics from all matching pages."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from sensorlake.llm.html_tokens import HEADING_TAGS, PAGE_TAG, TEXT_TAG, Node
from sensorlake.llm.wrappers import Term
from sensorlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Page layout elements, as opposed to text structure elements such as paragraphs and lists.
_CONTAINER_TAGS = frozenset(
    [PAGE_TAG, "article", "center", "div", "form", "main", "section", "td"]
)
_MAIN_CONTENT_TAGS = frozenset(["article", "main"])
# Score multiplier for an element that is marked up as main content or has a headline.
_MAIN_CONTENT_BOOST = 3
# A slot is part of the template if at least this fraction of its texts recurs on other pages.
_TEMPLATE_RATIO = 0.9
# Above this fraction of a page's prose, an element that looks like boilerplate may hold the article.
_WRAPPING_RATIO = 0.25


@dataclass(eq=False)
class _TermStats:
    """Content statistics for one term across all pages, excluding nested boilerplate.

    ``prose`` is the length of non-link text, with each text divided by its document frequency.
    ``own_prose`` is the part of it outside any nested container. *Records* are repeated elements
    with several slots each, such as reader comments. ``is_furniture`` flags boilerplate.
    """

    chars: int = 0
    link_chars: int = 0
    prose: float = 0.0
    own_prose: float = 0.0
    slots: int = 0
    is_container: bool = False
    has_headline: bool = False
    has_main: bool = False
    has_records: bool = False
    is_furniture: bool = False
    is_template: bool = False
    score: float = 0.0

    def include(self, child: _TermStats) -> None:
        """Merge a child term's statistics into this one."""
        self.chars += child.chars
        self.link_chars += child.link_chars
        self.prose += child.prose
        self.own_prose += 0 if child.is_container else child.own_prose
        self.slots += child.slots
        self.has_headline |= child.has_headline
        self.has_main |= child.has_main
        self.has_records |= child.has_records


def _iter_self_and_ancestors(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


class ArticleExtractor:
    """Extracts the article from each page that matches a wrapper.

    Among a page's containers, the one with the most prose on average is chosen as the body.
    """

    def __init__(self, wrapper: Term):
        texts = [page.texts() for page in wrapper.nodes]
        self._pages_with = Counter(
            text for page in texts for text in {n.text for n in page}
        )
        self._prose_per_page = sum(
            self._prose(n) for page in texts for n in page
        ) / len(texts)
        self._recurring = {node for page in texts for node in self._outlasting(page)}
        self._usage: dict[Node, _TermStats] = {}
        self._measure(wrapper, declared=False)

    def _prose(self, text: Node) -> float:
        return (len(text.text) - text.link_chars) / self._pages_with[text.text]

    def _outlasting(self, texts: list[Node]) -> set[Node]:
        """Return a page's text nodes that recur on many more pages than just its duplicates."""
        min_doc_freq = min((self._pages_with[node.text] for node in texts), default=0)
        return {
            node for node in texts if self._pages_with[node.text] > 2 * min_doc_freq
        }

    def _measure(self, term: Term, declared: bool) -> _TermStats:
        nodes, tag = term.nodes, term.nodes[0].tag
        declared |= tag in _MAIN_CONTENT_TAGS
        stats = self._slot_usage(nodes) if tag == TEXT_TAG else _TermStats()
        for child in term.children():
            child_stats = self._measure(child, declared)
            if not child_stats.is_furniture:
                stats.include(child_stats)
                stats.has_headline |= (
                    tag == "h1"
                    and child_stats.prose > 0
                    and not child_stats.is_template
                )
            elif _is_header(child.nodes[0]):
                stats.has_headline |= child_stats.has_headline

        is_repeated = len(nodes) > len({node.parent for node in nodes})
        has_subheading = any(
            child.nodes[0].tag in ("h2", "h3") for child in term.children()
        )
        is_record = tag in ("div", "article") and stats.slots > 1 and not has_subheading
        stats.has_records |= is_repeated and is_record
        # Some sites wrap the whole page in a form, or in an element named after its sidebar.
        is_prose_heavy = (
            stats.prose / len(nodes) > _WRAPPING_RATIO * self._prose_per_page
        )
        wraps_page = is_prose_heavy and (stats.has_headline or stats.has_main)
        stats.is_furniture = nodes[0].marked_as_furniture and not wraps_page
        stats.has_main = (
            stats.has_main or tag in _MAIN_CONTENT_TAGS
        ) and not is_repeated
        # Repeated sections and repeated single-slot divs are text structure, not page layout.
        is_text_part = is_repeated and (
            tag == "section" or (tag == "div" and stats.slots == 1)
        )
        stats.is_container = tag in _CONTAINER_TAGS and not is_text_part
        if stats.is_container:
            boost = _MAIN_CONTENT_BOOST ** (
                declared + (stats.has_headline and tag != PAGE_TAG)
            )
            stats.score = boost * stats.own_prose / len(nodes)
        self._usage.update(dict.fromkeys(nodes, stats))
        return stats

    def _slot_usage(self, texts: list[Node]) -> _TermStats:
        prose = sum(map(self._prose, texts))
        recurring_count = sum(node in self._recurring for node in texts)
        return _TermStats(
            chars=sum(len(node.text) for node in texts),
            link_chars=sum(node.link_chars for node in texts),
            prose=prose,
            own_prose=prose,
            slots=1,
            is_template=recurring_count >= _TEMPLATE_RATIO * len(texts),
        )

    def blocks(self, page: Node) -> list[str]:
        """Return the article's text blocks in document order; empty if the page has no article."""
        containers = list(self._containers(page))
        best = max(
            (self._usage[node] for node in containers), key=lambda stats: stats.score
        )
        if not best.score:
            return []
        bodies = [node for node in containers if self._usage[node] is best]
        if bodies[0].tag == "article":
            # Keep only the longest article element; the others are teasers.
            bodies = [
                max(
                    bodies,
                    key=lambda body: sum(len(node.text) for node in body.texts()),
                )
            ]
        body_path = {node for body in bodies for node in _iter_self_and_ancestors(body)}
        article = _find_enclosing_article(bodies)
        texts = [
            text
            for part in [*self._lead_in(article), article]
            for text in self._kept_texts(part, body_path)
        ]
        template_nodes = {
            node for node in self._outlasting(texts) if self._usage[node].is_template
        }
        return [node.text for node in texts if node not in template_nodes]

    def _containers(self, node: Node) -> Iterator[Node]:
        if self._usage[node].is_container:
            yield node
        for child in node.children:
            if child.tag != TEXT_TAG and not self._usage[child].is_furniture:
                yield from self._containers(child)

    def _lead_in(self, article: Node) -> list[Node]:
        """Return a headline located just before the article, and the nodes between the two."""
        preceding: list[Node] = []
        for node in list(_iter_self_and_ancestors(article))[:2]:
            if self._usage[node].has_headline or not node.parent:
                break
            siblings = node.parent.children
            for sibling in reversed(siblings[: siblings.index(node)]):
                preceding.append(sibling)
                is_masthead = (
                    self._usage[sibling].is_furniture and node.parent.tag == PAGE_TAG
                )
                if sibling.tag == "h2" or (
                    self._usage[sibling].has_headline and not is_masthead
                ):
                    return preceding[::-1] if node is article else [sibling]
        return []

    def _kept_texts(self, node: Node, body_path: set[Node]) -> list[Node]:
        """Return a subtree's text nodes, excluding boilerplate, link lists and trailing comments."""
        stats = self._usage[node]
        if node.tag == TEXT_TAG:
            return [node]
        if stats.is_furniture:
            headings = [
                text for text in node.texts() if text.parent.tag in HEADING_TAGS
            ]
            return headings if _is_header(node) else []
        is_link_list = (
            2 * stats.link_chars > stats.chars
            and node.tag not in HEADING_TAGS | {"p", "li"}
        )
        if is_link_list and node not in body_path:
            return []
        child_texts = [self._kept_texts(child, body_path) for child in node.children]
        for child in reversed(node.children if node in body_path else []):
            if child in body_path or (
                child_texts[-1] and not self._usage[child].has_records
            ):
                break
            child_texts.pop()
        return [text for texts in child_texts for text in texts]


def _is_header(node: Node) -> bool:
    return node.tag == "header" or node.label.endswith(".header")


def _find_enclosing_article(bodies: list[Node]) -> Node:
    """Return the nearest ``article`` enclosing all bodies, else their lowest common ancestor."""
    last_ancestors = set(_iter_self_and_ancestors(bodies[-1]))
    common = [
        node for node in _iter_self_and_ancestors(bodies[0]) if node in last_ancestors
    ]
    return next((node for node in common if node.tag == "article"), common[0])
