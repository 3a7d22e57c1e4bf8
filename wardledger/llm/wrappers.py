"""Wrapper induction: learn to separate template from content across a site's pages.

Each page's tree is aligned with a shared *wrapper* by simple tree matching (Yang, 1991), and unmatched
nodes are added to the wrapper. Text that appears in the same slot on most pages is template. Slots
with varying text are content candidates, and the article is the region with the most page-specific
text. This excludes rotating adverts, which vary but repeat across pages.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby, takewhile

import pyarrow as pa
import xxhash

from wardledger.llm.html_tree import PROSE_TAGS, Node, parse_page

# Minimum number of consecutive same-label siblings treated as a list. List length is ignored in matching.
LIST_LENGTH = 8
# Maximum position offset between matched children, measured from either end.
MATCH_BAND = 24
# A text is constant if it appears on at least this fraction of the pages that populate its slot.
CONSTANT_TEXT_RATIO = 0.8
# Minimum page count for text inside an article to be template. Fewer pages may share a line by chance.
ARTICLE_MIN_SUPPORT = 3

# A page's nodes that map to a single layout slot, paired with the outlines of their children.
Outline = tuple[list[Node], list["Outline"]]


class Slot:
    """A node in the wrapper tree, representing one position in a site's layout.

    Attributes:
        texts: Number of pages on which each text appears in this slot.
        pages: Number of pages with text in this slot.
        prose: Accumulated score of the page-specific text directly inside this slot.
    """

    __slots__ = ("label", "children", "texts", "pages", "prose")

    def __init__(self, label: str):
        self.label, self.pages, self.prose = label, 0, 0.0
        self.children: list[Slot] = []
        self.texts: Counter[str] = Counter()


class _Page:
    """A page that either caches its tree, or stores only its slot assignments and is reparsed on demand."""

    def __init__(self, markup: str | pa.StringScalar, cache_tree: bool):
        self._markup = markup
        self._keeps_tree = cache_tree
        self._tree: Node | None = None
        self._slots: list[Slot] = []

    @contextmanager
    def tree(self) -> Iterator[Node]:
        """Yield the tree without boilerplate, valid inside the block. Slot assignments persist across calls."""
        if self._tree is None:
            self._tree = parse_page(str(self._markup))
            _remove_boilerplate(self._tree)
            for slot, node in zip(self._slots, self._tree.walk()):
                node.slot = slot
        yield self._tree
        if not self._keeps_tree:
            self._slots = [node.slot for node in self._tree.walk()]
            # Break reference cycles so that the tree is freed immediately.
            for node in self._tree.walk():
                node.parent = None
            self._tree = None


def extract_articles(
    pages: Iterable[str | pa.StringScalar], cache_bytes: float = math.inf
) -> list[str]:
    """Induce a wrapper from a site's pages and use it to extract the main text of each page.

    Trees are cached for at most ``cache_bytes`` of markup, and the remaining pages are parsed once per
    pass. This trades time for memory and does not affect the results.
    """
    unique_pages, digests = {}, []
    for markup in pages:
        encoded = str(markup).encode()
        digests.append(digest := xxhash.xxh3_128_digest(encoded))
        if digest not in unique_pages:
            fits_in_cache = len(encoded) <= cache_bytes
            unique_pages[digest] = _Page(markup, fits_in_cache)
            cache_bytes -= len(encoded) if fits_in_cache else 0
    _induce_wrapper(unique_pages.values())
    for page in unique_pages.values():
        with page.tree() as tree:
            # Add the score of the page's top container to its slot's site-wide total.
            for container, score in _score_containers(tree).most_common(1):
                container.slot.prose += score
    articles = {}
    for digest, page in unique_pages.items():
        with page.tree() as tree:
            articles[digest] = _extract_article(
                tree, _score_containers(tree), len(unique_pages)
            )
    return [articles[digest] for digest in digests]


def _induce_wrapper(pages: Iterable[_Page]) -> None:
    """Align all pages with a shared wrapper and count text occurrences per slot."""
    wrapper, seen = Slot("body"), set()
    for page in pages:
        with page.tree() as tree:
            align(wrapper, tree)
            runs = tree.runs()
            # Deduplicate pages by text, or a mirrored page would be classified entirely as template.
            if (
                digest := xxhash.xxh3_128_digest("\n".join(run.text for run in runs))
            ) not in seen:
                seen.add(digest)
                for slot, text in {(run.slot, run.text) for run in runs}:
                    slot.texts[text] += 1
                for slot in {run.slot for run in runs}:
                    slot.pages += 1


def align(wrapper: Slot, tree: Node) -> int:
    """Assign a slot to every node of ``tree``, creating missing slots. Return the number of matched slots."""
    outline, matchings = _build_outline([tree]), {}
    match_score = _match_trees(wrapper, outline, matchings)
    _assign_slots(wrapper, outline, matchings)
    return int(match_score)


def _build_outline(nodes: list[Node]) -> Outline:
    """Collapse consecutive paragraphs or list items into one entry, so matching ignores article length."""
    entries = []
    for _, group in groupby(
        (child for node in nodes for child in node.children), lambda child: child.label
    ):
        group = list(group)
        is_list = (
            len(group) >= LIST_LENGTH or group[0].text or group[0].tag in PROSE_TAGS
        )
        entries += (
            [_build_outline(group)]
            if is_list
            else [_build_outline([child]) for child in group]
        )
    return nodes, entries


def _match_trees(slot: Slot, outline: Outline, matchings: dict) -> float:
    """Return the size of the largest matching that preserves order and ancestry (simple tree matching).

    Text already seen in a slot gets a small bonus, which breaks ties between similar siblings. The
    matched child pairs are recorded in ``matchings``.
    """
    nodes, entries = outline
    if not entries:
        return 1.001 if nodes[0].text in slot.texts else 1
    length_diff = len(slot.children) - len(entries)
    # best[j] holds the best score and its backpointer chain for the entries so far and the first j slots.
    best: list[tuple[float, tuple | None]] = [(0, None)]
    for i, entry in enumerate(entries):
        low = max(0, i + min(length_diff, 0) - MATCH_BAND)
        high = min(len(slot.children), i + max(length_diff, 0) + MATCH_BAND)
        best += best[-1:] * (high + 1 - len(best))
        diagonal = best[low]
        for j in range(low, high):
            candidate = best[j] if best[j][0] > best[j + 1][0] else best[j + 1]
            if slot.children[j].label == entry[0][0].label:
                score = diagonal[0] + _match_trees(slot.children[j], entry, matchings)
                if score > candidate[0]:
                    candidate = score, (i, j, diagonal[1])
            diagonal, best[j + 1] = best[j + 1], candidate
    matchings[slot, nodes[0]] = best[-1][1]
    return 1 + best[-1][0]


def _assign_slots(slot: Slot, outline: Outline, matchings: dict) -> None:
    nodes, entries = outline
    for node in nodes:
        node.slot = slot
    entry_to_slot = {}
    backpointer = matchings.get((slot, nodes[0]))
    while backpointer:
        i, j, backpointer = backpointer
        entry_to_slot[i] = j
    merged, cursor = [], 0
    for i, entry in enumerate(entries):
        if i in entry_to_slot:
            merged += slot.children[cursor : entry_to_slot[i] + 1]
            cursor = entry_to_slot[i] + 1
        else:
            merged.append(Slot(entry[0][0].label))
        _assign_slots(merged[-1], entry, matchings)
    slot.children = merged + slot.children[cursor:]


def _remove_boilerplate(tree: Node) -> None:
    """Remove elements marked up as boilerplate, unless they contain the headline and much of the text."""
    total_length = _unlinked_text_length(tree)

    def should_keep(node: Node) -> bool:
        if node.furniture:
            return (
                any(inner.tag in ("h1", "main") for inner in node.walk())
                and 5 * _unlinked_text_length(node) > total_length
            )
        return node.tag != "header" or any(
            ancestor.tag in ("article", "main") for ancestor in node.ancestry()
        )

    for node in tree.walk():
        node.children = [child for child in node.children if should_keep(child)]


def _unlinked_text_length(node: Node) -> int:
    return sum(len(run.text) - run.linked for run in node.runs())


def _is_constant(run: Node, min_support: int) -> bool:
    return run.slot.texts[run.text] >= max(
        min_support, CONSTANT_TEXT_RATIO * run.slot.pages
    )


def _is_template(run: Node) -> bool:
    """Return whether a text run in the article is constant, or its slot rotates through a few values."""
    is_rotating = (
        run.parent.label not in ("prose", "h1")
        and ARTICLE_MIN_SUPPORT * len(run.slot.texts) <= run.slot.pages
    )
    return is_rotating or _is_constant(run, ARTICLE_MIN_SUPPORT)


def _score_containers(tree: Node) -> Counter[Node]:
    """Score each element by the non-link text directly inside it, down-weighting text shared across pages."""
    scores: Counter[Node] = Counter()
    for run in tree.runs():
        container = run.parent
        if (
            container.parent
            and container.tag not in ("article", "main", "td")
            and len(container.children) == 1
        ):
            container = container.parent
        while container.tag in PROSE_TAGS:
            container = container.parent
        scores[container] += (len(run.text) - run.linked) / max(
            run.slot.texts[run.text], 1
        ) ** 2
    return scores


def _extract_article(tree: Node, scores: Counter[Node], num_pages: int) -> str:
    """Extract the text in and around the container with the best combined page and site-wide score."""
    if not scores:
        return ""
    semantic_nodes = [
        node
        for node in scores
        if any(ancestor.tag in ("article", "main") for ancestor in node.ancestry())
    ]
    content_node = max(
        semantic_nodes or scores,
        key=lambda node: scores[node] + 2 * node.slot.prose / num_pages,
    )
    runs = [
        run
        for part in _find_article_region(tree, content_node)
        for run in _without_link_lists(part, content_node)
    ]
    content_runs = [run for run in runs if not _is_template(run)]
    if len(content_runs) < len(runs) and not _is_single_article(content_node):
        runs = content_runs
    return " ".join(run.text for run in runs)


def _find_article_region(tree: Node, content_node: Node) -> list[Node]:
    """Return the enclosing article element, or ``content_node`` with similar siblings, plus the headline."""
    parts = [node for node in content_node.ancestry() if node.tag == "article"][:1] or [
        content_node
    ]
    if parts[0].tag != "article" and (
        content_node.tag == "section" or content_node.label != content_node.tag
    ):
        siblings = content_node.parent.children
        matching_indices = [
            i for i, node in enumerate(siblings) if node.label == content_node.label
        ]
        parts = siblings[matching_indices[0] : matching_indices[-1] + 1]
    if any(node.tag == "h1" for part in parts for node in part.walk()):
        return parts

    preceding = takewhile(lambda node: node is not parts[0], tree.walk())
    headlines = [
        node
        for node in preceding
        if node.tag == "h1" and node not in parts[0].ancestry()
    ]
    headlines = [
        node
        for node in headlines
        if not all(_is_constant(run, 2) for run in node.runs())
    ]
    if headlines and headlines[-1].parent is parts[0].parent:
        siblings = parts[0].parent.children
        lead = siblings[siblings.index(headlines[-1]) + 1 : siblings.index(parts[0])]
        return [
            headlines[-1],
            *(node for node in lead if node.text or node.tag in PROSE_TAGS),
            *parts,
        ]
    return [*headlines[-1:], *parts]


def _without_link_lists(node: Node, content_node: Node) -> Iterator[Node]:
    """Yield a node's text runs, skipping elements with multiple links and high link density."""
    runs = node.runs()
    links = [run for run in runs if run.linked > 0.8 * len(run.text)]
    if len(links) < 2:
        yield from runs
    elif node in content_node.ancestry() or sum(
        run.linked for run in links
    ) < 0.7 * sum(len(run.text) for run in runs):
        for child in node.children:
            yield from _without_link_lists(child, content_node)


def _is_single_article(content_node: Node) -> bool:
    """Return whether the pages are versions of one article, i.e. most text in the content slots is constant."""
    constant_chars = varying_chars = 0
    for slot in {run.slot for run in content_node.runs()}:
        for text, num_pages in slot.texts.items():
            if num_pages >= CONSTANT_TEXT_RATIO * slot.pages:
                constant_chars += num_pages * len(text)
            else:
                varying_chars += num_pages * len(text)
    return constant_chars > varying_chars
