"""Wrapper induction: merge the DOM trees of a host's pages to separate template from content."""

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import xxhash

from stratafit.llm.dom import FLOW_TAGS, HEADING_TAGS, Element

# Minimum fraction of recurring texts for a template node, and of link text for a menu node.
DOMINANCE_THRESHOLD = 0.8
# Minimum page count to treat a line within varying text, such as a closing paragraph, as template.
MIN_PAGES_FOR_STATIC_LINE = 4
# Weights of recurring text and of text in <article> or <main> when selecting the main slot.
RECURRING_WEIGHT, LANDMARK_WEIGHT = 0.1, 10
# Minimum fraction of the main slot's weight for a same-label sibling to count as content.
SIBLING_SHARE = 0.2
# Slot fields that are summed across pages.
TOTAL_COLUMNS = ("n_pages", "n_instances", "n_chars", "n_link_chars", "n_texts")


@dataclass(frozen=True)
class TextDigest:
    """Placeholder for a block's text when only its length and checksum are needed."""

    n_chars: int
    checksum: int

    def __len__(self) -> int:
        return self.n_chars


@dataclass(eq=False)
class Slot:
    """A wrapper tree node. ``texts`` maps each text's checksum to its page count at this node.

    ``n_texts`` sums those counts and ``n_recurring`` sums the counts above 1. Both cover all pages,
    even when ``texts`` contains only the current page's entries.
    """

    label: str
    n_pages: int = 0
    n_instances: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_texts: int = 0
    n_recurring: int = 0
    texts: Counter = field(default_factory=Counter)
    children: list["Slot"] = field(default_factory=list)

    @classmethod
    def of_page(cls, element: Element) -> "Slot":
        """Build a wrapper from a single page, with no text marked as recurring."""
        texts = Counter({checksum(text): 1 for _, text in element.blocks})
        n_chars = sum(len(text) for _, text in element.blocks)
        totals = (
            1,
            element.n_instances,
            n_chars,
            min(element.n_link_chars, n_chars),
            len(texts),
        )
        return cls(
            element.label, *totals, 0, texts, [*map(cls.of_page, element.children)]
        )

    @classmethod
    def from_json(cls, text: str) -> "Slot":
        """Deserialize a wrapper produced by ``to_json``."""

        def decode_slot(fields: list) -> Slot:
            *totals, texts, children = fields
            return cls(*totals, Counter(dict(texts)), [*map(decode_slot, children)])

        return decode_slot(json.loads(text))

    def to_json(self, min_pages: int = 1) -> str:
        """Serialize as nested JSON lists, keeping texts seen on at least ``min_pages`` pages."""

        def encode_slot(slot: Slot) -> list:
            *totals, texts, children = vars(slot).values()
            return [
                *totals,
                [pair for pair in texts.items() if pair[1] >= min_pages],
                children,
            ]

        return json.dumps(self, default=encode_slot, separators=(",", ":"))

    def walk(self) -> Iterator["Slot"]:
        """Yield this slot and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def absorb(self, other: "Slot") -> "Slot":
        """Merge another wrapper into this one in place, inserting unmatched nodes in order."""
        matches = dict(match_trees(other, self))
        for source, target in matches.items():
            target._add_counts(source)
            position = 0
            for child in source.children:
                if child in matches:
                    position = target.children.index(matches[child])
                else:
                    target.children.insert(position, child)
                position += 1
        return self

    def recurring_share(self) -> float:
        """Return the fraction of this slot's texts that also occur on another page."""
        return self.n_recurring / max(self.n_texts, 1)

    def is_template(self, text: str) -> bool:
        """Return whether a text is static in this slot or one of a few recurring variants."""
        n_pages = self.texts[checksum(text)]
        is_static_line = n_pages >= max(
            MIN_PAGES_FOR_STATIC_LINE, DOMINANCE_THRESHOLD * self.n_pages
        )
        return is_static_line or (
            n_pages > 1 and self.recurring_share() >= DOMINANCE_THRESHOLD
        )

    def varying_chars(self) -> float:
        """Count non-link characters here and in nested flow tags, down-weighting recurring text."""
        weight = 1 - (1 - RECURRING_WEIGHT) * self.recurring_share()
        flow_children = (
            child
            for child in self.children
            if child.label.partition(".")[0] in FLOW_TAGS
        )
        return weight * (self.n_chars - self.n_link_chars) + sum(
            map(Slot.varying_chars, flow_children)
        )

    def _add_counts(self, other: "Slot") -> None:
        for name in TOTAL_COLUMNS:
            setattr(self, name, getattr(self, name) + getattr(other, name))
        for text_hash, n_added in other.texts.items():
            old_count = self.texts[text_hash]
            self.texts[text_hash] = new_count = old_count + n_added
            self.n_recurring += new_count * (new_count > 1) - old_count * (
                old_count > 1
            )


def match_trees(first: Element | Slot, second: Slot) -> list[tuple]:
    """Return the maximum top-down, order-preserving matching of nodes with equal labels.

    Implements simple tree matching (Yang, "Identifying syntactic differences between two programs",
    1991): a longest common subsequence of the children, weighted by their own matchings. Results
    are memoized per pair of subtree shapes, so repeated structures such as grid rows are cheap.
    """
    node_shapes: dict[Element | Slot, int] = {}
    shape_ids: dict[tuple, int] = {}
    memo: dict[tuple[int, int], tuple] = {}

    def assign_shape_id(node: Element | Slot, labels: set[str]) -> int:
        child_shapes = [
            assign_shape_id(child, labels) if child.label in labels else -1
            for child in node.children
        ]
        node_shapes[node] = shape_ids.setdefault(
            (node.label, *child_shapes), len(shape_ids)
        )
        return node_shapes[node]

    def match_subtrees(left: Element | Slot, right: Slot) -> tuple:
        """Return the size of the best matching and a linked list of matched child indices."""
        if (key := (node_shapes[left], node_shapes[right])) in memo:
            return memo[key]
        labels = {child.label for child in left.children}
        columns = [
            pair for pair in enumerate(right.children) if pair[1].label in labels
        ]
        prev_row = [(1, None)] * (len(columns) + 1)
        for left_index, child in enumerate(left.children):
            row = [(1, None)]
            for column, (right_index, candidate) in enumerate(columns):
                best = (
                    prev_row[column + 1]
                    if prev_row[column + 1][0] >= row[-1][0]
                    else row[-1]
                )
                if child.label == candidate.label:
                    size, matches = prev_row[column]
                    if (size := size + match_subtrees(child, candidate)[0]) > best[0]:
                        best = (size, (left_index, right_index, matches))
                row.append(best)
            prev_row = row
        return memo.setdefault(key, prev_row[-1])

    def iter_pairs(left: Element | Slot, right: Slot) -> Iterator[tuple]:
        yield left, right
        _, matches = match_subtrees(left, right)
        while matches:
            left_index, right_index, matches = matches
            yield from iter_pairs(
                left.children[left_index], right.children[right_index]
            )

    if first.label != second.label:
        return []
    first_labels = {node.label for node in first.walk()}
    for tree in (first, second):
        assign_shape_id(tree, first_labels)
    return list(iter_pairs(first, second))


def apply_wrapper(page: Element, wrapper: Slot | None) -> list[str]:
    """Extract a page's content texts using ``find_content_blocks``.

    The wrapper, if given, must already include this page's counts.
    """
    slots = dict(zip(page.walk(), Slot.of_page(page).walk()))
    slots.update(match_trees(page, wrapper) if wrapper else ())
    return [text for _, text in find_content_blocks(page, slots)]


def find_content_blocks(page: Element, slots: dict[Element, Slot]) -> list[tuple]:
    """Return the non-template blocks in and around a page's main slot, in document order."""
    content = {
        element
        for root in _find_content_roots(page, slots)
        for element in _iter_non_menu_elements(root)
    }
    # If even the largest slot mostly recurs, the text is a duplicated article, not a template.
    largest_slot = max(
        (slots[e] for e in page.walk() if e in content), key=lambda slot: slot.n_chars
    )
    is_duplicate = largest_slot.recurring_share() >= 0.5
    blocks = [
        (position, text)
        for element in content
        for position, text in element.blocks
        if is_duplicate or element.tag == "h1" or not slots[element].is_template(text)
    ]
    return sorted(blocks)


def checksum(text: str | TextDigest) -> int:
    """Return a hash of the text that fits in a ``bigint``."""
    if isinstance(text, str):
        return xxhash.xxh3_64_intdigest(text.encode()) >> 1
    return text.checksum


def _find_content_roots(page: Element, slots: dict[Element, Slot]) -> list[Element]:
    """Return the article enclosing the main slot, if there is one.

    Otherwise return the main slot's element, its same-label siblings and its headline.
    """

    def get_weight(element: Element) -> float:
        return slots[element].varying_chars() / slots[element].n_instances

    def score_path(path: list[Element]) -> float:
        in_landmark = any(element.tag in ("article", "main") for element in path)
        return get_weight(path[-1]) * (LANDMARK_WEIGHT if in_landmark else 1)

    main, *ancestors = reversed(max(_iter_layout_paths([page]), key=score_path))
    if articles := [
        element for element in (main, *ancestors) if element.tag == "article"
    ]:
        return articles[:1]
    roots = [
        sibling
        for sibling in (ancestors[0].children if ancestors else [main])
        if sibling.label == main.label
        and get_weight(sibling) >= SIBLING_SHARE * get_weight(main)
    ]
    for ancestor in [] if any(root.find("h1") for root in roots) else ancestors:
        if titles := [
            h1
            for h1 in ancestor.find("h1")
            if slots[h1].recurring_share() < DOMINANCE_THRESHOLD
        ]:
            lead_elements = [
                child
                for child in ancestor.children
                if child.tag in ("p", *HEADING_TAGS)
            ]
            return [*roots, *titles, *lead_elements]
    return roots


def _iter_layout_paths(path: list[Element]) -> Iterator[list[Element]]:
    if path[-1].tag not in FLOW_TAGS:
        yield path
    for child in path[-1].children:
        yield from _iter_layout_paths([*path, child])


def _iter_non_menu_elements(element: Element) -> Iterator[Element]:
    """Traverse a subtree, skipping menus and nested articles (assumed to be reader comments)."""
    yield element
    for child in element.children:
        is_menu = (
            child.tag in ("div", "ol", "section", "ul")
            and child.link_share() >= DOMINANCE_THRESHOLD
        )
        if child.tag != "article" and not is_menu:
            yield from _iter_non_menu_elements(child)
