"""Union-free regular expressions over HTML block tags, based on Crescenzi, Mecca and Merialdo (2001).

An expression is an element containing a sequence of terms. A term is one element or a group of elements, and may
be optional or repeated; there is no alternation. A single page is already such an expression. Aligning it with
another generalizes both: a text mismatch turns a literal into a text slot, and a tag mismatch becomes a
repeated group if the tag recurs among its siblings, or an optional term otherwise.

Rare element names, such as heading anchors, would make the expression grow with every page. Siblings with such
names are pooled into one repeated wildcard element per tag, ``tag.*``, which may appear at any sibling position.

Unclosed tags can cause arbitrarily deep nesting, so all traversals are iterative.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

# Longer term sequences are collapsed by tag instead of aligned by position.
MAX_TERMS = 64


class Element:
    """A block element, with statistics aggregated over its ``count`` occurrences.

    ``literal`` is the element's own text if constant, or None for a text slot. ``story`` is a digest of the article
    text of the pages it occurred in, or None if those differ. ``pools`` maps labels to pooled children.
    ``blocks`` holds a page's text blocks with their positions.
    """

    __slots__ = (
        "label",
        "count",
        "chars",
        "link_chars",
        "literal",
        "story",
        "terms",
        "pools",
        "blocks",
    )

    def __init__(
        self, label: str, count=1, chars=0, link_chars=0, literal="", story=0, terms=()
    ) -> None:
        self.label = label
        self.count = count
        self.chars = chars
        self.link_chars = link_chars
        self.literal = literal
        self.story = story
        self.terms = terms
        self.pools: dict[str, Element] = {}
        self.blocks: list[tuple[int, str]] = []

    def children(self) -> Iterator[Element]:
        return (member for term in self.terms for member in term.members.values())

    def subtree(self) -> list[Element]:
        """Return this element and its descendants, including pools, in breadth-first order."""
        elements = [self]
        for element in elements:
            elements += (*element.children(), *element.pools.values())
        return elements

    def absorb(self, other: Element) -> None:
        """Generalize this element so that it also accepts ``other``, which must not be used afterwards."""
        _merge_all([(self, other)])

    def fold_repeats(self, may_repeat: Callable[[str], bool]) -> None:
        """When a ``may_repeat`` label recurs, collapse all terms since its first occurrence into a repeated group."""
        merge_queue = []
        self.terms = _collapse_repeats(self.terms, may_repeat, merge_queue)
        _merge_all(merge_queue)

    def trim(self, limit: int) -> int:
        """Pool the rarest named elements until at most ``limit`` rare ones remain, and return the remaining count.

        No data is dropped: a pool retains the statistics and content of every element merged into it.
        """
        while len(rare := self._rarely_named()) > limit:
            self._pool(set(sorted(rare, key=lambda element: -element.count)[limit:]))
        return len(rare)

    def pool_page_names(self) -> None:
        """Pool rare named elements that occur in only one article. Call this after all pages have been merged."""
        while to_pool := {
            element for element in self._rarely_named() if element.story is not None
        }:
            self._pool(to_pool)

    def _rarely_named(self) -> list[Element]:
        """Return named elements less than half as frequent as their parent, except those with their own template."""
        rare, with_template = [], set()
        for element in reversed(self.subtree()):
            for child in (*element.children(), *element.pools.values()):
                is_record = child.count > element.count and (child.terms or child.pools)
                if child.story is None and (
                    child.literal or is_record or child in with_template
                ):
                    with_template.add(element)
            named = (
                child
                for child in element.children()
                if "." in child.label and child not in with_template
            )
            rare += (child for child in named if 2 * child.count < element.count)
        return rare

    def _pool(self, to_pool: set[Element]) -> None:
        for element in reversed(self.subtree()):
            for term in element.terms:
                for child in [
                    member for member in term.members.values() if member in to_pool
                ]:
                    del term.members[child.label]
                    child.label = pool_label(child.label)
                    if element.pools.setdefault(child.label, child) is not child:
                        element.pools[child.label].absorb(child)
            element.terms = [term for term in element.terms if term.members]

    def as_lists(self) -> list:
        """Serialize the tree to one row per element, referencing children by row index."""
        rows = []
        row_index = {element: i for i, element in enumerate(self.subtree())}
        for node in row_index:
            terms = [
                [
                    term.optional,
                    term.repeated,
                    list(map(row_index.get, term.members.values())),
                ]
                for term in node.terms
            ]
            pools = list(map(row_index.get, node.pools.values()))
            rows.append(
                [
                    node.label,
                    node.count,
                    node.chars,
                    node.link_chars,
                    node.literal,
                    node.story,
                    terms,
                    pools,
                ]
            )
        return rows

    @classmethod
    def from_lists(cls, rows: list) -> Element:
        elements = [cls(*fields) for *fields, _, _ in rows]

        def index_by_label(indices: list[int]) -> dict[str, Element]:
            return {elements[i].label: elements[i] for i in indices}

        for element, (*_, terms, pools) in zip(elements, rows):
            element.terms = [
                Term(index_by_label(members), optional, repeated)
                for optional, repeated, members in terms
            ]
            element.pools = index_by_label(pools)
        return elements[0]

    def __str__(self) -> str:
        rendered = {}
        for element in reversed(self.subtree()):
            text = "#TEXT" if element.literal is None else element.literal
            terms = "".join(
                term.around(list(map(rendered.pop, term.members.values())))
                for term in element.terms
            )
            pools = "".join(
                f"({rendered.pop(pool)})*" for pool in element.pools.values()
            )
            rendered[element] = f"<{element.label}>{text}{terms}{pools}</>"
        return rendered[self]


# Queue of (target, source) element pairs waiting to be merged.
_Merges = list[tuple[Element, Element]]


class Term:
    """Elements keyed by label. A multi-member term is repeated, and each member is optional within a repetition."""

    __slots__ = ("members", "optional", "repeated")

    def __init__(
        self,
        members: dict[str, Element],
        optional: bool = False,
        repeated: bool = False,
    ) -> None:
        self.members = members
        self.optional = optional
        self.repeated = repeated

    def matches(self, other: Term) -> bool:
        return not self.members.keys().isdisjoint(other.members)

    def absorb(self, other: Term, merge_queue: _Merges) -> None:
        _union_elements(self.members, other.members, merge_queue)
        self.optional |= other.optional
        self.repeated |= other.repeated

    def around(self, patterns: list[str]) -> str:
        """Render this term as a regular expression from its members' ``patterns``."""
        content = (
            patterns[0]
            if len(patterns) == 1
            else "".join(f"({pattern})?" for pattern in patterns)
        )
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({content}){quantifier}" if quantifier else content


def pool_label(label: str) -> str:
    """Return ``tag.*`` for a named element. An unnamed element keeps its label, which never matches a pool."""
    tag, dot, _ = label.partition(".")
    return f"{tag}.*" if dot else label


def align(left: list[Term], right: list[Term]) -> list[tuple[Term | None, Term | None]]:
    """Align two term sequences by longest common subsequence. Unmatched terms are paired with None."""
    if len(left) == len(right) and all(map(Term.matches, left, right)):
        return list(zip(left, right))
    pairs, i, j = [], 0, 0
    if len(left) * len(right) <= (2 * MAX_TERMS) ** 2:
        right_labels = {label for term in right for label in term.members}
        lcs_lengths = [[0] * (len(right) + 1)] * (len(left) + 1)
        for a in reversed(range(len(left))):
            lcs_lengths[a] = next_row = lcs_lengths[a + 1]
            if right_labels.isdisjoint(left[a].members):
                continue
            lcs_lengths[a] = row = next_row[:]
            for b in reversed(range(len(right))):
                row[b] = (
                    next_row[b + 1] + 1
                    if left[a].matches(right[b])
                    else max(next_row[b], row[b + 1])
                )
        while i < len(left) and j < len(right):
            is_match = left[i].matches(right[j])
            advance_left = is_match or lcs_lengths[i + 1][j] >= lcs_lengths[i][j + 1]
            advance_right = is_match or not advance_left
            pairs.append(
                (left[i] if advance_left else None, right[j] if advance_right else None)
            )
            i, j = i + advance_left, j + advance_right
    return (
        pairs
        + [(term, None) for term in left[i:]]
        + [(None, term) for term in right[j:]]
    )


def _merge_all(merge_queue: _Merges) -> None:
    """Process ``merge_queue`` in order, including the child merges enqueued during processing."""
    for target, source in merge_queue:
        target.count += source.count
        target.chars += source.chars
        target.link_chars += source.link_chars
        target.blocks += source.blocks
        if target.literal != source.literal:
            target.literal = None
        if target.story != source.story:
            target.story = None
        if target.terms or source.terms:
            target.terms = _generalize(target.terms, source.terms, merge_queue)
        if source.pools:
            _union_elements(target.pools, source.pools, merge_queue)


def _union_elements(
    target: dict[str, Element], source: dict[str, Element], merge_queue: _Merges
) -> None:
    for label, element in source.items():
        if target.setdefault(label, element) is not element:
            merge_queue.append((target[label], element))


def _collapse_repeats(
    terms: list[Term], may_repeat: Callable[[str], bool], merge_queue: _Merges
) -> list[Term]:
    collapsed, first_index = [], {}
    for term in terms:
        previous_indices = [
            first_index[label] for label in term.members if label in first_index
        ]
        to_merge = [term]
        if previous_indices:
            start = min(previous_indices)
            group, *to_merge = *collapsed[start:], term
            is_optional = group.optional and all(other.optional for other in to_merge)
            for other in to_merge:
                group.absorb(other, merge_queue)
            group.optional, group.repeated = is_optional, True
            del collapsed[start + 1 :]
        else:
            collapsed.append(term)
        for other in to_merge:
            for label in filter(may_repeat, other.members):
                first_index[label] = len(collapsed) - 1
    return collapsed


def _generalize(
    template: list[Term], sample: list[Term], merge_queue: _Merges
) -> list[Term]:
    terms, mismatched = [], set()
    for target, source in align(template, sample):
        if target and source:
            if len(source.members) > 1:
                mismatched |= source.members.keys() - target.members.keys()
            target.absorb(source, merge_queue)
            terms.append(target)
        else:
            unmatched_term = target or source
            if source or not unmatched_term.optional:
                mismatched |= unmatched_term.members.keys()
            unmatched_term.optional = True
            terms.append(unmatched_term)
    return (
        _collapse_repeats(terms, mismatched.__contains__, merge_queue)
        if mismatched
        else terms
    )
