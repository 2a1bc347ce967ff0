"""Wrapper induction using union-free regular expressions over page tags and text (Crescenzi et al., VLDB 2001).

Each page starts as an expression that matches only itself. Aligning two expressions generalises both: differing
texts become a slot, parts that occur more often on one side become a repeated group, and parts found on only one
side become optional. Slots track enough statistics to distinguish a site's template text from its content.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, groupby
from typing import NamedTuple

import xxhash

from pricetide.llm.markup import CONTAINER_TAGS, Block, Element

TEXT, GROUP = "#text", ""
_MAX_PERIOD = 4
_LOOKAHEAD = 64
MAX_SAMPLED_TEXTS = 8
MAX_SAMPLED_PAGES = 2 * MAX_SAMPLED_TEXTS


class Slot(NamedTuple):
    """Statistics for a text slot: bottom-k text and page hashes, character counts, and its blocks in the current page."""

    texts: Sequence[int]
    pages: Sequence[int]
    chars: int
    link_chars: int
    blocks: Sequence[int]

    @property
    def is_fixed(self) -> bool:
        """Whether the slot holds template text, with far fewer distinct texts than distinct pages."""
        return len(self.pages) >= 2 * len(self.texts) + 2

    @property
    def is_varied(self) -> bool:
        """Whether the slot has multiple texts across multiple pages and is not fixed."""
        return min(len(self.pages), len(self.texts)) > 1 and not self.is_fixed

    def informed(
        self, text_hashes: Sequence[int], page_hashes: Sequence[int]
    ) -> "Slot":
        """Return this slot updated with samples pooled from the same path in several wrappers.

        ``text_hashes`` contains duplicates for texts seen by more than one wrapper. Templates may use the same path
        differently, so a fixed slot stays fixed, and a slot becomes fixed only if another wrapper shares one of its texts.
        """
        pooled = self._replace(
            texts=sorted(set(text_hashes))[:MAX_SAMPLED_TEXTS], pages=page_hashes
        )
        has_shared_text = any(
            text_hashes.count(text_hash) > 1 for text_hash in self.texts
        )
        return (
            self if self.is_fixed or pooled.is_fixed and not has_shared_text else pooled
        )


class Pattern(NamedTuple):
    """An element, group or text slot in a pattern tree. Patterns with the same ``key`` can be aligned."""

    label: str
    key: str
    is_furniture: bool = False
    is_optional: bool = False
    is_repeated: bool = False
    slot: Slot | None = None
    children: Sequence["Pattern"] = ()

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    def expression(self) -> str:
        inner = (
            ""
            if self.slot
            else f"({' '.join(child.expression() for child in self.children)})"
        )
        return (
            self.label
            + inner
            + ("", "?", "+", "*")[self.is_optional + 2 * self.is_repeated]
        )


def to_json(pattern: Pattern) -> str:
    """Serialise a pattern to JSON, omitting page-specific block numbers."""

    def serialise(node: Pattern) -> tuple:
        return (
            *node[:-2],
            node.slot and node.slot._replace(blocks=()),
            list(map(serialise, node.children)),
        )

    return json.dumps(serialise(pattern), separators=(",", ":"))


def from_json(text: str) -> Pattern:
    def deserialise(fields: list) -> Pattern:
        return Pattern(
            *fields[:-2],
            fields[-2] and Slot(*fields[-2]),
            list(map(deserialise, fields[-1])),
        )

    return deserialise(json.loads(text))


def build_page_pattern(root: Element) -> Pattern:
    """Build the pattern for one page, collapsing repeats. Boilerplate elements are kept as empty placeholders."""

    def is_boilerplate(node: Element) -> bool:
        # A form or a "sidebar-left" layout may contain the main article.
        return node.is_furniture and not (
            node.has_headline and 2 * node.prose_chars > root.prose_chars
        )

    def find_longest_text(node: Element | Block) -> str:
        if isinstance(node, Block):
            return node.text
        return (
            ""
            if is_boilerplate(node)
            else max(map(find_longest_text, node.children), key=len, default="")
        )

    # Identify a page by its longest text so that duplicates count once, even if their ads differ.
    page_hashes = (xxhash.xxh32_intdigest(find_longest_text(root).encode()),)

    def to_pattern(node: Element | Block) -> Pattern:
        if isinstance(node, Block):
            text_hashes = (xxhash.xxh32_intdigest(node.text.encode()),)
            slot = Slot(
                text_hashes,
                page_hashes,
                len(node.text),
                node.link_chars,
                (node.number,),
            )
            return Pattern(TEXT, TEXT, slot=slot)
        if is_boilerplate(node):
            return Pattern(node.label, f"{node.label}!", is_furniture=True)
        child_patterns = map(to_pattern, node.children)
        children = _collapse_repeats(
            [
                child
                for child in child_patterns
                if child.slot or child.children or child.is_furniture
            ]
        )
        # Distinguish unnamed containers by the tag of their first child.
        first_child_tag = (
            children[0].tag if node.label in CONTAINER_TAGS and children else ""
        )
        return Pattern(node.label, f"{node.label}>{first_child_tag}", children=children)

    return to_pattern(root)


def generalise(patterns: Sequence[Pattern]) -> Pattern:
    """Merge patterns into one that matches anything the inputs match. All inputs must have the same key."""
    first = patterns[0]
    if len(patterns) == 1:
        return first
    is_optional = any(pattern.is_optional for pattern in patterns)
    is_repeated = any(pattern.is_repeated for pattern in patterns)
    if first.slot:
        return Pattern(
            *first[:3],
            is_optional,
            is_repeated,
            _merge_slots(pattern.slot for pattern in patterns),
            (),
        )
    children_by_keys = {}
    for pattern in patterns:
        children_by_keys.setdefault(
            tuple(child.key for child in pattern.children), []
        ).append(pattern.children)
    children = reduce(
        _align,
        (
            list(map(generalise, zip(*sequences)))
            for sequences in children_by_keys.values()
        ),
    )
    return Pattern(*first[:3], is_optional, is_repeated, None, children)


def map_slots(pattern: Pattern, transform: Callable[[int, Slot], Slot]) -> Pattern:
    """Replace each slot with ``transform(path_hash, slot)``.

    ``path_hash`` identifies the slot's path from the root and is consistent across wrappers.
    """

    def visit(node: Pattern, parent_hash: int, sibling_counts: Counter) -> Pattern:
        if node.label == GROUP:
            return node._replace(
                children=[
                    visit(child, parent_hash, sibling_counts) for child in node.children
                ]
            )
        sibling_counts[node.key] += 1
        path_hash = hash_name(f"{parent_hash} {sibling_counts[node.key]} {node.key}")
        child_counts = Counter()
        if node.slot:
            return node._replace(slot=transform(path_hash, node.slot))
        return node._replace(
            children=[visit(child, path_hash, child_counts) for child in node.children]
        )

    return visit(pattern, 0, Counter())


def hash_name(name: str) -> int:
    """Return a non-negative hash that fits in a signed long."""
    return xxhash.xxh64_intdigest(name.encode()) >> 1


def _merge_slots(slots: Iterable[Slot]) -> Slot:
    texts, pages, chars, link_chars, blocks = zip(*slots)
    texts = sorted(set(chain(*texts)))[:MAX_SAMPLED_TEXTS]
    pages = sorted(set(chain(*pages)))[:MAX_SAMPLED_PAGES]
    return Slot(texts, pages, sum(chars), sum(link_chars), list(chain(*blocks)))


def _make_group(members: Sequence[Pattern]) -> Pattern:
    return Pattern(GROUP, f"({members[0].key}", is_repeated=True, children=members)


def _collapse_repeats(sequence: list[Pattern]) -> list[Pattern]:
    """Collapse consecutive repeats of a subsequence into a single repeated pattern."""
    if len(sequence) < 2:
        return sequence
    runs = [list(run) for _, run in groupby(sequence, lambda pattern: pattern.key)]
    sequence = [
        generalise(run)._replace(is_repeated=True) if run[1:] else run[0]
        for run in runs
    ]
    for period in range(2, min(_MAX_PERIOD, len(sequence) // 2) + 1):
        sequence = list(_collapse_tandem_repeats(sequence, period))
    return sequence


def _collapse_tandem_repeats(sequence: list[Pattern], period: int) -> Iterator[Pattern]:
    keys, start = [pattern.key for pattern in sequence], 0
    while start < len(sequence):
        stop = start + period
        while keys[stop : stop + period] == keys[start : start + period]:
            stop += period
        if stop == start + period:
            yield sequence[start]
            start += 1
        else:
            yield generalise(
                [
                    _make_group(sequence[offset : offset + period])
                    for offset in range(start, stop, period)
                ]
            )
            start = stop


def _align(left: Sequence[Pattern], right: Sequence[Pattern]) -> list[Pattern]:
    """Align two sequences, treating a mismatch as one repetition of the other side's group, or else as optional."""
    aligned = []
    stacks = (list(reversed(left)), list(reversed(right)))
    while all(stacks):
        if stacks[0][-1].key == stacks[1][-1].key:
            aligned.append(generalise([stack.pop() for stack in stacks]))
        elif not (
            _wrap_single_repetition(*stacks)
            or _wrap_single_repetition(*reversed(stacks))
        ):
            stack_to_advance = stacks[
                _realignment_cost(*stacks) > _realignment_cost(*reversed(stacks))
            ]
            aligned.append(stack_to_advance.pop()._replace(is_optional=True))
    return aligned + [
        pattern._replace(is_optional=True)
        for stack in stacks
        for pattern in reversed(stack)
    ]


def _wrap_single_repetition(stack: list[Pattern], other_stack: list[Pattern]) -> bool:
    """Wrap the top of ``stack`` in a group if it is one repetition of the group on top of ``other_stack``.

    Returns whether ``stack`` was modified.
    """
    if other_stack[-1].key != f"({stack[-1].key}":
        return False
    repetition = [stack.pop()]
    for member in other_stack[-1].children[1:]:
        if stack and stack[-1].key == member.key:
            repetition.append(stack.pop())
    stack.append(_make_group(repetition))
    return True


def _realignment_cost(stack: list[Pattern], other_stack: list[Pattern]) -> int:
    """Count the required patterns ``stack`` must skip to realign with ``other_stack``, or ``_LOOKAHEAD`` if none match."""
    cost = 0
    for pattern in reversed(stack[-_LOOKAHEAD:]):
        if pattern.key.lstrip("(") == other_stack[-1].key.lstrip("("):
            return cost
        cost += not pattern.is_optional
    return _LOOKAHEAD
