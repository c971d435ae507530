"""Wrapper induction with union-free regular expressions (after Crescenzi, Mecca and Merialdo, VLDB 2001).

Each page of a site is parsed into the simplest expression that matches it. Aligning two expressions gives one
that matches the pages of both: differing text becomes a slot, parts on only one side become optional, and
consecutive repeats become a repeated group. Any two expressions can be aligned, so pages can be tree-reduced.
"""

import heapq
import json
from collections import Counter
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import count
from typing import NamedTuple

from xxhash import xxh64_hexdigest

from firmpulse.llm.markup import (
    BOILERPLATE_MARKER,
    HEADLINE_MARKER,
    Block,
    Element,
    tokenize_html,
)

TEXT_LABEL = "#text"
_MAX_GROUP_WIDTH = 4


class PositionedText(NamedTuple):
    position: int
    digest: str
    text: str


@dataclass(slots=True, eq=False)
class Part:
    """An expression node (element, sibling group or text slot) with statistics from the pages merged so far."""

    label: str
    parts: list["Part"]
    optional: bool = False
    repeated: bool = False
    n_pages: int = 1
    n_instances: int = 1
    n_chars: int = 0
    n_linked: int = 0
    # Maps hash to length for each text that appears in this slot on all of its pages.
    fixed: dict[str, int] = field(default_factory=dict)
    # The slot's text blocks; only meaningful in a single-page expression.
    blocks: list[PositionedText] = field(default_factory=list)

    @property
    def is_group(self) -> bool:
        return self.label[0] == "("

    @property
    def is_furniture(self) -> bool:
        return self.label[0] == BOILERPLATE_MARKER

    @property
    def has_headline(self) -> bool:
        return self.label[-1] == HEADLINE_MARKER

    @property
    def kind(self) -> str:
        """The label without markers: ``tag``, or ``tag.name`` for a named element."""
        return (
            self.label.removeprefix(BOILERPLATE_MARKER)
            .removesuffix(HEADLINE_MARKER)
            .rstrip(".")
        )

    @property
    def tag(self) -> str:
        return self.label.removeprefix(BOILERPLATE_MARKER).partition(".")[0]

    def __str__(self) -> str:
        """Format the expression in regular expression notation."""
        inner = (
            TEXT_LABEL if self.label == TEXT_LABEL else "".join(map(str, self.parts))
        )
        if self.label != TEXT_LABEL and not self.is_group:
            inner = f"<{self.kind}>{inner}</{self.tag}>"
        quantifier = ["", "?", "+", "*"][self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


def page_expression(page: str) -> Part:
    """Parse a single page into an expression, collapsing repeats within the page."""
    stack: list[tuple[Element | None, list[Part]]] = [(None, [])]
    for position, token in enumerate(tokenize_html(page)):
        if type(token) is Block:
            digest = xxh64_hexdigest(token.text.encode())
            size = len(token.text)
            blocks = [PositionedText(position, digest, token.text)]
            slot = Part(
                TEXT_LABEL,
                [],
                n_chars=size,
                n_linked=token.n_linked,
                fixed={digest: size},
                blocks=blocks,
            )
            stack[-1][1].append(slot)
        elif token is stack[-1][0]:
            _, parts = stack.pop()
            stack[-1][1].append(
                Part(token.label, _collapse_repeats(parts) if len(parts) > 1 else parts)
            )
        else:
            stack.append((token, []))
    return Part("html.", _collapse_repeats(stack[0][1]))


def generalise(wrapper: Part, other: Part, same_page: bool = False) -> Part:
    """Merge ``other`` into ``wrapper`` in place so it matches the pages of both. ``other`` must not be reused."""
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    wrapper.n_pages += 0 if same_page else other.n_pages
    wrapper.n_instances += other.n_instances
    if wrapper.label == TEXT_LABEL:
        wrapper.n_chars += other.n_chars
        wrapper.n_linked += other.n_linked
        if same_page:
            wrapper.fixed |= other.fixed
            wrapper.blocks += other.blocks
        else:
            wrapper.fixed = {
                digest: size
                for digest, size in wrapper.fixed.items()
                if digest in other.fixed
            }
        return wrapper

    pairs, wrapper.parts = align(wrapper.parts, other.parts), []
    for left, right in pairs:
        if left and right:
            generalise(left, right, same_page)
        else:
            (left or right).optional = True
        wrapper.parts.append(left or right)
    return wrapper


def align(left: list[Part], right: list[Part]) -> list[tuple[Part | None, Part | None]]:
    """Align two sequences by label, pairing unmatched parts with ``None``."""
    if _get_labels(left) == _get_labels(right):
        return list(zip(left, right))
    # A mismatch may be a single instance of a group that the other side repeats.
    for label in dict.fromkeys(part.label for part in left + right if part.is_group):
        left, right = _group_matching_siblings(left, label), _group_matching_siblings(
            right, label
        )
    pairs: list[tuple[Part | None, Part | None]] = []
    matcher = SequenceMatcher(None, _get_labels(left), _get_labels(right))
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        lhs, rhs = left[left_start:left_end], right[right_start:right_end]
        pairs += (
            zip(lhs, rhs)
            if opcode == "equal"
            else [(part, None) for part in lhs] + [(None, p) for p in rhs]
        )
    return _match_reordered_parts(pairs)


def _match_reordered_parts(
    pairs: list[tuple[Part | None, Part | None]],
) -> list[tuple[Part | None, Part | None]]:
    """Pair unmatched optional elements whose name is unique on both sides; their order only reflects merge order."""

    def find_unique_unmatched(side: int) -> dict[str, Part]:
        label_counts = Counter(pair[side].label for pair in pairs if pair[side])
        unmatched = (pair[side] for pair in pairs if not pair[1 - side])
        return {
            p.label: p
            for p in unmatched
            if label_counts[p.label] == 1 and not p.is_group and p.kind != p.tag
        }

    lhs = find_unique_unmatched(0)
    rhs = find_unique_unmatched(1) if lhs else {}
    reordered = {
        label: p
        for label, p in rhs.items()
        if label in lhs and (p.optional or lhs[label].optional)
    }
    return [
        (left, right or reordered.get(left.label))
        for left, right in pairs
        if left or right.label not in reordered
    ]


def prune_wrapper(wrapper: Part, max_parts: int) -> Part:
    """Prune ``wrapper`` in place to the ``max_parts`` parts found on the most pages.

    Without pruning, the wrapper grows without bound on sites that have no common template.
    """
    retained, tiebreaker = set(), count()
    heap = [(0, next(tiebreaker), wrapper)]
    while heap and len(retained) < max_parts:
        part = heapq.heappop(heap)[2]
        retained.add(part)
        for child in part.parts:
            heapq.heappush(heap, (-child.n_pages, next(tiebreaker), child))
    for part in retained if heap else ():
        part.parts = [child for child in part.parts if child in retained]
    return wrapper


def to_json(wrapper: Part) -> str:
    def serialize(part: Part) -> list:
        counts = part.n_pages, part.n_instances, part.n_chars, part.n_linked
        return [
            part.label,
            list(map(serialize, part.parts)),
            part.optional,
            part.repeated,
            *counts,
            part.fixed,
        ]

    return json.dumps(serialize(wrapper), separators=(",", ":"))


def from_json(text: str) -> Part:
    def deserialize(values: list) -> Part:
        return Part(values[0], list(map(deserialize, values[1])), *values[2:])

    return deserialize(json.loads(text))


def _get_labels(parts: list[Part]) -> list[str]:
    return [part.label for part in parts]


def _make_group(parts: list[Part]) -> Part:
    n_pages = max(part.n_pages for part in parts)
    return Part(
        f"({' '.join(_get_labels(parts))})", parts, n_pages=n_pages, n_instances=n_pages
    )


def _group_matching_siblings(parts: list[Part], label: str) -> list[Part]:
    """Group each run of siblings whose labels match the members of the group ``label``."""
    member_labels = label[1:-1].split(" ")
    labels = _get_labels(parts)
    result = []
    pos = 0
    while pos < len(parts):
        width = (
            len(member_labels)
            if labels[pos : pos + len(member_labels)] == member_labels
            else 1
        )
        result.append(
            _make_group(parts[pos : pos + width]) if width > 1 else parts[pos]
        )
        pos += width
    return result


def _collapse_repeats(parts: list[Part]) -> list[Part]:
    """Collapse consecutive repeats into one repeated part: single siblings first, then longer patterns."""
    for width in range(1, _MAX_GROUP_WIDTH + 1):
        labels, result, pos = _get_labels(parts), [], 0
        if len(set(labels)) == len(labels):
            break
        while pos < len(parts):
            end, pattern = pos + width, labels[pos : pos + width]
            while labels[end : end + width] == pattern:
                end += width
            if end == pos + width or any(
                part.is_group for part in parts[pos : pos + width]
            ):
                result.append(parts[pos])
                pos += 1
                continue
            first, *rest = (
                _make_group(parts[i : i + width]) if width > 1 else parts[i]
                for i in range(pos, end, width)
            )
            for other in rest:
                generalise(first, other, same_page=True).repeated = True
            result.append(first)
            pos = end
        parts = result
    return parts
