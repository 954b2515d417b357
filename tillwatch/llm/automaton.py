"""Compile multiple regular expressions into a single minimal byte-level DFA.

Patterns may use ASCII literals, character classes, single-byte escapes, groups, ``(?i:...)``, ``|``
and greedy quantifiers. The byte 0xFF never occurs in UTF-8 and matches nothing, so it serves as the
separator between texts.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np

SEPARATOR = 0xFF

_TOKEN_PATTERN = re.compile(
    r"\(\?i?:|\[(?:\\.|[^]\\])+]|\{\d+(?:,\d*)?}|\\x[0-9A-Fa-f]{2}|\\.|.", re.S
)
_QUANTIFIERS = {"?": (0, 1), "*": (0, None), "+": (1, None)}

# Some patterns need exponentially many states; fail before they exhaust memory.
_MAX_STATES = 200_000
_LANE_BYTES = 256

# A parsed pattern is a list of branches, a branch is a list of (atom, min_count, max_count), and
# an atom is either a byte set or a nested pattern.
_Branches = list[list[tuple["frozenset[int] | _Branches", int, int | None]]]


def _parse(tokens: deque[str], flags: int = 0) -> _Branches:
    branches: _Branches = [[]]
    while tokens and (token := tokens.popleft()) != ")":
        if token == "|":
            branches.append([])
            continue
        if token.startswith("("):
            atom = _parse(tokens, re.IGNORECASE if "i" in token else flags)
        else:
            atom = _parse_byte_set(token, flags)
        min_count = max_count = 1
        if tokens and tokens[0] in _QUANTIFIERS:
            min_count, max_count = _QUANTIFIERS[tokens.popleft()]
        elif tokens and re.match(r"\{\d", tokens[0]):
            bounds = tokens.popleft()[1:-1].split(",")
            min_count = int(bounds[0])
            max_count = int(bounds[-1]) if bounds[-1] else None
        branches[-1].append((atom, min_count, max_count))
    return branches


def _parse_byte_set(token: str, flags: int) -> frozenset[int]:
    if token.isascii() and not re.fullmatch(r"[?*+^$]|\\[AbBZ1-9]", token):
        return frozenset(
            b"".join(re.findall(token.encode(), bytes(range(SEPARATOR)), flags))
        )
    raise ValueError(f"A finite automaton over bytes cannot express {token!r} here")


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1


class _Fragment(NamedTuple):
    """Whether a subpattern matches the empty string, plus its first and last position bitmasks."""

    optional: bool = True
    first: int = 0
    last: int = 0


class _GlushkovAutomaton:
    """Glushkov NFA with one state per byte set in the patterns, plus start state 0."""

    def __init__(self, backwards: bool):
        self.byte_sets: list[frozenset[int]] = [frozenset()]
        self.follow = [0]
        self._direction = -1 if backwards else 1

    def add(self, atom: frozenset[int] | _Branches) -> _Fragment:
        if isinstance(atom, frozenset):
            position_mask = 1 << len(self.follow)
            self.byte_sets.append(atom)
            self.follow.append(0)
            return _Fragment(False, position_mask, position_mask)
        branches = [
            [self._repeat(*item) for item in branch[:: self._direction]]
            for branch in atom
        ]
        fragments = [reduce(self._then, branch, _Fragment()) for branch in branches]
        return _Fragment(*(reduce(or_, values) for values in zip(*fragments)))

    def _repeat(
        self, atom: frozenset[int] | _Branches, min_count: int, max_count: int | None
    ) -> _Fragment:
        copies = [
            self.add(atom)
            for _ in range(max(min_count, 1) if max_count is None else max_count)
        ]
        if max_count is None:
            self._then(copies[-1], copies[-1])
        copies[min_count:] = [
            copy._replace(optional=True) for copy in copies[min_count:]
        ]
        return reduce(self._then, copies, _Fragment())

    def _then(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        for position in _iter_set_bits(head.last):
            self.follow[position] |= tail.first
        return _Fragment(
            head.optional and tail.optional,
            head.first | (tail.first if head.optional else 0),
            tail.last | (head.last if tail.optional else 0),
        )


@dataclass(frozen=True)
class Automaton:
    """Byte-level DFA whose next state is ``table[state, classes[byte]]``.

    ``accepts[state]`` is a bitmask with one bit per pattern. States are numbered by ascending
    ``accepts``, so non-accepting states come first.
    """

    classes: bytes
    table: np.ndarray
    accepts: np.ndarray
    start: int

    def scan(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets of bytes that lead to an accepting state, and their pattern bitmasks.

        The data is split into lanes that are scanned in lockstep, each speculatively from the start
        state. Where that assumption was wrong, the lane is rescanned until it converges with its
        previously computed states.
        """
        num_lanes = len(data) // _LANE_BYTES + 1
        num_classes = self.table.shape[1]
        padded = data.ljust(num_lanes * _LANE_BYTES, bytes([SEPARATOR]))
        symbols = np.frombuffer(padded.translate(self.classes), np.uint8)
        transitions = self.table.ravel() * num_classes

        lane_states = np.empty((_LANE_BYTES, num_lanes), np.int32)
        current = np.full(num_lanes, self.start * num_classes, np.int32)
        for step, column in enumerate(symbols.reshape(num_lanes, _LANE_BYTES).T.copy()):
            current = lane_states[step] = transitions.take(current + column)
        states = lane_states.T.ravel()

        pending = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        while len(pending):
            corrected = transitions[states[pending - 1] + symbols[pending]]
            changed = (corrected != states[pending]) & (pending + 1 < len(data))
            states[pending] = corrected
            pending = pending[changed] + 1

        offsets = np.flatnonzero(
            states[: len(data)] >= np.sum(self.accepts == 0) * num_classes
        )
        return offsets, self.accepts[states[offsets] // num_classes]

    def ends(self, data: bytes, offset: int) -> Iterator[tuple[int, int]]:
        """Yield (end offset, pattern bitmask) for an anchored automaton's matches at ``offset``."""
        state = self.start
        dead_state = self.table.item(self.start, self.classes[SEPARATOR])
        while offset < len(data) and state != dead_state:
            state = self.table.item(state, self.classes[data[offset]])
            offset += 1
            if pattern_mask := self.accepts.item(state):
                yield offset, pattern_mask


def compile_patterns(
    patterns: Sequence[str], *, anchored: bool = True, backwards: bool = False
) -> Automaton:
    """Compile up to 63 patterns into one DFA using subset construction and minimisation.

    Unless ``anchored``, a match may begin at any byte. With ``backwards``, the DFA reads reversed
    data, so it accepts where matches start. Empty matches are never reported.
    """
    if len(patterns) > 63:
        raise ValueError("An automaton tells at most 63 patterns apart")
    nfa = _GlushkovAutomaton(backwards)
    fragments = [
        nfa.add(_parse(deque(_TOKEN_PATTERN.findall(re.compile(p).pattern))))
        for p in patterns
    ]
    nfa.follow[0] = reduce(or_, (fragment.first for fragment in fragments), 0)

    # Bytes accepted by the same NFA positions form an equivalence class and share a table column.
    byte_masks = [
        sum(
            1 << position
            for position, byte_set in enumerate(nfa.byte_sets)
            if byte in byte_set
        )
        for byte in range(256)
    ]
    class_masks = list(dict.fromkeys(byte_masks))

    subsets, state_ids, table = [1], {1: 0}, []
    for subset in subsets:
        reachable = reduce(
            or_, (nfa.follow[position] for position in _iter_set_bits(subset)), 0
        )
        targets = [
            (reachable & class_mask) | (not anchored) for class_mask in class_masks
        ]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        table.append([state_ids[target] for target in targets])
        if len(subsets) > _MAX_STATES:
            raise ValueError(
                "The patterns need too many states; use fewer counted repeats"
            )

    accepts = [
        sum(
            1 << index
            for index, fragment in enumerate(fragments)
            if subset & fragment.last
        )
        for subset in subsets
    ]
    classes = bytes(class_masks.index(mask) for mask in byte_masks)
    return _minimise_dfa(classes, np.array(table), np.array(accepts, np.int64))


def _minimise_dfa(classes: bytes, table: np.ndarray, accepts: np.ndarray) -> Automaton:
    """Minimise a DFA with Moore's algorithm, refining blocks of states until they are stable."""
    blocks, num_blocks = accepts, 0
    while True:
        signatures = np.column_stack((blocks, blocks[table]))
        _, representatives, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == num_blocks:
            transitions = blocks[table[representatives]].astype(np.int32)
            return Automaton(
                classes, transitions, accepts[representatives], int(blocks[0])
            )
        num_blocks = len(representatives)
