"""One automaton for many patterns: compiled by subset construction, minimised, run by numpy.

Patterns are regular expressions over ASCII: literals, escapes, ``[...]``, ``|``, groups and the
repeats ``? * + {m} {m,} {m,n}``. Other text bytes match nothing.

Texts are read from their last byte to their first, so the state at a byte tells which patterns
begin there. All patterns are looked for in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

END = 0xFF  # never part of UTF-8; separates texts and takes every state back to the first
_ESCAPES = {"d": "0-9", "w": "A-Za-z0-9_", "s": "\x20\t-\r", "n": "\n", "r": "\r", "t": "\t"}
_STEPS = 2048


class _Parser:
    """Reads a pattern into nested tuples: ("set", bytes), ("seq" or "or", parts), ("repeat", part, low, high)."""

    def __init__(self, pattern: str, any_case: bool):
        if not pattern.isascii():
            raise ValueError(f"only ASCII patterns are supported: {pattern!r}")
        self.left, self.pattern, self.any_case = list(pattern[::-1]), pattern, any_case

    def next_is(self, char: str) -> bool:
        if self.left and self.left[-1] == char:
            self.left.pop()
            return True
        return False

    def parse(self) -> tuple:
        node = self.choice()
        if self.left:
            raise ValueError(f"unexpected {self.left[-1]!r} in {self.pattern!r}")
        return node

    def choice(self) -> tuple:
        options = [self.sequence()]
        while self.next_is("|"):
            options.append(self.sequence())
        return ("or", options)

    def sequence(self) -> tuple:
        parts = []
        while self.left and self.left[-1] not in "|)":
            part = self.atom()
            while self.left and self.left[-1] in "?*+{":
                part = ("repeat", part, *self.repeat())
            parts.append(part)
        return ("seq", parts)

    def repeat(self) -> tuple[int, int | None]:
        sign = self.left.pop()
        if sign != "{":
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[sign]
        text = ""
        while not self.next_is("}"):
            text += self.left.pop()
        low, comma, high = text.partition(",")
        return int(low), (int(high) if high else None) if comma else int(low)

    def atom(self) -> tuple:
        char = self.left.pop()
        if char == "(":
            if self.next_is("?") and not self.next_is(":"):
                raise ValueError(f"unsupported group in {self.pattern!r}")
            inside = self.choice()
            if not self.next_is(")"):
                raise ValueError(f"a group is left open in {self.pattern!r}")
            return inside
        if char == "[":
            return self.characters()
        if char == ".":
            return ("set", frozenset(range(128)) - {10})
        if char in "^$":
            raise ValueError(f"anchors are not supported: {self.pattern!r}")
        return ("set", self.cased(self.escape() if char == "\\" else frozenset([ord(char)])))

    def escape(self) -> frozenset[int]:
        char = self.left.pop()
        if char == "x":
            return frozenset([int(self.left.pop() + self.left.pop(), 16)])
        known = _ESCAPES.get(char)
        if known is None and char.isalnum():
            raise ValueError(f"unsupported escape \\{char} in {self.pattern!r}")
        return _Parser(f"[{known}]", False).atom()[1] if known else frozenset([ord(char)])

    def characters(self) -> tuple:
        negated, found = self.next_is("^"), frozenset()
        while not (found and self.next_is("]")):
            char = self.left.pop()
            now = self.escape() if char == "\\" else frozenset([ord(char)])
            if len(now) == 1 and len(self.left) > 1 and self.left[-1] == "-" and self.left[-2] != "]":
                self.left.pop()
                last = self.left.pop()
                end = self.escape() if last == "\\" else frozenset([ord(last)])
                now = frozenset(range(min(now), min(end) + 1))
            found |= now
        found = self.cased(found)
        return ("set", frozenset(range(128)) - found if negated else found)

    def cased(self, found: frozenset[int]) -> frozenset[int]:
        if not self.any_case:
            return found
        return found | {b ^ 32 for b in found if chr(b).isalpha()}


class _Backwards:
    """States and moves that recognise patterns from their last byte to their first."""

    def __init__(self):
        self.free: list[list[int]] = []  # moves that read nothing
        self.reads: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.reads.append(None)
        return len(self.free) - 1

    def add(self, node: tuple, start: int) -> int:
        """Add ``node`` after ``start``; returns the state reached once it is read."""
        kind, what = node[:2]
        if kind == "set":
            begin, end = self.state(), self.state()
            self.free[start].append(begin)
            self.reads[begin] = (what, end)
            return end
        if kind == "seq":
            return reduce(lambda at, part: self.add(part, at), reversed(what), start)
        end = self.state()
        if kind == "or":
            for option in what:
                self.free[self.add(option, start)].append(end)
            return end
        low, high = node[2:]
        at = start
        for _ in range(low):
            at = self.add(what, at)
        if high is None:
            loop = self.state()
            self.free[at].append(loop)
            self.free[self.add(what, loop)].append(loop)
            at = loop
        for _ in range((high or low) - low):
            self.free[at].append(end)
            at = self.add(what, at)
        self.free[at].append(end)
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        seen, left = set(states), list(states)
        while left:
            for to in self.free[left.pop()]:
                if to not in seen:
                    seen.add(to)
                    left.append(to)
        return frozenset(seen)


@dataclass(frozen=True)
class Automaton:
    """Transitions as one flat array: a state is the place of its row, a move adds the byte's class."""

    classes: np.ndarray  # of every byte
    moves: np.ndarray  # state + class -> state
    begins: np.ndarray  # state -> bit set of the patterns that begin at the byte just read

    @property
    def n_states(self) -> int:
        return len(self.moves) // (int(self.classes.max()) + 1)


def compile_patterns(patterns: Sequence[tuple[str, bool]]) -> Automaton:
    """The smallest automaton for all (pattern, any case) together; at most 62 patterns."""
    if len(patterns) > 62:
        raise ValueError("at most 62 patterns fit in one automaton")
    graph = _Backwards()
    first = graph.state()
    finals = {graph.add(_Parser(p, any_case).parse(), first): 1 << k for k, (p, any_case) in enumerate(patterns)}
    # Bytes that no pattern tells apart share a class.
    sets = list({read[0] for read in graph.reads if read})
    kinds: dict[tuple[bool, ...], int] = {}
    classes = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)])
    examples = [int(np.argmax(classes == c)) for c in range(len(kinds))]
    start = graph.closure({first})
    known, rows, order = {start: 0}, [], [start]
    for states in order:
        row = []
        for byte in examples:
            read = {graph.reads[s][1] for s in states if graph.reads[s] and byte in graph.reads[s][0]}
            after = graph.closure(read | {first})
            if after not in known:
                known[after] = len(order)
                order.append(after)
            row.append(known[after])
        rows.append(row)
    begins = np.array([sum(bit for final, bit in finals.items() if final in states) for states in order], np.int64)
    table, begins = _minimised(np.array(rows), begins)
    width = len(kinds)
    spread = np.zeros(len(table) * width, np.int64)
    spread[::width] = begins
    return Automaton(classes.astype(np.uint8), (table * width).ravel(), spread)


def _minimised(table: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no text tells apart: split groups until their moves agree."""
    group = np.unique(begins, return_inverse=True)[1].ravel()
    while True:
        finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    # The first state must stay state 0.
    group = np.where(group == group[0], 0, np.where(group == 0, group[0], group))
    examples = np.unique(group, return_index=True)[1]
    return group[table[examples]], begins[examples]


def pattern_starts(automaton: Automaton, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``data`` where patterns begin, ascending, and the bit set of patterns of each.

    The bytes are cut into many equal stretches that advance together, each at first from state 0.
    Where the stretch before turns out to end in another state, a stretch is run again from that
    state, until it agrees with what is known; so the result is that of one run over all bytes.
    """
    n = len(data)
    width = max(1, -(-n // _STEPS))
    classes = np.full(width * _STEPS, automaton.classes[END])
    classes[:n] = automaton.classes[np.frombuffer(data, np.uint8)[::-1]]
    grid = np.ascontiguousarray(classes.reshape(width, _STEPS).T)
    states = np.full((_STEPS, width), -1, np.int32)
    entry, todo = np.zeros(width, np.int64), np.arange(width)
    while len(todo):
        state = entry[todo]
        everything = len(todo) == width
        for k in range(_STEPS):
            state = automaton.moves[state + (grid[k] if everything else grid[k, todo])]
            if everything:
                states[k] = state
            elif (states[k, todo] == state).all():
                break
            else:
                states[k, todo] = state
        after = np.concatenate([[0], states[-1, :-1]])
        todo = np.flatnonzero(after != entry)
        entry = after
    found = automaton.begins[states.T.ravel()[:n][::-1]]
    at = np.flatnonzero(found)
    return at, found[at]
