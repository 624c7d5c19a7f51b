"""Byte automata for sets of regular expressions.

Patterns may use literals, ``\\x20`` and other escapes, classes, groups, ``|``, ``?``,
``*``, ``+``, ``{n}`` and ``{n,}``.  :func:`compile_rules` joins them into one minimal
deterministic automaton, whose transition array moves any number of texts on by a byte
at a time.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from operator import or_

import numpy as np

ALL_BYTES = frozenset(range(256))


@dataclass
class _Nfa:
    """Moves on a set of bytes, and free moves, between numbered states."""

    moves: list[list[tuple[frozenset[int], int]]] = field(default_factory=list)
    free: list[list[int]] = field(default_factory=list)

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1


class _Parser:
    """Adds a pattern's states to an automaton, by descent."""

    def __init__(self, nfa: _Nfa, pattern: str, fold_case: bool) -> None:
        self.nfa, self.text, self.at, self.fold_case = nfa, pattern, 0, fold_case

    def more(self, *ends: str) -> bool:
        return self.at < len(self.text) and self.text[self.at] not in ends

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def choice(self, start: int) -> int:
        """Alternatives from start; the state where all of them end."""
        end = self.nfa.state()
        while True:
            at = start
            while self.more("|", ")"):
                at = self.repeated(at)
            self.nfa.free[at].append(end)
            if not self.more(")"):
                return end
            self.take()

    def repeated(self, start: int) -> int:
        begin = self.at
        end = self.item(start)
        if not self.more() or self.text[self.at] not in "?*+{":
            return end
        item, sign = self.text[begin : self.at], self.take()
        least, unbounded = {"?": (0, False), "*": (0, True), "+": (1, True)}.get(sign, (0, False))
        if sign == "{":
            bounds, _, self.text = self.text[self.at :].partition("}")
            least, unbounded, self.at = int(bounds.rstrip(",")), bounds.endswith(","), 0
        again = lambda at: _Parser(self.nfa, item, self.fold_case).choice(at)
        for _ in range(least - 1):
            last, end = end, again(end)
        if unbounded:
            loop = self.nfa.state()
            self.nfa.free[end].append(loop)
            self.nfa.free[again(loop)].append(loop)
            end = loop
        if least == 0:
            self.nfa.free[start].append(end)
        return end

    def item(self, start: int) -> int:
        sign = self.take()
        if sign == "(":
            inner = self.nfa.state()
            self.nfa.free[start].append(inner)
            end = self.choice(inner)
            self.take()
            return end
        accepted = self.byte_class() if sign == "[" else {self.byte(sign)}
        if self.fold_case:
            accepted |= {b ^ 32 for b in accepted if chr(b).isascii() and chr(b).isalpha()}
        end = self.nfa.state()
        self.nfa.moves[start].append((frozenset(accepted), end))
        return end

    def byte(self, sign: str) -> int:
        if sign != "\\":
            return ord(sign)
        sign = self.take()
        return int(self.take() + self.take(), 16) if sign == "x" else ord(sign)

    def byte_class(self) -> set[int]:
        accepted: set[int] = set()
        while (sign := self.take()) != "]":
            low = high = self.byte(sign)
            if self.text[self.at] == "-" and self.text[self.at + 1] != "]":
                self.take()
                high = self.byte(self.take())
            accepted |= set(range(low, high + 1))
        return accepted


@dataclass
class Automaton:
    """``moves[state * 256 + byte]`` is the next state; bit i of ``accepts[state]``: rule i ends here.  State 0 is the start."""

    moves: np.ndarray
    accepts: np.ndarray

    def boundaries(self) -> np.ndarray:
        """[a, b]: after bytes a, b the automaton is at its start again, wherever it was."""
        table = self.moves.reshape(-1, 256)
        return np.stack([(table[table[:, a]] == 0).all(axis=0) for a in range(256)])


def compile_rules(patterns: list[tuple[str, bool]], anywhere: bool, backward: bool = False) -> Automaton:
    """Subset construction and minimisation of (pattern, fold case) rules.

    With ``anywhere`` a match may begin at every byte, otherwise only at the first.  With
    ``backward`` texts are read from their end, and matches end where they begin.
    """
    nfa = _Nfa()
    start = nfa.state()
    ends = {}
    for i, (pattern, fold_case) in enumerate(patterns):
        first = nfa.state()
        nfa.free[start].append(first)
        ends[_Parser(nfa, pattern, fold_case).choice(first)] = (i, first)
    if backward:
        nfa, ends = _reversed(nfa, start, ends)
    accepting = {state: i for state, (i, _) in ends.items()}

    # Sets of states are whole numbers with a bit for each.
    def closed(state: int) -> int:
        found, left = 1 << state, [state]
        while left:
            for after in nfa.free[left.pop()]:
                if not found >> after & 1:
                    found |= 1 << after
                    left.append(after)
        return found

    # Bytes that no pattern tells apart move alike; one of each kind is enough.
    sets = sorted({accepted for moves in nfa.moves for accepted, _ in moves}, key=sorted)
    kinds: dict[tuple[bool, ...], list[int]] = defaultdict(list)
    for byte in ALL_BYTES:
        kinds[tuple(byte in accepted for accepted in sets)].append(byte)
    begin = closed(start)
    steps = {}
    for state, moves in enumerate(nfa.moves):
        for number, members in enumerate(kinds.values()):
            for accepted, to in moves:
                if members[0] in accepted:
                    steps.setdefault(state, [0] * len(kinds))[number] |= closed(to)

    numbers, subsets, rows, accepts = {begin: 0}, [begin], [], []
    for subset in subsets:  # grows while it is read
        states = [i for i, bit in enumerate(bin(subset)[:1:-1]) if bit == "1"]
        accepts.append(sum({1 << accepting[s] for s in states if s in accepting}))
        after = [begin if anywhere else 0] * len(kinds)
        for state in states:
            if state in steps:
                after = list(map(or_, after, steps[state]))
        row = []
        for reached in after:
            if reached not in numbers:
                numbers[reached] = len(subsets)
                subsets.append(reached)
            row.append(numbers[reached])
        rows.append(row)
    return _minimal(np.array(rows), np.array(accepts), list(kinds.values()))


def _reversed(nfa: _Nfa, start: int, ends: dict[int, tuple[int, int]]) -> tuple[_Nfa, dict[int, tuple[int, int]]]:
    """The automaton with all moves turned round; its start leads to where matches ended."""
    turned = _Nfa([[] for _ in nfa.moves], [[] for _ in nfa.free])
    for state, moves in enumerate(nfa.moves):
        for accepted, to in moves:
            turned.moves[to].append((accepted, state))
        for to in nfa.free[state]:
            if state != start:
                turned.free[to].append(state)
    turned.free[start] = list(ends)
    return turned, {first: (i, end) for end, (i, first) in ends.items()}


def _minimal(table: np.ndarray, accepts: np.ndarray, kinds: list[list[int]]) -> Automaton:
    """Merge states that accept and move alike, by refining classes until none splits."""

    def classes(rows: np.ndarray) -> np.ndarray:
        seen: dict[bytes, int] = {}
        return np.array([seen.setdefault(row.tobytes(), len(seen)) for row in rows])

    group = classes(accepts[:, None])
    while True:
        finer = classes(np.column_stack([group, group[table]]))
        if finer.max() == group.max():
            break
        group = finer
    # Classes are numbered as they appear, so the start's is number 0.
    _, first = np.unique(finer, return_index=True)
    moves = np.zeros((len(first), 256), np.int32)
    for number, members in enumerate(kinds):
        moves[:, members] = finer[table[first, number]][:, None]
    return Automaton(moves.ravel(), accepts[first])
