"""One deterministic automaton for many byte patterns.

The patterns' syntax trees become one nondeterministic automaton, subset
construction makes it deterministic, and merging equal states makes it small.
The result is a transition array that finds every pattern in one pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np

_ALL = frozenset(range(256))
_CATEGORIES = {sre.CATEGORY_DIGIT: rb"\d", sre.CATEGORY_WORD: rb"\w", sre.CATEGORY_SPACE: rb"\s"}
#: Lanes that are scanned side by side are about this long; once fewer than
#: FEW of them go on, the rest is walked byte by byte.
LANE, FEW = 512, 200


class _Steps:
    """A nondeterministic automaton under construction."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.moves: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append([])
        return len(self.free) - 1

    def add(self, tree, at: int, fold: bool) -> int:
        """Append a syntax tree after state ``at``; returns its last state."""
        for op, arg in tree:
            if op is sre.SUBPATTERN:
                at = self.add(arg[3], at, (fold or bool(arg[1] & re.IGNORECASE)) and not arg[2] & re.IGNORECASE)
            elif op is sre.BRANCH:
                end = self.state()
                for branch in arg[1]:
                    self.free[self.add(branch, at, fold)].append(end)
                at = end
            elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT):
                least, most, part = arg
                for _ in range(least):
                    at = self.add(part, at, fold)
                if most is sre.MAXREPEAT:
                    loop = self.state()
                    self.free[at].append(loop)
                    self.free[self.add(part, loop, fold)].append(loop)
                    at = loop
                else:
                    end = self.state()
                    for _ in range(most - least):
                        self.free[at].append(end)
                        at = self.add(part, at, fold)
                    self.free[at].append(end)
                    at = end
            else:
                end = self.state()
                self.moves[at].append((_bytes_of(op, arg, fold), end))
                at = end
        return at

    def closure(self, states: set[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for n in self.free[todo.pop()]:
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        return frozenset(seen)


def _bytes_of(op, arg, fold: bool) -> frozenset[int]:
    if op is sre.ANY:
        return _ALL - {10}
    items = arg if op is sre.IN else [(op, arg)]
    found: set[int] = set()
    for kind, value in items:
        if kind in (sre.LITERAL, sre.NOT_LITERAL):
            found.add(value)
        elif kind is sre.RANGE:
            found.update(range(value[0], value[1] + 1))
        elif kind is sre.CATEGORY and value in _CATEGORIES:
            found.update(b for b in _ALL if re.match(_CATEGORIES[value], bytes([b])))
        elif kind is not sre.NEGATE:
            raise ValueError(f"a rule can't use {kind}")
    if fold:
        found |= {b ^ 32 for b in found if chr(b).isascii() and chr(b).isalpha()}
    return _ALL - found if op is sre.NOT_LITERAL or items[0][0] is sre.NEGATE else frozenset(found)


class Automaton:
    """Finds where each of ``patterns`` (byte regexes without anchors, lookaround or back references) ends."""

    def __init__(self, patterns: list[bytes]) -> None:
        steps = _Steps()
        start = steps.state()
        accepting = {steps.add(sre_parser.parse(p), start, False): i for i, p in enumerate(patterns)}
        # Bytes that no pattern tells apart share a column of the table.
        sets = {s for moves in steps.moves for s, _ in moves}
        columns: dict[tuple, int] = {}
        self.column_of = np.array([columns.setdefault(tuple(b in s for s in sets), len(columns)) for b in range(256)], np.uint8)
        sample = [int(np.flatnonzero(self.column_of == c)[0]) for c in range(len(columns))]
        # A set of states is an integer with their bits; targets include what is free to reach from them.
        reached = [sum(1 << n for n in steps.closure({s})) for s in range(len(steps.free))]
        moves = [[([c for c, byte in enumerate(sample) if byte in allowed], reached[n]) for allowed, n in m] for m in steps.moves]
        first = reached[start]
        numbers, table, todo = {first: 0}, [], [first]
        for states in todo:
            row = [first] * len(sample)
            for s in _bits(states):
                for into, target in moves[s]:
                    for c in into:
                        row[c] |= target
            for to in row:
                if to not in numbers:
                    numbers[to] = len(todo)
                    todo.append(to)
            table.append([numbers[to] for to in row])
        ends = np.array([sum(1 << i for s, i in accepting.items() if states >> s & 1) for states in todo], np.int64)
        self.table, self.ends = _merged(np.array(table), ends)
        #: Bytes that lead every state back to the first: no match contains one.
        self.resets = (self.table == 0).all(axis=0)[self.column_of]
        if not self.resets[10]:
            raise ValueError("a rule can't match a line feed")

    def states(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The state after each byte, in one pass, and where the resetting bytes are.

        After a resetting byte the state is known, so the text is cut there
        into lanes that advance side by side.
        """
        column, cuts = self.column_of[data], np.flatnonzero(self.resets[data])
        wanted = np.searchsorted(cuts, np.arange(LANE, len(data), LANE))
        starts = np.concatenate([[0], np.unique(cuts[wanted[wanted < len(cuts)]]) + 1])
        lengths = np.diff(np.append(starts, len(data)))
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        width, flat = self.table.shape[1], self.table.ravel()
        out, state = np.zeros(len(data), np.int32), np.zeros(len(starts), np.int32)
        going = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
        for step, n in enumerate(going):
            if n < FEW:
                rows, names = self.table.tolist(), column
                for lane in range(n):
                    now, at = int(state[lane]), int(starts[lane]) + step
                    walked = []
                    for c in names[at:starts[lane] + lengths[lane]].tolist():
                        now = rows[now][c]
                        walked.append(now)
                    out[at:at + len(walked)] = walked
                break
            at = starts[:n] + step
            state = flat[state[:n] * width + column[at]]
            out[at] = state
        return out, cuts


def _bits(n: int) -> Iterator[int]:
    while n:
        low = n & -n
        yield low.bit_length() - 1
        n ^= low


def _merged(table: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no input tells apart; the first state stays number 0."""
    group, count = np.unique(ends, return_inverse=True)[1], 0
    while group.max() + 1 > count:
        count = group.max() + 1
        rows = np.ascontiguousarray(np.column_stack([group, group[table]]).astype(np.int32))
        group = np.unique(rows.view(f"V{rows.itemsize * rows.shape[1]}").ravel(), return_inverse=True)[1]
    first = np.unique(group, return_index=True)[1]
    number = np.argsort(np.argsort(first))  # groups in the order of their first states
    merged = np.zeros((len(first), table.shape[1]), np.int32)
    merged[number] = number[group[table[first]]]
    kept = np.zeros(len(first), np.int64)
    kept[number] = ends[first]
    return merged, kept
