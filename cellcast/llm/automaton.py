"""Many regular expressions as one deterministic automaton over bytes.

The expressions become one automaton by subset construction, which is then
minimised and laid out as a flat array of transitions. One pass over the
bytes therefore finds the matches of all rules, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

import numpy as np


@dataclass(frozen=True)
class Rule:
    """A kind of text to find.

    ``pattern`` may hold literals, classes, groups, alternatives and repeats, all ASCII. It matches
    two bytes or more and ends in a literal or a class repeated without limit. ``either_case``
    ignores the case of its letters. A match whose last class, repeated by ``+``, has fewer than
    ``least`` characters is dropped; other matches still can't start within it.
    """

    kind: str
    pattern: str
    least: int = 1
    either_case: bool = False


class _Steps:
    """States with byte transitions and free moves, for one pattern read forwards or backwards."""

    def __init__(self, rule: Rule, backwards: bool) -> None:
        self.moves: list[list[tuple[np.ndarray, int]]] = [[]]
        self.free: list[list[int]] = [[]]
        self.either_case, self.backwards = rule.either_case, backwards
        self.final = self._add(parser.parse(rule.pattern), 0)

    def _new(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def _bytes(self, items: Iterable[tuple]) -> np.ndarray:
        chosen, negate = np.zeros(256, bool), False
        for op, value in items:
            if op is ops.NEGATE:
                negate = True
            elif op is ops.RANGE:
                chosen[value[0]:value[1] + 1] = True
            elif op is ops.LITERAL:
                chosen[value] = True
            else:
                raise ValueError(f"classes may hold characters and ranges only, not {op}")
        if self.either_case:
            upper, lower = slice(ord("A"), ord("Z") + 1), slice(ord("a"), ord("z") + 1)
            chosen[upper] = chosen[lower] = chosen[upper] | chosen[lower]
        return ~chosen if negate else chosen

    def _add(self, items: Sequence[tuple], at: int) -> int:
        """The state reached from ``at`` by the whole sequence."""
        for op, value in reversed(items) if self.backwards else items:
            if op in (ops.LITERAL, ops.IN):
                to = self._new()
                self.moves[at].append((self._bytes(value if op is ops.IN else [(op, value)]), to))
                at = to
            elif op is ops.SUBPATTERN:
                at = self._add(value[3], at)
            elif op is ops.BRANCH:
                to = self._new()
                for choice in value[1]:
                    self.free[self._add(choice, at)].append(to)
                at = to
            elif op is ops.MAX_REPEAT:
                least, most, inner = value
                for _ in range(least - 1):
                    at = self._add(inner, at)
                if most is ops.MAXREPEAT:
                    entry = self._new()
                    self.free[at].append(entry)
                    at = self._add(inner, entry)
                    self.free[at].append(entry)
                    if not least:
                        self.free[entry].append(at)
                else:
                    at = self._add(inner, at) if least else at
                    for _ in range(most - least):
                        to = self._add(inner, at)
                        self.free[at].append(to)
                        at = to
            else:
                raise ValueError(f"patterns may not hold {op}")
        return at

    def reach(self, states: Iterable[int]) -> frozenset[int]:
        found, left = set(), list(states)
        while left:
            state = left.pop()
            if state not in found:
                found.add(state)
                left += self.free[state]
        return frozenset(found)

    def step(self, states: Iterable[int], byte: int) -> frozenset[int]:
        return self.reach(to for state in states for chosen, to in self.moves[state] if chosen[byte])


class Automaton:
    """The minimal deterministic automaton of several rules.

    ``search`` lets matches start anywhere: of each rule the leftmost match is
    found first, goes on as far as it can, and no later one of that rule starts
    within it. Otherwise the text must match from its first byte.
    """

    def __init__(self, rules: Sequence[Rule], search: bool = True, backwards: bool = False) -> None:
        parts = [_Steps(rule, backwards) for rule in rules]
        sets = np.array([chosen for part in parts for moves in part.moves for chosen, _ in moves])
        _, sample, alike = np.unique(sets, axis=1, return_index=True, return_inverse=True)
        self.classes = alike.astype(np.uint8).ravel().tobytes()
        starts = [part.reach([0]) for part in parts]

        def follow(part: _Steps, start: frozenset[int], states: frozenset[int], byte: int) -> frozenset[int]:
            if not search:
                return part.step(states, byte)
            if part.final not in states:
                after = part.step(states | start, byte)
            else:
                after = part.step(states, byte) or part.step(start, byte)
            return part.reach([part.final]) if part.final in after else after

        first = tuple(frozenset() if search else start for start in starts)
        numbers, queue, steps = {first: 0}, [first], []
        for now in queue:
            steps.append([])
            for byte in sample:
                after = tuple(map(follow, parts, starts, now, [int(byte)] * len(parts)))
                if after not in numbers:
                    numbers[after] = len(queue)
                    queue.append(after)
                steps[-1].append(numbers[after])
        accepts = [tuple(i for i, part in enumerate(parts) if part.final in state[i]) for state in queue]
        self._lay_out(np.array(steps), accepts, [not any(state) for state in queue])

    def _lay_out(self, steps: np.ndarray, accepts: list[tuple[int, ...]], empty: list[bool]) -> None:
        """Merge states that no text tells apart, and number those that accept a rule last."""
        names = sorted(set(accepts))
        group = np.array([names.index(a) for a in accepts])
        while True:
            finer = np.unique(np.column_stack([group, group[steps]]), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == group.max():
                break
            group = finer
        sample = np.unique(group, return_index=True)[1]
        order = sorted(range(len(sample)), key=lambda g: (len(accepts[sample[g]]) > 0, g != group[0]))
        place, width = np.argsort(order), steps.shape[1]
        self.start = int(place[group[0]]) * width
        self.table = (place[group[steps[sample[order]]]] * width).ravel().tolist()
        self.accepts = {int(place[g]) * width: accepts[sample[g]] for g in range(len(sample)) if accepts[sample[g]]}
        self.accepting = min(self.accepts, default=len(self.table))
        self.dead = {int(place[group[i]]) * width for i in np.flatnonzero(empty)}


class Scanner:
    """Finds all rules' matches in a text; see :class:`Automaton` for which matches these are."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = rules
        self.all = Automaton(rules)
        self.back = [Automaton([rule], search=False, backwards=True) for rule in rules]

    def _start(self, text: bytes, rule: int, first: int, end: int) -> int:
        """Where the longest match that ends at ``end`` starts, not before ``first``."""
        back, start = self.back[rule], end
        state = back.start
        for at in range(end - 1, first - 1, -1):
            state = back.table[state + back.classes[text[at]]]
            if state >= back.accepting:
                start = at
            elif state in back.dead:
                break
        return start

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """(start, rule, end) of every match in bytes, in this order."""
        table, accepting, accepts = self.all.table, self.all.accepting, self.all.accepts
        # The first and last accepted byte of every rule's latest match, and the end of the one before.
        open_at: dict[int, tuple[int, int]] = {}
        before = dict.fromkeys(range(len(self.rules)), 0)
        out = []

        def close(rule: int) -> None:
            first, last = open_at.pop(rule)
            if last - first + 1 >= self.rules[rule].least:
                out.append((self._start(text, rule, before[rule], first + 1), rule, last + 1))
            before[rule] = last + 1

        state = self.all.start
        for at, kind in enumerate(text.translate(self.all.classes)):
            state = table[state + kind]
            if state >= accepting:
                for rule in accepts[state]:
                    if rule in open_at and open_at[rule][1] != at - 1:
                        close(rule)
                    open_at[rule] = open_at.get(rule, (at, at))[0], at
        for rule in list(open_at):
            close(rule)
        return sorted(out)

