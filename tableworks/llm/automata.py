"""Probabilistic automata inferred from example strings by merging states of their prefix tree."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable

#: Log probability of a step that no example shows; the automaton then starts again.
UNSEEN = math.log(1e-4)


class Automaton:
    """States with the number of strings that passed, ended and went on by each symbol.

    ``infer`` builds the tree of all prefixes and merges states from the root
    down, wherever the two states' ends and next symbols, and those of all
    states below them, are as alike as chance allows (a Hoeffding bound).
    """

    def __init__(self) -> None:
        self.passed: list[int] = [0]
        self.ended: list[int] = [0]
        self.next: list[dict[str, int]] = [{}]
        self.taken: list[dict[str, int]] = [{}]

    @classmethod
    def infer(cls, strings: Iterable[str], doubt: float = 0.05) -> Automaton:
        tree = cls()
        for string in strings:
            tree._add(string)
        settled, waiting = [0], deque(tree.next[0].items())
        origin = {child: (0, symbol) for symbol, child in tree.next[0].items()}
        bound = math.sqrt(0.5 * math.log(2 / doubt))
        while waiting:
            _, state = waiting.popleft()
            parent, symbol = origin[state]
            if tree.next[parent].get(symbol) != state:
                continue
            match = next((other for other in settled if tree._alike(other, state, bound)), None)
            if match is None:
                settled.append(state)
                grown = [state]
            else:
                tree.next[parent][symbol] = match
                tree._fold(match, state)
                grown = settled
            known = set(settled)
            for source in grown:
                for step, child in tree.next[source].items():
                    if child not in known and origin.get(child) != (source, step):
                        origin[child] = source, step
                        waiting.append((step, child))
        return tree

    def _add(self, string: str) -> None:
        state = 0
        self.passed[0] += 1
        for symbol in string:
            self.taken[state][symbol] = self.taken[state].get(symbol, 0) + 1
            if symbol not in self.next[state]:
                self.next[state][symbol] = len(self.passed)
                self.passed.append(0)
                self.ended.append(0)
                self.next.append({})
                self.taken.append({})
            state = self.next[state][symbol]
            self.passed[state] += 1
        self.ended[state] += 1

    def _alike(self, first: int, second: int, bound: float) -> bool:
        """Whether two states, and those that equal symbols lead to, may be one; ``second`` roots a tree."""
        pairs = [(first, second)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.passed[a], self.passed[b]
            allowed = bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ended[a] / n - self.ended[b] / m) > allowed:
                return False
            for symbol in self.taken[a].keys() | self.taken[b].keys():
                if abs(self.taken[a].get(symbol, 0) / n - self.taken[b].get(symbol, 0) / m) > allowed:
                    return False
            pairs += [(self.next[a][symbol], child) for symbol, child in self.next[b].items() if symbol in self.next[a]]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a tree of states to the states that equal symbols lead to."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.passed[a] += self.passed[b]
            self.ended[a] += self.ended[b]
            for symbol, count in self.taken[b].items():
                self.taken[a][symbol] = self.taken[a].get(symbol, 0) + count
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
                else:
                    self.next[a][symbol] = self.next[b][symbol]

    def log_likelihood(self, string: str) -> float:
        """The log probability of exactly this string."""
        state, total = 0, 0.0
        for symbol in string:
            count = self.taken[state].get(symbol)
            if count is None:
                total, state = total + UNSEEN, 0
            else:
                total += math.log(count / self.passed[state])
                state = self.next[state][symbol]
        return total + (math.log(self.ended[state] / self.passed[state]) if self.ended[state] else UNSEEN)
