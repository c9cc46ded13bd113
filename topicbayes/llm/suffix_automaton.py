"""A suffix automaton over several sequences, each with an owner."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class SuffixAutomaton:
    """Recognises every run of symbols of its sequences and knows, for each run,
    the least owner among the sequences that hold it."""

    def __init__(self, sequences: Sequence[tuple[Sequence[int], int]]):
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length, self._owner = [-1], [0], [None]
        for symbols, owner in sequences:
            state = 0
            for symbol in symbols:
                state = self._extended(state, symbol)
                if self._owner[state] is None or owner < self._owner[state]:
                    self._owner[state] = owner
        # A state's runs end wherever those of the longer states linked to it do.
        for state in sorted(range(1, len(self._next)), key=self._length.__getitem__, reverse=True):
            up, owner = self._link[state], self._owner[state]
            if up > 0 and (self._owner[up] is None or owner < self._owner[up]):
                self._owner[up] = owner

    def least_owners(self, symbols: Sequence[int], size: int) -> Iterator[int | None]:
        """For each run of ``size`` symbols, in order, the least owner of an
        equal run; None where the matching statistic stays below ``size``."""
        state, matched = 0, 0
        for i, symbol in enumerate(symbols):
            while state and symbol not in self._next[state]:
                state = self._link[state]
                matched = self._length[state]
            if symbol in self._next[state]:
                state = self._next[state][symbol]
                matched += 1
            while state and self._length[self._link[state]] >= size:
                state = self._link[state]
                matched = self._length[state]
            if i + 1 >= size:
                yield self._owner[state] if matched >= size else None

    def _extended(self, last: int, symbol: int) -> int:
        """The state of the sequence so far with ``symbol`` appended."""
        length, link, follow = self._length, self._link, self._next
        if symbol in follow[last]:
            known = follow[last][symbol]
            return known if length[known] == length[last] + 1 else self._split(last, symbol, known)
        new = self._state({}, length[last] + 1, 0)
        at = last
        while at >= 0 and symbol not in follow[at]:
            follow[at][symbol] = new
            at = link[at]
        if at >= 0:
            known = follow[at][symbol]
            link[new] = known if length[known] == length[at] + 1 else self._split(at, symbol, known)
        return new

    def _split(self, at: int, symbol: int, known: int) -> int:
        """Give the shorter runs of ``known`` that end here a state of their own."""
        short = self._state(dict(self._next[known]), self._length[at] + 1, self._link[known])
        while at >= 0 and self._next[at].get(symbol) == known:
            self._next[at][symbol] = short
            at = self._link[at]
        self._link[known] = short
        return short

    def _state(self, follow: dict[int, int], length: int, link: int) -> int:
        self._next.append(follow)
        self._length.append(length)
        self._link.append(link)
        self._owner.append(None)
        return len(self._next) - 1
