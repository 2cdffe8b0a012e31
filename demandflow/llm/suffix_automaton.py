"""A generalized suffix automaton: the minimal automaton indexing all substrings of several token sequences.

Streaming a text through it yields the matching statistics: at each token, the length of the longest substring
ending there that occurs in any sequence. Following suffix links gives all shorter matches (Blumer et al., 1985).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A match of ``length`` tokens at ``start`` in the text and at ``source_start`` in sequence ``source``."""

    source: int
    start: int
    source_start: int
    length: int


class SuffixAutomaton:
    """Finds matches of at least ``min_length`` tokens. Shorter sequences must match in full."""

    def __init__(self, sequences: Sequence[Sequence[int]], min_length: int) -> None:
        self._sequences = [[*sequence, None] for sequence in sequences]
        self._needed = [min(min_length, len(sequence)) for sequence in sequences]
        self.shortest_match = min(self._needed, default=min_length)
        # Transitions, suffix link and longest string length for each state. State 0 is the empty string.
        self._next: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]

        prefixes = []
        for source, sequence in enumerate(sequences):
            state = 0
            for stop, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, source, stop))
        # End positions (endpos sets) in the sequences, stored only for states long enough to produce a match.
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._next]
        for state, source, stop in prefixes:
            for suffix in self._long_suffixes(state):
                self._ends[suffix].append((source, stop))

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._next.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._next) - 1

    def _extend(self, last: int, token: int) -> int:
        """Get or create the state whose longest string is that of ``last`` followed by ``token``."""
        if token in self._next[last]:
            return self._exact_successor(last, token)
        state = self._add_state({}, 0, self._longest[last] + 1)
        while last >= 0 and token not in self._next[last]:
            self._next[last][token] = state
            last = self._link[last]
        if last >= 0:
            self._link[state] = self._exact_successor(last, token)
        return state

    def _exact_successor(self, state: int, token: int) -> int:
        """Follow an existing transition, cloning the target state first if it also represents longer strings."""
        target = self._next[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._next[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(token) == target:
            self._next[state][token] = clone
            state = self._link[state]
        return clone

    def _long_suffixes(self, state: int) -> Iterator[int]:
        while self._longest[state] >= self.shortest_match:
            yield state
            state = self._link[state]

    def matching_statistics(self, tokens: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the length and automaton state of the longest match ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._next[state]:
                state = self._link[state]
                length = self._longest[state]
            if token in self._next[state]:
                state = self._next[state][token]
                length = length + 1
            yield length, state

    def maximal_matches(
        self, tokens: Sequence[int], offset: int = 0
    ) -> Iterator[Match]:
        """Yield maximal matches of the required length in order of end position, adding ``offset`` to each start."""
        for stop, (max_length, state) in enumerate(self.matching_statistics(tokens), 1):
            if max_length < self.shortest_match:
                continue
            lengths: dict[tuple[int, int], int] = {}
            for suffix in self._long_suffixes(state):
                for end in self._ends[suffix]:
                    lengths.setdefault(end, min(max_length, self._longest[suffix]))
            for (source, source_stop), length in lengths.items():
                can_extend = (
                    stop < len(tokens)
                    and tokens[stop] == self._sequences[source][source_stop]
                )
                if length >= self._needed[source] and not can_extend:
                    yield Match(
                        source, offset + stop - length, source_stop - length, length
                    )
