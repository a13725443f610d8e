"""A generalised suffix automaton: the minimal automaton that recognises every substring of a set of token sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from termwise.session import pickle_module_by_value

pickle_module_by_value(__name__)

ROOT = 0


class SuffixAutomaton:
    """A suffix automaton built online, one token at a time (Blumer et al., 1985), with at most two states per token.

    Each state represents the substrings that share the same end positions. These are the suffixes of its
    longest substring that are longer than the longest substring of its suffix link.

    Attributes:
        places: Per state, the ``(sequence index, end)`` positions of its substrings. Ends are exclusive.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

        self.places: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        self._completed: dict[int, list[int]] = {}
        for sequence_index, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                if end == len(sequence):
                    self._completed.setdefault(state, []).append(sequence_index)
                while state != ROOT:
                    self.places[state].append((sequence_index, end))
                    state = self._link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring that ends at each token."""
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def whole_sequences(self, state: int, length: int) -> Iterator[int]:
        """Yield the indices of the sequences that are suffixes of the state's substring of the given length."""
        while state != ROOT:
            if self._longest[state] <= length:
                yield from self._completed.get(state, ())
            state = self._link[state]

    def _extend(self, last_state: int, token: int) -> int:
        if token in self._moves[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add_state({}, ROOT, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self._moves[state][token]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
