"""A generalised suffix automaton (Blumer et al., 1985) for substring matching against multiple token sequences."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

ROOT_STATE = 0


class SuffixAutomaton:
    """Accepts every substring of the input sequences, using at most two states per token.

    Attributes:
        moves: the transitions of each state, mapping a token to the next state.
        longest: the length of the longest substring that reaches each state.
        link: the suffix link of each state, to the state of its longest suffix that reaches a different state.
        ends: the sequence index and end position of every occurrence of each state's substrings.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves = [{}]
        self.longest = [0]
        self.link = [None]
        for sequence in sequences:
            state = ROOT_STATE
            for token in sequence:
                state = self._extend(state, token)

        self.ends = [[] for _ in self.moves]
        for sequence_idx, sequence in enumerate(sequences):
            for position, (state, length) in enumerate(
                zip(*self.matching_statistics(sequence))
            ):
                for suffix_state, _ in self.suffixes(state, length):
                    self.ends[suffix_state].append((sequence_idx, position))

    def matching_statistics(
        self, tokens: Iterable[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each token."""
        transitions = self.moves
        max_lengths = self.longest
        suffix_links = self.link
        state = ROOT_STATE
        length = 0
        states = []
        lengths = []
        for token in tokens:
            while state != ROOT_STATE and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            states.append(state)
            lengths.append(length)
        return np.array(states, np.intp), np.array(lengths, np.intp)

    def suffixes(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Follow the suffix links of a match, yielding each state and the longest matched length in that state."""
        while state != ROOT_STATE:
            yield state, min(length, self.longest[state])
            state = self.link[state]

    def _extend(self, last_state: int, token: int) -> int:
        if token in self.moves[last_state]:
            return self._exact_target(last_state, token)
        new_state = self._add(self.longest[last_state] + 1, ROOT_STATE, {})
        state = last_state
        while state is not None and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state is not None:
            self.link[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            self.longest[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state is not None and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add(self, max_length: int, suffix_link: int, transitions: dict) -> int:
        self.moves.append(transitions)
        self.longest.append(max_length)
        self.link.append(suffix_link)
        return len(self.moves) - 1
