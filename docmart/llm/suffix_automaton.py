"""A generalised suffix automaton over sequences of word ids (Blumer et al., 1987)."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from docmart.llm.support.arrays import sizes_to_bounds

ROOT_STATE = 0

_SYMBOL_BITS = 32
# Matches of up to this many words are found with vectorised operations. The value does not affect results.
_SHORT_MATCH = 4


@dataclass
class SuffixAutomaton:
    """An automaton that accepts every substring of the input sequences, using at most two states per word.

    A state represents its longest substring, of ``lengths[state]`` words, and every suffix of it that is longer
    than the longest substring of its suffix link, ``links[state]``. ``moves`` is the transition table: it maps a
    (state, word) pair, packed into one integer, to the next state.
    """

    moves: dict[int, int]
    links: list[int]
    lengths: list[int]

    @classmethod
    def of(cls, sequences: Sequence[Sequence[int]]) -> SuffixAutomaton:
        transitions, links, lengths = [{}], [-1], [0]

        def add_state(edges: dict[int, int], link: int, length: int) -> int:
            transitions.append(edges)
            links.append(link)
            lengths.append(length)
            return len(links) - 1

        def get_or_clone_target(state: int, word: int) -> int:
            """Return the transition's target, cloning it if it also holds longer substrings not reached via ``state``."""
            target = transitions[state][word]
            if lengths[target] == lengths[state] + 1:
                return target
            links[target] = clone = add_state(
                dict(transitions[target]), links[target], lengths[state] + 1
            )
            while state >= 0 and transitions[state].get(word) == target:
                transitions[state][word], state = clone, links[state]
            return clone

        for sequence in sequences:
            last = ROOT_STATE
            for word in sequence:
                if word in transitions[last]:
                    last = get_or_clone_target(last, word)
                    continue
                state, last = last, add_state({}, ROOT_STATE, lengths[last] + 1)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word], state = last, links[state]
                if state >= 0:
                    links[last] = get_or_clone_target(state, word)
        packed_transitions = {
            state << _SYMBOL_BITS | word: target
            for state, edges in enumerate(transitions)
            for word, target in edges.items()
        }
        return cls(packed_transitions, links, lengths)

    def matcher(self) -> AutomatonMatcher:
        keys, targets = np.array(
            [*sorted(self.moves.items()), (np.iinfo(np.int64).max, ROOT_STATE)],
            np.int64,
        ).T
        return AutomatonMatcher(
            keys.copy(), targets.copy(), np.array(self.links), np.array(self.lengths)
        )

    def suffix_states(self, sequence: Sequence[int], length: int) -> Iterator[int]:
        """Yield the state of each ``length``-word window of ``sequence``, which must be one of the input sequences."""
        state = ROOT_STATE
        for position, word in enumerate(sequence, 1):
            state = self.moves[state << _SYMBOL_BITS | word]
            while self.lengths[self.links[state]] >= length:
                state = self.links[state]
            if position >= length:
                yield state

    def index(self, marked_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each state's bounds in the sorted ``marked_states`` and its nearest marked state along suffix links."""
        counts = np.bincount(marked_states, minlength=len(self.links))
        nearest_marked = [ROOT_STATE] * len(self.links)
        for state in np.argsort(self.lengths)[1:].tolist():
            nearest_marked[state] = (
                state if counts[state] else nearest_marked[self.links[state]]
            )
        return sizes_to_bounds(counts), np.array(nearest_marked)


class AutomatonMatcher(NamedTuple):
    """A compiled automaton stored in flat arrays, usable directly from a memory-mapped file.

    ``moves`` is sorted and ends with a maximum-value sentinel, so a binary search always returns a valid index.
    """

    moves: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray

    def stream(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each word. A word id of -1 never matches.

        Nearly all matches in uncontaminated text are short, so these are extended at all positions with vectorised
        operations. Longer matches are then extended word by word, falling back along the suffix links.
        """
        states = self._moved(ROOT_STATE, np.arange(-1, words.max(initial=0) + 1))[
            words + 1
        ]
        match_lengths = (states != ROOT_STATE).astype(np.int64)
        for length in range(1, _SHORT_MATCH):
            positions = _find_extension_candidates(match_lengths, length)
            next_states = self._moved(states[positions - 1], words[positions])
            is_extended = next_states != ROOT_STATE
            states[positions[is_extended]], match_lengths[positions[is_extended]] = (
                next_states[is_extended],
                length + 1,
            )
        self._follow(
            *map(
                memoryview,
                (
                    _find_extension_candidates(match_lengths, _SHORT_MATCH),
                    words,
                    states,
                    match_lengths,
                ),
            )
        )
        return states, match_lengths

    def _moved(self, states: np.ndarray | int, words: np.ndarray) -> np.ndarray:
        """Return the next state for each word, or ``ROOT_STATE`` where there is no transition."""
        keys = states << _SYMBOL_BITS | words
        indices = np.searchsorted(self.moves, keys)
        return np.where(self.moves[indices] == keys, self.targets[indices], ROOT_STATE)

    def _follow(
        self,
        positions: memoryview,
        words: memoryview,
        states: memoryview,
        match_lengths: memoryview,
    ) -> None:
        """Extend the preceding match at each of the sorted ``positions``, in place. Words there must be in-vocabulary."""
        transition_keys, targets, links, lengths = map(memoryview, self)
        for position in positions:
            state = states[position - 1]
            length = match_lengths[position - 1]
            word = words[position]
            while (
                transition_keys[
                    index := bisect_left(
                        transition_keys, key := state << _SYMBOL_BITS | word
                    )
                ]
                != key
            ):
                state = links[state]
                length = lengths[state]
            states[position], match_lengths[position] = targets[index], length + 1


def _find_extension_candidates(match_lengths: np.ndarray, length: int) -> np.ndarray:
    """Return positions where a longer match may end: a ``length``-word match ends both there and one word earlier."""
    return (
        np.flatnonzero((match_lengths[:-1] == length) & (match_lengths[1:] == length))
        + 1
    )
