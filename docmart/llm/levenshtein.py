"""Vectorized fuzzy matching of words against a lexicon within a bounded edit distance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docmart.llm.support.arrays import bounds_to_row_indices
from docmart.llm.support.words import to_code_points

# Minimum term lengths that allow one and two edits, respectively. Shorter terms must match exactly.
EDIT_LENGTH_THRESHOLDS = (5, 8)
MAX_EDITS = len(EDIT_LENGTH_THRESHOLDS)

# A word's automaton states are stored as bits of a 64-bit integer, so longer words can only match exactly.
MAX_WORD_LENGTH = 63

_ONE = np.uint64(1)
# Bounds the memory of a trie traversal, which holds one array per distinct character and per pending node.
_WORDS_PER_TRAVERSAL = 40_000


def allowed_edits(term: str) -> int:
    return sum(len(term) >= min_length for min_length in EDIT_LENGTH_THRESHOLDS)


@dataclass
class _TrieNode:
    children: dict[str, _TrieNode] = field(default_factory=dict)
    term: int | None = None
    # Maximum number of edits allowed by any term in this node's subtree.
    edits: int = 0


class TermTrie:
    """A trie of terms, intersected with the Levenshtein automata of a whole array of words at once.

    An edit is an insertion, deletion, substitution or transposition of adjacent characters. Bit i of a word's
    state vector e is set while the path from the root is within e edits of the word's first i characters
    (Wu and Manber, 1992). A single trie traversal advances all automata together and prunes a word as soon as
    it has no active states.
    """

    def __init__(self, terms: Sequence[str]):
        self._terms, self._root = list(terms), _TrieNode()
        for term_idx, term in enumerate(self._terms):
            if len(term) <= MAX_WORD_LENGTH + MAX_EDITS:
                node = self._root
                for char in term:
                    node = node.children.setdefault(char, _TrieNode())
                    node.edits = max(node.edits, allowed_edits(term))
                node.term = term_idx

    def matches(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, term index and edit distance of every pair within the term's allowed edits."""
        results = [
            (offset + local_indices, terms, distances)
            for offset in range(0, len(words) + 1, _WORDS_PER_TRAVERSAL)
            for local_indices, terms, distances in self._walk(
                words[offset : offset + _WORDS_PER_TRAVERSAL]
            )
        ]
        word_indices, term_indices, distances = map(np.concatenate, zip(*results))
        return word_indices, term_indices, distances

    def _walk(self, words: pa.Array) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        too_long = pc.utf8_length(words).to_numpy() > MAX_WORD_LENGTH
        exact_matches = (
            pc.index_in(words.filter(too_long), pa.array(self._terms, words.type))
            .fill_null(-1)
            .to_numpy()
        )
        results = [
            (
                np.flatnonzero(too_long)[exact_matches >= 0],
                exact_matches[exact_matches >= 0],
                np.zeros((exact_matches >= 0).sum(), np.int64),
            )
        ]

        code_points, bounds = to_code_points(pc.if_else(too_long, "", words))
        word_indices = bounds_to_row_indices(bounds)
        accept_masks = _ONE << np.diff(bounds).astype(np.uint64)
        mask_cache: dict[str, np.ndarray] = {}

        def get_char_masks(char: str) -> np.ndarray:
            """Return, for each word, the bitmask of states that can be entered by matching ``char``."""
            if char not in mask_cache:
                positions = np.flatnonzero(code_points == ord(char))
                mask_cache[char] = np.zeros(len(words), np.uint64)
                np.add.at(
                    mask_cache[char],
                    word_indices[positions],
                    _ONE
                    << (positions - bounds[word_indices[positions]] + 1).astype(
                        np.uint64
                    ),
                )
            return mask_cache[char]

        eligible_words = np.flatnonzero(~too_long)
        initial_states = [
            np.full(len(eligible_words), 2 ** (edits + 1) - 1, np.uint64)
            for edits in range(MAX_EDITS + 1)
        ]
        stack = [
            (
                self._root,
                eligible_words,
                initial_states,
                [np.zeros(len(eligible_words), np.uint64)] * MAX_EDITS,
            )
        ]
        while stack:
            node, active_words, states, transpositions = stack.pop()
            for char, child in node.children.items():
                next_states, next_transpositions = _step(
                    states[: child.edits + 1],
                    transpositions,
                    get_char_masks(char)[active_words],
                )
                active_indices = np.flatnonzero(next_states[-1])
                if not len(active_indices):
                    continue
                next_active_words, next_states = active_words[active_indices], [
                    vector[active_indices] for vector in next_states
                ]
                if child.term is not None:
                    within_distance = (
                        np.array(
                            next_states[: allowed_edits(self._terms[child.term]) + 1]
                        )
                        & accept_masks[next_active_words]
                        > 0
                    )
                    is_match = within_distance[-1]
                    results.append(
                        (
                            next_active_words[is_match],
                            np.full(is_match.sum(), child.term),
                            within_distance.argmax(axis=0)[is_match],
                        )
                    )
                stack.append(
                    (
                        child,
                        next_active_words,
                        next_states,
                        [vector[active_indices] for vector in next_transpositions],
                    )
                )
        return results


def _step(
    states: list[np.ndarray], transpositions: list[np.ndarray], char_masks: np.ndarray
) -> tuple[list, list]:
    """Advance by one character. Returns the new states and those reachable next by completing a transposition."""
    next_states = [states[0] << _ONE & char_masks]
    for fewer_edits, current, transposed in zip(states, states[1:], transpositions):
        next_states.append(
            current << _ONE & char_masks
            | fewer_edits
            | (fewer_edits | next_states[-1]) << _ONE
            | transposed & char_masks << _ONE
        )
    return next_states, [vector << np.uint64(2) & char_masks for vector in states[:-1]]
