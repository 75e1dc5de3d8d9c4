"""Fuzzy matching of lexicon terms using Levenshtein automata intersected with a trie."""

from array import array
from collections.abc import Sequence

import numpy as np

from tickloom.llm.words import Tokens

_DEAD, _START, _UNKNOWN = 0, 1, -1


class FuzzyTrie:
    """Matches a word to a term if their edit distance is within that term's entry in ``edit_limits``.

    The trie is traversed by a Levenshtein automaton whose states are (node, edit count) pairs. Following a matching
    edge is free, while a substitution, an insertion or a deletion (skipping an edge) costs one edit. A branch is pruned
    once its edit count exceeds the limit of every term below it.

    The product automaton is determinized lazily, one transition at a time, so matching costs one table lookup per
    character regardless of lexicon size. The transition table is reset once it exceeds ``max_states`` states.
    """

    def __init__(
        self,
        terms: Sequence[str],
        edit_limits: Sequence[int],
        max_states: int = 200_000,
    ):
        alphabet = sorted(set(map(ord, "".join(terms))))
        # Characters that appear in no term are equivalent and all map to letter 0.
        self._letter_of = np.zeros(max(alphabet, default=0) + 2, np.int32)
        self._letter_of[alphabet] = np.arange(1, len(alphabet) + 1)
        self._width = len(alphabet) + 1
        self._max_states = min(max_states, 2**24 // self._width)

        self._children = [{}]
        self._reach = [max(edit_limits, default=0)]
        self._endings = {}
        for term_id, (term, edit_limit) in enumerate(
            zip(terms, edit_limits, strict=True)
        ):
            node = 0
            for letter in self._letter_of[list(map(ord, term))].tolist():
                node = self._children[node].setdefault(letter, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._reach.append(0)
                self._reach[node] = max(self._reach[node], edit_limit)
            self._endings.setdefault(node, (term_id, edit_limit))
        self._start_afresh()

    def match(self, words: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the matched words' indices, closest terms and edit distances. Ties go to the earliest term."""
        if len(self._states) > self._max_states:
            self._start_afresh()
        final_states = np.zeros(len(words), np.int32)
        active = np.arange(len(words))
        states = np.full(len(words), _START)
        cursors = words.starts
        while len(active):
            states = self._advance(
                states, self._letter_of.take(words.characters[cursors], mode="clip")
            )
            final_states[active] = states
            remaining = np.flatnonzero(
                (states != _DEAD) & (cursors + 1 < words.ends[active])
            )
            active = active[remaining]
            states = states[remaining]
            cursors = cursors[remaining] + 1
        matched = np.flatnonzero(self._accepted[final_states, 1] >= 0)
        edits, term_ids = self._accepted[final_states[matched]].T
        return matched, term_ids, edits

    def _advance(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        flat_indices = states * self._width + letters
        next_states = self._table.reshape(-1)[flat_indices]
        cache_misses = np.flatnonzero(next_states == _UNKNOWN)
        for flat_idx in np.unique(flat_indices[cache_misses]).tolist():
            state, letter = divmod(flat_idx, self._width)
            next_state = self._number(self._step(self._states[state], letter))
            self._table[state, letter] = next_state
        next_states[cache_misses] = self._table.reshape(-1)[flat_indices[cache_misses]]
        return next_states

    def _step(self, state: bytes, letter: int) -> list[tuple[int, int]]:
        successors, values = [], iter(array("i", state))
        for node, edits in zip(values, values):
            children = self._children[node]
            if edits < self._reach[node]:
                successors += [
                    (next_node, edits + 1) for next_node in (node, *children.values())
                ]
            if letter in children:
                successors.append((children[letter], edits))
        return successors

    def _number(self, successors: list[tuple[int, int]]) -> int:
        """Return the state id for the closure of ``successors`` under deletions, adding the state if it is new."""
        min_edits = {}
        while successors:
            node, edits = successors.pop()
            if edits < min_edits.get(node, self._reach[node] + 1):
                min_edits[node] = edits
                if edits < self._reach[node]:
                    successors += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        state = array(
            "i", [value for pair in sorted(min_edits.items()) for value in pair]
        ).tobytes()
        if state not in self._numbers:
            self._add(state, min_edits)
        return self._numbers[state]

    def _add(self, state: bytes, min_edits: dict[int, int]) -> None:
        state_id = self._numbers[state] = len(self._states)
        self._states.append(state)
        if state_id == len(self._table):
            self._table = np.concatenate(
                [self._table, np.full_like(self._table, _UNKNOWN)]
            )
            self._accepted = np.concatenate(
                [self._accepted, np.full_like(self._accepted, -1)]
            )
        terminals = (
            (edits, *self._endings[node])
            for node, edits in min_edits.items()
            if node in self._endings
        )
        self._accepted[state_id] = min(
            ((edits, term_id) for edits, term_id, limit in terminals if edits <= limit),
            default=-1,
        )

    def _start_afresh(self) -> None:
        self._states, self._numbers = [], {}
        self._table = np.full((64, self._width), _UNKNOWN, np.int32)
        self._accepted = np.full((64, 2), -1, np.int32)
        self._number([])
        self._number([(0, 0)])
