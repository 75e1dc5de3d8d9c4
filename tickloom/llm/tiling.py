"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict, deque

import numpy as np

from tickloom.llm.words import KarpRabin


def greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_length: int
) -> list[tuple[int, int, int]]:
    """Return the matching tiles as (pattern start, text start, length), longest first.

    Repeatedly marks the longest common run of unmarked tokens in both sequences as a tile, until no match of at least
    ``min_length`` tokens remains. Ties go to the earliest position in the pattern, then in the text. Tiles can appear
    in any order, so a reordered passage gets the same coverage as a verbatim one. Each match length is found by binary
    search using the hashes of the unmarked windows, so even a text of one repeated token takes roughly linear time.
    """
    sequences = _MarkedSequence(pattern), _MarkedSequence(text)
    tiles, max_length = [], len(pattern)
    while (
        max_length := _longest_match(*sequences, min_length, max_length)
    ) >= min_length:
        tiles += _mark_matches(*sequences, max_length)
        max_length -= 1
    return tiles


class _MarkedSequence:
    """A token sequence that tracks which positions are already covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self._hashes = KarpRabin(tokens)
        # Number of consecutive unmarked tokens starting at each position.
        self.room = np.arange(len(tokens), 0, -1)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all unmarked windows of ``length`` tokens."""
        starts = np.flatnonzero(self.room >= length)
        return starts, self._hashes.of_spans(starts, starts + length)

    def mark(self, start: int, length: int) -> None:
        np.minimum(self.room[:start], np.arange(start, 0, -1), out=self.room[:start])
        self.room[start : start + length] = 0


def _longest_match(
    pattern: _MarkedSequence, text: _MarkedSequence, min_length: int, max_length: int
) -> int:
    """Return the length of the longest unmarked match, or a value below ``min_length`` if there is none.

    The maximum length is tried first, so a full copy is found in one iteration.
    """
    best_length = min_length - 1
    max_length = int(
        min(max_length, pattern.room.max(initial=0), text.room.max(initial=0))
    )
    length = max_length
    while best_length < max_length:
        if set(pattern.windows(length)[1].tolist()).isdisjoint(
            text.windows(length)[1].tolist()
        ):
            max_length = length - 1
        else:
            best_length = length
        length = (best_length + max_length + 1) // 2
    return best_length


def _mark_matches(
    pattern: _MarkedSequence, text: _MarkedSequence, length: int
) -> list[tuple[int, int, int]]:
    text_starts_by_hash = defaultdict(deque)
    for start, window_hash in zip(*(array.tolist() for array in text.windows(length))):
        text_starts_by_hash[window_hash].append(start)
    tiles = []
    for start, window_hash in zip(
        *(array.tolist() for array in pattern.windows(length))
    ):
        window = pattern.tokens[start : start + length]
        while text_starts_by_hash[window_hash] and pattern.room[start] >= length:
            text_start = text_starts_by_hash[window_hash].popleft()
            if text.room[text_start] >= length and np.array_equal(
                window, text.tokens[text_start : text_start + length]
            ):
                pattern.mark(start, length)
                text.mark(text_start, length)
                tiles.append((start, text_start, length))
    return tiles
