"""Vectorized tokenization of texts into lowercase words, with rolling hashes for character spans and word n-grams."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

_SPACE, _SYMBOL, _LETTER, _IDEOGRAPH = range(4)

# Unicode has no letters or digits beyond the third supplementary plane.
_TABLE_SIZE = 0x34000

_HASH_BASE = 0x9E3779B97F4A7C15


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class KarpRabin:
    """Polynomial rolling hash that uses prefix sums to hash any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        self._size = len(values)
        self._powers = np.full(self._size + 1, _HASH_BASE, np.uint64).cumprod()
        self._sums = np.cumulative_sum(values * self._powers[:-1], include_initial=True)
        self._rescale = np.uint64(pow(_HASH_BASE, -self._size, 2**64))

    def of_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            (self._sums[ends] - self._sums[starts])
            * self._powers[self._size - starts]
            * self._rescale
        )


@dataclass(frozen=True)
class Tokens:
    """The concatenated tokens of a batch of texts. Text ``i`` has the tokens in ``bounds[i]:bounds[i + 1]``."""

    characters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_word: np.ndarray
    text_starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    @cached_property
    def hashes(self) -> np.ndarray:
        return splitmix64_mix(
            KarpRabin(self.characters).of_spans(self.starts, self.ends)
        )

    def words(self) -> "Tokens":
        """Return only the word tokens, dropping symbol tokens."""
        indices = np.flatnonzero(self.is_word)
        return Tokens(
            self.characters,
            self.starts[indices],
            self.ends[indices],
            self.is_word[indices],
            self.text_starts,
        )

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``length`` tokens that lies within a single text."""
        end_text_indices = self.owners[length - 1 :]
        ngram_starts = np.flatnonzero(
            self.owners[: len(end_text_indices)] == end_text_indices
        )
        return ngram_starts, splitmix64_mix(
            KarpRabin(self.hashes).of_spans(ngram_starts, ngram_starts + length)
        )

    def spell(self, indices: np.ndarray) -> list[str]:
        text = self.characters.tobytes().decode("utf-32-le")
        return [
            text[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]


def tokenize(texts: Sequence[str]) -> Tokens:
    """Split texts into words and symbol runs. A word is a run of letters, marks and digits, or one ideograph or kana."""
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
    class_table, case_table = _build_character_tables()
    table_indices = np.minimum(code_points, _TABLE_SIZE - 1, dtype=np.intp)
    char_classes = class_table[table_indices]
    boundaries = np.flatnonzero(
        (np.diff(char_classes, prepend=np.int8(_SPACE)) != 0)
        | (char_classes == _IDEOGRAPH)
    )
    token_runs = np.flatnonzero(char_classes[boundaries])
    starts = boundaries[token_runs]
    return Tokens(
        code_points ^ case_table[table_indices],
        starts,
        boundaries[token_runs + 1],
        char_classes[starts] >= _LETTER,
        text_starts,
    )


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of each code point's character class and the XOR mask that lowercases it."""
    characters = list(map(chr, range(_TABLE_SIZE)))
    lowercase_masks = [
        ord(character) ^ ord(character.lower()[0]) for character in characters
    ]
    return np.array(list(map(_classify_character, characters)), np.int8), np.array(
        lowercase_masks, np.uint32
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.name(character, "").startswith(
        ("CJK", "HIRAGANA", "KATAKANA")
    ):
        return _IDEOGRAPH
    if category[0] in "LMN":
        return _LETTER
    return _SPACE if character.isspace() else _SYMBOL
