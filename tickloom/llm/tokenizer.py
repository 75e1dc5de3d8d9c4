"""Encode text with a ``tokenizers`` file, many times faster than passing every text to the library.

The library spends most of its time normalising, splitting and repeatedly merging the same words. A tokenizer that
drops whitespace encodes each *pre-token* independently, so this module splits texts using a lookup table of how the
library treats each character, and passes each distinct pre-token to the library only once.
"""

import json
import os
import unicodedata
from collections.abc import Sequence
from functools import lru_cache
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickloom.llm.tasks import SLICE_BYTES, to_list_array, slice_by_size

# Recommended amount of text per call, to amortise the scan of the pre-token cache that each call performs.
BATCH_BYTES = 10 * 2**20

# Token ids are stored in the format that trainers memory-map: little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# The normalisation and the split pattern for which the character table is exact.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Character classes. Irregular characters are context-dependent, so any word containing one falls back to the library.
_SPACE, _LETTER, _DIGIT, _OTHER, _IRREGULAR = range(5)

_CODE_UNIT_ENCODING = "utf-16-le"

# A byte-level vocabulary maps printable Latin-1 characters to themselves, and other bytes to code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = np.arange(256, dtype="<u2")
_BYTE_SYMBOLS[_NON_PRINTABLE_BYTES] = 256 + np.arange(len(_NON_PRINTABLE_BYTES))


class Encoder:
    """Caching encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding.

    The tokenizer file is read on the driver. For unsupported tokenizer configurations, every character is classed as
    irregular, so whole texts fall back to the library. The cache holds about ``memory_bytes`` of pre-tokens and ids.
    """

    def __init__(self, path: str | os.PathLike, memory_bytes: int = 48 * 2**20):
        definition = Path(path).read_text(encoding="utf-8")
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self._kinds, self._normal_forms = _character_tables(definition)
        self._memory_bytes = memory_bytes
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.binary())

    def encode(
        self, texts: Sequence[str], end_id: int | None = None
    ) -> list[np.ndarray]:
        """Return the token ids of each text, with ``end_id`` appended if given."""
        pre_tokens, text_offsets = self.pre_tokenize(texts)
        id_lists = self.merge(pre_tokens)
        ids = id_lists.values.to_numpy()
        id_offsets = id_lists.offsets.to_numpy()[text_offsets]
        suffix = np.array([] if end_id is None else [end_id], ID_TYPE)
        return [
            np.concatenate([ids[start:end], suffix], dtype=ID_TYPE)
            for start, end in zip(id_offsets, id_offsets[1:])
        ]

    def pre_tokenize(self, texts: Sequence[str]) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return a flat array of pre-tokens and per-text offsets. Irregular words are neither split nor normalised."""
        chunks = [
            self._split(texts[rows])
            for rows in slice_by_size([len(text) for text in texts], SLICE_BYTES)
        ]
        pre_tokens = pa.concat_arrays(
            [pa.array([], pa.binary()), *(chunk for chunk, _ in chunks)]
        )
        return (
            pre_tokens,
            np.concatenate([[0], *(counts for _, counts in chunks)]).cumsum(),
        )

    def merge(self, pre_tokens: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each pre-token, calling the library only for cache misses."""
        encoded = pa.concat_arrays([self._known, pre_tokens]).dictionary_encode()
        misses = encoded.dictionary[len(self._known) :]
        new_ids = [
            self._merge_anew(misses[rows])
            for rows in slice_by_size(pc.binary_length(misses).to_numpy(), SLICE_BYTES)
        ]
        cached_ids = pa.concat_arrays([self._known_ids, *new_ids])
        ids = _as_lists(cached_ids.take(encoded.indices[len(self._known) :]))

        # Frequent pre-tokens tend to appear early, so evict the newest entries first.
        entry_sizes = (
            pc.binary_length(encoded.dictionary).to_numpy()
            + pc.binary_length(cached_ids).to_numpy()
            + 8
        )
        n_retained = np.searchsorted(entry_sizes.cumsum(), self._memory_bytes)
        self._known, self._known_ids = (
            encoded.dictionary[:n_retained],
            cached_ids[:n_retained],
        )
        # Arrow's pool would otherwise retain the hash table's memory, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
        return ids

    def _split(self, texts: Sequence[str]) -> tuple[pa.BinaryArray, np.ndarray]:
        encoded = [f"{text} ".encode(_CODE_UNIT_ENCODING) for text in texts]
        text_ends = np.cumsum([len(text) // 2 for text in encoded])
        code_units = np.frombuffer(b"".join(encoded), "<u2").astype(np.intp)
        char_classes = self._kinds[code_units]
        normalized = self._normal_forms[code_units]
        char_classes[text_ends - 1] = _SPACE
        is_non_space = char_classes != _SPACE
        if (is_irregular := char_classes == _IRREGULAR).any():
            word_ids = np.cumsum(~is_non_space)
            needs_fallback = is_non_space & np.isin(
                word_ids, word_ids[is_irregular], kind="table"
            )
            char_classes[needs_fallback], normalized[needs_fallback] = (
                _IRREGULAR,
                code_units[needs_fallback],
            )

        boundaries = np.flatnonzero(
            (np.diff(char_classes, prepend=np.int8(_SPACE)) != 0)
            | (char_classes == _DIGIT)
        )
        token_runs = np.flatnonzero(char_classes[boundaries])
        starts = boundaries[token_runs]
        counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
        return (
            to_binary_array(
                normalized.compress(is_non_space), boundaries[token_runs + 1] - starts
            ),
            counts,
        )

    def _merge_anew(self, pre_tokens: pa.BinaryArray) -> pa.BinaryArray:
        lengths = pc.binary_length(pre_tokens).to_numpy() // 2
        code_units = np.frombuffer(b"".join(pre_tokens.to_pylist()), "<u2")
        ends = lengths.cumsum()
        is_irregular = (
            np.maximum.reduceat(self._kinds[code_units], ends - lengths) == _IRREGULAR
        )
        regular_units = code_units.compress(~is_irregular.repeat(lengths))
        byte_level_words = iter(
            _to_vocab_symbols(
                np.insert(regular_units, lengths[~is_irregular].cumsum(), ord(" "))
            )
        )

        tokenize = self.library.model.tokenize
        get_id = attrgetter("id")
        ids = []
        offsets = [0]
        for i, needs_fallback in enumerate(is_irregular.tolist()):
            if needs_fallback:
                ids += self.library.encode(
                    pre_tokens[i].as_py().decode(_CODE_UNIT_ENCODING),
                    add_special_tokens=False,
                ).ids
            else:
                ids += map(get_id, tokenize(next(byte_level_words)))
            offsets.append(len(ids))
        return to_binary_array(np.array(ids, ID_TYPE), np.diff(offsets))


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary array of consecutive slices of ``values``, with ``lengths`` given in elements."""
    offsets = values.itemsize * np.cumulative_sum(
        lengths, dtype=np.int32, include_initial=True
    )
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _as_lists(packed_ids: pa.BinaryArray) -> pa.ListArray:
    """Convert packed ids to lists. Ids are cached as binary, which Arrow gathers several times faster than lists."""
    _, byte_offsets, data = packed_ids.buffers()
    offsets = (
        np.frombuffer(byte_offsets, np.int32, len(packed_ids) + 1) // ID_TYPE.itemsize
    )
    return to_list_array(offsets, np.frombuffer(data, ID_TYPE, offsets[-1]))


def _to_vocab_symbols(code_units: np.ndarray) -> list[str]:
    """Convert space-separated words to strings of byte-level vocabulary symbols."""
    symbols = _BYTE_SYMBOLS[
        np.frombuffer(
            code_units.tobytes().decode(_CODE_UNIT_ENCODING).encode(), np.uint8
        )
    ]
    return (
        symbols.tobytes()
        .decode(_CODE_UNIT_ENCODING)
        .split(chr(_BYTE_SYMBOLS[ord(" ")]))
    )


@lru_cache(maxsize=4)
def _character_tables(definition: str) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of each UTF-16 code unit's character class and normalised form by probing the tokenizer."""
    char_classes = np.full(2**16, _IRREGULAR, np.int8)
    normal_forms = np.arange(2**16, dtype="<u2")
    config = json.loads(definition)
    if not _splits_by_character(config):
        return char_classes, normal_forms
    tokenizer = Tokenizer.from_str(definition)
    normalize = tokenizer.normalizer.normalize_str
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    special_prefixes = {"'", *(token["content"][0] for token in config["added_tokens"])}
    for code_unit in range(2**16):
        character = chr(code_unit)
        if character in special_prefixes or _may_compose(character):
            continue
        normalized = normalize(character)
        if (
            len(normalized) != 1
            or ord(normalized) >= 2**16
            or normalized in special_prefixes
            or _may_compose(normalized)
        ):
            continue
        normal_forms[code_unit] = ord(normalized)
        is_letter = len(split(f"a{normalized}")) == 1
        char_classes[code_unit] = (_SPACE, _LETTER if is_letter else _OTHER, _DIGIT)[
            len(split(normalized * 2))
        ]
    return char_classes, normal_forms


def _splits_by_character(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and not any(token["normalized"] for token in config["added_tokens"])
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _may_compose(character: str) -> bool:
    """Return whether a character may compose with the preceding one.

    Combining marks and Hangul jamo can. Surrogates and unassigned code points are included as a precaution.
    """
    return (
        unicodedata.category(character) in ("Mn", "Mc", "Me", "Cs", "Cn")
        or "ᄀ" <= character <= "ᇿ"
    )
