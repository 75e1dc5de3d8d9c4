"""Wavelet matrix: a self-indexing sequence stored as bit planes, with access, rank and select queries."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tickloom.llm.tokenizer import ID_TYPE

_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64

# Row n is a mask of the first n bits of a block.
_LEADING_BITS = np.packbits(
    np.tri(_BLOCK_BITS, k=-1, dtype=bool), axis=1, bitorder="little"
).view("<u8")

# Process full planes in chunks that fit in the CPU cache.
_CHUNK_SIZE = 2**16


@dataclass(frozen=True)
class WaveletMatrix:
    """A wavelet matrix over a sequence of token ids.

    A token's *code* is its index in ``alphabet``, which lists the distinct tokens by descending frequency so that
    the high-order planes are sparse and compress well. Plane 0 holds the most significant bit of every code. Each
    subsequent plane holds the next bit, after a stable sort by the previous bit. ``ranks`` stores the number of set
    bits before each 512-bit block of a plane. It adds 1/16 storage overhead and makes each query step constant time.
    """

    size: int
    alphabet: np.ndarray
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        counts = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        for chunk in _chunk_slices(len(ids)):
            counts += np.bincount(ids[chunk], minlength=len(counts))
        alphabet = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts)
        ].astype(ID_TYPE)
        token_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_code[alphabet] = np.arange(len(alphabet))

        codes, num_levels = token_to_code[ids], _levels(len(alphabet))
        planes = np.zeros(
            (num_levels, len(ids) // _BLOCK_BITS + 1, _BLOCK_WORDS), "<u8"
        )
        for level in range(num_levels):
            bits = codes & (1 << (num_levels - 1 - level)) != 0
            packed = np.packbits(bits, bitorder="little")
            planes[level].reshape(-1).view(np.uint8)[: len(packed)] = packed
            sorted_chunks = [
                codes[chunk].compress(mask[chunk])
                for mask in (~bits, bits)
                for chunk in _chunk_slices(len(ids))
            ]
            codes = np.concatenate([codes[:0], *sorted_chunks])
        popcounts = np.bitwise_count(planes).sum(axis=2)
        return cls(
            len(ids),
            alphabet,
            planes,
            (popcounts.cumsum(axis=1) - popcounts).astype("<u4"),
        )

    @classmethod
    def from_buffers(
        cls, size: int, alphabet: bytes, planes: bytes, ranks: bytes
    ) -> "WaveletMatrix":
        """Build a matrix from the raw buffers of its arrays, without copying."""
        tokens = np.frombuffer(alphabet, ID_TYPE)
        num_levels = _levels(len(tokens))
        words = np.frombuffer(planes, "<u8").reshape(num_levels, -1, _BLOCK_WORDS)
        return cls(
            size, tokens, words, np.frombuffer(ranks, "<u4").reshape(num_levels, -1)
        )

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        positions = np.asarray(positions, np.int64)
        codes = np.zeros_like(positions)
        for level in range(len(self.planes)):
            bits = self._bytes(level)[positions >> 3] >> (positions & 7) & 1
            codes = codes * 2 + bits
            positions = self._down(level, bits, positions)
        return self.alphabet[codes]

    def rank(self, token: int, end: int | None = None) -> int:
        """Count occurrences of ``token`` before position ``end``, or in the whole sequence if ``end`` is None."""
        start, stop = self._bottom_range(
            self._code_bits(token), self.size if end is None else end
        )
        return stop - start

    def select(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        bits = self._code_bits(token)
        positions = np.arange(*self._bottom_range(bits, self.size))
        for chunk in _chunk_slices(len(positions)):
            for level in reversed(range(len(bits))):
                positions[chunk] = self._up(level, bits[level], positions[chunk])
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence. Inverting the sorts bottom-up reads memory sequentially, unlike ``access``."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        unsorted_codes = np.empty_like(codes)
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            bits = np.unpackbits(
                self._bytes(level), count=self.size, bitorder="little"
            ).view(bool)
            offsets = [0, self._zeros(level)]
            codes[offsets[1] :] |= 1 << shift
            for chunk in _chunk_slices(self.size):
                for bit, indices in enumerate(
                    (np.flatnonzero(~bits[chunk]), np.flatnonzero(bits[chunk]))
                ):
                    unsorted_codes[chunk][indices] = codes[
                        offsets[bit] : offsets[bit] + len(indices)
                    ]
                    offsets[bit] += len(indices)
            codes, unsorted_codes = unsorted_codes, codes
        return self.alphabet[codes]

    def _code_bits(self, token: int) -> list[int]:
        """Return the bits of the token's code, most significant first, or an empty list if the token is absent."""
        codes = np.flatnonzero(self.alphabet == token).tolist()
        return [
            code >> shift & 1
            for code in codes
            for shift in reversed(range(len(self.planes)))
        ]

    def _bottom_range(self, bits: list[int], end: int) -> list[int]:
        """Return the contiguous range that a code's occurrences before ``end`` occupy after the final sort."""
        bounds = np.array([0, end if bits else 0])
        for level, bit in enumerate(bits):
            bounds = self._down(level, bit, bounds)
        return bounds.tolist()

    def _down(
        self, level: int, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        ones = self._ones_before(level, positions)
        return np.where(bits, self._zeros(level) + ones, positions - ones)

    def _up(self, level: int, bit: int, positions: np.ndarray) -> np.ndarray:
        """Invert ``_down``: locate the block in the rank index, then binary search within the block."""
        target_ranks = positions - bit * self._zeros(level)
        ones = self.ranks[level].astype(np.int64)
        block_ranks = ones if bit else np.arange(len(ones)) * _BLOCK_BITS - ones
        indices = (
            np.searchsorted(block_ranks, target_ranks, side="right") - 1
        ) * _BLOCK_BITS
        for step in _BLOCK_BITS >> np.arange(1, _BLOCK_BITS.bit_length()):
            ones = self._ones_before(level, indices + step)
            indices += step * ((ones if bit else indices + step - ones) <= target_ranks)
        return indices

    def _ones_before(self, level: int, positions: np.ndarray | int) -> np.ndarray:
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        ones_in_block = np.bitwise_count(
            self.planes[level][block] & _LEADING_BITS[bit_offset]
        ).sum(axis=-1, dtype=np.int64)
        return self.ranks[level][block] + ones_in_block

    def _zeros(self, level: int) -> int:
        return self.size - int(self._ones_before(level, self.size))

    def _bytes(self, level: int) -> np.ndarray:
        return self.planes[level].reshape(-1).view(np.uint8)


def _levels(alphabet_size: int) -> int:
    return max(1, (alphabet_size - 1).bit_length())


def _chunk_slices(size: int) -> Iterator[slice]:
    return (slice(start, start + _CHUNK_SIZE) for start in range(0, size, _CHUNK_SIZE))
