"""Benchmark decontamination: detect documents that contain benchmark items, even fragmented or reordered."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tickloom.llm.tasks import unique_column_name, make_text_udf, iter_text_slices
from tickloom.llm.tiling import greedy_tiles
from tickloom.llm.words import Tokens, tokenize
from tickloom.schemas import DOUBLE, INT, LONG, build_schema
from tickloom.sources.scratch import materialize

# A tile is a run of ``words`` item words starting at index ``item_word``, matched at characters ``[start, end)``.
_TILE = build_schema(item_word=INT, words=INT, start=INT, end=INT)
_MATCHES = ArrayType(
    build_schema(item_id=LONG, coverage=DOUBLE, tiles=ArrayType(_TILE))
)


@dataclass(frozen=True)
class OverlapSettings:
    """A text is contaminated if tiles of at least ``min_match`` words cover ``min_coverage`` of an item's words.

    Matching ignores case and punctuation. Items with fewer than ``min_match`` words, including null or empty ones, are
    too short to indicate contamination and never match. The benchmark is broadcast in blocks of about ``block_bytes``.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    block_bytes: int = 2**24


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``matches`` array with each matched item's id, coverage and tiles.

    ``benchmark`` needs a long ``item_id`` and ``text``, and is deduplicated. Matches are sorted by item id.

    Null or empty texts have no matches, and an empty benchmark matches nothing.
    Texts are never truncated, duplicate rows get identical results, and empty input produces empty output. Output
    columns overwrite input columns of the same name.
    """
    matches_col = unique_column_name(docs, "found")
    annotated = _with_matches(docs, benchmark, settings, matches_col)
    return annotated.withColumns(
        {"contaminated": size(matches_col) > 0, "matches": sort_array(matches_col)}
    ).drop(matches_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return the rows that match no benchmark item, unchanged."""
    matches_col = unique_column_name(docs, "found")
    return (
        _with_matches(docs, benchmark, settings, matches_col)
        .filter(size(matches_col) == 0)
        .drop(matches_col)
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings, matches_col: str
) -> DataFrame:
    """Add ``matches_col``. One benchmark block needs one scan and no shuffle; more need a scan per block and a join."""
    items = benchmark.select(col("item_id").cast("long"), "text")
    num_blocks = (
        1
        + (items.agg(F.sum(octet_length("text"))).first()[0] or 0)
        // settings.block_bytes
    )

    def match_block(block: int) -> Column:
        table = (
            items.filter(pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block)
            .distinct()
            .toArrow()
        )
        text_batches = (
            batch for _, batch in iter_text_slices(table["text"].combine_chunks())
        )
        index = SeedIndex(
            table["item_id"].to_pylist(),
            [tokenize(batch).words() for batch in text_batches],
            settings,
        )
        return make_text_udf(docs.sparkSession, index.matches, _MATCHES)("text")

    if num_blocks == 1:
        return docs.withColumn(matches_col, match_block(0))
    join_key = unique_column_name(docs, "digest")
    digest = sha2("text", 256)
    block_matches = (
        docs.select(digest.alias(join_key), explode(match_block(block)).alias("match"))
        for block in range(num_blocks)
    )
    all_matches = reduce(lambda acc, df: acc.union(df), map(materialize, block_matches))
    matches_by_digest = materialize(
        all_matches.distinct()
        .groupBy(join_key)
        .agg(collect_list("match").alias(matches_col))
    )
    joined = docs.join(matches_by_digest, digest == col(join_key), "left").drop(
        join_key
    )
    return joined.withColumn(matches_col, coalesce(matches_col, array().cast(_MATCHES)))


class SeedIndex:
    """An index of a block of benchmark items by their *seeds*: the hashes of their n-grams of ``min_match`` words.

    Boilerplate such as a question template can occur in many items and texts. Texts are therefore joined only on each
    item's *selective* seeds: all but its most frequent ones, which together could not reach the coverage threshold.
    """

    def __init__(
        self,
        item_ids: list[int | None],
        batches: Sequence[Tokens],
        settings: OverlapSettings,
    ):
        self._item_ids, self._overlap = item_ids, settings
        batches = [tokenize([]), *batches]
        self._words = np.concatenate([batch.hashes for batch in batches])
        self._sizes = np.concatenate([np.diff(batch.bounds) for batch in batches])
        self._bounds = np.cumulative_sum(self._sizes, include_initial=True)

        offsets = np.cumsum([0, *map(len, batches)])
        ngrams = [batch.ngrams(settings.min_match) for batch in batches]
        self._seeds = np.concatenate([hashes for _, hashes in ngrams])
        self._places = np.concatenate(
            [positions + offset for (positions, _), offset in zip(ngrams, offsets)]
        )
        self._seed_bounds = np.searchsorted(self._places, self._bounds)
        self._telling, self._told = self._telling_seeds()
        # A single-hash Bloom filter: one lookup rejects nearly all of a corpus's seeds.
        self._maybe_seed = np.zeros(8 << len(self._seeds).bit_length(), bool)
        self._maybe_seed[self._slots(self._seeds)] = True

    def matches(self, texts: Sequence[str]) -> list[list[dict]]:
        words = tokenize(texts).words()
        positions, seeds = words.ngrams(self._overlap.min_match)
        filter_hits = np.flatnonzero(self._maybe_seed[self._slots(seeds)])
        positions, seeds = positions[filter_hits], seeds[filter_hits]

        results = [[] for _ in texts]
        bounds = np.searchsorted(positions, words.bounds)
        for text_idx in np.unique(
            words.owners[positions[_isin_sorted(self._telling, seeds)]]
        ):
            span = slice(bounds[text_idx], bounds[text_idx + 1])
            candidates = (
                self._tiled(item_idx, words, hits)
                for item_idx, hits in self._candidates(positions[span], seeds[span])
            )
            results[text_idx] = [
                match
                for match in candidates
                if match["coverage"] >= self._overlap.min_coverage
            ]
        return results

    def suspects(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of items with a selective seed in ``seeds``, which is deduplicated before the join."""
        return np.unique(
            self._told[_find_matching_indices(self._telling, np.unique(seeds))]
        )

    def _telling_seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the selective seeds, sorted for joining, and the item index of each.

        A word's frequency is that of the most frequent seed covering it. With an item's words ranked by descending
        frequency, its cutoff is the frequency of the last word needed to reach ``min_coverage``. Seeds above the
        cutoff therefore cover too few words to match on their own.
        """
        _, inverse, counts = np.unique(
            self._seeds, return_inverse=True, return_counts=True
        )
        seed_freqs = counts[inverse]
        word_freqs = np.zeros(len(self._words), np.int64)
        for offset in range(self._overlap.min_match):
            np.maximum.at(word_freqs, self._places + offset, seed_freqs)
        item_indices = np.arange(len(self._sizes))
        ranked_freqs = word_freqs[
            np.lexsort((-word_freqs, item_indices.repeat(self._sizes)))
        ]
        min_words = np.clip(
            (self._overlap.min_coverage * self._sizes).astype(np.int64), 1, self._sizes
        )
        seed_items = item_indices.repeat(np.diff(self._seed_bounds))
        selective = np.flatnonzero(
            seed_freqs
            <= ranked_freqs[self._bounds[seed_items] + min_words[seed_items] - 1]
        )
        selective = selective[np.argsort(self._seeds[selective])]
        return self._seeds[selective], seed_items[selective]

    def _candidates(
        self, positions: np.ndarray, seeds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each item sufficiently covered by one text's seeds, with those seeds' word positions in the text.

        Tiles consist only of shared seeds, so no other item can reach ``min_coverage`` and no other words contribute.
        """
        order = np.argsort(seeds)
        items = self.suspects(seeds)
        positions, seeds = positions[order], seeds[order]
        entries = _concat_ranges(self._seed_bounds[items], self._seed_bounds[items + 1])
        entries = entries[_isin_sorted(seeds, self._seeds[entries])]
        starts, ends = (
            np.searchsorted(entries, self._seed_bounds[boundary])
            for boundary in (items, items + 1)
        )
        newly_covered = np.minimum(
            np.diff(self._places[entries], append=len(self._words)),
            self._overlap.min_match,
        )
        meets_coverage = (
            np.add.reduceat(newly_covered, starts) / self._sizes[items]
            >= self._overlap.min_coverage
        )
        for item_idx, start, end in zip(
            items[meets_coverage], starts[meets_coverage], ends[meets_coverage]
        ):
            yield item_idx, positions[
                _find_matching_indices(
                    seeds, np.unique(self._seeds[entries[start:end]])
                )
            ]

    def _tiled(self, item_idx: int, words: Tokens, hits: np.ndarray) -> dict:
        """Tile the item with the passages covered by seed hits, replacing each gap with a non-matching sentinel."""
        positions = np.unique(np.add.outer(hits, np.arange(self._overlap.min_match)))
        positions = np.insert(positions, np.flatnonzero(np.diff(positions) > 1) + 1, -1)
        passages = np.where(positions >= 0, words.hashes[positions], 0)
        pattern = self._words[self._bounds[item_idx] : self._bounds[item_idx + 1]]
        text_start = words.text_starts[words.owners[hits[0]]]
        tiles = [
            (
                item_word,
                length,
                words.starts[positions[start]] - text_start,
                words.ends[positions[start + length - 1]] - text_start,
            )
            for item_word, start, length in sorted(
                greedy_tiles(pattern, passages, self._overlap.min_match)
            )
        ]
        coverage = sum(length for _, length, _, _ in tiles) / len(pattern)
        return {
            "item_id": self._item_ids[item_idx],
            "coverage": coverage,
            "tiles": tiles,
        }

    def _slots(self, seeds: np.ndarray) -> np.ndarray:
        return seeds.view(np.int64) & (len(self._maybe_seed) - 1)


def _isin_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a mask of the ``keys`` that are present in ``sorted_values``."""
    return sorted_values.take(np.searchsorted(sorted_values, keys), mode="clip") == keys


def _find_matching_indices(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of all ``sorted_values`` that appear in ``keys``, which must be distinct."""
    return _concat_ranges(
        np.searchsorted(sorted_values, keys),
        np.searchsorted(sorted_values, keys, side="right"),
    )


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    counts = ends - starts
    return np.arange(counts.sum()) + np.repeat(ends - counts.cumsum(), counts)
