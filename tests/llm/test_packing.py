"""Test packing plans against a reference best-fit implementation, and packed chunks against their source documents."""

from collections import Counter, defaultdict
from math import ceil
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import collect_dicts, sort_rows, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    many_examples,
    read_column_by_id,
)
from tickloom.llm import queries
from tickloom.llm.packing import assemble_sequences, tokenize_into_chunks, pack
from tickloom.llm.packing_plan import (
    best_fit_decreasing,
    enumerate_patterns,
    fit_repeats,
    plan_packing,
)
from tickloom.sources.scratch import materialize


def count_sequences(plan):
    return sum(repeats for _, repeats in plan)


def reference_best_fit(lengths, capacity):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free for free in free_capacities if free >= length), default=capacity
        )
        if best_fit < capacity:
            free_capacities.remove(best_fit)
        free_capacities.append(best_fit - length)
    return sorted(free_capacities)


def reference_chunks(rows, encode, capacity):
    for doc_id, text in rows:
        token_ids = np.array(encode(text) + [1], "<u4")
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            yield doc_id, chunk_index, start, token_ids[start : start + capacity]


def assert_contiguous_sequences(chunks, capacity):
    """Assert that offsets are contiguous and within capacity, and return each sequence's chunks in offset order."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sum(
            previous["length"] for previous in sequences[chunk["sequence_id"]]
        )
        assert chunk["offset"] + chunk["length"] <= capacity
        sequences[chunk["sequence_id"]].append(chunk)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@many_examples
@given(st.lists(st.integers(1, 16), max_size=60))
def test_plan_assigns_each_chunk_once_within_capacity(lengths):
    histogram = np.bincount(np.array(lengths, int), minlength=17)
    plan = sum(plan_packing(histogram), [])
    assert Counter(
        length for pattern, repeats in plan for length in pattern * repeats
    ) == Counter(lengths)
    assert all(sum(pattern) <= 16 and repeats > 0 for pattern, repeats in plan)
    free_capacities = [
        16 - sum(pattern)
        for pattern, repeats in best_fit_decreasing(histogram)
        for _ in range(repeats)
    ]
    assert sorted(free_capacities) == reference_best_fit(lengths, 16)


def test_fit_repeats_satisfies_nnls_optimality_conditions():
    histogram = np.array([0, 3, 40, 7, 20, 90, 5, 60, 11])
    patterns = enumerate_patterns(histogram, max_depth=4)
    repeats = fit_repeats(patterns, histogram, steps=5000)
    matrix = np.array([np.bincount(pattern, minlength=9)[1:] for pattern in patterns]).T
    gradient = matrix.T @ (matrix @ repeats / histogram[1:] - 1)
    assert (patterns.sum(axis=1) == 8).all()
    assert (
        repeats.min() >= 0 and gradient.min() > -1e-3 and abs(gradient @ repeats) < 1e-2
    )


def test_fitted_patterns_pack_billions_of_chunks_with_small_residual():
    histogram = (1e8 * np.exp(-np.arange(257) / 60)).astype(np.int64) * (
        np.arange(257) > 0
    )
    fitted, residual = plan_packing(histogram)
    assert (
        count_sequences(fitted + residual) < 1.001 * (histogram @ np.arange(257)) / 256
    )
    assert count_sequences(residual) < 0.05 * count_sequences(fitted)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_packs_and_assembles_edge_case_rows(spark, encoder, plain_ids, rows):
    chunks_df = tokenize_into_chunks(
        documents(spark, rows, "length"), encoder, end_id=1, capacity=200
    )
    packed_df = materialize(
        pack(
            chunks_df.selectExpr(
                "*", "'mine' AS rank", "'mine' AS lane", "'mine' AS offset"
            ),
            200,
        )
    )
    expected = [
        (*chunk_key, ids.tobytes(), "mine", "mine")
        for *chunk_key, ids in reference_chunks(rows, plain_ids, 200)
    ]
    assert collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "ids", "rank", "lane"
    ) == sort_rows(expected)
    sequences = assert_contiguous_sequences(collect_dicts(packed_df), 200)
    expected_sequences = sorted(
        (seq_id, b"".join(chunk["ids"] for chunk in chunks))
        for seq_id, chunks in sequences.items()
    )
    assert (
        collect_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
        == expected_sequences
    )


def test_pack_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack(
            spark.sql(
                "SELECT 1L AS doc_id, 0 AS piece, explode(array(NULL, 0, 8, 9)) AS length"
            ),
            capacity=8,
        )


def test_corpus_packs_within_one_sequence_of_lower_bound(spark, data_dir, plain_ids):
    chunks = collect_dicts(queries.packed_pieces(spark, data_dir))
    expected = reference_chunks(
        sorted(read_column_by_id(data_dir, "documents", "text").items()),
        plain_ids,
        4096,
    )
    actual = sorted(tuple(chunk.values())[:5] for chunk in chunks)
    assert actual == [
        (*chunk_key, len(ids), crc32(ids)) for *chunk_key, ids in expected
    ]
    assert (
        len(assert_contiguous_sequences(chunks, 4096))
        <= ceil(sum(chunk["length"] for chunk in chunks) / 4096) + 1
    )
