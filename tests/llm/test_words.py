"""Tests for tokenization, hashing, sampling and batching texts for NumPy."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import collect_sorted_tuples
from tests.llm.corpora import documents, make_labels_df, many_examples
from tickloom.llm.sampling import bounded_sample, sample_labelled_texts
from tickloom.llm.tasks import slice_by_size, iter_text_slices
from tickloom.llm.words import KarpRabin, tokenize


def test_tokenize_splits_into_lowercase_words_ideographs_and_symbol_runs():
    tokens = tokenize(["Éa1, b!!", "", "星币 😀"])
    assert tokens.spell(np.arange(len(tokens))) == [
        "éa1",
        ",",
        "b",
        "!!",
        "星",
        "币",
        "😀",
    ]
    assert tokens.bounds.tolist() == [0, 4, 4, 7]
    assert tokens.words().bounds.tolist() == [0, 2, 2, 4]


def test_ngrams_respect_text_boundaries_and_hash_independently_of_position():
    starts, hashes = tokenize(["a b", "c", "x A  B"]).ngrams(2)
    assert starts.tolist() == [0, 3, 4]
    assert hashes[0] == hashes[2] == tokenize(["a b"]).ngrams(2)[1][0] != hashes[1]
    assert len(tokenize(["a"]).ngrams(4)[0]) == len(tokenize([]).ngrams(1)[0]) == 0


@many_examples
@given(st.lists(st.integers(1, 3), max_size=12))
def test_span_hashes_match_iff_contents_match(values):
    spans = [(start, end) for end in range(len(values) + 1) for start in range(end + 1)]
    hashes = (
        KarpRabin(np.array(values, np.uint64)).of_spans(*np.array(spans).T).tolist()
    )
    contents = [tuple(values[start:end]) for start, end in spans]
    assert len(set(hashes)) == len(set(contents)) == len(set(zip(hashes, contents)))


@many_examples
@given(st.lists(st.integers(0, 30), max_size=20))
def test_slices_cover_input_and_exceed_limit_only_by_last_item(sizes):
    batches = [sizes[batch_slice] for batch_slice in slice_by_size(sizes, 10)]
    assert sum(batches, []) == sizes and all(
        batch and sum(batch[:-1]) < 10 for batch in batches
    )


def test_nulls_and_invalid_utf8_decode_to_strings():
    column = pa.array([None, b"a\xffb"]).view(pa.string())
    assert list(iter_text_slices(column)) == [(slice(0, 2), ["", "a�b"])]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_sorted_tuples(
            bounded_sample(spark.range(0, 5000, 1, n_partitions), 100, "id")
        )
        for n_partitions in (1, 3)
    ]
    assert len(samples[0]) == 100 and samples[0] == samples[1]


def test_sample_deduplicates_texts_and_uses_majority_label(spark):
    docs_df = documents(
        spark, [(1, "a"), (2, "a"), (3, "a"), (4, None), (5, "b"), (None, "c")], "label"
    )
    labels_df = make_labels_df(
        spark, [(1, 0), (2, 0), (3, 1), (4, 0), (4, 7), (5, None), (None, 1), (6, 1)]
    )
    assert collect_sorted_tuples(sample_labelled_texts(docs_df, labels_df, 100)) == [
        ("", 1),
        ("a", 0),
    ]
