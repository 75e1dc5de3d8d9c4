"""Tests comparing wavelet matrices with NumPy arrays, and round-trip tests for token shards."""

from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest

from tests.compare import assert_rows, data_files, sort_rows, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_column_by_id
from tickloom.llm import queries
from tickloom.llm.token_shards import Shard, TokenShards
from tickloom.llm.wavelet import WaveletMatrix


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 70_000])
@pytest.mark.parametrize("tokens", [1, 2, 256, 257, 100_000])
def test_access_rank_and_select_match_numpy(size, tokens):
    ids = np.random.default_rng(size).integers(3, 3 + tokens, size).astype(np.uint32)
    original = WaveletMatrix.of(ids)
    matrix = WaveletMatrix.from_buffers(
        size,
        *(
            array.tobytes()
            for array in (original.alphabet, original.planes, original.ranks)
        ),
    )
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(0, size, 7)), ids[::7])
    for token in [0, *ids[:1].tolist(), *ids[-1:].tolist()]:
        assert np.array_equal(matrix.select(token), np.flatnonzero(ids == token))
        assert all(
            matrix.rank(token, end) == (ids[:end] == token).sum()
            for end in (0, size // 2, size)
        )


@pytest.fixture(scope="module")
def shards(spark, encoder, tmp_path_factory):
    """Write the edge case rows as multiple runs of multiple shards."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    shards = TokenShards(session, str(tmp_path_factory.mktemp("tokens") / "shards"))
    return shards.write(
        documents(session, EDGE_CASE_ROWS, "tie", "run"),
        encoder,
        end_id=1,
        shard_tokens=50,
    )


@pytest.fixture(scope="module")
def stream(shards):
    """Return each document's start offset, id and token ids, in stream order."""
    rows = collect_sorted_tuples(shards.documents(), "start", "doc_id", "ids")
    return [
        (start, doc_id, np.frombuffer(ids, "<u4").tolist())
        for start, doc_id, ids in rows
    ]


def test_edge_case_rows_round_trip_in_order(stream, plain_ids):
    starts, doc_ids, ids = zip(*stream)
    expected = sort_rows(
        (doc_id, plain_ids(text) + [1]) for doc_id, text in EDGE_CASE_ROWS
    )
    assert sort_rows(zip(doc_ids, ids)) == expected
    assert list(doc_ids) == [doc_id for doc_id, _ in expected]
    assert list(starts) == list(accumulate(map(len, ids[:-1]), initial=0))


def test_shards_support_token_search_counts_and_document_lookup(
    shards, stream, plain_ids
):
    (token,) = plain_ids("ba")
    occurrences = [
        (start + offset, doc_id, offset)
        for start, doc_id, ids in stream
        for offset, token_id in enumerate(ids)
        if token_id == token
    ]
    assert_rows(shards.occurrences(token), occurrences)
    assert_rows(
        shards.counts([token, 49_000]), [(token, len(occurrences)), (49_000, 0)]
    )
    assert_rows(
        shards.document(13),
        [(13, start, ids) for start, doc_id, ids in stream if doc_id == 13],
    )


def test_shard_files_are_self_contained(shards, stream):
    loaded_shards = [Shard.open(file) for file in sorted(data_files(shards.path))]
    assert len(loaded_shards) > 3
    assert np.concatenate(
        [shard.tokens.decode() for shard in loaded_shards]
    ).tolist() == sum((ids for *_, ids in stream), [])


def test_empty_corpus_has_no_documents(spark, encoder, tmp_path):
    assert (
        TokenShards(spark, f"{tmp_path}/shards")
        .write(documents(spark, []), encoder, 1)
        .documents()
        .count()
        == 0
    )


def test_corpus_round_trips(spark, data_dir, plain_ids):
    texts = sorted(read_column_by_id(data_dir, "documents", "text").items())
    encoded_docs = [np.array(plain_ids(text) + [1], "<u4") for _, text in texts]
    starts = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (doc_id, start, len(ids), crc32(ids))
        for (doc_id, _), start, ids in zip(texts, starts, encoded_docs)
    ]
    assert_rows(queries.token_shards(spark, data_dir), expected)
