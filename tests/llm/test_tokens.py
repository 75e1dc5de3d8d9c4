"""Tests comparing token encoding and counting with the tokenizers library."""

import json
import os

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    many_examples,
    random_text,
    read_column_by_id,
)
from tickloom.llm import queries
from tickloom.llm.corpus import TOKENIZER_FILE
from tickloom.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from tickloom.llm.tokenizer import Encoder

EDGE_CASE_FRAGMENTS = [
    *"aSé1٣'.!<| \n\x85\x1c ̸́İΣẞÅ=星😀가",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
    | st.text(max_size=12),
    max_size=5,
)


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def counter(encoder):
    return TokenCounter(Encoder(tokenizer_path()), find_single_token_strings(encoder))


@many_examples
@given(edge_case_texts)
def test_ids_and_counts_match_tokenizers_library(counter, plain_ids, texts):
    expected = [plain_ids(text) for text in texts]
    assert [ids.tolist() for ids in counter.encoder.encode(texts)] == expected
    assert counter.count(texts).tolist() == [len(ids) for ids in expected]


def test_encodes_every_bmp_character_next_to_letters_and_symbols(plain_ids):
    characters = [
        chr(code_point)
        for code_point in range(2**16)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = " ".join(f"A{character}{character}=" for character in characters)
    assert Encoder(tokenizer_path()).encode([text])[0].tolist() == plain_ids(text)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_ids_match_library_across_tokenizers_with_low_memory_limit(name):
    encoder = Encoder(tokenizer_path(name), memory_bytes=300)
    for texts in ([random_text(seed, 50), "", "  It's\n"] for seed in range(3)):
        expected = [
            encoder.library.encode(text, add_special_tokens=False).ids + [1]
            for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(texts, end_id=1)] == expected


def test_single_token_strings_exclude_vocab_entries_unreachable_by_merges(
    encoder, tmp_path
):
    config = json.loads(encoder.library.to_str())
    vocab = ["a", "b", "a</w>", "b</w>", "ab</w>", "ba</w>"]
    config["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(vocab)},
        "merges": [["a", "b</w>"]],
    }
    (tmp_path / "tiny.json").write_text(json.dumps(config | {"added_tokens": []}))
    tiny_encoder = Encoder(tmp_path / "tiny.json")
    assert set(find_single_token_strings(tiny_encoder).to_pylist()) == set(
        tiny_encoder.pre_tokenize(["a b ab"])[0].to_pylist()
    )


def test_count_skips_merge_for_known_single_tokens(counter, monkeypatch):
    original_merge = counter.encoder.merge
    merge_calls = []
    monkeypatch.setattr(
        counter.encoder,
        "merge",
        lambda pre_tokens: merge_calls.append(pre_tokens) or original_merge(pre_tokens),
    )
    counter.count(["The house, the bakomitu."])
    assert merge_calls == [counter.encoder.pre_tokenize(["bakomitu"])[0]]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_token_counts_for_edge_case_rows(spark, encoder, plain_ids, rows):
    counts_df = count_tokens(
        documents(spark, rows, "n_tokens", "other"), encoder, limit=4
    ).drop("text")
    sizes = [
        (doc_id, len(plain_ids(text)), len((text or "").encode()))
        for doc_id, text in rows
    ]
    assert_rows(
        counts_df,
        [
            (doc_id, n_tokens, "mine", n_bytes, n_tokens > 4)
            for doc_id, n_tokens, n_bytes in sizes
        ],
    )


def test_token_counts_for_corpus(spark, data_dir, plain_ids):
    texts = read_column_by_id(data_dir, "documents", "text")
    sizes = [
        (doc_id, len(text.encode()), len(plain_ids(text)))
        for doc_id, text in texts.items()
    ]
    assert_rows(
        queries.token_counts(spark, data_dir), [(*row, row[-1] > 2048) for row in sizes]
    )
