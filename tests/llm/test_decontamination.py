"""Test greedy string tiling against a reference implementation, and detection of injected benchmark passages."""

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    many_examples,
    random_text,
    read_column_by_id,
)
from tickloom.llm import queries
from tickloom.llm.decontamination import (
    OverlapSettings,
    SeedIndex,
    drop_contaminated,
    find_contamination,
)
from tickloom.llm.tiling import greedy_tiles
from tickloom.llm.words import tokenize
from tickloom.sources.tables import create_local_dataframe

# Synthetic benchmark data.
PARTS = [
    "which of these rivers is longest",
    "when measured from its highest spring",
    "to where it meets the sea",
]
ITEM = " ".join(PARTS)
BENCHMARK = [
    (1, ITEM),
    (1, ITEM),
    (2, "name the seventh moon of the planet"),
    (3, "ba"),
    (4, None),
    (None, ""),
]

CONTAMINATED_DOCS = [
    (100, f"{random_text(1, 40)} {ITEM} {random_text(2, 40)}"),
    (
        101,
        f"{PARTS[2].upper()}! {random_text(3, 9)}, {PARTS[0].replace(' ', ', ')}; ko {PARTS[1]}",
    ),
    (102, f"{PARTS[0]} {random_text(4, 9)} {PARTS[2]}. Name the seventh moon."),
]
CLEAN_DOCS = [(103, f"{PARTS[0]} ko " * 5), (104, " ".join(sorted(ITEM.split())))]


def reference_tiles(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(p, t):
        return next(
            n
            for n, (a, b) in enumerate(zip(pattern[p:] + ["end"], text[t:] + ["stop"]))
            if a != b
        )

    while pattern and text:
        neg_length, p, t = min(
            (-match_length(p, t), p, t)
            for p in range(len(pattern))
            for t in range(len(text))
        )
        if -neg_length < min_match:
            break
        tiles.append((p, t, -neg_length))
        pattern[p : p - neg_length], text[t : t - neg_length] = [
            "marked"
        ] * -neg_length, ["taken"] * -neg_length
    return tiles


def benchmark(spark, rows=BENCHMARK):
    return create_local_dataframe(spark, rows, "item_id long, text string").coalesce(1)


letters = st.lists(st.sampled_from("abc"), max_size=18)


@many_examples
@given(letters, letters, st.integers(1, 3))
def test_greedy_tiles_match_reference_implementation(pattern, text, min_match):
    encoded = [
        np.array([ord(letter) for letter in sequence], np.uint64)
        for sequence in (pattern, text)
    ]
    assert greedy_tiles(*encoded, min_match) == reference_tiles(
        pattern, text, min_match
    )


@many_examples
@given(
    st.lists(letters, max_size=4),
    st.lists(letters, max_size=3),
    st.sampled_from([0.3, 0.5, 1.0]),
)
def test_seed_index_matches_all_pairs_tiling(items, texts, min_coverage):
    index = SeedIndex(
        list(range(len(items))),
        [tokenize([" ".join(item)]) for item in items],
        OverlapSettings(2, min_coverage),
    )
    for text, matches in zip(
        texts, index.matches([" ".join(text) for text in texts]), strict=True
    ):
        coverages = [
            sum(tile[2] for tile in reference_tiles(item, text, 2)) / max(1, len(item))
            for item in items
        ]
        expected = {
            item_id: coverage
            for item_id, coverage in enumerate(coverages)
            if coverage >= min_coverage
        }
        assert {match["item_id"]: match["coverage"] for match in matches} == expected


def test_common_ngrams_do_not_fan_out_candidates_but_count_toward_coverage():
    boilerplate = "which of the following statements is true"
    items = [
        f"{boilerplate} {' '.join(f'w{item_id}x{position}' for position in range(13))}"
        for item_id in range(300)
    ]
    index = SeedIndex(
        list(range(301)),
        [tokenize(items), tokenize([f"{boilerplate} here"])],
        OverlapSettings(),
    )
    assert index.suspects(tokenize([boilerplate]).ngrams(4)[1]).tolist() == [300]
    (matches,) = index.matches([f"w7x3 w7x4 w7x5 w7x6, and {boilerplate}?"])
    assert [(match["item_id"], match["coverage"]) for match in matches] == [
        (7, 11 / 20),
        (300, 7 / 8),
    ]


def test_long_run_of_repeated_word_yields_single_tile():
    ((match,),) = SeedIndex([1], [tokenize(["ha " * 2000])], OverlapSettings()).matches(
        ["ha " * 100_000]
    )
    assert match["tiles"] == [(0, 2000, 0, 5999)]


@pytest.mark.parametrize(
    "block_bytes", [2**24, 130], ids=["one block", "several blocks"]
)
def test_detects_verbatim_reordered_and_partial_copies(spark, block_bytes):
    docs = documents(
        spark,
        EDGE_CASE_ROWS + CONTAMINATED_DOCS + CLEAN_DOCS,
        "found",
        "digest",
        "matches",
    )
    rows = collect_dicts(
        find_contamination(
            docs, benchmark(spark), OverlapSettings(block_bytes=block_bytes)
        )
    )
    assert len(rows) == docs.count() and {
        (row["found"], row["digest"]) for row in rows
    } == {("mine", "mine")}
    doc_matches = {row["doc_id"]: row["matches"] for row in rows if row["contaminated"]}
    coverages = {
        doc_id: [(match["item_id"], match["coverage"]) for match in doc_matches[doc_id]]
        for doc_id in doc_matches
    }
    assert coverages == {
        100: [(1, 1.0)],
        101: [(1, 1.0)],
        102: [(1, 2 / 3), (2, 4 / 7)],
    }
    passages = [
        CONTAMINATED_DOCS[1][1][tile["start"] : tile["end"]]
        for tile in doc_matches[101][0]["tiles"]
    ]
    assert [passage.lower().replace(",", "") for passage in passages] == PARTS


def test_drops_only_contaminated_rows(spark):
    assert_rows(
        drop_contaminated(
            documents(spark, EDGE_CASE_ROWS + CONTAMINATED_DOCS), benchmark(spark)
        ),
        EDGE_CASE_ROWS,
    )
    assert_rows(
        drop_contaminated(documents(spark, CONTAMINATED_DOCS), benchmark(spark, [])),
        CONTAMINATED_DOCS,
    )
    assert_rows(drop_contaminated(documents(spark, []), benchmark(spark)), [])


def test_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(text)
        for text in read_column_by_id(data_dir, "benchmark", "text").values()
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_column_by_id(data_dir, "documents", "text").items()
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert collect_sorted_tuples(
        queries.benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
    ) == sorted(expected)
    assert any(contaminated for _, contaminated in expected)
