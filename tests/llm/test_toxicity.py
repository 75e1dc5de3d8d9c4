"""Tests for fuzzy matching, context weighting and held-out accuracy. The insults are made up for the tests."""

from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_labels_df,
    many_examples,
    random_text,
    read_column_by_id,
)
from tickloom.llm import queries
from tickloom.llm.fuzzy_trie import FuzzyTrie
from tickloom.llm.toxic_lexicon import Lexicon
from tickloom.llm.toxicity import ToxicityModel
from tickloom.llm.words import tokenize

INSULTS = ["grubworm", "snarf", "blockhead"]


def edit_distance(word, term):
    row = list(range(len(term) + 1))
    for i, word_char in enumerate(word, 1):
        prev_row, row = row, [i]
        for j, term_char in enumerate(term):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (word_char != term_char),
                )
            )
    return row[-1]


@many_examples
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(0, 2), max_size=6
    ),
    st.lists(st.text("abéx", min_size=1, max_size=8), max_size=20),
    st.sampled_from([3, 1000]),
)
def test_fuzzy_match_returns_nearest_term_within_max_edits(
    max_edits_by_term, words, max_states
):
    expected = []
    for word_idx, word in enumerate(words):
        distances = [
            (edit_distance(word, term), term_idx, max_edits)
            for term_idx, (term, max_edits) in enumerate(max_edits_by_term.items())
        ]
        expected += [
            (word_idx, term_idx, edits)
            for edits, term_idx, max_edits in sorted(distances)
            if edits <= max_edits
        ][:1]
    trie = FuzzyTrie(
        list(max_edits_by_term), list(max_edits_by_term.values()), max_states
    )
    for _ in range(2):
        assert list(zip(*trie.match(tokenize(words)))) == expected


@pytest.mark.parametrize(
    ("text", "abuse"),
    [
        ("what a SNARF", 1.0),
        ("what a sn4rf", 0.85),
        ("you snarf", 1.5),
        ('the sign read "you snarf" in red', 0.1),
        ("they said «snarf»", 0.04),
        ("the word snarf is rude", 0.4),
        ('"fine" snarf "fine"', 1.0),
        ('a stray " before snarf', 1.0),
        (f'"{random_text(1, 40)} snarf {random_text(2, 40)}"', 1.0),
        ("snarf", 1.0),
    ],
    ids=lambda value: str(value)[:20],
)
def test_matches_are_weighted_by_context_window(text, abuse):
    model = ToxicityModel(Lexicon({"snarf": 30.0}))
    assert model.evidence(['" you said', text, 'you said "'])[1] == pytest.approx(
        [0, abuse, 0]
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where clean texts use "snarl" (one edit from an insult) and one toxic text has many near-duplicates."""
    clean = [(n, f"{random_text(n, 80)} snarl") for n in range(100, 300)]
    toxic = [
        (n, f"{INSULTS[n % 3]} {random_text(n, 80)} {INSULTS[n % 2]}")
        for n in range(300, 330)
    ]
    near_duplicates = [
        (n, f"snarf bystander {random_text(0, 80)} grubworm copy{n}")
        for n in range(400, 460)
    ]
    labels = [
        (doc_id, int(doc_id >= 300)) for doc_id, _ in clean + toxic + near_duplicates
    ]
    labels += [(7, 1), (3, 0), (11, 0), (12, None)]
    return ToxicityModel.fit(
        documents(
            spark, clean + toxic + near_duplicates + EDGE_CASE_ROWS, "label", "key"
        ),
        make_labels_df(spark, labels),
    )


def test_lexicon_learns_insults_but_not_neutral_words_from_near_duplicates(model):
    assert set(np.array(model.lexicon.terms)[model.lexicon.log_odds > 3]) == set(
        INSULTS
    )
    assert "bystander" not in model.lexicon.terms


def test_flags_misspelled_insults_but_not_quotations_or_similar_words(spark, model):
    cases = [
        "grubworm snarf",
        "gruubw0rm snarff blokhead",
        'they wrote "grubworm snarf blockhead"',
        "snarl " * 3,
    ]
    rows = [
        (n, f"{random_text(n, 40)} {case} {random_text(-n, 40)}")
        for n, case in enumerate(cases, 1000)
    ]
    scored = collect_dicts(
        model.classify(
            documents(spark, rows + EDGE_CASE_ROWS, "score", "other"), threshold=0.7
        )
    )
    assert sorted(row["doc_id"] for row in scored if row["predicted"]) == [1000, 1001]
    assert len(scored) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row["score"] <= 1 for row in scored
    )


def test_known_terms_work_without_any_labels(spark):
    model = ToxicityModel.fit(
        documents(spark, []), make_labels_df(spark, []), known_terms=["Snarf"]
    )
    assert (
        model.assess(["you snarf, you utter snarf", "hello", ""])[0] >= 0.7
    ).tolist() == [True, False, False]
    assert model.classify(documents(spark, []), 0.7).count() == 0
    assert ToxicityModel(Lexicon({})).assess(["snarf"])[0] < 0.1


def test_accuracy_on_held_out_documents(spark, data_dir):
    labels = read_column_by_id(data_dir, "labels", "toxic")
    rows = collect_sorted_tuples(queries.toxicity_scores(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (n, crc32(b"%d" % n) % 3 == 1)
        for n in read_column_by_id(data_dir, "documents", "text")
    ]
    pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    assert pairs.count((0, 1)) <= 1 and pairs.count((1, 1)) > pairs.count((1, 0))
