"""Test language identification: CNN gradients, byte windowing and held-out accuracy."""

from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    many_examples,
    random_text,
    read_column_by_id,
)
from tickloom.llm import queries
from tickloom.llm.byte_cnn import PADDING, ByteCnn
from tickloom.llm.language_id import LanguageIdentifier, NetworkSettings
from tickloom.sources.tables import create_local_dataframe

# Syllables for a second synthetic language.
OTHER_SYLLABLES = "zhy qwo ÿx hjü fzz".split()


def make_labelled_df(spark, rows):
    return create_local_dataframe(spark, rows, "text string, lang string").coalesce(2)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn(classes=3, widths=(1, 3), filters=4)
    windows = rng.integers(0, 200, (6, 7))
    labels = rng.integers(0, 3, 6)

    def compute_perturbed_loss(param, index, delta):
        param.flat[index] += delta
        loss = -np.log(
            network.probabilities(windows)[np.arange(6), labels].astype(float)
        ).mean()
        param.flat[index] -= delta
        return loss

    for param, gradient in zip(
        network.parameters, network.gradients(windows, labels), strict=True
    ):
        index = np.abs(gradient).argmax()
        numerical_grad = (
            compute_perturbed_loss(param, index, 1e-3)
            - compute_perturbed_loss(param, index, -1e-3)
        ) / 2e-3
        assert numerical_grad == pytest.approx(gradient.flat[index], rel=0.02)


@many_examples
@given(st.lists(st.text(max_size=30), min_size=1, max_size=4))
def test_windows_cover_every_byte_and_overlap_for_widest_filter(texts):
    windows, bounds = NetworkSettings(window=8, widths=(2, 4)).windows(texts)
    for text, start, end in zip(texts, bounds, bounds[1:]):
        reconstructed = np.concatenate([windows[start, :3], *windows[start:end, 3:]])
        assert (
            bytes(reconstructed[reconstructed != PADDING].tolist())
            == f" {text.lower()} ".encode()
        )
        assert np.array_equal(
            windows[start : end - 1, -3:], windows[start + 1 : end, :3]
        )


def test_predicts_from_full_text_and_marks_texts_without_letters_undetermined(spark):
    examples = [(random_text(n, 50), "xa") for n in range(300)] + [
        (random_text(n, 300, OTHER_SYLLABLES), "xb") for n in range(3)
    ]
    examples += [(None, "xc"), ("123", "xd"), ("abc", None)]
    model = LanguageIdentifier.fit(
        make_labelled_df(spark, examples), NetworkSettings(steps=100, max_windows=400)
    )
    assert model.languages == ["xa", "xb"]

    xb_docs = [
        (100, f"{random_text(1, 500)} {random_text(2, 2000, OTHER_SYLLABLES)}"),
        (101, random_text(3, 5, OTHER_SYLLABLES).upper()),
    ]
    rows = collect_dicts(
        model.identify(documents(spark, EDGE_CASE_ROWS + xb_docs, "score", "lang"))
    )
    predictions = {row["doc_id"]: row["lang_pred"] for row in rows}
    assert [predictions[doc_id] for doc_id in (7, 3, 4, -5, 11, 100, 101)] == [
        "und"
    ] * 4 + ["xa", "xb", "xb"]
    assert len(rows) == len(EDGE_CASE_ROWS + xb_docs) and all(
        0 <= row["score"] <= (row["lang_pred"] != "und") for row in rows
    )


def test_predicts_undetermined_without_training_data(spark):
    model = LanguageIdentifier.fit(make_labelled_df(spark, []))
    assert collect_sorted_tuples(model.identify(documents(spark, [(1, "abc")]))) == [
        (1, "abc", "und", 0.0)
    ]
    assert model.identify(documents(spark, [])).count() == 0


def test_held_out_accuracy_exceeds_threshold(spark, data_dir):
    langs = read_column_by_id(data_dir, "documents", "lang")
    rows = collect_sorted_tuples(queries.languages(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (doc_id, crc32(b"%d" % doc_id) % 3 == 1) for doc_id in langs
    ]
    assert (
        np.mean(
            [lang == langs[doc_id] for doc_id, held_out, lang, _ in rows if held_out]
        )
        > 0.98
    )
