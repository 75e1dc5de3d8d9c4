"""Tests for the quality classifier and the quality rules. The low-quality texts are synthetic."""

import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.compare import assert_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_labels_df,
    random_text,
    read_column_by_id,
)
from tickloom.llm import queries
from tickloom.llm.quality_classifier import (
    FtrlSettings,
    QualityClassifier,
    hashed_ngrams,
)
from tickloom.llm.quality_rules import (
    RuleSettings,
    apply_rules,
    flag_trusted,
    keep_by_rules,
)
from tickloom.sources.scratch import materialize

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def low_quality_text(seed):
    return random_text(seed, 80).replace(" ", " | ")


HIGH_QUALITY_DOCS = [(n, random_text(n, 100)) for n in range(100, 400)]
LOW_QUALITY_DOCS = [(n, low_quality_text(n)) for n in range(400, 460)]


def test_ftrl_update_matches_per_coordinate_formula():
    settings = FtrlSettings(alpha=0.5, beta=1.0, l1=0.1, l2=0.2)
    rng = np.random.default_rng(0)
    state = np.zeros((2, 4))
    z = [0.0] * 4
    n = [0.0] * 4
    for label in rng.integers(0, 2, 30):
        features, values = rng.permutation(4)[:3], rng.random(3)
        settings.update(*state, features, values, label)
        raw_weights = [
            (math.copysign(0.1, z[i]) - z[i]) / ((1 + n[i] ** 0.5) / 0.5 + 0.2)
            for i in features
        ]
        weights = [
            raw_weight * (abs(z[i]) > 0.1)
            for i, raw_weight in zip(features, raw_weights)
        ]
        error = 1 / (1 + math.exp(-np.dot(weights, values))) - label
        for i, weight, gradient in zip(features, weights, error * values):
            z[i] += (
                gradient - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) / 0.5 * weight
            )
            n[i] += gradient**2
    assert state == pytest.approx(np.array([z, n]))


def test_features_are_bias_and_l2_normalized_ngram_counts():
    bounds, _, values = hashed_ngrams(["", "a b A", "a"], hash_bits=18)
    assert bounds.tolist() == [0, 1, 6, 8]
    assert sorted(values[1:6] ** 2) == pytest.approx([1 / 7, 1 / 7, 1 / 7, 4 / 7, 1])


def test_classifier_trains_on_bounded_sharded_sample(spark):
    labels_df = make_labels_df(
        spark,
        [
            (doc_id, int(doc_id < 400))
            for doc_id, _ in HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS
        ]
        + [(7, 1), (11, 1), (None, 0)],
    )
    docs_df = documents(
        spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_ROWS, "label"
    )
    settings = FtrlSettings(max_examples=200, shard_examples=100)
    model = QualityClassifier.fit(docs_df, labels_df, settings)
    assert model.weights == pytest.approx(
        QualityClassifier.fit(docs_df.repartition(3), labels_df, settings).weights
    )

    test_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1000, low_quality_text(1000)),
            (1001, f"{random_text(1, 50)} {low_quality_text(2) * 9}"),
        ],
        "score",
    )
    scored = collect_dicts(model.classify(test_df, threshold=0.3))
    assert all(0 <= row["score"] <= 1 for row in scored)
    assert {row["doc_id"] for row in scored if not row["predicted"]} == {1000, 1001}
    assert_rows(
        model.keep(test_df, threshold=0.3), [(*row, "mine") for row in EDGE_CASE_ROWS]
    )


def test_empty_training_set_gives_probability_one_half(spark):
    model = QualityClassifier.fit(documents(spark, []), make_labels_df(spark, []))
    assert model.probabilities(["", "text"]).tolist() == [0.5, 0.5]
    assert model.classify(documents(spark, []), 0.3).count() == 0


def test_accuracy_on_held_out_documents(spark, data_dir):
    labels = read_column_by_id(data_dir, "labels", "quality")
    rows = collect_sorted_tuples(queries.quality_scores(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (n, crc32(b"%d" % n) % 5 == 0)
        for n in read_column_by_id(data_dir, "documents", "text")
    ]
    assert (
        np.mean(
            [
                predicted == labels[doc_id]
                for doc_id, held_out, _, predicted in rows
                if held_out and doc_id in labels
            ]
        )
        > 0.97
    )


def reference_metrics(doc_id, text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    metrics = (
        len(words),
        len("".join(words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *metrics,
        n_repeat_words,
        len(words) < 50 or 2 * n_repeat_words > len(words),
    )


def reference_log_ratios(rows, trusted_ids):
    def hash_to_buckets(text):
        hashes = [
            xxh64_intdigest(word.encode(), 42)
            for word in re.findall(WORD_PATTERN, text or "")
        ]
        return [
            value % 2**64 >> 49
            for value in hashes + [a << 1 ^ b for a, b in zip(hashes, hashes[1:])]
        ]

    raw_counts = Counter(bucket for _, text in rows for bucket in hash_to_buckets(text))
    trusted_counts = Counter(
        bucket
        for doc_id, text in rows
        if doc_id in trusted_ids
        for bucket in hash_to_buckets(text)
    )
    raw_total = raw_counts.total()
    trusted_total = trusted_counts.total()
    target_probs = {
        bucket: (trusted_counts[bucket] + 2**15 * raw_counts[bucket] / raw_total)
        / (trusted_total + 2**15)
        for bucket in raw_counts
    }
    log_ratios = {
        bucket: math.log(target_probs[bucket] / (raw_counts[bucket] / raw_total))
        for bucket in raw_counts
    }
    return {
        text: np.mean([log_ratios[bucket] for bucket in hash_to_buckets(text)] or [0])
        for _, text in rows
    }


@pytest.mark.parametrize(
    "max_broadcast_ids", [1000, 20, 0], ids=["broadcast", "filtered", "shuffled"]
)
def test_metrics_and_log_ratios_match_reference(spark, max_broadcast_ids):
    phrase = " ".join(map(str, range(13)))
    filler = " ".join(map(str, range(100, 126)))
    boundary_rows = [
        (20, "a b\n \n \na b\na b\r\n\na b <#>"),
        (21, "a a a a"),
        (22, f"{phrase} {filler} {phrase}"),
        (23, phrase * 9),
    ]
    rows = HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_ROWS + boundary_rows
    trusted_ids = [11, *range(100, 300)]
    docs_df = documents(spark, rows, "words", "verdict", "kept", "is_trusted", "pos")
    trusted_df = make_labels_df(
        spark, [(doc_id, 1) for doc_id in [*trusted_ids, 100, None]]
    )
    result_df = materialize(
        apply_rules(
            docs_df, trusted_df, RuleSettings(max_broadcast_ids=max_broadcast_ids)
        )
    )

    assert_rows(
        result_df.select(*METRIC_COLUMNS, "words", "verdict"),
        [(*reference_metrics(*row), "mine", "mine") for row in rows],
    )
    assert dict(collect_sorted_tuples(result_df, "text", "log_ratio")) == pytest.approx(
        reference_log_ratios(rows, trusted_ids), abs=1e-5
    )
    kept_ids = {
        doc_id for (doc_id,) in collect_sorted_tuples(result_df.where("kept"), "doc_id")
    }
    assert kept_ids >= {doc_id for doc_id, _ in HIGH_QUALITY_DOCS} and not kept_ids & {
        7,
        3,
        20,
        23,
        *(doc_id for doc_id, _ in LOW_QUALITY_DOCS),
    }


@pytest.mark.parametrize("blocks", [1, 8, 150])
def test_flag_trusted_is_exact_at_any_bloom_filter_saturation(spark, blocks):
    rows = [(n, str(n)) for n in range(-1000, 1000)] + [
        (None, "no id"),
        (10, None),
    ] * 500
    trusted_ids = range(-1000, 1000, 10)
    flagged_df = flag_trusted(
        documents(spark, rows, "block", "bits"),
        make_labels_df(spark, [(n, 1) for n in trusted_ids]),
        blocks,
    )
    assert_rows(
        flagged_df, [(n, text, 1 if n in trusted_ids else None) for n, text in rows]
    )


@pytest.mark.parametrize(
    "trusted", [range(100, 200), []], ids=["some trusted", "none trusted"]
)
def test_rules_drop_only_short_documents_from_clean_corpus(spark, trusted):
    trusted_df = make_labels_df(spark, [(doc_id, 1) for doc_id in trusted])
    assert_rows(
        keep_by_rules(
            documents(spark, [*HIGH_QUALITY_DOCS, (1, random_text(1, 49))]), trusted_df
        ),
        HIGH_QUALITY_DOCS,
    )
    assert keep_by_rules(documents(spark, []), trusted_df).count() == 0


def test_rules_keep_high_quality_documents_without_python_udfs_or_shuffles(
    spark, data_dir, capsys
):
    result_df = queries.quality_rules(spark, data_dir)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    result_df = materialize(result_df)
    labels = read_column_by_id(data_dir, "labels", "quality")
    texts = read_column_by_id(data_dir, "documents", "text")
    assert_rows(
        result_df.select(METRIC_COLUMNS),
        [reference_metrics(*row) for row in texts.items()],
    )
    base_passed_rows = collect_sorted_tuples(
        result_df.where("NOT base_failed"), "doc_id", "kept"
    )
    confusion_matrix = Counter(
        (labels.get(doc_id), kept) for doc_id, kept in base_passed_rows
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )
