"""Tests that the training sample reaches but never exceeds its size limit when ids are skewed."""

from tests.compare import assert_rows, collect_sorted_tuples
from tests.llm.corpora import documents, make_labels_df, random_text
from tickloom.llm.sampling import sample_labelled_texts


def test_skewed_label_ids_do_not_change_sample(spark):
    docs_df = documents(spark, [(n, str(n)) for n in range(200)])
    labels = [(n, n % 2) for n in range(200)]
    sample = collect_sorted_tuples(
        sample_labelled_texts(docs_df, make_labels_df(spark, labels), 100)
    )
    assert len(sample) == 100
    assert_rows(
        sample_labelled_texts(
            docs_df,
            make_labels_df(spark, labels + [labels[int(sample[0][0])]] * 100),
            100,
        ),
        sample,
    )


def test_sample_respects_limit_with_duplicate_ids(spark):
    docs_df = documents(spark, [(1, random_text(n, 9)) for n in range(500)])
    assert (
        sample_labelled_texts(
            docs_df, make_labels_df(spark, [(1, 1)] * 50), 100
        ).count()
        == 100
    )


def test_majority_vote_counts_every_label(spark):
    docs_df = documents(
        spark,
        [(1, "outvoted"), (2, "outvoted"), (3, "tied"), (4, None), (None, "no id")],
    )
    labels = [(1, 1), (2, 0), (2, 0), (3, 0), (3, 5), (4, 0), (4, None), (None, 1)]
    assert_rows(
        sample_labelled_texts(docs_df, make_labels_df(spark, labels), 100),
        [("outvoted", 0), ("tied", 1), ("", 0)],
    )
