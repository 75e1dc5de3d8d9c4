"""Deterministic, size-bounded sampling of training data for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tickloom.functions.expressions import ColumnOrName
from tickloom.llm.tasks import materialize_and_count
from tickloom.sources.scratch import materialize


def hash_to_uniform(*keys: ColumnOrName) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53


def bounded_sample(df: DataFrame, max_rows: int, *keys: ColumnOrName) -> DataFrame:
    """Sample at most ``max_rows`` rows by key hash, pre-filtering so that only slightly more are shuffled."""
    total_rows = df.count()
    if total_rows <= max_rows:
        return df
    oversample_fraction = (max_rows + 6 * max_rows**0.5) / total_rows
    return (
        df.filter(hash_to_uniform(*keys) < oversample_fraction)
        .orderBy(hash_to_uniform(*keys))
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return a materialized sample of at most ``max_rows`` distinct texts, as ``text`` and a ``label`` of 0 or 1.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored, and a label above 0 counts as 1.
    Conflicting labels for a text are resolved by majority vote, with ties going to 1. Ids are sampled first to bound
    the broadcast, so texts outside the sample are never shuffled. Duplicate labels are aggregated before sampling, so a
    heavily labelled id neither dominates the sample nor fans out the join. If shared ids yield too many texts, the
    texts are sampled as well.
    """
    valid_labels = labels.select(
        "doc_id", (col("label") > 0).cast("int").alias("label")
    ).dropna()
    sampled_labels = broadcast(
        bounded_sample(
            valid_labels.groupBy("doc_id", "label").count(), max_rows, "doc_id", "label"
        )
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        sampled_labels, "doc_id"
    )
    majority_vote = 2 * F.sum(col("label") * col("count")) >= F.sum("count")
    sample, sample_size = materialize_and_count(
        texts.groupBy("text").agg(majority_vote.cast("int").alias("label"))
    )
    return (
        sample
        if sample_size <= max_rows
        else materialize(bounded_sample(sample, max_rows, "text"))
    )
