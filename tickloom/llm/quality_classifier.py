"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013)."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, tanh

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tickloom.llm.sampling import sample_labelled_texts
from tickloom.llm.tasks import broadcast_value, make_text_udf, iter_text_slices
from tickloom.llm.words import tokenize
from tickloom.schemas import DOUBLE

# Every text has the bias feature. All repeated-word bigrams share ``_ECHO``, so it generalises to unseen words.
_BIAS, _ECHO, _RESERVED = range(3)


@dataclass(frozen=True)
class FtrlSettings:
    """Model size and training hyperparameters.

    ``alpha`` and ``beta`` control the per-feature learning rate, and ``l1`` and ``l2`` the regularisation. Training
    uses at most ``max_examples`` labelled documents, with about ``shard_examples`` per task.
    """

    hash_bits: int = 18
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 2
    max_examples: int = 20_000
    shard_examples: int = 2_500

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from the adjusted gradient sums ``z`` and the squared gradient sums ``n``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update ``z`` and ``n`` in place from one training example."""
        old_z, old_n = z[features], n[features]
        weights = self.weights(old_z, old_n)
        gradient = ((1 + tanh(weights @ values / 2)) / 2 - label) * values
        n[features] = new_n = old_n + gradient**2
        z[features] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model with one weight per feature. With no training examples, all weights are 0 and all scores 0.5."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()
    ) -> "QualityClassifier":
        """Train on ``labels`` (``doc_id``, ``label``) using text features only.

        In each epoch, every shard is trained online in its own task from the same initial state, and Spark averages
        the deltas. Sharding and example order come from text hashes, so the model does not depend on the cluster.
        """
        examples = sample_labelled_texts(docs, labels, settings.max_examples)
        num_shards = max(1, ceil(examples.count() / settings.shard_examples))
        sharded = examples.withColumns(
            {"turn": xxhash64("text"), "shard": pmod(xxhash64("text"), lit(num_shards))}
        )
        state = np.zeros((2, 2**settings.hash_bits))
        for _ in range(settings.epochs):
            deltas = _train_on_shards(
                sharded.repartition(num_shards, "shard"), state, settings
            )
            totals = (
                deltas.groupBy("feature")
                .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
                .toArrow()
            )
            state[:, totals["feature"].to_numpy()] += (
                np.stack([totals["z"], totals["n"]]) / num_shards
            )
        return cls(settings.weights(*state))

    def classify(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if ``score >= threshold``, else 0.

        Null, empty or blank texts are scored using only the bias.

        Texts are never truncated, duplicate rows get identical results, and empty input produces empty output. Output
        columns overwrite input columns of the same name.
        """
        score = self._score(docs)
        return docs.withColumns(
            {"score": score, "predicted": (score >= threshold).cast("int")}
        )

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        return docs.filter(self._score(docs) >= threshold)

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        bounds, features, values = hashed_ngrams(
            texts, len(self.weights).bit_length() - 1
        )
        return (
            1
            + np.tanh(np.add.reduceat(self.weights[features] * values, bounds[:-1]) / 2)
        ) / 2

    def _score(self, docs: DataFrame) -> Column:
        return make_text_udf(docs.sparkSession, self.probabilities, DOUBLE)("text")


def hashed_ngrams(
    texts: Sequence[str], hash_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised hashed unigram and bigram counts in CSR format: row bounds, feature indices and values.

    Runs of symbols count as words because they make up much of the low-quality text.
    """
    tokens = tokenize(texts)
    bigram_starts, bigrams = tokens.ngrams(2)
    word_indices = np.flatnonzero(tokens.is_word)
    prev, curr = word_indices[:-1], word_indices[1:]
    repeated_words = curr[
        (tokens.hashes[prev] == tokens.hashes[curr])
        & (tokens.owners[prev] == tokens.owners[curr])
    ]

    hashed = np.maximum(
        (np.concatenate([tokens.hashes, bigrams]) >> (64 - hash_bits)).view(np.int64),
        _RESERVED,
    )
    features = np.concatenate(
        [hashed, np.full(len(repeated_words), _ECHO), np.full(len(texts), _BIAS)]
    )
    rows = np.concatenate(
        [
            tokens.owners,
            tokens.owners[bigram_starts],
            tokens.owners[repeated_words],
            np.arange(len(texts)),
        ]
    )
    flat_indices, counts = np.unique(rows << hash_bits | features, return_counts=True)
    rows = flat_indices >> hash_bits
    features = flat_indices & (2**hash_bits - 1)
    is_ngram = features != _BIAS
    norms = np.sqrt(np.bincount(rows, counts**2 * is_ngram))
    values = np.divide(counts, norms[rows], out=np.ones(len(counts)), where=is_ngram)
    return np.append(np.flatnonzero(~is_ngram), len(features)), features, values


def _train_on_shards(
    examples: DataFrame, state: np.ndarray, settings: FtrlSettings
) -> DataFrame:
    """Run one training pass over each shard and return the ``z`` and ``n`` deltas for each updated ``feature``."""
    broadcast_state = broadcast_value(examples.sparkSession, state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        local_state = broadcast_state.value.copy()
        for rows, texts in iter_text_slices(shard["text"].combine_chunks()):
            bounds, features, values = hashed_ngrams(texts, settings.hash_bits)
            for start, end, label in zip(
                bounds, bounds[1:], shard["label"][rows].to_pylist()
            ):
                settings.update(
                    *local_state, features[start:end], values[start:end], label
                )
        z, n = delta = local_state - broadcast_state.value
        updated = np.flatnonzero(delta.any(axis=0))
        return pa.table({"feature": updated, "z": z[updated], "n": n[updated]})

    return examples.groupBy("shard").applyInArrow(
        train_shard, "feature long, z double, n double"
    )
