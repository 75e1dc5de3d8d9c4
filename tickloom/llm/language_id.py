"""Language identification using a byte-level CNN trained on the labelled documents."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    create_map,
    desc,
    explode_outer,
    greatest,
    lit,
)
from pyspark.sql.types import ArrayType

from tickloom.llm.byte_cnn import PADDING, ByteCnn
from tickloom.llm.sampling import hash_to_uniform
from tickloom.llm.tasks import make_text_udf, with_fields
from tickloom.schemas import BINARY, DOUBLE, STRING, build_schema

UNDETERMINED = "und"


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters.

    Training runs on the driver, using at most ``max_windows`` windows of ``window`` bytes, split evenly across the
    ``max_languages`` most frequent languages. Increase ``filters`` and ``steps`` when there are dozens of languages.
    """

    window: int = 64
    widths: tuple[int, ...] = (2, 3, 4)
    filters: int = 16
    steps: int = 1000
    max_windows: int = 60_000
    max_languages: int = 256

    def windows(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the lowercased texts' byte windows, which overlap by ``max(widths) - 1``, and per-text bounds."""
        overlap = max(self.widths) - 1
        stride = self.window - overlap
        encoded = [f" {text.lower()} ".encode() for text in texts]
        counts = [max(1, -((overlap - len(text)) // stride)) for text in encoded]
        # 0xFF never occurs in UTF-8, so it is a safe padding sentinel.
        padded = [
            text.ljust(count * stride + overlap, b"\xff")
            for text, count in zip(encoded, counts)
        ]
        symbols = np.frombuffer(b"".join(padded), np.uint8).astype("<u2")
        symbols[symbols == 0xFF] = PADDING
        text_indices = np.repeat(np.arange(len(texts)), counts)
        starts = np.arange(len(text_indices)) * stride + text_indices * overlap
        return np.lib.stride_tricks.sliding_window_view(symbols, self.window)[
            starts
        ], np.cumsum([0, *counts])


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language label for each of its classes."""

    languages: list[str]
    network: ByteCnn
    settings: NetworkSettings

    @classmethod
    def fit(
        cls, labelled_docs: DataFrame, settings: NetworkSettings = NetworkSettings()
    ) -> "LanguageIdentifier":
        """Train on the rows with a non-null ``lang`` and at least one letter in ``text``."""
        sample = _sample_training_windows(labelled_docs, settings).toArrow()
        languages, classes = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        network = ByteCnn(len(languages), settings.widths, settings.filters)
        if len(languages):
            windows = np.frombuffer(
                b"".join(sample["window"].to_pylist()), "<u2"
            ).reshape(-1, settings.window)
            network.train(windows, classes, settings.steps)
        return cls(languages.tolist(), network, settings)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its ``score``, the mean probability over the text's windows weighted by byte count.

        Ties are broken alphabetically. Texts that are null or contain no letters get "und" and a score of 0, as do all
        texts if the training set was empty. No shuffle is required.

        Texts are never truncated, duplicate rows get identical results, and empty input produces empty output. Output
        columns overwrite input columns of the same name.
        """
        return with_fields(
            docs, self.predict, build_schema(lang_pred=STRING, score=DOUBLE)
        )

    def predict(self, texts: Sequence[str]) -> tuple[Sequence[str], np.ndarray]:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        windows, bounds = self.settings.windows(texts)
        byte_counts = np.count_nonzero(windows != PADDING, axis=1, keepdims=True)
        scores = np.add.reduceat(
            self.network.probabilities(windows) * byte_counts, bounds[:-1]
        )
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        predictions = np.array([*self.languages, UNDETERMINED], object)[
            np.where(has_letter, scores.argmax(axis=1), -1)
        ]
        return predictions, has_letter * scores.max(axis=1) / scores.sum(axis=1)


def _sample_training_windows(
    labelled_docs: DataFrame, settings: NetworkSettings
) -> DataFrame:
    """Sample windows stratified by language, taking more windows per text for languages with fewer texts."""
    docs = labelled_docs.select("lang", "text").filter(col("lang").isNotNull())
    lang_counts = (
        docs.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(settings.max_languages)
        .collect()
    )
    quota = settings.max_windows / max(1, len(lang_counts))
    windows_per_text = create_map(
        *(lit(value) for lang, count in lang_counts for value in (lang, quota / count))
    )
    windows_per_text = windows_per_text.cast("map<string, double>")[col("lang")]
    sampled = docs.filter(
        (hash_to_uniform("text") < windows_per_text / 2) & col("text").rlike(r"\p{L}")
    )

    windows_udf = make_text_udf(
        labelled_docs.sparkSession,
        partial(_evenly_spaced_windows, settings),
        ArrayType(BINARY),
    )
    text_windows = windows_udf("text", greatest(ceil(windows_per_text), lit(2)))
    windows = sampled.select(
        "lang", explode_outer(text_windows).alias("window")
    ).distinct()
    return windows.orderBy(hash_to_uniform("window", "lang")).limit(
        settings.max_windows
    )


def _evenly_spaced_windows(
    settings: NetworkSettings, texts: Sequence[str], wanted: np.ndarray
) -> list[list[bytes]]:
    windows, bounds = settings.windows(texts)
    counts = np.minimum(wanted, np.diff(bounds))
    return [
        [
            windows[start + (2 * i + 1) * (end - start) // (2 * count)].tobytes()
            for i in range(count)
        ]
        for start, end, count in zip(bounds, bounds[1:], counts)
    ]
