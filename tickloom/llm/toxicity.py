"""Toxicity scoring based on fuzzy lexicon matching, with each match weighted by its context."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.llm.sampling import sample_labelled_texts
from tickloom.llm.tasks import make_text_udf, with_fields
from tickloom.llm.toxic_lexicon import Lexicon, deduplicate_examples, learn_lexicon
from tickloom.llm.words import Tokens, tokenize
from tickloom.schemas import DOUBLE, LONG, build_schema
from tickloom.sources.scratch import materialize

# Cue words for reported speech or mentions of a term, and second-person words, in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = """
    said says wrote writes called quote quoted quotes reported word words term slur insult
    sagte schrieb nannte zitat zitiert wort begriff beleidigung
    dit écrit traité cité citation mot terme insulte
    dijo escribió llamó citó palabra término insulto
"""
_SECOND_PERSON_WORDS = (
    "you your yourself dich dir dein deine bist tu toi vous votre tú eres usted ustedes"
)

# Double quotation mark variants. Single quotes are excluded because they are indistinguishable from apostrophes.
_QUOTATION_MARKS = '"“”„«»「」'

# Prior logistic regression weights: intercept, total abuse and abuse density. With these, two plain insults make a
# short text toxic, but a single insult does not make a long text toxic.
_PRIOR_WEIGHTS = np.array([-4.0, 2.0, 3.0])

_EVIDENCE = build_schema(n_words=LONG, abuse=DOUBLE, quoted=DOUBLE)


@dataclass(frozen=True)
class ContextSettings:
    """Settings that adjust a match's weight based on its context.

    The weight is multiplied by ``quoted`` if a quotation opens before the match and closes after it within
    ``quote_window`` words, and by ``reported`` if a reported-speech word occurs within ``window`` words. If neither
    applies and a second-person word occurs within the window, it is multiplied by ``addressed``.
    """

    window: int = 5
    quote_window: int = 30
    quoted: float = 0.1
    reported: float = 0.4
    addressed: float = 1.5
    reporting_words: str = _REPORTED_SPEECH_WORDS
    addressing_words: str = _SECOND_PERSON_WORDS

    def factors(self, words: Tokens, positions: np.ndarray) -> np.ndarray:
        factors = np.where(self._is_quoted(words, positions), self.quoted, 1.0)
        factors[self._is_near(words, positions, self.reporting_words)] *= self.reported
        factors[
            (factors == 1) & self._is_near(words, positions, self.addressing_words)
        ] = self.addressed
        return factors

    def _is_near(
        self, words: Tokens, positions: np.ndarray, cue_words: str
    ) -> np.ndarray:
        cue_positions = np.flatnonzero(
            np.isin(words.hashes, tokenize([cue_words]).hashes)
        )
        start, end = _window_bounds(words, positions, self.window)
        return np.searchsorted(cue_positions, end) > np.searchsorted(
            cue_positions, start
        )

    def _is_quoted(self, words: Tokens, positions: np.ndarray) -> np.ndarray:
        """Return a mask of quoted positions, assuming opening and closing quotes alternate within each text."""
        quote_offsets = np.flatnonzero(
            np.isin(words.characters, list(map(ord, _QUOTATION_MARKS)), kind="sort")
        )
        quote_offsets = np.append(quote_offsets, len(words.characters))
        text_ids = words.owners[positions]
        next_quote = np.searchsorted(quote_offsets, words.starts[positions])
        is_open = (
            next_quote - np.searchsorted(quote_offsets, words.text_starts[text_ids])
        ) % 2 == 1
        is_closed = quote_offsets[next_quote] < words.text_starts[text_ids + 1]
        start, end = _window_bounds(words, positions, self.quote_window)
        words_before = np.searchsorted(words.starts, quote_offsets)
        return (
            is_open
            & is_closed
            & (words_before[next_quote - 1] >= start)
            & (words_before[next_quote] <= end)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model that scores a text from ``abuse``, the sum of its context-weighted lexicon matches."""

    lexicon: Lexicon
    context: ContextSettings = ContextSettings()
    weights: np.ndarray = field(default_factory=_PRIOR_WEIGHTS.copy)

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        known_terms: Sequence[str] = (),
        context: ContextSettings = ContextSettings(),
        max_examples: int = 20_000,
        max_terms: int = 5_000,
    ) -> "ToxicityModel":
        """Fit the lexicon and the logistic weights on at most ``max_examples`` rows of ``labels_df`` (doc_id, label).

        Without labels, the lexicon contains only ``known_terms`` and the weights keep their defaults.
        """
        examples_df = materialize(
            deduplicate_examples(
                sample_labelled_texts(docs_df, labels_df, max_examples)
            )
        )
        model = cls(learn_lexicon(examples_df, max_terms, known_terms), context)
        leave_one_out = make_text_udf(docs_df.sparkSession, model.evidence, _EVIDENCE)(
            "text", "label"
        )
        rows = (
            examples_df.select(
                leave_one_out["n_words"], leave_one_out["abuse"], "label"
            )
            .limit(max_examples)
            .collect()
        )
        n_words, abuse, labels = np.array(sorted(rows), float).reshape(-1, 3).T
        return replace(
            model, weights=_fit_logistic_regression(_features(n_words, abuse), labels)
        )

    def classify(self, docs_df: DataFrame, threshold: float) -> DataFrame:
        """Add ``score``, ``predicted`` (1 if ``score >= threshold``), ``n_words``, ``abuse`` and ``quoted`` columns.

        ``quoted`` is the total original weight of the matches that were down-weighted by context. A null or empty text
        is scored as having no matches. No shuffle is required.

        Texts are never truncated, duplicate rows get identical results, and empty input produces empty output. Output
        columns overwrite input columns of the same name.
        """
        scored_df = with_fields(
            docs_df,
            self.assess,
            build_schema(build_schema(score=DOUBLE), _EVIDENCE),
            slice_bytes=2**19,
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def assess(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        n_words, abuse, quoted = self.evidence(texts)
        return (
            _sigmoid(_features(n_words, abuse) @ self.weights),
            n_words,
            abuse,
            quoted,
        )

    def evidence(
        self, texts: Sequence[str], training_labels: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        words = tokenize(texts).words()
        positions, weights = self.lexicon.hits(words, training_labels)
        factors = self.context.factors(words, positions)
        text_ids = words.owners[positions]
        sums = (
            np.bincount(text_ids, weights * scale, len(texts)).astype(float)
            for scale in (factors, factors < 1)
        )
        return np.diff(words.bounds), *sums


def _window_bounds(
    words: Tokens, positions: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of the window around each position, clipped to its text."""
    text_ids = words.owners[positions]
    return np.maximum(positions - radius, words.bounds[text_ids]), np.minimum(
        positions + radius + 1, words.bounds[text_ids + 1]
    )


def _features(n_words: np.ndarray, abuse: np.ndarray) -> np.ndarray:
    abuse_density = 100 * abuse / (n_words + 50)
    return np.column_stack(
        [np.ones(len(abuse)), np.log1p(abuse), np.log1p(abuse_density)]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, reg_param: float = 0.5, n_iter: int = 3000
) -> np.ndarray:
    """Fit a logistic regression with L2 regularisation towards the prior weights.

    Updates use a fixed upper bound on the Hessian, so no step overshoots.
    """
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + reg_param * np.eye(len(_PRIOR_WEIGHTS))
    )
    weights = _PRIOR_WEIGHTS.copy()
    for _ in range(n_iter):
        errors = _sigmoid(features @ weights) - labels
        weights -= inv_hessian_bound @ (
            errors @ features + reg_param * (weights - _PRIOR_WEIGHTS)
        )
    return weights
