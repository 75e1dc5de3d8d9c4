"""A weighted lexicon of abusive terms, learned from labelled texts in any language."""

from collections.abc import Mapping, Sequence
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode_outer, xxhash64
from pyspark.sql.types import ArrayType

from tickloom.llm.fuzzy_trie import FuzzyTrie
from tickloom.llm.tasks import to_list_array, make_text_udf, with_fields
from tickloom.llm.words import Tokens, splitmix64_mix, tokenize
from tickloom.schemas import INT, LONG, STRING, build_schema
from tickloom.sources.scratch import materialize

# Priors: about one word in 500 is abusive, and 95% of texts containing such a word are labelled toxic.
_PRIOR_LOG_ODDS = log(1 / 500)
_TOXIC_GIVEN_TERM = 0.95
_MIN_LOG_ODDS = -1.0
_CERTAIN_LOG_ODDS = 30.0

# Match weights for edit distances 0, 1 and 2.
_EDIT_DISTANCE_WEIGHTS = np.array([1.0, 0.85, 0.7])

_MAX_ORDINARY_WORDS = 200_000
_SKETCH_SIZE = 15


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance. Short terms are too similar to benign words for fuzzy matching."""
    return 0 if len(term) < 4 else 1 if len(term) < 8 else 2


class Lexicon:
    """Terms with the log odds that each is abusive.

    ``label_steps`` holds the log-odds contribution of one clean and one toxic text to each of their words. ``trust``
    holds match weights by term and edit distance. ``ordinary`` is an allowlist with the hashes of benign words that
    resemble misspelled terms.
    """

    def __init__(
        self, log_odds: Mapping[str, float], label_steps: Sequence[float] = (0.0, 0.0)
    ):
        self.terms = sorted(log_odds, key=lambda term: (-log_odds[term], term))
        self.log_odds = np.array([log_odds[term] for term in self.terms])
        self.label_steps = np.array(label_steps)
        self.trust = np.tile(_EDIT_DISTANCE_WEIGHTS, (len(self.terms), 1))
        self.ordinary = np.array([], np.uint64)
        self._trie = FuzzyTrie(self.terms, [allowed_edits(term) for term in self.terms])

    def hits(
        self, words: Tokens, training_labels: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of words that match a term, and their weights from 0 to 1.

        For texts from the training set, pass ``training_labels`` to get leave-one-out weights.
        """
        positions, term_ids, edits = self._trie.match(words)
        log_odds = self.log_odds[term_ids]
        if training_labels is not None:
            log_odds = (
                log_odds
                - (edits == 0)
                * self.label_steps[training_labels[words.owners[positions]]]
            )
        weights = (
            (1 + np.tanh(log_odds / 2))
            / 2
            * (log_odds >= _MIN_LOG_ODDS)
            * self.trust[term_ids, edits]
        )
        hashes = words.hashes[positions]
        not_exempt = np.searchsorted(self.ordinary, hashes) == np.searchsorted(
            self.ordinary, hashes, side="right"
        )
        return positions[not_exempt], weights[not_exempt]

    def nearest_terms(self, query_words: Sequence[str]) -> np.ndarray:
        """Return each word's nearest term index and edit distance, or -1 for both if no term matches."""
        words = tokenize(query_words)
        matches = np.full((2, len(query_words)), -1)
        positions, term_ids, edits = self._trie.match(words)
        matches[:, words.owners[positions]] = term_ids, edits
        return matches


def learn_lexicon(
    examples_df: DataFrame, max_terms: int, known_terms: Sequence[str] = ()
) -> Lexicon:
    """Build a lexicon of the words in ``known_terms`` plus up to ``max_terms`` learned from ``text`` and ``label``.

    Each text containing a word contributes a log-likelihood ratio between two hypotheses: the word makes a text
    toxic, or it occurs in toxic texts at the base rate for all words.
    """
    words_col = make_text_udf(
        examples_df.sparkSession, _distinct_words, ArrayType(STRING)
    )("text")
    words_df = examples_df.select(
        explode_outer(words_col).alias("text"), "label"
    ).filter(col("text").isNotNull())
    count_exprs = F.sum(1 - col("label")).alias("clean"), F.sum("label").alias("toxic")
    vocab_df = materialize(words_df.groupBy("text").agg(*count_exprs))

    n_clean, n_toxic = vocab_df.agg(F.sum("clean"), F.sum("toxic")).fillna(0).first()
    base_rate = (n_toxic + 1) / (n_clean + n_toxic + 2)
    log_ratios = log((1 - _TOXIC_GIVEN_TERM) / (1 - base_rate)), log(
        _TOXIC_GIVEN_TERM / base_rate
    )
    log_odds = (
        _PRIOR_LOG_ODDS + col("clean") * log_ratios[0] + col("toxic") * log_ratios[1]
    )
    candidates_df = vocab_df.filter(
        (log_odds >= _MIN_LOG_ODDS) & (col("toxic") > col("clean"))
    )
    learned = dict(
        candidates_df.orderBy(log_odds.desc(), "text")
        .limit(max_terms)
        .select("text", log_odds)
        .collect()
    )
    known = dict.fromkeys(
        _distinct_words(known_terms).values.to_pylist(), _CERTAIN_LOG_ODDS
    )
    lexicon = Lexicon(learned | known, log_ratios)
    _learn_fuzzy_exemptions(lexicon, vocab_df)
    return lexicon


def deduplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Reduce each cluster of near-duplicates to about one text using MinHash.

    Otherwise, every word in a frequently copied insult would look abusive. A text is kept if it has the smallest key
    in more than half of its MinHash buckets.
    """
    keyed_df = examples_df.withColumn("key", xxhash64("text"))
    signature_col = make_text_udf(
        examples_df.sparkSession, _minhash_signatures, ArrayType(LONG)
    )("text")
    minhashes_df = keyed_df.select("key", explode_outer(signature_col).alias("lowest"))
    min_keys_df = minhashes_df.groupBy("lowest").agg(F.min("key").alias("key"))
    retained_keys_df = (
        min_keys_df.groupBy("key").count().filter(col("count") > _SKETCH_SIZE // 2)
    )
    return keyed_df.join(retained_keys_df, "key", "left_semi").drop("key")


def _learn_fuzzy_exemptions(lexicon: Lexicon, vocab_df: DataFrame) -> None:
    """Allowlist benign fuzzy matches and down-weight the affected terms' other fuzzy matches, in place."""
    matched_df = with_fields(
        vocab_df, lexicon.nearest_terms, build_schema(term=INT, edits=INT)
    )
    fuzzy_matches_df = materialize(matched_df.filter(col("edits") > 0))
    is_benign = col("clean") >= col("toxic")
    # Use variants seen exactly once to estimate the toxic rate of unseen variants.
    singleton_groups = fuzzy_matches_df.filter(
        col("clean") + col("toxic") == 1
    ).groupBy("term", "edits")
    for term_id, edits, toxic_rate in singleton_groups.agg(
        (1 + count_if(~is_benign)) / (1 + count("*"))
    ).collect():
        lexicon.trust[term_id, edits] *= toxic_rate**2
    allowlist_df = (
        fuzzy_matches_df.filter(is_benign)
        .orderBy(desc("clean"), "text")
        .limit(_MAX_ORDINARY_WORDS)
    )
    lexicon.ordinary = np.sort(
        tokenize([word for (word,) in allowlist_df.select("text").collect()]).hashes
    )


def _distinct_words(texts: Sequence[str]) -> pa.ListArray:
    words = tokenize(texts).words()
    first_indices = np.sort(
        np.unique(words.hashes + splitmix64_mix(words.owners), return_index=True)[1]
    )
    return to_list_array(
        np.searchsorted(first_indices, words.bounds),
        pa.array(words.spell(first_indices), pa.string()),
    )


def _minhash_signatures(texts: Sequence[str]) -> pa.ListArray:
    """Return each text's trigram MinHash signature. Padding with periods ensures every text has a trigram."""
    tokens = tokenize([f"{text} . ." if text.strip() else ". . ." for text in texts])
    trigram_starts, trigram_hashes = tokens.ngrams(3)
    offsets = np.searchsorted(trigram_starts, tokens.bounds[:-1])
    minhashes = [
        np.minimum.reduceat(splitmix64_mix(trigram_hashes + salt), offsets)
        for salt in range(_SKETCH_SIZE)
    ]
    return to_list_array(
        np.arange(len(texts) + 1) * _SKETCH_SIZE,
        np.column_stack(minhashes).view(np.int64).ravel(),
    )
