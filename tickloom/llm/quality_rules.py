"""Quality filtering with built-in Spark functions: text metrics and importance weighting (Xie et al., 2023).

The weight compares two multinomial distributions over hashed unigrams and bigrams, one fitted on the trusted documents
and one on the whole corpus. No Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_remove,
    array_repeat,
    arrays_zip,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    length,
    lit,
    log,
    pmod,
    posexplode_outer,
    regexp_count,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tickloom.functions.expressions import bind, evaluate_once, alias_columns
from tickloom.llm.tasks import unique_column_name
from tickloom.sources.scratch import materialize

# In Java regular expressions, this matches ASCII whitespace only.
_SPACE = r"\s"
_SYMBOLS = r"[#*$%&|<>]"

# Store log ratios as fixed-point integers so that sums are exact and results do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000

_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


@dataclass(frozen=True)
class RuleSettings:
    """Thresholds and tuning parameters for the quality rules.

    A document fails the base rules if it has fewer than ``min_words`` words or more than ``max_repeat_percent`` of them
    are repeated. Otherwise it is kept unless its mean log ratio falls below the trusted mean by more than ``margin``
    plus ``deviations`` standard errors for a text of its length. The threshold adapts to the corpus, so a clean corpus
    loses no documents. Up to ``max_broadcast_ids`` trusted ids are broadcast; above that, a Bloom filter of that size
    is broadcast instead.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    hash_bits: int = 15
    margin: float = 0.1
    deviations: float = 3.0
    max_broadcast_ids: int = 2_000_000


@dataclass(frozen=True)
class LikelihoodRatios:
    """Per-bucket log ratios (a JSON array, in millionths) and their mean and standard deviation on trusted n-grams."""

    by_bucket: str
    mean: float
    spread: float


def apply_rules(
    docs: DataFrame, trusted_ids: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Add text metrics, ``base_failed``, the mean ``log_ratio`` and a ``kept`` flag to each document.

    ``trusted_ids`` holds the ``doc_id`` of each reference document. Null and duplicate ids are ignored; if there are no
    ids, only the base rules apply. Words are split on ASCII whitespace. The metrics are:

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: the number of characters from ``#*$%&|<>``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once.

    A null, empty or blank text scores zero on every metric and fails.

    Texts are never truncated, duplicate rows get identical results, and empty input produces empty output. Result
    columns overwrite input columns of the same name.
    """
    result_col = unique_column_name(docs, "verdict")
    fields = [*_METRIC_COLUMNS, "base_failed", "kept", "log_ratio"]
    evaluated = _evaluate_rules(
        docs, trusted_ids, settings, result_col, with_measures=True
    )
    return evaluated.withColumns({name: col(result_col)[name] for name in fields}).drop(
        result_col
    )


def keep_by_rules(
    docs: DataFrame, trusted_ids: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return the rows that pass :func:`apply_rules`, without adding columns."""
    result_col = unique_column_name(docs, "verdict")
    return (
        _evaluate_rules(docs, trusted_ids, settings, result_col, with_measures=False)
        .filter(col(result_col)["kept"])
        .drop(result_col)
    )


def fit_ratios(
    docs: DataFrame, trusted_ids: DataFrame, settings: RuleSettings
) -> LikelihoodRatios:
    """Fit log-likelihood ratios by counting all n-grams in one pass, shuffling one row per bucket and task.

    Trusted counts are smoothed towards the corpus distribution with one pseudo-count per bucket. ``mean`` and
    ``spread`` are leave-one-out estimates, so they generalise to good documents outside the trusted set.
    """
    flagged = flag_trusted(docs, trusted_ids, settings.max_broadcast_ids)
    # Explode to one row per word and avoid lambdas so that whole-stage codegen compiles the count into one loop.
    words = flagged.select("is_trusted", _words().alias("words")).select(
        "*", posexplode_outer("words")
    )
    word = col("col")
    next_word = get("words", col("pos") + 1)
    hashes = [when(value.isNotNull(), xxhash64(value)) for value in (word, next_word)]
    ngrams = words.select(
        "is_trusted",
        explode(array(hashes[0], _extend_ngram_hash(*hashes))).alias("ngram"),
    )
    by_bucket = ngrams.groupBy(_bucket(col("ngram"), settings).alias("bucket"))
    counts = by_bucket.agg(
        F.count("ngram").alias("raw"), F.count("is_trusted").alias("good")
    )

    corpus_count = col("raw")
    trusted_count = col("good")
    global_window = Window.partitionBy()
    corpus_total = F.sum(corpus_count).over(global_window)
    trusted_total = F.sum(trusted_count).over(global_window)

    def log_ratio(count: Column) -> Column:
        return log(
            (count / corpus_count * corpus_total + 2**settings.hash_bits)
            / (trusted_total + 2**settings.hash_bits)
        )

    ratios = counts.filter(corpus_count > 0).withColumns(
        {
            "ratio": F.round(log_ratio(trusted_count) * _FIXED_POINT_SCALE).cast("int"),
            "unseen": F.round(
                log_ratio(greatest(trusted_count - 1, lit(0))) * _FIXED_POINT_SCALE
            ).cast("decimal(9,0)"),
        }
    )
    loo_ratio = col("unseen")
    mean, mean_square = (
        try_divide(F.sum(trusted_count * value), F.sum(trusted_count))
        for value in (loo_ratio, loo_ratio * loo_ratio)
    )
    summary = ratios.agg(
        to_json(
            _to_dense_array(sort_array(collect_list(struct("bucket", "ratio"))))
        ).alias("by_bucket"),
        (mean.cast("double") / _FIXED_POINT_SCALE).alias("mean"),
        (
            sqrt(greatest(mean_square.cast("double") - F.pow(mean, 2), lit(0)))
            / _FIXED_POINT_SCALE
        ).alias("spread"),
    )
    return LikelihoodRatios(*summary.fillna(0.0).first())


def flag_trusted(
    docs: DataFrame, trusted_ids: DataFrame, max_broadcast_rows: int
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, with ``is_trusted`` set to 1 or null.

    If there are too many ids to broadcast, a Bloom filter of ``max_broadcast_rows`` 64-bit blocks is broadcast instead.
    Only texts that pass the filter are shuffled for the exact join, at the cost of scanning the corpus twice.
    """
    ids = trusted_ids.select("doc_id").dropna()
    texts = docs.select("doc_id", "text")
    flags = ids.distinct().withColumn("is_trusted", lit(1))
    if ids.count() <= max_broadcast_rows:
        return texts.join(broadcast(flags), "doc_id", "left")

    # Materialize the ids so the join reads a plain scan, which lets Spark split skewed partitions.
    flags = materialize(flags)
    id_hash = xxhash64(col("doc_id").cast("long"))
    block = pmod(id_hash, lit(max(1, max_broadcast_rows))).alias("block")
    bit_positions = (
        shiftrightunsigned(id_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    bit_mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom = flags.groupBy(block).agg(bit_or(bit_mask).alias("bits"))
    probed = texts.select("*", block).join(broadcast(bloom), "block", "left")
    might_match = col("doc_id").isNotNull() & col("bits").bitwiseAND(
        bit_mask
    ).eqNullSafe(bit_mask)
    joined = (
        probed.filter(might_match).select(texts.columns).join(flags, "doc_id", "left")
    )
    return joined.unionByName(
        probed.filter(~might_match).select(texts.columns), allowMissingColumns=True
    )


def _evaluate_rules(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: RuleSettings,
    result_col: str,
    with_measures: bool,
) -> DataFrame:
    """Add the struct column ``result_col``. Intermediate arrays get their own columns to be computed once per row."""
    model = fit_ratios(docs, trusted_ids, settings)
    ratio_lookup = from_json(lit(model.by_bucket), "array<int>")
    temp_cols = [
        unique_column_name(docs, name)
        for name in ("words", "unigrams", "bigrams", "trigrams", "windows")
    ]
    words, unigrams, bigrams, trigrams, sorted_trigrams = map(col, temp_cols)
    temp_exprs = [
        _words(),
        transform(words, lambda word: xxhash64(word)),
        _extend_ngrams(unigrams, unigrams, 2),
        _extend_ngrams(bigrams, unigrams, 3),
        _sorted_if_repeating(trigrams),
    ]
    for name, expr in zip(temp_cols, temp_exprs):
        docs = docs.withColumn(name, expr)

    ngrams = concat(unigrams, bigrams)
    zero = lit(0).cast("long")
    metrics = {
        "n_words": size(words),
        "n_repeat_words": _count_repeated_words(sorted_trigrams),
        "total": aggregate(
            ngrams,
            zero,
            lambda acc, ngram: acc + get(ratio_lookup, _bucket(ngram, settings)),
        ),
        **(_character_metrics(words) if with_measures else {}),
    }
    metrics_struct = struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    metrics_df = (
        docs.withColumn(result_col, metrics_struct)
        .drop(*temp_cols)
        .withColumn(result_col, evaluate_once(col(result_col)))
    )

    fields = {name: col(result_col)[name] for name in metrics}
    n_words = fields["n_words"]
    n_repeat_words = fields["n_repeat_words"]
    n_ngrams = greatest(2 * n_words - 1, lit(1))
    log_ratio = fields["total"] / n_ngrams / _FIXED_POINT_SCALE
    threshold = (
        model.mean
        - settings.margin
        - settings.deviations * model.spread / sqrt(n_ngrams)
    )
    base_failed = (n_words < settings.min_words) | (
        100 * n_repeat_words > settings.max_repeat_percent * n_words
    )
    fields |= {
        "base_failed": base_failed,
        "kept": ~base_failed & (log_ratio >= threshold),
        "log_ratio": log_ratio,
    }
    return metrics_df.withColumn(result_col, struct(*alias_columns(fields)))


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _words() -> Column:
    return array_remove(split(_text_or_empty(), _SPACE), "")


def _character_metrics(words: Column) -> dict[str, Column]:
    non_blank_lines = F.filter(
        split(_text_or_empty(), "\n"), lambda line: line.rlike(f"[^{_SPACE}]")
    )
    return {
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(_text_or_empty(), lit(_SYMBOLS)),
        "n_dup_lines": bind(
            non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
    }


def _extend_ngram_hash(run: Column, word: Column) -> Column:
    """Combine the 64-bit hashes of an n-gram (``run``) and the next word into the hash of the (n+1)-gram."""
    return shiftleft(run, 1).bitwiseXOR(word)


def _bucket(ngram: Column, settings: RuleSettings) -> Column:
    return shiftrightunsigned(ngram, 64 - settings.hash_bits).cast("int")


def _extend_ngrams(prefix_hashes: Column, unigrams: Column, n: int) -> Column:
    """Compute all n-gram hashes from the (n-1)-gram hashes in ``prefix_hashes``."""
    count = greatest(size(prefix_hashes) - 1, lit(0))
    return zip_with(
        F.slice(prefix_hashes, 1, count),
        F.slice(unigrams, n, count),
        _extend_ngram_hash,
    )


def _sorted_if_repeating(trigrams: Column) -> Column:
    """Return the trigrams as (``hash``, ``place``) structs sorted by hash, or null if there are no duplicates."""
    indexed = arrays_zip(
        trigrams.alias("hash"), sequence(lit(1), size(trigrams)).alias("place")
    )
    return when(size(array_distinct(trigrams)) < size(trigrams), sort_array(indexed))


def _count_repeated_words(sorted_trigrams: Column) -> Column:
    def get_duplicate_positions(current: Column, following: Column) -> Column:
        positions = [
            trigram["place"] + offset
            for trigram in (current, following)
            for offset in range(3)
        ]
        return when(current["hash"] == following["hash"], array(*positions)).otherwise(
            array()
        )

    covered = flatten(
        zip_with(
            sorted_trigrams,
            F.slice(sorted_trigrams, 2, size(sorted_trigrams)),
            get_duplicate_positions,
        )
    )
    return when(sorted_trigrams.isNull(), 0).otherwise(size(array_distinct(covered)))


def _to_dense_array(entries: Column) -> Column:
    """Convert sorted (``bucket``, ``ratio``) entries to an array indexed by bucket, filling gaps with zeros."""

    def fill_gaps(sorted_entries: Column) -> Column:
        def pad_entry(entry: Column, index: Column) -> Column:
            gap = (
                entry["bucket"]
                - coalesce(get(sorted_entries, index - 1)["bucket"], lit(-1))
                - 1
            )
            return array_append(array_repeat(lit(0), gap), entry["ratio"])

        return flatten(transform(sorted_entries, pad_entry))

    return bind(entries, fill_gaps)
