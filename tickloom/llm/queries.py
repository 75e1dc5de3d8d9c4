"""Ready-made jobs, one per operator. Each takes ``(spark, data_dir)`` and processes a full corpus table.

Jobs that write files use scratch space and return the data read back from those files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, crc32, lit, lower, lpad, to_json

from tickloom.llm import corpus
from tickloom.llm.corpus import Corpus, HoldoutFold, load_default_encoder
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.language_id import LanguageIdentifier
from tickloom.llm.packing import tokenize_into_chunks, pack
from tickloom.llm.quality_classifier import QualityClassifier
from tickloom.llm.quality_rules import apply_rules
from tickloom.llm.simhash import near_duplicate_groups
from tickloom.llm.token_counts import count_tokens
from tickloom.llm.token_shards import TokenShards
from tickloom.llm.toxicity import ToxicityModel
from tickloom.llm.web_archive import write_warc_pages, read_warc_pages
from tickloom.sources.scratch import create_scratch_folder


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(Corpus(spark, data_dir).documents())
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the maximum item coverage and the match locations."""
    tables = Corpus(spark, data_dir)
    coverage = coalesce(array_max("matches.coverage"), lit(0.0)).alias("coverage")
    contamination = find_contamination(tables.documents(), tables.benchmark())
    return contamination.select(
        "doc_id", "contaminated", coverage, to_json("matches").alias("matches")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon fitted with a third of the labels held out."""
    tables = Corpus(spark, data_dir)
    fold = corpus.TOXICITY_FOLD
    model = ToxicityModel.fit(tables.documents(), tables.training_labels("toxic", fold))
    return _select_report_columns(
        model.classify(tables.documents(), corpus.TOXICITY_THRESHOLD),
        fold,
        "score",
        "predicted",
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokenised corpus as wavelet-matrix shards and return each document's offset, length and checksum."""
    shards = TokenShards(spark, f"{create_scratch_folder(spark)}/shards")
    stored_docs = shards.write(
        Corpus(spark, data_dir).documents(), load_default_encoder(), corpus.END_ID
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files and return the record read back for each page."""
    folder = create_scratch_folder(spark)
    write_warc_pages(Corpus(spark, data_dir).pages(), folder)
    return read_warc_pages(spark, folder).drop("url", "payload")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and quality rule results, using documents labelled good as the reference."""
    tables = Corpus(spark, data_dir)
    return apply_rules(
        tables.documents().select("doc_id", "text"), tables.trusted()
    ).drop("text")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 2,048 tokens."""
    counts = count_tokens(Corpus(spark, data_dir).documents(), load_default_encoder())
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a network trained with a third of the documents held out."""
    docs = Corpus(spark, data_dir).documents()
    fold = corpus.LANGUAGE_FOLD
    return _select_report_columns(
        LanguageIdentifier.fit(docs.filter(~fold.held_out)).identify(docs),
        fold,
        "lang_pred",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a classifier trained with a fifth of the labels held out."""
    tables = Corpus(spark, data_dir)
    fold = corpus.QUALITY_FOLD
    model = QualityClassifier.fit(
        tables.documents(), tables.training_labels("quality", fold)
    )
    return _select_report_columns(
        model.classify(tables.documents(), corpus.QUALITY_THRESHOLD),
        fold,
        "score",
        "predicted",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 4,096-token training sequences."""
    return packing_layout(Corpus(spark, data_dir).documents())


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack documents using the default tokenizer, replacing each chunk's token ids with their checksum."""
    chunks = tokenize_into_chunks(
        docs, load_default_encoder(), corpus.END_ID, corpus.SEQUENCE_TOKENS
    )
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), corpus.SEQUENCE_TOKENS
    )


def _select_report_columns(
    predictions: DataFrame, fold: HoldoutFold, *columns: str
) -> DataFrame:
    return predictions.select("doc_id", fold.held_out.alias("held_out"), *columns)
