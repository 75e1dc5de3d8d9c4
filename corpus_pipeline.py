"""Convert raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the labels and the
benchmark. Every stage but the last returns a subset of its input rows, unmodified. Each stage's output is materialized
as Parquet before the next stage reads it, so losing an executor only recomputes tasks of the current stage.

Null, empty and very short texts are dropped no later than the quality rules stage. Duplicate rows are reduced to one.
An empty table passes through every stage and produces no chunks.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.corpus import QUALITY_FOLD, QUALITY_THRESHOLD, Corpus
from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.quality_classifier import QualityClassifier
from tickloom.llm.quality_rules import keep_by_rules
from tickloom.llm.queries import packing_layout
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.session import build_session
from tickloom.sources.scratch import materialize


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop documents it scores as low quality."""
    labels = Corpus(spark, sf_dir).training_labels("quality", QUALITY_FOLD)
    return QualityClassifier.fit(docs, labels).keep(docs, QUALITY_THRESHOLD)


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers relative to those labelled high quality."""
    return keep_by_rules(docs, Corpus(spark, sf_dir).trusted())


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by a benchmark item."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents and return the final stage's output."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus's documents."
    )
    parser.add_argument("corpus", help="folder of the corpus's tables")
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args()
    with build_session() as spark:
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
