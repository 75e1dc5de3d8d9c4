"""Readers for a corpus directory and default settings for the built-in jobs."""

import os
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32
from pyspark.sql.types import StructType

from tickloom.llm.tokenizer import Encoder
from tickloom.schemas import INT, LONG, STRING, build_schema

DOCUMENT = build_schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)
LABEL = build_schema(doc_id=LONG, quality=INT, toxic=INT)
BENCHMARK_ITEM = build_schema(item_id=LONG, text=STRING)
PAGE = build_schema(page_id=LONG, url=STRING, html=STRING)

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7


@dataclass(frozen=True)
class HoldoutFold:
    """A holdout split: documents where ``crc32(doc_id) % of == remainder`` are excluded from training."""

    remainder: int
    of: int

    @property
    def held_out(self) -> Column:
        """Whether a row is in the holdout set. False for a null id, which no label can reference."""
        return (
            crc32(col("doc_id").cast("string").cast("binary")) % self.of
        ).eqNullSafe(self.remainder)


QUALITY_FOLD = HoldoutFold(0, of=5)
TOXICITY_FOLD = HoldoutFold(1, of=3)
LANGUAGE_FOLD = HoldoutFold(1, of=3)


@dataclass(frozen=True)
class Corpus:
    """Reader for the tables under ``path``, each stored as a file or directory named ``<table>.parquet``."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        return self._table("documents", DOCUMENT)

    def benchmark(self) -> DataFrame:
        return self._table("benchmark", BENCHMARK_ITEM)

    def pages(self) -> DataFrame:
        return self._table("pages", PAGE)

    def training_labels(self, label_col: str, fold: HoldoutFold) -> DataFrame:
        """Return ``doc_id`` and ``label_col`` ("quality" or "toxic") as ``label``, excluding the holdout fold."""
        return (
            self._table("labels", LABEL)
            .filter(~fold.held_out)
            .select("doc_id", col(label_col).alias("label"))
        )

    def trusted(self) -> DataFrame:
        """Return the ids of the documents labelled as high quality."""
        return self._table("labels", LABEL).filter(col("quality") == 1).select("doc_id")

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")


def load_default_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the built-in jobs' tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return Encoder(Path(tokenizer_dir, TOKENIZER_FILE))
