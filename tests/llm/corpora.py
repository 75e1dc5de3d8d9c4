"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

import pyarrow.parquet as pq
from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.sources.tables import create_local_dataframe

many_examples = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)

SYLLABLES = "ba ko mi tu re sa lo ne vi du ga pe".split()


def random_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3])))
        for _ in range(num_words)
    )


# Covers null and blank text, a very long text, a very long word, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (7, None),
    (3, ""),
    (4, " \t\r\n"),
    (-5, "12345 !?"),
    (2**62, "One"),
    (9, "It's Two\x0bwords"),
    (10, "Éclair éclair İ ΑΣ 星币 😀 <|endoftext|> <|ENDOFTEXT|> x\x00y"),
    (11, random_text(1, 30_000)),
    (12, "z" * 20_000),
    (13, random_text(2, 80)),
    (13, random_text(2, 80)),
    (13, random_text(3, 70)),
    (None, random_text(4, 60)),
    (None, None),
]


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame, with ``extra_columns`` set to "mine" to test column name collisions."""
    docs = create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(2)
    return docs.withColumns({name: lit("mine") for name in extra_columns})


def make_labels_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id long, label int").coalesce(1)


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    """Read a corpus table column into a dict keyed by the table's ID (its first column)."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))
