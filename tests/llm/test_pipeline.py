"""Test the pipeline end to end on a synthetic corpus with a case targeting each stage."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

import corpus_pipeline
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import random_text
from tickloom.llm.corpus import BENCHMARK_ITEM, DOCUMENT, LABEL, Corpus
from tickloom.sources.scratch import materialize


def write_corpus(corpus_dir, documents, labels, benchmark):
    tables = {
        "documents": (DOCUMENT, documents),
        "labels": (LABEL, labels),
        "benchmark": (BENCHMARK_ITEM, benchmark),
    }
    for name, (schema, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_targeted_rows_and_preserves_clean_documents(spark, tmp_path):
    item = random_text(999, 30)
    clean = [(n, random_text(n, 100), "xa", "web", 0) for n in range(60)] + [
        (60, random_text(60, 6000), None, None, None)
    ]
    low_quality = [
        (n, random_text(n, 80).replace(" ", "### ")) for n in range(100, 120)
    ]
    too_short = [(200, None), (201, ""), (202, random_text(202, 20))]
    duplicates = [(300, clean[0][1] + "\n"), clean[1]]
    contaminated = [(400, f"{random_text(400, 60)} {item}")]
    labels = [(n, int(n < 100)) for n, *_ in clean[::2] + low_quality[::2]]
    corpus_dir = write_corpus(
        tmp_path,
        clean + low_quality + too_short + duplicates + contaminated,
        labels,
        [(1, item)],
    )

    docs = Corpus(spark, corpus_dir).documents()
    expected_drops = [low_quality, too_short, duplicates, contaminated]
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for stage_number, (name, stage) in enumerate(filter_stages, 1):
        docs = materialize(stage(spark, docs, corpus_dir))
        assert collect_sorted_tuples(docs, "doc_id") == sorted(
            row[:1] for row in sum(expected_drops[stage_number:], clean)
        ), name
    assert docs.columns == DOCUMENT.names and collect_sorted_tuples(docs) == clean
    assert collect_sorted_tuples(
        pack(spark, docs, corpus_dir).where("piece = 0"), "doc_id"
    ) == [row[:1] for row in clean]


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).count() == 0
