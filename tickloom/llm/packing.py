"""Pack tokenised documents into fixed-capacity training sequences, splitting only those that exceed the capacity."""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.llm.packing_plan import Plan, plan_packing
from tickloom.llm.tasks import broadcast_value, unique_column_name, iter_text_slices
from tickloom.llm.tokenizer import BATCH_BYTES, Encoder
from tickloom.schemas import BINARY, INT, LONG, build_schema
from tickloom.session import get_shuffle_partitions
from tickloom.sources.scratch import materialize

_CHUNK = build_schema(doc_id=LONG, piece=INT, start=LONG, length=LONG, ids=BINARY)
_PLACEMENT = build_schema(sequence_id=LONG, offset=LONG)


def tokenize_into_chunks(
    docs: DataFrame, encoder: Encoder, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise each text, append ``end_id`` and split into chunks of ``capacity`` tokens; only the last may be shorter.

    Each row has ``doc_id``, the chunk index ``piece``, its ``start`` offset in the document, its ``length``, and its
    token ``ids`` as little-endian 32-bit integers. A null or empty text produces one chunk containing only ``end_id``.
    Duplicate rows produce duplicate chunks, a null ``doc_id`` stays null, and other columns are ignored.
    """
    broadcast_encoder = broadcast_value(docs.sparkSession, encoder)
    schema = to_arrow_schema(_CHUNK)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"], BATCH_BYTES):
                chunks = [
                    (
                        doc_id,
                        chunk_idx,
                        start,
                        min(capacity, len(ids) - start),
                        ids[start : start + capacity].tobytes(),
                    )
                    for doc_id, ids in zip(
                        batch["doc_id"][rows].to_pylist(),
                        broadcast_encoder.value.encode(texts, end_id),
                    )
                    for chunk_idx, start in enumerate(range(0, len(ids), capacity))
                ]
                yield pa.record_batch(list(zip(*chunks)), schema=schema)

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        chunk_batches, _CHUNK
    )


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it. Sequences are numbered and filled contiguously.

    ``chunks`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other lengths raise ``ValueError``.
    Only the length histogram is collected to the driver. The resulting plan has one slot per chunk, and the n-th chunk
    of a given length takes the n-th slot of that length, ordered by ``doc_id`` and ``piece``. Duplicate rows each get
    their own slot, and empty input produces no sequences. Other columns pass through.
    """
    chunks = materialize(chunks)
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in chunks.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}"
        )
    fitted_plan, residual_plan = plan_packing(histogram)
    slots = broadcast_value(chunks.sparkSession, Slots(fitted_plan + residual_plan))

    @arrow_udf(_PLACEMENT)
    def find_slot(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            slots.value.find(lengths.to_numpy(), ranks.to_numpy()), _PLACEMENT.names
        )

    rank_col = unique_column_name(chunks, "rank")
    placement = find_slot("length", rank_col)
    return (
        _rank_within_length(chunks, rank_col)
        .withColumns({name: placement[name] for name in _PLACEMENT.names})
        .drop(rank_col)
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``length``, ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        aggregate(
            sorted_chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["offset"].alias("offsets"),
    )


class Slots:
    """A plan's chunk slots, indexed by length. A run is one position in a pattern across all sequences that use it."""

    def __init__(self, plan: Plan):
        first_sequence_ids = accumulate((repeats for _, repeats in plan), initial=0)
        runs = sorted(
            (length, first_sequence_id, offset, repeats)
            for (pattern, repeats), first_sequence_id in zip(plan, first_sequence_ids)
            for length, offset in zip(pattern, accumulate(pattern, initial=0))
        )
        self._lengths, self._first_sequences, self._offsets, run_sizes = (
            np.array(runs, np.int64).reshape(-1, 4).T
        )
        self._first_slots = run_sizes.cumsum() - run_sizes

    def find(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's sequence id and offset, given its rank among chunks of the same length."""
        slots = self._first_slots[np.searchsorted(self._lengths, lengths)] + ranks
        runs = np.searchsorted(self._first_slots, slots, side="right") - 1
        return (
            self._first_sequences[runs] + slots - self._first_slots[runs],
            self._offsets[runs],
        )


def _rank_within_length(chunks: DataFrame, rank_col: str) -> DataFrame:
    """Rank chunks from 0 within each length. Salting avoids skew, as full-length chunks can be a third of all rows."""
    salt_col = unique_column_name(chunks, "lane")
    offset_col = unique_column_name(chunks, "earlier")
    salted = chunks.withColumn(
        salt_col,
        pmod(
            xxhash64("doc_id", "piece"),
            lit(get_shuffle_partitions(chunks.sparkSession)),
        ),
    )
    bucket_size = F.count("*")
    preceding_count = (
        F.sum(bucket_size).over(Window.partitionBy("length").orderBy(salt_col))
        - bucket_size
    )
    bucket_offsets = salted.groupBy("length", salt_col).agg(
        preceding_count.alias(offset_col)
    )
    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("length", salt_col).orderBy("doc_id", "piece")
        )
        - 1
    )
    join_condition = [
        col(f"pieces.{key}") == col(f"lanes.{key}") for key in ("length", salt_col)
    ]
    ranked = (
        salted.withColumn(rank_col, rank_in_bucket)
        .alias("pieces")
        .join(bucket_offsets.alias("lanes"), join_condition)
    )
    return (
        ranked.select("pieces.*", offset_col)
        .withColumn(rank_col, col(offset_col) + col(rank_col))
        .drop(salt_col, offset_col)
    )
