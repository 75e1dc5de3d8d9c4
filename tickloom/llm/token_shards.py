"""Storage for a tokenised corpus as wavelet-matrix shards, which serve as both training data and a search index.

The corpus is a single stream of token ids in ascending ``doc_id`` order. Each shard holds a contiguous range of whole
documents in a self-contained, single-row, Zstandard-compressed Parquet file.

- ``run`` is the shard's range partition, and ``run_offset`` is the shard's token offset within that partition.
- ``n_tokens`` is the token count. ``doc_ids`` lists the documents, and ``ends`` holds their end offsets.
- ``first_id`` and ``last_id`` are the minimum and maximum document ids, which Spark uses for file skipping.
- ``alphabet``, ``planes`` and ``ranks`` are the little-endian arrays of the wavelet matrix.

Spark writes and commits the files, so any file system it supports works, and task retries leave no partial output.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tickloom.llm.tasks import broadcast_value, ship_library, iter_text_slices
from tickloom.llm.tokenizer import BATCH_BYTES, Encoder, to_binary_array
from tickloom.llm.wavelet import WaveletMatrix
from tickloom.schemas import BINARY, LONG, build_schema

_SHARD = build_schema(
    build_schema(run=LONG, run_offset=LONG, n_tokens=LONG, first_id=LONG, last_id=LONG),
    build_schema(
        doc_ids=ArrayType(LONG),
        ends=ArrayType(LONG),
        alphabet=BINARY,
        planes=BINARY,
        ranks=BINARY,
    ),
)

# Bit planes have no repeated substrings to match, so higher compression levels gain nothing over the fastest.
_FILE_OPTIONS = {
    "maxRecordsPerFile": "1",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class Shard:
    """The contents of one shard file. ``start`` is the offset of its first token in the stream."""

    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def open(cls, path: str) -> "Shard":
        """Read a single shard file without Spark, as a training job would. Positions are relative to the shard."""
        return cls.of_row(pq.read_table(path), 0, start=0)

    @classmethod
    def of_row(cls, batch: pa.RecordBatch | pa.Table, row: int, start: int) -> "Shard":
        buffers = (
            batch[name][row].as_buffer() for name in ("alphabet", "planes", "ranks")
        )
        tokens = WaveletMatrix.from_buffers(batch["n_tokens"][row].as_py(), *buffers)
        return cls(
            start,
            batch["doc_ids"][row].values,
            np.append(0, batch["ends"][row].values),
            tokens,
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Map shard-relative positions to stream positions, document ids and offsets within those documents."""
        doc_indices = np.searchsorted(self.bounds, positions, side="right") - 1
        return (
            self.start + positions,
            self.doc_ids.take(doc_indices),
            positions - self.bounds[doc_indices],
        )


@dataclass(frozen=True)
class TokenShards:
    """Reader and writer for the token shards stored under ``path``."""

    spark: SparkSession
    path: str

    def write(
        self, docs: DataFrame, encoder: Encoder, end_id: int, shard_tokens: int = 2**23
    ) -> "TokenShards":
        """Encode each text, append ``end_id``, and write shards of about ``shard_tokens`` tokens to a new folder.

        A null or empty text encodes to just ``end_id``. Documents are never split, so a very long one produces a larger
        shard. Null ids sort first, and rows with duplicate ids are all written, ordered by text hash. Empty input
        produces no shards, and other columns are ignored.
        """
        broadcast_encoder = broadcast_value(self.spark, encoder)

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            documents = (
                document
                for batch in batches
                for row_slice, texts in iter_text_slices(batch["text"], BATCH_BYTES)
                for document in zip(
                    batch["doc_id"][row_slice].to_pylist(),
                    broadcast_encoder.value.encode(texts, end_id),
                )
            )
            return _iter_shard_batches(
                documents, TaskContext.get().partitionId(), shard_tokens
            )

        keyed = docs.select(
            col("doc_id").cast("long"), "text", xxhash64("text").alias("tie")
        )
        sorted_docs = keyed.orderBy("doc_id", "tie").drop("tie")
        sorted_docs.mapInArrow(build_shards, _SHARD).write.options(
            **_FILE_OPTIONS
        ).parquet(self.path)
        return self

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its stream offset ``start``, ``n_tokens`` and little-endian 32-bit ``ids``."""

        def read_shard(shard: Shard) -> Iterator[tuple]:
            lengths = np.diff(shard.bounds)
            yield shard.doc_ids, shard.start + shard.bounds[
                :-1
            ], lengths, to_binary_array(shard.tokens.decode(), lengths)

        return self._from_each(
            read_shard, build_schema(doc_id=LONG, start=LONG, n_tokens=LONG, ids=BINARY)
        )

    def document(self, doc_id: int) -> DataFrame:
        """Return one document's ``start`` and ``ids``, decoding only its tokens and skipping other shards."""

        def read_shard(shard: Shard) -> Iterator[tuple]:
            for doc_index in pc.indices_nonzero(
                pc.equal(shard.doc_ids, doc_id)
            ).to_pylist():
                doc_start, doc_end = shard.bounds[doc_index : doc_index + 2]
                yield [doc_id], [shard.start + doc_start], [
                    shard.tokens.access(np.arange(doc_start, doc_end))
                ]

        in_id_range = (col("first_id") <= doc_id) & (col("last_id") >= doc_id)
        return self._from_each(
            read_shard,
            build_schema(doc_id=LONG, start=LONG, ids=ArrayType(LONG)),
            in_id_range,
        )

    def counts(self, token_ids: Iterable[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id`` using only rank queries. An empty corpus returns no rows."""
        unique_ids = sorted(set(token_ids))

        def read_shard(shard: Shard) -> Iterator[tuple]:
            yield unique_ids, [shard.tokens.rank(token_id) for token_id in unique_ids]

        shard_counts = self._from_each(
            read_shard, build_schema(token_id=LONG, occurrences=LONG)
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Find each stream ``position`` of a token, with its ``doc_id`` and ``offset``, using select queries."""

        def read_shard(shard: Shard) -> Iterator[tuple]:
            yield shard.locate(shard.tokens.select(token_id))

        return self._from_each(
            read_shard, build_schema(position=LONG, doc_id=LONG, offset=LONG)
        )

    def _from_each(
        self,
        read_shard: Callable[[Shard], Iterator[tuple]],
        schema: StructType,
        predicate: Column | None = None,
    ) -> DataFrame:
        """Apply ``read_shard`` to each shard matching ``predicate`` and return the columns it yields.

        Collecting the run sizes to the driver is cheap because there is only one run per write task.
        """
        ship_library(self.spark)
        shards = self.spark.read.schema(_SHARD).parquet(self.path)
        run_sizes = dict(sorted(shards.groupBy("run").sum("n_tokens").collect()))
        run_starts = dict(zip(run_sizes, accumulate(run_sizes.values(), initial=0)))
        arrow_schema = to_arrow_schema(schema)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    start = (
                        run_starts[batch["run"][row].as_py()]
                        + batch["run_offset"][row].as_py()
                    )
                    for columns in read_shard(Shard.of_row(batch, row, start)):
                        yield pa.record_batch(list(columns), schema=arrow_schema)

        return (shards if predicate is None else shards.where(predicate)).mapInArrow(
            read_partition, schema
        )


def _iter_shard_batches(
    documents: Iterable[tuple[int | None, np.ndarray]], run: int, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, tokens_written, tokens_read = [], 0, 0
    for document in documents:
        buffer.append(document)
        tokens_read += len(document[1])
        if tokens_read - tokens_written >= shard_tokens:
            yield _build_shard_batch(buffer, run, tokens_written)
            buffer, tokens_written = [], tokens_read
    if buffer:
        yield _build_shard_batch(buffer, run, tokens_written)


def _build_shard_batch(
    documents: Sequence[tuple[int | None, np.ndarray]], run: int, run_offset: int
) -> pa.RecordBatch:
    doc_ids, token_ids = zip(*documents)
    non_null_ids = [doc_id for doc_id in doc_ids if doc_id is not None] or [None]
    tokens = WaveletMatrix.of(np.concatenate(token_ids))
    buffers = [
        array.tobytes() for array in (tokens.alphabet, tokens.planes, tokens.ranks)
    ]
    values = [
        run,
        run_offset,
        tokens.size,
        non_null_ids[0],
        non_null_ids[-1],
        doc_ids,
        np.cumsum(list(map(len, token_ids))),
        *buffers,
    ]
    return pa.record_batch(
        [[value] for value in values], schema=to_arrow_schema(_SHARD)
    )
