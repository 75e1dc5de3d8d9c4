"""Near-duplicate detection with SimHash: texts sharing most shingles get fingerprints with a small Hamming distance."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tickloom.functions.expressions import nulls_last
from tickloom.llm.components import connected_components, union_edges
from tickloom.llm.gray_index import GrayIndex
from tickloom.llm.tasks import materialize_and_count, unique_column_name, make_text_udf
from tickloom.schemas import LONG
from tickloom.session import get_shuffle_partitions
from tickloom.sources.scratch import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 50_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and ``fingerprint``, with its group's ``component_id`` and ``root``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each group is a connected component.
    ``component_id`` is the group's lowest id, and ``root`` is one of its fingerprints. Fingerprints are deduplicated
    before the search, and document pairs are never enumerated. Texts without words have fingerprint 0, which is matched
    like any other. Rows with a null id can connect other rows but never supply the ``component_id``, which is null only
    if every id in the group is null.

    Texts are never truncated, each duplicate row gets its own output row, and empty input produces empty output. Other
    columns are ignored.
    """
    fingerprint_udf = make_text_udf(
        docs.sparkSession, partial(fingerprints, shingle_words=shingle_words), LONG
    )
    hashed_docs = materialize(
        docs.select(*_row_key(), fingerprint_udf("text").alias("fingerprint"))
    )
    distinct_df = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )

    roots = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance, shard_size)
    ).toDF("fingerprint", "root")
    min_ids = (
        distinct_df.join(roots, "fingerprint")
        .groupBy("root")
        .agg(F.min("first_id").alias("lowest_id"))
    )
    # Spark only splits skewed join keys between plain scans. Skew comes from huge groups here and duplicate texts below.
    components = roots.join(materialize(min_ids), "root")
    groups = distinct_df.join(components, "fingerprint", "left").select(
        "fingerprint",
        coalesce("lowest_id", "first_id").alias("component_id"),
        coalesce("root", "fingerprint").alias("root"),
    )
    return hashed_docs.join(materialize(groups), "fingerprint").select(
        *hashed_docs.columns, "component_id", "root"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one unchanged row per near-duplicate group, choosing the lowest id with nulls last."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "copy")
    min_key = min_by(struct("doc_id", "text_hash"), nulls_last(["doc_id", "text_hash"]))
    keys_to_keep = groups.groupBy("root").agg(min_key.alias(key_col))
    # Match the join key types so the texts are shuffled only once. Duplicate rows are reduced before that shuffle.
    keyed = docs.withColumn(
        key_col, struct(*_row_key()).cast(keys_to_keep.schema[key_col].dataType)
    )
    numbered = keyed.withColumn(
        row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return (
        numbered.filter(col(row_num_col) == 1)
        .join(keys_to_keep, key_col, "left_semi")
        .drop(key_col, row_num_col)
    )


def fingerprints(texts: Sequence[str], shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash fingerprint as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Words are split on ASCII whitespace,
    and only A to Z are lowercased. A shingle is ``shingle_words`` consecutive words joined by spaces, or all the words
    if there are fewer. Repeated shingles count once per occurrence.
    """
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts):
        words = text.encode().lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8),
                bitorder="little",
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        majority_bits[row] = 2 * bit_counts > len(hashes)
    return np.packbits(majority_bits, bitorder="little").view("<i8")


def find_near_duplicate_edges(
    distinct_df: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return (``node``, ``other``) edges with the same connected components as all pairs within ``max_distance``.

    The distinct fingerprints are distributed into shards of about ``shard_size`` so that every close pair shares a
    shard. Each task finds its shard's close pairs with a Gray-order index and emits at most one edge per fingerprint.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        index = GrayIndex(shard["fingerprint"].to_numpy().view(np.uint64))
        nodes = index.fingerprints.view(np.int64)
        roots = np.arange(len(index.fingerprints))
        for left, right in index.close_pairs(max_distance):
            union_edges(roots, left, right)
        return pa.table({"node": nodes, "other": nodes[roots]}).filter(
            nodes != nodes[roots]
        )

    n_shards = max(
        get_shuffle_partitions(distinct_df.sparkSession),
        (max_distance + 1) * distinct_df.count() // shard_size,
    )
    shard_id = pmod(xxhash64("mask", "pattern"), lit(n_shards)).alias("shard")
    sharded = _assign_buckets(distinct_df, max_distance, shard_size).select(
        "fingerprint", shard_id
    )
    return (
        sharded.repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(find_shard_edges, "node long, other long")
    )


def _row_key() -> list[Column]:
    """Return a composite key that distinguishes rows even when ids are null or duplicated."""
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def _assign_buckets(
    distinct_df: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Assign each ``fingerprint`` to several buckets, keyed by a ``mask`` and the masked bits (``pattern``).

    When the bits are split into ``max_distance + 1`` bands, any close pair matches exactly on at least one band.
    Buckets larger than ``max_bucket_size`` are split again the same way, using the bits that vary within the bucket.
    Fewer bits vary after each split, so buckets end up small even for skewed fingerprints, and no close pair is missed.
    """
    bucket_keys = ["mask", "pattern"]
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    needs_split = (col("members") > max_bucket_size) & (
        bit_count("varying") > max_distance
    )
    n_bands = max_distance + 1
    initial_masks = np.array(
        [sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)],
        np.uint64,
    )
    pending_df = _explode_masks(distinct_df, lit(initial_masks.view(np.int64).tolist()))
    assigned_dfs = []
    while True:
        buckets = pending_df.groupBy(bucket_keys).agg(
            F.count("*").alias("members"), varying_bits.alias("varying")
        )
        oversized, count = materialize_and_count(
            buckets.filter(needs_split).withColumn("finer", _refine_masks(n_bands))
        )
        if not count:
            return reduce(lambda acc, df: acc.unionByName(df), assigned_dfs, pending_df)
        assigned_dfs.append(pending_df.join(oversized, bucket_keys, "left_anti"))
        pending_df = materialize(
            _explode_masks(pending_df.join(oversized, bucket_keys), col("finer"))
        )


def _refine_masks(n_bands: int) -> Column:
    """Return one mask per band, each extending the bucket's ``mask`` with that band of its ``varying`` bits."""
    bits = expr(
        "filter(transform(sequence(0, 63), place -> shiftleft(1L, place)), bit -> (varying & bit) != 0)"
    )

    def extend_mask(band: Column) -> Column:
        band_bits = F.filter(bits, lambda _, index: index % n_bands == band)
        return aggregate(band_bits, col("mask"), lambda mask, bit: mask.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(n_bands - 1)), extend_mask)


def _explode_masks(df: DataFrame, masks: Column) -> DataFrame:
    exploded = df.select("fingerprint", explode(masks).alias("mask"))
    return exploded.withColumn("pattern", col("fingerprint").bitwiseAND(col("mask")))
