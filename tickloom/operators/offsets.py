"""Sets of message offsets. Offsets are dense, so they are stored as bitmaps with one 64-bit word per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    getbit,
    length,
    lit,
    pmod,
    sequence,
    shiftleft,
    when,
)

from tickloom.functions.expressions import floor_div
from tickloom.operators.series import SegmentedSeries
from tickloom.schemas import MESSAGE_KEY
from tickloom.sources.scratch import materialize

_WORD_SIZE = 64


def build_offset_bitmaps(df: DataFrame) -> DataFrame:
    """Encode the offsets of each topic and partition as one ``bits`` bitmap per ``word`` index."""
    mask = call_function("shiftleft", lit(1).cast("long"), _bit_index(col("offset")))
    by_word = df.dropna(subset=MESSAGE_KEY).groupBy(
        "topic", "partition", floor_div("offset", _WORD_SIZE).alias("word")
    )
    return by_word.agg(bit_or(mask).alias("bits"))


def bitmap_contains(offset: Column) -> Column:
    """Check whether a row from :func:`build_offset_bitmaps` contains the offset."""
    return (col("word") == floor_div(offset, _WORD_SIZE)) & (
        getbit("bits", _bit_index(offset)) == 1
    )


def find_offset_gaps(df: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between each partition's minimum and maximum offset."""
    bits = col("bits")
    base_offset = col("word") * _WORD_SIZE
    series = SegmentedSeries(
        materialize(build_offset_bitmaps(df)), ["topic", "partition"], "word"
    )
    bitmaps = series.with_neighbours(base_offset + _highest_bit(bits), "carried")

    # A gap can only end where a run of set bits starts. The previous offset is the highest one below that start.
    run_start_mask = bits.bitwiseAND(bitwise_not(shiftleft(bits, 1)))
    run_starts = F.filter(
        sequence(lit(0), lit(_WORD_SIZE - 1)),
        lambda bit: getbit(run_start_mask, bit) == 1,
    )
    lower_bits = bits.bitwiseAND(
        bitwise_not(call_function("shiftleft", lit(-1).cast("long"), col("start")))
    )
    previous_offset = when(
        lower_bits != 0, base_offset + _highest_bit(lower_bits)
    ).otherwise(col("carried"))
    offset = base_offset + col("start")
    return (
        bitmaps.withColumn("start", explode(run_starts))
        .select(
            "topic",
            "partition",
            (previous_offset + 1).alias("gap_start"),
            (offset - 1).alias("gap_end"),
        )
        .withColumn("missing_offsets", col("gap_end") - col("gap_start") + 1)
        .filter(col("missing_offsets") > 0)
    )


def _bit_index(offset: Column) -> Column:
    return pmod(offset, lit(_WORD_SIZE)).cast("int")


def _highest_bit(bits: Column) -> Column:
    return length(F.bin(bits)) - 1
