"""Price arithmetic and display formatting."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    coalesce,
    concat,
    format_number,
    get,
    lit,
    log2,
    lower,
    lpad,
    ltrim,
    replace,
    sequence,
    substr,
    substring,
    transform,
    try_divide,
    upper,
    when,
)

from tickloom.functions.expressions import ColumnOrName, column

# Display strings for the reports and the monitor, in Brazilian Portuguese.
TREND_UP = "⬆️ SUBIR"
TREND_DOWN = "⬇️ CAIR"
CARD_LABEL_SUFFIX = " (Hoje)"
CHART_TITLE_PREFIX = "Tendência: "
CURRENCY_PREFIX = "R$ "


def percent_change(base: ColumnOrName, price: ColumnOrName) -> Column:
    """Return the percentage change from ``base`` to ``price``, or null if ``base`` is zero."""
    return try_divide(column(price) - column(base), base) * 100


def round_to_cents(price: ColumnOrName) -> Column:
    """Round the price half up to two decimal places, returning null if it does not fit ``decimal(18,2)``."""
    return column(price).try_cast("decimal(18,2)")


def trend(change: ColumnOrName) -> Column:
    """Return ``TREND_UP`` for a positive change and ``TREND_DOWN`` otherwise, including for zero and null."""
    return when(column(change) > 0, TREND_UP).otherwise(TREND_DOWN)


def card_label(asset_id: ColumnOrName) -> Column:
    """Build the label for an asset's card."""
    return concat(upper(asset_id), lit(CARD_LABEL_SUFFIX))


def chart_title(asset_id: ColumnOrName) -> Column:
    """Build the title for an asset's chart, with only the first character of the ID in upper case."""
    first = substring(asset_id, 1, 1)
    rest = substr(asset_id, lit(2))
    return concat(lit(CHART_TITLE_PREFIX), upper(first), lower(rest))


def format_price(price: ColumnOrName) -> Column:
    """Format a price, e.g. ``R$ 1,234.50``."""
    return concat(lit(CURRENCY_PREFIX), _format_two_decimals(price))


def format_change(amount: ColumnOrName, percent: ColumnOrName) -> Column:
    """Format a price change, e.g. ``-1,010.00 (-0.82%)``. Return null if either input is null."""
    percent_text = replace(_format_two_decimals(percent), lit(","), lit(""))
    return concat(_format_two_decimals(amount), lit(" ("), percent_text, lit("%)"))


def _format_two_decimals(number: ColumnOrName) -> Column:
    """Format a double to two decimal places, rounding from its exact value and preserving the sign of zero.

    Java prints only enough digits to identify a double, so large values format the integer and fraction separately.
    """
    magnitude = F.abs(number)
    fraction = magnitude % 1
    integer_text = _format_exact_integer(
        magnitude - fraction + (fraction > 0.995).cast("double")
    )
    sign = when(column(number) < 0, "-").otherwise("")
    exact_text = concat(sign, integer_text, substring(format_number(fraction, 2), 2, 3))
    return when(magnitude.between(1e12, sys.float_info.max), exact_text).otherwise(
        format_number(number, 2)
    )


def _format_exact_integer(value: Column) -> Column:
    """Format an integer-valued double with thousands separators, converting its bits to base 1000, highest first."""

    def shift_in_bit(digit_groups: Column, bit: Column) -> Column:
        is_set = value / F.pow(lit(2), bit) % 2 >= 1

        def double_with_carry(group: Column, index: Column) -> Column:
            return group * 2 % 1000 + coalesce(
                get(digit_groups, index + 1) >= 500, is_set
            ).cast("int")

        return transform(digit_groups, double_with_carry)

    n_bits = log2(value).cast("int") + 1
    zeros = array_repeat(lit(0), (n_bits / 9).cast("int") + 1)
    digit_groups = aggregate(sequence(n_bits, lit(0)), zeros, shift_in_bit)
    padded_text = array_join(
        transform(digit_groups, lambda group: lpad(group.cast("string"), 3, "0")), ","
    )
    return ltrim(padded_text, lit("0,"))
