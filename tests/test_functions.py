"""Tests for column expressions. The malformed JSON is synthetic test data."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct

from tests.compare import collect_dicts
from tickloom.functions import prices, times
from tickloom.functions.expressions import floor_div, null_safe_isin, nulls_last
from tickloom.functions.payloads import is_json, parse_snapshot, decode_utf8
from tickloom.schemas import TICK_SCHEMA
from tickloom.sources.tables import create_local_dataframe

# Each example runs a Spark job, so use a few long lists of values and disable shrinking.
few_large_examples = settings(
    max_examples=15,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)


def evaluate(spark, expression, data_type, values):
    """Evaluate ``expression`` over ``values``, loaded as column ``x``, and return the results."""
    df = create_local_dataframe(spark, [[value] for value in values], f"x {data_type}")
    return [row["y"] for row in collect_dicts(df.select(expression.alias("y")))]


def test_equivalent_iso_formats_parse_to_same_timestamp(spark):
    iso_strings = [
        "2024-04-01T10:15:00Z",
        "2024-04-01T10:15:00.000Z",
        "2024-04-01T07:15:00.000-03:00",
        "2024-04-01T10:15:00.000000+00:00",
        "2024-04-01T15:45:00+0530",
        "2024-04-01T12:15+02",
        "2024-04-01 10:15:00",
        "2024-04-01T10:15",
    ]
    assert set(
        evaluate(spark, times.parse_iso_timestamp("x"), "string", iso_strings)
    ) == {datetime(2024, 4, 1, 10, 15)}


def test_invalid_or_partial_timestamps_parse_to_null(spark):
    values = [
        None,
        "",
        "now",
        "2024",
        "2024-04-01",
        "10:15:00",
        "31/03/2024 10:15",
        "1711880100",
    ]
    values += [
        "2024-02-30T00:00:00Z",
        "2024-04-01T25:00:00Z",
        "2024-04-01T10:15:00 CET",
        "2024-04-01T10:15:00Z\n",
    ]
    assert set(evaluate(spark, times.parse_iso_timestamp("x"), "string", values)) == {
        None
    }


@few_large_examples
@given(st.lists(st.datetimes(datetime(1600, 1, 1), datetime(9000, 1, 1)), min_size=20))
def test_calendar_fields_use_utc(spark, timestamps):
    label = times.hour_label(times.epoch_hour("x"))
    fields = struct(
        times.utc_date("x").alias("date"),
        times.utc_time("x").alias("time"),
        label.alias("label"),
        (times.label_to_epoch_hour(label) == times.epoch_hour("x")).alias("reversible"),
    )
    assert evaluate(spark, fields, "timestamp", timestamps) == [
        {
            "date": ts.date(),
            "time": f"{ts:%H:%M:%S}",
            "label": f"{ts:%Y-%m-%d %H}",
            "reversible": True,
        }
        for ts in timestamps
    ]


def test_floor_division_is_exact(spark):
    values = [-11, -10, -1, 0, 9, 10, 2**62 + 9]
    assert evaluate(spark, floor_div("x", 10), "long", values) == [
        value // 10 for value in values
    ]


def test_nulls_compare_last(spark):
    assert evaluate(
        spark, nulls_last(["x"]) > nulls_last([lit(5)]), "int", [4, 6, None]
    ) == [False, True, True]


@pytest.mark.parametrize(
    "options", [[], [None], [date(2024, 1, 1)], [date(2024, 1, 1), None]]
)
def test_null_safe_isin_never_returns_null(spark, options):
    values = [date(2024, 1, 1), date(2024, 1, 2), None]
    assert evaluate(spark, null_safe_isin("x", options), "date", values) == [
        value in options for value in values
    ]


def reference_decode(value: bytes):
    """Return the expected JSON validity flag and ticks, using Python's JSON parser as the reference."""

    def reject_constant(constant):
        raise ValueError(constant)

    def extract_field(element, name):
        field_value = element.get(name)
        if name == "current_price":
            return float(field_value) if type(field_value) in (int, float) else None
        return field_value if field_value is None else str(field_value)

    try:
        document = json.loads(value.decode(), parse_constant=reject_constant)
    except ValueError:
        return {"is_json": False, "ticks": None}
    elements = [document] if isinstance(document, dict) else document
    if not isinstance(elements, list) or not all(
        e is None or isinstance(e, dict) for e in elements
    ):
        return {"is_json": True, "ticks": None}
    return {
        "is_json": True,
        "ticks": [
            e if e is None else {n: extract_field(e, n) for n in TICK_SCHEMA.names}
            for e in elements
        ],
    }


text_fields = st.none() | st.text(max_size=6) | st.integers(-999, 999)
edge_case_prices = st.sampled_from([None, 3, "1.5", "NaN", "", True, [1], {}])
price_fields = st.floats(allow_nan=False, allow_infinity=False) | edge_case_prices
ticks = st.fixed_dictionaries(
    {},
    optional={
        "id": text_fields,
        "current_price": price_fields,
        "name": text_fields,
        "ID": st.just({"id": "x"}),
    },
)
documents = (
    ticks
    | st.lists(ticks | st.none(), max_size=3)
    | st.lists(ticks | text_fields, max_size=2)
    | text_fields
)
encoded_payloads = st.builds(
    lambda value, escape: json.dumps(value, ensure_ascii=escape).encode(),
    documents,
    st.booleans(),
)
corrupted_payloads = st.builds(
    lambda value, trim_start, trim_end, suffix: value[
        trim_start : len(value) - trim_end
    ]
    + suffix,
    encoded_payloads,
    st.integers(0, 1),
    st.integers(0, 9),
    st.sampled_from([b"", b" ", b"]", b"}", b",", b",null", b"{}", b"\xff"]),
)


@few_large_examples
@given(st.lists(encoded_payloads | corrupted_payloads, min_size=40))
@example(
    [
        b'{"id": "a"}, null]',
        b"null, null]",
        rb'{"id": "a", "name": "\{}',
        b'[{"id": "a", "name": "cut\n}]',
    ]
)
@example(
    [
        b'[{"id":"a"}]' + b",null" * null_count + suffix
        for null_count in (1, 2, 7)
        for suffix in (b"] junk", b" ]")
    ]
)
@example(
    [
        b'{"id":"a","symbol":"b","name":"c","current_price":1,"last_updated":"d"},null]',
        b'[{"id":"null]"},null]',
    ]
)
def test_snapshot_decoding_matches_strict_json_parser(spark, values):
    text = decode_utf8("x")
    decoded = struct(
        is_json(text).alias("is_json"), parse_snapshot(text).alias("ticks")
    )
    assert evaluate(spark, decoded, "binary", values) == [
        reference_decode(value) for value in values
    ]


@pytest.mark.parametrize(
    "number",
    ["1711880100.25", "12345678901234567890.5", "1.50", "1e3", "-0", "1E+999", "7"],
)
def test_number_in_string_field_is_preserved_verbatim(spark, number):
    element = f'{{"id": {number}, "name": "\\"id\\":1.0", "current_price": 1.50, "last_updated" :{number}}}'
    expected = {
        "id": number,
        "symbol": None,
        "name": '"id":1.0',
        "current_price": 1.5,
        "last_updated": number,
    }
    assert (
        evaluate(spark, parse_snapshot("x"), "string", [element, f"[{element}]"])
        == [[expected]] * 2
    )


amounts = st.floats(-1e17, 1e17) | st.floats(allow_nan=False, allow_infinity=False)


@few_large_examples
@given(
    st.lists(amounts | st.integers(-9999, 9999).map(lambda n: n / 1000), min_size=40)
)
@example(
    [
        987654321098765.4,
        999999999999.995,
        1e12 + 0.998,
        1e12 + 0.125,
        -1e23,
        2.0**70,
        1.7976931348623157e308,
    ]
)
def test_format_price_rounds_from_exact_binary_value(spark, values):
    assert evaluate(spark, prices.format_price("x"), "double", values) == [
        f"R$ {value:,.2f}" for value in values
    ]


def test_format_change_uses_thousands_separator_only_for_amount(spark):
    formatted = evaluate(
        spark, prices.format_change("x", "x"), "double", [-1010.0, -0.001, -0.0, None]
    )
    assert formatted == [
        "-1,010.00 (-1010.00%)",
        "-0.00 (-0.00%)",
        "-0.00 (-0.00%)",
        None,
    ]


def test_round_to_cents_rounds_half_up_and_returns_null_on_overflow(spark):
    rounded = evaluate(
        spark, prices.round_to_cents("x"), "double", [1.005, 0.125, 1e17]
    )
    assert rounded == [Decimal("1.01"), Decimal("0.13"), None]


def test_chart_title_and_card_label_formatting(spark):
    assert evaluate(spark, prices.chart_title("x"), "string", ["éa B-C", ""]) == [
        "Tendência: Éa b-c",
        "Tendência: ",
    ]
    assert evaluate(spark, prices.card_label("x"), "string", ["a-b"]) == ["A-B (Hoje)"]
