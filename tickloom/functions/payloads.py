"""Strict JSON parsing and serialization for message values and raw lines."""

import re
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    isnull,
    lit,
    ltrim,
    map_keys,
    map_values,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tickloom.functions.expressions import ColumnOrName, bind, column
from tickloom.schemas import STRING, TICK_SCHEMA

# Disable the non-standard JSON extensions that Spark accepts by default.
STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_JSON_WHITE_SPACE = " \t\r\n"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'

# Matches Spark's output when it reformats a JSON number while parsing it into a string field.
_REFORMATTED_NUMBER = r'\A(?:-?\d+\.\d+(?:E-?\d+)?|0|"-?Infinity")\z'


def decode_utf8(value: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(column(value).cast("string"))


def to_json_bytes(value: ColumnOrName) -> Column:
    """Serialize the value as UTF-8 JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"}).cast("binary")


def parse_json(text: ColumnOrName, schema: DataType) -> Column:
    """Parse exactly one JSON value, returning null for malformed input, trailing content or the wrong structure.

    Within an object, a field of the wrong type becomes null and the other fields are kept. Spark handles a syntax
    error inside a field the same way, so the few results that contain a null field get an extra syntax check.
    Numbers in string fields keep their original formatting, which requires reparsing the few values affected.
    """

    def validate(parsed: Column) -> Column:
        value = get(parsed, 0)
        needs_check = _any_field(
            value, schema, _field_names(schema), isnull
        ) | _may_contain_sentinel(text)
        return when(
            _reached_sentinel(parsed, 1) & (~needs_check | is_json(text)),
            _preserve_number_literals(value, text, schema),
        )

    return bind(_parse_with_sentinel(text, schema, 1), validate)


def is_json(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one valid JSON value of any type."""

    def check_sentinel(n_nulls: int) -> Column:
        return bind(
            _parse_with_sentinel(text, STRING, n_nulls),
            lambda parsed: _reached_sentinel(parsed, n_nulls),
        )

    return coalesce(
        check_sentinel(1) & (~_may_contain_sentinel(text) | check_sentinel(2)),
        lit(False),
    )


def parse_snapshot(text: ColumnOrName, element_type: DataType = TICK_SCHEMA) -> Column:
    """Parse a snapshot (a JSON array of objects and nulls, or a single object) into an array, or null if invalid."""

    def parse_elements(snapshot: Column) -> Column:
        wrapped_object = bind(
            parse_json(snapshot, element_type),
            lambda obj: when(obj.isNotNull(), array(obj)),
        )
        is_object = ltrim(snapshot, lit(_JSON_WHITE_SPACE)).startswith("{")
        return when(is_object, wrapped_object).otherwise(
            parse_json(snapshot, ArrayType(element_type))
        )

    return bind(column(text), parse_elements)


def extract_field_signatures(text: ColumnOrName) -> Column:
    """Extract each snapshot element's field ``names`` and the first character of each value (``initials``).

    Values are parsed as strings. Every JSON string, including keys, is first prefixed with an apostrophe to distinguish
    ``"1.5"`` from ``1.5``. (The variant type could also distinguish them, but it rejects duplicate keys.)
    """

    def to_signature(element: Column) -> Column:
        first_chars = transform(
            map_values(element), lambda value: substring(value, 1, 1)
        )
        return struct(
            map_keys(element).alias("names"),
            array_join(first_chars, "", "n").alias("initials"),
        )

    return transform(
        parse_snapshot(
            regexp_replace(text, _JSON_STRING, "\"'$1"), MapType(STRING, STRING)
        ),
        to_signature,
    )


def field_types(names: ColumnOrName, first_chars: ColumnOrName) -> Column:
    """Convert a field signature to ``(field_name, json_type)`` pairs, keeping the last occurrence of duplicate keys."""

    def infer_field_type(name: Column, index: Column) -> Column:
        first_char = substr(first_chars, index + 1, lit(1))
        json_type = (
            when(first_char == "'", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char == "n", "null")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        is_last = ~array_contains(F.slice(names, index + 2, size(names)), name)
        return when(
            is_last,
            struct(
                substr(name, lit(2)).alias("field_name"), json_type.alias("json_type")
            ),
        )

    return F.filter(transform(names, infer_field_type), lambda field: field.isNotNull())


def _parse_with_sentinel(text: ColumnOrName, schema: DataType, n_nulls: int) -> Column:
    """Parse the text as the first element of a wrapper array that ends with a sentinel of ``n_nulls`` nulls.

    On its own, ``from_json`` stops after the first value and ignores trailing content. The sentinel is found at the
    expected position only if the text holds exactly one value, or if it closes the wrapper array itself. Text that
    closes the array cannot pass the check for two different sentinel lengths.
    """
    wrapped_json = concat(lit("["), text, lit(",null" * n_nulls + "]"))
    return from_json(wrapped_json, ArrayType(schema), STANDARD_JSON)


def _reached_sentinel(parsed: Column, n_nulls: int) -> Column:
    return (size(parsed) == 1 + n_nulls) & get(parsed, n_nulls).isNull()


def _may_contain_sentinel(text: ColumnOrName) -> Column:
    return column(text).contains("null") & column(text).rlike(r"null\s*]")


def _preserve_number_literals(
    value: Column, text: ColumnOrName, schema: DataType
) -> Column:
    """Return ``value``, or reparse with the numbers in string fields quoted if Spark may have reformatted one."""
    string_fields = _field_names(schema, STRING)
    if not string_fields:
        return value
    needs_reparse = _any_field(value, schema, string_fields, _is_possibly_reformatted)
    number_field_pattern = (
        rf'("(?:{"|".join(map(re.escape, string_fields))})"\s*:\s*)(-?\d[-+.\deE]*)'
    )
    quoted_json = regexp_replace(text, number_field_pattern, '$1"$2"')
    return when(needs_reparse, from_json(quoted_json, schema, STANDARD_JSON)).otherwise(
        value
    )


def _is_possibly_reformatted(field: Column) -> Column:
    """Detect a possibly reformatted number. Two cheap checks skip the regex for the common cases, words and times."""
    return (field < ":") & ~field.contains(":") & field.rlike(_REFORMATTED_NUMBER)


def _field_names(schema: DataType, data_type: DataType | None = None) -> list[str]:
    """Return the field names of a struct or array of structs, optionally filtered by ``data_type``."""
    element_type = schema.elementType if isinstance(schema, ArrayType) else schema
    fields = element_type.fields if isinstance(element_type, StructType) else []
    return [field.name for field in fields if data_type in (None, field.dataType)]


def _any_field(
    value: Column,
    schema: DataType,
    names: list[str],
    predicate: Callable[[Column], Column],
) -> Column:
    def has_matching_field(element: Column) -> Column:
        return reduce(or_, (predicate(element[name]) for name in names), lit(False))

    return (
        exists(value, has_matching_field)
        if isinstance(schema, ArrayType)
        else has_matching_field(value)
    )
