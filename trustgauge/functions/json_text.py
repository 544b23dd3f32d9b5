"""Strict JSON parsing with Spark's built-in parser.

By default, `from_json` accepts single quotes and NaN, ignores trailing content after the first value, and
returns partial results for malformed input. Corrupt payloads must not raise a dataset's score, so these
functions accept input only if all of it is valid JSON.

Values are returned "as text": strings are unquoted and other values become compact JSON, with numbers in their
original notation. The parser reformats decimals as doubles, so the few that would change are quoted first.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    get_json_object,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from trustgauge.functions.columns import (
    ColumnOrName,
    as_column,
    typed_lit,
    is_true,
    bind_once,
)
from trustgauge.functions.sql_text import quote_name

STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "damaged",
}

# The input is parsed as the first element of an array, followed by an end sentinel. The sentinel is the second element
# only if the input is exactly one complete value. The key used for both the array and the sentinel is random,
# so a payload can't redefine the array or inject its own sentinel.
SENTINEL = f"_{secrets.token_hex(6)}"
_END_SENTINEL = '{"' + SENTINEL + '":1}'
BEFORE_TEXT = '{"' + SENTINEL + '":['
AFTER_TEXT = "," + _END_SENTINEL + "]}"

_TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# Java regexes for JSON tokens. They never backtrack, so long inputs match in linear time without growing the stack.
_STRING_PATTERN = (
    r'"(?>[^"\\\x00-\x1f]*(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*)*+)"'
)
_NUMBER_PATTERN = r"(?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"
_BRACKET_PREFIXED_STRING_PATTERN = r'"(?:[\[{]|\\u00[57][bB])'

# Patterns for a parsed double, and for numbers that the parser may reformat: those with an exponent, trailing
# zeros or many digits, and those that are very small or large.
PARSED_DOUBLE_PATTERN = r"\d\.\d|Infinity"
REFORMATTED_NUMBER_PATTERN = r"[.eE](?<=\d.)(?:(?<!\.)[+-]?\d++|(?:000|(?<=\d{8}.))\d*+|\d++(?<=\d0|\d{8}))\s*+(?:[,\]}]|\z)"
# A (pattern, replacement) pair that wraps each float in sentinel-tagged quotes, and a pattern that matches those quotes.
QUOTE_FLOATS_SUBSTITUTION = (
    rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|-?\d++(?![.eE]))*+)({_NUMBER_PATTERN})',
    f'$1"{SENTINEL}<$2>{SENTINEL}"',
)
SENTINEL_QUOTES_PATTERN = f'"?{SENTINEL}<|>{SENTINEL}"?'


def build_struct_ddl(keys: Iterable[str], value_type: str = "STRING") -> str:
    """Build the DDL for a struct with one field per distinct key."""
    return (
        "STRUCT<"
        + ", ".join(f"{quote_name(key)}: {value_type}" for key in dict.fromkeys(keys))
        + ">"
    )


def _parse_single_value(
    text: ColumnOrName, value_type: str, is_end_sentinel: Callable[[Column], Column]
) -> Column:
    """Return an array of the parsed value and the sentinel; null unless `text` is exactly one value of `value_type`."""

    def validate(parsed: Column) -> Column:
        items = parsed[SENTINEL]
        return when(
            parsed["damaged"].isNull()
            & (size(items) == 2)
            & is_end_sentinel(get(items, 1)),
            items,
        )

    wrapped = concat(lit(BEFORE_TEXT), text, lit(AFTER_TEXT))
    return bind_once(
        from_json(
            wrapped, f"{SENTINEL} ARRAY<{value_type}>, damaged STRING", STRICT_OPTIONS
        ),
        validate,
    )


def _strip_sentinel_quotes(value: Column) -> Column:
    return regexp_replace(value, SENTINEL_QUOTES_PATTERN, "")


def parse_object_fields(text: ColumnOrName, keys: Iterable[str]) -> Column:
    """Parse the given top-level keys into a struct of strings; null unless `text` is a valid JSON object.

    The input is reparsed only if one of these values contains a number that the parser may have reformatted.
    """
    text, keys = as_column(text), [*dict.fromkeys(keys), SENTINEL]

    def reparse(quoted: Column) -> Column:
        return struct(
            *[
                _strip_sentinel_quotes(get_json_object(quoted, f"$['{key}']")).alias(
                    key
                )
                for key in keys
            ]
        )

    def restore_number_format(fields: Column) -> Column:
        needs_reparse = fields.cast("string").rlike(PARSED_DOUBLE_PATTERN) & text.rlike(
            REFORMATTED_NUMBER_PATTERN
        )
        return when(
            needs_reparse,
            bind_once(regexp_replace(text, *QUOTE_FLOATS_SUBSTITUTION), reparse),
        ).otherwise(fields)

    return bind_once(
        _parse_single_value(
            text, build_struct_ddl(keys), lambda item: item[SENTINEL] == "1"
        )[0],
        restore_number_format,
    )


def parse_object_as_map(text: ColumnOrName) -> Column:
    """Like `parse_object_fields`, but return a map of all top-level keys. Duplicate keys are preserved."""
    return _parse_single_value(
        text, "MAP<STRING, STRING>", lambda item: item[SENTINEL] == "1"
    )[0]


def _infer_json_type(text: ColumnOrName) -> Column:
    types = typed_lit(_TYPE_BY_FIRST_CHARACTER, "MAP<STRING, STRING>")
    return coalesce(types[regexp_extract(text, r"\S", 0)], lit("number"))


def json_type(text: ColumnOrName) -> Column:
    """Return the JSON type: object, array, string, number, boolean or 'null'; SQL null if `text` isn't valid JSON."""
    return when(
        _parse_single_value(
            text, "STRING", lambda item: item == _END_SENTINEL
        ).isNotNull(),
        _infer_json_type(text),
    )


def array_elements(text: ColumnOrName) -> Column:
    """Return the elements of a JSON array as text. Assumes the input is valid."""
    return from_json(text, "ARRAY<STRING>", STRICT_OPTIONS)


def parse_array_fields(text: ColumnOrName, keys: Iterable[str]) -> Column:
    """Parse the given keys of a valid JSON object into a struct of string arrays; non-array values become null."""
    return from_json(text, build_struct_ddl(keys, "ARRAY<STRING>"), STRICT_OPTIONS)


def mask_string_values(text: ColumnOrName) -> Column:
    """Replace every JSON string value with an empty string. Invalid input stays invalid.

    Parsed as text, the string "12" and the number 12 are identical. After masking, only strings are empty,
    which lets `outlined_type` distinguish them. Unlike VARIANT, this supports duplicate keys.
    """
    return regexp_replace(
        text,
        rf'\G((?>[^"]*)(?:{_STRING_PATTERN}\s*+:[^"]*)*+){_STRING_PATTERN}',
        '$1""',
    )


def skeleton(text: ColumnOrName) -> Column:
    """Apply `mask_string_values` and zero every number, so records with the same structure yield the same text."""
    return regexp_replace(
        mask_string_values(text),
        rf'\G((?>[^"\d-]*)(?:{_STRING_PATTERN}[^"\d-]*)*+){_NUMBER_PATTERN}',
        "$1 0 ",
    )


def outlined_type(value: Column) -> Column:
    """Return the JSON type of a field or element parsed from the output of `mask_string_values`."""
    return (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .otherwise(_infer_json_type(value))
    )


def get_field_type(text: ColumnOrName, key: str) -> Column:
    """Return the JSON type of the value at `key` in a valid object, or 'null' if the key is missing."""
    return bind_once(
        from_json(mask_string_values(text), build_struct_ddl([key]), STRICT_OPTIONS)[
            key
        ],
        outlined_type,
    )


def _has_no_bracket_prefixed_strings(text: ColumnOrName) -> Column:
    """Check that no string could be mistaken for an object or array. In this common case, masking can be skipped."""
    return ~as_column(text).rlike(_BRACKET_PREFIXED_STRING_PATTERN)


def is_array_field(text: ColumnOrName, fields: Column, key: str) -> Column:
    """Check whether `key` holds an array. `fields` is `parse_object_fields` of `text`, which is rarely reparsed."""
    return fields[key].startswith("[") & (
        _has_no_bracket_prefixed_strings(text) | (get_field_type(text, key) == "array")
    )


def is_truthy(text: ColumnOrName, fields: Column, key: str) -> Column:
    """Check whether `key` holds anything other than null, false, zero, "", [] or {}. The string "false" is truthy.

    `fields` is `parse_object_fields` of `text`, which is reparsed only when the value looks falsy.
    """
    value = fields[key]
    json_value = to_json(
        from_json(text, build_struct_ddl([key], "VARIANT"), STRICT_OPTIONS)[key]
    )
    looks_falsy = value.rlike(r"^(?:false|\[\]|\{\}|-?0(?:\.0+)?(?:[eE][+-]?\d+)?)\z")
    return when(looks_falsy, json_value.startswith('"')).otherwise(is_true(value != ""))


def parse_string_elements(text: ColumnOrName) -> Column:
    """Parse a valid JSON array, replacing non-string elements with null."""
    masked_elements = array_elements(mask_string_values(text))
    return zip_with(
        array_elements(text),
        masked_elements,
        lambda element, masked: when(masked == "", element),
    )


def _element_to_json(element: Column, outlined: Column) -> Column:
    quoted = regexp_replace(to_json(array(element)), r"^\[|\]\z", "")
    return when(outlined == "", quoted).otherwise(coalesce(element, lit("null")))


def extract_json_elements(
    text: ColumnOrName, parse_array: Callable[[Column], Column] = array_elements
) -> Column:
    """Extract array elements from valid JSON, each as JSON. `parse_array` locates the array and returns them as text."""

    def extract_elements(document: Column) -> Column:
        def serialize_elements(elements: Column) -> Column:
            all_objects = forall(
                elements, lambda element: element.startswith("{")
            ) & _has_no_bracket_prefixed_strings(document)
            return when(all_objects, elements).otherwise(
                zip_with(
                    elements,
                    parse_array(mask_string_values(document)),
                    _element_to_json,
                )
            )

        return bind_once(parse_array(document), serialize_elements)

    def restore_number_format(element: Column) -> Column:
        return when(
            element.contains(SENTINEL), _strip_sentinel_quotes(element)
        ).otherwise(element)

    text = as_column(text)
    quoted = when(
        text.rlike(REFORMATTED_NUMBER_PATTERN),
        regexp_replace(text, *QUOTE_FLOATS_SUBSTITUTION),
    ).otherwise(text)
    return transform(bind_once(quoted, extract_elements), restore_number_format)


def extract_json_elements_by_key(text: ColumnOrName, key: str) -> Column:
    """Apply `extract_json_elements` to the array at `key` in a valid object; null if the value isn't an array."""
    return extract_json_elements(
        text, lambda document: parse_array_fields(document, [key])[key]
    )


def to_json_record(*columns: ColumnOrName) -> Column:
    """Serialize columns to a JSON object, keeping null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
