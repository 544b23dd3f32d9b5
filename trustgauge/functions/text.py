"""Parsing and normalization of free-text names, flags, numbers and check statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from trustgauge.functions.columns import ColumnOrName, as_column, typed_lit, is_true

# The characters with Unicode's White_Space property.
ASCII_WHITE_SPACE = "\t\n\v\f\r "
WHITE_SPACE = (
    ASCII_WHITE_SPACE
    + "\x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Accepted lowercase values for flags and check statuses.
TRUE_STRINGS = ("t", "true", "y", "yes", "1")
FALSE_STRINGS = ("f", "false", "n", "no", "0")
BOOLEAN_MAPPING = dict.fromkeys(TRUE_STRINGS, True) | dict.fromkeys(
    FALSE_STRINGS, False
)
STATUS_MAPPING = {
    "pass": "Pass",
    "passed": "Pass",
    "partial": "Partial",
    "partially": "Partial",
    "fail": "Fail",
    "failed": "Fail",
}

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
PADDED_DECIMAL_PATTERN = rf"^ *{DECIMAL_PATTERN} *\z"


def normalize_name(text: ColumnOrName) -> Column:
    """Lowercase a dataset name and trim spaces. Other whitespace is preserved."""
    return lower(trim(text))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def strip_bom(text: ColumnOrName) -> Column:
    return regexp_replace(text, r"^\uFEFF", "")


def keyword(text: ColumnOrName) -> Column:
    """Strip and lowercase a user-entered parameter for comparison with known keywords."""
    return lower(strip(text))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether `text` is null, empty or only whitespace."""
    return ~is_true(as_column(text).rlike(r"\P{IsWhite_Space}"))


def null_if_empty(text: ColumnOrName) -> Column:
    text = as_column(text)
    return when(text != "", text)


def default_if_empty(text: ColumnOrName, default: str) -> Column:
    """Replace null or empty strings with `default`."""
    return null_if_empty(text).otherwise(default)


def parse_flag(text: ColumnOrName) -> Column:
    """Parse a boolean from values such as yes, F or 1; null for unrecognized values."""
    return typed_lit(BOOLEAN_MAPPING, "MAP<STRING, BOOLEAN>")[
        lower(btrim(text, lit(ASCII_WHITE_SPACE)))
    ]


def parse_flag_or_false(text: ColumnOrName) -> Column:
    """Like `parse_flag`, but treat null input as false. Invalid values still return null so they can be detected."""
    return parse_flag(coalesce(text, lit("false")))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse decimal notation as a double; null for anything else, including NaN and Infinity."""
    text = as_column(text)
    return when(text.rlike(PADDED_DECIMAL_PATTERN), text.try_cast("double"))


def normalize_status(text: ColumnOrName) -> Column:
    """Map already trimmed text to Pass, Partial or Fail, ignoring case. Anything else becomes Unknown."""
    return coalesce(
        typed_lit(STATUS_MAPPING, "MAP<STRING, STRING>")[lower(text)], lit("Unknown")
    )
