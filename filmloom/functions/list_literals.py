"""Parsing of the catalog's non-JSON list literals, such as [{'id': 7, 'name': "Ava's"}]."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    exists,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    try_element_at,
    when,
)

from filmloom.functions.conversions import INTEGER_PATTERN, whole_number

# Possessive quantifiers prevent a stack overflow on long lists.
_STRING_PATTERN = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_PAIR_PATTERN = (
    rf"({_STRING_PATTERN})\s*+:\s*+({_STRING_PATTERN}|{INTEGER_PATTERN}|None)"
)
_ENTRY_PATTERN = rf"\{{\s*+(?:{_PAIR_PATTERN}\s*+(?:,\s*+{_PAIR_PATTERN}\s*+)*+)?+\}}"
_LITERAL_PATTERN = rf"\A\s*+(?:{_ENTRY_PATTERN}|\[\s*+(?:{_ENTRY_PATTERN}\s*+(?:,\s*+{_ENTRY_PATTERN}\s*+)*+)?+\])\s*+\z"


def _find_all(text: Column, pattern: str, group: int) -> Column:
    return regexp_extract_all(text, lit(f"(?s){pattern}"), group)


def extract_entries(literal: Column) -> Column:
    """Extract each entry's raw text, or null if `literal` is not an entry or a list of entries.

    Values must be quoted strings, None, or 64-bit integers.
    """
    numbers = array_remove(
        _find_all(literal, rf"{_STRING_PATTERN}|({INTEGER_PATTERN})", 1), ""
    )
    overflows = literal.rlike("[0-9]{19}") & exists(
        numbers, lambda n: whole_number(n).isNull()
    )
    return when(
        literal.rlike(f"(?s){_LITERAL_PATTERN}") & ~overflows,
        _find_all(literal, _ENTRY_PATTERN, 0),
    )


def extract_key_value_pairs(entry: Column) -> Column:
    """Parse an entry into an array of structs holding the raw `key` and `value` text."""
    return arrays_zip(
        _find_all(entry, _PAIR_PATTERN, 1).alias("key"),
        _find_all(entry, _PAIR_PATTERN, 2).alias("value"),
    )


def _get_raw_value(pairs: Column, key: str) -> Column:
    matches = F.filter(pairs, lambda pair: pair["key"].isin(f"'{key}'", f'"{key}"'))
    return try_element_at(matches, lit(-1))["value"]


def get_integer_value(pairs: Column, key: str) -> Column:
    """Return the integer value for `key`, or null if it is missing or not an integer."""
    return _get_raw_value(pairs, key).try_cast("bigint")


def get_string_value(pairs: Column, key: str) -> Column:
    """Return the unescaped string value for `key`, or null if it is missing or not a string."""
    quoted = regexp_substr(_get_raw_value(pairs, key), lit(r"""(?s)\A['"].*"""))
    return regexp_replace(quoted, r"""\A.|\\(['"\\])|['"]\z""", "$1")
