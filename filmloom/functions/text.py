"""Free text matching and normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    octet_length,
    reflect,
    regexp_replace,
    substring_index,
    try_divide,
    when,
)

# Unicode whitespace. Java's \s misses the non-breaking space, which is common in scraped pages.
SPACE = r"\p{IsWhite_Space}"


def contains_pattern(text: Column, pattern: str) -> Column:
    """Return whether `text` contains `pattern`, ignoring case. LF is the only line terminator."""
    return text.rlike(f"(?iud){pattern}")


def is_blank(text: Column) -> Column:
    """Return whether `text` is null or empty."""
    return text.isNull() | (text == "")


def is_null_or_different(left: Column, right: Column) -> Column:
    """Return whether the values differ or either is null."""
    return coalesce(left != right, lit(True))


def is_null_or_not_in(value: Column, allowed: tuple[str, ...]) -> Column:
    """Return whether `value` is null or not in `allowed`."""
    return value.isNull() | ~value.isin(*allowed)


def shape_of(text: Column) -> Column:
    """The layout of a text: '$21.5 million' has the shape '$9.9 a'."""
    for pattern, replacement in (("[0-9]+", "9"), (r"\p{L}+", "a"), (f"{SPACE}+", " ")):
        text = regexp_replace(text, pattern, replacement)
    return text


def fold(text: Column) -> Column:
    """Normalize `text` to lowercase NFC, keeping only letters and digits."""
    # Spark has no Unicode normalization function, so use its bundled ICU library. The call is
    # slow, so skip it for ASCII text.
    normalized = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    normalized = when(octet_length(text) > length(text), normalized).otherwise(text)
    return regexp_replace(lower(normalized), r"[^\p{L}0-9]+", "")


def title_key(title: Column) -> Column:
    """Normalize a title for matching, dropping any parenthetical suffix such as '(1999 film)'."""
    return fold(substring_index(title, "(", 1))


def similarity(left: Column, right: Column) -> Column:
    """Return Levenshtein similarity (1 - distance / max length), or null if both are empty."""
    max_length = greatest(length(left), length(right))
    return 1 - try_divide(levenshtein(left, right), max_length)
