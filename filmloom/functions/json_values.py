"""Accessors for scraped values stored in VARIANT columns.

A missing key is SQL null, while a key set to JSON null is a variant null. The film rules
depend on this distinction.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    create_map,
    is_variant_null,
    lit,
    schema_of_variant,
    substring_index,
    to_json,
    transform,
    when,
)

# Maps Spark variant type names to JSON type names. All other types are numeric.
_JSON_TYPE_NAMES = {
    "STRING": "string",
    "ARRAY": "list",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "VOID": "null",
}


def has_non_null_value(value: Column) -> Column:
    """Return whether the key is present and its value is not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def kind_of(value: Column) -> Column:
    """Return the JSON type name, or null for a missing key.

    The name is one of 'string', 'list', 'number', 'boolean', 'object' or 'null'.
    """
    type_map = create_map(
        *(lit(name) for pair in _JSON_TYPE_NAMES.items() for name in pair)
    )
    type_name = substring_index(schema_of_variant(value), "<", 1)
    return when(value.isNotNull(), coalesce(type_map[type_name], lit("number")))


def items_of(value: Column) -> Column:
    """Convert a list or single value to a string array. Non-string items become compact JSON."""
    items = coalesce(
        value.try_cast("array<string>"),
        when(has_non_null_value(value), array(value.cast("string"))),
    )
    return transform(items, lambda item: coalesce(item, lit("null")))


def text_of(value: Column) -> Column:
    """Convert the value to a string, joining list items with a single space."""
    joined = array_join(value.try_cast("array<string>"), " ", null_replacement="null")
    return coalesce(joined, value.cast("string"))


def json_of(value: Column) -> Column:
    """Serialize the value to compact JSON, using 'null' for a missing key.

    Unlike a variant, the result can be used as a grouping key.
    """
    return coalesce(to_json(value), lit("null"))
