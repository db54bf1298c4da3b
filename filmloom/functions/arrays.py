"""Array expressions that avoid quadratic cost in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    call_function,
    get,
    greatest,
    lit,
    log2,
    sequence,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if a lambda in `body` reuses it."""
    return transform(array(value), body)[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count sorted array elements less than `value` by binary search. Return 0 for null input."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    highest_bit = log2(greatest(array_size(sorted_array), lit(1)) + 0.5).cast("int")
    return aggregate(sequence(highest_bit, lit(0)), lit(0), search_step)


def sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Return whether a nullable sorted array contains `value`, which must not be null."""
    return let(
        value, lambda x: get(sorted_array, count_below(sorted_array, x)).eqNullSafe(x)
    )
