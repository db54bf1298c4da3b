"""Deduplicate to the first or last row per key.

These use aggregations rather than windows, so rows are partially aggregated before the shuffle and
a heavily duplicated key costs no more than any other. Null is treated as a regular key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, max_by, min_by, struct


def _one_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None,
) -> DataFrame:
    count_cols = [count_as] if count_as else []
    selected_row = agg_func(struct("*"), struct(*order_by)).alias("_chosen")
    deduped = df.groupBy(*keys).agg(
        selected_row, *(count("*").alias(name) for name in count_cols)
    )
    return deduped.select("_chosen.*", *count_cols)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the earliest row per key, optionally with the key's row count as `count_as`.

    Entire rows are shuffled, so select only the required columns first.
    """
    return _one_per_key(min_by, df, keys, order_by, count_as)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row per key; otherwise the same as `first_per_key`."""
    return _one_per_key(max_by, df, keys, order_by, count_as)
