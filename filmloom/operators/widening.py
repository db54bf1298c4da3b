"""Wide tables whose columns are inferred from the data."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    count,
    explode,
    from_json,
    inline,
    lit,
    map_keys,
    to_json,
    transform_keys,
    transform_values,
)
from pyspark.sql.types import StringType

from filmloom.functions.json_values import text_of
from filmloom.operators.records import UNLIMITED_JSON_OPTIONS, column_name, struct_of
from filmloom.workspace import checkpoint, stage


class Pivot:
    """A pivot table counting non-null `counted` values by `index` and the numeric `column`."""

    def __init__(self, rows: DataFrame, index: str, column: str, counted: str) -> None:
        self._index, self._column = index, column
        self._counts = checkpoint(
            rows.groupBy(index, column).agg(count(counted).alias("n"))
        )
        values = sorted(
            row[0] for row in self._counts.select(column).distinct().collect()
        )
        self._values = {
            f"{column}_{np.format_float_positional(v, trim='0')}": v for v in values
        }

    @property
    def fields(self) -> list[str]:
        """The pivot column names, such as `rating_4.0`, in ascending order of value."""
        return list(self._values)

    def wide(self, fields: Sequence[str]) -> DataFrame:
        """Return one row per index with a count column for each of `fields`, defaulting to 0."""
        if not fields:
            return self._counts.select(self._index)
        values = [self._values[label] for label in fields]
        pivoted_df = (
            self._counts.groupBy(self._index).pivot(self._column, values).sum("n")
        )
        return pivoted_df.toDF(self._index, *fields).selectExpr(
            self._index, *map(zero_if_null, fields)
        )


def pivot_counts(rows: DataFrame, index: str, column: str, counted: str) -> DataFrame:
    """Return the full `Pivot` as a single DataFrame, regardless of the number of columns."""
    pivot = Pivot(rows, index, column, counted)
    return pivot.wide(pivot.fields)


def zero_if_null(column: str) -> str:
    """Return SQL that replaces nulls in `column` with 0. Unlike `fillna`, it allows dotted names."""
    return f"coalesce(`{column}`, 0) AS `{column}`"


class RecordCells:
    """The values of parsed records as strings. `fields` lists the keys, most frequent first."""

    def __init__(self, records: DataFrame, index: str) -> None:
        string_values = transform_values("record", lambda _, value: text_of(value))
        self._index = index
        self._cells = stage(
            records.select(index, string_values.alias("texts")), "cells"
        )
        keys_df = self._cells.select(explode(map_keys("texts")).alias("key"))
        key_counts = dict(keys_df.groupBy("key").count().collect())
        self.fields = sorted(key_counts, key=lambda key: (-key_counts[key], key))

    def wide(self, fields: Sequence[str]) -> DataFrame:
        """Return one row per record with a string column per field, named by `column_name`."""
        # A JSON round trip maps each value to its column by hash lookup. Looking up every key in
        # the map would be O(keys * entries). The prefix avoids collisions with Spark's reserved names.
        prefixed_map = transform_keys("texts", lambda key, _: concat(lit("key "), key))
        schema = struct_of((f"key {key}" for key in fields), StringType())
        row_struct = from_json(to_json(prefixed_map), schema, UNLIMITED_JSON_OPTIONS)
        field_cols = [inline(array(row_struct))] if fields else []
        return self._cells.select(self._index, *field_cols).toDF(
            self._index, *map(column_name, fields)
        )
