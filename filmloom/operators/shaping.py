"""Helpers for building and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def alias_columns(columns: Mapping[str, Any]) -> list[Column]:
    """Alias each column or literal with its name in the mapping."""
    return [lit(value).alias(name) for name, value in columns.items()]


def explode_rows(row_specs: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator column that expands each input row into one row per spec.

    All specs must define the same columns. Their values may be aggregates, so a multi-row report
    can be computed in a single pass over its input.
    """
    return inline(array(*(struct(*alias_columns(spec)) for spec in row_specs)))


def with_columns_evaluated_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each only once per row.

    Predicate pushdown inlines a projected expression into every later filter that references it,
    which multiplies the cost of parsing. Spark never pushes a filter below the generator that
    produces its column.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    # A separate projection lets Spark eliminate common subexpressions and estimate the new row size.
    projected_df = rows.select(*other_cols, *alias_columns(columns))
    return projected_df.select(
        *other_cols, expr(f"inline(array(struct({', '.join(columns)})))")
    )


def stack(*dfs: DataFrame) -> DataFrame:
    """Union `dfs` by name. They must have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def to_arrow_table(rows: Iterable[Sequence[Any]], schema: str) -> pa.Table:
    """Convert a small collection of rows to an Arrow table using a Spark DDL schema."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame that can be read without a Python worker."""
    return spark.createDataFrame(
        to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )
