"""Arbitrarily wide tables, stored as column groups that share a leading key column."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from filmloom.operators.shaping import stack
from filmloom.operators.widening import Pivot, RecordCells
from filmloom.sinks.tables import SnapshotTable

# Beyond a few thousand columns, Spark's generated code for a row is too large to run efficiently.
GROUP_COLUMNS = 1_000
COLUMNS_SCHEMA = "column_no int, column_group int, column_name string, field string"


def write_wide_table(table: SnapshotTable, source: Pivot | RecordCells) -> None:
    """Write one column per field of `source`, recording the mapping in the `columns` side table."""
    column_mapping = []
    with table.replace("widened") as commit:
        for group, fields in enumerate(
            [*batched(source.fields, GROUP_COLUMNS)] or [()]
        ):
            wide_df = source.wide(fields)
            wide_df.write.parquet(f"{commit.folder}/column_group={group}")
            column_mapping += [
                (group, *pair) for pair in zip(wide_df.columns[1:], fields, strict=True)
            ]
        mapping_rows = [
            (column_no, *column) for column_no, column in enumerate(column_mapping, 1)
        ]
        commit.attach_rows("columns", mapping_rows, COLUMNS_SCHEMA)


def read_column_group(table: SnapshotTable, group: int) -> DataFrame:
    """Read one column group of a wide table, including the key column."""
    return table.spark.read.parquet(f"{table.current_folder()}/column_group={group}")


def read_cells(table: SnapshotTable, cell_type: str) -> DataFrame:
    """Unpivot to one row per cell: the key column, `field`, `column_no` (1-based) and `cell`."""
    columns_by_group = {0: []}
    for column in sorted(table.attached("columns", COLUMNS_SCHEMA).collect()):
        columns_by_group.setdefault(column.column_group, []).append(column)

    def unpivot_group(group: int) -> DataFrame:
        wide_df = read_column_group(table, group)
        group_columns = columns_by_group[group]
        key_col, *value_cols = wide_df.columns
        cells_expr = f"CAST(array({', '.join(f'`{name}`' for name in value_cols)}) AS array<{cell_type}>)"
        fields = lit([column.field for column in group_columns]).cast("array<string>")
        return wide_df.selectExpr(
            key_col, f"posexplode({cells_expr}) AS (place, cell)"
        ).select(
            key_col,
            get(fields, "place").alias("field"),
            (col("place") + (group_columns[0].column_no if group_columns else 1)).alias(
                "column_no"
            ),
            "cell",
        )

    return stack(*map(unpivot_group, columns_by_group))
