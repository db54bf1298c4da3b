"""Model evaluation on held-out data."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, sqrt

from filmloom.sinks.tables import SnapshotTable

log = logging.getLogger(__name__)

ERROR_SCHEMA = "n_held_out bigint, model_error double, error_of_mean double"


def compute_held_out_error(
    df: DataFrame, actual: Column, predicted: Column, mean: float
) -> DataFrame:
    """Return one row with the RMSE of `predicted` and of a baseline that always predicts `mean`."""
    return df.agg(
        count(actual).alias("n_held_out"),
        sqrt(avg((actual - predicted) ** 2)).alias("model_error"),
        sqrt(avg((actual - mean) ** 2)).alias("error_of_mean"),
    )


def store_predictions(
    table: SnapshotTable,
    label: str,
    df: DataFrame,
    actual: Column,
    predicted: Column,
    mean: float,
) -> None:
    """Commit `df` as the new version of `table` and attach its held-out error as a side table."""
    with table.replace(label) as commit:
        commit.write(df)
        stored = table.spark.read.schema(df.schema).parquet(commit.folder)
        metrics = compute_held_out_error(stored, actual, predicted, mean).first()
        commit.attach_rows("error", [metrics], ERROR_SCHEMA)
    log.info("%s: %s", table.path, metrics.asDict())


def read_stored_error(table: SnapshotTable) -> DataFrame:
    """Read the error metrics stored with the current predictions."""
    return table.attached("error", ERROR_SCHEMA)
