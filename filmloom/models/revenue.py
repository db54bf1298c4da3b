"""Ridge regression of log revenue on the catalog's other columns."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    when,
    year,
)

from filmloom.jobs import job
from filmloom.models.evaluation import store_predictions, read_stored_error
from filmloom.operators.shaping import alias_columns
from filmloom.plans.catalog import read_catalog_films
from filmloom.sinks.tables import SnapshotTable
from filmloom.workspace import checkpoint, new_folder

ESTIMATES_SCHEMA = "id bigint, subset string, revenue double, estimated_revenue double"
HELD_OUT_EVERY = 5
REGULARIZATION = 0.02
# Columns that affect revenue on a log scale. Values of 0 or less are treated as missing.
MAGNITUDE_COLUMNS = ("budget", "runtime", "popularity", "vote_count")
INPUT_COLUMNS = (
    *MAGNITUDE_COLUMNS,
    "vote_average",
    "release_date",
    "belongs_to_collection",
    "video",
)


def _build_features() -> dict[str, Column]:
    """Build the features, with missing-value indicators so the model learns an offset for nulls."""
    numeric_features = {
        f"log_{name}": when(col(name) > 0, log(name)) for name in MAGNITUDE_COLUMNS
    }
    numeric_features["mean_vote"] = when(
        col("vote_average").between(0, 10), col("vote_average")
    )
    numeric_features["year"] = year("release_date") - 2000
    features = {
        "in_collection": isnotnull("belongs_to_collection"),
        "is_video": col("video"),
    }
    for name, column in numeric_features.items():
        features[name] = column
        features[f"lacks_{name}"] = column.isNull()
    return {name: feature.cast("double") for name, feature in features.items()}


def _fit_linear_regression(train_df: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Regress `label` on `feature_cols` and return the prediction as a column expression."""
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = LinearRegression(regParam=REGULARIZATION, solver="normal").fit(assembled)
    weights = zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    return sum((col(name) * weight for name, weight in weights), lit(model.intercept))


def estimate_revenue(films: DataFrame) -> tuple[DataFrame, float]:
    """Return estimates for films outside the training set, and that set's mean log revenue."""
    has_revenue = col("revenue") > 0
    subset = (
        when(has_revenue & (col("id") % HELD_OUT_EVERY == 0), "held_out")
        .when(has_revenue, "training")
        .otherwise("unknown")
    )
    revenue = when(has_revenue, col("revenue"))
    features = _build_features()
    columns = {"subset": subset, "revenue": revenue, "label": log(revenue), **features}
    examples = checkpoint(films.select("id", *alias_columns(columns)))

    is_training = col("subset") == "training"
    min_label, max_label, mean_label, *feature_means = (
        examples.where(is_training)
        .agg(F.min("label"), F.max("label"), avg("label"), *map(avg, features))
        .fillna(0.0)
        .first()
    )
    examples = examples.fillna(dict(zip(features, feature_means, strict=True)))
    log_estimate = lit(mean_label)
    if min_label < max_label:
        prediction = _fit_linear_regression(examples.where(is_training), list(features))
        # Clip to the training label range so outlier inputs cannot produce extreme estimates.
        log_estimate = least(greatest(prediction, lit(min_label)), lit(max_label))

    estimates = examples.where(~is_training).select(
        "id", "subset", "revenue", exp(log_estimate).alias("estimated_revenue")
    )
    return estimates, mean_label


def _estimates_table(spark: SparkSession, target: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{target}/revenue_estimates", ESTIMATES_SCHEMA)


@job
def estimate_missing_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate missing revenue for catalog films and store the model's error metrics.

    Films with known revenue and an ID divisible by five are held out and also returned.
    The held-out error is stored in the `error` side table of `revenue_estimates`.
    """
    table = _estimates_table(spark, target or new_folder(spark, "models"))
    estimates, mean_label = estimate_revenue(
        read_catalog_films(spark, data_dir, "revenue", *INPUT_COLUMNS)
    )
    store_predictions(
        table, "ridge", estimates, log("revenue"), log("estimated_revenue"), mean_label
    )
    return table.read()


@job
def revenue_model_error(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report the held-out error of `estimate_missing_revenue` and of the mean baseline.

    The model is trained only if `target` contains no estimates yet.
    """
    target = target or new_folder(spark, "models")
    if not _estimates_table(spark, target).commits():
        estimate_missing_revenue(spark, data_dir, target)
    return read_stored_error(_estimates_table(spark, target))
