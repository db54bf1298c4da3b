"""Item-to-item film similarity based on shared fans."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, row_number

from filmloom.jobs import job
from filmloom.operators.overlaps import set_overlaps
from filmloom.operators.shaping import explode_rows
from filmloom.plans.ratings import latest_ratings
from filmloom.workspace import small_input_splits

FAN_RATING = 4.0


@job
def similar_films(
    spark: SparkSession, data_dir: str, places: int = 10, min_shared: int = 5
) -> DataFrame:
    """Rank each film's nearest neighbours by the Jaccard similarity of their fans.

    A fan's latest rating of the film is 4 or higher. Pairs need at least `min_shared` common fans.
    """
    fans = latest_ratings(spark, data_dir).where(col("rating") >= FAN_RATING)
    memberships = fans.selectExpr("movie_id AS set", "user_id AS member")
    with small_input_splits(spark):
        pairs = set_overlaps(memberships, min_shared, best=places)
    symmetric_pairs = explode_rows(
        {"movie_id": col(a), "similar_id": col(b)} for a, b in ("ab", "ba")
    )
    rank_window = Window.partitionBy("movie_id").orderBy(
        desc("similarity"), desc("n_shared"), "similar_id"
    )
    return (
        pairs.select(
            symmetric_pairs, "n_shared", expr("n_shared / n_either AS similarity")
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= places)
        .select("movie_id", "place", "similar_id", "n_shared", "similarity")
    )
