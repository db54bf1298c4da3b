"""Catalog recovery jobs: repairing split rows and unnesting list columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    when,
)

from filmloom.functions.list_literals import (
    extract_entries,
    get_integer_value,
    extract_key_value_pairs,
    get_string_value,
)
from filmloom.jobs import job
from filmloom.operators.ordering import with_previous_row
from filmloom.operators.shaping import (
    explode_rows,
    alias_columns,
    with_columns_evaluated_once,
    stack,
)
from filmloom.plans.catalog import has_corrupt_flag, raw_catalog, convert_catalog_types
from filmloom.sinks.quarantine import quarantine
from filmloom.sources.tables import CATALOG_COLUMNS, read_for_parsing
from filmloom.sources.uploads import accepted_rows, rejected_rows
from filmloom.workspace import stage

LIST_COLUMNS = (
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
    "belongs_to_collection",
)
# A line break in the overview shifts all later columns to the start of the next row.
_SHIFTED_COLUMNS = CATALOG_COLUMNS[CATALOG_COLUMNS.index("overview") + 1 :]


def _all_null(columns: Sequence[str]) -> Column:
    return coalesce(*columns).isNull()


def join_split_rows(raw_df: DataFrame) -> DataFrame:
    """Merge each truncated row (head) with the continuation (tail) directly after it by `pos`.

    For all other rows, only the `pos` column is shuffled.
    """
    is_head = ~has_corrupt_flag() & _all_null(_SHIFTED_COLUMNS)
    trailing_cols = CATALOG_COLUMNS[1 + len(_SHIFTED_COLUMNS) :]
    is_tail = isnotnull("adult") & has_corrupt_flag() & _all_null(trailing_cols)
    fragments_df = stage(raw_df.where(is_head | is_tail), "halves")
    positions_df = with_previous_row(raw_df.select("pos"), "previous", "pos", ["pos"])

    heads_df = fragments_df.where(is_head).select(struct("*").alias("first"))
    tails_df = fragments_df.where(is_tail).select("pos", struct("*").alias("second"))
    head, tail = col("first"), col("second")
    paired_df = heads_df.join(
        tails_df.join(positions_df, "pos"), head["pos"] == col("previous.pos"), "full"
    )

    is_pair = head.isNotNull() & tail.isNotNull()
    overview = concat(coalesce(head["overview"], lit("")), lit("\n"), tail["adult"])
    realigned_cols = {
        name: tail[source]
        for name, source in zip(_SHIFTED_COLUMNS, CATALOG_COLUMNS[1:])
    }
    output_cols = {name: coalesce(head, tail)[name] for name in raw_df.columns}
    for name, value in {"overview": overview, **realigned_cols}.items():
        output_cols[name] = when(is_pair, value).otherwise(output_cols[name])
    return stack(
        paired_df.select(
            *alias_columns(output_cols), when(is_pair, tail["pos"]).alias("second_pos")
        ),
        raw_df.where(~(is_head | is_tail)).withColumn("second_pos", lit(None)),
    )


@job
def repair_split_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge catalog rows split by an embedded line break, and realign their fields.

    `second_pos` is the position of the continuation row. All other rows, including unmatched
    fragments, pass through unchanged.
    """
    return join_split_rows(raw_catalog(spark, data_dir))


@job
def unnest_catalog_lists(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Explode the clean catalog's genres, companies, countries, languages and collections.

    Values that cannot be parsed as a list of entries are quarantined.
    """
    films_df = convert_catalog_types(read_for_parsing(spark, data_dir, "film_catalog"))
    unpivot_expr = explode_rows(
        {"column_name": name, "literal": col(name)} for name in LIST_COLUMNS
    )
    literals_df = films_df.select("pos", col("id").alias("movie_id"), unpivot_expr)
    entries_df = (
        with_columns_evaluated_once(
            literals_df.where("literal IS NOT NULL"),
            entries=extract_entries(col("literal")),
        )
        .where("entries IS NULL OR size(entries) > 0")
        .select("*", posexplode_outer("entries").alias("place", "entry"))
        .withColumn("literal", when(isnull("entry"), col("literal")))
        .drop("entries")
    )
    pairs = col("pairs")
    parsed_df = with_columns_evaluated_once(
        entries_df, pairs=extract_key_value_pairs(col("entry"))
    ).select(
        *("pos", "column_name", (col("place") + 1).alias("entry_no"), "movie_id"),
        get_integer_value(pairs, "id").alias("entry_id"),
        *(get_string_value(pairs, key).alias(key) for key in ("code", "name")),
        when(isnull("entry"), "unreadable_list").alias("problem"),
        col("literal").alias("rejected_text"),
    )
    parsed_df = stage(parsed_df, "list-entries")
    quarantine(rejected_rows(parsed_df, "pos", "column_name"), "catalog_lists", target)
    return accepted_rows(parsed_df)
