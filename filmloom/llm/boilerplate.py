"""Per-host line deduplication: remove lines that appear on too many of a host's pages.

Frequencies are computed per host because a menu or footer is frequent within its own site, however
small, while a sentence quoted by a few pages on many sites is not. Uses only built-in Spark
expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode_outer,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    xxhash64,
)

from filmloom.functions.arrays import sorted_contains
from filmloom.llm.tables import read_documents
from filmloom.operators.joins import HOT_KEY_ROWS, Salting, lookup, plan_salting
from filmloom.workspace import stage

MAX_RATIO = 0.01
MIN_PAGES = 3
# Leading and trailing characters ignored when comparing lines.
TRIM_CHARS = " \t\r"


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without a leading 'www.', or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def _split_lines(text: Column) -> Column:
    return split(text.cast("string"), "\n")


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(TRIM_CHARS)))


def _is_non_blank(line: Column) -> Column:
    return btrim(line, lit(TRIM_CHARS)) != ""


def _hash_pages(pages: DataFrame) -> DataFrame:
    """Return each page's `host`, `text` hash, and the hashes of its distinct non-blank `lines`."""
    line_hashes = transform(_split_lines(col("page.text")), _line_hash)
    unique_hashes = array_except(line_hashes, array(_line_hash(lit(""))))
    return pages.select(
        "host", xxhash64("page.text").alias("text"), unique_hashes.alias("lines")
    )


def _count_pages_per_host(pages: DataFrame) -> DataFrame:
    return stage(pages.groupBy("host").agg(count("*").alias("host_pages")), "hosts")


def _find_boilerplate_by_host(
    hashed: DataFrame,
    host_counts: DataFrame,
    salting: Salting,
    max_ratio: float,
    min_pages: int,
) -> DataFrame:
    """Return the sorted `boilerplate` line hashes for each `host` that has boilerplate.

    The array size is bounded regardless of host size: it is less than the host's mean number of
    lines per page divided by `max_ratio`.
    """
    repeated_lines = (
        hashed.select("host", explode_outer("lines").alias("line"))
        .groupBy("host", "line")
        .agg(count("line").alias("n_pages"))
        .where(col("n_pages") >= min_pages)
    )
    return (
        lookup(
            repeated_lines,
            host_counts,
            ["host"],
            "inner",
            salting._replace(spread_by=["line"]),
        )
        .where(col("n_pages") / col("host_pages") > max_ratio)
        .groupBy("host")
        .agg(sort_array(collect_list("line")).alias("boilerplate"))
    )


def strip_boilerplate(
    docs: DataFrame,
    host: str | Column = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_as: str | None = None,
    hot_host_pages: int = HOT_KEY_ROWS,
    spare_copies: bool = False,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove lines from `text` that appear on more than `max_ratio` of the host's pages.

    A line must also appear on at least `min_pages` pages, otherwise small hosts would lose all
    their content. Text is split on line feeds, and lines are compared after trimming spaces, tabs
    and carriage returns. Each line is counted once per page. Blank lines and lines with a ratio of
    exactly `max_ratio` are kept.

    By default, every row is kept and counted as a page, including duplicates and rows with a null
    `doc_id` or text. Rows with a null host are grouped as one host. Null text stays null, and text
    that is entirely boilerplate becomes empty. Other columns pass through unchanged, regardless of
    name. `count_as` adds or replaces a column with the number of lines removed.

    If `spare_copies` is set, exact duplicates within a host count as one page. This leaves heavily
    duplicated pages intact, even alongside a near-duplicate, so document deduplication can keep one
    copy. If `drop_emptied` is set, rows that lose all their non-blank lines are dropped.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    pages = docs.select(xxhash64(host).alias("host"), struct("*").alias("page"))
    hashed = _hash_pages(pages)
    host_counts = _count_pages_per_host(pages)
    salting = plan_salting(host_counts, ["page.doc_id", "page.text"], hot_host_pages)
    if spare_copies:
        hashed = stage(hashed.distinct(), "distinct-pages")
        host_counts = _count_pages_per_host(hashed)
    boilerplate = _find_boilerplate_by_host(
        hashed, host_counts, salting, max_ratio, min_pages
    )

    def is_content(line: Column) -> Column:
        return ~sorted_contains(col("boilerplate"), _line_hash(line))

    stripped = (
        lookup(pages, stage(boilerplate, "boilerplate"), ["host"], salting=salting)
        .withColumn("lines", _split_lines(col("page.text")))
        .withColumn("kept", F.filter("lines", is_content))
    )
    if drop_emptied:
        has_content = exists(
            "lines", lambda line: _is_non_blank(line) & is_content(line)
        )
        stripped = stripped.where(
            col("page.text").isNull() | has_content | ~exists("lines", _is_non_blank)
        )
    page = col("page").withField("text", array_join("kept", "\n"))
    if count_as:
        n_removed = coalesce(array_size("lines") - array_size("kept"), lit(0))
        page = page.withField(count_as, n_removed.cast("bigint"))
    return stripped.select(page.alias("page")).select("page.*")


def remove_site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents and remove per-source boilerplate lines from their text."""
    stripped = strip_boilerplate(
        read_documents(spark, data_dir), count_as="n_lines_removed"
    )
    return stripped.select("doc_id", "source", "text", "n_lines_removed")
