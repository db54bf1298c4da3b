"""Tests for removing boilerplate: lines that occur frequently within a site."""

from collections import Counter

import duckdb
from pyspark.sql.functions import col

from filmloom.llm.boilerplate import (
    extract_host,
    remove_site_boilerplate,
    strip_boilerplate,
)
from filmloom.llm.boilerplate_sql import TEXTS_WITHOUT_BOILERPLATE
from filmloom.sources.tables import table_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.physical import (
    count_operators,
    get_executed_operators,
    measure_largest_task_share,
)


def test_matches_reference_sql_on_stored_documents(spark, data_dir):
    result = remove_site_boilerplate(spark, data_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.execute(TEXTS_WITHOUT_BOILERPLATE).fetchall()
    assert_same_rows(result.collect(), expected)
    assert sum(row[-1] for row in expected) > 0
    assert count_operators(get_executed_operators(result), "Python") == 0


def test_line_frequency_threshold_applies_per_host(spark):
    cases = [
        ("small", "menu\none", "one"),
        ("small", " menu\t\r\ntwo\n\nmenu", "two\n"),
        ("small", "menu", ""),
        ("small", "Menu\ntwice\ntwice\ntwice", "Menu\ntwice\ntwice\ntwice"),
        *[("large", "menu\n\nat the ratio", "menu\n\nat the ratio")] * 3,
        *[("large", None, None)] * 3,
        *[(None, f"\nfooter\n{number}", f"\n{number}") for number in range(3)],
        *[("tiny", "too few pages", "too few pages")] * 2,
    ]
    docs = documents(
        spark, [(i, text, None, host) for i, (host, text, _) in enumerate(cases)]
    )
    result = (
        strip_boilerplate(docs, max_ratio=0.5, count_as="kept")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [expected for _, _, expected in cases]
    assert [row.kept for row in result] == [1, 2, 1] + [0] * 7 + [1] * 3 + [0] * 2


def test_preserves_edge_case_rows_and_extra_columns(spark):
    for docs in (documents(spark, EDGE_CASE_ROWS), documents(spark, [])):
        result = strip_boilerplate(docs)
        assert result.columns == docs.columns
        assert Counter(result.collect()) == Counter(docs.collect())


def test_options_preserve_duplicate_pages_and_drop_emptied_pages(spark):
    texts = [*["menu\nstory\nends"] * 4, "menu\nother", " \nmenu\n", "", " \n", None]
    docs = documents(spark, [(i, text, None, "site") for i, text in enumerate(texts)])

    def get_cleaned_texts(**options):
        return dict(
            strip_boilerplate(docs, **options).select("doc_id", "text").collect()
        )

    unique_pages = {4: "other", 6: "", 7: " \n", 8: None}
    duplicate_pages = dict.fromkeys(range(4), "story\nends")
    assert get_cleaned_texts(drop_emptied=True) == unique_pages
    assert get_cleaned_texts(spare_copies=True) == duplicate_pages | unique_pages | {
        5: " \n"
    }
    assert (
        get_cleaned_texts(spare_copies=True, drop_emptied=True)
        == duplicate_pages | unique_pages
    )


def test_handles_pages_with_many_boilerplate_lines(spark):
    boilerplate = "\n".join(map(str, range(150_000)))
    result = strip_boilerplate(
        documents(spark, [(i, f"{boilerplate}\nown {i}") for i in range(3)])
    )
    assert sorted(row.text for row in result.collect()) == ["own 0", "own 1", "own 2"]


def test_skewed_host_is_distributed_across_tasks(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    # The URL is synthetic.
    docs = spark.range(4_000).selectExpr(
        "id AS doc_id",
        r"concat('menu\n', id) AS text",
        "'https://WWW.hot.example/' || id AS url",
    )
    assert docs.select(extract_host(col("url"))).first()[0] == "hot.example"
    result = strip_boilerplate(docs, extract_host(col("url")), hot_host_pages=100)
    cleaned = result.where("text = string(doc_id)")
    assert cleaned.count() == 4_000 and measure_largest_task_share(cleaned) < 0.35
