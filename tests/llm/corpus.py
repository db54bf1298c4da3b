"""Builders for small test corpora. All words, names and addresses are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from filmloom.operators.shaping import to_arrow_table, create_small_dataframe
from filmloom.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
# Column names that the operators use internally.
CONFLICTING_NAMES = (
    "_salt batch boilerplate bytes component contaminated digest doc fold group host kept key "
    "label lang_pred length line lines offset page payload row score seed sketch spans weight"
).split()
SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa".split()


def words(seed: int, count: int, syllables: Sequence[str] = SYLLABLES) -> list[str]:
    """Generate `count` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, count: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate one line of space-separated random `words`."""
    return " ".join(words(seed, count, syllables))


def replace_words(text: str, positions: Iterable[int], prefix: str = "other") -> str:
    """Replace the word at each given position with `prefix` followed by that position."""
    tokens = text.split(" ")
    for position in positions:
        tokens[position] = f"{prefix}{position}"
    return " ".join(tokens)


# Nulls, blanks, a duplicate row, one ID with two texts, extreme IDs and very long texts.
EDGE_CASE_ROWS = [
    (9_001, None),
    (9_002, ""),
    (9_003, " \t\r\n\n "),
    (9_004, "123 ... !!!"),
    (9_005, "東京 🙂 é \x00 İß"),
    (None, generate_text(901, 90)),
    (None, None),
    (9_006, generate_text(902, 90)),
    (9_006, generate_text(902, 90)),
    (9_007, generate_text(903, 90)),
    (9_007, generate_text(904, 90)),
    (-(2**63), generate_text(905, 60_000)),
    (2**63 - 1, "x" * 150_000),
]


def _pad_rows(name: str, rows: Iterable[Sequence]) -> list[tuple]:
    num_columns = SCHEMAS[name].count(",") + 1
    return [(*row, *[None] * (num_columns - len(row))) for row in rows]


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame for a corpus table, padding short rows with nulls.

    Adds a column for each of `CONFLICTING_NAMES` to expose column name collisions.
    """
    df = create_small_dataframe(spark, _pad_rows(name, rows), SCHEMAS[name]).coalesce(3)
    return df.withColumns({column: lit(column) for column in CONFLICTING_NAMES})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame; see `table`."""
    return table(spark, "documents", rows)


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables, leaving omitted ones empty. Requires an active SparkSession."""
    for name, schema in SCHEMAS.items():
        arrow_table = to_arrow_table(_pad_rows(name, tables.get(name, [])), schema)
        pq.write_table(arrow_table, table_path(output_dir, name))
    return str(output_dir)


def read_stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table without using Spark."""
    arrow_table = pq.read_table(table_path(data_dir, name), columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))
