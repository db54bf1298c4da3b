"""Builders for small source tables. All films, people and ratings in the tests are synthetic."""

import csv
import io
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from filmloom.operators.shaping import create_small_dataframe
from filmloom.sources.tables import CATALOG_COLUMNS, SCHEMAS, UPLOADS_SCHEMA, table_path

RATINGS_HEADER = "userId,movieId,rating,timestamp\n"

_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}


def key(film_id: int) -> str:
    """Format `film_id` as an IMDb ID."""
    return f"tt{film_id:07d}"


def page(film_id: int, fields: Mapping | None = None) -> dict:
    """Build a scraped record that passes the film filter, with `fields` merged in."""
    return {
        "url": f"https://pages.example/{film_id}",
        "imdb_link": f"https://films.example/title/{key(film_id)}/",
        "title": f"Film {film_id}",
        "Director": "Ada Vale",
        **(fields or {}),
    }


def make_catalog_row(film_id: int, **columns: str | None) -> dict:
    """Build a valid raw catalog row for `film_id`, with `columns` overriding the defaults."""
    return {
        "adult": "False",
        "id": str(film_id),
        "imdb_id": key(film_id),
        "title": f"Film {film_id}",
        "budget": "0",
        "video": "False",
        **columns,
    }


def catalog_csv(
    rows: Iterable[Mapping], header: Sequence[str] = CATALOG_COLUMNS
) -> str:
    """Serialize catalog rows to a CSV string."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def write_rows(path: Path | str, table: str, rows: Iterable[Sequence]) -> None:
    """Write `rows` to one Parquet file using the schema of the given source table."""
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def as_text(content) -> str | None:
    """Serialize `content` to JSON, passing strings and None through unchanged."""
    return (
        content if content is None or isinstance(content, str) else json.dumps(content)
    )


def create_uploads_df(spark: SparkSession, files: Mapping[int, object]) -> DataFrame:
    """Create an uploads DataFrame from a mapping of `file_id` to content."""
    rows = [(file_id, "upload", as_text(content)) for file_id, content in files.items()]
    return create_small_dataframe(spark, rows, UPLOADS_SCHEMA).repartition(2)


def evaluate_expression(
    spark: SparkSession,
    function: Callable[[Column], Column],
    inputs: Iterable,
    data_type: str = "string",
) -> dict:
    """Evaluate `function` in Spark tasks and return a mapping of each input to its result."""
    df = create_small_dataframe(
        spark, [(value,) for value in inputs], f"input {data_type}"
    ).repartition(1)
    return dict(df.select("input", function(col("input"))).collect())


def write_tables(
    folder: Path,
    records: Sequence = (),
    catalog: Sequence[Mapping] = (),
    ratings: Sequence[Sequence] = (),
    record_files: Sequence = (),
    catalog_files: Sequence[str | None] = (),
    rating_files: Sequence[str | None] = (),
    step: int = 1,
) -> str:
    """Write all source tables, storing the rows in reverse order.

    Row positions and file IDs are multiples of `step`.
    """

    def build_upload_rows(files: Sequence) -> list[tuple]:
        return [
            (i * step, "upload", as_text(content)) for i, content in enumerate(files)
        ]

    tables = {
        "film_records": [
            (i * step, as_text(record)) for i, record in enumerate(records)
        ],
        "film_catalog": [
            (i * step, *map(row.get, CATALOG_COLUMNS)) for i, row in enumerate(catalog)
        ],
        "film_ratings": list(ratings),
        "record_files": build_upload_rows(record_files),
        "catalog_files": build_upload_rows(catalog_files),
        "rating_files": build_upload_rows(rating_files),
    }
    for name, rows in tables.items():
        write_rows(table_path(str(folder), name), name, reversed(rows))
    return str(folder)
