"""Pipeline that turns raw documents into packed training sequences.

Every stage takes a session, the output of the previous stage, and the data directory. All stages
except the last return rows of `documents` with the input schema. Empty input produces empty
output in every stage. This module is part of `filmloom.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from filmloom.llm.boilerplate import strip_boilerplate
from filmloom.llm.decontamination import drop_contaminated
from filmloom.llm.language import filter_by_language_score, train_language_model
from filmloom.llm.near_duplicates import drop_near_duplicates
from filmloom.llm.packing import pack_pieces
from filmloom.llm.tables import read_documents, read_table
from filmloom.llm.tokenizing import load_tokenizer, tokenize_into_pieces
from filmloom.workspace import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no language probability above 0.5.

    The model is trained on rows with a `lang` label. Each row is then scored on its text alone,
    so scoring is unaffected by a null or incorrect label, or by a null or duplicate ID.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear on more than 1% of a source's pages and recompute `n_chars`.

    Exact duplicates count as one page, so a heavily duplicated page stays intact for the next
    stage to deduplicate. Only rows consisting entirely of boilerplate are dropped. Null or blank
    text is unchanged, and rows with a null source are treated as one source.
    """
    stripped_df = strip_boilerplate(docs, spare_copies=True, drop_emptied=True)
    return stripped_df.withColumn("n_chars", length("text").cast("bigint"))


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest `doc_id` in each cluster.

    Documents are linked when their five-word shingle similarity is at least 0.8. Rows with no
    words or a null ID are never linked and are retained. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 13-gram with a `benchmark` item, allowing two mismatches.

    Each row is checked on its own text, regardless of ID. Null and empty texts are retained.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning token `ids`, `sequence_id` and `offset` per piece.

    Every row is packed, regardless of ID. Null or empty text yields only the end-of-document token.
    """
    return pack_pieces(tokenize_into_pieces(docs, load_tokenizer()))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", keep_one_of_each_copy),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, staging each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for stage_name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), stage_name)
    return docs
