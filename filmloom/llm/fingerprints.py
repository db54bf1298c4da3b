"""FracMinHash fingerprints, which keep every shingle hash below a fixed fraction of the hash range.

Sketch size grows with text length, and all sketches sample the same shingles (Irber et al.,
"Lightweight compositional analysis of metagenomes with FracMinHash", 2022). The sketch of a passage
is therefore a subset of the sketch of the full document, and the union of two sketches is the
sketch of both texts. Uses only built-in Spark expressions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from filmloom.functions.arrays import let
from filmloom.llm.tables import document_key, read_documents
from filmloom.operators.joins import find_hot_keys, lookup
from filmloom.workspace import stage


class Sketcher(NamedTuple):
    """Samples shingles of `shingle_words` lowercase words at a rate of 1 / `scale`.

    A sketch is a sorted array of hashes. If a text is too short to have a hash below the threshold,
    its minimum hash is kept instead, so only texts without words have empty sketches.
    """

    scale: int = 8
    shingle_words: int = 5

    def sketch(self, text: Column) -> Column:
        """Sketch `text`, treating null as empty. Text shorter than a shingle forms one shingle."""

        def hash_shingles(words: Column) -> Column:
            def hash_shingle(word: Column, index: Column) -> Column:
                next_words = (
                    get(words, index + i) for i in range(1, self.shingle_words)
                )
                return shiftrightunsigned(xxhash64(word, *next_words), 1)

            n_shingles = greatest(size(words) - (self.shingle_words - 1), lit(1))
            return transform(F.slice(words, 1, n_shingles), hash_shingle)

        lowercased = lower(coalesce(text.cast("string"), lit("")))
        words = transform(
            array_remove(split(lowercased, r"\s"), ""), lambda w: xxhash64(w)
        )
        return let(let(words, hash_shingles), self._thin)

    def merge(self, *sketches: Column) -> Column:
        """Merge `sketches` into a sketch of the union of their shingles."""
        return let(concat(*sketches), self._thin)

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of `query` shingles found in `reference`, regardless of size.

        Returns null if `query` is too short to have any sampled hashes.
        """
        sampled = F.filter(query, self.is_sampled)
        return try_divide(size(array_intersect(sampled, reference)), size(sampled))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity. Returns 1 if neither text has words."""
        intersection = array_intersect(left, right)
        union = array_union(left, right)
        return coalesce(try_divide(size(intersection), size(union)), lit(1.0))

    def is_sampled(self, shingle_hash: Column) -> Column:
        """Check whether a hash is at or below the sampling threshold."""
        return shingle_hash <= (2**63 - 1) // self.scale

    def _thin(self, hashes: Column) -> Column:
        min_hash = array_compact(array(array_min(hashes)))
        return sort_array(array_union(F.filter(hashes, self.is_sampled), min_hash))


def to_fingerprint(sketch: Column) -> Column:
    """Serialize a sketch as space-separated hexadecimal hashes."""
    return lower(array_join(transform(sketch, lambda h: F.hex(h)), " "))


def from_fingerprint(fingerprint: Column) -> Column:
    """Parse a string produced by `to_fingerprint` back into a sketch."""
    hex_hashes = array_remove(split(fingerprint, " "), "")
    return transform(hex_hashes, lambda h: conv(h, 16, 10).cast("bigint"))


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Fingerprint `text` and `other_cols`, and estimate the containment of `text` in each.

    Returns the input `row` as a struct, its `fingerprint`, and `<name>_fingerprint` and
    `near_<name>` for each of `other_cols`. `near_<name>` is the containment, falling back to
    Jaccard similarity if the text is too short to be sampled, so it is always between 0 and 1. Null
    text is treated as empty. Rows are processed independently, and no other column affects the
    scores.
    """
    sketches = [
        sketcher.sketch(col(name)).alias(name) for name in ("text", *other_cols)
    ]
    query = col("text")
    output_cols = [to_fingerprint(col("text")).alias("fingerprint")]
    for name in other_cols:
        other = col(name)
        score = coalesce(
            sketcher.containment(query, other), sketcher.resemblance(query, other)
        )
        output_cols.append(to_fingerprint(other).alias(f"{name}_fingerprint"))
        output_cols.append(score.alias(f"near_{name}"))
    return df.select(struct("*").alias("row"), *sketches).select("row", *output_cols)


def estimate_corpus_containment(
    docs: DataFrame, corpus: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Estimate the fraction of each document's shingles that occur anywhere in `corpus`.

    The merged corpus sketch stays distributed as a DataFrame of hashes, so its size is not limited.
    Returns `doc_id`, `n_sampled` and `containment`, which is null if no shingles were sampled.
    Duplicate input rows produce a single output row.
    """
    sampled = F.filter(sketcher.sketch(col("text")), sketcher.is_sampled)
    merged = corpus.select(
        explode(sampled).alias("hash"), lit(True).alias("found")
    ).distinct()
    doc_hashes = docs.select(
        document_key().alias("doc"), explode_outer(sampled).alias("hash")
    )
    doc_hashes = stage(doc_hashes, "sampled-shingles")
    n_sampled = count("hash")
    n_matched = count("found")
    return (
        lookup(
            doc_hashes,
            merged,
            ["hash"],
            salting=find_hot_keys(doc_hashes, "hash", ["doc"]),
        )
        .distinct()
        .groupBy("doc")
        .agg(
            n_sampled.alias("n_sampled"),
            try_divide(n_matched, n_sampled).alias("containment"),
        )
        .select("doc.doc_id", "n_sampled", "containment")
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for every document row. Text without words has an empty fingerprint."""
    fingerprint = to_fingerprint(Sketcher().sketch(col("text")))
    return read_documents(spark, data_dir).select(
        "doc_id", fingerprint.alias("fingerprint")
    )
