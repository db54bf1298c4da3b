"""Sample a bounded set of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from filmloom.operators.shaping import create_small_dataframe

MAX_LABELS = 10_000
_SAMPLING_HASH_RANGE = 1 << 52


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of `doc_id` as a string, modulo `n_folds`, is `fold`. False if null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def sample_examples(labelled: DataFrame, limit: int, balanced: bool) -> DataFrame:
    """Sample at most `limit` distinct rows of non-null `doc_id` and `label`, with a broadcast hint.

    Sampling hashes the id, so it is deterministic across partitionings and retries. If `balanced`,
    the limit is split equally among labels. `weight` is the number of rows each example represents.
    """
    labelled = labelled.select(col("doc_id").cast("bigint"), "label").dropna()
    label_counts = dict(
        labelled.groupBy("label").count().orderBy("label").take(MAX_LABELS + 1)
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(
            f"more than {MAX_LABELS} different labels are too many to learn"
        )
    total_rows = sum(label_counts.values())
    weights = {
        label: max(
            1.0, (n_rows * len(label_counts) if balanced else total_rows) / limit
        )
        for label, n_rows in label_counts.items()
    }
    sampled_rows = []
    if weights:
        weight = map_from_arrays(lit([*weights]), lit([*weights.values()]))[
            col("label")
        ]
        sample_key = (
            pmod(xxhash64("doc_id"), _SAMPLING_HASH_RANGE)
            / _SAMPLING_HASH_RANGE
            * col("weight")
        )
        candidates = (
            labelled.withColumn("weight", weight).where(sample_key < 1).distinct()
        )
        sampled_rows = candidates.orderBy(sample_key, "doc_id", "label").take(limit)
    schema = f"doc_id bigint, label {dict(labelled.dtypes)['label']}, weight double"
    return broadcast(
        create_small_dataframe(labelled.sparkSession, sampled_rows, schema)
    )
