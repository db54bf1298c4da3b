"""Compression-based toxicity classifier using a toxic and a non-toxic Zstandard dictionary.

Even toxic text consists mostly of neutral words, so text is compressed in short word windows and
each dictionary is trained on the discriminative segments of its class. Both dictionaries also
include common words resembling those segments, which would otherwise favour one class by chance.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    log,
    pmod,
    sequence,
    size,
    try_divide,
    when,
)

from filmloom.llm.examples import sample_examples, in_fold
from filmloom.llm.kernels import apply_kernel, columns, sanitize_text
from filmloom.llm.linear import Calibration, calibrate, sigmoid
from filmloom.llm.ragged import Ragged, ranges
from filmloom.llm.tables import read_documents, read_table
from filmloom.llm.words import odd_multipliers, split_normalized_words
from filmloom.workspace import stage

MAX_EXAMPLES = 10_000
MIN_SCORE = 0.7
WINDOW_WORDS = 8
# For each threshold, count the windows where the toxic dictionary saves at least that many bytes.
SAVING_THRESHOLDS = (1, 2, 3, 4, 5, 6)
MIN_MATCH_BYTES = 6
# Both dictionaries include each segment minus this many leading bytes, so suffix matches cancel.
STEM_BYTES = 4
# Calibration uses out-of-fold scores, from dictionaries trained without the example's fold.
FOLDS = 4

# A word or prefix is discriminative if it is at least MIN_LIFT times more frequent in one class,
# with a log-likelihood ratio of at least MIN_EVIDENCE.
MIN_LIFT = 10
MIN_EVIDENCE = 9
MAX_SEGMENT_CHARACTERS = 24
# Size limits for the dictionaries, which are shipped to every task.
MAX_SEGMENTS = 5_000
MAX_EVERYDAY_WORDS = 100_000
MAX_EVERYDAY_BYTES = 100_000

# Zstandard stores a short block raw unless compression shrinks it. Zero padding ensures it does.
_PADDING = "\0" * 40


def _extract_word_windows(texts: pa.Array) -> Ragged:
    """Split each text into space-padded windows of up to `WINDOW_WORDS` lowercase words."""
    words = split_normalized_words(texts)
    counts = -(-words.codes.lengths // WINDOW_WORDS)
    starts = words.codes.offsets[:-1].repeat(counts) + WINDOW_WORDS * ranges(
        0 * counts, counts
    )
    tokens = words.vocabulary.cast(pa.string()).take(words.codes.values)
    joined = pc.binary_join(
        Ragged(tokens, np.append(starts, len(tokens))).to_lists(), " "
    )
    padded = pc.binary_join_element_wise("", joined, _PADDING, " ").cast(pa.binary())
    return Ragged.of_lengths(padded.to_numpy(zero_copy_only=False), counts)


def _compressed_lengths(windows: np.ndarray, dict_bytes: bytes) -> np.ndarray:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTLAZY2,
        min_match=MIN_MATCH_BYTES,
        window_log=20,
        hash_log=17,
        chain_log=18,
        search_log=6,
        target_length=64,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_bytes, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int32, len(windows)
    )


class CompressionDictionaries(NamedTuple):
    """Raw contents of the non-toxic and toxic Zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes

    def profiles(self, texts: pa.Array) -> np.ndarray:
        """Return each text's total window count and the count meeting each savings threshold."""
        windows = _extract_word_windows(texts)
        non_toxic_sizes, toxic_sizes = (
            _compressed_lengths(windows.values, content) for content in self
        )
        threshold_masks = (
            windows.with_values(non_toxic_sizes - toxic_sizes >= threshold)
            for threshold in SAVING_THRESHOLDS
        )
        return np.column_stack(
            [windows.lengths, *(mask.sums() for mask in threshold_masks)]
        )


def _poisson_log_likelihood_ratio(
    profiles: np.ndarray, baseline_rates: np.ndarray
) -> np.ndarray:
    """Score how far each threshold count exceeds that expected of non-toxic text of equal length.

    Returns log1p of the Poisson log-likelihood ratio. Unlike a fraction of windows, this is barely
    diluted by non-toxic text surrounding a toxic passage.
    """
    expected = np.maximum(profiles[:, :1], 1) * baseline_rates
    observed = np.maximum(profiles[:, 1:], expected)
    return np.log1p(observed * np.log(observed / expected) - observed + expected)


class ToxicityModel(NamedTuple):
    """Trained dictionaries, with per-threshold non-toxic baseline rates and calibration weights."""

    dictionaries: CompressionDictionaries
    ordinary_rates: np.ndarray
    calibration: Calibration

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that each text is toxic, or 0 if it is null or has no words."""
        return apply_kernel(self._score, "double", sanitize_text(text_col))

    def _score(self, texts: pa.Array) -> pa.Array:
        profiles = self.dictionaries.profiles(texts)
        probabilities = sigmoid(
            self.calibration.log_odds(
                _poisson_log_likelihood_ratio(profiles, self.ordinary_rates)
            )
        )
        return pa.array(np.where(profiles[:, 0] > 0, probabilities, 0.0))


def _extract_word_contexts(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words, each with a hash of its first occurrence's neighbours."""
    words = split_normalized_words(texts)
    codes = words.codes.values
    rows = words.codes.row_numbers()
    _, first_idx = np.unique(rows * len(words.vocabulary) + codes, return_index=True)
    hashes = np.append(words.hashes().values, np.uint64(0))
    padded_rows = np.append(rows, -1)
    context = np.zeros(len(first_idx), np.uint64)
    for offset, multiplier in zip((-1, 1), odd_multipliers("context", 2)):
        context += (
            hashes[first_idx + offset]
            * multiplier
            * (padded_rows[first_idx + offset] == rows[first_idx])
        )
    fields = columns(
        word=words.vocabulary.take(codes[first_idx]), context=context.view(np.int64)
    )
    return Ragged.of_rows(fields, rows[first_idx], len(texts)).to_lists()


def _class_fold_column_name(is_toxic: bool, fold: int) -> str:
    return f"{'toxic' if is_toxic else 'ordinary'}_{fold}"


_CLASS_FOLD_PAIRS = [
    (is_toxic, fold) for is_toxic in (False, True) for fold in range(FOLDS)
]


def _count_word_contexts(examples: DataFrame) -> DataFrame:
    """Count distinct contexts per word, class and fold, so near-duplicates don't inflate counts."""
    word_contexts = apply_kernel(
        _extract_word_contexts,
        "array<struct<word: string, context: bigint>>",
        col("text"),
    )
    conditions = {
        pair: (col("label") == pair[0]) & (col("fold") == pair[1])
        for pair in _CLASS_FOLD_PAIRS
    }
    return (
        examples.select("label", "fold", inline(word_contexts))
        .groupBy(
            left("word", lit(MAX_SEGMENT_CHARACTERS)).alias("word"), "context", "label"
        )
        .agg(F.min("fold").alias("fold"))
        .groupBy(concat(lit(" "), "word", lit(" ")).alias("segment"))
        .agg(
            *(
                count_if(condition).alias(_class_fold_column_name(*pair))
                for pair, condition in conditions.items()
            )
        )
    )


def _classify_segment(totals: dict[str, int], folds: list[int]) -> Column:
    """Classify a segment on `folds`: true if toxic, false if non-toxic, null if inconclusive."""
    columns_by_class = [
        [_class_fold_column_name(is_toxic, fold) for fold in folds]
        for is_toxic in (False, True)
    ]
    counts = [expr(" + ".join(names)) for names in columns_by_class]
    class_totals = [
        1 + sum(totals[name] or 0 for name in names) for names in columns_by_class
    ]
    non_toxic_rate, toxic_rate = (
        count / total for count, total in zip(counts, class_totals)
    )
    pooled_rate = (counts[0] + counts[1]) / sum(class_totals)
    log_likelihood_ratio = sum(
        when(count > 0, count * log(try_divide(rate, pooled_rate))).otherwise(0.0)
        for count, rate in zip(counts, (non_toxic_rate, toxic_rate))
    )
    has_min_lift = greatest(non_toxic_rate, toxic_rate) >= MIN_LIFT * least(
        non_toxic_rate, toxic_rate
    )
    return when(
        has_min_lift & (log_likelihood_ratio >= MIN_EVIDENCE),
        toxic_rate > non_toxic_rate,
    )


def _train_dictionaries(examples: DataFrame) -> list[CompressionDictionaries]:
    """Train one dictionary pair per held-out fold, followed by a final pair on all examples."""
    word_counts = stage(_count_word_contexts(examples), "word-counts")
    sum_exprs = [
        F.sum(_class_fold_column_name(*pair)).alias(_class_fold_column_name(*pair))
        for pair in _CLASS_FOLD_PAIRS
    ]
    totals = word_counts.agg(*sum_exprs).first().asDict()
    by_frequency = [expr(" + ".join(totals)).desc(), "segment"]

    segment_length = length("segment")
    prefix_lengths = sequence(
        least(lit(MIN_MATCH_BYTES - 1), segment_length), segment_length
    )
    prefixes = word_counts.withColumn("length", explode(prefix_lengths))
    train_splits = [
        [fold for fold in range(FOLDS) if fold != held_out]
        for held_out in range(FOLDS + 1)
    ]
    discriminative_segments = (
        prefixes.groupBy(left("segment", "length").alias("segment"))
        .agg(*sum_exprs)
        .withColumn(
            "kinds",
            array(*(_classify_segment(totals, folds) for folds in train_splits)),
        )
        .where(size(array_compact("kinds")) > 0)
        .orderBy(by_frequency)
        .select("segment", "kinds")
        .take(MAX_SEGMENTS)
    )
    top_word_counts = (
        word_counts.orderBy(by_frequency).limit(MAX_EVERYDAY_WORDS).toArrow()
    )
    common_words = top_word_counts["segment"].cast(pa.binary())

    def train(split_idx: int, folds: list[int]) -> CompressionDictionaries:
        in_non_toxic = (
            sum(
                top_word_counts[_class_fold_column_name(False, fold)].to_numpy()
                for fold in folds
            )
            > 0
        )
        labels = {
            segment.encode(): split_labels[split_idx]
            for segment, split_labels in discriminative_segments
        }
        class_segments = (
            [segment for segment in labels if labels[segment] is label]
            for label in (False, True)
        )
        return _assemble_dictionaries(
            *class_segments, common_words.filter(in_non_toxic).to_numpy()
        )

    return [train(split_idx, folds) for split_idx, folds in enumerate(train_splits)]


def _byte_ngrams(segment: bytes) -> list[bytes]:
    return [
        segment[i : i + MIN_MATCH_BYTES]
        for i in range(len(segment) - MIN_MATCH_BYTES + 1)
    ]


def _assemble_dictionaries(
    non_toxic: list[bytes], toxic: list[bytes], common_words: np.ndarray
) -> CompressionDictionaries:
    """Build each dictionary from its class-specific segments followed by a shared suffix.

    Matches near the end are the cheapest to encode, so class-specific segments are used only when
    they give a longer match. Everything else compresses to the same length with both dictionaries.
    """
    all_segments = (*non_toxic, *toxic)
    ngrams = {ngram for segment in all_segments for ngram in _byte_ngrams(segment)}
    similar_words = (
        word for word in common_words if not ngrams.isdisjoint(_byte_ngrams(word))
    )
    shared_words = b"\n".join(
        word for word in similar_words if not word.startswith(all_segments)
    )
    shared_suffix = b"\n".join(
        [
            shared_words[:MAX_EVERYDAY_BYTES],
            *(segment[STEM_BYTES:] for segment in all_segments),
        ]
    )
    class_parts = [b"\n".join(segments) for segments in (non_toxic, toxic)]
    width = max(map(len, class_parts)) + 1
    # Pad the end because Zstandard finds no matches in the last eight bytes of a dictionary.
    return CompressionDictionaries(
        *(part.ljust(width, b"\n") + shared_suffix + b"\n" * 8 for part in class_parts)
    )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train on the `text` of at most `max_examples` documents whose `toxic` label is 0 or 1.

    Rows with a null ID or label are ignored, and duplicate rows count once. With no training
    examples, every text that contains words scores 0.5.
    """
    labelled = labels.select("doc_id", (col("toxic").cast("int") != 0).alias("label"))
    sampled = sample_examples(labelled, max_examples, balanced=True)
    examples = docs.select("doc_id", sanitize_text().alias("text")).join(
        sampled, "doc_id"
    )
    # The sample is small but expensive to process, so write one file per core for parallelism.
    n_partitions = docs.sparkSession.sparkContext.defaultParallelism
    examples = examples.repartition(n_partitions, "doc_id").distinct()
    examples = stage(
        examples.withColumn("fold", pmod(F.hash("text"), FOLDS)), "examples"
    )
    *fold_dictionaries, final_dictionaries = _train_dictionaries(examples)

    def compute_out_of_fold_profiles(texts: pa.Array, folds: pa.Array) -> pa.Array:
        profiles = np.zeros((len(texts), 1 + len(SAVING_THRESHOLDS)))
        for fold, dictionaries in enumerate(fold_dictionaries):
            rows = np.flatnonzero(folds.to_numpy() == fold)
            profiles[rows] = dictionaries.profiles(texts.take(rows))
        return pa.array(list(profiles))

    profile = apply_kernel(
        compute_out_of_fold_profiles, "array<double>", col("text"), col("fold")
    )
    calibration_data = examples.select(
        "doc_id", "label", "weight", profile.alias("profile")
    ).toArrow()
    calibration_data = calibration_data.sort_by(
        [("doc_id", "ascending"), ("label", "ascending")]
    )
    profiles = (
        pc.list_flatten(calibration_data["profile"])
        .to_numpy()
        .reshape(-1, 1 + len(SAVING_THRESHOLDS))
    )
    is_toxic = calibration_data["label"].to_numpy()
    weights = calibration_data["weight"].to_numpy()
    n_windows, *threshold_counts = profiles[~is_toxic].sum(axis=0) + 1
    rates = np.array(threshold_counts) / n_windows
    weights = weights * len(weights) / max(weights.sum(), 1)
    return ToxicityModel(
        final_dictionaries,
        rates,
        calibrate(
            _poisson_log_likelihood_ratio(profiles, rates), is_toxic, weights, 0.1
        ),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training.

    Returns `doc_id`, `held_out`, `score` and `predicted` for each input row. Rows are scored on
    their text only and extra columns are ignored. Empty input produces an empty result.
    """
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(3, 1)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))
