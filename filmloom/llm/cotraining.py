"""Document quality scoring with co-training (Blum and Mitchell, 1998).

The content classifier uses only word and symbol features. The metadata classifier uses only the
page's source, language, size and layout. In each round, each classifier's high-confidence
predictions on unlabelled documents become pseudo-labels for training the other. The final score
multiplies their calibrated odds.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when, xxhash64

from filmloom.llm.examples import sample_examples
from filmloom.llm.kernels import apply_kernel, columns, sanitize_text
from filmloom.llm.linear import (
    FEATURE_BITS,
    N_FEATURES,
    count_features,
    fit_calibrated_svm,
    compute_margins,
    sigmoid,
    deserialize_features,
)
from filmloom.llm.ragged import Ragged
from filmloom.llm.tables import read_documents, read_table
from filmloom.llm.words import odd_multipliers, split_words
from filmloom.workspace import stage

VIEWS = ("content", "metadata")
MIN_SCORE = 0.5

# Byte classes whose relative frequencies are used as layout features.
_BYTE_CLASSES = (
    b"\n",
    b" ",
    b".,",
    b"0123456789",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~",
)
_BYTE_CLASS_TABLES = [
    bytes(byte in chars for byte in range(256)) for chars in _BYTE_CLASSES
]
# Numeric features are binned on a log2 scale at coarse, medium and fine resolutions.
_BINS_PER_DOUBLING = (0.5, 1, 3)


class CoTrainingConfig(NamedTuple):
    """Co-training hyperparameters.

    The classifiers are fitted on at most `max_examples` labelled documents, then retrained for
    `exchanges` rounds. Round n adds at most n * `pseudo_labels` documents, each pseudo-labelled by
    the other view with a probability of at least `confidence`.
    """

    max_examples: int = 5_000
    exchanges: int = 3
    pseudo_labels: int = 1_000
    confidence: float = 0.9


def _extract_content_hashes(texts: pa.Array) -> Ragged:
    words = split_words(pc.utf8_lower(texts))
    tokens = split_words(
        pc.replace_substring_regex(words.vocabulary, r"[^\pL\pM\pN]+", r" \0 ")
    )
    return words.codes.expand(tokens.hashes())


def _extract_view_features(
    texts: pa.Array, source: pa.Array, lang: pa.Array
) -> pa.Array:
    tokens = _extract_content_hashes(texts)
    raw_bytes = Ragged.of_bytes(texts)
    content = count_features(tokens)
    size = raw_bytes.lengths + 1
    masks = (
        raw_bytes.values.tobytes().translate(table) for table in _BYTE_CLASS_TABLES
    )
    byte_ratios = [
        raw_bytes.where(np.frombuffer(mask, bool)).lengths / size for mask in masks
    ]
    # Vocabulary grows sublinearly (Heaps' law); the exponent makes this comparable across lengths.
    lexical_diversity = (content.lengths + 1) / (tokens.lengths + 1) ** 0.85
    log_stats = np.log2(np.column_stack([size, lexical_diversity, *byte_ratios]) + 1e-3)
    bins = [
        np.floor(log_stats * resolution).astype(np.int64)
        for resolution in _BINS_PER_DOUBLING
    ]
    features = np.column_stack([*bins, source.to_numpy(), lang.to_numpy()]).view(
        np.uint64
    )
    hashed = ((2 * features + 1) * odd_multipliers("fact", features.shape[1])) >> (
        64 - FEATURE_BITS
    )
    metadata = Ragged.of_lengths(hashed.ravel(), np.full(len(texts), features.shape[1]))
    return columns(
        has_words=tokens.lengths > 0,
        content=content.to_bytes(),
        metadata=count_features(metadata).to_bytes(),
    )


def extract_page_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `has_words` and both views' features from `text`, `source` and `lang`."""
    schema = "struct<has_words: boolean, content: binary, metadata: binary>"
    views = apply_kernel(
        _extract_view_features,
        schema,
        sanitize_text(),
        xxhash64("source"),
        xxhash64("lang"),
    )
    return docs.select("doc_id", views.alias("views")).select("doc_id", "views.*")


class QualityModel(NamedTuple):
    """Per-view weights, calibrated so that margins are log-odds, and the prior log-odds."""

    content: np.ndarray
    metadata: np.ndarray
    prior: float

    def scores(self) -> Column:
        """Return `content_score`, `metadata_score` and `score` for `extract_page_features` rows."""
        schema = "struct<content_score: double, metadata_score: double, score: double>"
        return apply_kernel(self._scores, schema, *map(col, VIEWS))

    def _scores(self, content: pa.Array, metadata: pa.Array) -> pa.Array:
        content = deserialize_features(content)
        metadata = deserialize_features(metadata)
        content_margins = compute_margins(content, self.content[None])[:, 0]
        metadata_margins = compute_margins(metadata, self.metadata[None])[:, 0]
        return columns(
            content_score=sigmoid(content_margins),
            metadata_score=sigmoid(metadata_margins),
            score=sigmoid(content_margins + metadata_margins - self.prior)
            * (content.lengths > 0),
        )


def _collect_features(pages: DataFrame, examples: DataFrame) -> pa.Table:
    """Collect features for a bounded sample of `doc_id` and `label`, in deterministic order."""
    grouped = pages.join(examples, "doc_id").groupBy("doc_id", "label")
    table = grouped.agg(*(F.max(view).alias(view) for view in VIEWS)).toArrow()
    return table.sort_by([("doc_id", "ascending"), ("label", "ascending")])


def _fit_view(view: str, labelled: pa.Table, pseudo_labelled: pa.Table) -> np.ndarray:
    """Fit one view's classifier on true and pseudo-labels, calibrating on true labels only."""
    features = pa.chunked_array(
        [*labelled[view].chunks, *pseudo_labelled[view].chunks]
    ).combine_chunks()
    is_positive = np.append(
        labelled["label"].to_numpy(), pseudo_labelled["label"].to_numpy()
    )
    is_ground_truth = np.arange(len(is_positive)) < len(labelled)
    return fit_calibrated_svm(
        deserialize_features(features), is_positive, is_ground_truth
    )


def _select_pseudo_labels(
    pages: DataFrame,
    true_labels: DataFrame,
    model: QualityModel,
    confidence: float,
    limit: int,
) -> dict[str, pa.Table]:
    """Sample each view's high-confidence predictions of either class on unlabelled pages."""
    predictions = []
    for view in VIEWS:
        score = col(f"scores.{view}_score")
        prediction = when(score >= confidence, f"{view}: good")
        predictions.append(prediction.when(1 - score >= confidence, f"{view}: bad"))
    scored = stage(
        pages.select("doc_id", model.scores().alias("scores")), "view-scores"
    )
    candidates = scored.join(true_labels, "doc_id", "anti").withColumn(
        "label", explode(array(predictions))
    )
    sample = _collect_features(pages, sample_examples(candidates, limit, balanced=True))
    prediction = sample["label"]
    examples = sample.drop_columns("label").append_column(
        "label", pc.ends_with(prediction, "good")
    )
    return {view: examples.filter(pc.starts_with(prediction, view)) for view in VIEWS}


def co_train(
    pages: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Train on materialized `extract_page_features` rows, some labelled with a `quality` of 0 or 1.

    Every round scores all unlabelled pages. Null ids and null labels are ignored, and duplicate
    rows count once. If either class has no examples, the model predicts only the class prior.
    """
    true_labels = labels.select(
        "doc_id", (col("quality").cast("int") != 0).alias("label")
    ).dropna()
    pages = pages.where("has_words")
    labelled = _collect_features(
        pages, sample_examples(true_labels, config.max_examples, balanced=False)
    )
    n_positive = int(labelled["label"].to_numpy().sum())
    prior = math.log((n_positive + 1) / (len(labelled) - n_positive + 1))
    if n_positive in (0, len(labelled)):
        prior_weights = np.append(np.zeros(N_FEATURES), prior).astype(np.float32)
        return QualityModel(prior_weights, prior_weights, prior)

    model = QualityModel(
        *(_fit_view(view, labelled, labelled[:0]) for view in VIEWS), prior
    )
    for round_num in range(1, config.exchanges + 1):
        limit = round_num * config.pseudo_labels
        pseudo_labels = _select_pseudo_labels(
            pages, true_labels, model, config.confidence, limit
        )
        model = model._replace(
            content=_fit_view("content", labelled, pseudo_labels["metadata"]),
            metadata=_fit_view("metadata", labelled, pseudo_labels["content"]),
        )
    return model


def predict_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return `doc_id`, per-view scores, the combined `score` and `keep` for each row of `docs`.

    Text is scanned once. Null text or text without words scores 0. A null `source` or `lang` is
    treated as its own category. Rows with null or duplicate ids are all scored, other columns are
    ignored, and empty input returns no rows. Without labels, every text with words scores 0.5 and
    is kept.
    """
    pages = stage(extract_page_features(docs), "page-features")
    model = co_train(pages, labels, config)
    scored = pages.select("doc_id", model.scores().alias("scores")).select(
        "doc_id", "scores.*"
    )
    return scored.withColumn("keep", col("score") >= MIN_SCORE)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quality score and a `keep` flag for every document."""
    return predict_quality(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
