"""Hierarchical language identification: predict the family, then the language within it.

Families are classified with one-vs-rest linear SVMs. Languages within the predicted family are
classified with one-vs-one SVMs, so each model can focus on the features that distinguish two
closely related languages. The features are hashed byte n-grams of the full text.
"""

from collections.abc import Mapping
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from filmloom.llm.examples import sample_examples, in_fold
from filmloom.llm.kernels import apply_kernel, chunked, columns, sanitize_text
from filmloom.llm.linear import (
    FEATURE_BITS,
    count_features,
    fit_calibrated_svm,
    compute_margins,
    sigmoid,
    deserialize_features,
)
from filmloom.llm.ragged import Ragged
from filmloom.llm.tables import read_documents

UNDETERMINED = "und"
MAX_EXAMPLES = 4_000
MIN_SCORE = 0.5
NGRAM_BYTES = (2, 3, 4)
# Chunks of this size are small enough to sort their n-grams in the CPU cache.
# Each kernel call processes several chunks, reusing memory before it is released.
CHUNK_BYTES = 1 << 18

# Language families, by ISO 639-1 code. Each unlisted language is treated as its own family.
FAMILIES = {
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Finnic": "et fi",
    "Germanic": "af da de en fo fy is lb nb nl nn no sv",
    "Indo-Aryan": "as bn gu hi mr ne pa sa ur",
    "Iranian": "fa ku ps tg",
    "Malayo-Polynesian": "id jv mg ms su tl",
    "Romance": "ca es fr gl it oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az ba kk ky tk tr tt uz",
}

# Keeps lowercase ASCII letters and multibyte UTF-8 characters; maps all other bytes to a space.
_LETTER_BYTES = bytes(
    byte if byte > 127 or chr(byte).islower() else 32 for byte in range(256)
)
_HASH_MULTIPLIER = np.uint32(2_654_435_761)
_EPSILON = 1e-12


def _hash_ngrams(grams: np.ndarray) -> np.ndarray:
    hashes = grams & np.array([[256**size - 1] for size in NGRAM_BYTES], np.uint32)
    hashes *= _HASH_MULTIPLIER
    hashes >>= 32 - FEATURE_BITS
    return hashes


def ngram_features(texts: pa.Array) -> Ragged:
    """Compute normalized byte n-gram frequencies from each text's lowercased words."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = Ragged.of_bytes(
        pc.binary_join_element_wise(
            space, pc.utf8_lower(texts), space, space, space, separator
        )
    )
    letters = padded.values.tobytes().translate(_LETTER_BYTES) + b"   "
    grams = np.ndarray(len(letters) - 3, "<u4", letters, strides=(1,))
    # Dropping n-grams that start with two spaces also prevents any from crossing text boundaries.
    in_words = grams.astype(np.uint16) != 0x2020
    lengths = np.add.reduceat(in_words, padded.offsets[:-1], dtype=np.int32)
    return count_features(Ragged.of_lengths(grams[in_words], lengths), _hash_ngrams)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


class LanguageFamily(NamedTuple):
    """Related `languages` and their one-vs-one classifiers (`duels`), one weight row per pair."""

    languages: list[str]
    duels: np.ndarray

    def chances(self, features: Ragged) -> np.ndarray:
        """Estimate P(language | family) by pairwise coupling (Price et al., 1994)."""
        inverse_probs = np.ones((len(features), len(self.languages)))
        if len(self.languages) > 1:
            log_odds = compute_margins(features, self.duels).clip(-30, 30)
            for pair_idx, (i, j) in enumerate(
                combinations(range(len(self.languages)), 2)
            ):
                inverse_probs[:, i] += np.exp(-log_odds[:, pair_idx])
                inverse_probs[:, j] += np.exp(log_odds[:, pair_idx])
        return 1 / inverse_probs / (1 / inverse_probs).sum(axis=1, keepdims=True)


class LanguageModel(NamedTuple):
    """Trained `families` and their one-vs-rest classifiers, one weight row per family."""

    families: list[LanguageFamily]
    family_weights: np.ndarray

    def predict(self, text: str = "text") -> Column:
        """Return a struct of the predicted language (`lang_pred`) and its probability (`score`).

        Null texts and texts without letters get 'und' with score 0, as do all texts if the model
        is empty. Ties are broken alphabetically by family, then by language.
        """
        return_type = "struct<lang_pred: string, score: double>"
        return apply_kernel(
            chunked(self._predict, CHUNK_BYTES), return_type, sanitize_text(text)
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if self.families:
            features = ngram_features(texts)
            has_letter = _has_letter(texts)
            family_probs = (
                sigmoid(compute_margins(features, self.family_weights)) + _EPSILON
            )
            family_probs /= family_probs.sum(axis=1, keepdims=True)
            family_preds = family_probs.argmax(axis=1)
            for family_idx in np.unique(family_preds[has_letter]):
                family = self.families[family_idx]
                rows = np.flatnonzero(has_letter & (family_preds == family_idx))
                probs = family.chances(features.take(rows))
                language[rows] = np.array(family.languages, object)[
                    probs.argmax(axis=1)
                ]
                score[rows] = family_probs[rows, family_idx] * probs.max(axis=1)
        return columns(lang_pred=pa.array(language, pa.string()), score=score)


def _extract_excerpt(text: str) -> str:
    """Extract a few words from the middle of the text to use as a short training example."""
    middle = len(text) // 2
    words = text[middle : middle + 200].split()[1:]
    return " ".join(words[: 1 + len(text) % 8]) or text


def _training_features(texts: pa.Array) -> pa.Array:
    excerpts = pa.array(map(_extract_excerpt, texts.to_pylist()), texts.type)
    return columns(
        has_letter=_has_letter(texts),
        whole=ngram_features(texts).to_bytes(),
        excerpt=ngram_features(excerpts).to_bytes(),
    )


def train_language_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Train on the `text` and `lang` of up to `max_examples` documents, balanced by language.

    Rows with a null `doc_id` or `lang`, or without letters, are ignored; duplicate rows count
    once. Allow a few hundred examples per language.
    """
    labeled = docs.select("doc_id", col("lang").cast("string").alias("label"), "text")
    sampled = sample_examples(labeled, max_examples, balanced=True)
    return_type = "struct<has_letter: boolean, whole: binary, excerpt: binary>"
    features_col = apply_kernel(
        chunked(_training_features, CHUNK_BYTES), return_type, sanitize_text()
    )
    examples = (
        labeled.join(sampled, ["doc_id", "label"], "semi")
        .groupBy("doc_id", "label")
        .agg(F.max(features_col).alias("found"))
        .select("doc_id", "label", "found.*")
        .toArrow()
        .filter(pc.field("has_letter"))
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
    )
    if not len(examples):
        return LanguageModel([], np.empty(0))
    features = pa.concat_arrays(
        [*examples["whole"].chunks, *examples["excerpt"].chunks]
    )
    return _fit(
        deserialize_features(features),
        np.tile(examples["label"].to_numpy(), 2),
        families,
    )


def _fit(
    features: Ragged, labels: np.ndarray, families: Mapping[str, str]
) -> LanguageModel:
    family_by_language = {
        code: name for name, codes in families.items() for code in codes.split()
    }
    members: dict[str, list[str]] = {}
    for language in sorted(set(labels)):
        members.setdefault(family_by_language.get(language, language), []).append(
            language
        )

    def fit_pair(lang_a: str, lang_b: str) -> np.ndarray:
        rows = np.flatnonzero((labels == lang_a) | (labels == lang_b))
        return fit_calibrated_svm(features.take(rows), labels[rows] == lang_a)

    groups = [languages for _, languages in sorted(members.items())]
    return LanguageModel(
        [
            LanguageFamily(
                group, np.array([fit_pair(*pair) for pair in combinations(group, 2)])
            )
            for group in groups
        ],
        np.array(
            [fit_calibrated_svm(features, np.isin(labels, group)) for group in groups]
        ),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose language score is at least `min_score`.

    Texts without letters are always dropped. An empty model keeps all other rows.
    """
    if not model.families:
        return docs.where(sanitize_text().rlike(r"\p{L}"))
    return docs.where(model.predict()["score"] >= max(min_score, _EPSILON))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training.

    Returns one row of `doc_id`, `held_out`, `lang_pred` and `score` per input row, regardless of
    any other input columns. An empty table produces an empty result.
    """
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = train_language_model(docs.where(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.predict().alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*")
