"""Estimate the probability that a matched pair refers to two different films.

Uses the Fellegi-Sunter record linkage model. Each field comparison has one of four outcomes: agrees,
near, differs or unknown. Outcome probabilities for matches and mismatches are learned without labels
by expectation maximisation (EM). Spark counts the pairs per comparison pattern and the model is fit
on those counts, which take at most 4^5 rows regardless of the number of pairs.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, nullif, when, year

from filmloom.functions.text import similarity, title_key
from filmloom.jobs import job
from filmloom.operators.shaping import alias_columns
from filmloom.plans.films import MEASURE_FIELDS, MEASURES, Measure, matched_pairs
from filmloom.workspace import checkpoint

AGREES, NEAR, DIFFERS, UNKNOWN = range(4)

# Inclusive upper bounds on each gap for the AGREES and NEAR outcomes.
GAP_THRESHOLDS = {
    "title_gap": (0.0, 0.4),
    "year_gap": (1, 3),
    "runtime_gap": (0.02, 0.1),
    "budget_gap": (0.05, 0.35),
    "revenue_gap": (0.05, 0.35),
}

# Priors on class proportions and comparison outcomes, ordered (match, mismatch). They are weighted
# as PRIOR_PAIRS pseudo-observations, so any realistic dataset dominates them.
CLASS_PRIORS = np.array([0.98, 0.02])
OUTCOME_PRIORS = np.array([[0.85, 0.12, 0.03], [0.05, 0.15, 0.80]])
PRIOR_PAIRS = 20
EM_ITERATIONS = 100


class MismatchWeights(NamedTuple):
    """Base log odds of a mismatch, plus an additive weight for each comparison outcome."""

    base: float
    weights: np.ndarray


def fit_mismatch_weights(patterns: np.ndarray, counts: np.ndarray) -> MismatchWeights:
    """Fit the two-class model by EM on `patterns` (rows of outcomes), weighted by `counts`."""
    one_hot = np.eye(UNKNOWN + 1)[patterns][:, :, :UNKNOWN]
    expected_counts = np.zeros((2, len(counts)))
    for _ in range(EM_ITERATIONS):
        n_matches, n_mismatches = (
            expected_counts.sum(axis=1) + PRIOR_PAIRS * CLASS_PRIORS
        )
        outcome_counts = np.einsum("kp,pco->kco", expected_counts, one_hot)
        outcome_counts += PRIOR_PAIRS * OUTCOME_PRIORS[:, None, :]
        m_probs, u_probs = outcome_counts / outcome_counts.sum(axis=2, keepdims=True)
        model = MismatchWeights(
            float(np.log(n_mismatches / n_matches)), np.log(u_probs / m_probs)
        )
        odds = np.exp(model.base + np.einsum("pco,co->p", one_hot, model.weights))
        expected_counts = counts * np.stack([np.ones_like(odds), odds]) / (1 + odds)
    return model


def _relative_gap(measure: Measure) -> Column:
    """Return the relative difference `1 - min / max`, or null unless both values are positive."""
    wiki_value, kaggle_value = map(col, measure)
    return when(
        (wiki_value > 0) & (kaggle_value > 0), 1 - least(*measure) / greatest(*measure)
    )


def _compute_gaps(pairs: DataFrame) -> DataFrame:
    title_cols = ("title_wiki", "title_kaggle", "original_title")
    normalized = pairs.withColumns(
        {f"{name}_key": title_key(col(name)) for name in title_cols}
    )
    wiki_key, kaggle_key, original_key = (
        nullif(f"{name}_key", lit("")) for name in title_cols
    )
    gaps = {
        "title_gap": 1
        - greatest(
            similarity(wiki_key, kaggle_key), similarity(wiki_key, original_key)
        ),
        "year_gap": F.abs(year("release_date_wiki") - year("release_date_kaggle")),
    }
    gaps |= {
        f"{name}_gap": _relative_gap(measure) for name, measure in MEASURES.items()
    }
    return normalized.select(
        "catalog_pos", "record_pos", "imdb_id", *title_cols[:2], *alias_columns(gaps)
    )


def _classify_gap(name: str) -> Column:
    gap, (agree_threshold, near_threshold) = col(name), GAP_THRESHOLDS[name]
    return (
        when(gap.isNull(), UNKNOWN)
        .when(gap <= agree_threshold, AGREES)
        .when(gap <= near_threshold, NEAR)
        .otherwise(DIFFERS)
    )


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair's gaps, mismatch probability (`suspicion`) and `suspect` flag."""
    gaps = checkpoint(_compute_gaps(pairs))
    outcomes = {name: _classify_gap(name) for name in GAP_THRESHOLDS}
    count_rows = gaps.groupBy(*alias_columns(outcomes)).count().collect()
    pattern_counts = np.array(count_rows, dtype=np.int64).reshape(-1, len(outcomes) + 1)
    model = fit_mismatch_weights(pattern_counts[:, :-1], pattern_counts[:, -1])

    log_odds = lit(model.base)
    for outcome, weights in zip(outcomes.values(), model.weights.tolist(), strict=True):
        log_odds += lit([*weights, 0.0])[outcome]
    scored = gaps.withColumn("suspicion", 1 / (1 + exp(-log_odds)))
    return scored.withColumn("suspect", col("suspicion") > 0.5)


@job
def score_suspect_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each matched pair's mismatch probability from title, date, runtime, budget and revenue.

    Comparison weights are learned from the pairs themselves, without labels.
    """
    return score_pairs(
        matched_pairs(spark, data_dir, ("title", "release_date", *MEASURE_FIELDS))
    )
