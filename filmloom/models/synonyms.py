"""Suggest new entries for the synonym table in `filmloom.plans.rules`.

Every film record key not covered by a rule is a candidate. Candidates are compared with a short,
fixed list of known fields using four signals:

* `name_similarity`: the key closely matches one of the field's labels.
* `same_page_share`: another record for the same page has the same value in the field.
* `value_overlap`: the key's items also occur in the field, on any page.
* `handover`: between the two scrapes, the key gained the coverage that the field lost.

The last two are weighted by `exclusivity`, which measures how rarely the keys co-occur in a record.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    ifnull,
    least,
    lit,
    map_from_arrays,
    map_keys,
    sequence,
    transform,
    when,
    xxhash64,
)

from filmloom.functions.json_values import items_of, text_of
from filmloom.functions.text import fold, similarity
from filmloom.jobs import job
from filmloom.operators.dedup import last_per_key
from filmloom.operators.joins import lookup
from filmloom.operators.records import entry, explode_entries
from filmloom.operators.shaping import alias_columns, create_small_dataframe, stack
from filmloom.plans.rules import (
    ALT_TITLE_KEYS,
    FIELDS,
    LINK_KEY,
    is_film,
    source_keys_for_field,
)
from filmloom.plans.scrape import parse_films, read_scraped_records
from filmloom.plans.scrape_drift import read_delivered_elements
from filmloom.sources.uploads import accepted_rows
from filmloom.workspace import stage

Labels = Mapping[str, Sequence[str]]

KNOWN_LABELS = {
    key: source_keys_for_field(key)
    for key in (*(f.key for f in FIELDS.values()), *ALT_TITLE_KEYS)
}

# Name similarity below this threshold is treated as noise.
CHANCE_SIMILARITY = 0.7
# Coverage changes of up to this much between scrapes are treated as noise.
CHANCE_SHIFT = 0.05
# Score for a label that differs from a known one only in case, whitespace or punctuation.
SAME_NAME_SCORE = 0.8
# Smoothing pseudocount added to ratio denominators to discount small samples.
DOUBT = 2
# Sets of known fields are stored as bitmasks in a bigint, excluding the sign bit.
MAX_KNOWN_FIELDS = 63


def _values(films: DataFrame, known_labels: Labels) -> DataFrame:
    """Explode films to one row per key, encoding known-field sets as bitmasks and text as hashes."""
    label_bits = {
        label: 1 << index
        for index, labels in enumerate(known_labels.values())
        for label in labels
    }
    bit_lookup = map_from_arrays(
        lit(list(label_bits)), lit(list(label_bits.values())).cast("array<bigint>")
    )
    empty_mask = lit(0).cast("bigint")
    record_mask = aggregate(
        map_keys("record"),
        empty_mask,
        lambda mask, key: mask.bitwiseOR(ifnull(bit_lookup[key], empty_mask)),
    )
    url = text_of(entry("url"))
    context = {"page": when(url != "", xxhash64(url)), "beside": record_mask}
    return explode_entries(films, "is_later", *alias_columns(context)).select(
        "field",
        bit_lookup[col("field")].alias("bit"),
        transform(items_of(col("value")), lambda item: xxhash64(item)).alias("items"),
        "is_later",
        *context,
    )


def _compute_field_coverage(
    values: DataFrame, n_known: int
) -> dict[bool, tuple[int, list[float]]]:
    """Return each scrape's film count and coverage per known field, keyed by `is_later`."""
    coverage_sql = ", ".join(
        f"avg(bit_get(beside, {index}))" for index in range(n_known)
    )
    one_row_per_film = values.where(col("field") == LINK_KEY)
    scrape_stats = one_row_per_film.groupBy("is_later").agg(
        count("*"), expr(f"array({coverage_sql})")
    )
    defaults = dict.fromkeys((False, True), (0, [0.0] * n_known))
    return defaults | {row.is_later: row[1:] for row in scrape_stats.collect()}


def _to_signal_counts(counts: DataFrame, signal: str, mask: str) -> DataFrame:
    return counts.selectExpr(
        "field", f"'{signal}' AS sign", f"ifnull({mask}, 0) AS mask", "count"
    )


def _count_candidates(values: DataFrame, *group_cols: str) -> DataFrame:
    return values.where("bit IS NULL").groupBy("field", *group_cols).count()


def _count_shared_values(
    values: DataFrame, join_keys: Sequence[str], *group_cols: str
) -> DataFrame:
    """Count candidate values, adding a `sharing` mask of known fields that match on `join_keys`."""
    known_masks = (
        values.where("bit IS NOT NULL")
        .groupBy(*join_keys)
        .agg(bit_or("bit").alias("sharing"))
    )
    return lookup(
        _count_candidates(values, *join_keys, *group_cols), known_masks, join_keys
    )


def _compute_value_signals(values: DataFrame, n_known: int) -> DataFrame:
    """Compute value-based signals for each candidate `field` and known field index (`place`)."""
    non_null = values.where("items IS NOT NULL").withColumn("text", xxhash64("items"))
    items = non_null.select("field", "bit", explode("items").alias("item"))
    # Exclude fields in the candidate's own record, since it cannot be a rename of those.
    other_record_mask = "sharing & ~beside"
    candidate_counts = _count_candidates(non_null, "beside", "is_later")
    signal_counts = stack(
        _to_signal_counts(candidate_counts, "apart", "~beside"),
        _to_signal_counts(candidate_counts.where("is_later"), "later", "0"),
        _to_signal_counts(
            _count_shared_values(non_null, ["page"], "beside"),
            "same_page",
            other_record_mask,
        ),
        _to_signal_counts(
            _count_shared_values(non_null, ["page", "text"], "beside"),
            "same_text",
            other_record_mask,
        ),
        _to_signal_counts(
            _count_shared_values(items, ["item"]), "same_item", "sharing"
        ),
    )

    def count_total(signal: str) -> Column:
        return expr(f"sum(IF(sign = '{signal}', count, 0))")

    def count_matches(signal: str) -> Column:
        return expr(f"sum(IF(sign = '{signal}', count * bit_get(mask, place), 0))")

    signals = {
        "n_values": count_total("apart"),
        "n_later": count_total("later"),
        "same_page_share": count_matches("same_text")
        / (count_matches("same_page") + DOUBT),
        "value_overlap": count_matches("same_item")
        / (count_total("same_item") + DOUBT),
        "exclusivity": count_matches("apart") / (count_total("apart") + DOUBT),
    }
    return (
        signal_counts.groupBy("field", "sign", "mask")
        .agg(F.sum("count").alias("count"))
        .withColumn("place", explode(sequence(lit(0), lit(n_known - 1))))
        .groupBy("field", "place")
        .agg(*alias_columns(signals))
    )


def _coverage_shift_score(n_first: int, n_later: int) -> Column:
    """Score how closely a candidate's coverage gain matches the known field's `lost_share`."""
    if not (n_first and n_later):
        return lit(0.0)
    coverage_gain = (
        col("n_later") / n_later - (col("n_values") - col("n_later")) / n_first
    )
    smaller = least(coverage_gain, "lost_share")
    larger = greatest(coverage_gain, "lost_share")
    return when(smaller > CHANCE_SHIFT, (smaller - CHANCE_SHIFT) / larger).otherwise(
        0.0
    )


def _score() -> Column:
    """Combine the signals with a noisy-OR: the probability that at least one is correct."""
    scaled_similarity = (col("name_similarity") - CHANCE_SIMILARITY) / (
        1 - CHANCE_SIMILARITY
    )
    prob_all_wrong = lit(1.0)
    for probability in (
        SAME_NAME_SCORE * greatest(scaled_similarity, lit(0.0)),
        col("same_page_share"),
        col("value_overlap") * col("exclusivity"),
        col("handover") * col("exclusivity"),
    ):
        prob_all_wrong *= 1 - probability
    return 1 - prob_all_wrong


def rank_synonyms(
    films: DataFrame, known_labels: Labels, min_score: float
) -> DataFrame:
    """Return the best-matching field for each unknown key, if it scores at least `min_score`.

    `films` must have a parsed `record` column and an `is_later` flag. `known_labels` maps each field
    to its labels. Raises `ValueError` if it has more than `MAX_KNOWN_FIELDS` fields.
    """
    if len(known_labels) > MAX_KNOWN_FIELDS:
        raise ValueError(
            f"keys can be compared with at most {MAX_KNOWN_FIELDS} fields at a time"
        )
    values = stage(_values(films, known_labels), "values")
    scrape_stats = _compute_field_coverage(values, len(known_labels))
    (n_first, first_coverage), (n_later, later_coverage) = (
        scrape_stats[False],
        scrape_stats[True],
    )
    labels = create_small_dataframe(
        films.sparkSession,
        (
            (index, field, label, first_coverage[index] - later_coverage[index])
            for index, field in enumerate(known_labels)
            for label in known_labels[field]
        ),
        "place int, suggested_field string, label string, lost_share double",
    )
    name_similarity = ifnull(
        similarity(fold(col("field")), fold(col("label"))), lit(0.0)
    )
    scored = (
        _compute_value_signals(values, len(known_labels))
        .join(broadcast(labels), "place")
        .withColumns(
            {
                "name_similarity": name_similarity,
                "handover": _coverage_shift_score(n_first, n_later),
            }
        )
        .select(
            *("field", "suggested_field", _score().alias("score"), "n_values"),
            *(
                "name_similarity",
                "same_page_share",
                "value_overlap",
                "handover",
                "exclusivity",
            ),
        )
        .where(col("score") >= min_score)
    )
    return last_per_key(
        scored, ["field"], ["score", "name_similarity", "suggested_field"]
    )


def read_films_from_both_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union both scrapes from the landed tables as input for `rank_synonyms`."""
    first_scrape = parse_films(read_scraped_records(spark, data_dir))
    later_scrape = accepted_rows(read_delivered_elements(spark, data_dir)).where(
        is_film(entry)
    )
    return stack(
        first_scrape.selectExpr("record", "false AS is_later"),
        later_scrape.selectExpr("record", "true AS is_later"),
    )


@job
def suggest_synonym_keys(
    spark: SparkSession, data_dir: str, min_score: float = 0.5
) -> DataFrame:
    """Suggest which rare or new keys in the two scrapes are synonyms of a known field."""
    return rank_synonyms(
        read_films_from_both_scrapes(spark, data_dir), KNOWN_LABELS, min_score
    )
