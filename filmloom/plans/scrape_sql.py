"""DuckDB reference queries for the jobs in `scrape`."""

from filmloom.functions import expressions_sql as sql
from filmloom.plans.rules import ALT_TITLE_KEYS, FIELDS, SYNONYMS, source_keys_for_field

_ALT_TITLES = sql.string_list_literal(ALT_TITLE_KEYS)
_LABEL_RANKS = ", ".join(
    f"('{source_key}', '{field}', {rank})"
    for field in SYNONYMS
    for rank, source_key in enumerate(source_keys_for_field(field))
)
_TYPED_VALUES = {
    "url": "text",
    "imdb_link": "text",
    "title": "text",
    "box_office": sql.dollars(sql.collapse_money_ranges("text")),
    "budget": sql.dollars(sql.strip_citations(sql.collapse_money_ranges("text"))),
    "release_date": sql.extract_first_date(
        "CASE WHEN kind IN ('string', 'list') THEN text END"
    ),
    "running_time": sql.minutes("text"),
}
_CLEAN_COLUMNS = ", ".join(
    f"any_value(CASE WHEN field = '{field.key}' THEN {_TYPED_VALUES.get(name, 'items')} END)"
    f" AS {name}"
    for name, field in FIELDS.items()
)


def build_cleaning_ctes(relation: str) -> str:
    """Build a WITH clause with one CTE per cleaning stage. `relation` has `pos` and `json_text`."""
    return f"""
WITH objects AS MATERIALIZED (
    FROM {relation} WHERE CASE WHEN json_valid(json_text) THEN json_type(json_text) = 'OBJECT' END
), entries AS MATERIALIZED (
    SELECT pos, e.key AS field, e.value,
        CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list' WHEN 'NULL' THEN 'null'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind,
        CASE WHEN kind = 'list' THEN [coalesce(item, 'null') FOR item IN (e.value ->> '$[*]')]
            WHEN kind != 'null' THEN [e.value ->> '$'] END AS items,
        CASE WHEN items = [] THEN '' ELSE array_to_string(items, ' ') END AS text
    FROM objects, json_each(json_text) AS e
    QUALIFY e.id = max(e.id) OVER (PARTITION BY pos, e.key)
), verdicts AS (
    SELECT pos, CASE
        WHEN NOT list_has_any(list(field), ['Director', 'Directed by']) THEN 'no_director'
        WHEN NOT list_contains(list(field), 'imdb_link') THEN 'no_link'
        WHEN list_contains(list(field), 'No. of episodes') THEN 'series'
        ELSE 'film' END AS verdict
    FROM objects LEFT JOIN entries USING (pos) GROUP BY pos
), films AS (
    SELECT pos,
        nullif(regexp_extract(
            any_value(text) FILTER (field = 'imdb_link' AND kind = 'string'), 'tt[0-9]{{7}}'
        ), '') AS imdb_id,
        any_value(text) FILTER (field = 'url') AS url
    FROM entries JOIN verdicts USING (pos) WHERE verdict = 'film' GROUP BY pos
), firsts AS (
    SELECT *, count(*) OVER same_key AS n_records FROM films
    WINDOW same_key AS (PARTITION BY imdb_id) QUALIFY pos = min(pos) OVER same_key
), ranked AS (
    SELECT entries.* REPLACE (coalesce(target, entries.field) AS field), entries.field AS label,
        row_number() OVER (PARTITION BY pos, coalesce(target, entries.field) ORDER BY rank) AS place
    FROM entries LEFT JOIN (VALUES {_LABEL_RANKS}) AS rules(source, target, rank)
        ON entries.field = source
), merged AS (
    FROM ranked WHERE place = 1
), dense AS (
    FROM merged SEMI JOIN firsts USING (pos)
    QUALIFY 10 * count(text) OVER (PARTITION BY field) > (SELECT count(*) FROM firsts)
), clean AS (
    SELECT pos, imdb_id, {_CLEAN_COLUMNS} FROM firsts LEFT JOIN dense USING (pos) GROUP BY ALL
)"""


FIRST_SCRAPE_CTES = build_cleaning_ctes("film_records")

CLEAN_FILM_RECORDS = f"{FIRST_SCRAPE_CTES} FROM clean"

FILTER_FILM_RECORDS = f"""{FIRST_SCRAPE_CTES}
SELECT pos, coalesce(verdict, 'damaged') AS verdict FROM film_records LEFT JOIN verdicts USING (pos)
"""

DEDUP_FILM_RECORDS = f"{FIRST_SCRAPE_CTES} FROM firsts"

NEST_ALT_TITLES = f"""{FIRST_SCRAPE_CTES}
SELECT pos,
    list({{'field': field, 'titles': items}} ORDER BY place) FILTER (place > 0) AS alt_titles,
    (count(*) - count(place))::INTEGER AS n_other_keys
FROM (SELECT *, list_position({_ALT_TITLES}, field) AS place FROM entries)
SEMI JOIN films USING (pos)
GROUP BY pos
"""

MERGE_SYNONYM_KEYS = f"""{FIRST_SCRAPE_CTES}
SELECT pos, field, items FROM merged SEMI JOIN films USING (pos)
"""

OVERWRITTEN_SYNONYM_VALUES = f"""{FIRST_SCRAPE_CTES}
SELECT pos, lost.label AS lost_key, field, won.label AS winning_key,
    lost.items AS lost_items, won.items AS winning_items
FROM ranked AS lost JOIN merged AS won USING (pos, field) JOIN films USING (pos)
WHERE lost.items IS NOT NULL AND lost.items IS DISTINCT FROM won.items
"""

PRUNE_SPARSE_FIELDS = f"""{FIRST_SCRAPE_CTES}, cells AS (
    SELECT pos, IF(field IN {_ALT_TITLES}, 'alt_titles', field) AS name,
        field IN {_ALT_TITLES} OR kind != 'null' AS filled
    FROM merged SEMI JOIN firsts USING (pos) WHERE field != 'imdb_id'
    UNION ALL SELECT pos, 'imdb_id', imdb_id IS NOT NULL FROM firsts
), counts AS (
    SELECT name, (SELECT count(*) FROM firsts) AS n_records,
        count(DISTINCT pos) FILTER (filled) AS n_filled
    FROM cells GROUP BY name
)
SELECT name AS field, n_records, n_records - n_filled AS n_null, 10 * n_null < 9 * n_records AS kept
FROM counts
"""
