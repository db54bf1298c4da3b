"""DuckDB reference queries for the jobs in `free_text`."""

from filmloom.functions import expressions_sql as sql
from filmloom.functions.expressions_sql import SPACE
from filmloom.plans.scrape_sql import FIRST_SCRAPE_CTES

_FREE_TEXT_KEYS = "('Box office', 'Budget', 'Release date', 'Running time')"
_MINUTES_ONLY = rf"^\d*{SPACE}*minutes\n?$"

PARSE_BOX_OFFICE = f"""{FIRST_SCRAPE_CTES}
SELECT pos, text AS raw_text, {sql.dollars(sql.collapse_money_ranges("text"))} AS dollars
FROM entries WHERE field = 'Box office' AND text IS NOT NULL
"""

PARSE_BUDGET = f"""{FIRST_SCRAPE_CTES}
SELECT *, {sql.dollars("clean_text")} AS dollars FROM (
    SELECT pos, text AS raw_text, {sql.strip_citations(sql.collapse_money_ranges("text"))} AS clean_text
    FROM entries WHERE field = 'Budget' AND text IS NOT NULL
)
"""

PARSE_RELEASE_DATES = f"""{FIRST_SCRAPE_CTES}
SELECT pos, text AS raw_text,
    CASE WHEN kind IN ('string', 'list') THEN {sql.extract_first_date("text")} END AS release_date
FROM merged WHERE field = 'Release date' AND text IS NOT NULL
"""

PARSE_RUNNING_TIMES = f"""{FIRST_SCRAPE_CTES}
SELECT pos, text AS raw_text,
    {sql.extract_duration_part("text", 1)} AS hours,
    {sql.extract_duration_part("text", 2)} AS extra_minutes,
    {sql.extract_duration_part("text", 3)} AS plain_minutes,
    {sql.minutes("text")} AS minutes
FROM merged WHERE field = 'Running time' AND text IS NOT NULL
"""

NON_STRING_VALUES = f"""{FIRST_SCRAPE_CTES}
SELECT pos, field, kind, len(items)::INTEGER AS n_items, text AS flat_text
FROM entries WHERE field IN {_FREE_TEXT_KEYS} AND kind NOT IN ('string', 'null')
"""

FORMAT_COVERAGE = rf"""{FIRST_SCRAPE_CTES}, formats(field, format_name, pattern) AS (
    SELECT unnest(['Box office', 'Budget']), * FROM (VALUES
        ('strict_scaled', '\$\d+\.?\d*{SPACE}*[mb]illion'),
        ('strict_grouped', '\$\d{{1,3}}(,\d{{3}})+'),
        ('scaled', '\${SPACE}*\d+\.?\d*{SPACE}*[mb]illi?on'),
        ('grouped', '\${SPACE}*\d{{1,3}}([,.]\d{{3}})+([^\x01]|$)'))
    UNION ALL VALUES
        ('Running time', 'minutes_only', '{_MINUTES_ONLY}'),
        ('Running time', 'minutes_first', '^\d*{SPACE}*m')
)
SELECT field, format_name, count(text) AS n_values, count(*) FILTER (regexp_matches(
    IF(format_name = 'grouped', regexp_replace(text, '(?i){SPACE}[mb]illion', chr(1), 'g'), text),
    '(?i)' || pattern
)) AS n_matching
FROM formats LEFT JOIN entries USING (field) GROUP BY field, format_name
"""

UNMATCHED_MONEY_VALUES = f"""{FIRST_SCRAPE_CTES}
SELECT pos, field, text AS raw_text, {sql.collapse_money_ranges("text")} AS collapsed_text
FROM entries WHERE field IN ('Box office', 'Budget') AND text IS NOT NULL
    AND {sql.extract_amount("collapsed_text")} = {{'scaled': '', 'scale': '', 'grouped': ''}}
"""

UNMATCHED_RUNNING_TIMES = rf"""{FIRST_SCRAPE_CTES}
SELECT pos, text AS raw_text, regexp_matches(text, '(?i)^\d*{SPACE}*m') AS starts_with_minutes,
    text ILIKE '%m%' AS mentions_minutes
FROM merged WHERE field = 'Running time' AND NOT regexp_matches(text, '(?i){_MINUTES_ONLY}')
"""

TEXT_FORMAT_SHAPES = rf"""{FIRST_SCRAPE_CTES}
SELECT field,
    text.regexp_replace('\d+', '9', 'g').regexp_replace('\pL+', 'a', 'g')
        .regexp_replace('{SPACE}+', ' ', 'g') AS shape,
    count(*) AS n_values,
    count(*) / sum(count(*)) OVER (PARTITION BY field) AS share,
    arg_min(text, pos) AS example
FROM entries WHERE field IN {_FREE_TEXT_KEYS} AND text IS NOT NULL GROUP BY field, shape
"""
