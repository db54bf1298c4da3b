"""DuckDB reference query for the final result of the streaming job in `records`."""

from filmloom.plans.scrape_sql import FIRST_SCRAPE_CTES

STREAM_FIRST_FILM_RECORDS = f"""{FIRST_SCRAPE_CTES}
SELECT pos, imdb_id, json_text, n_records FROM firsts JOIN film_records USING (pos)
"""
