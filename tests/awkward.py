"""Small source tables covering the edge cases most likely to break a job.

All data is synthetic, including the deliberately corrupted text.
"""

import json
import random
from pathlib import Path

from tests.builders import (
    RATINGS_HEADER,
    catalog_csv,
    key,
    make_catalog_row,
    page,
    write_tables,
)

MALFORMED_RECORDS = [
    None,
    "",
    "null",
    "7",
    '"text"',
    '[{"Director": "x", "imdb_link": "tt0000001"}]',
    '{"Director": "x", "imdb_link": "tt0000001"',
    '{"Director": "x", "imdb_link": "tt0000001"} and more',
    '{"Director": "x", "imdb_link": "tt0000001"}]}',
    '{"Director": "x", "imdb_link": "tt0000001"}, {}',
    '{"Director": ["x", tru], "imdb_link": "tt0000001"}',
    '{"Director": "x", "imdb_link": "tt0000001", "other": [1 2]}',
    '{"Director": "x", "imdb_link": "tt0000001", "other": "\\q"}',
    "{'Director': 'x', 'imdb_link': 'tt0000001'}",
]

_MONEY = [
    "$21.5 million",
    "$10–12 million",
    "$1,234,567",
    "$4[2] million",
    "$2\xa0billion",
    "€3",
]
_DATES = [
    "July 11, 1990",
    "2006-03-15",
    "March 2006",
    "1996",
    "1997",
    "February 31, 1990",
    1999,
]
_DURATIONS = ["102 minutes", "1h 42min", "102 Minutes", "95\xa0min", "90 minutes\n", 88]
_PEOPLE = [
    "Ada Vale",
    " Ada Vale ",
    "Bo Żuk",
    "(uncredited)",
    "",
    'Cy "C" O\\Neil',
    "Di\nEm 🎬",
]
_TITLES = [
    "Café",
    "Cafe\u0301 (film)",
    "CAFÉ!",
    "(untitled)",
    "",
    " ",
    "Ночь",
    "Night 2",
    None,
]
_EDGE_CASE_VALUES = [None, "", [], [None, 1, ["x"]], True, 12, {"note": "$5 million"}]
_VALUES_BY_KEY = {
    **dict.fromkeys(["Box office", "Budget", "budget", "Cost"], _MONEY),
    **dict.fromkeys(["Release date", "Release Date", "Released"], _DATES),
    **dict.fromkeys(["Running time", "Running time ", "Length"], _DURATIONS),
    **dict.fromkeys(
        ["Directed by", "Starring", "Written by", "Story by", "Writer(s)"], _PEOPLE
    ),
    **dict.fromkeys(["Language", "Productioncompany ", "Music by"], _PEOPLE),
    **dict.fromkeys(["title", "Arabic", "McCune–Reischauer"], _TITLES),
}
_RARE_KEYS = [
    "",
    "a.b",
    "`",
    "pos",
    "imdb_id",
    "alt_titles",
    "Based on",
    "Literally",
    "it's $[0]",
]

_ALTERNATE_HEADER = ["id", "extra", "budget", "adult", "title"]
_RAGGED_ROWS = '\n\nFalse,900,1,too many\r\n\r\nFalse,"901",2\nFalse\n""\nNA,"null",n/a'
_RATING_LINES = "\n".join(
    [
        *("1,21,4.0,5\r", "\r", '"2", "21" ,3.5 ,6', "3,21", "4,21,NA,", ",,,", " "),
        *(RATINGS_HEADER, "5,21,4,7,8", "6,21,four,9", '" 7",21,1,1', f"8,{2**63},1,1"),
        *("9,600,1e0,-5", '",1', ",601,2,2"),
    ]
)


def _generate_pages(rng: random.Random, count: int) -> list[dict]:
    pages, choice = [], rng.choice
    for _ in range(count):
        fields = {}
        for name, values in _VALUES_BY_KEY.items():
            if rng.random() < 0.5:
                candidates = [
                    choice(values),
                    rng.sample(values, 3),
                    choice(_EDGE_CASE_VALUES),
                ]
                fields[name] = rng.choices(candidates, [6, 2, 1])[0]
        if rng.random() < 0.4:
            fields[choice(_RARE_KEYS)] = choice(_EDGE_CASE_VALUES)
        if rng.random() < 0.15:
            fields["imdb_link"] = choice(
                [None, "no key", [key(1)], key(2) + "9", "TT0000001"]
            )
        if rng.random() < 0.15:
            fields["url"] = choice(
                [None, "", f"https://pages.example/{rng.randrange(9)}"]
            )
        if rng.random() < 0.05:
            fields["No. of episodes"] = None
        pages.append(page(rng.randrange(70), fields))
    return pages


def _generate_catalog_rows(rng: random.Random, count: int) -> list[dict]:
    rows, choice = [], rng.choice
    for _ in range(count):
        row = make_catalog_row(
            rng.randrange(20, 100),
            title=choice(_TITLES),
            budget=choice(["0", "0", " 5000000 ", "+7", "90000000", "-3"]),
            revenue=choice(
                ["0", "0.0", "1e7", "123456789", "n/a", None, "1e999", ".5"]
            ),
            runtime=choice(["0", "102.0", "95.", "1d", None, "NaN"]),
            release_date=choice(
                ["1953-08-01", "1990-07-11", "1997-01-01", "2006-03-15", None]
            ),
            genres=choice(
                [None, "[]", "[{'name': 'Drama'}, {'name': 'Drama'}, {'name': 'Ü'}]"]
            ),
            overview=choice([None, "", 'One, "two"\r\nthree \\', "long " * 9_000]),
            original_language=choice(["zl", "zl", "ZL", "", "é", None]),
            video=choice(["True", "False", "true", None]),
            vote_count=choice(["12", "12.0", "9" * 20, None]),
        )
        corruptions = [
            {"adult": choice(["True", "false", "False ", "shifted prose", None])},
            {"budget": choice([None, "", "1.5", "/x.jpg", "\t5"])},
            {"id": choice([None, "21", "21", "1997-08-20", str(2**62)])},
            {"imdb_id": choice([None, "0", "", key(21), key(21), key(21) + " "])},
            {"popularity": choice(["Infinity", "", "1e-3"])},
            {"release_date": choice(["1997", "2001-02-29", "0000-01-01", "2001-2-3"])},
        ]
        rows.append(row | (choice(corruptions) if rng.random() < 0.4 else {}))
    return rows


def _generate_ratings(rng: random.Random, count: int) -> list[tuple]:
    user_ids = [*range(1, 30), 7, 7, 7, -11, 2**40, None]
    film_ids = [21] * 12 + [*range(18, 40), 2**62, -1, None]
    values = [0.5, 3.0, 3.5, 4.0, 5.0] * 6 + [0.0, -0.0, 3.25, 3.3, 10.0, None]
    values += [float("nan"), float("inf")]
    timestamps = [
        1_000_000_000,
        1_000_000_000,
        1_000_086_400,
        1_700_000_000,
        0,
        -1,
        None,
    ]
    timestamps += [1_700_000_000_000, -(2**63), 2**63 - 1]
    rows = [
        tuple(map(rng.choice, (user_ids, film_ids, values, timestamps)))
        for _ in range(count)
    ]
    return [*rows, *rows[:30], (None, 555, 4.0, 0), (1, 556, 2.5, None)]


def _films_without_a_shared_key() -> tuple[list[dict], list[dict]]:
    """Return pages and catalog rows that match only on title and year, some ambiguously."""
    scraped = [
        ("Cafe\u0301 (film)", 1980),
        ("Café", 1982),
        ("Solo", 1980),
        ("(untitled)", 1980),
    ]
    catalog = [
        ("CAFÉ!", 1979),
        ("café", 1981),
        ("café", 1981),
        ("Café", 1984),
        ("?", 1980),
    ]
    catalog += [("SOLO", 1981), ("Solo", 1982)]
    pages = [
        page(200 + n, {"title": title, "Release date": str(year)})
        for n, (title, year) in enumerate(scraped)
    ]
    catalog_rows = [
        make_catalog_row(300 + n, title=title, release_date=f"{year}-12-31")
        for n, (title, year) in enumerate(catalog)
    ]
    return pages, catalog_rows


def _genre_ranking_edge_cases() -> tuple[list[dict], list[tuple]]:
    """Return catalog rows and ratings for more films than the top-N limit, with tied means.

    The highest-rated film is one rating short of the minimum count.
    """
    films = {400: (5.0, 49)} | {
        401 + n: (3.0 + n % 3 / 2, 50 + n % 2) for n in range(12)
    }
    genres = "[{'name': 'Drama'}, {'name': 'Drama'}, {'name': 'drama'}]"
    ratings = [
        (u, film, value, 0) for film, (value, n) in films.items() for u in range(n)
    ]
    return [make_catalog_row(film, genres=genres) for film in films], [
        *ratings,
        (None, 400, 5.0, 0),
    ]


def write_awkward_tables(folder: Path, seed: int = 1) -> str:
    """Write the edge-case tables, with row positions and file IDs large enough to need 64 bits."""
    rng = random.Random(seed)
    duplicate_key_json = (
        '{"Director": 1, "imdb_link": "tt0000001", "imdb_link": "tt0000099"}'
    )
    uploaded_pages = _generate_pages(rng, 30)
    unmatched_pages, unmatched_catalog_rows = _films_without_a_shared_key()
    ranking_films, ranking_ratings = _genre_ranking_edge_cases()
    invalid_records = [*MALFORMED_RECORDS, {}, {"Director": None}]
    return write_tables(
        folder,
        records=[
            *_generate_pages(rng, 120),
            *invalid_records,
            duplicate_key_json,
            *unmatched_pages,
        ],
        catalog=[
            *_generate_catalog_rows(rng, 150),
            *unmatched_catalog_rows,
            *ranking_films,
        ],
        ratings=[*_generate_ratings(rng, 1_500), *ranking_ratings],
        record_files=[
            [*uploaded_pages[:20], None, 3, "{}", [], {}],
            json.dumps(uploaded_pages[10:], indent=2, ensure_ascii=False),
            json.dumps(uploaded_pages)[:-1],
            f"[{duplicate_key_json}]",
            *(None, "", "[]", "null", "[{}] []", json.dumps(page(1))),
        ],
        catalog_files=[
            catalog_csv(_generate_catalog_rows(rng, 40)),
            "\ufeff" + catalog_csv(_generate_catalog_rows(rng, 20), _ALTERNATE_HEADER),
            "adult,id,budget" + _RAGGED_ROWS,
            *(None, "", "adult,id\n"),
        ],
        rating_files=[
            RATINGS_HEADER + _RATING_LINES,
            "\ufeff" + RATINGS_HEADER + _RATING_LINES,
            *(None, "", RATINGS_HEADER),
        ],
        step=2**33 + 1,
    )
