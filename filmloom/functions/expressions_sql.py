"""DuckDB equivalents of this package's conversion and parsing rules, used to validate results."""

from collections.abc import Iterable

from filmloom.functions.dates import MONTHS

_SPACES = r"\t-\r\x{85}\p{Z}"
SPACE = f"[{_SPACES}]"
_MONTH = f"({'|'.join(MONTHS)})"


def string_list_literal(values: Iterable[str]) -> str:
    """Format strings as a SQL list literal."""
    return "[" + ", ".join("'" + text.replace("'", "''") + "'" for text in values) + "]"


def whole_number(text: str) -> str:
    """Build SQL to parse digits with an optional sign as a 64-bit integer."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def decimal_number(text: str) -> str:
    """Build SQL to parse a finite double with an optional decimal point and exponent."""
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def iso_date(text: str) -> str:
    """Build SQL to parse a valid yyyy-mm-dd date."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d') AND {text} >= '0001'
        THEN try_cast({text} AS DATE) END"""


def collapse_money_ranges(text: str) -> str:
    """Build SQL to replace each monetary range with its upper bound."""
    return rf"regexp_replace({text}, '\$.*[-—–]([^a-z]|$)', '$\1', 'g')"


def strip_citations(text: str) -> str:
    """Build SQL to remove citation markers such as '[3]'."""
    return rf"regexp_replace({text}, '\[\d+\]{SPACE}*', '', 'g')"


def extract_amount(text: str) -> str:
    """Build SQL to extract the first dollar amount as a struct.

    The struct holds either a `scaled` number and its `scale`, or `grouped` digits.
    DuckDB has no regex lookahead, so the space before a scale word is first replaced by a sentinel.
    """
    marked_text = (
        rf"regexp_replace({text}, '(?i){SPACE}([mb]illion)', chr(1) || '\1', 'g')"
    )
    scaled_pattern = rf"(\d+\.?\d*)[{_SPACES}\x01]*([mb])illi?on"
    grouped_pattern = r"(\d{1,3}(?:[,.]\d{3})+)(?:[^\x01]|$)"
    pattern = rf"(?i)\${SPACE}*(?:{scaled_pattern}|{grouped_pattern})"
    return f"regexp_extract({marked_text}, '{pattern}', ['scaled', 'scale', 'grouped'])"


def dollars(text: str) -> str:
    """Build SQL to parse the first dollar amount as a double."""
    return f"""[CASE lower(found.scale)
        WHEN 'm' THEN found.scaled::DOUBLE * 1e6
        WHEN 'b' THEN found.scaled::DOUBLE * 1e9
        ELSE try_cast(replace(found.grouped, ',', '') AS DOUBLE)
    END FOR found IN [{extract_amount(text)}]][1]"""


def extract_first_date(text: str) -> str:
    """Build SQL to extract the first date."""
    pattern = (
        rf"{_MONTH}{SPACE}([123]\d),{SPACE}(\d{{4}})|(\d{{4}}).([01]\d).([123]\d)"
        rf"|{_MONTH}{SPACE}(\d{{4}})|(\d{{4}})"
    )
    groups = string_list_literal(("m1", "d1", "y1", "y2", "m2", "d2", "m3", "y3", "y4"))
    return f"""[try_cast(
        nullif(nullif(f.y1 || f.y2 || f.y3 || f.y4, ''), '0000') || '-'
        || coalesce(list_position({string_list_literal(MONTHS)}, f.m1 || f.m3)::VARCHAR, nullif(f.m2, ''), '1')
        || '-' || coalesce(nullif(f.d1 || f.d2, ''), '1')
    AS DATE) FOR f IN [regexp_extract({text}, '{pattern}', {groups})]][1]"""


def extract_duration_part(text: str, group: int) -> str:
    """Build SQL for the hours (1), extra minutes (2) or plain minutes (3) of the first duration."""
    pattern = rf"(\d+){SPACE}*ho?u?r?s?{SPACE}*(\d*)|(\d+){SPACE}*m"
    return f"('0' || regexp_extract({text}, '{pattern}', {group}))::DOUBLE"


def minutes(text: str) -> str:
    """Build SQL to extract the first duration in minutes."""
    hours, extra_minutes, plain_minutes = (
        extract_duration_part(text, group) for group in (1, 2, 3)
    )
    return f"coalesce(nullif({plain_minutes}, 0), 60 * {hours} + {extra_minutes})"
