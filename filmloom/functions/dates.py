"""Date extraction from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, regexp_substr, replace

from filmloom.functions.text import SPACE

# English month names, in calendar order.
MONTHS = (
    "January February March April May June July August September October November December"
).split()
_MONTH = f"(?:{'|'.join(MONTHS)})"

# Supported formats, most precise first: 'July 11, 1990', '1990-07-11', 'July 1990' and '1990'.
DATE_FORMATS = (
    rf"{_MONTH}{SPACE}[123]\d,{SPACE}\d{{4}}",
    r"\d{4}.[01]\d.[123]\d",
    rf"{_MONTH}{SPACE}\d{{4}}",
    r"\d{4}",
)


def first_date(text: Column) -> Column:
    """Extract the first date in `text`, or null if there is no match or the date is invalid.

    A missing month or day defaults to 1. The patterns only match days from 10 onward, so
    'July 4, 1990' is parsed as the year alone.
    """
    date_text = regexp_substr(text, lit(f"(?d){'|'.join(DATE_FORMATS)}"))
    # Normalize to ISO format, since `to_date` depends on the session time zone and parser policy.
    iso = regexp_replace(date_text, r"(?d)^(\d{4}).(\d\d).(\d\d)", "$1-$2-$3")
    iso = regexp_replace(iso, r"^([A-Za-z]+)\D(?:(\d\d),\D)?(\d{4})", "$3-$1-$2")
    for month_number, month_name in enumerate(MONTHS, 1):
        iso = replace(iso, lit(month_name), lit(str(month_number)))
    cleaned_iso = regexp_replace(iso, "^0000.*|-$", "")
    return cleaned_iso.try_cast("date")
