"""Dollar amount extraction from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, regexp_substr, when

from filmloom.functions.text import SPACE

# Amounts use either a scale word (million, billion) or thousands separators. The strict patterns
# reject extra whitespace, misspellings and dots as thousands separators.
SCALED_PATTERN = rf"\${SPACE}*\d++\.?\d*{SPACE}*[mb]illi?on"
GROUPED_PATTERN = rf"\${SPACE}*\d{{1,3}}(?:[,.]\d{{3}})+(?!{SPACE}[mb]illion)"
STRICT_SCALED_PATTERN = rf"\$\d++\.?\d*{SPACE}*[mb]illion"
STRICT_GROUPED_PATTERN = r"\$\d{1,3}(?:,\d{3})+"
AMOUNT_PATTERN = f"{SCALED_PATTERN}|{GROUPED_PATTERN}"

# Text to strip before parsing an amount: range lower bounds and citation markers.
RANGE_START_PATTERN = r"\$.*[-—–](?![a-z])"
CITATION_PATTERN = rf"\[\d+\]{SPACE}*"


def collapse_ranges(text: Column) -> Column:
    """Reduce a range to its upper end: '$10–12 million' becomes '$12 million'."""
    # Only a line's first dollar sign can start a match. Skipping the rest keeps the search linear.
    return regexp_replace(text, rf"(?dm)^([^$\n]*+){RANGE_START_PATTERN}", r"$1\$")


def strip_citations(text: Column) -> Column:
    """Remove citation markers such as '[3]' and any whitespace after them."""
    return regexp_replace(text, CITATION_PATTERN, "")


def dollars(text: Column) -> Column:
    """Parse the first dollar amount. Return null if there is none or it contains multiple dots."""
    amount = regexp_substr(text, lit(f"(?iu){AMOUNT_PATTERN}"))
    number = regexp_replace(amount, "[^0-9.]+", "").try_cast("double")
    scale = (
        when(amount.rlike("[mM]"), 1e6).when(amount.rlike("[bB]"), 1e9).otherwise(1.0)
    )
    return number * scale
