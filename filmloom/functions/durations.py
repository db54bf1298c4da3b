"""Running time extraction from free text."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, when

from filmloom.functions.text import SPACE

# Matches hours with optional minutes, or minutes alone.
DURATION_PATTERN = rf"(\d+){SPACE}*ho?u?r?s?{SPACE}*(\d*)|(\d+){SPACE}*m"

# Simpler patterns, used to profile format consistency.
MINUTES_ONLY_PATTERN = rf"^\d*{SPACE}*minutes$"
MINUTES_FIRST_PATTERN = rf"^\d*{SPACE}*m"
MINUTES_ANYWHERE_PATTERN = "m"


class Duration(NamedTuple):
    """Parsed duration components. Components missing from the text are 0."""

    hours: Column
    extra_minutes: Column
    plain_minutes: Column

    @property
    def minutes(self) -> Column:
        """Total duration in minutes."""
        combined_minutes = self.hours * 60 + self.extra_minutes
        return when(self.plain_minutes != 0, self.plain_minutes).otherwise(
            combined_minutes
        )


def extract_first_duration(text: Column) -> Duration:
    """Extract the first duration. Components are 0 if nothing matches and null for null input."""
    # The first match never starts mid-number. Skipping those positions keeps the search linear.
    pattern = rf"(?<!\d)(?:{DURATION_PATTERN})"
    digits = (regexp_extract(text, pattern, group) for group in (1, 2, 3))
    return Duration(*(concat(lit("0"), part).cast("double") for part in digits))
