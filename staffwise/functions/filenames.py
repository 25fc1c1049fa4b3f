"""Reporting months written in extract file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations and their numbers, used to read names such as _Oct2024.
MONTH_NUMBERS = {
    "jan": "01", "feb": "02", "mar": "03", "apr": "04", "may": "05", "jun": "06",
    "jul": "07", "aug": "08", "sep": "09", "oct": "10", "nov": "11", "dec": "12",
}

# Rule 1: underscore, month abbreviation in any case, more letters, optional _ or -, four digits.
NAMED_MONTH = r"(?i)_(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[a-z]*[_-]?([0-9]{4})"
# Rule 2: underscore, a year 20xx, optional _ or -, a month 01 to 12.
NUMBERED_MONTH = r"_(20[0-9]{2})[_-]?(0[1-9]|1[0-2])"


def month_from_filename(name: Column, none_value: str = "ALL") -> Column:
    """``yyyy-MM`` from the first rule that matches anywhere in the name, else ``none_value``.

    Rule 1 is tried on the whole name before rule 2; within a rule the leftmost match wins.
    """
    lookup = F.create_map(*[F.lit(x) for kv in MONTH_NUMBERS.items() for x in kv])
    abbrev = F.lower(F.regexp_extract(name, NAMED_MONTH, 1))
    named = F.concat(F.regexp_extract(name, NAMED_MONTH, 2), F.lit("-"), F.try_element_at(lookup, abbrev))
    numbered = F.concat(
        F.regexp_extract(name, NUMBERED_MONTH, 1), F.lit("-"), F.regexp_extract(name, NUMBERED_MONTH, 2)
    )
    return (
        F.when(name.rlike(NAMED_MONTH), named)
        .when(name.rlike(NUMBERED_MONTH), numbered)
        .otherwise(F.lit(none_value))
    )


def base_name(path: Column) -> Column:
    """Last component of a slash-separated path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)
