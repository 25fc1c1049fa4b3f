"""Cleaning of provider keys: numbers, names and states."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: ASCII and Unicode white space,
# including tabs, no-break spaces and the information separators.
WHITESPACE = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_STRIP = rf"\A{WHITESPACE}+|{WHITESPACE}+\z"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, keeping everything inside."""
    return F.regexp_replace(c, _STRIP, "")


def zero_pad(c: Column, width: int = 6) -> Column:
    """Left-pad with zeros to ``width`` characters, keeping a leading sign in front.

    Longer values are kept whole (``lpad`` alone would cut them).
    """
    sign = F.substring(c, 1, 1)
    rest = F.substring(c, 2, 1 << 30)
    return (
        F.when(F.length(c) >= width, c)
        .when(sign.isin("+", "-"), F.concat(sign, F.lpad(rest, width - 1, "0")))
        .otherwise(F.lpad(c, width, "0"))
    )


def clean_provider_id(c: Column, width: int = 6) -> Column:
    """Provider number: drop one trailing ``.0``, then zero-pad to ``width``. Nothing is trimmed."""
    return zero_pad(F.regexp_replace(c, r"\.0\z", ""), width)


def clean_provider_name(c: Column) -> Column:
    """Facility name with outer white space removed; case and inner spaces kept."""
    return strip_ws(c)


def clean_state(c: Column) -> Column:
    """State upper-cased, then stripped; codes are not validated."""
    return strip_ws(F.upper(c))
