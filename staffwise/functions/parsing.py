"""Lenient parsing of numbers and dates held as text.

Bad text becomes null instead of failing the job, which keeps the parsers safe
under ANSI mode. Each accepted form is matched by a regular expression first,
because ``try_cast`` alone would also accept forms such as ``1.5d`` or ``0x1p3``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffwise.functions.text import strip_ws

# A decimal in plain or exponent notation with an optional sign.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An infinity in any letter case with an optional sign.
INFINITY_PATTERN = r"^(?i)[+-]?(inf|infinity)$"
# An optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def parse_measure(c: Column) -> Column:
    """Double from decimal or infinity text, outer white space ignored; null otherwise. Never NaN."""
    s = strip_ws(c)
    return (
        F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
        .when(s.rlike(INFINITY_PATTERN), s.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def parse_integer(c: Column) -> Column:
    """Bigint from sign-and-digits text that fits 64 bits; null otherwise."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


# Accepted processing-date forms: ISO date with an optional time, M/d/yyyy and yyyyMMdd.
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$"
_US = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_COMPACT = r"^([0-9]{4})([0-9]{2})([0-9]{2})$"


def _group(s: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(s, pattern, idx).try_cast("int")


def _time_part(s: Column, idx: int) -> Column:
    return F.coalesce(F.nullif(F.regexp_extract(s, _ISO, idx), F.lit("")).try_cast("int"), F.lit(0))


def parse_timestamp(c: Column) -> Column:
    """Timestamp without time zone from one of the accepted date forms; null for other text
    or a day that does not exist. Each value is parsed on its own, so forms may mix."""
    s = strip_ws(c)
    iso = F.try_make_timestamp_ntz(
        _group(s, _ISO, 1), _group(s, _ISO, 2), _group(s, _ISO, 3),
        _time_part(s, 4), _time_part(s, 5), _time_part(s, 6),
    )
    us = F.try_make_timestamp_ntz(
        _group(s, _US, 3), _group(s, _US, 1), _group(s, _US, 2), F.lit(0), F.lit(0), F.lit(0)
    )
    compact = F.try_make_timestamp_ntz(
        _group(s, _COMPACT, 1), _group(s, _COMPACT, 2), _group(s, _COMPACT, 3), F.lit(0), F.lit(0), F.lit(0)
    )
    return (
        F.when(s.rlike(_ISO), iso)
        .when(s.rlike(_US), us)
        .when(s.rlike(_COMPACT), compact)
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def parse_compact_date(c: Column) -> Column:
    """Date from ``yyyyMMdd`` text naming a real day; null otherwise."""
    ts = F.try_make_timestamp_ntz(
        _group(c, _COMPACT, 1), _group(c, _COMPACT, 2), _group(c, _COMPACT, 3), F.lit(0), F.lit(0), F.lit(0)
    )
    return F.when(c.rlike(_COMPACT), ts.cast("date")).otherwise(F.lit(None).cast("date"))


def month_of(c: Column) -> Column:
    """Calendar month ``yyyy-MM`` of a date or timestamp; null stays null."""
    return F.date_format(c, "yyyy-MM")


def quarter_of(c: Column) -> Column:
    """Calendar quarter of a date or timestamp, written like ``2024Q2``; null stays null."""
    return F.concat(F.date_format(c, "yyyy"), F.lit("Q"), F.quarter(c).cast("string"))
