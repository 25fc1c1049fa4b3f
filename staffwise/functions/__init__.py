"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from staffwise.functions.nulls import NULL_TOKENS, null_if_token
from staffwise.functions.text import WHITESPACE, strip_ws, clean_provider_id, clean_provider_name, clean_state, zero_pad
from staffwise.functions.parsing import (
    DECIMAL_PATTERN,
    INFINITY_PATTERN,
    INTEGER_PATTERN,
    parse_measure,
    parse_integer,
    parse_timestamp,
    parse_compact_date,
    month_of,
    quarter_of,
)
from staffwise.functions.filenames import month_from_filename, base_name

__all__ = [
    "NULL_TOKENS",
    "null_if_token",
    "WHITESPACE",
    "strip_ws",
    "clean_provider_id",
    "clean_provider_name",
    "clean_state",
    "zero_pad",
    "DECIMAL_PATTERN",
    "INFINITY_PATTERN",
    "INTEGER_PATTERN",
    "parse_measure",
    "parse_integer",
    "parse_timestamp",
    "parse_compact_date",
    "month_of",
    "quarter_of",
    "month_from_filename",
    "base_name",
]
