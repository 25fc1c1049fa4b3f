"""Missing-value tokens of the provider CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that mean "missing" when they are the whole field, compared
# case-sensitively. The empty field is missing as well.
NULL_TOKENS: tuple[str, ...] = (
    "NA", "N/A", "n/a", "#NA", "#N/A", "#N/A N/A", "<NA>", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def null_if_token(col: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Null when the text is empty or exactly one of ``tokens``, else the text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin("", *tokens), c)
