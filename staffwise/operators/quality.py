"""Data-quality profiles: row counts, missing cells and repeated rows per file or quarter.

Repeated rows are counted as rows minus distinct rows within the group. The distinct
step is an aggregate keyed by every column, so copies are combined on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions import null_if_token
from staffwise.operators.daily import by_provider_day
from staffwise.sources.tables import DAILY_STAFFING_SCHEMA, EXTRACT_TEXT_COLUMNS


def _missing(cols: Sequence[str]) -> F.Column:
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).isNull().cast("int")
    return total


def profile_groups(df: DataFrame, group: str, cols: Sequence[str]) -> DataFrame:
    """Per ``group`` value: rows, missing cells over ``cols`` and rows repeating an earlier
    row in all of ``cols`` (null equals null; three copies count 2)."""
    distinct = df.groupBy(group, *cols).agg(
        F.count(F.lit(1)).alias("_copies"), F.first(_missing(cols)).alias("_missing")
    )
    return distinct.groupBy(group).agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.sum(F.col("_missing") * F.col("_copies")).cast("long").alias("missing_cells"),
        F.sum(F.col("_copies") - 1).cast("long").alias("dup_rows"),
    )


def profile_provider_extracts(extracts: DataFrame) -> DataFrame:
    """Per extract file: rows, the 16 value columns, missing cells and repeated rows,
    after null tokens become null."""
    text = extracts.select("source_file", *[null_if_token(F.col(c)).alias(c) for c in EXTRACT_TEXT_COLUMNS])
    prof = profile_groups(text, "source_file", EXTRACT_TEXT_COLUMNS)
    return prof.select(
        "source_file", "rows", F.lit(len(EXTRACT_TEXT_COLUMNS)).cast("long").alias("cols"), "missing_cells", "dup_rows"
    )


def profile_daily_staffing(submissions: DataFrame) -> DataFrame:
    """Per calendar quarter: rows, missing cells, exact repeats and corrected provider-days
    (provider-days whose rows carry at least two distinct ``submitted_at``)."""
    cols = [f.name for f in DAILY_STAFFING_SCHEMA.fields]
    submissions = by_provider_day(submissions)
    prof = profile_groups(submissions, "cy_qtr", cols)
    corrected = (
        submissions.groupBy("cy_qtr", "provnum", "workdate")
        .agg((F.min("submitted_at") != F.max("submitted_at")).alias("_corrected"))
        .groupBy("cy_qtr")
        .agg(F.count_if("_corrected").cast("long").alias("corrected_days"))
    )
    return prof.join(corrected, "cy_qtr", "left").select(
        "cy_qtr", "rows", "missing_cells", "dup_rows", F.coalesce("corrected_days", F.lit(0)).alias("corrected_days")
    )
