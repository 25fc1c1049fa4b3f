"""How complete, timely and valid the daily staffing submissions are.

Submissions arrive late, are corrected and leave days out. These operators read all of
them, corrections included, and work on provider-days: the distinct pairs of provider
number and work date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions import quarter_of, strip_ws
from staffwise.operators.daily import DAY_KEY, sum_hours
from staffwise.sources.tables import DAILY_HOUR_COLUMNS


def _valid_hours(c: Column) -> Column:
    return (c >= 0) & (c < F.lit(float("inf")))  # NaN sorts above infinity


def submission_rules() -> dict[str, Column]:
    """The rules a submission must keep, by name. A null value breaks its rule."""
    hours = F.lit(True)
    for name in DAILY_HOUR_COLUMNS:
        hours = hours & _valid_hours(F.col(name))
    rules = {
        "quarter": F.col("cy_qtr") == quarter_of(F.col("workdate")),
        "state": strip_ws(F.col("state")).rlike(r"\A[A-Za-z]{2}\z"),
        "census": F.col("mdscensus") >= 1,
        "hours": hours,
        "submitted": F.col("submitted_at") >= F.col("workdate").cast("timestamp_ntz"),
    }
    return {name: F.coalesce(kept, F.lit(False)) for name, kept in rules.items()}


def rule_failures(submissions: DataFrame) -> DataFrame:
    """Per submitted quarter and rule, the quarter's rows and how many of them break the rule."""
    rules = submission_rules()
    counts = submissions.groupBy("cy_qtr").agg(
        F.count("*").alias("rows"), *[F.count_if(~kept).alias(name) for name, kept in rules.items()]
    )
    per_rule = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("failed_rows")) for name in rules])
    return counts.select("cy_qtr", "rows", F.inline(per_rule)).select("cy_qtr", "rule", "rows", "failed_rows")


def failing_submissions(submissions: DataFrame) -> DataFrame:
    """The submissions that break a rule, with the names of those rules in ``broken_rules``."""
    broken = F.array_compact(F.array(*[F.when(~kept, F.lit(name)) for name, kept in submission_rules().items()]))
    return submissions.withColumn("broken_rules", broken).where(F.size("broken_rules") > 0)


def restated_quarters(submissions: DataFrame) -> DataFrame:
    """Per provider and quarter with a corrected day: the figures first submitted and the current ones.

    A day counts as corrected when it was submitted at two or more times. Hours and census
    are summed over all of the quarter's days, corrected or not. Of rows submitted at the
    same time the greatest counts, as in the table of current provider-days.
    """
    figures = F.struct("mdscensus", *DAILY_HOUR_COLUMNS)
    submitted = submissions.groupBy(*DAY_KEY, "submitted_at").agg(F.max(figures).alias("row"))
    version = F.struct("submitted_at", "row")
    days = submitted.groupBy(*DAY_KEY).agg(
        F.min(version).alias("first"), F.max(version).alias("current"), (F.count("*") > 1).alias("restated")
    )
    sums = []
    for which in ("first", "current"):
        row = F.col(which)["row"]
        sums.append(F.sum(sum_hours(row[c] for c in DAILY_HOUR_COLUMNS)).alias(f"{which}_hours"))
        sums.append(F.sum(F.coalesce(row["mdscensus"], F.lit(0))).cast("double").alias(f"{which}_census"))
    quarters = days.groupBy("provnum", quarter_of(F.col("workdate")).alias("quarter")).agg(
        F.count_if("restated").alias("restated_days"), *sums
    )

    def level(which: str) -> Column:
        return F.try_divide(F.col(f"{which}_hours"), F.nullif(F.col(f"{which}_census"), F.lit(0.0)))

    return quarters.where("restated_days > 0").select(
        "provnum", "quarter", "restated_days", "first_hours", "current_hours",
        level("first").alias("first_hprd"), level("current").alias("current_hprd"),
    )


def _quarter_start(day: Column) -> Column:
    return F.trunc(day, "quarter")


def _quarter_end(start: Column) -> Column:
    return F.date_sub(F.add_months(start, 3), 1)


def _by_quarter(first: str, last: str) -> Column:
    """The first day of every quarter that the days from ``first`` to ``last`` touch."""
    starts = F.sequence(_quarter_start(F.col(first)), _quarter_start(F.col(last)), F.expr("interval 3 months"))
    return F.explode(starts).alias("start")


def _days_within(first: str, last: str) -> Column:
    """How many of the days from ``first`` to ``last`` lie in the quarter that begins at ``start``."""
    start = F.col("start")
    return (F.date_diff(F.least(F.col(last), _quarter_end(start)), F.greatest(F.col(first), start)) + 1).cast("long")


def reporting_gaps(submissions: DataFrame) -> DataFrame:
    """The runs of days that a provider left out between two reported ones: provnum, gap_start, gap_end."""
    days = submissions.select(*DAY_KEY).distinct()
    before = F.lag("workdate").over(Window.partitionBy("provnum").orderBy("workdate"))
    return (
        days.withColumn("before", before)
        .where(F.date_diff("workdate", "before") > 1)
        .select("provnum", F.date_add("before", 1).alias("gap_start"), F.date_sub("workdate", 1).alias("gap_end"))
    )


def missing_days(gaps: DataFrame) -> DataFrame:
    """One row per provider-day in ``gaps``."""
    return gaps.select("provnum", F.explode(F.sequence("gap_start", "gap_end")).alias("workdate"))


def quarter_reporting_gaps(submissions: DataFrame, gaps: DataFrame) -> DataFrame:
    """Per provider and quarter: the days expected, reported and missing, and the longest run missing.

    A provider is expected to report every day from its first to its last work date.
    ``gaps`` are the ``reporting_gaps`` of the same submissions; a gap is cut where a
    quarter ends.
    """
    spans = submissions.groupBy("provnum").agg(F.min("workdate").alias("first"), F.max("workdate").alias("last"))
    expected = spans.select("*", _by_quarter("first", "last")).select(
        "provnum", "start", _days_within("first", "last").alias("expected_days")
    )
    missing = (
        gaps.select("*", _by_quarter("gap_start", "gap_end"))
        .select("provnum", "start", _days_within("gap_start", "gap_end").alias("days"))
        .groupBy("provnum", "start")
        .agg(F.sum("days").alias("missing"), F.max("days").alias("longest"))
    )
    absent = F.coalesce("missing", F.lit(0).cast("long"))
    return expected.join(missing, ["provnum", "start"], "left").select(
        "provnum",
        quarter_of(F.col("start")).alias("quarter"),
        "expected_days",
        (F.col("expected_days") - absent).alias("reported_days"),
        absent.alias("missing_days"),
        F.coalesce("longest", F.lit(0).cast("long")).alias("longest_gap"),
    )


def submission_arrival_curve(submissions: DataFrame) -> DataFrame:
    """Per quarter and day after its end: the provider-days that arrived then, and the share that had by then.

    A provider-day arrives when it is first submitted; days before the quarter's end are negative.
    """
    days = submissions.groupBy(*DAY_KEY).agg(F.min("submitted_at").cast("date").alias("arrival"))
    start = _quarter_start(F.col("workdate"))
    arrivals = days.groupBy(
        quarter_of(F.col("workdate")).alias("quarter"),
        F.date_diff("arrival", _quarter_end(start)).alias("days_after_end"),
    ).agg(F.count("*").alias("arrived"))
    quarter = Window.partitionBy("quarter")
    so_far = F.sum("arrived").over(quarter.orderBy("days_after_end"))
    return arrivals.select(
        "quarter", "days_after_end", "arrived", so_far.alias("arrived_so_far"),
        (so_far / F.sum("arrived").over(quarter)).alias("share_so_far"),
    )
