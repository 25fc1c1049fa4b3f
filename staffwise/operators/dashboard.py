"""Dashboard answers over the written marts for one state, or for every state at once.

A view is the rows of a mart kept by the chosen state: ``ALL`` keeps everything,
any other value keeps rows whose ``STATE`` equals it exactly. Each answer is a
small DataFrame; the per-state tables compute all states in one pass with
grouping sets instead of looping over states on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffwise.operators.curate import ORG
from staffwise.operators.topk import top_k, top_k_per_group

ALL = "ALL"


def filter_state(df: DataFrame, state: str = ALL) -> DataFrame:
    """The rows of ``df`` in the view of ``state``."""
    if state == ALL:
        return df
    return df.where(F.col("STATE") == F.lit(state))


def finite(c: Column) -> Column:
    """The value as a double when it is finite; null for null, NaN and infinities."""
    d = c.try_cast("double")
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def real_month(c: Column) -> Column:
    """True for a month that is neither null nor ``ALL`` in any letter case."""
    return F.coalesce(F.upper(c) != F.lit(ALL), F.lit(False))


def _own_view(state: Column) -> Column:
    """True for a state that is a view of its own: neither null nor spelled ``ALL``."""
    return F.coalesce(state != F.lit(ALL), F.lit(False))


def state_options(hours: DataFrame) -> DataFrame:
    """``ALL`` first, then every distinct non-null state in ascending order, numbered from 1.

    States are listed as stored, so one stored as ``ALL`` is there again at its place."""
    states = hours.select(F.col("STATE").alias("state")).where("state IS NOT NULL").distinct()
    listed = states.select(F.lit(1).alias("_group"), "state").unionByName(
        hours.sparkSession.createDataFrame([(0, ALL)], "_group int, state string")
    )
    return listed.select(F.row_number().over(Window.orderBy("_group", "state")).alias("position"), "state")


def _one_row(view_state: str, df: DataFrame, *aggs: Column) -> DataFrame:
    return df.agg(*aggs).select(F.lit(view_state).alias("view_state"), "*")


def kpi_facilities(hours: DataFrame, state: str = ALL) -> DataFrame:
    """Distinct ``PROVNUM`` in the view."""
    return _one_row(state, filter_state(hours, state), F.count_distinct("PROVNUM").alias("facilities"))


def kpi_avg_hprd(hours: DataFrame, state: str = ALL) -> DataFrame:
    """Unweighted mean of ``total_hours`` over the view, 0.0 for an empty view."""
    return _one_row(
        state, filter_state(hours, state), F.coalesce(F.avg("total_hours"), F.lit(0.0)).alias("avg_hprd")
    )


def kpi_nurse_hours_per_patient(ratio: DataFrame, state: str = ALL) -> DataFrame:
    """Mean of the finite hours-per-patient values in the view, 0.0 when there are none."""
    value = F.coalesce(F.avg(finite(F.col("nurse_hours_per_patient"))), F.lit(0.0))
    return _one_row(state, filter_state(ratio, state), value.alias("nurse_hours_per_patient"))


def kpi_states_in_view(hours: DataFrame, state: str = ALL) -> DataFrame:
    """Distinct non-null states in the view."""
    return _one_row(state, filter_state(hours, state), F.count_distinct("STATE").alias("states_in_view"))


def kpi_overtime_pct(overtime: DataFrame | None, state: str = ALL) -> DataFrame:
    """Mean of the finite overtime fractions in the view; null (not available) when none
    remain or the mart or its column is missing."""
    if overtime is None or "overtime_pct" not in overtime.columns:
        spark = overtime.sparkSession if overtime is not None else None
        if spark is None:
            from pyspark.sql import SparkSession

            spark = SparkSession.getActiveSession()
        return spark.createDataFrame([(state, None)], "view_state string, avg_overtime_pct double")
    value = F.avg(finite(F.col("overtime_pct")))
    return _one_row(state, filter_state(overtime, state), value.alias("avg_overtime_pct"))


def _texts(df: DataFrame) -> DataFrame:
    """Display texts of the four headline figures."""
    return df.withColumns(
        {
            "facilities_text": F.format_number(F.col("facilities"), 0),
            "avg_hprd_text": F.format_string("%.2f", F.col("avg_hprd")),
            "third_text": F.when(
                F.col("nurse_hours_per_patient").isNotNull(),
                F.format_string("%.2f", F.col("nurse_hours_per_patient")),
            ).otherwise(F.format_number(F.col("states_in_view"), 0)),
            "overtime_text": F.when(
                F.col("avg_overtime_pct").isNotNull(),
                F.concat(F.format_string("%.1f", F.col("avg_overtime_pct") * 100.0), F.lit("%")),
            ).otherwise(F.lit("N/A")),
        }
    )


SUMMARY_COLUMNS = [
    "view_state", "facilities", "avg_hprd", "nurse_hours_per_patient", "states_in_view", "avg_overtime_pct",
    "facilities_text", "avg_hprd_text", "third_text", "overtime_text",
]


def kpi_summary(hours: DataFrame, ratio: DataFrame | None, overtime: DataFrame | None, state: str = ALL) -> DataFrame:
    """The four headline figures of one view as values and display text.

    The third figure is hours per patient when the ratio mart has rows in the view,
    else the number of states in view. The three marts' views are stacked with a tag
    and reduced by one global aggregate, so the figures come out as one row.
    """
    null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast("double")

    def tagged(df: DataFrame, tag: str, provnum, state_col, measure) -> DataFrame:
        return filter_state(df, state).select(
            F.lit(tag).alias("_mart"), provnum.alias("_provnum"), state_col.alias("_state"), measure.alias("_x")
        )

    parts = [tagged(hours, "hours", F.col("PROVNUM"), F.col("STATE"), F.col("total_hours").cast("double"))]
    if ratio is not None and "nurse_hours_per_patient" in ratio.columns:
        parts.append(tagged(ratio, "ratio", null_s, null_s, finite(F.col("nurse_hours_per_patient"))))
    if overtime is not None and "overtime_pct" in overtime.columns:
        parts.append(tagged(overtime, "overtime", null_s, null_s, finite(F.col("overtime_pct"))))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)

    def of(tag: str, c):
        return F.when(F.col("_mart") == tag, c)

    agg = stacked.agg(
        F.count_distinct(of("hours", F.col("_provnum"))).alias("facilities"),
        F.coalesce(F.avg(of("hours", F.col("_x"))), F.lit(0.0)).alias("avg_hprd"),
        F.count_distinct(of("hours", F.col("_state"))).alias("_states"),
        F.count_if(F.col("_mart") == "ratio").alias("_ratio_rows"),
        F.coalesce(F.avg(of("ratio", F.col("_x"))), F.lit(0.0)).alias("_nhpp"),
        F.avg(of("overtime", F.col("_x"))).alias("avg_overtime_pct"),
    )
    has_ratio = F.col("_ratio_rows") > 0
    row = agg.select(
        F.lit(state).alias("view_state"),
        "facilities",
        "avg_hprd",
        F.when(has_ratio, F.col("_nhpp")).alias("nurse_hours_per_patient"),
        F.when(has_ratio, F.lit(None).cast("long")).otherwise(F.col("_states")).alias("states_in_view"),
        F.coalesce(F.col("avg_overtime_pct"), null_d).alias("avg_overtime_pct"),
    )
    return _texts(row).select(*SUMMARY_COLUMNS)


def monthly_trend(hours: DataFrame, state: str = ALL) -> DataFrame:
    """Unweighted mean ``total_hours`` per real month of the view, ascending by month."""
    view = filter_state(hours, state).where(real_month(F.col("month")))
    return view.groupBy("month").agg(F.avg("total_hours").alias("avg_hprd")).orderBy("month")


def trend_fallback(hours: DataFrame, state: str = ALL) -> DataFrame:
    """The view's overall mean when it has rows but no real month; otherwise no rows."""
    view = filter_state(hours, state)
    summary = view.agg(
        F.avg("total_hours").alias("avg_hprd"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(real_month(F.col("month"))).alias("_dated"),
    )
    kept = summary.where((F.col("_rows") > 0) & (F.col("_dated") == 0))
    return kept.select(F.lit(state).alias("view_state"), "avg_hprd")


def leader_order() -> list[Column]:
    """Highest ``HPRD`` first, ties by provider number, name and state ascending."""
    return [F.desc("HPRD"), F.asc("PROVNUM"), F.asc("PROVNAME"), F.asc("STATE")]


def leaderboard_from_top(top_export: DataFrame, state: str = ALL, k: int = 10) -> DataFrame:
    """The state's slice of the already limited overall top mart, re-sorted and cut to ``k``."""
    view = filter_state(top_export, state).withColumnRenamed("avg_total_hprd", "HPRD")
    ranked = top_k(view, leader_order(), k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "PROVNAME", "STATE", "HPRD")


def leaderboard_recomputed(hours: DataFrame, state: str = ALL, k: int = 10) -> DataFrame:
    """Filter first, then rank providers by the unweighted mean of their monthly levels."""
    per_org = filter_state(hours, state).groupBy(*ORG).agg(F.avg("total_hours").alias("HPRD"))
    ranked = top_k(per_org, leader_order(), k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "PROVNAME", "STATE", "HPRD")


# Per-state tables: every state option, ALL included, in one pass.


def _by_view(df: DataFrame, extra_keys: list[str], *aggs: Column) -> DataFrame:
    """Aggregates per (STATE, extra keys) and per (extra keys) over all rows, tagged with
    ``view_state``: the state for the first, ``ALL`` for the second. Rows with a null
    state, or one spelled ``ALL``, belong only to the ``ALL`` view."""
    sets = [[F.col("STATE"), *[F.col(k) for k in extra_keys]], [F.col(k) for k in extra_keys]]
    grouped = df.groupingSets(sets, "STATE", *extra_keys).agg(*aggs, F.grouping("STATE").alias("_all"))
    tagged = grouped.where((F.col("_all") == 1) | _own_view(F.col("STATE")))
    view = F.when(F.col("_all") == 1, F.lit(ALL)).otherwise(F.col("STATE"))
    return tagged.withColumn("view_state", view).drop("_all", "STATE")


def state_kpi_table(hours: DataFrame, ratio: DataFrame, overtime: DataFrame) -> DataFrame:
    """``kpi_summary`` for every state option at once, one row per view.

    A state stored as ``ALL`` has no view of its own: its name already means every row."""
    options = state_options(hours).select(F.col("state").alias("view_state")).distinct()
    head = _by_view(
        hours, [],
        F.count_distinct("PROVNUM").alias("facilities"),
        F.avg("total_hours").alias("avg_hprd"),
        F.count_distinct("STATE").alias("states_in_view"),
    )
    third = _by_view(
        ratio, [],
        F.count(F.lit(1)).alias("_ratio_rows"),
        F.coalesce(F.avg(finite(F.col("nurse_hours_per_patient"))), F.lit(0.0)).alias("_nhpp"),
    )
    over = _by_view(overtime, [], F.avg(finite(F.col("overtime_pct"))).alias("avg_overtime_pct"))
    joined = options.join(head, "view_state", "left").join(third, "view_state", "left").join(over, "view_state", "left")
    has_ratio = F.coalesce(F.col("_ratio_rows"), F.lit(0)) > 0
    row = joined.select(
        "view_state",
        F.coalesce("facilities", F.lit(0)).alias("facilities"),
        F.coalesce("avg_hprd", F.lit(0.0)).alias("avg_hprd"),
        F.when(has_ratio, F.col("_nhpp")).alias("nurse_hours_per_patient"),
        F.when(has_ratio, F.lit(None).cast("long"))
        .otherwise(F.coalesce("states_in_view", F.lit(0)))
        .alias("states_in_view"),
        "avg_overtime_pct",
    )
    return _texts(row).select(*SUMMARY_COLUMNS)


def state_monthly_trends(hours: DataFrame) -> DataFrame:
    """``monthly_trend`` of every state option at once, tagged with ``view_state``."""
    dated = hours.where(real_month(F.col("month")))
    trends = _by_view(dated, ["month"], F.avg("total_hours").alias("avg_hprd"))
    return trends.select("view_state", "month", "avg_hprd")


def state_leaderboards(hours: DataFrame, k: int = 10) -> DataFrame:
    """``leaderboard_recomputed`` of every state option at once.

    A provider's groups carry its state, so each state's ranking is a ranking of the
    same per-provider means within that state; the ``ALL`` view ranks all of them.
    """
    per_org = hours.groupBy(*ORG).agg(F.avg("total_hours").alias("HPRD"))
    per_state = top_k_per_group(
        per_org.where(_own_view(F.col("STATE"))).withColumn("view_state", F.col("STATE")),
        ["view_state"], leader_order(), k, salt_on=["PROVNUM"],
    )
    overall = top_k(per_org, leader_order(), k).withColumn("view_state", F.lit(ALL))
    cols = ["view_state", F.col("rank").cast("int").alias("rank"), *ORG, "HPRD"]
    return overall.select(*cols).unionByName(per_state.select(*cols))
