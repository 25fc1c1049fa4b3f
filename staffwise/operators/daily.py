"""Daily staffing: the current provider-day table and the marts built from it.

Submissions are corrected by later ones, so every mart reads the current table,
where the latest ``submitted_at`` of each provider-day wins. Choosing the latest is
an ordinary aggregate (``max`` of a struct); merging a new batch is the same
aggregate over the old table and the batch, so reruns change nothing and an older
row never replaces a newer one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.functions import month_of, strip_ws
from staffwise.operators.curate import ORG
from staffwise.operators.topk import top_k
from staffwise.sources.tables import DAILY_HOUR_COLUMNS, DAILY_STAFFING_SCHEMA

DAY_KEY = ["provnum", "workdate"]
CONTRACT_COLUMNS = ("hrs_rn_ctr", "hrs_lpn_ctr", "hrs_cna_ctr")
ROLE_COLUMNS = {
    "rn_hprd": ("hrs_rn_emp", "hrs_rn_ctr", "hrs_rn_admin"),
    "lpn_hprd": ("hrs_lpn_emp", "hrs_lpn_ctr", "hrs_lpn_admin"),
    "cna_hprd": ("hrs_cna_emp", "hrs_cna_ctr"),
}
# Tie rule among rows of one provider-day with the same latest submitted_at: the
# greatest by these columns in this order, null lowest.
TIE_ORDER = (
    "mdscensus", *DAILY_HOUR_COLUMNS, "provname", "city", "state", "county_name", "county_fips", "cy_qtr",
)
DAILY_COLUMNS = [f.name for f in DAILY_STAFFING_SCHEMA.fields]


# Submissions that one task sorts at a time, in about 150 MB of memory.
ROWS_PER_TASK = 250_000


def sorting_tasks(submissions: DataFrame, rows: int | None = None) -> int:
    """How many tasks to sort ``submissions`` in, so that their memory doesn't grow with the table.

    ``rows`` says about how many there are where counting them takes more than a look at the files.
    """
    rows = submissions.count() if rows is None else rows
    return max(rows // ROWS_PER_TASK + 1, submissions.sparkSession.sparkContext.defaultParallelism)


def by_provider_day(submissions: DataFrame, rows: int | None = None, within: Iterable[str] = ()) -> DataFrame:
    """``submissions`` with all rows of a provider-day in one partition.

    Hardly any provider-day is submitted twice, so an aggregate over them shrinks nothing
    before it shuffles: each task would sort all the rows that it reads. Dealt out first,
    the rows are sorted once. All days of a provider, a few thousand at most, stay together:
    their names and places repeat and so take little room in the shuffle. ``rows`` is as in
    ``sorting_tasks``.

    ``within`` names columns that follow from the provider-day, such as its month. Rows are then
    dealt out in their order, so that a job can write them by these columns from where they are.
    """
    tasks = sorting_tasks(submissions, rows)
    if within:
        return submissions.repartitionByRange(tasks, *within, "provnum")
    return submissions.repartition(tasks, "provnum")


def latest_per_day(submissions: DataFrame, rows: int | None = None) -> DataFrame:
    """One row per (provnum, workdate): the submission with the greatest ``submitted_at``,
    ties broken by ``TIE_ORDER``. Exact repeats collapse into one row. ``rows`` is as in
    ``sorting_tasks``."""
    ordered = F.struct(*[F.col(c) for c in ("submitted_at", *TIE_ORDER)])
    latest = by_provider_day(submissions, rows).groupBy(*DAY_KEY).agg(F.max(ordered).alias("_latest"))
    return latest.select(*DAY_KEY, "_latest.*").select(*DAILY_COLUMNS)


def merge_submissions(current: DataFrame, batch: DataFrame) -> DataFrame:
    """The current table after applying ``batch``; idempotent and order-independent."""
    return latest_per_day(current.select(*DAILY_COLUMNS).unionByName(batch.select(*DAILY_COLUMNS)))


def sum_hours(cols: Iterable[Column | str]) -> Column:
    """The sum of the hour columns ``cols``, in which nulls count 0."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(c, F.lit(0.0))
    return total


def daily_org(current: DataFrame) -> DataFrame:
    """Current rows with the ORG columns as submitted, the work month, census and hours."""
    return current.select(
        F.col("provnum").alias("PROVNUM"),
        F.col("provname").alias("PROVNAME"),
        F.col("state").alias("STATE"),
        month_of(F.col("workdate")).alias("month"),
        "mdscensus",
        *DAILY_HOUR_COLUMNS,
    )


def monthly_hours(current: DataFrame) -> DataFrame:
    """Per (PROVNUM, PROVNAME, STATE, month): total, contract hours and census from the current rows.

    Names and states are taken exactly as submitted; nulls in hours and census count 0.
    """
    rows = daily_org(current)
    return rows.groupBy(*ORG, "month").agg(
        F.sum(sum_hours(DAILY_HOUR_COLUMNS)).alias("total_hours"),
        F.sum(sum_hours(CONTRACT_COLUMNS)).alias("overtime_hours"),
        F.sum(F.coalesce(F.col("mdscensus"), F.lit(0))).cast("double").alias("census"),
    )


def total_nurse_hours(current: DataFrame = None, monthly: DataFrame = None) -> DataFrame:
    """Total nurse hours per facility, state and month."""
    m = monthly if monthly is not None else monthly_hours(current)
    return m.select(*ORG, "month", "total_hours")


def contract_overtime_pct(current: DataFrame = None, monthly: DataFrame = None) -> DataFrame:
    """Contract share of total hours per facility-month; null when total hours are 0."""
    m = monthly if monthly is not None else monthly_hours(current)
    return m.select(
        *ORG, "month", "overtime_hours",
        F.col("total_hours").alias("base_hours"),
        F.try_divide(F.col("overtime_hours"), F.nullif(F.col("total_hours"), F.lit(0.0))).alias("overtime_pct"),
    )


def daily_nurse_hours_per_patient(current: DataFrame = None, monthly: DataFrame = None) -> DataFrame:
    """Total hours divided by summed daily census per facility-month; null when census is 0."""
    m = monthly if monthly is not None else monthly_hours(current)
    return m.select(
        *ORG, "month",
        F.col("total_hours").alias("nurse_hours"),
        "census",
        F.try_divide(F.col("total_hours"), F.nullif(F.col("census"), F.lit(0.0))).alias("nurse_hours_per_patient"),
    )


def top_overtime_facilities(overtime: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` facilities with the highest mean monthly overtime share, nulls last; ties by ORG."""
    per_org = overtime.groupBy(*ORG).agg(F.avg("overtime_pct").alias("avg_overtime_pct"))
    order = [F.desc_nulls_last("avg_overtime_pct"), *[F.asc(c) for c in ORG]]
    ranked = top_k(per_org, order, k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), *ORG, "avg_overtime_pct")


def weekend_staffing_gap(current: DataFrame) -> DataFrame:
    """Per (PROVNUM, PROVNAME, STATE, month): hours per resident day on weekday and on
    weekend work dates (Saturday and Sunday), and weekday minus weekend.

    Each level is total hours over summed daily census for those dates, null when the
    census is 0 or there are no such dates; names and states are taken as submitted.
    """
    weekend = F.dayofweek(F.col("workdate")).isin(1, 7)
    hours = sum_hours(DAILY_HOUR_COLUMNS)
    census = F.coalesce(F.col("mdscensus"), F.lit(0)).cast("double")
    rows = current.select(
        F.col("provnum").alias("PROVNUM"),
        F.col("provname").alias("PROVNAME"),
        F.col("state").alias("STATE"),
        month_of(F.col("workdate")).alias("month"),
        weekend.alias("_weekend"),
        hours.alias("_hours"),
        census.alias("_census"),
    )
    sums = rows.groupBy(*ORG, "month").agg(
        F.sum(F.when(~F.col("_weekend"), F.col("_hours"))).alias("_wd_hours"),
        F.sum(F.when(~F.col("_weekend"), F.col("_census"))).alias("_wd_census"),
        F.sum(F.when(F.col("_weekend"), F.col("_hours"))).alias("_we_hours"),
        F.sum(F.when(F.col("_weekend"), F.col("_census"))).alias("_we_census"),
        F.count_if(~F.col("_weekend")).alias("weekday_days"),
        F.count_if(F.col("_weekend")).alias("weekend_days"),
    )
    weekday = F.try_divide(F.col("_wd_hours"), F.nullif(F.col("_wd_census"), F.lit(0.0)))
    weekend_level = F.try_divide(F.col("_we_hours"), F.nullif(F.col("_we_census"), F.lit(0.0)))
    return sums.select(
        *ORG, "month", "weekday_days", "weekend_days",
        weekday.alias("weekday_hprd"),
        weekend_level.alias("weekend_hprd"),
        (weekday - weekend_level).alias("weekend_gap"),
    )


# Total nurse staffing floor, in hours per resident day, that a provider-day is held to
# by default: the federal minimum total nurse staffing standard of 3.48.
STAFFING_FLOOR_HPRD = 3.48


def low_staffing_days(current: DataFrame, floor: float = STAFFING_FLOOR_HPRD) -> DataFrame:
    """Per (PROVNUM, PROVNAME, STATE, month): the provider-days with a resident census,
    and how many of them staffed below ``floor`` hours per resident day.

    A day's level is its total nurse hours over its census; days with no census (null
    or 0) have no level and are counted apart in ``days_without_census``.
    """
    census = F.coalesce(F.col("mdscensus"), F.lit(0))
    level = F.try_divide(sum_hours(DAILY_HOUR_COLUMNS), F.nullif(census, F.lit(0)).cast("double"))
    rows = current.select(
        F.col("provnum").alias("PROVNUM"),
        F.col("provname").alias("PROVNAME"),
        F.col("state").alias("STATE"),
        month_of(F.col("workdate")).alias("month"),
        level.alias("_level"),
    )
    sums = rows.groupBy(*ORG, "month").agg(
        F.count("_level").alias("days_with_census"),
        F.count_if(F.col("_level").isNull()).alias("days_without_census"),
        F.count_if(F.col("_level") < F.lit(floor)).alias("days_below_floor"),
    )
    return sums.select(
        *ORG, "month", "days_with_census", "days_without_census", "days_below_floor",
        F.try_divide(F.col("days_below_floor"), F.nullif(F.col("days_with_census"), F.lit(0)).cast("double"))
        .alias("share_below_floor"),
    )


def daily_hprd_by_role(current: DataFrame) -> DataFrame:
    """Hours per resident day by role per provider number and month; names play no part."""
    grouped = current.groupBy("provnum", month_of(F.col("workdate")).alias("month")).agg(
        F.sum(F.coalesce(F.col("mdscensus"), F.lit(0))).alias("census_days"),
        *[F.sum(sum_hours(cols)).alias(f"_{name}") for name, cols in ROLE_COLUMNS.items()],
        F.sum(sum_hours(DAILY_HOUR_COLUMNS)).alias("_total_hprd"),
    )
    denom = F.nullif(F.col("census_days").cast("double"), F.lit(0.0))
    return grouped.select(
        "provnum", "month", F.col("census_days").cast("long").alias("census_days"),
        *[F.try_divide(F.col(f"_{n}"), denom).alias(n) for n in (*ROLE_COLUMNS, "total_hprd")],
    )


def state_monthly_nurse_hours(current: DataFrame) -> DataFrame:
    """Per cleaned state and month: facilities, total hours, resident days and hours per resident day."""
    rows = current.select(
        strip_ws(F.upper(F.col("state"))).alias("STATE"),
        month_of(F.col("workdate")).alias("month"),
        "provnum",
        sum_hours(DAILY_HOUR_COLUMNS).alias("_hours"),
        F.coalesce(F.col("mdscensus"), F.lit(0)).alias("_census"),
    )
    grouped = rows.groupBy("STATE", "month").agg(
        F.count_distinct("provnum").alias("facilities"),
        F.sum("_hours").alias("total_hours"),
        F.sum("_census").cast("long").alias("census_days"),
    )
    return grouped.withColumn(
        "hprd", F.try_divide(F.col("total_hours"), F.nullif(F.col("census_days").cast("double"), F.lit(0.0)))
    )


def contract_share_by_state(current: DataFrame) -> DataFrame:
    """Per cleaned state and month: facilities, total and contract nurse hours, and the
    share of hours worked by contract staff (null when there are no hours)."""
    rows = current.select(
        strip_ws(F.upper(F.col("state"))).alias("STATE"),
        month_of(F.col("workdate")).alias("month"),
        "provnum",
        sum_hours(DAILY_HOUR_COLUMNS).alias("_hours"),
        sum_hours(CONTRACT_COLUMNS).alias("_contract"),
    )
    grouped = rows.groupBy("STATE", "month").agg(
        F.count_distinct("provnum").alias("facilities"),
        F.sum("_hours").alias("total_hours"),
        F.sum("_contract").alias("contract_hours"),
    )
    return grouped.withColumn(
        "contract_share", F.try_divide(F.col("contract_hours"), F.nullif(F.col("total_hours"), F.lit(0.0)))
    )


# Modified z-score of Iglewicz and Hoaglin: 0.6745 * (x - median) / MAD, where 0.6745 is
# the 0.75 quantile of the standard normal, so the score reads like a z-score on normal
# data; 3.5 is their suggested cut-off for calling a value an outlier.
MODIFIED_Z_SCALE = 0.6745
OUTLIER_CUTOFF = 3.5


def _with_median(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """``rows`` with the median of ``value`` over their state and month in column ``name``."""
    group = [F.col("STATE").alias("_state"), F.col("month").alias("_month")]
    medians = rows.groupBy(*group).agg(F.median(value).alias(name))
    same = F.col("STATE").eqNullSafe(F.col("_state")) & F.col("month").eqNullSafe(F.col("_month"))
    return rows.join(medians, same).drop("_state", "_month")


def provider_month_outliers(current: DataFrame, cutoff: float = OUTLIER_CUTOFF) -> DataFrame:
    """Provider-months whose total hours per resident day lie far from their state's
    median for the month: the modified z-score, measured in median absolute deviations
    (MAD) from the state-month median, beyond ``cutoff`` in either direction.

    The state is the cleaned state of the current rows; a provider that submitted under
    two states in a month is measured in each. Provider-months without a census have no
    level and take no part; a state-month whose deviations are all zero has no scale and
    flags nothing. The medians are exact. They are aggregated and joined back, so equal
    levels are counted where they lie and no state-month is sorted in one task.
    """
    rows = current.select(
        strip_ws(F.upper(F.col("state"))).alias("STATE"),
        month_of(F.col("workdate")).alias("month"),
        "provnum",
        sum_hours(DAILY_HOUR_COLUMNS).alias("_hours"),
        F.coalesce(F.col("mdscensus"), F.lit(0)).alias("_census"),
    )
    levels = (
        rows.groupBy("STATE", "month", "provnum")
        .agg(F.sum("_census").cast("long").alias("census_days"), F.sum("_hours").alias("_hours"))
        .select(
            "STATE", "month", "provnum", "census_days",
            F.try_divide(F.col("_hours"), F.nullif(F.col("census_days").cast("double"), F.lit(0.0))).alias("hprd"),
        )
        .where(F.col("hprd").isNotNull())
    )
    centred = _with_median(levels, F.col("hprd"), "state_median_hprd")
    scaled = _with_median(centred, F.abs(F.col("hprd") - F.col("state_median_hprd")), "state_mad")
    robust_z = F.try_divide(
        F.lit(MODIFIED_Z_SCALE) * (F.col("hprd") - F.col("state_median_hprd")),
        F.nullif(F.col("state_mad"), F.lit(0.0)),
    )
    return (
        scaled.withColumn("robust_z", robust_z)
        .where(F.abs(F.col("robust_z")) > F.lit(cutoff))
        .select("STATE", "month", "provnum", "census_days", "hprd", "state_median_hprd", "state_mad", "robust_z")
    )


# Registers of the distinct-count sketch, as a power of two: about 0.8% standard error, and
# near exact for small groups.
FACILITY_SKETCH_BITS = 14


def approx_facilities_by_state(current: DataFrame, sketch_bits: int = FACILITY_SKETCH_BITS) -> DataFrame:
    """Estimated distinct facilities per cleaned state and month, from one sketch each."""
    rows = current.select(
        strip_ws(F.upper(F.col("state"))).alias("STATE"), month_of(F.col("workdate")).alias("month"), "provnum"
    )
    return rows.groupBy("STATE", "month").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("provnum", F.lit(sketch_bits))), F.lit(0))
        .cast("double")
        .alias("facilities_estimate")
    )


def hprd_reconciliation(curated: DataFrame, by_role: DataFrame) -> DataFrame:
    """Reported total level per provider-month from the extracts next to the level computed
    from daily records; only pairs present on both sides."""
    reported = (
        curated.where(
            F.col("PROVNUM").isNotNull()
            & F.col("TOTAL_HPRD").isNotNull()
            & F.col("month").isNotNull()
            & (F.col("month") != F.lit("ALL"))
        )
        .groupBy("PROVNUM", "month")
        .agg(F.avg("TOTAL_HPRD").alias("reported_hprd"))
    )
    daily = by_role.where(F.col("total_hprd").isNotNull()).select(
        F.col("provnum").alias("PROVNUM"), "month", F.col("total_hprd").alias("daily_hprd")
    )
    joined = reported.join(daily, ["PROVNUM", "month"], "inner")
    return joined.select(
        "PROVNUM", "month", "reported_hprd", "daily_hprd",
        (F.col("reported_hprd") - F.col("daily_hprd")).alias("difference"),
    )
