"""Jobs over the monthly provider extracts: curation, staffing marts and dashboard answers.

Every function takes the session and the folder holding the input tables, and returns
a DataFrame. The dashboard functions take an optional ``view_state`` (default ``ALL``).
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.operators import curate as cur
from staffwise.operators import dashboard as dash
from staffwise.operators import drift, identity, marts, peers
from staffwise.operators.stats import approx_hprd_quantiles_by_state as _quantiles
from staffwise.operators.history import provider_dimension_history as _history
from staffwise.session import checkpoint_root, run_folder
from staffwise.sources import provider_extracts, write_parquet
from staffwise.sources.files import current_version, publish

log = logging.getLogger(__name__)

# Curation


def clean_provider_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical provider number, name and state of every extract row."""
    return cur.clean_provider_keys(provider_extracts(spark, folder))


def parse_processing_month(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed processing date and its month for every extract row."""
    return cur.parse_processing_month(provider_extracts(spark, folder))


def month_from_filename(spark: SparkSession, folder: str) -> DataFrame:
    """The month written in each extract file's name, or ALL."""
    return cur.filename_months(provider_extracts(spark, folder))


def resolve_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each extract row's month, with fallbacks decided per file."""
    return cur.resolve_month(provider_extracts(spark, folder))


def coerce_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The six staffing measures of every extract row as doubles."""
    return cur.coerce_measures(provider_extracts(spark, folder))


def hprd_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reported, case-mix and chosen totals of every extract row."""
    return cur.hprd_totals(provider_extracts(spark, folder))


def curated(spark: SparkSession, folder: str) -> DataFrame:
    """The curated snapshot, computed lazily from the extracts."""
    return cur.curate_provider_snapshot(provider_extracts(spark, folder))


def run_curation(spark: SparkSession, extracts: DataFrame, out_path: str, preview_rows: int = 5):
    """Curate ``extracts``, replace the table at ``out_path`` whole and return ``(written_rows, preview)``.

    The new table is written beside the earlier one and takes its place only when it has as
    many rows as ``extracts``; otherwise this fails, and readers keep the earlier table.
    """
    version = uuid.uuid4().hex
    write_parquet(cur.curate_provider_snapshot(extracts), os.path.join(out_path, version))
    written = spark.read.parquet(os.path.join(out_path, version))
    rows, given = written.count(), extracts.count()
    if rows != given:
        raise RuntimeError(f"{rows} rows were written to {out_path}, but {given} were curated")
    publish(spark, out_path, version)
    return rows, cur.curated_preview(written, preview_rows)


def read_curated(spark: SparkSession, out_path: str) -> DataFrame:
    """The table that ``run_curation`` last completed at ``out_path``."""
    version = current_version(spark, out_path)
    if version is None:
        raise FileNotFoundError(f"no curated table yet under {out_path}")
    return spark.read.parquet(os.path.join(out_path, version))


def _curate_and_show(spark: SparkSession, extracts: DataFrame) -> DataFrame:
    """Curate ``extracts`` in a new run folder, log how many rows were written, show the first and return the table."""
    out = os.path.join(run_folder(spark, "curated"), "curated")
    rows, preview = run_curation(spark, extracts, out)
    log.info("%d curated rows written to %s", rows, out)
    preview.show(truncate=False)
    return read_curated(spark, out)


def curate_provider_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Curate the extracts into a Parquet table, show its first rows and return it."""
    return _curate_and_show(spark, provider_extracts(spark, folder))


def curation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Curate the extracts, show the first rows written, and report per file what was
    written, where its months came from and what was lost."""
    extracts = provider_extracts(spark, folder)
    return cur.curation_report(extracts, _curate_and_show(spark, extracts))


def recover_provider_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Missing provider numbers of curated rows, taken from other rows of the same facility."""
    return cur.recover_provider_numbers(curated(spark, folder))


def link_facility_identities(spark: SparkSession, folder: str) -> DataFrame:
    """The facility behind every provider number, whatever numbers and spellings it has had."""
    return identity.link_facility_identities(curated(spark, folder))


def extract_column_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far every column's values lie from those of the month before."""
    return drift.extract_column_drift(_stored(drift.comparable_rows(curated(spark, folder))))


def compare_facility_with_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Each facility's staffing beside that of the ten facilities most like it."""
    return peers.compare_with_peers(_stored(peers.facility_means(curated(spark, folder))))


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared checkpoint folder, for jobs that read them several times."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def fill_null_provider_id(spark: SparkSession, folder: str) -> DataFrame:
    """Provider numbers of all rows with missing ones replaced by the row position."""
    return cur.fill_null_provider_id(_stored(clean_provider_keys(spark, folder).select(*cur.KEY, "PROVNUM")))


def base(spark: SparkSession, folder: str) -> DataFrame:
    """Null-free base rows of the staffing marts, from extracts that are curated once."""
    return cur.base_fill(_stored(curated(spark, folder).select(*cur.BASE_COLUMNS)))


def curated_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five curated rows in file order."""
    return cur.curated_preview(curated(spark, folder))


# Staffing marts


def hours_by_org(spark: SparkSession, folder: str) -> DataFrame:
    """Mean total level per provider-month."""
    return marts.hours_by_org(base(spark, folder))


def role_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mean role and total levels per provider-month."""
    return marts.role_mix(base(spark, folder))


def nurse_patient_ratio_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot nurse-patient mart."""
    return marts.nurse_patient_ratio(base(spark, folder))


def overtime_pct_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot overtime mart, one row per base row."""
    return marts.overtime_placeholder(base(spark, folder))


def top_staffing(spark: SparkSession, folder: str) -> DataFrame:
    """The ten providers with the highest mean total over all their rows."""
    return marts.top_staffing(base(spark, folder))


def staffing_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean staffing level per state and overall star rating of the curated extracts."""
    return marts.staffing_by_rating(curated(spark, folder))


def top_overtime_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The exported top-providers mart."""
    return marts.top_overtime_export(marts.top_staffing(base(spark, folder)))


EXPORTED_MARTS = ("hours_by_org", "overtime_pct", "nurse_patient_ratio", "top_overtime")
MART_ORDER = ("hours_by_org", "role_mix", "top_staffing", "overtime_pct", "nurse_patient_ratio", "top_overtime")


def build_marts(
    spark: SparkSession,
    curated_table: DataFrame,
    out_dir: str,
    extra_sql: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Build every staffing mart from one materialized ``base`` and write the exported ones.

    ``base`` is checkpointed once and the provider-month grouping runs once for the
    three marts that share it. ``extra_sql`` maps a metric name to SQL over the
    temporary view ``base``; each result is written beside the standard marts.
    Returns every mart, exported ones read back from their files.
    """
    checkpoint_root(spark)
    base_rows = cur.base_fill(curated_table).checkpoint(eager=True)
    means = marts.provider_month_means(base_rows).checkpoint(eager=True)
    top = marts.top_staffing(base_rows)
    built = {
        "hours_by_org": marts.hours_by_org(means=means),
        "role_mix": marts.role_mix(means),
        "top_staffing": top,
        "overtime_pct": marts.overtime_placeholder(base_rows),
        "nurse_patient_ratio": marts.nurse_patient_ratio(means=means),
        "top_overtime": marts.top_overtime_export(top),
    }
    out = {}
    for name, df in built.items():
        if name in EXPORTED_MARTS:
            path = os.path.join(out_dir, name)
            write_parquet(df, path)
            out[name] = spark.read.parquet(path)
        else:
            out[name] = df
    for name, sql in (extra_sql or {}).items():
        base_rows.createOrReplaceTempView("base")
        path = os.path.join(out_dir, name)
        write_parquet(spark.sql(sql), path)
        out[name] = spark.read.parquet(path)
    return out


def mart_sizes(spark: SparkSession, built: dict[str, DataFrame]) -> DataFrame:
    """One row per standard mart: its row count and whether the job writes it."""
    rows = [(name, built[name].count(), name in EXPORTED_MARTS) for name in MART_ORDER]
    return spark.createDataFrame(rows, "mart string, rows bigint, exported boolean")


def build_staffing_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Curate, build and export the staffing marts in a new run folder; report their sizes."""
    run = run_folder(spark, "marts")
    curated_path = os.path.join(run, "curated")
    run_curation(spark, provider_extracts(spark, folder), curated_path)
    built = build_marts(spark, read_curated(spark, curated_path), run)
    return mart_sizes(spark, built)


# A user-written metric over base: mean total level and provider count per state and month.
STATE_MONTH_METRIC_SQL = """
SELECT STATE, month, COUNT(DISTINCT PROVNUM) AS providers, AVG(TOTAL_HPRD) AS avg_total_hprd
FROM base
GROUP BY STATE, month
"""


def custom_sql_metric(spark: SparkSession, folder: str, sql: str = STATE_MONTH_METRIC_SQL) -> DataFrame:
    """Run a user-written SQL metric over ``base`` during the mart build and return its written result."""
    run = run_folder(spark, "metric")
    built = build_marts(spark, curated(spark, folder), run, extra_sql={"custom_metric": sql})
    return built["custom_metric"]


# Dashboard


def state_options(spark: SparkSession, folder: str) -> DataFrame:
    """ALL, then every state of the hours mart."""
    return dash.state_options(hours_by_org(spark, folder))


def kpi_facilities(spark: SparkSession, folder: str, view_state: str = dash.ALL) -> DataFrame:
    """Distinct facilities in the view."""
    return dash.kpi_facilities(hours_by_org(spark, folder), view_state)


def kpi_avg_hprd(spark: SparkSession, folder: str, view_state: str = dash.ALL) -> DataFrame:
    """Mean provider-month level in the view."""
    return dash.kpi_avg_hprd(hours_by_org(spark, folder), view_state)


def kpi_nurse_hours_per_patient(spark: SparkSession, folder: str, view_state: str = dash.ALL) -> DataFrame:
    """Mean finite hours per patient in the view of the snapshot ratio mart."""
    return dash.kpi_nurse_hours_per_patient(nurse_patient_ratio_mart(spark, folder), view_state)


def kpi_states_in_view(spark: SparkSession, folder: str, view_state: str = dash.ALL) -> DataFrame:
    """Distinct states in the view."""
    return dash.kpi_states_in_view(hours_by_org(spark, folder), view_state)


def kpi_overtime_pct(spark: SparkSession, folder: str, view_state: str = dash.ALL) -> DataFrame:
    """Mean finite overtime share in the view of the snapshot overtime mart."""
    return dash.kpi_overtime_pct(overtime_pct_mart(spark, folder), view_state)


def dashboard_marts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The hours, ratio and overtime marts from one computation of ``base``.

    ``base`` is checkpointed to the shared folder, so the three marts read it back
    instead of curating the extracts three times, and a lost executor does not force
    the curation to be redone. The hours and ratio marts share one provider-month
    aggregate.
    """
    checkpoint_root(spark)
    b = base(spark, folder).checkpoint(eager=True)
    means = marts.provider_month_means(b)
    return marts.hours_by_org(means=means), marts.nurse_patient_ratio(means=means), marts.overtime_placeholder(b)


def kpi_summary(spark: SparkSession, folder: str, view_state: str = dash.ALL) -> DataFrame:
    """The four headline figures of the view."""
    hours, ratio, overtime = dashboard_marts(spark, folder)
    return dash.kpi_summary(hours, ratio, overtime, view_state)


def monthly_trend(spark: SparkSession, folder: str, view_state: str = dash.ALL) -> DataFrame:
    """Mean level per real month of the view."""
    return dash.monthly_trend(hours_by_org(spark, folder), view_state)


def trend_fallback(spark: SparkSession, folder: str, view_state: str = dash.ALL) -> DataFrame:
    """The single mean shown when the view has no real month."""
    return dash.trend_fallback(hours_by_org(spark, folder), view_state)


def leaderboard_from_top(spark: SparkSession, folder: str, view_state: str = dash.ALL) -> DataFrame:
    """The state's slice of the overall top mart."""
    return dash.leaderboard_from_top(top_overtime_mart(spark, folder), view_state)


def leaderboard_recomputed(spark: SparkSession, folder: str, view_state: str = dash.ALL) -> DataFrame:
    """Per-state ranking of providers by mean monthly level."""
    return dash.leaderboard_recomputed(hours_by_org(spark, folder), view_state)


def state_kpi_table(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of every state option."""
    return dash.state_kpi_table(*dashboard_marts(spark, folder))


def state_monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trend of every state option."""
    return dash.state_monthly_trends(hours_by_org(spark, folder))


def state_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed leaderboard of every state option."""
    return dash.state_leaderboards(hours_by_org(spark, folder))


def approx_hprd_quantiles_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile of provider-month levels per state."""
    return _quantiles(hours_by_org(spark, folder))


def provider_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the provider dimension with history as Parquet and return the written table."""
    out = os.path.join(run_folder(spark, "provider_dim"), "provider_dimension")
    write_parquet(_history(curated(spark, folder)), out)
    return spark.read.parquet(out)
