"""Serving one state's dashboard from the written marts.

The marts are read from the folder the mart build wrote. Only ``hours_by_org`` is
required: when it is missing or empty nothing is served. A missing overtime or ratio
mart, or one without its measure column, switches its headline figure to the
fallback (states in view, or N/A); a missing or unusable top mart switches the
leaderboard to the per-state recomputation. The trend is replaced by one overall
figure when the view has rows but no dated month.

The answer is one small DataFrame with a row per displayed item:
``section`` (``kpi``, ``trend``, ``trend_fallback`` or ``leaderboard``), ``position``
within the section, ``label`` (the figure's name, the month or the provider), ``state``
(leaderboard rows), ``value`` and display ``text``. Captions are left to whoever shows it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.operators import dashboard as dash
from staffwise.plans.snapshot import build_marts, read_curated, run_curation
from staffwise.session import run_folder
from staffwise.sources import provider_extracts

SERVED_COLUMNS = "section string, position int, label string, state string, value double, text string"


def read_mart(spark: SparkSession, marts_dir: str, name: str) -> DataFrame | None:
    """The written mart ``name``, or ``None`` when it is missing."""
    try:
        df = spark.read.parquet(os.path.join(marts_dir, name))
        df.schema
        return df
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _usable(df: DataFrame | None, column: str) -> DataFrame | None:
    """``df`` when it exists, has ``column`` and has rows; else ``None``."""
    if df is None or column not in df.columns or df.isEmpty():
        return None
    return df


def _kpi_rows(summary: DataFrame) -> DataFrame:
    """The one-row headline summary as four labelled rows."""
    third_label = F.when(
        F.col("nurse_hours_per_patient").isNotNull(), F.lit("nurse_hours_per_patient")
    ).otherwise(F.lit("states_in_view"))
    third_value = F.coalesce(F.col("nurse_hours_per_patient"), F.col("states_in_view").cast("double"))

    def item(position, label, value, text):
        return F.struct(
            F.lit(position).alias("position"), label.alias("label"), value.cast("double").alias("value"),
            text.alias("text"),
        )

    items = F.array(
        item(1, F.lit("facilities"), F.col("facilities"), F.col("facilities_text")),
        item(2, F.lit("avg_hprd"), F.col("avg_hprd"), F.col("avg_hprd_text")),
        item(3, third_label, third_value, F.col("third_text")),
        item(4, F.lit("avg_overtime_pct"), F.col("avg_overtime_pct"), F.col("overtime_text")),
    )
    return summary.select(F.inline(items)).select(
        F.lit("kpi").alias("section"), "position", "label", F.lit(None).cast("string").alias("state"), "value", "text"
    )


def serve_dashboard(spark: SparkSession, marts_dir: str, state: str = dash.ALL) -> DataFrame:
    """Every item of ``state``'s dashboard, from the marts in ``marts_dir``."""
    empty = spark.createDataFrame([], SERVED_COLUMNS)
    hours = read_mart(spark, marts_dir, "hours_by_org")
    if hours is None or hours.isEmpty():
        return empty
    ratio = _usable(read_mart(spark, marts_dir, "nurse_patient_ratio"), "nurse_hours_per_patient")
    overtime = _usable(read_mart(spark, marts_dir, "overtime_pct"), "overtime_pct")
    top = _usable(read_mart(spark, marts_dir, "top_overtime"), "avg_total_hprd")

    kpis = _kpi_rows(dash.kpi_summary(hours, ratio, overtime, state))

    trend = dash.monthly_trend(hours, state)
    trend_rows = trend.select(
        F.lit("trend").alias("section"), F.row_number().over(Window.orderBy("month")).alias("position"),
        F.col("month").alias("label"),
        F.lit(None).cast("string").alias("state"), F.col("avg_hprd").alias("value"),
        F.format_string("%.2f", F.col("avg_hprd")).alias("text"),
    )
    fallback_rows = dash.trend_fallback(hours, state).select(
        F.lit("trend_fallback").alias("section"), F.lit(1).alias("position"),
        F.lit("avg_hprd").alias("label"), F.lit(None).cast("string").alias("state"),
        F.col("avg_hprd").alias("value"), F.format_string("%.2f", F.col("avg_hprd")).alias("text"),
    )

    board = dash.leaderboard_from_top(top, state) if top is not None else dash.leaderboard_recomputed(hours, state)
    board_rows = board.select(
        F.lit("leaderboard").alias("section"), F.col("rank").cast("int").alias("position"),
        F.col("PROVNAME").alias("label"), F.col("STATE").alias("state"), F.col("HPRD").alias("value"),
        F.format_string("%.2f", F.col("HPRD")).alias("text"),
    )
    return kpis.unionByName(trend_rows).unionByName(fallback_rows).unionByName(board_rows)


def serve_state_dashboard(spark: SparkSession, folder: str, state: str = dash.ALL) -> DataFrame:
    """Curate the extracts of ``folder``, build the marts in a new run folder and serve
    ``state``'s dashboard from the written marts."""
    run = run_folder(spark, "serve")
    curated_path = os.path.join(run, "curated")
    run_curation(spark, provider_extracts(spark, folder), curated_path)
    build_marts(spark, read_curated(spark, curated_path), run)
    return serve_dashboard(spark, run, state)
