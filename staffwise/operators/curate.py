"""Curation of monthly provider extracts into canonical, typed rows.

Every step keeps one row per input row, keyed by ``source_file`` and ``line_no``.
Month fallbacks are decided per file from a one-row-per-file summary that is joined
back, so no file is ever gathered into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions import (
    NULL_TOKENS,
    clean_provider_id,
    clean_provider_name,
    clean_state,
    month_from_filename,
    month_of,
    null_if_token,
    parse_measure,
    parse_timestamp,
    strip_ws,
)
from staffwise.operators.ordinal import numbered_where
from staffwise.sources.tables import EXTRACT_TEXT_COLUMNS

KEY = ["source_file", "line_no"]
ORG = ["PROVNUM", "PROVNAME", "STATE"]
DEFAULT_MONTH = "2024-10"

# Canonical measure names and the extract columns they come from.
REPORTED = {"RN_HPRD": "reported_rn_hprd", "LPN_HPRD": "reported_lpn_hprd", "CNA_HPRD": "reported_cna_hprd"}
CASEMIX = {"RN_HPRD_ADJ": "casemix_rn_hprd", "LPN_HPRD_ADJ": "casemix_lpn_hprd", "CNA_HPRD_ADJ": "casemix_cna_hprd"}
PASS_THROUGH = (
    "provider_city", "ownership_type", "certified_beds", "avg_residents_per_day", "overall_rating", "staffing_note",
)


def nullify_tokens(df: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Turn every empty or null-token text cell of the extract into null."""
    present = [c for c in EXTRACT_TEXT_COLUMNS if c in df.columns]
    return df.withColumns({c: null_if_token(F.col(c), tokens) for c in present})


def clean_provider_keys(extracts: DataFrame) -> DataFrame:
    """Canonical ``PROVNUM``, ``PROVNAME`` and ``STATE`` for every extract row."""
    return extracts.select(
        *KEY,
        clean_provider_id(null_if_token(F.col("ccn"))).alias("PROVNUM"),
        clean_provider_name(null_if_token(F.col("provider_name"))).alias("PROVNAME"),
        clean_state(null_if_token(F.col("provider_state"))).alias("STATE"),
    )


def parse_processing_month(extracts: DataFrame) -> DataFrame:
    """``PROCESSING_DATE`` parsed per row and its month ``date_month``."""
    ts = parse_timestamp(null_if_token(F.col("processing_date")))
    return extracts.select(*KEY, ts.alias("PROCESSING_DATE")).withColumn(
        "date_month", month_of(F.col("PROCESSING_DATE"))
    )


def filename_months(extracts: DataFrame) -> DataFrame:
    """One row per distinct ``source_file`` with the month written in its name, or ``ALL``."""
    files = extracts.select("source_file").distinct()
    return files.select("source_file", month_from_filename(F.col("source_file")).alias("month"))


def file_month_summary(
    dated: DataFrame, default_month: str = DEFAULT_MONTH, file_cols: Sequence[str] = ("source_file",)
) -> DataFrame:
    """Per file: whether any row has a date month, and the month to use otherwise.

    ``dated`` holds ``date_month`` and the ``file_cols`` that tell files apart, ``source_file``
    among them. The summary has one row per file.
    """
    per_file = dated.groupBy(*file_cols).agg(F.count("date_month").alias("_dated_rows"))
    name_month = month_from_filename(F.col("source_file"))
    return per_file.select(
        *file_cols,
        (F.col("_dated_rows") > 0).alias("_has_dates"),
        F.when(name_month != "ALL", name_month).otherwise(F.lit(default_month)).alias("_fallback_month"),
    )


def resolve_month_column(
    dated: DataFrame, default_month: str = DEFAULT_MONTH, file_cols: Sequence[str] = ("source_file",)
) -> DataFrame:
    """Add ``month``: the row's own date month when its file has any dates, else the file
    name's month, else ``default_month``. Fallbacks are decided per file."""
    summary = file_month_summary(dated.select(*file_cols, "date_month"), default_month, file_cols)
    joined = dated.join(summary, list(file_cols), "left")
    month = F.when(F.col("_has_dates"), F.col("date_month")).otherwise(F.col("_fallback_month"))
    return joined.withColumn("month", month).drop("_has_dates", "_fallback_month")


def resolve_month(extracts: DataFrame, default_month: str = DEFAULT_MONTH) -> DataFrame:
    """``month`` for every extract row, with fallbacks per file."""
    return resolve_month_column(parse_processing_month(extracts), default_month).select(*KEY, "month")


def measure_columns(df: DataFrame) -> dict[str, F.Column]:
    """Double expressions for whichever of the six measure columns the extract has."""
    out = {}
    for canonical, source in {**REPORTED, **CASEMIX}.items():
        if source in df.columns:
            out[canonical] = parse_measure(null_if_token(F.col(source)))
    return out


def coerce_measures(extracts: DataFrame) -> DataFrame:
    """The six role measures of every extract row as doubles; bad text becomes null."""
    return extracts.select(*KEY, *[c.alias(n) for n, c in measure_columns(extracts).items()])


def _sum_present(df: DataFrame, names) -> F.Column:
    """Sum of the named columns that exist; an absent column adds 0, a null makes the sum null."""
    total = F.lit(0.0)
    for n in names:
        if n in df.columns:
            total = total + F.col(n)
    return total


def add_totals(df: DataFrame) -> DataFrame:
    """Add ``TOTAL_HPRD_REPORTED``, ``TOTAL_HPRD_ADJ`` and ``TOTAL_HPRD``.

    The reported total is chosen whenever any reported role is non-null on the row,
    even if that sum is then null; otherwise the case-mix total is used.
    """
    reported_present = [n for n in REPORTED if n in df.columns]
    any_reported = F.lit(False)
    for n in reported_present:
        any_reported = any_reported | F.col(n).isNotNull()
    df = df.withColumns(
        {
            "TOTAL_HPRD_REPORTED": _sum_present(df, REPORTED),
            "TOTAL_HPRD_ADJ": _sum_present(df, CASEMIX),
        }
    )
    return df.withColumn(
        "TOTAL_HPRD",
        F.when(any_reported, F.col("TOTAL_HPRD_REPORTED")).otherwise(F.col("TOTAL_HPRD_ADJ")),
    )


def hprd_totals(extracts: DataFrame) -> DataFrame:
    """Reported, case-mix and chosen totals for every extract row."""
    measures = coerce_measures(extracts)
    return add_totals(measures).select(*KEY, "TOTAL_HPRD_REPORTED", "TOTAL_HPRD_ADJ", "TOTAL_HPRD")


CURATED_COLUMNS = [
    *KEY, *ORG, "PROCESSING_DATE", "month",
    *REPORTED, *CASEMIX, "TOTAL_HPRD_REPORTED", "TOTAL_HPRD_ADJ", "TOTAL_HPRD", *PASS_THROUGH,
]


def curate_provider_snapshot(extracts: DataFrame, default_month: str = DEFAULT_MONTH) -> DataFrame:
    """Curate the extracts into one typed row per input row.

    Null tokens become null in every text column, keys are cleaned, the month is
    resolved per file, measures become doubles and the three totals are added.
    Pass-through columns stay text.
    """
    text = nullify_tokens(extracts)
    rows = text.select(
        *KEY,
        clean_provider_id(F.col("ccn")).alias("PROVNUM"),
        clean_provider_name(F.col("provider_name")).alias("PROVNAME"),
        clean_state(F.col("provider_state")).alias("STATE"),
        parse_timestamp(F.col("processing_date")).alias("PROCESSING_DATE"),
        *[parse_measure(F.col(src)).alias(name) for name, src in {**REPORTED, **CASEMIX}.items()],
        *PASS_THROUGH,
    ).withColumn("date_month", month_of(F.col("PROCESSING_DATE")))
    rows = resolve_month_column(rows, default_month).drop("date_month")
    return add_totals(rows).select(*CURATED_COLUMNS)


def fill_null_provider_id(curated: DataFrame) -> DataFrame:
    """Replace a null ``PROVNUM`` with the row's 1-based position among all curated rows,
    ordered by ``source_file`` then ``line_no``, written without padding.

    Only rows without a number are looked up; all others pass through unshuffled."""
    missing = F.col("PROVNUM").isNull()
    numbered = numbered_where(curated, missing, "source_file", "line_no", name="_position")
    filled = numbered.withColumn("PROVNUM", F.col("_position").cast("string")).select(*curated.columns)
    return curated.where(~missing).unionByName(filled)


BASE_MEASURES = ("TOTAL_HPRD", "RN_HPRD", "LPN_HPRD", "CNA_HPRD")
BASE_COLUMNS = [*KEY, *ORG, "month", *BASE_MEASURES]


def base_fill(curated: DataFrame) -> DataFrame:
    """Null-free base rows that every staffing mart averages."""
    filled = fill_null_provider_id(curated)
    return filled.select(
        *KEY,
        "PROVNUM",
        F.coalesce("PROVNAME", F.lit("UNKNOWN")).alias("PROVNAME"),
        F.coalesce("STATE", F.lit("UNK")).alias("STATE"),
        F.coalesce("month", F.lit("ALL")).alias("month"),
        *[
            F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) if c in curated.columns
            else F.lit(0.0).alias(c)
            for c in BASE_MEASURES
        ],
    )


def curated_preview(curated: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` curated rows in file order, with their place as ``rank``."""
    from staffwise.operators.topk import top_k

    cols = [c for c in [*ORG, "month", *REPORTED, "TOTAL_HPRD"] if c in curated.columns]
    first = top_k(curated.select(*KEY, *cols), [F.col("source_file"), F.col("line_no")], n)
    return first.select(F.col("rank").cast("int").alias("rank"), *cols)


def curation_losses(extracts: DataFrame) -> DataFrame:
    """Per file: where its months come from, and the texts that curation can't read.

    ``month_source`` is ``date`` if any row has a readable processing date, else ``file
    name`` or ``default``. A text is lost when it is there, is no null token and still
    gives no value; ``bad_measures`` counts cells, so a row can add several.
    """

    def lost(column: str, value: F.Column) -> F.Column:
        return (null_if_token(column).isNotNull() & value.isNull()).cast("long")

    measures = measure_columns(extracts)
    sources = {**REPORTED, **CASEMIX}
    bad_measures = sum((lost(sources[name], value) for name, value in measures.items()), F.lit(0).cast("long"))
    date = parse_timestamp(null_if_token("processing_date"))
    per_file = extracts.groupBy("source_file").agg(
        F.count(date).alias("dated"),
        F.sum(lost("processing_date", date)).alias("bad_dates"),
        F.sum(bad_measures).alias("bad_measures"),
    )
    month_source = (
        F.when(F.col("dated") > 0, "date")
        .when(month_from_filename(F.col("source_file")) != "ALL", "file name")
        .otherwise("default")
    )
    return per_file.select("source_file", month_source.alias("month_source"), "bad_dates", "bad_measures")


def curation_report(extracts: DataFrame, curated: DataFrame) -> DataFrame:
    """Per file: its rows in ``curated``, those without a number, month or total, and its losses."""
    counts = curated.groupBy("source_file").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("PROVNUM").isNull()).alias("no_provnum"),
        F.count_if(F.col("month").isNull()).alias("no_month"),
        F.count_if(F.col("TOTAL_HPRD").isNull()).alias("no_total"),
    )
    return counts.join(curation_losses(extracts), "source_file").select(
        "source_file", "rows", "month_source", "no_provnum", "no_month", "no_total", "bad_dates", "bad_measures"
    )


def recover_provider_numbers(curated: DataFrame) -> DataFrame:
    """The rows without a provider number, with the number of the facility they name.

    Rows name the same facility when name, city and state are equal but for letter case
    and outer white space. ``candidates`` counts the facility's distinct numbers; only a
    single one is taken, so an unclear match is never guessed.
    """
    facility = [F.lower(strip_ws(F.col(c))).alias(f"of_{c}") for c in ("PROVNAME", "provider_city", "STATE")]
    names = ["of_PROVNAME", "of_provider_city", "of_STATE"]
    known = (
        curated.select(*facility, strip_ws(F.col("PROVNUM")).alias("number"))
        .where("number <> ''")
        .dropna(subset=names)
        .groupBy(*names)
        .agg(F.count_distinct("number").alias("numbers"), F.min("number").alias("number"))
    )
    missing = curated.where(F.col("PROVNUM").isNull()).select(*KEY, *facility)
    candidates = F.coalesce("numbers", F.lit(0).cast("long"))
    return missing.join(known, names, "left").select(
        *KEY, F.when(candidates == 1, F.col("number")).alias("PROVNUM"), candidates.alias("candidates")
    )
