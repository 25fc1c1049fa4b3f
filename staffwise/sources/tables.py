"""Input tables as the jobs receive them, one Parquet dataset per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Text columns of a provider extract after its header is bound to canonical names.
EXTRACT_TEXT_COLUMNS = (
    "ccn", "provider_name", "provider_state", "processing_date",
    "reported_rn_hprd", "reported_lpn_hprd", "reported_cna_hprd",
    "casemix_rn_hprd", "casemix_lpn_hprd", "casemix_cna_hprd",
    "provider_city", "ownership_type", "certified_beds", "avg_residents_per_day",
    "overall_rating", "staffing_note",
)

PROVIDER_EXTRACTS_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("line_no", LongType())]
    + [StructField(c, StringType()) for c in EXTRACT_TEXT_COLUMNS]
)

DAILY_HOUR_COLUMNS = (
    "hrs_rn_emp", "hrs_rn_ctr", "hrs_rn_admin",
    "hrs_lpn_emp", "hrs_lpn_ctr", "hrs_lpn_admin",
    "hrs_cna_emp", "hrs_cna_ctr",
)
DAILY_TEXT_COLUMNS = ("provnum", "provname", "city", "state", "county_name", "county_fips", "cy_qtr")

DAILY_STAFFING_SCHEMA = StructType(
    [StructField(c, StringType()) for c in DAILY_TEXT_COLUMNS]
    + [StructField("workdate", DateType()), StructField("mdscensus", LongType())]
    + [StructField(c, DoubleType()) for c in DAILY_HOUR_COLUMNS]
    + [StructField("submitted_at", TimestampNTZType())]
)

RAW_FILES_SCHEMA = StructType(
    [
        StructField("file_path", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``; fails naming the path when missing."""
    path = os.path.join(folder, f"{name}.parquet")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"input table not found: {path}") from exc
        raise


def provider_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the monthly provider-information extracts, every value as text."""
    return read_table(spark, folder, "provider_extracts", PROVIDER_EXTRACTS_SCHEMA)


def daily_staffing(spark: SparkSession, folder: str) -> DataFrame:
    """Daily staffing submissions, one row per provider-day submission."""
    return read_table(spark, folder, "daily_staffing", DAILY_STAFFING_SCHEMA)


def raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines of the files in the landing folders."""
    return read_table(spark, folder, "raw_files", RAW_FILES_SCHEMA)
