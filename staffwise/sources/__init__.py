"""Readers and writers: given tables, landing folders, curated data and marts."""

from staffwise.sources.tables import read_table, provider_extracts, daily_staffing, raw_files
from staffwise.sources.files import write_parquet, write_single_csv, read_csv_text
from staffwise.sources.landed import read_csv_folder

__all__ = [
    "read_table",
    "provider_extracts",
    "daily_staffing",
    "raw_files",
    "write_parquet",
    "write_single_csv",
    "read_csv_text",
    "read_csv_folder",
]
