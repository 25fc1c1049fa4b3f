"""Spark-native staffing analytics for nursing facilities.

The package turns raw provider extracts, daily staffing submissions and landing
folders of CSV files into curated tables, staffing marts and dashboard answers.
Every job is a composition of DataFrame operations, so Catalyst plans it and the
cluster runs it; nothing is collected to the driver.

Layout:
    functions  column expressions (null tokens, cleaning, parsing)
    sources    readers and writers for tables, landing folders and marts
    operators  DataFrame to DataFrame steps (curation, marts, dashboard, daily
               staffing, profiling, landing-folder parsing)
    plans      composed jobs with their inputs and outputs
    streaming  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
