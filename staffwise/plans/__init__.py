"""Composed jobs: curation, mart builds, the dashboard, daily staffing and refreshes."""
