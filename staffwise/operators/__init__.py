"""DataFrame-to-DataFrame steps of the staffing jobs."""
