"""Data quality: validation, checks, publishing gates, quarantine and profiling."""
