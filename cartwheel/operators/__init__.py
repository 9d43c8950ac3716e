"""Reusable DataFrame operators: ranking, quantile bins, outliers, profiling, encoding."""
