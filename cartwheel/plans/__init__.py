"""Whole analytical jobs. Each public job takes ``(spark, root)``, where ``root`` is
the folder holding the raw Parquet tables, and returns a DataFrame."""
