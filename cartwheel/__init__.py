"""cartwheel: customer and product analytics as Spark DataFrame jobs.

The package is a library of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), table readers and writers (``sources``),
whole analytical jobs that read a folder of Parquet tables (``plans``) and
incremental jobs over arriving data (``streaming``).
"""

__version__ = "0.1.0"
