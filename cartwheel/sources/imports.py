"""Import of CSV exports into catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv(spark: SparkSession, path: str, schema: str, missing: str = "NA") -> DataFrame:
    """Read CSV files that have a header, with declared column types.

    A field that is exactly ``missing``, or has nothing between its commas, is
    null; a quoted empty field is empty text. Quotes inside a field are doubled,
    and all white space and line breaks inside quotes are kept. Dates look like
    2024-12-31. A header that differs from the schema, or a value that does not
    fit its type, stops the read. Fields may hold line breaks, so one task reads
    a whole file: large exports should come as many files.
    """
    return spark.read.schema(schema).csv(
        path, header=True, enforceSchema=False, mode="FAILFAST", nullValue=missing, dateFormat="yyyy-MM-dd",
        quote='"', escape='"', multiLine=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )


def import_csv(spark: SparkSession, path: str, schema: str, database: str, table: str, missing: str = "NA") -> DataFrame:
    """Load CSV files into the new catalog table ``database.table`` and return that table.

    The database is created if need be. An existing table is never replaced.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    read_csv(spark, path, schema, missing).write.format("parquet").mode("errorifexists").saveAsTable(name)
    return spark.table(name)
