"""Per-customer purchase totals maintained from a stream of invoice lines.

Each micro-batch appends its distinct lines to a line store (one folder per batch,
bucketed by customer) and recomputes the totals of just the customers it touched,
reading only their buckets, and upserts them into a versioned totals table. Copies
that arrive in different batches meet when the stored lines of a customer are read,
and count once there, so the stream itself keeps no state. Batches replayed after a
restart are recognised by their id and applied once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.tables import SCHEMAS, schema_of, table_path
from cartwheel.streaming.upsert import (
    bucket_paths, buckets_in, completed_versions, file_stream, latest, new_version, stream_home, upsert_batch, write_buckets,
)

TOTALS_SCHEMA = (
    "customer_id double, invoices bigint, cancelled_invoices bigint, lines bigint, net_quantity bigint, "
    "revenue double, first_purchase timestamp_ntz, last_purchase timestamp_ntz"
)


def customer_totals_of(lines: DataFrame) -> DataFrame:
    """Totals per customer from distinct lines (cancellations carry negative quantities)."""
    return lines.groupBy("customer_id").agg(
        F.count_distinct("invoice").alias("invoices"),
        F.count_distinct(F.when(F.col("invoice").contains("C"), F.col("invoice"))).alias("cancelled_invoices"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("net_quantity"),
        F.sum(F.col("quantity") * F.col("price")).alias("revenue"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    )


def _apply(batch: DataFrame, batch_id: int, line_store: str, totals: str) -> None:
    spark = batch.sparkSession
    # After a restart, the same lines may be stored already.
    if batch_id not in dict(completed_versions(spark, line_store)):
        write_buckets(batch.dropDuplicates(), ["customer_id"], new_version(line_store, batch_id))
    if batch_id in dict(completed_versions(spark, totals)):
        return
    folders = dict(completed_versions(spark, line_store))
    schema = schema_of("retail_lines")
    buckets = buckets_in(spark, folders[batch_id])
    if not buckets:
        return
    touched = spark.read.schema(schema).parquet(*bucket_paths(folders[batch_id], buckets)).select("customer_id").distinct()
    # Earlier batches need not have rows in every one of these buckets.
    held = [path for folder in folders.values() for path in bucket_paths(folder, sorted(set(buckets) & set(buckets_in(spark, folder))))]
    stored = spark.read.schema(schema).parquet(*held)
    changed = customer_totals_of(stored.join(touched, "customer_id", "left_semi").dropDuplicates())
    upsert_batch(changed, batch_id, totals, ["customer_id"])


def run_customer_totals(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> str:
    checkpoint, home = stream_home(spark, "retail_customer_totals", source)
    line_store, totals = f"{home}/lines", f"{home}/totals"
    stream = file_stream(spark, source, SCHEMAS["retail_lines"], max_files_per_trigger).where(F.col("customer_id").isNotNull())
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: _apply(batch, batch_id, line_store, totals))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return totals


def retail_stream_customer_totals(spark: SparkSession, root: str) -> DataFrame:
    return latest(spark, run_customer_totals(spark, table_path(root, "retail_lines")), TOTALS_SCHEMA)


RETAIL_STREAM_CUSTOMER_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM retail_lines WHERE customer_id IS NOT NULL)
SELECT customer_id, count(DISTINCT invoice) AS invoices, count(DISTINCT CASE WHEN position('C' IN invoice) > 0 THEN invoice END) AS cancelled_invoices,
       count(*) AS lines, sum(quantity) AS net_quantity, sum(quantity * price) AS revenue,
       min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase
FROM d GROUP BY 1"""
