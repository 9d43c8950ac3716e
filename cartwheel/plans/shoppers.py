"""Omnichannel customer summary: preparation and KPI reports.

The raw export repeats some shoppers as exact copies, so every report starts
from :func:`distinct_shoppers` (one row per ``master_id``). ``orders`` and
``revenue`` are the online plus offline totals; ``cadence`` is days from first
to last order per order. Top-one answers break ties on ``master_id`` or the
reported value, so results never depend on file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import write_table
from cartwheel.sources.tables import read_table



def total_orders() -> F.Column:
    return F.col("order_num_total_ever_online") + F.col("order_num_total_ever_offline")


def total_revenue() -> F.Column:
    return F.col("customer_value_total_ever_online") + F.col("customer_value_total_ever_offline")


def distinct_shoppers(raw: DataFrame) -> DataFrame:
    """One row per master_id (copies are identical), with ``orders`` and ``revenue`` added."""
    return raw.dropDuplicates(["master_id"]).withColumns({"orders": total_orders(), "revenue": total_revenue()})


def load_shoppers(spark: SparkSession, root: str) -> DataFrame:
    return distinct_shoppers(read_table(spark, root, "shoppers"))


def cadence(orders_col: str = "orders") -> F.Column:
    """Days from first to last order per order; null when there are no orders."""
    return F.try_divide(F.datediff("last_order_date", "first_order_date").cast("double"), F.col(orders_col))


def shopper_summary(raw: DataFrame) -> DataFrame:
    """The prepared customer summary: one row per shopper with omnichannel totals."""
    return distinct_shoppers(raw).select(
        "master_id", "order_channel", "last_order_channel", "first_order_date", "last_order_date",
        "orders", "revenue", "interested_in_categories_12", "store_type",
    )


def shopper_totals(spark: SparkSession, root: str) -> DataFrame:
    """Prepare the customer summary and write it as a table."""
    return write_table(shopper_summary(read_table(spark, root, "shoppers")), "shopper_totals")


SHOPPER_TOTALS_SQL = """
SELECT DISTINCT master_id, order_channel, last_order_channel, first_order_date, last_order_date,
       order_num_total_ever_online + order_num_total_ever_offline AS orders,
       customer_value_total_ever_online + customer_value_total_ever_offline AS revenue,
       interested_in_categories_12, store_type
FROM shoppers
"""

# Shared prefix of the KPI reference queries: one row per shopper with its totals.
_S = """WITH s AS (
  SELECT *, order_num_total_ever_online + order_num_total_ever_offline AS orders,
         customer_value_total_ever_online + customer_value_total_ever_offline AS revenue
  FROM (SELECT DISTINCT * FROM shoppers))
"""


def kpi_revenue(spark: SparkSession, root: str) -> DataFrame:
    return load_shoppers(spark, root).agg(F.sum("revenue").alias("total_revenue"))


KPI_REVENUE_SQL = _S + "SELECT sum(revenue) AS total_revenue FROM s"


def kpi_revenue_per_order(spark: SparkSession, root: str) -> DataFrame:
    return load_shoppers(spark, root).agg(
        F.try_divide(F.sum("revenue"), F.sum("orders")).alias("revenue_per_order")
    )


KPI_REVENUE_PER_ORDER_SQL = _S + "SELECT sum(revenue) / nullif(sum(orders), 0) AS revenue_per_order FROM s"


def kpi_revenue_by_last_channel(spark: SparkSession, root: str) -> DataFrame:
    return load_shoppers(spark, root).groupBy("last_order_channel").agg(F.sum("revenue").alias("revenue"))


KPI_REVENUE_BY_LAST_CHANNEL_SQL = _S + "SELECT last_order_channel, sum(revenue) AS revenue FROM s GROUP BY 1"


def kpi_orders(spark: SparkSession, root: str) -> DataFrame:
    return load_shoppers(spark, root).agg(F.sum("orders").alias("total_orders"))


KPI_ORDERS_SQL = _S + "SELECT sum(orders) AS total_orders FROM s"


def kpi_orders_by_last_channel(spark: SparkSession, root: str) -> DataFrame:
    return load_shoppers(spark, root).groupBy("last_order_channel").agg(F.sum("orders").alias("orders"))


KPI_ORDERS_BY_LAST_CHANNEL_SQL = _S + "SELECT last_order_channel, sum(orders) AS orders FROM s GROUP BY 1"


def kpi_orders_by_years(spark: SparkSession, root: str) -> DataFrame:
    return (
        load_shoppers(spark, root)
        .groupBy(F.year("first_order_date").alias("first_year"), F.year("last_order_date").alias("last_year"))
        .agg(F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("customers"))
    )


KPI_ORDERS_BY_YEARS_SQL = _S + """
SELECT CAST(year(first_order_date) AS INTEGER) AS first_year, CAST(year(last_order_date) AS INTEGER) AS last_year,
       sum(orders) AS orders, count(*) AS customers
FROM s GROUP BY 1, 2"""


def kpi_avg_orders_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return load_shoppers(spark, root).groupBy("order_channel").agg(F.avg("orders").alias("avg_orders"))


KPI_AVG_ORDERS_BY_CHANNEL_SQL = _S + "SELECT order_channel, avg(orders) AS avg_orders FROM s GROUP BY 1"


def kpi_avg_orders_split(spark: SparkSession, root: str) -> DataFrame:
    return load_shoppers(spark, root).agg(
        F.avg("order_num_total_ever_offline").alias("avg_offline_orders"),
        F.avg("order_num_total_ever_online").alias("avg_online_orders"),
    )


KPI_AVG_ORDERS_SPLIT_SQL = _S + """
SELECT avg(order_num_total_ever_offline) AS avg_offline_orders, avg(order_num_total_ever_online) AS avg_online_orders FROM s"""


def kpi_customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shoppers").agg(F.count_distinct("master_id").alias("customers"))


KPI_CUSTOMERS_SQL = "SELECT count(DISTINCT master_id) AS customers FROM shoppers"


def kpi_top_category(spark: SparkSession, root: str) -> DataFrame:
    return (
        load_shoppers(spark, root)
        .where(F.col("interested_in_categories_12").isNotNull())
        .groupBy("interested_in_categories_12")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.desc("customers"), F.asc("interested_in_categories_12"))
        .limit(1)
    )


KPI_TOP_CATEGORY_SQL = _S + """
SELECT interested_in_categories_12, count(*) AS customers FROM s
WHERE interested_in_categories_12 IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"""


def kpi_categories_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return (
        load_shoppers(spark, root)
        .where(F.col("interested_in_categories_12").isNotNull())
        .groupBy("order_channel", "interested_in_categories_12")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


KPI_CATEGORIES_BY_CHANNEL_SQL = _S + """
SELECT order_channel, interested_in_categories_12, count(*) AS customers FROM s
WHERE interested_in_categories_12 IS NOT NULL GROUP BY 1, 2"""


def kpi_top_store_type(spark: SparkSession, root: str) -> DataFrame:
    return (
        load_shoppers(spark, root)
        .groupBy("store_type")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.desc("customers"), F.asc("store_type"))
        .limit(1)
    )


KPI_TOP_STORE_TYPE_SQL = _S + "SELECT store_type, count(*) AS customers FROM s GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"


def kpi_revenue_by_store_type(spark: SparkSession, root: str) -> DataFrame:
    return load_shoppers(spark, root).groupBy("store_type").agg(F.sum("revenue").alias("revenue"))


KPI_REVENUE_BY_STORE_TYPE_SQL = _S + "SELECT store_type, sum(revenue) AS revenue FROM s GROUP BY 1"


def kpi_top_store_by_channel(spark: SparkSession, root: str) -> DataFrame:
    counts = load_shoppers(spark, root).groupBy("order_channel", "store_type").agg(
        F.count(F.lit(1)).alias("customers")
    )
    return counts.groupBy("order_channel").agg(
        F.min_by("store_type", F.struct(-F.col("customers"), F.col("store_type"))).alias("store_type"),
        F.max("customers").alias("customers"),
    )


KPI_TOP_STORE_BY_CHANNEL_SQL = _S + """
SELECT order_channel, store_type, customers FROM (
  SELECT order_channel, store_type, count(*) AS customers,
         row_number() OVER (PARTITION BY order_channel ORDER BY count(*) DESC, store_type) AS rn
  FROM s GROUP BY 1, 2) WHERE rn = 1"""


def _top_buyer(spark: SparkSession, root: str) -> DataFrame:
    return load_shoppers(spark, root).orderBy(F.desc("orders"), F.asc("master_id")).limit(1)


def kpi_top_buyer(spark: SparkSession, root: str) -> DataFrame:
    return _top_buyer(spark, root).select("master_id", "orders")


KPI_TOP_BUYER_SQL = _S + "SELECT master_id, orders FROM s ORDER BY orders DESC, master_id LIMIT 1"


def kpi_top_buyer_order_value(spark: SparkSession, root: str) -> DataFrame:
    return _top_buyer(spark, root).select(
        "master_id", "revenue", "orders", F.try_divide(F.col("revenue"), F.col("orders")).alias("revenue_per_order")
    )


KPI_TOP_BUYER_ORDER_VALUE_SQL = _S + """
SELECT master_id, revenue, orders, revenue / nullif(orders, 0) AS revenue_per_order
FROM s ORDER BY orders DESC, master_id LIMIT 1"""


def kpi_customer_cadence(spark: SparkSession, root: str) -> DataFrame:
    return load_shoppers(spark, root).select(
        "master_id", F.datediff("last_order_date", "first_order_date").alias("active_days"), cadence().alias("cadence")
    )


_CADENCE_SQL = "date_diff('day', first_order_date, last_order_date) / nullif(orders, 0)"

KPI_CUSTOMER_CADENCE_SQL = _S + f"""
SELECT master_id, CAST(date_diff('day', first_order_date, last_order_date) AS INTEGER) AS active_days,
       {_CADENCE_SQL} AS cadence FROM s"""


def kpi_top_revenue_cadence(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    return (
        load_shoppers(spark, root)
        .orderBy(F.desc("revenue"), F.asc("master_id"))
        .limit(top)
        .select("master_id", "revenue", cadence().alias("cadence"))
    )


KPI_TOP_REVENUE_CADENCE_SQL = _S + f"""
SELECT master_id, revenue, {_CADENCE_SQL} AS cadence FROM s ORDER BY revenue DESC, master_id LIMIT 100"""


def kpi_channel_leaders(spark: SparkSession, root: str) -> DataFrame:
    return load_shoppers(spark, root).groupBy("order_channel").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.min_by("master_id", F.struct(-F.col("revenue"), F.col("master_id"))).alias("top_master_id"),
    )


KPI_CHANNEL_LEADERS_SQL = _S + """
SELECT order_channel, sum(revenue) AS revenue, sum(orders) AS orders,
       arg_min(master_id, (-revenue, master_id)) AS top_master_id
FROM s GROUP BY 1"""


def _latest_buyers(s: DataFrame) -> DataFrame:
    latest = s.select(F.max("last_order_date")).scalar()
    return s.where(F.col("last_order_date") == latest)


def kpi_latest_buyers(spark: SparkSession, root: str) -> DataFrame:
    return _latest_buyers(load_shoppers(spark, root)).select("master_id", "last_order_date")


KPI_LATEST_BUYERS_SQL = _S + """
SELECT master_id, last_order_date FROM s WHERE last_order_date = (SELECT max(last_order_date) FROM s)"""


def kpi_latest_buyer_cadence(spark: SparkSession, root: str) -> DataFrame:
    return (
        _latest_buyers(load_shoppers(spark, root))
        .orderBy("master_id")
        .limit(1)
        .select("master_id", "last_order_date", cadence().alias("cadence"))
    )


KPI_LATEST_BUYER_CADENCE_SQL = _S + f"""
SELECT master_id, last_order_date, {_CADENCE_SQL} AS cadence FROM s
WHERE last_order_date = (SELECT max(last_order_date) FROM s) ORDER BY master_id LIMIT 1"""


def kpi_single_day_customers(spark: SparkSession, root: str) -> DataFrame:
    return (
        load_shoppers(spark, root)
        .where(F.col("first_order_date") == F.col("last_order_date"))
        .select("master_id", F.col("first_order_date").alias("order_date"))
    )


KPI_SINGLE_DAY_CUSTOMERS_SQL = _S + """
SELECT master_id, first_order_date AS order_date FROM s WHERE first_order_date = last_order_date"""


def kpi_earliest_buyer_cadence(spark: SparkSession, root: str) -> DataFrame:
    s = load_shoppers(spark, root)
    earliest = s.select(F.min("first_order_date")).scalar()
    return (
        s.where(F.col("first_order_date") == earliest)
        .orderBy("master_id")
        .limit(1)
        .select("master_id", "first_order_date", cadence().alias("cadence"))
    )


KPI_EARLIEST_BUYER_CADENCE_SQL = _S + f"""
SELECT master_id, first_order_date, {_CADENCE_SQL} AS cadence FROM s
WHERE first_order_date = (SELECT min(first_order_date) FROM s) ORDER BY master_id LIMIT 1"""
