"""Invoice-line cleaning, basket mining and rule-based product recommendation.

Cleaning runs in a fixed order because later steps fit statistics on what the
earlier ones leave: postage lines, incomplete lines, cancellations (invoice
contains ``C``) and unpriced lines go first, then quantity and price are capped
at 1%/99% fences. Baskets are invoices; frequent item sets come from MLlib's
parallel FP-growth, and rules are derived from the item sets so that both sides
of a rule may hold several items.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.operators.quantiles import cap_columns
from cartwheel.session import reliable_checkpoint, write_table
from cartwheel.sources.tables import read_table

LINE_COLUMNS = ("invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country")


def sold_lines(lines: DataFrame, postage_code: str = "POST", cancel_marker: str = "C") -> DataFrame:
    """Complete lines of actual sales: no postage, cancellations or unpriced lines."""
    return (
        lines.where(F.col("stock_code") != F.lit(postage_code))
        .na.drop("any")
        .where(~F.col("invoice").contains(cancel_marker))
        .where(F.col("price") > 0)
    )


def clean_lines(
    lines: DataFrame,
    postage_code: str = "POST",
    cancel_marker: str = "C",
    lower: float = 0.01,
    upper: float = 0.99,
) -> DataFrame:
    """Drop postage, incomplete, cancelled and unpriced lines, then cap quantity and price."""
    kept = sold_lines(lines, postage_code, cancel_marker)
    return cap_columns(kept, ["quantity", "price"], lower, upper).select(*LINE_COLUMNS)


def clean_retail_lines(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw invoice lines and write them as a table."""
    return write_table(clean_lines(read_table(spark, root, "retail_lines")), "clean_retail_lines")


CLEAN_LINES_CTE = """
WITH a AS (SELECT * FROM retail_lines
           WHERE stock_code <> 'POST' AND invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
             AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL AND customer_id IS NOT NULL
             AND country IS NOT NULL AND position('C' IN invoice) = 0 AND price > 0),
f AS (SELECT quantile_cont(quantity, [0.01, 0.99]) AS q, quantile_cont(price, [0.01, 0.99]) AS p FROM a),
c AS (SELECT invoice, stock_code, description,
        CASE WHEN quantity < q[1] - 1.5 * (q[2] - q[1]) THEN q[1] - 1.5 * (q[2] - q[1])
             WHEN quantity > q[2] + 1.5 * (q[2] - q[1]) THEN q[2] + 1.5 * (q[2] - q[1])
             ELSE CAST(quantity AS DOUBLE) END AS quantity,
        invoice_date,
        CASE WHEN price < p[1] - 1.5 * (p[2] - p[1]) THEN p[1] - 1.5 * (p[2] - p[1])
             WHEN price > p[2] + 1.5 * (p[2] - p[1]) THEN p[2] + 1.5 * (p[2] - p[1])
             ELSE price END AS price,
        customer_id, country
      FROM a, f)
"""

CLEAN_RETAIL_LINES_SQL = CLEAN_LINES_CTE + "SELECT * FROM c"


def basket_pairs(clean: DataFrame, country: str | None = "Germany") -> DataFrame:
    """(invoice, stock_code) pairs bought in positive total quantity: the long 0/1 basket matrix."""
    scoped = clean if country is None else clean.where(F.col("country") == F.lit(country))
    return (
        scoped.groupBy("invoice", "stock_code")
        .agg(F.sum("quantity").alias("_q"))
        .where(F.col("_q") > 0)
        .select("invoice", "stock_code")
    )


def basket_items(spark: SparkSession, root: str, country: str = "Germany") -> DataFrame:
    return basket_pairs(clean_lines(read_table(spark, root, "retail_lines")), country)


BASKET_ITEMS_SQL = CLEAN_LINES_CTE + """
SELECT invoice, stock_code FROM c WHERE country = 'Germany' GROUP BY 1, 2 HAVING sum(quantity) > 0"""


def mine_itemsets(pairs: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Frequent item sets (items sorted ascending, size, support) by parallel FP-growth.

    A set must be bought in at least two baskets, whatever the support floor:
    with few baskets, every subset of every basket would qualify otherwise.
    """
    baskets = reliable_checkpoint(pairs.groupBy("invoice").agg(F.collect_set("stock_code").alias("items")))
    n = baskets.count()
    least = max(2, math.ceil(min_support * n - 1e-9))
    # Half a basket less than the floor, so that rounding cannot move it.
    support = min(1.0, (least - 0.5) / max(n, 1))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.where(F.col("freq") >= least).select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("n_items"),
        (F.col("freq") / F.lit(max(n, 1))).alias("support"),
    )


def frequent_itemsets(spark: SparkSession, root: str, country: str = "Germany", min_support: float = 0.01) -> DataFrame:
    return mine_itemsets(basket_items(spark, root, country), min_support)


def rules_from_itemsets(itemsets: DataFrame, min_confidence: float = 0.0) -> DataFrame:
    """Rules A => C above ``min_confidence`` with A, C non-empty, disjoint and A u C frequent, with seven metrics.

    Consequents grow by one item per step. Moving an item from A to C never raises
    the confidence, so a rule at or below the floor is not grown further. Items join in
    ascending order, which reaches every consequent once. Supports come from
    joining back to the item sets (every subset of a frequent set is frequent).
    """
    sup = itemsets.select("items", "support")
    whole = sup.where(F.size("items") >= 2)
    longest = itemsets.agg(F.max(F.size("items"))).first()[0] or 0
    antecedents = sup.withColumnsRenamed({"items": "antecedents", "support": "antecedent_support"})
    grown = whole.select("support", F.col("items").alias("antecedents"), F.array().cast("array<string>").alias("consequents"))
    steps = []
    for _ in range(longest - 1):
        later = F.filter("antecedents", lambda x: F.coalesce(x > F.element_at("consequents", -1), F.lit(True)))
        candidates = (
            grown.where(F.size("antecedents") >= 2)
            .withColumn("item", F.explode(F.when(F.size("consequents") == 0, F.col("antecedents")).otherwise(later)))
            .select(
                "support",
                F.array_remove("antecedents", F.col("item")).alias("antecedents"),
                F.array_append("consequents", F.col("item")).alias("consequents"),
            )
        )
        step = candidates.join(antecedents, "antecedents").where(F.col("support") > min_confidence * F.col("antecedent_support"))
        steps.append(reliable_checkpoint(step))
        grown = steps[-1].drop("antecedent_support")
    c = sup.withColumnsRenamed({"items": "consequents", "support": "consequent_support"})
    found = reduce(DataFrame.unionByName, steps, grown.withColumn("antecedent_support", F.lit(0.0)).where(F.lit(False)))
    rules = found.join(c, "consequents")
    confidence = F.col("support") / F.col("antecedent_support")
    return rules.select(
        "antecedents", "consequents", "antecedent_support", "consequent_support", "support",
        confidence.alias("confidence"),
        (confidence / F.col("consequent_support")).alias("lift"),
        (F.col("support") - F.col("antecedent_support") * F.col("consequent_support")).alias("leverage"),
        F.when(confidence < 1, (F.lit(1.0) - F.col("consequent_support")) / (F.lit(1.0) - confidence)).alias("conviction"),
    )


def filter_rules(rules: DataFrame, min_support: float = 0.05, min_confidence: float = 0.05, min_lift: float = 3.0) -> DataFrame:
    return rules.where(
        (F.col("support") > min_support) & (F.col("confidence") > min_confidence) & (F.col("lift") > min_lift)
    )


def country_rules(
    spark: SparkSession,
    root: str,
    country: str = "Germany",
    min_support: float = 0.01,
    rule_support: float = 0.05,
    rule_confidence: float = 0.05,
    rule_lift: float = 3.0,
) -> DataFrame:
    """Rules of one country above the support, confidence and lift floors.

    A kept rule's item set has support above ``rule_support``, and so do all of
    its subsets, so mining at ``max(min_support, rule_support)`` gives exactly
    the same rules while enumerating far fewer item sets.
    """
    itemsets = reliable_checkpoint(frequent_itemsets(spark, root, country, max(min_support, rule_support)))
    return filter_rules(rules_from_itemsets(itemsets, rule_confidence), rule_support, rule_confidence, rule_lift)


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Mine one country's rules and write them as a table."""
    return write_table(country_rules(spark, root), "association_rules")


def recommend_from_rules(rules: DataFrame, k: int = 1) -> DataFrame:
    """For each product in an antecedent, the top-k other consequent items by best rule lift."""
    pairs = (
        rules.select(F.explode("antecedents").alias("stock_code"), "consequents", "lift")
        .select("stock_code", F.explode("consequents").alias("recommended"), "lift")
        .where(F.col("recommended") != F.col("stock_code"))
        .groupBy("stock_code", "recommended")
        .agg(F.max("lift").alias("lift"))
    )
    w = Window.partitionBy("stock_code").orderBy(F.desc("lift"), F.asc("recommended"))
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("stock_code", F.col("rank").cast("int"), "recommended", "lift")
    )


def rule_recommendations(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    return recommend_from_rules(country_rules(spark, root), k)


def item_names(lines: DataFrame) -> DataFrame:
    """One description per item code: that of its earliest line (then invoice, then text)."""
    return (
        lines.where(F.col("description").isNotNull())
        .groupBy("stock_code")
        .agg(F.min_by("description", F.struct("invoice_date", "invoice", "description")).alias("description"))
    )


def item_name_lookup(spark: SparkSession, root: str) -> DataFrame:
    return item_names(read_table(spark, root, "retail_lines"))


ITEM_NAME_LOOKUP_SQL = """
SELECT stock_code, arg_min(description, (invoice_date, invoice, description)) AS description
FROM retail_lines WHERE description IS NOT NULL GROUP BY 1"""


def customer_rfm(clean: DataFrame, today_offset_days: int = 2) -> DataFrame:
    """Recency, distinct invoices and spend per identified customer."""
    today = F.date_add(clean.select(F.to_date(F.max("invoice_date"))).scalar(), today_offset_days)
    return (
        clean.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("_last"),
            F.count_distinct("invoice").alias("frequency"),
            F.sum(F.col("quantity") * F.col("price")).alias("monetary"),
        )
        .select("customer_id", F.datediff(today, F.to_date("_last")).alias("recency"), "frequency", "monetary")
    )


def retail_customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    return customer_rfm(clean_lines(read_table(spark, root, "retail_lines")))


RETAIL_CUSTOMER_RFM_SQL = CLEAN_LINES_CTE + """
SELECT customer_id,
       CAST(date_diff('day', CAST(max(invoice_date) AS DATE), (SELECT CAST(max(invoice_date) AS DATE) FROM c) + 2) AS INTEGER) AS recency,
       count(DISTINCT invoice) AS frequency, sum(quantity * price) AS monetary
FROM c WHERE customer_id IS NOT NULL GROUP BY 1"""


APPROX_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_quantiles(df: DataFrame, column: str, label: str, probs=APPROX_PROBS, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna sketch, rank error 1/accuracy) of one column."""
    return df.select(F.posexplode(F.percentile_approx(F.col(column).cast("double"), list(probs), accuracy))).select(
        F.lit(label).alias("column"),
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("pos") + 1).alias("p"),
        F.col("col").alias("value"),
    )


def approx_quantile_summary(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "retail_lines")
    ratings = read_table(spark, root, "ratings")
    return (
        approx_quantiles(lines, "quantity", "retail_lines.quantity")
        .unionByName(approx_quantiles(lines, "price", "retail_lines.price"))
        .unionByName(approx_quantiles(ratings, "rating", "ratings.rating"))
    )


def retail_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-purchase month's customers that buy again in every later month, and their spend."""
    lines = clean_retail_lines(spark, root).select(
        "customer_id", F.trunc("invoice_date", "month").alias("month"), (F.col("quantity") * F.col("price")).alias("revenue")
    )
    # One row per customer and month serves both the cohorts and their activity.
    active = reliable_checkpoint(lines.groupBy("customer_id", "month").agg(F.sum("revenue").alias("revenue")))
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    number = F.round(F.months_between("month", "cohort_month")).cast("int")
    bought = active.join(first, "customer_id").groupBy("cohort_month", number.alias("month_number")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue")
    )
    last = active.select(F.max("month")).scalar()
    months = F.sequence(F.lit(0), F.round(F.months_between(last, F.col("cohort_month"))).cast("int"))
    every = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers")).withColumn("month_number", F.explode(months))
    return every.join(bought, ["cohort_month", "month_number"], "left").select(
        "cohort_month", "month_number", "customers",
        F.coalesce("active_customers", F.lit(0).cast("long")).alias("active_customers"),
        (F.coalesce("active_customers", F.lit(0)) / F.col("customers")).alias("retention"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def best_offers(pairs: DataFrame, rules: DataFrame) -> DataFrame:
    """For each basket, the item it lacks with the highest lift among the rules whose antecedents it holds.

    Lifts within 1e-9 of the highest count as equal, and the smallest code wins.
    """
    offers = (
        rules.select("antecedents", F.explode("consequents").alias("recommended"), "lift")
        .groupBy("antecedents", "recommended").agg(F.max("lift").alias("lift"))
    )
    needed = rules.select("antecedents").distinct().select("antecedents", F.explode("antecedents").alias("stock_code"))
    fitting = (
        pairs.join(needed, "stock_code").groupBy("invoice", "antecedents").agg(F.count(F.lit(1)).alias("_held"))
        .where(F.col("_held") == F.size("antecedents"))
    )
    candidates = (
        fitting.join(offers, "antecedents").groupBy("invoice", "recommended").agg(F.max("lift").alias("lift"))
        .join(pairs.withColumnRenamed("stock_code", "recommended"), ["invoice", "recommended"], "left_anti")
    )
    highest = F.max("lift").over(Window.partitionBy("invoice"))
    return (
        candidates.withColumn("_highest", highest).where(F.col("lift") > F.col("_highest") * (1 - 1e-9))
        .groupBy("invoice").agg(F.min("recommended").alias("recommended"), F.min_by("lift", "recommended").alias("lift"))
    )


def basket_offers(spark: SparkSession, root: str, country: str = "Germany") -> DataFrame:
    """The one item to offer next for every basket of a country, written as a table."""
    pairs = reliable_checkpoint(basket_items(spark, root, country))
    offers = best_offers(pairs, reliable_checkpoint(country_rules(spark, root, country)))
    names = item_name_lookup(spark, root).withColumnRenamed("stock_code", "recommended")
    return write_table(offers.join(names, "recommended", "left").select("invoice", "recommended", "description", "lift"), "basket_offers")
