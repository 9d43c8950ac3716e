"""Customer lifetime value: BG/NBD purchases, Gamma-Gamma spend and six-month value.

Inputs per repeat shopper (frequency > 1) come from capped order counts and
spend. Both models are fitted with Spark aggregates over de-duplicated input
rows; predictions are column formulas using the fitted parameters as literals.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cartwheel.operators.fitting import minimize_penalized_nll, np_lgamma
from cartwheel.operators.quantiles import QUARTILE_EDGES, cap_columns, quantile_bin
from cartwheel.plans.baskets import clean_lines
from cartwheel.plans.shoppers import load_shoppers
from cartwheel.session import reliable_checkpoint, write_table
from cartwheel.sources.tables import read_table

CAPPED = (
    "order_num_total_ever_online", "order_num_total_ever_offline",
    "customer_value_total_ever_offline", "customer_value_total_ever_online",
)
WEEKS_PER_MONTH = 4.345


def lifetime_inputs(shoppers: DataFrame, today_offset_days: int = 2) -> DataFrame:
    """x (capped orders), weekly recency and age, and mean order value of repeat shoppers."""
    capped = cap_columns(shoppers, list(CAPPED), 0.01, 0.99, rounded=True)
    today = F.date_add(shoppers.select(F.max("last_order_date")).scalar(), today_offset_days)
    freq = F.col("order_num_total_ever_online") + F.col("order_num_total_ever_offline")
    value = F.col("customer_value_total_ever_online") + F.col("customer_value_total_ever_offline")
    return capped.select(
        "master_id",
        (F.datediff("last_order_date", "first_order_date") / 7.0).alias("recency_weekly"),
        (F.datediff(today, F.col("first_order_date")) / 7.0).alias("t_weekly"),
        freq.alias("frequency"),
        F.try_divide(value, freq).alias("monetary_avg"),
    ).where(F.col("frequency") > 1)


def cltv_inputs(spark: SparkSession, root: str) -> DataFrame:
    return lifetime_inputs(load_shoppers(spark, root))


CLTV_INPUTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM shoppers),
q AS (SELECT """ + ", ".join(
    f"round_even(quantile_cont({c}, 0.01) - 1.5 * (quantile_cont({c}, 0.99) - quantile_cont({c}, 0.01)), 0) AS {c}_lo, "
    f"round_even(quantile_cont({c}, 0.99) + 1.5 * (quantile_cont({c}, 0.99) - quantile_cont({c}, 0.01)), 0) AS {c}_up"
    for c in CAPPED
) + """ FROM s),
c AS (SELECT master_id, first_order_date, last_order_date, """ + ", ".join(
    f"CASE WHEN {c} < {c}_lo THEN {c}_lo WHEN {c} > {c}_up THEN {c}_up ELSE {c} END AS {c}" for c in CAPPED
) + """ FROM s, q)
SELECT master_id, date_diff('day', first_order_date, last_order_date) / 7.0 AS recency_weekly,
       date_diff('day', first_order_date, (SELECT max(last_order_date) FROM s) + 2) / 7.0 AS t_weekly,
       order_num_total_ever_online + order_num_total_ever_offline AS frequency,
       (customer_value_total_ever_online + customer_value_total_ever_offline)
         / (order_num_total_ever_online + order_num_total_ever_offline) AS monetary_avg
FROM c WHERE order_num_total_ever_online + order_num_total_ever_offline > 1"""


def bgnbd_loglik(d: dict[str, np.ndarray], p: dict[str, float]) -> np.ndarray:
    """Per-row BG/NBD log-likelihood (columns x, tx, T), with a log-sum-exp for the last term."""
    x, tx, T = d["x"], d["tx"], d["T"]
    r, alpha, a, b = p["r"], p["alpha"], p["a"], p["b"]
    a1 = np_lgamma(r + x) - np_lgamma(np.array([r]))[0] + r * np.log(alpha)
    a2 = np_lgamma(np.array([a + b]))[0] + np_lgamma(b + x) - np_lgamma(np.array([b]))[0] - np_lgamma(a + b + x)
    a3 = -(r + x) * np.log(alpha + T)
    a4 = np.where(x > 0, np.log(a) - np.log(np.where(x > 0, b + x - 1, 1.0)) - (r + x) * np.log(alpha + tx), -np.inf)
    hi = np.maximum(a3, a4)
    return a1 + a2 + hi + np.log(np.exp(a3 - hi) + np.exp(a4 - hi))


def repeat_orders() -> Column:
    """x of the purchase model: the order count, or 0 where all orders fall on one day."""
    return F.when(F.col("recency_weekly") > 0, F.col("frequency")).otherwise(0.0)


def fit_bgnbd(inputs: DataFrame, penalizer: float = 0.001) -> dict[str, float]:
    """Fit r, alpha, a, b; times are divided by max(T) while fitting and alpha is scaled back.

    Raises if the search ends without a minimum.
    """
    scale = inputs.select(F.max("t_weekly")).first()[0]
    data = (
        inputs.groupBy(
            repeat_orders().alias("x"),
            (F.col("recency_weekly") / scale).alias("tx"),
            (F.col("t_weekly") / scale).alias("T"),
        )
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
        .persist()
    )
    params, report = minimize_penalized_nll(data, bgnbd_loglik, ["r", "alpha", "a", "b"], penalizer)
    data.unpersist()
    if report["at_boundary"] or not report["grad_norm"] < 1e-4:
        raise RuntimeError(f"the purchase model did not converge: {report}")
    params["alpha"] *= scale
    return params


def bgnbd_fit(spark: SparkSession, root: str) -> DataFrame:
    p = fit_bgnbd(cltv_inputs(spark, root))
    return spark.createDataFrame([(p["r"], p["alpha"], p["a"], p["b"])], "r double, alpha double, a double, b double")


def gamma_gamma_loglik(d: dict[str, np.ndarray], par: dict[str, float]) -> np.ndarray:
    """Per-row Gamma-Gamma log-likelihood of mean order value m given x orders."""
    x, m = d["x"], d["m"]
    p, q, v = par["p"], par["q"], par["v"]
    px = p * x
    return (
        np_lgamma(px + q) - np_lgamma(px) - np_lgamma(np.array([q]))[0] + q * np.log(v) + (px - 1) * np.log(m)
        + px * np.log(x) - (px + q) * np.log(x * m + v)
    )


def fit_gamma_gamma(inputs: DataFrame, penalizer: float = 0.01) -> dict[str, float]:
    """Fit p, q, v of the order values. Raises if the search ends without a minimum."""
    data = inputs.groupBy(F.col("frequency").alias("x"), F.col("monetary_avg").alias("m")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    ).persist()
    params, report = minimize_penalized_nll(data, gamma_gamma_loglik, ["p", "q", "v"], penalizer)
    data.unpersist()
    if report["at_boundary"] or not report["grad_norm"] < 1e-4:
        raise RuntimeError(f"the order value model did not converge: {report}")
    return params


def gamma_gamma_fit(spark: SparkSession, root: str) -> DataFrame:
    p = fit_gamma_gamma(cltv_inputs(spark, root))
    return spark.createDataFrame([(p["p"], p["q"], p["v"])], "p double, q double, v double")


def purchases_ahead(t: float, x: np.ndarray, tx: np.ndarray, T: np.ndarray, p: dict[str, float]) -> np.ndarray:
    """Expected number of purchases in the next ``t`` weeks, one value per shopper.

    The hypergeometric factor is used in its transformed form, whose parameters
    stay small for shoppers with many orders, and summed until it no longer changes.
    """
    r, alpha, a, b = p["r"], p["alpha"], p["a"], p["b"]
    z = t / (alpha + T + t)
    one, two, three = a + b - 1 - r, a - 1, a + b + x - 1
    term = np.ones_like(z)
    total, k = term.copy(), 0
    while np.any(np.abs(term) > 1e-15 * np.abs(total)):
        term = term * (one + k) * (two + k) / ((three + k) * (k + 1)) * z
        total += term
        k += 1
    h = (1 - z) ** (a - 1) * total
    alive = np.where(x > 0, a / np.where(x > 0, b + x - 1, 1.0) * ((alpha + T) / (alpha + tx)) ** (r + x), 0.0)
    return three / (a - 1) * (1 - h) / (1 + alive)


def expected_purchases(weeks: list[float], x: Column, tx: Column, T: Column, p: dict[str, float]) -> Column:
    """Expected purchases within each of ``weeks`` from now, as an array."""

    @pandas_udf("array<double>")
    def predict(x: pd.Series, tx: pd.Series, T: pd.Series) -> pd.Series:
        x, tx, T = (c.to_numpy(dtype=float) for c in (x, tx, T))
        return pd.Series(list(np.column_stack([purchases_ahead(t, x, tx, T, p) for t in weeks])))

    return predict(x.cast("double"), tx.cast("double"), T.cast("double"))


def expected_order_value(x: Column, m: Column, g: dict[str, float]) -> Column:
    p, q, v = (F.lit(g[k]) for k in ("p", "q", "v"))
    return p * (v + x * m) / (p * x + q - 1)


def lifetime_value(inputs: DataFrame, bg: dict[str, float], gg: dict[str, float], months: int = 6, discount: float = 0.01) -> DataFrame:
    ends = [WEEKS_PER_MONTH * i for i in range(1, months + 1)]
    predicted = inputs.withColumn(
        "_n", expected_purchases([12.0, 24.0, *ends], repeat_orders(), F.col("recency_weekly"), F.col("t_weekly"), bg)
    )
    profit = expected_order_value(F.col("frequency"), F.col("monetary_avg"), gg)
    until = [F.lit(0.0), *(F.col("_n")[i + 2] for i in range(months))]
    clv = sum((profit * (until[i] - until[i - 1]) / (1.0 + discount) ** i for i in range(1, months + 1)), F.lit(0.0))
    return predicted.select(
        "master_id",
        F.col("_n")[0].alias("expected_purchases_12w"),
        F.col("_n")[1].alias("expected_purchases_24w"),
        profit.alias("expected_average_profit"),
        clv.alias("clv_6m"),
    )


def _prediction(spark: SparkSession, root: str) -> DataFrame:
    inputs = write_table(cltv_inputs(spark, root), "cltv_inputs")
    return lifetime_value(inputs, fit_bgnbd(inputs), fit_gamma_gamma(inputs))


def cltv_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Expected purchases, order value and discounted six-month value per repeat shopper, written as a table."""
    return write_table(_prediction(spark, root), "cltv_prediction")


def value_segments(pred: DataFrame) -> DataFrame:
    """Min-max scaled six-month value cut into quartile segments S4 (low) .. S1, with std, mean and sum."""
    lo_hi = pred.select(F.struct(F.min("clv_6m").alias("lo"), F.max("clv_6m").alias("hi"))).scalar()
    rng = lo_hi.getField("hi") - lo_hi.getField("lo")
    scaled = pred.withColumn("scaled_clv", F.when(rng > 0, (F.col("clv_6m") - lo_hi.getField("lo")) / rng).otherwise(0.0))
    seg = scaled.withColumn("segment", F.concat(F.lit("S"), (F.lit(5) - quantile_bin(scaled, "scaled_clv", QUARTILE_EDGES)).cast("string")))
    return seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.stddev_samp("scaled_clv").alias("scaled_clv_std"),
        F.avg("scaled_clv").alias("scaled_clv_mean"),
        F.sum("scaled_clv").alias("scaled_clv_sum"),
        F.avg("clv_6m").alias("clv_mean"),
        F.sum("clv_6m").alias("clv_sum"),
    )


def cltv_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segments of the repeat shoppers by predicted value; the predictions are written as a table."""
    return value_segments(write_table(_prediction(spark, root), "cltv_prediction"))


def purchase_history(lines: DataFrame, days: int = 90) -> DataFrame:
    """Purchase days of each customer up to ``days`` before the latest line, and their number since (``actual``)."""
    dates = lines.select("customer_id", F.to_date("invoice_date").alias("day")).distinct()
    until = F.date_sub(dates.select(F.max("day")).scalar(), days)
    past = F.when(F.col("day") <= until, F.col("day"))
    return (
        dates.groupBy("customer_id")
        .agg(F.count(past).alias("_n"), F.min(past).alias("_first"), F.max(past).alias("_last"), F.count_if(F.col("day") > until).alias("actual"))
        .where(F.col("_n") > 0)
        .select(
            "customer_id", (F.col("_n") - 1).alias("frequency"), (F.datediff("_last", "_first") / 7.0).alias("recency_weekly"),
            (F.datediff(until, F.col("_first")) / 7.0).alias("t_weekly"), "actual",
        )
    )


def purchase_backtest(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    """Fit the purchase model to older purchases and set its forecast beside what customers then bought."""
    history = reliable_checkpoint(purchase_history(clean_lines(read_table(spark, root, "retail_lines")), days))
    ahead = expected_purchases([days / 7], repeat_orders(), F.col("recency_weekly"), F.col("t_weekly"), fit_bgnbd(history))
    return history.select("customer_id", "frequency", "recency_weekly", "t_weekly", ahead[0].alias("predicted"), "actual")
