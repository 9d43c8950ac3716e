"""Values that are easy to get wrong, written out by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from cartwheel.plans import baskets, cltv


def test_expected_purchases(spark):
    p = {"r": 0.243, "alpha": 4.414, "a": 0.793, "b": 2.426}
    one = lambda *v: [np.array([float(x)]) for x in v]
    assert cltv.purchases_ahead(39.0, *one(2, 30.43, 38.86), p)[0] == pytest.approx(1.2260, abs=5e-5)
    # A heavy and recent buyer: more weeks never mean fewer purchases.
    ahead = [cltv.purchases_ahead(t, *one(60, 1.9, 2), p)[0] for t in (1.0, 12.0, 24.0, 200.0)]
    assert 0 < ahead[0] < ahead[1] < ahead[2] < ahead[3]


def test_purchase_model_recovers_planted_parameters(spark):
    rng = np.random.default_rng(3)
    r, alpha, a, b, n = 0.8, 6.0, 0.9, 3.0, 20000
    rows = []
    for rate, leave, weeks in zip(rng.gamma(r, 1 / alpha, n), rng.beta(a, b, n), rng.uniform(20, 80, n)):
        x, last, now = 0, 0.0, rng.exponential(1 / rate)
        while now < weeks:
            x, last = x + 1, now
            if rng.random() < leave:
                break
            now += rng.exponential(1 / rate)
        rows.append((float(x), last, float(weeks)))
    inputs = spark.createDataFrame(rows, "frequency double, recency_weekly double, t_weekly double")
    got = cltv.fit_bgnbd(inputs, penalizer=0.0)
    assert got["r"] == pytest.approx(r, rel=0.15) and got["alpha"] == pytest.approx(alpha, rel=0.15)
    assert got["a"] / (got["a"] + got["b"]) == pytest.approx(a / (a + b), rel=0.15)


def test_item_sets_need_two_baskets(spark):
    pairs = spark.createDataFrame([(i, c) for i, codes in enumerate(["ABC", "ABD", "XYZ"]) for c in codes], "invoice int, stock_code string")
    got = {tuple(r["items"]): r["support"] for r in baskets.mine_itemsets(pairs, 0.01).collect()}
    assert got == {("A",): pytest.approx(2 / 3), ("B",): pytest.approx(2 / 3), ("A", "B"): pytest.approx(2 / 3)}


def test_cohorts_match_plain_counting(spark, root):
    lines = baskets.clean_retail_lines(spark, root).select("customer_id", "invoice_date", "quantity", "price").toPandas()
    month = lines.invoice_date.dt.year * 12 + lines.invoice_date.dt.month
    first = month.groupby(lines.customer_id).transform("min")
    lines = lines.assign(cohort=first, number=month - first, revenue=lines.quantity * lines.price)
    active = lines.groupby(["cohort", "number"]).agg(n=("customer_id", "nunique"), revenue=("revenue", "sum"))
    sizes = active.n.xs(0, level="number")
    rows = baskets.retail_cohort_retention(spark, root).collect()
    assert len(rows) == sum(month.max() - c + 1 for c in sizes.index)
    for r in rows:
        key = (r["cohort_month"].year * 12 + r["cohort_month"].month, r["month_number"])
        n, revenue = active.loc[key] if key in active.index else (0, 0.0)
        assert (r["customers"], r["active_customers"]) == (sizes[key[0]], n)
        assert r["retention"] == pytest.approx(n / sizes[key[0]]) and r["revenue"] == pytest.approx(revenue, abs=1e-6)
