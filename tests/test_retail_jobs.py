"""Retail jobs against plain recomputations with NumPy, pandas and DuckDB."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pytest

from cartwheel.plans import baskets, cltv, experiments, players, wiki
from cartwheel.sources.tables import read_table


def test_normality_of_known_samples(spark):
    # Eleven weights with a published W of 0.7888 and p of 0.0067.
    weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    rows = [("weights", float(x)) for x in weights] + [("three", x) for x in (1.0, 2.0, 4.0)] + [("same", 5.0)] * 4
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in experiments.shapiro_wilk_by(df, "x", ["g"]).collect()}
    assert got["weights"]["W"] == pytest.approx(0.7888, abs=5e-4)
    assert got["weights"]["p_value"] == pytest.approx(0.0067, abs=3e-4)
    # The range squared, halved, over the sum of squares about the mean.
    w = 4.5 / np.var([1, 2, 4]) / 3
    assert got["three"]["W"] == pytest.approx(w)
    assert got["three"]["p_value"] == pytest.approx(6 / math.pi * (math.asin(math.sqrt(w)) - math.pi / 3))
    assert got["same"]["W"] is None and got["same"]["p_value"] is None


def test_verdicts_of_experiments(spark, tmp_path):
    rng = np.random.default_rng(3)
    arms = {
        ("apart", "control"): rng.normal(100, 5, 40), ("apart", "test"): rng.normal(120, 5, 40),
        ("alike", "control"): np.linspace(90, 110, 40), ("alike", "test"): np.linspace(90.1, 110.1, 40),
        ("wider", "control"): rng.normal(100, 1, 40), ("wider", "test"): rng.exponential(100, 40),
        ("short", "control"): [1.0], ("short", "test"): [2.0],
    }
    ids = {"apart": 1, "alike": 2, "wider": 3, "short": 4}
    table = pd.DataFrame([(ids[e], b, float(x)) for (e, b), xs in arms.items() for x in xs], columns=["experiment_id", "bidding", "Purchase"])
    table.to_parquet(tmp_path / "ad_arms.parquet")
    rows = {r["experiment_id"]: r for r in experiments.ab_test_report(spark, str(tmp_path)).collect()}
    got = {name: rows[i] for name, i in ids.items()}
    assert [got[e]["verdict"] for e in ("apart", "alike", "short")] == ["difference", "no_difference", "undetermined"]
    assert got["apart"]["normal"] and got["apart"]["equal_variance"]
    assert not got["wider"]["normal"] and not got["wider"]["equal_variance"]
    assert got["apart"]["mean_test"] == pytest.approx(arms["apart", "test"].mean())


def test_salary_model_is_least_squares(spark, root, con):
    df = con.execute("SELECT * FROM players WHERE Salary IS NOT NULL").fetchdf()
    split = {r["player_id"]: r["split"] for r in read_table(spark, root, "players").select(
        "player_id", players.split_label(players.F.col("player_id")).alias("split")).collect()}
    test = df["player_id"].map(split).eq("test").to_numpy()
    numeric = [c for c in players.PLAYER_NUMERIC if c != "Salary"]
    x = np.column_stack([np.ones(len(df)), df[numeric].to_numpy(float), *[(df[c] == v).to_numpy(float) for c, v in players.BINARY_POSITIVE.items()]])
    y = df["Salary"].to_numpy()
    error = y - x @ np.linalg.lstsq(x[~test], y[~test], rcond=None)[0]
    for row in players.salary_regression(spark, root).collect():
        own = test == (row["split"] == "test")
        assert row["rows"] == own.sum()
        assert row["rmse"] == pytest.approx(np.sqrt(np.mean(error[own] ** 2)), rel=1e-5)
        assert row["r2"] == pytest.approx(1 - np.mean(error[own] ** 2) / np.var(y[own]), rel=1e-4)


def test_lifetime_value_discounts_each_month(spark):
    bg, gg = {"r": 0.8, "alpha": 5.0, "a": 0.9, "b": 2.5}, {"p": 4.0, "q": 3.0, "v": 20.0}
    inputs = spark.createDataFrame([("a", 30.0, 40.0, 6, 50.0), ("b", 0.0, 9.0, 2, 10.0)],
                                   "master_id string, recency_weekly double, t_weekly double, frequency int, monetary_avg double")
    got = {r["master_id"]: r for r in cltv.lifetime_value(inputs, bg, gg).collect()}
    for name, x, tx, age, orders, value in (("a", 6, 30.0, 40.0, 6, 50.0), ("b", 0, 0.0, 9.0, 2, 10.0)):
        n = lambda t: cltv.purchases_ahead(t, np.array([float(x)]), np.array([tx]), np.array([age]), bg)[0]
        profit = 4.0 * (20.0 + orders * value) / (4.0 * orders + 3.0 - 1)
        months = [n(4.345 * i) - (n(4.345 * (i - 1)) if i > 1 else 0.0) for i in range(1, 7)]
        assert got[name]["expected_purchases_12w"] == pytest.approx(n(12.0))
        assert got[name]["expected_average_profit"] == pytest.approx(profit)
        assert got[name]["clv_6m"] == pytest.approx(sum(profit * m / 1.01**i for i, m in enumerate(months, 1)))


def test_value_segments_are_quartiles(spark):
    pred = spark.createDataFrame([(str(i), float(i * i)) for i in range(8)], "master_id string, clv_6m double")
    got = {r["segment"]: r for r in cltv.value_segments(pred).collect()}
    assert {s: r["clv_sum"] for s, r in got.items()} == {"S4": 0.0 + 1, "S3": 4.0 + 9, "S2": 16.0 + 25, "S1": 36.0 + 49}
    assert got["S1"]["scaled_clv_mean"] == pytest.approx((36 / 49 + 1) / 2)


def test_lemmas_and_term_weights(spark):
    docs = spark.createDataFrame([(1, ["cats", "cat", "glass", "cities", "city", "cats"]), (2, []), (3, None)], "id long, tokens array<string>")
    got = {r["id"]: r["tokens"] for r in wiki.lemmatize(docs, wiki.plural_lemmas(docs)).collect()}
    assert got == {1: ["cat", "cat", "glass", "city", "city", "cat"], 2: [], 3: None}
    counts = wiki.term_counts(wiki.lemmatize(docs, wiki.plural_lemmas(docs)))
    assert {r["term"]: r["count"] for r in counts.collect()} == {"cat": 3, "city": 2, "glass": 1}
    assert [tuple(r) for r in wiki.term_weights(counts, 2).orderBy("rank").collect()] == [(1, "cat", 3, 1.0), (2, "city", 2, 2 / 3)]


def test_rank_sums_match_pair_counts(spark):
    rng = np.random.default_rng(4)
    arms = {(e, b): [float(x) for x in rng.integers(0, 9, n)] for e, b, n in ((1, "control", 30), (1, "test", 25), (2, "control", 8), (2, "test", 12))}
    arms |= {(3, "control"): [5.0, 5.0], (3, "test"): [5.0], (4, "control"): [1.0], (5, "control"): [None], (5, "test"): [2.0]}
    df = spark.createDataFrame([(e, b, x) for (e, b), xs in arms.items() for x in xs], "experiment_id long, bidding string, Purchase double")
    got = {r["experiment_id"]: r for r in experiments.rank_sums(df).collect()}
    assert sorted(got) == [1, 2, 3, 5]
    assert [got[e][c] for e in (3, 5) for c in ("z", "p_value")] == [None] * 4
    for e in (1, 2):
        a, b = arms[e, "control"], arms[e, "test"]
        u = sum((x > y) + 0.5 * (x == y) for x in a for y in b)
        n = len(a) + len(b)
        ties = sum(t**3 - t for t in pd.Series(a + b).value_counts())
        z = max(abs(u - len(a) * len(b) / 2) - 0.5, 0) / math.sqrt(len(a) * len(b) / 12 * (n + 1 - ties / (n * (n - 1))))
        assert got[e]["u_control"] == pytest.approx(u)
        assert got[e]["z"] == pytest.approx(z) and got[e]["p_value"] == pytest.approx(math.erfc(z / math.sqrt(2)))


def test_baskets_are_offered_what_they_lack(spark):
    baskets_held = {"1": "ab", "2": "abc", "3": "a", "4": "d", "5": "abcx"}
    pairs = spark.createDataFrame([(i, c) for i, codes in baskets_held.items() for c in codes], "invoice string, stock_code string")
    rules = spark.createDataFrame(
        [(["a", "b"], ["c"], 5.0), (["a"], ["y", "x"], 4.0), (["a", "b"], ["x"], 4.0 * (1 + 1e-12)), (["c"], ["x", "a"], 3.0)],
        "antecedents array<string>, consequents array<string>, lift double",
    )
    got = {r["invoice"]: (r["recommended"], round(r["lift"], 6)) for r in baskets.best_offers(pairs, rules).collect()}
    assert got == {"1": ("c", 5.0), "2": ("x", 4.0), "3": ("x", 4.0), "5": ("y", 4.0)}


def test_backtest_separates_past_and_future(spark, root):
    got = cltv.purchase_backtest(spark, root).toPandas()
    lines = baskets.clean_retail_lines(spark, root).select("customer_id", "invoice_date").toPandas()
    days = pd.DataFrame({"customer_id": lines["customer_id"], "day": lines["invoice_date"].dt.normalize()}).drop_duplicates()
    until = days["day"].max() - pd.Timedelta(days=90)
    past = days[days["day"] <= until].groupby("customer_id")["day"].agg(["count", "min", "max"])
    later = days[days["day"] > until].groupby("customer_id").size().reindex(past.index, fill_value=0)
    got = got.set_index("customer_id").loc[past.index]
    assert (got["frequency"] == past["count"] - 1).all() and (got["actual"] == later).all()
    np.testing.assert_allclose(got["t_weekly"], (until - past["min"]).dt.days / 7)
    assert (got["predicted"] >= 0).all()
    if len(got) >= 200:
        assert 1 / 1.5 <= got["predicted"].sum() / got["actual"].sum() <= 1.5
