"""Operators checked against brute-force Python on small tables built here, odd rows included."""

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartwheel.functions import stats
from cartwheel.operators.quantiles import QUINTILE_EDGES, quantile_bin, quantiles_by_group
from cartwheel.operators.ranking import global_row_number
from cartwheel.plans.baskets import recommend_from_rules, rules_from_itemsets


def test_global_row_number_matches_sorted_order(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([1.0, 2.0, 2.0, 3.0, None]), f"k{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "v double, key string")
    for parts in (1, 3, 8):
        got = {r["key"]: r["rank"] for r in global_row_number(df, ["v", "key"], num_partitions=parts).collect()}
        expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
        assert got == {k: i + 1 for i, (_, k) in enumerate(expected)}


def _pandas_quantile(values, p):
    s = sorted(values)
    pos = p * (len(s) - 1)
    lo = math.floor(pos)
    hi = min(lo + 1, len(s) - 1)
    return s[lo] + (s[hi] - s[lo]) * (pos - lo)


def test_quantile_bins_keep_ties_together(spark):
    values = [1, 1, 1, 1, 2, 2, 3, 5, 8, 8, 8, 13, 21, None]
    df = spark.createDataFrame([(v,) for v in values], "x long")
    got = sorted((r["x"], r["b"]) for r in df.select("x", quantile_bin(df, "x", QUINTILE_EDGES).alias("b")).collect() if r["x"] is not None)
    present = [v for v in values if v is not None]
    edges = [_pandas_quantile(present, p) for p in QUINTILE_EDGES]
    assert got == sorted((v, 1 + sum(e < v for e in edges)) for v in present)


def test_quantiles_by_group_match_sorted_values(spark):
    rnd = random.Random(4)
    # One group holds most rows, one a single row, one only nulls; a null key is a group too.
    rows = [(rnd.choice(["hot"] * 8 + ["b", None]), float(rnd.randint(0, 60))) for _ in range(900)]
    rows += [("one", 4.0), ("none", None), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r["quantiles"] for r in quantiles_by_group(df, ["g"], "x", [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    expected = {g: [x for h, x in rows if h == g and x is not None] for g in ("hot", "b", None, "one")}
    assert got == {g: pytest.approx([_pandas_quantile(xs, p) for p in (0.0, 0.25, 0.5, 0.9, 1.0)]) for g, xs in expected.items()}


def test_lgamma_and_tails(spark):
    xs = [0.1, 0.5, 1.0, 2.5, 10.0, 123.4, 5000.0]
    row = spark.range(1).select(*[stats.lgamma(F.lit(x)).alias(f"g{i}") for i, x in enumerate(xs)]).first()
    for i, x in enumerate(xs):
        assert row[f"g{i}"] == pytest.approx(math.lgamma(x), rel=1e-12, abs=1e-12)
    # t with 1 degree of freedom is Cauchy: P(|T| > t) = 1 - 2 atan(t) / pi.
    p = spark.range(1).select(stats.student_t_two_sided_p(F.lit(1.7), F.lit(1)).alias("p")).first()["p"]
    assert p == pytest.approx(1 - 2 * math.atan(1.7) / math.pi, rel=1e-9)
    # F(1, d) upper tail equals the two-sided t tail of sqrt(F).
    pf = spark.range(1).select(stats.f_upper_p(F.lit(4.0), F.lit(1), F.lit(30)).alias("p")).first()["p"]
    pt = spark.range(1).select(stats.student_t_two_sided_p(F.lit(2.0), F.lit(30)).alias("p")).first()["p"]
    assert pf == pytest.approx(pt, rel=1e-9)
    z = spark.range(1).select(stats.normal_upper_p(F.lit(1.959963984540054)).alias("p")).first()["p"]
    assert z == pytest.approx(0.025, rel=1e-9)


def test_guarded_corr_is_null_for_constant_or_short(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (1, 2.0, 5.0), (2, 1.0, None), (2, 3.0, 4.0), (3, 1.0, 2.0), (3, 2.0, 4.0)], "g int, x double, y double")
    got = {r["g"]: r["c"] for r in df.groupBy("g").agg(stats.guarded_corr("x", "y").alias("c")).collect()}
    assert got[1] is None and got[2] is None and got[3] == pytest.approx(1.0)


def test_wilson_lower_bound(spark):
    z = 1.959963984540054
    cases = [(0, 0), (3, 3), (10, 12), (1000, 1300)]
    df = spark.createDataFrame(cases, "up long, n long").select("up", "n", stats.wilson_lower_bound(F.col("up"), F.col("n")).alias("w"))
    for r in df.collect():
        up, n = r["up"], r["n"]
        if n == 0:
            assert r["w"] == 0.0
            continue
        p = up / n
        exp = (p + z * z / (2 * n) - z * math.sqrt((p * (1 - p) + z * z / (4 * n)) / n)) / (1 + z * z / n)
        assert r["w"] == pytest.approx(exp, rel=1e-12)


def test_rules_match_brute_force(spark):
    baskets = [{"a", "b", "c"}, {"a", "b"}, {"a", "c"}, {"b", "c"}, {"a", "b", "c", "d"}, {"d"}]
    n = len(baskets)
    items = sorted(set().union(*baskets))
    sets = []
    for k in range(1, len(items) + 1):
        for combo in itertools.combinations(items, k):
            c = sum(set(combo) <= b for b in baskets)
            if c:
                sets.append((list(combo), k, c / n))
    itemsets = spark.createDataFrame(sets, "items array<string>, n_items int, support double")
    got = {(tuple(r["antecedents"]), tuple(r["consequents"])): r for r in rules_from_itemsets(itemsets).collect()}
    sup = {tuple(s): v for s, _, v in sets}
    expected = 0
    for s, k, v in sets:
        if k < 2:
            continue
        for r in range(1, k):
            for a in itertools.combinations(s, r):
                c = tuple(x for x in s if x not in a)
                expected += 1
                row = got[(a, c)]
                conf = v / sup[a]
                assert row["confidence"] == pytest.approx(conf)
                assert row["lift"] == pytest.approx(conf / sup[c])
                assert row["leverage"] == pytest.approx(v - sup[a] * sup[c])
                if conf < 1:
                    assert row["conviction"] == pytest.approx((1 - sup[c]) / (1 - conf))
                else:
                    assert row["conviction"] is None
    assert expected == len(got)
    recs = recommend_from_rules(rules_from_itemsets(itemsets), k=2).collect()
    assert all(r["recommended"] != r["stock_code"] for r in recs)


def test_rules_below_the_confidence_floor_are_not_grown(spark):
    sets = [(["a"], 1, 0.9), (["b"], 1, 0.3), (["c"], 1, 0.3), (["a", "b"], 2, 0.25), (["a", "c"], 2, 0.25), (["b", "c"], 2, 0.2), (["a", "b", "c"], 3, 0.2)]
    itemsets = spark.createDataFrame(sets, "items array<string>, n_items int, support double")
    key = lambda r: (tuple(r["antecedents"]), tuple(r["consequents"]))
    every = {key(r): r["confidence"] for r in rules_from_itemsets(itemsets).collect()}
    kept = {key(r): r["confidence"] for r in rules_from_itemsets(itemsets, 0.5).collect()}
    assert len(every) == 12
    assert kept == {k: c for k, c in every.items() if c > 0.5}
