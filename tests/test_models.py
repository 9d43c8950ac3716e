"""Fits and models: the likelihood fitter against a NumPy search, models against baselines."""

import math

import numpy as np
import pandas as pd

from cartwheel.operators.fitting import minimize_penalized_nll, np_lgamma
from cartwheel.plans.cltv import gamma_gamma_loglik


def test_np_lgamma():
    xs = np.array([0.3, 1.0, 4.5, 77.7, 12345.6])
    assert np.allclose(np_lgamma(xs), [math.lgamma(x) for x in xs], rtol=1e-12)


def _nelder_mead(f, x0, iters=6000):
    n = len(x0)
    pts = [np.array(x0, float)] + [np.array(x0, float) + 0.5 * np.eye(n)[i] for i in range(n)]
    vals = [f(p) for p in pts]
    for _ in range(iters):
        order = np.argsort(vals)
        pts, vals = [pts[i] for i in order], [vals[i] for i in order]
        c = np.mean(pts[:-1], axis=0)
        xr = c + (c - pts[-1])
        fr = f(xr)
        if fr < vals[0]:
            xe = c + 2 * (c - pts[-1])
            fe = f(xe)
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            xc = c + 0.5 * (pts[-1] - c)
            fc = f(xc)
            if fc < vals[-1]:
                pts[-1], vals[-1] = xc, fc
            else:
                pts = [pts[0] + 0.5 * (p - pts[0]) for p in pts]
                vals = [f(p) for p in pts]
    i = int(np.argmin(vals))
    return pts[i], vals[i]


def test_gamma_gamma_fit_matches_direct_search(spark):
    rng = np.random.default_rng(11)
    x = rng.integers(2, 20, size=400).astype(float)
    m = rng.gamma(4.0, 50.0, size=400) + 1.0
    data = spark.createDataFrame(pd.DataFrame({"x": x, "m": m, "w": np.ones(400)}))
    params, report = minimize_penalized_nll(data, gamma_gamma_loglik, ["p", "q", "v"], 0.01)

    def objective(theta):
        p = dict(zip(["p", "q", "v"], np.exp(theta)))
        return -np.mean(gamma_gamma_loglik({"x": x, "m": m}, p)) + 0.01 * sum(v * v for v in p.values())

    theta, best = _nelder_mead(objective, [0.0, 0.0, 0.0])
    assert report["objective"] <= best + 1e-6
    assert report["at_boundary"] == 0.0


def test_diabetes_model_beats_majority(spark, root):
    from cartwheel.plans.screening import diabetes_outcome_model

    got = {r["metric"]: r["value"] for r in diabetes_outcome_model(spark, root).collect()}
    base = pd.read_parquet(root + "/patients.parquet").Outcome.value_counts(normalize=True).max()
    assert all(0 <= v <= 1 for v in got.values())
    assert got["roc_auc"] >= 0.80 and got["accuracy"] > base
