"""Maximum-likelihood fitting where the data pass is a Spark aggregate.

The driver holds only the parameter vector. Each Newton iteration needs the
objective at the current point and at the finite-difference neighbours used
for the gradient and Hessian; all of them are evaluated in a single job in
which every task sums the log-likelihood of its rows at each point with
NumPy (Arrow batches), so the driver receives one number per task and point. Inputs should be pre-aggregated to
distinct rows with a weight column, which the caller persists.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


_LANCZOS = np.array(
    [
        0.99999999999980993, 676.5203681218851, -1259.1392167224028, 771.32342877765313, -176.61502916214059,
        12.507343278686905, -0.13857109526572012, 9.9843695780195716e-6, 1.5056327351493116e-7,
    ]
)


def np_lgamma(x: np.ndarray) -> np.ndarray:
    """Log-gamma of positive arguments (Lanczos, g = 7), vectorized."""
    z = np.asarray(x, dtype=float) - 1.0
    series = np.full_like(z, _LANCZOS[0])
    for i in range(1, 9):
        series = series + _LANCZOS[i] / (z + i)
    t = z + 7.5
    return 0.5 * math.log(2 * math.pi) + (z + 0.5) * np.log(t) - t + np.log(series)


def _objective_at(
    data: DataFrame,
    loglik: Callable[[dict[str, np.ndarray], dict[str, float]], np.ndarray],
    names: Sequence[str],
    weight: str,
    points: list[np.ndarray],
) -> np.ndarray:
    """Weighted mean log-likelihood at each of ``points`` (natural parameters), one job.

    Each task evaluates all points on its rows with NumPy and emits one partial
    sum per point; only ``partitions x points`` numbers reach the driver.
    """
    pts = [dict(zip(names, map(float, p))) for p in points]
    cols = [c for c in data.columns]

    def partial(batches):
        acc = np.zeros(len(pts))
        wsum = 0.0
        for b in batches:
            arrays = {c: b[c].to_numpy(dtype=float) for c in cols}
            w = arrays[weight]
            wsum += w.sum()
            for i, p in enumerate(pts):
                with np.errstate(all="ignore"):
                    acc[i] += float(np.sum(w * loglik(arrays, p)))
        yield pd.DataFrame({"_pid": np.arange(len(pts)), "_s": acc, "_w": np.full(len(pts), wsum)})

    res = (
        data.mapInPandas(partial, schema="_pid long, _s double, _w double")
        .groupBy("_pid")
        .agg((F.sum("_s") / F.sum("_w")).alias("_ll"))
        .collect()
    )
    out = np.full(len(points), np.nan)
    for r in res:
        out[r["_pid"]] = r["_ll"] if r["_ll"] is not None else np.nan
    return out


def minimize_penalized_nll(
    data: DataFrame,
    loglik: Callable[[dict[str, np.ndarray], dict[str, float]], np.ndarray],
    names: Sequence[str],
    penalty: float,
    weight: str = "w",
    start: Sequence[float] | None = None,
    max_iter: int = 60,
    step: float = 1e-4,
    boundary: float = 30.0,
) -> tuple[dict[str, float], dict[str, float]]:
    """Minimize ``-mean(ll) + penalty * sum(param^2)`` over positive parameters.

    Works in log-parameters with damped Newton steps; returns the parameters
    and a small report (objective, gradient norm, iterations, whether a
    parameter ran off towards 0 or infinity, which happens when the objective
    has no minimum, e.g. a likelihood that grows without bound).
    """
    k = len(names)
    theta = np.log(np.asarray(start if start is not None else [1.0] * k, dtype=float))

    def f_of(values: np.ndarray, thetas: list[np.ndarray]) -> np.ndarray:
        pars = np.exp(np.asarray(thetas))
        return -values + penalty * (pars**2).sum(axis=1)

    def evaluate(thetas: list[np.ndarray]) -> np.ndarray:
        ll = _objective_at(data, loglik, names, weight, [np.exp(t) for t in thetas])
        out = f_of(ll, thetas)
        out[~np.isfinite(out)] = np.inf
        return out

    h = step
    lam = 1e-6
    f0 = math.inf
    grad = np.zeros(k)
    it = 0
    for it in range(1, max_iter + 1):
        eye = np.eye(k)
        pts = [theta]
        pts += [theta + h * eye[i] for i in range(k)] + [theta - h * eye[i] for i in range(k)]
        pairs = list(itertools.combinations(range(k), 2))
        for i, j in pairs:
            for si, sj in ((1, 1), (1, -1), (-1, 1), (-1, -1)):
                pts.append(theta + h * (si * eye[i] + sj * eye[j]))
        vals = evaluate(pts)
        f0 = vals[0]
        fp, fm = vals[1 : 1 + k], vals[1 + k : 1 + 2 * k]
        grad = (fp - fm) / (2 * h)
        hess = np.diag((fp - 2 * f0 + fm) / (h * h))
        for n, (i, j) in enumerate(pairs):
            b = 1 + 2 * k + 4 * n
            hij = (vals[b] - vals[b + 1] - vals[b + 2] + vals[b + 3]) / (4 * h * h)
            hess[i, j] = hess[j, i] = hij
        if not np.all(np.isfinite(grad)) or not np.all(np.isfinite(hess)):
            break
        if np.max(np.abs(grad)) < 1e-10:
            break
        direction = -grad
        for _ in range(30):
            try:
                trial = -np.linalg.solve(hess + lam * np.eye(k), grad)
                if np.all(np.isfinite(trial)) and trial @ grad < 0:
                    direction = trial
                    break
            except np.linalg.LinAlgError:
                pass
            lam = max(lam * 10, 1e-6)
        scales = [1.0, 0.5, 0.25, 0.1, 0.03, 0.01]
        cand = [theta + s * np.clip(direction, -3, 3) for s in scales]
        cvals = evaluate(cand)
        best = int(np.argmin(cvals))
        if cvals[best] < f0:
            improvement = f0 - cvals[best]
            theta = cand[best]
            f0 = cvals[best]
            lam = max(lam / 10, 1e-12)
            if improvement < 1e-14 and np.max(np.abs(direction)) < 1e-8:
                break
            if np.max(np.abs(theta)) > boundary:
                break
        else:
            lam *= 100
            if lam > 1e8:
                break
    params = dict(zip(names, np.exp(theta).tolist()))
    report = {
        "objective": float(f0),
        "grad_norm": float(np.max(np.abs(grad))),
        "iterations": float(it),
        "at_boundary": float(np.max(np.abs(theta)) > boundary),
    }
    return params, report
