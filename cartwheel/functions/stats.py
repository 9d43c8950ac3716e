"""Statistical column expressions that stay inside the JVM.

Everything here builds ``Column`` expressions, so it runs in whole-stage
generated code (or, for the distribution tails, as a JVM static call on a
handful of aggregated rows) and never ships rows to Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lanczos approximation of the gamma function, g = 7, nine coefficients
# (the widely published set used by many numeric libraries).
_LANCZOS_G = 7.0
_LANCZOS_COEF = (
    0.99999999999980993,
    676.5203681218851,
    -1259.1392167224028,
    771.32342877765313,
    -176.61502916214059,
    12.507343278686905,
    -0.13857109526572012,
    9.9843695780195716e-6,
    1.5056327351493116e-7,
)
_HALF_LOG_TWO_PI = 0.5 * math.log(2.0 * math.pi)


def lgamma(x: Column) -> Column:
    """Natural log of the gamma function for positive arguments (relative error ~1e-15)."""
    z = x - F.lit(1.0)
    series = F.lit(_LANCZOS_COEF[0])
    for i, c in enumerate(_LANCZOS_COEF[1:], start=1):
        series = series + F.lit(c) / (z + F.lit(float(i)))
    t = z + F.lit(_LANCZOS_G + 0.5)
    return F.lit(_HALF_LOG_TWO_PI) + (z + F.lit(0.5)) * F.log(t) - t + F.log(series)


def guarded_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both sides are non-null.

    Null (instead of an error or NaN) when fewer than two complete rows exist or
    either side is constant there. Built on the regression moments, which skip
    incomplete pairs and merge exactly across partitions.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    n = F.regr_count(y, x)
    denom = F.sqrt(sxx * syy)
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / denom)


def bin_by_edges(value: Column, edges: Column, n_edges: int) -> Column:
    """``1 + number of edges strictly below value``; ties share a bin, null stays null."""
    out = F.lit(1)
    for k in range(n_edges):
        out = out + F.when(edges.getItem(k) < value, 1).otherwise(0)
    return F.when(value.isNotNull(), out)


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Regularized incomplete beta ``I_x(a, b)`` (JVM static call; use on aggregated rows)."""
    return _reflect_double("org.apache.commons.math3.special.Beta", "regularizedBeta", x, a, b)


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided tail probability of Student's t with ``df`` degrees of freedom."""
    dfd = df.cast("double")
    x = dfd / (dfd + t * t)
    return F.when(t.isNotNull() & (dfd > 0), regularized_beta(x, dfd / 2.0, F.lit(0.5)))


def f_upper_p(f: Column, df1: Column, df2: Column) -> Column:
    """Upper tail probability of the F distribution."""
    d1 = df1.cast("double")
    d2 = df2.cast("double")
    x = d2 / (d2 + d1 * f)
    return F.when(f.isNotNull() & (d1 > 0) & (d2 > 0), regularized_beta(x, d2 / 2.0, d1 / 2.0))


def normal_upper_p(z: Column) -> Column:
    """Upper tail probability of the standard normal distribution."""
    return F.lit(0.5) * _reflect_double(
        "org.apache.commons.math3.special.Erf", "erfc", z / F.lit(math.sqrt(2.0))
    )


def normal_quantile(p: Column) -> Column:
    """Inverse of the standard normal distribution function."""
    return F.lit(math.sqrt(2.0)) * _reflect_double(
        "org.apache.commons.math3.special.Erf", "erfInv", F.lit(2.0) * p - F.lit(1.0)
    )


def wilson_lower_bound(up: Column, n: Column, z: float = 1.959963984540054) -> Column:
    """Wilson score lower bound of a proportion; 0 when there are no trials."""
    nd = n.cast("double")
    p = up.cast("double") / nd
    z2 = z * z
    bound = (p + F.lit(z2) / (F.lit(2.0) * nd) - F.lit(z) * F.sqrt((p * (F.lit(1.0) - p) + F.lit(z2) / (F.lit(4.0) * nd)) / nd)) / (
        F.lit(1.0) + F.lit(z2) / nd
    )
    return F.when(n > 0, bound).otherwise(F.lit(0.0))
