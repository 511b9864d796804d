"""Tail probabilities evaluated on aggregated statistics (driver or Pandas UDF side).

Only a handful of numbers reach these functions, after Spark has reduced the
rows to sufficient statistics.
"""

from __future__ import annotations

import math

import numpy as np


def normal_sf(z: float) -> float:
    """Upper tail of the standard normal."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def chi2_sf_1(x: float) -> float:
    """Upper tail of χ² with one degree of freedom."""
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return float("nan")
    return math.erfc(math.sqrt(max(x, 0.0) / 2.0))


def _betacf(a: float, b: float, x: float) -> float:
    # Continued fraction for the incomplete beta (modified Lentz).
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc_reg(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail of the F(d1, d2) distribution."""
    if f is None or math.isnan(f):
        return float("nan")
    if f <= 0:
        return 1.0
    return betainc_reg(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def truncated_beta_summary(a: float, b: float, upper: float, grid: int = 20001):
    """Mean and a density grid of Beta(a, b) restricted to [0, upper]."""
    xs = np.linspace(0.0, upper, grid)
    with np.errstate(divide="ignore"):
        logp = (a - 1) * np.log(np.clip(xs, 1e-300, None)) + (b - 1) * np.log(np.clip(1 - xs, 1e-300, None))
    logp[~np.isfinite(logp)] = -np.inf
    w = np.exp(logp - logp.max())
    w /= w.sum()
    return xs, w


def beta_mean_truncated(a: float, b: float, upper: float) -> float:
    """Exact mean of Beta(a, b) restricted to [0, upper].

    Uses B(a + 1, b)/B(a, b) = a/(a + b), so only ratios of regularised
    incomplete betas remain and nothing underflows for large counts.
    """
    den = betainc_reg(a, b, upper)
    if den <= 0:
        return upper
    return a / (a + b) * betainc_reg(a + 1, b, upper) / den
