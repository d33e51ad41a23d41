"""p-values of the drift tests, for one row per (batch, feature).

Pure Python and NumPy (SciPy is not assumed).  The statistics themselves are
computed exactly in Spark; these functions only turn them into p-values.
"""

from __future__ import annotations

import functools
import math

import numpy as np

EXACT_KS_LIMIT = 10_000


def ks_exact_pvalue(h: int, n: int, m: int) -> float:
    """P(D >= d) for the two-sample KS statistic d = h / (n m), values untied.

    Counts lattice paths from (0, 0) to (n, m) that keep |i m - j n| < h.  In
    every column j the allowed i form one interval [lo, hi], and a column is
    the running sum of the previous column over that interval, so each column
    costs only its band.  Columns are rescaled to avoid overflow and the count
    is divided by C(n + m, n) in logarithms.
    """
    if h <= 0:
        return 1.0
    if n < m:
        n, m = m, n

    def band(j: int) -> tuple[int, int]:
        lo = max(0, (j * n - h) // m + 1)
        hi = min(n, -((-(j * n + h)) // m) - 1)
        return lo, hi

    lo, hi = band(0)
    if lo > 0:
        return 1.0
    col = np.zeros(n + 1)
    col[lo:hi + 1] = 1.0
    log_scale = 0.0
    for j in range(1, m + 1):
        lo, hi = band(j)
        if lo > hi:
            return 1.0
        new = np.zeros(n + 1)
        new[lo:hi + 1] = np.cumsum(col[lo:hi + 1])
        top = new[lo:hi + 1].max()
        if top <= 0.0:
            return 1.0
        col = new / top
        log_scale += math.log(top)
    if col[n] <= 0.0:
        return 1.0
    log_total = math.lgamma(n + m + 1) - math.lgamma(n + 1) - math.lgamma(m + 1)
    inside_prob = math.exp(min(0.0, math.log(col[n]) + log_scale - log_total))
    return float(min(1.0, max(0.0, 1.0 - inside_prob)))


def kolmogorov_sf(x: float) -> float:
    """Survival function of the limiting Kolmogorov distribution."""
    if x <= 0.0:
        return 1.0
    if x < 0.2:
        return 1.0
    total = 0.0
    for k in range(1, 101):
        term = 2.0 * (-1) ** (k - 1) * math.exp(-2.0 * k * k * x * x)
        total += term
        if abs(term) < 1e-16:
            break
    return float(min(1.0, max(0.0, total)))


@functools.lru_cache(maxsize=65_536)
def ks_pvalue(h: int, n: int, m: int) -> float:
    """Exact for samples of at most 10,000 values each, else asymptotic.

    A pure function of three integers, and batches of one size against one
    baseline repeat them often, so each Python worker remembers recent ones."""
    if n <= EXACT_KS_LIMIT and m <= EXACT_KS_LIMIT:
        return ks_exact_pvalue(h, n, m)
    d = h / (n * m)
    return kolmogorov_sf(math.sqrt(n * m / (n + m)) * d)


def chi2_sf(stat: float, df: int) -> float:
    """Upper tail of the chi-square distribution with a whole number of degrees of freedom.

    Each two degrees add one term x^a e^-x / Gamma(a + 1) with x = stat / 2, to erfc(sqrt(x))
    if their number is odd and to nothing if it is even.  Terms are summed from logs.
    """
    if df <= 0 or stat <= 0.0:
        return 1.0
    x, odd = stat / 2.0, df % 2
    terms = [math.erfc(math.sqrt(x))] if odd else []
    terms += [math.exp(a * math.log(x) - x - math.lgamma(a + 1.0)) for a in (k + odd / 2.0 for k in range(df // 2))]
    return min(1.0, math.fsum(terms))


def normal_two_sided(z: float) -> float:
    """2 (1 - Phi(|z|))."""
    return float(math.erfc(abs(z) / math.sqrt(2.0)))
