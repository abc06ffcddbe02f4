"""Tail probabilities of the drift tests, as vectorised pandas UDFs.

Spark SQL has no error function or incomplete gamma function, so the p-values are computed
in Python. They are applied to one row per compared column (or per column and group), never
per data row, so the Python step stays tiny whatever the table size.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


EXACT_STEPS = 4_000_000


def kolmogorov_tail(lam: float) -> float:
    """Q(l) = 2 * sum_{k>=1} (-1)^(k-1) exp(-2 k^2 l^2), capped to [0, 1].

    The series converges slowly near 0, where Q is 1 to double precision; it is taken as 1
    for l below 0.18 (1 - Q(0.18) < 1e-12).
    """
    if lam is None or math.isnan(lam):
        return float("nan")
    if lam < 0.18:
        return 1.0
    total, k = 0.0, 1
    while True:
        term = math.exp(-2.0 * k * k * lam * lam)
        total += term if k % 2 == 1 else -term
        if term < 1e-17 or k > 1000:
            break
        k += 1
    return min(1.0, max(0.0, 2.0 * total))


def _gamma_series(a: float, x: float) -> float:
    """Regularised lower incomplete gamma P(a, x) by its power series (x < a + 1)."""
    term = total = 1.0 / a
    ap = a
    for _ in range(10000):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * 1e-16:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_fraction(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) by Lentz's continued fraction (x >= a + 1)."""
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi_square_tail(statistic: float, degrees: float) -> float:
    """P(X >= statistic) for a chi-square variable with ``degrees`` degrees of freedom."""
    if statistic is None or degrees is None or math.isnan(statistic) or math.isnan(degrees):
        return float("nan")
    if degrees <= 0:
        return 1.0
    if statistic <= 0:
        return 1.0
    a, x = degrees / 2.0, statistic / 2.0
    if x < a + 1.0:
        return max(0.0, 1.0 - _gamma_series(a, x))
    return min(1.0, _gamma_fraction(a, x))


def normal_two_sided(z: float) -> float:
    """Two-sided normal tail erfc(|z| / sqrt 2)."""
    if z is None or math.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


def tail_probability(method: str, x: float, degrees: float | None = None) -> float | None:
    """p-value of a test statistic: 'ks' takes the scaled gap l, 'z' the z score and
    'chisquare' the statistic with its degrees of freedom."""
    if method is None or x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    if method == "ks":
        return kolmogorov_tail(x)
    if method == "z":
        return normal_two_sided(x)
    if method == "chisquare":
        return chi_square_tail(x, degrees)
    return None


def exact_ks_tail(n: int, m: int, gap: int) -> float:
    """Probability of a gap of at least ``gap / (n * m)`` between two samples of sizes n and m.

    Each way to mix the ranks of both samples is a path through a grid of n by m steps. Counts in
    whole numbers are exact; they are the paths that always stay within the gap. Samples with more
    than EXACT_STEPS pairs of ranks take the asymptotic tail, which they no longer differ from.
    """
    if n * m > EXACT_STEPS:
        return kolmogorov_tail(gap / math.sqrt(n * m * (n + m)))
    inside = [int(j * n < gap) for j in range(m + 1)]
    for j in range(1, m + 1):
        inside[j] &= inside[j - 1]
    for i in range(1, n + 1):
        inside[0] = inside[0] if i * m < gap else 0
        for j in range(1, m + 1):
            inside[j] = inside[j] + inside[j - 1] if abs(i * m - j * n) < gap else 0
    total = math.comb(n + m, n)
    return (total - inside[m]) / total


@pandas_udf(DoubleType())
def exact_ks_p(n: pd.Series, m: pd.Series, gap: pd.Series) -> pd.Series:
    """``exact_ks_tail`` for each row, null where the gap is null."""
    return pd.Series([None if pd.isna(g) else exact_ks_tail(int(a), int(b), int(g)) for a, b, g in zip(n, m, gap)],
                     dtype="float64")


@pandas_udf(DoubleType())
def p_value(method: pd.Series, x: pd.Series, degrees: pd.Series) -> pd.Series:
    out = [tail_probability(mth, None if pd.isna(v) else float(v), None if pd.isna(d) else float(d))
           for mth, v, d in zip(method, x, degrees)]
    return pd.Series(out, dtype="float64")
