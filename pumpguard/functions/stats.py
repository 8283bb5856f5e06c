"""Statistics as column expressions over Spark's built-in moment aggregates.

Spark's ``skewness`` and ``kurtosis`` are the population values g1 and g2. The corrected
(sample) estimators, the D'Agostino-Pearson normality p-value and the histogram bin index
are closed forms over those and the count, so no Python runs per row or per group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(c: Column) -> Column:
    return c.cast("double")


def corrected_skewness(g1: Column, n: Column, constant: Column) -> Column:
    """g1 * sqrt(n(n-1)) / (n-2); null below 3 values, 0 for a constant sample."""
    n = _d(n)
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(constant, F.lit(0.0))
            .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)))


def corrected_kurtosis(g2: Column, n: Column, constant: Column) -> Column:
    """((n+1) g2 + 6)(n-1) / ((n-2)(n-3)); null below 4 values, 0 for a constant sample."""
    n = _d(n)
    return (F.when(n < 4, F.lit(None).cast("double"))
            .when(constant, F.lit(0.0))
            .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))))


def skew_z(g1: Column, n: Column) -> Column:
    """D'Agostino's skewness z-score from the population skewness g1."""
    n = _d(n)
    y = g1 * F.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    y = F.when(F.abs(g1) < 1e-12, F.lit(1.0)).otherwise(y)
    beta2 = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.sqrt(2 * (beta2 - 1)) - 1
    delta = 1 / F.sqrt(0.5 * F.log(w2))
    alpha = F.sqrt(2 / (w2 - 1))
    return delta * F.asinh(y / alpha)


def kurtosis_z(g2: Column, n: Column) -> Column:
    """Anscombe and Glynn's kurtosis z-score from the population excess kurtosis g2."""
    n = _d(n)
    b2 = g2 + 3
    mean = 3 * (n - 1) / (n + 1)
    var = 24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (b2 - mean) / F.sqrt(var)
    sqrt_beta1 = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + F.sqrt(1 + 4 / (sqrt_beta1 * sqrt_beta1)))
    term1 = 1 - 2 / (9 * a)
    denom = 1 + x * F.sqrt(2 / (a - 4))
    term2 = F.when(denom == 0, F.lit(None).cast("double")).otherwise(F.cbrt((1 - 2 / a) / denom))
    return (term1 - term2) / F.sqrt(2 / (9 * a))


def normality_pvalue(g1: Column, g2: Column, n: Column, constant: Column) -> Column:
    """Omnibus K^2 p-value, exp(-(z1^2 + z2^2) / 2); null below 8 values or when constant."""
    z1 = skew_z(g1, n)
    z2 = kurtosis_z(g2, n)
    p = F.exp(-(z1 * z1 + z2 * z2) / 2)
    return F.when((_d(n) < 8) | constant, F.lit(None).cast("double")).otherwise(p)


def bin_index(x: Column, lo: Column, hi: Column, bins: int = 10) -> Column:
    """Equal-width bin of ``x`` over [lo, hi]: the number of i in 1..bins-1 with x >= lo + i*w.

    The maximum falls in the last bin, and a constant sample has a single bin.
    """
    w = (hi - lo) / bins
    k = F.lit(0)
    for i in range(1, bins):
        k = k + F.when(x >= lo + i * w, 1).otherwise(0)
    return k


def bins_hit(bin_col: Column) -> Column:
    """Aggregate: how many distinct bins (0..62) occur, from a bitmask OR-ed map-side."""
    return F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bin_col)))


def safe_corr(x: Column, y: Column) -> Column:
    """Aggregate: Pearson correlation over complete pairs; null (never an error) when undefined.

    Whether a column varies is read from its extremes: merged partial sums can leave a constant
    column a tiny deviation.
    """
    both = x.isNotNull() & y.isNotNull()
    xx = F.when(both, x)
    yy = F.when(both, y)
    varies = (F.min(xx) < F.max(xx)) & (F.min(yy) < F.max(yy))
    return F.when(varies, F.try_divide(F.covar_pop(xx, yy), F.stddev_pop(xx) * F.stddev_pop(yy)))


def signed_zero_folded(x: Column) -> Column:
    """Fold -0.0 into 0.0 so that hashing sketches see one value."""
    return F.when(x == 0, F.lit(0.0)).otherwise(x)
