"""Statistical column functions used by the missingness tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of the rational approximation of erf in Abramowitz & Stegun, formula 7.1.26
# (absolute error at most 1.5e-7): p, then a1..a5.
AS_7_1_26_P = 0.3275911
AS_7_1_26_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)

# Critical value of the chi-square distribution with one degree of freedom at alpha = 0.05.
CHI2_CRITICAL_1DF_05 = 3.841458820694124


def erfc(x: Column) -> Column:
    """Complementary error function for ``x >= 0`` (A&S 7.1.26, absolute error <= 1.5e-7)."""
    t = 1.0 / (1.0 + AS_7_1_26_P * x)
    poly = F.lit(0.0)
    for a in reversed(AS_7_1_26_A):
        poly = (poly + a) * t
    return poly * F.exp(-(x * x))


def cohens_h(p1: Column, p0: Column) -> Column:
    """Effect size between two proportions: ``|2 asin(sqrt(p1)) - 2 asin(sqrt(p0))|``."""
    return F.abs(2 * F.asin(F.sqrt(p1)) - 2 * F.asin(F.sqrt(p0)))


def yates_chi_square(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Yates-corrected chi-square of the 2x2 table ``[[a, b], [c, d]]``; 0 when a margin is 0.

    Counts are taken as doubles so large tables do not overflow.
    """
    a, b, c, d = (x.cast("double") for x in (a, b, c, d))
    n = a + b + c + d
    margins = (a + b) * (c + d) * (a + c) * (b + d)
    core = F.greatest(F.abs(a * d - b * c) - n / 2.0, F.lit(0.0))
    return F.when(margins > 0, n * core * core / margins).otherwise(F.lit(0.0))


def chi_square_p(chi2: Column) -> Column:
    """Upper-tail p-value with one degree of freedom: ``erfc(sqrt(chi2 / 2))``; 1 when chi2 is 0."""
    return F.when(chi2 <= 0, F.lit(1.0)).otherwise(erfc(F.sqrt(chi2 / 2.0)))
