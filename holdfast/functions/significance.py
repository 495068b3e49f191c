"""P-values for the two-sample tests used in drift monitoring. Arguments are SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_KOLMOGOROV_TERMS = 100
# Below this scaled statistic the series converges too slowly, and the p-value is 1 to 12 decimals.
_KOLMOGOROV_LOWER_CUTOFF = 0.2
# Ships with every Spark distribution.
_GAMMA_CLASS = "org.apache.commons.math3.special.Gamma"


def ks_pvalue(statistic: str, first_size: str, second_size: str) -> Column:
    """Return the upper tail of the asymptotic Kolmogorov distribution (Smirnov 1948)."""
    n = f"double({first_size})"
    m = f"double({second_size})"
    scaled = f"({statistic}) * sqrt(try_divide({n} * {m}, {n} + {m}))"
    series = f"""
        aggregate(sequence(1, {_KOLMOGOROV_TERMS}), 0D,
                  (total, k) -> total + pow(-1, k - 1) * exp(-2 * pow(k * {scaled}, 2)))"""
    return expr(
        f"""CASE WHEN {scaled} < {_KOLMOGOROV_LOWER_CUTOFF} THEN 1
                 WHEN {scaled} IS NOT NULL THEN least(1, greatest(0, 2 * {series})) END"""
    )


def chi_squared_pvalue(statistic: str, degrees_of_freedom: str) -> Column:
    """Return the upper tail of the chi-squared distribution, or 1 for zero degrees of freedom."""
    shape = f"({degrees_of_freedom}) / 2D"
    x = f"({statistic}) / 2D"
    pvalue = f"double(reflect('{_GAMMA_CLASS}', 'regularizedGammaQ', {shape}, {x}))"
    return expr(
        f"CASE WHEN {x} IS NULL THEN null WHEN {shape} > 0 THEN {pvalue} ELSE 1 END"
    )
