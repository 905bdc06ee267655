"""Distribution functions that Spark lacks, used for hypothesis tests on regression models."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Numerator and denominator coefficients of Wichura's (1988, AS 241) rational approximations of the normal quantile,
# lowest power first, for the central, tail and far-tail regions.
_CENTRAL_COEFFICIENTS = (
    (
        3.3871328727963666,
        133.14166789178438,
        1971.5909503065514,
        13731.693765509461,
        45921.953931549871,
        67265.770927008701,
        33430.575583588128,
        2509.0809287301227,
    ),
    (
        1.0,
        42.313330701600911,
        687.18700749205791,
        5394.1960214247511,
        21213.794301586596,
        39307.895800092711,
        28729.085735721943,
        5226.4952788528546,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        1.4234371107496836,
        4.6303378461565453,
        5.7694972214606914,
        3.6478483247632046,
        1.2704582524523684,
        0.24178072517745061,
        0.022723844989269185,
        0.00077454501427834141,
    ),
    (
        1.0,
        2.0531916266377588,
        1.6763848301838038,
        0.68976733498510000,
        0.14810397642748007,
        0.015198666563616457,
        0.00054759380849953449,
        1.0507500716444168e-9,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        6.6579046435011038,
        5.4637849111641144,
        1.7848265399172913,
        0.29656057182850489,
        0.026532189526576123,
        0.0012426609473880784,
        2.7115555687434876e-5,
        2.0103343992922881e-7,
    ),
    (
        1.0,
        0.59983220655588794,
        0.13692988092273581,
        0.014875361290850615,
        0.00078686913114561326,
        1.8463183175100547e-5,
        1.4215117583164459e-7,
        2.0442631033899398e-15,
    ),
)

# Above this many denominator degrees of freedom, F is a scaled chi-squared to within floating-point error.
_F_LIMIT_DF = 10**8


def with_normal_quantile(
    df: DataFrame, probability_expr: str, output_col: str
) -> DataFrame:
    """Add the standard normal quantile of a SQL expression strictly between 0 and 1, accurate to about 15 digits."""
    quantile_expr = f"""
        CASE WHEN abs(_q) <= 0.425D THEN _q * {_rational_function_sql(_CENTRAL_COEFFICIENTS, "(0.180625D - _q * _q)")}
             WHEN _depth <= 5 THEN sign(_q) * {_rational_function_sql(_TAIL_COEFFICIENTS, "(_depth - 1.6D)")}
             ELSE sign(_q) * {_rational_function_sql(_FAR_TAIL_COEFFICIENTS, "(_depth - 5)")} END"""
    return (
        df.withColumn("_p", F.expr(probability_expr))
        .selectExpr("*", "_p - 0.5D AS _q", "sqrt(-ln(least(_p, 1 - _p))) AS _depth")
        .select(*df.columns, F.expr(quantile_expr).alias(output_col))
    )


def normal_tail(z: float) -> float:
    """Return the probability that a standard normal variable exceeds ``z``."""
    return math.erfc(z / math.sqrt(2)) / 2


def chi_squared_tail(x: float, df: int) -> float:
    """Return the chi-squared upper-tail probability, a finite sum of Poisson-like terms for integer ``df``."""
    if x <= 0:
        return 1.0
    shapes = (df / 2 - k for k in range(1, df // 2 + 1))
    tail = math.fsum(
        math.exp(shape * math.log(x / 2) - x / 2 - math.lgamma(shape + 1))
        for shape in shapes
    )
    return min(tail + df % 2 * 2 * normal_tail(math.sqrt(x)), 1.0)


def f_tail(f: float, df1: int, df2: int) -> float:
    """Return the upper-tail probability of the F distribution."""
    if f <= 0 or math.isinf(f):
        return float(f <= 0)
    if df2 > _F_LIMIT_DF:
        return chi_squared_tail(f * df1, df1)
    a, b, odds = df2 / 2, df1 / 2, df2 / (df1 * f)
    return (
        _incomplete_beta(a, b, odds)
        if odds < (a + 1) / (b + 1)
        else 1 - _incomplete_beta(b, a, 1 / odds)
    )


def _incomplete_beta(a: float, b: float, odds: float) -> float:
    """Compute ``I_x(a, b)`` at ``x = odds / (1 + odds)``, evaluating its continued fraction (DLMF 8.17.22) backward."""
    x = odds / (1 + odds)
    fraction = 1.0
    for m in range(100 + 4 * math.isqrt(int(a + b)), -1, -1):
        even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        fraction = 1 + odd_term / (1 + even_term / fraction)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(-a * math.log1p(1 / odds) - b * math.log1p(odds) - log_beta) / (
        a * fraction
    )


def _rational_function_sql(coefficients: Sequence[Sequence[float]], x: str) -> str:
    def horner(terms: Sequence[float]) -> str:
        return (
            f"({terms[0]!r}D + {x} * {horner(terms[1:])})"
            if len(terms) > 1
            else f"{terms[0]!r}D"
        )

    return " / ".join(map(horner, coefficients))
