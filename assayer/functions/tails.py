"""Tail probabilities of test statistics as column expressions; Spark SQL has no distribution functions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    cbrt,
    ceil,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    when,
)

# Normal tail approximation coefficients from Abramowitz and Stegun (1964), formula 26.2.17; accurate to 7.5e-8.
_NORMAL_SCALE = 0.2316419
_NORMAL_POLYNOMIAL = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)

# At or above this many degrees of freedom, the cube-root approximation of the chi-square tail is accurate to 2e-7.
_MAX_SERIES_TERMS = 50_000


def normal_tail(z: Column) -> Column:
    """Return P(Z > z) for a standard normal Z."""
    t = 1 / (1 + _NORMAL_SCALE * F.abs(z))
    polynomial = lit(0.0)
    for coefficient in reversed(_NORMAL_POLYNOMIAL):
        polynomial = (polynomial + coefficient) * t
    tail_prob = exp(-z * z / 2) / math.sqrt(2 * math.pi) * polynomial
    return when(z == 0, 0.5).when(z > 0, tail_prob).otherwise(1 - tail_prob)


def kolmogorov_tail(distance: Column, n: Column, m: Column) -> Column:
    """Return the two-sample Kolmogorov-Smirnov p-value, with the small-sample correction of Stephens (1970)."""
    sqrt_effective_n = sqrt(n.cast("double") * m / (n + m))
    x = (sqrt_effective_n + 0.12 + 0.11 / sqrt_effective_n) * distance
    # Terms beyond k = 5 / x are below 1e-21 and no longer change the sum.
    term_indices = sequence(lit(1), ceil(5 / greatest(x, lit(0.2))).cast("int") + 1)
    series = aggregate(
        term_indices,
        lit(0.0),
        lambda acc, k: acc + (k % 2 * 4 - 2) * exp(-2 * F.pow(k * x, 2)),
    )
    return when(x < 0.2, 1.0).otherwise(greatest(lit(0.0), least(lit(1.0), series)))


def chi_square_tail(statistic: Column, freedom: Column) -> Column:
    """Return P(X > statistic) for a chi-square X, or 1 if there are no degrees of freedom.

    Sums the finite series of Abramowitz and Stegun (26.4.4 and 26.4.5), computing terms in log space to avoid
    underflow for large statistics. Falls back to Wilson and Hilferty (1931) for very large degrees of freedom.
    """
    half_statistic = statistic / 2
    is_odd = freedom % 2 == 1
    first_log_term = (
        when(is_odd, log(half_statistic) / 2 - math.lgamma(1.5)).otherwise(0.0)
        - half_statistic
    )
    series = aggregate(
        array_repeat(lit(0), floor(freedom / 2).cast("int")),
        struct(
            lit(0.0).alias("sum"),
            first_log_term.alias("term"),
            (1 + freedom % 2 / 2).alias("order"),
        ),
        lambda state, _: struct(
            (state["sum"] + exp(state["term"])).alias("sum"),
            (state["term"] + log(half_statistic / state["order"])).alias("term"),
            (state["order"] + 1).alias("order"),
        ),
        lambda state: state["sum"],
    )
    exact = series + when(is_odd, 2 * normal_tail(sqrt(statistic))).otherwise(0.0)
    variance = 2 / (9 * freedom)
    approximate = normal_tail(
        (cbrt(statistic / freedom) - 1 + variance) / sqrt(variance)
    )
    return (
        when((freedom <= 0) | (statistic <= 0), 1.0)
        .when(freedom < _MAX_SERIES_TERMS, least(lit(1.0), exact))
        .otherwise(approximate)
    )
