"""Normal quantiles and tail probabilities of test statistics."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, least, log, signum, sqrt, when

from tallyweir.functions.columns import ColumnOrName

# Numerator and denominator coefficients, in ascending order of degree, of the three rational approximations in
# Wichura (1988), "Algorithm AS 241: The percentage points of the normal distribution".
_CENTRAL_COEFFS = (
    (
        3.387132872796366608,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.1870074920579083,
        5394.1960214247511077,
        21213.794301586595867,
        39307.89580009271061,
        28729.085735721942674,
        5226.495278852854561,
    ),
)
_TAIL_COEFFS = (
    (
        1.42343711074968357734,
        4.6303378461565452959,
        5.7694972214606914055,
        3.64784832476320460504,
        1.27045825245236838258,
        0.24178072517745061177,
        0.0227238449892691845833,
        7.7454501427834140764e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.6763848301838038494,
        0.68976733498510000455,
        0.14810397642748007459,
        0.0151986665636164571966,
        5.475938084995344946e-4,
        1.05075007164441684324e-9,
    ),
)
_FAR_TAIL_COEFFS = (
    (
        6.6579046435011037772,
        5.4637849111641143699,
        1.7848265399172913358,
        0.29656057182850489123,
        0.026532189526576123093,
        0.0012426609473880784386,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        0.59983220655588793769,
        0.13692988092273580531,
        0.0148753612908506148525,
        7.868691311456132591e-4,
        1.8463183175100546818e-5,
        1.4215117583164458887e-7,
        2.04426310338993978564e-15,
    ),
)

# Above this many degrees of freedom, Wallace's (1959) normal approximation is more accurate than subtracting log-gammas.
_NORMAL_APPROX_DOF = 1_000_000
_MIN_P_VALUE = 1e-100
_TOLERANCE = 1e-15
_TINY = 1e-300
_MAX_TERMS = 10_000_000


def with_normal_quantile(df: DataFrame, probability: str, result: str) -> DataFrame:
    """Add the standard normal quantile (inverse CDF) of a probability in (0, 1), accurate to about 16 digits.

    The polynomial argument is stored in a temporary column because, if inlined, it would be recomputed at every use.
    """
    offset = col(probability) - 0.5
    tail_depth = col("_depth")
    is_central = F.abs(offset) <= 0.425
    is_near_tail = tail_depth <= 5
    argument = (
        when(is_central, 0.180625 - offset * offset)
        .when(is_near_tail, tail_depth - 1.6)
        .otherwise(tail_depth - 5)
    )
    tail_quantile = when(
        is_near_tail, _rational_function("_argument", *_TAIL_COEFFS)
    ).otherwise(_rational_function("_argument", *_FAR_TAIL_COEFFS))
    quantile = when(
        is_central, offset * _rational_function("_argument", *_CENTRAL_COEFFS)
    ).otherwise(signum(offset) * tail_quantile)
    return (
        df.withColumn("_depth", sqrt(-log(least(probability, 1 - col(probability)))))
        .withColumn("_argument", argument)
        .withColumn(result, quantile)
        .drop("_depth", "_argument")
    )


def _rational_function(
    argument_col: str, numerator: Sequence[float], denominator: Sequence[float]
) -> Column:
    def build_polynomial(coefficients: Sequence[float]) -> Column:
        terms = [f"{coefficient!r}D" for coefficient in reversed(coefficients)]
        return expr(
            reduce(lambda acc, term: f"({acc}) * {argument_col} + {term}", terms)
        )

    return build_polynomial(numerator) / build_polynomial(denominator)


def p_value(
    tail_func: Callable[[float, int], float], statistic: ColumnOrName, dof: ColumnOrName
) -> Column:
    """Compute a p-value per aggregated row, rounding negligible values to 0. Uses a UDF, as Spark has no built-in."""

    def compute_p_values(statistics: pa.Array, dofs: pa.Array) -> pa.Array:
        pairs = zip(statistics.to_pylist(), dofs.to_pylist())
        return pa.array(
            [None if None in pair else tail_func(*pair) for pair in pairs], pa.float64()
        )

    probability = arrow_udf(compute_p_values, "double")(statistic, dof)
    return when(probability < _MIN_P_VALUE, 0.0).otherwise(probability)


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return P(X >= statistic) for a chi-square variable, using the regularised upper incomplete gamma function."""
    if dof <= 0 or statistic <= 0:
        return 1.0
    a, x = dof / 2, statistic / 2
    scale = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x >= a + 1:
        return scale / _continued_fraction(
            x + 1 - a, lambda i: (i * (a - i), x + 1 - a + 2 * i)
        )
    term = series = 1 / a
    while term > series * _TOLERANCE:
        a += 1
        term *= x / a
        series += term
    return 1 - scale * series


def student_t_two_sided(t: float, dof: int) -> float:
    """Return P(|T| >= |t|) for Student's t, using the regularised incomplete beta function."""
    if dof > _NORMAL_APPROX_DOF:
        return math.erfc(math.sqrt((dof - 0.5) * math.log1p(t * t / dof) / 2))
    x = dof / (dof + t * t)
    one_minus_x = t * t / (dof + t * t)
    a, b = dof / 2, 0.5
    if x < (a + 1) / (a + b + 2):
        return _incomplete_beta(a, b, x, one_minus_x)
    return 1 - _incomplete_beta(b, a, one_minus_x, x)


def _incomplete_beta(a: float, b: float, x: float, one_minus_x: float) -> float:
    """Compute ``I_x(a, b)``. ``one_minus_x`` is passed separately to avoid catastrophic cancellation."""
    if x == 0:
        return 0.0

    def get_term(i: int) -> tuple[float, float]:
        m = i // 2
        factor = -(a + m) * (a + b + m) if i % 2 else m * (b - m)
        return factor * x / ((a + i - 1) * (a + i)), 1.0

    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log(one_minus_x) - log_beta) / (
        a * _continued_fraction(1.0, get_term)
    )


def _continued_fraction(
    b0: float, get_term: Callable[[int], tuple[float, float]]
) -> float:
    """Evaluate ``b0 + a1 / (b1 + a2 / (b2 + ...))`` by Lentz's method; ``get_term(i)`` returns ``(ai, bi)``."""
    value, c, d = b0, b0, 0.0
    for i in range(1, _MAX_TERMS):
        numerator, denominator = get_term(i)
        d = 1 / (denominator + numerator * d or _TINY)
        c = denominator + numerator / c or _TINY
        value *= c * d
        if abs(c * d - 1) < _TOLERANCE:
            return value
    raise ArithmeticError("The continued fraction did not converge.")
