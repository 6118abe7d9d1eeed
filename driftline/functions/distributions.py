"""Shock distributions, each defined by its quantile function (inverse CDF)."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, log, when

Quantile = Callable[[Column], Column]
"""A Column expression or vectorized UDF that maps probabilities in (0, 1) to shocks."""

# Numerator and denominator coefficients, highest degree first, of the three rational approximations to the
# normal quantile in M. J. Wichura, "Algorithm AS 241", Applied Statistics 37(3), 1988.
_CENTRAL_COEFFS = (
    (
        2.5090809287301226727e3,
        3.3430575583588128105e4,
        6.7265770927008700853e4,
        4.5921953931549871457e4,
        1.3731693765509461125e4,
        1.9715909503065514427e3,
        1.3314166789178437745e2,
        3.3871328727963666080e0,
    ),
    (
        5.2264952788528545610e3,
        2.8729085735721942674e4,
        3.9307895800092710610e4,
        2.1213794301586595867e4,
        5.3941960214247511077e3,
        6.8718700749205790830e2,
        4.2313330701600911252e1,
        1.0,
    ),
)
_NEAR_TAIL_COEFFS = (
    (
        7.7454501427834140764e-4,
        2.2723844989269184583e-2,
        2.4178072517745061177e-1,
        1.2704582524523683826e0,
        3.6478483247632046050e0,
        5.7694972214606914055e0,
        4.6303378461565452959e0,
        1.4234371107496835773e0,
    ),
    (
        1.0507500716444168432e-9,
        5.4759380849953449460e-4,
        1.5198666563616457197e-2,
        1.4810397642748007459e-1,
        6.8976733498510000455e-1,
        1.6763848301838038494e0,
        2.0531916266377588219e0,
        1.0,
    ),
)
_FAR_TAIL_COEFFS = (
    (
        2.0103343992922881327e-7,
        2.7115555687434875782e-5,
        1.2426609473880784386e-3,
        2.6532189526576123093e-2,
        2.9656057182850489123e-1,
        1.7848265399172913358e0,
        5.4637849111641143699e0,
        6.6579046435011037772e0,
    ),
    (
        2.0442631033899397856e-15,
        1.4215117583164458887e-7,
        1.8463183175100546818e-5,
        7.8686913114561325910e-4,
        1.4875361290850614853e-2,
        1.3692988092273580531e-1,
        5.9983220655588793769e-1,
        1.0,
    ),
)


def logistic_quantile(u: Column) -> Column:
    """Quantile function of the standard logistic distribution."""
    return log(u / (1 - u))


def laplace_quantile(u: Column) -> Column:
    """Quantile function of the standard Laplace distribution."""
    return when(u < 0.5, log(2 * u)).otherwise(-log(2 * (1 - u)))


def probability_or_null(col_name: str = "u") -> Column:
    """Return the column value if it is strictly between 0 and 1, otherwise null."""
    u = col(col_name)
    return when((u > 0) & (u < 1), u)


def with_shock(draws_df: DataFrame, quantile: Quantile | None = None) -> DataFrame:
    """Add a `shock` column by applying `quantile` (standard normal by default) to column `u`.

    The shock is null unless `u` is strictly between 0 and 1.
    """
    if quantile is None:
        return _with_normal_shock(draws_df)
    u = probability_or_null()
    return draws_df.withColumn("shock", when(u.isNotNull(), quantile(u)))


def _with_normal_shock(draws_df: DataFrame) -> DataFrame:
    # Compute the polynomial inputs as temporary columns. Inlining them makes the codegen method too
    # large for the JVM to compile, and path generation runs four times slower.
    temp_columns = {
        "_offset": expr("coalesce(u - 0.5D, 0D)"),
        "_centre": expr("coalesce(0.180625D - (u - 0.5D) * (u - 0.5D), 0D)"),
        "_depth": expr(
            "coalesce(IF(abs(u - 0.5D) > 0.425D, sqrt(-ln(least(u, 1 - u))), NULL), 0D)"
        ),
    }
    shock_sql = f"""
        CASE WHEN u IS NULL OR u <= 0 OR u >= 1 THEN NULL
             WHEN _depth = 0 THEN _offset * {_rational_function_sql(_CENTRAL_COEFFS, "_centre")}
             WHEN _depth <= 5 THEN sign(_offset) * {_rational_function_sql(_NEAR_TAIL_COEFFS, "(_depth - 1.6D)")}
             ELSE sign(_offset) * {_rational_function_sql(_FAR_TAIL_COEFFS, "(_depth - 5)")}
        END"""
    return (
        draws_df.withColumns(temp_columns)
        .withColumn("shock", expr(shock_sql))
        .drop(*temp_columns)
    )


def _rational_function_sql(polynomials: Sequence[Sequence[float]], x: str) -> str:
    """Build the SQL expression for the ratio of two polynomials in `x`, both in Horner form."""
    return " / ".join(
        reduce(
            lambda acc, term: f"({acc} * {x} + {term})",
            (f"{c!r}D" for c in coefficients),
        )
        for coefficients in polynomials
    )
