"""Safe arithmetic helpers and statistics for comparing two proportions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_P_VALUE = 1e-12


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregations skip them."""
    return F.when(is_finite(value), value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def cohens_h(p1: Column, p2: Column) -> Column:
    """Return Cohen's h, the absolute difference between two arcsine-transformed proportions."""
    return F.abs(2 * F.asin(F.sqrt(p1)) - 2 * F.asin(F.sqrt(p2)))


def yates_chi_square(*cells: Column) -> Column:
    """Return the Yates-corrected chi-square of a 2x2 table in row-major order, or 0 if a marginal total is zero."""
    a, b, c, d = (cell.cast("double") for cell in cells)
    total = a + b + c + d
    corrected_diff = F.greatest(F.abs(a * d - b * c) - total / 2, F.lit(0.0))
    return ratio_or_zero(
        total * corrected_diff * corrected_diff, (a + b) * (c + d) * (a + c) * (b + d)
    )


def chi_square_p_value(statistic: Column) -> Column:
    """Return the upper-tail p-value for one degree of freedom, using the Commons Math erfc bundled with Spark."""
    erfc = F.reflect(
        F.lit("org.apache.commons.math3.special.Erf"),
        F.lit("erfc"),
        F.sqrt(statistic / 2),
    )
    return F.when(erfc.cast("double") >= MIN_P_VALUE, erfc.cast("double")).otherwise(
        0.0
    )
