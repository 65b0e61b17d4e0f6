"""Rounding, totals and the Student t distribution."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, expr, lit, reflect, when

from tallyard.functions.names import ColumnOrName, column, quote

# Two-sided 95% critical value of the standard normal distribution.
Z_95 = 1.959963985

MONEY_DIGITS = 6
EXACT_SUM_TYPE = "decimal(38, 14)"


def round_half_even(value: ColumnOrName, digits: int = 0) -> Column:
    """Round half to even."""
    return bround(column(value), digits)


def money_total(col_name: str) -> Column:
    """Sum the non-null amounts in a group and round to six decimals; return 0 if there are none.

    Rounding removes floating-point error that depends on summation order. It uses ``rint``
    because ``round`` allocates a BigDecimal for every row.
    """
    scale = f"1e{MONEY_DIGITS}"
    return expr(f"rint(coalesce(sum({quote(col_name)}), 0) * {scale}) / {scale} + 0")


def exact_sum(col_name: str) -> str:
    """Return SQL for a decimal sum aggregate whose result does not depend on batching."""
    return f"coalesce(sum(CAST({quote(col_name)} AS {EXACT_SUM_TYPE})), 0)"


def row_total(col_names: list[str]) -> Column:
    """Sum the columns row-wise, treating nulls as 0."""
    return expr(" + ".join(f"coalesce({quote(name)}, 0)" for name in col_names))


def t_two_sided_p_value(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Compute P(|T| >= |t|) using the incomplete beta function in Spark's bundled Commons Math."""
    t, dof = column(t), column(dof).cast("double")
    p_value = reflect(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        dof / (dof + t * t),
        dof / 2,
        lit(0.5),
    )
    return when(t.isNotNull() & (dof > 0), p_value.cast("double"))


def t_critical_95(dof: ColumnOrName) -> Column:
    """Approximate the two-sided 95% t critical value, to within 0.01% for 5+ degrees of freedom.

    Uses the Cornish-Fisher expansion (Abramowitz and Stegun, formula 26.7.5).
    """
    z = Z_95
    terms = (
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    dof = column(dof)
    correction = lit(0.0)
    for term in reversed(terms):
        correction = (correction + term) / dof
    return when(dof > 0, correction + z)
