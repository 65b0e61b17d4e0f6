"""Correlation tests, computed from sums of squares to avoid errors on constant columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyard.functions.names import columns, named_sql_exprs, quote
from tallyard.functions.numbers import Z_95, t_two_sided_p_value

# P-values below this are reported as 0, and correlations this close to +/-1 are treated as perfect.
NEGLIGIBLE = 1e-12


def correlation_test(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson's ``r``, its t-test and 95% CI over each group's complete pairs."""
    sums_df = _compute_centred_sums(df, x, y, by).withColumn("df", expr("n - 2"))
    return _add_significance_test(sums_df)


def repeated_measures_correlation(
    df: DataFrame, subject_col: str, x: str, y: str
) -> DataFrame:
    """Compute and test the within-subject correlation, after subtracting each subject's means.

    See Bakdash and Marusich 2017, "Repeated Measures Correlation".
    """
    pooled_df = _compute_centred_sums(df, x, y, [subject_col]).agg(
        *named_sql_exprs(
            n="coalesce(sum(n), 0)",
            subjects="count_if(n > 0)",
            _xx="sum(_xx)",
            _yy="sum(_yy)",
            _xy="sum(_xy)",
        )
    )
    return _add_significance_test(pooled_df.withColumn("df", expr("n - subjects - 1")))


def _compute_centred_sums(
    df: DataFrame, x: str, y: str, by: Sequence[str]
) -> DataFrame:
    """Compute centred sums of squares (exactly 0 for a constant column) and cross-products."""
    pairs_df = df.select(
        *columns(by),
        *named_sql_exprs(
            _x=f"if({quote(y)} IS NULL, NULL, double({quote(x)}))",
            _y=f"if({quote(x)} IS NULL, NULL, double({quote(y)}))",
        ),
    )
    return pairs_df.groupBy(*columns(by)).agg(
        *named_sql_exprs(
            n="count(_x)",
            _xx="if(min(_x) < max(_x), regr_sxx(_y, _x), 0)",
            _yy="if(min(_y) < max(_y), regr_syy(_y, _x), 0)",
            _xy="regr_sxy(_y, _x)",
        )
    )


def _add_significance_test(sums_df: DataFrame) -> DataFrame:
    """Replace the sums with r, its t-statistic, p-value and Fisher confidence interval."""
    r_sql = "greatest(-1, least(1, _xy / (sqrt(_xx) * sqrt(_yy))))"
    correlation_df = sums_df.selectExpr(
        "*", f"if(df >= 1 AND _xx > 0 AND _yy > 0, {r_sql}, NULL) AS r"
    )
    t_stat_df = correlation_df.selectExpr(
        "*",
        f"if(1 - abs(r) > {NEGLIGIBLE}, r * sqrt(df / (1 - r * r)), NULL) AS t_value",
    )
    ci_template = f"if(t_value IS NOT NULL AND df >= 2, tanh(atanh(r) {{}} {Z_95} / sqrt(df - 1)), NULL)"
    return (
        t_stat_df.withColumn("_p", t_two_sided_p_value("t_value", "df"))
        .select(
            "*",
            *named_sql_exprs(
                p_value=f"if(_p < {NEGLIGIBLE}, 0, _p)",
                ci_low=ci_template.format("-"),
                ci_high=ci_template.format("+"),
            ),
        )
        .drop("_xx", "_yy", "_xy", "_p")
    )
