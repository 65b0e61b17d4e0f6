"""Numeric feature engineering: shares of totals, z-scores and principal components."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tallyard.functions.names import columns, named_sql_exprs, quote
from tallyard.functions.numbers import row_total
from tallyard.operators.aggregates import aggregate_columns
from tallyard.operators.windows import with_group_stats

# A standard deviation below this is treated as floating-point noise in a constant column.
MIN_DEVIATION = 1e-12


def compute_shares(
    df: DataFrame, key: str, names: Sequence[str], min_total: float
) -> DataFrame:
    """Compute each column's share of the total per key, dropping totals below ``min_total``."""
    if min_total <= 0:
        raise ValueError("Shares need a positive total.")
    totals_df = aggregate_columns(df, names, "sum", [key]).withColumn(
        "_total", row_total(names)
    )
    share_exprs = [f"{quote(name)} / _total AS {quote(name)}" for name in names]
    return totals_df.where(f"_total >= double({min_total})").selectExpr(
        quote(key), *share_exprs
    )


def standardize(
    df: DataFrame,
    score_cols: dict[str, str],
    by: Sequence[str] = (),
    constant: float | None = 0.0,
) -> DataFrame:
    """Add z-scores using the sample standard deviation.

    ``score_cols`` maps output names to input columns. If a column has no variance within a group,
    its score is ``constant``.
    """
    agg_exprs, score_exprs = {}, {}
    for i, (name, input_col) in enumerate(score_cols.items()):
        value = quote(input_col)
        mean = f"_mean_{i}"
        sd = f"_sd_{i}"
        agg_exprs |= {mean: f"avg({value})", sd: f"stddev_samp({value})"}
        fallback_sql = "NULL" if constant is None else f"double({constant})"
        score_exprs[name] = (
            f"if({sd} >= {MIN_DEVIATION}, ({value} - {mean}) / {sd}, {fallback_sql})"
        )
    passthrough_cols = [name for name in df.columns if name not in score_cols]
    return with_group_stats(df, by, **agg_exprs).select(
        *columns(passthrough_cols), *named_sql_exprs(**score_exprs)
    )


def principal_components(
    df: DataFrame, features: Sequence[str], num_components: int = 2
) -> DataFrame:
    """Add PCA scores ``pc1``, ``pc2``, ... and explained variance ratios ``pc1_share``, ...

    Each component's sign is chosen so that its largest loading is positive. The covariance matrix
    is computed in a single aggregation, and its size depends only on the number of features.
    """
    if not 1 <= num_components <= len(features):
        raise ValueError("There are at most as many components as features.")
    quoted_cols = [quote(name) for name in features]
    lower_indices = np.tril_indices(len(quoted_cols))
    means_sql = ", ".join(f"coalesce(avg({name}), 0)" for name in quoted_cols)
    feature_means = df.selectExpr(f"array({means_sql})").first()[0]
    centred_exprs = [
        f"({name} - {mean!r}d)" for name, mean in zip(quoted_cols, feature_means)
    ]
    products_sql = ", ".join(
        f"coalesce(sum({centred_exprs[i]} * {centred_exprs[j]}), 0)"
        for i, j in zip(*lower_indices)
    )
    scatter_matrix = np.zeros((len(quoted_cols), len(quoted_cols)))
    scatter_matrix[lower_indices] = df.selectExpr(f"array({products_sql})").first()[0]
    eigenvalues, eigenvectors = np.linalg.eigh(scatter_matrix, UPLO="L")

    pca_exprs = {}
    for component in range(1, num_components + 1):
        loadings = eigenvectors[:, -component]
        loadings = loadings * np.sign(loadings[np.abs(loadings).argmax()])
        pca_exprs[f"pc{component}"] = " + ".join(
            f"{x} * {w!r}d" for x, w in zip(centred_exprs, loadings.tolist())
        )
    for component in range(1, num_components + 1):
        explained = max(float(eigenvalues[-component]), 0.0)
        total = float(scatter_matrix.trace())
        pca_exprs[f"pc{component}_share"] = f"try_divide({explained!r}d, {total!r}d)"
    return df.select("*", *named_sql_exprs(**pca_exprs))
