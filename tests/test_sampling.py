import numpy as np
import pytest

from tallyard.operators.sampling import pseudonymize, sample_n
from tallyard.plans.reviews import queries
from tests.compare import simulate_large_tables, assert_same_rows, connect_duckdb


def test_sample_is_uniform_subset_of_exact_size(spark, data_dir_of):
    reviews = [
        {"review_id": n, "score": ["5.0", "1.0", None][n % 3]} for n in range(25_000)
    ]
    data_dir = data_dir_of(food_reviews=reviews)
    sample = queries.review_sample(spark, data_dir).toArrow()
    ids = sample["review_id"].to_numpy()
    assert len(set(ids)) == len(ids) == 10_000
    assert np.abs(np.bincount(ids // 2500) / len(ids) - 0.1).max() < 0.01
    assert np.abs(np.bincount(ids % 3) / len(ids) - 1 / 3).max() < 0.015
    database = connect_duckdb(data_dir)
    database.register("drawn", sample)
    query = "SELECT * EXCLUDE (review_time) FROM food_reviews SEMI JOIN drawn USING (review_id)"
    assert_same_rows(sample, database.sql(query))


def test_sample_depends_on_seed_but_not_partitioning_or_plan(spark):
    df = spark.range(5000)
    sample = set(sample_n(df, 100, "id", seed=1).collect())
    assert sample != set(sample_n(df, 100, "id", seed=2).collect())
    with simulate_large_tables(spark):
        assert sample == set(sample_n(df.repartition(7), 100, "id", seed=1).collect())
        assert sample_n(df, 6000, "id", seed=1).count() == 5000


@pytest.mark.usefixtures("either_size")
def test_pseudonyms_are_one_to_one_and_uncorrelated_with_source(spark, odd_dir, odd_db):
    source = odd_db.table("food_reviews").df()
    pseudonymized = queries.review_pseudonymize(spark, odd_dir).toPandas()
    joined = source.merge(pseudonymized, on=["review_id", "score", "review_text"])
    assert len(joined) == len(pseudonymized) == len(source)
    for id_col, code_col in [("product_id", "product_code"), ("user_id", "user_code")]:
        assert joined[id_col].isna().equals(joined[code_col].isna())
        pairs = (
            joined.groupby([id_col, code_col])
            .review_id.agg(["min", "count"])
            .reset_index()
        )
        assert sorted(pairs[code_col]) == list(range(1, joined[id_col].nunique() + 1))
        rank_correlations = pairs.rank().corr()[code_col].drop(code_col)
        assert rank_correlations.abs().max() < 4 / np.sqrt(len(pairs))


def test_pseudonyms_do_not_depend_on_partitioning(spark):
    source = spark.range(300).selectExpr("id", "string(id % 70) AS name")
    results = [
        pseudonymize(df, {"name": "code"}, 5) for df in (source, source.repartition(5))
    ]
    assert_same_rows(*results)
