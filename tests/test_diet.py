"""Test diet clustering, nearest neighbours and PCA against brute-force implementations."""

import numpy as np
import pandas as pd
import pytest

from tallyard.operators import clustering, distances, neighbours
from tallyard.operators.neighbours import nearest_neighbours
from tallyard.operators.outlines import convex_hulls
from tallyard.plans.definitions import sql_definition
from tallyard.plans.grocery import jobs, queries
from tallyard.plans.grocery.diet import DietFeatures
from tallyard.plans.grocery.shoppers import DEMOGRAPHIC_COLUMNS
from tallyard.plans.grocery.spend import read_spend
from tallyard.runtime.staging import stage
from tallyard.sources.tables import SPEND_CATEGORIES
from tests import brute_force
from tests.compare import (
    simulate_large_tables,
    assert_same_rows,
    index_by_key,
    settings,
)

FEATURE_COLUMNS = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def features(odd_db) -> pd.DataFrame:
    return odd_db.sql(sql_definition("diet_features")).df()


@pytest.fixture(scope="module")
def points(features) -> pd.DataFrame:
    return features.pivot(index="cust_id", columns="category", values="z")[
        list(SPEND_CATEGORIES)
    ]


@pytest.fixture(scope="module")
def between(points) -> np.ndarray:
    return brute_force.distances(points.to_numpy(), points.to_numpy())


@pytest.fixture(scope="module")
def segmented(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("segments")
    return (
        jobs.diet_segmentation(spark, odd_dir, output_dir)
        .toPandas()
        .set_index("cust_id"),
        output_dir,
    )


@pytest.fixture(scope="module")
def labels(segmented) -> pd.Series:
    return segmented[0].diet_cluster.dropna().astype(int).sort_index()


@pytest.fixture(scope="module")
def crowd(spark):
    """Points spanning multiple blocks: Gaussian blobs, a few outliers and one-third duplicates."""
    rng = np.random.default_rng(0)
    blobs = rng.normal(size=(4000, 4)) + 8 * np.eye(4)[rng.integers(0, 3, 4000)]
    values = np.vstack([blobs, np.full((2000, 4), -5.0), rng.normal(300, 1, (3, 4))])
    pdf = pd.DataFrame(values, columns=FEATURE_COLUMNS).rename_axis("id").reset_index()
    return values, stage(spark.createDataFrame(pdf))


def test_segmentation_converges_to_low_cost_fit(points, segmented, labels, odd_db):
    shoppers, output_dir = segmented
    visitors = set(odd_db.sql("SELECT cust_id FROM shopper_visits").df().cust_id)
    spenders = set(odd_db.sql("SELECT cust_id FROM shopper_spend").df().cust_id)
    assert sorted(shoppers.index) == sorted(visitors | spenders)
    assert set(shoppers.index[shoppers.has_visits]) == visitors
    assert (
        list(labels.index)
        == list(points.index)
        == sorted(shoppers.index[shoppers.has_features])
    )

    sizes = labels.value_counts().sort_index()
    assert list(sizes.index) == list(range(1, 8)) and sizes.is_monotonic_decreasing
    centroid_dists = brute_force.distances(
        points.to_numpy(), points.groupby(labels).mean().to_numpy()
    )
    assigned_dists = centroid_dists[np.arange(len(points)), labels - 1]
    np.testing.assert_allclose(
        shoppers.distance[points.index], assigned_dists, atol=1e-8
    )
    assert np.mean(assigned_dists <= centroid_dists.min(axis=1)) >= 0.99
    assert (assigned_dists**2).sum() <= 1.02 * min(
        brute_force.compute_kmeans_costs(points.to_numpy(), 7, 25)
    )

    centres = pd.read_parquet(output_dir / "cluster_centres").sort_values(
        "diet_cluster"
    )
    assert centres.shoppers.tolist() == sizes.tolist()
    assert set(
        pd.read_parquet(output_dir / "labelled_roster").cust_id
    ) == visitors | set(points.index)


def compute_expected_profile(features: pd.DataFrame, labels: pd.Series) -> pd.DataFrame:
    grouped_shares = (
        features.join(labels, on="cust_id").groupby(["diet_cluster", "category"]).share
    )
    profile = grouped_shares.agg(shoppers="size", mean_share="mean").reset_index()
    by_category = profile.groupby("category").mean_share
    return profile.assign(
        z=(profile.mean_share - by_category.transform("mean"))
        / by_category.transform("std")
    )


def get_cluster_members(odd_db, labels: pd.Series) -> pd.DataFrame:
    roster = odd_db.sql(sql_definition("shopper_roster")).df()
    return labels.reset_index().merge(roster, on="cust_id", how="left")


def test_profile_matches_segmentation(spark, odd_dir, features, labels):
    expected = compute_expected_profile(features, labels).to_dict("records")
    assert_same_rows(queries.diet_cluster_profile(spark, odd_dir), expected)


def test_demographics_match_segmentation(spark, odd_dir, odd_db, labels):
    expected = []
    for cluster, rows in get_cluster_members(odd_db, labels).groupby("diet_cluster"):
        kids = rows.kids.dropna().astype(float)
        mean, sd = (
            None if np.isnan(stat) else stat for stat in (kids.mean(), kids.std())
        )
        expected.append((cluster, "kids", "", len(kids), None, mean, sd))
        for variable in DEMOGRAPHIC_COLUMNS:
            for level, n in rows[variable].value_counts().items():
                expected.append(
                    (cluster, variable, level, n, 100 * n / len(rows), None, None)
                )
    assert_same_rows(queries.diet_cluster_demographics(spark, odd_dir), expected)


def test_deck_refresh_matches_segmentation(
    spark, odd_dir, odd_db, features, labels, tmp_path
):
    profile = compute_expected_profile(features, labels).sort_values(
        "z", ascending=False
    )
    expected = []
    for cluster, rows in get_cluster_members(odd_db, labels).groupby("diet_cluster"):
        size = int((labels == cluster).sum())
        top_categories = profile[profile.diet_cluster == cluster].category.tolist()[:3]
        demographic_cols = ("age_bins", "gender", "income_level")
        modes = [min(rows[col].mode(), default=None) for col in demographic_cols]
        expected.append(
            (cluster, size, 100 * size / len(labels), top_categories, *modes)
        )
    assert_same_rows(jobs.grocery_deck_refresh(spark, odd_dir, tmp_path), expected)
    map_labels = (
        pd.read_parquet(tmp_path / "cluster_map").set_index("cust_id").diet_cluster
    )
    assert map_labels.to_dict() == labels.to_dict()
    incomes = pd.read_parquet(tmp_path / "spend_boxes").query(
        "dimension == 'income_level'"
    )
    assert tuple(incomes.sort_values("level_no").level) == (
        "low",
        "lower-mid",
        "upper-mid",
        "high",
    )


def test_elbow_curve_fits_converge_to_low_cost(spark, odd_dir, points):
    values = points.to_numpy()
    curve = index_by_key(queries.diet_elbow_curve(spark, odd_dir), "k")
    assert list(curve) == list(range(1, 21))
    assert curve[1]["centres"] == [[0.0] * 13]
    for k, row in curve.items():
        centres = np.array(row["centres"])
        assert centres.shape == (k, 13)
        assert row["wss"] == pytest.approx(brute_force.wss(values, centres))
        assert (
            brute_force.wss(values, brute_force.compute_cluster_means(values, centres))
            > 0.99 * row["wss"]
        )
        assert row["wss"] <= 1.1 * np.median(
            brute_force.compute_kmeans_costs(values, k, 5)
        )


def test_silhouette_curve(spark, odd_dir, points, between):
    curve = index_by_key(queries.diet_silhouette_curve(spark, odd_dir), "k")
    assert list(curve) == list(range(2, 21))
    best_k = max(curve, key=lambda k: curve[k]["mean_silhouette"])
    assert [k for k, row in curve.items() if row["is_best"]] == [best_k]
    for k in (2, 7, 20):
        labels = brute_force.distances(
            np.array(curve[k]["centres"]), points.to_numpy()
        ).argmin(0)
        exact = brute_force.mean_silhouette(between, labels)
        assert curve[k]["mean_silhouette"] == pytest.approx(exact, abs=1e-6)


def test_distance_distribution(spark, odd_dir, between):
    pair_dists = between[np.triu_indices(len(between), 1)]
    expected = [
        (n, n / 2, len(pair_dists), float(np.mean(pair_dists <= n / 2)))
        for n in range(1, 25)
    ]
    assert_same_rows(queries.diet_distance_distribution(spark, odd_dir), expected)


def test_nearest_shoppers(spark, odd_dir, points, between):
    masked_dists = between + np.diag(np.full(len(between), np.inf))
    expected = [
        (shopper, rank, points.index[neighbour_idx], float(row[neighbour_idx]))
        for shopper, row in zip(points.index, masked_dists)
        for rank, neighbour_idx in enumerate(row.argsort(kind="stable")[:5], 1)
    ]
    assert_same_rows(queries.diet_nearest_shoppers(spark, odd_dir), expected)
    with simulate_large_tables(spark):
        assert_same_rows(
            DietFeatures(read_spend(spark, odd_dir)).nearest(cell_points=50), expected
        )


def test_projection_matches_svd(spark, odd_dir, points):
    _, singular_values, components = np.linalg.svd(
        points.to_numpy(), full_matrices=False
    )
    signed_components = np.array(
        [pc * np.sign(pc[np.abs(pc).argmax()]) for pc in components[:2]]
    )
    variance_ratios = (singular_values**2 / (singular_values**2).sum())[:2].tolist()
    projected = (points.to_numpy() @ signed_components.T).tolist()
    expected = [
        (shopper, *coords, *variance_ratios)
        for shopper, coords in zip(points.index, projected)
    ]
    assert_same_rows(queries.diet_projection(spark, odd_dir), expected, 1e-7)


def test_fewer_distinct_diets_than_clusters(spark, data_dir_of):
    baskets = {
        "a": (1.0, 2.0),
        "b": (3.0, 6.0),
        "c": (5.0, 0.0),
        "d": (0.0, 1.0),
        "e": (0.0, 0.0),
    }
    rows = [
        {"cust_id": name, "purch_beef": x, "purch_veg": y}
        for name, (x, y) in baskets.items()
    ]
    data_dir = data_dir_of(shopper_spend=rows)
    clusters = jobs.diet_segmentation(spark, data_dir).select(
        "cust_id", "diet_cluster", "distance"
    )
    assert_same_rows(
        clusters,
        [("a", 1, 0), ("b", 1, 0), ("c", 2, 0), ("d", 3, 0), ("e", None, None)],
    )
    assert [row.k for row in queries.diet_elbow_curve(spark, data_dir).collect()] == [
        1,
        2,
        3,
    ]
    assert [
        row.k for row in queries.diet_silhouette_curve(spark, data_dir).collect()
    ] == [2]
    assert queries.diet_nearest_shoppers(spark, data_dir).count() == 4 * 3


def test_single_shopper(spark, data_dir_of):
    data_dir = data_dir_of(shopper_spend=[{"cust_id": "a", "purch_beef": 1.0}])
    assert queries.diet_projection(spark, data_dir).collect() == [
        ("a", 0, 0, None, None)
    ]
    assert queries.diet_nearest_shoppers(spark, data_dir).isEmpty()
    distribution = queries.diet_distance_distribution(spark, data_dir)
    assert (
        distribution.select("pair_count", "share_within").collect() == [(0, None)] * 24
    )


def test_kmeans_finds_small_outlier_cluster_regardless_of_partitioning(spark, crowd):
    _, df = crowd
    result = clustering.kmeans(df, "id", FEATURE_COLUMNS, 5, starts=5, seed=1).toArrow()
    sizes = np.bincount(result["cluster"])[1:]
    assert (sizes[0], sizes[-1]) == (2000, 3)
    with simulate_large_tables(spark), settings(
        spark, {"spark.sql.shuffle.partitions": "40"}
    ):
        repartitioned = stage(df.repartition(3, "a"))
        assert_same_rows(
            clustering.kmeans(
                repartitioned, "id", FEATURE_COLUMNS, 5, starts=5, seed=1
            ),
            result,
        )


def test_block_estimates_approximate_exact_pairwise_metrics(crowd):
    values, df = crowd
    dist_matrix = brute_force.distances(values, values)
    pair_count = len(values) * (len(values) - 1)
    for row in distances.distance_distribution(
        df, "id", FEATURE_COLUMNS, 2.0, 8, seed=1
    ).collect():
        exact = ((dist_matrix <= row.radius).sum() - len(values)) / pair_count
        assert row.share_within == pytest.approx(exact, abs=0.003)
    centres = 8 * np.eye(4)[:3]
    exact = brute_force.mean_silhouette(
        dist_matrix, brute_force.distances(centres, values).argmin(0)
    )
    assert distances.mean_silhouettes(
        df, "id", FEATURE_COLUMNS, [centres], 1
    ) == pytest.approx([exact], abs=0.005)


@pytest.mark.parametrize("reach, recall", [(1.0, 1.0), (0.6, 0.97)])
def test_neighbours_are_found_across_cells(crowd, reach, recall):
    values, df = crowd
    kth_dists = np.partition(brute_force.distances(values, values), 5, axis=1)[:, 5]
    result = nearest_neighbours(
        df, "id", FEATURE_COLUMNS, 5, reach=reach, cell_points=200
    ).toPandas()
    assert (
        (result.groupby("id").neighbour.nunique() == 5).sum()
        == len(values)
        == len(result) / 5
    )
    assert (result.id != result.neighbour).all()
    true_dists = np.linalg.norm(values[result.id] - values[result.neighbour], axis=1)
    np.testing.assert_allclose(result.distance, true_dists, atol=1e-12)
    assert np.mean(result.distance <= kth_dists[result.id] + 1e-7) >= recall
    assert (result.distance <= kth_dists[result.id] / reach + 1e-7).all()


@pytest.mark.parametrize(("count", "cell_points"), [(1500, 50), (40, 2)])
def test_neighbours_are_exact_when_only_upper_levels_have_bounding_boxes(
    spark, monkeypatch, count, cell_points
):
    monkeypatch.setattr(neighbours, "_BOX_BYTES", 2000)
    values = np.random.default_rng(3).standard_t(3, (count, 13))
    values[: count // 3] = values[0]
    feature_cols = [f"z{i}" for i in range(13)]
    df = stage(
        spark.createDataFrame(pd.DataFrame(values, columns=feature_cols).reset_index())
    )
    result = nearest_neighbours(
        df, "index", feature_cols, 5, cell_points=cell_points
    ).toPandas()
    assert (result.groupby("index").neighbour.nunique() == 5).all()
    expected = np.sort(brute_force.distances(values, values), axis=1)[:, 1:6]
    actual = result.sort_values(["index", "rank_no"]).distance
    np.testing.assert_allclose(actual, expected.ravel(), atol=1e-6)


@pytest.mark.parametrize("error", [0.02, 0.001])
def test_distance_distribution_respects_error_bound(crowd, error):
    values, df = crowd
    pairs_in_radius = (brute_force.distances(values, values) <= 3).sum() - len(values)
    result = distances.distance_distribution(
        df, "id", FEATURE_COLUMNS, 3.0, 1, seed=2, error=error
    ).first()
    assert result.share_within == pytest.approx(
        pairs_in_radius / (2 * result.pair_count), abs=error / 10
    )


def test_kmeans_and_silhouette_handle_single_extreme_outlier(spark):
    rng = np.random.default_rng(1)
    values = (
        rng.standard_t(4, (5000, 13))
        + 3 * rng.normal(size=(6, 13))[rng.integers(0, 6, 5000)]
    )
    values[0] = 2000
    feature_cols = [f"z{i}" for i in range(13)]
    df = stage(
        spark.createDataFrame(pd.DataFrame(values, columns=feature_cols).reset_index())
    )
    fits = clustering.fit_kmeans(
        df, "index", feature_cols, [2, 7], starts=25, seed=1, tolerance=2e-6
    )
    assert fits[7].wss <= 1.05 * min(brute_force.compute_kmeans_costs(values, 7, 25))
    labels = [
        brute_force.distances(fit.centres, values).argmin(0) for fit in fits.values()
    ]
    means = brute_force.compute_cluster_means(values, fits[7].centres)
    assert np.mean(brute_force.distances(means, values).argmin(0) == labels[1]) >= 0.99

    dist_matrix = brute_force.distances(values, values)
    exact = [
        brute_force.mean_silhouette(dist_matrix, fit_labels) for fit_labels in labels
    ]
    actual = distances.mean_silhouettes(
        df, "index", feature_cols, [fit.centres for fit in fits.values()]
    )
    assert exact[0] > 0.99 and actual == pytest.approx(exact, abs=0.005)


def test_convex_hulls_of_square_point_and_line(table):
    square = [
        (1, "a", 0.0, 0.0),
        (1, "b", 2.0, 0.0),
        (1, "c", 2.0, 2.0),
        (1, "d", 0.0, 2.0),
    ]
    enclosed = [(1, f"in{n}", n % 3 * 1.0, 1.0) for n in range(50)] + [
        (1, "z", 0.0, 0.0)
    ]
    point = [(2, "p", 5.0, 5.0), (2, "q", 5.0, 5.0)]
    line = [(3, f"l{n}", 1.0, -n * 1.0) for n in range(3)]
    points = table(
        "g int, k string, x double, y double", enclosed + square + point + line
    )
    expected = [(*vertex, 55, vertex_no) for vertex_no, vertex in enumerate(square, 1)]
    expected += [(*point[0], 2, 1), (*line[2], 3, 1), (*line[0], 3, 2)]
    assert_same_rows(convex_hulls(points, "g", "k", "x", "y"), expected)


def test_convex_hulls_enclose_cluster_members(spark, odd_dir, labels):
    projection = queries.diet_projection(spark, odd_dir).toPandas().set_index("cust_id")
    hulls = (
        queries.diet_cluster_outlines(spark, odd_dir)
        .toPandas()
        .sort_values("corner_no")
    )
    assert set(hulls.diet_cluster) == set(labels)
    for cluster, hull in hulls.groupby("diet_cluster"):
        members = projection.loc[labels.index[labels == cluster]]
        assert set(hull.shoppers) == {len(members)} and set(hull.cust_id) <= set(
            members.index
        )
        vertices, coords = (
            (rows.pc1 + 1j * rows.pc2).to_numpy() for rows in (hull, members)
        )
        assert (
            (np.roll(vertices, -1) - vertices).conj() * (coords[:, None] - vertices)
        ).imag.min() > -1e-9
