"""Diet features (share of spend per category) and shopper clustering."""

from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyard.functions.names import named_sql_exprs
from tallyard.operators.clustering import KMeansFit, cluster_profile, fit_kmeans, kmeans
from tallyard.operators.distances import (
    CDF_ERROR,
    distance_distribution,
    mean_silhouettes,
)
from tallyard.operators.features import (
    compute_shares,
    principal_components,
    standardize,
)
from tallyard.operators.joins import full_join
from tallyard.operators.neighbours import CELL_POINTS, nearest_neighbours
from tallyard.operators.outlines import convex_hulls
from tallyard.operators.reshape import unpivot_expressions
from tallyard.operators.summaries import build_balance_table
from tallyard.plans.grocery.shoppers import DEMOGRAPHIC_COLUMNS
from tallyard.plans.grocery.spend import MIN_AMOUNT, categories
from tallyard.runtime.staging import stage

NUM_CLUSTERS = 7
NUM_STARTS = 25
SEED = 2025
MAX_CLUSTERS = 20
# Elbow and silhouette curves only guide the choice of k, so use fewer starts and a looser tolerance.
CURVE_NUM_STARTS = 4
CURVE_TOLERANCE = 0.002
NUM_NEIGHBOURS = 5
RADIUS_STEP, RADIUS_STEPS = 0.5, 24


@dataclass(frozen=True)
class DietFeatures:
    """Per-category spend shares and z-scores for shoppers with any spend."""

    spend: DataFrame

    @cached_property
    def categories(self) -> list[str]:
        """The names of the share columns."""
        return categories(self.spend)

    @cached_property
    def scores(self) -> list[str]:
        """The names of the z-score columns."""
        return [f"z_{category}" for category in self.categories]

    def shares(self) -> DataFrame:
        """Return one row per shopper, with each category's share of their spend."""
        return compute_shares(self.spend, "cust_id", self.categories, MIN_AMOUNT)

    def features(self) -> DataFrame:
        """Return the spend shares with their z-scores."""
        return standardize(
            stage(self.shares()), dict(zip(self.scores, self.categories))
        )

    @cached_property
    def points(self) -> DataFrame:
        """The features, staged for methods that scan them repeatedly."""
        return stage(self.features())

    def long_form(self) -> DataFrame:
        """Unpivot the features to one row per shopper and ``category``, with ``share`` and ``z``."""
        cols_by_category = {
            name: (name, z_col) for name, z_col in zip(self.categories, self.scores)
        }
        return unpivot_expressions(
            self.features(),
            cols_by_category,
            ["category", "share", "z"],
            keep=["cust_id"],
        )

    def clustered(
        self, k: int = NUM_CLUSTERS, num_starts: int = NUM_STARTS, seed: int = SEED
    ) -> DataFrame:
        """Run k-means and add each shopper's ``diet_cluster`` and ``distance`` to its centroid."""
        labelled = kmeans(
            self.points, "cust_id", self.scores, k, starts=num_starts, seed=seed
        )
        return labelled.withColumnRenamed("cluster", "diet_cluster")

    def centres(self, clustered: DataFrame) -> DataFrame:
        """Return each cluster's shopper count and mean z-scores."""
        mean_exprs = {z_col: f"avg({z_col})" for z_col in self.scores}
        return clustered.groupBy("diet_cluster").agg(
            *named_sql_exprs(shoppers="count(*)", **mean_exprs)
        )

    def profile(self, clustered: DataFrame) -> DataFrame:
        """Return the mean share per cluster and category, with its z-score across clusters."""
        renames = {"variable": "category", "size": "shoppers", "mean": "mean_share"}
        return cluster_profile(
            clustered, "diet_cluster", self.categories
        ).withColumnsRenamed(renames)

    def projected(self, points: DataFrame) -> DataFrame:
        """Project points, clustered or not, onto the first two principal components."""
        return principal_components(points, self.scores).drop(
            *self.categories, *self.scores
        )

    def outlines(self, projected_points: DataFrame) -> DataFrame:
        """Return the convex hull vertices of each cluster of projected points."""
        hulls = convex_hulls(projected_points, "diet_cluster", "cust_id", "pc1", "pc2")
        return hulls.selectExpr(
            "diet_cluster", "corner_no", "cust_id", "pc1", "pc2", "members AS shoppers"
        )

    def nearest(
        self, k: int = NUM_NEIGHBOURS, cell_points: int = CELL_POINTS
    ) -> DataFrame:
        """Return each shopper's exact ``k`` nearest neighbours by diet."""
        neighbours = nearest_neighbours(
            self.points, "cust_id", self.scores, k, cell_points=cell_points
        )
        return neighbours.withColumnRenamed("neighbour", "neighbour_id")

    def pair_distances(
        self,
        step_size: float = RADIUS_STEP,
        num_steps: int = RADIUS_STEPS,
        error: float = CDF_ERROR,
    ) -> DataFrame:
        """Return the cumulative distribution of pairwise distances between shoppers."""
        return distance_distribution(
            self.points, "cust_id", self.scores, step_size, num_steps, SEED, error
        )

    def elbow_curve(self, k_max: int = MAX_CLUSTERS) -> DataFrame:
        """Return the within-cluster sum of squares for each k up to the distinct point count."""
        rows = [
            {"k": k, "wss": fit.wss, "centres": fit.centres.tolist()}
            for k, fit in self._sweep(k_max).items()
        ]
        return self._curve(rows, wss=pa.float64())

    def silhouette_curve(self, k_max: int = MAX_CLUSTERS) -> DataFrame:
        """Return the mean silhouette score for each k >= 2 below the distinct point count."""
        fits = self._sweep(k_max + 1)
        centroid_sets = [
            fit.centres for k, fit in fits.items() if k >= 2 and k + 1 in fits
        ]
        silhouettes = mean_silhouettes(
            self.points, "cust_id", self.scores, centroid_sets
        )
        rows = [
            {
                "k": len(centroids),
                "mean_silhouette": silhouettes[i],
                "is_best": i == silhouettes.index(max(silhouettes)),
                "centres": centroids.tolist(),
            }
            for i, centroids in enumerate(centroid_sets)
        ]
        return self._curve(rows, mean_silhouette=pa.float64(), is_best=pa.bool_())

    def _sweep(self, k_max: int) -> dict[int, KMeansFit]:
        fit_options = {
            "starts": CURVE_NUM_STARTS,
            "seed": SEED,
            "tolerance": CURVE_TOLERANCE,
        }
        return fit_kmeans(
            self.points, "cust_id", self.scores, range(1, k_max + 1), **fit_options
        )

    def _curve(self, rows: list[dict], **metric_types: pa.DataType) -> DataFrame:
        fields = {
            "k": pa.int32(),
            **metric_types,
            "centres": pa.list_(pa.list_(pa.float64())),
        }
        table = pa.Table.from_pylist(rows, pa.schema(fields))
        return self.spend.sparkSession.createDataFrame(table)


def labelled_roster(shoppers: DataFrame, clustered: DataFrame) -> DataFrame:
    """Full outer join the roster to the cluster labels, keeping unmatched shoppers with nulls."""
    return full_join(
        shoppers, clustered.selectExpr("cust_id", "diet_cluster"), "cust_id"
    )


def get_all_shoppers(
    visits: DataFrame, spend: DataFrame, clustered: DataFrame
) -> DataFrame:
    """Return one row per shopper in ``visits`` or ``spend``, with their cluster if assigned."""
    shopper_ids = visits.selectExpr("cust_id", "true AS visit").union(
        spend.selectExpr("cust_id", "false")
    )
    all_shoppers = shopper_ids.groupBy("cust_id").agg(
        *named_sql_exprs(has_visits="max(visit)")
    )
    return all_shoppers.join(clustered, "cust_id", "left").selectExpr(
        "cust_id",
        "has_visits",
        "diet_cluster IS NOT NULL AS has_features",
        "diet_cluster",
        "distance",
    )


def cluster_demographics(shoppers: DataFrame, clustered: DataFrame) -> DataFrame:
    """Summarize demographics per cluster. A member missing from the roster counts as one null row."""
    members = labelled_roster(shoppers, clustered).where("diet_cluster IS NOT NULL")
    return build_balance_table(members, ["kids"], DEMOGRAPHIC_COLUMNS, ["diet_cluster"])
