"""Brute-force reference implementations for validating the distributed statistics."""

import math

import numpy as np


def compute_t_p_value(t: float, dof: int) -> float:
    """Compute P(|T| >= |t|) by integrating the density over the angle atan(t / sqrt(dof))."""
    angles = np.linspace(math.atan(abs(t) / math.sqrt(dof)), math.pi / 2, 400_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return float(2 * scale * np.trapezoid(np.cos(angles) ** (dof - 1), angles))


def compute_t_critical(dof: int) -> float:
    low, high = 1.9, 13.0
    for _ in range(16):
        mid = (low + high) / 2
        low, high = (mid, high) if compute_t_p_value(mid, dof) > 0.05 else (low, mid)
    return low


def run_correlation_test(x, y, dof: int) -> dict:
    result = dict.fromkeys(["r", "t_value", "p_value", "ci_low", "ci_high"])
    if dof < 1 or len(set(x)) < 2 or len(set(y)) < 2:
        return result
    r = result["r"] = float(np.corrcoef(x, y)[0, 1])
    if 1 - abs(r) > 1e-12:
        result["t_value"] = r * math.sqrt(dof / (1 - r * r))
        p = compute_t_p_value(result["t_value"], dof)
        result["p_value"] = p if p >= 1e-12 else 0.0
        if dof >= 2:
            half_width = 1.959963985 / math.sqrt(dof - 1)
            result["ci_low"] = math.tanh(math.atanh(r) - half_width)
            result["ci_high"] = math.tanh(math.atanh(r) + half_width)
    return result


def bandwidth(values: np.ndarray) -> float:
    q1, q3 = np.quantile(values, [0.25, 0.75])
    sd = values.std(ddof=1)
    return 0.9 * (min(sd, (q3 - q1) / 1.34) if q3 > q1 else sd) * len(values) ** -0.2


def density(values: np.ndarray, grid: np.ndarray) -> np.ndarray:
    bw = bandwidth(values)
    kernels = np.exp(-0.5 * ((grid[:, None] - values) / bw) ** 2)
    return kernels.mean(axis=1) / (bw * math.sqrt(2 * math.pi))


def loess(x: np.ndarray, y: np.ndarray, grid: np.ndarray) -> list[tuple]:
    """Return the LOESS fit and margin of error at each grid point.

    The residual variance is estimated from a local fit at every observation.
    """

    def compute_smoother_weights(target: float) -> np.ndarray | None:
        distance = np.abs(x - target)
        radius = np.sort(distance)[int(0.75 * len(x)) - 1]
        in_window = distance < radius
        if len(np.unique(x[in_window])) < 3:
            return None
        sqrt_weights = np.sqrt(
            np.where(in_window, 1 - (distance / radius) ** 3, 0) ** 3
        )
        design = np.vander((x - target) / radius, 3, increasing=True)
        return np.linalg.pinv(design * sqrt_weights[:, None])[0] * sqrt_weights

    if len(x) < 10:
        return [(None, None)] * len(grid)
    fitted = {}
    for value in np.unique(x):
        weights = compute_smoother_weights(value)
        fitted[value] = y[x == value].mean() if weights is None else weights @ y
    variance = sum((observed - fitted[value]) ** 2 for value, observed in zip(x, y)) / (
        len(x) - 5
    )
    margin_scale = compute_t_critical(len(x) - 5) * math.sqrt(variance)
    grid_weights = [compute_smoother_weights(target) for target in grid]
    return [
        (None, None) if w is None else (w @ y, margin_scale * np.linalg.norm(w))
        for w in grid_weights
    ]


def distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.vstack([np.linalg.norm(other_points - point, axis=1) for point in points])


def wss(points: np.ndarray, centroids: np.ndarray) -> float:
    return float((distances(centroids, points).min(axis=0) ** 2).sum())


def compute_cluster_means(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    labels = distances(centroids, points).argmin(axis=0)
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def compute_kmeans_costs(points: np.ndarray, k: int, runs: int) -> list[float]:
    """Return the converged within-cluster sum of squares of each randomly initialised run."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(runs):
        centroids = points[rng.choice(len(points), k, replace=False)]
        previous = None
        while not np.array_equal(centroids, previous):
            previous = centroids
            centroids = compute_cluster_means(points, centroids)
        costs.append(wss(points, centroids))
    return costs


def mean_silhouette(distance_matrix: np.ndarray, labels: np.ndarray) -> float:
    scores = []
    masks = {label: labels == label for label in np.unique(labels)}
    for row, label in zip(distance_matrix, labels):
        n_other_members = masks[label].sum() - 1
        intra_dist = row[masks[label]].sum() / max(n_other_members, 1)
        inter_dist = min(
            row[mask].mean() for cluster, mask in masks.items() if cluster != label
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if n_other_members
            else 0.0
        )
    return float(np.mean(scores))
