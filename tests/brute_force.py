"""In-memory reference implementations of the distributed algorithms, and helpers for building test inputs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators.points import Points
from cohortloom.schema import KEY, SEGMENT


def feature_names(x: np.ndarray) -> list[str]:
    return [f"f{index}" for index in range(x.shape[1])]


def to_dataframe(
    spark: SparkSession, x: np.ndarray, labels: np.ndarray | None = None
) -> DataFrame:
    columns = {KEY: np.arange(len(x)), **dict(zip(feature_names(x), x.astype(float).T))}
    return spark.createDataFrame(
        pa.table(columns if labels is None else {**columns, SEGMENT: labels})
    )


def to_points(spark: SparkSession, x: np.ndarray) -> Points:
    return Points(to_dataframe(spark, x), feature_names(x), len(x))


def make_blobs(
    sizes: list[int], width: int = 4, gap: float = 8.0, seed: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Generate well-separated Gaussian clusters, and return the points and their cluster labels."""
    rng = np.random.default_rng(seed)
    labels = np.repeat(np.arange(len(sizes)), sizes)
    centres = gap * np.eye(max(len(sizes), width))[: len(sizes), :width]
    return centres[labels] + rng.normal(size=(len(labels), width)), labels


def is_same_partition(left: np.ndarray, right: np.ndarray) -> bool:
    return len(set(zip(left, right))) == len(set(left)) == len(set(right))


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.column_stack([((x - centre) ** 2).sum(axis=1) for centre in centres])


def segment_means(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array([x[labels == label].mean(axis=0) for label in np.unique(labels)])


def within_sum_of_squares(x: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((x[labels == label] - x[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def run_lloyd(
    x: np.ndarray, centres: np.ndarray, tolerance: float = 1e-4
) -> tuple[np.ndarray, int]:
    for iteration in range(1, 301):
        labels = squared_distances(x, centres).argmin(axis=1)
        new_centres = np.array(
            [
                x[labels == i].mean(axis=0) if i in labels else centre
                for i, centre in enumerate(centres)
            ]
        )
        centres, centre_shift = new_centres, ((new_centres - centres) ** 2).sum()
        if centre_shift <= tolerance:
            break
    return centres, iteration


def best_inertia(x: np.ndarray, k: int, n_init: int = 10) -> float:
    rng = np.random.default_rng(0)
    fitted_centres = (
        run_lloyd(x, x[rng.choice(len(x), k, replace=False)])[0] for _ in range(n_init)
    )
    return min(
        squared_distances(x, centres).min(axis=1).sum() for centres in fitted_centres
    )


def silhouette_scores(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    labels = np.unique(labels, return_inverse=True)[1]
    sizes = np.bincount(labels)
    scores = np.zeros(len(x))
    for row, (point, label) in enumerate(zip(x, labels)):
        distance_sums = np.bincount(labels, np.linalg.norm(x - point, axis=1))
        within = distance_sums[label] / max(sizes[label] - 1, 1)
        between = np.delete(distance_sums / sizes, label).min()
        if sizes[label] > 1 and max(within, between) > 0:
            scores[row] = (between - within) / max(within, between)
    return scores


def ward(x: np.ndarray, k: int) -> np.ndarray:
    """Cluster individual points with Ward linkage, using the nearest-neighbour chain algorithm."""
    means = x.astype(float)
    sizes = np.ones(len(x))
    chain = []
    merges = []
    while len(merges) < len(x) - 1:
        chain = chain or [int(sizes.argmax())]
        last = chain[-1]
        offsets = means - means[last]
        costs = (
            np.einsum("ij,ij->i", offsets, offsets)
            * sizes
            * sizes[last]
            / (sizes + sizes[last])
        )
        costs[sizes == 0] = costs[last] = np.inf
        if len(chain) < 2 or costs.min() < costs[chain[-2]]:
            chain.append(int(costs.argmin()))
            continue
        pair, chain = chain[-2:], chain[:-2]
        merges.append((costs[pair[0]], *pair))
        means[pair[0]] = np.average(means[pair], axis=0, weights=sizes[pair])
        sizes[pair] = sizes[pair].sum(), 0
    labels = np.arange(len(x))
    for _, left, right in sorted(merges)[: len(x) - k]:
        labels[labels == labels[right]] = labels[left]
    return labels


def count_greedy_tree_correct(x: np.ndarray, labels: np.ndarray, depth: int) -> int:
    """Count the rows correctly classified by a greedy Gini decision tree that evaluates every threshold."""
    if depth == 0 or len(set(labels)) == 1:
        return np.bincount(labels).max()
    candidates = []
    for feature, values in enumerate(x.T):
        order = np.argsort(values)
        left_counts = np.eye(labels.max() + 1)[labels[order]].cumsum(axis=0)
        child_counts = left_counts[:-1], left_counts[-1] - left_counts[:-1]
        purity = sum(
            (counts**2).sum(axis=1) / counts.sum(axis=1) for counts in child_counts
        )
        purity[np.diff(values[order]) == 0] = -1
        candidates.append((purity.max(), feature, values[order][purity.argmax()]))
    _, feature, threshold = max(candidates)
    left_mask = x[:, feature] <= threshold
    return sum(
        count_greedy_tree_correct(x[mask], labels[mask], depth - 1)
        for mask in (left_mask, ~left_mask)
    )


def predict_random_forest(
    x: np.ndarray, labels: np.ndarray, x_test: np.ndarray, n_trees: int = 60
) -> np.ndarray:
    """Fit a standard random forest of fully grown Gini trees, and predict labels for `x_test`."""
    rng = np.random.default_rng(0)
    one_hot = np.eye(labels.max() + 1)
    votes = np.zeros((len(x_test), len(one_hot)))

    def grow_tree(train_idx: np.ndarray, test_idx: np.ndarray) -> None:
        splits = []
        for feature in rng.choice(x.shape[1], round(x.shape[1] ** 0.5), replace=False):
            sorted_idx = train_idx[np.argsort(x[train_idx, feature])]
            left = one_hot[labels[sorted_idx]].cumsum(axis=0)
            purity = sum(
                (counts**2).sum(axis=1) / counts.sum(axis=1)
                for counts in (left[:-1], left[-1] - left[:-1])
            )
            if len(split_points := np.flatnonzero(np.diff(x[sorted_idx, feature]))):
                best_split = split_points[purity[split_points].argmax()]
                splits.append(
                    (
                        purity[best_split],
                        feature,
                        x[sorted_idx[best_split : best_split + 2], feature].mean(),
                    )
                )
        if len(set(labels[train_idx])) == 1 or not splits:
            votes[test_idx] += one_hot[labels[train_idx]].mean(axis=0)
            return
        _, feature, threshold = max(splits)
        for op in (np.less_equal, np.greater):
            grow_tree(
                train_idx[op(x[train_idx, feature], threshold)],
                test_idx[op(x_test[test_idx, feature], threshold)],
            )

    for _ in range(n_trees):
        grow_tree(rng.integers(len(x), size=len(x)), np.arange(len(x_test)))
    return votes.argmax(axis=1)


def is_within_rank_error(
    estimate: float, values: np.ndarray, quantile: float, error: float = 0.001
) -> bool:
    sorted_values, n = np.sort(values), len(values)
    low, high = np.clip(
        [np.floor((quantile - error) * n), np.ceil((quantile + error) * n) + 1], 1, n
    ).astype(int)
    return sorted_values[low - 1] <= estimate <= sorted_values[high - 1]
