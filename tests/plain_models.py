"""NumPy reference implementations of the models, used to validate the Spark jobs."""

import numpy as np

from tests.helpers import read_stored_rows


def load_valid_rows(data_dir, table_name, features, label=None):
    """Return the IDs, feature vectors and labels of a table's valid rows, sorted by ID."""
    rows = sorted(read_stored_rows(data_dir, table_name), key=lambda row: row["id"])
    points = np.array([[row[feature] for feature in features] for row in rows], float)
    labels = np.array([row[label] if label else 0 for row in rows], float)
    is_valid = np.isfinite(points).all(axis=1) & np.isin(labels, (0, 1))
    return (
        np.array([row["id"] for row in rows])[is_valid],
        points[is_valid],
        labels[is_valid],
    )


def logistic_probability(coefficients, points):
    return 1 / (1 + np.exp(-coefficients[0] - np.asarray(points) @ coefficients[1:]))


def fit_logistic_regression(points, labels):
    """Maximize the likelihood by Newton's method and return the coefficients, intercept first."""
    design = np.column_stack([np.ones(len(points)), points])
    coefficients = np.zeros(design.shape[1])
    for _ in range(30):
        probabilities = logistic_probability(coefficients, points)
        hessian = design.T @ (design * (probabilities * (1 - probabilities))[:, None])
        coefficients += np.linalg.solve(hessian, design.T @ (labels - probabilities))
    return coefficients


def grid(values):
    distinct = np.unique(values)
    return (
        distinct
        if len(distinct) < 100
        else np.linspace(*np.percentile(values, [5, 95]), 100)
    )


def with_feature(points, feature_index, value):
    modified = points.copy()
    modified[:, feature_index] = value
    return modified


def standardize(points):
    return (points - points.mean(axis=0)) / points.std(axis=0, ddof=1)


def squared_distances(points, other_points):
    return ((np.asarray(points)[:, None] - np.asarray(other_points)[None]) ** 2).sum(
        axis=2
    )


def predict_knn(train_points, labels, points):
    """Predict by majority vote of the 15 nearest training points, using standardized features."""
    scale = train_points.std(axis=0, ddof=1)
    nearest = np.argsort(
        squared_distances(np.asarray(points) / scale, train_points / scale)
    )[:, :15]
    return labels[nearest].mean(axis=1) > 0.5


def update_centres(points, centres):
    """Run one k-means iteration, leaving the centres of empty clusters unchanged."""
    nearest = squared_distances(points, centres).argmin(axis=1)
    return [
        points[nearest == cluster_no].mean(axis=0) if cluster_no in nearest else centre
        for cluster_no, centre in enumerate(centres)
    ]


def cost(points, centres):
    return squared_distances(points, centres).min(axis=1).sum()


def silhouette_scores(points, clusters):
    """Compute each point's silhouette score from all pairwise squared distances."""
    clusters, scores = np.asarray(clusters), []
    masks = {cluster: clusters == cluster for cluster in set(clusters)}
    for own_cluster, distances in zip(
        clusters, squared_distances(points, points), strict=True
    ):
        n_others = masks[own_cluster].sum() - 1
        a = distances[masks[own_cluster]].sum() / max(n_others, 1)
        b = min(
            distances[mask].mean()
            for cluster, mask in masks.items()
            if cluster != own_cluster
        )
        scores.append(0.0 if not n_others or a == b else (b - a) / max(a, b))
    return np.array(scores)


def report(labels, predictions, classes):
    labels, predictions, rows = np.asarray(labels), np.asarray(predictions), []
    for label in classes:
        support = int((labels == label).sum())
        predicted = int((predictions == label).sum())
        correct = int(((labels == label) & (predictions == label)).sum())
        precision = correct / max(predicted, 1)
        recall = correct / max(support, 1)
        f1 = 2 * precision * recall / (precision + recall) if correct else 0.0
        rows.append((str(label), support, predicted, correct, precision, recall, f1))
    counts = np.array([row[1:4] for row in rows])
    metrics = np.array([row[4:] for row in rows])
    for name, weights in (("macro avg", None), ("weighted avg", counts[:, 0])):
        rows.append(
            (name, *counts.sum(axis=0).tolist(), *np.average(metrics, 0, weights))
        )
    return [(*row, (labels == predictions).mean()) for row in rows]
