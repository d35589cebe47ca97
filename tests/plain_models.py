"""Naive in-memory reference implementations used to verify the feature encoding and models."""

from itertools import combinations
from math import comb

import numpy as np

CATEGORICAL = ("is_churned", "is_weekend_session", "device")


def encode(train_df, df, input_cols):
    """Build the feature matrix for ``df`` using ``train_df`` statistics (both pandas DataFrames)."""
    encoded_cols = []
    for name in input_cols:
        if name not in CATEGORICAL and train_df[name].notna().any():
            imputed = train_df[name].fillna(train_df[name].median())
            scale = imputed.std(ddof=0) if imputed.nunique() > 1 else 1
            encoded_cols.append(
                (df[name].fillna(train_df[name].median()) - imputed.mean()) / scale
            )
    for name in input_cols:
        if name in CATEGORICAL:
            imputed = df[name].where(df[name].notna(), min(train_df[name].mode()))
            encoded_cols += [
                imputed == category
                for category in sorted(train_df[name].dropna().unique())
            ]
    return np.column_stack(encoded_cols).astype(float)


def fit_least_squares(features, labels, penalty):
    """Fit ridge regression with an unpenalised intercept and return its prediction function."""
    feature_means, labels = features.mean(axis=0), np.asarray(labels)
    design_matrix = np.vstack(
        [features - feature_means, np.sqrt(penalty) * np.eye(len(feature_means))]
    )
    targets = np.concatenate([labels - labels.mean(), np.zeros(len(feature_means))])
    weights = np.linalg.lstsq(design_matrix, targets, rcond=1e-10)[0]
    return lambda x: labels.mean() + (x - feature_means) @ weights


def linear_predictions(train_df, df, input_cols, penalty=1.0):
    """Fit the encoding and a linear model on ``train_df`` and return predictions for ``df``."""
    predict = fit_least_squares(
        encode(train_df, train_df, input_cols), train_df.label, penalty
    )
    return predict(encode(train_df, df, input_cols))


def greedy_tree_predictions(features, residuals, depth):
    """Return the fitted values of a regression tree that tries every threshold of every feature."""
    fitted = np.full(len(residuals), residuals.mean())
    split_masks = [
        column <= value for column in features.T for value in np.unique(column)[:-1]
    ]
    if depth and split_masks:
        left_mask = min(
            split_masks,
            key=lambda s: sum(residuals[m].var() * m.sum() for m in (s, ~s)),
        )
        for mask in (left_mask, ~left_mask):
            fitted[mask] = greedy_tree_predictions(
                features[mask], residuals[mask], depth - 1
            )
    return fitted


def rows_by_node(trees, tree_idx, features):
    """Return a boolean mask of the rows that reach each internal node and leaf of a tree."""
    node_masks = [np.ones(len(features), bool)]
    for node, (feature_idx, threshold) in enumerate(
        zip(trees.slots[tree_idx], trees.thresholds[tree_idx])
    ):
        right_mask = features[:, feature_idx] > threshold
        node_masks += [node_masks[node] & ~right_mask, node_masks[node] & right_mask]
    return node_masks


def staged_predictions(trees, features):
    """Return the cumulative predictions after each tree, one row per boosting stage."""
    n_nodes = trees.slots.shape[1]
    tree_predictions = [
        leaf_values @ np.array(rows_by_node(trees, tree_idx, features)[n_nodes:])
        for tree_idx, leaf_values in enumerate(trees.leaf_values)
    ]
    return np.cumsum(tree_predictions, axis=0)


def shapley_values(trees, train_features, row):
    """Return the base value and each feature's Shapley value by enumerating all feature subsets."""
    n_nodes = trees.slots.shape[1]
    n_features = len(row)
    covers = [
        [mask.sum() for mask in rows_by_node(trees, tree_idx, train_features)]
        for tree_idx in range(len(trees.slots))
    ]

    def expected_value(tree_idx, node, coalition):
        if node >= n_nodes:
            return trees.leaf_values[tree_idx, node - n_nodes]
        feature_idx = trees.slots[tree_idx, node]
        left = 2 * node + 1
        cover = covers[tree_idx]
        if feature_idx in coalition:
            return expected_value(
                tree_idx,
                left + (row[feature_idx] > trees.thresholds[tree_idx, node]),
                coalition,
            )
        children = [child for child in (left, left + 1) if cover[child]]
        return (
            sum(
                cover[child] * expected_value(tree_idx, child, coalition)
                for child in children
            )
            / cover[node]
        )

    def coalition_value(coalition):
        return sum(
            expected_value(tree_idx, 0, coalition) for tree_idx in range(len(covers))
        )

    def shapley_value(feature_idx):
        other_features = [other for other in range(n_features) if other != feature_idx]
        return sum(
            (coalition_value({*coalition, feature_idx}) - coalition_value(coalition))
            / comb(n_features - 1, size)
            / n_features
            for size in range(n_features)
            for coalition in combinations(other_features, size)
        )

    return coalition_value(()), [
        shapley_value(feature_idx) for feature_idx in range(n_features)
    ]
