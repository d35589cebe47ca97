"""Least squares and ridge regression, solved exactly from one pass of sparse cross products."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    lit,
    size,
    transform,
    when,
    zip_with,
)

from worthline.ml.entries import SparseBatch
from worthline.ml.sparse import as_sparse
from worthline.ml.stored_params import StoredTransformer, literal, param
from worthline.ml.training_sets import TrainingSets
from worthline.shipping import ship_package

# Directions that retain less than this fraction of their variance are treated as rounding noise.
RANK_TOLERANCE = 1e-12
# Term indices in the cross products: the constant 1, the label, and then the feature slots.
ONE, LABEL, FIRST_SLOT = range(3)
PRODUCT_KEYS = ("size", "place", "row", "column")


class LinearModel(StoredTransformer, HasFeaturesCol, HasPredictionCol):
    """Predicts an intercept plus a weighted sum of ``features``, as a native column expression."""

    intercept = param("intercept", "the prediction where every slot is 0")
    weights = param("weights", "one weight per slot")
    iterations = param(
        "iterations", "the iterations that the fit took, if it was iterative"
    )

    def coefficients(self, feature_names: Sequence[str]) -> dict[str, float]:
        """Return the weights keyed by feature name, plus the ``intercept``."""
        weights = dict(zip(feature_names, self.getOrDefault("weights"), strict=True))
        return {**weights, "intercept": self.getOrDefault("intercept")}

    def _transform(self, df: DataFrame) -> DataFrame:
        prediction = lit(float(self.getOrDefault("intercept")))
        if self.getOrDefault("weights"):
            weights = literal(self.getOrDefault("weights"), "array<double>")
            prediction = _weighted_sum(
                as_sparse(df, self.getFeaturesCol()), weights, prediction
            )
        return df.withColumn(self.getPredictionCol(), prediction)


def predict_with_selected_model(
    model_key: Column, models: Mapping[str, LinearModel]
) -> Column:
    """Predict from ``features`` with the model named by ``model_key``; null if none matches."""

    def lookup_param(name: str, data_type: str) -> Column:
        values = {key: model.getOrDefault(name) for key, model in models.items()}
        return literal(values, f"map<string, {data_type}>")[model_key]

    weights = lookup_param("weights", "array<double>")
    intercept = lookup_param("intercept", "double")
    # Bind the weights to a lambda argument so they are looked up once per row, not per feature.
    sums = transform(
        array(weights), lambda w: _weighted_sum(col("features"), w, intercept)
    )
    return when(size(weights) == 0, intercept).otherwise(sums[0])


def _weighted_sum(features: Column, weights: Column, intercept: Column) -> Column:
    terms = zip_with(
        features["indices"], features["values"], lambda i, x: weights[i] * x
    )
    return aggregate(terms, intercept, lambda acc, term: acc + term)


@dataclass(frozen=True)
class LeastSquares:
    """Minimises the sum of squared errors plus ``penalty`` times the sum of squared weights.

    One-hot features are collinear by construction, and a rare one is constant in some folds. In
    those cases MLlib's exact solver falls back to an approximate one. This solver returns the
    minimum-norm solution instead, and fits all training sets in a single pass.
    """

    penalty: float = 0.0

    def fit(self, sets: TrainingSets) -> dict[str, LinearModel]:
        """Fit one model per training set."""
        products = cross_products(sets.rows).toArrow().sort_by("part")
        return {
            name: self.solve(products.filter(pc.field("part").isin(parts)))
            for name, parts in sets.parts.items()
        }

    def solve(self, products: pa.Table) -> LinearModel:
        """Solve the normal equations given by the output of ``cross_products``.

        An input's one-hot features are mutually exclusive, so their block of the equations is
        diagonal. The largest such block is eliminated (Schur complement), leaving a dense system
        in only the remaining terms, regardless of that input's cardinality.
        """
        n_terms = FIRST_SLOT + products["size"][0].as_py()
        row, column, position, total = (
            products[name].to_numpy() for name in ("row", "column", "place", "total")
        )
        one_hot_terms = _largest_exclusive_group(row, column, position)
        dense_terms = np.setdiff1d(row, one_hot_terms)
        gram = np.zeros((n_terms, len(dense_terms)))
        for i, j, values in (
            (row, column, total),
            (column, row, total * (row != column)),
        ):
            is_dense = np.isin(j, dense_terms)
            indices = i[is_dense], np.searchsorted(dense_terms, j[is_dense])
            np.add.at(gram, indices, values[is_dense])
        diagonal = (
            np.bincount(row, total * (row == column), n_terms)[one_hot_terms]
            + self.penalty
        )

        # Centring changes only the intercept, and reveals which features are constant.
        centring = np.eye(len(dense_terms))
        centring[ONE, LABEL:] = -gram[ONE, LABEL:] / gram[ONE, ONE]
        dense_block = centring.T @ gram[dense_terms] @ centring
        cross_block = gram[one_hot_terms] @ centring
        has_variance = np.diag(dense_block) > RANK_TOLERANCE * np.diag(
            gram[dense_terms]
        )
        free = np.flatnonzero(has_variance & (dense_terms != LABEL))
        multipliers = cross_block / diagonal[:, None]
        schur = (
            dense_block
            - cross_block.T @ multipliers
            + self.penalty * np.diag(dense_terms >= FIRST_SLOT)
        )

        def back_substitute(solutions: np.ndarray, label_weight: float) -> np.ndarray:
            centred = np.zeros((len(dense_terms), solutions.shape[1]))
            centred[free], centred[LABEL] = solutions, label_weight
            coefs = np.zeros((n_terms, solutions.shape[1]))
            coefs[dense_terms], coefs[one_hot_terms] = (
                centring @ centred,
                -multipliers @ centred,
            )
            return coefs

        solution, null_space = _solve_symmetric(
            schur[np.ix_(free, free)],
            schur[free][:, [LABEL]],
            np.sqrt(np.diag(dense_block)[free]),
        )
        coefs, null_space = back_substitute(solution, -1.0)[:, 0], back_substitute(
            null_space, 0.0
        )
        coefs -= (
            null_space @ np.linalg.lstsq(null_space[FIRST_SLOT:], coefs[FIRST_SLOT:])[0]
        )
        return LinearModel(
            intercept=float(coefs[ONE]), weights=coefs[FIRST_SLOT:].tolist()
        )


def cross_products(df: DataFrame) -> DataFrame:
    """Sum the products of each pair of co-occurring terms into ``total``, grouped by ``part``.

    ``row`` and ``column`` are the term indices, with ``row <= column``. ``place`` is the position
    of ``row`` among a sparse row's entries, which is the same for all features of one input.
    """
    ship_package(df.sparkSession)
    schema = ", ".join(
        ["part string", *(f"{key} int" for key in PRODUCT_KEYS), "total double"]
    )
    return (
        df.select("part", "features", col("label").cast("double"))
        .mapInArrow(_batch_cross_products, schema)
        .groupBy("part", *PRODUCT_KEYS)
        .agg(F.sum("total").alias("total"))
    )


def _batch_cross_products(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums per batch, stacking rows into one matrix per part and entry count."""
    for batch in batches:
        entries = SparseBatch.of(batch["features"])
        parts = batch["part"].dictionary_encode()
        sizes, labels = np.array(batch["features"].field("size")), np.array(
            batch["label"]
        )
        offsets = entries.lengths.cumsum() - entries.lengths
        group_keys = entries.lengths * len(parts.dictionary) + np.array(parts.indices)
        for group_key in np.unique(group_keys).tolist():
            length, part = divmod(group_key, len(parts.dictionary))
            rows = np.flatnonzero(group_keys == group_key)
            indices = offsets[rows] + np.arange(length)[:, None]
            leading_terms = np.repeat([[ONE], [LABEL]], len(rows), axis=1)
            terms = np.vstack([leading_terms, entries.slots.take(indices) + FIRST_SLOT])
            values = np.vstack(
                [np.ones(len(rows)), labels[rows], entries.values.take(indices)]
            )
            chunks = (
                np.broadcast_arrays(sizes[rows[0]], *sums)
                for sums in _sum_products(terms, values)
            )
            *keys, totals = map(np.concatenate, zip(*chunks))
            part_names = pa.repeat(parts.dictionary[part], len(totals))
            columns = [part_names, *(key.astype(np.int32) for key in keys), totals]
            yield pa.record_batch(columns, ["part", *PRODUCT_KEYS, "total"])


def _sum_products(terms: np.ndarray, values: np.ndarray) -> Iterator[tuple]:
    """Yield (positions, rows, columns, totals) from matrices with one row per entry position."""
    is_fixed = (terms == terms[:, :1]).all(axis=1)
    fixed_i, fixed_j = np.nonzero(np.triu(np.outer(is_fixed, is_fixed)))
    yield fixed_i, terms[fixed_i, 0], terms[fixed_j, 0], (values @ values.T)[
        fixed_i, fixed_j
    ]
    varying = {
        pos: np.unique(terms[pos], return_inverse=True)
        for pos in np.flatnonzero(~is_fixed)
    }
    n_terms = terms.max() + 1
    for i, j in np.argwhere(np.triu(~np.outer(is_fixed, is_fixed))):
        if is_fixed[i]:
            row, (column, codes) = terms[i, 0], varying[j]
        elif is_fixed[j] or i == j:
            row, codes = varying[i]
            column = row if i == j else terms[j, 0]
        else:
            pairs, codes = np.unique(terms[i] * n_terms + terms[j], return_inverse=True)
            row, column = np.divmod(pairs, n_terms)
        yield i, row, column, np.bincount(codes, values[i] * values[j])


def _largest_exclusive_group(
    row: np.ndarray, column: np.ndarray, position: np.ndarray
) -> np.ndarray:
    """Return the largest group of terms sharing one position, if they are mutually exclusive."""
    terms = max(
        (np.unique(row[position == pos]) for pos in np.unique(position)), key=len
    )
    co_occurs = (row != column) & np.isin(row, terms) & np.isin(column, terms)
    return terms if len(terms) > 1 and not co_occurs.any() else terms[:0]


def _solve_symmetric(
    matrix: np.ndarray, rhs: np.ndarray, scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one solution of a possibly singular symmetric system, and a null space basis."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix / np.outer(scales, scales))
    eigenvectors = eigenvectors / scales[:, None]
    is_nonzero = eigenvalues > RANK_TOLERANCE
    basis = eigenvectors[:, is_nonzero]
    return (
        basis @ (basis.T @ rhs / eigenvalues[is_nonzero, None]),
        eigenvectors[:, ~is_nonzero],
    )
