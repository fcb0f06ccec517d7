"""Compute the best low-rank approximation of a model without its training ratings."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, when

from stratafit.functions.vectors import build_vector
from stratafit.model import ITEMS, USERS, Model
from stratafit.operators.least_squares import gram_matrix

# Eigenvalues below this fraction of the largest one are treated as rounding error.
EIGENVALUE_TOLERANCE = 1e-13


class ReducedModel(NamedTuple):
    """A reduced-rank model and the fraction of the sum of squared predictions that it retains."""

    model: Model
    kept_share: float


def reduce_rank(model: Model, rank: int) -> ReducedModel:
    """Reduce the model to ``rank`` factors using a truncated SVD of the prediction matrix.

    The matrix is never materialized. Each side's Gram matrix yields an orthonormal basis, leaving
    an SVD of size ``model.rank`` and one linear projection per side. Factors are ordered by
    descending singular value, and both sides are scaled by its square root. Signs are chosen so
    that each factor's largest-magnitude item entry is positive.
    """
    (user_root, user_inverse), (item_root, item_inverse) = (
        _factor_gram_matrix(gram_matrix(model.side(side), "features", model.rank))
        for side in (USERS, ITEMS)
    )
    u, sigma, vt = np.linalg.svd(user_root.T @ item_root)
    sigma[
        sigma
        <= EIGENVALUE_TOLERANCE * np.linalg.norm(user_root) * np.linalg.norm(item_root)
    ] = 0
    sqrt_sigma = np.sqrt(sigma)[:, None] * np.eye(model.rank, rank)
    user_projection = user_inverse @ u @ sqrt_sigma
    item_projection = item_inverse @ vt.T @ sqrt_sigma

    max_abs_expr = "max(struct(abs(features[{f}]), -id, features[{f}] AS entry)).entry"
    items = model.side(ITEMS).withColumn("features", _project_features(item_projection))
    (max_abs_entries,) = items.agg(build_vector(max_abs_expr, rank)).first()
    signs = np.array([-1.0 if (entry or 0) < 0 else 1.0 for entry in max_abs_entries])
    features = when(col("side") == USERS, _project_features(user_projection * signs))
    reduced = model.factors.withColumn(
        "features", features.otherwise(_project_features(item_projection * signs))
    )
    retained_fraction = (
        np.sum(sigma[:rank] ** 2) / np.sum(sigma**2) if sigma.any() else 1.0
    )
    return ReducedModel(Model(reduced, rank), float(retained_fraction))


def _factor_gram_matrix(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return R with ``R R' = gram`` and the transform that orthonormalizes the factor columns."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    scales = np.sqrt(
        np.where(eigenvalues > EIGENVALUE_TOLERANCE * eigenvalues.max(), eigenvalues, 0)
    )
    return eigenvectors * scales, eigenvectors / np.where(scales > 0, scales, np.inf)


def _project_features(matrix: np.ndarray) -> Column:
    dot_product_exprs = (
        " + ".join(f"features[{f}] * {weight!r}D" for f, weight in enumerate(column))
        for column in matrix.T.tolist()
    )
    return array(*map(expr, dot_product_exprs))
