"""Leading singular values of the mean-centered rating matrix, used to guide rank selection.

Runs the block Lanczos method on A'A, where A is that matrix. The basis is a table with one row per
item, and multiplication by A is a join followed by an aggregation. Only the small projection of
A'A onto the basis is solved on the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat

from stratafit.functions.arrow import to_lists, to_matrix
from stratafit.functions.randomness import uniform_vector
from stratafit.functions.vectors import build_vector
from stratafit.operators.joins import lookup
from stratafit.operators.matrix import PAIR_KEY, materialize_by_user
from stratafit.session import create_small_df
from stratafit.sources.scratch import Scratch

OVERSAMPLING_DIMS = 4
# A new direction with less than this fraction of its block's energy is treated as numerical noise.
NOISE_TOLERANCE = 1e-10


def leading_singular_values(
    cells: DataFrame, k: int, tolerance: float = 0.02, seed: int = 42
) -> DataFrame:
    """Estimate the top ``k`` singular values of the mean-centered matrix, with missing cells as 0.

    Returns ``(place, singular_value, total_energy)``. Iteration stops when the basis spans the
    whole matrix, or when every estimate's error bound is within ``tolerance`` times the largest
    estimate and its last change is within half of that threshold.
    """
    spark = cells.sparkSession
    values = np.zeros(k)
    with Scratch(spark) as scratch:
        materialized = materialize_by_user(
            scratch.save(cells.select(*PAIR_KEY, "rating")), scratch
        )
        mean, energy = materialized.selectExpr(
            "avg(rating)", "zeroifnull(var_pop(rating) * count(*))"
        ).first()
        if energy > 0:
            centered = materialized.withColumn("rating", col("rating") - mean)
            basis = _KrylovBasis(centered, k + OVERSAMPLING_DIMS, seed, scratch)
            while basis.grow():
                previous = values
                values, error_bound = basis.estimates(k)
                if (
                    max(error_bound, 2 * np.max(values - previous))
                    <= tolerance * values[0]
                ):
                    break
    rows = [
        (position, value, energy)
        for position, value in enumerate(values.tolist(), start=1)
    ]
    return create_small_df(
        spark, rows, "place int, singular_value double, total_energy double"
    )


class _KrylovBasis:
    """An orthonormal Krylov basis over the items, extended one block of vectors at a time.

    Each item's ``columns`` array holds its basis entries, followed by its entries in the latest
    block's image under A'A.
    """

    def __init__(self, matrix: DataFrame, width: int, seed: int, scratch: Scratch):
        self._matrix, self._scratch = matrix, scratch
        self._projection = np.zeros((0, 0))
        with_probes = matrix.withColumn(
            "probe", uniform_vector(width, seed, "probe", "user_id")
        )
        image = build_vector("sum(rating * (probe[{f}] - 0.5D))", width).alias(
            "columns"
        )
        self._store(with_probes.groupBy("item_id").agg(image), width)

    def grow(self) -> bool:
        """Append the orthonormalized residual as a block, or return False if it is negligible."""
        eigenvalues, eigenvectors = np.linalg.eigh(self._leftover)
        above_noise = eigenvalues > NOISE_TOLERANCE * (
            np.trace(self._leftover) + np.sum(self._overlap**2)
        )
        width = int(above_noise.sum())
        if not width:
            return False
        residual_coeffs = np.vstack([-self._overlap, np.eye(len(eigenvalues))])
        block_coeffs = (
            residual_coeffs
            @ eigenvectors[:, above_noise]
            / np.sqrt(eigenvalues[above_noise])
        )
        basis = F.slice("columns", 1, len(self._projection)).alias("basis")
        items = self._scratch.advance(
            "block",
            self._items.select(
                "item_id",
                basis,
                _multiply_by_matrix("columns", block_coeffs).alias("vector"),
            ),
        )
        # Unless materialized, user vectors stay co-partitioned with their cells for the A' product.
        users = self._product(items.drop("basis"), "user_id", width)
        image = self._product(users, "item_id", width).toDF("item_id", "image")
        columns = concat("basis", "vector", "image").alias("columns")
        self._projection = np.pad(self._projection, (0, width))
        self._store(items.join(image, "item_id").select("item_id", columns), width)
        self._projection[:, -width:] = self._overlap
        return True

    def estimates(self, k: int) -> tuple[np.ndarray, float]:
        """Return the current top ``k`` singular value estimates and a bound on their error."""
        eigenvalues, eigenvectors = np.linalg.eigh(self._projection, UPLO="U")
        eigenvalues = eigenvalues[::-1][:k].clip(min=0)
        last_block_coeffs = eigenvectors[-len(self._leftover) :, ::-1][:, :k]
        residuals = np.sum(
            last_block_coeffs * (self._leftover @ last_block_coeffs), axis=0
        ).clip(min=0)
        values = np.sqrt(eigenvalues)
        error_bound = np.max(np.sqrt(eigenvalues + np.sqrt(residuals)) - values)
        return np.pad(values, (0, k - len(values))), float(error_bound)

    def _store(self, items: DataFrame, width: int) -> None:
        """Save the table and split the image into its projection onto the basis and a residual."""
        basis_size = len(self._projection)
        self._items = self._scratch.advance("items", items)
        self._overlap, gram = np.split(
            _inner_products(self._items, basis_size, width), [basis_size]
        )
        self._leftover = gram - self._overlap.T @ self._overlap

    def _product(self, vectors: DataFrame, output_key: str, width: int) -> DataFrame:
        """Multiply item vectors by A or user vectors by A', giving a vector per ``output_key``."""
        product = build_vector("sum(rating * vector[{f}])", width).alias("vector")
        joined = lookup(
            self._matrix, {vectors.columns[0]: vectors}, widths={"item_id": width}
        )
        return joined.groupBy(output_key).agg(product)


def _inner_products(items: DataFrame, basis_size: int, width: int) -> np.ndarray:
    """Compute the dot products of all columns with the last ``width`` columns, over all items."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis_size + width, width))
        for batch in batches:
            columns = to_matrix(batch["columns"], basis_size + width)
            total += columns.T @ columns[:, basis_size:]
        yield pa.record_batch({"entry": np.arange(total.size), "value": total.ravel()})

    partials = items.select("columns").mapInArrow(
        compute_partial_sums, "entry bigint, value double"
    )
    sums = (
        partials.groupBy("entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("entry")
    )
    return sums["value"].to_numpy().reshape(basis_size + width, width)


def _multiply_by_matrix(vector_col: str, matrix: np.ndarray) -> Column:
    @arrow_udf("array<double>")
    def multiply(rows: pa.Array) -> pa.Array:
        return to_lists(to_matrix(rows, len(matrix)) @ matrix)

    return multiply(vector_col)
