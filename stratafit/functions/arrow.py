"""Executor-side helpers for Arrow batches and list columns."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """View a column of equal-length lists as a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), width)


def to_symmetric(triangles: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Expand a column of upper triangles, packed in row-major order, into symmetric matrices."""
    rows, columns = np.triu_indices(width)
    matrices = np.empty((len(triangles), width, width))
    matrices[:, rows, columns] = matrices[:, columns, rows] = to_matrix(
        triangles, len(rows)
    )
    return matrices


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``min_bytes``, for bulk processing."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
