"""Sparse row vectors, one per text."""

import numpy as np

from rillworks.llm.kernels.ragged import Ragged


class SparseRows:
    """A CSR matrix: `columns` holds each row's distinct column indices, aligned with `values`."""

    def __init__(self, columns: Ragged, values: np.ndarray):
        self.columns = columns
        self.values = columns.with_values(values)

    @classmethod
    def tf_idf(
        cls, columns: Ragged, counts: np.ndarray, idf: np.ndarray
    ) -> "SparseRows":
        """Weight terms by `(1 + ln count) * idf[column]` and L2-normalise each row."""
        weights = (1 + np.log(counts, dtype=np.float32)) * idf[columns.values]
        norms = np.sqrt(columns.with_values(weights * weights).sums(), dtype=np.float32)
        return cls(columns, weights / np.repeat(norms, columns.sizes))

    def __len__(self) -> int:
        return len(self.columns)

    def __iter__(self):
        return zip(self.columns, self.values)

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense vector or matrix that has one row per column of this matrix."""
        products = np.zeros((len(self), *dense.shape[1:]))
        for row, (columns, values) in enumerate(self):
            products[row] = values @ dense.take(columns, axis=0)
        return products

    def sum_by(self, groups: np.ndarray, n_groups: int, n_columns: int) -> np.ndarray:
        """Sum rows by group into a dense matrix of shape `(n_columns, n_groups)`."""
        flat_indices = (
            self.columns.values.astype(np.int64) * n_groups + groups[self.columns.rows]
        )
        return np.bincount(
            flat_indices, self.values.values, n_columns * n_groups
        ).reshape(-1, n_groups)


def smoothed_idf(doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
    """Return each term's smoothed IDF, given its document frequency among `n_docs` documents."""
    return (1 + np.log((1 + n_docs) / (1 + doc_freqs))).astype(np.float32)
