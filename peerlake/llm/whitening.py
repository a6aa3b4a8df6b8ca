"""PCA whitening of embeddings without computing a covariance matrix.

Golub-Kahan-Lanczos bidiagonalisation builds orthonormal bases ``U`` and ``V`` with ``X V = U B``
for the centred data matrix ``X`` by alternating the products ``X v`` and ``X' u``. The SVD of the
small bidiagonal ``B`` converges to give the standard deviations (from its singular values) and the
principal components (from its singular vectors).

A row of ``u`` depends only on the same row of ``X``, so each task computes its slice of ``u`` and
immediately multiplies it by ``X'``. An iteration therefore takes one scan, and ``U`` is never
materialised: it equals ``X W`` for a small ``W``. Each iteration processes a block of vectors. This
saves scans and recovers components of equal variance, of which a single vector would find only one.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.llm.arrays import lengths_to_offsets
from peerlake.llm.documents import pack_source_row, unpack_source_row
from peerlake.llm.staging import StagedTable

BLOCK_BYTES = 4 << 20

# Larger values could overflow the sum of squares.
_MAX_ABS_VALUE = 1e100
# Tolerances relative to the first component: the residual at which a component has converged, and
# the variance that is indistinguishable from rounding error.
_CONVERGED, _NO_VARIANCE = 1e-15, 1e-12


class Whitening(NamedTuple):
    """A PCA whitening model fitted on ``count`` vectors.

    ``components`` holds one unit vector per row, and ``deviations`` the standard deviation along
    each. ``variance`` is the total over all dimensions, and ``scans`` the number of Lanczos steps.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    variance: float
    scans: int = 0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.deviations**2 / (self.variance or 1)


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-empty and has no element that is null, NaN or beyond +/-1e100."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) <= _MAX_ABS_VALUE)
    return F.coalesce((F.size(vector) > 0) & is_finite, F.lit(False))


def fit_whitening(
    df: DataFrame, components: int, column: str = "embedding", block: int | None = None
) -> Whitening:
    """Fit the top principal ``components`` of the vectors in ``column``, by descending variance.

    Variances are population variances (divisor n), and each component is signed so that its
    largest-magnitude entry is positive. ``block`` is the Lanczos block size and defaults to
    ``components``. A smaller block needs more scans and finds at most ``block`` components of equal
    variance.

    Vectors are ignored if they fail ``is_finite_vector`` or do not have the most common dimension
    (ties go to the largest). Duplicate rows are all counted. Zero-variance directions are dropped,
    so a small input may yield fewer components, and an empty one yields none.
    """
    if components < 1 or block is not None and block < 1:
        raise ValueError("expected at least one component and one vector to a block")
    vector_col = F.col(column).cast("array<double>")
    vectors = df.where(is_finite_vector(F.col(column))).select(
        vector_col.alias("vector")
    )
    dimension_counts = vectors.groupBy(F.size("vector").alias("dimension")).count()
    most_common = dimension_counts.orderBy(F.desc("count"), F.desc("dimension")).first()
    if most_common is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    dimension, count = most_common

    matrix = _RowBlocks(vectors.where(F.size("vector") == dimension), dimension)
    mean = matrix.total(lambda row_block: row_block.sum(axis=0)) / count
    (sum_of_squares,) = matrix.total(
        lambda row_block: np.square(row_block - mean).sum()
    )

    def multiply_gramian(v: np.ndarray) -> np.ndarray:
        def multiply_block(row_block: np.ndarray) -> np.ndarray:
            centred = row_block - mean
            u = centred @ v
            return centred.T @ u

        return matrix.total(multiply_block).reshape(v.shape)

    lanczos = _Bidiagonalisation(
        multiply_gramian, dimension, sum_of_squares / dimension or 1.0
    )
    eigenvalues, eigenvectors = lanczos.run(
        min(components, dimension), block or components
    )
    matrix.release()

    # Centring identical rows leaves the mean's rounding error, which must not count as variance.
    noise_floor = (
        count * np.square(np.finfo(float).eps * np.log2(2 * count) * mean).sum()
    )
    has_variance = (
        eigenvalues > max(_NO_VARIANCE * eigenvalues[0], noise_floor)
        if sum_of_squares
        else np.zeros(len(eigenvalues), bool)
    )
    eigenvectors = eigenvectors[has_variance]
    largest_entries = np.take_along_axis(
        eigenvectors, np.abs(eigenvectors).argmax(axis=1)[:, None], axis=1
    )
    std_devs = np.sqrt(eigenvalues[has_variance] / count)
    return Whitening(
        count,
        mean,
        eigenvectors * np.sign(largest_entries),
        std_devs,
        sum_of_squares / count,
        lanczos.steps,
    )


def whiten(df: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add a ``whitened`` column: each vector's PCA projection, scaled to unit variance.

    It is null if the vector fails ``is_finite_vector`` or does not match the model's dimension.
    """
    mean = model.mean
    whitening_matrix = model.components.T / model.deviations

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        not_null = vectors.is_valid().to_numpy(zero_copy_only=False)
        projected = (
            vectors.flatten().to_numpy().reshape(not_null.sum(), len(mean)) - mean
        ) @ whitening_matrix
        offsets = pa.array(
            lengths_to_offsets(not_null * whitening_matrix.shape[1]), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, projected.ravel(), mask=vectors.is_null()
        )

    vector_col = F.col(column)
    is_valid = is_finite_vector(vector_col) & (F.size(vector_col) == len(mean))
    whitened = project(F.when(is_valid, vector_col.cast("array<double>"))).alias(
        "whitened"
    )
    return unpack_source_row(
        df.select(pack_source_row(df.columns), whitened), whitened=F.col("whitened")
    )


class _RowBlocks(StagedTable):
    """Vectors staged once as dense matrix blocks, to avoid row-by-row decoding on each scan."""

    def __init__(self, vectors: DataFrame, dimension: int):
        rows_per_block = max(BLOCK_BYTES // (8 * dimension), 1)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), rows_per_block):
                    entries = (
                        batch["vector"][start : start + rows_per_block]
                        .flatten()
                        .to_numpy()
                    )
                    yield pa.record_batch({"entries": [entries.tobytes()]})

        super().__init__(vectors.mapInArrow(pack_blocks, "entries binary"))
        self._dimension = dimension

    def total(self, map_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return the flattened sum of ``map_block`` over all blocks. Only the sum is collected."""
        dimension = self._dimension

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            subtotal = None
            for batch in batches:
                for entries in batch["entries"]:
                    block_result = map_block(
                        np.frombuffer(entries.as_buffer()).reshape(-1, dimension)
                    )
                    subtotal = (
                        block_result if subtotal is None else subtotal + block_result
                    )
            if subtotal is not None:
                yield pa.record_batch(
                    {"cell": np.arange(subtotal.size), "sum": subtotal.ravel()}
                )

        sums = (
            self.rows.mapInArrow(sum_partition, "cell long, sum double")
            .groupBy("cell")
            .sum("sum")
        )
        return sums.toArrow().sort_by("cell").column(1).to_numpy()


class _Bidiagonalisation:
    """Block Lanczos bidiagonalisation of a matrix ``X``, accessed only through ``v -> X'(X v)``.

    The recurrence runs on ``X`` augmented with the rows of ``sqrt(damping) I``. This shifts every
    squared singular value by ``damping`` without changing the right singular vectors, and keeps
    ``W`` bounded even if ``X`` does not have full column rank.
    """

    def __init__(
        self,
        multiply_gramian: Callable[[np.ndarray], np.ndarray],
        dimension: int,
        damping: float,
    ):
        self._there_and_back = multiply_gramian
        self._damping = damping
        self._random = np.random.default_rng(0)
        self._v, self._w, self._xt_u = np.zeros((3, dimension, 0))
        self.bidiagonal = np.zeros((0, 0))
        self.steps = 0

    def run(self, k: int, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` squared singular values and right singular vectors of ``X``."""
        v = self._orthonormal(self._random.normal(size=(len(self._v), block)))
        beta = np.zeros((0, v.shape[1]))
        while True:
            alpha, xt_u = self._extend(v, beta)
            residual = xt_u - v @ alpha.T
            v = self._orthonormal(residual)
            beta = residual.T @ v

            left_vectors, singular_values, right_vectors = np.linalg.svd(
                self.bidiagonal
            )
            residual_norms = np.linalg.norm(
                beta.T @ left_vectors[-len(beta) :, :k], axis=0
            )
            if (
                len(singular_values) >= k
                and residual_norms.max() <= _CONVERGED * singular_values[0]
            ):
                return (
                    singular_values[:k] ** 2 - self._damping,
                    right_vectors[:k] @ self._v.T,
                )

    def _extend(self, v: np.ndarray, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Append ``v`` and ``u``, where ``u alpha = X v - u_prev beta``; return alpha and X'u."""
        size = len(self.bidiagonal)
        prev_block = slice(size - len(beta), size)
        w = v - self._w[:, prev_block] @ beta
        xt_u = self._there_and_back(w) + self._damping * w
        self.steps += 1

        # Fully reorthogonalise against the left basis. U'u equals W'(X'u), so this needs no scan.
        projection = self._w.T @ xt_u
        w, xt_u = w - self._w @ projection, xt_u - self._xt_u @ projection
        alpha = np.linalg.cholesky(w.T @ xt_u, upper=True)
        w, xt_u = (np.linalg.solve(alpha.T, vectors.T).T for vectors in (w, xt_u))

        self._v, self._w = np.hstack([self._v, v]), np.hstack([self._w, w])
        self._xt_u = np.hstack([self._xt_u, xt_u])
        self.bidiagonal = np.pad(self.bidiagonal, (0, len(alpha)))
        self.bidiagonal[prev_block, size:], self.bidiagonal[size:, size:] = beta, alpha
        return alpha, xt_u

    def _orthonormal(self, candidates: np.ndarray) -> np.ndarray:
        """Orthonormalise ``candidates`` with full reorthogonalisation against the right basis.

        Linearly dependent vectors are replaced with random ones.
        """
        basis = self._v
        for vector in candidates.T[: len(basis) - basis.shape[1]]:
            while True:
                first_pass = vector - basis @ (basis.T @ vector)
                second_pass = first_pass - basis @ (basis.T @ first_pass)
                if np.linalg.norm(second_pass) > np.linalg.norm(first_pass) / 2:
                    break
                vector = self._random.normal(size=len(basis))
            basis = np.column_stack([basis, second_pass / np.linalg.norm(second_pass)])
        return basis[:, self._v.shape[1] :]
