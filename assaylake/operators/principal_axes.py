"""Truncated PCA for tall matrices, and linear factor models built from the principal axes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.errors import NotConverged
from assaylake.functions.numbers import EPSILON
from assaylake.operators.vectors import sum_statistic

_BLOCK_SIZE = 64
_BLOCKS_BEFORE_RESTART = 8

# Residuals below this fraction of the largest variance are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Axes:
    """Principal axes as unit column vectors, sorted by descending variance. All have nonzero variance."""

    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def as_factor_model(self) -> FactorModel:
        """Build a probabilistic PCA model (Tipping and Bishop, 1999), treating residual variance as isotropic noise."""
        n_features, rank = self.directions.shape
        residual_variance = (self.total_variance - self.variances.sum()) / max(
            n_features - rank, 1
        )
        noise_variance = max(
            residual_variance, 1e-3 * self.total_variance / n_features, EPSILON
        )
        loadings = self.directions * np.sqrt(
            np.maximum(self.variances - noise_variance, 0)
        )
        return FactorModel(loadings, np.full(n_features, noise_variance))


@dataclass(frozen=True)
class FactorModel:
    """``vector = loadings @ factors + noise`` with independent standard normal factors."""

    loadings: np.ndarray
    noise_variances: np.ndarray

    def posterior(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the posterior mean and covariance of each row's factors, given its observed values."""
        n_features, rank = self.loadings.shape
        weighted_loadings = self.loadings / self.noise_variances[:, None]
        precision_terms = (
            weighted_loadings[:, :, None] * self.loadings[:, None, :]
        ).reshape(n_features, rank * rank)
        precision = (np.isfinite(vectors) @ precision_terms).reshape(
            len(vectors), rank, rank
        )
        covariance = np.linalg.inv(precision + np.eye(rank))
        return (
            np.einsum(
                "nab,nb->na", covariance, np.nan_to_num(vectors) @ weighted_loadings
            ),
            covariance,
        )

    def expected(self, vectors: np.ndarray) -> np.ndarray:
        """Return the expected noise-free value of every cell, including missing ones."""
        return self.posterior(vectors)[0] @ self.loadings.T


def compute_principal_axes(
    df: DataFrame,
    group_column: str,
    feature_counts: Mapping[str, int],
    n_axes: Mapping[str, int],
    tolerance: float = 1e-10,
    max_passes: int = 100,
) -> dict[str, Axes]:
    """Compute the leading principal axes of each group's centred vectors, treating missing values as 0.

    Uses the block Lanczos method regardless of the number of features. Each pass multiplies one block of
    directions by the covariance matrix without forming the matrix, then estimates the axes from the span of
    the blocks so far. An axis has converged when its residual divided by its eigenvalue gap, which bounds its
    angular error, is below ``tolerance``. Raises ``NotConverged`` if that takes more than ``max_passes``.
    """
    solvers = {
        name: _KrylovSearch(n_features, n_axes[name])
        for name, n_features in feature_counts.items()
        if n_features
    }
    axes: dict[str, Axes] = {}
    for _ in range(max_passes):
        if blocks := {
            name: solver.block for name, solver in solvers.items() if name not in axes
        }:
            for name, sums in _multiply_by_scatter_matrix(
                df, group_column, blocks
            ).items():
                if eigenpairs := solvers[name].advance(
                    sums[2:].reshape(blocks[name].shape) / sums[0], tolerance
                ):
                    axes[name] = _canonicalize_axes(
                        *eigenpairs, total_variance=sums[1] / sums[0]
                    )
        if len(axes) == len(solvers):
            return axes
    raise NotConverged(
        f"the principal axes of {sorted(solvers.keys() - axes)} need more than {max_passes} passes"
    )


class _KrylovSearch:
    """Block Lanczos state: an orthonormal basis, its image under the covariance matrix and the next ``block``."""

    def __init__(self, n_features: int, n_axes: int) -> None:
        self._n_axes = n_axes
        self._block_size = max(_BLOCK_SIZE, 2 * n_axes)
        self._basis = self._image = np.empty((n_features, 0))
        self.block = np.linalg.qr(
            np.random.default_rng(0).standard_normal((n_features, self._block_size))
        ).Q

    def advance(
        self, block_image: np.ndarray, tolerance: float
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Run one iteration given ``covariance @ block``. Return the directions and variances once converged."""
        self._basis, self._image = np.hstack([self._basis, self.block]), np.hstack(
            [self._image, block_image]
        )
        variances, eigenvectors = np.linalg.eigh(self._basis.T @ self._image)
        variances = variances[::-1]
        eigenvectors = eigenvectors[:, ::-1].copy()
        leading_vectors = eigenvectors[:, : self._block_size]
        directions = self._basis @ leading_vectors
        residuals = (
            self._image @ leading_vectors - directions * variances[: self._block_size]
        )
        residual_norms = np.linalg.norm(residuals, axis=0)
        noise_floor = _ROUNDING_TOLERANCE * max(variances[0], EPSILON**2)
        eigengaps = -np.diff(variances, prepend=np.inf, append=0)
        converged = residual_norms <= np.maximum(
            tolerance
            * np.minimum(eigengaps[:-1], eigengaps[1:])[: len(residual_norms)],
            noise_floor,
        )
        remaining_dims = self._basis.shape[0] - self._basis.shape[1]
        if converged[: self._n_axes].all() or not remaining_dims:
            return directions[:, : self._n_axes], variances[: self._n_axes]
        self.block = residuals[:, residual_norms > noise_floor][:, :remaining_dims]
        for _ in range(2):
            self.block = np.linalg.qr(
                self.block - self._basis @ (self._basis.T @ self.block)
            ).Q
        if self._basis.shape[1] >= _BLOCKS_BEFORE_RESTART * self._block_size:
            restart_vectors = eigenvectors[:, : self._basis.shape[1] // 2]
            self._basis, self._image = (
                self._basis @ restart_vectors,
                self._image @ restart_vectors,
            )
        return None


def _multiply_by_scatter_matrix(
    df: DataFrame, group_column: str, bases: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Return one flat array per group: the row count, the sum of squares and the scatter matrix times the basis."""

    def compute_partial_sums(name: str, vectors: np.ndarray) -> np.ndarray:
        vectors = np.nan_to_num(vectors)
        product = vectors.T @ (vectors @ bases[name])
        return np.concatenate(
            [[len(vectors), np.square(vectors).sum()], product.ravel()]
        )

    return sum_statistic(
        df.where(F.col(group_column).isin(list(bases))),
        group_column,
        compute_partial_sums,
    )


def _canonicalize_axes(
    directions: np.ndarray, variances: np.ndarray, total_variance: float
) -> Axes:
    """Drop axes with negligible variance and flip signs so that each axis's largest-magnitude weight is positive."""
    has_variance = variances > max(1e-13 * total_variance, EPSILON**2)
    directions = directions[:, has_variance]
    largest_weights = np.take_along_axis(
        directions, np.abs(directions).argmax(axis=0)[None], axis=0
    )
    return Axes(
        directions * np.sign(largest_weights), variances[has_variance], total_variance
    )
