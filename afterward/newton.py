"""Newton's method for convex objectives whose derivatives are aggregated over a Spark table."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class SparseSymmetric(NamedTuple):
    """A symmetric positive definite matrix, stored as its diagonal and the non-zero entries above it."""

    diagonal: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        upper = np.bincount(self.rows, self.values * vector[self.columns], len(vector))
        lower = np.bincount(self.columns, self.values * vector[self.rows], len(vector))
        return self.diagonal * vector + upper + lower

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve ``A @ x = rhs`` using conjugate gradients with a Jacobi (diagonal) preconditioner."""
        solution = np.zeros_like(rhs)
        residual = rhs.copy()
        direction = residual / self.diagonal
        error = initial_error = residual @ direction
        for _ in range(100 + 20 * len(rhs)):
            if error <= 1e-22 * initial_error:
                break
            product = self.times(direction)
            step = error / (direction @ product)
            solution = solution + step * direction
            residual = residual - step * product
            previous_error = error
            error = residual @ (residual / self.diagonal)
            direction = residual / self.diagonal + error / previous_error * direction
        return solution


Hessian = np.ndarray | SparseSymmetric
# Returns the loss, gradient and Hessian at a point.
Derivatives = Callable[[np.ndarray], tuple[float, np.ndarray, Hessian]]


def minimise(
    derivatives: Derivatives,
    initial_point: np.ndarray,
    tolerance: float,
    max_passes: int = 200,
    solve: Callable[[Hessian, np.ndarray], np.ndarray] = np.linalg.solve,
) -> tuple[np.ndarray, Hessian]:
    """Return the minimiser and last Hessian once the predicted relative loss decrease is within ``tolerance``.

    Backtracks by halving any step that increases the loss.
    """
    point = initial_point
    step = np.zeros_like(initial_point)
    best_loss = math.inf
    for _ in range(max_passes):
        loss, gradient, hessian = derivatives(point + step)
        if loss > best_loss * (1 + 1e-12):
            step = step / 2
            continue
        point, best_loss = point + step, loss
        step = -solve(hessian, gradient)
        if -gradient @ step <= tolerance * loss:
            return point + step, hessian
    raise ArithmeticError(f"The fit did not converge in {max_passes} passes.")
