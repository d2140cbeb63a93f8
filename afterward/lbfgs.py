"""L-BFGS optimizer for gradients summed over a Spark table, matching Spark ML's steps and stopping criteria."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Objective function that returns the loss and its gradient at a point.
Gradient = Callable[[np.ndarray], tuple[float, np.ndarray]]

_TOLERANCE = 1e-6
_MAX_TRIALS = 10


class _LineSearchTrial(NamedTuple):
    step: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimize(objective: Gradient, x0: np.ndarray, max_iter: int) -> np.ndarray:
    """Return the solution after ``max_iter`` steps, or earlier on convergence or two consecutive failed line searches."""
    x, (loss, gradient) = x0, objective(x0)
    corrections = deque(maxlen=10)
    loss_history = deque([math.inf], maxlen=20)
    initial_loss = loss
    iteration = 0
    last_search_failed = False
    while iteration < max_iter and np.linalg.norm(gradient) > max(
        _TOLERANCE * loss, 1e-8
    ):
        direction = _search_direction(gradient, corrections)
        initial = _LineSearchTrial(0.0, loss, gradient @ direction, gradient)
        accepted = _line_search(
            objective,
            x,
            direction,
            initial,
            1.0 if iteration else 1 / np.linalg.norm(direction),
        )
        if accepted is None:
            if last_search_failed:
                break
            corrections.clear()
            last_search_failed = True
            continue
        corrections.append((accepted.step * direction, accepted.gradient - gradient))
        x = x + accepted.step * direction
        loss = accepted.loss
        gradient = accepted.gradient
        iteration = iteration + 1
        last_search_failed = False
        loss_history.append(loss)
        if max(loss_history) - loss <= _TOLERANCE * initial_loss:
            break
    return x


def _search_direction(
    gradient: np.ndarray, corrections: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction from recent correction pairs using the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for delta_x, delta_grad in reversed(corrections):
        alphas.append(delta_x @ direction / (delta_x @ delta_grad))
        direction -= alphas[-1] * delta_grad
    if corrections:
        delta_x, delta_grad = corrections[-1]
        direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for delta_x, delta_grad in corrections:
        direction += (
            alphas.pop() - delta_grad @ direction / (delta_x @ delta_grad)
        ) * delta_x
    return direction


def _line_search(
    objective: Gradient,
    x: np.ndarray,
    direction: np.ndarray,
    initial: _LineSearchTrial,
    step: float,
) -> _LineSearchTrial | None:
    """Return a step satisfying the strong Wolfe conditions (Nocedal and Wright, algorithms 3.5 and 3.6), or None."""

    def evaluate_step(step_size: float) -> _LineSearchTrial:
        loss, gradient = objective(x + step_size * direction)
        return _LineSearchTrial(step_size, loss, gradient @ direction, gradient)

    def violates_armijo(trial: _LineSearchTrial) -> bool:
        return trial.loss > initial.loss + 1e-4 * trial.step * initial.slope

    def satisfies_curvature(trial: _LineSearchTrial) -> bool:
        return abs(trial.slope) <= 0.9 * abs(initial.slope)

    def zoom(low: _LineSearchTrial, high: _LineSearchTrial) -> _LineSearchTrial | None:
        for _ in range(_MAX_TRIALS):
            interpolated_step = _cubic_minimum(
                *sorted([low, high], key=lambda endpoint: endpoint.step)
            )
            if math.isnan(interpolated_step):
                return None
            trial = evaluate_step(interpolated_step)
            if violates_armijo(trial) or trial.loss >= low.loss:
                high = trial
            elif satisfies_curvature(trial):
                return trial
            else:
                low, high = trial, (
                    low if trial.slope * (high.step - low.step) >= 0 else high
                )
        return None

    previous = initial
    for _ in range(_MAX_TRIALS):
        trial = evaluate_step(step)
        if violates_armijo(trial) or (
            previous is not initial and trial.loss >= previous.loss
        ):
            return zoom(previous, trial)
        if satisfies_curvature(trial):
            return trial
        if trial.slope >= 0:
            return zoom(trial, previous)
        previous, step = trial, 1.5 * step
    return None


def _cubic_minimum(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the minimizer of the cubic interpolating two trials, clipped to the middle 80% of their interval."""
    width = np.float64(right.step - left.step)
    with np.errstate(divide="ignore", invalid="ignore"):
        d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
        d2 = np.sqrt(d1**2 - left.slope * right.slope)
        return right.step - width * np.clip(
            (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2), 0.1, 0.9
        )
