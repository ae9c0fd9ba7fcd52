"""Tail probability of Student's t distribution, which has no built-in Spark function."""

import math

import numpy as np

SMALLEST_P_VALUE = 1e-300

# Exp-sinh quadrature over (0, infinity), after Takahasi and Mori (1974).
_STEP = 1 / 64
_GRID = np.arange(-4.5, 4.5, _STEP)
_NODES = np.exp(np.pi / 2 * np.sinh(_GRID))
_WEIGHTS = _STEP * np.pi / 2 * np.cosh(_GRID) * _NODES


def two_sided_p_value(t_statistic: float, degrees_of_freedom: float) -> float:
    """Return the two-sided p-value of a t-statistic, or 0 if it is below 1e-300.

    The tail is integrated relative to the density at its lower bound, which preserves relative
    precision for extreme statistics and for the billions of degrees of freedom of a large table.
    """

    def log_density(x):
        return -(degrees_of_freedom + 1) / 2 * np.log1p(x * x / degrees_of_freedom)

    def log_tail(lower_bound: float) -> float:
        relative_density = np.exp(
            log_density(lower_bound + _NODES) - log_density(lower_bound)
        )
        return log_density(lower_bound) + math.log(relative_density @ _WEIGHTS)

    p_value = min(1.0, math.exp(log_tail(abs(t_statistic)) - log_tail(0.0)))
    return p_value if p_value >= SMALLEST_P_VALUE else 0.0
