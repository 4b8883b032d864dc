"""Nelson-Siegel curve fitting, run inside Spark tasks.

    rate(t) = beta0 + beta1 * f + beta2 * (f - exp(-x)),  x = t / decay,  f = (1 - exp(-x)) / x

For a fixed decay the betas are solved by linear least squares, so only the decay is searched.
"""

import numpy as np
import pandas as pd

DECAY_RANGE = (0.5, 10.0)
FIT_COLUMNS = ["beta0", "beta1", "beta2", "decay", "rmse"]
FIT_SCHEMA = ", ".join(f"{name} double" for name in FIT_COLUMNS)

_GRID_SIZE = 48
_ZOOM_STEPS = np.linspace(-1, 1, 9)
_ERROR_TOLERANCE = 1e-4
_DECAY_TOLERANCE = 1e-7


def fit_each(curves: pd.Series) -> pd.DataFrame:
    """Fit each curve from a flattened array of (years, mean rate, quote count, variance) points."""
    return pd.DataFrame(
        [fit(*points.reshape(-1, 4).T) for points in curves], columns=FIT_COLUMNS
    )


def fit(
    years: np.ndarray,
    rates: np.ndarray,
    quote_counts: np.ndarray,
    variances: np.ndarray,
) -> tuple[float, ...]:
    """Fit one curve and return its betas, decay and RMSE over all quotes.

    The error can have several local minima in the decay, so the grid search refines each one.
    It stops only on convergence: when the error is flat or the decay is accurate to seven digits.
    """
    weights = quote_counts / quote_counts.sum()

    def solve_betas(decays: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = years / decays[..., None]
        slope = -np.expm1(-x) / x
        basis = np.stack([np.ones_like(x), slope, slope - np.exp(-x)], axis=-1)
        sqrt_weights = np.sqrt(weights)
        betas = np.linalg.pinv(basis * sqrt_weights[:, None], rcond=1e-11) @ (
            rates * sqrt_weights
        )
        residuals = (basis @ betas[..., None])[..., 0] - rates
        return betas, (residuals**2 + variances) @ weights

    grid = np.geomspace(*DECAY_RANGE, _GRID_SIZE)
    _, errors = solve_betas(grid)
    padded_errors = np.pad(errors, 1, constant_values=np.inf)
    local_minima = grid[~((errors > padded_errors[:-2]) | (errors > padded_errors[2:]))]

    grid_ratio = grid[1] / grid[0]
    while True:
        decays = np.clip(local_minima[:, None] * grid_ratio**_ZOOM_STEPS, *DECAY_RANGE)
        betas, errors = solve_betas(decays)
        is_flat = np.all(
            np.ptp(errors, axis=1) <= _ERROR_TOLERANCE * errors.min(axis=1)
        )
        if is_flat or grid_ratio - 1 < _DECAY_TOLERANCE:
            break
        local_minima = decays[np.arange(len(local_minima)), errors.argmin(axis=1)]
        grid_ratio **= _ZOOM_STEPS[1] - _ZOOM_STEPS[0]
    best_index = np.unravel_index(errors.argmin(), errors.shape)
    return (*betas[best_index], decays[best_index], np.sqrt(errors[best_index]))
