"""Unoptimized NumPy reference implementations of the model computations."""

import math

import numpy as np


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def svr_objective(x, y, weights, intercept, c, epsilon) -> float:
    errors = np.abs(y - x @ weights - intercept)
    return np.dot(weights, weights) / 2 + c * np.maximum(errors - epsilon, 0).sum()


def reference_svr_minimum(x, y, c, epsilon) -> float:
    """Return the minimum SVR loss via iteratively reweighted least squares (monotone descent)."""
    design = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    coefs = np.linalg.lstsq(design, y)[0]
    for residual_floor in np.geomspace(1, 1e-9, 2000):
        residual = y - design @ coefs
        upper_weights, lower_weights = (
            c / 2 / np.maximum(abs(residual - e), residual_floor)
            for e in (epsilon, -epsilon)
        )
        rhs = design.T @ (upper_weights * (y - epsilon) + lower_weights * (y + epsilon))
        coefs = np.linalg.solve(
            penalty + (design.T * (upper_weights + lower_weights)) @ design, rhs
        )
    return svr_objective(x, y, coefs[:-1], coefs[-1], c, epsilon)
