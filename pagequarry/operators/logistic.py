"""Logistic regression for a small number of features, using Newton's method with one aggregation per iteration.

MLlib's implementation does not regularize the intercept, so it has no solution when all labels are equal.
"""

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"
_MAX_ITERATIONS = 100
# Convergence is quadratic, so the error left after a step of this size is much smaller still.
_CONVERGENCE_TOLERANCE = 1e-7
# Beyond this margin the probability would be 0 or 1 in double precision.
_MAX_MARGIN = 35.0


class Prior(NamedTuple):
    """Gaussian prior with mean ``centre`` and precision ``pull``: the penalty is ``pull * (weight - centre)**2 / 2``."""

    centre: float = 0.0
    pull: float = 1.0


class FitResult(NamedTuple):
    """Fitted weights by feature name, and their regularized loss."""

    weights: dict[str, float]
    loss: float


def probability(weights: dict[str, float]) -> Column:
    """Return the predicted probability, strictly between 0 and 1, from the feature columns named in ``weights``."""
    return 1 / (
        1
        + F.exp(
            -F.greatest(
                F.lit(-_MAX_MARGIN), F.least(_margin(weights), F.lit(_MAX_MARGIN))
            )
        )
    )


def fit_logistic(
    examples: DataFrame,
    features: list[str],
    label: str,
    priors: dict[str, Prior] | None = None,
) -> FitResult:
    """Fit weights that minimize the total logistic loss plus an L2 penalty on each weight, including the intercept."""
    names = [INTERCEPT, *features]
    prior_mean, prior_precision = np.array(
        [(priors or {}).get(name, Prior()) for name in names]
    ).T
    weights = prior_mean
    step = np.zeros(len(names))
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        trial_weights = weights - step
        loss, gradient, hessian = _loss_and_derivatives(
            examples, dict(zip(names, trial_weights.tolist())), label
        )
        loss += prior_precision @ np.square(trial_weights - prior_mean) / 2
        if loss > best_loss * (1 + 1e-12):
            step = step / 2
            continue
        weights, best_loss = trial_weights, loss
        step = np.linalg.solve(
            hessian + np.diag(prior_precision),
            gradient + prior_precision * (weights - prior_mean),
        )
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return FitResult(dict(zip(names, (weights - step).tolist())), loss)
    raise ArithmeticError(
        f"logistic regression did not converge in {_MAX_ITERATIONS} steps"
    )


def _margin(weights: dict[str, float]) -> Column:
    return sum(
        F.lit(weight) if name == INTERCEPT else weight * F.col(name)
        for name, weight in weights.items()
    )


def _loss_and_derivatives(
    examples: DataFrame, weights: dict[str, float], label: str
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total loss over all examples, with its gradient and Hessian."""
    terms = ["1" if name == INTERCEPT else name for name in weights]
    loss_expr = (
        f"greatest(margin, 0) + log1p(exp(-abs(margin))) - if({label}, margin, 0)"
    )
    gradient_exprs = [f"(chance - int({label})) * {term}" for term in terms]
    hessian_exprs = [
        f"chance * (1 - chance) * {a} * {b}"
        for a, b in combinations_with_replacement(terms, 2)
    ]
    scored = examples.withColumn("margin", _margin(weights)).selectExpr(
        "*", "1 / (1 + exp(-margin)) as chance"
    )
    sums = scored.selectExpr(
        *(
            f"coalesce(sum({term}), 0)"
            for term in [loss_expr, *gradient_exprs, *hessian_exprs]
        )
    ).collect()[0]
    upper_triangle = np.zeros((len(terms), len(terms)))
    upper_triangle[np.triu_indices(len(terms))] = sums[len(terms) + 1 :]
    return (
        sums[0],
        np.array(sums[1 : len(terms) + 1]),
        upper_triangle + np.triu(upper_triangle, 1).T,
    )
