"""Cross-validated selection of the regularisation strength (alpha).

Refitting on the data for every fold and alpha would take hundreds of passes, so all fits reuse per-fold moments.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame

from tallyworks.operators.regression import solvers
from tallyworks.operators.regression.blocks import Blocks
from tallyworks.operators.regression.models import Design
from tallyworks.operators.sizing import create_local_df

# Candidate alphas: powers of ten for ridge, and 50 log-spaced values from 0.001 to 1000 for lasso.
RIDGE_ALPHAS = (0.0001, 0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)
LASSO_ALPHAS = tuple(10 ** (-3 + 6 * step / 49) for step in range(50))
NUM_FOLDS = 5

# Errors within these relative tolerances of the minimum count as ties.
_RIDGE_TIE_TOLERANCE = 1e-12
_LASSO_TIE_TOLERANCE = 1e-9


def ridge_loo_select(
    design: Design, alphas: Sequence[float] = RIDGE_ALPHAS
) -> DataFrame:
    """Compute the leave-one-out error per alpha and flag the best as ``chosen``. Ties go to the smallest alpha.

    A row's leave-one-out residual is its ordinary residual divided by one minus its leverage,
    so a single pass scores every row for every alpha.
    """
    moments = design.moments()
    n, mean = moments.n, moments.mean
    if n < 2:
        raise ValueError("Leaving one row out takes at least two rows")
    inverses = [solvers.ridge_inverse(moments, alpha) for alpha in alphas]
    slopes = np.array(inverses) @ moments.scatter[:-1, -1]

    def sum_squared_errors(block: np.ndarray) -> np.ndarray:
        centred = block - mean[:, None]
        x, y = centred[:-1], centred[-1]
        leverage = 1 / n + np.array(
            [np.einsum("ij,ij->j", x, inverse @ x) for inverse in inverses]
        )
        return (((y - slopes @ x) / (1 - leverage)) ** 2).sum(axis=1)

    blocks = Blocks.of(design.rows, [*design.features, design.label])
    errors = (blocks.reduce(sum_squared_errors, np.add, len(alphas)) / n).tolist()
    variance = moments.scatter[-1, -1] / n
    best_alpha = min(_find_best_alphas(alphas, errors, _RIDGE_TIE_TOLERANCE))
    scores = [
        (mse, 1 - mse / variance if moments.varies[-1] else None) for mse in errors
    ]
    return _build_alpha_scores_df(
        design, alphas, scores, "loo_mse double, loo_r2 double", best_alpha
    )


def ridge_kfold_scores(
    design: Design, alphas: Sequence[float] = RIDGE_ALPHAS, k: int = NUM_FOLDS
) -> DataFrame:
    """Return the mean, min and max R-squared per alpha across ``k`` folds, or nulls if any fold has no score."""
    splits = design.cross_validation_pairs()

    def summarise_r2(alpha: float) -> tuple[float | None, ...]:
        fits = (
            (train, held_out, solvers.ridge(train, alpha)) for train, held_out in splits
        )
        scores = [
            held_out.r2(train.intercept(slopes), slopes)
            for train, held_out, slopes in fits
        ]
        return (
            (None,) * 3
            if len(scores) < k or None in scores
            else (fmean(scores), min(scores), max(scores))
        )

    scores = [summarise_r2(alpha) for alpha in alphas]
    return _build_alpha_scores_df(
        design, alphas, scores, "mean_r2 double, min_r2 double, max_r2 double"
    ).drop("chosen")


def lasso_cv_select(
    design: Design, alphas: Sequence[float] = LASSO_ALPHAS
) -> DataFrame:
    """Compute the mean MSE across folds per alpha and flag the best as ``chosen``. Ties go to the largest alpha."""
    fold_errors = [
        [
            held_out.mse(train.intercept(slopes), slopes)
            for slopes in solvers.lasso_path(train, alphas)
        ]
        for train, held_out in design.cross_validation_pairs()
    ]
    if not fold_errors:
        raise ValueError("Cross-validation takes rows in at least two folds")
    errors = np.mean(fold_errors, axis=0).tolist()
    best_alpha = max(_find_best_alphas(alphas, errors, _LASSO_TIE_TOLERANCE))
    return _build_alpha_scores_df(
        design, alphas, [(mse,) for mse in errors], "mean_mse double", best_alpha
    )


def get_chosen_alpha(scores: DataFrame) -> float:
    return scores.filter("chosen").first().alpha


def _find_best_alphas(
    alphas: Sequence[float], errors: Sequence[float], tie_tolerance: float
) -> list[float]:
    return [
        alpha
        for alpha, error in zip(alphas, errors)
        if error <= min(errors) * (1 + tie_tolerance)
    ]


def _build_alpha_scores_df(
    design: Design,
    alphas: Sequence[float],
    scores: Sequence[tuple],
    score_ddl: str,
    best_alpha: float | None = None,
) -> DataFrame:
    rows = [
        (i + 1, float(alpha), *scores[i], alpha == best_alpha)
        for i, alpha in enumerate(alphas)
    ]
    return create_local_df(
        design.rows.sparkSession,
        rows,
        f"alpha_no int, alpha double, {score_ddl}, chosen boolean",
    )
