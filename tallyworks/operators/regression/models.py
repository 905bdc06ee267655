"""Fit linear models from moments computed in a single pass, and generate predictions."""

from __future__ import annotations

import copy
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyworks.operators.columns import with_column_evaluated_once
from tallyworks.operators.regression import solvers
from tallyworks.operators.regression.bases import SparseMonomialBasis
from tallyworks.operators.regression.blocks import Blocks, to_block, vector
from tallyworks.operators.regression.moments import (
    Moments,
    compute_grouped_moments,
    pool_moments,
)
from tallyworks.operators.regression.terms import (
    Terms,
    count_terms,
    expand_polynomial_terms,
)
from tallyworks.operators.regression.wide import (
    GRADIENT_TOLERANCE,
    WideDesign,
    WidePolynomialModel,
)

# Up to this many terms, pruning all-zero terms is not worth the extra pass.
_SMALL_DESIGN_MAX_TERMS = 1_000
# Above this many terms, the iterative solver is cheaper than computing moments. Both give the minimum-norm fit.
MOMENT_TERMS = 2_048
_EXACT_FIT_TOLERANCE = 1e-8


class Model(Protocol):
    features: Sequence[str]
    degree: int

    def predict_block(self, features: np.ndarray) -> np.ndarray: ...


@dataclass(frozen=True)
class LinearModel:
    """A model with an intercept and one slope per polynomial term. All fields are JSON-serialisable."""

    features: Sequence[str]
    degree: int
    intercept: float
    slopes: Sequence[float]
    alpha: float | None = None

    @classmethod
    def on_terms(
        cls,
        features: Sequence[str],
        degree: int,
        terms: Terms,
        intercept: float,
        slopes: np.ndarray,
    ) -> LinearModel:
        """Build a model from the slopes of the given terms, setting all other slopes to 0."""
        all_slopes = np.zeros(count_terms(len(features), degree))
        all_slopes[terms.places] = slopes
        return cls(list(features), degree, intercept, all_slopes.tolist())

    @classmethod
    def least_squares(
        cls, moments: Moments, features: Sequence[str], degree: int, terms: Terms
    ) -> LinearModel:
        """Fit a minimum-norm least-squares model up to ``degree`` from the moments of ``terms``."""
        terms = terms.up_to(degree)
        moments = moments.select(range(len(terms)))
        slopes = solvers.least_squares(moments).slopes
        return cls.on_terms(features, degree, terms, moments.intercept(slopes), slopes)

    def predict_block(self, features: np.ndarray) -> np.ndarray:
        slopes = np.asarray(self.slopes)
        active_terms = Terms.all(len(features), self.degree).where(slopes != 0)
        return self.intercept + SparseMonomialBasis(active_terms).combine(
            features, slopes[active_terms.places]
        )


def select_design_terms(df: DataFrame, features: Sequence[str], degree: int) -> Terms:
    """Select the terms to fit. Large designs are pruned, since rare categories produce many all-zero interactions."""
    if degree == 1 or count_terms(len(features), degree) <= _SMALL_DESIGN_MAX_TERMS:
        return Terms.all(len(features), degree)
    return Terms.occurring(Blocks.of(df, features), degree)


def compute_term_moments(
    df: DataFrame,
    features: Sequence[str],
    labels: Sequence[str],
    terms: Terms,
    group: str | None = None,
    groups: int = 1,
) -> dict[int, Moments]:
    """Compute the moments of the terms followed by the labels, for each ``group`` from 0 to ``groups - 1``.

    Terms are expanded batch by batch inside the tasks and are never persisted or shuffled. This takes one
    pass, plus a numerically stable QR pass if the design turns out to be ill-conditioned.
    """
    width = len(features)
    degree = terms.factors.shape[1]
    has_all_terms = len(terms) == count_terms(width, degree)

    def expand_block(block: np.ndarray) -> np.ndarray:
        return np.vstack(
            [
                (
                    expand_polynomial_terms(block[:width], degree)
                    if has_all_terms
                    else terms.of(block[:width])
                ),
                block[width:],
            ]
        )

    blocks = Blocks.of(df, [*features, *labels, *([group] if groups > 1 else [])])
    moment_args = (
        blocks.spread() if degree > 1 else blocks,
        expand_block,
        len(terms) + len(labels),
        groups,
    )
    moments = compute_grouped_moments(*moment_args)
    if moments and solvers.is_ill_conditioned(
        pool_moments(moments.values()).select(range(len(terms)))
    ):
        return compute_grouped_moments(*moment_args, as_root=True)
    return moments


class Design:
    """Training data with precomputed moments up to a degree, for fitting many models without more Spark jobs.

    With ``folds``, the input must have a ``fold`` column, and moments are also stored per fold. If there are too
    many terms, only linear moments are stored, and polynomial fits require additional passes.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        degree: int = 1,
        folds: int = 1,
    ):
        self.rows = df
        self.features = list(features)
        self.label = label
        self._terms = select_design_terms(df, features, degree)
        self._in_moments = (
            self._terms
            if len(self._terms) <= MOMENT_TERMS
            else Terms.all(len(features), 1)
        )
        self.folds = list(
            compute_term_moments(
                df, features, [label], self._in_moments, "fold", folds
            ).values()
        )
        if not self.folds:
            raise ValueError("There are no complete rows to fit a model to")
        self.total = pool_moments(self.folds)

    def moments(self) -> Moments:
        """Return the moments of the linear terms and the label."""
        return self.total.select(range(len(self.features)))

    def cross_validation_pairs(self) -> list[tuple[Moments, Moments]]:
        """Return the (training, validation) linear moments for each non-empty fold."""
        folds = [fold.select(range(len(self.features))) for fold in self.folds]
        train_splits = (folds[:i] + folds[i + 1 :] for i in range(len(folds)))
        return [
            (pool_moments(train_folds), fold)
            for train_folds, fold in zip(train_splits, folds)
            if train_folds
        ]

    def first_folds(self, n_folds: int) -> Design:
        """Return a design restricted to the first ``n_folds`` folds, which must all be non-empty."""
        subset = copy.copy(self)
        subset.rows, subset.folds = (
            self.rows.filter(F.col("fold") < n_folds),
            self.folds[:n_folds],
        )
        subset.total = pool_moments(subset.folds)
        return subset

    def ols(self, degree: int = 1, without: Sequence[int] = ()) -> LinearModel:
        """Fit ordinary least squares, excluding every term that involves a feature index in ``without``."""
        is_included = ~np.isin(self._terms.up_to(degree).factors, without).any(axis=1)
        terms = self._terms.up_to(degree).where(is_included)
        if len(is_included) <= len(self._in_moments):
            return LinearModel.least_squares(
                self.total.select(np.flatnonzero(is_included)),
                self.features,
                degree,
                terms,
            )
        fit = self.widened(degree).smallest_norm_fit(
            SparseMonomialBasis(terms), degree, _EXACT_FIT_TOLERANCE
        )
        return LinearModel.on_terms(
            self.features, degree, terms, fit.intercept, fit.weights
        )

    def widened(self, max_degree: int) -> WideDesign:
        return WideDesign(
            self.rows, self.features, self.label, self.moments(), max_degree
        )

    def ridge(self, alpha: float) -> LinearModel:
        return self._penalised(solvers.ridge(self.moments(), alpha), alpha)

    def lasso_path(self, alphas: Sequence[float]) -> list[LinearModel]:
        return list(
            map(self._penalised, solvers.lasso_path(self.moments(), alphas), alphas)
        )

    def _penalised(self, slopes: np.ndarray, alpha: float) -> LinearModel:
        return LinearModel(
            self.features, 1, self.moments().intercept(slopes), slopes.tolist(), alpha
        )


def fit_ols(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    return Design(df, features, label).ols()


def fit_ridge(
    df: DataFrame, features: Sequence[str], label: str, alpha: float
) -> LinearModel:
    """Minimise ``SSE + alpha * sum(w**2)`` without standardising the features."""
    return Design(df, features, label).ridge(alpha)


def fit_lasso(
    df: DataFrame, features: Sequence[str], label: str, alpha: float
) -> LinearModel:
    """Minimise ``SSE / 2n + alpha * sum(|w|)`` without standardising the features."""
    return Design(df, features, label).lasso_path([alpha])[0]


def fit_polynomial(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    degree: int = 2,
    tolerance: float = GRADIENT_TOLERANCE,
) -> LinearModel | WidePolynomialModel:
    """Fit least squares on all terms up to ``degree``, using the minimum-norm solution if rank-deficient."""
    return next(fit_polynomials(df, features, label, [degree], tolerance))


def fit_polynomials(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    degrees: Sequence[int],
    tolerance: float = GRADIENT_TOLERANCE,
    square_damping: float = 0.0,
) -> Iterator[LinearModel | WidePolynomialModel]:
    """Yield a :func:`fit_polynomial` model for each degree, reusing the moments and the checkpointed rows.

    If ``square_damping`` is set, use :meth:`~WideDesign.damped_fit` where :meth:`~WideDesign.is_nearly_square` holds.
    """
    direct_degrees = [
        degree
        for degree in degrees
        if degree <= 2 or count_terms(len(features), degree) <= _SMALL_DESIGN_MAX_TERMS
    ]
    design = Design(df, features, label, max(direct_degrees, default=1))
    wide_design = None
    for degree in degrees:
        if degree in direct_degrees:
            yield design.ols(degree)
            continue
        wide_design = wide_design or design.widened(max(degrees))
        is_damped = square_damping and wide_design.is_nearly_square(degree)
        yield (
            wide_design.damped_fit(degree, square_damping, tolerance)
            if is_damped
            else wide_design.fit(degree, tolerance)
        )


def predict(models: Mapping[str, Model], df: DataFrame) -> DataFrame:
    """Add a prediction column for each named model. Predictions are null where any feature is null.

    All models must use the same features. Scoring uses matrix operations in an Arrow UDF, because an expression
    with hundreds of products generates a method too large for the JVM to compile.
    """
    (features,) = {tuple(model.features) for model in models.values()}

    @F.arrow_udf(StructType([StructField(name, DoubleType()) for name in models]))
    def predict_batch(vectors: pa.Array) -> pa.Array:
        block = to_block(vectors, len(features))
        null_mask = np.isnan(block).any(axis=0)
        predictions = [
            pa.array(model.predict_block(block), mask=null_mask)
            for model in models.values()
        ]
        return pa.StructArray.from_arrays(predictions, list(models))

    assembled_df = with_column_evaluated_once(df, "_features", vector(features))
    return assembled_df.withColumn("_predictions", predict_batch("_features")).select(
        *df.columns, "_predictions.*"
    )
