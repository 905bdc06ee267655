"""Naive reference implementations of the exam score models, using in-memory matrices and textbook formulas."""

import functools
import hashlib
import math
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pandas as pd

from tallyworks.plans.students.inputs import ROLES
from tests.support.tables import read_rows

DEGREES = {"linear": 1, "polynomial": 2}


def bucket(seed, key, num_buckets):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) % num_buckets


def monomials(x, degree):
    factors = (
        f
        for d in range(1, degree + 1)
        for f in combinations_with_replacement(range(x.shape[1]), d)
    )
    return np.column_stack([x[:, f].prod(axis=1) for f in factors])


def least_squares(x, y, alpha=0.0):
    """Return the intercept, minimum-norm coefficients and rank, computed by SVD of the design matrix."""
    design = np.vstack(
        [
            x - x.mean(axis=0),
            math.sqrt(alpha) * np.eye(x.shape[1])[: x.shape[1] * (alpha > 0)],
        ]
    )
    target = np.pad(y - y.mean(), (0, len(design) - len(y)))
    coefs, _, rank, _ = np.linalg.lstsq(design, target, rcond=1e-11)
    return float(y.mean() - x.mean(axis=0) @ coefs), coefs, int(rank)


def lasso(x, y, alpha):
    """Fit a lasso model by running proximal gradient descent to convergence."""
    centred = x - x.mean(axis=0)
    gram = centred.T @ centred / len(y)
    xty = centred.T @ y / len(y)
    step_size = 1 / np.linalg.norm(gram, 2)
    coefs = np.zeros(x.shape[1])
    while True:
        updated_coefs = coefs + step_size * (xty - gram @ coefs)
        coefs, prev_coefs = (
            np.sign(updated_coefs)
            * np.maximum(abs(updated_coefs) - step_size * alpha, 0),
            coefs,
        )
        if abs(coefs - prev_coefs).max() < 1e-13:
            return float(y.mean() - x.mean(axis=0) @ coefs), coefs


def compute_residuals(fit, x, y):
    return y - fit[0] - x @ fit[1]


def r2(residuals, y):
    return float(1 - (residuals**2).mean() / y.var()) if np.ptp(y) > 0 else None


def shapiro_w(values):
    """Compute the Shapiro-Wilk W statistic from the full vector of Royston weights. Requires more than five values."""
    n = len(values)
    m = np.array(
        [NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    m_unit, u = m / np.linalg.norm(m), n**-0.5
    a_n = (
        m_unit[-1]
        + 0.221157 * u
        - 0.147981 * u**2
        - 2.071190 * u**3
        + 4.434685 * u**4
        - 2.706056 * u**5
    )
    a_n1 = (
        m_unit[-2]
        + 0.042981 * u
        - 0.293762 * u**2
        - 1.752461 * u**3
        + 5.682633 * u**4
        - 3.582633 * u**5
    )
    a_inner = (
        m[2:-2] / np.linalg.norm(m[2:-2]) * math.sqrt(1 - 2 * a_n**2 - 2 * a_n1**2)
    )
    return float(
        (np.r_[-a_n, -a_n1, a_inner, a_n1, a_n] @ np.sort(values)) ** 2
        / (n * np.var(values))
    )


class ReferenceStudy:
    """Preprocessed student data (``x``, ``y``, ``split`` and ``fold``) sorted by ID, and the models fitted to it."""

    def __init__(self, source):
        students = pd.DataFrame(read_rows(source, "students")).dropna(
            subset=ROLES.numbers
        )
        self.students = students = students.sort_values("student_id")
        self.ids = students.student_id.to_numpy()
        self.split = np.array(
            [
                (["train"] * 70 + ["valid"] * 15 + ["test"] * 15)[bucket(42, i, 100)]
                for i in self.ids
            ]
        )
        self.fold = np.array([bucket("fold", i, 5) for i in self.ids])
        self.train, self.valid, self.test = (
            self.split == name for name in ("train", "valid", "test")
        )
        features = self.encode(students)
        self.names = list(features)
        self.x = features.to_numpy(float)
        self.y = self.capped(students, "exam_score").to_numpy()
        x, y = self.x[self.train], self.y[self.train]
        self.fits = {
            name: least_squares(monomials(x, degree), y)
            for name, degree in DEGREES.items()
        }

    def encode(self, df):
        features = {}
        for column in ROLES.numeric:
            train = self.capped(self.students, column)[self.train]
            features[column] = (self.capped(df, column) - train.mean()) / (
                train.std(ddof=0) or 1
            )
        for column in ROLES.categorical:
            levels = sorted(self.students[column].dropna().unique()) or [""]
            imputed = df[column].fillna(min(self.students[column].mode(), default=""))
            if column in ROLES.ordinal:
                features[column] = imputed.map(
                    {level: code for code, level in enumerate(levels)}
                )
            else:
                features |= {
                    f"{column}_{level}": imputed == level for level in levels[1:]
                }
        return pd.DataFrame(features).astype(float)

    def predict(self, model, x):
        intercept, coefs, _ = self.fits[model]
        return intercept + monomials(x, DEGREES[model]) @ coefs

    def residuals(self, model, rows):
        return self.y[rows] - self.predict(model, self.x[rows])

    def score(self, records):
        """Yield ``(line_id, status, linear, polynomial)`` for each accepted CSV record."""
        features = self.encode(pd.DataFrame(records))
        scores = [
            self.predict(model, features.to_numpy()).tolist() for model in DEGREES
        ]
        for record, null_mask, *predictions in zip(
            records, features.isna().to_numpy(), *scores
        ):
            status = (
                "missing_number"
                if null_mask[:6].any()
                else "unknown_level" if null_mask.any() else "scored"
            )
            yield record["line_id"], status, *(
                predictions if status == "scored" else [None, None]
            )

    def capped(self, df, column):
        values = df[column].astype(float)
        if column not in ROLES.capped:
            return values
        q1, q3 = self.students[column].quantile([0.25, 0.75])
        return np.trunc(values.clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)))


get_reference_study = functools.cache(ReferenceStudy)
