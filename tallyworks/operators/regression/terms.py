"""Polynomial terms: every monomial of degree 1 to ``d``, excluding the constant term.

Terms are ordered by degree and then by their factors, so lower-degree terms always form a prefix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.regression.blocks import Blocks, to_block, vector

# Per-chunk limits on the number of expanded values and the number of records.
_CHUNK_NUMBERS, _CHUNK_RECORDS = 2**22, 512


def count_terms(n_features: int, degree: int) -> int:
    return math.comb(n_features + degree, degree) - 1


def term_names(names: Sequence[str], degree: int) -> list[str]:
    """Return the name of each term, e.g. ``a``, ``b``, ``a * a``, ``a * b``, ``b * b``."""
    return [
        " * ".join(factors)
        for d in range(1, degree + 1)
        for factors in combinations_with_replacement(names, d)
    ]


def expand_polynomial_terms(features: np.ndarray, degree: int) -> np.ndarray:
    """Expand a feature block into all polynomial terms up to ``degree``.

    A term whose first factor is feature ``i`` is that feature times a term of the previous degree whose first
    factor is ``i`` or later. Those terms are contiguous, from ``starts[i]`` to the end of that degree.
    """
    terms = np.empty((count_terms(len(features), degree), features.shape[1]))
    terms[: len(features)] = features
    starts = list(range(len(features)))
    offset = len(features)
    for _ in range(1, degree):
        prev_degree_end = offset
        for i, feature in enumerate(features):
            prev_terms = terms[starts[i] : prev_degree_end]
            starts[i], offset = offset, offset + len(prev_terms)
            np.multiply(prev_terms, feature, out=terms[starts[i] : offset])
    return terms


@dataclass(frozen=True)
class Terms:
    """A subset of the polynomial terms.

    ``places`` holds each term's index in the full expansion, and ``factors`` its feature indices, left-padded with -1.
    """

    places: np.ndarray
    factors: np.ndarray

    @classmethod
    def all(cls, n_features: int, degree: int) -> Terms:
        factors = np.arange(-1, n_features)[:, None]
        for _ in range(1, degree):
            starts = np.searchsorted(factors[:, 0], np.arange(-1, n_features))
            factors = np.vstack(
                [
                    np.insert(factors[start:], 0, i, axis=1)
                    for i, start in enumerate(starts, -1)
                ]
            )
        return cls(np.arange(len(factors) - 1), factors[1:])

    @classmethod
    def occurring(cls, features: Blocks, degree: int) -> Terms:
        """Return all terms except products with two factors that are never both nonzero in a record. Takes one pass."""

        def compute_cooccurrence(block: np.ndarray) -> np.ndarray:
            is_nonzero = (block != 0).astype(np.float32)
            return is_nonzero @ is_nonzero.T > 0

        terms = cls.all(features.width, degree)
        cooccurrence = features.reduce(
            compute_cooccurrence, np.logical_or, features.width**2
        )
        valid_pairs = np.ones((features.width + 1, features.width + 1), bool)
        valid_pairs[:-1, :-1] = False if cooccurrence is None else cooccurrence
        factors_cooccur = valid_pairs[
            terms.factors[:, :, None], terms.factors[:, None, :]
        ].all(axis=(1, 2))
        return terms.where(factors_cooccur | (terms.places < features.width))

    def __len__(self) -> int:
        return len(self.places)

    def where(self, mask: np.ndarray | slice) -> Terms:
        return Terms(self.places[mask], self.factors[mask])

    def up_to(self, degree: int) -> Terms:
        return self.where((self.factors >= 0).sum(axis=1) <= degree)

    def of(self, features: np.ndarray) -> np.ndarray:
        """Evaluate these terms on a feature block."""
        padded = np.vstack([features, np.ones(features.shape[1])])
        values = padded[self.factors[:, 0]]
        for factor in self.factors.T[1:]:
            values *= padded[factor]
        return values


def chunk_records(n_records: int, values_per_record: int) -> list[slice]:
    """Split records into slices small enough to expand with good CPU cache locality."""
    chunk_size = min(_CHUNK_NUMBERS // max(values_per_record, 1) + 1, _CHUNK_RECORDS)
    return [
        slice(start, min(start + chunk_size, n_records))
        for start in range(0, n_records, chunk_size)
    ]


def add_polynomial_features(
    df: DataFrame, features: Sequence[str], degree: int = 2
) -> DataFrame:
    """Add ``n_terms`` and the ``terms`` array column. Redundant terms, such as a squared indicator, are kept."""
    width = len(features)
    n_terms = count_terms(len(features), degree)

    @F.arrow_udf("array<double>")
    def expand_batch(vectors: pa.Array) -> pa.Array:
        terms = expand_polynomial_terms(to_block(vectors, width), degree).T.ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * n_terms, pa.array(terms, from_pandas=True)
        )

    return df.withColumns(
        {"n_terms": F.lit(n_terms), "terms": expand_batch(vector(features))}
    )
