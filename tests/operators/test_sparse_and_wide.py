"""Test operators on inputs too wide to collect: high-cardinality columns, many model terms and large baskets."""

import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import SparseVector
from pyspark.ml.regression import LinearRegression

from tallyworks.operators import baskets
from tallyworks.operators.ml_stages import SparseOneHotEncoder
from tallyworks.operators.regression import diagnostics, tiled
from tallyworks.operators.sparse_encoding import sparse_one_hot
from tests.support.compare import assert_rows
from tests.support.plain_models import compute_residuals, least_squares, monomials, r2
from tests.support.plans import physical_plan


def test_sparse_one_hot_handles_high_cardinality_without_collecting_levels(
    spark, as_if_large
):
    df = spark.range(150_000).selectExpr(
        "id", "lpad(least(id, 99999), 5, '0') AS code", "nullif(id % 3, 1) AS kind"
    )

    encoded_df = sparse_one_hot(df, ["kind", "absent", "code"], "id")

    active_indices = {0: [], 1: [1], 2: [0, 2], 54_321: [54_321], 149_999: [0, 99_999]}
    expected = {
        i: SparseVector(100_000, indices, [1] * len(indices))
        for i, indices in active_indices.items()
    }
    assert (
        dict(encoded_df.filter(encoded_df.id.isin(*active_indices)).collect())
        == expected
    )
    assert not any(
        token in physical_plan(encoded_df) for token in ("Python", "Arrow", "54321")
    )


def test_sparse_encoder_saves_and_loads_in_mllib_pipeline(spark, frame, tmp_path):
    train_df = spark.range(60).selectExpr(
        "id", "string(id % 20) AS kind", "double(id % 20 * 2) AS label"
    )
    stages = [
        SparseOneHotEncoder(["kind"], key="id", output="features"),
        LinearRegression(),
    ]
    Pipeline(stages=stages).save(f"{tmp_path}/unfitted")
    Pipeline.load(f"{tmp_path}/unfitted").fit(train_df).save(f"{tmp_path}/fitted")

    scored_df = PipelineModel.load(f"{tmp_path}/fitted").transform(
        frame("id int, kind string", [(1, "7"), (2, "new")])
    )
    assert_rows(
        scored_df.select("id", "prediction"), [(1, 14.0), (2, 0.0)], tolerance=1e-8
    )


@pytest.mark.parametrize("n_rows", [300, 30])
def test_tiled_breusch_pagan_matches_numpy(frame, monkeypatch, n_rows):
    monkeypatch.setattr(diagnostics, "MOMENT_TERMS", 20)
    monkeypatch.setattr(tiled, "PANEL_TERMS", 32)
    rng = np.random.default_rng(0)
    x = np.column_stack(
        [
            rng.normal(size=(n_rows, 3)),
            np.eye(9)[rng.geometric(0.4, n_rows).clip(max=8)][:, 1:],
        ]
    )
    x = np.column_stack([x, np.full(n_rows, 0.1)])
    y = x[:, 0] * x[:, 1] + rng.normal(size=n_rows) * (1 + x[:, 3])
    df = frame(
        "x array<double>, y double", [*zip(x.tolist(), y.tolist()), ([None] * 12, 1.0)]
    )
    expected = []
    for degree in (1, 2):
        terms = monomials(x, degree)
        sq_residuals = compute_residuals(least_squares(terms, y), terms, y) ** 2
        *_, rank = aux_fit = least_squares(terms, sq_residuals)
        lm = (
            n_rows * r2(compute_residuals(aux_fit, terms, sq_residuals), sq_residuals)
            if rank < n_rows - 1
            else None
        )
        expected.append((str(degree), lm, rank))

    result_df = diagnostics.breusch_pagan(
        df, [f"x[{i}]" for i in range(12)], "y", {"1": 1, "2": 2}
    )

    assert_rows(result_df.select("model", "lm", "f_df1"), expected, tolerance=1e-6)


def test_vif_is_null_only_for_collinear_features(frame):
    x = np.random.default_rng(0).normal(size=(50, 3))
    df = frame("a double, b double, c double", map(tuple, x.tolist()))
    r2_c = r2(
        compute_residuals(least_squares(x[:, :2], x[:, 2]), x[:, :2], x[:, 2]), x[:, 2]
    )
    expected = [(name, 1.0, None) for name in ("a", "b", "sum")] + [
        ("c", r2_c, 1 / (1 - r2_c))
    ]
    assert_rows(
        diagnostics.vif(df, {"a": "a", "b": "b", "c": "c", "sum": "1000 * a + b"}),
        expected,
    )


def test_item_pairs_processes_large_baskets_in_chunks(frame, monkeypatch):
    monkeypatch.setattr(baskets, "ITEMS_PER_PART", 2)
    basket_items = [range(11), range(5, 9), [5, 6], [7]]
    items_df = frame(
        "basket int, item int",
        [(i, item) for i, basket in enumerate(basket_items) for item in basket],
    )
    pair_counts = Counter(
        pair for basket in basket_items for pair in itertools.permutations(basket, 2)
    )
    pairs_df = baskets.item_pairs(items_df, "basket", "item", "partner").select(
        "item", "partner", "support"
    )
    assert_rows(pairs_df, [(*pair, n / 4) for pair, n in pair_counts.items()])
