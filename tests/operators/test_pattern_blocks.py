"""Test large, wide regressions that share computation across rows with the same low-cardinality feature values."""

from collections import Counter

import numpy as np
import pytest

from tallyworks.operators.regression import bases
from tallyworks.operators.regression.blocks import Blocks
from tallyworks.operators.regression.models import Design
from tests.support.plain_models import monomials


def test_clustering_colocates_each_pattern_in_few_blocks(spark):
    blocks = Blocks.of(spark.range(1_200_000, numPartitions=8), ["id % 1000", "id"])
    clustered_blocks = blocks.clustered([0], 1_200_000).materialized()

    def summarize_block(block):
        assert (block[1] % 1000 == block[0]).all()
        return Counter(
            records=block.shape[1],
            total=int(block[1].sum()),
            patterns=len(np.unique(block[0])),
        )

    stats = clustered_blocks.reduce(summarize_block, lambda a, b: a + b, 3)
    assert (stats["records"], stats["total"]) == (1_200_000, sum(range(1_200_000)))
    assert stats["patterns"] < 1_200


@pytest.mark.parametrize("n_shared", [2, 4])
def test_fit_with_many_small_pattern_groups_matches_least_squares(
    frame, monkeypatch, n_shared
):
    rng = np.random.default_rng(0)
    features = list("abcdef")
    x = np.column_stack([rng.normal(size=(2_500, 2)), rng.integers(3, size=(2_500, 4))])
    y = x[:, 0] ** 2 * x[:, 2] - x[:, 1] * x[:, 3] * x[:, 4] + rng.normal(size=2_500)
    df = frame(
        ", ".join(f"{name} double" for name in [*features, "y"]),
        map(tuple, np.column_stack([x, y]).tolist()),
    )
    monkeypatch.setattr(
        "tallyworks.operators.regression.wide._count_shared", lambda *_: n_shared
    )
    monkeypatch.setattr(bases, "_PATTERNS_AT_A_TIME", 50)
    model = Design(df, features, "y").widened(3).fit(3, 1e-10)
    terms = np.column_stack([np.ones(len(x)), monomials(x, 3)])
    assert len(model.basis.pattern) == n_shared
    assert model.predict_block(x.T) == pytest.approx(
        terms @ np.linalg.lstsq(terms, y, rcond=None)[0], abs=1e-6
    )
